"""Data quality checks for ledger issues that distort reports."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskwatch.functions.clock import seconds_between
from deskwatch.operators.skew import (
    find_hot_keys_from_counts,
    salted_join,
    with_group_values,
)
from deskwatch.scratch import materialize

CHECKS = (
    "missing_login",
    "unknown_login",
    "missing_time",
    "reversed_times",
    "wrong_ticket_time",
    "missing_amount",
    "repeated_row",
    "superseded",
)

# Row ids that differ only in this many low bits share a bucket of at most about a million rows.
_LANE_BITS = 20


def _failed_check_names(checks: Mapping[str, Column]) -> Column:
    return F.array_compact(
        F.array(*(F.when(failed, name) for name, failed in checks.items()))
    )


def _row_level_checks() -> dict[str, Column]:
    open_time = F.col("open_time")
    close_time = F.col("close_time")
    return {
        "missing_login": F.isnull("login"),
        "unknown_login": F.col("_unknown"),
        "missing_time": open_time.isNull() | close_time.isNull(),
        "reversed_times": close_time < open_time,
        "wrong_ticket_time": F.col("ticket_time")
        != seconds_between(open_time, close_time),
        "missing_amount": F.isnull("lots")
        | F.isnull("std_lots")
        | F.isnull("profit_usd"),
    }


def find_invalid_rows(
    ledger: DataFrame, accounts: DataFrame, login_counts: DataFrame, total_rows: int
) -> DataFrame:
    """Return the ledger rows that fail any of ``CHECKS``, with a ``failed_checks`` array.

    Unknown logins and duplicate tickets are detected from those columns alone. Both are rare and
    are materialized, so Spark knows their size and can usually avoid shuffling the full rows.
    ``login_counts`` holds the row ``count`` per login, and ``total_rows`` is their sum.
    """
    unknown_logins = login_counts.join(accounts, "login", "left_anti").selectExpr(
        "login", "true AS _unknown"
    )
    duplicate_tickets = materialize(
        ledger.groupBy("ticket")
        .agg(F.max("recorded_at").alias("_latest"), F.count("*").alias("count"))
        .filter(F.col("count") > 1)
    )
    hot_logins = find_hot_keys_from_counts(login_counts, "login", total_rows)
    hot_tickets = find_hot_keys_from_counts(duplicate_tickets, "ticket", total_rows)
    flagged = salted_join(
        ledger, materialize(unknown_logins), "login", "left", hot_logins
    )
    flagged = salted_join(
        flagged, duplicate_tickets.drop("count"), "ticket", "left", hot_tickets
    )

    checks, row_id = _row_level_checks(), F.col("_id")
    candidates = flagged.filter(
        reduce(or_, checks.values(), F.col("_latest").isNotNull())
    )
    # Duplicates can only be distinguished by a row id, which is stable only once materialized.
    versions = with_group_values(
        materialize(candidates.withColumn("_id", F.monotonically_increasing_id())),
        ["ticket", "recorded_at"],
        lane=F.shiftright(row_id, _LANE_BITS),
        values={"_original": (F.min, row_id)},
    )
    checks["repeated_row"] = row_id != F.col("_original")
    checks["superseded"] = F.col("recorded_at") < F.col("_latest")
    invalid_rows = versions.filter(reduce(or_, checks.values()))
    return invalid_rows.select(
        *ledger.columns, _failed_check_names(checks).alias("failed_checks")
    )


def count_failures(invalid_rows: DataFrame, total_rows: int) -> DataFrame:
    """Count the failing rows per check, including checks with no failures."""
    counts = (
        F.count_if(F.array_contains("failed_checks", name)).alias(name)
        for name in CHECKS
    )
    by_check = invalid_rows.agg(*counts).unpivot(
        [], list(CHECKS), "check_name", "failed_rows"
    )
    return by_check.withColumn("total_rows", F.lit(total_rows).cast("long"))

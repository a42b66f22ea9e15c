"""Shared filters and aggregations for the trade ledger.

The ledger is an append-only log: rows may be duplicated, and a correction repeats a ticket with a
later ``recorded_at``. The daily desk reports count raw rows; the surveillance jobs first
deduplicate with ``get_current_trades``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskwatch.functions.amounts import sum_lots, sum_money
from deskwatch.functions.clock import (
    TimestampLike,
    as_datetime,
    in_time_range,
    trading_day,
    timestamp_ntz_literal,
)
from deskwatch.functions.text import matches_like_pattern, null_if_empty
from deskwatch.settings import DAY_START_HOUR, TRACKED_ROBOT, FastTradeBands


def is_robot_trade(
    pattern: str = TRACKED_ROBOT, case_sensitive: bool = False
) -> Column:
    """Return whether a trade's comment matches a robot's LIKE pattern, without trimming."""
    return matches_like_pattern("comment", pattern, case_sensitive)


def matches_login(login: int | None) -> Column:
    """Return whether a row matches ``login``. ``None`` matches any non-null login."""
    return F.col("login").isNotNull() if login is None else F.col("login") == login


def has_comment() -> Column:
    """Return whether a trade's comment is neither null nor empty. Whitespace counts as content."""
    return F.col("comment").isNotNull() & (F.col("comment") != "")


def comment_family() -> Column:
    """Extract the lowercased alphabetic prefix of a trade's comment, or null if there is none."""
    return null_if_empty(F.lower(F.regexp_extract("comment", r"\A\p{L}+", 0)))


def is_fast_trade(bands: FastTradeBands = FastTradeBands()) -> Column:
    """Return whether a trade's size and stored hold time are both within the fast-trade bands."""
    in_size_band = F.col("std_lots").between(bands.min_lots, bands.max_lots)
    return in_size_band & F.col("ticket_time").between(
        bands.min_seconds, bands.max_seconds
    )


def get_current_trades(ledger: DataFrame) -> DataFrame:
    """Deduplicate the ledger, keeping the latest recorded version of each ticket.

    Spark keeps only each task's latest row per ticket before the shuffle, so heavily duplicated
    tickets do not cause skew. Unused columns are still pruned from the scan.
    """
    window = Window.partitionBy("ticket").orderBy(F.desc("recorded_at"))
    ranked_versions = ledger.withColumn("_version", F.row_number().over(window))
    return ranked_versions.filter(F.col("_version") == 1).drop("_version")


def filter_time_range(
    df: DataFrame, time_col: str, start: TimestampLike, end: TimestampLike | None = None
) -> DataFrame:
    """Keep rows with ``time_col`` between ``start`` and the optional ``end``, inclusive."""
    return df.filter(in_time_range(time_col, start, end))


def split_by_time(
    df: DataFrame, time_col: str, cutoffs: Sequence[TimestampLike]
) -> list[DataFrame]:
    """Split rows on ``time_col``, which must be non-null. Each cutoff starts a new split."""
    splits = []
    for cutoff in sorted(map(as_datetime, cutoffs)):
        splits.append(df.filter(F.col(time_col) < timestamp_ntz_literal(cutoff)))
        df = df.filter(F.col(time_col) >= timestamp_ntz_literal(cutoff))
    return [*splits, df]


def project_ledger(ledger: DataFrame) -> DataFrame:
    """Select the columns used in trade listings."""
    return ledger.select(
        "login",
        "open_time",
        "cmd",
        "symbol",
        "lots",
        "open_price",
        "close_time",
        "close_price",
        "business_group",
        F.col("profit_usd").alias("profit"),
        "comment",
    )


def trade_totals(lots_col: str = "lots") -> list[Column]:
    """Return the ``total_lots``, ``total_profit`` and ``trade_count`` aggregates."""
    return [
        sum_lots(lots_col).alias("total_lots"),
        sum_money("profit_usd").alias("total_profit"),
        F.count("*").alias("trade_count"),
    ]


def close_time_bounds() -> list[Column]:
    """Return the ``first_close`` and ``last_close`` aggregates."""
    return [
        F.min("close_time").alias("first_close"),
        F.max("close_time").alias("last_close"),
    ]


def with_trading_day(trades: DataFrame, start_hour: int = DAY_START_HOUR) -> DataFrame:
    """Add the ``trading_day`` on which each trade closed, dropping trades with no close time."""
    closed_trades = trades.filter(F.col("close_time").isNotNull())
    return closed_trades.withColumn(
        "trading_day", trading_day("close_time", start_hour)
    )


def roll_up_trading_days(
    trades: DataFrame,
    keys: Sequence[str],
    lots_col: str = "lots",
    start_hour: int = DAY_START_HOUR,
) -> DataFrame:
    """Aggregate ``trade_totals`` by trading day and ``keys``, for all days in one pass."""
    trades_with_day = with_trading_day(trades, start_hour)
    return trades_with_day.groupBy("trading_day", *keys).agg(*trade_totals(lots_col))


def compute_control_totals(
    ledger: DataFrame, keys: Sequence[str], *extra_counts: Column
) -> DataFrame:
    """Compute row counts, ``extra_counts``, sums and time bounds for source-copy reconciliation."""
    return ledger.groupBy(*keys).agg(
        F.count("*").alias("row_count"),
        *extra_counts,
        sum_lots("lots").alias("total_lots"),
        sum_money("profit_usd").alias("total_profit"),
        *close_time_bounds(),
    )

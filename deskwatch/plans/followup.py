"""Scalping checks on the latest statement of each account on the morning leaderboards."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskwatch.operators import leaderboards, mail
from deskwatch.operators.profit_share import compute_profit_shares
from deskwatch.operators.scalping import (
    order_scalping_report,
    pick_top_symbols,
    build_scalping_report,
    summarize_cases,
)
from deskwatch.operators.skew import SkewAwareLookup
from deskwatch.operators.statement_trades import select_big_win_evidence, prepare_trades
from deskwatch.plans.mailed_snapshots import (
    MailedSnapshots,
    resolve_attachment_dir,
    load_snapshots,
)
from deskwatch.scratch import resolve_output_dir, staged
from deskwatch.settings import (
    EXCLUDED_SERVERS,
    SNAPSHOT_SENDER,
    SNAPSHOT_SUBJECT,
    FastTradeBands,
    ScalpingRules,
)
from deskwatch.sinks.reports import write_report_tables
from deskwatch.sources.tables import read_tables

_BYTES_PER_STATEMENT = 64


def _report_dates(snapshots: MailedSnapshots) -> DataFrame:
    return snapshots.chosen.select(
        F.col("received_date").alias("report_date")
    ).distinct()


def _build_all_morning_boards(
    snapshots: MailedSnapshots,
    ledger: DataFrame,
    servers: Sequence[str],
    bands: FastTradeBands,
) -> DataFrame:
    snapshot_rows = snapshots.rows().withColumnRenamed("received_date", "report_date")
    fast_totals = leaderboards.summarize_morning_fast_trades(ledger, bands)
    return leaderboards.build_morning_boards(
        leaderboards.exclude_servers(snapshot_rows, servers),
        fast_totals.join(_report_dates(snapshots), "report_date", "left_semi"),
        by=["report_date"],
    )


def _get_latest_statements(archive: DataFrame, listed: DataFrame) -> DataFrame:
    latest_statement = F.max(F.struct("issued_at", "statement_id")).alias("newest")
    return (
        archive.groupBy("login")
        .agg(latest_statement)
        .join(listed, "login", "left_semi")
        .select("login", "newest.statement_id", "newest.issued_at")
    )


def _get_statement_rows(archive: DataFrame, statements: DataFrame) -> DataFrame:
    row_bytes = F.octet_length("statement_id") + _BYTES_PER_STATEMENT
    lookup = SkewAwareLookup(
        statements.select("statement_id"), ["statement_id"], row_bytes
    )
    return lookup.join(archive, "left_semi")


def _with_case_status(boards: DataFrame, cases: DataFrame) -> DataFrame:
    status = (
        F.when(F.col("statement_id").isNull(), "no_statement")
        .when(F.col("flagged_symbols") > 0, "scalping")
        .otherwise("clear")
    )
    case_cols = [
        "statement_id",
        "issued_at",
        "flagged_symbols",
        "big_wins",
        status.alias("status"),
    ]
    return boards.join(cases, "login", "left").select(*boards.columns, *case_cols)


def leaderboard_scalping_followup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sender: str = SNAPSHOT_SENDER,
    subject: str = SNAPSHOT_SUBJECT,
    attachment_type: str = ".csv",
    attachment_dir: str | None = None,
    symbols: int | None = None,
    excluded_servers: Sequence[str] = EXCLUDED_SERVERS,
    bands: FastTradeBands = FastTradeBands(),
    rules: ScalpingRules = ScalpingRules(),
) -> DataFrame:
    """Check each leaderboard account's latest statement for scalping, and flag missing statements.

    Builds the four morning leaderboards for every date with a matching email, from ``.csv`` or
    ``.xlsx`` attachments. Overwrites ``followup`` (returned), ``followup_verdicts`` and the chart
    data in ``followup_profit_share`` (for all symbols, or each statement's top ``symbols``), the
    evidence in ``followup_big_wins``, and ``followup_missing_snapshots``.
    """
    output = resolve_output_dir(spark, output_dir)
    input_tables = ("mail_messages", "trade_ledger", "statement_rows")
    messages, ledger, archive = read_tables(spark, data_dir, *input_tables)
    matching_messages = mail.filter_messages(messages, subject, sender)
    location = resolve_attachment_dir(data_dir, attachment_dir)
    with (
        load_snapshots(matching_messages, location, attachment_type) as snapshots,
        staged(
            _build_all_morning_boards(snapshots, ledger, excluded_servers, bands)
        ) as boards,
        staged(_get_latest_statements(archive, boards)) as statements,
        staged(
            prepare_trades(_get_statement_rows(archive, statements), rules)
        ) as trades,
    ):
        dates = _report_dates(snapshots).toDF("received_date")
        expected = mail.build_mailbox_calendar(messages).join(
            dates, "received_date", "left_semi"
        )
        report = pick_top_symbols(build_scalping_report(trades, rules), symbols).drop(
            "symbol_rank"
        )
        tables = {
            "followup": _with_case_status(
                boards, summarize_cases(statements, trades, rules)
            ),
            "followup_verdicts": order_scalping_report(report),
            "followup_profit_share": compute_profit_shares(report),
            "followup_big_wins": select_big_win_evidence(trades),
            "followup_missing_snapshots": snapshots.missing(expected),
        }
        return write_report_tables(output, tables)["followup"]

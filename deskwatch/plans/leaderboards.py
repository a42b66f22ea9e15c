"""Jobs that build the morning leaderboards from emailed snapshots and the ledger's fast trades."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskwatch.functions.clock import TimestampLike, day_start
from deskwatch.operators import leaderboards, mail
from deskwatch.operators.ledger import is_fast_trade
from deskwatch.operators.snapshot_changes import compute_daily_changes
from deskwatch.plans.mailed_snapshots import resolve_attachment_dir, load_snapshots
from deskwatch.plans.trading_days import DayRange
from deskwatch.scratch import resolve_output_dir
from deskwatch.settings import (
    EXCLUDED_SERVERS,
    REPORT_DATE,
    REPORT_END,
    REPORT_START,
    SNAPSHOT_SENDER,
    SNAPSHOT_SUBJECT,
    FastTradeBands,
)
from deskwatch.sinks.reports import write_report_tables
from deskwatch.sources.files import find_files
from deskwatch.sources.snapshots import parse_snapshots, summarize_snapshot_statuses
from deskwatch.sources.tables import read_table, scan_monthly_ledger


def fast_trade_totals(
    spark: SparkSession,
    data_dir: str,
    start: TimestampLike = REPORT_START,
    end: TimestampLike | None = REPORT_END,
    bands: FastTradeBands = FastTradeBands(),
) -> DataFrame:
    """Aggregate a period's fast trades by login and business group, without a top-N limit."""
    ledger = scan_monthly_ledger(spark, data_dir, start, end)
    return leaderboards.summarize_fast_trades(ledger.filter(is_fast_trade(bands)))


def daily_leaderboard_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    report_date: date = REPORT_DATE,
    sender: str = SNAPSHOT_SENDER,
    subject: str = SNAPSHOT_SUBJECT,
    attachment_dir: str | None = None,
    excluded_servers: Sequence[str] = EXCLUDED_SERVERS,
    bands: FastTradeBands = FastTradeBands(),
    attachment_type: str = ".xlsx",
) -> DataFrame:
    """Publish the morning report: two snapshot leaderboards and two fast-trade leaderboards.

    Reads only the selected ``.xlsx`` or ``.csv`` attachments from ``attachment_dir``, which
    defaults to the attachment archive. Writes this date's partition of ``daily_leaderboards`` and
    of ``missing_snapshots``, which lists the mailboxes with no usable snapshot.
    """
    output = resolve_output_dir(spark, output_dir)
    partition = f"report_date={report_date}"
    messages = read_table(spark, data_dir, "mail_messages")
    end = day_start(report_date)
    fast_totals = fast_trade_totals(
        spark, data_dir, end - timedelta(days=1), end, bands
    )

    matching_messages = mail.filter_messages(messages, subject, sender, report_date)
    expected = messages.select(
        "mailbox", F.lit(report_date).alias("received_date")
    ).distinct()
    location = resolve_attachment_dir(data_dir, attachment_dir)
    with load_snapshots(matching_messages, location, attachment_type) as snapshots:
        rows = leaderboards.exclude_servers(snapshots.rows(), excluded_servers)
        tables = {
            f"daily_leaderboards/{partition}": leaderboards.build_morning_boards(
                rows, fast_totals
            ),
            f"missing_snapshots/{partition}": snapshots.missing(expected),
        }
        return write_report_tables(output, tables)[f"daily_leaderboards/{partition}"]


def latest_attachments(
    spark: SparkSession,
    data_dir: str,
    sender: str | None = SNAPSHOT_SENDER,
    subject: str | None = SNAPSHOT_SUBJECT,
    day: date | None = None,
    suffixes: Sequence[str] = (".csv", ".xlsx"),
) -> DataFrame:
    """Select the snapshot attachment to load per mailbox and day. Each email filter is optional."""
    messages = read_table(spark, data_dir, "mail_messages")
    return mail.get_latest_attachments(
        mail.filter_messages(messages, subject, sender, day), suffixes
    )


def snapshot_delivery_audit(
    spark: SparkSession,
    data_dir: str,
    sender: str = SNAPSHOT_SENDER,
    subject: str = SNAPSHOT_SUBJECT,
    attachment_dir: str | None = None,
) -> DataFrame:
    """Report snapshot delivery status per mailbox and day, to explain gaps in the leaderboards.

    Nearly every workbook is selected for some day, so all are parsed before the join and only their
    statuses are shuffled.
    """
    messages = read_table(spark, data_dir, "mail_messages")
    selected_messages = mail.choose_snapshots(
        mail.filter_messages(messages, subject, sender)
    )
    workbooks = find_files(
        spark, resolve_attachment_dir(data_dir, attachment_dir), [".xlsx"]
    )
    statuses = summarize_snapshot_statuses(parse_snapshots(workbooks, ".xlsx"))
    deliveries = mail.join_parsed_snapshots(selected_messages, statuses)
    return mail.reconcile_deliveries(mail.build_mailbox_calendar(messages), deliveries)


def snapshot_leaderboards(
    spark: SparkSession,
    data_dir: str,
    n: int = leaderboards.SNAPSHOT_BOARD_SIZE,
    excluded_servers: Sequence[str] = EXCLUDED_SERVERS,
) -> DataFrame:
    """Rank the accounts of every archived snapshot by lots and by net profit."""
    archive = read_table(spark, data_dir, "client_snapshot")
    snapshot = leaderboards.exclude_servers(archive, excluded_servers)
    return leaderboards.build_snapshot_boards(snapshot, n, ["snapshot_date"])


def fast_daily_leaderboards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: DayRange = DayRange(),
    n: int = leaderboards.FAST_BOARD_SIZE,
    bands: FastTradeBands = FastTradeBands(),
) -> DataFrame:
    """Backfill both fast-trade leaderboards, overwriting ``days`` in ``fast_leaderboards``."""
    boards = leaderboards.build_daily_fast_boards(
        days.scan_ledger(spark, data_dir), n, bands
    )
    return days.replace(
        boards, f"{resolve_output_dir(spark, output_dir)}/fast_leaderboards"
    )


def leaderboard_streaks(
    spark: SparkSession, data_dir: str, n: int = leaderboards.FAST_BOARD_SIZE
) -> DataFrame:
    """Find each account's streaks of consecutive days on the fast-trade leaderboards."""
    ledger = read_table(spark, data_dir, "trade_ledger")
    return leaderboards.find_board_streaks(
        leaderboards.build_daily_fast_boards(ledger, n)
    )


def snapshot_daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's change in volume and profit since its previous snapshot."""
    return compute_daily_changes(read_table(spark, data_dir, "client_snapshot"))

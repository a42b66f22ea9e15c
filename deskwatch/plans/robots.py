"""Jobs that track a trading robot (expert advisor, "EA") and its users.

``pattern`` is a LIKE pattern matched against the order comment. Matching is case-insensitive unless
``case_sensitive`` is set. Ledger and cash rows are not deduplicated unless a job states otherwise.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskwatch.functions.clock import TimestampLike
from deskwatch.operators import robots
from deskwatch.operators.cash import (
    filter_account_flows,
    attach_cash_totals,
    filter_cohort_flows,
    filter_completed_flows,
)
from deskwatch.operators.ledger import (
    is_robot_trade,
    project_ledger,
    roll_up_trading_days,
)
from deskwatch.operators.robot_behaviour import (
    measure_adoption_effect,
    find_martingale_runs,
    compute_weekly_retention,
)
from deskwatch.plans.inputs import read_current_trades, read_flows
from deskwatch.plans.trading_days import DayRange, outside_days
from deskwatch.scratch import materialize, resolve_output_dir
from deskwatch.session import run_concurrently
from deskwatch.settings import REPORT_END, REPORT_START, TRACKED_ROBOT, TRADING_ACCOUNT
from deskwatch.sinks.reports import (
    collect_partition_values,
    list_stored_partitions,
    write_csv_report,
    write_partitions,
    write_report_table,
)
from deskwatch.sources.tables import read_table, scan_monthly_ledger


def _read_robot_trades(
    spark: SparkSession,
    data_dir: str,
    pattern: str,
    case_sensitive: bool,
    start: TimestampLike | None = None,
    end: TimestampLike | None = None,
) -> DataFrame:
    ledger = scan_monthly_ledger(spark, data_dir, start, end)
    return ledger.filter(is_robot_trade(pattern, case_sensitive))


def _write_trade_listing(trades: DataFrame, path: str) -> DataFrame:
    """Write a trade listing and return the stored rows to avoid rescanning the ledger."""
    stored_trades = write_report_table(project_ledger(trades), path)
    return stored_trades.withColumnRenamed("profit", "profit_usd")


def _export_leaderboards(
    trades: DataFrame, output_root: str, n: int = robots.BOARD_SIZE
) -> DataFrame:
    leaderboards = materialize(
        robots.build_robot_boards(robots.summarize_accounts(trades), n)
    )
    for metric in ("lots", "profit"):
        board = (
            leaderboards.filter(F.col("board") == metric)
            .coalesce(1)
            .sortWithinPartitions("board_rank")
        )
        write_csv_report(
            board.drop("board", "board_rank"), f"{output_root}/top_{metric}"
        )
    return leaderboards


def ea_activity_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pattern: str = TRACKED_ROBOT,
    start: TimestampLike = REPORT_START,
    end: TimestampLike | None = REPORT_END,
    account_type: int = TRADING_ACCOUNT,
    case_sensitive: bool = False,
) -> DataFrame:
    """Report the volume, profit, deposits and withdrawals of a robot's users over a period.

    Writes the tables ``robot_trades``, ``robot_cash_flows`` and ``robot_totals``, and the CSV
    leaderboards ``top_lots`` and ``top_profit``. Returns the single-row ``robot_totals`` table.
    """
    output_root = resolve_output_dir(spark, output_dir)
    robot_trades = _read_robot_trades(
        spark, data_dir, pattern, case_sensitive, start, end
    )
    trades = _write_trade_listing(robot_trades, f"{output_root}/robot_trades")

    def write_flows_and_totals() -> DataFrame:
        cohort_flows = filter_cohort_flows(
            read_flows(spark, data_dir, account_type), trades, start, end
        )
        flows = write_report_table(cohort_flows, f"{output_root}/robot_cash_flows")
        return write_report_table(
            robots.aggregate_activity_totals(trades, flows),
            f"{output_root}/robot_totals",
        )

    totals, _ = run_concurrently(
        spark, write_flows_and_totals, lambda: _export_leaderboards(trades, output_root)
    )
    return totals


def ea_login_activity_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: TimestampLike = REPORT_START,
    end: TimestampLike | None = None,
    account_type: int = TRADING_ACCOUNT,
    login: int | None = None,
) -> DataFrame:
    """Summarize commented trades and cash flows per account, optionally filtered by ``login``.

    Matches any non-empty comment, so robots with no known pattern are included. Writes the tables
    ``login_trades`` and ``login_cash_flows``, and the returned summary as CSV to ``login_summary``.
    """
    output_root = resolve_output_dir(spark, output_dir)
    commented_trades = robots.filter_commented_trades(
        scan_monthly_ledger(spark, data_dir, start, end), login
    )
    trades = _write_trade_listing(commented_trades, f"{output_root}/login_trades")
    account_flows = filter_account_flows(
        read_flows(spark, data_dir, account_type), start, end, login
    )
    flows = write_report_table(account_flows, f"{output_root}/login_cash_flows")
    summary = materialize(robots.aggregate_activity_by_login(trades, flows))
    write_csv_report(summary, f"{output_root}/login_summary")
    return summary


def ea_trades_by_comment(
    spark: SparkSession,
    data_dir: str,
    pattern: str = TRACKED_ROBOT,
    start: TimestampLike = REPORT_START,
    end: TimestampLike | None = None,
    case_sensitive: bool = False,
) -> DataFrame:
    """Return a robot's trades closed in the given period, which may span multiple months."""
    return project_ledger(
        _read_robot_trades(spark, data_dir, pattern, case_sensitive, start, end)
    )


def ea_trades_by_login(
    spark: SparkSession,
    data_dir: str,
    login: int | None = None,
    start: TimestampLike = REPORT_START,
    end: TimestampLike | None = None,
) -> DataFrame:
    """Return commented trades closed in the given period, optionally filtered by ``login``."""
    ledger = scan_monthly_ledger(spark, data_dir, start, end)
    return project_ledger(robots.filter_commented_trades(ledger, login))


def ea_leaderboards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pattern: str = TRACKED_ROBOT,
    start: TimestampLike = REPORT_START,
    end: TimestampLike | None = REPORT_END,
    n: int = robots.BOARD_SIZE,
    case_sensitive: bool = False,
) -> DataFrame:
    """Rank a robot's users by lots and by profit. Writes ``top_lots`` and ``top_profit`` as CSV."""
    trades = _read_robot_trades(spark, data_dir, pattern, case_sensitive, start, end)
    return _export_leaderboards(trades, resolve_output_dir(spark, output_dir), n)


def ea_cohort_cash_flows(
    spark: SparkSession,
    data_dir: str,
    pattern: str = TRACKED_ROBOT,
    start: TimestampLike = REPORT_START,
    end: TimestampLike | None = REPORT_END,
    account_type: int = TRADING_ACCOUNT,
    case_sensitive: bool = False,
) -> DataFrame:
    """Return a period's deposits and withdrawals for accounts that used the robot during it."""
    trades = _read_robot_trades(spark, data_dir, pattern, case_sensitive, start, end)
    return filter_cohort_flows(
        read_flows(spark, data_dir, account_type), trades, start, end
    )


def login_cash_flows(
    spark: SparkSession,
    data_dir: str,
    login: int | None = None,
    start: TimestampLike = REPORT_START,
    end: TimestampLike | None = None,
    account_type: int = TRADING_ACCOUNT,
) -> DataFrame:
    """Return a period's deposits and withdrawals for one or all logins, with or without trades."""
    return filter_account_flows(
        read_flows(spark, data_dir, account_type), start, end, login
    )


def ea_account_summary(
    spark: SparkSession,
    data_dir: str,
    pattern: str = TRACKED_ROBOT,
    case_sensitive: bool = False,
) -> DataFrame:
    """Return all-time trading results, business group and cash totals for each robot user."""
    summary = robots.summarize_accounts(
        _read_robot_trades(spark, data_dir, pattern, case_sensitive)
    )
    return attach_cash_totals(summary, read_flows(spark, data_dir), "login")


def ea_trading_day_rollup(
    spark: SparkSession,
    data_dir: str,
    pattern: str = TRACKED_ROBOT,
    case_sensitive: bool = False,
) -> DataFrame:
    """Aggregate the robot's lots, profit and trade count by account and trading day."""
    trades = _read_robot_trades(spark, data_dir, pattern, case_sensitive)
    return roll_up_trading_days(trades.filter(F.col("login").isNotNull()), ["login"])


def ea_scheduled_daily_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: DayRange = DayRange(),
    resume: bool = False,
    pattern: str = TRACKED_ROBOT,
    account_type: int = TRADING_ACCOUNT,
    case_sensitive: bool = False,
) -> DataFrame:
    """Run the robot report for each trading day and write the results to ``robot_daily_runs``.

    Overwrites only the partitions in ``days``. Set ``resume`` to continue an interrupted run:
    existing partitions are skipped, except the latest, which may hold an incomplete day.
    """
    path = f"{resolve_output_dir(spark, output_dir)}/robot_daily_runs"
    completed_days = (
        list_stored_partitions(spark, path, "trading_day")[:-1] if resume else []
    )
    trades = days.scan_ledger(spark, data_dir).filter(
        is_robot_trade(pattern, case_sensitive)
    )
    flows = read_flows(spark, data_dir, account_type).filter(
        days.contains("completion_time")
    )
    activity = robots.aggregate_activity_by_day(
        trades.filter(outside_days("close_time", completed_days)),
        flows.filter(outside_days("completion_time", completed_days)),
    )
    return days.replace(activity, path, keep=frozenset(completed_days))


def late_trade_restatement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: DayRange = DayRange(),
    pattern: str = TRACKED_ROBOT,
    wait_hours: int = 1,
    case_sensitive: bool = False,
) -> DataFrame:
    """Restate published daily robot totals for late-arriving trades and return the changed rows.

    Days missing from ``robot_day_totals`` are first backfilled with their totals as of
    ``wait_hours`` after day end. Then only the partitions missing late trades are overwritten.
    """
    path = f"{resolve_output_dir(spark, output_dir)}/robot_day_totals"
    trades = days.scan_ledger(spark, data_dir).filter(
        is_robot_trade(pattern, case_sensitive)
    )
    comparison = materialize(
        robots.compare_published_and_final_totals(trades, wait_hours)
    )
    restated = comparison.filter(F.col("trade_count") > F.col("published_trades"))

    columns = ["trading_day", "login", "total_lots", "total_profit", "trade_count"]
    published = comparison.filter(F.col("published_trades") > 0).select(
        "trading_day", "login", "published_lots", "published_profit", "published_trades"
    )
    existing_days = frozenset(list_stored_partitions(spark, path, "trading_day"))
    stored_totals = days.replace(published.toDF(*columns), path, keep=existing_days)

    stale_days = collect_partition_values(
        restated.join(stored_totals, columns, "left_anti"), "trading_day"
    )
    if stale_days:
        corrected_totals = comparison.select(*columns).filter(
            F.col("trading_day").isin(stale_days)
        )
        write_partitions(corrected_totals, path, "trading_day")
    return restated


def robot_family_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activity by robot family (comment prefix) to show which cost the broker most."""
    ledger = read_table(spark, data_dir, "trade_ledger")
    return robots.aggregate_activity_by_family(ledger, read_flows(spark, data_dir))


def ea_weekly_retention(
    spark: SparkSession,
    data_dir: str,
    pattern: str = TRACKED_ROBOT,
    case_sensitive: bool = False,
) -> DataFrame:
    """Compute weekly retention of the robot's users, in cohorts by week of first use."""
    return compute_weekly_retention(
        _read_robot_trades(spark, data_dir, pattern, case_sensitive)
    )


def ea_adoption_effect(
    spark: SparkSession,
    data_dir: str,
    pattern: str = TRACKED_ROBOT,
    days: int = 7,
    case_sensitive: bool = False,
) -> DataFrame:
    """Compare each account's trading and deposits before and after it first used the robot.

    Trades are deduplicated by ticket, and duplicate deposits are dropped.
    """
    deposits = filter_completed_flows(
        read_table(spark, data_dir, "deposits"), "deposit"
    ).distinct()
    is_robot = is_robot_trade(pattern, case_sensitive)
    return measure_adoption_effect(
        read_current_trades(spark, data_dir), deposits, is_robot, days
    )


def ea_lot_doubling_runs(
    spark: SparkSession,
    data_dir: str,
    pattern: str = TRACKED_ROBOT,
    min_trades: int = 3,
    case_sensitive: bool = False,
) -> DataFrame:
    """Find the robot's martingale runs (repeated lot doubling) in trades deduplicated by ticket."""
    trades = read_current_trades(spark, data_dir).filter(
        is_robot_trade(pattern, case_sensitive)
    )
    return find_martingale_runs(trades, min_trades)

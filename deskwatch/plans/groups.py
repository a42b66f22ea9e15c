"""Account group reporting jobs, used to decide group reassignments.

``pattern`` is a LIKE pattern for the account group, which ignores case unless ``case_sensitive``.
"""

from pyspark.sql import DataFrame, SparkSession

from deskwatch.functions.clock import TimestampLike
from deskwatch.operators import groups
from deskwatch.plans.inputs import read_current_trades
from deskwatch.scratch import resolve_output_dir
from deskwatch.settings import GROUP_PATTERN, RECENT_END, RECENT_START
from deskwatch.sinks.reports import write_report_table
from deskwatch.sources.tables import read_tables


def _read_accounts_and_trades(
    spark: SparkSession,
    data_dir: str,
    pattern: str | None,
    case_sensitive: bool = False,
) -> tuple[DataFrame, DataFrame]:
    accounts, trades = read_tables(spark, data_dir, "accounts", "platform_trades")
    return groups.filter_enabled_accounts(accounts, pattern, case_sensitive), trades


def group_pnl_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pattern: str = GROUP_PATTERN,
    recent_start: TimestampLike = RECENT_START,
    recent_end: TimestampLike = RECENT_END,
    case_sensitive: bool = False,
) -> DataFrame:
    """Report lifetime and recent profit for every enabled account in a group.

    Includes accounts with no trades. Writes ``group_pnl``, sorted by login.
    """
    accounts, trades = _read_accounts_and_trades(
        spark, data_dir, pattern, case_sensitive
    )
    pnl = groups.aggregate_account_pnl(trades, recent_start, recent_end)
    report = groups.zero_fill_accounts(pnl, accounts).drop("account_group", "trades")
    path = f"{resolve_output_dir(spark, output_dir)}/group_pnl"
    return write_report_table(report.orderBy("login"), path)


def group_trades(
    spark: SparkSession,
    data_dir: str,
    pattern: str = GROUP_PATTERN,
    case_sensitive: bool = False,
) -> DataFrame:
    """List the orders underlying a group's PnL report, for reconciliation."""
    accounts, trades = _read_accounts_and_trades(
        spark, data_dir, pattern, case_sensitive
    )
    return groups.filter_account_orders(trades, accounts)


def inactive_accounts(
    spark: SparkSession,
    data_dir: str,
    pattern: str = GROUP_PATTERN,
    case_sensitive: bool = False,
) -> DataFrame:
    """List the enabled accounts of a group that have never traded, with their balance entries."""
    return groups.find_accounts_without_orders(
        *_read_accounts_and_trades(spark, data_dir, pattern, case_sensitive)
    )


def group_pnl_rollup(
    spark: SparkSession,
    data_dir: str,
    recent_start: TimestampLike = RECENT_START,
    recent_end: TimestampLike = RECENT_END,
) -> DataFrame:
    """Roll up profit across all groups, with subtotals by group suffix and a grand total."""
    accounts, trades = _read_accounts_and_trades(spark, data_dir, None)
    pnl = groups.aggregate_account_pnl(trades, recent_start, recent_end)
    return groups.roll_up_groups(groups.zero_fill_accounts(pnl, accounts))


def group_weekly_pnl(
    spark: SparkSession,
    data_dir: str,
    pattern: str = GROUP_PATTERN,
    case_sensitive: bool = False,
) -> DataFrame:
    """Report the weekly and cumulative profit of a group's accounts."""
    accounts, trades = _read_accounts_and_trades(
        spark, data_dir, pattern, case_sensitive
    )
    return groups.aggregate_weekly_pnl(trades, accounts)


def business_group_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each account's business group history (SCD Type 2) from the ledger."""
    return groups.build_business_group_periods(read_current_trades(spark, data_dir))

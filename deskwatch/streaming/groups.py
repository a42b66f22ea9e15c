"""Streaming job that updates the group PnL report from incoming platform trades."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deskwatch.functions.clock import TimestampLike
from deskwatch.operators.groups import (
    aggregate_account_pnl,
    filter_enabled_accounts,
    zero_fill_accounts,
)
from deskwatch.operators.skew import broadcast_if_small
from deskwatch.settings import GROUP_PATTERN, RECENT_END, RECENT_START
from deskwatch.sinks.versions import VersionedTable
from deskwatch.sources.tables import read_table
from deskwatch.streaming.runtime import LiveTable, TriggerOptions, read_parquet_stream

_BYTES_PER_MEMBER = 48
_REPORT_SCHEMA = """
    login bigint, trades bigint, total_lot decimal(28,4), total_profit decimal(28,2),
    total_swaps decimal(28,2), net_profit decimal(28,2), recent_week_net_profit decimal(28,2)
"""


def _table(output_dir: str) -> VersionedTable:
    return VersionedTable(
        f"{output_dir}/live_group_pnl", ["login"], StructType.fromDDL(_REPORT_SCHEMA)
    )


def read_live_group_pnl(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest version of the report maintained by ``group_pnl_stream``."""
    return _table(output_dir).read(spark)


def group_pnl_stream(
    spark: SparkSession,
    trades_dir: str,
    data_dir: str,
    output_dir: str,
    pattern: str = GROUP_PATTERN,
    recent_start: TimestampLike = RECENT_START,
    recent_end: TimestampLike = RECENT_END,
    pace: TriggerOptions = TriggerOptions(),
    case_sensitive: bool = False,
) -> LiveTable:
    """Incrementally update a group's PnL report in ``live_group_pnl`` without rereading history.

    The state holds one row of totals per member account. Each micro-batch writes cumulative totals
    only for the accounts that traded. Accounts are read from ``data_dir`` and initialized to zero;
    if accounts move between groups, restart with a new output directory.
    """
    table = _table(output_dir)
    accounts = read_table(spark, data_dir, "accounts")
    members = filter_enabled_accounts(accounts, pattern, case_sensitive).select("login")
    table.add_missing(zero_fill_accounts(table.read(spark).limit(0), members))

    group_trades = read_parquet_stream(spark, trades_dir, "platform_trades", pace).join(
        broadcast_if_small(members, F.lit(_BYTES_PER_MEMBER)), "login", "left_semi"
    )
    writer = aggregate_account_pnl(
        group_trades, recent_start, recent_end
    ).writeStream.outputMode("update")
    query = pace.start(writer.foreachBatch(table.write), table.path)
    return LiveTable(query, lambda: table.read(spark))

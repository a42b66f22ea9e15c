"""Input readers shared across jobs."""

from pyspark.sql import DataFrame, SparkSession

from deskwatch.operators.cash import union_cash_flows
from deskwatch.operators.ledger import get_current_trades
from deskwatch.settings import TRADING_ACCOUNT
from deskwatch.sources.tables import read_table, read_tables


def read_current_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest version of each ticket in the ledger."""
    return get_current_trades(read_table(spark, data_dir, "trade_ledger"))


def read_flows(
    spark: SparkSession, data_dir: str, account_type: int = TRADING_ACCOUNT
) -> DataFrame:
    """Read completed deposits and withdrawals, including duplicate rows."""
    return union_cash_flows(
        *read_tables(spark, data_dir, "deposits", "withdrawals"), account_type
    )


def read_distinct_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate completed deposits and withdrawals for trading accounts."""
    return read_flows(spark, data_dir).distinct()

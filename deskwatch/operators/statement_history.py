"""Deduplicated trade history per account, built from overlapping and reissued statements."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRADE_KEY = ("platform", "login", "ticket")
_DETAIL_COLUMNS = ("symbol", "type", "open_time", "close_time", "volume", "profit")


def _latest_values(columns: Sequence[str]) -> Column:
    recency_key = F.struct("issued_at", "statement_id", "row_idx")
    return F.max_by(F.struct(*columns), recency_key).alias("latest")


def deduplicate_statement_trades(trades: DataFrame) -> DataFrame:
    """Keep the last occurrence of each trade within each statement.

    This is idempotent, even if the output rows are duplicated before it is reapplied.
    """
    return (
        trades.groupBy(*TRADE_KEY, "statement_id")
        .agg(_latest_values(["issued_at", "row_idx", *_DETAIL_COLUMNS]))
        .select(*TRADE_KEY, "statement_id", "latest.*")
    )


def build_trade_history(statement_trades: DataFrame) -> DataFrame:
    """Return each trade from its latest statement, with the number of statements containing it."""
    return (
        statement_trades.groupBy(*TRADE_KEY)
        .agg(
            _latest_values(["statement_id", *_DETAIL_COLUMNS]),
            F.count("*").alias("statements"),
        )
        .select(*TRADE_KEY, "latest.*", "statements")
    )

"""Day-over-day changes in the client snapshots."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskwatch.schemas import LOTS_TOTAL, MONEY_TOTAL


def compute_daily_changes(snapshot: DataFrame) -> DataFrame:
    """Compute totals per account, server and date, and deltas from the account's prior snapshot."""
    account_window = Window.partitionBy("sid", "login").orderBy("snapshot_date")

    def diff_from_previous(name: str) -> Column:
        return F.col(name) - F.lag(name).over(account_window)

    return (
        snapshot.filter(F.col("login").isNotNull())
        .distinct()
        .groupBy("snapshot_date", "sid", "login")
        .agg(
            F.sum("volume_lots").alias("volume_lots"),
            F.sum("net_profit").alias("net_profit"),
        )
        .withColumns(
            {
                "previous_date": F.lag("snapshot_date").over(account_window),
                "lots_change": diff_from_previous("volume_lots").cast(LOTS_TOTAL),
                "profit_change": diff_from_previous("net_profit").cast(MONEY_TOTAL),
            }
        )
    )

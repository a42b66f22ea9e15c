"""Profit and win rate by trade hold time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskwatch.functions.amounts import row_fraction, sum_lots, sum_money
from deskwatch.scratch import materialize

# Inclusive lower bound of each hold-time band, in seconds.
HOLD_BANDS = {
    "under_1m": 0,
    "under_2m": 60,
    "to_3m": 120,
    "under_1h": 181,
    "longer": 3600,
}

# A profit bucket of this width has at most 10,000 distinct values.
_PROFIT_BUCKET_WIDTH = 100


def hold_band() -> Column:
    """Return the band for a trade's stored hold time, or ``unknown`` if it is null or negative."""
    band_cases = (
        F.when(F.col("ticket_time") >= min_seconds, name)
        for name, min_seconds in HOLD_BANDS.items()
    )
    return F.coalesce(*reversed(list(band_cases)), F.lit("unknown"))


def _median_profits(trades: DataFrame, key: str) -> DataFrame:
    """Compute the exact lower median of ``profit_usd`` per key.

    Spark's ``percentile`` collects a group's values in one task. Instead, a histogram locates the
    bucket containing the median, and only that bucket's distinct values are sorted.
    """
    profits = trades.dropna(subset=["profit_usd"]).withColumn(
        "range", F.floor(F.col("profit_usd") / _PROFIT_BUCKET_WIDTH)
    )
    window = Window.partitionBy(key)
    median_rank = F.shiftright(F.sum("count").over(window) + 1, 1)
    preceding_count = F.sum("count").over(window.orderBy("range")) - F.col("count")
    median_buckets = (
        profits.groupBy(key, "range")
        .count()
        .withColumn("position", median_rank - preceding_count)
        .filter(F.col("position").between(1, F.col("count")))
        .drop("count")
    )
    return (
        profits.groupBy(key, "range", "profit_usd")
        .count()
        .join(median_buckets, [key, "range"])
        .withColumn("reached", F.sum("count").over(window.orderBy("profit_usd")))
        .filter(F.col("reached") >= F.col("position"))
        .groupBy(key)
        .agg(F.min("profit_usd").alias("median_profit"))
    )


def profile_hold_times(trades: DataFrame) -> DataFrame:
    """Compute totals, win rate, median profit and share of symbol trades per symbol and band."""
    # Wrapping the key in a struct makes the join null-safe for symbol.
    group_key = F.struct("symbol", hold_band().alias("band")).alias("cell")
    banded_trades = materialize(
        trades.select(group_key, "login", "std_lots", "profit_usd")
    )
    trade_share = F.col("trades") / F.sum("trades").over(Window.partitionBy("symbol"))
    return (
        banded_trades.groupBy("cell")
        .agg(
            F.count("*").alias("trades"),
            F.count_distinct("login").alias("accounts"),
            sum_lots("std_lots").alias("total_lots"),
            sum_money("profit_usd").alias("total_profit"),
            row_fraction(F.col("profit_usd") > 0).alias("win_rate"),
        )
        .join(_median_profits(banded_trades, "cell"), "cell", "left")
        .select("cell.*", "*")
        .drop("cell")
        .withColumn("trade_share", trade_share)
    )

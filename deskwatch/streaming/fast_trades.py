"""Streaming jobs that aggregate fast trades."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskwatch.operators.leaderboards import FAST_KEY, summarize_daily_fast_trades
from deskwatch.operators.ledger import close_time_bounds, is_fast_trade, trade_totals
from deskwatch.session import session_settings
from deskwatch.settings import FastTradeBands
from deskwatch.sinks.reports import read_stored
from deskwatch.streaming.runtime import (
    LiveTable,
    TriggerOptions,
    merge_running_totals,
    append_stream,
    as_event_time,
    read_parquet_stream,
)

# Merge session windows within each partition first to reduce shuffle volume for busy accounts.
_MERGE_BEFORE_SHUFFLE = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def _add_totals(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    measures = ("trade_count", "total_lots", "total_profit_usd")
    sums = (
        F.sum(name).cast(arrived.schema[name].dataType).alias(name) for name in measures
    )
    return stored.unionByName(arrived).groupBy("trading_day", *FAST_KEY).agg(*sums)


def fast_trading_day_stream(
    spark: SparkSession,
    ledger_dir: str,
    output_dir: str,
    bands: FastTradeBands = FastTradeBands(),
    pace: TriggerOptions = TriggerOptions(),
) -> LiveTable:
    """Maintain the daily totals for the fast-trade leaderboards in ``fast_day_totals``.

    Late rows always update their trading day, and only the affected day partitions are rewritten.
    """
    path = f"{output_dir}/fast_day_totals"
    ledger = read_parquet_stream(spark, ledger_dir, "trade_ledger", pace).filter(
        is_fast_trade(bands)
    )
    fast_trades = ledger.select(
        *FAST_KEY, "close_time", "std_lots", "ticket_time", "profit_usd"
    )

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        merge_running_totals(
            summarize_daily_fast_trades(batch, bands),
            path,
            "trading_day",
            batch_id,
            _add_totals,
        )

    query = pace.start(fast_trades.writeStream.foreachBatch(merge_batch), path)
    return LiveTable(
        query,
        lambda: read_stored(
            spark, path, summarize_daily_fast_trades(fast_trades).schema
        ),
    )


def fast_burst_stream(
    spark: SparkSession,
    ledger_dir: str,
    output_dir: str,
    gap_seconds: int = 180,
    min_trades: int = 3,
    lateness: str = "1 hour",
    bands: FastTradeBands = FastTradeBands(),
    pace: TriggerOptions = TriggerOptions(),
) -> LiveTable:
    """Detect bursts of consecutive fast trades per account and append them to ``fast_bursts``.

    A burst is a session window in which each trade closes at most ``gap_seconds`` after the
    previous one. It is emitted once, when the watermark (delayed by ``lateness``) passes its last
    trade plus the gap.
    """
    bursts = (
        read_parquet_stream(spark, ledger_dir, "trade_ledger", pace)
        .dropna(subset=["login", "close_time"])
        .filter(is_fast_trade(bands))
        .withColumn("closed_at", as_event_time("close_time"))
        .withWatermark("closed_at", lateness)
        .groupBy("login", F.session_window("closed_at", f"{gap_seconds} seconds"))
        .agg(*close_time_bounds(), *trade_totals("std_lots"))
        .filter(F.col("trade_count") >= min_trades)
        .select(
            "login",
            "first_close",
            "last_close",
            "trade_count",
            "total_lots",
            "total_profit",
        )
    )
    with session_settings(spark, _MERGE_BEFORE_SHUFFLE):
        return append_stream(bursts, f"{output_dir}/fast_bursts", pace)

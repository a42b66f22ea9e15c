"""Drawdown, peak position and exposure metrics.

Per-account metrics use a two-stage aggregation so that a high-volume account is never processed by
a single task. Each account-day, at most one row per second, is reduced to a summary of its running
totals; the daily summaries are then combined in order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from deskwatch.functions.amounts import lots_or_zero, money_or_zero, sum_lots, sum_money
from deskwatch.functions.clock import DAY, HOUR, to_epoch_seconds, from_epoch_seconds
from deskwatch.settings import LEDGER_BUY, LEDGER_SELL


def _intraday_running_sums(deltas: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the per-second deltas in ``columns`` with running sums per login and ``day``."""
    deltas_with_day = deltas.withColumn("day", F.floor(F.col("second") / DAY))
    return deltas_with_day.withColumns(
        {name: F.sum(name).over(_intraday_window()) for name in columns}
    )


def _intraday_window() -> WindowSpec:
    window = Window.partitionBy("login", "day").orderBy("second")
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _over_earlier_days(aggregate: Column) -> Column:
    prior_days_window = (
        Window.partitionBy("login")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(aggregate.over(prior_days_window), F.lit(0))


def _peak_sort_key(value: Column, second: Column) -> Column:
    """Build a sort key whose maximum is the earliest occurrence of the highest value."""
    return F.struct(value.alias("value"), (-second).alias("earliness"))


def _peak_time(peak_key: Column) -> Column:
    return from_epoch_seconds(-peak_key["earliness"])


def compute_max_drawdown(trades: DataFrame) -> DataFrame:
    """Compute each login's maximum drawdown of realised profit, using an initial peak of 0."""
    deltas = (
        trades.dropna(subset=["login", "close_time"])
        .groupBy("login", to_epoch_seconds(F.col("close_time")).alias("second"))
        .agg(F.count("*").alias("trades"), sum_money("profit_usd").alias("profit"))
    )
    profit, second = F.col("profit"), F.col("second")
    daily_summary = (
        _intraday_running_sums(deltas, ["profit"])
        .withColumn("fall", F.max(profit).over(_intraday_window()) - profit)
        .groupBy("login", "day")
        .agg(
            F.sum("trades").alias("trades"),
            F.max_by(profit, second).alias("result"),
            F.max(profit).alias("high"),
            F.max(_peak_sort_key(-profit, second)).alias("dip"),
            F.max(_peak_sort_key(F.col("fall"), second)).alias("fall"),
        )
        .withColumn("opening", _over_earlier_days(F.sum("result")))
        .withColumn("peak", F.greatest(F.col("opening") + F.col("high"), F.lit(0)))
        .withColumn("behind", _over_earlier_days(F.max("peak")) - F.col("opening"))
    )
    # A day's maximum drawdown is measured from either an intraday peak or a prior day's peak.
    trough = F.col("dip")
    max_drawdown = F.max(
        F.greatest("fall", trough.withField("value", trough["value"] + F.col("behind")))
    )
    return daily_summary.groupBy("login").agg(
        F.sum("trades").alias("trades"),
        sum_money("result").alias("total_profit"),
        money_or_zero(F.max("peak")).alias("peak_profit"),
        money_or_zero(max_drawdown["value"]).alias("max_drawdown"),
        F.when(max_drawdown["value"] > 0, _peak_time(max_drawdown)).alias(
            "trough_time"
        ),
    )


def _to_position_events(trades: DataFrame) -> DataFrame:
    """Explode each trade with a positive hold time into open (``sign`` 1) and close (-1) events."""
    is_open_event = F.col("sign") == 1
    event_time = F.when(is_open_event, F.col("open_time")).otherwise(
        F.col("close_time")
    )
    event_columns = {
        "second": to_epoch_seconds(event_time),
        "std_lots": F.when(is_open_event, F.col("std_lots")).otherwise(
            -F.col("std_lots")
        ),
    }
    held_trades = trades.filter(F.col("open_time") < F.col("close_time"))
    return held_trades.withColumn("sign", F.explode(F.lit([1, -1]))).withColumns(
        event_columns
    )


def compute_peak_positions(trades: DataFrame) -> DataFrame:
    """Compute each login's peak concurrently open standard lots and trade count."""
    deltas = (
        _to_position_events(
            trades.filter(F.col("login").isNotNull() & (F.col("std_lots") > 0))
        )
        .groupBy("login", "second")
        .agg(F.sum("std_lots").alias("lots"), F.sum("sign").alias("trades"))
    )
    daily_peak = F.col("top_lots")
    opening_lots = _over_earlier_days(F.sum("lots"))
    daily_summary = (
        _intraday_running_sums(deltas, ["lots", "trades"])
        .groupBy("login", "day")
        .agg(
            F.max_by("lots", "second").alias("lots"),
            F.max_by("trades", "second").alias("trades"),
            F.max(_peak_sort_key(F.col("lots"), F.col("second"))).alias("top_lots"),
            F.max("trades").alias("top_trades"),
        )
        .withColumns(
            {
                "top_lots": daily_peak.withField(
                    "value", daily_peak["value"] + opening_lots
                ),
                "top_trades": F.col("top_trades") + _over_earlier_days(F.sum("trades")),
            }
        )
    )
    return daily_summary.groupBy("login").agg(
        lots_or_zero(F.max(daily_peak)["value"]).alias("peak_lots"),
        _peak_time(F.max(daily_peak)).alias("peak_time"),
        F.max("top_trades").alias("peak_trades"),
    )


def compute_hourly_exposure(trades: DataFrame) -> DataFrame:
    """Compute open trades and long, short and net lots per symbol at each hour with open trades.

    A trade is added at the first full hour at or after its open and subtracted at the first one at
    or after its close. Hours are forward-filled after aggregation, so long holds add no per-trade
    cost.
    """
    cmd, hour = F.col("cmd"), F.col("hour")
    valid_trades = trades.dropna(subset=["symbol", "std_lots"]).filter(
        cmd.isin(LEDGER_BUY, LEDGER_SELL)
    )
    window = Window.partitionBy("symbol").orderBy(hour)
    running_totals = {
        name: F.sum(name).over(window)
        for name in ("open_trades", "long_lots", "short_lots")
    }
    return (
        _to_position_events(valid_trades)
        .groupBy("symbol", F.ceil(F.col("second") / HOUR).alias("hour"))
        .agg(
            F.sum("sign").alias("open_trades"),
            sum_lots("std_lots", cmd == LEDGER_BUY).alias("long_lots"),
            sum_lots("std_lots", cmd == LEDGER_SELL).alias("short_lots"),
        )
        .withColumns(running_totals | {"until": F.lead(hour).over(window) - 1})
        .filter(F.col("open_trades") > 0)
        .withColumn("hour", F.explode(F.sequence(hour, "until")))
        .select(
            "symbol",
            from_epoch_seconds(hour * HOUR).alias("at_hour"),
            "open_trades",
            lots_or_zero("long_lots").alias("long_lots"),
            lots_or_zero("short_lots").alias("short_lots"),
            lots_or_zero(F.col("long_lots") - F.col("short_lots")).alias("net_lots"),
        )
    )

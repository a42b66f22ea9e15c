"""Trading robot adoption, retention and position sizing analysis."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskwatch.functions.amounts import money_or_zero, sum_counts, sum_lots, sum_money
from deskwatch.functions.clock import DAY, seconds_interval, week_start
from deskwatch.operators.ledger import with_trading_day
from deskwatch.operators.ordered import find_runs
from deskwatch.operators.skew import with_group_values
from deskwatch.scratch import materialize


def compute_weekly_retention(trades: DataFrame) -> DataFrame:
    """Compute weekly account retention, with cohorts defined by first trading week."""
    active_weeks = (
        with_trading_day(trades.filter(F.col("login").isNotNull()))
        .select("login", week_start(F.col("trading_day")).alias("week"))
        .distinct()
    )
    weeks_since = (F.datediff("week", "first_week") / 7).cast("int")
    # Every cohort member is active in week 0, so the maximum active count is the cohort size.
    cohort_size = F.max("active_accounts").over(Window.partitionBy("first_week"))
    return (
        active_weeks.withColumn(
            "first_week", F.min("week").over(Window.partitionBy("login"))
        )
        .groupBy("first_week", weeks_since.alias("weeks_since"))
        .agg(F.count("*").alias("active_accounts"))
        .withColumn("cohort_accounts", cohort_size)
        .withColumn("retention", F.col("active_accounts") / F.col("cohort_accounts"))
    )


def measure_adoption_effect(
    trades: DataFrame, deposits: DataFrame, is_robot_trade: Column, window_days: int
) -> DataFrame:
    """Compare each user's trading and deposits in the ``window_days`` before and after adoption.

    Adoption is the first robot trade, which counts towards the "after" period. Activity is
    pre-aggregated per second to bound the number of rows per account and day.
    """
    trade_events = trades.select(
        "login",
        F.col("close_time").alias("at"),
        F.lit(1).alias("trades"),
        F.col("std_lots").alias("lots"),
        F.col("profit_usd").alias("profit"),
        is_robot_trade.alias("by_robot"),
    )
    deposit_events = deposits.select(
        "login",
        F.col("completion_time").alias("at"),
        F.col("usd_amount").alias("deposit"),
    )
    measures = {
        "trades": sum_counts,
        "lots": sum_lots,
        "profit": sum_money,
        "deposit": sum_money,
    }
    activity_by_second = materialize(
        trade_events.unionByName(deposit_events, allowMissingColumns=True)
        .dropna(subset=["login", "at"])
        .groupBy("login", "at")
        .agg(
            F.bool_or("by_robot").alias("by_robot"),
            *(F.sum(m).alias(m) for m in measures),
        )
    )

    event_time = F.col("at")
    adopted_at = F.col("adopted_at")
    interval = seconds_interval(window_days * DAY)
    periods = {
        "before": (event_time >= adopted_at - interval) & (event_time < adopted_at),
        "after": (event_time >= adopted_at) & (event_time < adopted_at + interval),
    }
    adoption_agg = {"adopted_at": (F.min, F.when(F.col("by_robot"), event_time))}
    return (
        with_group_values(
            activity_by_second, ["login"], F.to_date(event_time), adoption_agg
        )
        .filter(adopted_at.isNotNull())
        .groupBy("login", "adopted_at")
        .agg(
            *(
                agg_fn(name, in_period).alias(f"{name}_{period}")
                for name, agg_fn in measures.items()
                for period, in_period in periods.items()
            )
        )
    )


def find_martingale_runs(
    trades: DataFrame, min_trades: int = 3, segments: int | None = None
) -> DataFrame:
    """Find runs of consecutive trades per account and symbol where each doubles the lot size."""
    valid_trades = trades.dropna(subset=["login", "symbol", "open_time"]).filter(
        F.col("lots") > 0
    )
    runs = find_runs(
        valid_trades,
        keys=["login", "symbol"],
        order=["open_time", "ticket"],
        value="lots",
        continues=lambda previous, current: current == previous * 2,
        sums=["profit_usd"],
        segments=segments,
    )
    return runs.filter(F.col("length") >= min_trades).select(
        F.col("ticket").alias("first_ticket"),
        "login",
        "symbol",
        F.col("open_time").alias("started_at"),
        F.col("length").alias("trades"),
        F.col("first_value").alias("first_lots"),
        F.col("last_value").alias("last_lots"),
        money_or_zero("profit_usd").alias("total_profit"),
    )

"""Anomaly scoring of daily account activity, independent of the rule-based checks.

Each day is compared with the same account's other days. This leave-one-out baseline is shrunk
toward the global one, so accounts with little or no history can still be scored.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskwatch.functions.amounts import sum_lots, sum_money
from deskwatch.functions.clock import trading_day
from deskwatch.models.features import signed_log
from deskwatch.operators.cash import CASH_TOTALS, cash_flow_totals
from deskwatch.operators.ledger import is_fast_trade, with_trading_day
from deskwatch.operators.ordered import with_running_totals
from deskwatch.scratch import materialize

SIGNALS = ("trades", "fast_trades", "total_lots", "total_profit", *CASH_TOTALS)

# Weight of the global prior, in days of an account's own history.
_PRIOR_DAYS = 5
_BUCKETS_PER_SCORE_UNIT = 256


def aggregate_daily_signals(trades: DataFrame, flows: DataFrame) -> DataFrame:
    """Aggregate ``SIGNALS`` for each login and trading day with trades or cash flows.

    Rows are shuffled by account-day first; otherwise map-side aggregation would hold a wide buffer
    in memory for nearly every row. Rebalancing on a hash of the keys, rather than on the keys
    themselves, lets Spark split oversized partitions.
    """
    day = trading_day("completion_time").alias("trading_day")
    # Materialize first: inside the union, the smaller side would get only one or two tasks.
    dated_flows = materialize(flows.select("login", day, "flow", "usd_amount"))
    return (
        with_trading_day(trades)
        .unionByName(dated_flows, allowMissingColumns=True)
        .filter(F.col("login").isNotNull())
        .withColumn("_account_day", F.hash("login", "trading_day"))
        .hint("rebalance", "_account_day")
        .groupBy("login", "trading_day")
        .agg(
            F.count("ticket").alias("trades"),
            F.count_if(is_fast_trade()).alias("fast_trades"),
            sum_lots("std_lots").alias("total_lots"),
            sum_money("profit_usd").alias("total_profit"),
            *cash_flow_totals(),
        )
    )


def _z_score(
    signal: str, global_mean: float | None, global_var: float | None
) -> Column:
    """Return the z-score of a log-scaled signal against the account's leave-one-out baseline."""
    window = Window.partitionBy("login")
    centred = signed_log(signal) - F.lit(global_mean)
    weight = F.count("*").over(window) - 1 + _PRIOR_DAYS
    expected = (F.sum(centred).over(window) - centred) / weight
    sum_squares = (
        F.sum(centred**2).over(window) - centred**2 + F.lit(global_var) * _PRIOR_DAYS
    )
    stddev = F.sqrt(F.greatest(sum_squares / weight - expected**2, F.lit(1e-12)))
    return (centred - expected) / stddev


def score_account_days(account_days: DataFrame) -> DataFrame:
    """Add ``score``, the L2 norm of the z-scores, and the most extreme signal with its z-score."""
    account_days = materialize(account_days)
    moment_aggs = (
        F.struct(F.avg(signed_log(s)), F.var_pop(signed_log(s))) for s in SIGNALS
    )
    moments = account_days.agg(*moment_aggs).first()
    z_scores = {f"_{s}": _z_score(s, *stats) for s, stats in zip(SIGNALS, moments)}
    top_signal = F.greatest(
        *(
            F.struct(
                F.abs(z).alias("size"),
                F.lit(signal).alias("name"),
                F.col(z).alias("signed"),
            )
            for signal, z in zip(SIGNALS, z_scores)
        )
    )
    return account_days.withColumns(z_scores).select(
        *account_days.columns,
        F.sqrt(sum(F.col(z) ** 2 for z in z_scores)).alias("score"),
        top_signal["name"].alias("main_signal"),
        top_signal["signed"].alias("main_deviation"),
    )


def rank_account_days(scored: DataFrame, threshold: float) -> DataFrame:
    """Add ``anomaly_rank`` per trading day, with ties broken by login, and the ``is_unusual`` flag.

    Rows are ranked within narrow score buckets, then offset by the row count of higher buckets.
    """
    rank_input = materialize(scored).withColumns(
        {
            "order": F.struct((-F.col("score")).alias("lack"), "login"),
            "days": F.lit(1).cast("long"),
        }
    )
    bucket = F.floor(-F.col("score") * _BUCKETS_PER_SCORE_UNIT)
    return with_running_totals(
        rank_input, ["trading_day"], "order", bucket, ["days"]
    ).select(
        "trading_day",
        F.col("running_days").alias("anomaly_rank"),
        *scored.drop("trading_day").columns,
        (F.col("score") >= threshold).alias("is_unusual"),
    )

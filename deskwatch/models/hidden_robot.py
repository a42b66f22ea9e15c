"""Detect a robot's trades from behavioural features when the order comment has been removed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskwatch.functions.clock import TimestampLike, timestamp_ntz_literal
from deskwatch.models.features import log_hold, log_lots
from deskwatch.models.logistic import holdout_split, fit_logistic_regression
from deskwatch.operators.ledger import has_comment
from deskwatch.operators.skew import find_hot_keys, salted_join
from deskwatch.scratch import materialize

_REG_PARAM = 0.001
# Pseudo-count that smooths each symbol's robot rate toward the global rate.
_PRIOR_TRADES = 20


def _trade_features() -> dict[str, Column]:
    """Build feature expressions. Squared terms let a linear model fit a robot's preset ranges."""
    hold, lots = F.col("log_hold"), F.col("log_lots")
    mean_hold = F.col("usual_hold")
    mean_lots = F.col("usual_lots")
    base_features = {
        "hold": hold,
        "size": lots,
        "account_hold": mean_hold,
        "account_size": mean_lots,
        "account_hold_spread": F.col("hold_spread"),
        "account_size_spread": F.col("lots_spread"),
    }
    squared_terms = {
        f"{name}_squared": expr * expr for name, expr in base_features.items()
    }
    deviations = {
        "hold_gap": F.abs(hold - mean_hold),
        "size_gap": F.abs(lots - mean_lots),
    }
    return base_features | squared_terms | deviations


def _symbol_log_odds(train_df: DataFrame) -> DataFrame:
    """Target-encode each symbol as its smoothed robot log-odds minus the global log-odds."""
    positives = F.count_if("is_robot")
    total = F.count("*")
    (prior,) = train_df.agg((positives + 1) / (total + 2)).first()
    odds = (positives + _PRIOR_TRADES * prior) / (
        total - positives + _PRIOR_TRADES * (1 - prior)
    )
    return train_df.groupBy("symbol").agg(
        F.log(odds * (1 - prior) / prior).alias("leaning")
    )


def score_trades(
    trades: DataFrame, is_robot: Column, holdout_start: TimestampLike
) -> DataFrame:
    """Score each closed trade with the probability that the robot placed it.

    The model is trained on commented trades closed before ``holdout_start``. It uses symbol, size,
    hold time and per-account statistics as features, but not the comment, login or ticket.
    """
    closed = materialize(
        trades.dropna(subset=["close_time"])
        .withColumn("is_robot", F.when(has_comment(), is_robot))
        .select(
            "ticket",
            "login",
            holdout_split(
                "is_robot", F.col("close_time") < timestamp_ntz_literal(holdout_start)
            ).alias("role"),
            "is_robot",
            "symbol",
            log_hold().alias("log_hold"),
            log_lots().alias("log_lots"),
        )
    )
    account_stats = closed.groupBy("login").agg(
        F.avg("log_hold").alias("usual_hold"),
        F.avg("log_lots").alias("usual_lots"),
        F.stddev("log_hold").alias("hold_spread"),
        F.stddev("log_lots").alias("lots_spread"),
    )
    is_train = F.col("role") == "train"
    encoded = salted_join(
        closed, _symbol_log_odds(closed.filter(is_train)), "symbol", "left"
    )
    hot_logins = find_hot_keys(closed, "login")
    enriched = materialize(
        salted_join(encoded, account_stats, "login", "left", hot_logins)
    )
    features = _trade_features() | {"symbol_leaning": F.coalesce("leaning", F.lit(0.0))}
    features_df = enriched.withColumns(features)
    probability = fit_logistic_regression(
        features_df.filter(is_train), "is_robot", list(features), _REG_PARAM
    )
    return features_df.select(
        "ticket", "login", "role", "is_robot", probability.alias("score")
    )

"""Abuse scoring to prioritize accounts for compliance review, trained on past review decisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskwatch.functions.amounts import row_fraction, sum_money
from deskwatch.functions.clock import TimestampLike, timestamp_ntz_literal
from deskwatch.models.features import log_hold, log_lots, signed_log
from deskwatch.models.logistic import holdout_split, fit_logistic_regression
from deskwatch.operators.ledger import is_fast_trade, is_robot_trade
from deskwatch.operators.ledger_scalping import flag_account_trades
from deskwatch.scratch import materialize

# Labels are scarce and noisy, so use strong regularization.
_REG_PARAM = 0.1


def build_account_features(trades: DataFrame) -> DataFrame:
    """Aggregate trading features per login: speed, size, profitability and tracked robot usage."""
    is_short = F.col("is_short")
    is_win = F.col("profit") > 0
    return (
        flag_account_trades(trades)
        .groupBy("login")
        .agg(
            F.log(F.count("*")).alias("log_trades"),
            row_fraction(is_short).alias("short_share"),
            row_fraction(F.col("is_scalping")).alias("scalp_share"),
            row_fraction(is_fast_trade()).alias("fast_share"),
            row_fraction(is_short & is_win).alias("short_win_share"),
            row_fraction(is_robot_trade()).alias("robot_share"),
            ((F.count_if(is_win) + 2) / (F.count("*") + 4)).alias("smoothed_win_rate"),
            F.avg(log_hold()).alias("log_hold"),
            F.avg(log_lots()).alias("log_lots"),
            signed_log(sum_money("profit", is_short)).alias("log_short_profit"),
            F.log1p(F.count_if("is_1m_big_win")).alias("log_big_wins"),
        )
    )


def score_accounts(
    accounts: DataFrame,
    decisions: DataFrame,
    trades: DataFrame,
    holdout_start: TimestampLike,
) -> DataFrame:
    """Return the abuse probability for every known login, treating those without trades as average.

    Only decisions made before ``holdout_start`` are used for training; later ones are held out for
    evaluation.
    """
    features = build_account_features(trades)
    split = holdout_split(
        "abusive", F.col("reviewed_at") < timestamp_ntz_literal(holdout_start)
    )
    dataset = materialize(
        accounts.select("login")
        .join(decisions, "login", "full")
        .join(features, "login", "left")
        .withColumn("role", split)
    )
    train_df = dataset.filter(F.col("role") == "train")
    probability = fit_logistic_regression(
        train_df, "abusive", features.drop("login").columns, _REG_PARAM
    )
    return dataset.select("login", "role", "abusive", probability.alias("score"))

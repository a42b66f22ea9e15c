"""Backtest the scalping rules against compliance decisions without look-ahead bias."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskwatch.functions.amounts import is_true
from deskwatch.operators.ledger_scalping import scan_accounts
from deskwatch.operators.skew import find_hot_keys, salted_join
from deskwatch.settings import ScalpingRules

_RULES = ("rule_a", "rule_b", "is_scalping")
_RULE_INPUT_COLUMNS = ("login", "symbol", "open_time", "close_time", "profit_usd")


def get_trades_as_of_review(ledger: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return a point-in-time snapshot of each reviewed login's trades as of ``reviewed_at``.

    A version is valid until the next record for its ticket, even if that record has another login.
    """
    replaced_at = F.lead("recorded_at").over(
        Window.partitionBy("ticket").orderBy("recorded_at")
    )
    versions = ledger.select("ticket", "recorded_at", *_RULE_INPUT_COLUMNS).distinct()
    reviewed_at = F.col("reviewed_at")
    return salted_join(
        versions.withColumn("replaced_at", replaced_at),
        decisions.select("login", "reviewed_at"),
        "login",
        hot=find_hot_keys(ledger, "login"),
    ).filter(
        (F.col("recorded_at") <= reviewed_at)
        & ~is_true(F.col("replaced_at") <= reviewed_at)
    )


def backtest_rules(
    ledger: DataFrame, decisions: DataFrame, rules: ScalpingRules
) -> DataFrame:
    """Compute each rule's confusion matrix, precision and recall against the decisions.

    Logins without trades count as not flagged.
    """
    labelled = decisions.dropna(subset="abusive")
    abusive = F.col("abusive")
    rule_results = scan_accounts(get_trades_as_of_review(ledger, labelled), rules)
    flags = rule_results.groupBy("login").agg(
        *(F.bool_or(rule).alias(rule) for rule in _RULES)
    )

    def compute_metrics(rule: str) -> Column:
        flagged = is_true(F.col(rule))
        true_positives = F.count_if(flagged & abusive)
        return F.struct(
            F.lit(rule).alias("rule_name"),
            true_positives.alias("true_positives"),
            F.count_if(flagged & ~abusive).alias("false_positives"),
            F.count_if(~flagged & abusive).alias("false_negatives"),
            F.count_if(~flagged & ~abusive).alias("true_negatives"),
            F.try_divide(true_positives, F.count_if(flagged)).alias("flag_precision"),
            F.try_divide(true_positives, F.count_if(abusive)).alias("flag_recall"),
        )

    metrics = F.array(*map(compute_metrics, _RULES)).alias("rules")
    return labelled.join(flags, "login", "left").agg(metrics).select(F.inline("rules"))

"""Scalping detection rules and the reports that apply them per statement and symbol.

"Short" has two meanings in the report columns: ``short_trades_*`` counts short-duration trades,
while the suffixes ``_short`` and ``_long`` refer to the sell side and the buy side.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskwatch.functions.amounts import (
    count_or_zero,
    is_true,
    money_or_zero,
    safe_ratio,
    ratio_meets_threshold,
    sum_lots,
    sum_money,
)
from deskwatch.operators.ranking import ranking_order, top_n
from deskwatch.settings import ScalpingRules

SYMBOL_KEY = ("statement_id", "symbol")

# Additive measures used to evaluate the scalping rules.
RULE_MEASURES = (
    "total_trades",
    "total_profit",
    "short_trades_2m",
    "trades_2m_profit",
    "big_wins",
)

SIDE_SHARE_COLUMNS = (
    "profit_long_percent",
    "profit_short_percent",
    "trades_long_percent",
    "trades_short_percent",
)


@dataclass(frozen=True)
class ReasonLabels:
    """Labels for the ``reason`` column. Override them to translate or reword a report."""

    share_rule: str
    big_win_rule: str

    @classmethod
    def describe(cls, rules: ScalpingRules) -> "ReasonLabels":
        """Build English labels from the configured thresholds."""
        count_pct, profit_pct, big_win = (
            f"{number.normalize():f}"
            for number in (
                rules.count_share * 100,
                rules.profit_share * 100,
                rules.big_win,
            )
        )
        return cls(
            f"hold < {rules.short_seconds}s & count share >= {count_pct}% & profit share >= {profit_pct}%",
            f"hold < {rules.scalp_seconds}s & single profit > {big_win}",
        )


def rule_measures(condition: Column | None = None, prefix: str = "") -> list[Column]:
    """Return ``RULE_MEASURES`` aggregates over flagged trades, filtered by ``condition`` if set."""
    is_included = F.lit(True) if condition is None else condition
    is_short = is_included & F.col("is_short")
    measures = (
        F.count_if(is_included),
        sum_money("profit", is_included),
        F.count_if(is_short),
        sum_money("profit", is_short),
        F.count_if(is_included & F.col("is_1m_big_win")),
    )
    return [
        measure.alias(prefix + name) for name, measure in zip(RULE_MEASURES, measures)
    ]


def share_rule(
    count_share: Column | Decimal, profit_share: Column | Decimal, prefix: str = ""
) -> Column:
    """Check whether short-duration trades meet both the count and profit share thresholds.

    Shares are signed, so a loss divided by a total loss is positive.
    """
    trades, profit, short_trades, short_profit = (
        F.col(prefix + n) for n in RULE_MEASURES[:4]
    )
    return (
        (short_trades > 0)
        & ratio_meets_threshold(short_trades, trades, count_share)
        & ratio_meets_threshold(short_profit, profit, profit_share)
    )


def meets_scalping_rules(rules: ScalpingRules, prefix: str = "") -> Column:
    """Check whether the ``rule_measures`` columns meet the share rule or include a big win."""
    meets_share_rule = share_rule(rules.count_share, rules.profit_share, prefix)
    return meets_share_rule | (F.col(f"{prefix}big_wins") > 0)


def _side_measures(sides: Mapping[str, Column]) -> list[Column]:
    return [
        *(F.count_if(cond).alias(f"trades_{side}") for side, cond in sides.items()),
        *(
            sum_money("profit", cond).alias(f"total_profit_{side}")
            for side, cond in sides.items()
        ),
        *(
            sum_lots("profit_volume", cond).alias(f"profit_volume_{s}")
            for s, cond in sides.items()
        ),
    ]


def measure_symbols(trades: DataFrame, keys: Sequence[str] = SYMBOL_KEY) -> DataFrame:
    """Aggregate prepared trades into 16 base measures: overall, short-duration and per side."""
    is_short = F.col("is_short")
    return trades.groupBy(*keys).agg(
        F.count("*").alias("total_trades"),
        F.sum("hold_seconds").alias("total_holding_seconds"),
        sum_money("profit").alias("total_profit"),
        F.count_if(is_short).alias("short_trades_2m"),
        F.count_if("is_scalping").alias("short_trades_1m"),
        sum_money("profit", is_short).alias("trades_2m_profit"),
        F.bool_or("is_1m_big_win").alias("has_1m_big_win"),
        sum_lots("volume").alias("total_lots"),
        sum_lots("volume", is_short).alias("trades_2m_lots"),
        sum_lots("profit_volume").alias("profitable_lots"),
        *_side_measures(
            {"long": F.col("type") == "buy", "short": F.col("type") == "sell"}
        ),
    )


def symbol_ratios(measures: DataFrame) -> DataFrame:
    """Add averages and shares. The ``*_percent`` columns hold fractions, not percentages.

    ``profit_per_lot`` is null when there are no lots. When total profit is 0, ``profit_2m_percent``
    is infinite with the sign of the short-duration profit, or 0 if that is also 0.
    """
    trades = F.col("total_trades")
    profit = F.col("total_profit")
    short_profit = F.col("trades_2m_profit")
    fallback = F.when(short_profit == 0, 0.0).otherwise(
        F.signum(short_profit) * float("inf")
    )
    return measures.withColumns(
        {
            "avg_holding_seconds": F.col("total_holding_seconds") / trades,
            "profit_per_lot": safe_ratio(profit, F.col("total_lots")),
            "trades_2m_percent": F.col("short_trades_2m") / trades,
            "profit_2m_percent": F.coalesce(safe_ratio(short_profit, profit), fallback),
        }
    )


def scalping_verdict(
    measures: DataFrame,
    rules: ScalpingRules = ScalpingRules(),
    labels: ReasonLabels | None = None,
) -> DataFrame:
    """Add ``is_scalping`` and ``reason``, which lists the triggered rules and may be empty."""
    labels = labels or ReasonLabels.describe(rules)
    meets_share_rule = share_rule(rules.count_share, rules.profit_share)
    has_big_win = F.col("has_1m_big_win")
    reasons = F.when(meets_share_rule, labels.share_rule), F.when(
        has_big_win, labels.big_win_rule
    )
    return measures.withColumns(
        {
            "is_scalping": meets_share_rule | has_big_win,
            "reason": F.concat_ws(" + ", *reasons),
        }
    )


def long_short_shares(measures: DataFrame) -> DataFrame:
    """Add each side's signed profit share (0 if total profit is 0) and trade count share."""
    trades = F.col("total_trades")
    profit = F.col("total_profit")
    shares = (
        F.coalesce(safe_ratio(F.col("total_profit_long"), profit), F.lit(0.0)),
        F.coalesce(safe_ratio(F.col("total_profit_short"), profit), F.lit(0.0)),
        F.col("trades_long") / trades,
        F.col("trades_short") / trades,
    )
    return measures.withColumns(dict(zip(SIDE_SHARE_COLUMNS, shares)))


def _suspicion_order() -> list[Column]:
    return ranking_order(
        ["is_scalping", "trades_2m_percent", "profit_2m_percent"], ["symbol"]
    )


def order_scalping_report(report: DataFrame) -> DataFrame:
    """Add ``report_rank`` and sort the symbols within each statement, most suspicious first."""
    statement_window = Window.partitionBy("statement_id").orderBy(*_suspicion_order())
    ranked = report.withColumn("report_rank", F.row_number().over(statement_window))
    return ranked.sortWithinPartitions("statement_id", "report_rank")


def build_scalping_report(
    trades: DataFrame,
    rules: ScalpingRules = ScalpingRules(),
    labels: ReasonLabels | None = None,
) -> DataFrame:
    """Compute measures, ratios, the scalping verdict and side shares per statement and symbol."""
    return (
        measure_symbols(trades, [*SYMBOL_KEY, "platform"])
        .transform(symbol_ratios)
        .transform(scalping_verdict, rules, labels)
        .transform(long_short_shares)
    )


def select_platform_report(report: DataFrame, platform: str) -> DataFrame:
    """Filter ``build_scalping_report`` output to one platform. Only MT4 keeps the side shares."""
    platform_report = report.filter(F.col("platform") == platform).drop("platform")
    return (
        platform_report
        if platform == "mt4"
        else platform_report.drop(*SIDE_SHARE_COLUMNS)
    )


def pick_top_symbols(
    report: DataFrame, n: int | None, by_abs_profit: bool = True
) -> DataFrame:
    """Return the top ``n`` symbols per statement, ranked by absolute profit or by suspicion."""
    abs_profit_order = ranking_order([F.abs("total_profit")], ["symbol"])
    order = abs_profit_order if by_abs_profit else _suspicion_order()
    return top_n(report, order, n, by=["statement_id"], rank="symbol_rank")


def summarize_cases(
    statements: DataFrame, trades: DataFrame, rules: ScalpingRules = ScalpingRules()
) -> DataFrame:
    """Add each statement's totals, flagged symbol count and flagged short-duration profit."""
    is_flagged = meets_scalping_rules(rules)
    cases = (
        trades.groupBy(*SYMBOL_KEY, "is_cent_account")
        .agg(*rule_measures())
        .groupBy("statement_id", "is_cent_account")
        .agg(
            F.sum("total_trades").alias("total_trades"),
            F.sum("total_profit").alias("total_profit"),
            F.count("*").alias("symbols"),
            F.count_if(is_flagged).alias("flagged_symbols"),
            sum_money("trades_2m_profit", is_flagged).alias("flagged_short_profit"),
            F.sum("big_wins").alias("big_wins"),
        )
    )
    return statements.join(cases, "statement_id", "left").withColumns(
        {"is_cent_account": is_true(F.col("is_cent_account"))}
        | {
            c: count_or_zero(c)
            for c in ("total_trades", "symbols", "flagged_symbols", "big_wins")
        }
        | {c: money_or_zero(c) for c in ("total_profit", "flagged_short_profit")}
    )


def compare_invalid_time_verdicts(
    trades: DataFrame, rules: ScalpingRules = ScalpingRules()
) -> DataFrame:
    """Compare verdicts with and without trades that have unparseable or reversed timestamps.

    Only symbols with such trades are returned.
    """
    has_valid_times = is_true(F.col("close_time") >= F.col("open_time"))
    return (
        trades.groupBy(*SYMBOL_KEY)
        .agg(*rule_measures(), *rule_measures(has_valid_times, "sound_"))
        .select(
            *SYMBOL_KEY,
            "total_trades",
            (F.col("total_trades") - F.col("sound_total_trades")).alias(
                "doubtful_trades"
            ),
            meets_scalping_rules(rules).alias("is_scalping"),
            meets_scalping_rules(rules, "sound_").alias("is_scalping_without"),
        )
        .filter(F.col("doubtful_trades") > 0)
    )

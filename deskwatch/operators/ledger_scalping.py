"""Apply the scalping rules directly to the ledger, without waiting for a statement."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskwatch.functions.amounts import sum_money
from deskwatch.operators.ledger import with_trading_day
from deskwatch.operators.scalping import (
    RULE_MEASURES,
    rule_measures,
    share_rule,
    meets_scalping_rules,
)
from deskwatch.operators.statement_trades import flag_big_wins, flag_short_trades
from deskwatch.settings import ScalpingRules


def flag_ledger_trades(
    trades: DataFrame, rules: ScalpingRules = ScalpingRules()
) -> DataFrame:
    """Add the short-trade and big-win flags to ledger trades. Ledger profit is never in cents."""
    return (
        trades.withColumns(
            {"profit": F.col("profit_usd"), "is_cent_account": F.lit(False)}
        )
        .transform(flag_short_trades, rules)
        .transform(flag_big_wins, rules)
    )


def flag_account_trades(
    trades: DataFrame, rules: ScalpingRules = ScalpingRules()
) -> DataFrame:
    """Apply ``flag_ledger_trades`` to trades with a non-null login."""
    return flag_ledger_trades(trades.filter(F.col("login").isNotNull()), rules)


def filter_ledger_big_wins(
    trades: DataFrame, rules: ScalpingRules = ScalpingRules()
) -> DataFrame:
    """Return the ledger trades that meet the big-win rule."""
    return flag_ledger_trades(trades, rules).filter("is_1m_big_win")


def scan_accounts(
    trades: DataFrame, rules: ScalpingRules = ScalpingRules()
) -> DataFrame:
    """Evaluate the share rule (``rule_a``) and big-win rule (``rule_b``) per login and symbol."""
    return (
        flag_account_trades(trades, rules)
        .groupBy("login", "symbol")
        .agg(*rule_measures())
        .withColumns(
            {
                "rule_a": share_rule(rules.count_share, rules.profit_share),
                "rule_b": F.col("big_wins") > 0,
                "is_scalping": meets_scalping_rules(rules),
            }
        )
        .drop("big_wins")
    )


def compute_rolling_verdicts(
    trades: DataFrame, window_days: int, rules: ScalpingRules = ScalpingRules()
) -> DataFrame:
    """Evaluate the rules per login and active day over the last ``window_days`` trading days."""
    flagged = with_trading_day(flag_account_trades(trades, rules))
    daily = flagged.groupBy("login", "trading_day").agg(*rule_measures())
    window = Window.partitionBy("login").orderBy(F.unix_date("trading_day"))
    window = window.rangeBetween(1 - window_days, Window.currentRow)
    totals = {
        m: F.sum(m).over(window).cast(daily.schema[m].dataType) for m in RULE_MEASURES
    }
    return daily.withColumns(totals).withColumn(
        "is_scalping", meets_scalping_rules(rules)
    )


def sweep_thresholds(
    trades: DataFrame,
    short_seconds: Sequence[int],
    count_percents: Sequence[int],
    profit_percents: Sequence[int],
) -> DataFrame:
    """Summarize what the share rule would flag for every combination of thresholds.

    Trades are aggregated in one pass for all hold limits; only the aggregates are exploded
    across the threshold grid.
    """
    grid = {
        "short_seconds": sorted(set(short_seconds)),
        "count_percent": sorted(set(count_percents)),
        "profit_percent": sorted(set(profit_percents)),
    }
    hold_seconds = F.col("hold_seconds")
    percent = Decimal("0.01")
    limit_aggs = (
        F.struct(
            F.lit(limit).alias("short_seconds"),
            F.count_if(hold_seconds < limit).alias("short_trades_2m"),
            sum_money("profit", hold_seconds < limit).alias("trades_2m_profit"),
        )
        for limit in grid["short_seconds"]
    )
    flagged = (
        flag_account_trades(trades)
        .groupBy("login", "symbol")
        .agg(
            F.count("*").alias("total_trades"),
            sum_money("profit").alias("total_profit"),
            F.array(*limit_aggs).alias("limits"),
        )
        .select("login", "total_trades", "total_profit", F.inline("limits"))
        .withColumn("count_percent", F.explode(F.lit(grid["count_percent"])))
        .withColumn("profit_percent", F.explode(F.lit(grid["profit_percent"])))
        .filter(
            share_rule(
                F.col("count_percent") * percent, F.col("profit_percent") * percent
            )
        )
        .select(*grid, "login", "trades_2m_profit")
    )
    # Add a null-login placeholder per combination so those with no matches stay in the result.
    placeholders = trades.sparkSession.range(1).select()
    for name, values in grid.items():
        placeholders = placeholders.withColumn(name, F.explode(F.lit(values)))
    return (
        flagged.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(*grid)
        .agg(
            F.count("login").alias("flagged_pairs"),
            F.count_distinct("login").alias("flagged_accounts"),
            sum_money("trades_2m_profit").alias("flagged_short_profit"),
        )
    )

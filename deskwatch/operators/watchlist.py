"""Per-account watchlist that combines the signals from all reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskwatch.functions.amounts import count_or_zero, money_or_zero, sum_money
from deskwatch.operators.cash import attach_cash_totals
from deskwatch.operators.groups import is_order, lifetime_pnl
from deskwatch.operators.ledger import is_fast_trade
from deskwatch.operators.ledger_scalping import flag_account_trades
from deskwatch.operators.scalping import rule_measures, meets_scalping_rules
from deskwatch.settings import FastTradeBands, ScalpingRules


def aggregate_ledger_signals(
    trades: DataFrame,
    is_robot: Column,
    rules: ScalpingRules = ScalpingRules(),
    bands: FastTradeBands = FastTradeBands(),
) -> DataFrame:
    """Aggregate scalping symbols, robot trades and fast trades per login in a single pass."""
    is_fast = is_fast_trade(bands)
    aggregates = {
        "robot_trades": F.count_if(is_robot),
        "fast_trades": F.count_if(is_fast),
        "fast_profit": sum_money("profit_usd", is_fast),
    }
    return (
        flag_account_trades(trades, rules)
        .groupBy("login", "symbol")
        .agg(*rule_measures(), *(expr.alias(name) for name, expr in aggregates.items()))
        .groupBy("login")
        .agg(
            F.count_if(meets_scalping_rules(rules)).alias("scalping_symbols"),
            *(F.sum(name).alias(name) for name in aggregates),
        )
    )


def build_watchlist(
    accounts: DataFrame,
    signals: DataFrame,
    platform_trades: DataFrame,
    cash_flows: DataFrame,
) -> DataFrame:
    """Build one watchlist row per account. Each source is aggregated by login before the join."""
    pnl = platform_trades.filter(is_order()).groupBy("login").agg(*lifetime_pnl())
    counts = ("scalping_symbols", "robot_trades", "fast_trades")
    amounts = ("fast_profit", "net_profit")
    return (
        accounts.join(signals, "login", "left")
        .join(pnl.select("login", "net_profit"), "login", "left")
        .withColumns(
            {c: count_or_zero(c) for c in counts}
            | {c: money_or_zero(c) for c in amounts}
        )
        .transform(attach_cash_totals, cash_flows, "login")
    )

"""Abuse detection jobs for the trade ledger. Tickets and cash flows are deduplicated."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from deskwatch.operators.backtest import backtest_rules
from deskwatch.operators.cash import (
    filter_completed_flows,
    match_withdrawals_to_wins,
    compute_turnover_since_deposit,
)
from deskwatch.operators.groups import filter_enabled_accounts
from deskwatch.operators.hold_times import profile_hold_times
from deskwatch.operators.ledger import is_robot_trade
from deskwatch.operators.ledger_scalping import (
    filter_ledger_big_wins,
    compute_rolling_verdicts,
    scan_accounts,
    sweep_thresholds,
)
from deskwatch.operators.market import find_off_market_trades, measure_markouts
from deskwatch.operators.watchlist import build_watchlist, aggregate_ledger_signals
from deskwatch.plans.inputs import read_current_trades, read_distinct_flows
from deskwatch.scratch import resolve_output_dir
from deskwatch.settings import TRACKED_ROBOT, FastTradeBands, ScalpingRules
from deskwatch.sinks.reports import write_report_table
from deskwatch.sources.tables import read_table, read_tables


def ledger_scalping_scan(
    spark: SparkSession, data_dir: str, rules: ScalpingRules = ScalpingRules()
) -> DataFrame:
    """Apply the scalping rules per account and symbol, using the ledger instead of statements."""
    return scan_accounts(read_current_trades(spark, data_dir), rules)


def rolling_scalping_flags(
    spark: SparkSession,
    data_dir: str,
    days: int = 7,
    rules: ScalpingRules = ScalpingRules(),
) -> DataFrame:
    """Evaluate each account daily over a rolling window to show when scalping starts and stops."""
    return compute_rolling_verdicts(read_current_trades(spark, data_dir), days, rules)


def scalping_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    short_seconds: Sequence[int] = (60, 120, 180),
    count_percents: Sequence[int] = (10, 20, 30),
    profit_percents: Sequence[int] = (5, 10, 20),
) -> DataFrame:
    """Evaluate the share rule over a grid of thresholds to preview the impact of changing them."""
    trades = read_current_trades(spark, data_dir)
    return sweep_thresholds(trades, short_seconds, count_percents, profit_percents)


def scalping_rule_backtest(
    spark: SparkSession, data_dir: str, rules: ScalpingRules = ScalpingRules()
) -> DataFrame:
    """Count each rule's false positives and false negatives against compliance decisions.

    Each account is evaluated on the ledger as of its review time; rows recorded later are ignored.
    """
    return backtest_rules(
        *read_tables(spark, data_dir, "trade_ledger", "account_reviews"), rules
    )


def hold_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize profit and win rate by symbol and hold time band."""
    return profile_hold_times(read_current_trades(spark, data_dir))


def account_watchlist(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pattern: str = TRACKED_ROBOT,
    rules: ScalpingRules = ScalpingRules(),
    bands: FastTradeBands = FastTradeBands(),
    case_sensitive: bool = False,
) -> DataFrame:
    """Summarize scalping, robot use, fast trades, profit and cash flows per enabled account.

    Overwrites the ``watchlist`` table.
    """
    accounts, platform_trades = read_tables(
        spark, data_dir, "accounts", "platform_trades"
    )
    is_robot = is_robot_trade(pattern, case_sensitive)
    signals = aggregate_ledger_signals(
        read_current_trades(spark, data_dir), is_robot, rules, bands
    )
    flows = read_distinct_flows(spark, data_dir)
    watchlist = build_watchlist(
        filter_enabled_accounts(accounts), signals, platform_trades, flows
    )
    return write_report_table(
        watchlist, f"{resolve_output_dir(spark, output_dir)}/watchlist"
    )


def withdrawals_after_big_wins(
    spark: SparkSession,
    data_dir: str,
    hours: int = 72,
    rules: ScalpingRules = ScalpingRules(),
) -> DataFrame:
    """Flag withdrawals that follow big sub-minute wins within ``hours``."""
    wins = filter_ledger_big_wins(read_current_trades(spark, data_dir), rules)
    withdrawals = filter_completed_flows(
        read_table(spark, data_dir, "withdrawals"), "withdrawal"
    )
    return match_withdrawals_to_wins(withdrawals.distinct(), wins, hours)


def withdrawal_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trading turnover between each withdrawal and the preceding deposit.

    Little or no turnover indicates pass-through funds.
    """
    flows = read_distinct_flows(spark, data_dir)
    return compute_turnover_since_deposit(flows, read_current_trades(spark, data_dir))


def off_market_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades opened outside their minute bar's price range, a sign of stale-quote scalping."""
    bars = read_table(spark, data_dir, "minute_bars")
    return find_off_market_trades(read_current_trades(spark, data_dir), bars)


def account_markouts(
    spark: SparkSession, data_dir: str, horizons: Sequence[int] = (60, 120, 180)
) -> DataFrame:
    """Compute each account's markouts at ``horizons`` seconds after entry, regardless of hold time.

    Consistently positive markouts indicate that an account is trading ahead of the market.
    """
    bars = read_table(spark, data_dir, "minute_bars")
    return measure_markouts(read_current_trades(spark, data_dir), bars, horizons)

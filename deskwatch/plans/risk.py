"""Jobs that measure risk exposure for trades, accounts and the broker's book."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskwatch.operators.bar_index import BarIndex
from deskwatch.operators.cash import compute_daily_balance
from deskwatch.operators.exposure import (
    compute_hourly_exposure,
    compute_max_drawdown,
    compute_peak_positions,
)
from deskwatch.operators.ledger import is_robot_trade
from deskwatch.operators.market import (
    compute_daily_ranges,
    compute_lot_size_stats,
    with_retracement,
)
from deskwatch.operators.valuation import (
    summarize_holdings,
    unvalued_symbols,
    value_positions,
)
from deskwatch.plans.inputs import read_current_trades, read_distinct_flows
from deskwatch.scratch import resolve_output_dir, staged
from deskwatch.settings import DAY_START_HOUR, LEDGER_BUY, TRACKED_ROBOT
from deskwatch.sinks.reports import collect_partition_values, write_report_table
from deskwatch.sources.tables import read_table, read_tables


def _get_bar_index(spark: SparkSession, index_dir: str | None) -> BarIndex | None:
    return None if index_dir is None else BarIndex(spark, f"{index_dir}/bar_index")


def bar_index_update(
    spark: SparkSession,
    data_dir: str,
    index_dir: str | None = None,
    corrected_from: date | None = None,
    corrected_to: date | None = None,
) -> DataFrame:
    """Incrementally update ``bar_index`` and return each symbol's daily price range.

    Reads only bars on or after the last indexed date. To reindex earlier corrected or late-arriving
    bars, pass ``corrected_from`` and ``corrected_to``, or run ``bar_index_repair`` to detect them.
    """
    index = _get_bar_index(spark, resolve_output_dir(spark, index_dir))
    bars = read_table(spark, data_dir, "minute_bars")
    if corrected_from or corrected_to:
        index.rebuild(bars, corrected_from, corrected_to)
    index.extend(bars)
    return compute_daily_ranges(index.read())


def bar_index_repair(spark: SparkSession, data_dir: str, index_dir: str) -> DataFrame:
    """Reindex only the days whose bars have changed since they were indexed.

    Returns each ``new``, ``corrected`` or ``withdrawn`` symbol and date with its current price
    range. Existing retracements for trades open on those dates are stale.
    """
    index = _get_bar_index(spark, index_dir)
    changes = index.repair(read_table(spark, data_dir, "minute_bars"))
    repaired = index.read().filter(
        F.col("bar_date").isin(collect_partition_values(changes, "bar_date"))
    )
    ranges = compute_daily_ranges(repaired).hint("merge")
    return changes.join(ranges, ["symbol", "bar_date"], "left").fillna(0, "bar_count")


def trade_retracement(
    spark: SparkSession,
    data_dir: str,
    buy_cmd: int = LEDGER_BUY,
    index_dir: str | None = None,
) -> DataFrame:
    """Compute the retracement (maximum adverse excursion) for every ledger row.

    Pass the ``index_dir`` used by ``bar_index_update`` to avoid rescanning bars for indexed days.
    """
    ledger, bars = read_tables(spark, data_dir, "trade_ledger", "minute_bars")
    return with_retracement(
        ledger, bars, buy_cmd, _get_bar_index(spark, index_dir)
    ).select("ticket", "recorded_at", "symbol", "cmd", "bar_count", "retracement")


def lot_size_retracement_report(
    spark: SparkSession,
    data_dir: str,
    pattern: str = TRACKED_ROBOT,
    buy_cmd: int = LEDGER_BUY,
    case_sensitive: bool = False,
    index_dir: str | None = None,
) -> DataFrame:
    """Report profit, win rate and mean retracement for each lot size that a robot uses.

    Reads only the symbols and days that the robot traded, using the index that
    ``bar_index_update`` wrote to ``index_dir`` where available.
    """
    ledger, bars = read_tables(spark, data_dir, "trade_ledger", "minute_bars")
    trades = ledger.filter(is_robot_trade(pattern, case_sensitive))
    return compute_lot_size_stats(
        with_retracement(trades, bars, buy_cmd, _get_bar_index(spark, index_dir))
    )


def daily_mark_to_market(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cut_hour: int = DAY_START_HOUR,
) -> DataFrame:
    """Mark each account's open trades to market at the daily cutoff, using the last known price.

    Exposes unrealised losses that realised profit omits. Overwrites ``valued_positions`` (returned)
    and ``unvalued_symbols``, which lists symbols missing a price or a point value.
    """
    output = resolve_output_dir(spark, output_dir)
    bars = read_table(spark, data_dir, "minute_bars")
    with staged(
        summarize_holdings(read_current_trades(spark, data_dir), cut_hour)
    ) as holdings:
        valuations = value_positions(holdings, bars, cut_hour)
        positions = write_report_table(valuations, f"{output}/valued_positions")
    write_report_table(unvalued_symbols(positions), f"{output}/unvalued_symbols")
    return positions


def account_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each account's daily cash flows and profit, with the cumulative balance change."""
    return compute_daily_balance(
        read_current_trades(spark, data_dir), read_distinct_flows(spark, data_dir)
    )


def account_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum drawdown of each account's realised profit."""
    return compute_max_drawdown(read_current_trades(spark, data_dir))


def peak_open_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's peak concurrent open lots, to help detect grid robots."""
    return compute_peak_positions(read_current_trades(spark, data_dir))


def symbol_hourly_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report open client positions per symbol at the start of each hour."""
    return compute_hourly_exposure(read_current_trades(spark, data_dir))

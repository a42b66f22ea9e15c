"""Mark-to-market valuation of open positions at each daily cutoff, using the last prior price.

Cutoffs (the ``cut`` column) are indexed by days since the Unix epoch. Trades are aggregated before
being exploded across cutoffs, so a position yields one row per cutoff whatever its trade count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskwatch.functions.clock import DAY, HOUR, to_epoch_seconds, from_epoch_seconds
from deskwatch.operators.skew import SkewAwareLookup
from deskwatch.schemas import LOTS, LOTS_TOTAL, PRICE
from deskwatch.scratch import materialize
from deskwatch.settings import LEDGER_BUY, LEDGER_SELL

_POSITION_KEY = ("login", "symbol")
_HOLDING_MEASURES = ("open_trades", "net_lots", "cost")
_BYTES_PER_QUOTE = 96


def _to_minor_units(amount: Column, scale: int) -> Column:
    """Convert an amount to minor units, avoiding the rounding in wide decimal multiplication."""
    return (amount * 10**scale).cast("decimal(38,0)")


def _to_cutoff_days(time_column: str, cutoff_hour: int) -> Column:
    return (to_epoch_seconds(F.col(time_column)) - cutoff_hour * HOUR) / DAY


def summarize_holdings(trades: DataFrame, cutoff_hour: int) -> DataFrame:
    """Aggregate valid buys and sells by position and the range of cutoffs at which they are open.

    The range runs from ``opened`` (inclusive) to ``closed`` (exclusive). Trades not open at any
    cutoff are aggregated by symbol alone, since they only contribute to its point value.
    """
    lots = F.col("std_lots")
    price = F.col("open_price")
    opened, closed = (
        F.ceil(_to_cutoff_days(t, cutoff_hour)) for t in ("open_time", "close_time")
    )
    keys = {"login": F.col("login"), "opened": opened, "closed": closed}
    signed_lots = F.when(F.col("cmd") == LEDGER_BUY, lots).otherwise(-lots)
    abs_profit = F.abs("profit_usd")
    weighted_move = F.abs(F.col("close_price") - price) * lots
    return (
        trades.dropna(subset=[*_POSITION_KEY, "open_price", "open_time", "close_time"])
        .filter(F.col("cmd").isin(LEDGER_BUY, LEDGER_SELL) & (lots > 0))
        .groupBy(
            "symbol",
            *(F.when(opened < closed, key).alias(n) for n, key in keys.items()),
        )
        .agg(
            F.count("*").alias("open_trades"),
            F.sum(signed_lots).alias("net_lots"),
            F.sum(
                _to_minor_units(signed_lots, LOTS.scale)
                * _to_minor_units(price, PRICE.scale)
            ).alias("cost"),
            F.sum(F.when(weighted_move.isNotNull(), abs_profit)).alias("earned"),
            F.sum(F.when(abs_profit.isNotNull(), weighted_move)).alias("moved"),
        )
    )


def _open_holdings_at_cutoffs(holdings: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Compute running totals of opens and closes per cutoff, forward-filled to the next change."""

    def build_delta(cutoff_column: str, sign: int) -> Column:
        amounts = (
            (F.col(name) if sign > 0 else -F.col(name)).alias(name)
            for name in _HOLDING_MEASURES
        )
        return F.struct(F.col(cutoff_column).alias("cut"), *amounts)

    cutoff_window = Window.partitionBy(*keys).orderBy("cut")
    running_window = cutoff_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = {name: F.sum(name).over(running_window) for name in _HOLDING_MEASURES}
    return (
        holdings.dropna(subset="opened")
        .select(
            *keys,
            F.inline(F.array(build_delta("opened", 1), build_delta("closed", -1))),
        )
        .groupBy(*keys, "cut")
        .agg(*(F.sum(name).alias(name) for name in _HOLDING_MEASURES))
        .withColumns(totals | {"until": F.lead("cut").over(cutoff_window) - 1})
        .filter(F.col("open_trades") > 0)
        .select(
            *keys,
            F.explode(F.sequence("cut", "until")).alias("cut"),
            *_HOLDING_MEASURES,
        )
    )


def _quotes_at_cutoffs(
    holdings: DataFrame, bars: DataFrame, cutoff_hour: int
) -> DataFrame:
    """Return each symbol's ``point_value`` and latest ``bar`` at every cutoff where it is held."""
    point_value = F.try_divide(
        F.sum("earned").cast("double"), F.sum("moved").cast("double")
    )
    point_values = holdings.groupBy("symbol").agg(point_value.alias("point_value"))
    next_cutoff = F.floor(_to_cutoff_days("bar_time", cutoff_hour)) + 1
    last_daily_bars = (
        bars.dropna()
        .groupBy("symbol", next_cutoff.alias("cut"))
        .agg(F.max(F.struct("bar_time", "low", "high")).alias("bar"))
    )
    open_symbols = _open_holdings_at_cutoffs(holdings, ("symbol",)).select(
        "symbol", "cut", "open_trades"
    )
    return (
        open_symbols.unionByName(last_daily_bars, allowMissingColumns=True)
        .withColumn(
            "bar", F.max("bar").over(Window.partitionBy("symbol").orderBy("cut"))
        )
        .filter(F.isnotnull("open_trades"))
        .join(point_values, "symbol")
        .drop("open_trades")
    )


def value_positions(
    holdings: DataFrame, bars: DataFrame, cutoff_hour: int
) -> DataFrame:
    """Value open positions per login, symbol and cutoff from materialized ``summarize_holdings``.

    ``mark`` is the midpoint of the symbol's last complete bar before the cutoff, however stale. The
    ledger has no contract sizes, so ``point_value`` (profit per standard lot for a price move of 1)
    is inferred from the symbol's closed trades. ``floating_profit`` is null if either is missing.
    """
    row_bytes = F.octet_length("symbol") + _BYTES_PER_QUOTE
    quotes = SkewAwareLookup(
        materialize(_quotes_at_cutoffs(holdings, bars, cutoff_hour)),
        ["symbol", "cut"],
        row_bytes,
    )
    net_lots = F.col("net_lots").cast(LOTS_TOTAL)
    twice_mark = F.col("bar.low") + F.col("bar.high")
    twice_gain = _to_minor_units(net_lots, LOTS.scale) * _to_minor_units(
        twice_mark, PRICE.scale
    ) - 2 * F.col("cost")
    gain = twice_gain.cast("double") / (2 * 10 ** (LOTS.scale + PRICE.scale))
    return quotes.join(
        _open_holdings_at_cutoffs(holdings, _POSITION_KEY), "inner"
    ).select(
        *_POSITION_KEY,
        from_epoch_seconds(F.col("cut") * DAY + cutoff_hour * HOUR).alias("cut_time"),
        "open_trades",
        net_lots.alias("net_lots"),
        F.col("bar.bar_time").alias("mark_time"),
        (twice_mark / 2).cast("decimal(19,7)").alias("mark"),
        "point_value",
        (F.col("point_value") * gain).alias("floating_profit"),
    )


def unvalued_symbols(positions: DataFrame) -> DataFrame:
    """Count positions with null floating profit per symbol and ``reason``, with the time range."""
    reasons = (F.when(F.isnull(name), f"no_{name}") for name in ("mark", "point_value"))
    return (
        positions.filter(F.isnull("floating_profit"))
        .groupBy("symbol", F.concat_ws(",", *reasons).alias("reason"))
        .agg(
            F.count("*").alias("positions"),
            F.min("cut_time").alias("first_cut_time"),
            F.max("cut_time").alias("last_cut_time"),
        )
    )

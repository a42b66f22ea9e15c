"""Compare trades with one-minute market bars."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskwatch.functions.amounts import is_true, row_fraction, sum_money
from deskwatch.functions.clock import MINUTE, to_epoch_seconds, from_epoch_seconds
from deskwatch.operators.bar_index import (
    MINUTES_PER_DAY,
    BarIndex,
    get_daily_extremes,
    index_traded_days,
    pack_days,
)
from deskwatch.operators.skew import SkewAwareLookup
from deskwatch.schemas import PRICE
from deskwatch.scratch import materialize
from deskwatch.settings import LEDGER_BUY, LEDGER_SELL

_TICK = Decimal(1).scaleb(-PRICE.scale)
# In-memory size estimates, used to decide whether to broadcast.
_BYTES_PER_SLOT = 25
_BYTES_PER_BAR = 64


def _build_bar_lookups(index: DataFrame) -> tuple[SkewAwareLookup, SkewAwareLookup]:
    """Build a minute-level bar lookup keyed by symbol and day, and a day-level one by symbol."""
    by_minute = materialize(index)
    row_bytes = (F.col("last_slot") - F.col("first_slot") + 5) * _BYTES_PER_SLOT
    by_day = SkewAwareLookup(materialize(pack_days(by_minute)), ["symbol"], row_bytes)
    return SkewAwareLookup(by_minute, ["symbol", "day"], row_bytes), by_day


def compute_daily_ranges(index: DataFrame) -> DataFrame:
    """Return the minute bar count, low and high per symbol and date in a bar index."""
    return get_daily_extremes(index).select(
        "symbol",
        F.date_from_unix_date(F.col("day").cast("int")).alias("bar_date"),
        F.col("bars").alias("bar_count"),
        (F.col("low") * _TICK).cast(PRICE).alias("low"),
        (F.col("minus_high") * -_TICK).cast(PRICE).alias("high"),
    )


def _accumulate_slot_range(
    spans: DataFrame, lookup: SkewAwareLookup, first: Column, last: Column
) -> DataFrame:
    """Accumulate slots ``first`` to ``last`` into each span's ``bar_count`` and ``_worst`` price."""
    start, stop = F.col("_start"), F.col("_stop")
    prices = F.when(F.col("_is_buy"), F.col("low")).otherwise(F.col("minus_high"))
    bar_count = F.get("bars_before", stop) - F.get("bars_before", start)
    worst_price = F.array_min(F.slice(prices, start + 1, stop - start))
    return (
        lookup.join(spans, "left")
        .withColumns(
            {
                "_start": (F.greatest(first, "first_slot") - F.col("first_slot")).cast(
                    "int"
                ),
                "_stop": (F.least(last, "last_slot") - F.col("first_slot") + 1).cast(
                    "int"
                ),
            }
        )
        .withColumns(
            {
                "bar_count": F.col("bar_count")
                + F.when(start < stop, bar_count).otherwise(0),
                "_worst": F.least("_worst", F.when(start < stop, worst_price)),
            }
        )
        .select(*spans.columns)
    )


def with_retracement(
    trades: DataFrame,
    bars: DataFrame,
    buy_cmd: int = LEDGER_BUY,
    index: BarIndex | None = None,
) -> DataFrame:
    """Add ``bar_count`` and ``retracement``, each trade's maximum adverse excursion.

    Uses the bars that start between the trade's open and close time. For a buy, retracement is the
    open price minus the lowest low; for any other trade, it is the highest high minus the open
    price. It is 0 when there are no bars and may be negative.

    Any trade interval splits into a partial first day, whole days and a partial last day, so three
    bar index lookups are enough and trade rows never fan out. If the index is too large to
    broadcast, only overnight trades are shuffled more than once.
    """
    by_minute, by_day = _build_bar_lookups(index_traded_days(trades, bars, index))
    first, last, first_day, last_day = map(
        F.col, ("_first", "_last", "_first_day", "_last_day")
    )
    # Trades with null or reversed timestamps get an empty span (minute 1 to minute 0).
    has_valid_times = F.col("open_time") <= F.col("close_time")
    open_minute, close_minute = (
        to_epoch_seconds(F.col(c)) / MINUTE for c in ("open_time", "close_time")
    )
    spans = trades.withColumns(
        {
            "_first": F.when(has_valid_times, F.ceil(open_minute)).otherwise(1),
            "_last": F.when(has_valid_times, F.floor(close_minute)).otherwise(0),
            "_is_buy": is_true(F.col("cmd") == buy_cmd),
            "_worst": F.lit(None).cast("long"),
            "bar_count": F.lit(0).cast("long"),
        }
    ).withColumns(
        {
            "_first_day": F.floor(first / MINUTES_PER_DAY),
            "_last_day": F.floor(last / MINUTES_PER_DAY),
        }
    )

    def scan_first_day(df: DataFrame) -> DataFrame:
        return _accumulate_slot_range(
            df.withColumn("day", first_day), by_minute, first, last
        )

    def scan_all_days(df: DataFrame) -> DataFrame:
        partial_df = _accumulate_slot_range(
            scan_first_day(df), by_day, first_day + 1, last_day - 1
        )
        next_day_start = (first_day + 1) * MINUTES_PER_DAY
        return _accumulate_slot_range(
            partial_df.withColumn("day", last_day), by_minute, next_day_start, last
        )

    is_overnight = last_day > first_day
    if by_minute.is_broadcast:
        spans = scan_all_days(spans)
    else:
        spans = scan_first_day(spans.filter(~is_overnight)).unionByName(
            scan_all_days(spans.filter(is_overnight))
        )

    price = F.col("open_price")
    adverse_move = (
        F.when(F.col("_is_buy"), price).otherwise(-price) - F.col("_worst") * _TICK
    )
    retracement = (
        F.when(F.col("bar_count") == 0, 0).otherwise(adverse_move).cast("decimal(19,6)")
    )
    return spans.select(*trades.columns, "bar_count", retracement.alias("retracement"))


def compute_lot_size_stats(trades: DataFrame) -> DataFrame:
    """Compute profit, win rate and mean retracement per exact lot size."""

    def mean(name: str) -> Column:
        return F.try_divide(F.sum(name).cast("double"), F.count(name))

    return (
        trades.filter(F.col("lots").isNotNull())
        .groupBy("lots")
        .agg(
            F.count("profit_usd").alias("trade_count"),
            sum_money("profit_usd").alias("total_profit"),
            mean("profit_usd").alias("avg_profit"),
            mean("retracement").alias("avg_retracement"),
            row_fraction(F.col("profit_usd") > 0).alias("win_rate"),
        )
    )


def _join_bar(rows: DataFrame, bars: DataFrame, second: Column, how: str) -> DataFrame:
    """Join ``low`` and ``high`` from the bar containing epoch ``second``, if both are non-null."""
    row_bytes = F.octet_length("symbol") + _BYTES_PER_BAR
    keyed_rows = rows.withColumn(
        "bar_time", from_epoch_seconds(F.floor(second / MINUTE) * MINUTE)
    )
    return SkewAwareLookup(bars.dropna(), ["symbol", "bar_time"], row_bytes).join(
        keyed_rows, how, distinct=True
    )


def measure_markouts(
    trades: DataFrame, bars: DataFrame, horizons: Sequence[int]
) -> DataFrame:
    """Compute markouts in basis points per login and horizon; positive values favour the client.

    The reference price is the bar midpoint ``horizon_seconds`` after the trade opens. Trades
    without a matching bar are counted in ``trades`` but not in ``priced_trades``.
    """
    price = F.col("open_price")
    cmd = F.col("cmd")
    priced_count = F.count("low")
    doubled_mid_move = (F.col("low") + F.col("high") - 2 * price).cast("double")
    markout = (
        F.when(cmd == LEDGER_BUY, 5000).otherwise(-5000) * doubled_mid_move / price
    )
    markout_time = to_epoch_seconds(F.col("open_time")) + F.col("horizon_seconds")
    return (
        trades.dropna(subset=["login", "open_time"])
        .filter(cmd.isin(LEDGER_BUY, LEDGER_SELL) & (price > 0))
        .withColumn("horizon_seconds", F.explode(F.lit(sorted(set(horizons)))))
        .transform(_join_bar, bars, markout_time, "left")
        .groupBy("login", "horizon_seconds")
        .agg(
            F.count("*").alias("trades"),
            priced_count.alias("priced_trades"),
            F.avg(markout).alias("avg_markout_bps"),
            F.try_divide(F.count_if(markout > 0), priced_count).alias(
                "favourable_share"
            ),
        )
    )


def find_off_market_trades(trades: DataFrame, bars: DataFrame) -> DataFrame:
    """Find trades opened strictly outside their bar's range and flag gaps favouring the client."""
    price, low, high, cmd = map(F.col, ("open_price", "low", "high", "cmd"))
    gap = F.when(price < low, price - low).otherwise(price - high)
    favours_client = ((cmd == LEDGER_BUY) & (gap < 0)) | (
        (cmd == LEDGER_SELL) & (gap > 0)
    )
    return (
        _join_bar(trades, bars, to_epoch_seconds(F.col("open_time")), "inner")
        .filter((price < low) | (price > high))
        .select(
            "ticket",
            "login",
            "symbol",
            "cmd",
            "open_time",
            "open_price",
            "low",
            "high",
            gap.alias("price_gap"),
            is_true(favours_client).alias("favours_client"),
            "profit_usd",
        )
    )

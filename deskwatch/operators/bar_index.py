"""Minute bars packed into arrays, so a min/max query over any time range takes only a few slices.

The index has one row per symbol and day. It can be persisted and updated incrementally, and a run
reads only the symbol-days on which its trades were open. Each stored row includes a checksum of its
source bars, used to detect later corrections.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskwatch import filesystem
from deskwatch.functions.amounts import is_true
from deskwatch.functions.clock import DAY, MINUTE, from_epoch_seconds, in_time_range
from deskwatch.functions.ranges import build_range_filter
from deskwatch.schemas import PRICE
from deskwatch.scratch import materialize
from deskwatch.sinks.reports import (
    collect_partition_values,
    read_stored,
    refresh_partitions,
    list_stored_partitions,
)

MINUTES_PER_DAY = DAY // MINUTE
# Prices are indexed as integer ticks, which are much faster to scan in arrays. Highs are negated
# so that the worst price is a minimum for both buys and sells.
_TICKS_PER_UNIT = 10**PRICE.scale

_INDEX_SCHEMA = """
    symbol string, day long, first_slot long, last_slot long, bars_before array<long>,
    low array<long>, minus_high array<long>, checksum decimal(30,0), bar_date date
"""
# Up to this many traded day ranges are broadcast, with a symbol filter pushed down to the scan.
_MOST_NAMED_SPANS = 5000


def _pack_slots(slots: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pack rows of ``slot``, ``bars``, ``low`` and ``minus_high`` into one row of arrays per key.

    The arrays are dense, with one element per slot from ``first_slot`` to ``last_slot`` including
    gaps, so any slot range is a slice. ``bars_before`` is a prefix sum with one extra element.
    """
    slot = F.col("slot")
    window = Window.partitionBy(*keys).orderBy(slot)
    prices = (
        F.when(F.col("filled") == slot, F.col(c)).alias(c)
        for c in ("low", "minus_high")
    )
    return (
        slots.withColumns(
            {
                "bars_so_far": F.sum("bars").over(window),
                "until": F.coalesce(F.lead(slot).over(window) - 1, slot),
            }
        )
        .withColumn("filled", F.explode(F.sequence(slot, "until")))
        .groupBy(*keys)
        .agg(
            F.min(slot).alias("first_slot"),
            F.max(slot).alias("last_slot"),
            F.sort_array(
                F.collect_list(F.struct("filled", "bars_so_far", *prices))
            ).alias("all"),
        )
        .select(
            *keys,
            "first_slot",
            "last_slot",
            F.array_prepend("all.bars_so_far", 0).alias("bars_before"),
            "all.low",
            "all.minus_high",
        )
    )


def _epoch_day(timestamp_col: str) -> Column:
    """Return days since the Unix epoch, avoiding the slow decimal division of exact seconds."""
    return F.unix_date(F.col(timestamp_col).cast("date")).cast("long")


def pack_minutes(bars: DataFrame) -> DataFrame:
    """Pack bars into one row per ``symbol`` and epoch ``day``, with epoch minutes as slots."""
    minute = (
        F.col("day") * MINUTES_PER_DAY + F.hour("bar_time") * 60 + F.minute("bar_time")
    )
    # Repartition once so that deduplication and packing share a single shuffle.
    partitioned = bars.withColumn("day", _epoch_day("bar_time")).repartition(
        "symbol", "day"
    )
    minute_slots = partitioned.groupBy("symbol", "day", minute.alias("slot")).agg(
        F.lit(1).alias("bars"),
        (F.min("low") * _TICKS_PER_UNIT).cast("long").alias("low"),
        (F.max("high") * -_TICKS_PER_UNIT).cast("long").alias("minus_high"),
    )
    return _pack_slots(minute_slots, ["symbol", "day"])


def get_daily_extremes(minute_index: DataFrame) -> DataFrame:
    """Reduce ``pack_minutes`` output to daily ``bars``, ``low`` and ``minus_high`` values."""
    extremes = (F.array_min(name).alias(name) for name in ("low", "minus_high"))
    bar_count = F.element_at("bars_before", -1).alias("bars")
    return minute_index.select("symbol", "day", bar_count, *extremes)


def pack_days(minute_index: DataFrame) -> DataFrame:
    """Roll up ``pack_minutes`` output into one row per ``symbol``, with epoch days as slots."""
    return _pack_slots(
        get_daily_extremes(minute_index).withColumnRenamed("day", "slot"), ["symbol"]
    )


def _in_date_range(first: date | None, last: date | None) -> Column:
    start = first and datetime.combine(first, time.min)
    return in_time_range("bar_time", start, last and datetime.combine(last, time.max))


def _midnight(day: Column) -> Column:
    return from_epoch_seconds(day.cast("long") * DAY)


def _in_epoch_day_range(first: int, last: int) -> Column:
    bar_time = F.col("bar_time")
    return (bar_time >= _midnight(F.lit(first))) & (
        bar_time < _midnight(F.lit(last + 1))
    )


def _bar_date() -> Column:
    return F.date_from_unix_date(F.col("day").cast("int")).alias("bar_date")


def _compute_checksums(bars: DataFrame) -> DataFrame:
    """Compute a ``checksum`` per ``symbol`` and ``day``.

    The checksum is a sum of row hashes, so it aggregates map-side and no raw bars are shuffled.
    """
    row_hash = F.xxhash64("bar_time", F.isnull("low"), "low", "high").cast(
        "decimal(20,0)"
    )
    by_day = bars.groupBy("symbol", _epoch_day("bar_time").alias("day"))
    return by_day.agg(F.sum(row_hash).alias("checksum"))


@dataclass(frozen=True)
class BarIndex:
    """The ``pack_minutes`` output for all bars, stored at ``path`` and partitioned by date."""

    spark: SparkSession
    path: str

    def open_date(self) -> date | None:
        """Return the index's high-water mark. More bars may have arrived for that date since."""
        markers = filesystem.list_directory(self.spark, f"{self.path}/_reached")
        return date.fromisoformat(markers[-1]) if markers else None

    def read(self) -> DataFrame:
        """Read the full stored index."""
        return read_stored(self.spark, self.path, _INDEX_SCHEMA)

    def _replace(self, bars: DataFrame, should_replace: Callable[[str], bool]) -> None:
        packed = pack_minutes(bars).join(
            _compute_checksums(bars).hint("merge"), ["symbol", "day"]
        )
        refresh_partitions(
            packed.select("*", _bar_date()),
            self.path,
            "bar_date",
            should_replace,
            "symbol",
        )

    def _note_last_date(self) -> None:
        for latest_date in list_stored_partitions(self.spark, self.path, "bar_date")[
            -1:
        ]:
            filesystem.touch(self.spark, f"{self.path}/_reached/{latest_date}")

    def rebuild(self, bars: DataFrame, first: date | None, last: date | None) -> None:
        """Rebuild the partitions from ``first`` to ``last``, reading only bars in that range."""

        def should_replace(partition: str) -> bool:
            return (
                (first or date.min)
                <= date.fromisoformat(partition)
                <= (last or date.max)
            )

        self._replace(bars.filter(_in_date_range(first, last)), should_replace)

    def extend(self, bars: DataFrame) -> None:
        """Reindex from ``open_date`` on. An interrupted run does not move the high-water mark."""
        self.rebuild(bars, self.open_date(), None)
        self._note_last_date()

    def differences(self, bars: DataFrame) -> DataFrame:
        """Return each ``symbol`` and ``bar_date`` whose source bars do not match the index.

        ``change`` is ``new``, ``withdrawn`` or ``corrected``; the last includes late, missing and
        duplicate bars. Only the checksums are read from the index, and row order is ignored.
        """
        indexed = self.read().selectExpr(
            "symbol", "day", "checksum AS indexed", "bar_date"
        )
        change_type = (
            F.when(F.isnull("bar_date"), "new")
            .when(F.isnull("checksum"), "withdrawn")
            .otherwise("corrected")
        )
        return (
            indexed.join(_compute_checksums(bars), ["symbol", "day"], "full")
            .filter(~is_true(F.col("indexed") == F.col("checksum")))
            .select("symbol", _bar_date(), change_type.alias("change"))
        )

    def repair(self, bars: DataFrame) -> DataFrame:
        """Rebuild only the partitions with ``differences``, and return the pre-repair differences.

        Each checksum is stored in the same row as the data it covers, so rerunning completes an
        interrupted repair.
        """
        changes = materialize(self.differences(bars))
        stale_dates = collect_partition_values(changes, "bar_date")
        if stale_dates:
            days = ((stale_date - date(1970, 1, 1)).days for stale_date in stale_dates)
            pruned = bars.filter(
                build_range_filter(((day, day) for day in days), _in_epoch_day_range)
            )
            affected_bars = pruned.filter(
                F.col("bar_time").cast("date").isin(stale_dates)
            )
            self._replace(
                affected_bars,
                lambda partition: date.fromisoformat(partition) in stale_dates,
            )
        self._note_last_date()
        return changes


def _get_traded_day_ranges(trades: DataFrame) -> DataFrame:
    """Merge the days with open trades into contiguous ``first`` to ``last`` ranges per symbol."""
    window = Window.partitionBy("symbol").orderBy("first")
    prev_max_end = F.max("last").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        trades.filter(
            F.isnotnull("symbol") & (F.col("open_time") <= F.col("close_time"))
        )
        .groupBy("symbol", _epoch_day("open_time").alias("first"))
        .agg(F.max(_epoch_day("close_time")).alias("last"))
        .withColumn("after_gap", ~is_true(F.col("first") <= prev_max_end + 1))
        .withColumn("span", F.count_if("after_gap").over(window))
        .groupBy("symbol", "span")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .select(F.col("symbol").alias("traded"), "first", "last")
    )


class _TradedDayFilter:
    """Filter tables to the symbol-days on which at least one of the given trades was open."""

    def __init__(self, trades: DataFrame) -> None:
        spans = _get_traded_day_ranges(trades)
        collected_spans = spans.limit(_MOST_NAMED_SPANS + 1).toArrow()
        if len(collected_spans) <= _MOST_NAMED_SPANS:
            symbols, *bounds = collected_spans.to_pydict().values()
            self._is_traded = F.col("symbol").isin({*symbols})
            self._ranges = list(zip(*bounds))
            spans = F.broadcast(
                trades.sparkSession.createDataFrame(collected_spans, spans.schema)
            )
        else:
            spans = materialize(spans)
            # Safe to collect: at most one row per calendar date, regardless of the symbol count.
            self._ranges = spans.groupBy("first").max("last").collect()
            self._is_traded = F.lit(True)
            spans = spans.hint("merge")
        time_bounds = {
            "start": _midnight(F.col("first")),
            "stop": _midnight(F.col("last") + 1),
        }
        self._spans = spans.withColumns(time_bounds)

    def _select(
        self, rows: DataFrame, timestamp: Column, within: Callable
    ) -> DataFrame:
        pruned = rows.filter(self._is_traded & build_range_filter(self._ranges, within))
        in_span = (timestamp >= F.col("start")) & (timestamp < F.col("stop"))
        return pruned.join(
            self._spans, (F.col("symbol") == F.col("traded")) & in_span, "left_semi"
        )

    def of_bars(self, bars: DataFrame) -> DataFrame:
        return self._select(bars, F.col("bar_time"), _in_epoch_day_range)

    def of_index(self, index_df: DataFrame) -> DataFrame:
        bar_date = F.col("bar_date")

        def in_partition_range(*bounds: int) -> Column:
            return bar_date.between(
                *(F.date_from_unix_date(F.lit(day)) for day in bounds)
            )

        filtered = self._select(
            index_df, bar_date.cast("timestamp_ntz"), in_partition_range
        )
        return filtered.drop("checksum", "bar_date")


def index_traded_days(
    trades: DataFrame, bars: DataFrame, index: BarIndex | None = None
) -> DataFrame:
    """Return ``pack_minutes`` rows for only the symbol-days on which a trade was open.

    Fully indexed days are read from ``index``, if given; the rest are computed from ``bars``.
    """
    day_filter = _TradedDayFilter(trades)
    open_date = index and index.open_date()
    computed = pack_minutes(
        day_filter.of_bars(bars.filter(_in_date_range(open_date, None)))
    )
    if open_date is None:
        return computed
    return computed.unionByName(
        day_filter.of_index(index.read().filter(F.col("bar_date") < open_date))
    )

"""Date filters and partition refreshes for tables partitioned by ``trading_day``."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskwatch.functions.clock import day_start, in_time_range, timestamp_ntz_literal
from deskwatch.sinks.reports import refresh_partitions
from deskwatch.sources.tables import scan_monthly_ledger

_DAY_END_OFFSET = timedelta(days=1, microseconds=-1)


def outside_days(time_col: str, days: Iterable[str]) -> Column:
    """Build a filter that excludes the given trading days and supports predicate pushdown."""
    dates = set(map(date.fromisoformat, days))
    one_day = timedelta(days=1)
    range_starts = sorted(day for day in dates if day - one_day not in dates)
    range_ends = sorted(day for day in dates if day + one_day not in dates)
    is_outside = F.lit(True)
    for first_day, last_day in zip(range_starts, range_ends):
        start, end = (
            timestamp_ntz_literal(day_start(day))
            for day in (first_day, last_day + one_day)
        )
        is_outside &= (F.col(time_col) < start) | (F.col(time_col) >= end)
    return is_outside


@dataclass(frozen=True)
class DayRange:
    """An inclusive range of trading days. A bound of ``None`` leaves that end unbounded."""

    first_day: date | None = None
    last_day: date | None = None

    def _bounds(self) -> tuple:
        start = self.first_day and day_start(self.first_day)
        return start, self.last_day and day_start(self.last_day) + _DAY_END_OFFSET

    def covers(self, day: str) -> bool:
        """Return whether an ISO date string falls within the range."""
        first = self.first_day or date.min
        last = self.last_day or date.max
        return first <= date.fromisoformat(day) <= last

    def contains(self, time_col: str) -> Column:
        """Build a filter that matches timestamps within the range."""
        return in_time_range(time_col, *self._bounds())

    def scan_ledger(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the ledger rows whose close time falls within the range."""
        return scan_monthly_ledger(spark, data_dir, *self._bounds())

    def replace(
        self, df: DataFrame, path: str, keep: frozenset[str] = frozenset()
    ) -> DataFrame:
        """Overwrite the range's partitions, except those in ``keep``, and return the table."""
        updates = df.filter(
            ~F.col("trading_day").isin([*map(date.fromisoformat, keep)])
        )
        return refresh_partitions(
            updates,
            path,
            "trading_day",
            lambda day: self.covers(day) and day not in keep,
        )

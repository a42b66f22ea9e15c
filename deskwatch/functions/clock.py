"""Date and time arithmetic in broker time.

Timestamps are timezone-naive. Spark's ``date_trunc``, ``timestamp_diff`` and Python ``datetime``
literals are avoided because they use the session time zone and are wrong around DST transitions.
"""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskwatch.settings import DAY_START_HOUR

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

TimestampLike = datetime | str
EPOCH = datetime(1970, 1, 1)


def as_datetime(moment: TimestampLike) -> datetime:
    """Parse an ISO string, or return a ``datetime`` unchanged."""
    return datetime.fromisoformat(moment) if isinstance(moment, str) else moment


def day_start(day: date) -> datetime:
    """Return the start timestamp of a trading day."""
    return datetime.combine(day, time(DAY_START_HOUR))


def to_trading_day(moment: TimestampLike) -> date:
    """Return the trading day of a Python timestamp; see ``trading_day`` for columns."""
    return (as_datetime(moment) - timedelta(hours=DAY_START_HOUR)).date()


def timestamp_ntz_literal(moment: TimestampLike) -> Column:
    """Build a ``timestamp_ntz`` literal that supports Parquet and JDBC predicate pushdown."""
    return F.lit(as_datetime(moment).isoformat()).cast("timestamp_ntz")


def seconds_interval(seconds: Column | int) -> Column:
    """Convert a number of seconds to an interval."""
    return F.expr("INTERVAL '0 00:00:01' DAY TO SECOND") * seconds


def seconds_between(start: Column, end: Column) -> Column:
    """Return the signed number of whole seconds from ``start`` to ``end``."""
    return (end - start).cast("long")


def to_epoch_seconds(moment: Column) -> Column:
    """Convert a timestamp to seconds since 1970-01-01 in broker time."""
    return seconds_between(timestamp_ntz_literal(EPOCH), moment)


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp; the inverse of ``to_epoch_seconds``."""
    return timestamp_ntz_literal(EPOCH) + seconds_interval(seconds)


def hold_seconds() -> Column:
    """Return the seconds from ``open_time`` to ``close_time``, or 0 if negative or null."""
    return F.greatest(
        seconds_between(F.col("open_time"), F.col("close_time")), F.lit(0)
    )


def trading_day(column: str, start_hour: int = DAY_START_HOUR) -> Column:
    """Return the start date of the trading day that contains a timestamp."""
    return (F.col(column) - seconds_interval(start_hour * HOUR)).cast("date")


def week_start(day: Column) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(day, F.weekday(day))


def year_month(column: str) -> Column:
    """Return the month of a timestamp as a yyyyMM integer."""
    return F.year(column) * 100 + F.month(column)


def to_year_month(moment: TimestampLike) -> int:
    """Return the yyyyMM month of a Python timestamp; see ``year_month`` for columns."""
    moment = as_datetime(moment)
    return moment.year * 100 + moment.month


def month_range(month: int) -> tuple[datetime, datetime]:
    """Return the first and last timestamps of a yyyyMM month."""
    start = datetime(*divmod(month, 100), 1)
    return start, (start + timedelta(days=31)).replace(day=1) - timedelta(
        microseconds=1
    )


def in_time_range(
    column: str, start: TimestampLike | None, end: TimestampLike | None = None
) -> Column:
    """Check that a timestamp is non-null and in ``[start, end]``. ``None`` means unbounded."""
    condition = F.col(column).isNotNull()
    if start is not None:
        condition &= F.col(column) >= timestamp_ntz_literal(start)
    if end is not None:
        condition &= F.col(column) <= timestamp_ntz_literal(end)
    return condition

"""Escaping, matching and lenient parsing of text. Bad input becomes null and never fails a job."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

_DECIMAL_PATTERN = r"[+-]?(?:\d+\.?\d*|\.\d+)"
_TIMESTAMP_PATTERN = r"\A\d{4}([./-])\d{2}\1\d{2} \d{2}:\d{2}(?::\d{2})?\z"


def percent_encode(raw_bytes: Column) -> Column:
    """Encode bytes as ASCII, escaping ``%`` and bytes above 127 as ``%XX``."""
    all_escaped = F.regexp_replace(F.hex(raw_bytes), "..", "%$0")
    return F.url_decode(F.regexp_replace(all_escaped, "%(?=[89A-F]|25)", "%25"))


def null_if_empty(text: Column) -> Column:
    """Replace an empty string with null."""
    return F.when(text != "", text)


def matches_like_pattern(
    column: str, pattern: str, case_sensitive: bool = False
) -> Column:
    """Build a LIKE predicate where only ``%`` and ``_`` are special; case-insensitive by default.

    A pattern with no cased letters needs no case folding, so it can be pushed down to the scan.
    """
    pattern = pattern.replace("\\", "\\\\")
    if case_sensitive or pattern.lower() == pattern.upper():
        return F.col(column).like(pattern)
    return F.col(column).ilike(pattern)


def contains_ignoring_case(text: Column, phrase: str) -> Column:
    """Check whether ``text`` contains an ASCII phrase, ignoring case."""
    return text.rlike(rf"(?i)\Q{phrase}\E")


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyy.MM.dd HH:mm[:ss]``, also with ``-`` or ``/``. Return null if invalid."""
    iso_text = F.replace(
        F.replace(text, F.lit("."), F.lit("-")), F.lit("/"), F.lit("-")
    )
    return F.when(text.rlike(_TIMESTAMP_PATTERN), iso_text.try_cast("timestamp_ntz"))


def parse_decimal(text: Column, decimal_type: DecimalType) -> Column:
    """Parse digits with an optional decimal point and ASCII sign. Return null if invalid.

    The value is rounded half up to the scale of ``decimal_type``.
    """
    return F.when(text.rlike(rf"\A{_DECIMAL_PATTERN}\z"), text.try_cast(decimal_type))


def parse_spreadsheet_number(text: Column, decimal_type: DecimalType) -> Column:
    """Parse like ``parse_decimal``, also accepting spreadsheet padding and scientific notation."""
    pattern = rf"\A\s*{_DECIMAL_PATTERN}(?:[eE][+-]?\d{{1,3}})?\s*\z"
    return F.when(text.rlike(pattern), text.try_cast(decimal_type))


def parse_integer(text: Column) -> Column:
    """Parse an integral spreadsheet number such as ``12`` or ``12.0``. Return null otherwise."""
    number = parse_spreadsheet_number(text, DecimalType(38, 18))
    return F.when(number % 1 == 0, number.try_cast("long"))

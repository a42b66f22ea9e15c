"""Exact sums, ratios and threshold checks on decimal amounts."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskwatch.schemas import LOTS_TOTAL, MONEY_TOTAL


def money_or_zero(amount: Column | str) -> Column:
    """Cast an amount to ``MONEY_TOTAL``, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TOTAL)


def lots_or_zero(amount: Column | str) -> Column:
    """Cast an amount to ``LOTS_TOTAL``, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(LOTS_TOTAL)


def count_or_zero(count: Column | str) -> Column:
    """Cast a count to long, replacing null with 0."""
    return F.coalesce(count, F.lit(0)).cast("long")


def _conditional_sum(column: str, where: Column | None) -> Column:
    return F.sum(column if where is None else F.when(where, F.col(column)))


def sum_money(column: str, where: Column | None = None) -> Column:
    """Sum a money column, optionally filtered by ``where``. Return 0 if there are no values."""
    return money_or_zero(_conditional_sum(column, where))


def sum_lots(column: str, where: Column | None = None) -> Column:
    """Sum a lot column, optionally filtered by ``where``. Return 0 if there are no values."""
    return lots_or_zero(_conditional_sum(column, where))


def sum_counts(column: str, where: Column | None = None) -> Column:
    """Sum a count column, optionally filtered by ``where``. Return 0 if there are no values."""
    return count_or_zero(_conditional_sum(column, where))


def is_true(condition: Column) -> Column:
    """Convert a condition to a non-null boolean, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def row_fraction(condition: Column) -> Column:
    """Return the fraction of a group's rows that match a condition, treating null as false."""
    return F.count_if(condition) / F.count("*")


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two decimals and return a double, or null when ``denominator`` is 0.

    Both operands are scaled to integers first, so equal fractions produce identical doubles and
    tie when ranked. Adding 0.0 normalizes negative zero.
    """
    scale = 10**LOTS_TOTAL.scale
    return (
        F.try_divide(
            (numerator * scale).cast("double"), (denominator * scale).cast("double")
        )
        + 0.0
    )


def ratio_meets_threshold(
    numerator: Column, denominator: Column, threshold: Column | Decimal
) -> Column:
    """Check whether the signed ratio is at least ``threshold``, without dividing.

    With a zero denominator, a positive numerator is an infinite ratio and passes; any other fails.
    """
    # A sum of sums has precision 38, so Spark would reduce the limit's scale in the comparison.
    numerator = numerator.cast(MONEY_TOTAL)
    denominator = denominator.cast(MONEY_TOTAL)
    limit = denominator * threshold
    return (
        F.when(denominator > 0, numerator >= limit)
        .when(denominator < 0, numerator <= limit)
        .otherwise(numerator > 0)
    )


def format_signed_amount(amount: Column) -> Column:
    """Format a decimal with an explicit sign and no thousands separators, such as ``+30.00``."""
    return F.concat(F.when(amount >= 0, "+").otherwise(""), amount.cast("string"))


def format_percent(numerator: Column, denominator: Column) -> Column:
    """Format a ratio as a percentage such as ``-50.0%``, or return null when ``denominator`` is 0.

    Rounds half to even using the exact remainder, so a near tie is never mistaken for a tie.
    """
    dividend = F.abs(numerator) * 1000
    divisor = F.abs(denominator)
    remainder = F.try_mod(dividend, divisor * 2)
    even_tenths = F.try_divide(dividend - remainder, divisor).cast("decimal(32,0)")
    increment = (remainder * 2 > divisor).cast("int") + (
        remainder * 2 >= divisor * 3
    ).cast("int")
    signed_scale = F.when(
        (numerator < 0) != (denominator < 0), Decimal("-0.1")
    ).otherwise(Decimal("0.1"))
    return F.concat(
        ((even_tenths + increment) * signed_scale).cast("string"), F.lit("%")
    )

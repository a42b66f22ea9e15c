"""Build multi-range predicates that stay small enough for data skipping."""

from collections.abc import Callable, Iterable, Sequence
from heapq import nlargest
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_RANGES = 64


def merge_ranges(
    ranges: Iterable[tuple[int, int]], max_ranges: int
) -> list[tuple[int, int]]:
    """Merge inclusive ranges into at most ``max_ranges`` ranges, preserving the widest gaps."""
    sorted_ranges = sorted(ranges)
    starts = [start for start, _ in sorted_ranges]
    max_ends = list(accumulate((end for _, end in sorted_ranges), max))
    gaps = ((start - end, end, start) for end, start in zip(max_ends, starts[1:]))
    widest_gaps = sorted(
        bounds for width, *bounds in nlargest(max_ranges - 1, gaps) if width > 1
    )
    next_starts = (start for _, start in widest_gaps)
    prev_ends = (end for end, _ in widest_gaps)
    return list(zip([*starts[:1], *next_starts], [*prev_ends, *max_ends[-1:]]))


def _any_of(conditions: Sequence[Column]) -> Column:
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    return _any_of(conditions[: len(conditions) // 2]) | _any_of(
        conditions[len(conditions) // 2 :]
    )


def build_range_filter(
    ranges: Iterable[tuple[int, int]], in_range: Callable[[int, int], Column]
) -> Column:
    """Build a predicate matching any of the ranges. With many ranges, narrow gaps also match."""
    return _any_of([in_range(*bounds) for bounds in merge_ranges(ranges, _MAX_RANGES)])

"""Joins and per-group aggregations that handle data skew by salting.

Adaptive query execution splits a skewed join only if neither side comes directly from an
aggregation, and it never splits a window. These helpers cover both cases without dropping rows.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# An aggregate that can be reapplied to its partial results: ``F.sum``, ``F.min`` or ``F.max``.
AggregateFunction = Callable[[Column | str], Column]

# A key is hot if it accounts for at least 1/N of the rows, so there are at most N hot keys.
_HOT_ONE_IN = 500
# Keys with fewer rows than this are not worth salting, regardless of their share.
MIN_HOT_ROWS = 1000
_NUM_SALTS = 256
MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def hash_salt(column: str) -> Column:
    """Derive a salt for ``with_group_values`` from a column that varies within each group."""
    return F.pmod(F.xxhash64(column), F.lit(_NUM_SALTS))


def with_group_values(
    df: DataFrame,
    keys: Sequence[str],
    lane: Column,
    values: Mapping[str, tuple[AggregateFunction, Column]],
) -> DataFrame:
    """Add group-level aggregates to each row, like a window partitioned by ``keys``.

    ``lane`` is a non-null salt expression that splits large groups. Rows are pre-aggregated per
    salt, and the partial results are combined per group and joined back on the keys and salt. Rows
    with a null key get null aggregates.
    """
    salted = df.withColumn("_lane", lane)
    window = Window.partitionBy(*keys)
    aggregates = (
        salted.groupBy(*keys, "_lane")
        .agg(
            *(agg_func(value).alias(name) for name, (agg_func, value) in values.items())
        )
        .withColumns(
            {
                name: agg_func(name).over(window)
                for name, (agg_func, _) in values.items()
            }
        )
    )
    return salted.join(aggregates, [*keys, "_lane"], "left").drop("_lane")


def find_hot_keys(facts: DataFrame, key: str) -> list:
    """Return a bounded list of ``key`` values, including null, with a large share of the rows."""
    top_k = F.expr(f"approx_top_k(`{key}`, {_HOT_ONE_IN}, {8 * _HOT_ONE_IN})")
    rows, candidates = facts.agg(F.count("*"), top_k).first()
    return [
        value
        for value, count in candidates
        if count >= max(rows / _HOT_ONE_IN, MIN_HOT_ROWS)
    ]


def find_hot_keys_from_counts(counts: DataFrame, key: str, rows: int) -> list:
    """Like ``find_hot_keys``, but use a precomputed ``count`` per key and the total ``rows``."""
    hot = counts.filter(F.col("count") >= max(rows / _HOT_ONE_IN, MIN_HOT_ROWS))
    return [value for (value,) in hot.select(key).collect()]


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    hot: list | None = None,
    and_on: Sequence[str] = (),
) -> DataFrame:
    """Perform an inner, left, semi or anti join, spreading hot keys in ``facts`` across tasks.

    Only lookup rows with hot keys are replicated. If ``hot`` is omitted, detecting the keys takes
    one pass over ``facts``, which should therefore be a plain scan. The salt comes from the input
    partition ID, so it also distributes identical rows and is stable across task retries.
    """
    hot = find_hot_keys(facts, key) if hot is None else hot
    join_keys = [key, *and_on]
    if not hot:
        return facts.join(lookup, join_keys, how)
    is_hot = F.col(key).isin(hot) | F.col(key).isNull()
    salt = F.when(is_hot, F.spark_partition_id() % _NUM_SALTS).otherwise(0)
    lookup_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, _NUM_SALTS - 1).otherwise(0))
    )
    replicated = lookup.filter(F.col(key).isNotNull()).withColumn("_salt", lookup_salts)
    return (
        facts.withColumn("_salt", salt)
        .join(replicated, [*join_keys, "_salt"], how)
        .drop("_salt")
    )


def _fits_broadcast(df: DataFrame, row_bytes: Column) -> bool:
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame, row_bytes: Column) -> DataFrame:
    """Hint a broadcast join if a materialized table is small enough, otherwise a sort-merge join.

    Spark's own estimate uses compressed file sizes, which can be far below the actual data size.
    """
    return df.hint("broadcast" if _fits_broadcast(df, row_bytes) else "merge")


class SkewAwareLookup:
    """A lookup table joined on ``keys``, using a broadcast join if small or else a salted join."""

    def __init__(
        self, table: DataFrame, keys: Sequence[str], row_bytes: Column
    ) -> None:
        self._table, self._keys = table, list(keys)
        self.is_broadcast = _fits_broadcast(table, row_bytes)

    def join(self, facts: DataFrame, how: str, distinct: bool = False) -> DataFrame:
        """Perform an inner, left, semi or anti join, deduplicating the lookup if ``distinct``."""
        table = self._table.distinct() if distinct else self._table
        if self.is_broadcast:
            return facts.join(F.broadcast(table), self._keys, how)
        facts, table = (
            df.withColumn("_keys", F.xxhash64(*self._keys)) for df in (facts, table)
        )
        return salted_join(
            facts, table.hint("merge"), "_keys", how, None, self._keys
        ).drop("_keys")

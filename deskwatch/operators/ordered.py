"""Order-dependent operations per key that avoid shuffling all of a key's rows to one task.

Each key's rows are split into consecutive segments and processed in parallel. Only per-segment
summaries are then combined, to carry totals or open runs across segment boundaries.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskwatch.functions.amounts import is_true
from deskwatch.functions.clock import HOUR, to_epoch_seconds

ContinuationPredicate = Callable[[Column, Column], Column]


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    segment: Column,
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_<name>``, the cumulative sum or maximum per key, ordered by ``order``.

    Rows that tie on ``order`` get the same result. ``order`` must not be null, and ``segment``
    must be non-decreasing in ``order``, for example the date of a timestamp.
    """
    agg_fns = dict.fromkeys(sums, F.sum) | dict.fromkeys(maxima, F.max)
    running_aggs = {f"running_{name}": agg_fn for name, agg_fn in agg_fns.items()}
    segmented = df.withColumns(
        {"_segment": segment} | {f"running_{n}": F.col(n) for n in agg_fns}
    )

    prior_segments = Window.partitionBy(*keys).orderBy("_segment")
    prior_segments = prior_segments.rowsBetween(Window.unboundedPreceding, -1)
    carry_forward = (
        segmented.groupBy(*keys, "_segment")
        .agg(*(agg_fn(name).alias(name) for name, agg_fn in running_aggs.items()))
        .withColumns(
            {
                name: agg_fn(name).over(prior_segments)
                for name, agg_fn in running_aggs.items()
            }
            | {"_brought_forward": F.count("*").over(prior_segments) > 0}
        )
        .filter("_brought_forward")
    )

    # A carry-forward row has a null order value, so it sorts first and seeds its segment's totals.
    window = Window.partitionBy(*keys, "_segment").orderBy(F.asc_nulls_first(order))
    return (
        segmented.unionByName(carry_forward, allowMissingColumns=True)
        .withColumns(
            {name: agg_fn(name).over(window) for name, agg_fn in running_aggs.items()}
        )
        .filter(F.col("_brought_forward").isNull())
        .drop("_segment", "_brought_forward")
    )


def with_totals_as_of(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    time_col: str,
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Add to each probe row the sums and maxima of its key's events at or before its timestamp.

    Replaces a range join with a linear pass over the sorted union of both inputs. The added
    columns keep their names from ``events`` and are null when no event matches.
    """
    timeline = probes.withColumn("_probe", F.lit(True)).unionByName(
        events.select(key, time_col, *sums, *maxima), allowMissingColumns=True
    )
    hour = F.floor(to_epoch_seconds(F.col(time_col)) / HOUR)
    totals = with_running_totals(timeline, [key], time_col, hour, sums, maxima)
    as_of_cols = (F.col(f"running_{name}").alias(name) for name in (*sums, *maxima))
    return totals.filter("_probe").select(*probes.columns, *as_of_cols)


def _merge_adjacent_runs(
    partial_runs: DataFrame,
    keys: Sequence[str],
    continues: ContinuationPredicate,
    sums: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy(*keys, "_lane").orderBy("start")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    previous = F.lag("last_value").over(window)
    extends_run = F.col("_open_start") & continues(previous, F.col("first_value"))
    return (
        partial_runs.withColumn("_breaks", (~is_true(extends_run)).cast("long"))
        .withColumn("_run", F.sum("_breaks").over(running_window))
        .groupBy(*keys, "_lane", "_run")
        .agg(
            F.min("segment").alias("segment"),
            F.min("start").alias("start"),
            F.min_by("first_value", "start").alias("first_value"),
            F.max_by("last_value", "start").alias("last_value"),
            *(F.sum(name).alias(name) for name in ("length", *sums)),
        )
    )


def find_runs(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    continues: ContinuationPredicate,
    sums: Sequence[str] = (),
    segments: int | None = None,
) -> DataFrame:
    """Return one row per maximal run of consecutive rows meeting ``continues(previous, current)``.

    ``order`` must be unique within a key. Each run has its keys, the ``order`` columns of its first
    row, ``first_value``, ``last_value``, ``length``, the ``sums`` and its starting ``segment``.
    Segments are range partitions of roughly equal size, so they adapt to skew in keys or times.
    """
    partition_args = [*keys, *order] if segments is None else [segments, *keys, *order]
    single_row_runs = (
        df.select(*keys, *order, value, *sums)
        .repartitionByRange(*partition_args)
        .withColumn("segment", F.spark_partition_id())
        .withColumns(
            {
                "start": F.struct(*order),
                "first_value": F.col(value),
                "last_value": F.col(value),
                "length": F.lit(1),
                "_lane": F.col("segment"),
                "_open_start": F.lit(True),
            }
        )
    )
    partial_runs = _merge_adjacent_runs(single_row_runs, keys, continues, sums)

    # Only a segment's first and last runs can cross a boundary, so only they go to a shared bucket.
    is_first = F.col("_run") == 1
    is_last = F.col("_run") == F.max("_run").over(Window.partitionBy(*keys, "_lane"))
    partial_runs = partial_runs.withColumns(
        {
            "_lane": F.when(is_first | is_last, -1).otherwise(F.col("_lane")),
            "_open_start": is_first,
        }
    )
    return _merge_adjacent_runs(partial_runs, keys, continues, sums).select(
        *keys, "start.*", "first_value", "last_value", "length", *sums, "segment"
    )

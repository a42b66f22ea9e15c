"""Distributed prefix sums over a table or large groups, without moving all rows to one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from deskwatch.scratch import materialize


def _exclusive_running_sum(value: Column | str, window: WindowSpec) -> Column:
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(preceding_rows), F.lit(0))


def with_prefix_sums(
    df: DataFrame,
    order_by: Sequence[str],
    sums: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add an exclusive prefix sum for each entry in ``sums``, computed per ``within`` group.

    Rows are range-partitioned and materialized, so partition assignments stay stable even if an
    executor is lost. Only per-partition totals are combined to compute each partition's offset.
    Null keys form their own group. ``order_by`` should uniquely order the rows of a group, which
    makes the result independent of partition boundaries.
    """
    partitioned = df.repartitionByRange(*within, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    segmented = materialize(partitioned).withColumn(
        "_piece", F.struct(*within, "_range")
    )
    offset_window = Window.partitionBy(*(f"_piece.{name}" for name in within)).orderBy(
        "_piece._range"
    )
    totals = segmented.groupBy("_piece").agg(
        *(F.sum(value).alias(name) for name, value in sums.items())
    )
    offsets = totals.select(
        "_piece",
        F.struct(
            *(_exclusive_running_sum(name, offset_window).alias(name) for name in sums)
        ).alias("_base"),
    )
    segment_window = Window.partitionBy("_piece").orderBy(*order_by)
    output_cols = {
        name: F.col("_base")[name] + _exclusive_running_sum(sums[name], segment_window)
        for name in sums
    }
    return (
        segmented.join(offsets, "_piece")
        .withColumns(output_cols)
        .drop("_piece", "_range", "_base")
    )

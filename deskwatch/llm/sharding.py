"""Partition a corpus into contiguous shards of roughly equal byte size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskwatch.llm.documents import (
    join_document_columns,
    document_key,
    text_bytes,
    unique_column_name,
)
from deskwatch.llm.prefix_sums import with_prefix_sums
from deskwatch.operators.skew import hash_salt, with_group_values
from deskwatch.scratch import materialize, staged

# Capped because one row per shard is broadcast.
MAX_SHARDS = 1_000_000
# A position times the number of shards can overflow a long.
_EXACT_DECIMAL_TYPE = "decimal(20,0)"


def _assign_positions(
    entries: DataFrame, max_group_fraction: float
) -> tuple[DataFrame, int]:
    """Return the entries with cumulative positions, and their total length, both in half bytes.

    ``middle`` is the midpoint of an entry's first row, and ``pitch`` is the stride between its
    duplicates. All rows with identical text use their group's midpoint, which snaps a shard
    boundary to the nearer edge of the group. The exception is a group larger than both the largest
    document and ``max_group_fraction`` of the total size, which may be split.
    """
    size = F.col("size")
    entry_bytes = size * F.col("rows")
    with staged(
        with_prefix_sums(
            entries, ["key"], {"start": entry_bytes, "rank": F.col("rows")}
        )
    ) as offsets:
        total, max_size = offsets.agg(F.sum(entry_bytes), F.max(size)).first()
        start, group_start, group_end = map(
            F.col, ("start", "group_start", "group_end")
        )
        grouped = with_group_values(
            offsets.withColumn("group", F.col("key.text_hash")),
            ["group"],
            hash_salt("key"),
            {"group_start": (F.min, start), "group_end": (F.max, start + entry_bytes)},
        )
        colocate = group_end - group_start <= max(
            max_size or 0, int((total or 0) * max_group_fraction)
        )
        midpoint = F.when(colocate, group_start + group_end).otherwise(2 * start + size)
        stride = F.when(colocate, 0).otherwise(2 * size)
        columns = (
            "key",
            "size",
            "rows",
            "rank",
            midpoint.alias("middle"),
            stride.alias("pitch"),
        )
        return materialize(grouped.select(*columns)), 2 * (total or 1)


def _shard_at(position: Column, total_length: int, num_shards: int) -> Column:
    shard = F.call_function(
        "div",
        position.cast(_EXACT_DECIMAL_TYPE) * num_shards,
        F.lit(total_length).cast(_EXACT_DECIMAL_TYPE),
    )
    return F.least(shard, F.lit(num_shards - 1)).cast("int")


def _shard_start_ranks(
    positions: DataFrame, total_length: int, num_shards: int
) -> DataFrame:
    """Return the rank of each shard's first row, even if a boundary falls between duplicates."""
    midpoint, stride = F.col("middle"), F.col("pitch")
    shard_range = (
        _shard_at(midpoint + index * stride, total_length, num_shards)
        for index in (0, F.col("rows") - 1)
    )
    boundary_offset = (
        F.col("shard").cast(_EXACT_DECIMAL_TYPE) * total_length
        - midpoint.cast(_EXACT_DECIMAL_TYPE) * num_shards
    )
    rows_before_boundary = (
        F.call_function(
            "div", boundary_offset - 1, stride.cast(_EXACT_DECIMAL_TYPE) * num_shards
        )
        + 1
    )
    rank = F.col("rank") + F.when(boundary_offset > 0, rows_before_boundary).otherwise(
        0
    )
    entry_shards = positions.withColumn("shard", F.explode(F.sequence(*shard_range)))
    return entry_shards.groupBy("shard").agg(F.min(rank))


def assign_shards(
    docs: DataFrame, num_shards: int, record_overhead: int = 8, tolerance: float = 0.05
) -> DataFrame:
    """Add ``size``, ``shard`` (zero-based) and ``slot`` (consecutive from 0 per shard) to each row.

    A document's size is the UTF-8 length of its text plus ``record_overhead``. Documents are
    ordered by text hash, then by id, and split at equal intervals of cumulative size, so each shard
    is a contiguous range. A shard's size differs from the mean by at most ``tolerance`` times the
    mean or the size of the largest document, whichever is greater. Identical texts share a shard
    unless their combined size exceeds that limit.

    A null text counts as zero bytes, and null ids sort first among identical texts. Rows with the
    same id and text count as separate documents. Existing columns with the output names are
    overwritten. Small inputs may leave some shards empty, and empty input produces empty output.
    """
    if not 1 <= num_shards <= MAX_SHARDS:
        raise ValueError(f"the number of shards must lie between 1 and {MAX_SHARDS}")
    doc_sizes = docs.select(
        document_key().alias("key"), (text_bytes() + record_overhead).alias("size")
    )
    entries = doc_sizes.groupBy("key", "size").agg(F.count("*").alias("rows"))
    positions, total_length = _assign_positions(entries, tolerance / num_shards)

    def build_shard_columns(
        entry: Column, duplicate_index: Column
    ) -> dict[str, Column]:
        shard = _shard_at(
            entry["middle"] + duplicate_index * entry["pitch"], total_length, num_shards
        )
        return {
            "size": entry["size"],
            "shard": shard,
            "slot": entry["rank"] + duplicate_index,
        }

    shard_column = unique_column_name(docs, "number")
    first_rank_column = unique_column_name(docs, "first_rank")
    first_ranks = _shard_start_ranks(positions, total_length, num_shards).toDF(
        shard_column, first_rank_column
    )
    return (
        join_document_columns(docs, document_key(), positions, build_shard_columns)
        .join(F.broadcast(first_ranks), F.col("shard") == F.col(shard_column))
        .withColumn("slot", F.col("slot") - F.col(first_rank_column))
        .drop(shard_column, first_rank_column)
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new path, partitioned by ``shard``.

    A large shard is written by multiple tasks. Reading its files by name gives rows in slot order.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)

"""Sorted-neighbourhood search for rows with similar hashes, using a single full shuffle.

Each task slides a window over its own range partition and also emits the rows at both boundaries.
Only those boundary rows are needed to evaluate the windows that span partitions.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from deskwatch.llm.prefix_sums import with_prefix_sums
from deskwatch.scratch import materialize, staged

_SORT_COLUMNS = ["lane", "hashes", "node"]
_BLOCK_ROWS = 1024
_POPCOUNT_TABLE = np.array([byte.bit_count() for byte in range(256)], np.uint8)
# Pair rows populate node, partner and block. Boundary rows populate the sort columns and steps.
_SCAN_SCHEMA = pa.schema(
    {"hashes": pa.list_(pa.int64())}
    | dict.fromkeys(["lane", "node", "steps", "partner", "block"], pa.int64())
)


def _build_scan_batch(**columns: pa.Array | np.ndarray) -> pa.RecordBatch:
    null_columns = {
        field.name: pa.nulls(len(columns["node"]), field.type) for field in _SCAN_SCHEMA
    }
    return pa.RecordBatch.from_pydict(null_columns | columns, _SCAN_SCHEMA)


def _find_close_pair_indices(rows: pa.Table, window: int, max_bits: int) -> np.ndarray:
    """Return the lower and higher row index of each close pair in the sorted rows."""
    lanes, index_pairs = rows["lane"].to_numpy(), []
    hashes = rows["hashes"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    for offset in range(1, window + 1):
        distances = _POPCOUNT_TABLE[
            (hashes[:-offset] ^ hashes[offset:]).view(np.uint8)
        ].sum(axis=1)
        left_idx = np.flatnonzero(
            (distances <= max_bits) & (lanes[:-offset] == lanes[offset:])
        )
        index_pairs.append([left_idx, left_idx + offset])
    return np.concatenate(index_pairs, axis=1)


def _scan_partition(
    window: int, max_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a sorted partition's close pairs, followed by its boundary rows.

    ``steps`` is the distance in rows from each boundary row to the next.
    """
    first_block = TaskContext.get().partitionId() << 32
    rows_seen = 0
    for batch in filter(len, batches):
        batch_rows = pa.Table.from_batches([batch])
        if not rows_seen:
            head = tail = batch_rows[:0]
        rows = pa.concat_tables([tail, batch_rows])
        index_pairs = _find_close_pair_indices(rows, window, max_bits)
        nodes = rows["node"].to_numpy()
        left_idx, right_idx = index_pairs[:, index_pairs[1] >= len(tail)]
        blocks = first_block + (rows_seen - len(tail) + left_idx) // _BLOCK_ROWS
        yield _build_scan_batch(
            node=nodes[left_idx], partner=nodes[right_idx], block=blocks
        )
        head = pa.concat_tables([head, batch_rows])[:window]
        tail = rows[-window:]
        rows_seen += len(batch_rows)
    if rows_seen:
        boundary_rows = pa.concat_tables(
            [head, tail[max(len(head) + len(tail) - rows_seen, 0) :]]
        )
        steps = np.ones(len(boundary_rows), np.int64)
        steps[len(head) - 1] += rows_seen - len(boundary_rows)
        yield _build_scan_batch(
            steps=steps,
            **{name: boundary_rows[name].combine_chunks() for name in _SORT_COLUMNS},
        )


def _find_cross_partition_pairs(
    boundary_rows: DataFrame, window: int, max_bits: int
) -> DataFrame:
    """Find close pairs among partition boundary rows and assign them negative block ids."""
    ranked = materialize(
        with_prefix_sums(boundary_rows, _SORT_COLUMNS, {"rank": F.col("steps")})
    )
    candidates = ranked.selectExpr(
        "lane", "rank", "node AS partner", "hashes AS theirs"
    )
    distances = "zip_with(hashes, theirs, (ours, other) -> bit_count(ours ^ other))"
    return (
        ranked.withColumn(
            "rank", F.expr(f"explode(sequence(rank + 1, rank + {window}))")
        )
        .join(candidates, ["lane", "rank"])
        .where(
            F.expr(f"aggregate({distances}, 0, (sum, bits) -> sum + bits)") <= max_bits
        )
        .selectExpr("node", "partner", f"-1 - rank div {_BLOCK_ROWS} AS block")
    )


def find_window_pairs(hashed: DataFrame, window: int, max_bits: int) -> DataFrame:
    """Return ``src``, ``dst`` (the larger id) and ``block`` for each distinct pair of close nodes.

    ``hashed`` has long columns ``lane`` and ``node``, and ``hashes``, a fixed-length array of
    longs. Each lane is sorted by hashes, then by node. Two rows in a lane are close if they are at
    most ``window`` positions apart and their Hamming distance is at most ``max_bits``. The pairs do
    not depend on partition boundaries, and each block spans at most about a thousand nodes.
    """
    partitioned = (
        hashed.select(_SORT_COLUMNS)
        .repartitionByRange(*_SORT_COLUMNS)
        .sortWithinPartitions(_SORT_COLUMNS)
    )
    scan = partial(_scan_partition, window, max_bits)
    with staged(
        partitioned.mapInArrow(scan, from_arrow_schema(_SCAN_SCHEMA))
    ) as scanned:
        local_pairs = scanned.select("node", "partner", "block").dropna()
        boundary_pairs = _find_cross_partition_pairs(
            scanned.select(*_SORT_COLUMNS, "steps").dropna(), window, max_bits
        )
        pair_key = F.least("node", "partner").alias("src"), F.greatest(
            "node", "partner"
        ).alias("dst")
        pairs = local_pairs.unionByName(boundary_pairs).groupBy(*pair_key)
        return materialize(pairs.agg(F.min("block").alias("block")))

"""Test that sliding windows over sorted hashes match a single sorted list for any partitioning."""

from itertools import combinations

import numpy as np
import pytest

from deskwatch.llm.sorted_windows import find_window_pairs
from deskwatch.session import session_settings

WINDOW, MAX_BITS = 5, 62


def reference_window_pairs(rows):
    def hamming_distance(left, right):
        return sum(((a ^ b) % 2**64).bit_count() for a, b in zip(left, right))

    return {
        (min(a[2], b[2]), max(a[2], b[2]))
        for (i, a), (j, b) in combinations(enumerate(sorted(rows)), 2)
        if a[0] == b[0] and j - i <= WINDOW and hamming_distance(a[1], b[1]) <= MAX_BITS
    }


@pytest.mark.parametrize("ranges, batch_rows", [(1, 3), (7, 8), (64, 1000)])
def test_pairs_are_independent_of_partition_count_and_batch_size(
    spark, ranges, batch_rows
):
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63, (3, 70, 2))
    hashes[0, :30] = hashes[0, 0]
    rows = [
        (lane, hashes[lane, node].tolist(), node) for lane, node in np.ndindex(3, 70)
    ]
    hashes_df = spark.createDataFrame(rows, "lane long, hashes array<long>, node long")
    settings = {
        "spark.sql.shuffle.partitions": str(ranges),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows),
    }
    with session_settings(spark, settings):
        actual = find_window_pairs(hashes_df, WINDOW, MAX_BITS).collect()
    assert sorted((row.src, row.dst) for row in actual) == sorted(
        reference_window_pairs(rows)
    )

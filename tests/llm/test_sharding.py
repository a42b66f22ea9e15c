"""Test shard balance, ordering, slot assignment and the write/read round trip."""

from collections import defaultdict
from random import Random

from pyspark.sql import functions as F

from deskwatch.llm.sharding import assign_shards, write_shards
from deskwatch.session import session_settings
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, read_stored_rows, collect_tuples


def group_by_shard(rows: list) -> dict[int, list]:
    """Group rows by shard in slot order, asserting that slots are contiguous from 0."""
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.shard, row.slot)):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


def test_shards_are_contiguous_and_balanced_with_large_duplicate_group(spark):
    rng = Random(1)
    texts = [generate_text(rng, rng.randint(1, 90), "ру") for _ in range(400)]
    small_group_texts = [generate_text(rng, 20, "ру") for _ in range(150)]
    docs = make_documents(
        spark, enumerate(texts + small_group_texts * 3 + ["the same " * 60] * 400)
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        rows = assign_shards(docs, 12).withColumn("hash", F.xxhash64("text")).collect()
    shards = group_by_shard(rows)
    assert len(rows) == 1250 and list(shards) == list(range(12))
    assert all(row.size == len(row.text.encode()) + 8 for row in rows)

    target_size = sum(row.size for row in rows) / 12
    max_row_size = max(row.size for row in rows)
    assert all(
        abs(sum(row.size for row in shard) - target_size) <= max_row_size
        for shard in shards.values()
    )
    sort_keys = [(row.hash, row.doc_id) for shard in shards.values() for row in shard]
    assert sort_keys == sorted(sort_keys)
    assert (
        len({(row.text, row.shard) for row in rows if row.text in small_group_texts})
        == 150
    )
    assert_same_rows(
        collect_tuples(assign_shards(docs.repartition(3), 12)),
        [row[:-1] for row in rows],
    )


def test_shards_are_balanced_when_identical_rows_span_multiple_shards(spark):
    rng = Random(4)
    unique_rows = [(n, generate_text(rng, rng.randint(1, 12))) for n in range(1500)]
    docs = make_documents(
        spark,
        unique_rows + [(None, generate_text(rng, 7))] * 1200 + unique_rows[:1] * 700,
    )
    rows = assign_shards(docs.repartition(5), 24).collect()
    shards = group_by_shard(rows)
    assert len(rows) == 3400 and list(shards) == list(range(24))
    target_size = sum(row.size for row in rows) / 24
    max_row_size = max(row.size for row in rows)
    assert all(
        abs(sum(row.size for row in shard) - target_size) <= max_row_size
        for shard in shards.values()
    )


def test_shard_boundaries_snap_to_nearest_group_boundary(spark):
    docs = make_documents(spark, [(n, f"{n % 1001:0100}") for n in range(3003)])
    sorted_rows = sorted(collect_tuples(docs.select(F.xxhash64("text"), "doc_id")))
    expected, row_counts = [], [0] * 24
    for position, (_, doc_id) in enumerate(sorted_rows):
        shard = (2 * (position // 3) + 1) * 24 // (2 * 1001)
        expected.append((doc_id, shard, row_counts[shard]))
        row_counts[shard] += 1
    assert_same_rows(
        collect_tuples(assign_shards(docs, 24).select("doc_id", "shard", "slot")),
        expected,
    )


def test_duplicate_with_midpoint_on_boundary_starts_next_shard(spark):
    assignments = assign_shards(make_documents(spark, [(1, "ab")] * 6), 4).select(
        "shard", "slot"
    )
    assert_same_rows(
        collect_tuples(assignments), [(0, 0), (1, 0), (1, 1), (2, 0), (3, 0), (3, 1)]
    )


def test_write_shards_preserves_row_order(spark, tmp_path):
    rng = Random(2)
    sharded = assign_shards(
        make_documents(spark, [(n, generate_text(rng, 9)) for n in range(200)]), 3
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_shards(sharded, f"{tmp_path}/shards")
    for shard, rows in group_by_shard(sharded.collect()).items():
        stored_rows = read_stored_rows(tmp_path / f"shards/shard={shard}")
        assert [row[:2] for row in stored_rows] == [row[:2] for row in rows]


def test_edge_case_rows_and_empty_input(spark):
    rows = make_edge_case_rows(Random(3))
    docs = with_conflicting_columns(make_documents(spark, rows))
    actual = assign_shards(docs, 24).collect()
    expected_sizes = [(n, len((text or "").encode()) + 8) for n, text, *_ in rows]
    assert_same_rows([(row.doc_id, row.size) for row in actual], expected_sizes)
    assert set(group_by_shard(actual)) <= set(range(24)) and {
        row.key for row in actual
    } == {"mine"}
    assert assign_shards(docs.limit(0), 24).collect() == []

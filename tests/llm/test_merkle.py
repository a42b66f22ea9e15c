"""Test Merkle manifests, proofs and audits against an in-memory reference tree."""

from random import Random

import pytest
from pyspark.sql import functions as F

from deskwatch.llm.merkle import (
    TreeLayout,
    audit_copy,
    build_manifest,
    compute_root_from_proof,
    find_unexpected_rows,
    read_manifest,
    write_manifest,
)
from deskwatch.llm.queries import copy_audit
from tests.llm.corpus import make_edge_case_rows, with_conflicting_columns
from tests.llm.plain_merkle import (
    digest,
    fold,
    leaf,
    build_rows_with_proofs,
    make_row,
    make_dataframe,
)
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.tables import load_rows


def assert_valid_proofs(docs, rows: list[dict], layout: TreeLayout) -> None:
    audit_df = audit_copy(build_manifest(docs, layout), docs)
    recomputed_df = audit_df.withColumn(
        "again", compute_root_from_proof(F.col("leaf"), F.col("proof"))
    )
    expected = [
        (row["doc_id"], leaf_hash, subroot, root, proof, root, True, root)
        for row, leaf_hash, subroot, root, proof in build_rows_with_proofs(
            rows, layout.fan_out
        )
    ]
    assert_same_rows(collect_tuples(recomputed_df), expected)


def test_two_row_manifest_matches_hand_computed_hashes(spark):
    docs = make_dataframe(spark, [make_row(10, None, source=""), make_row(2, "é")])
    left_hash = digest("1:23:web2:en1:12:é")
    right_hash = digest("2:100:2:en--")
    manifest = build_manifest(docs)
    assert manifest.root == digest(left_hash, right_hash)
    proofs = collect_tuples(audit_copy(manifest, docs).select("doc_id", "proof"))
    assert sorted(proofs) == [(2, ["", right_hash]), (10, [left_hash, ""])]


def test_proofs_are_valid_at_fan_out_and_superblock_boundaries(spark):
    sizes = [1, 2, 3, 4, 8, 9, 10, 18, 19, 27, 28, 81, 82, 91]
    rows = [
        make_row(n * 100 + size, "x", f"l{size}") for size in sizes for n in range(size)
    ]
    assert_valid_proofs(
        make_dataframe(spark, rows), rows, TreeLayout(fan_out=3, superblock_levels=2)
    )


def test_proofs_are_valid_for_edge_case_and_skewed_rows(spark):
    rows = [make_row(*values) for values in make_edge_case_rows(Random(1))] + [
        make_row(7, "same")
    ] * 1200
    rows += [
        make_row(7, "other"),
        make_row(2**63 - 1, "a", ""),
        make_row(1, "b", "￿"),
        make_row(1, "c", "😀"),
    ]
    docs = with_conflicting_columns(make_dataframe(spark, rows)).repartition(3)
    assert_valid_proofs(docs, rows, TreeLayout(superblock_levels=2))


def test_single_leaf_is_root_and_empty_manifest_has_no_root(spark):
    docs = make_dataframe(spark, [make_row(1, "a")])
    assert_valid_proofs(docs, [make_row(1, "a")], TreeLayout())
    empty_manifest = build_manifest(docs.limit(0))
    assert (
        empty_manifest.root is None and audit_copy(empty_manifest, docs).collect() == []
    )
    pytest.raises(ValueError, TreeLayout, fan_out=1)


def test_stored_manifest_detects_changed_missing_and_added_rows(spark, tmp_path):
    rows = [make_row(n, f"text {n}") for n in range(12)]
    write_manifest(build_manifest(make_dataframe(spark, rows)), f"{tmp_path}/manifest")
    manifest = read_manifest(spark, f"{tmp_path}/manifest")
    unexpected_rows = [make_row(0, "text 0", "fr"), make_row(99, "added"), rows[5]]
    copy_df = make_dataframe(spark, unexpected_rows + rows[2:])
    failed_df = audit_copy(manifest, copy_df).filter(~F.col("verified"))
    wrong_root = fold(leaf(unexpected_rows[0]), build_rows_with_proofs(rows)[0][-1])
    assert_same_rows(
        collect_tuples(failed_df.select("doc_id", "folded_root")),
        [(0, wrong_root), (1, None)],
    )
    expected = [(row["doc_id"], leaf(row), 1) for row in unexpected_rows]
    assert_same_rows(collect_tuples(find_unexpected_rows(manifest, copy_df)), expected)


def test_sample_data_audit_matches_reference(spark, sample_dir):
    def maybe_corrupt(row: dict) -> dict:
        return row | {"n_chars": -1} if row["doc_id"] % 4 == 0 else row

    rows = load_rows(sample_dir, "documents")
    expected = [
        (
            row["doc_id"],
            *digests,
            digest(*proof),
            fold(leaf(copied_row), proof),
            copied_row is row,
        )
        for row, *digests, proof in build_rows_with_proofs(rows)
        for copied_row in [maybe_corrupt(row)]
    ]
    audit_df = copy_audit(
        spark, sample_dir, make_dataframe(spark, list(map(maybe_corrupt, rows)))
    )
    assert_same_rows(collect_tuples(audit_df), expected)

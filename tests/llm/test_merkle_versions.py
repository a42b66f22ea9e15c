"""Test manifest updates, diffs and subset audits against in-memory reference trees."""

from random import Random

import pytest

from deskwatch.llm.merkle import (
    TreeLayout,
    audit_copy,
    build_manifest,
    read_manifest,
    write_manifest,
)
from deskwatch.llm.merkle_versions import (
    audit_subset,
    find_changed_superblocks,
    compare_manifests,
    update_manifest,
)
from tests.llm.corpus import make_edge_case_rows, with_conflicting_columns
from tests.llm.plain_merkle import (
    fold,
    leaf,
    build_rows_with_proofs,
    make_row,
    make_dataframe,
)
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.tables import create_df

LAYOUT = TreeLayout(fan_out=4, superblock_levels=2)
# The duplicates of ID 200 exactly fill the last superblock of their tree.
ROWS = [make_row(n, f"text {n}", "de") for n in range(100)] + [
    make_row(200, "same", "de")
] * 28
ROWS += [
    make_row(doc_id, text, None) for doc_id, text, *_ in make_edge_case_rows(Random(1))
]


@pytest.fixture(scope="module")
def manifest(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("versions") / "manifest")
    write_manifest(build_manifest(make_dataframe(spark, ROWS), LAYOUT), path)
    return read_manifest(spark, path)


def test_update_matches_full_rebuild_and_diff_reports_changes(spark, manifest):
    upserts = [
        make_row(3, "edited", "de"),
        make_row(4, "text 4", "fr"),
        ROWS[5],
        make_row(None, "no id"),
    ]
    upserts += [make_row(300, None, None)] * 2
    removed_ids = create_df(spark, "doc_id int", [(3,), (50,), (200,), (999,)])
    updated = update_manifest(
        manifest, with_conflicting_columns(make_dataframe(spark, upserts)), removed_ids
    )
    current_rows = [
        row for row in ROWS if row["doc_id"] not in (3, 4, 5, 50, 200, None)
    ] + upserts
    audit_df = audit_copy(updated, make_dataframe(spark, current_rows)).drop(
        "folded_root"
    )
    expected = [
        (row["doc_id"], *proof_fields, True)
        for row, *proof_fields in build_rows_with_proofs(current_rows, 4)
    ]
    assert_same_rows(collect_tuples(audit_df), expected)
    expected_changes = [(doc_id, "changed") for doc_id in (3, 4, None)]
    expected_changes += [(50, "removed"), (200, "removed"), (300, "added")]
    assert_same_rows(
        collect_tuples(compare_manifests(manifest, updated)), expected_changes
    )


def test_edit_and_appended_duplicate_change_only_their_superblocks(spark, manifest):
    upserts = [make_row(40, "edited", "de")] + [make_row(200, "same", "de")] * 29
    updated = update_manifest(manifest, make_dataframe(spark, upserts))
    changed_superblocks = find_changed_superblocks(manifest, updated).select(
        "superblock.*"
    )
    assert_same_rows(collect_tuples(changed_superblocks), [("de", 2), ("de", 8)])
    changes = collect_tuples(compare_manifests(manifest, updated))
    assert_same_rows(changes, [(40, "changed"), (200, "changed")])


def test_subset_is_verified_against_full_manifest_root(spark, manifest):
    tampered_row = make_row(70, "forged", "de")
    subset = [
        ROWS[1],
        tampered_row,
        make_row(999, "unknown"),
        *(row for row in ROWS if row["doc_id"] is None),
    ]
    expected = [
        (
            row["doc_id"],
            *digests,
            proof,
            fold(leaf(audited_row), proof),
            audited_row is row,
        )
        for row, *digests, proof in build_rows_with_proofs(ROWS, 4)
        if row["doc_id"] in (1, 70, None)
        for audited_row in [tampered_row if row["doc_id"] == 70 else row]
    ]
    audit_df = audit_subset(
        manifest, with_conflicting_columns(make_dataframe(spark, subset))
    )
    assert_same_rows(collect_tuples(audit_df), expected)


def test_handles_noop_update_empty_subset_and_layout_mismatch(spark, manifest):
    empty_df = make_dataframe(spark, [])
    assert update_manifest(manifest, empty_df, empty_df).root == manifest.root
    assert compare_manifests(manifest, manifest).isEmpty()
    assert audit_subset(manifest, empty_df).isEmpty()
    pytest.raises(ValueError, compare_manifests, manifest, build_manifest(empty_df))

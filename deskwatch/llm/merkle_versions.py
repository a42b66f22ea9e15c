"""Incremental manifest updates that avoid re-reading unchanged texts.

Comparisons and partial audits also operate per superblock, skipping those whose roots match or that
contain none of the requested rows.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskwatch.llm.documents import KEY_ROW_BYTES
from deskwatch.llm.merkle import (
    Manifest,
    audit_copy,
    hash_rows,
    doc_id_as_string,
    build_manifest_from_digests,
)
from deskwatch.operators.skew import broadcast_if_small, salted_join
from deskwatch.scratch import materialize


def _ids(df: DataFrame) -> DataFrame:
    ids = materialize(df.select(doc_id_as_string()).distinct())
    return broadcast_if_small(ids, F.lit(KEY_ROW_BYTES))


def _join_on_doc_id(df: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    return salted_join(df.select("*", doc_id_as_string()), ids, "id", how).drop("id")


def _superblock_key(block: Column) -> Column:
    """Wrap ``tree`` and ``block`` in a struct to get a null-safe join key."""
    return F.struct("tree", block.alias("block")).alias("superblock")


def _filter_manifest(manifest: Manifest, superblocks: DataFrame) -> Manifest:
    """Filter a manifest to the given superblocks. Their proofs still resolve to the same root."""
    row_bytes = F.octet_length(F.concat_ws("", "superblock.tree")) + KEY_ROW_BYTES
    superblock_keys = broadcast_if_small(superblocks, row_bytes)

    def filter_to_superblocks(df: DataFrame, block: Column) -> DataFrame:
        return df.join(
            superblock_keys, _superblock_key(block) == F.col("superblock"), "left_semi"
        )

    leaves = materialize(
        filter_to_superblocks(manifest.leaves, manifest.layout.block_number())
    )
    return replace(
        manifest,
        leaves=leaves,
        outer=filter_to_superblocks(manifest.outer, F.col("block")),
    )


def update_manifest(
    manifest: Manifest, upserts: DataFrame, deletes: DataFrame | None = None
) -> Manifest:
    """Return the manifest after removing each ``doc_id`` in ``deletes`` and applying ``upserts``.

    Equivalent to ``build_manifest`` on the updated dataset, but only ``upserts`` is read and
    hashed. Upserts replace all existing rows with the same id (including null), even in another
    tree, and take precedence over deletes. Each duplicate row gets its own leaf. Unknown ids in
    ``deletes``, other columns and empty inputs have no effect.
    """
    new_leaves = hash_rows(upserts, manifest.layout)
    stale_ids = new_leaves.select("doc_id")
    if deletes is not None:
        stale_ids = stale_ids.union(deletes.select("doc_id"))
    unchanged_leaves = _join_on_doc_id(
        manifest.leaves.drop("position"), _ids(stale_ids), "left_anti"
    )
    return build_manifest_from_digests(
        unchanged_leaves.unionByName(new_leaves), manifest.layout
    )


def find_changed_superblocks(old: Manifest, new: Manifest) -> DataFrame:
    """Return the ``superblock`` key (``tree``, ``block``) of each superblock that differs.

    A changed row affects one superblock. An insert or delete also shifts later rows in its tree.
    """
    if old.layout != new.layout:
        raise ValueError("manifests of different layouts cannot be compared")
    block_key = _superblock_key(F.col("block"))
    block_roots = old.outer.select(block_key, "top").union(
        new.outer.select(block_key, "top")
    )
    unmatched = (
        block_roots.groupBy("superblock", "top").count().filter(F.col("count") == 1)
    )
    return unmatched.select("superblock").distinct()


def compare_manifests(old: Manifest, new: Manifest) -> DataFrame:
    """Return each ``doc_id`` whose rows differ, with its ``change``: added, removed or changed.

    No text is read. An id (including null) is changed if it appears in both versions with different
    rows or duplicate counts. Identical or empty manifests return no rows.
    """
    superblocks = materialize(find_changed_superblocks(old, new))
    old_leaves, new_leaves = (
        _filter_manifest(version, superblocks).leaves.select(
            "doc_id", "digest", F.lit(sign).alias("gain")
        )
        for version, sign in ((old, -1), (new, 1))
    )
    count_deltas = (
        old_leaves.union(new_leaves)
        .groupBy("doc_id", "digest")
        .agg(F.sum("gain").alias("gain"))
    )
    changed_ids = _ids(count_deltas.filter(F.col("gain") != 0))
    # An id with several rows may have some of them in superblocks that did not change.
    old_ids, new_ids = (
        _join_on_doc_id(
            version.leaves.select("doc_id", F.lit(change_type).alias("change")),
            changed_ids,
            "left_semi",
        )
        for version, change_type in ((old, "removed"), (new, "added"))
    )
    change = F.when(F.min("change") == F.max("change"), F.min("change")).otherwise(
        "changed"
    )
    return old_ids.unionByName(new_ids).groupBy("doc_id").agg(change.alias("change"))


def audit_subset(manifest: Manifest, subset_df: DataFrame) -> DataFrame:
    """Run ``audit_copy`` for only the ids in ``subset_df``, such as one shard of the dataset.

    Only superblocks containing these ids are rebuilt. An empty subset returns no rows.
    """
    ids = _ids(subset_df)
    matched_leaves = _join_on_doc_id(manifest.leaves, ids, "left_semi")
    superblocks = materialize(
        matched_leaves.select(
            _superblock_key(manifest.layout.block_number())
        ).distinct()
    )
    audited = materialize(
        audit_copy(_filter_manifest(manifest, superblocks), subset_df)
    )
    return _join_on_doc_id(audited, ids, "left_semi")

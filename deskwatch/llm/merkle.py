"""Merkle manifests: a root digest for a dataset and an inclusion proof for each row.

Each group's rows are the leaves of one tree, and those trees' roots (subroots) are the leaves of a
top-level tree. A parent is the SHA-256 of the concatenated hex digests of up to ``fan_out`` nodes.

Trees are partitioned into superblocks, subtrees a few levels high. The bottom-up pass emits only
each superblock's root. The top-down pass cogroups a superblock with the outer proof shared by its
rows, and a single function then rebuilds its levels, assembles the proofs and applies them. No task
holds more than one superblock in memory.
"""

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from hashlib import sha256
from itertools import batched

import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from deskwatch.llm.prefix_sums import with_prefix_sums
from deskwatch.operators.skew import find_hot_keys, salted_join
from deskwatch.scratch import materialize

# Bounds memory use: all nodes of a superblock and their proofs are held at once.
MAX_SUPERBLOCK_SIZE = 1 << 16


@dataclass(frozen=True)
class TreeLayout:
    """The ``fields`` hashed into each leaf, the column grouping rows into trees, and tree shape.

    ``superblock_levels`` only controls how the work is partitioned; it does not affect digests.
    """

    fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")
    group: str = "lang"
    fan_out: int = 8
    superblock_levels: int = 4

    def __post_init__(self) -> None:
        if self.fan_out < 2 or not 2 <= self.superblock <= MAX_SUPERBLOCK_SIZE:
            raise ValueError(
                f"need a fan-out from 2, and superblocks up to {MAX_SUPERBLOCK_SIZE} nodes"
            )

    @property
    def superblock(self) -> int:
        return self.fan_out**self.superblock_levels

    def block_number(self) -> Column:
        """Return the index, within its tree, of the superblock containing a node's ``position``."""
        return F.expr(f"position div {self.superblock}")


@dataclass(frozen=True)
class Manifest:
    """A dataset's Merkle ``root`` (None if it is empty) and the two tables used to build proofs.

    ``leaves`` has each row's ``doc_id``, ``tree``, ``position`` and ``digest``. ``outer`` has each
    superblock's ``subroot`` and the ``proof`` from its own root (``top``) to the dataset root.
    """

    layout: TreeLayout
    root: str | None
    leaves: DataFrame
    outer: DataFrame


def leaf_digest(fields: Sequence[str]) -> Column:
    """Hash a row, encoding each field as ``<UTF-8 byte length>:<text>``, or ``-`` if null."""
    string_cols = (F.col(name).cast("string") for name in fields)
    length_prefixed = (
        F.concat(F.octet_length(col).cast("string"), F.lit(":"), col)
        for col in string_cols
    )
    return F.sha2(
        F.concat(*(F.coalesce(field, F.lit("-")) for field in length_prefixed)), 256
    )


def doc_id_as_string() -> Column:
    """Cast ``doc_id`` to a string ``id``: a null-safe join key with no precision loss in pandas."""
    return F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id")


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root from a leaf and its proof, to verify a row without the manifest."""

    def hash_parent(node: Column, level: Column) -> Column:
        children = F.concat(F.get(proof, 2 * level), node, F.get(proof, 2 * level + 1))
        return F.coalesce(F.sha2(children, 256), node)

    return F.aggregate(
        F.sequence(F.lit(0), F.shiftright(F.size(proof), 1)), leaf, hash_parent
    )


def _parent_digest(*children: str) -> str:
    return sha256("".join(children).encode()).hexdigest()


def _apply_proof(node: str, proof: Sequence[str]) -> str:
    for left, right in batched(proof, 2):
        node = _parent_digest(left, node, right)
    return node


def _build_superblock_levels(
    nodes: pd.DataFrame, layout: TreeLayout
) -> list[list[str]]:
    """Build a superblock's levels from its sorted nodes up to its root.

    A tree's first superblock stops at one node, since it is then either full or the entire tree.
    Later superblocks have siblings, so even a single node is hashed up to the full height.
    """
    levels = [nodes["digest"].tolist()]
    min_height = layout.superblock_levels if nodes["block"].iat[0] > 0 else 0
    while len(levels[-1]) > 1 or len(levels) <= min_height:
        levels.append(
            [
                _parent_digest(*children)
                for children in batched(levels[-1], layout.fan_out)
            ]
        )
    return levels


def _build_proofs(
    nodes: pd.DataFrame, outer: pd.DataFrame, layout: TreeLayout
) -> list[list[str]]:
    """Build the proof for each node in a superblock: its siblings, then its parent's proof."""
    proofs = [list(outer["proof"].iat[0])]
    for level in reversed(_build_superblock_levels(nodes, layout)[:-1]):
        proofs = [
            ["".join(siblings[:index]), "".join(siblings[index + 1 :]), *parent_proof]
            for siblings, parent_proof in zip(batched(level, layout.fan_out), proofs)
            for index in range(len(siblings))
        ]
    return proofs


def _group_by_superblock(nodes: DataFrame, layout: TreeLayout) -> GroupedData:
    return nodes.withColumn("block", layout.block_number()).groupBy("tree", "block")


def _build_tiers(nodes: DataFrame, layout: TreeLayout) -> Iterator[DataFrame]:
    """Yield successive tiers of superblock roots, bottom-up, until each tree has one node."""

    def compute_block_root(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        (digest,) = _build_superblock_levels(block.sort_values("position"), layout)[-1]
        return pd.DataFrame([(*key, digest)])

    max_position = nodes.agg(F.max("position")).first()[0] or 1
    while max_position > 0:
        blocks = _group_by_superblock(
            nodes.select("tree", "position", "digest"), layout
        )
        nodes = materialize(
            blocks.applyInPandas(
                compute_block_root, "tree string, position long, digest string"
            )
        )
        yield nodes
        max_position //= layout.superblock


def _propagate_proofs(
    tiers: Sequence[DataFrame], outer: DataFrame, layout: TreeLayout
) -> DataFrame:
    """Propagate outer proofs from the last tier's superblocks to each node of the first tier."""

    def extend_proofs(block: pd.DataFrame, block_outer: pd.DataFrame) -> pd.DataFrame:
        nodes = block.sort_values("position")
        proofs = _build_proofs(nodes, block_outer, layout)
        subroot = block_outer["subroot"].iat[0]
        child_blocks = nodes[["tree"]].assign(
            block=nodes["position"], top=nodes["digest"]
        )
        return child_blocks.assign(proof=proofs, subroot=subroot)

    schema = "tree string, block long, top string, proof array<string>, subroot string"
    for tier in reversed(tiers):
        cogrouped = _group_by_superblock(tier, layout).cogroup(
            outer.groupBy("tree", "block")
        )
        outer = cogrouped.applyInPandas(extend_proofs, schema)
    return outer


def _merge_subroots(
    subroots: DataFrame, layout: TreeLayout
) -> tuple[str | None, DataFrame]:
    """Return the dataset root and the outer proof for each tree's highest superblock."""
    trees = materialize(
        with_prefix_sums(subroots.drop("position"), ["tree"], {"block": F.lit(1)})
    )
    nodes = trees.selectExpr("'' AS tree", "block AS position", "digest")
    *tiers, root_tier = nodes, *_build_tiers(nodes, layout)
    empty_proof = F.array().cast("array<string>").alias("proof")
    root_outer = root_tier.select(
        "tree", F.col("position").alias("block"), empty_proof, "digest"
    )
    proofs = _propagate_proofs(
        tiers, root_outer.withColumnRenamed("digest", "subroot"), layout
    )
    outer = trees.join(proofs.select("block", "proof"), "block")
    root = root_tier.agg(F.max("digest")).first()[0]
    outer_exprs = ("tree", "0L AS block", "digest AS top", "proof", "digest AS subroot")
    return root, outer.selectExpr(*outer_exprs)


def hash_rows(docs: DataFrame, layout: TreeLayout) -> DataFrame:
    """Return the ``tree``, ``doc_id`` and ``digest`` of every row."""
    return docs.select(
        F.col(layout.group).cast("string").alias("tree"),
        F.col("doc_id").cast("long").alias("doc_id"),
        leaf_digest(layout.fields).alias("digest"),
    )


def build_manifest_from_digests(digests: DataFrame, layout: TreeLayout) -> Manifest:
    """Order the leaves returned by ``hash_rows`` and build the Merkle trees from them."""
    # The row id only spreads duplicate leaves across tasks; their order cannot affect the result.
    with_row_ids = materialize(
        digests.withColumn("row", F.monotonically_increasing_id())
    )
    order_by = ["doc_id", "digest", "row"]
    position_sum = {"position": F.lit(1)}
    leaves = materialize(
        with_prefix_sums(with_row_ids, order_by, position_sum, ["tree"]).drop("row")
    )
    *tiers, subroots = _build_tiers(leaves, layout)
    root, outer = _merge_subroots(subroots, layout)
    return Manifest(
        layout, root, leaves, materialize(_propagate_proofs(tiers, outer, layout))
    )


def build_manifest(docs: DataFrame, layout: TreeLayout = TreeLayout()) -> Manifest:
    """Build a manifest of all rows. Each text is read once in full, and only digests are shuffled.

    Leaves are sorted by ``doc_id`` within each tree, and trees by the bytes of their group key. A
    single-leaf tree uses that leaf as its subroot, and a single subroot is also the root.

    Null and empty fields hash differently. A null group forms its own tree, and null groups and ids
    sort first. Rows sharing an id are sorted by digest, and each duplicate row gets its own leaf.
    Other columns are ignored. Empty input produces an empty manifest with no root.
    """
    return build_manifest_from_digests(hash_rows(docs, layout), layout)


def write_manifest(manifest: Manifest, path: str) -> None:
    """Write a manifest to a new path. The ``root`` table is written last as a completion marker."""
    manifest.leaves.write.parquet(f"{path}/leaves")
    manifest.outer.write.parquet(f"{path}/outer")
    metadata = asdict(manifest.layout) | {"fields": list(manifest.layout.fields)}
    columns = (F.lit(value).alias(name) for name, value in metadata.items())
    root = F.lit(manifest.root).cast("string").alias("root")
    manifest.leaves.sparkSession.range(1).select(root, *columns).write.parquet(
        f"{path}/root"
    )


def read_manifest(spark: SparkSession, path: str) -> Manifest:
    """Read a manifest written by ``write_manifest``."""
    root, fields, *layout_args = spark.read.parquet(f"{path}/root").first()
    leaves, outer = (
        spark.read.parquet(f"{path}/{name}") for name in ("leaves", "outer")
    )
    return Manifest(TreeLayout(tuple(fields), *layout_args), root, leaves, outer)


def _with_copy_digests(
    leaves: DataFrame, copy_df: DataFrame, layout: TreeLayout
) -> DataFrame:
    """Add ``presented``: the digest of each leaf's corresponding row in ``copy_df``, if any."""
    id_col = doc_id_as_string()
    copy_digests = materialize(
        copy_df.select(id_col, leaf_digest(layout.fields).alias("digest"))
    )
    exact_digests = (
        copy_digests.distinct().withColumn("same", F.col("digest")).hint("merge")
    )
    fallback_digests = (
        copy_digests.groupBy("id").agg(F.min("digest").alias("other")).hint("merge")
    )
    keyed_leaves = leaves.select(id_col, "tree", "position", "digest")
    hot_keys = find_hot_keys(keyed_leaves, "id")
    joined = salted_join(
        keyed_leaves, exact_digests, "id", "left", hot_keys, and_on=["digest"]
    )
    joined = salted_join(joined, fallback_digests, "id", "left", hot_keys)
    return joined.select(
        *keyed_leaves.columns, F.coalesce("same", "other").alias("presented")
    )


def audit_copy(manifest: Manifest, copy_df: DataFrame) -> DataFrame:
    """Build each leaf's inclusion proof and verify the row with the same id in ``copy_df``.

    Returns one row per leaf: ``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof``,
    ``folded_root`` and ``verified``. A proof has two strings per level, from the leaf up: the
    concatenated left siblings and the concatenated right siblings. ``folded_root`` is the root
    recomputed from the copy's row, and ``verified`` is true if it equals the manifest root.

    If the id is missing from the copy, ``folded_root`` is null and ``verified`` is false. When rows
    share an id (including null), an exact match is used if there is one, otherwise the smallest
    digest. Use ``find_unexpected_rows`` to detect extra rows. An empty manifest returns no rows.
    """
    layout = manifest.layout

    def audit_block(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        leaves = block.sort_values("position")
        proofs = _build_proofs(leaves, outer, layout)
        leaf_proofs = zip(leaves["presented"], proofs)
        computed_roots = [
            None if pd.isna(leaf) else _apply_proof(leaf, proof)
            for leaf, proof in leaf_proofs
        ]
        subroot = outer["subroot"].iat[0]
        return leaves[["id", "digest"]].assign(
            subroot=subroot, proof=proofs, folded_root=computed_roots
        )

    schema = "id string, digest string, subroot string, proof array<string>, folded_root string"
    blocks = _group_by_superblock(
        _with_copy_digests(manifest.leaves, copy_df, layout), layout
    )
    audited = blocks.cogroup(manifest.outer.groupBy("tree", "block")).applyInPandas(
        audit_block, schema
    )
    root = F.lit(manifest.root).cast("string")
    return audited.select(
        F.col("id").try_cast("long").alias("doc_id"),
        F.col("digest").alias("leaf"),
        "subroot",
        root.alias("root"),
        "proof",
        "folded_root",
        F.col("folded_root").eqNullSafe(root).alias("verified"),
    )


def find_unexpected_rows(manifest: Manifest, copy_df: DataFrame) -> DataFrame:
    """Return the ``doc_id``, ``leaf`` and count (``rows``) of the copy's excess rows.

    These are rows that were added, changed, or duplicated more often than in the manifest.
    """
    digest = leaf_digest(manifest.layout.fields).alias("leaf")
    actual = copy_df.select("doc_id", digest, F.lit(1).alias("rows"))
    expected = manifest.leaves.select("doc_id", "digest", F.lit(-1))
    count_deltas = (
        actual.union(expected)
        .groupBy("doc_id", "leaf")
        .agg(F.sum("rows").alias("rows"))
    )
    return count_deltas.where(F.col("rows") > 0)

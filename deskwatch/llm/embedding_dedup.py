"""Find near-duplicate embeddings with sorted random-projection LSH, following Charikar (2002).

Each pass sorts the vectors by a random-hyperplane signature and compares each with the next few.
Similar vectors share long prefixes, so they fall in the same window in some pass. Only signatures
are sorted; a vector is fetched when its signature is close enough to a neighbour's to allow a link.

When more vectors share a prefix than fit in a window, as with vectors on one topic, similar pairs
may be missed. An exact search compensates: vectors from these overflowing buckets that are still in
different components are compared whenever they share a prefix. Finally, the links within each
component are counted exactly.
"""

from dataclasses import dataclass
from math import acos, ceil, log, log2, pi

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskwatch.llm.documents import KEY_ROW_BYTES
from deskwatch.llm.sorted_windows import find_window_pairs
from deskwatch.llm.vector_groups import (
    EDGE_SCHEMA,
    UnionFind,
    find_bridge_edges,
    count_links,
    largest_components,
    group_indices_by_dimension,
    l2_normalize,
)
from deskwatch.operators.graphs import connected_components
from deskwatch.operators.skew import SkewAwareLookup, broadcast_if_small
from deskwatch.scratch import materialize

_HASH_BITS = 64
# Probability that a pair exactly at the threshold exceeds the Hamming distance limit in one pass.
_HASH_MISS_PROBABILITY = 1e-6
# With these extra bits, a bucket of uniform vectors fills a quarter of a window and rarely overflows.
_EXTRA_PREFIX_BITS = 2
# Prefix lengths to evaluate for overflow vectors, and the number of hashes to evaluate them on.
_TRIAL_BITS = range(0, _HASH_BITS + 1, 8)
_TRIAL_HASHES = 3
# Shuffling one vector costs about as much as this many comparisons.
_COMPARISONS_PER_SHUFFLED_ROW = 4096


@dataclass(frozen=True)
class LshConfig:
    """Recall and cost settings for the locality-sensitive hashing (LSH) search."""

    # Number of following vectors that each vector is compared with in a pass.
    window: int = 16
    # Approximate probability of finding a pair exactly at the threshold, regardless of how dense
    # its neighbourhood is. Determines the number of passes.
    recall: float = 0.999
    # Approximate vectors per tile in exact comparisons. Each task holds two tiles.
    tile_rows: int = 8192
    seed: int = 0
    # Number of 64-bit hashes concatenated per pass. More hashes prune more vectors before the exact
    # check, which helps if vectors are high-dimensional and unrelated ones are fairly similar.
    hashes: int = 2

    def deciding_bits(self, num_vectors: int) -> int:
        """Return the prefix length at which buckets of uniformly distributed vectors fit a window."""
        return (
            ceil(log2(num_vectors / self.window)) + _EXTRA_PREFIX_BITS
            if num_vectors > self.window
            else 0
        )

    def passes_to_share(self, prefix_bits: int, threshold: float) -> int:
        """Return the passes needed for a pair at the threshold to share a prefix at least once."""
        miss_prob = 1 - (1 - acos(threshold) / pi) ** prefix_bits
        return ceil(log(1 - self.recall) / log(miss_prob)) if miss_prob else 1

    def passes(self, num_vectors: int, threshold: float) -> int:
        """Return the passes needed for the prefix that narrows ``num_vectors`` to one window."""
        return self.passes_to_share(self.deciding_bits(num_vectors), threshold)

    def max_bits(self, threshold: float) -> int:
        """Return the maximum Hamming distance of linked vectors in a pass, a binomial quantile."""
        flip_prob, pmf = acos(threshold) / pi, np.ones(1)
        for _ in range(self.hashes * _HASH_BITS):
            pmf = np.convolve(pmf, [1 - flip_prob, flip_prob])
        return int(np.searchsorted(pmf.cumsum(), 1 - _HASH_MISS_PROBABILITY))


def _hyperplane_hashes(num_hashes: int, seed: int) -> Column:
    """Compute ``num_hashes`` hashes of ``vector``, each the sign bits of 64 random projections."""

    @F.arrow_udf("array<long>")
    def project(vectors: pa.Array) -> pa.Array:
        hashes = np.empty((len(vectors), num_hashes), np.int64)
        for row_indices in group_indices_by_dimension(vectors):
            unit_vectors = l2_normalize(vectors.take(row_indices))
            rng = np.random.default_rng(seed)
            for hash_index in range(num_hashes):
                sign_bits = (
                    unit_vectors
                    @ rng.standard_normal((unit_vectors.shape[1], _HASH_BITS))
                    > 0
                )
                hashes[row_indices, hash_index] = np.packbits(sign_bits, axis=1).view(
                    ">i8"
                )[:, 0]
        return pa.FixedSizeListArray.from_arrays(hashes.ravel(), num_hashes).cast(
            pa.list_(pa.int64())
        )

    return project("vector")


def _find_exact_duplicates(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id``, ``node`` (the minimum id) and ``copies`` for each duplicated vector.

    Vectors are grouped by a 128-bit digest to avoid shuffling the vectors themselves.
    """
    digest_cols = {
        half: F.xxhash64(F.lit(half), "space", "vector") for half in ("high", "low")
    }
    digests = vectors.withColumns(digest_cols).select("vec_id", *digest_cols)
    groups = digests.groupBy(*digest_cols).agg(
        F.min("vec_id").alias("node"), F.expr("count(*) copies")
    )
    duplicate_lookup = SkewAwareLookup(
        materialize(groups.filter("copies > 1")),
        list(digest_cols),
        F.lit(KEY_ROW_BYTES),
    )
    duplicates = materialize(duplicate_lookup.join(digests, "inner").drop(*digest_cols))
    return broadcast_if_small(duplicates, F.lit(KEY_ROW_BYTES))


def _with_node_ids(df: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Add the canonical ``node`` for each ``vec_id``, and its number of ``copies``."""
    defaults = {
        "node": F.coalesce("node", "vec_id"),
        "copies": F.coalesce("copies", F.lit(1)),
    }
    return df.join(duplicates, "vec_id", "left").withColumns(defaults)


def _hash_prefix(hash_value: Column, prefix_bits: int) -> Column:
    return (
        F.shiftrightunsigned(hash_value, _HASH_BITS - prefix_bits)
        if prefix_bits
        else F.lit(0).cast("long")
    )


def _find_candidate_pairs(
    vectors: DataFrame, duplicates: DataFrame, threshold: float, plan: LshConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate pairs (``src``, ``dst``, ``block``) of all passes, and the overflow nodes.

    A ``node`` overflows if, in any pass, more nodes share its prefix than fit in a window. Two nodes
    that share a prefix have therefore either been compared, or are both overflow nodes.
    """
    max_space_size = (
        vectors.groupBy("space").count().agg(F.max("count")).first()[0] or 0
    )
    num_passes = plan.passes(max_space_size, threshold)
    hashed = vectors.withColumn(
        "hashes", _hyperplane_hashes(num_passes * plan.hashes, plan.seed)
    ).drop("vector")
    deduplicated = _with_node_ids(hashed, duplicates).filter(
        F.col("vec_id") == F.col("node")
    )
    signatures = (
        materialize(deduplicated.select("node", "space", "hashes"))
        .withColumn("pass", F.explode(F.lit(list(range(num_passes)))))
        .withColumn("lane", F.xxhash64("pass", "space"))
        .withColumn(
            "hashes", F.slice("hashes", F.col("pass") * plan.hashes + 1, plan.hashes)
        )
    )
    bucket = F.xxhash64(
        "lane", _hash_prefix(F.col("hashes")[0], plan.deciding_bits(max_space_size))
    )
    buckets = signatures.select("node", bucket.alias("bucket"))
    overflow_buckets = (
        buckets.groupBy("bucket").count().filter(F.col("count") > plan.window + 1)
    )
    overflow_buckets = broadcast_if_small(
        materialize(overflow_buckets), F.lit(KEY_ROW_BYTES)
    )
    overflow_ids = materialize(
        buckets.join(overflow_buckets, "bucket", "left_semi").select("node").distinct()
    )
    return (
        find_window_pairs(signatures, plan.window, plan.max_bits(threshold)),
        overflow_ids,
    )


def _lookup_node_vectors(
    node_ids: DataFrame, vectors: DataFrame, duplicates: DataFrame
) -> DataFrame:
    """Return ``node``, ``copies``, ``space`` and ``vector`` for each ``node`` in ``node_ids``."""
    distinct_ids = materialize(node_ids.selectExpr("node AS vec_id").distinct())
    matched_vectors = vectors.join(
        broadcast_if_small(distinct_ids, F.lit(KEY_ROW_BYTES)), "vec_id", "left_semi"
    )
    return materialize(_with_node_ids(matched_vectors, duplicates).drop("vec_id"))


def _verify_candidate_edges(
    candidates: DataFrame, nodes: DataFrame, threshold: float
) -> DataFrame:
    """Return edges (``EDGE_SCHEMA``) spanning the candidate pairs that meet the cosine threshold.

    A vector is shuffled once to each block that needs it and produces at most one edge there,
    regardless of how many candidate pairs it is in.
    """

    def verify_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("node")
        node_ids = block["node"].to_numpy()
        unit_vectors = l2_normalize(block["vector"].combine_chunks())
        partners = block["partners"]
        partner_ids = pc.list_flatten(partners).to_numpy()
        endpoints = np.array(
            [pc.list_parent_indices(partners), np.searchsorted(node_ids, partner_ids)]
        )
        endpoints = endpoints[:, np.isin(partner_ids, node_ids)]
        union_find = UnionFind(node_ids)
        union_find.join(
            endpoints[:, np.einsum("ij,ij->i", *unit_vectors[endpoints]) >= threshold]
        )
        return union_find.edges()

    return (
        candidates.selectExpr(
            "block", "stack(2, src, dst, dst, NULL) AS (node, partner)"
        )
        .groupBy("block", "node")
        .agg(F.collect_list("partner").alias("partners"))
        .join(nodes, "node")
        .groupBy("block", "space")
        .applyInArrow(verify_block, EDGE_SCHEMA)
    )


def _choose_prefix_length(
    overflow_nodes: DataFrame, threshold: float, plan: LshConfig
) -> int:
    """Choose the prefix length with the lowest estimated cost, based on measured bucket sizes.

    A longer prefix gives smaller buckets but needs more passes. Recall is unaffected.
    """
    prefixes = F.array(*(_hash_prefix(F.col("hash"), bits) for bits in _TRIAL_BITS))
    trials = (
        overflow_nodes.withColumn(
            "hashes", _hyperplane_hashes(_TRIAL_HASHES, plan.seed + 1)
        )
        .select("space", "component", F.posexplode("hashes").alias("trial", "hash"))
        .select("*", F.posexplode(prefixes).alias("choice", "prefix"))
    )
    buckets = largest_components(trials, "choice", "trial", "space", "prefix")
    bucket_cost = (
        F.col("rows")
        * (1 + F.col("others") / _COMPARISONS_PER_SHUFFLED_ROW)
        / _TRIAL_HASHES
    )
    compare_costs = dict(buckets.groupBy("choice").agg(F.sum(bucket_cost)).collect())
    hash_cost = overflow_nodes.count()
    total_costs = {
        bits: (hash_cost + compare_costs.get(choice, 0))
        * plan.passes_to_share(bits, threshold)
        for choice, bits in enumerate(_TRIAL_BITS)
    }
    return min(total_costs, key=total_costs.get)


def _missed_edges(
    overflow_nodes: DataFrame, threshold: float, plan: LshConfig
) -> DataFrame:
    """Find edges (``EDGE_SCHEMA``) between components of overflow nodes that every window missed."""
    prefix_bits = _choose_prefix_length(overflow_nodes, threshold, plan)
    hashes = _hyperplane_hashes(
        plan.passes_to_share(prefix_bits, threshold), plan.seed + 2
    )
    bucket = F.struct(
        "space", "pass", _hash_prefix(F.col("hash"), prefix_bits).alias("prefix")
    )
    members = (
        materialize(overflow_nodes.withColumn("hashes", hashes))
        .select("*", F.posexplode("hashes").alias("pass", "hash"))
        .select(bucket.alias("group"), "node", "component", "vector")
    )
    return find_bridge_edges(members, threshold, plan.tile_rows)


def _group_linked_nodes(
    vectors: DataFrame, duplicates: DataFrame, threshold: float, plan: LshConfig
) -> DataFrame:
    """Return ``node``, ``copies``, ``vector`` and component (``group``) for every linked node."""

    def maybe_broadcast(df: DataFrame) -> DataFrame:
        return broadcast_if_small(df, F.lit(KEY_ROW_BYTES))

    candidates, overflow_ids = _find_candidate_pairs(
        vectors, duplicates, threshold, plan
    )
    candidate_ids = candidates.selectExpr("explode(array(src, dst)) AS node")
    nodes = _lookup_node_vectors(
        candidate_ids.unionByName(overflow_ids), vectors, duplicates
    )
    components = materialize(
        connected_components(_verify_candidate_edges(candidates, nodes, threshold))
    )
    if not overflow_ids.isEmpty():
        overflow_nodes = (
            nodes.join(maybe_broadcast(overflow_ids), "node", "left_semi")
            .join(maybe_broadcast(components), "node", "left")
            .withColumn("component", F.coalesce("component", "node"))
        )
        missed_edges = materialize(
            _missed_edges(materialize(overflow_nodes), threshold, plan)
        )
        if not missed_edges.isEmpty():
            components = materialize(
                connected_components(missed_edges.union(components))
            )
    members = nodes.join(maybe_broadcast(components), "node")
    return materialize(
        members.selectExpr("component AS group", "node", "copies", "vector")
    )


def _select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return one valid vector per id, with the ``space`` of vectors it can be compared with."""
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    space = F.struct("label", F.size(vector).alias("dimensions"))
    keyed_embeddings = embeddings.dropna(subset=["vec_id", "label"])
    keyed_embeddings = keyed_embeddings.withColumn(
        "vec_id", F.col("vec_id").cast("long")
    )
    valid_vectors = keyed_embeddings.filter(
        is_finite & F.exists(vector, lambda value: value != 0)
    ).select("vec_id", space.alias("space"), vector.alias("vector"))
    if keyed_embeddings.groupBy("vec_id").count().filter(F.col("count") > 1).isEmpty():
        return valid_vectors
    min_vector = F.min(F.struct("space", "vector")).alias("least")
    return materialize(
        valid_vectors.groupBy("vec_id").agg(min_vector).select("vec_id", "least.*")
    )


def find_embedding_components(
    embeddings: DataFrame, threshold: float = 0.98, plan: LshConfig = LshConfig()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``embeddings``.

    Vectors with the same ``label`` are linked if their cosine similarity, in double precision, is
    at least ``threshold``. A component is identified by its minimum id, which is the one kept.
    Exact duplicates are searched as one vector and are always linked.

    A vector has no links if it is null, empty or zero, contains a null or non-finite value, or has
    no label or id. Vectors of different dimensions are never linked. Rows with the same id are
    deduplicated to their minimum valid vector and share its result. Other columns are ignored, and
    empty input gives an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the cosine threshold must be above 0 and at most 1")
    vectors = _select_valid_vectors(embeddings)
    duplicates = _find_exact_duplicates(vectors)
    linked_nodes = _group_linked_nodes(vectors, duplicates, threshold, plan)
    link_counts = count_links(linked_nodes, threshold, plan.tile_rows)
    node_stats = materialize(
        linked_nodes.selectExpr("node", "group AS component").join(link_counts, "node")
    )
    input_nodes = _with_node_ids(
        embeddings.select(F.col("vec_id").cast("long").alias("vec_id")), duplicates
    )
    return (
        SkewAwareLookup(node_stats, ["node"], F.lit(KEY_ROW_BYTES))
        .join(input_nodes, "left")
        .selectExpr(
            "vec_id",
            "coalesce(links, 0) + copies - 1 AS n_links",
            "coalesce(component, node) AS component_id",
        )
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )

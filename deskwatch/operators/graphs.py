"""Connected components, shortest paths and PageRank on edges with integer ``src`` and ``dst``.

Each pass is materialized to truncate lineage, so a lost executor costs at most one pass.
There is no iteration limit: each algorithm runs until it converges.
"""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from deskwatch.operators.skew import (
    broadcast_if_small,
    hash_salt,
    find_hot_keys,
    salted_join,
    with_group_values,
)
from deskwatch.scratch import materialize, scratch_dir, rolling_materializer
from deskwatch.sinks.reports import write_report_table

# Extrapolating over six steps is exact for cycles of two, three and six nodes.
_STEPS_PER_PASS = 6
_ROUTE_BYTES = 64


def _select_edges(df: DataFrame, src: Column | str, dst: Column | str) -> DataFrame:
    return df.select(src, dst).toDF("src", "dst")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return edges.select(F.inline(F.array(F.struct("src", "dst"), reversed_edge)))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    aggregations = {"lowest": (F.min, F.least("src", "dst"))}
    return with_group_values(edges, ["src"], hash_salt("dst"), aggregations)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher-ID neighbours to the minimum of the node and its neighbours."""
    neighbours = _with_min_neighbour(_symmetrize_edges(edges))
    return _select_edges(
        neighbours.filter(F.col("dst") > F.col("src")), "dst", "lowest"
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower-ID neighbours to the minimum among them."""
    new_src = F.when(F.col("dst") == F.col("lowest"), F.col("src")).otherwise(
        F.col("dst")
    )
    return _select_edges(_with_min_neighbour(edges), new_src, "lowest").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower-ID neighbour has no other neighbour."""
    has_lower_neighbour = F.bool_or(F.col("dst") < F.col("src"))
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("src")
        .agg((has_lower_neighbour & (F.count("*") > 1)).alias("inner"))
    )
    return nodes.filter(F.col("inner")).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` linked to another with its ``component``, the component's minimum ID.

    Uses the alternating star method of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), in which the number of passes grows logarithmically with path length.
    """
    non_loop_edges = edges.filter(F.col("src") != F.col("dst"))
    checkpoint = rolling_materializer()
    stars = checkpoint(
        _select_edges(
            non_loop_edges, F.greatest("src", "dst"), F.least("src", "dst")
        ).distinct()
    )
    while not _is_star_forest(stars):
        stars = checkpoint(_small_star(_large_star(stars)))
    members = F.explode(F.array("src", "dst")).alias("node")
    return stars.select(members, F.col("dst").alias("component")).distinct()


def _make_propagator(edges: DataFrame) -> Callable[[DataFrame], GroupedData]:
    """Return a function that sends node state along materialized edges, grouped by destination."""
    hot_keys = find_hot_keys(edges, "src")
    hinted_edges = broadcast_if_small(edges, F.lit(_ROUTE_BYTES))
    destination = F.col("dst").alias("src")
    return lambda state: salted_join(hinted_edges, state, "src", hot=hot_keys).groupBy(
        destination
    )


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``node``, ``hops`` and ``nearest_source`` for the sources and all reachable nodes.

    Edges are treated as undirected, and ties go to the lowest source ID. Each pass of this
    breadth-first search expands the frontier by several hops. Only the last two passes need to be
    checked for nodes that were already visited.
    """
    spark = edges.sparkSession
    layers_dir = scratch_dir(spark, "layers")
    hops = F.col("hops")
    # Self-loops preserve each node's distance between steps.
    edges_with_loops = _select_edges(
        _symmetrize_edges(edges), "src", F.explode(F.array("src", "dst"))
    )
    propagate = _make_propagator(materialize(edges_with_loops.distinct()))
    hop_cost = (F.col("src") != F.col("dst")).cast("int")
    nearest = F.min(F.struct((hops + hop_cost).alias("hops"), "nearest_source")).alias(
        "nearest"
    )

    frontier = (
        sources.toDF("src")
        .distinct()
        .selectExpr("src", "0 AS hops", "src AS nearest_source")
    )
    previous_layer = frontier.limit(0)
    for pass_index in count():
        layer = write_report_table(frontier, f"{layers_dir}/pass={pass_index}")
        frontier = layer.filter(hops == pass_index * _STEPS_PER_PASS)
        if frontier.isEmpty():
            return (
                spark.read.parquet(layers_dir)
                .drop("pass")
                .withColumnRenamed("src", "node")
            )
        for _ in range(_STEPS_PER_PASS):
            frontier = propagate(frontier).agg(nearest).select("src", "nearest.*")
        frontier = frontier.join(
            layer.unionByName(previous_layer).select("src"), "src", "left_anti"
        )
        previous_layer = layer


def _build_transitions(edges: DataFrame, damping: float) -> DataFrame:
    """Build damped transition probabilities, plus a self-loop per node to retain its state."""
    aggregations = {"outgoing": (F.sum, F.col("weight"))}
    transitions = with_group_values(
        edges, ["src"], hash_salt("dst"), aggregations
    ).select(
        "src", "dst", (F.col("weight") / F.col("outgoing") * damping).alias("passed")
    )
    self_loops = (
        _select_edges(_symmetrize_edges(edges), "src", "src")
        .distinct()
        .withColumn("kept", F.lit(1.0))
    )
    return transitions.unionByName(self_loops, allowMissingColumns=True).fillna(0.0)


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.004
) -> DataFrame:
    """Compute a PageRank ``score`` per ``node`` from edges with a ``weight``. Scores sum to 1.

    Every node starts at 1. Each step propagates the damped residual (``fresh``) along the edges
    and adds the incoming contributions to ``total``. Dangling nodes distribute their score
    uniformly, which only rescales the result and is handled by the final normalization. Once no
    residual exceeds ``tolerance``, each score's relative error is at most about twice that value.

    Residuals in cycles of accounts that follow each other decay slowly but predictably, so each
    pass is extrapolated as in Haveliwala et al., "Computing PageRank using Power Extrapolation".
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError("PageRank needs 0 <= damping < 1 and a positive tolerance")
    transitions = materialize(_build_transitions(edges, damping))
    propagate = _make_propagator(transitions)
    checkpoint = rolling_materializer()
    contribution = F.col("passed") * F.col("fresh")
    decay = damping**_STEPS_PER_PASS

    def carry_forward(name: str) -> Column:
        return F.col("kept") * F.col(name)

    def extrapolate(name: str) -> Column:
        return (F.col(name) - decay * F.col(f"earlier_{name}")) / (1 - decay)

    nodes = transitions.filter(F.col("kept") > 0).select("src")
    state = nodes.withColumns({"fresh": F.lit(1.0), "total": F.lit(1.0)})
    while True:
        state = state.withColumns(
            {f"earlier_{name}": F.col(name) for name in ("fresh", "total")}
        )
        for _ in range(_STEPS_PER_PASS):
            state = propagate(state).agg(
                F.sum(contribution).alias("fresh"),
                F.sum(contribution + carry_forward("total")).alias("total"),
                *(
                    F.sum(carry_forward(name)).alias(name)
                    for name in ("earlier_fresh", "earlier_total")
                ),
            )
        state = checkpoint(state)
        raw_score = extrapolate("total")
        max_residual, score_sum = state.agg(
            F.max(F.abs(extrapolate("fresh"))), F.sum(raw_score)
        ).first()
        if max_residual is None or max_residual <= tolerance:
            return state.select(
                F.col("src").alias("node"), (raw_score / score_sum).alias("score")
            )

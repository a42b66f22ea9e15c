"""Exact cosine-similarity links within vector groups of any size, without materializing pairs.

Each group is bucketed into shells. Shell pairs are resolved up front where possible, and a vector
is shuffled for comparison only if its shell is in an unresolved pair. Those vectors are assigned to
tiles in shell order, and a task compares two tiles (a cell), one strip of rows at a time.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import acos, ceil, floor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskwatch.llm.documents import KEY_ROW_BYTES
from deskwatch.operators.skew import SkewAwareLookup
from deskwatch.scratch import materialize

EDGE_SCHEMA = "src long, dst long"
_SHELLS_PER_THRESHOLD = 64
_MAX_SHELL_INDEX = 1023
# In radians, well above rounding error. Pairs this close to the threshold are compared directly.
_TOLERANCE = 1e-6
# Maximum members sampled to estimate a group's centre. Affects performance, never the result.
_CENTRE_SAMPLE_SIZE = 256
_STRIP_ROWS = 128
_CELL_COLUMNS = ("group", "low", "high")


@dataclass(frozen=True)
class _ShellBounds:
    """A shell pair is resolved if its indices sum to at most ``near`` or differ by over ``far``."""

    near: int
    far: int


def l2_normalize(vectors: pa.ListArray) -> np.ndarray:
    """Scale vectors of the same dimension to unit L2 norm, avoiding overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def group_indices_by_dimension(vectors: pa.ListArray) -> list[np.ndarray]:
    """Return one array of row indices for each distinct vector dimension."""
    lengths = vectors.value_lengths().to_numpy()
    return [np.flatnonzero(lengths == length) for length in np.unique(lengths)]


class UnionFind:
    """Disjoint sets over sorted ids, used to emit one edge per id instead of one per link."""

    def __init__(self, ids: np.ndarray) -> None:
        self._ids, self.roots = ids, np.arange(len(ids))

    def join(self, pairs: np.ndarray) -> None:
        """Merge the sets of the ids at the two indices in each column of ``pairs``."""
        while (pairs := pairs[:, np.not_equal(*self.roots[pairs])]).size:
            lower, higher = np.sort(self.roots[pairs], axis=0)
            np.minimum.at(self.roots, higher, lower)
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents

    def edges(self) -> pa.Table:
        """Return an edge from each non-root id to the smallest id in its set."""
        non_roots = np.flatnonzero(self.roots != np.arange(len(self._ids)))
        return pa.table(
            {"src": self._ids[non_roots], "dst": self._ids[self.roots[non_roots]]}
        )


def _with_shell_ranks(members: DataFrame, bounds: _ShellBounds) -> DataFrame:
    """Add the rank ranges for each member's ``shell``, with its ``group`` ordered by shell.

    The shell has ``rows`` members starting at ``rank``, and must be compared with the ranks in
    ``[first, stop)``. ``near_copies`` sums the ``copies`` in the shells within the ``near`` bound.
    """
    shell = F.col("shell")

    def sum_below(limit: Column, field: str = "rows") -> Column:
        lower_shells = F.filter("shells", lambda x: x["shell"] < limit)
        return F.aggregate(
            lower_shells[field], F.lit(0).cast("long"), lambda acc, x: acc + x
        )

    shell_stats = F.collect_list(F.struct("shell", "rows", "copies")).over(
        Window.partitionBy("group")
    )
    ranks = (
        members.groupBy("group", "shell")
        .agg(F.count("*").alias("rows"), F.sum("copies").alias("copies"))
        .withColumn("shells", shell_stats)
        .select(
            "group",
            "shell",
            "rows",
            sum_below(shell).alias("rank"),
            sum_below(F.greatest(bounds.near - shell + 1, shell - bounds.far)).alias(
                "first"
            ),
            sum_below(shell + bounds.far + 1).alias("stop"),
            sum_below(bounds.near - shell + 1, "copies").alias("near_copies"),
        )
    )
    lookup = SkewAwareLookup(
        materialize(ranks), ["group", "shell"], F.lit(KEY_ROW_BYTES)
    )
    return lookup.join(members, "inner")


def _in_cells(ranked: DataFrame, tile_rows: int, carried: str) -> DataFrame:
    """Replicate each member to a cell (``low``, ``high``) per tile it must be compared with."""
    tile = F.expr(f"(rank + pmod(xxhash64(node), rows)) div {tile_rows}")
    other_tiles = F.expr(
        f"explode(sequence(first div {tile_rows}, (stop - 1) div {tile_rows}))"
    )
    return (
        ranked.filter("first < stop")
        .withColumn("tile", tile)
        .withColumn("other", other_tiles)
        .withColumns(
            {"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}
        )
        .select(*_CELL_COLUMNS, "tile", "shell", "node", carried, "vector")
    )


def _compare_unresolved_pairs(
    cell: pa.Table, threshold: float, bounds: _ShellBounds
) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """For each strip, yield two row slices and a mask of unresolved pairs that meet ``threshold``.

    ``cell`` must be sorted by tile and shell.
    """
    unit_vectors = l2_normalize(cell["vector"].combine_chunks())
    shell = cell["shell"].to_numpy()
    low = cell["low"][0].as_py()
    high = cell["high"][0].as_py()
    indices = np.arange(len(cell))
    low_tile_end = np.count_nonzero(cell["tile"].to_numpy() == low)
    for start in range(0, low_tile_end, _STRIP_ROWS):
        left = slice(start, min(start + _STRIP_ROWS, low_tile_end))
        offset = start if low == high else low_tile_end
        near_limit = bounds.near - shell[left, None]
        right = slice(
            offset + np.searchsorted(shell[offset:], near_limit.min(), "right"), None
        )
        is_unresolved = (shell[right] > near_limit) & (
            indices[right] > indices[left, None]
        )
        yield left, right, is_unresolved & (
            unit_vectors[left] @ unit_vectors[right].T >= threshold
        )


def _compute_group_centres(members: DataFrame, threshold: float) -> SkewAwareLookup:
    """Estimate an outlier-resistant ``centre`` per group: the mean of its densest neighbourhood."""

    def compute_densest_mean(sample: pa.ListScalar) -> np.ndarray:
        unit_vectors = l2_normalize(sample.values)
        adjacency = unit_vectors @ unit_vectors.T >= threshold - _TOLERANCE
        return unit_vectors[adjacency[adjacency.sum(axis=1).argmax()]].mean(axis=0)

    @F.arrow_udf("array<double>")
    def compute_centre(samples: pa.Array) -> pa.Array:
        return pa.array(map(compute_densest_mean, samples), pa.list_(pa.float64()))

    centres = (
        members.groupBy("group", F.pmod(F.xxhash64("node"), F.lit(_CENTRE_SAMPLE_SIZE)))
        .agg(F.min_by("vector", "node").alias("vector"))
        .groupBy("group")
        .agg(F.collect_list("vector").alias("voters"))
        .select("group", compute_centre("voters").alias("centre"))
    )
    return SkewAwareLookup(
        materialize(centres), ["group"], F.size("centre") * 8 + KEY_ROW_BYTES
    )


def _shell_index(width: float) -> Column:
    """Bucket the angle between ``vector`` and ``centre`` into shells of ``width`` radians."""

    @F.arrow_udf("int")
    def assign_shell(vectors: pa.Array, centres: pa.Array) -> pa.Array:
        angles = np.empty(len(vectors))
        for rows in group_indices_by_dimension(vectors):
            left = l2_normalize(vectors.take(rows))
            right = l2_normalize(centres.take(rows))
            angles[rows] = 2 * np.arctan2(
                *np.linalg.norm([left - right, left + right], axis=2)
            )
        return pa.array(np.minimum(angles // width, _MAX_SHELL_INDEX).astype(np.int32))

    return assign_shell("vector", "centre")


def count_links(members: DataFrame, threshold: float, tile_rows: int) -> DataFrame:
    """Return each ``node`` with ``links``, the total ``copies`` of its neighbours in its group.

    ``members`` is a materialized table of ``group``, ``node``, ``copies`` and ``vector``. Shells
    bucket the vectors by their angle to the group's centre. By the triangle inequality, two vectors
    are linked if these angles sum to less than the threshold angle, and cannot be if they differ by
    more. A dense cluster within half that angle of the centre is therefore counted by aggregation
    alone. Similarity is computed only for the remaining pairs.
    """
    angle = acos(threshold)
    width = max(angle / _SHELLS_PER_THRESHOLD, _TOLERANCE)
    bounds = _ShellBounds(
        near=floor((angle - _TOLERANCE) / width) - 2,
        far=ceil((angle + _TOLERANCE) / width),
    )

    def count_cell_links(unsorted: pa.Table) -> pa.Table:
        cell = unsorted.sort_by([("tile", "ascending"), ("shell", "ascending")])
        copies = cell["copies"].to_numpy().astype(np.float64)
        links = np.zeros(len(cell))
        for left, right, adjacency in _compare_unresolved_pairs(
            cell, threshold, bounds
        ):
            links[left] += adjacency @ copies[right]
            links[right] += copies[left] @ adjacency
        return pa.table({"node": cell["node"], "links": links.astype(np.int64)})

    with_centres = _compute_group_centres(members, threshold).join(members, "inner")
    with_shells = materialize(
        with_centres.withColumn("shell", _shell_index(width)).drop("centre")
    )
    ranked = _with_shell_ranks(with_shells, bounds)
    self_links = F.when(2 * F.col("shell") <= bounds.near, F.col("copies")).otherwise(0)
    return (
        _in_cells(ranked, tile_rows, "copies")
        .groupBy(*_CELL_COLUMNS)
        .applyInArrow(count_cell_links, "node long, links long")
        .union(ranked.select("node", F.col("near_copies") - self_links))
        .groupBy("node")
        .agg(F.sum("links").alias("links"))
    )


def largest_components(members: DataFrame, *group_cols: str) -> DataFrame:
    """Return the ``largest`` component of each group that has more than one.

    ``rows`` is the group's total row count, and ``others`` counts the rows outside that component.
    """
    return (
        members.groupBy(*group_cols, "component")
        .count()
        .groupBy(*group_cols)
        .agg(
            F.max(F.struct("count", "component"))["component"].alias("largest"),
            F.sum("count").alias("rows"),
            (F.sum("count") - F.max("count")).alias("others"),
        )
        .filter("others > 0")
    )


def find_bridge_edges(
    members: DataFrame, threshold: float, tile_rows: int
) -> DataFrame:
    """Return edges (``EDGE_SCHEMA``) that connect all components linked within any group.

    ``members`` has ``group``, ``node``, ``component`` and ``vector``. A group's largest component
    forms one shell that is never compared with itself, so a group with a single component shuffles
    no vectors.
    """
    bounds = _ShellBounds(near=0, far=1)

    def find_cell_edges(unsorted: pa.Table) -> pa.Table:
        cell = unsorted.sort_by([("tile", "ascending"), ("shell", "ascending")])
        component_ids, indices = np.unique(
            cell["component"].to_numpy(), return_inverse=True
        )
        forest = UnionFind(component_ids)
        for left, right, adjacency in _compare_unresolved_pairs(
            cell, threshold, bounds
        ):
            left_roots = forest.roots[indices[left]]
            right_roots = forest.roots[indices[right]]
            rows, columns = np.nonzero(adjacency & (left_roots[:, None] != right_roots))
            forest.join(np.array([left_roots[rows], right_roots[columns]]))
        return forest.edges()

    largest = materialize(
        largest_components(members, "group").select("group", "largest")
    )
    shell = (F.col("component") != F.col("largest")).cast("int")
    joined = SkewAwareLookup(largest, ["group"], F.lit(KEY_ROW_BYTES)).join(
        members, "inner"
    )
    ranked = _with_shell_ranks(
        joined.withColumns({"shell": shell, "copies": F.lit(1)}), bounds
    )
    return (
        _in_cells(ranked, tile_rows, "component")
        .groupBy(*_CELL_COLUMNS)
        .applyInArrow(find_cell_edges, EDGE_SCHEMA)
    )

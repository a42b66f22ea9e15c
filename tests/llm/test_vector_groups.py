"""Test within-group links against all-pairs cosine similarity, and check shuffle volume."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from deskwatch.llm import vector_groups
from deskwatch.llm.vector_groups import UnionFind, find_bridge_edges, count_links
from tests.llm.corpus import reference_connected_components
from tests.support.compare import collect_tuples
from tests.support.tables import create_df

MEMBERS_SCHEMA = "group long, node long, copies long, vector array<double>"


def make_vector_cluster(size: int, cosine: float) -> np.ndarray:
    """Generate 64-dimensional vectors with approximately the given pairwise cosine similarity."""
    noise = np.random.default_rng(size).standard_normal((size, 63)) * np.sqrt(
        (1 - cosine) / 63
    )
    return np.column_stack([np.full(size, np.sqrt(cosine)), noise])


def make_unit_vectors(angles: np.ndarray) -> np.ndarray:
    return np.column_stack([np.cos(angles), np.sin(angles)])


def assert_exact_counts(
    spark, groups: list[np.ndarray], threshold: float, tile_rows: int
):
    rows, expected = [], []
    for group, vectors in enumerate(groups):
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        copies = np.arange(len(unit_vectors)) % 3 + 1
        for unit_vector, vector, num_copies in zip(
            unit_vectors, vectors.tolist(), copies.tolist()
        ):
            expected.append(
                (
                    len(rows),
                    copies[unit_vectors @ unit_vector >= threshold].sum() - num_copies,
                )
            )
            rows.append((group, len(rows), num_copies, vector))
    link_counts = count_links(
        create_df(spark, MEMBERS_SCHEMA, rows), threshold, tile_rows
    )
    assert sorted(collect_tuples(link_counts)) == expected


@pytest.fixture
def travelled(monkeypatch) -> list[int]:
    """Record the number of vectors shuffled for each tile comparison pass."""
    counts = []
    original_in_cells = vector_groups._in_cells

    def spy_in_cells(*args):
        cells = original_in_cells(*args)
        counts.append(cells.count())
        return cells

    monkeypatch.setattr(vector_groups, "_in_cells", spy_in_cells)
    return counts


@pytest.mark.parametrize("threshold", [0.3, 0.98, 0.9999])
def test_link_counts_match_brute_force_for_any_group_shape(spark, threshold):
    ring = make_unit_vectors(np.random.default_rng(0).uniform(0, 2 * np.pi, 500))
    near_threshold = make_unit_vectors(
        np.arccos(threshold) * np.array([0, 1 - 1e-8, -1 - 1e-8])
    )
    groups = [
        make_vector_cluster(300, 0.98),
        make_vector_cluster(200, 0.991),
        make_vector_cluster(1, 0.9),
        ring,
        near_threshold,
    ]
    assert_exact_counts(spark, groups, threshold, tile_rows=40)


def test_tight_cluster_is_counted_without_shuffling_vectors(spark, travelled):
    assert_exact_counts(spark, [make_vector_cluster(2000, 0.996)], 0.98, tile_rows=10)
    assert travelled == [0]


def test_shuffle_volume_scales_near_linearly_for_loose_clusters(spark, travelled):
    for size in (2000, 8000):
        assert_exact_counts(
            spark, [make_vector_cluster(size, 0.991)], 0.98, tile_rows=8192
        )
    assert 0 < travelled[1] <= 5 * travelled[0]


def test_bridge_search_skips_single_component_groups(spark, travelled):
    single_component_rows = [
        (0, n, 0, vector)
        for n, vector in enumerate(make_vector_cluster(500, 0.98).tolist())
    ]
    chain = make_unit_vectors(
        np.array([0, 0.1, 0.15, 0.3, 0.45, 0.9, 1.0, 2.0])
    ).tolist()
    chain_members = zip(
        range(500, 508), [500, 500, 500, 503, 504, 505, 506, 507], chain
    )
    rows = single_component_rows + [(1, *member) for member in chain_members]
    edges = collect_tuples(
        find_bridge_edges(
            create_df(spark, MEMBERS_SCHEMA.replace("copies", "component"), rows),
            0.98,
            2,
        )
    )
    components = reference_connected_components([500, 503, 504, 505, 506, 507], edges)
    assert components == {500: 500, 503: 500, 504: 500, 505: 505, 506: 505, 507: 507}
    assert travelled[0] <= 4 * len(chain)


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_union_find_matches_reference_components(edges):
    union_find = UnionFind(np.arange(20))
    for batch in np.array_split(np.array(edges, int).reshape(-1, 2), 2):
        union_find.join(batch.T)
    assert dict(enumerate(union_find.roots)) == reference_connected_components(
        list(range(20)), edges
    )

"""Test sorted-projection LSH deduplication against all-pairs cosine similarity."""

import numpy as np
import pytest

from deskwatch.llm.embedding_dedup import LshConfig, find_embedding_components
from tests.llm.corpus import reference_connected_components, with_conflicting_columns
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.tables import create_df

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def vectors() -> list[tuple]:
    """Return isolated vectors, pairs above and below the threshold, a dense cluster and exact duplicates."""
    rng = np.random.default_rng(0)
    base_vectors = rng.standard_normal((2400, 32))
    neighbors = base_vectors[:300] + 0.2 * rng.standard_normal((300, 32))
    cluster = base_vectors[300] + 0.13 * rng.standard_normal((200, 32))
    embeddings = np.vstack(
        [base_vectors, neighbors, cluster, np.tile(cluster[:4], (25, 1))]
    ).astype(np.float32)
    return list(zip(rng.permutation(3000).tolist(), embeddings.tolist(), [0, 1] * 1500))


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    ids, embeddings, labels = map(np.array, zip(*rows))
    unit_vectors = embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    components = reference_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return [
        (n, degree, components[n], n == components[n])
        for n, degree in zip(ids, adjacency.sum(axis=1))
    ]


def test_edges_and_components_match_brute_force(spark, vectors):
    expected = brute_force_dedup(vectors)
    assert max(row[1] for row in expected) > 4 * LshConfig().window
    result = find_embedding_components(
        create_df(spark, EMBEDDINGS_SCHEMA, vectors), plan=LshConfig(tile_rows=30)
    )
    assert_same_rows(collect_tuples(result), expected)


def test_windows_alone_find_components_without_false_edges(spark, vectors, monkeypatch):
    empty_edges = create_df(spark, "src long, dst long", [])
    monkeypatch.setattr(
        "deskwatch.llm.embedding_dedup._missed_edges", lambda *_: empty_edges
    )
    result = find_embedding_components(create_df(spark, EMBEDDINGS_SCHEMA, vectors))
    assert_same_rows(collect_tuples(result), brute_force_dedup(vectors))


def test_noisy_cluster_has_exact_edge_counts_and_high_recall(spark):
    """An outlying vector may miss its only neighbor when other cluster members fill its windows."""
    rng = np.random.default_rng(2)
    noise = rng.uniform(0, 0.2, (400, 1)) * rng.standard_normal((400, 32))
    cluster = (rng.standard_normal(32) + noise[np.argsort(noise.std(axis=1))]).astype(
        np.float32
    )
    rows = [(n, vector, 0) for n, vector in enumerate(cluster.tolist())]
    result = find_embedding_components(
        create_df(spark, EMBEDDINGS_SCHEMA, rows), plan=LshConfig(tile_rows=50)
    )
    actual = sorted(collect_tuples(result))
    assert_same_rows(
        actual,
        brute_force_dedup(
            [(n, rows[n][1], component_id) for n, _, component_id, _ in actual]
        ),
    )
    assert sum(row[1] for row in actual) >= 0.999 * sum(
        row[1] for row in brute_force_dedup(rows)
    )


def test_large_dense_cluster_is_fully_connected(spark):
    rng = np.random.default_rng(1)
    cluster = rng.standard_normal(8) + 0.005 * rng.standard_normal((5000, 8))
    df = create_df(
        spark,
        EMBEDDINGS_SCHEMA,
        [(n, vector, 0) for n, vector in enumerate(cluster.tolist())],
    )
    result = find_embedding_components(df, plan=LshConfig(window=4, tile_rows=1))
    assert set(collect_tuples(result.select("n_links", "component_id"))) == {(4999, 0)}


def make_topic_vectors(
    num_base_vectors: int, num_pairs: int, mean_cosine: float
) -> np.ndarray:
    """Generate base vectors with pairwise cosine similarity near ``mean_cosine``.

    For each of the first ``num_pairs`` vectors, append a neighbor at cosine similarity 0.9805.
    """
    rng = np.random.default_rng(3)
    unit_vectors = rng.standard_normal((num_base_vectors, 64)) * np.sqrt(
        (1 - mean_cosine) / 63
    )
    unit_vectors[:, 0] = np.sqrt(mean_cosine)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    orthogonal = rng.standard_normal((num_pairs, 64))
    orthogonal -= unit_vectors[:num_pairs] * (
        orthogonal * unit_vectors[:num_pairs]
    ).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    neighbors = 0.9805 * unit_vectors[:num_pairs] + np.sqrt(1 - 0.9805**2) * orthogonal
    return np.vstack([unit_vectors, neighbors]).astype(np.float32)


@pytest.mark.parametrize("bits", [None, 8])
def test_finds_edges_when_vectors_in_a_label_share_a_direction(
    spark, monkeypatch, bits
):
    """A hash prefix is only used for labels with far more vectors, so one case forces it."""
    if bits:
        monkeypatch.setattr("deskwatch.llm.embedding_dedup._TRIAL_BITS", [bits])
    rows = [
        (n, vector, 0)
        for n, vector in enumerate(make_topic_vectors(3000, 400, 0.92).tolist())
    ]
    result = find_embedding_components(
        create_df(spark, EMBEDDINGS_SCHEMA, rows), plan=LshConfig(tile_rows=200)
    )
    assert_same_rows(collect_tuples(result), brute_force_dedup(rows))


def test_pass_count_grows_with_vector_count():
    passes = [LshConfig().passes(count, 0.98) for count in (0, 16, 10**4, 10**9)]
    assert passes[0] == passes[1] == 1 < passes[2] < passes[3] < 50


def test_handles_edge_case_rows_and_empty_tables(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    isolated_rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    isolated_rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0], 2),
    ]
    isolated_rows += [(23, [1.0, 2.0, 0.0], 1), (None, [1.0, 2.0], 1)]
    connected_rows = [
        (31, [1.0, 2.0], 1),
        (31, [1.0, 2.0], 1),
        (30, [1e38, 2e38], 1),
        (32, [1.0, 2.0], 1),
    ]
    df = with_conflicting_columns(
        create_df(spark, EMBEDDINGS_SCHEMA, isolated_rows + connected_rows)
    )
    expected = [(n, 0, n, True) for n, *_ in isolated_rows] + [
        (n, 2, 30, n == 30) for n, *_ in connected_rows
    ]
    assert_same_rows(collect_tuples(find_embedding_components(df)), expected)
    assert find_embedding_components(df.limit(0)).collect() == []

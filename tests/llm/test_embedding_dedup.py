"""Tests for embedding deduplication against the full cosine similarity matrix."""

import math
from functools import reduce

import numpy as np
import pytest

from tests.builders import frame
from tests.compare import assert_same_rows
from tests.llm.corpus import with_conflicting_columns
from tillbook.llm import queries
from tillbook.llm.cross_polytope import CrossPolytopeTables, apply_hadamard_transform
from tillbook.llm.embedding_dedup import find_near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<double>"


def units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = units(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_clusters(vectors: np.ndarray) -> list[tuple]:
    adjacency, labels = units(vectors) @ units(vectors).T >= 0.95, np.arange(
        len(vectors)
    )
    while (
        (min_labels := np.where(adjacency, labels, len(labels)).min(axis=1)) < labels
    ).any():
        labels = min_labels
    degrees = adjacency.sum(axis=1) - 1
    return [
        (n, int(degrees[n]), label, n == label)
        for n, label in enumerate(labels.tolist())
    ]


def test_fast_transform_matches_hadamard_matrix_product():
    columns = np.random.default_rng(0).standard_normal((16, 5))
    expected = reduce(np.kron, [np.array([[1, 1], [1, -1]])] * 4) @ columns
    apply_hadamard_transform(columns)
    assert np.allclose(columns, expected)


def test_hash_count_grows_with_vectors_and_multiprobe_reduces_tables():
    small, large, single_probe = (
        CrossPolytopeTables.sized_for(n_vectors, 64, 0.95, 0.99, n_probes, seed=0)
        for n_vectors, n_probes in [(1000, 3), (10**9, 3), (10**9, 1)]
    )
    assert small.hashes < large.hashes
    assert small.tables < large.tables < single_probe.tables


@pytest.mark.parametrize("dimensions", [64, 200])
def test_high_recall_just_above_threshold_and_no_matches_just_below(spark, dimensions):
    rng = np.random.default_rng(dimensions)
    positives, negatives = np.split(units(rng.standard_normal((1000, dimensions))), 2)
    vectors = np.vstack(
        [
            positives,
            9 * make_vectors_at_cosine(positives, 0.9501, rng),
            negatives,
            make_vectors_at_cosine(negatives, 0.9499, rng),
        ]
    )
    result = find_near_duplicate_vectors(
        frame(spark, SCHEMA, list(enumerate(vectors.tolist())))
    )
    matched_rows = result.where("n_links > 0").collect()
    assert len(matched_rows) >= 0.98 * 1000
    assert all(
        row.vec_id < 1000 and row[1:3] == (1, row.vec_id % 500) for row in matched_rows
    )


@pytest.mark.usefixtures("outgrown")
def test_counts_dense_cluster_edges_once_across_tiles_and_tables(spark):
    rng = np.random.default_rng(1)
    random_vectors = units(rng.standard_normal((100, 64)))
    cluster = make_vectors_at_cosine(np.tile(random_vectors[0], (150, 1)), 0.975, rng)
    vectors = np.vstack([random_vectors, cluster, np.tile(cluster[0], (40, 1))])
    df = frame(spark, SCHEMA, list(enumerate(vectors.tolist())))
    result = find_near_duplicate_vectors(df, recall=1 - 1e-8, tile_vectors=40)
    assert_same_rows(result, brute_force_clusters(vectors))


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [
        (20, [1.0, 2.0]),
        (21, [1e300, 2e300]),
        (None, [1e-300, 2e-300]),
        (22, [1.0, 2.0, 0.0]),
    ]
    rows += [
        (23, [-1.0, -2.0]),
        (23, [-1.0, -2.0]),
        (24, [1.0] * 3000),
        (25, [2.0] * 3000),
    ]
    df = frame(spark, SCHEMA, [*enumerate(invalid_vectors), *rows])
    expected = [(n, 0, n, True) for n in [*range(12), 22]] + [(23, 1, 23, True)] * 2
    expected += [(20, 2, 20, True), (21, 2, 20, False), (None, 2, 20, False)]
    expected += [(24, 1, 24, True), (25, 1, 24, False)]
    assert_same_rows(
        find_near_duplicate_vectors(
            with_conflicting_columns(df, "fingerprint", "kept")
        ),
        expected,
    )
    assert find_near_duplicate_vectors(frame(spark, SCHEMA, [])).isEmpty()


def test_matches_brute_force_on_sample_embeddings(spark, sample_dir):
    rows = (
        queries.read_table(spark, sample_dir, "embeddings").orderBy("vec_id").collect()
    )
    expected = brute_force_clusters(np.array([row.embedding for row in rows]))
    assert_same_rows(queries.similar_embeddings(spark, sample_dir), expected)

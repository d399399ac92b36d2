"""Tests for cross-polytope LSH and for nearest neighbor search against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from tastemesh.llm import queries
from tastemesh.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from tastemesh.llm.nearest_neighbors import choose_probe_config, find_nearest_neighbors
from tastemesh.operators import tiling
from tastemesh.sources.tables import literal_table
from tests.llm.support import read_stored_rows, with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"


def assert_high_recall(rows, vectors, query_ids, k):
    """Assert `k` ranked neighbors with exact scores per query, and at least 90% overall recall."""
    n_found = 0
    for query_id in query_ids:
        scores = {
            i: np.dot(vectors[query_id], v) for i, v in vectors.items() if i != query_id
        }
        neighbors = sorted(
            (row for row in rows if row.query_id == query_id),
            key=lambda row: row["rank"],
        )
        assert [row["rank"] for row in neighbors] == list(range(1, k + 1))
        assert neighbors == sorted(neighbors, key=lambda row: (-row.score, row.vec_id))
        assert [row.score for row in neighbors] == pytest.approx(
            [scores[r.vec_id] for r in neighbors], 1e-12
        )
        exact_top_k = sorted(scores, key=lambda i: (-scores[i], i))[:k]
        n_found += len(set(exact_top_k) & {row.vec_id for row in neighbors})
    assert len(rows) == k * len(query_ids)
    assert n_found >= 0.9 * len(rows)


def test_fast_transform_matches_hadamard_matrix():
    signs = (-1.0) ** np.bitwise_count(np.arange(16)[:, None] & np.arange(16))
    assert hadamard_transform(np.eye(16)) == pytest.approx(signs / 4)


def test_rotations_preserve_angles_and_first_probe_is_primary_bucket():
    vectors = np.random.default_rng(0).normal(size=(30, 11))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hasher = CrossPolytopeHash(11, depth=2)
    for rotated in hasher.rotations(vectors):
        assert rotated[:, 3] @ rotated[:, 3].T == pytest.approx(
            unit_vectors @ unit_vectors.T, abs=1e-5
        )
    assert (hasher.probes(vectors, 5)[..., :1] == hasher.probes(8 * vectors)).all()


def test_probe_config_uses_finer_buckets_for_large_corpus():
    rng = np.random.default_rng(1)
    query_vectors = rng.normal(size=(40, 32))
    neighbors = query_vectors + 0.2 * rng.normal(size=query_vectors.shape)
    small, large = (
        choose_probe_config(query_vectors, neighbors, n, 0.97) for n in (50, 10**9)
    )
    assert small.hashing.depth == 1
    assert (
        large.n_probes * large.hashing.n_tables / large.hashing.buckets_per_table
        < 0.001
    )


def test_recall_with_varying_norms_hot_buckets_and_duplicates(spark, monkeypatch):
    monkeypatch.setattr(tiling, "TILE_ROWS", 64)
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(900, 7)) * rng.lognormal(0, 0.5, (900, 1))
    matrix[::3], matrix[1::6] = 3.0, -2 + 0.01 * rng.normal(size=(150, 7))
    vectors = dict(enumerate(matrix.tolist()))
    corpus = literal_table(spark, vectors.items(), EMBEDDINGS_SCHEMA)
    rows = find_nearest_neighbors(corpus.filter("vec_id < 60"), corpus, 5).collect()
    assert_high_recall(rows, vectors, range(60), 5)
    (top_neighbor_id,) = np.flatnonzero(matrix @ matrix[3] > matrix[3] @ matrix[3])
    assert [row.vec_id for row in sorted(rows) if row.query_id == 3] == [
        top_neighbor_id,
        0,
        6,
        9,
        12,
    ]


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (3, [-1.0, -2.0]),
        (4, [1.0, 1.0]),
        (4, [0.5, 9.0]),
    ]
    rows += [(None, [1.0, 2.0]), rows[0], *enumerate(invalid_vectors, 10)]
    corpus = with_conflicting_columns(literal_table(spark, rows, EMBEDDINGS_SCHEMA))
    neighbors = find_nearest_neighbors(
        corpus.filter("vec_id = 1 OR vec_id > 9"), corpus, 20
    )
    assert sorted(neighbors.collect()) == [
        (1, 1, 2, 3.0),
        (1, 2, 4, 3.0),
        (1, 3, 3, -5.0),
    ]


def test_empty_table(spark):
    empty_df = literal_table(spark, [], EMBEDDINGS_SCHEMA)
    assert find_nearest_neighbors(empty_df, empty_df, 3).isEmpty()


def test_recall_on_sample_embeddings(spark, larger_sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_stored_rows(larger_sample_dir, "embeddings")
    }
    result = queries.embedding_neighbors(spark, larger_sample_dir)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert_high_recall(
        result.collect(), vectors, [i for i in vectors if i % 20 == 0], 20
    )

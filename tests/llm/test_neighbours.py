"""Test nearest neighbour search against a brute-force NumPy reference."""

import math

import numpy as np
import pytest

from skysift.llm import neighbours
from skysift.llm.multiprobe import HashFamily, HashTables, perturbation_sets
from skysift.llm.neighbours import (
    IndexSettings,
    exact_neighbours,
    nearest_neighbours,
    recall,
)
from tests.builders import make_df
from tests.comparison import assert_same_rows, collect_rows

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>, score string"


def table(spark, rows):
    return make_df(
        spark, [(vec_id, vector, "extra") for vec_id, vector in rows], EMBEDDING_SCHEMA
    )


@pytest.fixture(scope="module")
def vectors() -> np.ndarray:
    """Generate vectors with varying norms, a third of which are identical."""
    rng = np.random.default_rng(1)
    embeddings = rng.normal(size=(1500, 24)) * rng.uniform(0.5, 2, size=(1500, 1))
    embeddings[::3] = embeddings[0]
    return embeddings.astype(np.float32).astype(float)


def test_exact_search_matches_numpy_and_lsh_reaches_90_percent_recall(
    spark, vectors, monkeypatch
):
    monkeypatch.setattr(neighbours, "SHARD_BYTES", 400_000)
    vectors_df = table(spark, list(enumerate(vectors.tolist())))
    queries_df = vectors_df.filter("vec_id % 5 = 0")
    expected = []
    for query_id in range(0, len(vectors), 5):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        nearest_ids = [
            n for n in np.argsort(-scores, kind="stable").tolist() if n != query_id
        ][:10]
        expected += [
            (query_id, rank, n, float(scores[n]))
            for rank, n in enumerate(nearest_ids, 1)
        ]
    exact_df = exact_neighbours(vectors_df, queries_df, 10)
    approx_df = nearest_neighbours(vectors_df, queries_df, 10)
    assert_same_rows(collect_rows(exact_df), expected)
    assert recall(approx_df, exact_df) >= 0.9

    approx_rows = sorted(collect_rows(approx_df))
    assert [row[:2] for row in approx_rows] == [row[:2] for row in expected]
    assert approx_rows == sorted(approx_rows, key=lambda row: (row[0], -row[3], row[2]))
    assert all(
        score == pytest.approx(vectors[q] @ vectors[n])
        for q, _, n, score in approx_rows
    )


def test_falls_back_to_exact_search_with_too_few_candidates(spark, vectors):
    vectors_df = table(spark, list(enumerate(vectors[1::3].tolist())))
    queries_df = vectors_df.filter("vec_id < 9")
    neighbours_df = nearest_neighbours(
        vectors_df, queries_df, 5, IndexSettings(target_recall=0)
    )
    assert sorted(collect_rows(neighbours_df)) == sorted(
        collect_rows(exact_neighbours(vectors_df, queries_df, 5))
    )


def test_ignores_invalid_vectors(spark):
    valid_rows = [(1, [1, 0]), (1, [1, 0]), (2, [-1, 0]), (3, [2, 2]), (4, [2, -2])]
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [math.nan, 1],
        [1, -math.inf],
        [1, 2, 3],
    ]
    vectors_df = table(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9, 9])]
    )
    actual = sorted(collect_rows(nearest_neighbours(vectors_df, vectors_df, 20)))
    assert actual[:3] == [(1, 1, 3, 2.0), (1, 2, 4, 2.0), (1, 3, 2, -1.0)]
    assert len(actual) == 12
    assert nearest_neighbours(table(spark, []), vectors_df, 20).count() == 0
    assert nearest_neighbours(vectors_df, table(spark, []), 20).count() == 0


def test_probes_query_bucket_first_then_nearest_buckets():
    perturbations = [
        tuple(np.flatnonzero(probe))
        for probe in perturbation_sets(hashes=3, probes=100)
    ]
    assert perturbations[:5] == [(), (0,), (1,), (0, 1), (2,)]
    assert len(set(perturbations)) == len(perturbations) == 3**3


def test_probing_returns_few_candidates_for_clustered_data():
    rng = np.random.default_rng(2)
    points = np.repeat(rng.normal(size=(100, 32)), 30, axis=0)
    points += rng.normal(0, 0.1, (3000, 32))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    candidates = HashTables(
        points, HashFamily.draw(32, 1.0, 8, 14, 64, seed=0)
    ).candidates(points[0])
    assert set(range(30)) <= set(candidates) and len(candidates) < 100

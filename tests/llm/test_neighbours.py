"""Tests comparing one-bit quantized nearest-neighbour search with brute force."""

import numpy as np
import pyarrow as pa
import pytest

from reelmill.llm.neighbours import (
    Quantizer,
    build_index,
    nearest_neighbours,
    select_rerank_candidates,
)
from reelmill.llm.queries import embedding_neighbours
from tests.llm.corpus import make_df
from tests.support.tables import read_table_rows


def make_vectors_df(spark, rows):
    fields = {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    return make_df(
        spark,
        fields,
        rows,
        ["score", "code", "scale", "rank", "query_id", "index_block"],
    )


def brute_force_neighbours(rows, query_ids, k):
    """Return the top-k (vec_id, score) pairs for each query, ranked by exact inner product."""
    vectors = {
        vec_id: np.array(embedding, np.float32).astype(float)
        for vec_id, embedding in rows
    }
    rankings = {
        q: sorted((-(vectors[q] * vectors[v]).sum(), v) for v in vectors if v != q)
        for q in query_ids
    }
    return {
        query: [(vec_id, -score) for score, vec_id in ranking[:k]]
        for query, ranking in rankings.items()
    }


def collect_neighbours(df):
    neighbours = {}
    for row in sorted(df.collect()):
        neighbours.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row.rank == len(neighbours[row.query_id])
    return neighbours


def test_sample_meets_recall_target_with_exact_scores(spark, sample_dir):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_table_rows(sample_dir, "embeddings")
    ]
    expected = brute_force_neighbours(
        rows, [vec_id for vec_id, _ in rows if vec_id % 20 == 0], len(rows)
    )
    actual = collect_neighbours(embedding_neighbours(spark, sample_dir))
    assert {
        query: len(neighbours) for query, neighbours in actual.items()
    } == dict.fromkeys(expected, 20)
    assert all(
        score == pytest.approx(dict(expected[q])[v], rel=1e-12)
        for q in actual
        for v, score in actual[q]
    )
    assert (
        np.mean(
            [
                len(dict(actual[q]).keys() & dict(expected[q][:20]).keys()) / 20
                for q in actual
            ]
        )
        >= 0.99
    )


def test_blockwise_search_matches_brute_force_with_duplicates_and_nonzero_mean(spark):
    rng = np.random.default_rng(0)
    matrix = 3 + rng.standard_normal((600, 24)) * rng.lognormal(size=(600, 1))
    matrix[::3] = matrix[0] * 10
    rows = [(i - 100, row.tolist()) for i, row in enumerate(matrix)]
    df = make_vectors_df(spark, rows)
    actual = collect_neighbours(
        nearest_neighbours(
            build_index(df), df.filter("vec_id % 4 = 0"), 5, block_rows=100
        )
    )
    assert actual == brute_force_neighbours(rows, range(-100, 500, 4), 5)


def test_skips_invalid_vectors_and_deduplicates_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (2, [3.0]),
        (3, [0.0, 1.0, 5.0]),
        (3, [1.0, 1.0]),
        (None, [9.0, 9.0]),
    ]
    df = make_vectors_df(spark, [*rows, *enumerate(invalid_vectors, 10)])
    assert collect_neighbours(nearest_neighbours(build_index(df), df)) == {
        1: [(2, 3.0), (3, 3.0)],
        2: [(1, 3.0), (3, 3.0)],
        3: [(1, 3.0), (2, 3.0)],
    }


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    df = make_vectors_df(spark, rows)
    assert nearest_neighbours(build_index(df), df).isEmpty()


def test_estimates_are_unbiased_and_error_bounds_prune_most_vectors():
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((4000, 64)) + 1
    queries = rng.standard_normal((30, 64))
    quantizer = Quantizer.around(vectors.mean(axis=0), min_bits=256, seed=0)
    codes, scale, error = quantizer.encode(vectors)
    estimates = quantizer.estimate(
        queries, 2.0 * np.unpackbits(codes, axis=1) - 1, scale
    )
    std_errors = np.outer(np.linalg.norm(queries, axis=1), error)
    z_scores = (estimates - queries @ vectors.T) / std_errors
    assert codes.shape == (4000, 32)
    assert abs(z_scores.mean()) < 0.02 and z_scores.std() == pytest.approx(1, abs=0.15)
    assert (
        select_rerank_candidates(
            queries, vectors, estimates, estimates + 3 * std_errors, 10
        ).mean()
        < 0.1
    )

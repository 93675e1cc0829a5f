"""Approximate nearest neighbour search by inner product, using randomly rotated one-bit codes.

See Gao and Long, "RaBitQ" (2024). Each vector is centred on the corpus mean, randomly rotated and quantized
to one sign bit per dimension, plus two scalars: one makes the estimate from the bits unbiased, the other bounds
its error. Only vectors whose upper bound reaches a query's best exact scores are reranked exactly.

Neither side is broadcast. Queries and index are hash-partitioned into blocks by id, so duplicate vectors
are distributed evenly, and each task searches one index block for one query block.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelmill.functions.expressions import named
from reelmill.llm.arrays import from_arrow_lists, owners, concat_ranges, runs
from reelmill.operators.ordering import top_n_per_group
from reelmill.sources.workspace import materialize_to_parquet

_INDEX_SCHEMA = "vec_id BIGINT, embedding {}, code BINARY, scale DOUBLE, error DOUBLE"
_QUERIES_PER_BATCH = 128
_COMPONENTS_PER_BATCH = 2**18


@dataclass(frozen=True)
class Quantizer:
    """One-bit quantizer defined by the vectors' `centre` and a `rotation` into a space with one dimension per bit."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def around(cls, centre: np.ndarray, min_bits: int, seed: int) -> "Quantizer":
        num_bits = 64 * math.ceil(max(min_bits, len(centre)) / 64)
        basis, _ = np.linalg.qr(
            np.random.default_rng(seed).standard_normal((num_bits, len(centre)))
        )
        return cls(centre, basis.T)

    def matrix(self, embeddings: pa.Array) -> np.ndarray:
        """Stack embeddings as rows, zero-padded or truncated to the index dimension.

        Truncation is safe because the extra components would only be multiplied by zero.
        """
        values, lengths = from_arrow_lists(embeddings)
        vectors = np.zeros((len(lengths), lengths.max(initial=len(self.centre))))
        vectors[owners(lengths), concat_ranges(0, lengths)] = values
        return vectors[:, : len(self.centre)]

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's packed sign bits, scale factor and standard error of the estimate for a unit query."""
        rotated = (vectors - self.centre) @ self.rotation
        num_bits = rotated.shape[1]
        squared_norms = np.square(rotated).sum(axis=1)
        l1_norms = np.abs(rotated).sum(axis=1)
        scale = np.divide(
            squared_norms,
            l1_norms,
            out=np.zeros_like(squared_norms),
            where=l1_norms > 0,
        )
        error = np.sqrt(
            np.maximum(num_bits * scale**2 - squared_norms, 0) / (num_bits - 1)
        )
        return np.packbits(rotated > 0, axis=1), scale, error

    def estimate(
        self, queries: np.ndarray, signs: np.ndarray, scale: np.ndarray
    ) -> np.ndarray:
        """Estimate the inner product of each query with each quantized vector."""
        return (queries @ self.rotation @ signs.T) * scale + (queries @ self.centre)[
            :, None
        ]


@dataclass(frozen=True)
class BitIndex:
    """A table of `vec_id`, `embedding`, `code`, `scale` and `error`, with the quantizer used to build it."""

    rows: DataFrame
    quantizer: Quantizer


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Select `vec_id` and `embedding`, dropping null ids and vectors that are null, zero or not entirely finite."""
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    projected = vectors.selectExpr("CAST(vec_id AS BIGINT) AS vec_id", "embedding")
    return projected.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )


def build_index(vectors: DataFrame, min_bits: int = 256, seed: int = 0) -> BitIndex:
    """Quantize every valid vector. Shorter vectors are zero-padded; more bits tighten the error bounds."""
    vectors = filter_valid_vectors(vectors)
    components = vectors.selectExpr("posexplode(embedding) AS (axis, value)")
    means = components.groupBy("axis").agg(*named(mean="float(avg(value))")).collect()
    quantizer = Quantizer.around(
        np.array([mean for _, mean in sorted(means)]), min_bits, seed
    )

    def encode(batches):
        for batch in batches:
            codes, scale, error = quantizer.encode(quantizer.matrix(batch["embedding"]))
            new_columns = [pa.array(map(bytes, codes), pa.binary()), scale, error]
            yield pa.record_batch(
                [*batch.columns, *new_columns],
                [*batch.column_names, "code", "scale", "error"],
            )

    schema = _INDEX_SCHEMA.format(vectors.schema["embedding"].dataType.simpleString())
    return BitIndex(
        materialize_to_parquet(vectors.mapInArrow(encode, schema)), quantizer
    )


def nearest_neighbours(
    index: BitIndex,
    queries: DataFrame,
    k: int = 20,
    confidence: float = 3.0,
    block_rows: int = 8192,
) -> DataFrame:
    """Return each query's `k` nearest neighbours as `query_id`, 1-based `rank`, `vec_id` and exact `score`.

    A vector is pruned if its estimate is more than `confidence` standard errors below the scores
    already found. Ties go to the smaller `vec_id`, and a query never matches its own id. Invalid queries
    produce no rows. Rows that share an id are deduplicated, keeping the best score.
    """
    quantizer, queries = index.quantizer, materialize_to_parquet(
        filter_valid_vectors(queries)
    )
    num_index_blocks, num_query_blocks = (
        max(1, math.ceil(df.count() / block_rows)) for df in (index.rows, queries)
    )

    def group_by_block_pair(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        other_col: str,
        num_other_blocks: int,
    ):
        block_exprs = (
            f"pmod(hash(vec_id), {num_blocks}) AS {block_col}",
            f"explode(sequence(0, {num_other_blocks - 1})) AS {other_col}",
        )
        return df.selectExpr("*", *block_exprs).groupBy("query_block", "index_block")

    def search(query_block: pa.Table, index_block: pa.Table) -> pa.Table:
        return search_block(quantizer, query_block, index_block, k, confidence)

    candidates = (
        group_by_block_pair(
            queries, "query_block", num_query_blocks, "index_block", num_index_blocks
        )
        .cogroup(
            group_by_block_pair(
                index.rows,
                "index_block",
                num_index_blocks,
                "query_block",
                num_query_blocks,
            )
        )
        .applyInArrow(search, "query_id BIGINT, vec_id BIGINT, score DOUBLE")
    )
    top_k = top_n_per_group(candidates, ["query_id"], ["score DESC", "vec_id"], k)
    return top_k.selectExpr("query_id", "place AS rank", "vec_id", "score")


def search_block(
    quantizer: Quantizer,
    query_block: pa.Table,
    index_block: pa.Table,
    k: int,
    confidence: float,
) -> pa.Table:
    """Return each query's `k` nearest neighbours within one index block."""
    results = [
        pa.schema(
            {"query_id": "int64", "vec_id": "int64", "score": "float64"}
        ).empty_table()
    ]
    if not (query_block.num_rows and index_block.num_rows):
        return results[0]
    ids, scale, error = (
        index_block[name].to_numpy() for name in ("vec_id", "scale", "error")
    )
    vectors = quantizer.matrix(index_block["embedding"])
    codes = np.frombuffer(b"".join(index_block["code"].to_pylist()), np.uint8).reshape(
        len(ids), -1
    )
    signs = 2.0 * np.unpackbits(codes, axis=1) - 1
    # Overfetch so that at least `k` distinct ids remain after dropping duplicates and the query's own id.
    min_candidates = k + 1 + len(ids) - len(np.unique(ids))
    for batch in query_block.to_batches(_QUERIES_PER_BATCH):
        query_ids = batch["vec_id"].to_numpy()
        queries = quantizer.matrix(batch["embedding"])
        estimates = quantizer.estimate(queries, signs, scale)
        upper_bounds = estimates + confidence * np.outer(
            np.linalg.norm(queries, axis=1), error
        )
        is_candidate = select_rerank_candidates(
            queries, vectors, estimates, upper_bounds, min_candidates
        )
        query_idx, vector_idx = np.nonzero(is_candidate & (query_ids[:, None] != ids))
        scores = _exact_scores(queries, query_idx, vectors, vector_idx)
        results.append(
            _top_k(
                pa.table(
                    {
                        "query_id": query_ids[query_idx],
                        "vec_id": ids[vector_idx],
                        "score": scores,
                    }
                ),
                k,
            )
        )
    return _top_k(pa.concat_tables(results), k)


def select_rerank_candidates(
    queries: np.ndarray,
    vectors: np.ndarray,
    estimates: np.ndarray,
    upper_bounds: np.ndarray,
    k: int,
) -> np.ndarray:
    """Flag the vectors that may be in each query's top `k`. Exact scores of the top estimates set the threshold."""
    shortlist_size = 2 * k
    if shortlist_size >= len(vectors):
        return np.ones(estimates.shape, bool)
    shortlist = np.argpartition(estimates, -shortlist_size, axis=1)[:, -shortlist_size:]
    scores = _exact_scores(
        queries,
        np.arange(len(queries)).repeat(shortlist_size),
        vectors,
        shortlist.ravel(),
    )
    threshold = np.sort(scores.reshape(shortlist.shape), axis=1)[:, [-k]]
    is_candidate = upper_bounds >= threshold - 1e-9 * np.abs(threshold)
    np.put_along_axis(is_candidate, shortlist, True, axis=1)
    return is_candidate


def _exact_scores(
    queries: np.ndarray,
    query_idx: np.ndarray,
    vectors: np.ndarray,
    vector_idx: np.ndarray,
) -> np.ndarray:
    """Compute each pair's inner product, always summing in the same order so that identical vectors tie exactly."""
    scores = np.empty(len(vector_idx))
    batch_size = max(1, _COMPONENTS_PER_BATCH // vectors.shape[1])
    for start in range(0, len(vector_idx), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] = (queries[query_idx[batch]] * vectors[vector_idx[batch]]).sum(
            axis=1
        )
    return scores


def _top_k(scored: pa.Table, k: int) -> pa.Table:
    deduplicated = scored.group_by(["query_id", "vec_id"], use_threads=False).aggregate(
        [("score", "max")]
    )
    deduplicated = deduplicated.rename_columns({"score_max": "score"})
    ordered = deduplicated.sort_by(
        [("query_id", "ascending"), ("score", "descending"), ("vec_id", "ascending")]
    )
    starts, lengths = runs(ordered["query_id"].to_numpy())
    return ordered.take(concat_ranges(starts, np.minimum(lengths, k)))

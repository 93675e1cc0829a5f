"""Factor analysis of co-occurring features: the top eigenvectors of the co-occurrence matrix, with varimax rotation.

See Rohe and Zeng, "Vintage Factor Analysis with Varimax Performs Statistical Inference" (2023). Features are
normalised by frequency, so rare groups are as detectable as common ones. The co-occurrence matrix is
never materialized: each pass over the data multiplies it by a small block of vectors.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

# Oversampling speeds up convergence of the top eigenvectors.
_OVERSAMPLING_VECTORS = 8
# Smoothing term added to every frequency so that a handful of rows cannot form a factor.
_PRIOR_FREQUENCY = 10


def fit_factors(
    df: DataFrame, num_features: int, num_factors: int, num_iterations: int = 8
) -> np.ndarray:
    """Fit a `num_features` x `num_factors` loading matrix from rows with a non-empty `features` array.

    Loadings are mean-centred, so signal shared by all rows does not contribute to any factor.
    """
    frequency = _multiply_cooccurrence(df, np.ones((num_features, 1)))
    scale = 1 / np.sqrt(frequency + _PRIOR_FREQUENCY)
    subspace = np.random.default_rng(0).standard_normal(
        (num_features, num_factors + _OVERSAMPLING_VECTORS)
    )
    for _ in range(num_iterations):
        basis = np.linalg.qr(subspace)[0]
        subspace = scale * _multiply_cooccurrence(df, scale * basis)
    loadings = _varimax(
        subspace @ np.linalg.eigh(basis.T @ subspace)[1][:, -num_factors:]
    )
    loadings *= np.where((loadings**3).sum(axis=0) < 0, -1, 1)
    loadings = scale * loadings[:, np.argsort(-np.square(loadings).sum(axis=0))]
    return loadings - frequency.T @ loadings / max(frequency.sum(), 1)


def factor_scores(loadings: np.ndarray) -> Column:
    """Compute one score per factor from each row's `features`."""

    @arrow_udf("ARRAY<DOUBLE>")
    def compute_scores(feature_lists: pa.Array) -> pa.Array:
        scores = (
            _row_sums(feature_lists, loadings)
            / np.sqrt(feature_lists.value_lengths().to_numpy())[:, None]
        )
        return pa.array(list(scores), pa.list_(pa.float64()))

    return compute_scores("features")


def _row_sums(feature_lists: pa.ListArray, vectors: np.ndarray) -> np.ndarray:
    offsets = feature_lists.offsets.to_numpy()
    return np.add.reduceat(
        vectors[feature_lists.flatten().to_numpy()], offsets[:-1] - offsets[0]
    )


def _multiply_cooccurrence(df: DataFrame, vectors: np.ndarray) -> np.ndarray:
    """For each feature, sum the mean vector of its co-occurring features over all rows that contain it."""
    columns = [f"value_{index}" for index in range(vectors.shape[1])]

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros_like(vectors)
        for feature_lists in (batch["features"] for batch in batches):
            features = feature_lists.flatten().to_numpy()
            lengths = feature_lists.value_lengths().to_numpy()
            cooccurring_sums = (
                _row_sums(feature_lists, vectors).repeat(lengths, axis=0)
                - vectors[features]
            )
            np.add.at(
                totals,
                features,
                cooccurring_sums / np.maximum(lengths - 1, 1).repeat(lengths)[:, None],
            )
        nonzero_features = np.flatnonzero(totals.any(axis=1))
        yield pa.record_batch(
            [nonzero_features, *totals[nonzero_features].T], ["feature", *columns]
        )

    schema = ", ".join(["feature BIGINT", *(f"{column} DOUBLE" for column in columns)])
    feature_sums = (
        df.select("features")
        .mapInArrow(multiply_partition, schema)
        .groupBy("feature")
        .sum(*columns)
        .toArrow()
    )
    product = np.zeros_like(vectors)
    product[feature_sums["feature"].to_numpy()] = np.column_stack(
        feature_sums.columns[1:]
    )
    return product


def _varimax(loadings: np.ndarray) -> np.ndarray:
    """Apply varimax rotation so that each factor has a few large loadings and many small ones."""
    rotated, objective = loadings, 0.0
    while True:
        u, singular_values, vt = np.linalg.svd(
            loadings.T @ (rotated * (rotated**2 - np.mean(rotated**2, axis=0)))
        )
        if singular_values.sum() <= objective * (1 + 1e-6):
            return rotated
        rotated = loadings @ (u @ vt)
        objective = singular_values.sum()

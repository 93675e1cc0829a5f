"""Language identification with a nearest-centroid classifier.

Each text is an L2-normalized TF-IDF vector of hashed character n-grams. Spherical k-means fits several centroids
per language to cover different scripts and styles. A text is assigned the language of the centroid with the highest
cosine similarity, and is rejected if that similarity is far below what is typical for the language.

Document frequencies are computed over all labelled texts. Centroids are fitted on a bounded sample per language.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, lit, pmod, xxhash64

from reelmill.llm.arrays import (
    to_arrow_lists,
    unique_counts,
    from_arrow_lists,
    lengths_to_offsets,
    owners,
)
from reelmill.llm.words import (
    ROW_BYTES,
    SANITIZED_TEXT,
    split_batches,
    text_batch_slices,
)
from reelmill.operators.skew import broadcast_if_small
from reelmill.sources.tables import ensure_min_partitions
from reelmill.sources.workspace import materialize_to_parquet

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4

_FEATURE_BITS = 18
_NUM_FEATURES = 2**_FEATURE_BITS
# Limit the batch size so that a row index and a feature index can be packed into 32 bits.
_BATCH_BYTES = ROW_BYTES * 2 ** (30 - _FEATURE_BITS)
_HASH_MULTIPLIER = 0x9E3779B1
_CODE_POINTS = 0x110000
_SPACE = ord(" ")
_TEXTS_PER_CENTROID = 20
_PREDICTION_SCHEMA = "lang_pred STRING, score DOUBLE, rejected BOOLEAN"


class Vectors(NamedTuple):
    """Sparse row vectors, stored as flat `features` and `values` arrays with per-row `lengths`."""

    features: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    def weighted(self, idf: np.ndarray) -> "Vectors":
        """Convert raw counts to L2-normalized TF-IDF vectors."""
        weights = (1 + np.log(self.values, dtype=np.float32)) * idf[self.features]
        return self._replace(
            values=weights / np.sqrt(self._sums(weights**2)).repeat(self.lengths)
        )

    def dot(self, centroids: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with each centroid."""
        return np.column_stack(
            [
                self._sums(centroid[self.features] * self.values)
                for centroid in centroids
            ]
        )

    def _sums(self, values: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(self.lengths), values.dtype)
        non_empty = self.lengths > 0
        sums[non_empty] = np.add.reduceat(
            values, lengths_to_offsets(self.lengths)[:-1][non_empty]
        )
        return sums


class NgramCounter:
    """Counts hashed character n-grams after lowercasing and collapsing word separators to a single space."""

    @cached_property
    def _alphabet(self) -> np.ndarray:
        code_points = np.arange(_CODE_POINTS, dtype="<u4")
        for match in regex.finditer(
            r"[^\p{L}\p{M}]+", code_points.tobytes().decode("utf-32-le", "replace")
        ):
            code_points[match.start() : match.end()] = _SPACE
        return code_points

    def counts(self, texts: pa.Array) -> Vectors:
        padded = [f" {text.lower()} " for text in texts.to_pylist()]
        sizes = [len(text) for text in padded]
        code_points = self._alphabet[
            np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
        ]
        keep_mask = (code_points != _SPACE) | (np.roll(code_points, 1) != _SPACE)
        keep_mask[lengths_to_offsets(sizes)[:-1]] = True
        row_bounds = np.arange(len(texts) + 1, dtype=np.uint32) << _FEATURE_BITS
        code_points = code_points[keep_mask]
        row_prefixes = row_bounds[:-1].repeat(sizes)[keep_mask]
        hashes = np.zeros(len(code_points) + 1, np.uint32)
        keys = []
        for offset in range(MAX_NGRAM_LENGTH):
            hashes = (
                (hashes[:-1] ^ hashes[:-1] >> 15) + code_points[offset:]
            ) * np.uint32(_HASH_MULTIPLIER)
            is_valid = (
                row_prefixes[offset:] == row_prefixes[: len(hashes)]
                if offset
                else code_points != _SPACE
            )
            keys.append(
                (row_prefixes[offset:] | hashes >> 32 - _FEATURE_BITS)[is_valid]
            )
        unique_keys, counts = unique_counts(np.concatenate(keys))
        return Vectors(
            (unique_keys % _NUM_FEATURES).astype(np.int64),
            counts,
            np.diff(unique_keys.searchsorted(row_bounds)),
        )


@dataclass(frozen=True)
class LanguageModel:
    """Fitted language classifier with per-feature `idf` weights and one `centroids` row per cluster.

    Each row holds the cluster's `lang`, `features` and `weights`, plus the median `cosine` similarity and median
    number of distinct `ngrams` across that language's sampled texts.
    """

    idf: np.ndarray
    centroids: pa.Table

    def verdicts(self, tolerance: float) -> Column:
        """Predict the language of the `text` column as a struct of `lang_pred`, `score` and `rejected`."""

        @arrow_udf(_PREDICTION_SCHEMA)
        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            counter = NgramCounter()
            centroids = self._dense_centroids()
            for texts in batches:
                chunks = (
                    texts[batch_slice]
                    for batch_slice in text_batch_slices(texts, _BATCH_BYTES)
                )
                yield pa.concat_arrays(
                    [
                        self._judge(chunk, counter, centroids, tolerance)
                        for chunk in chunks
                    ]
                )

        return predict(expr(SANITIZED_TEXT))

    def _dense_centroids(self) -> np.ndarray:
        features, lengths = from_arrow_lists(self.centroids["features"])
        dense = np.zeros((len(lengths), _NUM_FEATURES), np.float32)
        dense[owners(lengths), features] = from_arrow_lists(self.centroids["weights"])[
            0
        ]
        return dense

    def _judge(
        self,
        texts: pa.Array,
        counter: NgramCounter,
        centroids: np.ndarray,
        tolerance: float,
    ) -> pa.Array:
        has_letters = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        language = np.full(len(texts), UNDETERMINED, object)
        score = np.zeros(len(texts))
        rejected = ~has_letters
        if len(centroids) and has_letters.any():
            vectors = counter.counts(texts.filter(has_letters)).weighted(self.idf)
            cosines = vectors.dot(centroids)
            nearest = self.centroids.select(["lang", "cosine", "ngrams"]).take(
                cosines.argmax(axis=1)
            )
            # Lower the threshold for short texts: cosine similarity grows with the square root of the n-gram count.
            length_factor = np.sqrt(
                np.minimum(vectors.lengths / nearest["ngrams"].to_numpy(), 1)
            )
            language[has_letters], score[has_letters] = nearest[
                "lang"
            ].to_pylist(), cosines.max(axis=1).clip(0, 1)
            rejected[has_letters] = (
                score[has_letters]
                < tolerance * length_factor * nearest["cosine"].to_numpy()
            )
        columns = [pa.array(language, pa.string()), pa.array(score), pa.array(rejected)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "rejected"])


def fit_language_model(
    documents: DataFrame, max_centroids: int = 4, sample_size: int = 1000
) -> LanguageModel:
    """Fit a classifier on the rows that have a known `lang` and at least one letter in `text`.

    Each language gets up to `max_centroids` centroids, fitted on at most `sample_size` distinct texts sampled by hash.
    """
    labelled = documents.selectExpr("lang", f"{SANITIZED_TEXT} AS text")
    labelled = labelled.filter(rf"lang != '{UNDETERMINED}' AND text RLIKE '\\p{{L}}'")
    idf = _compute_idf(ensure_min_partitions(labelled.select("text")))

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = NgramCounter()
        for batch in split_batches(batches, _BATCH_BYTES):
            features, weights, lengths = counter.counts(batch["text"]).weighted(idf)
            vectors = batch.select(["lang", "draw"]).append_column(
                "weights", to_arrow_lists(weights, lengths)
            )
            yield vectors.append_column(
                "features", to_arrow_lists(features.astype(np.int32), lengths)
            )

    def fit_group(sample: pa.Table) -> pa.Table:
        return _fit_centroids(sample.sort_by("draw"), max_centroids)

    vector_schema = "weights ARRAY<FLOAT>, features ARRAY<INT>"
    vectors = _sample_per_language(labelled, sample_size).mapInArrow(
        vectorize, f"lang STRING, draw BIGINT, {vector_schema}"
    )
    centroids = vectors.groupBy("lang").applyInArrow(
        fit_group, f"lang STRING, cosine DOUBLE, ngrams DOUBLE, {vector_schema}"
    )
    return LanguageModel(idf, centroids.toArrow().sort_by("lang"))


def identify_languages(
    documents: DataFrame, model: LanguageModel, tolerance: float = 0.3
) -> DataFrame:
    """Return `doc_id`, `lang_pred`, `score` (cosine similarity) and `rejected` for each input row.

    A text is rejected if its score is below `tolerance` times the typical score for its language and length. It is
    still assigned the nearest language, with ties broken by code point order. Null texts and texts without letters
    are labelled `und`, score 0 and are rejected. A model with no centroids also labels all other texts `und`, but
    does not reject them.
    """
    texts = ensure_min_partitions(documents.select("doc_id", "text"))
    return texts.select("doc_id", model.verdicts(tolerance).alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def filter_known_languages(
    documents: DataFrame, model: LanguageModel, tolerance: float = 0.3
) -> DataFrame:
    """Drop the rows that `identify_languages` rejects, keeping all columns."""
    return documents.filter(~model.verdicts(tolerance)["rejected"])


def _compute_idf(texts: DataFrame) -> np.ndarray:
    """Compute smoothed IDF weights, pre-aggregating per partition. An extra trailing feature holds the text count."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = NgramCounter()
        doc_freqs = np.zeros(_NUM_FEATURES + 1, np.int64)
        for batch in split_batches(batches, _BATCH_BYTES):
            np.add.at(doc_freqs, counter.counts(batch["text"]).features, 1)
            doc_freqs[-1] += batch.num_rows
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    totals = (
        texts.mapInArrow(count_doc_freqs, "feature BIGINT, holders BIGINT")
        .groupBy("feature")
        .sum("holders")
        .toArrow()
    )
    doc_freqs = np.zeros(_NUM_FEATURES + 1)
    doc_freqs[totals[0].to_numpy()] = totals[1].to_numpy()
    return (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(np.float32)


def _sample_per_language(labelled: DataFrame, sample_size: int) -> DataFrame:
    """Hash each language's texts into `sample_size` buckets and keep the text with the smallest hash in each."""
    hashed = labelled.withColumn("draw", xxhash64("text"))
    buckets = hashed.groupBy("lang", pmod("draw", lit(sample_size)).alias("lot"))
    min_hashes = materialize_to_parquet(
        buckets.agg(F.min("draw").alias("draw")).drop("lot")
    )
    return hashed.join(
        broadcast_if_small(min_hashes), ["lang", "draw"], "left_semi"
    ).dropDuplicates(["lang", "draw"])


def _fit_centroids(sample: pa.Table, max_centroids: int) -> pa.Table:
    """Run spherical k-means on one language, from a balanced random assignment until mean similarity converges."""
    features, lengths = from_arrow_lists(sample["features"])
    active_features, features = np.unique(features, return_inverse=True)
    vectors = Vectors(features, from_arrow_lists(sample["weights"])[0], lengths)
    labels = np.arange(len(lengths)) % np.clip(
        len(lengths) // _TEXTS_PER_CENTROID, 1, max_centroids
    )
    cosines, improvement = np.zeros(len(lengths)), 1.0
    while improvement > 1e-4:
        cluster_ids, labels = np.unique(labels, return_inverse=True)
        sums = np.bincount(
            labels.repeat(lengths) * len(active_features) + features,
            vectors.values,
            len(cluster_ids) * len(active_features),
        )
        sums = sums.reshape(len(cluster_ids), len(active_features)).astype(np.float32)
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        similarity = vectors.dot(centroids)
        improvement = similarity.max(axis=1).mean() - cosines.mean()
        labels = similarity.argmax(axis=1)
        cosines = similarity.max(axis=1)
    sizes = np.count_nonzero(centroids, axis=1)
    return pa.table(
        {
            "lang": pa.repeat(sample["lang"][0], len(centroids)),
            "cosine": np.full(len(centroids), float(np.median(cosines))),
            "ngrams": np.full(len(centroids), float(np.median(lengths))),
            "weights": to_arrow_lists(centroids[centroids != 0], sizes),
            "features": to_arrow_lists(
                active_features[np.nonzero(centroids)[1]], sizes
            ),
        }
    )

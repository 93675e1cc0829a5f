"""Stupid Backoff language model scoring, implemented as joins between n-grams and their count tables.

See Brants et al., "Large Language Models in Machine Translation" (2007). A word's score is the count of the longest
known n-gram that ends in it, divided by the count of that n-gram's context, times a fixed backoff factor for every
context word dropped. Counts are not pruned, and no table is broadcast.

The corpus is stored as chunks of a few megabytes. For each n-gram length in turn:

1. every chunk is exploded into its distinct n-grams, as 64-bit hashes with their counts;
2. these are partitioned by hash. Each partition aggregates its shard of the count table and joins it to its n-grams;
3. the corpus counts are joined back to their chunks.

N-grams are pre-aggregated per chunk, so frequent ones do not become hot keys. The data for each (chunk, partition)
pair is shuffled as a single row of arrays, which is far more compact than one row per n-gram.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id

from reelmill.llm.arrays import (
    to_arrow_lists,
    extend_hashes,
    unique_counts,
    from_arrow_lists,
    owners,
    concat_ranges,
    row_sums,
    runs,
)
from reelmill.llm.words import Words, split_batches, select_texts
from reelmill.session import get_shuffle_partitions
from reelmill.sources.tables import ensure_min_partitions
from reelmill.sources.workspace import materialize_to_parquet

_CHUNK_BYTES = 6 * 1024**2
_NGRAMS_PER_PARTITION = 1_000_000
_SCORES_SCHEMA = "doc_id BIGINT, n_words BIGINT, n_unknown BIGINT, n_backed_off BIGINT, log10_score DOUBLE"


def stupid_backoff_scores(
    documents: DataFrame,
    training: DataFrame | None = None,
    order: int = 3,
    factor: float = 0.4,
) -> DataFrame:
    """Score the full text of each document using n-gram counts from all of `training`.

    Without `training`, scoring is leave-one-out: a row's own n-grams are excluded so they cannot inflate its score,
    but duplicates in other rows still count. Words are case-sensitive. The first words of a text use whatever context
    is available, and an out-of-vocabulary word backs off once more, to a count of 1.

    Returns one row per input row: `doc_id`, `n_words` (which includes `n_unknown` and `n_backed_off`), the summed
    `log10_score`, and `perplexity`. A text that is null or has no words scores 0 and has a null perplexity.
    """
    if order < 1 or not 0 < factor <= 1:
        raise ValueError("Needs an order of at least 1 and 0 < factor <= 1")
    leave_one_out = training is None
    chunks = _chunk_documents(documents, scored=True, trains=leave_one_out)
    if training is not None:
        chunks = chunks.union(_chunk_documents(training, scored=False, trains=True))
    chunks = materialize_to_parquet(
        chunks.withColumn("chunk", monotonically_increasing_id())
    )
    total_words, training_words = chunks.selectExpr(
        "sum(n_words)", "sum(IF(trains, n_words, 0))"
    ).first()
    n_partitions = max(
        get_shuffle_partitions(documents.sparkSession),
        (total_words or 0) // _NGRAMS_PER_PARTITION,
    )

    joined = chunks.filter("scored")
    for length in range(order, 0, -1):
        counts = materialize_to_parquet(
            _corpus_counts(_partition_ngrams(chunks, length, n_partitions))
        )
        joined = joined.join(
            counts.withColumnRenamed("counts", f"counts_{length}").hint("merge"),
            "chunk",
            "left",
        )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_rows(batches):
            yield _score_chunk(chunk, order, factor, training_words, leave_one_out)

    perplexity = "pow(10, -try_divide(log10_score, n_words)) AS perplexity"
    return joined.mapInArrow(score_batches, _SCORES_SCHEMA).selectExpr("*", perplexity)


def _chunk_documents(documents: DataFrame, scored: bool, trains: bool) -> DataFrame:
    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _CHUNK_BYTES):
            words = Words.of(batch["text"])
            yield pa.record_batch(
                {
                    "doc_ids": to_arrow_lists(batch["doc_id"], [batch.num_rows]),
                    "n_words": [len(words.codes)],
                    "lengths": [_compress_integers(words.lengths)],
                    "vocabulary": [_compress_integers(words.vocabulary_hashes())],
                    "codes": [_compress_integers(words.codes)],
                }
            )

    schema = "doc_ids ARRAY<BIGINT>, n_words BIGINT, lengths BINARY, vocabulary BINARY, codes BINARY"
    chunks = ensure_min_partitions(select_texts(documents)).mapInArrow(
        encode_chunks, schema
    )
    return chunks.withColumns({"scored": lit(scored), "trains": lit(trains)})


def _hash_ngrams(chunk: dict, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each n-gram in the chunk and a mask of the words that end an n-gram."""
    word_hashes = _decompress_integers(chunk["vocabulary"]).view(np.uint64)[
        _decompress_integers(chunk["codes"])
    ]
    hashes = word_hashes
    end_mask = concat_ranges(0, _decompress_integers(chunk["lengths"])) >= length - 1
    for lag in range(1, length):
        hashes = extend_hashes(hashes, np.roll(word_hashes, lag))
    return hashes[end_mask], end_mask


def _partition_ngrams(chunks: DataFrame, length: int, n_partitions: int) -> DataFrame:
    """Partition each chunk's sorted, distinct `ngrams` by hash range, along with their training `counts`."""

    def explode_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_rows(batches):
            ngrams, counts = unique_counts(_hash_ngrams(chunk, length)[0])
            partition_ids = ((ngrams >> 32) * n_partitions >> 32).view(np.int64)
            starts, sizes = runs(partition_ids)
            yield pa.record_batch(
                {
                    "partition": partition_ids[starts],
                    "chunk": np.full(len(starts), chunk["chunk"]),
                    "scored": np.full(len(starts), chunk["scored"]),
                    "ngrams": to_arrow_lists(ngrams.view(np.int64), sizes),
                    "counts": to_arrow_lists(
                        (counts * chunk["trains"]).astype(np.int32), sizes
                    ),
                }
            )

    schema = "partition BIGINT, chunk BIGINT, scored BOOLEAN, ngrams ARRAY<BIGINT>, counts ARRAY<INT>"
    return chunks.drop("doc_ids").mapInArrow(explode_ngrams, schema)


def _corpus_counts(exploded: DataFrame) -> DataFrame:
    """Return the training corpus `counts` of the distinct n-grams in each scored `chunk`."""

    def count_and_join(table: pa.Table) -> pa.Table:
        ngrams, sizes = from_arrow_lists(table["ngrams"])
        _, ngram_idx = np.unique(ngrams, return_inverse=True)
        totals = np.bincount(ngram_idx, from_arrow_lists(table["counts"])[0]).astype(
            np.int64
        )
        joined = table.select(["chunk", "partition"]).append_column(
            "counts", to_arrow_lists(totals[ngram_idx], sizes)
        )
        return joined.filter(table["scored"])

    def concat_counts(table: pa.Table) -> pa.Table:
        counts, _ = from_arrow_lists(table.sort_by("partition")["counts"])
        return pa.table(
            {"chunk": table["chunk"][:1], "counts": [_compress_integers(counts)]}
        )

    by_partition = exploded.groupBy("partition")
    ngram_counts = by_partition.applyInArrow(
        count_and_join, "chunk BIGINT, partition BIGINT, counts ARRAY<BIGINT>"
    )
    return ngram_counts.groupBy("chunk").applyInArrow(
        concat_counts, "chunk BIGINT, counts BINARY"
    )


def _score_chunk(
    chunk: dict, order: int, factor: float, training_words: int, leave_one_out: bool
) -> pa.RecordBatch:
    lengths = _decompress_integers(chunk["lengths"])
    penalty = math.log10(factor)
    doc_idx = owners(lengths)
    context_counts = np.maximum(training_words - leave_one_out * lengths, 1)[doc_idx]
    scores = -np.log10(context_counts)
    backed_off = np.zeros(len(doc_idx), bool)
    for length in range(1, order + 1):
        ngrams, end_mask = _hash_ngrams(chunk, length)
        counts = np.zeros(len(doc_idx), np.int64)
        if len(ngrams):
            _, ngram_idx = np.unique(ngrams, return_inverse=True)
            counts[end_mask] = _decompress_integers(chunk[f"counts_{length}"])[
                ngram_idx
            ]
            if leave_one_out:
                _, inverse, doc_counts = np.unique(
                    doc_idx[end_mask] << 32 | ngram_idx,
                    return_inverse=True,
                    return_counts=True,
                )
                counts[end_mask] -= doc_counts[inverse]
        seen = counts > 0
        unseen = end_mask & (counts == 0)
        scores[seen] = np.log10(counts[seen] / context_counts[seen])
        scores[unseen] += penalty
        backed_off |= unseen
        if length == 1:
            unknown = unseen
        context_counts = np.roll(counts, 1)
    return pa.record_batch(
        {
            "doc_id": pa.array(chunk["doc_ids"], pa.int64()),
            "n_words": lengths,
            "n_unknown": row_sums(unknown, lengths),
            "n_backed_off": row_sums(backed_off, lengths),
            "log10_score": np.bincount(doc_idx, scores, len(lengths)).astype(
                np.float64
            ),
        }
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row_idx in range(batch.num_rows):
            yield from batch.slice(row_idx, 1).to_pylist()


def _compress_integers(integers: np.ndarray) -> bytes:
    """Compress integers with Zstandard, first grouping bytes by significance so that zero bytes are contiguous."""
    return zstandard.compress(
        integers.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def _decompress_integers(compressed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8)
    return byte_planes.reshape(8, len(byte_planes) // 8).T.flatten().view("<i8")

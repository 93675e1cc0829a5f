"""Feed texts to tasks in size-bounded batches and split them into words.

A word is a maximal run of characters other than ASCII whitespace (space, and tab through carriage return).
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from reelmill.llm.arrays import batch_slices, row_sums

WHITE_SPACE = r"\x20\x09-\x0D"
SANITIZED_TEXT = "coalesce(make_valid_utf8(text), '')"
BATCH_BYTES = 2 * 1024**2

# Per-row overhead added to the text size, so the byte limit also bounds a batch's row count.
ROW_BYTES = 32


def select_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with '' and invalid UTF-8 with U+FFFD."""
    return documents.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id", f"{SANITIZED_TEXT} AS text"
    )


def text_batch_slices(texts: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield row slices of at most `max_bytes`. An oversized text is not split and gets its own slice."""
    return batch_slices(pc.binary_length(texts).to_numpy() + ROW_BYTES, max_bytes)


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches by the byte size of their `text` column."""
    for batch in batches:
        for rows in text_batch_slices(batch["text"], max_bytes):
            yield batch[rows]


class Words(NamedTuple):
    """Dictionary-encoded words: `codes` index into `vocabulary`, so each distinct word is processed once."""

    vocabulary: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        words, lengths = split_words(texts)
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), lengths)

    def vocabulary_hashes(self) -> np.ndarray:
        words = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))

    def replaced(self, replacements: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the texts as a ragged array, given a replacement list of numbers for each vocabulary word."""
        word_values = replacements.take(self.codes)
        return word_values.flatten().to_numpy(), row_sums(
            word_values.value_lengths().to_numpy(), self.lengths
        )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts as a flat array, in order, and the word count per text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    lengths = word_lists.value_lengths().to_numpy().astype(np.int64)
    # Leading or trailing whitespace produces an empty word.
    non_empty = pc.binary_length(words).to_numpy() > 0
    return (
        (words, lengths)
        if non_empty.all()
        else (words.filter(non_empty), row_sums(non_empty, lengths))
    )

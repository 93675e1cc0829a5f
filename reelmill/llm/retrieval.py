"""A BM25 inverted index that uses block-max WAND to retrieve all entries meeting a score threshold.

See Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011). Blocks are entry id ranges
shared by all terms, so a block's upper bound is a simple sum and entire blocks can be pruned at once.
Within the remaining blocks, WAND advances cursors from pivot to pivot. Each entry's threshold is fixed, so the
searches are independent and each step is vectorized across many of them.

Weights are normalized by each entry's self-score: a query containing all of the entry's terms scores 1.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from reelmill.llm.arrays import (
    unique_counts,
    lengths_to_offsets,
    owners,
    batch_slices,
    concat_ranges,
    row_sums,
    runs,
)

# Standard BM25 parameters: term frequency saturation (k1) and length normalization (b).
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
BLOCK_ENTRIES = 4

_BOUNDS_PER_BATCH = 2**18
_ROUNDING_TOLERANCE = 1e-9


class Hits(NamedTuple):
    """Search results as parallel arrays of query indices, entry ids and scores."""

    queries: np.ndarray
    entries: np.ndarray
    scores: np.ndarray


class CollectionStatistics(NamedTuple):
    """A collection's entry count, mean entry length and per-term document frequency (`holders`)."""

    entries: int
    mean_length: float
    holders: np.ndarray


@dataclass(frozen=True)
class BlockMaxIndex:
    """Sorted postings, encoded as `term * width + entry`, with metadata for each term's non-empty blocks."""

    width: int
    postings: np.ndarray
    weights: np.ndarray
    own_scores: np.ndarray
    term_blocks: np.ndarray
    block_numbers: np.ndarray
    block_maxima: np.ndarray
    block_starts: np.ndarray

    @classmethod
    def of(
        cls,
        terms: np.ndarray,
        lengths: np.ndarray,
        stats: CollectionStatistics | None = None,
    ) -> "BlockMaxIndex":
        """Build an index from a ragged array of term ids. Every entry must be non-empty.

        When indexing a subset of a collection, pass `stats` to compute weights from the full collection.
        """
        width = len(lengths) + -len(lengths) % BLOCK_ENTRIES
        postings, term_freq = unique_counts(
            terms.astype(np.int64) * width + owners(lengths)
        )
        term, entry = np.divmod(postings, width)
        num_entries, mean_length, doc_freq = stats or CollectionStatistics(
            len(lengths), lengths.mean(), np.bincount(term)
        )
        idf = np.log1p((num_entries - doc_freq + 0.5) / (doc_freq + 0.5))[term]
        length_norm = SATURATION * (
            1 - LENGTH_WEIGHT + LENGTH_WEIGHT * lengths[entry] / mean_length
        )
        weights = idf * term_freq * (SATURATION + 1) / (term_freq + length_norm)
        self_scores = np.bincount(entry, weights)
        weights /= self_scores[entry]
        starts, _ = runs(postings // BLOCK_ENTRIES)
        return cls(
            width,
            postings,
            weights,
            self_scores,
            term_blocks=lengths_to_offsets(np.bincount(term[starts])),
            block_numbers=entry[starts] // BLOCK_ENTRIES,
            block_maxima=np.maximum.reduceat(weights, starts),
            block_starts=np.append(starts, len(postings)),
        )

    def word_shares(self, terms: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each indexed word's fraction of its entry's score. Repeated words split their weight evenly."""
        posting_idx = self.postings.searchsorted(
            terms.astype(np.int64) * self.width + owners(lengths)
        )
        return self.weights[posting_idx] / np.bincount(posting_idx)[posting_idx]

    def search(
        self, terms: np.ndarray, lengths: np.ndarray, threshold: float | np.ndarray
    ) -> Iterator[Hits]:
        """Yield all entries scoring at least `threshold`, for queries given as a ragged array of distinct terms.

        `threshold` must be positive, and is either a scalar or an array with one value per entry.
        """
        num_blocks = self.width // BLOCK_ENTRIES
        offsets = lengths_to_offsets(lengths)
        entry_thresholds = np.full((num_blocks, BLOCK_ENTRIES), np.inf)
        entry_thresholds.flat[: len(self.own_scores)] = threshold * (
            1 - _ROUNDING_TOLERANCE
        )
        min_thresholds = entry_thresholds.min(axis=1)
        block_counts = np.diff(self.term_blocks)[terms]
        for rows in batch_slices(
            row_sums(block_counts, lengths) + num_blocks, _BOUNDS_PER_BATCH
        ):
            term_slice = slice(offsets[rows.start], offsets[rows.stop])
            term_block = concat_ranges(
                self.term_blocks[terms[term_slice]], block_counts[term_slice]
            )
            # Encode each (query, block) pair as a flat index.
            pair_idx = (
                np.repeat(owners(lengths[rows]) * num_blocks, block_counts[term_slice])
                + self.block_numbers[term_block]
            )
            upper_bounds = np.bincount(
                pair_idx,
                self.block_maxima[term_block],
                (rows.stop - rows.start) * num_blocks,
            )
            is_candidate = (
                upper_bounds.reshape(-1, num_blocks) >= min_thresholds
            ).ravel()
            candidates = np.flatnonzero(is_candidate)
            cursors = np.flatnonzero(is_candidate[pair_idx])
            for hits in self._wand(
                np.searchsorted(candidates, pair_idx[cursors]),
                term_block[cursors],
                entry_thresholds[candidates % num_blocks],
            ):
                yield hits._replace(
                    queries=rows.start + candidates[hits.queries] // num_blocks
                )

    def _wand(
        self, pair_idx: np.ndarray, term_block: np.ndarray, thresholds: np.ndarray
    ) -> Iterator[Hits]:
        """Run WAND on candidate (query, block) pairs, with one cursor per term. `thresholds` has one row per pair."""
        cursor = self.block_starts[term_block]
        num_pairs = len(thresholds)
        while len(cursor):
            posting = self.postings[cursor]
            slot = posting % BLOCK_ENTRIES
            # The pivot is the first entry where the cumulative sum of the cursors' block maxima meets its threshold.
            maxima = np.bincount(
                pair_idx * BLOCK_ENTRIES + slot,
                self.block_maxima[term_block],
                num_pairs * BLOCK_ENTRIES,
            )
            below_threshold = (
                maxima.reshape(num_pairs, BLOCK_ENTRIES).cumsum(axis=1) < thresholds
            )
            pivot = below_threshold.cumprod(axis=1).sum(axis=1)[pair_idx]
            has_pivot = pivot < BLOCK_ENTRIES
            pair_idx = pair_idx[has_pivot]
            term_block = term_block[has_pivot]
            cursor = cursor[has_pivot]
            pivot_posting = (posting - slot + pivot)[has_pivot]
            before_pivot = (slot < pivot)[has_pivot]
            cursor[before_pivot] = np.searchsorted(
                self.postings, pivot_posting[before_pivot]
            )
            on_pivot = self.postings.take(cursor, mode="clip") == pivot_posting
            scores = np.bincount(
                pair_idx[on_pivot], self.weights[cursor[on_pivot]], num_pairs
            )
            entries = np.zeros(num_pairs, np.int64)
            entries[pair_idx] = pivot_posting % self.width
            hit_idx = np.flatnonzero(
                scores >= thresholds[np.arange(num_pairs), entries % BLOCK_ENTRIES]
            )
            yield Hits(hit_idx, entries[hit_idx], scores[hit_idx])
            cursor += on_pivot
            in_block = cursor < self.block_starts[term_block + 1]
            pair_idx = pair_idx[in_block]
            term_block = term_block[in_block]
            cursor = cursor[in_block]

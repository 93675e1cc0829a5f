"""Detect benchmark contamination in training documents.

Questions and answers are indexed as separate BM25 entries (see `retrieval`). A document's query contains only the
terms in n-grams it shares with a benchmark item, since no other terms count towards a leak. Each entry's threshold
is a lower bound on the score of a leak, so retrieval has no false negatives. BM25 ignores word order, so each
candidate is then verified by measuring the n-gram overlap of its question and answer with the document.

Texts are tokenized into lowercase alphanumeric words; each Chinese or Japanese character is a separate word.
Documents are scanned partition by partition, without a shuffle.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reelmill.functions.expressions import named
from reelmill.llm.arrays import (
    to_arrow_lists,
    extend_hashes,
    unique_counts,
    lengths_to_offsets,
    owners,
    batch_slices,
    concat_ranges,
    row_sums,
)
from reelmill.llm.retrieval import BlockMaxIndex, CollectionStatistics
from reelmill.llm.words import Words, split_batches, split_words, select_texts
from reelmill.operators.skew import broadcast_if_small
from reelmill.sources.tables import empty_table, ensure_min_partitions
from reelmill.sources.workspace import materialize_to_parquet

_LEAKS_SCHEMA = "doc_id BIGINT, item_id BIGINT, bm25 DOUBLE, question_overlap DOUBLE, answer_overlap DOUBLE"
_LEAKS_ARROW_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "item_id": "int64",
        "bm25": "double",
        "question_overlap": "double",
        "answer_overlap": "double",
    }
)
_UNKNOWN = -1
_LOW_32_BITS_MASK = 0xFFFFFFFF
_WORDS_PER_BATCH = 2**18


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for flagging a benchmark item as leaked.

    An item's word is covered if it is part of an n-gram of `run_words` words that appears anywhere in the document;
    a shorter question or answer must match in full. An item is leaked if its question overlap reaches `min_overlap`,
    or if its question overlap reaches half of that and its answer overlap reaches `min_overlap`. `passage_words`
    sets the passage size for scoring and does not affect detection.
    """

    passage_words: int = 128
    run_words: int = 4
    min_overlap: float = 0.6

    def __post_init__(self):
        if (
            self.passage_words < 2
            or self.run_words < 1
            or not 0 < self.min_overlap <= 1
        ):
            raise ValueError(
                "Needs passages of two words, runs of one word and 0 < min_overlap <= 1"
            )

    def leaked(
        self, question_overlap: float | None, answer_overlap: float | None
    ) -> bool:
        """Return whether the overlaps indicate a leak. One of them may be None if that part has no words."""
        answer_matches = (
            answer_overlap is not None and answer_overlap >= self.min_overlap
        )
        return (
            answer_matches
            if question_overlap is None
            else question_overlap >= self.min_overlap / (1 + answer_matches)
        )

    def least_overlap(self, has_both_parts: np.ndarray) -> np.ndarray:
        """Return the minimum overlap that `leaked` accepts for an item's first non-empty part."""
        return self.min_overlap / (1 + has_both_parts)


DEFAULT_RULES = LeakRules()


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = DEFAULT_RULES,
    index_bytes: int = 16 * 1024**2,
) -> DataFrame:
    """Return one row for each pair of a `documents` row and a benchmark item leaked into it.

    `benchmark` must have `item_id` and either `text`, whose last quarter is treated as the answer, or `question` and
    `answer`. The output has `doc_id`, `item_id`, the best passage's `bm25` score in [0, 1], `question_overlap` and
    `answer_overlap`; an overlap is null if that part has no words. Null texts and texts without words never match,
    and benchmark items are deduplicated.

    The index is shipped to every task, so it is limited to roughly `index_bytes` of text. Larger benchmarks are
    sharded, and the documents are scanned once per shard. All shards use the term statistics of the full benchmark,
    so the result does not depend on the number of shards.
    """
    part_exprs = (
        ("text", "NULL")
        if "text" in benchmark.columns
        else ("question", "coalesce(answer, '')")
    )
    question = f"make_valid_utf8(coalesce({part_exprs[0]}, ''))"
    answer = f"make_valid_utf8(string({part_exprs[1]}))"
    items = benchmark.select(
        *named(item_id="bigint(item_id)", question=question, answer=answer)
    ).distinct()
    total_bytes = (
        items.selectExpr(
            "sum(8 + octet_length(concat_ws('', question, answer)))"
        ).first()[0]
        or 0
    )
    texts = ensure_min_partitions(select_texts(documents))
    num_shards = math.ceil(total_bytes / index_bytes)
    leak_dfs = [empty_table(documents.sparkSession, _LEAKS_SCHEMA)]
    items = items.selectExpr("*", f"pmod(hash(*), {max(num_shards, 1)}) AS shard")
    term_counts = _TermCounts.of(items) if num_shards > 1 else None
    for shard in range(num_shards):
        get_statistics = partial(term_counts.statistics, shard) if term_counts else None
        if finder := _LeakFinder.of(
            items.filter(f"shard = {shard}").toArrow(), rules, get_statistics
        ):
            leak_dfs.append(
                materialize_to_parquet(texts.mapInArrow(finder.scan, _LEAKS_SCHEMA))
            )
    return reduce(DataFrame.union, leak_dfs)


def remove_contaminated_documents(
    documents: DataFrame, benchmark: DataFrame, rules: LeakRules = DEFAULT_RULES
) -> DataFrame:
    """Drop contaminated documents, keeping all columns. Rows sharing a `doc_id`, even null, are dropped together."""
    leak_ids = find_leaks(documents, benchmark, rules).select("doc_id")
    return documents.join(
        broadcast_if_small(leak_ids),
        documents["doc_id"].eqNullSafe(leak_ids["doc_id"]),
        "left_anti",
    )


@dataclass(frozen=True)
class _TermCounts:
    """Benchmark-wide entry and word counts, plus each `term`'s document frequency (`holders`) and `shards`."""

    entries: int
    words: int
    terms: DataFrame

    @classmethod
    def of(cls, items: DataFrame) -> "_TermCounts":
        def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                terms, sizes = _tokenize_items(batch)
                yield pa.record_batch(
                    {
                        "shard": batch["shard"].to_numpy().repeat(2),
                        "terms": to_arrow_lists(terms, sizes),
                    }
                )

        entries = materialize_to_parquet(
            items.mapInArrow(tokenize, "shard INT, terms ARRAY<STRING>").filter(
                "size(terms) > 0"
            )
        )
        entry_terms = entries.selectExpr(
            "shard", "explode(array_distinct(terms)) AS term"
        )
        term_stats = entry_terms.groupBy("term").agg(
            *named(holders="count(*)", shards="collect_set(shard)")
        )
        return cls(
            *entries.selectExpr("count(*)", "coalesce(sum(size(terms)), 0)").first(),
            materialize_to_parquet(term_stats),
        )

    def statistics(self, shard: int, vocabulary: pa.Array) -> CollectionStatistics:
        """Return the collection statistics for a shard's index, collecting only that shard's terms."""
        shard_terms = (
            self.terms.filter(f"array_contains(shards, {shard})")
            .select("term", "holders")
            .toArrow()
        )
        indices = pc.index_in(
            vocabulary, shard_terms["term"].combine_chunks().cast(vocabulary.type)
        )
        return CollectionStatistics(
            self.entries,
            self.words / self.entries,
            shard_terms["holders"].take(indices).to_numpy(),
        )


@dataclass(frozen=True)
class _WordRuns:
    """Word n-gram index over item parts. `starting` maps each word position to the ID of the n-gram starting there."""

    bounds: np.ndarray
    run_lengths: np.ndarray
    hashes: np.ndarray
    starting: np.ndarray

    @classmethod
    def of(cls, terms: np.ndarray, sizes: np.ndarray, ngram_size: int) -> "_WordRuns":
        ngram_lengths = np.minimum(sizes, ngram_size)
        part_ids = owners(sizes)
        starts = []
        hashes = []
        for length, positions, ngram_hashes in _iter_row_ngrams(
            terms, part_ids, ngram_lengths
        ):
            length_matches = ngram_lengths[part_ids[positions]] == length
            starts.append(positions[length_matches])
            hashes.append(ngram_hashes[length_matches])
        unique_hashes, ngram_ids = np.unique(
            np.concatenate(hashes), return_inverse=True
        )
        ngram_id_by_position = np.full(len(terms), _UNKNOWN, np.int32)
        ngram_id_by_position[np.concatenate(starts)] = ngram_ids
        return cls(
            lengths_to_offsets(sizes),
            ngram_lengths,
            unique_hashes,
            ngram_id_by_position,
        )

    def shared_with(
        self, terms: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indexed n-grams found in the texts and their terms, as sorted sets of `text_id << 32 | id`."""
        text_ids = owners(lengths)
        ngram_keys = []
        covered = np.zeros(len(terms), bool)
        for length, positions, hashes in _iter_row_ngrams(
            terms, text_ids, self.run_lengths
        ):
            is_shared = _isin_sorted(hashes, self.hashes)
            ngram_keys.append(
                text_ids[positions[is_shared]] << 32
                | self.hashes.searchsorted(hashes[is_shared])
            )
            covered[positions[is_shared, None] + np.arange(length)] = True
        return (
            unique_counts(np.concatenate(ngram_keys))[0],
            unique_counts(text_ids[covered] << 32 | terms[covered])[0],
        )

    def coverage(
        self, shared_ngrams: np.ndarray, text_ids: np.ndarray, part_ids: np.ndarray
    ) -> np.ndarray:
        """Return, per (text, part) pair, the fraction of the part's words in `shared_ngrams`; NaN for empty parts."""
        sizes = self.bounds[part_ids + 1] - self.bounds[part_ids]
        pair_ids = owners(sizes)
        ngram_ids = self.starting[concat_ranges(self.bounds[part_ids], sizes)]
        starts = np.flatnonzero(
            _isin_sorted(text_ids[pair_ids] << 32 | ngram_ids, shared_ngrams)
        )
        covered = np.zeros(len(pair_ids), bool)
        covered[concat_ranges(starts, self.run_lengths[part_ids[pair_ids[starts]]])] = (
            True
        )
        return row_sums(covered, sizes) / np.where(sizes, sizes, np.nan)


@dataclass(frozen=True)
class _LeakFinder:
    """Leak detector for one benchmark shard. Item `i` has parts `2 * i` (question) and `2 * i + 1` (answer)."""

    rules: LeakRules
    item_ids: list[int | None]
    vocabulary: pa.Array
    terms: np.ndarray
    weights: np.ndarray
    runs: _WordRuns
    index: BlockMaxIndex
    part_of_entry: np.ndarray
    least_overlaps: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def of(
        cls,
        items: pa.Table,
        rules: LeakRules,
        get_statistics: Callable[[pa.Array], CollectionStatistics] | None,
    ) -> "_LeakFinder | None":
        """Index the items, or return None if they have no words. Without `get_statistics`, assume a single shard."""
        words, sizes = _tokenize_items(items)
        if not len(words):
            return None
        encoded = words.dictionary_encode()
        part_ids = np.flatnonzero(sizes)
        vocabulary = encoded.dictionary
        terms = encoded.indices.to_numpy()
        lengths = sizes[part_ids]
        index = BlockMaxIndex.of(
            terms, lengths, get_statistics(vocabulary) if get_statistics else None
        )
        score_shares = index.word_shares(terms, lengths)
        has_both_parts = sizes[part_ids ^ 1] > 0
        min_overlaps = rules.least_overlap(has_both_parts)
        thresholds = _score_lower_bounds(score_shares, lengths, min_overlaps)
        # An answer only counts as leaked along with its question, so one entry per item is enough for retrieval.
        thresholds[has_both_parts & (part_ids % 2 == 1)] = np.inf
        weights = score_shares * np.repeat(index.own_scores, lengths)
        ngrams = _WordRuns.of(terms, sizes, rules.run_words)
        item_ids = items["item_id"].to_pylist()
        return cls(
            rules,
            item_ids,
            vocabulary,
            terms,
            weights,
            ngrams,
            index,
            part_ids,
            min_overlaps,
            thresholds,
        )

    def scan(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            terms, lengths = self._terms_of(batch["text"])
            offsets, leaks = lengths_to_offsets(lengths), []
            shared_ngrams, shared_terms = self.runs.shared_with(terms, lengths)
            for rows, entries in self._retrieve(shared_terms, len(lengths)):
                for row, item, overlaps in self._verify(shared_ngrams, rows, entries):
                    score = self._best_passage(
                        terms[offsets[row] : offsets[row + 1]], item
                    )
                    leak = (
                        batch["doc_id"][row].as_py(),
                        self.item_ids[item],
                        score,
                        *overlaps,
                    )
                    leaks.append(dict(zip(_LEAKS_ARROW_SCHEMA.names, leak)))
            yield pa.RecordBatch.from_pylist(leaks, _LEAKS_ARROW_SCHEMA)

    def _terms_of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(texts)
        terms, lengths = split_words(_normalize_texts(words.vocabulary))
        term_ids = pc.index_in(terms.cast(pa.string()), self.vocabulary).fill_null(
            _UNKNOWN
        )
        return words.replaced(to_arrow_lists(term_ids, lengths))

    def _retrieve(
        self, shared_terms: np.ndarray, num_texts: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate (text, entry) pairs in batches with a bounded word count."""
        queries = shared_terms & _LOW_32_BITS_MASK, np.bincount(
            shared_terms >> 32, minlength=num_texts
        )
        item_sizes = np.diff(self.runs.bounds[::2])[self.part_of_entry // 2]
        for rows, entries, _ in self.index.search(*queries, self.thresholds):
            for batch_slice in batch_slices(item_sizes[entries], _WORDS_PER_BATCH):
                yield rows[batch_slice], entries[batch_slice]

    def _verify(
        self, shared_ngrams: np.ndarray, rows: np.ndarray, entries: np.ndarray
    ) -> Iterator[tuple[int, int, list]]:
        """Yield the row index, item index and both overlaps for each candidate confirmed as a leak."""
        part_ids = self.part_of_entry[entries]
        meets_min_overlap = (
            self.runs.coverage(shared_ngrams, rows, part_ids)
            >= self.least_overlaps[entries]
        )
        rows, items = rows[meets_min_overlap], part_ids[meets_min_overlap] // 2
        question_overlaps, answer_overlaps = (
            self.runs.coverage(shared_ngrams, rows, 2 * items + offset).tolist()
            for offset in (0, 1)
        )
        for row, item, *raw_overlaps in zip(
            rows.tolist(), items.tolist(), question_overlaps, answer_overlaps
        ):
            overlaps = [
                None if math.isnan(overlap) else overlap for overlap in raw_overlaps
            ]
            if self.rules.leaked(*overlaps):
                yield row, item, overlaps

    def _best_passage(self, doc_terms: np.ndarray, item: int) -> float:
        """Return the highest passage BM25 score, normalized by the item's score against itself.

        Passages overlap by half and are at least twice as long as the item, so an exact copy always fits in one.
        """
        start, end = self.runs.bounds[[2 * item, 2 * item + 2]]
        terms, inverse = np.unique(self.terms[start:end], return_inverse=True)
        weights = np.bincount(inverse, self.weights[start:end])
        positions = np.flatnonzero(_isin_sorted(doc_terms, terms))
        half_passage_keys = positions // max(
            self.rules.passage_words // 2, end - start
        ) << 32 | terms.searchsorted(doc_terms[positions])
        passage_keys, _ = unique_counts(
            np.concatenate([half_passage_keys, half_passage_keys + (1 << 32)])
        )
        passage_ids = passage_keys >> 32
        matched_weights = weights[passage_keys & _LOW_32_BITS_MASK]
        return math.fsum(
            matched_weights[
                passage_ids == np.bincount(passage_ids, matched_weights).argmax()
            ]
        ) / math.fsum(weights)


def _tokenize_items(items: pa.Table | pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
    """Tokenize into a ragged array of alternating questions and answers. A null answer defaults to the last quarter."""
    parts = pa.array(
        [
            item[part] or ""
            for item in items.to_pylist()
            for part in ("question", "answer")
        ],
        "string",
    )
    terms, lengths = split_words(_normalize_texts(parts))
    offsets = lengths_to_offsets(lengths)
    offsets[1::2] -= np.asarray(items["answer"].is_null()) * (
        np.diff(offsets[::2]) // 4
    )
    return terms, np.diff(offsets)


def _score_lower_bounds(
    score_shares: np.ndarray, lengths: np.ndarray, min_overlaps: np.ndarray
) -> np.ndarray:
    """Return each entry's minimum possible score at the given overlap, by summing its lowest-weighted words."""
    entry_ids = owners(lengths)
    is_required = (
        concat_ranges(0, lengths) / lengths[entry_ids] < min_overlaps[entry_ids]
    )
    return np.bincount(
        entry_ids, score_shares[np.lexsort((score_shares, entry_ids))] * is_required
    )


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return sorted_values.take(sorted_values.searchsorted(values), mode="clip") == values


def _iter_row_ngrams(
    terms: np.ndarray, row_ids: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple]:
    """Yield (length, starts, hashes) for each distinct n-gram length, skipping n-grams that cross a row boundary."""
    for length in np.unique(lengths[lengths > 0]).tolist():
        hashes = _hash_ngrams(terms, length)
        starts = np.flatnonzero(row_ids[: len(hashes)] == row_ids[length - 1 :])
        yield length, starts, hashes[starts]


def _hash_ngrams(terms: np.ndarray, length: int) -> np.ndarray:
    terms, hashes = terms.astype(np.uint64), np.ones(
        max(len(terms) - length + 1, 0), np.uint64
    )
    for offset in range(length):
        hashes = extend_hashes(hashes, terms[offset : offset + len(hashes)])
    return hashes


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Normalize texts to lowercase, space-separated terms. ASCII alphanumeric strings skip the regex passes."""
    needs_regex = pc.invert(pc.ascii_is_alnum(texts))
    folded = pc.replace_substring(
        pc.utf8_lower(pc.utf8_normalize(texts.filter(needs_regex), "NFKD")), "ß", "ss"
    )
    spaced = pc.replace_substring_regex(folded, r"[^\p{L}\p{M}\p{N}]+", " ")
    spaced = pc.replace_substring_regex(
        spaced, r"[\p{Han}\p{Hiragana}\p{Katakana}]", r" \0 "
    )
    return pc.replace_with_mask(pc.ascii_lower(texts), needs_regex, spaced)

"""Tests for block-max WAND against exhaustive BM25, and for detection of injected leaks. Test items are synthetic."""

import math
import re
from random import Random

import numpy as np
import pytest

from reelmill.llm.decontamination import (
    DEFAULT_RULES,
    LeakRules,
    find_leaks,
    remove_contaminated_documents,
)
from reelmill.llm.queries import benchmark_leaks
from reelmill.llm.retrieval import BlockMaxIndex
from tests.llm.corpus import documents, make_df, numbered
from tests.support.tables import read_table_rows


def make_benchmark_df(spark, rows):
    return make_df(
        spark,
        {"item_id": "int64", "text": "string"},
        rows,
        ["doc_id", "answer", "bm25"],
    )


def to_ragged_array(rows):
    return np.concatenate(rows), np.array([len(row) for row in rows])


def make_qa_df(spark, items):
    rows = [
        (item_id, " ".join(question), " ".join(answer))
        for item_id, (question, answer) in enumerate(items)
    ]
    return make_df(
        spark, {"item_id": "int64", "question": "string", "answer": "string"}, rows, []
    )


def make_documents_from_tokens(spark, token_lists):
    return documents(spark, list(enumerate(map(" ".join, token_lists))))


def brute_force_leaks(texts, items, rules=DEFAULT_RULES):
    def get_ngrams(words, n):
        return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]

    def compute_overlap(num_words, item_ngrams, doc_ngrams):
        covered = {
            start + i
            for start, ngram in enumerate(item_ngrams)
            if ngram in doc_ngrams
            for i in range(len(ngram))
        }
        return len(covered) / num_words if num_words else None

    items = [
        [
            (len(part), get_ngrams(part, min(len(part), rules.run_words)))
            for part in item
        ]
        for item in items
    ]
    for doc_id, text in enumerate(texts):
        doc_ngrams = {
            ngram
            for n in range(1, rules.run_words + 1)
            for ngram in get_ngrams(text, n)
        }
        for item_id, item in enumerate(items):
            if rules.leaked(
                *(overlaps := [compute_overlap(*part, doc_ngrams) for part in item])
            ):
                yield doc_id, item_id, *overlaps


@pytest.mark.parametrize(
    "threshold", [0.05, 0.3, 0.6, 1.0, np.resize([0.6, 0.05, np.inf, 1.0, 0.3], 203)]
)
def test_wand_matches_exhaustive_bm25(threshold):
    rng = np.random.default_rng(0)
    entries = [rng.zipf(1.2, rng.integers(1, 30)) % 300 for _ in range(202)] + [
        np.arange(300)
    ]
    queries = [
        np.unique(rng.zipf(1.2, rng.integers(0, 150)) % 300) for _ in range(600)
    ] + [np.arange(300)]
    term_freq = np.array([np.bincount(entry, minlength=300) for entry in entries])
    doc_freq = (term_freq > 0).sum(axis=0)
    lengths = term_freq.sum(axis=1, keepdims=True)
    idf = np.log(1 + (len(entries) - doc_freq + 0.5) / (doc_freq + 0.5))
    bm25 = (
        idf
        * term_freq
        * 2.2
        / (term_freq + 1.2 * (0.25 + 0.75 * lengths / lengths.mean()))
    )
    scores = np.array(
        [bm25[:, query].sum(axis=1) / bm25.sum(axis=1) for query in queries]
    )

    batches = BlockMaxIndex.of(*to_ragged_array(entries)).search(
        *to_ragged_array(queries), threshold
    )
    actual = sorted(hit for hits in batches for hit in zip(*hits))
    assert [[query, entry] for query, entry, _ in actual] == np.argwhere(
        scores >= threshold - 1e-9
    ).tolist()
    assert np.allclose(
        [score for *_, score in actual], scores[scores >= threshold - 1e-9]
    )


def test_sample_leaks_equal_full_item_matches(spark, sample_dir):
    def normalize(text):
        return f" {' '.join(re.findall(r'\w+', text.casefold()))} "

    items = [
        (row["item_id"], normalize(row["text"]))
        for row in read_table_rows(sample_dir, "benchmark")
    ]
    texts = [
        (row["doc_id"], normalize(row["text"]))
        for row in read_table_rows(sample_dir, "documents")
    ]
    expected = sorted(
        (doc_id, item_id)
        for doc_id, text in texts
        for item_id, item in items
        if item in text
    )
    assert (
        sorted(benchmark_leaks(spark, sample_dir).select("doc_id", "item_id").collect())
        == expected
        != []
    )


def test_detects_leaks_at_every_offset_and_in_every_shard(spark):
    items = [numbered("short", 3), numbered("usual", 64), numbered("long", 500)]
    texts = [
        numbered("pad", offset) + items[offset % 3] + numbered("pad", offset % 2 * 200)
        for offset in range(200)
    ]
    docs_df = documents(
        spark, [(offset, " ".join(words)) for offset, words in enumerate(texts)]
    )
    leaks_df = find_leaks(
        docs_df,
        make_benchmark_df(spark, [(i, " ".join(item)) for i, item in enumerate(items)]),
        index_bytes=2000,
    )
    assert sorted(leaks_df.drop("bm25").collect()) == [
        (n, n % 3, 1.0, 1.0 if n % 3 else None) for n in range(200)
    ]


def test_question_and_answer_overlap_respects_word_order(spark):
    question = numbered("q", 20)
    answer = numbered("a", 10)
    texts = {
        "both, restyled": [word.upper() + "," for word in [*question, "|", *answer]],
        "question alone": question,
        "answer with half the question": question[10:] + ["so"] + answer,
        "one word changed": question[:9] + ["other"] + question[10:] + answer,
        "shuffled": Random(0).sample(question + answer, 30),
        "answer and scattered question": question[::-1] + answer,
        "a short quote": question[:6],
    }
    fields = {"item_id": "int64", "question": "string", "answer": "string"}
    benchmark_df = make_df(
        spark, fields, [(1, " ".join(question), " ".join(answer))], []
    )
    leaks_df = find_leaks(
        documents(spark, list(enumerate(map(" ".join, texts.values())))), benchmark_df
    )
    assert {
        list(texts)[row.doc_id]: (row.question_overlap, row.answer_overlap)
        for row in leaks_df.collect()
    } == {
        "both, restyled": (1.0, 1.0),
        "question alone": (1.0, 0.0),
        "answer with half the question": (0.5, 1.0),
        "one word changed": (0.95, 1.0),
    }


def test_partial_leaks_match_brute_force(spark, large_dir):
    item_tokens = [
        re.findall(r"\w+", row["text"].casefold())
        for row in read_table_rows(large_dir, "benchmark")
    ]
    items = [
        (words[: -(len(words) // 4)], words[-(len(words) // 4) :])
        for words in item_tokens
    ]
    texts = [words[: (len(words) + 1) // 2] for words in item_tokens]
    texts += [question[: math.ceil(0.6 * len(question))] for question, _ in items]
    texts += [
        question[: math.ceil(0.3 * len(question))] + ["so"] + answer
        for question, answer in items
    ]
    benchmark_df = make_benchmark_df(spark, list(enumerate(map(" ".join, item_tokens))))
    actual = sorted(
        find_leaks(make_documents_from_tokens(spark, texts), benchmark_df)
        .drop("bm25")
        .collect()
    )
    expected = list(brute_force_leaks(texts, items))
    assert len(actual) == len(expected) > 2 * len(items)
    assert actual == expected


def test_removes_documents_leaking_short_or_fragmented_questions(spark):
    short_question = numbered("short", 6)
    long_question = numbered("long", 40)
    fragmented_text = [
        word
        for i in range(0, 24, 4)
        for word in long_question[i : i + 4] + numbered("pad", 300)
    ]
    benchmark_df = make_qa_df(
        spark, [(short_question, numbered("a", 55)), (long_question, numbered("b", 10))]
    )
    clean_df = remove_contaminated_documents(
        make_documents_from_tokens(
            spark, [short_question, fragmented_text, long_question[:23]]
        ),
        benchmark_df,
    )
    assert [row.doc_id for row in clean_df.collect()] == [2]


@pytest.mark.parametrize(
    "rules",
    [DEFAULT_RULES, LeakRules(run_words=1, min_overlap=1), LeakRules(8, run_words=3)],
)
def test_leaks_with_repeated_words_and_short_items_match_brute_force(spark, rules):
    rng = Random(0)

    def sample_words(*lengths):
        return rng.choices(
            numbered("w", 8), [8, 4, 2, 2, 1, 1, 1, 1], k=rng.choice(lengths)
        )

    items = [
        (sample_words(0, 1, 3, 5, 10, 20, 150), sample_words(0, 1, 2, 5, 40))
        for _ in range(61)
    ]
    texts = [sample_words(0, 2, 7, 30, 400) for _ in range(150)]
    leaks_df = find_leaks(
        make_documents_from_tokens(spark, texts), make_qa_df(spark, items), rules
    )
    actual = sorted(leaks_df.drop("bm25").collect())
    expected = list(brute_force_leaks(texts, items, rules))
    assert len(actual) == len(expected) > 0
    assert actual == expected


def test_scores_are_independent_of_shard_count(spark):
    rng = Random(0)
    common_words = numbered("common", 12)
    items = [
        (
            rng.sample(common_words, 6) + numbered(f"q{n}x", 2 + n),
            rng.choices(common_words, k=n),
        )
        for n in range(20)
    ]
    docs_df = make_documents_from_tokens(
        spark, [question[:-1] for question, _ in items]
    )
    benchmark_df = make_qa_df(spark, [*items, ([], ["?!"])])
    unsharded, sharded = (
        sorted(find_leaks(docs_df, benchmark_df, index_bytes=size).collect())
        for size in (2**20, 1500)
    )
    assert (
        [row[:2] for row in sharded]
        == [row[:2] for row in unsharded]
        == [(n, n) for n in range(20)]
    )
    assert (
        max(abs(left.bm25 - right.bm25) for left, right in zip(unsharded, sharded))
        < 1e-12
    )
    assert all(0 < row.bm25 < 1 for row in unsharded)


def test_keeps_edge_case_rows_unless_contaminated(spark):
    item = "Wie groß ist der Käse? 三个月亮"
    benchmark_df = make_benchmark_df(
        spark,
        [
            (1, item),
            (1, item),
            (2, None),
            (3, ""),
            (4, "?!"),
            (None, "an item without any id"),
        ],
    )
    clean_rows = [(1, None), (2, ""), (3, "?!"), (3, "?!"), (4, "ist der " * 300_000)]
    contaminated_rows = [
        (5, "x " * 300_000 + item.upper() + "啊"),
        (None, "An item without any ID."),
        (6, item),
        (6, item),
    ]
    clean_df = remove_contaminated_documents(
        documents(spark, clean_rows + contaminated_rows), benchmark_df
    )
    assert sorted(clean_df.collect()) == documents(spark, clean_rows).collect()


@pytest.mark.parametrize(
    ("texts", "items"), [([], [(1, "a")]), ([(1, "a")], []), ([(1, "a")], [(1, None)])]
)
def test_empty_corpus_or_benchmark_returns_no_leaks(spark, texts, items):
    assert find_leaks(
        documents(spark, texts), make_benchmark_df(spark, items)
    ).isEmpty()

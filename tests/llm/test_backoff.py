"""Tests comparing stupid-backoff scores with reference SQL and a recursive brute-force implementation."""

import math
from collections import Counter
from random import Random

import pytest

from reelmill.jobs import load_reference_sql
from reelmill.llm.backoff import stupid_backoff_scores
from reelmill.llm.queries import document_perplexity
from tests.llm.corpus import documents
from tests.support.compare import assert_same_rows
from tests.support.tables import run_duckdb_query


def ngram_counts(text, order):
    words = tuple((text or "").encode().split())
    counts = Counter(
        words[i : i + n] for n in range(1, order + 1) for i in range(len(words) - n + 1)
    )
    return counts + Counter({(): len(words)})


def brute_force_score(text, counts, order):
    def score(ngram):
        if not ngram:
            return 1 / max(counts[()], 1)
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else 0.4 * score(ngram[1:])
        )

    words = tuple((text or "").encode().split())
    return math.fsum(
        math.log10(score(words[max(0, end - order) : end]))
        for end in range(1, len(words) + 1)
    )


def random_rows(seed):
    rng = Random(seed)
    texts = [
        " ".join(f"w{int(rng.paretovariate(0.7))}" for _ in range(rng.randrange(30)))
        for _ in range(80)
    ]
    return [
        *enumerate(texts),
        (0, texts[0]),
        (None, "w1 w1"),
        (-1, None),
        (-2, " \n"),
        (-3, "w1 w2\tw3 " * 40_000),
    ]


def test_sample_matches_reference_sql(spark, sample_dir):
    _, expected = run_duckdb_query(sample_dir, load_reference_sql(document_perplexity))
    assert_same_rows(document_perplexity(spark, sample_dir), expected)


def test_leave_one_out_scores_match_brute_force(spark):
    rows = random_rows(0)
    counts = sum((ngram_counts(text, 4) for _, text in rows), Counter())
    expected = [
        dict(
            doc_id=i,
            log10_score=brute_force_score(text, counts - ngram_counts(text, 4), 4),
        )
        for i, text in rows
    ]
    assert_same_rows(
        stupid_backoff_scores(documents(spark, rows), order=4).select(
            "doc_id", "log10_score"
        ),
        expected,
    )


@pytest.mark.parametrize(
    "training", [random_rows(1), []], ids=["other texts", "nothing"]
)
def test_scores_with_separate_training_corpus(spark, training):
    rows = random_rows(0)[:-1]
    counts = sum((ngram_counts(text, 2) for _, text in training), Counter())
    scores_df = stupid_backoff_scores(
        documents(spark, rows), documents(spark, training), order=2
    )
    expected = [
        dict(doc_id=doc_id, log10_score=brute_force_score(text, counts, 2))
        for doc_id, text in rows
    ]
    assert_same_rows(scores_df.select("doc_id", "log10_score"), expected)


@pytest.mark.parametrize(
    ("rows", "expected"), [([], []), ([(1, None)], [(1, 0, 0, 0, 0.0, None)])]
)
def test_handles_empty_corpus_and_null_text(spark, rows, expected):
    assert stupid_backoff_scores(documents(spark, rows)).collect() == expected

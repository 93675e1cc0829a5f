"""Tests for each corpus pipeline stage, using a synthetic corpus with known bad records."""

from collections import Counter
from itertools import accumulate
from random import Random

import corpus_pipeline
from reelmill.llm.token_files import read_token_files
from reelmill.sources.workspace import materialize_to_parquet
from tests.llm.corpus import documents, make_df, generate_text, write_table


def write_corpus(spark, data_dir, document_rows, benchmark_rows):
    write_table(
        data_dir,
        "benchmark",
        make_df(spark, {"item_id": "int64", "text": "string"}, benchmark_rows, []),
    )
    return write_table(data_dir, "documents", documents(spark, document_rows))


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = Random(0)
    benchmark_text = generate_text(rng, "bb", 30)
    texts = [generate_text(rng, "aa" if i % 3 else "bb", 120) for i in range(240)]
    clean = [
        (i, text, "aa" if i % 3 else "bb", ["big", "big", "small", None][i % 4])
        for i, text in enumerate(texts)
    ]
    clean += [(None, generate_text(rng, "aa", 50)), (300, "kari")]
    unknown_language = [
        (401, None),
        (402, ""),
        (403, "12 34"),
        (404, "完全不同的文字 " * 30),
    ]
    duplicates = [clean[0], (501, texts[1].upper()), (502, f"{texts[2]} kari")]
    contaminated = [(601, f"{generate_text(rng, 'bb', 20_000)} {benchmark_text}")]
    data_dir = write_corpus(
        spark,
        tmp_path,
        [*clean, *unknown_language, *duplicates, *contaminated],
        [(1, benchmark_text)],
    )

    stage_dfs = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize_to_parquet(stage(spark, stage_dfs[-1], data_dir)))
    assert all(df.columns == stage_dfs[0].columns for df in stage_dfs[:-1])
    *filtered, mixed, exported = (
        Counter(row.doc_id for row in df.collect()) for df in stage_dfs[1:]
    )
    assert filtered == [
        Counter(row[0] for row in rows)
        for rows in (clean + duplicates + contaminated, clean + contaminated, clean)
    ]
    assert exported == mixed and mixed.keys() < filtered[-1].keys()
    source_counts = Counter(row.source for row in stage_dfs[-2].collect())
    assert [
        round(8 * source_counts[source] / mixed.total())
        for source in ("big", "small", None)
    ] == [5, 2, 1]


def test_sample_data_exports_contiguous_token_stream(spark, sample_dir, tmp_path):
    rows = (
        corpus_pipeline.run(spark, sample_dir, str(tmp_path)).orderBy("start").collect()
    )
    assert [row.start for row in rows] == list(
        accumulate((row.n_tokens for row in rows[:-1]), initial=0)
    )
    assert [row.doc_id for row in rows] == sorted(row.doc_id for row in rows)
    assert read_token_files(spark, str(tmp_path)).count() == len(rows) > 500


def test_empty_input_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()

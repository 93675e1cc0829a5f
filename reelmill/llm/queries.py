"""Corpus jobs. Each applies one operator, with production parameters, to full tables in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from reelmill.llm import (
    backoff,
    chat,
    decontamination,
    language,
    mixing,
    neighbours,
    personal_data,
    quality,
)
from reelmill.llm.chosen_paths import PathSearch
from reelmill.llm.near_duplicates import find_near_duplicate_groups
from reelmill.llm.tables import read_corpus_table
from reelmill.llm.token_files import read_token_files, write_token_files
from reelmill.sources.workspace import resolve_output_folder

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
SOURCE_WEIGHTS = (5, 2, 1)


def embedding_neighbours(
    spark: SparkSession, data_dir: str, every: int = 20, count: int = 20
) -> DataFrame:
    """Find the `count` nearest neighbours by inner product for each vector whose id is divisible by `every`."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    queries = vectors.filter(f"vec_id % {every:d} = 0")
    return neighbours.nearest_neighbours(
        neighbours.build_index(vectors), queries, count
    )


def export_token_ids(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_file: str = TOKENIZER_FILE,
) -> DataFrame:
    """Write the documents as packed token ids, then read them back and return each one's offset and checksum."""
    return export_and_read_checksums(
        read_corpus_table(spark, data_dir, "documents"), output, tokenizer_file
    )


def export_and_read_checksums(
    documents: DataFrame,
    output: str | None = None,
    tokenizer_file: str = TOKENIZER_FILE,
) -> DataFrame:
    """Export the documents' token ids, then read `doc_id`, `start`, `n_tokens` and `ids_crc32` from the files."""
    spark = documents.sparkSession
    folder = resolve_output_folder(spark, output)
    write_token_files(documents, folder, tokenizer_file, EOS_TOKEN_ID)
    return read_token_files(spark, folder).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the conversations as training text, with the spans on which the loss is computed."""
    return chat.format_conversations(
        read_corpus_table(spark, data_dir, "conversations")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality. A third of the labels, selected by id hash, are held out for evaluation."""
    held_out = _in_fold(of=3, remainder=1)
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = quality.fit_quality_rules(documents, labels.filter(f"NOT {held_out}"))
    scores = quality.score_quality(documents, model)
    return scores.selectExpr(
        "doc_id", f"{held_out} AS held_out", "score", "int(score >= 0.5) AS predicted"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources, cycling through weights 5, 2, 1, and report the words sampled from each document."""
    sizes = mixing.document_sizes(read_corpus_table(spark, data_dir, "documents"))
    mixed = mixing.with_copy_counts(sizes, mixing.plan_mix(sizes, SOURCE_WEIGHTS))
    return mixed.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with Jaccard similarity of at least 0.8 on four-word shingles, marking the lowest id as kept."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), PathSearch(shingle_words=4)
    )


def document_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document under a stupid-backoff trigram model of all the other documents."""
    return backoff.stupid_backoff_scores(
        read_corpus_table(spark, data_dir, "documents")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the documents contaminated by a benchmark item, with the matched item and the amount of overlap."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_leaks(documents, benchmark)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language. A fifth of the documents, selected by id hash, are held out for evaluation."""
    held_out = _in_fold(of=5, remainder=0)
    documents = read_corpus_table(spark, data_dir, "documents")
    predictions = language.identify_languages(
        documents, language.fit_language_model(documents.filter(f"NOT {held_out}"))
    )
    return predictions.selectExpr(
        "doc_id", f"{held_out} AS held_out", "lang_pred", "score", "rejected"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize PII per document: counts and a digest of plain spans, and offsets of all spans, obfuscated or not."""

    def serialize_spans(column: str) -> str:
        return f"array_join(transform({column}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    detections = personal_data.find_personal_data(
        read_corpus_table(spark, data_dir, "documents")
    )
    return detections.selectExpr(
        "doc_id", "spans", "filter(spans, span -> NOT span.disguised) AS plain"
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(plain, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in personal_data.KINDS
        ),
        f"sha2({serialize_spans('plain')}, 256) AS base_sha256",
        f"{serialize_spans('spans')} AS spans",
        "bigint(size(spans) - size(plain)) AS n_disguised",
    )


def _in_fold(of: int, remainder: int) -> str:
    return f"(crc32(CAST(doc_id AS STRING)) % {of} <=> {remainder})"

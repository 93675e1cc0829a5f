"""Convert raw documents to packed token IDs: language filtering, near-deduplication, decontamination, mixing, export.

Every stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but the last
preserve the input schema. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from reelmill.cli import main
from reelmill.llm.decontamination import remove_contaminated_documents
from reelmill.llm.language import fit_language_model, filter_known_languages
from reelmill.llm.mixing import document_sizes, mix_documents, plan_mix
from reelmill.llm.near_duplicates import remove_near_duplicates
from reelmill.llm.queries import SOURCE_WEIGHTS, export_and_read_checksums
from reelmill.llm.tables import read_corpus_table
from reelmill.sources.workspace import materialize_to_parquet


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or matches none of the corpus's labelled languages."""
    return filter_known_languages(docs, fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping the lowest `doc_id`. Texts without words are kept."""
    return remove_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table. Texts without words are kept."""
    return remove_contaminated_documents(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target weight. Copies keep their `doc_id`."""
    return mix_documents(docs, plan_mix(document_sizes(docs), SOURCE_WEIGHTS))


def export_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write each row's token IDs, treating null text as empty. Return each row's file position and checksum."""
    return export_and_read_checksums(docs, output)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
    ("token_output", export_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output to Parquet.

    Token files are written to `output`, which defaults to a new directory under `spark.checkpoint.dir`.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *transform_stages, (_, export_stage) = STAGES
    for _, stage in transform_stages:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return materialize_to_parquet(export_stage(spark, docs, sf_dir, output))


def prepare_corpus(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Filter, deduplicate, decontaminate and mix the documents, and write them as packed token ids."""
    return run(spark, data_dir, output)


if __name__ == "__main__":
    raise SystemExit(main(jobs={"prepare_corpus": prepare_corpus}))

"""Read the corpus tables: documents, labels, benchmark, conversations and embeddings."""

from pyspark.sql import DataFrame, SparkSession

from reelmill.sources.paths import require_input
from reelmill.sources.tables import table_path


def read_corpus_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read all columns of the Parquet table `name`."""
    path = table_path(location, name)
    require_input(spark, path)
    return spark.read.parquet(path)

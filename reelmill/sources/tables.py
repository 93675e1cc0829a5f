"""Reading the input tables with their declared schemas, and writing result tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelmill.schema import TABLE_SCHEMAS
from reelmill.sources.paths import glob_paths, require_input
from reelmill.sources.workspace import materialize_to_parquet

BATCH_BYTES_SETTING = "spark.reelmill.streaming.maxBytesPerTrigger"
DEFAULT_BATCH_BYTES = 16 * 1024**3


def table_path(location: str, name: str) -> str:
    """Resolve a table's path. `location` is either the table itself (`*.parquet`) or a folder of tables."""
    location = location.rstrip("/")
    return location if location.endswith(".parquet") else f"{location}/{name}.parquet"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read an input table from a single Parquet file or a folder of files."""
    path = table_path(location, name)
    require_input(spark, path)
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def with_row_id(df: DataFrame) -> DataFrame:
    """Add a `row_id` to a Parquet table: a hash of the file path and row index that distinguishes duplicate rows."""
    return df.selectExpr(
        "*", "xxhash64(_metadata.file_path, _metadata.row_index) AS row_id"
    )


def stream_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read an input table as a file stream, in micro-batches of bounded size."""
    path = table_path(location, name)
    require_input(spark, path)
    # The file source requires a folder or a glob, so use a glob to support single files too.
    glob_pattern = f"{path[:-1]}[{path[-1]}]"
    max_batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .option("maxBytesPerTrigger", max_batch_bytes)
        .parquet(glob_pattern)
    )


def write_table(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write the Parquet table `name` into `folder`, overwriting existing data, and read it back."""
    path = f"{folder}/{name}"
    df.write.parquet(path, mode="overwrite", partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def replace_rows(
    df: DataFrame, folder: str, name: str, keys_df: DataFrame
) -> DataFrame:
    """Replace the table's rows that match `keys_df` with `df`, retaining all others. Returns the new rows.

    Both the new and the retained rows are materialized before the table is overwritten.
    """
    spark, path = df.sparkSession, f"{folder}/{name}"
    if not glob_paths(spark, path):
        return write_table(df, folder, name)
    retained_df = (
        spark.read.schema(df.schema)
        .parquet(path)
        .join(keys_df, keys_df.columns, "left_anti")
    )
    df = materialize_to_parquet(df)
    retained_df = materialize_to_parquet(retained_df)
    write_table(df.unionByName(retained_df), folder, name)
    return df


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition an input that would use at most half the cluster's cores, ahead of expensive per-row work.

    A large input already has enough partitions and is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or 2 * df.rdd.getNumPartitions() > parallelism:
        return df
    return df.repartition(parallelism)

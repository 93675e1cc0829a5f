"""Helpers that run a streaming query over all available input and write to idempotent sinks."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reelmill.session import (
    PARTITIONS_SETTING,
    get_shuffle_partitions,
    temporary_settings,
)
from reelmill.sources.keyed_table import KeyedTable
from reelmill.sources.paths import glob_paths
from reelmill.sources.tables import empty_table

# State grows with key cardinality, so store it on disk in RocksDB and use changelog checkpointing.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def for_each_batch(
    stream_df: DataFrame,
    output_dir: str,
    name: str,
    handler: Callable[[DataFrame, int], None],
) -> None:
    """Call `handler` with each micro-batch's new or updated rows. The last batch may be replayed after a restart."""
    spark = stream_df.sparkSession
    unset_defaults = {
        key: value
        for key, value in _STATE_STORE_DEFAULTS.items()
        if spark.conf.get(key, None) is None
    }
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(handler)
        .trigger(availableNow=True)
    )
    # A query copies the session's settings when it starts.
    with temporary_settings(
        spark,
        {**unset_defaults, PARTITIONS_SETTING: str(get_shuffle_partitions(spark))},
    ):
        query = writer.option(
            "checkpointLocation", f"{output_dir}/checkpoints/{name}"
        ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_to_table(stream_df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Append the stream's rows to the table `name` exactly once and return the table."""
    for_each_batch(
        stream_df,
        output_dir,
        name,
        lambda df, batch_id: write_batch(df, f"{output_dir}/{name}", batch_id),
    )
    return read_batches(
        stream_df.sparkSession,
        f"{output_dir}/{name}",
        stream_df.schema.toNullable().toDDL(),
    )


def merge_into_table(
    stream_df: DataFrame, output_dir: str, name: str, keys: Sequence[str]
) -> DataFrame:
    """Upsert a streaming aggregate's updated rows into the table `name` and return the table."""
    table = KeyedTable(
        stream_df.sparkSession,
        f"{output_dir}/{name}",
        stream_df.schema.toNullable().toDDL(),
        keys,
    )
    for_each_batch(stream_df, output_dir, name, table.commit)
    return table.read()


def write_batch(df: DataFrame, table_path: str, batch_id: int) -> None:
    """Write a batch to its own partition, overwriting it on replay so that the write is idempotent."""
    df.write.parquet(f"{table_path}/batch={batch_id}", mode="overwrite")


def read_batches(spark: SparkSession, table_path: str, schema: str) -> DataFrame:
    """Read all batches written by `write_batch`, or return an empty DataFrame if the table does not exist."""
    if not glob_paths(spark, table_path):
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(table_path).drop("batch")

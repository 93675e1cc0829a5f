"""The workspace folder shared by all executors, used for checkpoints and as the default output location."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from reelmill.session import (
    PARTITIONS_SETTING,
    is_local,
    get_shuffle_partitions,
    temporary_settings,
)
from reelmill.sources.paths import new_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_steps_folder: ContextVar[str | None] = ContextVar("steps_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without the setting."""
    context = spark.sparkContext
    checkpoint_dir = context.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if folder is None:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="reelmill-")
    if checkpoint_dir is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return `output` if provided, otherwise a unique path under the shared folder."""
    return output or f"{get_shared_folder(spark)}/reelmill-output/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute the DataFrame and truncate its lineage with a reliable checkpoint, which survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_preserving_partitioning(df: DataFrame) -> DataFrame:
    """Like `materialize`, but a later join on the partitioning key does not shuffle the result.

    A checkpoint preserves its partitioning and sort order only if adaptive query execution (AQE) is disabled.
    """
    spark = df.sparkSession
    non_adaptive_settings = {
        "spark.sql.adaptive.enabled": "false",
        PARTITIONS_SETTING: str(get_shuffle_partitions(spark)),
    }
    with temporary_settings(spark, non_adaptive_settings):
        return materialize(df)


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Like `materialize`, but through a Parquet table, so Spark plans with the actual data size.

    A checkpoint inherits its plan's size estimate, and a join multiplies estimates. With iterative
    self-joins, they would soon have millions of digits. Spark cleans up the upstream shuffle files
    as soon as the table is written.
    """
    spark = df.sparkSession
    path = f"{_steps_folder.get() or _get_steps_root(spark)}/{uuid.uuid4().hex}"
    with temporary_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently to make use of idle cores."""
    # Apply the setting once for all steps, because concurrent steps would race to restore it.
    with temporary_settings(spark, _SHUFFLE_CLEANUP_SETTINGS), ThreadPoolExecutor(
        len(steps)
    ) as pool:
        get_shared_folder(spark)
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


@contextmanager
def passing_steps(spark: SparkSession) -> Iterator[None]:
    """Delete the block's `materialize_to_parquet` tables on exit. Use `materialize` for results needed afterwards."""
    with new_folder(spark, _get_steps_root(spark)) as folder:
        token = _steps_folder.set(folder)
        try:
            yield
        finally:
            _steps_folder.reset(token)


def _get_steps_root(spark: SparkSession) -> str:
    return f"{get_shared_folder(spark)}/reelmill-steps"

"""Path utilities backed by the Hadoop file systems configured for the Spark session."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession


class StoreUnreachableError(OSError):
    """Raised when a job's output location cannot be accessed or created."""


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, so it resolves the same way on every executor."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def get_folder_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def require_input(spark: SparkSession, path: str) -> None:
    """Fail fast with `FileNotFoundError` if the input path does not exist."""
    if not glob_paths(spark, path):
        raise FileNotFoundError(f"Input not found: {path}")


def require_store(spark: SparkSession, path: str) -> None:
    """Create the folder if it is missing, raising `StoreUnreachableError` on failure."""
    try:
        file_system, hadoop_path = _get_filesystem_and_path(spark, path)
        reachable = file_system.mkdirs(hadoop_path)
    except (Py4JJavaError, PySparkException) as error:
        raise StoreUnreachableError(f"The store cannot be reached: {path}") from error
    if not reachable:
        raise StoreUnreachableError(f"The store cannot be reached: {path}")


@contextmanager
def new_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a randomly named temporary folder under `parent` and delete it on exit."""
    folder = f"{parent}/{uuid.uuid4().hex}"
    require_store(spark, folder)
    try:
        yield folder
    finally:
        file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
        file_system.delete(hadoop_path, True)

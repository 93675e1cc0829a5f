"""A merge-on-read Parquet table with crash-safe upserts by key."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from reelmill.operators.ordering import top_n_per_group
from reelmill.sources.paths import glob_paths, get_folder_size
from reelmill.sources.tables import empty_table


class _Version(NamedTuple):
    """A version folder holding the changes from version `since` through version `number`."""

    number: int
    since: int


@dataclass(frozen=True)
class KeyedTable:
    """A table stored as numbered versions under one folder. Each is a delta, so commit cost scales with the changes.

    Reads return one row per key: the row from the latest version, or the result of `combine` over the key's rows.
    A version is visible only once Spark writes its `_SUCCESS` marker, so an interrupted commit has no effect.

    Once there are `compact_after` live versions, a commit also compacts the latest ones. A version is only compacted
    once the later ones add up to its size, so small changes never rewrite a large table. Assumes a single writer.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    combine: Callable[[DataFrame], DataFrame] | None = None
    compact_after: int = 16

    def next_version(self) -> int:
        """Return the latest committed version number plus one, or 0 if the table does not exist yet."""
        return max(
            (version.number + 1 for version in self._live_versions(None)), default=0
        )

    def read(
        self,
        before: int | None = None,
        keys_of: DataFrame | None = None,
        columns: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read the table, optionally as it was `before` a given version or filtered to the keys in `keys_of`.

        If Spark can broadcast those keys, the rest of the table is not shuffled. Pass `columns`
        to prune all other columns from the scan and the merge.
        """
        live_versions = self._live_versions(before)
        df = (
            self._rows_of(live_versions)
            if live_versions
            else empty_table(self.spark, f"{self.schema}, version BIGINT")
        )
        if columns is not None:
            df = df.select(*columns, "version")
        if keys_of is not None:
            df = df.join(
                keys_of.select(*self.keys).distinct(), list(self.keys), "left_semi"
            )
        return self._combined(df) if len(live_versions) > 1 else df.drop("version")

    def commit(self, changes_df: DataFrame, version: int) -> None:
        """Commit `changes_df`, which must have at most one row per key. Recommitting the latest version replaces it."""
        to_compact = self._worth_compacting(self._live_versions(version))
        if to_compact:
            versioned_df = changes_df.selectExpr("*", f"{version:d} AS version")
            changes_df = self._combined(
                self._rows_of(to_compact).unionByName(versioned_df)
            )
        # Sorting lets readers skip Parquet pages when filtering on the first key column.
        changes_df = changes_df.sortWithinPartitions(self.keys[0])
        writer = changes_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(
            self._folder(
                _Version(version, to_compact[0].since if to_compact else version)
            ),
            mode="overwrite",
        )

    def _rows_of(self, versions: Sequence[_Version]) -> DataFrame:
        reader = self.spark.read.schema(
            f"{self.schema}, version BIGINT, since BIGINT"
        ).option("basePath", self.path)
        return reader.parquet(*map(self._folder, versions)).drop("since")

    def _combined(self, df: DataFrame) -> DataFrame:
        if self.combine:
            return self.combine(df.drop("version"))
        return top_n_per_group(df, self.keys, ["version DESC"], 1).drop(
            "version", "place"
        )

    def _folder(self, version: _Version) -> str:
        return f"{self.path}/version={version.number}/since={version.since}"

    def _worth_compacting(self, live_versions: list[_Version]) -> list[_Version]:
        if len(live_versions) < self.compact_after:
            return []
        sizes = [
            get_folder_size(self.spark, self._folder(version))
            for version in live_versions
        ]
        return next(
            (
                live_versions[start:]
                for start, size in enumerate(sizes)
                if size <= sum(sizes[start + 1 :])
            ),
            [],
        )

    def _live_versions(self, before: int | None) -> list[_Version]:
        """Return the committed versions that have not been compacted into a later one, oldest first."""
        markers = glob_paths(self.spark, f"{self.path}/version=*/since=*/_SUCCESS")
        committed = (
            _Version(*(int(part.partition("=")[2]) for part in path.split("/")[-3:-1]))
            for path in markers
        )
        live_versions = []
        for version in sorted(committed, reverse=True):
            if before is None or version.number < before:
                live_versions.insert(0, version)
                before = version.since
        return live_versions

"""Jobs that maintain, publish and profile the catalogue."""

from pyspark.sql import DataFrame, SparkSession

from reelmill.functions.expressions import named, with_columns
from reelmill.functions.fields import source_or_unknown
from reelmill.operators import catalogue, history, labels
from reelmill.operators.cleaning import clean_records
from reelmill.schema import NON_URL_FIELDS, RECORD_FIELDS, TABLE_SCHEMAS, record_schema
from reelmill.sources.catalogues import read_catalogue
from reelmill.sources.files import PARTITION_NAME_PATTERN, safe_name
from reelmill.sources.keyed_table import KeyedTable
from reelmill.sources.paths import glob_paths, require_store
from reelmill.sources.snapshots import read_written_snapshots, write_snapshots
from reelmill.sources.tables import read_table, write_table
from reelmill.sources.workspace import materialize, resolve_output_folder


class PublicationError(RuntimeError):
    """Raised when the published data does not match what was written."""


def type_movie_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the free-text rating, year, date, duration and crawl time into typed columns."""
    return catalogue.parse_typed_fields(read_catalogue(spark, data_dir))


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile field completeness per source, counting null and empty values separately."""
    return catalogue.profile_completeness(read_catalogue(spark, data_dir))


def source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the catalogue's records per source."""
    return labels.count_records_by_source(read_catalogue(spark, data_dir))


def snapshot_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the record count and the average, maximum and minimum rating of each loaded snapshot."""
    return catalogue.rating_summary(read_catalogue(spark, data_dir), by=["snapshot_id"])


def catalogue_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the record count and the average, maximum and minimum rating of the whole catalogue."""
    return catalogue.rating_summary(read_catalogue(spark, data_dir))


def catalogue_preview(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the title and rating of the first `count` records of each loaded snapshot."""
    return catalogue.preview_records(read_catalogue(spark, data_dir), count)


def snapshot_novelty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, changed and unchanged movies in each snapshot."""
    return history.count_snapshot_changes(read_catalogue(spark, data_dir))


def catalogue_change_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each movie's title, rating and genre history, with validity intervals, to `movie_history`."""
    return write_table(
        history.build_version_history(read_catalogue(spark, data_dir)),
        resolve_output_folder(spark, output),
        "movie_history",
    )


def catalogue_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert scraped records into `catalogue` by URL; a late-arriving record never overwrites a newer one.

    The first run initializes the table from the current movies. Each upsert is atomic and writes
    only changed rows. Records missing a title or URL are written to `set_aside_records`.
    """
    incoming_df = history.with_rejection_reason(
        clean_records(read_table(spark, data_dir, "raw_movies"))
    )
    output = resolve_output_folder(spark, output)
    table = open_catalogue_table(spark, output)
    if table.next_version() == 0:
        initial_df = catalogue.current_movies(
            read_table(spark, data_dir, "movies"), *NON_URL_FIELDS
        )
        table.commit(
            initial_df.selectExpr("url", "'kept' AS action", *NON_URL_FIELDS), 0
        )
    write_table(
        incoming_df.filter("reason IS NOT NULL").distinct(), output, "set_aside_records"
    )
    valid_df = incoming_df.filter("reason IS NULL")
    table.commit(
        history.compute_upserts(table.read(keys_of=valid_df), valid_df),
        table.next_version(),
    )
    return table.read()


def snapshot_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the catalogue as one JSON array `movies_snapshot_N.json` per snapshot, and read it back.

    Each export goes to a new numbered folder: `snapshots/export_000001`, `snapshots/export_000002` and so on.
    """
    export_prefix = f"{resolve_output_folder(spark, output)}/snapshots/export_"
    last_export_id = max(
        (
            int(path.rpartition("_")[2])
            for path in glob_paths(spark, export_prefix + "[0-9]" * 6)
        ),
        default=0,
    )
    folder = f"{export_prefix}{last_export_id + 1:06d}"
    name_expr = "concat('movies_snapshot_', snapshot_id, '.json')"
    slices = write_snapshots(
        read_catalogue(spark, data_dir), folder, name_expr, ["record_id"]
    )
    snapshot_id_expr = "bigint(regexp_extract(path, '-?[0-9]+', 0)) AS snapshot_id"
    return read_written_snapshots(slices, folder).selectExpr(
        snapshot_id_expr, "seq", *RECORD_FIELDS
    )


def publish_catalogue(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Publish the catalogue as JSON Lines in `published_movies/site={source}`, and verify it by reading it back.

    Overwrites any previous publication and returns metrics for the published data. Fails if any
    source's record count differs from the input.
    """
    movies = read_catalogue(spark, data_dir)
    store = resolve_output_folder(spark, store)
    require_store(spark, store)
    path = f"{store}/published_movies"
    # Partition by a separate column to preserve null and empty `source` values in the records.
    movies_with_site = with_columns(
        movies, site=safe_name(source_or_unknown(), PARTITION_NAME_PATTERN)
    )
    movies_with_site.write.partitionBy("site").json(path, mode="overwrite")
    return verify_publication(movies, path)


def verify_publication(movies: DataFrame, path: str) -> DataFrame:
    """Reconcile per-source counts of the `publish_catalogue` output at `path` with `movies`, and return its metrics."""
    spark = movies.sparkSession
    partition_dir_expr = "element_at(split(_metadata.file_path, '/'), -2)"
    published_df = spark.read.json(
        path, schema=TABLE_SCHEMAS["movies"], mode="FAILFAST", recursiveFileLookup=True
    )
    metrics = published_df.groupBy(
        *named(site=partition_dir_expr, source=source_or_unknown())
    ).agg(
        *named(
            records="count(*)",
            urls="count(DISTINCT url)",
            genre_items="coalesce(sum(array_size(genres)), 0)",
            null_ratings="count_if(rating IS NULL)",
            empty_ratings="count_if(rating = '')",
            summary_chars="coalesce(sum(length(summary)), 0)",
        )
    )
    files = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    sizes = files.groupBy(*named(site=partition_dir_expr)).agg(
        *named(size_bytes="sum(length)")
    )
    expected_counts = labels.count_records_by_source(movies).withColumnRenamed(
        "records", "expected"
    )
    comparison = materialize(
        metrics.join(sizes, "site").join(expected_counts, "source", "full")
    )
    mismatch = comparison.filter("NOT records <=> expected").first()
    if mismatch:
        raise PublicationError(
            f"{path} holds {mismatch.records or 0} records of {mismatch.source}, not {mismatch.expected or 0}"
        )
    return comparison.drop("site", "expected")


def open_catalogue_table(spark: SparkSession, output: str) -> KeyedTable:
    """Open the table that `catalogue_upsert` maintains in its output folder."""
    return KeyedTable(
        spark,
        f"{output}/catalogue",
        f"url STRING, action STRING, {record_schema(NON_URL_FIELDS)}",
        ["url"],
    )

"""Jobs that list, validate, load, analyse, publish and fetch snapshot files.

Each reads the `snapshot_files` table in `data_dir` or, with `from_folder`, the files under that directory.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from reelmill.functions.expressions import named
from reelmill.operators import listings, snapshots
from reelmill.plans import report
from reelmill.plans.search import SCIENCE_FICTION
from reelmill.sources.catalogues import LoadedSnapshots, ParsedSnapshots
from reelmill.sources.files import read_files, safe_path_expr, write_files
from reelmill.sources.paths import require_store
from reelmill.sources.snapshots import (
    RELATIVE_PATH_EXPR,
    SnapshotFolder,
    SnapshotTable,
    open_snapshots,
)
from reelmill.sources.tables import ensure_min_partitions, read_table, write_table
from reelmill.sources.workspace import materialize, resolve_output_folder

_log = logging.getLogger(__name__)


def list_snapshot_store(
    spark: SparkSession, data_dir: str, from_folder: bool = False
) -> DataFrame:
    """List each folder's snapshots with entry number, size and modification time, and flag the latest."""
    listing = snapshots.build_store_listing(
        materialize(open_snapshots(spark, data_dir, from_folder).entries(sizes=True))
    )
    return listing.select(
        "folder", "entry", "file_name", "size_bytes", "modified_at", "newest"
    )


def validate_snapshot_files(
    spark: SparkSession, data_dir: str, from_folder: bool = False
) -> DataFrame:
    """Validate each snapshot against the record schema and the record count in its file name before use."""
    return snapshots.validate(_read_all_snapshots(spark, data_dir, from_folder))


def load_snapshot_records(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    from_folder: bool = False,
) -> DataFrame:
    """Load all snapshots into the `snapshot_records` table, tracking each record's source file and position.

    Loads are incremental and idempotent: a changed file replaces its records, and previously loaded files are
    retained. Files that cannot be loaded are listed in `invalid_snapshots` with the reason. The catalogue jobs
    accept the output folder as input.
    """
    output = resolve_output_folder(spark, output)
    table = LoadedSnapshots(spark, output)
    table.load(_read_all_snapshots(spark, data_dir, from_folder))
    loaded = table.read()
    write_table(
        snapshots.get_invalid_snapshots(loaded.files), output, "invalid_snapshots"
    )
    return loaded.records


def analyse_snapshot_store(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    genre: str = SCIENCE_FICTION,
    from_folder: bool = False,
) -> DataFrame:
    """Combine the latest version of each snapshot into one catalogue and run the full genre analysis on it.

    The input may also be the output of `load_snapshot_records`. Overwrites the `movies` table, which the catalogue
    jobs can read, `invalid_snapshots` with the reason for each skipped file, and `genre_analysis_report.json`.
    Returns the report rows plus a `files` section with each snapshot's record count (null if skipped).
    """
    loaded = LoadedSnapshots.at(spark, data_dir)
    parsed = (
        loaded.latest()
        if loaded
        else ParsedSnapshots.latest_of(open_snapshots(spark, data_dir, from_folder))
    )
    catalogue = parsed.numbered()
    output = resolve_output_folder(spark, output)
    write_table(
        snapshots.get_invalid_snapshots(catalogue.files), output, "invalid_snapshots"
    )
    movies = write_table(catalogue.records, output, "movies.parquet")
    files = report.section(
        "files",
        catalogue.files,
        place="place",
        name="folder || '/' || file_name",
        n="records",
    )
    return report.export_analysis(
        movies, genre, f"{output}/{report.REPORT_NAME}"
    ).unionByName(files)


def snapshot_genre_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    from_folder: bool = False,
) -> DataFrame:
    """Write a genre report for each snapshot to `reports/{folder}/genre_report_{file_id}.json`.

    Files that cannot be analysed are listed in `invalid_snapshots` with the reason.
    """
    files = materialize(
        snapshots.extract_genre_lists(_read_all_snapshots(spark, data_dir, from_folder))
    )
    output = resolve_output_folder(spark, output)
    write_table(snapshots.get_invalid_snapshots(files), output, "invalid_snapshots")
    reports = materialize(snapshots.build_genre_reports(files))
    json_expr = """to_json(struct(file_name AS snapshot, movies_count, genres_found,
        map_from_arrays(genres_found, genre_counts) AS genre_stats,
        map_from_arrays(combinations, combination_counts) AS genre_combinations))"""
    path_expr = safe_path_expr("folder", "concat('genre_report_', file_id, '.json')")
    write_files(
        reports.select(*named(path=path_expr, content=json_expr)), f"{output}/reports"
    )
    return reports.drop(*snapshots.FILE_KEY)


def publish_latest_snapshot(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    from_folder: bool = False,
) -> DataFrame:
    """Publish each folder's latest snapshot to `movie_data/{folder}/{file_name}` under the store root.

    The body is validated and its records counted, then copied unchanged. It is marked `published` once the
    store reports the expected size. There is no fallback to an older file if the latest is invalid.
    """
    store = resolve_output_folder(spark, store)
    require_store(spark, store)
    source = open_snapshots(spark, data_dir, from_folder)
    latest = snapshots.parse_bodies(
        source.bodies(snapshots.get_latest_snapshots(source.entries())), fields=[]
    )
    uploads = latest.select(
        "folder",
        "file_id",
        "file_name",
        *named(
            records="bigint(array_size(objects))",
            local_bytes="octet_length(body)",
            path=RELATIVE_PATH_EXPR,
            content="IF(problem IS NULL, body, NULL)",
        ),
    )
    return write_files(uploads, store + listings.STORE_ROOT).selectExpr(
        "folder",
        "file_id",
        "file_name",
        "coalesce(size_bytes = local_bytes, false) AS published",
        "records",
        f"IF(size_bytes IS NULL, NULL, {listings.store_path_expr()}) AS store_path",
        "size_bytes",
    )


def fetch_snapshot_preview(
    spark: SparkSession,
    data_dir: str,
    entry: int = 1,
    target: str | None = None,
    from_folder: bool = False,
    newest: bool = False,
) -> DataFrame:
    """Fetch one entry of each folder's listing, or its `newest`, to `{target}/{folder}/{file_name}`, and preview it.

    Folders without the requested entry are reported in the `_invalid_choices` table under `target`. The job
    fails if no folder has the entry.
    """
    source = open_snapshots(spark, data_dir, from_folder)
    target = resolve_output_folder(spark, target)
    entries = source.entries()
    selected_entries = (
        snapshots.get_latest_snapshots(entries)
        if newest
        else snapshots.select_entry(entries, entry)
    )
    # Every listing has a first and a latest entry, so only other entry numbers can be out of range.
    if entry != 1 and not newest:
        selected_entries = materialize(selected_entries)
        _report_invalid_choices(selected_entries, entry, target)
    selected_files = materialize(source.bodies(selected_entries))
    write_files(
        selected_files.select(*named(path=RELATIVE_PATH_EXPR, content="body")), target
    )
    return snapshots.preview(selected_files)


def fetch_all_snapshots(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    from_folder: bool = False,
) -> DataFrame:
    """Fetch every file to `{target}/{folder}/{file_name}`, and report each folder's successes and failures."""
    return snapshots.summarize_fetches(
        open_snapshots(spark, data_dir, from_folder).copy_to(
            resolve_output_folder(spark, target)
        )
    )


def mirror_snapshot_store(
    spark: SparkSession, data_dir: str, mirror: str | None = None
) -> DataFrame:
    """Sync a byte-for-byte mirror of a store folder, and preview each folder's latest snapshot from the mirror."""
    return refresh_mirror(
        SnapshotFolder(spark, data_dir), resolve_output_folder(spark, mirror)
    )


def refresh_mirror(source: SnapshotTable | SnapshotFolder, mirror: str) -> DataFrame:
    """Copy new and changed source files, text or binary, and return the status of each file in the mirror.

    Each row has the `action`, the copy's `size_bytes` and `sha256`, and whether it is its folder's `newest` snapshot.
    An unreadable file is marked `failed`, and its previous copy is retained. The latest files are then read from
    the mirror, and the valid ones get the columns of `snapshots.summarize_snapshots`.
    """
    copies = source.copy_to(mirror)
    latest = read_files(snapshots.get_latest_snapshots(copies), mirror)
    summaries = snapshots.summarize_snapshots(
        latest.selectExpr("*", "IF(action = 'failed', NULL, content) AS body")
    ).drop("folder")
    file_status = copies.join(
        summaries.selectExpr("true AS newest", "*"), "file_id", "left"
    )
    return file_status.fillna(False, ["newest"]).drop("file_id", "modified_at", "path")


def parse_store_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the store's raw directory listings into entries with name, size, owner and date."""
    return listings.parse_listings(read_table(spark, data_dir, "listing_lines"))


def verify_published_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile snapshots with the store's listings, checking that each is present with the expected size."""
    files = snapshots.filter_snapshots(
        open_snapshots(spark, data_dir, from_folder=False).entries(sizes=True)
    )
    return listings.reconcile(
        snapshots.latest_versions(files), read_table(spark, data_dir, "listing_lines")
    )


def _read_all_snapshots(
    spark: SparkSession, data_dir: str, from_folder: bool
) -> DataFrame:
    source = open_snapshots(spark, data_dir, from_folder)
    if from_folder:
        return source.bodies(snapshots.filter_snapshots(source.entries()))
    return ensure_min_partitions(snapshots.filter_snapshots(source.bodies()))


def _report_invalid_choices(
    selected_entries: DataFrame, entry: int, target: str
) -> None:
    num_folders, num_valid = selected_entries.selectExpr(
        "count(*)", "count(file_id)"
    ).first()
    if num_folders and not num_valid:
        raise ValueError(f"Invalid choice: no folder has an entry {entry}")
    invalid = selected_entries.filter("file_id IS NULL").selectExpr(
        "folder", f"{entry:d} AS entry", "entries"
    )
    write_table(invalid, target, "_invalid_choices")
    if num_valid < num_folders:
        _log.warning(
            "Invalid choice: %d of %d folders have no entry %d",
            num_folders - num_valid,
            num_folders,
            entry,
        )

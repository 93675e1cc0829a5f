"""Jobs that build snapshots and statistics from a crawl run's fetched pages or scraped records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from reelmill.functions.expressions import named, quoted, with_columns
from reelmill.operators import cleaning, detail_pages, links, runs
from reelmill.operators.fetches import IS_USABLE
from reelmill.operators.listings import STORE_ROOT
from reelmill.operators.skew import HotKeys, join_with_auto_broadcast
from reelmill.operators.snapshots import snapshot_name
from reelmill.plans.catalogue import PublicationError
from reelmill.schema import RECORD_FIELDS, record_schema
from reelmill.session import get_shuffle_partitions
from reelmill.sources.files import get_json_file_sizes, mirror_files, write_files
from reelmill.sources.paths import require_store
from reelmill.sources.snapshots import (
    mark_current,
    read_written_snapshots,
    write_snapshots,
)
from reelmill.sources.tables import (
    ensure_min_partitions,
    read_table,
    with_row_id,
    write_table,
)
from reelmill.sources.workspace import (
    materialize,
    resolve_output_folder,
    run_concurrently,
    materialize_to_parquet,
)

_REQUEST_KEY = ("run_id", "source", "url")
_RECORDS_PER_PART = 100_000


def crawl_to_snapshot(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    default_target: int = runs.DEFAULT_TARGET,
    runs_path: str | None = None,
    list_pages_path: str | None = None,
    detail_pages_path: str | None = None,
) -> DataFrame:
    """Process fetched pages end to end: follow links, parse, clean, validate and stop at the target count.

    For each run that saves records, writes `snapshots/run_N/movies_run_N.json` and
    `statistics/run_N/genre_statistics.json`. These paths are stable as a run grows, so a rerun
    overwrites them. Rejected pages are written to the `set_aside_pages` table with the reason.
    """
    crawl_runs = read_table(spark, runs_path or data_dir, "crawl_runs")
    list_pages_df = read_table(spark, list_pages_path or data_dir, "list_pages")
    detail_pages_df = read_table(spark, detail_pages_path or data_dir, "detail_pages")
    output = resolve_output_folder(spark, output)
    admitted_df = _process_crawled_pages(
        crawl_runs, list_pages_df, detail_pages_df, output, default_target, "left"
    )
    accepted_df = admitted_df.filter("accepted").select(
        "run_id", "seq", "page_id", *RECORD_FIELDS
    )
    path_expr = _run_path_expr("concat('movies_run_', run_id, '.json')")
    run_concurrently(
        spark,
        lambda: write_snapshots(accepted_df, f"{output}/snapshots", path_expr, ["seq"]),
        lambda: _write_genre_statistics(
            runs.compute_genre_statistics(admitted_df), output
        ),
    )
    return accepted_df


def crawl_to_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    store: str | None = None,
    default_target: int = runs.DEFAULT_TARGET,
    runs_path: str | None = None,
    list_pages_path: str | None = None,
    detail_pages_path: str | None = None,
) -> DataFrame:
    """Build each closed run's snapshot from its pages, publish it, fetch it back and report on that copy.

    Each snapshot is written to `snapshots/run_N/movies_{count}_items_{time}.json`, copied to `movie_data/run_N` under
    the store root, then copied back to `fetched/run_N`. In all three folders it replaces the run's previous snapshot,
    regardless of name. Fails if a copy has the wrong size or record count. Reports are written to `reports/run_N`.
    """
    closed_runs = read_table(spark, runs_path or data_dir, "crawl_runs").filter(
        "closed_at IS NOT NULL"
    )
    list_pages_df = read_table(spark, list_pages_path or data_dir, "list_pages")
    detail_pages_df = read_table(spark, detail_pages_path or data_dir, "detail_pages")
    output = resolve_output_folder(spark, output)
    store = resolve_output_folder(spark, store)
    require_store(spark, store)

    admitted_df = _process_crawled_pages(
        closed_runs, list_pages_df, detail_pages_df, output, default_target, "inner"
    )
    files, slices = _export_snapshots(admitted_df, closed_runs, f"{output}/snapshots")
    _copy_and_promote_snapshots(files, f"{output}/snapshots", store + STORE_ROOT)
    _copy_and_promote_snapshots(files, store + STORE_ROOT, f"{output}/fetched")
    read_back_df = read_written_snapshots(slices, f"{output}/fetched")
    read_back_df = with_columns(
        read_back_df,
        run_id="bigint(regexp_extract(path, '-?[0-9]+', 0))",
        accepted="true",
    )
    read_back_df = materialize_to_parquet(
        read_back_df.select("run_id", "seq", "accepted", "source", "genres")
    )
    _require_equal(
        files.join(read_back_df.groupBy("run_id").count(), "run_id", "left"),
        "count",
        "records",
        "records",
    )

    report_records = read_back_df.union(
        admitted_df.filter("NOT accepted").select(*read_back_df.columns)
    )
    reports = _write_closing_reports(
        runs.build_closing_reports(report_records, closed_runs, default_target), output
    )
    return reports.selectExpr(
        "run_id",
        "saved",
        "rejected",
        "close_reason",
        "genres_found",
        "snapshot_name",
        "coalesce(map_keys(source_records), array()) AS sources",
        "coalesce(map_values(source_records), array()) AS source_records",
        "top_genres",
        "coalesce(top_genre_shares.occurrences, array()) AS top_counts",
    )


def close_crawl_runs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    default_target: int = runs.DEFAULT_TARGET,
) -> DataFrame:
    """Finalize each closed run: save its accepted records up to the target count and report final statistics.

    Records are written to `closed_runs/run_id=N` as JSON Lines with a `snapshot_name` field, and the
    report to `reports/run_N/closing_report.json`. Reprocessing a run overwrites both, even if
    late-arriving records have changed its snapshot name. Other runs are unaffected.
    """
    closed_runs, admitted_df = _load_closed_runs(spark, data_dir, default_target)
    output = resolve_output_folder(spark, output)
    reports, _ = run_concurrently(
        spark,
        lambda: _write_closing_reports(
            runs.build_closing_reports(admitted_df, closed_runs, default_target), output
        ),
        lambda: _write_closed_runs(admitted_df.filter("accepted"), closed_runs, output),
    )
    return reports.drop("source_records", "top_genre_shares")


def export_closed_runs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    default_target: int = runs.DEFAULT_TARGET,
) -> DataFrame:
    """Export each closed run as one file `snapshots/run_N/movies_{count}_items_{time}.json`, ready to publish.

    If late-arriving records change the name, the new file replaces the run's previous export; see `mark_current`.
    """
    closed_runs, admitted_df = _load_closed_runs(spark, data_dir, default_target)
    files, _ = _export_snapshots(
        admitted_df, closed_runs, f"{resolve_output_folder(spark, output)}/snapshots"
    )
    return files


def crawl_genre_statistics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    default_target: int = runs.DEFAULT_TARGET,
) -> DataFrame:
    """Count each run's saved movies per genre that it met, into `statistics/run_N/genre_statistics.json`."""
    raw_movies, crawl_runs = (
        read_table(spark, data_dir, name) for name in ("raw_movies", "crawl_runs")
    )
    admitted_df = _admit_and_clean_items(raw_movies, crawl_runs, default_target, "left")
    statistics = materialize(runs.compute_genre_statistics(admitted_df))
    _write_genre_statistics(statistics, resolve_output_folder(spark, output))
    return statistics.selectExpr("run_id", "explode(counts) AS (genre, records)")


def clean_movie_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean scraped records and write them to `cleaned_movies/accepted=true`, or `accepted=false` if untitled."""
    items = cleaning.clean_items(read_table(spark, data_dir, "raw_movies"))
    return write_table(
        items,
        resolve_output_folder(spark, output),
        "cleaned_movies",
        partition_by=["accepted"],
    )


def genre_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct genre and its first occurrence across all crawls, including rejected records."""
    return cleaning.extract_observed_genres(
        cleaning.clean_items(
            read_table(spark, data_dir, "raw_movies"), ["title", "genres"]
        )
    )


def read_closed_run(
    spark: SparkSession, output: str, run_id: int, name: str
) -> DataFrame:
    """Read the records that `close_crawl_runs` saved for the given run and snapshot name."""
    schema = f"seq BIGINT, {record_schema()}, snapshot_name STRING"
    records = spark.read.json(
        f"{output}/closed_runs/run_id={run_id:d}", schema=schema, mode="FAILFAST"
    )
    return records.filter(f"snapshot_name = {quoted(name)}").drop("snapshot_name")


def _process_crawled_pages(
    crawl_runs: DataFrame,
    listed: DataFrame,
    fetched: DataFrame,
    output: str,
    default_target: int,
    how: str,
) -> DataFrame:
    """Return each run's admitted records from its list pages (`listed`) and detail pages (`fetched`).

    Also writes rejected pages to `set_aside_pages`.
    """
    spark = fetched.sparkSession

    # Parse pages map-side as they are read, so the later selection only needs their IDs.
    def parse_pages() -> DataFrame:
        pages = with_columns(
            detail_pages.with_rejection_reason(
                detail_pages.with_record_fields(ensure_min_partitions(fetched))
            ),
            usable=IS_USABLE,
        )
        return materialize_to_parquet(
            pages.select(
                "page_id", "run_id", "request_url", *RECORD_FIELDS, "usable", "reason"
            )
        )

    parsed_pages, requests, hot_keys = run_concurrently(
        spark,
        parse_pages,
        lambda: materialize(
            links.get_first_seen_links(
                links.with_links(ensure_min_partitions(listed))
            ).select(*_REQUEST_KEY)
        ),
        lambda: HotKeys.of(fetched, ["run_id"]),
    )

    def select_admitted_records() -> DataFrame:
        usable_pages = with_row_id(parsed_pages).filter("usable")
        records = usable_pages.selectExpr(
            "* EXCEPT (usable, reason)", "reason IS NULL AS accepted"
        )
        page_statuses = records.select(
            "run_id", "source", "request_url", "page_id", "accepted", "row_id"
        )
        # Force a sort-merge join: Spark's size estimate ignores exploded links and could trigger a broadcast.
        responses = detail_pages.match_first_responses(
            requests.hint("merge"), page_statuses
        )
        admissions = runs.select_admissions(
            materialize_to_parquet(responses) if hot_keys else responses,
            crawl_runs,
            "page_id",
            default_target,
            hot_keys,
            how,
        )
        return materialize_to_parquet(
            runs.join_admitted_records(
                records.drop("request_url"), admissions, "page_id"
            )
        )

    rejected_pages = (
        parsed_pages.filter("reason IS NOT NULL")
        .select("page_id", "run_id", "source", "url", "reason")
        .distinct()
    )
    admitted_df, _ = run_concurrently(
        spark,
        select_admitted_records,
        lambda: write_table(rejected_pages, output, "set_aside_pages"),
    )
    return admitted_df


def _load_closed_runs(
    spark: SparkSession, data_dir: str, default_target: int
) -> tuple[DataFrame, DataFrame]:
    """Return the closed runs and their admitted scraped records."""
    closed_runs = read_table(spark, data_dir, "crawl_runs").filter(
        "closed_at IS NOT NULL"
    )
    return closed_runs, materialize_to_parquet(
        _admit_and_clean_items(
            read_table(spark, data_dir, "raw_movies"),
            closed_runs,
            default_target,
            "inner",
        )
    )


def _admit_and_clean_items(
    raw_movies: DataFrame, crawl_runs: DataFrame, default_target: int, how: str
) -> DataFrame:
    hot_keys = HotKeys.of(raw_movies, ["run_id"])
    raw_movies = with_row_id(raw_movies)
    admissions = runs.select_admissions(
        cleaning.clean_records(raw_movies),
        crawl_runs,
        "item_id",
        default_target,
        hot_keys,
        how,
    )
    return cleaning.clean_records(
        runs.join_admitted_records(raw_movies, admissions, "item_id")
    )


def _export_snapshots(
    admitted_df: DataFrame, closed_runs: DataFrame, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Write each run's snapshot under its final name, and return the files and their slices."""
    accepted_df = admitted_df.filter("accepted")
    path_expr = _run_path_expr("snapshot_name")
    files = _build_snapshot_names(accepted_df, closed_runs).selectExpr(
        "run_id", f"{path_expr} AS path", "records"
    )
    slices = write_snapshots(
        join_with_auto_broadcast(accepted_df, files, ["run_id"], ["seq"]),
        folder,
        "path",
        ["seq"],
    )
    mark_current(files, folder)
    return (
        files.join(get_json_file_sizes(slices), "path").select(
            *files.columns, "size_bytes"
        ),
        slices,
    )


def _copy_and_promote_snapshots(files: DataFrame, origin: str, target: str) -> None:
    """Copy exported snapshots from `origin` to `target`, and mark them current once all sizes are verified."""
    copy_results = mirror_files(
        files.selectExpr("path", "path AS origin", "size_bytes AS expected"),
        target,
        origin,
    )
    _require_equal(
        copy_results,
        "IF(action = 'failed', NULL, size_bytes)",
        "expected",
        f"bytes in {target}",
    )
    mark_current(copy_results, target)


def _require_equal(files: DataFrame, found: str, expected: str, unit: str) -> None:
    comparison = files.select("path", *named(found=found, wanted=expected))
    if mismatch := comparison.filter("NOT found <=> wanted").first():
        raise PublicationError(
            f"{mismatch.path} has {mismatch.found or 0} {unit}, not {mismatch.wanted}"
        )


def _write_closed_runs(saved: DataFrame, closed_runs: DataFrame, output: str) -> None:
    snapshot_names = _build_snapshot_names(saved, closed_runs).drop("records")
    records = join_with_auto_broadcast(
        saved.select("run_id", "seq", *RECORD_FIELDS),
        snapshot_names,
        ["run_id"],
        ["seq"],
    )
    # Write a typical run as one file, but split very large runs across tasks.
    part_index = expr(f"seq DIV {_RECORDS_PER_PART}")
    writer = records.repartition(
        get_shuffle_partitions(saved.sparkSession), "run_id", part_index
    ).write.partitionBy("run_id")
    writer.option("partitionOverwriteMode", "dynamic").json(
        f"{output}/closed_runs", mode="overwrite"
    )


def _build_snapshot_names(saved: DataFrame, closed_runs: DataFrame) -> DataFrame:
    counts = (
        saved.groupBy("run_id")
        .agg(*named(records="count(*)"))
        .join(closed_runs, "run_id")
    )
    return materialize(
        counts.select(
            "run_id",
            "records",
            *named(snapshot_name=snapshot_name("records", "closed_at")),
        )
    )


def _write_closing_reports(reports: DataFrame, output: str) -> DataFrame:
    reports = materialize(reports)
    file_columns = named(
        path=_run_path_expr("'closing_report.json'"), content="to_json(struct(*))"
    )
    write_files(reports.filter("saved > 0").select(*file_columns), f"{output}/reports")
    return reports


def _write_genre_statistics(statistics: DataFrame, output: str) -> None:
    file_columns = named(
        path=_run_path_expr("'genre_statistics.json'"), content="to_json(counts)"
    )
    write_files(statistics.select(*file_columns), f"{output}/statistics")


def _run_path_expr(file_name: str) -> str:
    return f"concat('run_', run_id, '/', {file_name})"

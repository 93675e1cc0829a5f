"""Streaming jobs that process crawl data incrementally as it arrives."""

from pyspark.sql import DataFrame, SparkSession

from reelmill.functions.expressions import named
from reelmill.operators import cleaning, detail_pages, fetches, labels, links, runs
from reelmill.operators.grouping import deduplicate_within_batches, deduplicate
from reelmill.operators.skew import join_skewed
from reelmill.schema import RECORD_FIELDS
from reelmill.sources.keyed_table import KeyedTable
from reelmill.sources.paths import glob_paths
from reelmill.sources.tables import read_table, stream_table, write_table
from reelmill.sources.workspace import materialize, resolve_output_folder
from reelmill.streaming.runner import (
    append_to_table,
    for_each_batch,
    merge_into_table,
    read_batches,
    write_batch,
)

_RUN_URL_KEY = ("run_id", "url")
_PROGRESS_SCHEMA = "run_id BIGINT, saved BIGINT, target INT, target_reached BOOLEAN"
# A URL event is a link found on the list page `page_id`, or a fetch if `page_id` is null.
_URL_EVENT_SCHEMA = "run_id BIGINT, url STRING, at TIMESTAMP_NTZ, page_id BIGINT"
_MATCH_SCHEMA = (
    "page_id BIGINT, url STRING, listed_at TIMESTAMP_NTZ, fetched_at TIMESTAMP_NTZ"
)


def stream_new_links(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append detail URLs from incoming list pages to the `frontier` table, deduplicated per run."""
    links_df = links.get_linked_urls(
        links.with_links(stream_table(spark, data_dir, "list_pages"))
    )
    new_links_df = deduplicate(
        deduplicate_within_batches(links_df.select(*_RUN_URL_KEY), _RUN_URL_KEY),
        _RUN_URL_KEY,
    )
    return append_to_table(
        new_links_df, resolve_output_folder(spark, output), "frontier"
    )


def stream_source_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert accepted and rejected record counts per source into the `source_counts` table."""
    items_df = cleaning.clean_items(
        stream_table(spark, data_dir, "raw_movies"), ["title", "source"]
    )
    return merge_into_table(
        cleaning.acceptance_by_source(items_df),
        resolve_output_folder(spark, output),
        "source_counts",
        ["source"],
    )


def stream_fetch_health(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert hourly counts of successful, retryable and refused fetches per site into the `fetch_health` table."""
    health_df = fetches.hourly_health(stream_table(spark, data_dir, "detail_pages"))
    return merge_into_table(
        health_df,
        resolve_output_folder(spark, output),
        "fetch_health",
        ["source", "hour_start"],
    )


def stream_crawl_progress(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    default_target: int = runs.DEFAULT_TARGET,
) -> DataFrame:
    """Append an event to the `progress` table for every ten records a run saves, and when it reaches its target."""
    output = resolve_output_folder(spark, output)
    counts_table = KeyedTable(
        spark, f"{output}/accepted_by_run", "run_id BIGINT, accepted BIGINT", ["run_id"]
    )

    def write_progress_events(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        previous_df = counts_table.read(batch_id, keys_of=batch_df).toDF(
            "run_id", "previous"
        )
        counts_df = batch_df.join(previous_df, "run_id", "left").fillna(0, ["previous"])
        events_df = runs.build_progress_events(
            counts_df, read_table(spark, data_dir, "crawl_runs"), default_target
        )
        write_batch(events_df, f"{output}/progress", batch_id)
        counts_table.commit(batch_df, batch_id)

    accepted_df = cleaning.clean_items(
        stream_table(spark, data_dir, "raw_movies"), ["title"]
    ).filter("accepted")
    for_each_batch(
        accepted_df.groupBy("run_id").count().toDF("run_id", "accepted"),
        output,
        "progress",
        write_progress_events,
    )
    return read_batches(spark, f"{output}/progress", _PROGRESS_SCHEMA)


def stream_finalize_snapshot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse incoming detail pages into the `records` table, then write `genre_statistics` from it."""
    output = resolve_output_folder(spark, output)
    titled_df = detail_pages.extract_page_records(
        stream_table(spark, data_dir, "detail_pages")
    ).filter(cleaning.HAS_TITLE)
    records_df = deduplicate(
        titled_df.select("page_id", "run_id", *RECORD_FIELDS), ["page_id"]
    )
    snapshot_df = append_to_table(records_df, output, "records")
    statistics_df = labels.count_labels(snapshot_df, by=["source"], order="page_id")
    return write_table(
        statistics_df.select("source", "genre", "occurrences", "records"),
        output,
        "genre_statistics",
    )


def stream_link_fetch_match(
    spark: SparkSession, data_dir: str, output: str | None = None, minutes: int = 60
) -> DataFrame:
    """Upsert each link's first fetch into `link_matches`; `fetched_at` is null if not fetched within `minutes`.

    A stream-stream outer join requires a watermark and would drop late rows. Instead, both streams are logged to
    `sightings`, partitioned by week. Each batch reads only the affected partitions and recomputes matches for its URLs.
    """
    output = resolve_output_folder(spark, output)
    log_path = f"{output}/sightings"
    max_delay = f"INTERVAL {minutes:d} MINUTES"
    matches = KeyedTable(
        spark,
        f"{output}/link_matches",
        _MATCH_SCHEMA,
        ["page_id", "url"],
        _get_earliest_fetch,
    )

    def upsert_matches(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df.distinct())
        partitioned_df = batch_df.repartitionByRange("at").selectExpr(
            "*", f"{_week_expr('at')} AS week", f"{batch_id:d} AS batch"
        )
        writer = partitioned_df.write.partitionBy("week", "batch").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(log_path, mode="overwrite")
        # Look both back and ahead: a fetch can match earlier links, and a link can match later fetches.
        weeks_expr = f"explode(sequence({_week_expr(f'at - {max_delay}')}, {_week_expr(f'at + {max_delay}')}))"
        affected_partitions = {
            f"week={week}"
            for (week,) in batch_df.selectExpr(weeks_expr).distinct().collect()
        }
        if paths := [
            path
            for path in glob_paths(spark, f"{log_path}/week=*")
            if path.rpartition("/")[2] in affected_partitions
        ]:
            log_df = spark.read.schema(_URL_EVENT_SCHEMA).parquet(
                *paths, recursiveFileLookup=True
            )
            matches.commit(_recompute_matches(log_df, batch_df, minutes), batch_id)

    links_df = links.get_linked_urls(
        links.with_links(stream_table(spark, data_dir, "list_pages"))
    )
    fetches_df = fetches.filter_usable_pages(
        stream_table(spark, data_dir, "detail_pages")
    )
    events_df = links_df.selectExpr(
        "run_id", "url", "fetched_at AS at", "page_id"
    ).unionByName(
        fetches_df.selectExpr("run_id", "request_url AS url", "fetched_at AS at"),
        allowMissingColumns=True,
    )
    for_each_batch(events_df, output, "link_matches", upsert_matches)
    return matches.read()


def _week_expr(timestamp_expr: str) -> str:
    return f"unix_date(CAST({timestamp_expr} AS DATE)) DIV 7"


def _recompute_matches(
    log_df: DataFrame, batch_df: DataFrame, minutes: int
) -> DataFrame:
    """Recompute matches for the batch's new links and for fetched links whose run and URL appear in the batch."""
    related_df = join_skewed(
        log_df,
        batch_df.select(*_RUN_URL_KEY).distinct(),
        _RUN_URL_KEY,
        ["at", "page_id"],
        "left_semi",
    )
    combined_df = related_df.selectExpr("*", "false AS is_new").unionByName(
        batch_df.selectExpr("*", "true AS is_new")
    )
    events_df = materialize(
        combined_df.groupBy(*batch_df.columns).agg(*named(is_new="any(is_new)"))
    )
    links_df = events_df.filter("page_id IS NOT NULL").withColumnRenamed(
        "at", "listed_at"
    )
    fetches_df = events_df.filter("page_id IS NULL").withColumnRenamed(
        "at", "fetched_at"
    )
    # Leave older unmatched links unchanged: their fetch may be in a week partition that was not read.
    updates_df = links.match_first_fetches(links_df, fetches_df, minutes).filter(
        "is_new OR fetched_at IS NOT NULL"
    )
    return updates_df.select("page_id", "url", "listed_at", "fetched_at")


def _get_earliest_fetch(matches: DataFrame) -> DataFrame:
    return matches.groupBy("page_id", "url", "listed_at").agg(
        *named(fetched_at="min(fetched_at)")
    )

"""Jobs that manage the crawl frontier: seeds, links, retries and restarts."""

from pyspark.sql import DataFrame, SparkSession

from reelmill.operators import fetches, history, links
from reelmill.operators.runs import DEFAULT_TARGET
from reelmill.sources.catalogues import read_catalogue
from reelmill.sources.tables import (
    ensure_min_partitions,
    read_table,
    replace_rows,
    write_table,
)
from reelmill.sources.workspace import resolve_output_folder, materialize_to_parquet


def seed_frontier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Expand the feeds into a crawl's initial list page requests, and write them to `seed_requests`."""
    requests = links.build_seed_requests(read_table(spark, data_dir, "feeds"))
    return write_table(requests, resolve_output_folder(spark, output), "seed_requests")


def extract_list_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the movie links from each usable list page, with their position, raw value and absolute URL."""
    pages = (
        _read_pages_with_links(spark, data_dir)
        .select("page_id", "run_id", "source", "url", "links")
        .distinct()
    )
    return links.resolve_links(pages).select(
        "page_id", "place", "run_id", "source", "link", "url"
    )


def first_sight_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each run's detail page requests by deduplicating its links, keeping the first occurrence."""
    return links.get_first_seen_links(_read_pages_with_links(spark, data_dir))


def unseen_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find linked URLs that are not yet in the catalogue, which form the next crawl's frontier."""
    return links.find_unseen_urls(
        _read_pages_with_links(spark, data_dir), read_table(spark, data_dir, "movies")
    )


def feed_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's fetch coverage and the number of URLs exclusive to it."""
    return links.compute_feed_yields(
        read_table(spark, data_dir, "feeds"), _read_pages_with_links(spark, data_dir)
    )


def fetch_retry_outcomes(
    spark: SparkSession, data_dir: str, retries: int = fetches.RETRIES
) -> DataFrame:
    """Classify each detail page request by its fetch attempts, and identify those that still need a retry."""
    return fetches.retry_outcomes(read_table(spark, data_dir, "detail_pages"), retries)


def resume_stopped_crawl(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the pending requests of each unfinished run.

    Replaces the `pending_requests` rows of every run in the input, so runs that have caught up
    or closed leave no stale requests. Rows for other runs are preserved.
    """
    crawl_runs = read_table(spark, data_dir, "crawl_runs")
    pending_requests = links.pending_requests(
        crawl_runs.filter("closed_at IS NULL"),
        read_table(spark, data_dir, "feeds"),
        read_table(spark, data_dir, "list_pages"),
        read_table(spark, data_dir, "detail_pages"),
    )
    return replace_rows(
        pending_requests,
        resolve_output_folder(spark, output),
        "pending_requests",
        crawl_runs.select("run_id"),
    )


def plan_recrawl(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: str = "2026-01-01 00:00:00",
    grace_days: int = 30,
    run_size: int = DEFAULT_TARGET,
) -> DataFrame:
    """Find URLs due for a recrawl based on their change frequency, and batch them into runs.

    Overwrites `recrawl_requests` with the due URLs, sorted by `run_no` so each run reads only its own rows.
    """
    url_staleness = materialize_to_parquet(
        history.compute_url_staleness(
            read_catalogue(spark, data_dir), as_of, grace_days
        )
    )
    due_urls = history.assign_recrawl_runs(
        url_staleness.filter("coalesce(overdue_seconds, 0) >= 0"), run_size
    )
    requests = write_table(
        due_urls, resolve_output_folder(spark, output), "recrawl_requests"
    )
    return requests.unionByName(
        url_staleness.filter("overdue_seconds < 0"), allowMissingColumns=True
    )


def _read_pages_with_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return links.with_links(
        ensure_min_partitions(read_table(spark, data_dir, "list_pages"))
    )

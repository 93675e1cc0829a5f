"""The crawl frontier: seed requests, links extracted from list pages, and pending requests."""

from pyspark.sql import DataFrame

from reelmill.functions.expressions import (
    case_expr,
    named,
    quoted,
    with_columns,
    with_expensive_column,
)
from reelmill.functions.markup import Selection, select_html_values
from reelmill.functions.text import EMPTY_LIST
from reelmill.functions.urls import resolve_url
from reelmill.operators.fetches import filter_usable_pages
from reelmill.operators.grouping import explode_range, get_min_row_per_key
from reelmill.operators.ordering import agg_following, with_running
from reelmill.operators.skew import fits_broadcast, join_with_auto_broadcast
from reelmill.session import get_shuffle_partitions
from reelmill.sites import SITES, Sites
from reelmill.sources.workspace import materialize


def build_seed_requests(feeds: DataFrame) -> DataFrame:
    """Build one list-page request per feed and page, substituting `{page}` and `{offset}` in the URL template."""
    pages = explode_range(feeds, "page", "first_page", "last_page")
    url_expr = "replace(replace(url_template, '{page}', string(page)), '{offset}', string((page - 1) * stride))"
    return pages.selectExpr(
        "feed", "CAST(page AS INT) AS page_no", "source", f"{url_expr} AS url"
    )


def with_links(list_pages: DataFrame, sites: Sites = SITES) -> DataFrame:
    """Return usable list pages with `html` replaced by their raw movie `links`. Supports streaming input."""
    selections = {
        name: [Selection(s, "@href") for s in site.link_selectors]
        for name, site in sites.items()
    }
    prefix_expr = case_expr(
        "source", {name: quoted(site.link_prefix) for name, site in sites.items()}
    )
    parsed = with_expensive_column(
        filter_usable_pages(list_pages),
        "links",
        select_html_values("html", "source", selections),
    )
    movie_links_expr = f"filter(flatten(links), link -> link != '' AND startswith(link, {prefix_expr}))"
    return with_columns(
        parsed, links=f"coalesce({movie_links_expr}, {EMPTY_LIST})"
    ).drop("html")


def resolve_links(pages: DataFrame) -> DataFrame:
    """Explode `with_links` output to one row per `link`, with its position (`place`) and absolute `url`."""
    links = pages.selectExpr("*", "posexplode(links) AS (place, link)")
    return with_columns(links, place="place + 1", url=resolve_url("url", "link")).drop(
        "links"
    )


def get_linked_urls(pages: DataFrame) -> DataFrame:
    """Explode `with_links` output to one row per page and distinct absolute `url` it links to."""
    urls_expr = f"array_distinct(transform(array_distinct(links), link -> {resolve_url('url', 'link')}))"
    return with_columns(pages, url=f"explode({urls_expr})").drop("links")


def get_first_seen_links(pages: DataFrame, sites: Sites = SITES) -> DataFrame:
    """Return the first occurrence of each link per run, from `with_links` output.

    Deduplication keys are shared by all sites in a run, so identical relative links can collide across hosts.
    """
    dedup_key_expr = case_expr(
        "source", {name: site.remembered_by for name, site in sites.items()}
    )
    links = resolve_links(
        with_columns(pages, links="array_distinct(links)")
    ).selectExpr(
        "run_id",
        f"{dedup_key_expr} AS seen_key",
        "source",
        "url",
        "page_id",
        "feed",
        "place",
    )
    return get_min_row_per_key(
        links, ["run_id", "seen_key"], ["page_id", "place"]
    ).drop("place")


def find_unseen_urls(pages: DataFrame, known_urls: DataFrame) -> DataFrame:
    """Return linked URLs missing from `known_urls`, with their referring page count and first-seen time."""
    links = get_linked_urls(
        pages.select("page_id", "fetched_at", "url", "links").distinct()
    )
    url_stats = links.groupBy("url").agg(
        *named(pages="count(*)", first_seen_at="min(fetched_at)")
    )
    return url_stats.join(known_urls.select("url").distinct(), "url", "left_anti")


def compute_feed_yields(feeds: DataFrame, pages: DataFrame) -> DataFrame:
    """Count each feed's fetched seeds, pages and discovered URLs, including URLs exclusive to that feed."""
    pages = materialize(
        pages.select("page_id", "feed", "page_no", "url", "links").distinct()
    )
    per_seed = pages.groupBy("feed", "page_no").agg(
        *named(pages="count(*)", empty_pages="count_if(size(links) = 0)")
    )
    fetch_stats = (
        per_seed.join(feeds, "feed")
        .groupBy("feed")
        .agg(
            *named(
                seeds_fetched="count_if(page_no BETWEEN first_page AND last_page)",
                pages="sum(pages)",
                empty_pages="sum(empty_pages)",
            )
        )
    )
    url_stats = (
        get_linked_urls(pages)
        .select("feed", "url")
        .distinct()
        .selectExpr("feed", "count(*) OVER (PARTITION BY url) AS feeds")
        .groupBy("feed")
        .agg(*named(urls="count(*)", exclusive_urls="count_if(feeds = 1)"))
    )
    count_exprs = (
        f"coalesce({name}, 0) AS {name}"
        for name in (*fetch_stats.columns[1:], *url_stats.columns[1:])
    )
    joined = feeds.join(fetch_stats, "feed", "left").join(url_stats, "feed", "left")
    return joined.selectExpr(
        "feed", "greatest(1L + last_page - first_page, 0) AS seeds", *count_exprs
    )


def pending_requests(
    runs: DataFrame,
    feeds: DataFrame,
    list_pages: DataFrame,
    detail_pages: DataFrame,
    sites: Sites = SITES,
) -> DataFrame:
    """Return the seeds (`kind` list) and links (`kind` detail) for which the given runs have no usable page."""
    runs = materialize(runs.select("run_id"))
    list_pages, detail_pages = (
        join_with_auto_broadcast(
            filter_usable_pages(pages), runs, ["run_id"], ["page_id"], "left_semi"
        )
        for pages in (list_pages, detail_pages)
    )

    def to_requests(df: DataFrame, kind: str, url_col: str, fetched: bool) -> DataFrame:
        return df.selectExpr(
            "run_id", f"'{kind}' AS kind", f"{url_col} AS url", f"{fetched} AS answered"
        )

    requests = (
        to_requests(_cross_join_seeds(runs, feeds), "list", "url", fetched=False)
        .unionByName(to_requests(list_pages, "list", "url", fetched=True))
        .unionByName(
            to_requests(
                get_linked_urls(with_links(list_pages, sites)),
                "detail",
                "url",
                fetched=False,
            )
        )
        .unionByName(to_requests(detail_pages, "detail", "request_url", fetched=True))
    )
    request_statuses = requests.groupBy("run_id", "kind", "url").agg(
        *named(answered="any(answered)")
    )
    return request_statuses.filter("NOT answered").drop("answered")


def match_first_fetches(
    links: DataFrame, fetches: DataFrame, minutes: int
) -> DataFrame:
    """Add to each link the earliest `fetched_at` for its run and URL within `minutes` after `listed_at`.

    This forward as-of join unions links and fetches into one sorted timeline, so the row count for
    a hot URL is the sum of both sides rather than their product.
    """
    timeline = links.selectExpr(
        "*", "listed_at AS at", "false AS is_fetch"
    ).unionByName(
        fetches.selectExpr("run_id", "url", "fetched_at AS at", "true AS is_fetch"),
        allowMissingColumns=True,
    )
    with_next_fetch = with_running(
        timeline,
        ["run_id", "url"],
        ["at", "is_fetch", "page_id"],
        next_fetch=agg_following("min", "IF(is_fetch, at, NULL)"),
    )
    fetched_at_expr = f"IF(next_fetch <= listed_at + INTERVAL {minutes:d} MINUTES, next_fetch, NULL) AS fetched_at"
    return with_next_fetch.filter("NOT is_fetch").selectExpr(
        *links.columns, fetched_at_expr
    )


def _cross_join_seeds(runs: DataFrame, feeds: DataFrame) -> DataFrame:
    """Cross join runs with seeds. Small seed sets are broadcast; large ones are replicated per hash bucket of runs."""
    seeds = build_seed_requests(feeds).select("url")
    can_broadcast = fits_broadcast(seeds)
    num_buckets = 1 if can_broadcast else get_shuffle_partitions(runs.sparkSession)
    replicated_seeds = seeds.selectExpr(
        "url", f"explode(sequence(0L, {num_buckets - 1})) AS lot"
    )
    bucketed_runs = runs.selectExpr(
        "run_id", f"pmod(xxhash64(run_id), {num_buckets}) AS lot"
    )
    return bucketed_runs.join(
        replicated_seeds.hint("broadcast" if can_broadcast else "merge"), "lot"
    )

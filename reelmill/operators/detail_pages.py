"""Extract movie records from fetched detail pages and report why pages are rejected."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from reelmill.functions.expressions import named, quoted, with_columns
from reelmill.functions.fields import UNTITLED, format_timestamp_ntz
from reelmill.operators.cleaning import HAS_TITLE, title_or_placeholder
from reelmill.operators.extraction import extract_by_layout
from reelmill.operators.fetches import IS_SUCCESSFUL, IS_USABLE, filter_usable_pages
from reelmill.operators.grouping import get_max_row_per_key, get_min_row_per_key
from reelmill.schema import NON_URL_FIELDS, RECORD_FIELDS, field_type
from reelmill.sites import SITES, Sites

PAGE_FIELDS = tuple(
    field for field in RECORD_FIELDS if field not in ("source", "url", "crawl_time")
)

# Fields monitored to detect site redesigns, each with the predicate for counting it as filled.
_FILL_RATE_CHECKS = {
    "title": HAS_TITLE,
    "genres": "size(genres) > 0",
    "summary": "summary != ''",
    "rating": "rating != ''",
}


def with_record_fields(
    pages: DataFrame, fields: Sequence[str] = PAGE_FIELDS, sites: Sites = SITES
) -> DataFrame:
    """Add the cleaned record fields, `crawl_time` and a `parsed` flag. Supports streaming.

    A field is null if the site does not define it, the page is unusable or the site is unknown. A
    missing title is replaced with the placeholder.
    """
    specs = {
        name: {f: site.fields[f] for f in fields if f in site.fields}
        for name, site in sites.items()
    }
    pages_with_layout = with_columns(pages, _layout=f"IF({IS_USABLE}, source, NULL)")
    extracted = extract_by_layout(pages_with_layout, specs, "_layout", parsed="parsed")
    null_exprs = {
        f: f"CAST(NULL AS {field_type(f)})"
        for f in fields
        if not any(f in spec for spec in specs.values())
    }
    records = with_columns(
        extracted, **null_exprs, crawl_time=format_timestamp_ntz("fetched_at")
    )
    return with_columns(records, title=title_or_placeholder("title")).drop("_layout")


def extract_page_records(
    pages: DataFrame, fields: Sequence[str] = PAGE_FIELDS, sites: Sites = SITES
) -> DataFrame:
    """Extract one record per usable page from a known site, dropping `html`. Pages are not deduplicated."""
    return with_record_fields(
        filter_usable_pages(pages).filter(_is_known_source(sites)), fields, sites
    ).drop("html", "parsed")


def with_rejection_reason(records: DataFrame, sites: Sites = SITES) -> DataFrame:
    """Add a rejection `reason` to the output of `with_record_fields`. It is null for pages that produce a record."""
    reason_expr = f"""CASE WHEN http_status IS NULL THEN 'no_response'
        WHEN NOT {IS_SUCCESSFUL} THEN 'http_error'
        WHEN html IS NULL OR html = '' THEN 'empty_body'
        WHEN NOT {_is_known_source(sites)} THEN 'unknown_source'
        WHEN NOT parsed THEN 'parse_error'
        WHEN title = {quoted(UNTITLED)} THEN 'untitled' END"""
    return with_columns(records, reason=reason_expr)


def match_first_responses(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Return the record from the first response to each request (`run_id`, `source`, `url`)."""
    join_keys = ["run_id", "source", "request_url"]
    requested_urls = requests.selectExpr("run_id", "source", "url AS request_url")
    return get_min_row_per_key(records, join_keys, ["page_id"]).join(
        requested_urls, join_keys, "left_semi"
    )


def get_latest_per_url(records: DataFrame) -> DataFrame:
    """Return the most recently fetched titled record per URL from the output of `extract_page_records`."""
    titled_records = records.filter(HAS_TITLE).select(
        "url", "page_id", *NON_URL_FIELDS, "fetched_at"
    )
    return get_max_row_per_key(titled_records, ["url"], ["fetched_at", "page_id"]).drop(
        "fetched_at"
    )


def fill_rates(pages: DataFrame, sites: Sites = SITES) -> DataFrame:
    """Compute fill rates per source, month and field, flagging those below half the rate across prior months."""
    flags = extract_page_records(pages, list(_FILL_RATE_CHECKS), sites).select(
        "page_id", "source", *named(month="left(crawl_time, 7)", **_FILL_RATE_CHECKS)
    )
    count_entries = ", ".join(
        f"'{field}', count_if({field})" for field in _FILL_RATE_CHECKS
    )
    monthly_counts = (
        flags.distinct()
        .groupBy("source", "month")
        .agg(*named(pages="count(*)", counts=f"map({count_entries})"))
    )
    supported_fields = ", ".join(
        f"array({quoted(name)}, '{field}')"
        for name, site in sites.items()
        for field in site.fields
    )
    prior_window = "OVER (PARTITION BY source, field ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        monthly_counts.selectExpr("*", "explode(counts) AS (field, filled)")
        .filter(f"array(source, field) IN ({supported_fields})")
        .selectExpr(
            "*",
            f"sum(pages) {prior_window} AS earlier_pages",
            f"sum(filled) {prior_window} AS earlier_filled",
        )
        .selectExpr(
            "source",
            "month",
            "field",
            "pages",
            "filled",
            "filled / pages AS share",
            "earlier_filled / earlier_pages AS earlier_share",
            # Cross-multiply as decimals so the comparison stays exact for large counts.
            "coalesce(2BD * filled * earlier_pages < 1BD * earlier_filled * pages, false) AS dropped",
        )
    )


def _is_known_source(sites: Sites) -> str:
    return f"source IN ({', '.join(map(quoted, sites))})"

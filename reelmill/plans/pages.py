"""Jobs that extract records from stored pages."""

from pyspark.sql import DataFrame, SparkSession

from reelmill.functions.expressions import identifier
from reelmill.functions.markup import LEAD
from reelmill.operators import detail_pages
from reelmill.operators.extraction import (
    Field,
    Specification,
    extract_fields,
    strip_non_content_markup,
)
from reelmill.sites import SITES
from reelmill.sources.tables import ensure_min_partitions, read_table, write_table
from reelmill.sources.workspace import resolve_output_folder

ARTICLE_FIELDS: Specification = {
    "title": Field("h1", LEAD, default=""),
    "labels": Field("nav a", LEAD, many=True),
    "paragraphs": Field("article p", LEAD, many=True, limit=10),
    "lang": Field("html", "@lang"),
}


def parse_site_a_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract cleaned records from site A's pages, which have an info box and grouped credits."""
    return _parse_site_records(spark, data_dir, "site_a")


def parse_site_b_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract cleaned records from site B's pages, which have a rating and a metadata list."""
    return _parse_site_records(spark, data_dir, "site_b")


def parse_site_c_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract cleaned records from site C's pages, whose fields are labelled lines in a single block."""
    return _parse_site_records(spark, data_dir, "site_c")


def parse_site_d_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract cleaned records from site D's pages, which have credits but no ratings."""
    return _parse_site_records(spark, data_dir, "site_d")


def extract_fields_by_spec(
    spark: SparkSession,
    data_dir: str,
    specification: Specification = ARTICLE_FIELDS,
    required: str = "title",
) -> DataFrame:
    """Extract records from arbitrary web pages using a field specification.

    A record is `accepted` if the text field named by `required` is not empty.
    """
    pages = strip_non_content_markup(
        ensure_min_partitions(read_table(spark, data_dir, "pages"))
    )
    accepted_expr = f"coalesce({identifier(required)} != '', false) AS accepted"
    return extract_fields(pages, specification).selectExpr(
        "page_id", *map(identifier, specification), accepted_expr
    )


def quarantine_detail_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine detail pages that produce no record.

    The full pages are written to `quarantined_pages` with their rejection `reason`, so that they can be replayed.
    """
    pages = _read_detail_pages(spark, data_dir)
    validated = detail_pages.with_rejection_reason(
        detail_pages.with_record_fields(pages, ["title"])
    )
    rejected = (
        validated.filter("reason IS NOT NULL")
        .select(*pages.columns, "reason")
        .distinct()
    )
    quarantined = write_table(
        rejected, resolve_output_folder(spark, output), "quarantined_pages"
    )
    return quarantined.select("page_id", "run_id", "source", "url", "reason")


def selector_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect site redesigns from sharp drops in a field's monthly fill rate."""
    return detail_pages.fill_rates(_read_detail_pages(spark, data_dir))


def reparse_page_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the catalogue from all stored pages and write it to `reparsed_movies`, partitioned by source."""
    records = detail_pages.get_latest_per_url(
        detail_pages.extract_page_records(_read_detail_pages(spark, data_dir))
    )
    return write_table(
        records,
        resolve_output_folder(spark, output),
        "reparsed_movies",
        partition_by=["source"],
    )


def _read_detail_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(read_table(spark, data_dir, "detail_pages"))


def _parse_site_records(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    fields = list(SITES[source].fields)
    records = detail_pages.extract_page_records(
        _read_detail_pages(spark, data_dir), fields, {source: SITES[source]}
    )
    return records.select("page_id", "url", *fields).distinct()

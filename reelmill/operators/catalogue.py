"""Catalogue-wide queries: latest movies, typed fields, completeness, ratings and search."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from reelmill.functions import fields
from reelmill.functions.expressions import named, quoted, with_columns
from reelmill.operators.grouping import get_max_row_per_key
from reelmill.operators.ordering import (
    top_n_per_group,
    top_n_rows,
    with_group_row_number,
)
from reelmill.operators.snapshots import NOT_AVAILABLE
from reelmill.schema import LIST_FIELDS, RECORD_FIELDS

BY_RECENCY = ("crawl_time", "record_id")
BY_SCORE = ("score DESC", "record_id")


def current_movies(movies: DataFrame, *columns: str) -> DataFrame:
    """Return `url`, `record_id` and the given columns of the most recently crawled record for each URL."""
    output_columns = list(dict.fromkeys(["url", "record_id", *columns]))
    movies_with_url = movies.filter("url IS NOT NULL").select(
        *dict.fromkeys([*output_columns, *BY_RECENCY])
    )
    return get_max_row_per_key(movies_with_url, ["url"], BY_RECENCY).select(
        *output_columns
    )


def parse_typed_fields(movies: DataFrame) -> DataFrame:
    """Parse each record's rating, year, release date, duration and crawl time into typed columns."""
    return movies.select(
        "record_id",
        *named(
            rating_value=fields.numeric_rating(),
            release_year=fields.release_year(),
            released_on=fields.release_day(),
            duration_min=fields.duration_minutes(),
            crawled_at=fields.crawl_timestamp(),
        ),
    )


def profile_completeness(movies: DataFrame) -> DataFrame:
    """Count `absent` (null), `blank` ('' or []) and `filled` values per source and field."""
    count_structs = ", ".join(
        f"struct('{field}' AS field, count_if({field} IS NULL) AS absent, count_if({_is_blank(field)}) AS blank)"
        for field in RECORD_FIELDS
        if field != "source"
    )
    return (
        movies.groupBy(*named(source=fields.source_or_unknown()))
        .agg(*named(records="count(*)", tallies=f"array({count_structs})"))
        .selectExpr("source", "records", "inline(tallies)")
        .selectExpr(
            "*",
            "records - absent - blank AS filled",
            "(records - absent - blank) / records AS filled_share",
        )
        .drop("records")
    )


def rating_summary(movies: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute record counts and rating statistics. Non-numeric ratings are excluded and counted in `bad_ratings`."""
    return (
        with_columns(movies, value=fields.numeric_rating())
        .groupBy(*by)
        .agg(
            *named(
                records="count(*)",
                rated="count(value)",
                bad_ratings="count_if(rating != '' AND value IS NULL)",
                avg_rating="avg(value)",
                max_rating="max(value)",
                min_rating="min(value)",
            )
        )
    )


def preview_records(movies: DataFrame, n: int) -> DataFrame:
    """Return the title and rating of the first `n` records per snapshot, filling nulls with `N/A`."""
    first_records = top_n_per_group(
        movies.select("snapshot_id", "record_id", "title", "rating"),
        ["snapshot_id"],
        ["record_id"],
        n,
    )
    return first_records.select("snapshot_id", "place", "title", "rating").fillna(
        NOT_AVAILABLE
    )


def filter_by_genre(movies: DataFrame, genre: str, strict: bool = False) -> DataFrame:
    """Return the records whose `genres` contain an exact match for `genre`, with their `score`."""
    matching = movies.filter(f"array_contains(genres, {quoted(genre)})")
    score_expr = f"{fields.rating_score(strict=strict)} AS score"
    return matching.selectExpr(
        "record_id", "title", "rating", "year", "genres", score_expr
    )


def top_rated_in_genre(movies: DataFrame, genre: str, n: int) -> DataFrame:
    """Return the `n` highest-rated records in a genre, with their rank as `place`."""
    return top_n_rows(filter_by_genre(movies, genre), BY_SCORE, n)


def top_rated_per_genre(movies: DataFrame, n: int) -> DataFrame:
    """Return the `n` highest-rated movies per genre, using the latest record for each URL."""
    exploded = _explode_genres(
        current_movies(movies, "title", "rating", "genres"), "url"
    )
    return top_n_per_group(exploded, ["genre"], BY_SCORE, n).select(
        "genre", "place", "record_id", "url", "title", "score"
    )


def rank_per_genre(movies: DataFrame) -> DataFrame:
    """Rank every record by rating within each of its genres, returning the rank as `place`."""
    ranked = with_group_row_number(
        _explode_genres(movies), ["genre"], BY_SCORE, "place"
    )
    return ranked.select("genre", "place", "record_id", "title", "score")


def _explode_genres(movies: DataFrame, *columns: str) -> DataFrame:
    scored = movies.selectExpr(
        "record_id", "title", *columns, "genres", f"{fields.rating_score()} AS score"
    )
    return (
        scored.selectExpr("*", "explode(array_distinct(genres)) AS genre")
        .filter("genre IS NOT NULL")
        .drop("genres")
    )


def _is_blank(field: str) -> str:
    return f"array_size({field}) = 0" if field in LIST_FIELDS else f"{field} = ''"

"""Entity resolution for films across sites. A film is identified by its name and release year."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from reelmill.functions.expressions import (
    named,
    collect_sorted_list,
    with_columns,
    with_expensive_column,
)
from reelmill.functions.fields import film_name, numeric_rating, release_year
from reelmill.functions.text import distinct_items
from reelmill.operators.catalogue import current_movies
from reelmill.operators.components import component_roots
from reelmill.operators.grouping import get_max_row_per_key
from reelmill.operators.skew import with_group_aggregates
from reelmill.sources.workspace import materialize

FILM_KEY = ("name", "release_year")
FILM_KEY_SOURCE_FIELDS = ("title", "year", "release_date")

_MERGED_LIST_FIELDS = ("genres", "directors", "countries")


def with_film_key(movies: DataFrame) -> DataFrame:
    """Add the `name` and `release_year` key columns and drop rows missing either."""
    key_columns = named(
        film=f"struct({film_name()} AS name, {release_year()} AS release_year)"
    )
    keyed = with_expensive_column(movies, "film", *key_columns).select(
        *movies.columns, "film.*"
    )
    return keyed.filter("name != '' AND release_year IS NOT NULL")


def merge_films(movies: DataFrame) -> DataFrame:
    """Merge the latest movies into one record per film, with unioned lists, longest summary and mean rating.

    Lists are exploded before aggregation, so a film's aggregation state is bounded by its result,
    however many URLs it has.
    """
    films = with_film_key(
        current_movies(
            movies, *FILM_KEY_SOURCE_FIELDS, *_MERGED_LIST_FIELDS, "summary", "rating"
        )
    )
    films = with_columns(
        films, **{field: distinct_items(field) for field in _MERGED_LIST_FIELDS}
    )
    items = films.selectExpr(
        "*",
        f"posexplode_outer(arrays_zip({', '.join(_MERGED_LIST_FIELDS)})) AS (position, item)",
    )
    is_first = "coalesce(position, 0) = 0"
    items = items.selectExpr(
        *FILM_KEY,
        "item.*",
        f"{is_first} AS first",
        f"IF({is_first} AND summary != '', struct(-length(summary), record_id, summary AS text), NULL) AS summary",
        f"IF({is_first}, {numeric_rating()}, NULL) AS rating",
    )
    list_aggs = {
        field: f"sort_array(collect_set({field}))" for field in _MERGED_LIST_FIELDS
    }
    return items.groupBy(*FILM_KEY).agg(
        *named(
            urls="count_if(first)",
            **list_aggs,
            summary="min(summary).text",
            avg_rating="avg(rating)",
        )
    )


def site_agreement(movies: DataFrame) -> DataFrame:
    """Compute shared `films`, mean `genre_overlap` (Jaccard) and mean `rating_gap` for each pair of sources.

    Each source is first deduplicated to one record per film, as it may list a film under several URLs.
    """
    films = with_film_key(
        current_movies(movies, *FILM_KEY_SOURCE_FIELDS, "source", "genres", "rating")
    ).filter("source IS NOT NULL")
    films = films.select(
        *FILM_KEY,
        "source",
        "record_id",
        *named(genres=distinct_items("genres"), rating=numeric_rating()),
    )
    sources_by_film = (
        get_max_row_per_key(films, [*FILM_KEY, "source"], ["record_id"])
        .groupBy(*FILM_KEY)
        .agg(*named(views=collect_sorted_list("struct(source, genres, rating)")))
    )
    pairs = sources_by_film.selectExpr(
        "views", "posexplode_outer(views) AS (position, a)"
    ).selectExpr("a", "explode(slice(views, position + 2, size(views))) AS b")
    jaccard_expr = "size(array_intersect(a.genres, b.genres)) / size(array_union(a.genres, b.genres))"
    return pairs.groupBy(*named(source_a="a.source", source_b="b.source")).agg(
        *named(
            films="count(*)",
            genre_overlap=f"avg(IF(size(a.genres) > 0 AND size(b.genres) > 0, {jaccard_expr}, NULL))",
            rating_gap="avg(abs(a.rating - b.rating))",
        )
    )


def resolve_film_entities(movies: DataFrame) -> DataFrame:
    """Group the latest movies into connected components by shared title or alternative title within a year."""
    titles = f"array_append(split(coalesce(english_title, ''), '/'), {film_name()})"
    names = distinct_items(
        f"transform({titles}, t -> translate(trim(t), '{ascii_uppercase}', '{ascii_lowercase}'))"
    )
    latest = current_movies(movies, *FILM_KEY_SOURCE_FIELDS, "english_title")
    latest = materialize(
        latest.select("url", *named(names=names, release_year=release_year()))
    )
    aliases = latest.filter("release_year IS NOT NULL").selectExpr(
        "url", "explode(names) AS name", "release_year"
    )
    # Linking each movie to the minimum URL per film key gives the same components as linking every pair.
    edges = with_group_aggregates(
        aliases, FILM_KEY, ["url"], least="min(url)"
    ).selectExpr("url AS a", "least AS b")
    roots = component_roots(edges).toDF("url", "root")
    members = materialize(
        latest.join(roots, "url", "left").selectExpr(
            "url", "coalesce(root, url) AS group_url"
        )
    )
    members_with_size = with_group_aggregates(
        members, ["group_url"], ["url"], group_size="count(*)"
    )
    return members_with_size.select("url", "group_url", "group_size")

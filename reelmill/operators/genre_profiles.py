"""Genre statistics by year, site, country and crawl month. A genre counts once per movie, and '' is ignored."""

from pyspark.sql import DataFrame

from reelmill.functions.expressions import named, with_columns
from reelmill.functions.fields import (
    crawl_month,
    numeric_rating,
    release_year,
    source_or_unknown,
)
from reelmill.functions.text import distinct_items
from reelmill.operators.catalogue import current_movies
from reelmill.operators.ordering import agg_following, agg_preceding, with_running
from reelmill.sources.workspace import materialize


def _explode_with_total(array_expr: str) -> str:
    """Return SQL that explodes the distinct items, plus one '' row per movie for computing totals."""
    return f"explode(array_append({distinct_items(array_expr)}, ''))"


def yearly_shares(movies: DataFrame) -> DataFrame:
    """Compute each genre's share of the latest movie records per release year, and its prior-year share."""
    dated = current_movies(movies, "year", "release_date", "genres").selectExpr(
        f"{release_year()} AS year", "genres"
    )
    counts = (
        dated.selectExpr("year", f"{_explode_with_total('genres')} AS genre")
        .groupBy("year", "genre")
        .count()
    )
    year_over_year = (
        counts.selectExpr(
            "genre",
            "stack(2, year, count, 0L, year + 1, 0L, count) AS (release_year, n, previous)",
        )
        .filter("release_year IS NOT NULL")
        .groupBy("release_year", "genre")
        .agg(*named(n="sum(n)", previous="sum(previous)"))
    )
    shares = year_over_year.selectExpr(
        "release_year",
        "genre",
        "n",
        "try_divide(n, max(n) OVER (PARTITION BY release_year)) AS share",
        "try_divide(previous, max(previous) OVER (PARTITION BY release_year)) AS previous_share",
    )
    return shares.filter("genre != '' AND n > 0")


def compute_rating_stats(movies: DataFrame) -> DataFrame:
    """Summarise the latest ratings per source and genre. The median is exact, computed from a histogram."""
    ratings = current_movies(movies, "source", "genres", "rating").select(
        "genres", *named(source=source_or_unknown(), rating=numeric_rating())
    )
    histogram = (
        ratings.selectExpr(
            "source", f"explode({distinct_items('genres')}) AS genre", "rating"
        )
        .groupBy("source", "genre", "rating")
        .agg(*named(movies="count(*)", rated="count(rating)"))
    )
    cumulative_counts = with_running(
        materialize(histogram),
        ["source", "genre"],
        ["rating"],
        lower=agg_preceding("sum", "rated"),
        higher=agg_following("sum", "rated"),
    )
    return cumulative_counts.groupBy("source", "genre").agg(
        *named(
            n="sum(movies)",
            rated="sum(rated)",
            avg_rating="try_divide(sum(rating * rated), sum(rated))",
            min_rating="min(rating)",
            max_rating="max(rating)",
            median_rating="avg(rating) FILTER (WHERE abs(lower - higher) <= rated)",
        )
    )


def count_movies_by_country_and_genre(movies: DataFrame) -> DataFrame:
    """Count the latest movie records by country and genre. Subtotals, keyed by '', count each movie once."""
    ratings = with_columns(
        current_movies(movies, "countries", "genres", "rating"), rating=numeric_rating()
    )
    empty_total = movies.sparkSession.sql(
        "SELECT '' AS country, '' AS genre, double(NULL) AS rating, 0L AS movies"
    )
    totals = (
        ratings.selectExpr(
            f"{_explode_with_total('countries')} AS country", "genres", "rating"
        )
        .selectExpr(
            "country",
            f"{_explode_with_total('genres')} AS genre",
            "rating",
            "1L AS movies",
        )
        .unionByName(empty_total)
        .groupBy("country", "genre")
        .agg(*named(n="sum(movies)", avg_rating="avg(rating)"))
    )
    level_expr = "IF(country = '', IF(genre = '', 'all', 'genre'), IF(genre = '', 'country', 'cell')) AS level"
    return totals.selectExpr(level_expr, "*")


def compute_monthly_drift(movies: DataFrame) -> DataFrame:
    """Compute the total variation distance between a source's genre distributions in successive crawl months."""
    dated = movies.select(
        "genres", *named(source=source_or_unknown(), month=crawl_month())
    )
    mentions = dated.selectExpr(
        "source", "month", f"explode({distinct_items('genres')}) AS genre"
    )
    counts = materialize(mentions.groupBy("source", "month", "genre").count()).filter(
        "month IS NOT NULL"
    )
    month_window = "OVER (PARTITION BY source ORDER BY month)"
    monthly_totals = (
        counts.groupBy("source", "month")
        .agg(*named(mentions="sum(count)"))
        .selectExpr("*", f"lead(month) {month_window} AS next_month")
    )
    # Emit each share twice: for its own month, and as the previous share for the next month.
    stack_expr = """stack(2,
        month, count, count / mentions, 0D,
        next_month, 0L, 0D, count / mentions) AS (month, n, now, earlier)"""
    month_over_month = (
        counts.join(monthly_totals, ["source", "month"])
        .selectExpr("source", "genre", stack_expr)
        .filter("month IS NOT NULL")
        .groupBy("source", "month", "genre")
        .agg(*named(n="sum(n)", now="sum(now)", earlier="sum(earlier)"))
    )
    return month_over_month.groupBy("source", "month").agg(
        *named(
            mentions="sum(n)",
            distance="IF(any(earlier > 0), least(sum(abs(now - earlier)) / 2, 1), NULL)",
            new_genres="IF(any(earlier > 0), count_if(earlier = 0), NULL)",
        )
    )

"""Actor and director profiles and co-star counts. People are identified by name alone."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import mode

from reelmill.functions.expressions import named
from reelmill.functions.fields import film_name, numeric_rating, release_year
from reelmill.functions.text import distinct_items
from reelmill.operators.catalogue import current_movies
from reelmill.operators.skew import HotKeys
from reelmill.sources.workspace import materialize


def build_person_profiles(movies: DataFrame) -> DataFrame:
    """Aggregate the latest movies by `role` and `person`: count, active years, top genre and average rating."""
    latest = current_movies(
        movies, "actors", "directors", "genres", "year", "release_date", "rating"
    )
    attributes = latest.select(
        *named(
            credits=f"map('director', {distinct_items('directors')}, 'actor', {distinct_items('actors')})",
            genres=distinct_items("genres"),
            year=release_year(),
            rating=numeric_rating(),
        )
    )
    credit_genres = (
        attributes.selectExpr("*", "explode_outer(credits) AS (role, people)")
        .selectExpr("*", "explode(people) AS person")
        .selectExpr("*", "posexplode_outer(genres) AS (position, genre)")
    )
    # Each credit has one row per genre, or a single row with a null position if the movie has no genres.
    once_per_movie = "FILTER (WHERE coalesce(position, 0) = 0)"
    return credit_genres.groupBy("role", "person").agg(
        *named(
            n=f"count(*) {once_per_movie}",
            first_year="min(year)",
            last_year="max(year)",
        ),
        # A deterministic mode breaks ties by choosing the genre that sorts first.
        mode("genre", deterministic=True).alias("main_genre"),
        *named(avg_rating=f"avg(rating) {once_per_movie}"),
    )


def find_frequent_costars(movies: DataFrame, min_films: int) -> DataFrame:
    """Return the actor pairs who appear together under at least `min_films` distinct film names.

    Casts are deduplicated across recrawls before pairing, so the cost scales with cast size rather
    than the popularity of a film or actor. Each actor is shuffled once with the list of `later` cast
    members, which is exploded into pairs in the task that counts them.
    """
    casts = movies.filter("size(actors) > 1").select(
        *named(name=film_name(), members=distinct_items("actors"))
    )
    partners = (
        materialize(casts.distinct().filter("name != ''"))
        .selectExpr("*", "posexplode_outer(members) AS (position, actor_a)")
        .filter("position + 1 < size(members)")
        .selectExpr(
            "name", "actor_a", "slice(members, position + 2, size(members)) AS later"
        )
    )
    hot_keys = HotKeys.of(_explode_actor_pairs(partners), ["actor_a"])
    return hot_keys.apply_apart(partners, _count_films_per_pair).filter(
        f"films >= {min_films:d}"
    )


def _explode_actor_pairs(partners: DataFrame) -> DataFrame:
    return partners.selectExpr("name", "actor_a", "explode(later) AS actor_b")


def _count_films_per_pair(partners: DataFrame, stars: HotKeys) -> DataFrame:
    """Count distinct film names per pair, partitioned by `actor_a`. Hot keys (`stars`) are spread over all tasks."""
    if stars:
        return (
            _explode_actor_pairs(partners)
            .groupBy("actor_a", "actor_b")
            .agg(*named(films="count(DISTINCT name)"))
        )
    # Ranking the names needs one sort, whereas a distinct count would keep four hash tables in the same task.
    window = "OVER (PARTITION BY actor_a, actor_b ORDER BY name)"
    return (
        _explode_actor_pairs(partners.repartition("actor_a"))
        .select(
            "*",
            *named(
                films=f"bigint(dense_rank() {window})", next_name=f"lead(name) {window}"
            ),
        )
        .filter("next_name IS NULL")
        .select("actor_a", "actor_b", "films")
    )


def get_distinct_casts(movies: DataFrame) -> DataFrame:
    """Return the distinct sets of actors (`members`) across all records."""
    return (
        movies.filter("size(actors) > 0")
        .select(*named(members=distinct_items("actors")))
        .distinct()
    )

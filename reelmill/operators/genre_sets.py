"""Genre co-occurrence and frequent itemsets. Movies are pre-aggregated so each genre set is processed once."""

from functools import reduce

from pyspark.sql import DataFrame

from reelmill.functions.expressions import named, collect_sorted_list
from reelmill.functions.text import distinct_items
from reelmill.operators.skew import join_skewed
from reelmill.sources.workspace import materialize


def aggregate_genre_sets(movies: DataFrame, weight: str = "1") -> DataFrame:
    """Sum `weight` into `movies` for each sorted set of `genres`, including the empty set."""
    return movies.groupBy(*named(genres=distinct_items("genres"))).agg(
        *named(movies=f"sum({weight})")
    )


def count_genre_pairs(genre_sets: DataFrame) -> DataFrame:
    """Count movies as `n` for each pair with `genre_a` <= `genre_b`. A self-pair holds that genre's total."""
    return (
        genre_sets.selectExpr("*", "posexplode(genres) AS (position, genre_a)")
        .selectExpr(
            "movies",
            "genre_a",
            "explode(slice(genres, position + 1, size(genres))) AS genre_b",
        )
        .groupBy("genre_a", "genre_b")
        .agg(*named(n="sum(movies)"))
    )


def compute_pair_affinities(genre_sets: DataFrame, min_count: int) -> DataFrame:
    """Compute confidence, lift and Jaccard similarity, in both directions, for pairs in at least `min_count` movies."""
    genre_sets = materialize(genre_sets)
    frequent = count_genre_pairs(genre_sets).filter(f"n >= {min_count:d}")
    symmetric_pairs = frequent.selectExpr(
        "stack(2, genre_a, genre_b, genre_b, genre_a) AS (genre_a, genre_b)", "n"
    )
    # A genre's total is the maximum of its row and of its column in the co-occurrence matrix.
    pairs_with_totals = symmetric_pairs.selectExpr(
        "*",
        "max(n) OVER (PARTITION BY genre_a) AS a",
        "max(n) OVER (PARTITION BY genre_b) AS b",
    )
    return (
        pairs_with_totals.filter("genre_a != genre_b")
        .withColumn("movies", genre_sets.selectExpr("sum(movies)").scalar())
        .selectExpr(
            "genre_a",
            "genre_b",
            "n AS together",
            "n / a AS confidence",
            "double(n) * movies / (double(a) * b) AS lift",
            "n / (a + b - n) AS jaccard",
        )
    )


def find_frequent_itemsets(
    genre_sets: DataFrame, max_size: int, min_movies: int, support_divisor: int
) -> DataFrame:
    """Find itemsets of up to `max_size` genres with count >= `min_movies` and support >= 1 / `support_divisor`.

    The search is level-wise, as in Apriori. Each genre set is stored as frequent prefixes, each
    with the later genres that extend it to another frequent itemset. Only those generate candidates,
    so a list of sixty rare genres never expands into half a million subsets.
    """
    if max_size < 1:
        raise ValueError("max_size must be at least 1")
    genre_sets = materialize(
        genre_sets.selectExpr("*", "monotonically_increasing_id() AS owner")
    )
    total = genre_sets.selectExpr("coalesce(sum(movies), 0)").first()[0]
    min_count = max(min_movies, -(-total // support_divisor))
    prefixes = genre_sets.selectExpr(
        "owner", "movies", "slice(genres, 1, 0) AS prefix", "genres AS extensions"
    )
    levels = []
    for size in range(1, max_size + 1):
        candidates = prefixes.selectExpr(
            "owner", "movies", "prefix", "explode(extensions) AS genre"
        )
        counts = candidates.groupBy("prefix", "genre").agg(*named(n="sum(movies)"))
        levels.append(materialize(counts.filter(f"n >= {min_count}")))
        if size == max_size or levels[-1].isEmpty():
            break
        frequent_candidates = join_skewed(
            candidates, levels[-1], ["prefix", "genre"], ["owner"], "left_semi"
        )
        prefixes = materialize(_extend_prefixes(frequent_candidates))
    return reduce(DataFrame.unionByName, levels).selectExpr(
        "array_append(prefix, genre) AS genres",
        "size(prefix) + 1 AS set_size",
        "n",
        f"n / {total} AS support",
    )


def _extend_prefixes(frequent_candidates: DataFrame) -> DataFrame:
    """Append each frequent genre to its prefix, using the frequent genres after it as the new extensions."""
    return (
        frequent_candidates.groupBy("owner", "movies", "prefix")
        .agg(*named(survivors=collect_sorted_list("genre")))
        .selectExpr(
            "*",
            "posexplode(slice(survivors, 1, size(survivors) - 1)) AS (position, genre)",
        )
        .selectExpr(
            "owner",
            "movies",
            "array_append(prefix, genre) AS prefix",
            "slice(survivors, position + 2, size(survivors)) AS extensions",
        )
    )

"""Cluster movies into segments by running k-means on their genre sets.

Centroids are initialized at the most frequent genres and computed as ratios of integer counts. Unlike
random initialization, this gives the same segments regardless of partitioning. Centroids have one
dimension per genre, and the number of genres is bounded.
"""

import json

import numpy as np
from pyspark.sql import DataFrame

from reelmill.functions.expressions import array_literal, named, quoted, with_columns
from reelmill.functions.text import distinct_items
from reelmill.operators.skew import join_skewed
from reelmill.sources.workspace import materialize


def segment_movies(movies_df: DataFrame, num_segments: int) -> DataFrame:
    """Return `url`, `segment` and squared `distance` to the centroid for each movie with at least one genre.

    All genres are used. Iteration stops when the total squared distance no longer decreases.
    """
    movies_df = materialize(
        movies_df.selectExpr("url", f"{distinct_items('genres')} AS genres")
    ).filter("size(genres) > 0")
    genre_sets_df = materialize(movies_df.groupBy("genres").count())
    genres = [
        row.genre
        for row in _count_genres(genre_sets_df)
        .orderBy(["count", "genre"], ascending=[False, True])
        .collect()
    ]
    genre_indices = f"transform(genres, genre -> int(array_position({array_literal(genres)}, genre)) - 1)"
    genre_sets_df = materialize(with_columns(genre_sets_df, axes=genre_indices))
    centroids = np.eye(num_segments, len(genres))
    best_score = -1.0
    while True:
        sums, sizes = _segment_sums(centroids, genre_sets_df)
        means = sums / np.maximum(sizes, 1)[:, None]
        # The within-cluster sum of squares equals a constant minus this score.
        if (score := (means * sums).sum()) <= best_score:
            break
        centroids = (
            means
            if sizes.all()
            else _reseed_empty_centroids(means, sizes, genre_sets_df)
        )
        best_score = score
    assigned_df = materialize(
        genre_sets_df.selectExpr(
            "genres", "count", f"{_nearest_centroid(centroids)}.number AS segment"
        )
    )
    return join_skewed(
        movies_df, _with_distance(assigned_df), ["genres"], ["url"]
    ).select("url", "segment", "distance")


def _count_genres(genre_sets_df: DataFrame, *group_cols: str) -> DataFrame:
    return (
        genre_sets_df.selectExpr("*", "explode(genres) AS genre")
        .groupBy(*group_cols, "genre")
        .agg(*named(count="sum(count)"))
    )


def _nearest_centroid(centroids: np.ndarray) -> str:
    """Build SQL for the nearest centroid's squared `distance` and index (`number`), given multi-hot indices `axes`."""
    centroids_json = json.dumps(
        [
            {"norm": float(centroid @ centroid), "at": centroid.tolist()}
            for centroid in centroids
        ]
    )
    distance = "centre.norm + aggregate(axes, 0D, (total, axis) -> total + 1 - 2 * centre.at[axis]) AS distance"
    centroids_expr = f"from_json({quoted(centroids_json)}, 'ARRAY<STRUCT<norm: DOUBLE, at: ARRAY<DOUBLE>>>')"
    return f"array_min(transform({centroids_expr}, (centre, number) -> struct({distance}, number AS number)))"


def _segment_sums(
    centroids: np.ndarray, genre_sets_df: DataFrame
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's vector sum and movie count. The count is aggregated under the sentinel axis -1."""
    assigned_df = genre_sets_df.selectExpr(
        f"{_nearest_centroid(centroids)}.number AS segment", "*"
    )
    exploded_df = assigned_df.selectExpr(
        "segment", "explode(array_append(axes, -1)) AS axis", "count"
    )
    sums = np.zeros((len(centroids), centroids.shape[1] + 1))
    for segment, axis, count in (
        exploded_df.groupBy("segment", "axis").sum("count").collect()
    ):
        sums[segment, axis] = count
    return sums[:, :-1], sums[:, -1]


def _reseed_empty_centroids(
    means: np.ndarray, sizes: np.ndarray, genre_sets_df: DataFrame
) -> np.ndarray:
    """Reseed empty segments at the genre set with the largest count-weighted squared distance to its centroid."""
    scored_df = genre_sets_df.selectExpr(
        f"count * {_nearest_centroid(means[sizes > 0])}.distance AS loss", "axes"
    )
    max_loss_indices = scored_df.selectExpr("max(struct(loss, axes)).axes").first()[0]
    centroids = means.copy()
    centroids[np.ix_(sizes == 0, max_loss_indices or [])] = 1
    return centroids


def _with_distance(genre_sets_df: DataFrame) -> DataFrame:
    """Compute each genre set's squared distance to its segment mean.

    Uses |x - m|^2 = |m|^2 + sum(1 - 2 m) over the set's genres. Decimal sums do not depend on row order.
    """
    counts_df = _count_genres(
        with_columns(genre_sets_df, genres="array_append(genres, '')"), "segment"
    )
    means_df = (
        counts_df.selectExpr(
            "segment", "genre", "count / max(count) OVER (PARTITION BY segment) AS mean"
        )
        .filter("genre != ''")
        .selectExpr(
            "*",
            "sum(CAST(mean * mean AS DECIMAL(28, 18))) OVER (PARTITION BY segment) AS norm",
        )
    )
    joined_df = join_skewed(
        genre_sets_df.selectExpr("*", "explode(genres) AS genre"),
        means_df,
        ["segment", "genre"],
        ["genres"],
    )
    distance = "greatest(double(max(norm)) + double(sum(CAST(1 - 2 * mean AS DECIMAL(18, 15)))), 0D)"
    return joined_df.groupBy("genres", "segment").agg(*named(distance=distance))

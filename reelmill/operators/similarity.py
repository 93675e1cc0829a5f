"""Exact top-k movie similarity search that avoids comparing all pairs of movies with a frequent cast or crew.

A movie is a set of features (its people and genres), and similarity is the Jaccard index of two sets.
Among duplicates (movies with the same source and features), only the first few URLs can be another
movie's nearest neighbour. The rest take those as their neighbours and are excluded from the search.

People are encoded as numeric ids, one per name and source. A person with a single movie is never
shared, and only counts towards that movie's `width`, its number of features.

Candidate pairs share a source and two people, so each pair of a movie's people is a blocking key.
Small blocks generate all pairs. Large blocks use the cheaper of two strategies. The first compares all
pairs using tiled matrix multiplication, with each task emitting only the top matches per movie.
The second splits the block. With S as the block's features:

* A neighbour that shares exactly S with a movie can only be in its top k if it is among the block's
  `leaders`, the few members with the fewest features. Each member is therefore compared only with those.
* A neighbour that shares more is found by splitting the block on one more feature, repeating for as
  long as splitting is cheaper.
* Features are added in sorted order. Those common to all members are added in one step. A block whose
  members all have an earlier feature is pruned, since that feature's block covers it.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from reelmill.functions.expressions import named, collect_sorted_list, with_columns
from reelmill.functions.text import distinct_items, non_null_items
from reelmill.operators.catalogue import current_movies
from reelmill.operators.ordering import top_n_per_group
from reelmill.operators.skew import HotKeys, join_skewed, with_group_aggregates
from reelmill.session import get_shuffle_partitions
from reelmill.sources.workspace import (
    materialize,
    materialize_preserving_partitioning,
    passing_steps,
    materialize_to_parquet,
)

# Blocks up to this size are never split. Splitting also stops once at most `MAX_FINAL_PAIRS` pairs remain.
SMALL_BLOCK_SIZE = 32
MAX_FINAL_PAIRS = 500_000
# Number of members on each side of a tile. Shuffling a row costs about as much as this many comparisons.
TILE_SIZE = 512

# People sort before genres, so the first two features that a candidate pair shares are people.
_PERSON, _GENRE = "1", "2"
_DUPLICATE_PROFILE_KEY = ("source", "people", "genres")
_PERSON_KEY = ("person", "source")


def find_similar_movies(
    movies: DataFrame,
    k: int,
    small_block: int = SMALL_BLOCK_SIZE,
    last_pairs: int = MAX_FINAL_PAIRS,
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Return the top `k` matches (`similar_url`, `place`, `similarity`) for the latest record of each `url`."""
    # Profiles are wide, so preserve their partitioning and shuffle the other side of each join:
    # by URL for the duplicates, then by id.
    profiles = materialize_preserving_partitioning(_build_movie_profiles(movies))
    # Keep one extra candidate, because a movie is not its own neighbour.
    num_candidates = k + 1
    duplicates = materialize(_find_excess_duplicates(profiles, num_candidates))
    searchable = profiles.join(duplicates.hint("merge"), "url", "left_anti").filter(
        "record_id IS NOT NULL"
    )
    searchable = materialize_preserving_partitioning(_with_person_ids(searchable))
    with passing_steps(movies.sparkSession):
        candidates = _generate_candidate_pairs(
            searchable, num_candidates, small_block, last_pairs, tile_side
        )
    scored = _score_pairs(candidates, searchable)
    top_matches = top_n_per_group(
        scored, ["url"], ["similarity DESC", "similar_url"], k
    )
    return (
        duplicates.selectExpr(
            "url", f"posexplode(slice(urls, 1, {k})) AS (position, similar_url)"
        )
        .selectExpr("url", "position + 1 AS place", "similar_url", "1D AS similarity")
        .unionByName(top_matches)
    )


def _find_excess_duplicates(profiles: DataFrame, max_duplicates: int) -> DataFrame:
    """Return each `url` beyond the first `max_duplicates` with the same profile, along with those first `urls`.

    Only profiles whose hash occurs more than `max_duplicates` times are compared. Hash collisions only add
    comparisons and do not affect the result.
    """
    hashed = profiles.selectExpr(
        "url", f"xxhash64({', '.join(_DUPLICATE_PROFILE_KEY)}) AS digest"
    )
    frequent = with_group_aggregates(
        hashed, ["digest"], ["url"], copies="count(*)"
    ).filter(f"copies > {max_duplicates}")
    candidates = materialize(profiles.join(frequent.hint("merge"), "url", "left_semi"))
    retained = top_n_per_group(
        candidates, _DUPLICATE_PROFILE_KEY, ["url"], max_duplicates
    )
    retained_urls = retained.groupBy(*_DUPLICATE_PROFILE_KEY).agg(
        *named(urls=collect_sorted_list("url"))
    )
    duplicates = join_skewed(candidates, retained_urls, _DUPLICATE_PROFILE_KEY, ["url"])
    return duplicates.filter("url > array_max(urls)").select("url", "urls")


def _with_person_ids(profiles: DataFrame) -> DataFrame:
    """Replace `people` with the ids of those credited in multiple movies, keeping profiles with at least two."""
    credits = profiles.selectExpr("movie", "source", "explode(people) AS person")
    shared_credits = (
        HotKeys.of(credits, _PERSON_KEY)
        .apply_apart(credits, _assign_person_ids)
        .filter("movies > 1")
    )
    casts = _collect_sorted_list(shared_credits, ["movie"], "number", "people").filter(
        "size(people) >= 2"
    )
    attributes = profiles.selectExpr(
        "movie", "record_id", "url", "genres", "size(people) + size(genres) AS width"
    )
    return attributes.join(casts.hint("merge"), "movie")


def _assign_person_ids(credits: DataFrame, stars: HotKeys) -> DataFrame:
    """Add each person's movie count (`movies`) and unique id (`number`). Only hot keys (`stars`) get negative ids."""
    if stars:
        # There is at most one hot key per shuffle partition, so broadcast their small table to avoid shuffling credits.
        people = credits.groupBy(*_PERSON_KEY).agg(*named(movies="count(*)"))
        people = materialize(
            with_columns(people, number="-1 - monotonically_increasing_id()")
        )
        return credits.join(broadcast(people), list(_PERSON_KEY))
    # Before the shuffle, credits are read from a checkpoint in a fixed order, so a retried task assigns the same ids.
    with_ids = with_columns(credits, number="monotonically_increasing_id()")
    window = f"OVER (PARTITION BY {', '.join(_PERSON_KEY)})"
    return with_columns(
        with_ids, movies=f"count(*) {window}", number=f"min(number) {window}"
    )


def _generate_candidate_pairs(
    profiles: DataFrame,
    num_candidates: int,
    small_block: int,
    last_pairs: int,
    tile_side: int,
) -> DataFrame:
    """Return (`movie`, `other`) pairs that include all top matches. A `mutual` pair also represents its reverse."""
    block_key = ["first", "second"]
    members = materialize_preserving_partitioning(
        _drop_singleton_blocks(_block_by_person_pairs(profiles), block_key)
    )
    pair_dfs = []
    while (
        _count_pairs(large_blocks := members.filter(f"members > {small_block}"))
        > last_pairs
    ):
        if not pair_dfs:
            large_blocks = materialize(_expand_block_features(large_blocks, profiles))
        enriched = materialize(
            join_skewed(
                large_blocks,
                _summarize_blocks(large_blocks, num_candidates, tile_side),
                ["block"],
                ["movie"],
            )
        )
        pair_dfs.append(
            _generate_block_pairs(
                members.filter(f"members <= {small_block}"), block_key
            )
        )
        pair_dfs.append(
            _top_matches_per_tile(
                enriched.filter("NOT splits"), num_candidates - 1, tile_side
            )
        )
        pair_dfs.append(
            enriched.filter("splits").selectExpr("movie", "explode(leaders) AS other")
        )
        block_key = ["block"]
        members = materialize_to_parquet(
            _drop_singleton_blocks(
                _split_blocks_by_feature(enriched.filter("splits")), block_key
            )
        )
    pair_dfs.append(_generate_block_pairs(members, block_key))
    # The lists are much smaller than their exploded pairs, so AQE would coalesce them into a few large tasks.
    return materialize_preserving_partitioning(
        _deduplicate_pairs(
            reduce(DataFrame.unionByName, pair_dfs).filter("movie != other")
        )
    )


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    """Return one row per movie pair. Pairs found in both directions are `mutual`; others keep their direction."""
    directions = pairs.groupBy(
        *named(low="least(movie, other)", high="greatest(movie, other)")
    ).agg(*named(rising="bool_or(movie < other)", falling="bool_or(movie > other)"))
    return directions.select(
        *named(
            movie="IF(rising, low, high)",
            other="IF(rising, high, low)",
            mutual="rising AND falling",
        )
    )


def _count_pairs(members: DataFrame) -> float:
    return members.selectExpr("coalesce(sum(double(members)), 0)").first()[0]


def _build_movie_profiles(movies: DataFrame) -> DataFrame:
    people = distinct_items(
        f"concat({non_null_items('actors')}, {non_null_items('directors')})"
    )
    latest = current_movies(movies, "source", "actors", "directors", "genres")
    profiles = latest.select(
        "url",
        "source",
        "record_id",
        *named(people=people, genres=distinct_items("genres")),
    )
    profiles = profiles.filter("source IS NOT NULL AND size(people) >= 2")
    # Use a surrogate key: credits are grouped by `movie`, so a duplicate record id would merge two casts.
    return with_columns(profiles, movie="monotonically_increasing_id()")


def _block_by_person_pairs(profiles: DataFrame) -> DataFrame:
    """Assign movies to their initial blocks, each keyed by a pair of people (`first`, `second`)."""
    exploded = profiles.selectExpr(
        "movie", "people", "posexplode(people) AS (position, first)"
    )
    return exploded.selectExpr(
        "movie", "first", "explode(slice(people, position + 2, size(people))) AS second"
    )


def _drop_singleton_blocks(members: DataFrame, block_key: Sequence[str]) -> DataFrame:
    """Add the block size as `members` and drop blocks with only one member."""
    return with_group_aggregates(
        members, block_key, ["movie"], members="count(*)"
    ).filter("members > 1")


def _generate_block_pairs(members: DataFrame, block_key: Sequence[str]) -> DataFrame:
    """Generate all pairs per block, deduplicating blocks with the same members. The caller must bound block size."""
    return (
        _collect_sorted_list(members, block_key, "movie", "movies")
        .select("movies")
        .distinct()
        .selectExpr("movies", "explode(movies) AS movie")
        .selectExpr("movie", "explode(movies) AS other")
    )


def _collect_sorted_list(
    rows: DataFrame, group: Sequence[str], item_col: str, output_col: str
) -> DataFrame:
    """Collect each small group's items into a sorted list. Items must be unique within a group.

    A window reuses the existing sort order from a join or checkpoint, whereas an aggregate would add two sorts.
    """
    collected = with_columns(
        rows, items=f"collect_list({item_col}) OVER (PARTITION BY {', '.join(group)})"
    )
    return collected.filter(f"{item_col} = items[0]").selectExpr(
        *group, f"sort_array(items) AS {output_col}"
    )


def _expand_block_features(large_blocks: DataFrame, profiles: DataFrame) -> DataFrame:
    """Key large blocks by their features, adding each member's `shared` feature count and other features (`rest`)."""
    block_expr = f"sort_array(array('{_PERSON}' || first, '{_PERSON}' || second))"
    features = f"concat(transform(people, p -> '{_PERSON}' || p), transform(genres, g -> '{_GENRE}' || g))"
    return with_columns(
        large_blocks.join(profiles.hint("merge"), "movie"), block=block_expr
    ).selectExpr(
        "block",
        "movie",
        "url",
        "members",
        "width",
        "2 AS shared",
        f"array_except({features}, block) AS rest",
    )


def _summarize_blocks(
    large_blocks: DataFrame, num_leaders: int, tile_side: int
) -> DataFrame:
    """Return each block's `leaders`, additional `common` features and `splits` flag, pruning redundant blocks."""

    def cost_expr(size: str) -> str:
        return f"{size} * ({size} + {tile_side:d}D)"

    leaders = top_n_per_group(
        large_blocks.drop("rest"), ["block"], ["width", "url"], num_leaders
    )
    leaders = leaders.groupBy("block").agg(
        *named(leaders="collect_list(movie)", whole=cost_expr("max(members)"))
    )
    feature_counts = (
        large_blocks.selectExpr("*", "explode(rest) AS trait")
        .groupBy("block", "members", "trait")
        .count()
    )
    feature_stats = feature_counts.groupBy("block").agg(
        *named(
            common="collect_list(trait) FILTER (WHERE count = members)",
            parts=f"sum({cost_expr('count')}) FILTER (WHERE count < members AND trait > element_at(block, -1))",
        )
    )
    summaries = leaders.join(feature_stats, "block", "left").select(
        "block",
        "leaders",
        *named(common=non_null_items("common"), splits="coalesce(parts, 0) < whole"),
    )
    return materialize(
        summaries.filter("forall(common, trait -> trait > element_at(block, -1))")
    )


def _top_matches_per_tile(members: DataFrame, k: int, tile_side: int) -> DataFrame:
    """Return each movie's top `k` matches per tile. Blocks are hashed into buckets; each bucket pair is a tile."""
    num_buckets = f"greatest(ceil(members / {tile_side:d}), 2)"
    bucketed = members.selectExpr(
        "*",
        f"pmod(hash(movie), {num_buckets}) AS lot",
        f"explode(sequence(0, {num_buckets} - 1)) AS partner",
    )
    bucketed = bucketed.filter("lot != partner").select(
        *named(
            tile="struct(block, least(lot, partner), greatest(lot, partner))",
            member="struct(url, movie, width, shared, rest)",
        )
    )
    # Tiles are small but compute-heavy; a fixed partition count stops Spark from coalescing them into one task.
    tiles = bucketed.repartition(
        get_shuffle_partitions(members.sparkSession), "tile"
    ).groupBy("tile")

    def find_top_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _top_matches_in_tile(tile.values, k) for tile in batch["members"]
            )

    tile_members = tiles.agg(*named(members=collect_sorted_list("member"))).select(
        "members"
    )
    return tile_members.mapInArrow(find_top_matches, "movie BIGINT, other BIGINT")


def _top_matches_in_tile(members: pa.StructArray, k: int) -> pa.RecordBatch:
    """Return each member's top `k` matches within one tile.

    Members must be sorted by URL and have the same `shared` features in addition to their own `rest`.
    """
    movies = members.field("movie")
    set_sizes = members.field("width").to_numpy()
    extra_features = members.field("rest")
    lengths = extra_features.value_lengths().to_numpy()
    feature_ids = extra_features.flatten().dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(feature_ids)[feature_ids] > 1
    shared_ids, column_indices = np.unique(feature_ids[is_shared], return_inverse=True)
    feature_matrix = np.zeros((len(members), len(shared_ids)), np.float32)
    feature_matrix[
        np.arange(len(members)).repeat(lengths)[is_shared], column_indices
    ] = 1
    intersection = (feature_matrix @ feature_matrix.T).astype(np.int64) + members.field(
        "shared"
    )[0].as_py()
    similarity = intersection / (np.add.outer(set_sizes, set_sizes) - intersection)
    np.fill_diagonal(similarity, -1)
    top_indices = np.empty((min(k, len(members) - 1), len(members)), np.int64)
    for indices_at_rank in top_indices:
        similarity[
            np.arange(len(members)), similarity.argmax(axis=1, out=indices_at_rank)
        ] = -1
    row_indices = np.tile(np.arange(len(members)), len(top_indices))
    return pa.record_batch(
        {"movie": movies.take(row_indices), "other": movies.take(top_indices.ravel())}
    )


def _split_blocks_by_feature(members: DataFrame) -> DataFrame:
    sub_block_columns = named(
        block="array_append(block, trait)",
        shared="shared + size(common) + 1",
        rest="array_remove(rest, trait)",
    )
    return (
        with_columns(members, rest="array_except(rest, common)")
        .selectExpr("*", "explode_outer(rest) AS trait")
        .filter("trait > element_at(block, -1)")
        .select("movie", "url", "width", *sub_block_columns)
    )


def _score_pairs(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute the Jaccard similarity of each pair.

    Similarity is symmetric, so a mutual pair shuffles one profile and emits its score for both movies.
    """
    other_profiles = profiles.selectExpr(
        "movie AS other", "struct(url, record_id, width, people, genres) AS its"
    )
    # Hint a sort-merge join: Spark's size estimate ignores exploded rows, so it might broadcast the pairs.
    with_other = join_skewed(pairs, other_profiles.hint("merge"), ["other"], ["movie"])
    joined = HotKeys.of(pairs, ["movie"]).join(
        with_other, profiles.hint("merge"), ["other"]
    )
    overlaps = with_columns(
        joined,
        shared_people="size(array_intersect(people, its.people))",
        shared_genres="size(array_intersect(genres, its.genres))",
        listed="width + its.width",
    )
    scores = with_columns(
        overlaps.filter("record_id != its.record_id"),
        similarity="(shared_people + shared_genres) / (listed - shared_people - shared_genres)",
    )
    return scores.selectExpr(
        "*", "explode(IF(mutual, array(false, true), array(false))) AS reversed"
    ).selectExpr(
        "IF(reversed, its.url, url) AS url",
        "IF(reversed, url, its.url) AS similar_url",
        "similarity",
    )

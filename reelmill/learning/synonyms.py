"""Learn genre label synonyms from the data, without a dictionary.

Labels that differ only in case, width, padding or symbols share a spelling key. Beyond that, a label is
a synonym of a more frequent one if it substitutes for it: one version of a film has the first label,
another version has the second, and the two labels rarely co-occur in a record.
"""

from pyspark.sql import DataFrame

from reelmill.functions.expressions import named, quoted, with_columns
from reelmill.functions.text import EMPTY_LIST, distinct_items
from reelmill.operators.films import FILM_KEY, FILM_KEY_SOURCE_FIELDS, with_film_key
from reelmill.operators.genre_sets import aggregate_genre_sets, count_genre_pairs
from reelmill.operators.grouping import get_max_row_per_key
from reelmill.operators.skew import with_group_aggregates
from reelmill.sources.workspace import materialize

_ASCII = "".join(map(chr, range(0x21, 0x7F)))
_FULL_WIDTH = "".join(map(chr, range(0xFF01, 0xFF5F)))
_SYMBOLS = r"[^\p{L}\p{N}+]"


def spelling_key(label: str) -> str:
    """Return SQL for the label's letters, digits and plus signs, lowercased and converted to half-width."""
    normalized = f"lower(translate({label}, {quoted(_FULL_WIDTH)}, {quoted(_ASCII)}))"
    return f"coalesce(nullif(regexp_replace({normalized}, {quoted(_SYMBOLS)}, ''), ''), {label})"


def learn_synonyms(
    movies: DataFrame,
    min_films: int = 2,
    min_confidence: float = 0.3,
    max_cooccurrence: float = 0.2,
) -> DataFrame:
    """Return one row per `genre` with its `canonical` label, `records` count and the `evidence` for the mapping.

    Evidence is `canonical` (it maps to itself), `spelling` or `substitution`. A substitution must occur in at least
    `min_films` films (`films`) and in at least a `min_confidence` fraction (`confidence`) of the label's films that
    have multiple versions, by site or by genre list. At most a `max_cooccurrence` fraction of the label's records
    may list both labels.
    """
    sets = materialize(aggregate_genre_sets(movies))
    labels = (
        sets.selectExpr("explode(genres) AS genre", "movies")
        .groupBy("genre")
        .agg(*named(records="sum(movies)"))
    )
    labels = with_columns(labels, key=spelling_key("genre"))
    spellings = labels.groupBy(*named(target="key")).agg(
        *named(canonical="min(struct(-records, genre)).genre")
    )

    pair_counts = materialize(count_genre_pairs(_normalize_genres(sets)))
    genre_counts = pair_counts.filter("genre_a = genre_b").select("genre_a", "n")
    candidates = (
        _count_substitutions(movies)
        .filter(f"films >= {min_films:d} AND confidence >= {min_confidence:f}")
        .selectExpr(
            "*", "least(key, target) AS genre_a", "greatest(key, target) AS genre_b"
        )
        .join(pair_counts, ["genre_a", "genre_b"], "left")
        .join(genre_counts.toDF("key", "own"), "key")
        .join(genre_counts.toDF("target", "other"), "target")
        .filter(f"other > own AND coalesce(n, 0) <= {max_cooccurrence:f} * own")
    )
    candidates = materialize(
        candidates.select("key", "target", "films", "confidence", "other")
    )
    # Exclude targets that are synonyms themselves, so every label resolves in a single lookup.
    direct_matches = candidates.join(
        candidates.selectExpr("key AS target"), "target", "left_anti"
    )
    matches = get_max_row_per_key(
        direct_matches, ["key"], ["films", "-other", "target"]
    )

    mapped = with_columns(
        labels.join(matches, "key", "left"), target="coalesce(target, key)"
    ).join(spellings, "target")
    evidence = """CASE WHEN target != key THEN 'substitution'
        WHEN genre != canonical THEN 'spelling'
        ELSE 'canonical' END"""
    return mapped.selectExpr(
        "genre",
        "canonical",
        "records",
        f"{evidence} AS evidence",
        "films",
        "confidence",
    )


def _normalize_genres(df: DataFrame) -> DataFrame:
    return with_columns(
        df,
        genres=distinct_items(f"transform(genres, label -> {spelling_key('label')})"),
    )


def _count_substitutions(movies: DataFrame) -> DataFrame:
    """Count the `films` where `target` replaces `key`, comparing each version only with the film's most common one."""
    films = with_film_key(
        movies.filter("size(genres) > 0").select(
            *FILM_KEY_SOURCE_FIELDS, "source", "genres"
        )
    )
    versions = materialize(
        _normalize_genres(films.groupBy(*FILM_KEY, "source", "genres").count())
    )
    aggregates = dict(usual="max(struct(count, genres))", versions="count(*)")
    compared = with_group_aggregates(
        versions, FILM_KEY, ["genres"], **aggregates
    ).filter("versions > 1")
    added = "array_except(genres, usual.genres)"
    removed = "array_except(usual.genres, genres)"
    # The row with a null target counts all films that have the key.
    stack_expr = f"stack(3, {added}, {removed}, {removed}, {added}, genres, {EMPTY_LIST}) AS (keys, targets)"
    counts = (
        compared.selectExpr(*FILM_KEY, stack_expr)
        .selectExpr("*", "explode(keys) AS key")
        .selectExpr(*FILM_KEY, "key", "explode(array_append(targets, NULL)) AS target")
        .groupBy("key", "target")
        .agg(*named(films=f"count(DISTINCT {', '.join(FILM_KEY)})"))
    )
    return counts.selectExpr(
        "*", "films / max(films) OVER (PARTITION BY key) AS confidence"
    ).filter("target IS NOT NULL")

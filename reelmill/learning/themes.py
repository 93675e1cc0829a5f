"""Find summary themes that genres do not capture, as latent factors of term co-occurrence.

An unconstrained topic model just rediscovers the genres. The vocabulary therefore excludes terms that are
correlated with a genre, terms with a high document frequency, and bigrams that only span a word boundary.
These filters alone select the terms, and the vocabulary remains a DataFrame.

A topic model also finds themes in pure noise, and they look coherent on the training data. A fixed fraction of
films is therefore held out for validation, regardless of dataset size. Holdout films are still assigned a theme.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from reelmill.functions.expressions import named, collect_sorted_list, with_columns
from reelmill.functions.fields import film_name
from reelmill.functions.text import distinct_items
from reelmill.learning.factors import factor_scores, fit_factors
from reelmill.learning.terms import SUMMARY_TERMS, TERM_FEATURES
from reelmill.operators.grouping import get_min_row_per_key
from reelmill.operators.ordering import top_n_per_group
from reelmill.operators.skew import join_with_auto_broadcast
from reelmill.sources.workspace import materialize

_SHOWN_TERMS, _SHOWN_MOVIES = 10, 5
# Minimum lift (observed / expected frequency) for a bigram to count as a word.
_MIN_WORD_LIFT = 2
# A term is correlated with a genre if it raises the genre's probability by both this factor and this absolute amount.
_GENRE_LIFT, _GENRE_GAIN = 1.5, 0.1
# Minimum co-occurrence lift of a theme's terms for the theme to count as real.
_MIN_THEME_LIFT = 2
# A count is significant only if it is at least this many standard deviations above its expected value.
_MIN_Z_SCORE = 4
# Terms that appear in more than this fraction of summaries are dropped.
_MAX_DOCUMENT_FREQUENCY = 0.2
# One in this many films is held out to validate the themes.
_HOLDOUT_MODULUS = 4


def find_themes(movies: DataFrame, n_themes: int) -> DataFrame:
    """Return one row per `theme` with its top terms, top movies and the number of `movies` assigned to it.

    `coherence` is the co-occurrence lift of the theme's terms in the holdout summaries, and `is_real` flags a
    statistically significant lift of at least 2. `main_genre_share` is the fraction of the theme's movies that list
    its most common genre; a value near 1 means the theme just duplicates that genre.

    Movies are deduplicated by summary. Those with no vocabulary terms are counted in the row with a null theme.
    """
    summaries = movies.filter("summary != ''").select(
        "summary", "url", "title", "genres"
    )
    document_cols = named(
        title=film_name(), genres=distinct_items("genres"), terms=SUMMARY_TERMS
    )
    documents = materialize(
        get_min_row_per_key(summaries, ["summary"], ["url"]).select(
            "url", *document_cols
        )
    )
    # A film's summaries are similar across sites, so keep them in the same split to avoid leakage.
    holdout_expr = (
        f"pmod(xxhash64(coalesce(title, url)), {_HOLDOUT_MODULUS}) = 0 AS judges"
    )
    tokens = documents.selectExpr("url", holdout_expr, "explode(terms) AS term")
    in_vocab = join_with_auto_broadcast(
        tokens,
        materialize(build_theme_vocabulary(documents)),
        ["term"],
        ["url"],
        "left_semi",
    )
    features = f"collect_list(pmod(hash(term), {TERM_FEATURES}))"
    hashed = materialize(
        in_vocab.groupBy("url", "judges").agg(
            *named(terms="collect_list(term)", features=features)
        )
    )
    scored = hashed.withColumn(
        "scores",
        factor_scores(
            fit_factors(hashed.filter("NOT judges"), TERM_FEATURES, n_themes)
        ),
    )
    theme_cols = named(
        theme="int(array_position(scores, array_max(scores))) - 1",
        weight="array_max(scores)",
    )
    predictions = materialize(scored.select("url", "judges", "terms", *theme_cols))

    assignments = materialize(
        documents.drop("terms").join(
            predictions.select("url", "theme", "weight"), "url", "left"
        )
    )
    top_terms = materialize(_top_terms(predictions.filter("NOT judges")))
    term_lists = top_terms.groupBy("theme").agg(
        *named(terms=f"{collect_sorted_list('struct(place, term)')}.term")
    )
    return (
        _main_genres(assignments)
        .join(term_lists, "theme", "left")
        .join(
            _coherence(predictions.filter("judges").select("url", "terms"), top_terms),
            "theme",
            "left",
        )
        .join(_top_movies(assignments), "theme", "left")
        .fillna(False, ["is_real"])
    )


def build_theme_vocabulary(documents: DataFrame) -> DataFrame:
    """Return each `term` that is a likely word, is not too frequent, and is not correlated with any genre."""
    n_docs, n_bigrams = documents.selectExpr(
        "greatest(count(*), 1)", "greatest(sum(size(terms)), 1)"
    ).first()
    bigrams = documents.selectExpr("explode(terms) AS term").groupBy("term").count()
    n_left, n_right = (
        f"sum(count) OVER (PARTITION BY {side}(term, 1))" for side in ("left", "right")
    )
    words = with_columns(
        bigrams, expected=f"{n_left} / {n_bigrams} * {n_right}"
    ).filter(_is_overrepresented(_MIN_WORD_LIFT))
    # '' is a sentinel for "any term" and "any genre", which gives the contingency table's marginal totals.
    contingency = materialize(
        documents.selectExpr("genres", "explode(array_append(terms, '')) AS term")
        .selectExpr("term", "explode(array_append(genres, '')) AS genre")
        .groupBy("term", "genre")
        .count()
    )
    genre_counts = contingency.filter("term = ''").selectExpr(
        "genre", "count AS with_genre"
    )
    contingency = join_with_auto_broadcast(
        contingency, genre_counts, ["genre"], ["term"]
    )
    contingency = with_columns(
        contingency, with_term="max(count) OVER (PARTITION BY term)"
    )
    genre_terms = with_columns(
        contingency, expected=f"with_term / {n_docs} * with_genre"
    ).filter(
        f"{_is_overrepresented(_GENRE_LIFT)} AND count - expected >= {_GENRE_GAIN} * with_term"
    )
    return (
        words.filter(f"count <= {_MAX_DOCUMENT_FREQUENCY * n_docs}")
        .join(genre_terms, "term", "left_anti")
        .select("term")
    )


def _is_overrepresented(min_lift: float) -> str:
    return f"(count >= {min_lift} * expected AND count - expected >= {_MIN_Z_SCORE} * sqrt(expected + 1))"


def _top_terms(predictions: DataFrame) -> DataFrame:
    """Return each theme's top terms, ranked (`place`) by their contribution to its KL divergence from the corpus."""
    counts = (
        predictions.selectExpr("theme", "explode(terms) AS term")
        .groupBy("theme", "term")
        .count()
    )
    sizes = predictions.groupBy("theme").agg(*named(size="sum(size(terms))"))
    shares = sizes.selectExpr(
        "theme", "size / sum(size) OVER (PARTITION BY theme IS NULL) AS share"
    )
    divergence = "count * ln(count / (share * sum(count) OVER (PARTITION BY term)))"
    scored = with_columns(
        counts.join(broadcast(shares), "theme"), divergence=divergence
    )
    return top_n_per_group(
        scored, ["theme"], ["divergence DESC", "term"], _SHOWN_TERMS
    ).select("theme", "term", "place")


def _coherence(holdout: DataFrame, top_terms: DataFrame) -> DataFrame:
    """Compute the co-occurrence lift of each theme's terms, relative to shuffled summaries of the same lengths.

    Co-occurrences in long summaries are down-weighted. Term pairs that share a letter are excluded, because they
    may be overlapping bigrams of the same word.
    """
    tokens = holdout.filter("size(terms) > 1").selectExpr(
        "url", "size(terms) - 1 AS others", "explode(terms) AS term"
    )
    matched = tokens.join(broadcast(top_terms), "term")

    def pair_terms(*keys: str) -> DataFrame:
        """Return the pairs (`a`, `b`) of each theme's terms with their counts, grouped by `keys`."""
        counts = matched.groupBy("theme", *keys, "term").count()
        count_lists = counts.groupBy("theme", *keys).agg(
            *named(tallies="collect_list(struct(term, count))")
        )
        pairs = count_lists.selectExpr("*", "explode(tallies) AS a").selectExpr(
            "*", "explode(tallies) AS b"
        )
        return pairs.filter(
            "a.term < b.term AND translate(a.term, b.term, '') = a.term"
        )

    possible = (
        pair_terms()
        .groupBy("theme")
        .agg(*named(possible="sum(double(a.count) * b.count)"))
    )
    observed = (
        pair_terms("url", "others")
        .groupBy("theme")
        .agg(*named(count="count(*)", weighed="sum(1 / others)"))
    )
    stats = possible.join(observed, "theme", "left").withColumn(
        "mentions", tokens.selectExpr("count(*)").scalar()
    )
    stats = with_columns(stats, coherence="coalesce(weighed, 0) * mentions / possible")
    stats = with_columns(stats, expected="try_divide(count, coherence)")
    return stats.select(
        "theme", "coherence", *named(is_real=_is_overrepresented(_MIN_THEME_LIFT))
    )


def _top_movies(assignments: DataFrame) -> DataFrame:
    ranked = top_n_per_group(
        assignments.drop("genres"), ["theme"], ["weight DESC", "url"], _SHOWN_MOVIES
    )
    movie_lists = ranked.groupBy("theme").agg(
        *named(best=collect_sorted_list("struct(place, title, url)"))
    )
    return movie_lists.selectExpr(
        "theme", "best.title AS typical_titles", "best.url AS typical_urls"
    )


def _main_genres(assignments: DataFrame) -> DataFrame:
    theme_genres = assignments.selectExpr(
        "theme", "explode(array_append(genres, NULL)) AS genre"
    )
    counts = theme_genres.groupBy("theme", "genre").count()
    return counts.groupBy("theme").agg(
        *named(
            movies="max(count)",
            main_genre="min_by(genre, struct(genre IS NULL, -count, genre))",
            main_genre_share="max(IF(genre IS NULL, NULL, count)) / max(count)",
        )
    )

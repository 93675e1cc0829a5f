"""Tests that evaluate the models on held-out movies and on synthetic data with known structure."""

from collections import Counter, defaultdict
from random import Random
from statistics import fmean

import pytest
from pyspark.ml import PipelineModel

from reelmill.learning.genre_model import predict_genres
from reelmill.learning.rating_model import RatingModel, predict_ratings
from reelmill.plans import models
from reelmill.schema import TABLE_SCHEMAS
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.plain_catalogue import get_current_movies, items, parse_rating
from tests.support.tables import read_table_rows, write_tables


def is_held_out(movie):
    return movie["record_id"] % 5 == 0


def make_synthetic_words(count):
    return [chr(0x4E00 + 2 * i) + chr(0x4E01 + 2 * i) for i in range(count)]


def squared_distances_from_mean(genre_sets):
    centroid = {
        genre: count / len(genre_sets)
        for genre, count in Counter(g for genres in genre_sets for g in genres).items()
    }
    return [
        sum(((genre in genres) - share) ** 2 for genre, share in centroid.items())
        for genres in genre_sets
    ]


def test_genre_predictions_beat_majority_class_baseline(spark, data_dir, tmp_path):
    movies = {
        url: movie
        for url, movie in get_current_movies(data_dir).items()
        if movie["summary"]
    }
    train_labels = [
        items(movie["genres"])
        for movie in movies.values()
        if not is_held_out(movie) and items(movie["genres"])
    ]
    genre_counts = Counter(genre for genres in train_labels for genre in genres)
    rows = models.predict_movie_genres(spark, data_dir, str(tmp_path)).collect()
    assert sorted((row.url, row.held_out) for row in rows) == sorted(
        (url, is_held_out(m)) for url, m in movies.items()
    )
    assert all(
        row.predicted_genre in genre_counts and 0 <= row.confidence <= 1 for row in rows
    )
    if len(train_labels) >= 500:
        holdout = [
            (row.predicted_genre, genres)
            for row in rows
            if row.held_out and (genres := items(movies[row.url]["genres"]))
        ]
        baseline = fmean(
            genre_counts.most_common(1)[0][0] in genres for _, genres in holdout
        )
        assert (
            fmean(predicted in genres for predicted, genres in holdout)
            >= baseline + 0.15
        )
        inference_df = spark.createDataFrame(
            [(movies[rows[0].url]["summary"],)], "summary STRING"
        )
        assert (
            predict_genres(
                PipelineModel.load(f"{tmp_path}/genre_model"), inference_df
            ).first()[1:]
            == rows[0][2:]
        )


def test_genre_model_learns_100_genres_with_disjoint_vocabularies(spark, tmp_path):
    rng, words = Random(0), make_synthetic_words(5000)
    movies = [
        dict(
            record_id=i,
            url=str(i),
            genres=[f"g{i // 20}"],
            summary="".join(rng.sample(words[i // 20 :: 100], 20)),
        )
        for i in range(2000)
    ]
    rows = (
        models.predict_movie_genres(spark, write_tables(tmp_path, movies=movies))
        .filter("held_out")
        .collect()
    )
    assert fmean(row.predicted_genre == f"g{int(row.url) // 20}" for row in rows) > 0.95


def test_rating_predictions_beat_mean_baseline(spark, data_dir, tmp_path):
    rows = models.predict_movie_ratings(spark, data_dir, str(tmp_path)).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (url, is_held_out(m), parse_rating(m))
        for url, m in get_current_movies(data_dir).items()
    )
    train_ratings = sorted(
        row.actual for row in rows if not row.held_out and row.actual is not None
    )
    assert all(train_ratings[0] <= row.predicted <= train_ratings[-1] for row in rows)
    if len(train_ratings) >= 500:
        holdout = [row for row in rows if row.held_out and row.actual is not None]
        mean = fmean(train_ratings)
        assert sum(abs(row.actual - row.predicted) for row in holdout) <= 0.95 * sum(
            abs(row.actual - mean) for row in holdout
        )
        null_features_df = spark.createDataFrame(
            [dict(record_id=1)], TABLE_SCHEMAS["movies"]
        )
        loaded_model = RatingModel.load(spark, f"{tmp_path}/rating_model")
        assert predict_ratings(
            loaded_model, null_features_df
        ).first().predicted == pytest.approx(mean, abs=1)


@pytest.mark.parametrize(
    ("job", "hidden"),
    [
        (models.predict_movie_genres, dict(genres=["other"])),
        (models.predict_movie_ratings, dict(rating="1")),
    ],
)
def test_held_out_labels_do_not_leak_into_training(
    spark, awkward_dir, tmp_path, job, hidden
):
    altered = [
        {**movie, **hidden} if is_held_out(movie) else movie
        for movie in read_table_rows(awkward_dir, "movies")
    ]
    expected = collect_rows(job(spark, awkward_dir).drop("actual"))
    assert_same_rows(
        job(spark, write_tables(tmp_path, movies=altered)).drop("actual"), expected
    )


@pytest.mark.parametrize(
    ("record_id", "genre", "rating"), [(5, None, None), (6, "a", 7.0)]
)
def test_models_handle_empty_or_single_row_training_set(
    spark, tmp_path, record_id, genre, rating
):
    data_dir = write_tables(
        tmp_path,
        movies=[
            dict(record_id=record_id, url="u", summary="!", genres=["a"], rating="7")
        ],
    )
    assert models.predict_movie_genres(spark, data_dir).first().predicted_genre == genre
    assert models.predict_movie_ratings(spark, data_dir).first().predicted == rating


def test_segments_are_compact_with_exact_centroid_distances(spark, data_dir):
    genres = {
        url: items(movie["genres"])
        for url, movie in get_current_movies(data_dir).items()
        if items(movie["genres"])
    }
    rows = models.movie_segments(spark, data_dir).collect()
    segments = defaultdict(list)
    for row in rows:
        segments[row.segment].append(row)
    assert sorted(row.url for row in rows) == sorted(genres)
    assert segments.keys() <= set(range(8))
    assert len({(genres[row.url], row.segment) for row in rows}) == len(
        set(genres.values())
    )
    for members in segments.values():
        assert [row.distance for row in members] == pytest.approx(
            squared_distances_from_mean([genres[r.url] for r in members]), abs=1e-9
        )
    assert sum(row.distance for row in rows) <= 0.85 * sum(
        squared_distances_from_mean(genres.values())
    )


def test_rare_genre_gets_its_own_segment(spark, tmp_path):
    genre_sets = [
        [f"{cluster}-{member}" for member in range(10)] for cluster in range(7)
    ] * 20 + [["rare"]] * 3
    movies = [
        dict(record_id=i, url=f"{genres[0]} {i}", genres=genres)
        for i, genres in enumerate(genre_sets)
    ]
    rows = models.movie_segments(spark, write_tables(tmp_path, movies=movies)).collect()
    assert len({row.segment for row in rows}) == 8 and {
        row.distance for row in rows
    } == {0}


def test_segments_do_not_depend_on_partitioning(spark, awkward_dir, request):
    rows = sorted(models.movie_segments(spark, awkward_dir).collect())
    request.getfixturevalue("hot_keys")
    assert sorted(models.movie_segments(spark, awkward_dir).collect()) == rows


def test_canonical_genre_mapping_is_complete_and_idempotent(spark, data_dir):
    mapping = dict(
        models.genre_synonyms(spark, data_dir).select("genre", "canonical").collect()
    )
    assert mapping.keys() == {
        genre
        for movie in read_table_rows(data_dir, "movies")
        for genre in items(movie["genres"])
    }
    assert all(mapping[canonical] == canonical for canonical in mapping.values())


def test_synonyms_map_known_variants_without_merging_related_genres(spark, large_dir):
    mapping = dict(
        models.genre_synonyms(spark, large_dir).select("genre", "canonical").collect()
    )
    assert [mapping[label] for label in ("喜劇", "動作", "Drama")] == [
        "喜剧",
        "动作",
        "剧情",
    ]
    assert all(
        mapping[label] == label
        for label in ("音乐", "歌舞", "惊悚", "恐怖", "科幻", "奇幻")
    )


def test_synonyms_merge_substituted_labels_but_not_cooccurring_labels(spark, tmp_path):
    rng = Random(0)
    variants = {"喜剧": "喜劇", "剧情": "Drama"}
    movies = []
    for film in range(200):
        genres = rng.sample(["喜剧", "剧情", "动作", "科幻", "音乐"], 2)
        genres += ["歌舞"] * ("音乐" in genres)
        other_site_genres = [
            variants.get(g, g) if rng.random() < 0.3 else g
            for g in genres
            if rng.random() < 0.9
        ]
        movies += [
            dict(title=f"t{film}", year="2020", genres=labels)
            for labels in (genres, other_site_genres)
        ]
    movies.append(dict(genres=["ｄｒａｍａ", "🎬动作 "]))
    synonyms_df = models.genre_synonyms(
        spark, write_tables(tmp_path, movies=movies)
    ).filter("genre != canonical")
    assert {
        row.genre: (row.canonical, row.evidence) for row in synonyms_df.collect()
    } == {
        "喜劇": ("喜剧", "substitution"),
        "Drama": ("剧情", "substitution"),
        "ｄｒａｍａ": ("剧情", "substitution"),
        "🎬动作 ": ("动作", "spelling"),
    }


def fit_synthetic_themes(spark, output_dir, sample_topic_words, count):
    """Fit themes on 1200 synthetic summaries mixing genre words, filler words and words from `sample_topic_words`."""
    rng = Random(0)
    words = make_synthetic_words(1000)
    movies = []
    for record_id in range(1200):
        genre = record_id % 7 % 2
        summary = [
            *sample_topic_words(rng, record_id),
            *rng.sample(words[400 + genre : 640 : 2], 14),
        ]
        summary += rng.sample(words[640:], rng.randrange(4))
        rng.shuffle(summary)
        movies.append(
            dict(
                record_id=record_id,
                url=str(record_id),
                genres=["ab"[genre]],
                summary="".join(summary),
            )
        )
    return models.summary_themes(
        spark, write_tables(output_dir, movies=movies), themes=count
    ).collect()


def test_themes_recover_common_and_rare_topics_and_exclude_genre_words(spark, tmp_path):
    words = make_synthetic_words(132)
    topics = [words[start : start + 40] for start in (0, 40, 80, 120)]

    def get_topic(record_id):
        return 3 if record_id < 60 else record_id % 3

    themes = fit_synthetic_themes(
        spark,
        tmp_path,
        lambda rng, record_id: rng.sample(topics[get_topic(record_id)], 8),
        count=10,
    )
    real_themes = {
        get_topic(int(theme.typical_urls[0])): theme
        for theme in themes
        if theme.is_real
    }
    assert {topic: theme.movies for topic, theme in real_themes.items()} == {
        0: 380,
        1: 380,
        2: 380,
        3: 60,
    }
    assert all(
        set(theme.terms) <= set(topics[topic]) and theme.main_genre_share < 0.7
        for topic, theme in real_themes.items()
    )


def test_random_summaries_yield_no_real_themes(spark, tmp_path):
    words = make_synthetic_words(400)
    themes = fit_synthetic_themes(
        spark,
        tmp_path,
        lambda rng, _: rng.sample(words, rng.choice([3, 8, 40])),
        count=10,
    )
    assert len(themes) >= 5 and not any(theme.is_real for theme in themes)


def test_themes_cover_every_distinct_summary(spark, data_dir):
    movies = get_current_movies(data_dir)
    themes = models.summary_themes(spark, data_dir).collect()
    assert {theme.theme for theme in themes} <= {None, *range(10)}
    assert sum(theme.movies for theme in themes) == len(
        {movie["summary"] for movie in movies.values()} - {None, ""}
    )
    assert all(url in movies for theme in themes for url in theme.typical_urls or [])
    assert (
        len(movies) < 500
        or len(themes) >= 5
        and not any(theme.is_real for theme in themes)
    )

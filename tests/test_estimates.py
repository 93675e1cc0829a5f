"""Tests that approximate aggregations match the exact results within their error bounds."""

import re
from collections import Counter, defaultdict
from random import Random

from reelmill.plans import estimates
from reelmill.schema import LIST_FIELDS
from tests.support.plain_catalogue import items, parse_rating, source_of
from tests.support.tables import read_table_rows, write_tables


def is_close(estimate, values):
    return abs(estimate - len(set(values))) <= max(2, 0.05 * len(set(values)))


def assert_frequent_actors(spark, data_dir, one_in):
    counts = Counter(
        actor
        for movie in read_table_rows(data_dir, "movies")
        for actor in items(movie["actors"])
    )
    reported = dict(estimates.approx_frequent_actors(spark, data_dir, one_in).collect())
    threshold = counts.total() / one_in
    assert {actor for actor in counts if counts[actor] >= threshold} <= reported.keys()
    assert all(
        counts[actor] >= threshold / 2 >= abs(counts[actor] - estimate)
        for actor, estimate in reported.items()
    )
    return reported


def test_vocabulary_sizes(spark, data_dir):
    values = defaultdict(list)
    for movie in read_table_rows(data_dir, "movies"):
        for field, field_values in {
            **{field: movie[field] for field in LIST_FIELDS},
            "url": [movie["url"]],
        }.items():
            values[source_of(movie), field] += filter(None, field_values or [])
    rows = estimates.approx_vocabulary_sizes(spark, data_dir).collect()
    assert {(row.source, row.field): row.mentions for row in rows} == {
        key: len(group) for key, group in values.items()
    }
    assert all(
        is_close(row.estimate, values[row.source, row.field])
        and (row.mentions or not row.estimate)
        for row in rows
    )


def test_rating_quantiles(spark, data_dir):
    ratings = defaultdict(list)
    for movie in read_table_rows(data_dir, "movies"):
        for genre in items(movie["genres"]) if parse_rating(movie) is not None else ():
            ratings[genre].append(parse_rating(movie))
    rows = estimates.approx_rating_quantiles(spark, data_dir).collect()
    assert {row.genre: row.n for row in rows} == {
        genre: len(values) for genre, values in ratings.items()
    }
    for genre, n, *quantiles in rows:
        for probability, quantile in zip((0.1, 0.5, 0.9), quantiles):
            assert quantile in ratings[genre]
            assert (
                sum(rating < quantile for rating in ratings[genre])
                <= (probability + 0.01) * n
            )
            assert (
                sum(rating <= quantile for rating in ratings[genre])
                >= (probability - 0.01) * n
            )


def test_frequent_actors(spark, data_dir):
    assert_frequent_actors(spark, data_dir, one_in=1000)


def test_frequent_actors_when_every_task_exceeds_counter_capacity(spark, tmp_path):
    rng = Random(0)
    for _ in range(4):
        actor_lists = [
            [f"a{int(rng.paretovariate(0.15))}" for _ in range(3)]
            for _ in range(15_000)
        ]
        write_tables(tmp_path, movies=[dict(actors=actors) for actors in actor_lists])
    assert assert_frequent_actors(spark, str(tmp_path), one_in=100)


def test_catalogue_growth(spark, data_dir):
    urls = defaultdict(list)
    for movie in read_table_rows(data_dir, "movies"):
        month_match = re.match("[0-9]{4}-(0[1-9]|1[0-2])", movie["crawl_time"] or "")
        if month_match and movie["url"] is not None:
            urls[source_of(movie), month_match[0]].append(movie["url"])
    rows = estimates.approx_catalogue_growth(spark, data_dir).collect()
    assert {(row.source, row.month): row.records for row in rows} == {
        key: len(group) for key, group in urls.items()
    }
    for row in rows:
        cumulative_urls = [
            url
            for source, month in urls
            if source == row.source and month <= row.month
            for url in urls[source, month]
        ]
        assert is_close(row.month_urls, urls[row.source, row.month]) and is_close(
            row.total_urls, cumulative_urls
        )


def test_new_month_is_merged_with_stored_sketches(spark, tmp_path):
    for month, urls in [("2024-01", "abc"), ("2024-02", "cd")]:
        data_dir = write_tables(
            tmp_path / month, movies=[dict(url=url, crawl_time=month) for url in urls]
        )
        growth_df = estimates.approx_catalogue_growth(spark, data_dir, str(tmp_path))
    assert sorted(growth_df.collect()) == [
        ("unknown", "2024-01", 3, 3, 3),
        ("unknown", "2024-02", 2, 2, 4),
    ]


def test_growth_counts_records_once_across_late_replayed_and_partial_inputs(
    spark, tmp_path
):
    def make_movie(record_id, month="2024-01", snapshot_id=1):
        return dict(
            record_id=record_id,
            snapshot_id=snapshot_id,
            url=f"u{record_id}",
            crawl_time=month,
        )

    january = list(map(make_movie, range(100)))
    late = [
        make_movie(100, "2024-02", 2),
        make_movie(101, snapshot_id=2),
        make_movie(102),
    ]
    initial_rows = [("2024-01", 100, 100, 100)]
    updated_rows = [("2024-01", 102, 102, 102), ("2024-02", 1, 1, 103)]
    runs = [
        (january, initial_rows),
        (january, initial_rows),
        (late, updated_rows),
        (january[:3], updated_rows),
    ]
    for run, (movies, expected) in enumerate(runs):
        data_dir = write_tables(tmp_path / str(run), movies=movies)
        growth_df = estimates.approx_catalogue_growth(spark, data_dir, str(tmp_path))
        assert sorted(growth_df.drop("source").collect()) == expected

"""Tests for the physical plan properties that jobs need to scale to large inputs."""

import re

import pytest

from reelmill.jobs import JOBS
from reelmill.operators import cleaning, links, runs
from reelmill.operators.skew import HotKeys
from reelmill.session import get_shuffle_partitions
from reelmill.sources.tables import read_table, with_row_id


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain_job(name):
        JOBS[name](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_job


@pytest.fixture
def steps_of(spark, sample_dir, capsys, monkeypatch):
    """Return a function that runs a job and captures each checkpointed DataFrame with the plan that produced it."""
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    steps = []

    def record_checkpoint(df):
        df.explain("formatted")
        steps.append((original_checkpoint(df), capsys.readouterr().out))
        return steps[-1][0]

    def capture_steps(name):
        JOBS[name](spark, sample_dir)
        return steps

    monkeypatch.setattr(dataframe_cls, "checkpoint", record_checkpoint)
    return capture_steps


def count_operators(plan, name):
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


def get_shuffled_columns(plan):
    inputs = re.findall(r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan, re.MULTILINE)
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


@pytest.mark.parametrize(
    "name",
    [
        "parse_site_a_pages",
        "selector_drift",
        "first_sight_links",
        "unseen_links",
        "extract_list_links",
    ],
)
def test_pages_are_parsed_once_and_status_filter_is_pushed_down(plan_of, name):
    plan = plan_of(name)
    assert count_operators(plan, "ArrowEvalPython") == 1
    assert "GreaterThanOrEqual(http_status,200)" in plan


def test_snapshot_is_tagged_and_parsed_once_without_python_udfs(plan_of):
    plan = plan_of("validate_snapshot_files")
    assert plan.count("regexp_replace(") == 1
    assert "Python" not in plan


@pytest.mark.parametrize(
    ("name", "columns", "shuffles"),
    [
        ("genre_combinations", {"record_id", "genres"}, 1),
        ("genre_cooccurrence", {"genres"}, 2),
        ("snapshot_rating_summary", {"snapshot_id", "rating"}, 1),
        (
            "fetch_retry_outcomes",
            {"page_id", "run_id", "request_url", "http_status", "fetched_at"},
            2,
        ),
        (
            "type_movie_fields",
            {"record_id", "release_date", "year", "rating", "duration", "crawl_time"},
            0,
        ),
        ("best_movies_of_genre", {"record_id", "title", "genres", "year", "rating"}, 0),
    ],
)
def test_jobs_prune_columns_and_have_expected_shuffle_count(
    plan_of, name, columns, shuffles
):
    plan = plan_of(name)
    (read_schema,) = re.findall("ReadSchema: struct<(.*)>", plan)
    assert set(re.findall(r"(\w+):", read_schema)) == columns
    assert count_operators(plan, "Exchange") == shuffles


@pytest.mark.parametrize("name", ["top_movies_per_genre", "catalogue_preview"])
def test_top_n_applies_partial_limit_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), 5, Partial", plan_of(name))


def test_similar_movies_are_scored_without_shuffling_profiles(plan_of):
    shuffles = get_shuffled_columns(plan_of("similar_movies"))
    assert len(shuffles) == 3 and not any("people" in columns for columns in shuffles)


def test_similar_movies_score_each_unordered_pair_once(steps_of):
    (candidates,) = (
        df for df, _ in steps_of("similar_movies") if "other" in df.columns
    )
    pairs = [frozenset((row.movie, row.other)) for row in candidates.collect()]
    assert len(pairs) == len(set(pairs)) > 0


def test_similar_movies_block_on_integer_ids_of_recurring_people(steps_of):
    steps = steps_of("similar_movies")
    profiles_df = [df for df, _ in steps if "people" in df.columns][-1]
    assert dict(profiles_df.dtypes)["people"] == "array<bigint>"
    assert not profiles_df.filter("size(people) + size(genres) < width").isEmpty()
    (blocking_plan,) = (plan for df, plan in steps if "members" in df.columns)
    assert get_shuffled_columns(blocking_plan) == [{"movie", "first", "second"}]


def test_candidate_pairing_avoids_extra_shuffles_sorts_and_object_aggregation(steps_of):
    (pairing_plan,) = (
        plan for df, plan in steps_of("similar_movies") if "other" in df.columns
    )
    assert count_operators(pairing_plan, "Exchange") == 2
    assert (
        count_operators(pairing_plan, "Sort")
        == count_operators(pairing_plan, "ObjectHashAggregate")
        == 0
    )


def test_candidate_pairing_uses_all_shuffle_partitions(spark, steps_of):
    (candidates,) = (
        df for df, _ in steps_of("similar_movies") if "other" in df.columns
    )
    assert candidates.rdd.getNumPartitions() == get_shuffle_partitions(spark)


def test_people_profiles_partially_aggregate_before_single_person_shuffle(plan_of):
    by_url, by_person = get_shuffled_columns(plan_of("people_profiles"))
    assert (
        "url" in by_url
        and {"role", "person", "count"} <= by_person
        and "genre" not in by_person
    )


def test_actor_pairs_are_generated_after_last_shuffle(plan_of):
    assert get_shuffled_columns(plan_of("actor_cooccurrence")) == [
        {"name", "actor_a", "later"}
    ]


def test_hot_key_actor_pairs_are_partitioned_by_both_actors(plan_of, hot_keys):
    plan = plan_of("actor_cooccurrence")
    assert re.search(r"hashpartitioning\(actor_a#\d+, actor_b#\d+, name#", plan)
    assert count_operators(plan, "Union") == 1


@pytest.fixture
def scraped(spark, sample_dir):
    return with_row_id(read_table(spark, sample_dir, "raw_movies"))


@pytest.fixture
def admitted(spark, sample_dir, scraped):
    crawl_runs = read_table(spark, sample_dir, "crawl_runs")
    return runs.select_admissions(
        cleaning.clean_records(scraped),
        crawl_runs,
        "item_id",
        10,
        HotKeys(["run_id"], {}),
    )


def test_run_cutoff_reads_only_id_and_title_columns(admitted, capsys):
    admitted.explain("formatted")
    plan = capsys.readouterr().out
    (read_schema,) = re.findall("ReadSchema: struct<(item_id.*)>", plan)
    # The regex skips Spark's internal row index column, whose name starts with an underscore.
    assert (
        re.findall(r"\b([a-z]\w*):", read_schema) == ["item_id", "run_id", "title"]
        and "summary" not in plan
    )
    assert count_operators(plan, "Exchange") == 1


def test_small_admitted_set_joins_without_shuffle_or_duplicates(
    scraped, admitted, capsys
):
    records = runs.join_admitted_records(scraped, admitted, "item_id")
    records.explain("formatted")
    assert count_operators(capsys.readouterr().out, "Exchange") == 0
    assert (
        records.count()
        == admitted.count()
        < scraped.join(admitted.select("item_id"), "item_id").count()
    )


def test_pending_requests_shuffle_only_pages_of_stopped_runs(spark, sample_dir, capsys):
    tables = (
        read_table(spark, sample_dir, name)
        for name in ("crawl_runs", "feeds", "list_pages", "detail_pages")
    )
    links.pending_requests(*tables).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        plan.count("Join type: LeftSemi") == 3
        and count_operators(plan, "Exchange") == 1
    )

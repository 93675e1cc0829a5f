"""Tests for the iterative jobs on long chains, high-degree nodes and heavily duplicated data."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from reelmill.operators.similarity import find_similar_movies
from reelmill.plans import films, genres, people
from reelmill.sources.catalogues import read_catalogue
from tests.support import plain_catalogue
from tests.support.compare import assert_same_rows
from tests.support.expected import assert_matches_reference
from tests.support.tables import write_tables


def write_catalogue(output_dir, movies):
    defaults = dict(source="site_a", year="2020")
    return write_tables(
        output_dir,
        movies=[
            {"record_id": i, "url": f"u{i}", **defaults, **m}
            for i, m in enumerate(movies)
        ],
    )


def modularity(graph, community_by_actor):
    total_degree = sum(map(len, graph.values()))
    volumes = Counter()
    for actor, neighbours in graph.items():
        volumes[community_by_actor[actor]] += len(neighbours)
    internal_degree = sum(
        community_by_actor[actor] == community_by_actor[other]
        for actor in graph
        for other in graph[actor]
    )
    return internal_degree / total_degree - sum(
        (volume / total_degree) ** 2 for volume in volumes.values()
    )


def test_actor_separation_traverses_long_chain_from_given_origin(spark, tmp_path):
    chain = [dict(actors=[f"a{i}", f"a{i + 1}"]) for i in range(40)]
    data_dir = write_catalogue(
        tmp_path, [*chain, dict(actors=["alone"]), dict(actors=["x", "y"])]
    )
    assert_same_rows(
        people.actor_separation(spark, data_dir, "a3"),
        plain_catalogue.actor_separation(data_dir, "a3"),
    )
    with pytest.raises(ValueError, match="nobody"):
        people.actor_separation(spark, data_dir, "nobody")
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_film_identity_merges_long_chain_into_one_group(spark, tmp_path):
    urls = Random(0).sample(range(1000), 300)
    data_dir = write_catalogue(
        tmp_path,
        [
            dict(url=f"u{url}", title=f"t{i}", english_title=f"T{i + 1}")
            for i, url in enumerate(urls)
        ],
    )
    groups = films.film_identity_groups(spark, data_dir)
    assert groups.select("group_url", "group_size").distinct().collect() == [
        (min(f"u{url}" for url in urls), 300)
    ]


def test_communities_are_well_formed_with_high_modularity(spark, data_dir):
    graph = plain_catalogue.build_actor_graph(data_dir)
    rows = people.actor_communities(spark, data_dir).collect()
    members = defaultdict(list)
    for row in rows:
        members[row.community].append(row.actor)
    assert sorted(row.actor for row in rows) == sorted(graph)
    assert all(
        (row.community, row.community_size)
        == (min(members[row.community]), len(members[row.community]))
        for row in rows
    )
    assert all(row.community_size == 1 for row in rows if not graph[row.actor])
    if len(graph) >= 500:
        assert modularity(graph, {row.actor: row.community for row in rows}) >= 0.4


def test_hub_actor_does_not_merge_communities(spark, tmp_path, request):
    rng = Random(0)
    casts = [
        dict(
            actors=[
                "star",
                *(f"{i % 12}-{member}" for member in rng.sample(range(9), 4)),
            ]
        )
        for i in range(240)
    ]
    data_dir = write_catalogue(tmp_path, casts)
    rows = sorted(people.actor_communities(spark, data_dir).collect())
    assert {row.community for row in rows} == {
        f"{community}-0" for community in range(12)
    }
    request.getfixturevalue("hot_keys")
    assert sorted(people.actor_communities(spark, data_dir).collect()) == rows


@pytest.mark.parametrize(
    ("small_block", "last_pairs", "tile_side"), [(8, 0, 8), (32, 0, 512), (8, 5000, 16)]
)
def test_similar_movies_are_exact_in_oversized_blocks(
    spark, tmp_path, small_block, last_pairs, tile_side
):
    rng = Random(0)
    shared_cast = [f"e{i}" for i in range(10)]

    def sample_names(prefix, pool_size, max_count):
        return [
            f"{prefix}{i}"
            for i in rng.sample(range(pool_size), rng.randint(0, max_count))
        ]

    duplicates = [dict(actors=shared_cast, genres=["g0"])] * 60
    near_duplicates = [
        dict(
            actors=shared_cast,
            directors=sample_names("d", 30, 2),
            genres=sample_names("g", 3, 2),
        )
        for _ in range(60)
    ]
    hot_pair_movies = [
        dict(
            actors=["s1", "s2", *sample_names("a", 12, 3), *sample_names("z", 3, 1)],
            genres=sample_names("g", 5, 3),
        )
        for _ in range(200)
    ]
    data_dir = write_catalogue(
        tmp_path,
        [
            *duplicates,
            *near_duplicates,
            *hot_pair_movies,
            dict(actors=shared_cast, source="site_b"),
        ],
    )
    similar_df = find_similar_movies(
        read_catalogue(spark, data_dir), 5, small_block, last_pairs, tile_side
    )
    assert_matches_reference(similar_df, "similar_movies", data_dir)


def test_similar_movies_are_exact_with_small_actor_pool(spark, tmp_path):
    rng = Random(0)
    casts = [rng.sample(range(30), 10) for _ in range(3000)]
    movies = [
        dict(url=f"u{i:04}", actors=[f"a{actor}" for actor in cast])
        for i, cast in enumerate(casts)
    ]
    cast_matrix = np.array([np.bincount(cast, minlength=30) for cast in casts], float)
    expected = np.argsort(
        20 * np.eye(3000) - cast_matrix @ cast_matrix.T, axis=1, kind="stable"
    )[:, :5]
    similar_df = films.similar_movies(spark, write_catalogue(tmp_path, movies))
    assert [
        int(row.similar_url[1:]) for row in sorted(similar_df.collect())
    ] == expected.ravel().tolist()


def test_oversized_blocks_match_reference_on_edge_cases_with_hot_keys(
    spark, awkward_dir, hot_keys
):
    similar_df = find_similar_movies(
        read_catalogue(spark, awkward_dir), 5, small_block=4, last_pairs=0, tile_side=4
    )
    assert_matches_reference(similar_df, "similar_movies", awkward_dir)


def test_frequent_genre_sets_respect_size_and_support_parameters(spark, awkward_dir):
    parameters = dict(max_size=5, min_movies=1, one_in=100)
    expected = plain_catalogue.frequent_genre_sets(awkward_dir, **parameters)
    assert_same_rows(
        genres.frequent_genre_sets(spark, awkward_dir, **parameters), expected
    )


def test_similar_movies_handle_deeply_nested_cast_subsets(spark, tmp_path):
    movies = [
        dict(actors=[f"e{i:02}" for i in range(size)], directors=[f"d{size}-{n}"])
        for size in range(2, 15)
        for n in range(3)
    ]
    data_dir = write_catalogue(tmp_path, movies)
    similar_df = find_similar_movies(
        read_catalogue(spark, data_dir), 5, small_block=2, last_pairs=0, tile_side=4
    )
    assert_matches_reference(similar_df, "similar_movies", data_dir)


@pytest.mark.parametrize("hot", [False, True])
def test_similar_movies_distinguish_identical_profiles_by_url_regardless_of_id(
    spark, tmp_path, request, hot
):
    if hot:
        request.getfixturevalue("hot_keys")
    duplicates = [
        dict(url=f"t{n}-{i}", actors=[f"a{n}", "b", "b", "", None])
        for n in (5, 6, 7, 9)
        for i in range(n)
    ]
    edge_cases = [
        dict(
            url="t9-without-id",
            record_id=None,
            actors=["b"],
            directors=["a9"],
            genres=[],
        ),
        dict(url="t9-with-repeated-id", record_id=100, actors=["a9", "b"]),
        dict(url="no-twin", record_id=100, actors=["x", "y"]),
        *[dict(url="twice", record_id=101, actors=["x", "y", "z"])] * 2,
        dict(url=None, actors=["a9", "b"]),
        dict(source=None, actors=["a9", "b"]),
        dict(source="site_b", actors=["a9", "b"]),
        dict(actors=None),
    ]
    data_dir = write_catalogue(tmp_path, [*duplicates, *edge_cases])
    assert_matches_reference(
        films.similar_movies(spark, data_dir), "similar_movies", data_dir
    )


@pytest.mark.parametrize("last_pairs", [0, 10_000])
def test_similar_movies_allow_asymmetric_neighbours(spark, tmp_path, last_pairs):
    # The two-person movies have mid-range IDs and are the nearest neighbours of every larger cast and of each other.
    larger_casts = [
        dict(actors=["s1", "s2", f"a{i}", f"z{i}"], genres=[None, ""])
        for i in range(20)
    ]
    two_person_movies = [
        dict(actors=["s2", None], directors=["s1", "s1", ""], genres=[f"g{i}"])
        for i in range(7)
    ]
    edge_cases = [
        dict(url="repeated-id-1", record_id=100, actors=["p", "q"]),
        dict(url="repeated-id-2", record_id=100, actors=["x", "y"]),
        *[dict(url="twice", record_id=101, actors=["p", "q", "x", "y"])] * 2,
        dict(url=None, actors=["s1", "s2"]),
        dict(source=None, actors=["s1", "s2"]),
        dict(actors=[]),
    ]
    data_dir = write_catalogue(
        tmp_path,
        [*larger_casts[:10], *two_person_movies, *larger_casts[10:], *edge_cases],
    )
    similar_df = find_similar_movies(
        read_catalogue(spark, data_dir), 5, small_block=4, last_pairs=last_pairs
    )
    assert_matches_reference(similar_df, "similar_movies", data_dir)


@pytest.mark.parametrize(
    ("hot", "last_pairs", "tile_side"),
    [(False, 10**6, 512), (False, 0, 4), (True, 0, 512)],
)
def test_similarity_scores_include_people_unique_to_one_movie(
    spark, tmp_path, request, hot, last_pairs, tile_side
):
    if hot:
        request.getfixturevalue("hot_keys")
    rng = Random(0)
    movies = [
        dict(
            actors=["s1", "s2", *(f"a{n}" for n in rng.sample(range(6), 2)), "", None],
            directors=[f"guest{i}-{n}" for n in range(rng.randint(0, 6))],
            genres=[f"g{n}" for n in rng.sample(range(5), rng.randint(0, 4))],
        )
        for i in range(90)
    ]
    other_source_movies = [
        dict(source=source, actors=["s1", "guest1-0", "guest2-0"])
        for source in ("site_b", "site_b", None)
    ]
    data_dir = write_catalogue(
        tmp_path,
        [
            *movies,
            *other_source_movies,
            dict(actors=["s1", "alone"]),
            dict(actors=None),
        ],
    )
    similar_df = find_similar_movies(
        read_catalogue(spark, data_dir), 5, 8, last_pairs, tile_side
    )
    assert_matches_reference(similar_df, "similar_movies", data_dir)


def test_similar_movies_require_distinct_record_ids(spark, tmp_path):
    movies = [
        dict(url="a", record_id=100, actors=["p", "q"]),
        dict(url="b", record_id=100, actors=["p", "q", "x", "y"]),
        dict(url="c", record_id=101, actors=["p", "q"]),
        dict(url="d", record_id=None, actors=["p", "q", "x", "y"]),
    ]
    similar_df = films.similar_movies(spark, write_catalogue(tmp_path, movies))
    assert sorted(similar_df.collect()) == [
        ("a", 1, "c", 1),
        ("b", 1, "c", 0.5),
        ("c", 1, "a", 1),
        ("c", 2, "b", 0.5),
    ]


def test_people_profiles_count_multi_genre_movies_once(spark, tmp_path):
    movies = [
        dict(
            actors=["a", "a", "", None],
            directors=["a"],
            genres=["z", "y", "x", "x", "", None],
            rating="9",
        ),
        dict(actors=["a"], genres=["z"], rating="3", year="1999"),
        dict(actors=["a", "b"], genres=None, rating="NaN", year=None),
        dict(actors=["a", "b"], genres=[], year=None),
        dict(
            actors=["a"],
            genres=[None, ""],
            rating="6",
            year=None,
            release_date="2021-05-01",
        ),
        # The full-width letter sorts first by code point, but the emoji sorts first in UTF-16.
        *[dict(url="twice", record_id=100, actors=["c"], genres=["🎬", "Ｚ"])] * 2,
        dict(url="repeated-id", record_id=100, actors=["c"]),
        dict(url=None, actors=["a"], genres=["x"]),
        dict(actors=None, directors=[], genres=["x"]),
    ]
    assert sorted(
        people.people_profiles(spark, write_catalogue(tmp_path, movies)).collect()
    ) == [
        ("actor", "a", 5, 1999, 2021, "z", 6.0),
        ("actor", "b", 2, None, None, None, None),
        ("actor", "c", 2, 2020, 2020, "Ｚ", None),
        ("director", "a", 1, 2020, 2020, "x", 9.0),
    ]


@pytest.mark.parametrize("hot", [False, True])
def test_actor_cooccurrence_counts_each_pair_once_per_film_name(
    spark, tmp_path, request, hot
):
    if hot:
        request.getfixturevalue("hot_keys")
    movies = [
        dict(title="one", actors=["b", "a", "a", "", None]),
        dict(title="one", actors=["a", "b", "c"]),
        dict(title="2019《one》HD", actors=["d", "c", "a"], source="site_c"),
        dict(title="one", actors=["c", "d"]),
        *[dict(title="two", url="twice", record_id=100, actors=["a", "b"])] * 2,
        dict(title="three", url=None, record_id=100, actors=["a", "b", "c", "d"]),
        *[dict(title=title, actors=["a", "b"]) for title in (None, "", "《》")],
        *[
            dict(title="four", actors=actors)
            for actors in (None, [], ["a"], ["a", "a"], ["", None])
        ],
    ]
    data_dir = write_catalogue(tmp_path, movies)
    recurring_pairs = [
        ("a", "b", 3),
        ("a", "c", 2),
        ("a", "d", 2),
        ("b", "c", 2),
        ("c", "d", 2),
    ]
    assert (
        sorted(people.actor_cooccurrence(spark, data_dir).collect()) == recurring_pairs
    )
    assert sorted(people.actor_cooccurrence(spark, data_dir, 1).collect()) == sorted(
        [*recurring_pairs, ("b", "d", 1)]
    )

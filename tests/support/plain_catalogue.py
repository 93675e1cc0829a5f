"""Brute-force reference implementations of the iterative catalogue jobs."""

import re
from collections import Counter, defaultdict
from itertools import combinations

from tests.support.tables import read_table_rows


def items(values):
    return frozenset(value for value in values or [] if value)


def parse_rating(movie):
    return (
        float(movie["rating"])
        if re.fullmatch(r"[0-9]+(\.[0-9]+)?", movie["rating"] or "")
        else None
    )


def source_of(movie):
    return "unknown" if movie["source"] is None else movie["source"]


def get_current_movies(folder):
    """Return a mapping from each non-null URL to its latest movie record."""
    movies = sorted(
        read_table_rows(folder, "movies"),
        key=lambda m: (m["crawl_time"] is not None, m["crawl_time"], m["record_id"]),
    )
    return {movie["url"]: movie for movie in movies if movie["url"] is not None}


def build_actor_graph(folder):
    neighbours = defaultdict(set)
    for cast in {items(movie["actors"]) for movie in read_table_rows(folder, "movies")}:
        for actor in cast:
            neighbours[actor] |= cast - {actor}
    return neighbours


def actor_influence(folder):
    graph = build_actor_graph(folder)
    scores = {actor: 1 / len(graph) for actor in graph}
    for _ in range(20):
        dangling_share = sum(
            scores[actor] / len(graph) for actor in graph if not graph[actor]
        )
        scores = {
            a: 0.15 / len(graph)
            + 0.85 * (sum(scores[b] / len(graph[b]) for b in graph[a]) + dangling_share)
            for a in graph
        }
    return [
        dict(actor=actor, neighbours=len(graph[actor]), score=scores[actor])
        for actor in graph
    ]


def actor_separation(folder, origin=None):
    graph = build_actor_graph(folder)
    queue = (
        [origin]
        if origin
        else sorted(graph, key=lambda actor: (-len(graph[actor]), actor))[:1]
    )
    distance = dict.fromkeys(queue, 0)
    for actor in queue:
        for neighbour in graph[actor]:
            if neighbour not in distance:
                distance[neighbour] = distance[actor] + 1
                queue.append(neighbour)
    predecessors = {
        a: min((b for b in graph[a] if distance[b] < distance[a]), default=None)
        for a in distance
    }
    return [
        dict(actor=actor, distance=distance.get(actor), via=predecessors.get(actor))
        for actor in graph
    ]


def film_identity_groups(folder):
    groups, url_by_match_key = {}, {}
    for url, movie in get_current_movies(folder).items():
        groups[url] = {url}
        bracketed_title = re.search("(?s)《(.*?)》", movie["title"] or "")
        year = re.search("[0-9]{4}", f"{movie['year']} {movie['release_date']}")
        titles = [
            bracketed_title[1] if bracketed_title else movie["title"] or "",
            *(movie["english_title"] or "").split("/"),
        ]
        for title in (
            items(title.strip(" ").encode().lower() for title in titles) if year else ()
        ):
            merged_group = (
                groups[url] | groups[url_by_match_key.setdefault((title, year[0]), url)]
            )
            groups.update(dict.fromkeys(merged_group, merged_group))
    return [
        dict(url=url, group_url=min(group), group_size=len(group))
        for url, group in groups.items()
    ]


def frequent_genre_sets(folder, max_size=4, min_movies=5, one_in=500):
    genre_set_counts = Counter(
        tuple(sorted(items(movie["genres"])))
        for movie in get_current_movies(folder).values()
    )
    itemset_counts = Counter()
    total_movies = genre_set_counts.total()
    for genres, movie_count in genre_set_counts.items():
        itemset_counts.update(
            {
                itemset: movie_count
                for size in range(1, max_size + 1)
                for itemset in combinations(genres, size)
            }
        )
    return [
        dict(genres=list(itemset), set_size=len(itemset), n=n, support=n / total_movies)
        for itemset, n in itemset_counts.items()
        if n >= min_movies and one_in * n >= total_movies
    ]

"""Jobs that analyse actors and directors. Two actors are neighbours in the graph if any record lists both."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from reelmill.operators import graph, people
from reelmill.sources.catalogues import read_catalogue


def people_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise every director's and actor's work: movies, active years, main genre and average rating."""
    return people.build_person_profiles(read_catalogue(spark, data_dir))


def actor_cooccurrence(
    spark: SparkSession, data_dir: str, min_films: int = 2
) -> DataFrame:
    """Find actors who appear together in at least `min_films` films."""
    return people.find_frequent_costars(read_catalogue(spark, data_dir), min_films)


def actor_influence(
    spark: SparkSession, data_dir: str, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each actor's PageRank centrality in the co-star graph."""
    with _build_actor_graph(spark, data_dir) as actor_graph:
        return graph.page_rank(actor_graph, steps, damping).toDF(
            "actor", "neighbours", "score"
        )


def actor_separation(
    spark: SparkSession, data_dir: str, origin: str | None = None
) -> DataFrame:
    """Compute each actor's degrees of separation from `origin`, which defaults to the highest-degree actor."""
    with _build_actor_graph(spark, data_dir) as actor_graph:
        return graph.compute_shortest_paths(actor_graph, origin).withColumnRenamed(
            "name", "actor"
        )


def actor_communities(spark: SparkSession, data_dir: str, steps: int = 5) -> DataFrame:
    """Detect communities of actors who mostly work with each other."""
    with _build_actor_graph(spark, data_dir) as actor_graph:
        return graph.detect_communities(actor_graph, steps).withColumnRenamed(
            "name", "actor"
        )


def _build_actor_graph(
    spark: SparkSession, data_dir: str
) -> AbstractContextManager[graph.Graph]:
    return graph.membership_graph(
        people.get_distinct_casts(read_catalogue(spark, data_dir))
    )

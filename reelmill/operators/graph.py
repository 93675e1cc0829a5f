"""Centrality, shortest paths and community detection on an undirected graph.

Each iteration joins the node states to the cached edges and aggregates the messages per receiver.
The cached edges are never reshuffled, hub edges are salted across tasks, and messages are combined
map-side. States are checkpointed, so losing an executor costs at most a few iterations.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame

from reelmill.functions.expressions import named, quoted
from reelmill.operators.ordering import with_global_row_number
from reelmill.operators.skew import HotKeys, join_skewed, with_group_aggregates
from reelmill.session import (
    PARTITIONS_SETTING,
    get_shuffle_partitions,
    temporary_settings,
)
from reelmill.sources.workspace import materialize

_MIN_EDGES_PER_TASK = 50_000
_STEPS_PER_CHECKPOINT = 5
# Label propagation down-weights votes from nodes above this multiple of the mean degree.
_DEGREE_SKEW_FACTOR = 3


@dataclass(frozen=True)
class Graph:
    """An undirected graph prepared for message passing.

    `nodes` maps each `name` to a `node` ID in code-point order, and `degrees` counts its neighbours.
    `edges` holds (`node`, `neighbour`) in both directions, plus one self-loop per node. The
    self-loops carry each node's state to the next iteration without an extra join.
    """

    nodes: DataFrame
    degrees: DataFrame
    edges: DataFrame
    hubs: HotKeys

    def send(self, states: DataFrame, **message_exprs: str) -> DataFrame:
        """Emit one message per state and edge, built from the columns of both. The output `node` is the receiver."""
        senders = self.edges.join(
            self.hubs.replicate(states).hint("shuffle_hash"), self.hubs.join_keys
        )
        return senders.select(*named(node="neighbour", **message_exprs))


@contextmanager
def membership_graph(groups: DataFrame) -> Iterator[Graph]:
    """Yield a graph connecting names that appear in the same `members` array. The arrays should be short.

    Within the context, adaptive query execution is disabled and shuffles match the edge
    partitioning, since every iteration moves the same amount of data and the hubs are already known.
    """
    spark = groups.sparkSession
    nodes, links = _build_nodes_and_edges(groups)
    degrees = materialize(links.groupBy("node").agg(*named(degree="count(*) - 1")))
    hubs = HotKeys.among(degrees, ["node"], "degree")
    (num_tasks,) = degrees.selectExpr(
        f"coalesce(sum(degree), 0) DIV {_MIN_EDGES_PER_TASK} + 2"
    ).first()
    conf_overrides = {
        "spark.sql.adaptive.enabled": "false",
        PARTITIONS_SETTING: str(min(num_tasks, get_shuffle_partitions(spark))),
    }
    with temporary_settings(spark, conf_overrides):
        edges = (
            hubs.scatter(links, ["neighbour"])
            .repartition(*hubs.join_keys)
            .sortWithinPartitions("node")
            .persist()
        )
        try:
            yield Graph(nodes, degrees, edges, hubs)
        finally:
            edges.unpersist()


def _build_nodes_and_edges(groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the nodes and distinct edges. Names are mapped to numeric IDs before pairing."""
    groups = materialize(
        groups.selectExpr("members", "monotonically_increasing_id() AS group")
    )
    members = groups.selectExpr("group", "explode(members) AS name")
    name_counts = with_global_row_number(
        members.groupBy("name").count(), ["name"], "node"
    )
    nodes = name_counts.drop("count")
    edges = (
        HotKeys.among(name_counts, ["name"], "count")
        .join(members, nodes, ["group"])
        .groupBy("group")
        .agg(*named(members="collect_list(node)"))
        .selectExpr("members", "explode(members) AS node")
        .selectExpr("node", "explode(members) AS neighbour")
    )
    return nodes, materialize(edges.distinct())


def page_rank(graph: Graph, iterations: int, damping: float) -> DataFrame:
    """Return each `name` with its `degree` and PageRank `score` after exactly `iterations` iterations.

    Scores start uniform. Isolated nodes distribute their score to all nodes. They all have the base
    score that every node receives, so their contribution is a scalar that needs no pass over the data.
    """
    num_nodes, num_isolated = graph.degrees.selectExpr(
        "greatest(count(*), 1)", "count_if(degree = 0)"
    ).first()
    base_score = 1 / num_nodes

    def score_expr() -> str:
        return f"({base_score!r}D + {damping!r}D * received)"

    def propagate_scores(scores: DataFrame) -> DataFrame:
        nonlocal base_score
        contributions = graph.send(
            scores, share=f"IF(node = neighbour, 0, {score_expr()} / degree)"
        )
        base_score = (1 - damping + damping * num_isolated * base_score) / num_nodes
        return contributions.groupBy("node").agg(
            *named(degree="count(*) - 1", received="sum(share)")
        )

    scores = _run_iterations(
        propagate_scores, graph.degrees.selectExpr("*", "0D AS received"), iterations
    )
    return graph.nodes.join(scores, "node").selectExpr(
        "name", "degree", f"{score_expr()} AS score"
    )


def compute_shortest_paths(graph: Graph, origin: str | None = None) -> DataFrame:
    """Return each `name` with its `distance` from the origin and its predecessor `via`, using breadth-first search.

    Ties between predecessors go to the smallest name. The origin defaults to the highest-degree node.
    Both values are null for unreachable nodes.
    """
    if origin is None:
        start = graph.degrees.orderBy(
            ["degree", "node"], ascending=[False, True]
        ).limit(1)
    else:
        start = graph.nodes.filter(f"name = {quoted(origin)}")
    visited = materialize(
        start.selectExpr("node", "0 AS distance", "node AS parent", "true AS fresh")
    )
    if origin is not None and visited.isEmpty():
        raise ValueError(f"The origin is not in the graph: {origin}")

    def expand_frontier(visited: DataFrame) -> DataFrame:
        """Visit the neighbours of the frontier. Nodes already visited keep their distance and parent."""
        messages = graph.send(
            visited,
            own="node = neighbour",
            fresh="fresh",
            distance="distance",
            parent="IF(node = neighbour, parent, node)",
        )
        return (
            messages.filter("own OR fresh")
            .groupBy("node")
            .agg(
                *named(
                    distance="min(IF(own, distance, distance + 1))",
                    parent="coalesce(min(IF(own, parent, NULL)), min(parent))",
                    fresh="NOT any(own)",
                )
            )
        )

    while not visited.filter("fresh").isEmpty():
        visited = _run_iterations(expand_frontier, visited, _STEPS_PER_CHECKPOINT)
    paths = join_skewed(
        visited,
        graph.nodes.selectExpr("node AS parent", "name AS via"),
        ["parent"],
        ["node"],
    )
    return graph.nodes.join(paths, "node", "left").selectExpr(
        "name", "distance", "IF(distance > 0, via, NULL) AS via"
    )


def detect_communities(graph: Graph, iterations: int) -> DataFrame:
    """Return each `name` with its `community` (the smallest member name) and `community_size`.

    Uses label propagation. Votes have equal weight, except that nodes far above the mean degree
    are down-weighted so that a hub cannot merge all nodes into one community. Weights are
    integers and ties are broken by hash, so the result does not depend on partitioning.
    """
    (threshold,) = graph.degrees.selectExpr(
        f"{_DEGREE_SKEW_FACTOR} * coalesce(sum(degree + 1) DIV count(*), 1)"
    ).first()

    def propagate_labels(labels: DataFrame) -> DataFrame:
        votes = graph.send(
            labels,
            label="label",
            weight=f"1000L * {threshold} DIV greatest(degree, {threshold})",
        )
        # Without hubs, a node's votes fit in one task, so both aggregations can share one shuffle.
        vote_totals = (votes if graph.hubs else votes.repartition("node")).groupBy(
            "node", "label"
        )
        vote_totals = vote_totals.agg(*named(votes="count(*)", weight="sum(weight)"))
        top_label_expr = "max(struct(weight, xxhash64(label), label)).label"
        return vote_totals.groupBy("node").agg(
            *named(degree="sum(votes) - 1", label=top_label_expr)
        )

    labels = _run_iterations(
        propagate_labels, graph.degrees.selectExpr("*", "node AS label"), iterations
    )
    members = materialize(graph.nodes.join(labels.hint("shuffle_hash"), "node"))
    communities = with_group_aggregates(
        members, ["label"], ["node"], community="min(name)", community_size="count(*)"
    )
    return communities.select("name", "community", "community_size")


def _run_iterations(
    step: Callable[[DataFrame], DataFrame], states: DataFrame, iterations: int
) -> DataFrame:
    for iteration in range(1, iterations + 1):
        states = step(states)
        if iteration % _STEPS_PER_CHECKPOINT == 0 or iteration == iterations:
            states = materialize(states)
    return states

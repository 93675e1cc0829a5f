"""Compute connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations is
logarithmic in the length of the longest path, and no step collects an entire component in a single task.
"""

from pyspark.sql import DataFrame

from reelmill.functions.expressions import named
from reelmill.operators.skew import join_skewed, with_group_aggregates
from reelmill.sources.workspace import (
    materialize,
    passing_steps,
    materialize_to_parquet,
)


def component_roots(edges: DataFrame) -> DataFrame:
    """Given edges (`a`, `b`), map each non-root `node` to its `root`, the minimum node in its component."""
    parent_edges = edges.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    parent_edges = materialize(parent_edges.distinct())
    while not _is_star_forest(parent_edges):
        with passing_steps(edges.sparkSession):
            parent_edges = materialize(
                _small_star(materialize_to_parquet(_large_star(parent_edges)))
            )
    return parent_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its current root to that node's own minimum root, if it has one."""
    min_roots = (
        edges.groupBy("node")
        .agg(*named(above="min(root)"))
        .withColumnRenamed("node", "root")
    )
    joined = join_skewed(edges, min_roots, ["root"], ["node"], "left")
    return joined.selectExpr("node", "coalesce(above, root) AS root").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum root, and attach its other roots to that minimum."""
    with_min_root = with_group_aggregates(edges, ["node"], ["root"], least="min(root)")
    return with_min_root.selectExpr(
        "IF(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node that has a root appears in exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, has_root)"
    )
    return (
        endpoints.groupBy("node")
        .agg(*named(unsettled="any(has_root) AND count(*) > 1"))
        .filter("unsettled")
        .isEmpty()
    )

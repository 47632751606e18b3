"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least

from stagelake.operators.skew import salted_join_groups
from stagelake.sources.scratch import Workspace


def connected_components(workspace: Workspace, edges: DataFrame) -> DataFrame:
    """Link each node to its component's minimum node, given edges from ``node`` to a smaller ``parent``.

    The minimum nodes themselves have no output row. The edge count never grows, the number of steps is
    at most the squared logarithm of the component size, and high-degree nodes are salted to avoid skew.
    """
    edges = workspace.store(edges.select("node", "parent").distinct(), "edges")
    while True:
        symmetric_edges = edges.union(edges.select("parent", "node"))
        node_stats = symmetric_edges.groupBy("node").agg(
            least(col("node"), F.min("parent")).alias("least"),
            count("*").alias("degree"),
            count_if(col("parent") < col("node")).alias("parents"),
        )
        node_stats = workspace.store(node_stats, "neighbours")
        if node_stats.filter("parents > 0 AND degree > 1").isEmpty():
            return edges
        large_star_df = salted_join_groups(
            edges,
            node_stats.withColumnRenamed("node", "parent"),
            ["parent"],
            "degree",
            ["node"],
        )
        edges = _small_star(
            workspace,
            workspace.store(
                large_star_df.selectExpr("node", "least AS parent").distinct(), "edges"
            ),
        )


def _small_star(workspace: Workspace, edges: DataFrame) -> DataFrame:
    """Link each node and all its other parents to its minimum parent."""
    min_parents = workspace.store(
        edges.groupBy("node").agg(
            F.min("parent").alias("least"), count("*").alias("degree")
        ),
        "least",
    )
    other_parents = salted_join_groups(
        edges, min_parents, ["node"], "degree", ["parent"]
    ).filter("parent != least")
    new_edges = min_parents.selectExpr("node", "least AS parent").union(
        other_parents.select("parent", "least")
    )
    return workspace.store(new_edges.distinct(), "edges")

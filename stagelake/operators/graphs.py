"""Iterative graph algorithms on a table of directed edges ``source, target``.

Each iteration is a join and an aggregation. State is checkpointed to shared storage every few
iterations to truncate lineage and survive executor loss. Each algorithm runs until convergence
rather than for a fixed number of iterations.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit

from stagelake.sources.scratch import materialize


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-4,
    checkpoint_interval: int = 8,
) -> DataFrame:
    """Compute weighted PageRank (``node``, ``score``, ``out_weight``) from edges with a ``weight``.

    Dangling nodes distribute their score evenly across all nodes. The scores are therefore
    proportional to the solution of ``mass = 1 + damping * (incoming mass)``, which needs no global
    sum per iteration. Once no mass changes by more than ``e`` in an iteration, each has a relative
    error of at most ``e``, so every score ends within a relative ``tolerance`` of the fixed point.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, not {damping}")
    edges = materialize(edges, "edges")
    endpoints = expr("stack(2, source, weight, target, weight * 0) AS (node, weight)")
    nodes = (
        edges.select(endpoints).groupBy("node").agg(F.sum("weight").alias("out_weight"))
    )
    transitions = edges.join(nodes, col("source") == col("node")).select(
        "source", "target", (col("weight") / col("out_weight") * damping).alias("share")
    )
    # Self-loops keep every node in the state and carry its values into the next iteration.
    self_loops = nodes.selectExpr(
        "node AS source", "node AS target", "0D AS share", "out_weight AS own"
    )
    links = materialize(
        transitions.unionByName(self_loops, allowMissingColumns=True), "links"
    )

    state = links.filter(isnotnull("own")).selectExpr(
        "source AS node", f"{1 / (1 - damping)}D AS mass0"
    )
    while True:
        for step in range(checkpoint_interval):
            state = _propagate_mass(state, links, step)
        state, total_mass, max_delta = _extrapolate(
            materialize(state, "ranks"), checkpoint_interval
        )
        if max_delta <= tolerance / (2 + tolerance):
            return state.select(
                "node", (col("mass0") / total_mass).alias("score"), "out_weight"
            )
        state = state.drop("out_weight")


def _propagate_mass(state: DataFrame, links: DataFrame, step: int) -> DataFrame:
    """Run one iteration, adding ``mass<step + 1>`` to a state that has ``mass0`` to ``mass<step>``."""
    previous_masses = [
        expr(f"max(mass{n}) FILTER (WHERE own IS NOT NULL) AS mass{n}")
        for n in range(step + 1)
    ]
    next_mass = expr(f"1 + sum(mass{step} * share) AS mass{step + 1}")
    return (
        state.withColumnRenamed("node", "source")
        .join(links, "source")
        .groupBy(expr("target AS node"))
        .agg(*previous_masses, next_mass, expr("max(own) AS out_weight"))
    )


def _extrapolate(masses: DataFrame, steps: int) -> tuple[DataFrame, float, float]:
    """Extrapolate a new ``mass0`` from successive iterates. Also return its total and maximum delta.

    Reduced rank extrapolation picks the combination with the smallest residual, roughly halving the
    iteration count. It is used only if its residual is below the last iterate's, so it cannot diverge.
    """
    deltas = [f"(mass{n + 1} - mass{n})" for n in range(steps)]
    dot_products = masses.selectExpr(
        *(f"coalesce(sum({a} * {b}), 0)" for a in deltas for b in deltas)
    ).first()
    gram = np.reshape(dot_products, (steps, steps))
    coefficients = np.linalg.solve(
        gram + np.diag(np.diag(gram) * 1e-12 + 1e-24), np.ones(steps)
    )

    candidates, metric_exprs = [], []
    for weights in (np.eye(steps)[-1], coefficients / coefficients.sum()):
        mass_sql = " + ".join(
            f"{weight}D * mass{n + 1}" for n, weight in enumerate(weights)
        )
        delta_sql = " + ".join(
            f"{weight}D * {term}" for weight, term in zip(weights, deltas)
        )
        candidates.append(
            masses.selectExpr("node", f"{mass_sql} AS mass0", "out_weight")
        )
        metric_exprs.append(
            f"array(sum(abs({delta_sql})), sum({mass_sql}), max(abs({delta_sql})))"
        )
    metrics = masses.selectExpr(*metric_exprs).first()
    (_, total_mass, max_delta), best_state = min(
        zip(metrics, candidates), key=lambda pair: pair[0][0] or 0
    )
    return best_state, total_mass or 1.0, max_delta or 0.0


def shortest_paths(
    edges: DataFrame, origins: DataFrame, checkpoint_interval: int = 5
) -> DataFrame:
    """Compute the minimum ``cost`` from any of the ``origins`` to each reachable ``node``.

    Edges must have a positive integer ``cost``. ``hops`` is the fewest edges among the cheapest paths.
    """
    edges = materialize(edges, "edges")
    state = origins.selectExpr("node", "struct(0L AS cost, 0L AS hops) AS best")
    # Zero-cost self-loops let one aggregation compare a node's current best path with new candidates.
    self_loops = (
        edges.selectExpr("target AS node")
        .union(origins.select("node"))
        .distinct()
        .selectExpr("node AS source", "node AS target", "0L AS cost", "0L AS hops")
    )
    links = materialize(
        edges.withColumn("hops", lit(1)).unionByName(self_loops), "links"
    )
    while True:
        for _ in range(checkpoint_interval):
            state = _relax_edges(state, links)
        state = materialize(state, "paths")
        if state.filter("NOT best <=> previous").isEmpty():
            return state.select("node", "best.cost", "best.hops")


def _relax_edges(state: DataFrame, links: DataFrame) -> DataFrame:
    return (
        state.selectExpr("node AS source", "best")
        .join(links, "source")
        .groupBy(col("target").alias("node"))
        .agg(
            expr(
                "min(struct(best.cost + cost AS cost, best.hops + hops AS hops)) AS best"
            ),
            expr("min(best) FILTER (WHERE hops = 0) AS previous"),
        )
    )


def successor_components(nodes: DataFrame) -> DataFrame:
    """Label the connected components of a graph where each ``node`` has at most one ``successor``.

    Every successor must also appear as a node. All paths in a component end in the same cycle or
    sink, whose minimum node becomes the ``component`` label. Pointer jumping doubles the path length
    in each iteration, so a chain of n nodes takes about log2(n) iterations.
    """
    state = materialize(
        nodes.selectExpr(
            "node", "successor", "coalesce(successor, node) AS ahead", "node AS least"
        ),
        "walks",
    )
    while True:
        jump_targets = state.selectExpr(
            "node AS ahead", "ahead AS further", "least AS component"
        )
        state = materialize(
            state.drop("component")
            .join(jump_targets, "ahead")
            .selectExpr(
                "node",
                "successor",
                "further AS ahead",
                "least(least, component) AS least",
                "component",
            ),
            "walks",
        )
        successor_labels = state.selectExpr(
            "node AS successor", "component AS next_component"
        )
        if (
            state.join(successor_labels, "successor")
            .filter("component != next_component")
            .isEmpty()
        ):
            return state.select("node", "successor", "component")

"""Distributed connected components over an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tauline.plans.materialize import Stage, checkpoint


def connected_components(links: DataFrame, stage: Stage = checkpoint) -> DataFrame:
    """Return ``(node, component_id)`` for every linked node except each component's smallest, which is its id.

    ``links`` has two id columns. Each iteration redirects the edge from a node to its minimum neighbour to that
    neighbour's own minimum (pointer jumping), and moves its other edges to the minimum neighbours of their endpoints
    (based on Liu and Tarjan 2019). Path lengths halve until every component is a star. An iteration is a partial
    aggregate and two joins on materialized tables. Adaptive query execution splits their skewed keys, so the edges of
    a high-degree node are never collected in a single task.
    """
    edges = stage(_canonicalize_edges(links))
    while True:
        endpoints = edges.selectExpr(
            "stack(2, node, parent, parent, parent) AS (node, neighbour)"
        )
        nodes = stage(
            endpoints.groupBy("node").agg(
                F.min("neighbour").alias("lowest"), F.count("*").alias("n_edges")
            )
        )
        if nodes.filter("lowest < node AND n_edges > 1").isEmpty():
            return edges.toDF("node", "component_id")
        min_neighbours = nodes.drop("n_edges")
        joined = edges.join(min_neighbours, "node").join(
            min_neighbours.toDF("parent", "beyond"), "parent"
        )
        edges = stage(
            _canonicalize_edges(
                joined.selectExpr("IF(parent = lowest, node, lowest)", "beyond")
            )
        )


def _canonicalize_edges(links: DataFrame) -> DataFrame:
    """Drop self-loops, orient edges from the larger ``node`` to the smaller ``parent``, and deduplicate."""
    return (
        links.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS parent")
        .distinct()
    )

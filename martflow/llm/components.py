"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The edge count never grows, the number of rounds is logarithmic in the component size, and a
node's neighbours are only aggregated or joined, never collected into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.operators.joins import broadcast_if_small, skew_join
from martflow.session import checkpoint, checkpoint_iteration


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the undirected edges (``a``, ``b``) to its component's ``root``.

    The root is the smallest node in the component. Roots have no output row of their own.
    """
    edges = input_edges.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    while True:
        edges = checkpoint_iteration(edges.distinct())
        endpoints = edges.selectExpr("stack(2, high, low, low, low) AS (node, reached)")
        nodes = checkpoint(
            endpoints.groupBy("node").agg(
                F.min("reached").alias("least"), F.count("*").alias("degree")
            )
        )
        num_nodes, num_internal = nodes.selectExpr(
            "count(*)", "count_if(least < node AND degree > 1)"
        ).first()
        if not num_internal:
            return edges.selectExpr("high AS node", "low AS root")

        # Large star: connect each node's larger neighbours to the minimum of its neighbourhood.
        min_by_low = broadcast_if_small(
            nodes.selectExpr("node AS low", "least"), num_nodes
        )
        edges = skew_join(edges, min_by_low, ["low"]).selectExpr("high", "least AS low")
        # Small star: connect each node and its smaller neighbours to the minimum among them.
        min_by_high = broadcast_if_small(
            edges.groupBy("high").agg(F.min("low").alias("least")), num_nodes
        )
        edges = skew_join(edges, min_by_high, ["high"]).selectExpr(
            "if(low = least, high, low) AS high", "least AS low"
        )

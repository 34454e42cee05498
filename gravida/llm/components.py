"""Connected components of a graph represented as an edge list DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gravida.llm.execution import salted_join
from gravida.sources.scratch import stored


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the minimum node of its connected component, returned as ``parent``.

    Input edges must satisfy ``parent <= node``. The minimum node of a component has no output row.
    Each iteration redirects a node's minimum edge to its grandparent and moves both endpoints of
    its other edges up, halving path lengths. No task ever has to hold a whole component in memory.
    """
    edges = edges.select("node", "parent").filter(F.col("node") != F.col("parent"))
    while True:
        endpoints = edges.select(
            F.explode(F.array("node", "parent")).alias("end"), "parent"
        )
        min_parents = stored(
            endpoints.groupBy("end").agg(F.min("parent"), F.count("*"))
        )
        for endpoint in ("node", "parent"):
            edges = salted_join(
                edges, min_parents.toDF(endpoint, f"above_{endpoint}", "size"), endpoint
            ).drop("size")
        is_min_edge = F.col("parent") == F.col("above_node")
        new_src = F.when(is_min_edge, F.col("node")).otherwise(F.col("above_node"))
        new_dst = F.col("above_parent")
        updated_edges = edges.filter(new_src != new_dst).select(
            F.greatest(new_src, new_dst).alias("node"),
            F.least(new_src, new_dst).alias("parent"),
            (~is_min_edge | (F.col("parent") != new_dst)).alias("moved"),
        )
        updated_edges = stored(updated_edges.distinct())
        edges = updated_edges.drop("moved")
        if updated_edges.filter("moved").isEmpty():
            return edges

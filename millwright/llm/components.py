"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); the component is its smallest node.

    Each round gives a node the smallest label among its neighbours, then the label
    of that label, so a chain's length about halves. Nodes with very many edges are
    reduced before the shuffle.
    """
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).where("a != b").distinct(), "graph")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "labels")
    while True:
        near = both.join(labels, both.b == labels.node).groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        smaller = stored(
            labels.join(near, "node").select("node", "component", F.least("component", "near").alias("next")), "smaller-labels"
        )
        jump = smaller.select(F.col("node").alias("next"), F.col("next").alias("further"))
        found = stored(
            smaller.join(jump, "next", "left").select("node", "component", F.least("next", "further").alias("next")), "next-labels"
        )
        changed = not found.where("component != next").isEmpty()
        labels = found.select("node", F.col("next").alias("component"))
        if not changed:
            return labels

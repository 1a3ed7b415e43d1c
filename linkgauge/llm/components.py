"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgauge.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the edges ``a``, ``b`` (integers).

    Every round gives a node the smallest label among its neighbours and then
    follows that label once more, so paths shrink by half or more each time. Labels
    are written to shared storage between rounds. Nodes without an edge to
    another node may be missing.
    """
    both = materialize(edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(),
                       "graph-edges")
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")),
                         "graph-labels")
    while True:
        near = (both.join(labels.select(F.col("node").alias("b"), "component"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        lower = labels.join(near, "node").select("node", "component", F.least("component", "near").alias("low"))
        jump = labels.select(F.col("node").alias("low"), F.col("component").alias("lowest"))
        moved = materialize(lower.join(jump, "low").select(
            "node", F.least("low", "lowest").alias("component"),
            (F.least("low", "lowest") < F.col("component")).alias("changed")), "graph-labels")
        labels = moved.select("node", "component")
        if moved.filter("changed").isEmpty():
            return labels

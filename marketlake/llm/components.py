"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of links (``a``, ``b``); the component is its smallest node.

    Each round a node takes the smallest label among itself and its neighbours,
    then the label which that label holds, so long chains halve. The loop ends
    when a round changes nothing. Labels live in the checkpoint folder; only
    the number of changes reaches the driver.
    """
    both = links.select("a", "b").union(links.select(F.col("b"), F.col("a"))).checkpoint(eager=True)
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component"))
    while True:
        offered = (
            both.join(labels, both["b"] == labels["node"])
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("_near"))
        )
        stepped = labels.join(offered, "node").select("node", "component", F.least("component", "_near").alias("_step"))
        hops = labels.select(F.col("node").alias("_step"), F.col("component").alias("_hop"))
        moved = (
            stepped.join(hops, "_step")
            .select("node", F.least("_step", "_hop").alias("component"), (F.least("_step", "_hop") < F.col("component")).alias("_moved"))
            .checkpoint(eager=True)
        )
        labels = moved.select("node", "component")
        if moved.where("_moved").isEmpty():
            return labels

"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected(edges: DataFrame) -> DataFrame:
    """For every node of the edges (columns a and b, of any type that has an order) the least
    node that it is connected with: node and component.

    Each round gives a node the least label among its own and its neighbours', then that
    label's own label, which halves long paths; rounds end when no label changes. Labels are
    written to the checkpoint folder after each round, so a lost executor costs one round.
    """
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a != b").distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least")).select("node", F.least("node", "least").alias("component")).checkpoint()
    while True:
        heard = both.join(labels, both["a"] == labels["node"]).groupBy(F.col("b").alias("node")).agg(F.min("component").alias("heard"))
        nearer = labels.join(heard, "node").select("node", F.col("component").alias("before"), F.least("component", "heard").alias("component"))
        step = labels.select(F.col("node").alias("component"), F.col("component").alias("next"))
        moved = nearer.join(step, "component").select("node", F.least("component", "next").alias("component"), "before").checkpoint()
        if moved.where("component != before").isEmpty():
            return moved.select("node", "component")
        labels = moved.select("node", "component")

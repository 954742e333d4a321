"""Connected components of a link table, by label propagation with pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyroutes.session import checkpoint_small


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is named by its smallest node.

    Each round a node takes the smallest label around it and then that label's
    own label, so the number of rounds grows with the logarithm of a
    component's diameter.  Runs until no label changes.
    """
    edges = checkpoint_small(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = checkpoint_small(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label")))
    while True:
        offers = (
            edges.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("label").alias("offer"))
        )
        near = labels.join(offers, "node").select("node", F.col("label").alias("old"), F.least("label", "offer").alias("via"))
        jump = labels.select(F.col("node").alias("via"), F.col("label").alias("far"))
        step = checkpoint_small(
            near.join(jump, "via", "left").select("node", "old", F.least("via", F.coalesce("far", "via")).alias("label"))
        )
        labels = step.drop("old")
        if not step.where("label < old").limit(1).count():
            return labels.withColumnRenamed("label", "component")

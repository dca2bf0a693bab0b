"""Connected components of a graph that is kept as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.session import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) of every id in ``links`` (a, b): the smallest id it is linked to,
    directly or not.

    Every id takes the smallest label around it, then that label's own label, until
    nothing changes. Jumping from label to label halves the way that is left, so the
    rounds grow with the logarithm of the longest chain. Each round is stored in the
    checkpoint folder. A link to an id itself is allowed; null ids are dropped.
    """
    checkpoint_dir(links.sparkSession)
    links = links.select("a", "b").dropna()
    links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = links.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("id"), F.least("a", "m").alias("component"))
    labels = labels.checkpoint()
    while True:
        around = (
            links.join(labels, links["b"] == labels["id"])
            .groupBy("a")
            .agg(F.min("component").alias("smallest"))
            .withColumnRenamed("a", "id")
        )
        nearer = labels.join(around, "id").select(
            "id", F.least("component", "smallest").alias("component"), F.col("component").alias("old")
        )
        of_label = labels.select(F.col("id").alias("component"), F.col("component").alias("next"))
        moved = (
            nearer.join(of_label, "component")
            .select("id", F.least("component", "next").alias("component"), "old")
            .checkpoint()
        )
        labels = moved.select("id", "component")
        if moved.where("component < old").isEmpty():
            return labels

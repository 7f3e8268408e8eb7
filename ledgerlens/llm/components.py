"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node, label`` for every node of the links ``a, b``; the label is the smallest node of its component.

    Each round points every node at its smallest neighbour and moves the links to
    those, which at least halves the nodes that still have one; it goes on until no
    link joins two nodes. Links and labels are written between the rounds and never
    gathered in one place.
    """
    links = materialize(links.select("a", "b").where("a != b").distinct())
    ends = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    labels = ends.select("node", F.col("node").alias("label"))
    while not links.isEmpty():
        both = links.select("a", "b").union(links.select("b", "a"))
        parents = materialize(both.groupBy(F.col("a").alias("from")).agg(F.least("from", F.min("b")).alias("to")))
        labels = materialize(labels.join(parents, F.col("label") == F.col("from"), "left").select(
            "node", F.coalesce("to", "label").alias("label")))
        moved = links.join(parents, F.col("a") == F.col("from")).select(F.col("to").alias("a"), "b")
        moved = moved.join(parents, F.col("b") == F.col("from")).select("a", F.col("to").alias("b"))
        links = materialize(moved.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                            .distinct())
    return labels

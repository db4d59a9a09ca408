"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.session import materialize


def _stars(links: DataFrame, large: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest among them and the node.

    The large star moves the neighbours above the node, the small star the node and those
    below it. Hot nodes are aggregated before the shuffle and joined by Spark's skew join.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    around = both if large else both.filter(F.col("b") < F.col("a"))
    centres = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("centre"))
    moved = around.join(centres, "a")
    if large:
        moved = moved.filter(F.col("b") > F.col("a")).select("b", "centre")
    else:
        moved = moved.select("b", "centre").unionByName(centres.select(F.col("a").alias("b"), "centre"))
    return moved.filter(F.col("b") != F.col("centre")).select(F.col("b").alias("a"), F.col("centre").alias("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` of every node but the smallest of its component, which is the component.

    ``links`` has long columns ``a`` and ``b``; direction, repeats and self-links do not
    matter. Large and small stars alternate until each component is one star; the number
    of passes grows with the logarithm of the component size. Each pass is written to the
    shared folder, so a lost executor costs one pass at most.
    """
    links = materialize(links.filter(F.col("a") != F.col("b")).select("a", "b").distinct())
    before = None
    while True:
        digest = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if digest == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = digest
        links = materialize(_stars(_stars(links, large=True), large=False))

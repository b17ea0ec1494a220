"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bayline.session import write_and_read


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every node of ``links`` (columns ``a`` and ``b``, long).

    ``root`` is the smallest node of the component.  Every round hangs each node's larger
    neighbours, and then its smaller ones, under the smallest neighbour; this ends with one
    star per component after about as many rounds as the logarithm of the longest path.
    Minima are aggregated before they are joined back, so a node with very many links is no
    single task, and every round is written to the shared folder.
    """
    edges = write_and_read(links.where("a <> b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        hung = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        # A node that is the largest among its neighbours keeps its link to the lowest.
        down = hung.unionByName(edges.join(lowest, "u").select("u", F.col("low").alias("v"))).where("u <> v").distinct()
        down = write_and_read(down, "links")
        least = down.groupBy("u").agg(F.min("v").alias("low"))
        edges = write_and_read(
            down.join(least, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
            .unionByName(least.select("u", F.col("low").alias("v"))).where("u <> v").distinct(), "links")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())

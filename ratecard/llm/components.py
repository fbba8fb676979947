"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecard.session import materialize


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest node among them and itself.

    With ``larger``, the neighbours above the node are relinked, else the node
    and its neighbours below.  The smallest neighbour is an aggregation that
    combines before the shuffle, so a node with very many links is no hot group.
    """
    if larger:
        links = links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    smallest = links.groupBy("high").agg(F.min("low").alias("least"))
    joined = links.join(smallest.withColumn("least", F.least("least", "high")), "high")
    if larger:
        moved = joined.where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    else:
        moved = joined.select(F.col("low").alias("high"), F.col("least").alias("low")).union(
            joined.select("high", F.col("least").alias("low"))
        )
    return moved.where("low < high").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, component) of every node that has a link to another one.

    ``links`` has two columns of node numbers; their order, repeated links,
    links of a node to itself and nulls do not matter.  A component is named by
    its smallest node.  Alternating large-star and small-star steps turn every
    component into a star around that node in few rounds; each round's links
    are written to the shared folder, so a lost executor repeats one round only.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    links = materialize(links.where("low < high").distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            )
        before = state
        links = materialize(_star(_star(links, larger=True), larger=False), "links")

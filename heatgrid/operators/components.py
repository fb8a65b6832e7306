"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatgrid.session import stored


def _contract(links: DataFrame, large: bool) -> DataFrame:
    """One step: hook neighbours to the smallest neighbour of each node.

    The large step hooks a node's larger neighbours, the small step its smaller
    ones and the node itself. Both keep the components as they are.
    """
    if large:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = links.groupBy("a").agg(F.min("b").alias("m"))
    hooked = links.join(lowest, "a").select("a", "b", F.least("a", "m").alias("m"))
    if large:
        moved = hooked.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = hooked.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
    return moved.filter("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node that is not the smallest of its component.

    ``links`` has two columns ``a`` and ``b`` of one orderable type; the
    component is its smallest node. Self links and repeats are harmless, links
    with a null are left out. The number of steps grows with the logarithm of
    the longest chain; links already shaped as stars end after one step. Each
    step is written to shared storage, so a lost executor repeats one step.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    links = stored(links, "components")
    mark = None
    while True:
        links = stored(_contract(_contract(links, large=True), large=False), "components")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        mark = now

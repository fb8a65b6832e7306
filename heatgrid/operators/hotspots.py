"""Clusters of readings that chains of short distances connect.

Positions are gathered in square tiles so small that everything in a tile is
within reach of everything else there. Only tiles are then linked and followed
to their clusters, so a spot with very many readings costs one node.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatgrid.operators.components import connected_components
from heatgrid.operators.grid import cell_of, cells_of_box, default_grid, salt_hot_cells
from heatgrid.operators.spatial import LOC, with_location
from heatgrid.session import stored

RANK_IDS = 100_000


def cluster_points(points: DataFrame, distance: float = 100.0, key: str = "point_id") -> DataFrame:
    """Add ``cluster``, the smallest key that chains of steps of at most ``distance`` Web Mercator units reach.

    Points need usable coordinates. ``key`` is unique.
    """
    side = distance / math.sqrt(2) * (1 - 1e-9)
    tiles = [cell_of(F.col(c), side).alias(t) for c, t in zip(LOC, ("tx", "ty"))]
    placed = stored(with_location(points).select("*", *tiles), "cluster-points")
    nodes = placed.groupBy("tx", "ty").agg(F.min(key).alias("node"))
    spots = stored(placed.select("tx", "ty", *LOC).distinct().join(nodes, ["tx", "ty"]), "cluster-spots")
    spec = default_grid(distance)
    x, y = F.col("lx"), F.col("ly")
    near = cells_of_box(x - distance, y - distance, x + distance, y + distance, spec.cell_size)
    left = spots.select("node", *LOC, cell_of(x, spec.cell_size).alias("cx"), cell_of(y, spec.cell_size).alias("cy"))
    right = spots.select(F.col("node").alias("other"), x.alias("ox"), y.alias("oy"), F.explode(near).alias("c"))
    right = right.select("other", "ox", "oy", "c.cx", "c.cy")
    left, right = salt_hot_cells(left, right, ["node", *LOC], ["other", "ox", "oy"], spec)
    links = left.join(right, ["cx", "cy", "salt_shape", "salt_probe"]).where(
        (F.col("node") < F.col("other")) & (F.hypot(x - F.col("ox"), y - F.col("oy")) <= distance))
    tied = connected_components(links.select(F.col("node").alias("a"), F.col("other").alias("b")).distinct())
    found = nodes.join(tied, "node", "left").select("tx", "ty", F.coalesce("component", "node").alias("cluster"))
    return placed.join(found, ["tx", "ty"]).drop("tx", "ty", *LOC)


def ranked_by_size(clusters: DataFrame, size: str, key: str, name: str) -> DataFrame:
    """Add the rank by ``size`` descending, then ``key``, from 1 and without ties.

    Rows are numbered within ranges of keys of one size, and ranges by a
    window over their counts, so no task sorts the whole table.
    """
    rows = clusters.withColumn("_range", F.floor(F.col(key) / RANK_IDS))
    before = Window.orderBy(F.desc(size), "_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(size, "_range").agg(F.count("*").alias("_n")).select(
        size, "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    row = F.row_number().over(Window.partitionBy(size, "_range").orderBy(key))
    return rows.withColumn("_row", row).join(starts, [size, "_range"]).withColumn(
        name, F.col("_start") + F.col("_row")).drop("_range", "_row", "_start")

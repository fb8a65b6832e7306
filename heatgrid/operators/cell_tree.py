"""A tree of cells with pre-summed footprints, for sums inside buffers.

Footprints are gathered into small cells and these into larger ones. Every cell
keeps the number and total area of its footprints and the box around all their
vertices. A buffer that covers the whole box takes the sums, one that misses it
takes nothing, and only where its edge crosses the box are the cells or footprints
below looked at. So the exact test runs for footprints along the edge alone.

The tree hangs together in one row per large cell: a join brings it to a position
once, and going down a level is an ``explode`` without another shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatgrid.functions import geometry as G
from heatgrid.operators.grid import cell_of
from heatgrid.session import stored

# Distinct footprints in one row.
TREE_SHAPES = 2000
BOX = ("xmin", "xmax", "ymin", "ymax")
# Inside this share of its radius a 64-gon surely holds a place, whatever the rounding.
SURELY_INSIDE = math.cos(math.pi / 64) * (1 - 1e-9)


def box_distances(x: Column, y: Column, xmin: Column, xmax: Column, ymin: Column, ymax: Column) -> tuple[Column, Column]:
    """Distances from (x, y) to the nearest and the farthest place of a box."""
    return (F.hypot(F.greatest(xmin - x, x - xmax, F.lit(0.0)), F.greatest(ymin - y, y - ymax, F.lit(0.0))),
            F.hypot(F.greatest(F.abs(xmin - x), F.abs(xmax - x)), F.greatest(F.abs(ymin - y), F.abs(ymax - y))))


def _gathered(shapes: DataFrame, keys: list[str]) -> DataFrame:
    """One node per ``keys``: sums, box and the array of the nodes below, from rows with a ``node``."""
    node = {c: F.col(f"node.{c}") for c in ("n", "area", *BOX)}
    found = shapes.groupBy(*keys).agg(
        F.sum(node["n"]).alias("n"), F.sum(node["area"]).alias("area"),
        *[(F.min if c.endswith("min") else F.max)(node[c]).alias(c) for c in BOX], F.collect_list("node").alias("below"))
    return found.select(*keys, F.struct("n", "area", *BOX, "below").alias("node"))


def build_tree(shapes: DataFrame, cell_size: float) -> DataFrame:
    """Rows (cx, cy, px, py, part, node) from distinct footprints of ``mult`` copies with vertices, box and area.

    A large cell has half the width of a grid cell, a small one a quarter.
    Large cells with very many footprints are cut into parts.
    """
    first = F.get("verts", 0)
    large, small = ([cell_of(first[c], cell_size / n) for c in ("x", "y")] for n in (2, 4))
    shapes = stored(shapes.select(
        "cx", "cy", large[0].alias("px"), large[1].alias("py"), small[0].alias("qx"), small[1].alias("qy"),
        F.struct(F.col("mult").alias("n"), (F.col("mult") * F.col("bldg_area_m2")).alias("area"), *BOX,
                 F.col("verts").alias("below")).alias("node")), "footprint-shapes")
    parent = ["cx", "cy", "px", "py"]
    crowded = shapes.groupBy(*parent).agg(F.count("*").alias("_n")).where(F.col("_n") > TREE_SHAPES)
    parts = F.coalesce(F.ceil(F.col("_n") / TREE_SHAPES), F.lit(1))
    shapes = shapes.join(crowded, parent, "left").withColumn("part", F.pmod(F.xxhash64("node.below"), parts).cast("int"))
    cells = _gathered(shapes, [*parent, "part", "qx", "qy"])
    return _gathered(cells, [*parent, "part"])


def sums_in_buffers(pairs: DataFrame, radii: list[int], place: list[str]) -> DataFrame:
    """``bldg_count_{r}m`` and ``bldg_area_m2_{r}m`` per ``place`` from pairs of a position ``lx, ly`` and a tree row.

    A footprint counts when all its vertices lie inside the buffer. Places with
    none in the largest buffer get no row.
    """
    x, y = F.col("lx"), F.col("ly")
    zero = F.lit(0.0)
    rows = pairs.select(*place, *[c for c in ("lx", "ly") if c not in place], "node", *[
        c for r in radii for c in (F.lit(True).alias(f"open_{r}"), F.lit(0).cast("long").alias(f"n_{r}"), zero.alias(f"a_{r}"))])
    for level in ("large", "small", "footprint"):
        n, area, xmin, xmax, ymin, ymax = (F.col(f"node.{c}") for c in ("n", "area", *BOX))
        near, far = box_distances(x, y, xmin, xmax, ymin, ymax)
        rows = rows.withColumns({"_far": far, "_near": near})
        inside = {r: F.col(f"open_{r}") & (F.col("_far") <= r * SURELY_INSIDE) for r in radii}
        crossed = {r: F.col(f"open_{r}") & (F.col("_far") > r * SURELY_INSIDE) & (F.col("_near") <= r) for r in radii}
        any_crossed = F.greatest(*crossed.values(), F.lit(False))
        if level == "footprint":
            # The exact test, for footprints at an edge only.
            rows = rows.withColumn("_reach", F.when(any_crossed, G.max_reach(F.col("node.below"), x, y)))
            inside = {r: inside[r] | (crossed[r] & (F.col("_reach") <= r)) for r in radii}
        rows = rows.withColumns({f"n_{r}": F.col(f"n_{r}") + F.when(inside[r], n).otherwise(0) for r in radii} | {
            f"a_{r}": F.col(f"a_{r}") + F.when(inside[r], area).otherwise(0.0) for r in radii} | {
            f"open_{r}": crossed[r] for r in radii})
        if level != "footprint":
            kept = [c for c in rows.columns if c not in ("node", "_far", "_near", "_at")]
            rows = rows.select(*kept, F.posexplode_outer(F.when(any_open(radii), F.col("node.below"))).alias("_at", "node"))
            # What was summed above goes down with the first of the nodes below.
            first = F.coalesce(F.col("_at") == 0, F.lit(True))
            rows = rows.withColumns({c: F.when(first, F.col(c)).otherwise(0) for r in radii for c in (f"n_{r}", f"a_{r}")})
    sums = rows.groupBy(*place).agg(*[a for r in radii for a in (
        F.sum(f"n_{r}").alias(f"bldg_count_{r}m"), F.sum(f"a_{r}").alias(f"bldg_area_m2_{r}m"))])
    return sums.where(F.col(f"bldg_count_{max(radii)}m") > 0)


def any_open(radii: list[int]):
    """Whether the edge of any buffer crosses the node."""
    return F.greatest(*[F.col(f"open_{r}") for r in radii], F.lit(False))

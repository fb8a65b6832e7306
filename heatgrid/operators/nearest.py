"""The nearest shape to each position, however remote.

Shapes are cut into segments and listed under the grid cells they touch. A position
first looks into its own and the eight cells around; whatever is closer than a
cell's width is found there. The few positions without such an answer go down a
pyramid of cells instead: on every level they keep only the cells that may hold the
nearest segment, judged by the box around each cell's segments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from heatgrid.functions import geometry as G
from heatgrid.operators.areas import within_areas
from heatgrid.operators.features import join_positions
from heatgrid.operators.grid import JOIN_COLS, GridSpec, salt_hot_cells
from heatgrid.operators.spatial import LOC, point_locations, probe_cells, segment_cells
from heatgrid.schema import CRS_LONLAT, layer_crs
from heatgrid.session import stored

CELL = 100.0
# Each level of the pyramid has eight times wider cells than the one below.
LEVEL_BITS = 3
ENDS = ("ax", "ay", "bx", "by")


def _segments(shapes: DataFrame, key: str, edges: Column) -> DataFrame:
    """(id, ax, ay, bx, by, cx, cy): the finite segments of every shape, once per cell they may touch."""
    found = shapes.select(F.col(key).alias("id"), F.explode(edges).alias("s")).select(
        "id", *[F.col(f"s.{end}.{c}").alias(end + c) for end in "ab" for c in "xy"])
    found = found.toDF("id", *ENDS).where(" and ".join(f"abs({c}) < double('Infinity')" for c in ENDS))
    return found.withColumn("_c", F.explode(segment_cells(0.0, CELL))).select("id", *ENDS, "_c.cx", "_c.cy")


def _closest(pairs: DataFrame) -> DataFrame:
    """(lx, ly, dist, id): the segment closest to each position among its pairs."""
    x, y = F.col("lx"), F.col("ly")
    dist = G.segment_distance(F.col("ax") - x, F.col("ay") - y, F.col("bx") - F.col("ax"), F.col("by") - F.col("ay"))
    return pairs.groupBy(*LOC).agg(F.min(F.struct(dist.alias("dist"), "id")).alias("_best")).select(*LOC, "_best.*")


def _down_the_pyramid(positions: DataFrame, segments: DataFrame) -> DataFrame:
    """(lx, ly, cx, cy): the cells that may hold the segment nearest to each position."""
    low_x, high_x, low_y, high_y = segments.agg(F.min("cx"), F.max("cx"), F.min("cy"), F.max("cy")).first()
    if low_x is None:
        return positions.select(*LOC, *[F.lit(None).cast("long").alias(c) for c in ("cx", "cy")]).limit(0)
    boxes = stored(segments.groupBy((F.col("cx") - low_x).alias("cx"), (F.col("cy") - low_y).alias("cy")).agg(
        *[f(g(a, b)).alias(n) for n, f, g, a, b in (
            ("xmin", F.min, F.least, "ax", "bx"), ("xmax", F.max, F.greatest, "ax", "bx"),
            ("ymin", F.min, F.least, "ay", "by"), ("ymax", F.max, F.greatest, "ay", "by"))]), "segment-boxes")
    x, y, zero = F.col("lx"), F.col("ly"), F.lit(0.0)
    nearest = F.hypot(F.greatest(F.col("xmin") - x, x - F.col("xmax"), zero), F.greatest(F.col("ymin") - y, y - F.col("ymax"), zero))
    farthest = F.hypot(F.greatest(F.abs(F.col("xmin") - x), F.abs(F.col("xmax") - x)),
                       F.greatest(F.abs(F.col("ymin") - y), F.abs(F.col("ymax") - y)))
    levels = -(-max(high_x - low_x, high_y - low_y).bit_length() // LEVEL_BITS)
    kept = positions.select(*LOC, *[F.lit(0).cast("long").alias(c) for c in ("px", "py")])
    for level in reversed(range(max(levels, 1))):
        shift = level * LEVEL_BITS
        cells = boxes.groupBy(*[F.shiftright(f"c{c}", shift).alias(f"c{c}") for c in "xy"]).agg(
            *[f(c).alias(c) for c, f in (("xmin", F.min), ("xmax", F.max), ("ymin", F.min), ("ymax", F.max))])
        cells = cells.withColumns({f"p{c}": F.shiftright(f"c{c}", LEVEL_BITS) for c in "xy"})
        if level >= levels - 2:  # at most 64 and 4096 cells
            cells = F.broadcast(cells)
        # The cell with the closest far corner surely holds a segment nearer than that.
        bound = F.min(farthest).over(Window.partitionBy(*LOC))
        kept = kept.join(cells, ["px", "py"]).withColumns({"_near": nearest, "_bound": bound}).where("_near <= _bound").select(
            *LOC, F.col("cx").alias("px"), F.col("cy").alias("py"))
    return kept.select(*LOC, (F.col("px") + low_x).alias("cx"), (F.col("py") + low_y).alias("cy"))


def nearest_segments(positions: DataFrame, segments: DataFrame) -> DataFrame:
    """(lx, ly, dist, id) for every position; no rows without segments. ``positions`` are distinct and stored."""
    segments = stored(segments, "segments")
    near, probes = salt_hot_cells(segments, probe_cells(positions, LOC, CELL, CELL), ["id", *ENDS], LOC, GridSpec(CELL))
    close = stored(_closest(near.join(probes, JOIN_COLS)).where(F.col("dist") <= CELL), "near-positions")
    remote = stored(positions.join(close, LOC, "left_anti"), "remote-positions")
    cells = _down_the_pyramid(remote, segments)
    return close.unionByName(_closest(cells.join(segments, ["cx", "cy"])))


def proximity_features(points: DataFrame, footprints: DataFrame, roads: DataFrame) -> DataFrame:
    """point_id with the distance to the nearest footprint and road, and one of those at that distance.

    The distance to a footprint is 0 inside it and on its outline; a place in a
    hole is outside. Points without a position get nulls, as do all points for a
    layer without geometry.
    """
    positions = stored(point_locations(points), "positions")
    outline, line = F.col("geometry"), F.col("geometry")
    if layer_crs(footprints, "footprint") == CRS_LONLAT:
        outline = G.project_polygon(outline)
    if layer_crs(roads, "road") == CRS_LONLAT:
        line = G.project_line(line)
    edges = F.flatten(F.transform(F.flatten(outline), G.ring_edges))
    building = nearest_segments(positions, _segments(footprints, "building_id", edges))
    projected = footprints.select("building_id", outline.alias("geometry"))
    inside = within_areas(positions.withColumns({"Longitude": F.col("lx"), "Latitude": F.col("ly")}), projected,
                          "building_id", CELL).groupBy(*LOC).agg(F.min("building_id").alias("around"))
    building = building.join(inside, LOC, "left").select(
        *LOC, F.when(F.col("around").isNull(), F.col("dist")).otherwise(0.0).alias("building_dist_m"),
        F.coalesce("around", "id").alias("building_id"))
    road = nearest_segments(positions, _segments(roads, "road_id", G.line_segments(line))).select(
        *LOC, F.col("dist").alias("road_dist_m"), F.col("id").alias("road_id"))
    return join_positions(points.select("point_id", "Longitude", "Latitude"), building.join(road, LOC, "full")).select(
        "point_id", "building_dist_m", "building_id", "road_dist_m", "road_id")

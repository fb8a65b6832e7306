"""How much predicted heat each street adds to the places around it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatgrid.operators import spatial
from heatgrid.operators.model import HeatModel
from heatgrid.schema import DEFAULT_RADII, feature_names
from heatgrid.session import stored

STREET = ["node_a", "node_b"]


def street_lengths(places: DataFrame, roads: DataFrame, radii=DEFAULT_RADII, clipped_radius: int = 200) -> DataFrame:
    """Per position and street near it: the length that the street adds to each road feature.

    A street is all rows between the same two nodes, in either direction.
    """
    shapes = roads.groupBy(F.least("u", "v").alias("node_a"), F.greatest("u", "v").alias("node_b"), "geometry").agg(
        F.count("*").alias("copies"))
    # The key of a shape carries what the sums need.
    key = F.struct(*STREET, F.xxhash64("geometry").alias("h"), F.hash("geometry").alias("g"), "copies")
    shapes = shapes.select(key.alias("road_id"), F.col("geometry"))
    pairs = spatial.road_pairs(places, spatial.LOC, shapes, radii, [clipped_radius])
    copies, length = F.col("road_id.copies"), F.col("road_len_m")
    added = {r: F.col(f"clip_{r}") if r == clipped_radius else F.when(F.col(f"meets_{r}"), length).otherwise(0.0)
             for r in radii}
    return pairs.groupBy(*spatial.LOC, *[F.col(f"road_id.{c}").alias(c) for c in STREET]).agg(
        *[F.sum(copies * value).alias(f"without_{r}") for r, value in added.items()])


def desealing_gain(table: DataFrame, roads: DataFrame, fitted: HeatModel, target: str = "p_high") -> DataFrame:
    """Per street: the points it touches, and how much less ``target`` they would sum to without the street.

    ``table`` has the features of all points. Points that share a position are
    scored once and counted by their number.
    """
    cols = feature_names(DEFAULT_RADII)
    located = spatial.with_location(table).where(F.col("lx").isNotNull())
    spots = located.groupBy(*spatial.LOC).agg(F.count("*").alias("points"), *[F.first(c).alias(c) for c in cols])
    spots = stored(fitted.predict(spots, [*spatial.LOC, "points", *cols]).select(
        *spatial.LOC, "points", *cols, F.col(target).alias("before")), "scored-positions")
    near = street_lengths(spots.select(*spatial.LOC), roads).join(spots, spatial.LOC)
    near = near.withColumns({f"road_len_m_{r}m": F.greatest(F.col(f"road_len_m_{r}m") - F.col(f"without_{r}"), F.lit(0.0))
                             for r in DEFAULT_RADII})
    gain = fitted.predict(near, [*STREET, "points", "before"]).groupBy(*STREET).agg(
        F.sum("points").alias("points"), F.sum(F.col("points") * (F.col("before") - F.col(target))).alias("high_drop"))
    streets = roads.select(F.least("u", "v").alias("node_a"), F.greatest("u", "v").alias("node_b")).distinct()
    return streets.join(gain, STREET, "left").select(
        *STREET, F.coalesce("points", F.lit(0)).cast("long").alias("points"),
        F.coalesce("high_drop", F.lit(0.0)).alias("high_drop"))

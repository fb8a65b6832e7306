"""Counts of predicted points per map tile, for every zoom level.

Points are counted once, in the tiles of the deepest level. Each level above adds
up those counts, so a tile always equals the sum of its four children.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatgrid.operators.metrics import MARKER_COLORS
from heatgrid.operators.stats import validate_points
from heatgrid.schema import HEAT_CLASSES

MAX_LATITUDE = 85.0511


def tile_pyramid(predictions: DataFrame, max_zoom: int = 18, classes=HEAT_CLASSES) -> DataFrame:
    """zoom, tile_x, tile_y, points, a count per class, mean position and colour, for every tile with points.

    Tiles are numbered from the north-west corner of the Web Mercator square. A
    tile has the colour of its most frequent ``pred_class``, of several the
    first by name. Points without usable coordinates, or further from the
    equator than the square reaches, are left out.
    """
    classes = sorted(classes)
    size = 1 << max_zoom
    lat = F.radians("Latitude")
    inside = lambda share: F.greatest(F.lit(0), F.least(F.floor(share * size), F.lit(size - 1))).cast("long")
    usable = validate_points(predictions, label="pred_class").where(
        F.col("coords_ok") & F.col("Latitude").between(-MAX_LATITUDE, MAX_LATITUDE))
    deepest = usable.groupBy(
        inside((F.col("Longitude") + 180) / 360).alias("x"),
        inside((1 - F.asinh(F.tan(lat)) / math.pi) / 2).alias("y")).agg(
        F.count("*").alias("points"), F.sum("Longitude").alias("lon"), F.sum("Latitude").alias("lat"),
        *[F.count(F.when(F.col("pred_class") == c, 1)).alias(c.lower()) for c in classes])
    up = F.lit(max_zoom) - F.col("zoom")
    tiles = deepest.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(max_zoom)))).withColumns(
        {f"tile_{c}": F.call_function("shiftright", F.col(c), up) for c in "xy"}).groupBy("zoom", "tile_x", "tile_y").agg(
        *[F.sum(c).alias(c) for c in ("points", "lon", "lat", *map(str.lower, classes))])
    most = F.greatest(*[F.col(c.lower()) for c in classes])
    color = F.coalesce(*[F.when(F.col(c.lower()) == most, F.lit(MARKER_COLORS[c])) for c in classes])
    return tiles.select("zoom", "tile_x", "tile_y", "points", *map(str.lower, classes), (F.col("lon") / F.col("points")).alias(
        "Longitude"), (F.col("lat") / F.col("points")).alias("Latitude"), color.alias("color"))

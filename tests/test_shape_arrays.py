"""Shapes worked on as arrays of numbers give what the column expressions give."""

import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heatgrid.operators.shape_arrays import segments_in_cells
from heatgrid.operators.spatial import building_location_features, prepare_footprints, segment_cells
from heatgrid.schema import CRS_WEB_MERCATOR, LINE, POLYGON
from shapes import box, lonlat, polygon


def _footprints(spark):
    """Made-up footprints around the edges of buffers, some round, with holes, in parts, copied or broken."""
    draw = random.Random(5)
    shapes = []
    for i in range(400):
        x, y, size, n = draw.uniform(-300, 300), draw.uniform(-300, 300), draw.uniform(1, 15), draw.choice([4, 5, 13, 40])
        ring = [(x + size * math.cos(2 * math.pi * k / n), y + size * math.sin(2 * math.pi * k / n)) for k in range(n)]
        rings = [ring + ring[:1], *([box(x - 0.2, y - 0.2, x + 0.2, y + 0.2)] if i % 5 == 0 else [])]
        shapes.append(polygon(rings, *([[box(x + 20, y, x + 25, y + 5)]] if i % 7 == 0 else [])))
    shapes += [shapes[0], None, [], [[]], [None], [[[{"x": 0.0, "y": float("nan")}, {"x": 0.0, "y": 0.0}]]]]
    schema = T.StructType([T.StructField("building_id", T.LongType()), T.StructField("geometry", POLYGON)])
    return spark.createDataFrame(list(enumerate(shapes)), schema)


def test_sums_in_buffers_match_those_of_the_tree(spark):
    points = [lonlat(40.0 * i, 25.0 * j) for i in range(-3, 4) for j in range(-3, 4)]
    points = spark.createDataFrame([(p["x"], p["y"]) for p in points], "Longitude double, Latitude double")
    footprints = _footprints(spark)
    found = building_location_features(points, footprints)
    expected = building_location_features(points, prepare_footprints(footprints, 200)).collect()
    # The exact outline of a buffer is not worked out in the plan, pair by pair.
    assert "ATAN2" not in found._jdf.queryExecution().optimizedPlan().toString()
    near = lambda rows: sorted((round(r.lx, 3), round(r.ly, 3), *r[2:]) for r in rows)
    found = near(found.collect())
    assert len(found) == 49
    for a, b in zip(found, near(expected), strict=True):
        assert a == pytest.approx(b, rel=1e-9)


def test_segments_are_listed_in_the_cells_around_them(spark):
    draw = random.Random(6)
    place = lambda: {"x": draw.uniform(-900, 900), "y": draw.uniform(-900, 900)}
    lines = [[[place() for _ in range(draw.choice([1, 2, 4]))] for _ in range(2)] for _ in range(30)]
    schema = T.StructType([T.StructField("road_id", T.LongType()), T.StructField("geometry", LINE)])
    roads = spark.createDataFrame([*enumerate(lines), (99, [[]])], schema)
    found = segments_in_cells(roads, CRS_WEB_MERCATOR, 200.0, 200.0)
    ends = ["road_id", "seg", "ax", "ay", "bx", "by"]
    expected = found.select(*ends).distinct().withColumn("c", F.explode(segment_cells(200.0, 200.0))).select(*ends, "c.*")
    assert sorted(found.select(*ends, "cx", "cy").collect()) == sorted(expected.collect())
    pieces = sum(max(len(part) - 1, 1) for line in lines for part in line)
    assert found.select("road_id", "seg").distinct().count() == pieces
    lengths = {r.road_id: r.road_len_m for r in found.collect()}
    for i, line in enumerate(lines):
        total = sum(math.dist((a["x"], a["y"]), (b["x"], b["y"])) for part in line for a, b in zip(part, part[1:]))
        assert lengths[i] == pytest.approx(total)

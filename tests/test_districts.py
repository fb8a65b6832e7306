"""Readings per district, and outlines with holes, parts and shared borders."""

import math
import random

import pytest
from pyspark.sql import types as T

from heatgrid.operators.areas import within_areas
from heatgrid.plans import jobs
from heatgrid.schema import POLYGON
from shapes import box, lonlat, polygon

AREAS = T.StructType([T.StructField("area_id", T.LongType()), T.StructField("district", T.StringType()),
                      T.StructField("geometry", POLYGON)])
SPOTS = "Longitude double, Latitude double"


def _rings(*rings):
    return [[{"x": float(x), "y": float(y)} for x, y in ring] for ring in rings]


def test_borders_holes_and_parts(spark):
    areas = spark.createDataFrame([
        (1, "ring", [_rings(box(0, 0, 8, 8), box(2, 2, 6, 6)[::-1])]),
        (2, "ring", [_rings(box(3, 3, 4, 4))]),
        (3, "two parts", [_rings(box(20, 0, 21, 1)), _rings(box(8, 0, 9, 8))]),
        (4, "two parts", [_rings(box(8, 0, 9, 8))]),
        (5, "nothing", None), (6, "nothing", []), (7, "nothing", [[]]), (8, "nothing", [[[]]]),
    ], AREAS)
    held = {(1, 1): {"ring"}, (5, 5): set(), (2, 4): {"ring"}, (6, 6): {"ring"}, (3.5, 3.5): {"ring"},
            (3, 3): {"ring"}, (8, 5): {"ring", "two parts"}, (8, 8): {"ring", "two parts"}, (8.5, 2): {"two parts"},
            (20.5, 0): {"two parts"}, (15, 0): set(), (-1, 8): set(), (0, 0): {"ring"}}
    spots = spark.createDataFrame([(float(x), float(y)) for x, y in held], SPOTS)
    for size in (0.7, 3.0, 100.0):
        rows = within_areas(spots, areas, "district", size).collect()
        assert len(rows) == len(set(rows))
        assert {at: {r.district for r in rows if (r.Longitude, r.Latitude) == at} for at in held} == held


def _inside(ring, x, y):
    odd = False
    for (ax, ay), (bx, by) in zip(ring, ring[1:] + ring[:1]):
        if (ay > y) != (by > y) and x < ax + (y - ay) * (bx - ax) / (by - ay):
            odd = not odd
    return odd


def test_jagged_outlines_match_an_uncut_test(spark):
    rng = random.Random(4)
    outlines = []
    for i in range(12):
        cx, cy = rng.uniform(-5, 5), rng.uniform(-5, 5)
        turns = sorted(rng.uniform(0, 2 * math.pi) for _ in range(40))
        ring = [(cx + r * math.cos(t), cy + r * math.sin(t)) for t in turns for r in [rng.uniform(0.5, 4)]]
        outlines.append((i, f"d{i}", ring))
    areas = spark.createDataFrame([(i, name, [_rings(ring)]) for i, name, ring in outlines], AREAS)
    places = [(rng.uniform(-9, 9), rng.uniform(-9, 9)) for _ in range(400)]
    found = within_areas(spark.createDataFrame(places, SPOTS), areas, "district", 0.9).collect()
    assert {tuple(r) for r in found} == {(x, y, name) for x, y in places for _, name, ring in outlines if _inside(ring, x, y)}


def test_shares_and_mean_density(spark):
    places = [((0, 0), "High"), ((0, 0), "High"), ((0, 0), None), ((300, 0), "Low"), ((900, 0), "other"), ((5000, 0), "Low")]
    rows = [(i, p["x"], p["y"], label) for i, (at, label) in enumerate(places) for p in [lonlat(*at)]]
    rows += [(90, None, 0.0, "Low"), (91, float("nan"), 0.0, "Low")]
    points = spark.createDataFrame(rows, "point_id long, Longitude double, Latitude double, UHI_Class string")
    schema = T.StructType([T.StructField("building_id", T.LongType()), T.StructField("district", T.StringType()),
                           T.StructField("geometry", POLYGON)])
    square = polygon([box(10, 10, 20, 20)])
    footprints = spark.createDataFrame([(1, "a", square), (2, "b", square), (3, "no outline", None)], schema)
    areas = spark.createDataFrame([(1, "a", polygon([box(-50, -50, 400, 50)])), (2, "b", polygon([box(800, -50, 1000, 50)])),
                                   (3, "no buildings", polygon([box(-50, -50, 400, 50)]))], AREAS)
    got = {r.district: tuple(r)[1:] for r in jobs.district_heat_summary(points, footprints, areas).collect()}
    assert got == {"a": (4, pytest.approx(1 / 4 + 1 / 12), 0.0, pytest.approx(2 / 3), 1.5),
                   "b": (1, None, None, None, 0.0), "no outline": (0, None, None, None, None)}

"""Layers prepared for many joins: a tree of pre-summed cells, stored along a curve."""

import math
import random

from shapes import box, lonlat, polygon
from pyspark.sql import functions as F

from heatgrid.operators import cell_tree, curve, spatial


def _dense_spot(spark):
    """Some hundred footprints of different size and points at odd places among them, in Web Mercator offsets."""
    draw = random.Random(8)
    shapes = []
    for i in range(700):
        x, y, w, h = draw.uniform(-450, 450), draw.uniform(-450, 450), draw.uniform(0, 40), draw.uniform(1, 150)
        shapes.append((i, polygon([box(x, y, x + w, y + h)])))
        if i % 10 == 0:
            shapes.append((1000 + i, shapes[-1][1]))  # a copy
    places = [(draw.uniform(-300, 300), draw.uniform(-300, 300)) for _ in range(40)] + [(0.0, 0.0), (200.0, 200.0), (5e6, 0.0)]
    points = [(i, *lonlat(x, y).values()) for i, (x, y) in enumerate(places)]
    return (spark.createDataFrame(points, "point_id long, Longitude double, Latitude double"),
            spark.createDataFrame(shapes, "building_id long, geometry array<array<array<struct<x:double,y:double>>>>"))


def test_tree_gives_the_sums_of_the_exact_join(spark, monkeypatch, tmp_path):
    points, footprints = _dense_spot(spark)
    expected = {(r.lx, r.ly): r for r in spatial.building_location_features(points, footprints).collect()}
    assert len(expected) == 42
    for limit in (2000, 3):  # the small limit cuts every large cell into parts
        monkeypatch.setattr(cell_tree, "TREE_SHAPES", limit)
        tree = spatial.prepare_footprints(footprints, 200).stored(f"{tmp_path}/{limit}")
        found = {(r.lx, r.ly): r for r in spatial.building_location_features(points, tree).collect()}
        assert found.keys() == expected.keys()
        for place, row in expected.items():
            for name, value in row.asDict().items():
                assert math.isclose(found[place][name], value, rel_tol=1e-9), (place, name)


def test_curve_keeps_cells_apart_and_neighbours_close(spark):
    cells = spark.createDataFrame([(x, y) for x in range(-20, 20) for y in range(-20, 20)], "cx long, cy long")
    numbered = cells.withColumn("at", curve.curve_number(F.col("cx"), F.col("cy")))
    assert numbered.select("at").distinct().count() == 1600
    quarter = numbered.where("cx between 0 and 7 and cy between 8 and 15").agg(F.max("at") - F.min("at")).first()[0]
    assert quarter == 63


def test_ranges_cover_all_cells(spark, monkeypatch):
    draw = random.Random(9)
    cells = [(draw.randrange(-9000, 9000), draw.randrange(-9000, 9000)) for _ in range(500)] + [(0, 0), (10**12, 0)]
    df = spark.createDataFrame(cells, "cx long, cy long")
    for limit in (curve.MAX_CELLS, 20):
        monkeypatch.setattr(curve, "MAX_CELLS", limit)
        ranges = curve.curve_ranges(df)
        assert len(ranges) <= curve.MAX_RANGES
        at = [r[0] for r in df.select(curve.curve_number(F.col("cx"), F.col("cy"))).collect()]
        assert all(any(a <= n <= b for a, b in ranges) for n in at)
    assert curve.curve_ranges(df.limit(0)) == []


def _rows_scanned(df):
    """Rows that the scan of a collected plan without adaptive steps put out."""
    plan = df._jdf.queryExecution().executedPlan()
    while plan.children().size():
        plan = plan.children().head()
    return plan.metrics().get("numOutputRows").get().value()


def test_a_district_reads_a_small_part_of_the_layer(spark, tmp_path):
    cells = spark.range(250_000).select((F.col("id") % 500).alias("cx"), F.floor(F.col("id") / 500).alias("cy"))
    curve.write_along_curve(cells.repartition(4), str(tmp_path))
    district = spark.createDataFrame([(x, y) for x in range(100, 110) for y in range(300, 310)], "cx long, cy long")
    adaptive, columns = "spark.sql.adaptive.enabled", "spark.sql.parquet.enableVectorizedReader"
    before = {c: spark.conf.get(c) for c in (adaptive, columns)}
    try:
        for name in before:
            spark.conf.set(name, "false")
        near = curve.near_cells(spark.read.parquet(str(tmp_path)), district)
        found = {(r.cx, r.cy) for r in near.collect()}
        assert {tuple(r) for r in district.collect()} <= found
        assert _rows_scanned(near) < 250_000 * 0.4
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)

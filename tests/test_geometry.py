import math

import pytest
from pyspark.sql import functions as F

from heatgrid.functions import geometry as G


def test_projection_example(spark):
    row = spark.createDataFrame([(-46.7, -23.6)], "lon double, lat double").select(
        G.mercator_x(F.col("lon")).alias("x"), G.mercator_y(F.col("lat")).alias("y")
    ).first()
    assert row.x == pytest.approx(-5198620.220, abs=1e-3)
    assert row.y == pytest.approx(-2704741.569, abs=1e-3)


def _inside_64gon(dx, dy, r):
    """Brute force: all 64 half-planes of the regular 64-gon with a vertex on each axis."""
    h = r * math.cos(math.pi / 64)
    for k in range(64):
        a = (k + 0.5) * math.pi / 32
        if math.cos(a) * dx + math.sin(a) * dy > h + 1e-9:
            return False
    return True


def test_reach_matches_half_planes(spark):
    import random

    rnd = random.Random(7)
    pts = [(rnd.uniform(-250, 250), rnd.uniform(-250, 250)) for _ in range(400)]
    rows = spark.createDataFrame(pts, "dx double, dy double").select(
        "dx", "dy", G.reach(F.col("dx"), F.col("dy")).alias("reach")
    ).collect()
    for r in rows:
        for radius in (50, 100, 200):
            if abs(r.reach - radius) < 1e-6:
                continue
            assert (r.reach <= radius) == _inside_64gon(r.dx, r.dy, radius)


def test_reach_circle_vs_polygon(spark):
    # (99.83, 4.9) lies inside the 100 circle but outside the 64-gon.
    row = spark.createDataFrame([(99.83, 4.9)], "dx double, dy double").select(
        G.reach(F.col("dx"), F.col("dy")).alias("r")
    ).first()
    assert math.hypot(99.83, 4.9) < 100 < row.r


def test_ring_area_ignores_winding_and_handles_holes(spark):
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("g", T.ArrayType(T.ArrayType(T.ArrayType(
        T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])))))])
    sq = [(10, 10), (20, 10), (20, 20), (10, 20), (10, 10)]
    cw = list(reversed(sq))
    hole = [[(-30, -30), (-10, -30), (-10, -10), (-30, -10), (-30, -30)],
            [(-25, -25), (-15, -25), (-15, -15), (-25, -15), (-25, -25)]]
    rows = [
        ([[[{"x": float(x), "y": float(y)} for x, y in sq]]],),
        ([[[{"x": float(x), "y": float(y)} for x, y in cw]]],),
        ([[[{"x": float(x), "y": float(y)} for x, y in r] for r in hole]],),
        ([],),
        (None,),
        ([[[{"x": 1.0, "y": 1.0}, {"x": 2.0, "y": 2.0}, {"x": 1.0, "y": 1.0}]]],),
    ]
    got = [r.a for r in spark.createDataFrame(rows, schema).select(G.polygon_area(F.col("g")).alias("a")).collect()]
    assert got == pytest.approx([100.0, 100.0, 300.0, 0.0, 0.0, 0.0])


def test_line_length_and_degenerate_parts(spark):
    from pyspark.sql import types as T

    xy = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
    schema = T.StructType([T.StructField("g", T.ArrayType(T.ArrayType(xy)))])
    rows = [
        ([[{"x": 0.0, "y": 0.0}, {"x": 3.0, "y": 4.0}, {"x": 3.0, "y": 4.0}, {"x": 6.0, "y": 8.0}]],),
        ([[{"x": 5.0, "y": 5.0}]],),
        ([],),
        (None,),
        ([[{"x": 0.0, "y": 0.0}, {"x": 0.0, "y": 1.0}], [{"x": 0.0, "y": 0.0}, {"x": 2.0, "y": 0.0}]],),
    ]
    got = [r.l for r in spark.createDataFrame(rows, schema).select(G.line_length(F.col("g")).alias("l")).collect()]
    assert got == pytest.approx([10.0, 0.0, 0.0, 0.0, 3.0])


def test_buffer_ring_is_closed_64gon(spark):
    ring = spark.range(1).select(
        G.buffer_ring(F.lit(10.0), F.lit(-5.0), F.lit(100.0)).alias("r")
    ).first().r
    assert len(ring) == 65
    assert ring[0] == ring[64]
    assert ring[0].x == pytest.approx(110.0) and ring[16].y == pytest.approx(95.0)


def _clip_brute(ax, ay, dx, dy, r):
    """Reference: Cyrus-Beck against all 64 edges, in plain Python."""
    lo, hi = 0.0, 1.0
    h = r * math.cos(math.pi / 64)
    for k in range(64):
        a = (k + 0.5) * math.pi / 32
        nx, ny = math.cos(a), math.sin(a)
        num = h - (nx * ax + ny * ay)
        den = nx * dx + ny * dy
        if den < 0:
            lo = max(lo, num / den)
        elif den > 0:
            hi = min(hi, num / den)
        elif num < 0:
            return None
    return (lo, hi) if lo <= hi else None


def test_six_edge_clip_matches_all_edges(spark):
    import random

    rnd = random.Random(11)
    r = 200.0
    segs = []
    for _ in range(3000):
        kind = rnd.random()
        if kind < 0.4:  # anywhere near the buffer
            ax, ay = rnd.uniform(-400, 400), rnd.uniform(-400, 400)
            dx, dy = rnd.uniform(-500, 500), rnd.uniform(-500, 500)
        elif kind < 0.8:  # lines passing through the band between the two circles
            d = rnd.uniform(r * math.cos(math.pi / 64) - 0.5, r + 0.1)
            phi = rnd.uniform(0, 2 * math.pi)
            fx, fy = d * math.cos(phi), d * math.sin(phi)
            tx, ty = -math.sin(phi), math.cos(phi)
            s0, s1 = rnd.uniform(-60, 10), rnd.uniform(-10, 60)
            ax, ay = fx + s0 * tx, fy + s0 * ty
            dx, dy = (s1 - s0) * tx, (s1 - s0) * ty
        else:  # through or near the centre, and degenerate segments
            ax, ay = rnd.uniform(-300, 300), rnd.uniform(-300, 300)
            dx, dy = (-2 * ax, -2 * ay) if kind < 0.95 else (0.0, 0.0)
        segs.append((ax, ay, dx, dy))
    df = spark.createDataFrame(segs, "ax double, ay double, dx double, dy double")
    out = G.with_clip(df, "ax", "ay", "dx", "dy", r, "c").collect()
    for row in out:
        ref = _clip_brute(row.ax, row.ay, row.dx, row.dy, r)
        got = row.c_ok and row.c_lo <= row.c_hi
        seg_len = math.hypot(row.dx, row.dy)
        if seg_len == 0:
            assert got == (ref is not None)
            continue
        if ref is None:
            assert not got or (row.c_hi - row.c_lo) * seg_len < 1e-6
        else:
            assert got or (ref[1] - ref[0]) * seg_len < 1e-6
            if got:
                assert (row.c_hi - row.c_lo) * seg_len == pytest.approx((ref[1] - ref[0]) * seg_len, abs=1e-6)

import math
import random

from shapes import box, line, lonlat, polygon

from heatgrid.operators.nearest import proximity_features

POLYGONS = "building_id long, geometry array<array<array<struct<x:double,y:double>>>>"
LINES = "road_id long, geometry array<array<struct<x:double,y:double>>>"
POINTS = "point_id long, Longitude double, Latitude double"


def to_segment(px, py, a, b):
    dx, dy = b[0] - a[0], b[1] - a[1]
    t = max(0, min(1, ((px - a[0]) * dx + (py - a[1]) * dy) / (dx * dx + dy * dy))) if dx or dy else 0
    return math.hypot(a[0] + t * dx - px, a[1] + t * dy - py)


def test_distances_match_all_shapes(spark):
    draw = random.Random(11)
    boxes, roads = [], []
    for i in range(120):
        x, y = draw.uniform(-3000, 3000), draw.gauss(0, 300)
        boxes.append(box(x, y, x + draw.choice([0, 15, 400]), y + 20))
        roads.append([(x + draw.uniform(-500, 500), y + draw.uniform(-500, 500)) for _ in range(draw.randint(1, 4))])
    holed = [box(5000, 0, 5100, 100), box(5020, 20, 5080, 80)]
    footprints = [(i, polygon([b])) for i, b in enumerate(boxes)] + [(500, polygon(holed)), (501, None), (502, []), (503, polygon([boxes[0]]))]
    places = [(draw.uniform(-3500, 3500), draw.uniform(-900, 900)) for _ in range(80)]
    places += [(5050, 50), (5010, 50), (2e7, 1e7), (-1.5e7, -1.9e7), (40_000, 9000), places[0]]
    points = [(i, *lonlat(x, y).values()) for i, (x, y) in enumerate(places)] + [(900, None, 1.0), (901, math.nan, 1.0)]
    found = {r.point_id: r for r in proximity_features(
        spark.createDataFrame(points, POINTS), spark.createDataFrame(footprints, POLYGONS),
        spark.createDataFrame([(i, line(r)) for i, r in enumerate(roads)] + [(999, None)], LINES)).collect()}
    assert len(found) == len(points) and found[900][1:] == found[901][1:] == (None, None, None, None)

    def to_box(px, py, b):
        inside = b[0][0] <= px <= b[2][0] and b[0][1] <= py <= b[2][1]
        return 0 if inside else min(to_segment(px, py, *e) for e in zip(b, b[1:]))

    for i, (x, y) in enumerate(places):
        near = {n: to_box(x, y, b) for n, b in enumerate(boxes)} | {503: to_box(x, y, boxes[0])}
        in_hole = 5020 < x < 5080 and 20 < y < 80
        near[500] = min(to_segment(x, y, *e) for r in holed for e in zip(r, r[1:])) if in_hole else to_box(x, y, holed[0])
        ways = {n: min(to_segment(x, y, *e) for e in zip(r, r[1:] or r)) for n, r in enumerate(roads)}
        r = found[i]
        for dist, shape, of in ((r.building_dist_m, r.building_id, near), (r.road_dist_m, r.road_id, ways)):
            assert abs(dist - min(of.values())) < 1e-3 and abs(of[shape] - dist) < 1e-3, (i, x, y)


def test_layers_without_geometry_give_nulls(spark):
    found = proximity_features(spark.createDataFrame([(1, 2.0, 3.0)], POINTS), spark.createDataFrame([(1, None)], POLYGONS),
                               spark.createDataFrame([], LINES))
    assert [tuple(r) for r in found.collect()] == [(1, None, None, None, None)]

"""Built-up ground: merged strips against a scan of many upright lines, and shares of hand-made places."""

import math

import numpy as np
import pytest
from shapes import box, lonlat, polygon
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from heatgrid.operators.built_up import area_in_buffer, areas_in_buffers, built_up_share, merged_strips, merged_tiles
from heatgrid.schema import POLYGON

SIDE = 100.0
CENTRE = 5_000.0


def edges_of(parts):
    found = []
    for p, part in enumerate(parts):
        for r, ring in enumerate(part):
            for a, b in zip(ring, [*ring[1:], ring[0]]):
                a, b = sorted([a, b])
                if a[0] < b[0]:
                    found.append([p, r, *a, *b])
    return np.array(found, dtype=float).reshape(-1, 6)


def scanned_area(parts, inside, lines=2000):
    """Length of the covered places on many upright lines; ``inside`` gives the lowest and highest place that counts."""
    total = 0.0
    for x in (np.arange(lines) + 0.5) * SIDE / lines:
        low, high = inside(x)
        places = np.linspace(low, high, 401)[:-1] + (high - low) / 800
        covered = np.zeros(len(places), dtype=bool)
        for part in parts:
            odd = []
            for ring in part:
                crossings = np.zeros(len(places), dtype=int)
                for (ax, ay), (bx, by) in zip(ring, [*ring[1:], ring[0]]):
                    if (ax > x) != (bx > x):
                        crossings += ay + (by - ay) * (x - ax) / (bx - ax) < places
                odd.append(crossings % 2 == 1)
            covered |= odd[0] & ~np.any(odd[1:], axis=0) if len(odd) > 1 else odd[0]
        total += covered.mean() * (high - low) * SIDE / lines
    return total


corner = st.tuples(st.integers(-40, 140), st.integers(-40, 140))
ring = st.lists(corner, min_size=3, max_size=6)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(ring, min_size=1, max_size=2), min_size=1, max_size=4))
def test_strips_match_a_scan(parts):
    strips = merged_strips(edges_of(parts), SIDE)
    lower, upper = strips[::2], strips[1::2]
    area = ((upper[:, 3] + upper[:, 5] - lower[:, 3] - lower[:, 5]) / 2 * (upper[:, 4] - upper[:, 2])).sum()
    assert area == pytest.approx(scanned_area(parts, lambda x: (0.0, SIDE), 400), abs=40)
    # Merging what is merged changes nothing.
    again = merged_strips(strips[strips[:, 4] > strips[:, 2]], SIDE)
    assert area_in_buffer(again, 50, 50, 60) == pytest.approx(area_in_buffer(strips, 50, 50, 60), abs=1e-6)
    assert area_in_buffer(strips, 50, 50, 1000) == pytest.approx(area, abs=1e-6)


def test_tiles_and_places_together_match_each_by_itself():
    tiles = [edges_of([[box(10 * i, 5, 10 * i + 30, 60)], [box(0, 40, 50, 90), box(10, 50, 20, 60)]]) for i in range(4)]
    tile, strips = merged_tiles(np.repeat(np.arange(4), [len(t) for t in tiles]), np.concatenate(tiles), SIDE)
    place, x, y = np.array([0, 0, 1, 3]), np.array([50.0, -30.0, 20.0, 150.0]), np.array([50.0, 10.0, 140.0, 0.0])
    for radius in (50, 100, 200):
        alone = [area_in_buffer(merged_strips(tiles[t], SIDE), a, b, radius) for t, a, b in zip(place, x, y)]
        assert areas_in_buffers(strips, tile, place, x, y, radius) == pytest.approx(alone, abs=1e-9)


def at(*parts):
    return polygon(*[[[(x + CENTRE, y + CENTRE) for x, y in r] for r in part] for part in parts])


def buffer_area(r):
    return 32 * r * r * math.sin(math.pi / 32)


@pytest.mark.parametrize("shapes, expected", [
    ([at([box(-10, -10, 10, 10)])] * 3, (400, 400, 400)),
    # Two that overlap, one with a hole, and one part inside the hole.
    ([at([box(0, 0, 20, 20)]), at([box(10, 10, 30, 30)])], (700, 700, 700)),
    ([at([box(-20, -20, 20, 20), box(-10, -10, 10, 10)], [box(-5, -5, 5, 5)])], (1300, 1300, 1300)),
    # Half of every buffer, and all of it.
    ([at([box(0, -90_000, 90_000, 90_000)])], tuple(buffer_area(r) / 2 for r in (50, 100, 200))),
    ([at([box(-1000, -1000, 1000, 1000)])], tuple(buffer_area(r) for r in (50, 100, 200))),
    # A ring that crosses itself: two triangles.
    ([at([[(-20, -20), (20, 20), (20, -20), (-20, 20), (-20, -20)]])], (800, 800, 800)),
    ([None, []], (0, 0, 0)),
])
def test_built_up_share_by_hand(spark, shapes, expected):
    spot = lonlat(CENTRE, CENTRE)
    points = spark.createDataFrame(
        [(1, spot["x"], spot["y"]), (1, spot["x"], spot["y"]), (2, None, 1.0), (3, float("nan"), 1.0)],
        "point_id long, Longitude double, Latitude double")
    footprints = spark.createDataFrame([(s,) for s in shapes], T.StructType([T.StructField("geometry", POLYGON)]))
    rows = sorted(built_up_share(points, footprints).collect(), key=lambda r: r.point_id)
    assert [r.point_id for r in rows] == [1, 1, 2, 3]
    for row in rows:
        for r, area in zip((50, 100, 200), expected if row.point_id == 1 else (0, 0, 0)):
            assert row[f"built_m2_{r}m"] == pytest.approx(area, abs=1e-3)
            assert row[f"built_share_{r}m"] == pytest.approx(area / buffer_area(r), abs=1e-6)

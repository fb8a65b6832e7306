"""Footprints are projected once, also where those too wide for any buffer are dropped."""

import re

from heatgrid.operators.spatial import _shape_bounds
from heatgrid.schema import CRS_LONLAT


def test_boxes_are_found_without_projecting_again(spark):
    # Made-up footprints: one of about 111 units in width, one of 1,113.
    ring = lambda width: [[[(0.0, 0.0), (width, 0.0), (width, 0.001), (0.0, 0.0)]]]
    shapes = spark.createDataFrame(
        [(1, ring(0.001)), (2, ring(0.01))], "id long, geometry array<array<array<struct<x: double, y: double>>>>")
    bounds = _shape_bounds(shapes, 200, CRS_LONLAT)
    rows = bounds.collect()
    assert [r.id for r in rows] == [1] and rows[0].xmin == 0 and 111 < rows[0].xmax < 112 and 111 < rows[0].ymax < 112
    plan = bounds._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"\bTAN\(", plan)) == 1

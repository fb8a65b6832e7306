"""Stored coordinate systems, building heights, hotspots, built-up cells and folders of CSV files."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heatgrid.functions.geometry import project_line, project_polygon
from heatgrid.operators import features as feat
from heatgrid.operators import hotspots
from heatgrid.plans import jobs
from heatgrid.schema import CRS_WEB_MERCATOR, LINE, POLYGON, with_crs
from heatgrid.sources import layers
from shapes import box, line, lonlat, polygon

POINTS = "point_id long, Longitude double, Latitude double, UHI_Class string"


def _points(spark, places):
    rows = [(i, p["x"], p["y"], "High") for i, p in ((i, lonlat(*at)) for i, at in places.items())]
    return spark.createDataFrame([*rows, (99, None, 0.0, "High")], POINTS)


def _buildings(spark):
    schema = T.StructType([T.StructField("building_id", T.LongType()), T.StructField("height_m", T.DoubleType()),
                           T.StructField("geometry", POLYGON)])
    square = polygon([box(10, 10, 20, 20)])
    rows = [(1, 6.0, square), (2, 12.0, square), (3, 0.0, square), (4, None, square), (5, float("nan"), square),
            (6, 3.0, polygon([box(60, 0, 70, 10)])), (7, 9.0, None), (8, 9.0, [[], [[lonlat(0, 0)]]])]
    return spark.createDataFrame(rows, schema)


def _roads(spark):
    schema = T.StructType([T.StructField("road_id", T.LongType()), T.StructField("geometry", LINE)])
    return spark.createDataFrame([(1, line([(-300, 0), (300, 0)])), (2, line([(3, 4), (6, 8)]))], schema)


def test_heights_of_known_buildings_only(spark):
    table = feat.building_height_features(_points(spark, {1: (0, 0), 2: (9000, 0)}), _buildings(spark))
    near, far, nowhere = table.orderBy("point_id").collect()
    assert (near.bldg_known_50m, near.bldg_known_100m) == (3, 4)
    assert near.bldg_height_m_50m == pytest.approx((6 + 12 + 9) / 3)
    assert near.bldg_volume_m3_50m == pytest.approx(1800, rel=1e-6)
    assert near.bldg_volume_m3_100m == pytest.approx(2100, rel=1e-6)
    for row in (far, nowhere):
        assert (row.bldg_known_200m, row.bldg_height_m_200m, row.bldg_volume_m3_200m) == (0, None, 0.0)


def test_layers_are_read_in_their_own_system(spark, tmp_path):
    points, buildings, roads = _points(spark, {1: (0, 0)}), _buildings(spark), _roads(spark)
    flat = {"b": buildings.withColumn("geometry", project_polygon(F.col("geometry"))),
            "r": roads.withColumn("geometry", project_line(F.col("geometry")))}
    for name, layer in (("b", buildings), ("r", roads)):
        layers.write_layer(layer, str(tmp_path / f"{name}-degrees"))
        layers.write_layer(flat[name], str(tmp_path / f"{name}-metres"), CRS_WEB_MERCATOR)
    found = [jobs.features_from_layers(points, str(tmp_path / f"b-{b}"), str(tmp_path / f"r-{r}")).orderBy("point_id").collect()
             for b, r in (("degrees", "metres"), ("metres", "degrees"))]
    assert found[0] == found[1]
    assert found[0][0].bldg_count_50m == 6 and found[0][0].road_len_m_50m == pytest.approx(605)

    with_crs(roads, crs="EPSG:31982").write.parquet(str(tmp_path / "other"))
    roads.write.parquet(str(tmp_path / "none"))
    for name, said in (("other", "EPSG:31982"), ("none", "no recorded system")):
        with pytest.raises(ValueError, match=f"road layer .*{said}"):
            jobs.features_from_layers(points, str(tmp_path / "b-metres"), str(tmp_path / name))


def test_hotspots_follow_chains_of_any_length(spark):
    chain = {10 + i: (95.0 * i, 0) for i in range(12)}
    places = {**chain, 5: (0, 500), 6: (0, 500), 7: (0, 601), 3: (5000, 5000)}
    found = jobs.heat_hotspots(_points(spark, places), _buildings(spark)).orderBy("hotspot_rank").collect()
    assert [(r.hotspot_id, r.points, r.hotspot_rank) for r in found] == [(10, 12, 1), (5, 2, 2), (3, 1, 3), (7, 1, 4)]
    none = hotspots.cluster_points(_points(spark, {}).filter("false"))
    assert none.count() == 0


def test_cells_of_built_up_areas(spark):
    cells = jobs.built_up_cells(_buildings(spark)).orderBy("cell_x").collect()
    assert (0, 0) in [(c.cell_x, c.cell_y) for c in cells]
    centre = next(c for c in cells if (c.cell_x, c.cell_y) == (0, 0))
    assert (centre.Longitude, centre.Latitude) == pytest.approx((lonlat(50, 50)["x"], lonlat(50, 50)["y"]))

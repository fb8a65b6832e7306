"""Hot spots: many readings at one position, one footprint and one road copied many times."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heatgrid.operators import features as feat
from heatgrid.operators import spatial
from heatgrid.operators.grid import GridSpec
from heatgrid.schema import LINE, POLYGON
from shapes import box, line, lonlat, polygon


def _layers(spark):
    hot = lonlat(0, 0)
    pts = [(i, hot["x"], hot["y"], "High") for i in range(300)]
    for j in range(20):
        p = lonlat(37.0 * j - 300, 11.0 * j - 90)
        pts.append((1000 + j, p["x"], p["y"], "Low"))
    points = spark.createDataFrame(pts, "point_id long, Longitude double, Latitude double, UHI_Class string")
    fps = [(i, polygon([box(10, 10, 20, 20)])) for i in range(500)]
    fps += [(10_000 + k, polygon([box(7.0 * k - 150, -40, 7.0 * k - 145, -35)])) for k in range(30)]
    schema = T.StructType([T.StructField("building_id", T.LongType()), T.StructField("geometry", POLYGON)])
    footprints = spark.createDataFrame(fps, schema)
    rds = [(i, line([(-120, 5), (130, 25)])) for i in range(100)]
    rds += [(500 + i, line([(130, 25), (-120, 5)])) for i in range(100)]
    rschema = T.StructType([T.StructField("road_id", T.LongType()), T.StructField("geometry", LINE)])
    roads = spark.createDataFrame(rds, rschema)
    return points, footprints, roads


def test_salted_hot_cells_give_the_same_features(spark):
    points, footprints, roads = _layers(spark)
    plain = sorted(feat.feature_table(points, footprints, roads).collect())
    salted = sorted(feat.feature_table(points, footprints, roads, spec=GridSpec(cell_size=200.0, rows_per_task=7)).collect())
    assert len(plain) == len(salted)
    for a, b in zip(plain, salted):
        assert a.point_id == b.point_id
        for k, v in a.asDict().items():
            assert v == pytest.approx(b[k], rel=1e-12) if isinstance(v, float) else v == b[k]
    hot = [r for r in plain if r.point_id < 300]
    assert len(hot) == 300
    assert all(r.bldg_count_50m >= 500 for r in hot)
    assert len({(r.bldg_count_200m, r.road_len_m_200m) for r in hot}) == 1


def test_pairs_match_counts_under_salting(spark):
    points, footprints, _ = _layers(spark)
    spec = GridSpec(cell_size=200.0, rows_per_task=5)
    pairs = spatial.within_pairs(points, footprints, [200], spec=spec)
    per_point = {r.point_id: r.bldg_count_200m for r in feat.building_features(points, footprints, [200]).collect()}
    counted = {r.point_id: r["count"] for r in pairs.groupBy("point_id").count().collect()}
    assert sum(per_point.values()) == pairs.count()
    assert all(counted.get(k, 0) == v for k, v in per_point.items())


def test_prepared_layers_give_the_same_features(spark, data_root):
    import os

    import pytest

    from heatgrid.operators import features as feat
    from heatgrid.operators import spatial

    d = os.path.join(data_root, "odd")
    pts = spark.read.parquet(os.path.join(d, "heat_points.parquet"))
    fp = spark.read.parquet(os.path.join(d, "footprints.parquet"))
    rd = spark.read.parquet(os.path.join(d, "road_edges.parquet"))
    pfp, prd = spatial.prepare_footprints(fp, 200), spatial.prepare_roads(rd, 200)
    raw = {r.point_id: r for r in feat.feature_table(pts, fp, rd).collect()}
    prepared = {r.point_id: r for r in feat.feature_table(pts, pfp, prd).collect()}
    assert raw.keys() == prepared.keys()
    for k, r in raw.items():
        for c, v in r.asDict().items():
            w = prepared[k][c]
            assert (v == w) if not isinstance(v, float) else abs(v - w) <= 1e-9 * max(1.0, abs(v)), (k, c)
    with pytest.raises(ValueError):
        spatial.building_location_features(pts, pfp, radii=[50, 100])


def test_cells_with_many_pairs_are_split(spark):
    points, footprints, _ = _layers(spark)
    whole = spatial.within_pairs(points, footprints, [200], spec=GridSpec(cell_size=200.0))
    split = spatial.within_pairs(points, footprints, [200], spec=GridSpec(cell_size=200.0, pairs_per_task=50))
    key = lambda rows: sorted((r.point_id, r.building_id) for r in rows.collect())
    assert key(split) == key(whole) != []


def test_footprint_with_an_empty_first_part_counts(spark):
    points, footprints, _ = _layers(spark)
    usable = footprints.where("size(geometry) > 0")
    padded = usable.withColumn("geometry", F.concat(F.slice("geometry", 1, 1).cast(usable.schema["geometry"].dataType), "geometry"))
    emptied = padded.withColumn("geometry", F.transform("geometry", lambda part, i: F.when(i > 0, part).otherwise(F.slice(part, 1, 0))))
    count = lambda layer: sorted(map(str, feat.building_features(points, layer, [200]).collect()))
    assert count(emptied) == count(usable)

"""Comparison of feature sets on later readings, and feature tables that a new footprint sheet changes."""

import csv
import glob
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heatgrid.operators import features as feat
from heatgrid.operators import sampling
from heatgrid.plans import jobs
from heatgrid.schema import POLYGON
from heatgrid.streaming import point_stream
from shapes import box, lonlat, polygon


def test_later_readings_are_held_out(spark):
    # Most readings were loaded at the same moment.
    rows = [(i, "Low" if i % 3 else "High", 5 if i % 10 else i) for i in range(600)]
    points = spark.createDataFrame([*rows, (999, None, 1)], "point_id long, UHI_Class string, loaded_at long")
    split = sampling.chronological_split(points).collect()
    assert len(split) == 600
    for label in ("High", "Low"):
        ordered = sorted((r.loaded_at, r.point_id, r.split) for r in split if r.UHI_Class == label)
        n = len(ordered) * 3 // 4
        assert [s for *_, s in ordered] == ["train"] * n + ["test"] * (len(ordered) - n)
    with pytest.raises(ValueError, match="fewer than two"):
        sampling.chronological_split(points.where("point_id < 2"))


def test_scores_follow_from_the_stored_predictions(spark, data_root, tmp_path):
    read = lambda name: spark.read.parquet(os.path.join(data_root, "sf0.01", f"{name}.parquet"))
    points = read("heat_points")
    found = jobs.compare_feature_sets(points, read("footprints"), read("road_edges"), str(tmp_path)).collect()
    assert [(r.feature_set, r.n_features) for r in found] == [
        ("count_100m", 1), ("counts", 3), ("buildings", 6), ("roads_whole", 9), ("roads_clipped", 9)]
    sample = spark.read.parquet(str(tmp_path / "sample"))
    test = sample.where("split = 'test'").collect()
    for r in found:
        right = sum(t.UHI_Class == t[f"pred_{r.feature_set}"] for t in test)
        assert (r.test_rows, r.train_rows) == (len(test), sample.count() - len(test))
        assert r.accuracy == pytest.approx(right / len(test)) and 0 < r.macro_f1 <= 1
        [path] = glob.glob(str(tmp_path / f"confusion_{r.feature_set}.csv" / "*.csv"))
        with open(path, newline="") as file:
            cells = [int(v) for row in list(csv.reader(file))[1:] for v in row[1:]]
        assert len(cells) == 9 and sum(cells) == len(test)
    with pytest.raises(ValueError, match="two classes"):
        jobs.compare_feature_sets(points.where("UHI_Class = 'Low'"), read("footprints"), read("road_edges"),
                                  str(tmp_path / "one"))


def test_a_new_sheet_changes_the_points_around_it(spark, tmp_path):
    places = {1: (0, 0), 2: (150, 0), 3: (5000, 0)}
    points = spark.createDataFrame([(i, p["x"], p["y"]) for i, p in ((i, lonlat(*at)) for i, at in places.items())]
                                   + [(4, None, 0.0)], "point_id long, Longitude double, Latitude double")
    schema = T.StructType([T.StructField("building_id", T.LongType()), T.StructField("sheet", T.StringType()),
                           T.StructField("geometry", POLYGON)])
    near = polygon([box(10, 10, 20, 20)])
    flat = polygon([[(150, 9), (160, 9), (150, 9)]])
    buildings = spark.createDataFrame([(1, "a", near), (2, "a", polygon([box(5000, 0, 5010, 10)])),
                                       (3, "b", near), (4, "b", flat), (5, "b", None)], schema)
    roads = spark.createDataFrame([], "road_id long, geometry array<array<struct<x: double, y: double>>>")
    table = str(tmp_path / "table")
    point_stream.merge_by_key(feat.feature_table(points, buildings.where("sheet = 'a'"), roads), table, 1)

    sheet = buildings.where("sheet = 'b'")
    changed = {r.point_id: r for r in jobs.refresh_features(table, sheet, buildings).collect()}
    assert {i: (r.bldg_count_50m, r.bldg_count_200m) for i, r in changed.items()} == {1: (2, 3), 2: (1, 3)}
    assert changed[1].bldg_area_m2_50m == pytest.approx(200)
    current = point_stream.read_merged(spark, table).orderBy("point_id").collect()
    assert current == feat.feature_table(points, buildings, roads).orderBy(F.col("point_id")).collect()
    assert jobs.refresh_features(table, sheet, buildings).count() == 0
    assert point_stream.read_merged(spark, table).orderBy("point_id").collect() == current

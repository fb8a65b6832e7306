import csv
import glob
import os
import tempfile

import pytest

from heatgrid.schema import crs_of
from heatgrid.sources import layers


def test_missing_layers_raise(spark):
    with pytest.raises(FileNotFoundError):
        layers.ingest_road_layer(spark, "/nonexistent/roads.parquet")
    with pytest.raises(FileNotFoundError):
        layers.ingest_footprints(spark, "/nonexistent/footprints.parquet")


def test_road_layer_round_trip(spark, data_root):
    roads = spark.read.parquet(os.path.join(data_root, "odd", "road_edges.parquet"))
    out = os.path.join(tempfile.mkdtemp(prefix="heatgrid-test-"), "roads")
    back = layers.write_roads(spark, roads, out)
    assert back.columns == ["road_id", "geometry", "highway", "name", "length"]
    assert crs_of(back) == "EPSG:4326"
    assert sorted(back.collect()) == sorted(layers.select_layer_columns(roads).collect())
    again = layers.write_roads(spark, roads, out)  # replaces, does not append
    assert again.count() == roads.count()


def test_footprint_flags(spark, data_root):
    fp = layers.ingest_footprints(spark, os.path.join(data_root, "odd", "footprints.parquet"))
    assert crs_of(fp) == "EPSG:4326"
    bad = fp.where("NOT geometry_ok").count()
    nulls = fp.where("geometry IS NULL OR size(geometry) = 0").count()
    assert bad >= nulls > 0


def test_csv_keeps_quotes_blanks_and_line_breaks(spark, tmp_path):
    rows = [("1", 'say "hi", ok'), ("2", " padded "), ("3", "two\nlines")]
    out = str(tmp_path / "table.csv")
    layers.write_table_csv(spark.createDataFrame(rows, "a string, b string").coalesce(1), out)
    with open(glob.glob(f"{out}/part-*")[0], newline="") as f:
        assert [tuple(r) for r in csv.reader(f)] == [("a", "b"), *rows]
    assert [tuple(r) for r in layers.read_table_csv(spark, out).orderBy("a").collect()] == rows

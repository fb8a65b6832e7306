"""Each job with reference SQL gives the same rows as DuckDB on the same tables."""

import math
import os

import duckdb
import pytest

from heatgrid.plans import runners
from heatgrid.plans.reference_sql import STATEMENTS

TABLES = ["heat_points", "footprints", "road_edges", "osm_nodes", "osm_ways", "point_files"]
KEYS = {
    "building_features": ["point_id"],
    "attach_zero_filled": ["point_id"],
    "building_count": ["point_id"],
    "building_area_sum": ["point_id"],
    "join_within": ["point_id", "building_id", "radius_m"],
    "summary_by_class": ["UHI_Class"],
    "describe_feature": [],
    "density_by_class": ["UHI_Class"],
    "footprint_area": ["building_id"],
    "road_length": ["road_id"],
    "class_distribution": ["UHI_Class"],
    "encode_labels": ["label"],
    "balanced_weights": ["point_id"],
    "head_points": ["point_id"],
    "padded_bbox": [],
    "map_center": [],
    "validate_points": ["point_id"],
    "select_layer_columns": ["road_id"],
    "drivable_ways": ["way_id"],
}
SKIP_COLUMNS = {"surveyed_at", "loaded_at", "geometry"}


def _same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def _norm(v):
    if v is None:
        return None
    try:
        import pandas as pd

        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        v = v.item()
    return v


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_reference_sql(spark, data_root, dataset, name):
    data_dir = os.path.join(data_root, dataset)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    expected = con.execute(STATEMENTS[name]).df()
    got = getattr(runners, name)(spark, data_dir)
    rows = [r.asDict() for r in got.collect()]
    assert len(rows) == len(expected)
    assert set(expected.columns) <= set(got.columns)
    keys = KEYS[name]
    cols = [c for c in expected.columns if c not in SKIP_COLUMNS]
    exp_rows = [
        {c: (_norm(v) if c not in SKIP_COLUMNS else None) for c, v in zip(expected.columns, rec)}
        for rec in expected.itertuples(index=False)
    ]
    by_key = {tuple(r[k] for k in keys): r for r in exp_rows}
    assert len(by_key) == len(exp_rows)
    for r in rows:
        e = by_key[tuple(r[k] for k in keys)]
        for c in cols:
            assert _same(r[c], e[c]), (name, c, r, e)

"""Hand-sized cases around one point at projected (0, 0); a second point far away gets zeros."""

import pytest
from pyspark.sql import types as T

from heatgrid.operators import features as feat
from heatgrid.operators import spatial
from heatgrid.operators.grid import GridSpec
from heatgrid.schema import LINE, POLYGON
from shapes import box, line, lonlat, polygon

POINTS_SCHEMA = "point_id long, Longitude double, Latitude double, UHI_Class string"


def _points(spark):
    far = lonlat(10000, 10000)
    rows = [
        (1, 0.0, 0.0, "High"),
        (2, far["x"], far["y"], "Low"),
        (3, None, 0.0, "Low"),  # missing longitude
        (4, float("nan"), 0.0, None),  # not a number
    ]
    return spark.createDataFrame(rows, POINTS_SCHEMA)


def _buildings(spark):
    tri = [(90, 0), (99.83, 4.9), (90, 10), (90, 0)]
    hole_shell = box(-30, -30, -10, -10)
    hole = box(-25, -25, -15, -15)
    rows = [
        (1, polygon([box(10, 10, 20, 20)])),
        (2, polygon([box(40, -5, 60, 5)])),
        (3, polygon([tri])),
        (4, polygon([hole_shell, hole])),
        (5, polygon([box(0, 20, 10, 30)], [box(150, 0, 160, 10)])),
        (6, polygon([box(-300, -300, 300, 300)])),
        (7, None),
        (8, []),
    ]
    schema = T.StructType([T.StructField("building_id", T.LongType()), T.StructField("geometry", POLYGON)])
    return spark.createDataFrame(rows, schema)


def _roads(spark):
    rows = [
        (1, line([(-300, 0), (300, 0)])),
        (2, line([(0, 0), (18, 24)])),
        (3, line([(18, 24), (0, 0)])),
        (4, line([(-300, 150), (300, 150)])),
        (5, line([(0, 99), (0, 1099)])),
        (6, None),
    ]
    schema = T.StructType([T.StructField("road_id", T.LongType()), T.StructField("geometry", LINE)])
    return spark.createDataFrame(rows, schema)


SPECS = [None, GridSpec(cell_size=137.0), GridSpec(cell_size=400.0, rows_per_task=1)]


@pytest.mark.parametrize("spec", SPECS)
def test_building_cases(spark, spec):
    out = {r.point_id: r for r in feat.building_features(_points(spark), _buildings(spark), spec=spec).collect()}
    p = out[1]
    assert (p.bldg_count_50m, p.bldg_count_100m, p.bldg_count_200m) == (2, 3, 5)
    assert p.bldg_area_m2_50m == pytest.approx(400, abs=1e-4)
    assert p.bldg_area_m2_100m == pytest.approx(600, abs=1e-4)
    assert p.bldg_area_m2_200m == pytest.approx(849.15, abs=0.01)
    for pid in (2, 3, 4):
        assert out[pid].bldg_count_200m == 0 and out[pid].bldg_area_m2_200m == 0.0
    assert len(out) == 4


@pytest.mark.parametrize("spec", SPECS)
def test_road_cases(spark, spec):
    pts, rd = _points(spark), _roads(spark)
    unclipped = {r.point_id: r for r in feat.road_features(pts, rd, spec=spec).collect()}
    assert (unclipped[1].road_len_m_50m, unclipped[1].road_len_m_100m, unclipped[1].road_len_m_200m) == \
        pytest.approx((660, 1660, 2260), abs=1e-4)
    full = {r.point_id: r for r in feat.feature_table(pts, _buildings(spark), rd, spec=spec).collect()}
    assert (full[1].road_len_m_50m, full[1].road_len_m_100m, full[1].road_len_m_200m) == \
        pytest.approx((660, 1660, 824.912563), abs=1e-4)
    clipped = {r.point_id: r for r in feat.clipped_road_features(pts, rd, spec=spec).collect()}
    assert (clipped[1].road_clip_m_50m, clipped[1].road_clip_m_100m, clipped[1].road_clip_m_200m) == \
        pytest.approx((160, 261, 824.912563), abs=1e-4)
    for pid in (2, 3, 4):
        assert full[pid].road_len_m_200m == 0.0 and unclipped[pid].road_len_m_200m == 0.0


def test_clip_per_pair(spark):
    pairs = spatial.intersect_pairs(_points(spark), _roads(spark), [50, 100, 200], clip_radii=[50, 100, 200])
    got = {r.road_id: (r.clip_50, r.clip_100, r.clip_200) for r in pairs.where("point_id = 1").collect()}
    assert got[1] == pytest.approx((100, 200, 400), abs=1e-6)
    assert got[2] == pytest.approx((30, 30, 30), abs=1e-6)
    assert got[3] == pytest.approx((30, 30, 30), abs=1e-6)
    assert got[4] == pytest.approx((0, 0, 263.912563), abs=1e-5)
    assert got[5] == pytest.approx((0, 1, 101), abs=1e-6)
    assert 6 not in got


def test_within_pairs_reach(spark):
    pairs = spatial.within_pairs(_points(spark), _buildings(spark)).collect()
    by = {}
    for r in pairs:
        by.setdefault(r.building_id, set()).add(r.radius_m)
    assert by == {1: {50, 100, 200}, 2: {100, 200}, 3: {200}, 4: {50, 100, 200}, 5: {200}}


def test_station_drift_matches_pandas(spark):
    import datetime as dt

    import pandas as pd

    from heatgrid.operators import stats

    # Made-up readings: one busy station, a month without labels, a repeated row and a null time.
    t = dt.datetime
    rows = [
        ("A", t(2022, 1, 3), "High", 1.0), ("A", t(2022, 1, 9), "Low", 3.0), ("A", t(2022, 1, 9), "Low", 3.0),
        ("A", t(2022, 2, 1), "High", 5.0), ("A", t(2022, 2, 28, 23), None, None),
        ("B", t(2022, 1, 31), None, 2.0), ("B", None, "Medium", 4.0),
    ]
    df = spark.createDataFrame(rows, "station string, surveyed_at timestamp, UHI_Class string, f double")
    got = {(r.station, r.month): r for r in stats.station_drift(df, ["f"]).collect()}
    pdf = pd.DataFrame(rows, columns=["station", "at", "cls", "f"])
    pdf["month"] = pdf["at"].dt.to_period("M").dt.to_timestamp()
    assert len(got) == pdf.groupby(["station", "month"], dropna=False).ngroups
    for (st, month), g in pdf.groupby(["station", "month"], dropna=False):
        key = (st, None if pd.isna(month) else month.to_pydatetime())
        r = got[key]
        assert r.n_readings == len(g) and r.n_labelled == g["cls"].notna().sum()
        whole = pdf[pdf.station == st]
        for c in ("High", "Low", "Medium"):
            lab = g["cls"].notna().sum()
            share = (g["cls"] == c).sum() / lab if lab else None
            overall = (whole["cls"] == c).sum() / whole["cls"].notna().sum()
            assert (r[f"share_{c}"] is None) if share is None else abs(r[f"share_{c}"] - share) < 1e-12
            if share is not None:
                assert abs(r[f"share_change_{c}"] - (share - overall)) < 1e-12
        m = g["f"].mean()
        assert (r.mean_f is None) if pd.isna(m) else abs(r.mean_f - m) < 1e-12

"""Penalties tried on groups left out, and streets whose surface is unsealed, against one fit or feature table each."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from heatgrid.operators import cross_validation, model
from heatgrid.operators.desealing import desealing_gain
from heatgrid.operators.features import feature_table
from heatgrid.plans import jobs
from heatgrid.plans.jobs import fit_all_labelled
from heatgrid.session import stored

FEATURES = ["a", "b"]
CLASSES = ["High", "Low", "Medium"]


def made_up_rows(spark, n=240):
    """Rows with random features that hint at their class."""
    random = np.random.default_rng(5)
    y = random.integers(0, 3, n)
    a, b = random.normal(size=n) + y, 40 * random.normal(size=n) - 30 * (y == 1)
    group = np.array(["north", "south", ""])[random.integers(0, 3, n)]
    rows = [(i, CLASSES[k], float(u), float(v), g) for i, (k, u, v, g) in enumerate(zip(y, a, b, group))]
    return stored(spark.createDataFrame(rows, "point_id long, UHI_Class string, a double, b double, group string"), "rows")


def test_classifiers_without_a_group_equal_single_fits(spark):
    table = made_up_rows(spark)
    rows = stored(table.select("group", model.label_index_column(CLASSES).alias("y"), F.array(*FEATURES).alias("x")), "x")
    tasks = cross_validation.fit_without_groups(rows, [0.01, 10.0], 3, 2)
    assert {(t.group, t.penalty) for t in tasks} == {(g, c) for g in ("", "north", "south") for c in (0.01, 10.0)}
    x = np.array([[r.a, r.b, 1.0] for r in table.orderBy("point_id").collect()])
    for task in tasks:
        if task.group == "south":
            fitted = model.fit_classifier(table.where("group <> 'south'"), FEATURES, C=task.penalty)
            single = fitted.predict(table, ["point_id"]).orderBy("point_id").select("p_high", "p_low", "p_medium").collect()
            assert np.abs(task.probabilities(x) - np.array(single)).max() < 1e-4
    found = cross_validation.predict_groups(rows, tasks).collect()
    expected = {}
    for i, r in enumerate(table.orderBy("point_id").collect()):
        for task in tasks:
            if task.group == r.group:
                key = task.penalty, CLASSES.index(r.UHI_Class), int(task.probabilities(x[i:i + 1]).argmax())
                expected[key] = expected.get(key, 0) + 1
    assert {(r.penalty, r.y, r.predicted): r.n for r in found} == expected


def test_one_class_outside_a_group_is_an_error(spark):
    rows = spark.createDataFrame([("p", 0, [1.0]), ("p", 1, [2.0]), ("q", 1, [3.0])], "group string, y int, x array<double>")
    with pytest.raises(ValueError, match="needs two"):
        cross_validation.fit_without_groups(rows, [1.0], 3, 1)


def test_desealing_equals_features_without_the_street(spark, data_root):
    points, footprints, roads = (spark.read.parquet(os.path.join(data_root, "sf0.001", f"{name}.parquet"))
                                 for name in ("heat_points", "footprints", "road_edges"))
    # A copy of every edge the other way round, under the same nodes.
    roads = stored(roads.unionByName(roads.withColumns({"u": F.col("v"), "v": F.col("u"), "road_id": -F.col("road_id")})), "r")
    table = stored(feature_table(points, footprints, roads), "features")
    fitted = fit_all_labelled(table)
    found = {(r.node_a, r.node_b): r for r in desealing_gain(table, roads, fitted).collect()}
    assert len(found) == roads.select(F.least("u", "v"), F.greatest("u", "v")).distinct().count()
    total = lambda t: fitted.predict(t, ["point_id"]).agg(F.sum("p_high")).first()[0]
    for a, b in sorted(found, key=lambda k: -found[k].points)[:2]:
        rest = roads.where((F.least("u", "v") != a) | (F.greatest("u", "v") != b))
        without = feature_table(points, footprints, rest)
        assert found[a, b].points > 0
        assert found[a, b].high_drop == pytest.approx(total(table) - total(without), abs=1e-6)


def test_places_and_survey_points_share_a_feature_table(spark, data_root, monkeypatch):
    points, footprints, roads = (spark.read.parquet(os.path.join(data_root, "sf0.001", f"{name}.parquet"))
                                 for name in ("heat_points", "footprints", "road_edges"))
    expected = {r.point_id: r.p_high for r in jobs.score_new_points(points, footprints, roads).collect()}
    tables = []
    monkeypatch.setattr(jobs.feat, "feature_table", lambda *layers: tables.append(layers) or feature_table(*layers))
    places = points.select("point_id", "Longitude", "Latitude")
    found = jobs.score_elsewhere(points, footprints, roads, places, places.columns).collect()
    assert len(tables) == 1
    assert {r.point_id: r.p_high for r in found} == pytest.approx(expected, abs=1e-6)

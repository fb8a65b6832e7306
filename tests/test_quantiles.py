"""Exact quantiles by narrowing value ranges, against a brute-force NumPy answer on odd inputs."""

import contextlib
import math
import random

import numpy as np
import pytest

from pyspark.sql import functions as F

from heatgrid.operators import stats
from heatgrid.operators.quantiles import exact_quantiles, ordered_bits

PROBS = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]


@contextlib.contextmanager
def conf(spark, **settings):
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, str(v))
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def brute(values, p):
    xs = np.sort(np.asarray([v for v in values if v is not None], dtype=float))
    if len(xs) == 0:
        return None
    return float(np.quantile(xs, p, method="linear"))


def odd_rows(seed=7):
    rnd = random.Random(seed)
    rows = []
    for g in ["a", "b", None, "c"]:
        for _ in range(rnd.randint(1, 120)):
            r = rnd.random()
            if r < 0.1:
                v = None
            elif r < 0.45:
                v = 3.0  # one value holding a large share of the group
            else:
                v = float(rnd.randint(-50, 50)) + rnd.choice([0.0, 0.5, 0.25])
            rows.append((g, v))
    rows.append(("single", 42.0))
    rows.append(("nulls_only", None))
    return rows


@pytest.mark.parametrize("partitions,coalesce", [(1, "false"), (5, "false"), (7, "true")])
def test_grouped_quantiles_match_brute_force(spark, partitions, coalesce):
    rows = odd_rows()
    df = spark.createDataFrame(rows, "g string, v double")
    with conf(spark, **{
        "spark.sql.shuffle.partitions": partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": coalesce,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m",
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    }):
        got = {r["g"]: r for r in exact_quantiles(df, "v", PROBS, groups=["g"]).collect()}
    groups = {g for g, _ in rows}
    expected_groups = {g for g in groups if any(v is not None for gg, v in rows if gg == g)}
    assert set(got) == expected_groups
    for g in expected_groups:
        vals = [v for gg, v in rows if gg == g]
        for i, p in enumerate(PROBS):
            assert math.isclose(got[g][f"q{i}"], brute(vals, p), rel_tol=1e-12, abs_tol=1e-12), (g, p)


def test_ungrouped_quantiles_and_quartile_example(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "v double")
    row = exact_quantiles(df, "v", [0.25, 0.5, 0.75]).collect()
    assert len(row) == 1
    assert (row[0]["q0"], row[0]["q1"], row[0]["q2"]) == (1.75, 2.5, 3.25)


def test_describe_feature_keeps_row_for_all_null_column(spark):
    df = spark.createDataFrame([(None,), (None,)], "v double")
    row = stats.describe_feature(df, "v").collect()
    assert len(row) == 1
    assert row[0]["count"] == 0 and row[0]["q50"] is None


def test_summaries_match_brute_force_with_hot_value(spark):
    # Made-up readings: class "High" holds mostly one repeated value.
    rows = [("High", 5.0)] * 300 + [("High", float(i)) for i in range(40)] + \
           [("Low", float(i % 7)) for i in range(51)] + [(None, 1.0), ("Low", None)]
    df = spark.createDataFrame(rows, "UHI_Class string, f double")
    with conf(spark, **{
        "spark.sql.shuffle.partitions": 3,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": 11,
    }):
        by_class = {r["UHI_Class"]: r for r in stats.summary_by_class(df, "f").collect()}
        desc = stats.describe_feature(df, "f").collect()[0]
    for cls in ("High", "Low"):
        vals = [v for c, v in rows if c == cls and v is not None]
        assert by_class[cls]["count"] == len(vals)
        assert math.isclose(by_class[cls]["median"], float(np.median(vals)))
    assert set(by_class) == {"High", "Low"}
    allv = [v for _, v in rows if v is not None]
    assert desc["count"] == len(allv)
    for name, p in zip(("q25", "q50", "q75"), (0.25, 0.5, 0.75)):
        assert math.isclose(desc[name], brute(allv, p))


def test_bits_order_all_doubles(spark):
    exact = [0.0, 5e-324, 1e-310, 2.0 ** -1022, 1e-300, 1 - 2.0 ** -53, 1.0, 1 + 2.0 ** -52, 3.0, 8.0, 8 - 2.0 ** -50,
             2.0 ** 52 + 1, 1.7976931348623157e308, math.inf]
    exact += [2.0 ** k for k in range(-1074, 1024, 7)] + np.random.default_rng(5).normal(size=500).tolist()
    values = exact + [-v for v in exact]
    got = spark.createDataFrame([(v,) for v in values], "v double").select("v", ordered_bits(F.col("v")).alias("b")).collect()
    for r in got:
        bits = int(np.float64(abs(r.v)).view(np.int64))
        assert r.b == (-bits if r.v < 0 else bits), r.v
    nan = spark.createDataFrame([(math.nan,)], "v double").select(ordered_bits(F.col("v"))).first()[0]
    assert nan > max(r.b for r in got)


def test_values_of_very_different_size(spark):
    # Values that share their first 16, 32 or 48 bits need all passes.
    values = [1.0 + k * 2.0 ** -52 for k in range(9)] + [1e-320, -1e300, 1e300, 0.0, -0.0, -1.0 - 2.0 ** -52, -1.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    probs = [k / (len(values) - 1) for k in range(len(values))] + [0.37]
    row = exact_quantiles(df, "v", probs).first()
    assert [row[i] for i in range(len(probs))] == pytest.approx([brute(values, p) for p in probs], rel=1e-15, abs=0)


def test_values_are_counted_without_a_sort_or_python(spark):
    df = spark.range(1000).select((F.col("id") % 7).alias("g"), F.sqrt("id").alias("v"))
    found = exact_quantiles(df, "v", [0.5], groups=["g"])
    plan = found._jdf.queryExecution().toString()
    assert "Python" not in plan and "rangepartitioning" not in plan
    assert found.count() == 7 and exact_quantiles(df.limit(0), "v", [0.5], groups=["g"]).count() == 0

import os

import pytest
from pyspark.sql import functions as F

from heatgrid.operators import sampling


def quotas_of(spark, counts):
    df = spark.createDataFrame(list(counts.items()), "label string, count long")
    return {r.label: r.quota for r in sampling.split_quotas(df, "label").collect()}


def test_split_quotas_largest_remainder_ties_alphabetical(spark):
    # 1,500 labelled points: High 362, Low 696, Medium 442; High and Medium tie on the remainder.
    q = quotas_of(spark, {"High": 362, "Low": 696, "Medium": 442})
    assert q == {"High": 272, "Low": 522, "Medium": 331}
    assert sum(q.values()) == 1500 - 375


def ids(df):
    return sorted(r.point_id for r in df.collect())


def test_sample_exact_size_and_repeatable(spark, data_root):
    pts = spark.read.parquet(os.path.join(data_root, "sf0.01", "heat_points.parquet"))
    labelled = pts.where("UHI_Class IS NOT NULL").count()
    a = sampling.sample_points(pts, 100, 42)
    b = sampling.sample_points(pts.repartition(7), 100, 42)
    c = sampling.sample_points(pts, 100, 43)
    assert len(ids(a)) == 100 and ids(a) == ids(b) and ids(a) != ids(c)
    assert sampling.sample_points(pts, 10**6, 42).count() == labelled
    ranked = sampling.sample_points(pts, 150, 42, buckets=16)
    assert ranked.count() == 150


def test_large_n_ranked_path_matches_top_n(spark, data_root, monkeypatch):
    pts = spark.read.parquet(os.path.join(data_root, "sf0.01", "heat_points.parquet"))
    top = sorted(r.point_id for r in sampling.sample_points(pts, 120, 42).collect())
    monkeypatch.setattr(sampling, "TOP_N_LIMIT", 0)
    ranked = sorted(r.point_id for r in sampling.sample_points(pts, 120, 42, buckets=8).collect())
    assert top == ranked


def test_stratified_split_sizes(spark, data_root):
    pts = spark.read.parquet(os.path.join(data_root, "odd", "heat_points.parquet"))
    counts = {r.UHI_Class: r["count"] for r in pts.where("UHI_Class IS NOT NULL").groupBy("UHI_Class").count().collect()}
    quotas = quotas_of(spark, counts)
    out = sampling.stratified_split(pts, 42, buckets=16)
    got = {(r.UHI_Class, r.split): r["count"] for r in out.groupBy("UHI_Class", "split").count().collect()}
    for c, n in counts.items():
        assert got[(c, "train")] == quotas[c]
        assert got[(c, "train")] + got[(c, "test")] == n
    again = sampling.stratified_split(pts.repartition(5), 42, buckets=16)
    assert sorted(out.where("split = 'test'").select("point_id").collect()) == \
        sorted(again.where("split = 'test'").select("point_id").collect())


def test_split_rejects_tiny_class(spark):
    df = spark.createDataFrame([(1, "A"), (2, "A"), (3, "B")], "point_id long, UHI_Class string")
    with pytest.raises(ValueError):
        sampling.stratified_split(df)


def test_split_of_many_classes(spark):
    df = spark.range(6000).select(F.col("id").alias("point_id"), F.concat(F.lit("c"), F.col("id") % 1500).alias("UHI_Class"))
    sizes = sampling.stratified_split(df).groupBy("UHI_Class", "split").count().collect()
    assert {(r.split, r["count"]) for r in sizes} == {("train", 3), ("test", 1)} and len(sizes) == 3000


def test_single_class_split_is_unstratified(spark):
    df = spark.createDataFrame([(i, "A") for i in range(10)], "point_id long, UHI_Class string")
    out = sampling.stratified_split(df)
    assert out.where(F.col("split") == "test").count() == 3

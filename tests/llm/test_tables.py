import pandas as pd
from pyspark.sql import functions as F

from heatgrid.llm import tables
from heatgrid.operators.components import connected_components


def test_runs_join_groups_across_batches():
    batches = [pd.DataFrame({"k": k, "v": range(len(k))}) for k in ([1, 1, 2], [2, 2], [], [2, 3], [4])]
    assert [(g["k"].iat[0], len(g)) for g in tables.runs(iter(batches), "k")] == [(1, 2), (2, 4), (3, 1), (4, 1)]


def test_ranks_are_exact_over_many_cells(spark, monkeypatch):
    monkeypatch.setattr(tables, "RANK_ROWS", 10)
    df = spark.range(300).select("id", F.when(F.col("id") % 3 > 0, "big").alias("g"), tables.unit_hash("id").alias("u"))
    found = tables.ranked(df, "g", "u", ["id"], 300).toPandas()
    for _, group in found.groupby("g", dropna=False):
        assert group.sort_values("u")["rank"].tolist() == list(range(len(group)))
        assert set(group["rank_of"]) == {len(group)}


def test_components_of_chain_star_and_cycle(spark):
    chain = [(i, i + 1) for i in range(10, 30)]
    links = [*chain, *[(100, i) for i in range(101, 110)], (200, 201), (201, 202), (202, 200), (5, 5), (None, 3)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    expected = {i: 10 for i in range(11, 31)} | {i: 100 for i in range(101, 110)} | {201: 200, 202: 200}
    assert found == expected
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0

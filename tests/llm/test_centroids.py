import math

import numpy as np

from heatgrid.llm.centroids import CentroidLists, cluster_vectors


def test_search_equals_comparison_with_every_centroid():
    random = np.random.default_rng(3)
    for spread in (3, 40):  # a small spread makes many ties
        centroids = random.integers(0, spread, (25, 3))
        x = random.integers(-2, spread + 2, (2000, 3))
        distances = ((x[:, None] - centroids[None]) ** 2).sum(axis=2)
        nearest, distance = CentroidLists(centroids).nearest(x)
        assert (nearest == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()


def test_clusters_match_plain_rounds(spark):
    random = np.random.default_rng(4)
    rows = [(i, random.normal(size=3).tolist()) for i in range(300)]
    rows += [(300, None), (301, []), (302, [1.0, None, 2.0]), (303, [math.nan, 0.0, 0.0]), (304, [math.inf, 0.0, 0.0]),
             (305, [1.0, 2.0]), (306, [1e300, 0.0, 0.0]), (5, rows[5][1]), (None, [0.5, 0.5, 0.5])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "1 as cluster", "2 as vector")
    found = cluster_vectors(df, dimension=3, k=7, rounds=3).toPandas()

    from hashlib import sha256
    kept = [(i, np.floor(np.array(v) * 256).astype(int)) for i, v in rows[:300] + rows[-2:]]
    keyed = sorted((sha256(f"2:{i}".encode()).hexdigest(), i, tuple(v)) for i, v in kept if i is not None)
    centroids = np.array([v for *_, v in keyed[:7]])
    x = np.array([v for _, v in kept])
    for step in range(4):
        distances = ((x[:, None] - centroids[None]) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        if step < 3:
            centroids = np.array([[sum(c) // len(c) for c in zip(*x[nearest == n].tolist())] if (nearest == n).any()
                                  else centroids[n] for n in range(7)])
    expected = sorted((-1 if i is None else i, c, d) for (i, _), c, d in zip(kept, nearest, distances.min(axis=1)))
    assert sorted(zip(found["vec_id"].fillna(-1), found["cluster"], found["distance"])) == expected
    assert set(found["inertia"]) == {distances.min(axis=1).sum()}
    for cluster, own in found.groupby("cluster"):
        assert set(own["cluster_inertia"]) == {own["distance"].sum()}
        assert list(own["centroid"].iat[0]) == list(centroids[cluster])


def test_few_or_no_vectors(spark):
    df = spark.createDataFrame([(1, [0.0, 1.0]), (2, [3.0, 1.0])], "vec_id long, embedding array<double>")
    assert sorted(cluster_vectors(df, dimension=2).select("vec_id", "distance").collect()) == [(1, 0), (2, 0)]
    empty = cluster_vectors(df, dimension=5)
    assert empty.count() == 0 and "centroid" in empty.columns

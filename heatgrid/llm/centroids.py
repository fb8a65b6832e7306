"""Clusters of vectors around centroids, assigned by Orchard's search.

Each centroid keeps the others in order of their distance from it. A vector
starts at one centroid and walks along that list; on meeting a closer centroid it
goes on with that one's list, and it stops where the listed centroids are more
than twice as far from the current one as the vector is. What lies beyond can't
be closer, so the search is exact, and all arithmetic is on whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatgrid.llm.tables import read_corpus
from heatgrid.session import stored

CENTROIDS = 40
ROUNDS = 5
SCALE = 256
# Squared distances of scaled components below this fit 64 bits for up to 2048 components.
LARGEST = 1 << 24


class CentroidLists:
    """Centroids with each one's neighbours by ascending squared distance."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        gaps = np.stack([((centroids - c) ** 2).sum(axis=1) for c in centroids])
        self.order = np.argsort(gaps, axis=1, kind="stable")
        self.gaps = np.take_along_axis(gaps, self.order, axis=1)

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each row's nearest centroid; of equally near ones the smallest number."""
        best, place = np.zeros((2, len(x)), dtype=np.int64)
        distance = ((x - self.centroids[0]) ** 2).sum(axis=1)
        visited = np.zeros((len(x), len(self.centroids)), dtype=bool)
        visited[:, 0] = True
        walking = np.arange(len(x))
        while len(walking):
            at = best[walking], place[walking]
            on = self.gaps[at] <= 4 * distance[walking]
            walking, other = walking[on], self.order[at][on]
            place[walking] += 1
            new = ~visited[walking, other]
            rows, other = walking[new], other[new]
            visited[rows, other] = True
            found = ((x[rows] - self.centroids[other]) ** 2).sum(axis=1)
            closer = (found < distance[rows]) | ((found == distance[rows]) & (other < best[rows]))
            rows = rows[closer]
            best[rows], distance[rows], place[rows] = other[closer], found[closer], 0
            walking = walking[place[walking] < len(self.centroids)]
        return best, distance


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)


def _next_centroids(rows: DataFrame, lists: CentroidLists) -> np.ndarray:
    """The rounded-down mean of each centroid's vectors; a centroid without vectors stays."""
    k, size = lists.centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last place of each sum counts the vectors.
        sums = np.zeros((k, size + 1), dtype=np.int64)
        for batch in batches:
            x = _matrix(batch)
            nearest, _ = lists.nearest(x)
            for c in np.unique(nearest):
                own = x[nearest == c]
                sums[c, :size] += own.sum(axis=0)
                sums[c, size] += len(own)
        found = np.flatnonzero(sums[:, size])
        yield pa.RecordBatch.from_pydict({"cluster": pa.array(found, pa.int64()), "sums": pa.array(
            list(sums[found]), pa.list_(pa.int64()))})

    parts = rows.select("vector").mapInArrow(add_up, "cluster long, sums array<long>")
    totals = parts.select("cluster", F.posexplode("sums").alias("place", "part")).groupBy("cluster", "place").agg(
        F.sum("part").alias("total")).collect()
    sums = np.zeros((k, size + 1), dtype=np.int64)
    for row in totals:
        sums[row.cluster, row.place] = row.total
    count = sums[:, size:]
    return np.where(count > 0, sums[:, :size] // np.maximum(count, 1), lists.centroids)


def cluster_vectors(vectors: DataFrame, dimension: int, k: int = CENTROIDS, rounds: int = ROUNDS, seed: int = 2,
                    scale: int = SCALE, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(key, cluster, distance, cluster_inertia, inertia, centroid) for every usable vector.

    Components are multiplied by ``scale`` and rounded down. The ``k`` vectors
    whose key, hashed with ``seed``, comes first are the first centroids; then
    ``rounds`` times each becomes the rounded-down mean of the vectors nearest
    to it. ``distance`` is the squared distance from the final centroid,
    ``inertia`` its sum over all vectors and ``cluster_inertia`` over those of
    the cluster, null where it exceeds 64 bits.

    Left out are vectors that are null, have another number of components than
    ``dimension``, or hold one that is null, not finite, or ``LARGEST`` or more
    after scaling. Repeated rows count each; rows without a key are clustered
    but never start a cluster. With fewer than ``k`` vectors there are fewer
    clusters, and without any the result is empty. Only sums per centroid reach
    the driver.
    """
    parts = F.col(vector).cast("array<double>")
    fits = (F.size(parts) == dimension) & F.forall(
        parts, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v * scale) < LARGEST))
    whole = F.when(F.coalesce(fits, F.lit(False)), F.transform(parts, lambda v: F.floor(v * scale).cast("long")))
    rows = vectors.select(F.col(key), whole.alias("vector")).filter(F.col("vector").isNotNull())
    rows = stored(rows, "vectors-scaled")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")), 256)
    first = rows.filter(F.col(key).isNotNull()).orderBy(drawn, key, "vector").limit(k).select("vector").collect()
    result = f"{rows.select(key).schema[0].simpleString().replace(':', ' ', 1)}, cluster int, distance long"
    if not first:
        return rows.select(key, *[F.lit(None).cast(t).alias(c) for c, t in (
            ("cluster", "int"), ("distance", "long"), ("cluster_inertia", "long"), ("inertia", "long"),
            ("centroid", "array<long>"))]).limit(0)
    lists = CentroidLists(np.array([r.vector for r in first], dtype=np.int64))
    for _ in range(rounds):
        lists = CentroidLists(_next_centroids(rows, lists))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest, distance = lists.nearest(_matrix(batch))
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), pa.array(nearest.astype(np.int32)), pa.array(distance)], [key, "cluster", "distance"])

    placed = stored(rows.mapInArrow(assign, result), "vectors-clustered")
    inertia = placed.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    total = placed.agg(F.try_sum("distance")).first()[0]
    centroids = rows.sparkSession.createDataFrame(
        [(i, c.tolist()) for i, c in enumerate(lists.centroids)], "cluster int, centroid array<long>")
    # Both tables have a row per centroid.
    return placed.join(F.broadcast(inertia.join(centroids, "cluster")), "cluster").select(
        key, "cluster", "distance", "cluster_inertia", F.lit(total).cast("long").alias("inertia"), "centroid")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every stored embedding of 64 components, with a digest of its centroid."""
    found = cluster_vectors(read_corpus(spark, data_dir, "embeddings"), dimension=64)
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.withColumn("centroid_sha256", digest).drop("centroid")

"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction; a vector belongs to it when their inner product exceeds
a threshold, that is when the vector lies in the cap around the direction. Close
vectors share caps. The directions form a product code: after a random rotation
the space is cut in two halves with a small codebook each, and a direction is a
pair of codewords. A vector's caps are then found by combining the best codewords
of both halves, without looking at most directions. Vectors are joined on caps,
and every pair found is verified in double precision.

Caps whose directions begin with the same codeword form a sector. A vector is sent
to each of its sectors once, with the numbers of its caps, however many of them lie
there; within a sector it is compared cap by cap.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heatgrid.llm.tables import read_corpus, runs
from heatgrid.operators.components import connected_components
from heatgrid.session import stored

MIN_COSINE = 0.95
RECALL = 0.999
# Vectors that a cap holds on average. Smaller caps save comparisons, but a vector then needs many more of them.
CAP_ROWS = 2048
# Vectors that a task holds, and those that it compares at once.
BLOCK_ROWS = 100_000
SLICE_ROWS = 2048


class CapCode:
    """Random product code of ``words ** 2`` directions for unit vectors of one dimension."""

    def __init__(self, dimension: int, words: int, seed: int = 23):
        random = np.random.default_rng(seed)
        self.words, self.first = words, dimension // 2
        self.rotation = np.linalg.qr(random.normal(size=(dimension, dimension)))[0]
        self.books = []
        for size in (self.first, dimension - self.first):
            book = random.normal(size=(words, size))
            self.books.append(book / np.maximum(np.linalg.norm(book, axis=1, keepdims=True), 1e-12))
        self.threshold, self.least = math.inf, 1
        # A codeword's caps are divided further where there are too many vectors for one sector.
        self.parts = max(1, round(words * CAP_ROWS / (2 * BLOCK_ROWS)))

    def sectors(self, caps: np.ndarray) -> np.ndarray:
        """The sector of each cap."""
        return caps // self.words * self.parts + caps % self.words * self.parts // self.words

    def scores(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        turned = x @ self.rotation
        return turned[:, :self.first] @ self.books[0].T, turned[:, self.first:] @ self.books[1].T

    def caps(self, x: np.ndarray) -> list[np.ndarray]:
        """For each unit vector, the sorted numbers of all directions above the threshold.

        A vector that has fewer than ``least`` of them gets its best ``least``.
        """
        found = []
        for a, b in zip(*self.scores(x)):
            order_a, order_b = np.argsort(-a), np.argsort(-b)
            k = self.least
            # The best k pairs lie in the staircase (i + 1) * (j + 1) <= k.
            best = np.concatenate([a[order_a[i]] + b[order_b[:k // (i + 1)]] for i in range(min(k, len(a)))])
            bound = min(self.threshold, np.sort(best)[::-1][min(k, len(best)) - 1])
            near_a = order_a[:np.searchsorted(-a[order_a], -(bound - b.max()), side="right") + 1]
            near_b = order_b[:np.searchsorted(-b[order_b], -(bound - a.max()), side="right") + 1]
            i, j = np.nonzero(a[near_a][:, None] + b[near_b][None, :] >= bound)
            found.append(np.sort(near_a[i] * self.words + near_b[j]))
        return found


def threshold_for(a: np.ndarray, b: np.ndarray, caps: float) -> float:
    """The threshold that on average ``caps`` directions of each vector exceed, given its codeword scores.

    Directions are counted, never listed: for each word of the first half, a
    search among the sorted scores of the second tells how many exceed the
    threshold together with it.
    """
    a, b = np.sort(a, axis=1), np.sort(b, axis=1)
    low, high = float((a[:, 0] + b[:, 0]).min()), float((a[:, -1] + b[:, -1]).max())
    for _ in range(40):
        middle = (low + high) / 2
        found = sum(b.shape[1] * len(s) - np.searchsorted(t, middle - s).sum() for s, t in zip(a, b))
        low, high = (middle, high) if found > caps * len(a) else (low, middle)
    return low


def cap_code(dimension: int, rows: int, cosine: float = MIN_COSINE, recall: float = RECALL) -> CapCode:
    """A code for ``rows`` vectors that lets pairs at ``cosine`` share a cap with probability ``recall``.

    There are so many directions that a cap holds about ``CAP_ROWS`` of spread
    vectors. The number of caps per vector is raised until simulated pairs at
    exactly ``cosine`` meet often enough; closer pairs meet more often.
    """
    random = np.random.default_rng(29)
    x, noise = random.normal(size=(2, 1000, dimension))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    noise -= (noise * x).sum(axis=1, keepdims=True) * x
    noise /= np.maximum(np.linalg.norm(noise, axis=1, keepdims=True), 1e-12)
    y = cosine * x + math.sqrt(1 - cosine * cosine) * noise
    per_row = 4
    while True:
        code = CapCode(dimension, max(8, math.ceil(math.sqrt(rows * per_row / CAP_ROWS))))
        share = min(1.0, per_row / code.words ** 2)
        code.threshold = threshold_for(*code.scores(x[:50]), per_row) if share < 1 else -math.inf
        code.least = max(1, per_row // 2)
        met = np.mean([len(np.intersect1d(a, b)) > 0 for a, b in zip(code.caps(x), code.caps(y))])
        if met >= recall or share == 1.0:
            return code
        per_row = math.ceil(per_row * 1.2)


def unit_vectors(column: pd.Series) -> np.ndarray:
    x = np.stack([np.asarray(v, dtype=np.float64) for v in column])
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def lowest_connected(links: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every row and every column of a link table, the lowest id it is connected to, its own included.

    ``left`` and ``right`` are the ids of the rows and of the columns. Each
    component is searched from one of its rows, so the table is read about twice.
    """
    roots = left.copy(), right.copy()
    open_rows, open_columns = links.any(axis=1), links.any(axis=0)
    for start in np.flatnonzero(open_rows):
        if not open_rows[start]:
            continue
        open_rows[start] = False
        rows, members = np.array([start]), ([start], [])
        while len(rows):
            columns = np.flatnonzero(links[rows].any(axis=0) & open_columns)
            open_columns[columns] = False
            rows = np.flatnonzero(links[:, columns].any(axis=1) & open_rows)
            open_rows[rows] = False
            members[0].extend(rows)
            members[1].extend(columns)
        root = min(left[members[0]].min(), right[members[1]].min())
        roots[0][members[0]] = roots[1][members[1]] = root
    return roots


class Members:
    """Vectors of a sector: ids, numbers of copies, unit vectors and their caps, filled up with -1."""

    def __init__(self, frame: pd.DataFrame):
        self.ids, self.copies = frame["id"].to_numpy(), frame["copies"].to_numpy()
        self.x = unit_vectors(frame["vector"])
        sizes = frame["caps"].map(len).to_numpy()
        self.caps = np.full((len(frame), sizes.max()), -1, dtype=np.int32)
        self.caps[np.arange(sizes.max()) < sizes[:, None]] = np.concatenate(frame["caps"].to_list())

    def by_cap(self, code: CapCode, sector: int) -> dict[int, list[np.ndarray]]:
        """Places of the members of each cap of a sector, some at a time."""
        rows, columns = np.nonzero((self.caps >= 0) & (code.sectors(self.caps) == sector))
        caps = self.caps[rows, columns]
        order = np.argsort(caps, kind="stable")
        found, starts = np.unique(caps[order], return_index=True)
        return {int(cap): [part[i:i + SLICE_ROWS] for i in range(0, len(part), SLICE_ROWS)]
                for cap, part in zip(found, np.split(rows[order], starts[1:]))}


def _sector_links(left: Members, right: Members, code: CapCode, sector: int, cosine: float) -> Iterator[pd.DataFrame]:
    """Links within a block of a sector, or between two, cap by cap."""
    ours = left.by_cap(code, sector)
    theirs = ours if left is right else right.by_cap(code, sector)
    for cap in ours.keys() & theirs.keys():
        for i, rows in enumerate(ours[cap]):
            for columns in theirs[cap][i if left is right else 0:]:
                yield from _compare(cap, left, rows, right, columns, cosine)


def _compare(cap: int, left: Members, rows: np.ndarray, right: Members, columns: np.ndarray,
             cosine: float) -> Iterator[pd.DataFrame]:
    """Links between some members of a cap and others, or among the same, that no earlier cap holds too."""
    near = left.x[rows] @ right.x[columns].T >= cosine
    if rows is columns:
        np.fill_diagonal(near, False)
    hit, back = near.any(axis=1), near.any(axis=0)
    if not hit.any():
        return
    near, rows_hit, columns_hit = near[np.ix_(hit, back)], rows[hit], columns[back]
    # Caps before this one, as membership matrices: a product above 0 means that the pair met there.
    held = [left.caps[rows_hit], right.caps[columns_hit]]
    earlier = [(caps >= 0) & (caps < cap) for caps in held]
    seen = np.intersect1d(*(caps[some] for caps, some in zip(held, earlier)))
    if len(seen):
        tables = []
        for caps, some in zip(held, earlier):
            table = np.zeros((len(caps), len(seen)), dtype=np.float32)
            some &= np.isin(caps, seen)
            table[np.nonzero(some)[0], np.searchsorted(seen, caps[some])] = 1
            tables.append(table)
        near &= tables[0] @ tables[1].T == 0
    left_ids, right_ids = left.ids[rows_hit], right.ids[columns_hit]
    left_roots, right_roots = lowest_connected(near, left_ids, right_ids)
    for ids, roots, weights, links in ((left_ids, left_roots, right.copies[columns_hit], near),
                                       (right_ids, right_roots, left.copies[rows_hit], near.T)):
        yield pd.DataFrame({"id": ids, "root": roots, "links": links @ weights})[links.any(axis=1)]
        if rows is columns:
            return


def near_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding",
                 cosine: float = MIN_COSINE) -> DataFrame:
    """(key, n_links, component_id, kept) for every vector.

    Two vectors are linked at a cosine of ``cosine`` or more. ``n_links`` counts
    the other vectors linked directly, ``component_id`` is the smallest key
    reachable over links, and the vector with that key is ``kept``. Vectors that
    are null, zero, or hold a null or non-finite component link with nothing,
    nor do vectors of different length. Equal vectors are searched once and
    counted by their number; keys are integers, and rows repeated under one key
    count as copies.
    """
    # Single-precision components stay as they are: half the size, and exact once they are compared.
    single = vectors.schema[vector].dataType == T.ArrayType(T.FloatType(), True)
    parts = F.col(vector).cast("array<float>" if single else "array<double>")
    finite = F.forall(parts, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < math.inf))
    usable = F.coalesce(finite & F.exists(parts, lambda v: v != 0), F.lit(False))
    rows = stored(vectors.select(key, F.when(usable, parts).alias("vector")), "vectors")
    # Two hashes, of 128 bits together, stand for the vector when rows get their result.
    mark = [F.xxhash64("vector").alias("h"), F.xxhash64(F.reverse("vector")).alias("g")]
    distinct = rows.filter(F.col("vector").isNotNull() & F.col(key).isNotNull()).groupBy("vector").agg(
        F.min(key).cast("long").alias("id"), F.count("*").alias("copies"))
    distinct = stored(distinct, "vectors-distinct")
    found = None
    for size, n in sorted(distinct.groupBy(F.size("vector")).count().collect()):
        links = _cap_links(distinct.filter(F.size("vector") == size), cap_code(size, n, cosine), cosine)
        found = links if found is None else found.unionByName(links)
    if found is None:
        return rows.select(key, F.lit(0).cast("long").alias("n_links"), F.col(key).alias("component_id"),
                           F.lit(True).alias("kept"))
    found = stored(found, "vector-links")
    linked = found.groupBy("id").agg(F.sum("links").alias("links"))
    tied = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    classes = distinct.join(linked, "id", "left").join(tied, distinct["id"] == tied["node"], "left").select(
        *mark, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    return rows.select(key, *mark).join(classes, ["h", "g"], "left").select(
        key, F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", key).alias("component_id")).withColumn(
        "kept", F.col(key).eqNullSafe(F.col("component_id")))


def _cap_links(distinct: DataFrame, code: CapCode, cosine: float) -> DataFrame:
    """(id, root, links): per vector and cap, the number of vectors linked there and the lowest id connected there."""
    kind = distinct.schema["vector"].dataType.simpleString()

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.iloc[start:start + 1000]
                caps = code.caps(unit_vectors(part["vector"]))
                yield part.assign(caps=caps, sectors=[np.unique(code.sectors(c)) for c in caps])

    decoded = distinct.select("id", "copies", "vector").mapInPandas(
        decode, f"id long, copies long, vector {kind}, caps array<int>, sectors array<int>")
    decoded = stored(decoded, "vector-caps")
    # Sectors with very many vectors are compared block by block, each pair of blocks in a group of its own.
    crowded = decoded.select(F.explode("sectors").alias("sector")).groupBy("sector").agg(F.count("*").alias("n")).filter(
        F.col("n") > BLOCK_ROWS).select("sector", F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("blocks"))
    members = decoded.withColumn("sector", F.explode("sectors")).drop("sectors").join(
        F.broadcast(crowded), "sector", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    members = members.withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    members = members.withColumn("group", F.xxhash64("sector", F.least("own", "other"), F.greatest("own", "other"))).drop("blocks")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in runs(batches, "group"):
            sector, first = group["sector"].iat[0], group["own"] < group["other"]
            if (group["own"] == group["other"]).all():
                sides = [Members(group)] * 2
            elif first.any() and not first.all():
                sides = [Members(group[first]), Members(group[~first])]
            else:
                continue
            yield from _sector_links(*sides, code, sector, cosine)

    return members.repartition("group").sortWithinPartitions("group").mapInPandas(
        compare, "id long, root long, links long")


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate component of every stored embedding."""
    return near_vectors(read_corpus(spark, data_dir, "embeddings"))

"""Near-duplicate documents by SimHash, searched with a generalised pigeonhole rule.

If two 64-bit fingerprints differ in at most d bits, and the bits are dealt to m
parts with thresholds that add up to d - m + 1, then in some part they differ by
no more than its threshold. Parts hold bits that vary together, and thresholds
are uneven: a dynamic program gives each part the threshold that keeps the
expected number of candidates lowest. Every candidate is verified.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatgrid.llm.tables import read_corpus, runs
from heatgrid.operators.components import connected_components
from heatgrid.session import stored

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
# Above so many fingerprints, a group is split by further bits before it is compared.
GROUP_ROWS = 20_000
BLOCK_ROWS = 1024
# Writing one search key costs about as much as comparing so many pairs.
KEY_COST = 200


def text_fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles as a signed 64-bit integer; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(width, len(words))
    line = b" ".join(words)
    starts = np.cumsum([0, *map(len, words)]) + np.arange(len(words) + 1)
    ends = (starts[width:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], 42) for a, b in zip(starts.tolist(), ends)], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for part in range(0, len(hashes), 1 << 16):
        octets = hashes[part:part + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, text: str = "text", width: int = SHINGLE_WORDS,
                     name: str = "simhash") -> DataFrame:
    """Add the fingerprint of ``text`` as a long column."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, width) for t in texts], dtype="int64")

    return docs.withColumn(name, of(F.col(text)))


# ---------------------------------------------------------------- search plan
def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints and how often each pair of bits is set together, over all rows."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            octets = batch["print"].to_numpy("<i8").view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(octets, axis=1, bitorder="little").astype(np.float32)
            total += bits.T @ bits
        yield pd.DataFrame({"cell": np.arange(BITS * BITS), "n": total.ravel().astype(np.int64)})

    cells = prints.select("print").mapInPandas(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    both = np.zeros(BITS * BITS)
    for cell, n in cells.collect():
        both[cell] = n
    return prints.count(), both.reshape(BITS, BITS)


def correlated_parts(n: int, both: np.ndarray, m: int) -> list[list[int]]:
    """Deal the bits to ``m`` parts of near equal size, each grown from bits that vary together."""
    p = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    linked = np.abs(both / max(n, 1) - np.outer(p, p)) / np.outer(spread, spread)
    left, parts = list(range(BITS)), []
    for k in range(m):
        size = len(left) // (m - k)
        part = [left.pop(0)]
        while len(part) < size:
            part.append(left.pop(int(np.argmax(linked[np.ix_(left, part)].sum(axis=1)))))
        parts.append(sorted(part))
    return parts


def thresholds(n: int, agree: np.ndarray, parts: list[list[int]], distance: int) -> tuple[float, list[int]]:
    """Cheapest thresholds, one per part, that add up to ``distance - len(parts) + 1``.

    ``agree`` is the chance that two fingerprints agree on each bit. A part
    with threshold -1 is not searched.
    """
    def cost(part: list[int], t: int) -> float:
        if t < 0:
            return 0.0
        keys = math.comb(len(part), t)
        same = math.prod(agree[part]) / min(agree[part]) ** t
        return n * keys * KEY_COST + n * n / 2 * keys * same

    best = {0: (0.0, [])}
    for part in parts:
        step: dict[int, tuple[float, list[int]]] = {}
        for total, (spent, chosen) in best.items():
            for t in range(-1, distance + 1):
                option = (spent + cost(part, t), [*chosen, t])
                if total + t not in step or option < step[total + t]:
                    step[total + t] = option
        best = step
    return best[distance - len(parts) + 1]


def search_masks(n: int, both: np.ndarray, distance: int) -> list[int]:
    """Bit masks such that two fingerprints within ``distance`` agree under at least one of them."""
    p = np.diag(both) / max(n, 1)
    agree = p * p + (1 - p) ** 2
    plans = []
    for m in range(1, distance + 2):
        parts = correlated_parts(n, both, m)
        spent, chosen = thresholds(n, agree, parts, distance)
        plans.append((spent, m, parts, chosen))
    _, _, parts, chosen = min(plans)
    masks = []
    for part, t in zip(parts, chosen):
        for loose in combinations(part, t) if t >= 0 else ():
            masks.append(sum(1 << b for b in part if b not in loose))
    return masks


# ------------------------------------------------------------------ comparing
def linked_labels(prints: np.ndarray, distance: int) -> np.ndarray:
    """For each fingerprint, the position of the first one it is connected to within the array."""
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= distance
    labels = np.arange(len(prints))
    while True:
        lower = np.where(near, labels[None, :], len(prints)).min(axis=1)
        lower = lower[lower]
        if (lower == labels).all():
            return labels
        labels = lower


def group_links(prints: np.ndarray, mask: int, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all fingerprints of a group within ``distance``.

    A group larger than a block is split by the bits outside ``mask``: of
    distance + 1 slices of them, close fingerprints agree on one.
    """
    free = [b for b in range(BITS) if not mask >> b & 1]
    if len(prints) <= BLOCK_ROWS or len(free) <= distance:
        labels = linked_labels(prints, distance)
        tied = np.flatnonzero(labels != np.arange(len(prints)))
        yield prints[tied], prints[labels[tied]]
        return
    for k in range(distance + 1):
        part = sum(1 << b for b in free[k::distance + 1])
        keys = prints & np.uint64(part)
        order = np.argsort(keys, kind="stable")
        for group in np.split(prints[order], np.flatnonzero(np.diff(keys[order])) + 1):
            if len(group) > 1:
                yield from group_links(group, mask | part, distance)


def print_links(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect distinct fingerprints at most ``distance`` bits apart."""
    n, both = bit_statistics(prints)
    masks = search_masks(n, both, distance)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = prints.select("print", F.posexplode(F.array(*[F.lit(m).cast("long") for m in signed])).alias("k", "mask"))
    keyed = keyed.select("print", "mask", F.xxhash64("k", F.col("print").bitwiseAND(F.col("mask"))).alias("key"))
    # Keys that very many fingerprints share get narrower keys before the shuffle.
    sizes = keyed.groupBy("key").agg(F.count("*").alias("n"))
    crowded = sizes.filter(F.col("n") > GROUP_ROWS).select("key", F.lit(True).alias("crowded"))
    slices = F.array(*[F.lit(s).cast("long") for s in _even_slices(distance + 1)])
    keyed = keyed.join(crowded, "key", "left")
    narrow = keyed.withColumn("slice", F.explode(F.when(F.col("crowded"), slices).otherwise(F.array(F.lit(0).cast("long")))))
    extra = F.col("slice").bitwiseAND(F.bitwise_not("mask"))
    narrow = narrow.select(
        "print", F.col("mask").bitwiseOR(extra).alias("mask"),
        F.when(F.col("crowded"), F.xxhash64("key", "slice", F.col("print").bitwiseAND(extra)))
        .otherwise(F.col("key")).alias("key"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in runs(batches, "key"):
            if len(group) < 2:
                continue
            values = np.unique(group["print"].to_numpy("<i8").view("<u8"))
            mask = int(group["mask"].iat[0]) & ((1 << 64) - 1)
            for a, b in group_links(values, mask, distance):
                if len(a):
                    yield pd.DataFrame({"a": a.view("<i8"), "b": b.view("<i8")})

    return narrow.repartition("key").sortWithinPartitions("key").mapInPandas(compare, "a long, b long")


def _even_slices(k: int) -> list[int]:
    masks = [sum(1 << b for b in range(i, BITS, k)) for i in range(k)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _components(hashed: DataFrame, first: str, distance: int) -> DataFrame:
    """(print, first, component) of every distinct fingerprint, ``first`` being the lowest value of that column under it."""
    prints = stored(hashed.groupBy(F.col("simhash").alias("print")).agg(F.min(first).alias("first")), "simhash-prints")
    tied = connected_components(print_links(prints, distance))
    return stored(prints.join(tied, prints["print"] == tied["node"], "left").select(
        "print", "first", F.coalesce("component", "print").alias("component")), "simhash-roots")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = SHINGLE_WORDS,
                    distance: int = MAX_DISTANCE) -> DataFrame:
    """(key, simhash, component_id, kept) of every document.

    Documents are linked when their fingerprints differ in at most ``distance``
    bits; ``component_id`` is the smallest key reachable over links, and the
    document with that key is ``kept``. Texts without words share fingerprint 0
    and are linked like any other. Equal fingerprints are searched once, so a
    text copied a million times costs one row. Rows repeated under one key each
    give a row; rows without a key are kept only where their whole component
    has none.
    """
    hashed = stored(with_fingerprint(docs.select(key, text), text, width).select(key, "simhash"), "simhash")
    rooted = _components(hashed, key, distance)
    lowest = rooted.groupBy("component").agg(F.min("first").alias("component_id"))
    found = rooted.join(lowest, "component").select(F.col("print").alias("simhash"), "component_id")
    return hashed.join(found, "simhash").select(
        key, "simhash", "component_id", F.col(key).eqNullSafe(F.col("component_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = SHINGLE_WORDS,
                         distance: int = MAX_DISTANCE) -> DataFrame:
    """The documents with one of each near-duplicate group left, with all their columns.

    The row with the lowest key stays, one without a key only where its whole
    group has none. Rows are told apart by key and text, so different texts
    under one key, or without any, each count as a document.
    """
    row = F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("key"), F.xxhash64(text).alias("text"))
    hashed = stored(with_fingerprint(docs.select(key, text), text, width).select("simhash", row.alias("row")), "simhash")
    kept = _components(hashed, "row", distance).groupBy("component").agg(F.min("first").alias("_kept")).select("_kept")
    marked = docs.withColumn("_row", row)
    same = (marked["_row"]["text"] == kept["_kept"]["text"]) & marked["_row"]["key"].eqNullSafe(kept["_kept"]["key"])
    return marked.join(kept, same, "left_semi").dropDuplicates(["_row"]).drop("_row")


def document_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (as hexadecimal text) and near-duplicate component of every document of the corpus."""
    found = near_duplicates(read_corpus(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id", "kept")

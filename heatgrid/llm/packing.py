"""Pack texts into batches of a token budget with little padding.

Rows of a batch are padded to its bucket's length. Bucket boundaries come from a
dynamic program over the histogram of all lengths, which finds the boundaries
with the least padding; batches of a bucket then hold as many rows as fit the
budget.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heatgrid.llm.tables import BLANKS, RANK_ROWS, WORD, read_corpus, unit_hash, word_count
from heatgrid.session import stored

MAX_TOKENS = 2048
BATCH_TOKENS = 16_384
BUCKETS = 16


def bucket_bounds(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` ranges of lengths with the least total padding.

    ``lengths`` ascends and ``counts`` says how many rows have each length.
    """
    seen = np.concatenate([[0.0], np.cumsum(counts, dtype=float)])
    n = len(lengths)
    best = np.full(n + 1, np.inf)
    best[0], cuts = 0.0, []
    # padded[i, j]: tokens of a bucket that holds lengths i to j - 1
    padded = np.where(np.arange(n + 1)[:, None] < np.arange(n + 1)[None, :],
                      (seen[None, :] - seen[:, None]) * np.concatenate([[0], lengths])[None, :], np.inf)
    for _ in range(min(buckets, n)):
        total = best[:, None] + padded
        cut = total.argmin(axis=0)
        best = total[cut, np.arange(n + 1)]
        cuts.append(cut)
    bounds, j = [], n
    for cut in reversed(cuts):
        bounds.append(int(lengths[j - 1]))
        j = cut[j]
    return bounds[::-1]


def text_pieces(docs: DataFrame, max_tokens: int = MAX_TOKENS, text: str = "text") -> DataFrame:
    """Cut texts into pieces of at most ``max_tokens`` words, numbered by ``piece`` from 0, with their ``tokens``.

    The pieces of a text joined together are the text. Texts without words stay
    one piece.
    """
    pattern = rf"[{BLANKS}]*+(?:{WORD}+[{BLANKS}]*+){{1,{max_tokens}}}+"
    others = [c for c in docs.columns if c not in (text, "piece", "tokens")]
    counted = docs.select(*others, F.coalesce(F.col(text), F.lit("")).alias("_text"), word_count(F.col(text)).alias("_words"))
    # Only long texts are searched for cuts.
    long = F.col("_words") > max_tokens
    pieces = F.when(long, F.regexp_extract_all("_text", F.lit(pattern), F.lit(0))).otherwise(F.array("_text"))
    cut = counted.select(*others, "_words", F.posexplode(pieces).alias("piece", text))
    return cut.withColumn("tokens", F.when(long, word_count(F.col(text))).otherwise(F.col("_words")).cast("int")).drop("_words")


def pack_batches(docs: DataFrame, key: str = "doc_id", text: str = "text", max_tokens: int = MAX_TOKENS,
                 batch_tokens: int = BATCH_TOKENS, buckets: int = BUCKETS, seed: int = 5) -> DataFrame:
    """Pieces of all texts with ``tokens``, ``padded`` length, ``batch`` and ``slot`` in the batch.

    Tokens are words. Every batch of padded length p has up to
    ``batch_tokens // p`` rows, and only the last batch of a length has fewer.
    Pieces without words go with the shortest length. Rows that are repeated
    under one key are packed one by one. All input columns pass through.
    """
    added = ("tokens", "padded", "batch", "slot")
    cells = 8 * max(1, math.ceil(docs.count() / RANK_ROWS))
    pieces = text_pieces(docs.drop(*added), max_tokens, text).withColumn("_u", unit_hash(F.lit(seed), key, "piece"))
    pieces = pieces.withColumn("_cell", F.floor(F.col("_u") * cells).cast("int"))
    sizes = stored(pieces.groupBy("tokens", "_cell").agg(F.count("*").alias("n")), "pack-lengths")
    # At most max_tokens + 1 lengths reach the driver.
    found = sorted(sizes.groupBy(F.greatest("tokens", F.lit(1)).alias("t")).agg(F.sum("n")).collect())
    bounds = bucket_bounds(*np.array(found, dtype=np.int64).reshape(-1, 2).T, buckets) or [1]

    padded = F.coalesce(*[F.when(F.col("tokens") <= b, b) for b in bounds])
    before = Window.partitionBy("padded").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("padded", padded).groupBy("padded", "_cell").agg(F.sum("n").alias("n")).select(
        "padded", "_cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_start"))
    row = F.row_number().over(Window.partitionBy("padded", "_cell").orderBy("_u", key, "piece"))
    # A left join: an inner one would filter on the keys below the cut, and count words again for that.
    placed = pieces.withColumn("padded", padded).withColumn("_row", row).join(starts, ["padded", "_cell"], "left")
    place, rows = F.col("_start") + F.col("_row") - 1, F.floor(batch_tokens / F.col("padded"))
    return placed.withColumns({
        "batch": F.concat_ws("-", "padded", F.floor(place / rows)), "slot": (place % rows).cast("int"),
    }).drop("_u", "_cell", "_row", "_start")


def document_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training batches over all documents of the corpus."""
    return pack_batches(read_corpus(spark, data_dir, "documents").select("doc_id", "text"))

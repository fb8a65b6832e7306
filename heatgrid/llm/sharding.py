"""Shards that each hold the corpus mixture, by proportional stratified interleaving.

Rows are shuffled within their source by a seeded hash. A row's fractional rank,
(rank + offset) / rows of the source, spreads every source evenly over [0, 1), so
that any run of the rows sorted by it has the mixture of the whole. Each source has
an offset of its own, which spreads many small sources as well. Cutting the
order into equal runs gives shards whose row counts differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatgrid.llm.tables import group_key, ranked, read_corpus, unit_hash
from heatgrid.session import stored

SHARDS = 40
ROW_OVERHEAD_BYTES = 16


def stratified_shards(rows: DataFrame, shards: int = SHARDS, key: str = "doc_id", source: str = "source",
                      seed: int = 7) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot``, the gapless position within the shard from 0.

    Rows without a source form a source of their own. Rows repeated under one
    key are placed one by one. With fewer rows than shards some stay empty.
    The result depends on keys, sources, seed and shard count only, except that
    rows equal in key and source may swap places.
    """
    rows = stored(rows.drop("shard", "slot").withColumn("_u", unit_hash(F.lit(seed), key)), "shard-rows")
    n = rows.count()
    within = ranked(rows, source, "_u", [key], n, "_rank")
    offset = unit_hash(F.lit(seed), group_key(source))
    spread = stored(within.withColumn("_at", (F.col("_rank") + offset) / F.col("_rank_of")), "shard-ranks")
    placed = ranked(spread, None, "_at", ["_u", key, source], n, "_place")
    shard = F.expr(f"_place * {shards} div {max(n, 1)}")
    start = F.expr(f"(shard * {n} + {shards - 1}) div {shards}")
    return (placed.withColumn("shard", shard.cast("int")).withColumn("slot", F.col("_place") - start)
            .drop("_u", "_rank", "_rank_of", "_at", "_place", "_place_of"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, with the size and checksum of its text."""
    data = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_corpus(spark, data_dir, "documents").select(
        "doc_id", "source", (F.octet_length(data) + ROW_OVERHEAD_BYTES).cast("long").alias("size"),
        F.crc32(data).alias("text_crc32"))
    return stratified_shards(docs).select(
        "doc_id", "source", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))

"""Mix sources to target weights in whole blocks of documents.

Each source is cut into blocks by a hash of the document key. The mix takes
all blocks as often as the source's target holds the whole source, and fills the
rest of the target with a random sample of blocks. A splitting tree
deals them to the output shards: every node has a quota of blocks per source and
splits these quotas between the two halves of its shards by a multivariate
hypergeometric draw; each shard then draws its blocks from the permuted blocks of
the sources. Only tables of sources and of blocks are planned; documents are
joined to their block's plan once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heatgrid.llm.tables import group_key, ranked, read_corpus, unit_hash, word_count
from heatgrid.session import stored

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MAX_REPEATS = 2
BLOCKS_PER_SOURCE = 512
SHARDS = 32
# Parts of a shard's random order that tasks sort on their own.
SLICES = 256


def capped_targets(sources: DataFrame, share: float = TOTAL_SHARE, repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target``: ``share`` of all sizes dealt by ``weight``, each source capped at ``repeats`` sizes.

    What a capped source can't take goes to the others by weight. All targets
    are then min(cap, level * weight) with one common level: with sources
    ordered by cap / weight, it is the largest of the levels that result when
    the first k sources are capped.
    """
    every = Window.partitionBy(F.lit(0))
    order = every.orderBy(F.col("_cap") / F.col("weight"), "_group")
    capped = F.coalesce(F.sum("_cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    total = share * F.sum("source_size").over(every)
    return (sources.withColumn("_cap", F.col("source_size") * float(repeats))
            .withColumn("_level", (total - capped) / open_weight)
            .withColumn("target", F.least("_cap", F.max("_level").over(every) * F.col("weight")))
            .drop("_cap", "_level"))


def _draws(blocks: DataFrame, seed: int) -> DataFrame:
    """Add ``copies``: how often the mix takes each block, so that a source's words come near its target.

    What whole passes leave of the target is drawn from the largest block to
    the smallest. Each is taken with the chance that the open words of the
    target have among the words of all blocks not yet decided, which gives
    large and small blocks the same chance. A block is passed over when it is
    larger than the gap, and taken when the smaller ones can't fill the gap
    without it; where both hold, the choice that ends nearer to the target wins.
    """
    passes = F.floor(F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0))
    block = F.struct("words", "_block", unit_hash(F.lit(seed), "_group", "_block").alias("u"))
    # A source has at most BLOCKS_PER_SOURCE blocks, so its array stays small.
    sources = blocks.groupBy("_group", "source_size", "target").agg(
        F.sort_array(F.collect_list(block), asc=False).alias("_blocks")).withColumn("_passes", passes)
    rest = F.col("target") - F.col("_passes") * F.col("source_size")
    size = F.col("source_size").cast("double")

    def decide(state: Column, block: Column) -> Column:
        words, gap, smaller = block["words"], state["gap"], state["open"] - block["words"]
        fits, needed = words <= gap, gap > smaller
        take = (F.when(words == 0, block["u"] * size <= rest)
                .when(fits & needed, True)
                .when(fits, block["u"] * state["open"] < gap)
                .when(needed, words - gap < gap - smaller)
                .otherwise(False))
        return F.struct((gap - F.when(take, words).otherwise(0)).alias("gap"), smaller.alias("open"),
                        F.concat(state["taken"], F.array(take)).alias("taken"))

    start = F.struct(rest.cast("double").alias("gap"), size.alias("open"), F.array().cast("array<boolean>").alias("taken"))
    taken = F.aggregate("_blocks", start, decide, lambda state: state["taken"])
    return sources.withColumn("_taken", taken).select(
        "_group", "source_size", "target", "_passes", F.explode(F.arrays_zip("_blocks", "_taken")).alias("_one")).select(
        "_group", F.col("_one._blocks._block").alias("_block"), "source_size", "target",
        (F.col("_passes") + F.col("_one._taken").cast("int")).cast("int").alias("copies"))


def split_quotas(nodes: DataFrame, seed: int) -> DataFrame:
    """One level of the splitting tree: the source quotas of every node dealt to its two halves.

    A node stands for the shards from ``_from`` on, ``_wide`` of them, and has a
    row with the ``quota`` of blocks per source. The left half draws its share of
    all the node's blocks without putting any back, so its counts per source are
    multivariate hypergeometric; the right half gets the rest. Nodes with one
    shard stay as they are.
    """
    seats = nodes.withColumn("_seat", F.explode(F.sequence(F.lit(1), F.col("quota"))))
    seats = stored(seats.withColumn("_u", unit_hash(F.lit(seed), "_from", "_wide", "_source", "_seat")), "mix-seats")
    seats = ranked(seats, "_from", "_u", ["_source", "_seat"], seats.count(), "_place")
    half = F.floor(F.col("_wide") / 2).cast("int")
    left = F.col("_place") < F.floor(F.col("_place_of") * half / F.col("_wide"))
    return seats.groupBy(
        "_source", F.when(left, F.col("_from")).otherwise(F.col("_from") + half).alias("_from"),
        F.when(left, half).otherwise(F.col("_wide") - half).alias("_wide")).agg(F.count("*").alias("quota"))


def splitting_tree(blocks: DataFrame, shards: int, seed: int) -> DataFrame:
    """Add ``shard`` to drawn blocks: quotas are split down to single shards, which then draw their blocks.

    Each source's blocks are put in random order, and every shard takes the next
    ones up to its quota. ``blocks`` should be cheap to read.
    """
    blocks = blocks.withColumnRenamed("_group", "_source")
    nodes = blocks.groupBy("_source").agg(F.count("*").alias("quota")).withColumns({"_from": F.lit(0), "_wide": F.lit(shards)})
    for level in range((shards - 1).bit_length()):
        nodes = split_quotas(nodes, seed + level)
    # A source has a limited number of blocks, so these windows stay small.
    order = Window.partitionBy("_source")
    leaves = nodes.withColumn("_seat", F.explode(F.sequence(F.lit(1), F.col("quota")))).select(
        "_source", F.col("_from").alias("shard"), F.row_number().over(order.orderBy("_from", "_seat")).alias("_turn"))
    drawn = blocks.withColumn("_turn", F.row_number().over(order.orderBy(
        unit_hash(F.lit(seed), "_source", "_block", "_copy"), "_block", "_copy")))
    return drawn.join(leaves, ["_source", "_turn"]).drop("_turn").withColumnRenamed("_source", "_group")


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = TOTAL_SHARE,
                repeats: int = MAX_REPEATS, size: Column | None = None, key: str = "doc_id",
                source: str = "source", shards: int = SHARDS, seed: int = 11) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``copies`` and ``shards`` to every document.

    Sources in code point order, the null source last, weigh ``weights`` in
    turn and share ``share`` of all sizes; none gets more than ``repeats``
    times its own. ``copies`` says how often the mix takes the document and
    ``shards`` to which output shards these copies go. ``size`` defaults to the
    number of words of ``text``. Documents without words have size 0 and follow
    their block. Rows repeated under one key are taken together. The same rows
    always give the same mix.
    """
    added = ("size", "source_size", "target", "copies", "shards")
    sized = docs.withColumn("_size", word_count(F.col("text")) if size is None else size).drop(*added)
    # Documents without a key spread over the blocks by text, or by size where there is no text.
    unnamed = F.when(F.col(key).isNull(), F.col("text" if "text" in docs.columns else "_size"))
    sized = sized.withColumns({
        "_group": group_key(source),
        "_block": F.pmod(F.xxhash64(F.lit(seed), key, unnamed), F.lit(BLOCKS_PER_SOURCE)).cast("int"),
    })
    blocks = stored(sized.groupBy("_group", "_block").agg(F.sum("_size").alias("words")), "mix-blocks")
    turn = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("_group") == "", "_group")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    sources = blocks.groupBy("_group").agg(F.sum("words").alias("source_size")).withColumn("weight", weight)
    targets = capped_targets(sources, share, repeats)
    plan = stored(_draws(blocks.join(targets, "_group"), seed), "mix-plan")
    drawn = plan.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).filter("copies > 0")
    dealt = splitting_tree(drawn.select("_group", "_block", "_copy"), shards, seed)
    dealt = dealt.groupBy("_group", "_block").agg(F.sort_array(F.collect_list("shard")).alias("shards"))
    plan = plan.join(dealt, ["_group", "_block"], "left").withColumn(
        "shards", F.coalesce("shards", F.array().cast("array<int>")))
    return sized.join(plan, ["_group", "_block"]).withColumnRenamed("_size", "size").drop("_group", "_block")


def draw_mix(mixed: DataFrame, key: str = "doc_id", seed: int = 11) -> DataFrame:
    """One row per taken copy with its ``shard``, in random order within each shard.

    Rows are dealt by shard and by a slice of the random order, so that no task
    holds a whole shard. A ``shard`` column of the input is replaced.
    """
    rows = mixed.drop("shard").select("*", F.posexplode("shards").alias("_copy", "shard"))
    rows = rows.withColumn("_at", unit_hash(F.lit(seed), "_copy", key)).withColumn("_slice", F.floor(F.col("_at") * SLICES))
    return (rows.repartition("shard", "_slice").sortWithinPartitions("shard", "_at")
            .drop("size", "source_size", "target", "copies", "shards", "_copy", "_at", "_slice"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document, beside its source's target."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "shards")

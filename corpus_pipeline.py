"""From raw documents to training batches, stage by stage.

Each stage takes the session, the documents the stage before it kept, and the
folder of input tables, and returns a table. ``run`` writes every stage's result
as Parquet and starts the next one from the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from heatgrid.llm.mixing import draw_mix, mix_sources
from heatgrid.llm.packing import pack_batches
from heatgrid.llm.quality import drop_poor
from heatgrid.llm.simhash import drop_near_duplicates
from heatgrid.llm.tables import read_corpus
from heatgrid.llm.toxicity import drop_toxic
from heatgrid.session import stored


def _labelled(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    """Labelled texts of the corpus, among them those that earlier stages dropped."""
    texts = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return texts.join(read_corpus(spark, data_dir, "labels").select("doc_id", label), "doc_id")


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the lexicon model calls toxic."""
    return drop_toxic(docs, _labelled(spark, data_dir, "toxic"))


def remove_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of poor quality, judged by text and place."""
    return drop_poor(docs, _labelled(spark, data_dir, "quality"))


def remove_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin out documents until each source has its share.

    Batches are made of all shards, so the rows don't keep theirs.
    """
    return draw_mix(mix_sources(docs)).drop("shard")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut texts into pieces and pack these into batches of like length."""
    return pack_batches(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_poor),
    ("near duplicates", remove_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training batches from the documents of ``data_dir``."""
    docs = read_corpus(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs

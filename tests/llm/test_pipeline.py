import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from heatgrid.session import stored

CLEAN, TOXIC, POOR, COPIES = range(0, 160), range(200, 260), range(300, 360), range(400, 420)


@pytest.fixture
def corpus(documents, odd_documents, spark, tmp_path):
    """A folder with documents and labels. All texts are random words made up for the tests, "blorgish" is the toxic one."""
    random = np.random.default_rng(6)
    words = lambda n: " ".join(f"{a}{b}" for a, b in random.choice(["lo", "mira", "ten", "sol", "ka", "burn", "ief", "dus"], (n, 2)))
    copied = words(80)
    rows = [(1000 + i, words(80), "en", f"site{i % 3}", 0) for i in CLEAN]
    rows += [(1000 + i, f"{words(40)} blorgish {words(39)}", "en", f"site{i % 3}", 0) for i in TOXIC]
    rows += [(1000 + i, " ".join(f"{words(1).upper()}!! $$$ ###" for _ in range(30)), "en", "junk", 0) for i in POOR]
    rows += [(1000 + i, copied, "en", "site0", 0) for i in COPIES]
    documents(rows).unionByName(odd_documents).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(1000 + i, int(i in TOXIC), int(i not in POOR)) for i in (*CLEAN, *TOXIC, *POOR)] + [(1, None, None), (None, 1, 0)]
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def run_stages(spark, docs, folder):
    """What each stage returns, run on all that the one before it kept."""
    found = []
    for _, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, folder), "stage")
        found.append(docs)
    return found


def keys(docs):
    return {r.doc_id - 1000 for r in docs.select("doc_id").collect() if r.doc_id >= 1000}


def test_every_stage_takes_effect(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    civil, good, single, mixed, packed = run_stages(spark, docs, corpus)
    assert keys(civil) == {*CLEAN, *POOR, *COPIES}
    assert keys(good) == {*CLEAN, *COPIES}
    assert keys(single) == {*CLEAN, COPIES[0]}
    assert all(stage.columns == docs.columns for stage in (civil, good, single, mixed))
    assert keys(mixed) <= keys(single) and mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0] == 2
    assert packed.filter("piece = 0").count() == mixed.count()


def test_columns_with_the_names_of_results_do_no_harm(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    names = ("toxic", "toxicity", "quality", "quality_score", "simhash", "component_id", "kept", "size", "source_size",
             "target", "copies", "shards", "shard", "words", "weight", "tokens", "padded", "piece", "batch", "slot", "n")
    _, _, single, mixed, packed = run_stages(spark, docs.withColumns({c: F.lit("taken") for c in names}), corpus)
    assert keys(single) == {*CLEAN, COPIES[0]}
    assert packed.filter("piece = 0").count() == mixed.count() > 0


def test_no_documents_give_no_batches(spark, documents, tmp_path):
    documents([]).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, toxic int, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

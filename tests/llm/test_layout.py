import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from heatgrid.llm import mixing, packing, sharding, tables, web_archives


def test_bucket_bounds_are_optimal():
    random = np.random.default_rng(4)
    lengths, counts = np.array([1, 3, 4, 9, 10, 17, 30]), random.integers(1, 50, 7)
    for k in (1, 2, 3, 9):
        bounds = packing.bucket_bounds(lengths, counts, k)
        padded = lambda b: sum(c * min(x for x in b if x >= n) for n, c in zip(lengths, counts))
        best = min(padded([*c, 30]) for c in combinations(lengths[:-1].tolist(), min(k, 7) - 1))
        assert padded(bounds) == best and len(bounds) == min(k, 7)


def test_batches_keep_whole_texts_within_budget(odd_documents):
    docs = odd_documents.withColumn("batch", F.lit("taken"))
    found = packing.pack_batches(docs, max_tokens=100, batch_tokens=300, buckets=3).toPandas()
    texts = found.drop_duplicates(["doc_id", "piece"]).sort_values(["doc_id", "piece"]).groupby("doc_id")["text"].sum()
    assert texts.to_dict() == {r.doc_id: r.text or "" for r in odd_documents.collect()}
    assert found.groupby("batch")["padded"].sum().max() <= 300 and (found["tokens"] <= found["padded"]).all()
    assert found["piece"].max() == 299 and (found["doc_id"] == 7).sum() == 2
    assert not found.duplicated(["batch", "slot"]).any()
    assert packing.pack_batches(docs.limit(0)).count() == 0


def level_targets(sizes, weights, total, repeats):
    """Targets by handing out the excess of full sources again and again."""
    target, left, open_ = dict.fromkeys(sizes, 0.0), total, set(sizes)
    while left > 1e-9 and open_:
        share = {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
        left = 0.0
        for s, more in share.items():
            given = min(more, repeats * sizes[s] - target[s])
            target[s] += given
            left += more - given
            if target[s] >= repeats * sizes[s] - 1e-9:
                open_.discard(s)
    return target


def test_mix_meets_targets(documents):
    rows = [(i, "w " * (1 + i % 13), "en", [None, "a", "b", "c", "d", "d", "d", "d"][i % 8], 0) for i in range(1600)]
    mixed = mixing.mix_sources(documents(rows)).toPandas()
    mixed["source"] = mixed["source"].fillna("~")
    sizes = mixed.groupby("source")["size"].sum().to_dict()
    weights = dict(zip(sorted(sizes), (5, 2, 1, 5, 2)))
    wanted = level_targets(sizes, weights, 1.5 * sum(sizes.values()), 2)
    for source, group in mixed.groupby("source"):
        assert math.isclose(group["target"].iat[0], wanted[source], rel_tol=1e-9)
        assert abs((group["size"] * group["copies"]).sum() - wanted[source]) <= 13
    assert mixed["copies"].max() <= 2 and (mixed["shards"].map(len) == mixed["copies"]).all()
    again = mixing.mix_sources(documents(rows[::-1])).toPandas().set_index("doc_id")["copies"]
    assert again.sort_index().tolist() == mixed.set_index("doc_id")["copies"].sort_index().tolist()


def test_mix_meets_targets_beside_a_very_long_document(documents):
    # In each source, one document holds 40% of the words. Every fourth source has no keys.
    rows = [(None if s % 4 == 3 else 1000 * s + i, f"w{i} " * (1200 if i == 0 else 1 + i % 11), "en", f"s{s:02}", 0)
            for s in range(12) for i in range(300)]
    mixed = mixing.mix_sources(documents(rows), share=0.6).toPandas()
    for _, group in mixed.groupby("source"):
        assert abs((group["size"] * group["copies"]).sum() - group["target"].iat[0]) <= 11
    assert 0 < mixed[mixed["size"] == 1200]["copies"].sum() < 12


def test_tree_deals_equal_shares(spark):
    blocks = spark.range(700).select(F.lit("=a").alias("_group"), F.col("id").cast("int").alias("_block"), F.lit(1).alias("_copy"))
    sizes = [r["count"] for r in mixing.splitting_tree(blocks, 7, 1).groupBy("shard").count().collect()]
    assert sizes == [100] * 7


def test_tree_ranks_blocks_in_cells(spark, monkeypatch):
    monkeypatch.setattr(tables, "RANK_ROWS", 100)
    blocks = spark.range(3001).select(F.col("id").cast("string").alias("_group"), F.lit(0).alias("_block"), F.lit(1).alias("_copy"))
    tree = mixing.splitting_tree(blocks, 6, 1)
    sizes = [r["count"] for r in tree.groupBy("shard").count().collect()]
    assert len(sizes) == 6 and sum(sizes) == 3001 and max(sizes) - min(sizes) <= 2
    plan = tree._jdf.queryExecution().optimizedPlan().toString()
    ranks = [line for line in plan.splitlines() if "Window [row_number()" in line]
    # All others order the few blocks of one source.
    assert ranks and all("_cell" in line or "windowspecdefinition(_source" in line for line in ranks)


def test_nodes_split_their_source_quotas(spark):
    quotas = {"a": 400, "b": 90, "c": 1, **{f"small{i}": 1 for i in range(109)}}
    nodes = spark.createDataFrame([(s, n, 0, 10) for s, n in quotas.items()], "_source string, quota long, _from int, _wide int")
    for level in range(4):
        nodes = mixing.split_quotas(nodes, level)
        rows = nodes.toPandas()
        assert rows.groupby("_source")["quota"].sum().to_dict() == quotas
        for _, node in rows.groupby("_from"):
            assert node["_wide"].nunique() == 1 and node["quota"].sum() == 60 * node["_wide"].iat[0]
    assert (rows["_wide"] == 1).all() and sorted(rows["_from"].unique()) == list(range(10))
    # A hypergeometric draw leaves the halves of a source near each other, but hardly ever equal everywhere.
    of_a = rows[rows["_source"] == "a"]["quota"]
    assert 20 < of_a.min() < of_a.max() < 60


def test_large_shards_are_drawn_by_many_tasks(spark, documents):
    rows = [(i, f"w{i}", "en", "a", 0) for i in range(4000)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        drawn = mixing.draw_mix(mixing.mix_sources(documents(rows), shards=2)).withColumn("task", F.spark_partition_id())
        counts = drawn.groupBy("shard", "task").count().toPandas()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert counts["count"].sum() > 4000 and counts.groupby("shard").size().min() > 1


def test_odd_rows_are_mixed(odd_documents):
    mixed = mixing.mix_sources(odd_documents)
    assert mixed.count() == 9
    assert mixing.draw_mix(mixed).columns == [*odd_documents.columns, "shard"]
    assert mixing.mix_sources(odd_documents.limit(0)).count() == 0


def test_small_sources_spread_over_all_shards(documents):
    rows = [(i, "t", "en", "big" if i < 8000 else f"host{i}", 0) for i in range(10_000)]
    found = sharding.stratified_shards(documents(rows), 40).toPandas()
    small = found[found["source"] != "big"].groupby("shard").size().reindex(range(40), fill_value=0)
    assert found.groupby("shard").size().eq(250).all() and 20 <= small.min() <= small.max() <= 85


def test_shards_match_the_mixture(documents, odd_documents):
    rows = [(i, "t", "en", None if i % 10 == 0 else f"s{min(i % 10, 4)}", 0) for i in range(1003)]
    found = sharding.stratified_shards(documents(rows), 20).toPandas()
    sizes = found.groupby("shard").size()
    assert len(sizes) == 20 and sizes.max() - sizes.min() <= 1
    for _, shard in found.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    found["source"] = found["source"].fillna("~")
    for source, n in found.groupby("source").size().items():
        per_shard = found[found["source"] == source].groupby("shard").size().reindex(range(20), fill_value=0)
        assert (abs(per_shard - n / 20) <= 2).all()
    assert sharding.stratified_shards(odd_documents, 4).count() == 9
    assert sharding.stratified_shards(odd_documents.limit(0), 4).count() == 0


# Made-up archive: the version record names the fields, each header the length of what follows.
def arc(version, records):
    fields = {"1": "URL IP-address Archive-date Content-type Archive-length",
              "2": "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"}
    about = f"{version} 0 test\n{fields[version]}\n".encode()
    extra = "" if version == "1" else " 200 - - 0 x.arc"
    data = f"filedesc://x.arc 0.0.0.0 20000101000000 text/plain{extra} {len(about)}\n".encode() + about + b"\n"
    for url, date, body in records:
        data += f"{url} 0.0.0.0 {date} text/html; charset=utf-8{extra} {len(body)}\n".encode() + body + b"\n"
    return data


def test_archives_survive_conversion(spark, tmp_path):
    http = b"HTTP/1.1 200 OK\r\nX: 1\r\n\r\n"
    one = arc("1", [("http://a/", "20010203040506", http + b"same\n\nbytes"), ("http://b/", "2001", b"\xff\x00raw")])
    two = arc("2", [("http://c/", "20000101000000", http + b"same\n\nbytes"), ("http://d/", "20020101000000", b"")])
    archives = spark.createDataFrame([(one,), (two,), (None,)], "content binary")
    web_archives.convert_archives(archives, str(tmp_path / "out"))
    found = {r.url: r for r in web_archives.read_archives(spark, str(tmp_path / "out")).collect()}
    assert {u: r.record_type for u, r in found.items()} == {
        "http://a/": "revisit", "http://b/": "response", "http://c/": "response", "http://d/": "response"}
    assert found["http://a/"].refers_to == found["http://c/"].record_id and found["http://a/"].payload_bytes == 11
    assert bytes(found["http://b/"].payload) == b"\xff\x00raw" and found["http://b/"].date == "2001-01-01T00:00:00Z"
    assert found["http://a/"].payload_digest == web_archives.sha1_base32(b"same\n\nbytes")


def test_damaged_archives_are_refused():
    good = arc("1", [("http://a/", "20010203040506", b"text")])
    for data in (good[:-3], good.replace(b"1 0 test", b"7 0 test"), good + b"not a header\n"):
        with pytest.raises(ValueError):
            list(web_archives.arc_records(data))


def test_damaged_archives_are_listed(spark, tmp_path):
    record = ("http://a/", "20010203040506", b"text")
    good, cut = arc("1", [record, record]), arc("2", [("http://b/", "2002", b"whole"), ("http://c/", "2003", b"cut")])[:-3]
    archives = spark.createDataFrame([(good,), (cut,), (b"\x1f\x8bnot gzip",)], "content binary")
    damaged = web_archives.convert_archives(archives, str(tmp_path / "out"))
    assert {r.archive for r in damaged.collect()} == {web_archives.sha1_base32(d) for d in (cut, b"\x1f\x8bnot gzip")}
    found = web_archives.read_archives(spark, str(tmp_path / "out")).collect()
    # A capture that occurs twice has two ids, and the second one revisits the first.
    assert sorted((r.url, r.record_type) for r in found) == [
        ("http://a/", "response"), ("http://a/", "revisit"), ("http://b/", "response")]
    assert len({r.record_id for r in found}) == 3

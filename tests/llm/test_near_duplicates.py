import tracemalloc

import numpy as np
import xxhash
from pyspark.sql import functions as F

from heatgrid.llm import caps, simhash
from heatgrid.llm.simhash import MAX_DISTANCE, group_links, near_duplicates, search_masks, text_fingerprint


def components(values, linked):
    """Smallest reachable position for each value, by following all links."""
    label = list(range(len(values)))
    while True:
        new = [min(label[j] for j in range(len(values)) if j == i or linked(values[i], values[j])) for i in range(len(values))]
        if new == label:
            return label
        label = new


def test_fingerprint_counts_repeated_shingles():
    words = "A b\tc a b c".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(4)]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > 4)
    assert text_fingerprint("A b\tc a b c") & (1 << 64) - 1 == expected
    assert text_fingerprint("Two words") & (1 << 64) - 1 == xxhash.xxh64_intdigest("two words", 42)
    assert text_fingerprint("É x") != text_fingerprint("é x")
    assert text_fingerprint(None) == text_fingerprint(" \n") == 0


def test_masks_lose_no_close_pair():
    random = np.random.default_rng(1)
    both = np.full((64, 64), 25.0) + np.diag(np.full(64, 25.0))
    for n in (100, 10**6, 10**9):
        masks = search_masks(n, both * n / 100, MAX_DISTANCE)
        for _ in range(300):
            flips = sum(1 << int(b) for b in random.choice(64, MAX_DISTANCE, replace=False))
            assert any(flips & m == 0 for m in masks)


def test_crowded_group_is_connected_like_all_pairs():
    random = np.random.default_rng(2)
    low = np.unique(random.integers(0, 1 << 14, 3000, dtype=np.uint64))
    links = [(int(a), int(b)) for x, y in group_links(low, 0, 1) for a, b in zip(x, y)]
    assert all((a ^ b).bit_count() <= 64 for a, b in links)
    root = {int(v): int(v) for v in low}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a, b in links:
        root[max(find(a), find(b))] = min(find(a), find(b))
    known = set(root)
    for v in known:
        for bit in range(14):
            if v ^ 1 << bit in known:
                assert find(v) == find(v ^ 1 << bit)


def test_cap_threshold_counts_directions_without_listing_them():
    random = np.random.default_rng(7)
    a, b = random.normal(size=(2, 20, 150))
    threshold = caps.threshold_for(a, b, 40)
    above = (a[:, :, None] + b[:, None, :] > threshold).sum()
    assert abs(above - 40 * 20) <= 2
    tracemalloc.start()
    code = caps.cap_code(64, 10_000_000)
    assert tracemalloc.get_traced_memory()[1] < 500e6 and code.threshold < 1
    tracemalloc.stop()


def test_vectors_are_sent_to_few_sectors():
    x = np.random.default_rng(8).normal(size=(500, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    for rows, most in ((10_000, 5), (600_000, 11)):
        code = caps.cap_code(64, rows)
        assert np.mean([len(np.unique(code.sectors(found))) for found in code.caps(x)]) < most


def test_documents_match_all_pairs(odd_documents, documents, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP_ROWS", 3)
    base = " ".join(f"w{i}" for i in range(400))
    more = documents([(10 + i, base + f" tail{i}" * (i % 4), "en", "a", 0) for i in range(12)])
    docs = odd_documents.unionByName(more)
    found = near_duplicates(docs).toPandas().sort_values("doc_id")
    prints = [int(p) & (1 << 64) - 1 for p in found["simhash"]]
    label = components(prints, lambda a, b: (a ^ b).bit_count() <= MAX_DISTANCE)
    keys = found["doc_id"].tolist()
    assert found["component_id"].tolist() == [keys[i] for i in label]
    left = simhash.drop_near_duplicates(docs.withColumn("kept", F.lit("x")))
    assert left.columns == [*docs.columns, "kept"]
    assert sorted(r.doc_id for r in left.collect()) == sorted({keys[i] for i in label})
    assert near_duplicates(docs.limit(0)).count() == 0


def test_different_texts_stay_without_or_under_one_key(documents):
    text = lambda name: " ".join(f"{name}{i}" for i in range(50))
    rows = [(None, text("a")), (None, text("b")), (None, text("b")), (None, text("c")), (5, text("c")), (7, text("d")),
            (7, text("e")), (7, text("e")), (8, text("e")), (9, text("f")), (None, None), (None, " ")]
    left = simhash.drop_near_duplicates(documents([(key, t, "en", "a", 0) for key, t in rows]))
    found = sorted(((r.text or "").split(" ")[0], r.doc_id) for r in left.collect())
    assert found == [("", None), ("a0", None), ("b0", None), ("c0", 5), ("d0", 7), ("e0", 7), ("f0", 9)]


def test_vectors_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(caps, "BLOCK_ROWS", 16)
    random = np.random.default_rng(3)
    centre = random.normal(size=16)
    x = [*random.normal(size=(40, 16)), *(centre + random.normal(size=(60, 16)) * 0.15), centre, centre]
    rows = [(i, [float(c) for c in v]) for i, v in enumerate(x)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] + [1.0] * 15), (903, [None] + [1.0] * 15), (904, [1.0, 2.0])]
    found = caps.near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).toPandas()
    found = found.set_index("vec_id").sort_index()
    unit = np.array([v / np.linalg.norm(v) for v in x])
    near = unit @ unit.T >= 0.95
    assert found["n_links"].tolist() == [*(near.sum(axis=1) - 1), 0, 0, 0, 0, 0]
    label = components(list(range(len(x))), lambda a, b: near[a, b])
    assert found["component_id"].tolist() == [*label, 900, 901, 902, 903, 904]


def test_chains_of_vectors_stay_whole(spark, monkeypatch):
    # Each plane holds a chain of vectors 15 degrees apart, so that only neighbours are linked.
    chains = [[10 * k + i for i in order] for k, order in enumerate([(1, 5, 6, 2), (3, 8, 1, 9, 2), (4, 7, 5, 6), (1, 2, 3, 4)])]
    rows = []
    for k, chain in enumerate(chains):
        for step, key in enumerate(chain):
            vector = [0.0] * 8
            vector[2 * k:2 * k + 2] = [float(np.cos(np.pi / 12 * step)), float(np.sin(np.pi / 12 * step))]
            rows.append((key, vector))
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    for block in (caps.BLOCK_ROWS, 3):
        monkeypatch.setattr(caps, "BLOCK_ROWS", block)
        found = {r.vec_id: r for r in caps.near_vectors(vectors).collect()}
        for chain in chains:
            assert [found[key].component_id for key in chain] == [min(chain)] * len(chain)
            assert [found[key].n_links for key in chain] == [1] + [2] * (len(chain) - 2) + [1]
            assert sum(found[key].kept for key in chain) == 1

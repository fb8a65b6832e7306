import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from heatgrid.llm import kneser_ney, lempel_ziv, quality, toxicity


def test_folding_undoes_disguises():
    assert toxicity.fold("1D10T, ídiot!") == f" {toxicity.fold('idiot').strip()} {toxicity.fold('idiot').strip()} "
    assert toxicity.fold("ѕtuріd") == toxicity.fold("stupid")  # made-up mix of Latin and Cyrillic letters
    assert toxicity.fold(None).strip() == ""


def test_exceptions_and_length():
    lexicon = toxicity.Lexicon({toxicity.fold("trash"): 2.0, " mor": 1.0})
    assert lexicon.measure("a trash can") == (0.0, 0.0)
    assert lexicon.measure("trash and morons")[0] == math.log1p(3)
    assert lexicon.measure("trash")[1] > lexicon.measure("trash" + " word" * 50)[1]


def test_chosen_terms_are_those_of_a_plain_search():
    random = np.random.default_rng(3)
    y = random.integers(0, 2, 300)
    holds = random.random((300, 40)) < np.where(y[:, None] == 1, 0.3, 0.02) * random.random(40)
    needed = np.where(np.arange(40) < 5, 4.0, 20.0)
    plain, left = {}, np.ones(300, dtype=bool)
    while True:
        scores = []
        for i in range(40):
            t, c = (int((holds[left & (y == k), i]).sum()) for k in (1, 0))
            weight = math.log((t + 0.5) / ((y == 1).sum() + 1)) - math.log((c + 0.5) / ((y == 0).sum() + 1))
            found = toxicity.evidence(np.array([t]), np.array([c]), (y == 1).sum(), (y == 0).sum())[0]
            scores.append((found if weight > toxicity.MIN_WEIGHT and found >= needed[i] else 0.0, -i, weight))
        found, at, weight = max(scores)
        if not found:
            break
        plain[-at] = weight
        left &= ~holds[:, -at]
    chosen = toxicity.choose_entries([np.flatnonzero(h) for h in holds], y, needed)
    assert list(chosen) == list(plain) and np.allclose(list(chosen.values()), list(plain.values())) and len(plain) > 1


def test_toxicity_learns_disguised_terms(documents):
    texts = [(i, f"word{i % 7} plain{i % 5} " + ("blorgish" if i % 4 == 0 else "fine") + " end", "en", "a", 0) for i in range(200)]
    labelled = documents(texts).withColumn("toxic", (F.col("doc_id") % 4 == 0).cast("int"))
    model = toxicity.fit_toxicity(labelled)
    assert model.score("you b10rg1sh thing") > 0.5 > toxicity.THRESHOLD > model.score("you fine thing")
    odd = documents([(1, None, None, None, 0), (2, "", None, None, 0)])
    assert all(0 <= r.toxicity < toxicity.THRESHOLD for r in toxicity.with_toxicity(odd, model).collect())
    one_class = toxicity.fit_toxicity(labelled.filter("toxic = 0"))
    assert 0 <= one_class.score("blorgish") < toxicity.THRESHOLD
    assert 0 <= toxicity.fit_toxicity(labelled.limit(0)).score("x") <= 1


def test_quality_leans_on_place_but_not_on_itself(documents, odd_documents):
    good, poor = "Plain words in a calm line of text, as usual. ", "BUY!! $$$ ### NOW!! *** "
    rows = [(i, (poor if i % 3 == 0 else good) * 5, "en", "junk" if i % 3 == 0 else "site", 0) for i in range(120)]
    docs = documents(rows)
    model = quality.fit_evidence(docs.withColumn("quality", (F.col("doc_id") % 3 > 0).cast("int")))
    kept = {r.doc_id for r in quality.with_quality(docs, model).filter("quality_score >= 0.5").collect()}
    assert kept == {i for i in range(120) if i % 3}
    assert quality.with_quality(odd_documents, model).filter("quality_score between 0 and 1").count() == 9
    assert quality.with_quality(docs.limit(0), model).count() == 0


def test_phrases_are_those_of_a_plain_parse():
    text = "abababababa ä𝄞ä𝄞 abab"
    seen, phrase = [], ""
    for c in text:
        phrase += c
        if phrase not in seen:
            seen.append(phrase)
            phrase = ""
    ends = lempel_ziv.phrase_ends([ord(c) for c in text])
    assert [text[a:b] for a, b in zip([0, *ends], ends)] == seen
    assert len(set(lempel_ziv.phrase_hashes(text).tolist())) == len(seen)


def test_likeness_orders_edits():
    random = np.random.default_rng(0)
    text = " ".join(f"w{n}" for n in random.integers(0, 500, 3000))
    other = " ".join(f"v{n}" for n in random.integers(0, 500, 3000))
    whole, edited, different = map(lempel_ziv.fingerprint, (text, text[:12000] + other[12000:], other))
    assert lempel_ziv.likeness(whole, whole) == 1 > lempel_ziv.likeness(whole, edited) > lempel_ziv.likeness(whole, different)
    assert lempel_ziv.fingerprint(None) == lempel_ziv.fingerprint("")
    assert lempel_ziv.likeness(lempel_ziv.fingerprint(""), lempel_ziv.fingerprint(None)) == 1


def test_word_probabilities_add_up_to_one(documents, odd_documents):
    texts = ["the cat sat", "the cat ran", "a dog sat on the cat", None, "", "The dog"] * 2 + ["rare", "cat the mat sat"]
    docs = documents([(i, t, "en", "a", 0) for i, t in enumerate(texts)])
    model = kneser_ney.fit_model(docs)
    words = sorted({w for t in texts for w in (t or "").lower().split()})
    for before in ("", "the", "the cat", "never", "the never"):
        start = before.split()
        ways = [next(kneser_ney.token_blocks(pd.Series([" ".join([*start, word])]))) for word in [*words, "unknown", ""]]
        assert abs(sum(10 ** model.token_scores(*way)[1][len(start)] for way in ways) - 1) < 1e-9
    scored = kneser_ney.with_scores(odd_documents, model).toPandas().set_index("doc_id")
    assert scored.loc[8, "n_tokens"] == 30_001 and scored.loc[1, "n_tokens"] == scored.loc[1, "n_known"] == 1
    assert (scored["score"] < 0).all()
    assert kneser_ney.with_scores(odd_documents, kneser_ney.fit_model(docs.limit(0))).filter("score <= 0").count() == 9


def plain_scores(texts, asked, order):
    """Log probabilities of texts from a model held in dictionaries, straight from the formulas."""
    lines = [["</s>"] * (order - 1) + t.lower().split() + ["</s>"] for t in texts]
    counts = {order: Counter(tuple(t[i:i + order]) for t in lines for i in range(len(t) - order + 1))}
    for size in range(order - 1, 0, -1):
        counts[size] = Counter(gram[1:] for gram in counts[size + 1])
    cuts = {}
    for size, found in counts.items():
        n = Counter(found.values())
        y = n[1] / (n[1] + 2 * n[2])
        cuts[size] = [0.0] + [k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)]
        assert all(0.05 < d < k for k, d in enumerate(cuts[size]) if k), "the texts should need no bounds of discounts"
    follow = defaultdict(list)
    for size, found in counts.items():
        for gram, c in found.items():
            follow[gram[:-1]].append(c)

    def chance(gram):
        if not gram:
            return 1 / (len({w for t in lines for w in t}) + 1)
        size, after = len(gram), follow.get(gram[:-1])
        lower = chance(gram[1:])
        if not after:
            return lower
        c = counts[size][gram]
        return (c - cuts[size][min(c, 3)] + sum(cuts[size][min(k, 3)] for k in after) * lower) / sum(after)

    rows = [["</s>"] * (order - 1) + t.lower().split() + ["</s>"] for t in asked]
    return [sum(math.log10(chance(tuple(t[i:i + order]))) for i in range(len(t) - order + 1)) for t in rows]


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_are_those_of_a_plain_model(documents, order, monkeypatch):
    random = np.random.default_rng(order)
    texts = [" ".join(f"w{min(int(n), 3000)}" for n in random.zipf(1.5, random.integers(0, 40))) for _ in range(600)]
    asked = [*texts[:20], "", "w1 never w2 w1", "never seen words", "w3 " * 50]
    docs = documents([(i, t, "en", "a", 0) for i, t in enumerate(texts)])
    monkeypatch.setattr(kneser_ney, "SHARD_TOKENS", 900)
    model = kneser_ney.fit_model(docs, order=order)
    assert model.shards > 3
    found = kneser_ney.with_scores(documents([(i, t, "en", "a", 0) for i, t in enumerate(asked)]), model)
    found = [r.score for r in found.orderBy("doc_id").collect()]
    assert np.allclose(found, plain_scores(texts, asked, order), rtol=1e-9)


def test_quality_learns_from_words(documents):
    # Made-up texts of the same make-up, told apart by their words alone.
    good, poor = ("river stone meadow letter bridge", "casino jackpot wager bonus slots!")
    texts = [" ".join(np.random.default_rng(i).permutation(((good, poor)[i % 2].strip("!") + " common words here").split())) for i in range(400)]
    docs = documents([(i, t, "en", "a", 0) for i, t in enumerate(texts)]).withColumn("quality", (F.col("doc_id") % 2 == 0).cast("int"))
    model = quality.fit_evidence(docs.filter("doc_id < 300"))
    unseen = quality.with_quality(docs.filter("doc_id >= 300"), model).collect()
    assert all((r.quality_score >= quality.THRESHOLD) == (r.quality == 1) for r in unseen)


def test_numbers_equal_in_their_upper_bits_are_sorted_whole():
    random = np.random.default_rng(6)
    keys = np.uint64(5 << 60) + random.integers(0, 500, 5000).astype(np.uint64)
    assert (keys[kneser_ney.places(keys)] == np.sort(keys)).all()
    found, first, back = kneser_ney.distinct(keys)
    assert (found == np.unique(keys)).all() and (keys[first] == found).all() and (found[back] == keys).all()
    assert not any(len(part) for part in kneser_ney.distinct(keys[:0]))

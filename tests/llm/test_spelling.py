import random
import re
from collections import Counter

from heatgrid.llm import spelling
from heatgrid.llm.spelling import near_words, one_edit_apart, spelling_variants


def edits(word, letters):
    """All texts one inserted, deleted or replaced letter away."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return {a + c + b for a, b in cuts for c in letters} | {a + b[1:] for a, b in cuts if b} | {
        a + c + b[1:] for a, b in cuts if b for c in letters} - {word}


def test_one_edit_apart():
    letters = "abc"
    words = {w for a in edits("abca", letters) for w in edits(a, letters)}
    for word in words:
        assert one_edit_apart("abca", word) == (word in edits("abca", letters)) or word == "abca"


def test_pairs_match_all_edits(spark, monkeypatch):
    monkeypatch.setattr(spelling, "CELL_WORDS", 20)  # so that crowded cells are cut
    draw = random.Random(6)
    words = {"".join(draw.choices("abmnyé", k=draw.randint(1, 6))) for _ in range(3000)}
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(3)
    expected = {tuple(sorted((w, v))) for w in words for v in edits(w, "abmnyé") if v in words and v != w}
    for rows in (len(words), 10**7):  # more words are keyed by more levels
        found = [tuple(sorted(r)) for r in near_words(df, rows).collect()]
        assert len(found) == len(set(found)) and set(found) == expected


def test_variants_match_plain_counts(spark, odd_documents):
    # Made-up misspellings of made-up frequency.
    counts = {"running": 400, "runing": 40, "runing's": 1, "runnin": 7, "Runnin": 1, "rnning": 6, "runingé": 8,
              "runingx": 8, "winter": 5, "Wintér": 25, "wintÉr": 25, "autumn": 4, "short": 50}
    docs = spark.createDataFrame([(" ".join([w] * n) + "!",) for w, n in counts.items()] + [(None,), ("",)], "text string")
    found = {r.word: r for r in spelling_variants(docs).collect()}

    n = Counter(w for t, in docs.collect() for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    lower = Counter()
    for word, count in n.items():
        lower["".join(c.lower() if c < "[" else c for c in word)] += count
    words = {w: c for w, c in lower.items() if len(w) >= 6 and c >= 5}
    assert set(found) == set(words)
    letters = set("".join(words))
    forms = {}
    for word, count in words.items():
        near = sorted((-words[v], v) for v in edits(word, letters) if v in words and v != word)
        forms[word] = near[0][1] if near and -near[0][0] >= 5 * count else None
        assert (found[word].n, found[word].n_near, found[word].form) == (count, len(near), forms[word])
        assert found[word].form_n == (words[forms[word]] if forms[word] else None)
    for word in words:
        root = word
        while forms[root]:
            root = forms[root]
        assert found[word].root == root
    assert found["runingx"].root == "running"
    # Without words of this length, or without texts, there is nothing to group.
    assert [r.word for r in spelling_variants(odd_documents).collect()] == []
    assert spelling_variants(docs.limit(0)).count() == 0

"""Groups of spelling variants: words one edit apart, the rare ones led back to a common one.

A word is described by how many of its letters fall into each of twelve letter
groups. One inserted, deleted or replaced letter raises at most one of these
counts by one and lowers at most one by one. Words are kept in a trie with a
level per count, and a search goes down it with a budget of one surplus and one
deficit. The words it reaches are compared letter by letter.

The trie is too large for one machine. Its upper levels are therefore the key of
a shuffle: every word goes to the cell of its own upper counts, and is looked up
in each cell that the budget allows. A task holds the lower levels of one cell.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import compress, count
from operator import ne

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatgrid.session import stored

LETTERS = "A-Za-zÀ-ÿ"
LETTER_GROUPS = 12
# A trie is cut once it holds more words than this.
CELL_WORDS = 5000
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def letter_counts(word: str) -> list[int]:
    """Letters per group; a group holds the letters whose code points leave the same remainder."""
    counts = [0] * LETTER_GROUPS
    for letter in word:
        counts[ord(letter) % LETTER_GROUPS] += 1
    return counts


def one_edit_apart(word: str, other: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns one of two different words into the other."""
    if len(word) < len(other):
        word, other = other, word
    at = next(compress(count(), map(ne, word, other)), len(other))
    return word[at + 1:] == other[at + (len(word) == len(other)):]


class Leaf:
    """Words with the same letter counts, thus of one length, by their first and by their second half."""

    def __init__(self):
        self.size, self.heads, self.tails = 0, {}, {}

    def add(self, word: str) -> None:
        self.size = len(word)
        middle = self.size // 2
        self.heads.setdefault(word[:middle], []).append(word)
        self.tails.setdefault(word[middle:], []).append(word)

    def near(self, word: str) -> Iterator[str]:
        """Words one edit from ``word``, which is as long as they or one letter longer: one edit leaves a half as it is."""
        middle = self.size // 2
        head, tail = word[:middle], word[len(word) - self.size + middle:]
        for other in self.heads.get(head, ()):
            if one_edit_apart(word, other):
                yield other
        for other in self.tails.get(tail, ()):
            if not other.startswith(head) and one_edit_apart(word, other):
                yield other


class CountTrie:
    """Words below their letter counts, one level per group from ``top`` on."""

    def __init__(self, top: int):
        self.top, self.root, self.searched = top, {}, {}

    def add(self, word: str) -> None:
        *counts, last = letter_counts(word)[self.top:]
        node = self.root
        for n in counts:
            node = node.setdefault(n, {})
        node.setdefault(last, Leaf()).add(word)

    def near(self, word: str, surplus: int, deficit: int) -> Iterator[str]:
        """Words one edit from ``word`` and no longer than it, within the budget left for these levels."""
        counts = (*letter_counts(word)[self.top:], surplus, deficit)
        leaves = self.searched.get(counts)
        if leaves is None:
            # Anagrams share a search.
            if len(self.searched) == CELL_WORDS:
                self.searched.clear()
            leaves = self.searched[counts] = self._leaves(counts[:-2], surplus, deficit)
        for leaf in leaves:
            if leaf.size <= len(word):
                yield from leaf.near(word)

    def _leaves(self, counts: Sequence[int], surplus: int, deficit: int) -> list[Leaf]:
        """Leaves whose counts exceed ``counts`` by ``surplus`` at most and fall short by ``deficit`` at most."""
        found, open_nodes = [], [(self.root, 0, surplus, deficit)]
        while open_nodes:
            node, level, more, less = open_nodes.pop()
            if level == len(counts):
                found.append(node)
                continue
            n = counts[level]
            if n in node:
                open_nodes.append((node[n], level + 1, more, less))
            if more and n + 1 in node:
                open_nodes.append((node[n + 1], level + 1, 0, less))
            if less and n - 1 in node:
                open_nodes.append((node[n - 1], level + 1, more, 0))
        return found


def cells_to_search(word: str, top: int) -> Iterator[tuple[list[int], int, int]]:
    """Upper counts of the cells where ``word`` looks for others, with the surplus and deficit left there.

    Each pair of words must meet once. So a word looks for those shorter than
    itself, and of its own length for those in cells before its own.
    """
    own = letter_counts(word)[:top]
    yield own, 1, 1
    for i in range(top):
        if own[i]:
            fewer = [*own[:i], own[i] - 1, *own[i + 1:]]
            yield fewer, 1, 0
            for j in range(i + 1, top):
                yield [*fewer[:j], fewer[j] + 1, *fewer[j + 1:]], 0, 0


def word_counts(docs: DataFrame, text: str = "text", min_letters: int = 6, min_count: int = 5) -> DataFrame:
    """(word, n): runs of Latin letters with A to Z in lower case, and how often each occurs in all texts.

    Shorter runs and rarer words are left out, as are null texts.
    """
    runs = F.regexp_extract_all(F.col(text), F.lit(f"[{LETTERS}]{{{min_letters},}}"), F.lit(0))
    return docs.select(F.explode(runs).alias("run")).groupBy(
        F.translate("run", CAPITALS, CAPITALS.lower()).alias("word")).agg(F.count("*").alias("n")).filter(
        F.col("n") >= min_count)


def near_words(words: DataFrame, rows: int) -> DataFrame:
    """(a, b): every pair of words one edit apart, once. ``words`` are distinct, and ``rows`` is their number."""
    # Each further level cuts a cell in about four; most then hold some hundred words.
    top = min(8, max(2, round(math.log(max(rows, 1) / 100, 4))))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 5000):
                found = []
                for word in batch["word"].iloc[start:start + 5000]:
                    found.append((" ".join(map(str, letter_counts(word)[:top])), False, 0, 0, word))
                    found += [(" ".join(map(str, cell)), True, more, less, word)
                              for cell, more, less in cells_to_search(word, top)]
                yield pd.DataFrame(found, columns=["cell", "seeks", "surplus", "deficit", "word"])

    placed = stored(words.select("word").mapInPandas(
        place, "cell string, seeks boolean, surplus int, deficit int, word string"), "word-cells")
    # Cells with very many words are cut into parts, each searched by all that seek there.
    crowded = placed.filter(~F.col("seeks")).groupBy("cell").agg(F.count("*").alias("n")).select(
        "cell", F.ceil(F.col("n") / CELL_WORDS).cast("int").alias("parts"))
    placed = placed.join(crowded, "cell")
    homes = placed.filter(~F.col("seeks")).withColumn("part", F.pmod(F.xxhash64("word"), F.col("parts")).cast("int"))
    seekers = placed.filter("seeks").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    tasks = max(2 * words.sparkSession.sparkContext.defaultParallelism, rows // 50_000)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, trie = None, None
        for batch in batches:
            pairs = []
            columns = [batch[c].tolist() for c in ("cell", "part", "seeks", "surplus", "deficit", "word")]
            for cell, part, seeks, surplus, deficit, word in zip(*columns):
                if (cell, part) != current:
                    current, trie = (cell, part), CountTrie(top)
                if not seeks:
                    trie.add(word)
                    continue
                # Words of one length in one cell find each other.
                at_home = surplus and deficit
                pairs += [(word, other) for other in trie.near(word, surplus, deficit)
                          if not at_home or len(other) < len(word) or other < word]
            yield pd.DataFrame(pairs, columns=["a", "b"], dtype=object)

    # Words that live in a cell come before those that seek there.
    return homes.unionByName(seekers).repartition(tasks, "cell", "part").sortWithinPartitions(
        "cell", "part", "seeks").mapInPandas(search, "a string, b string")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): the end of each word's chain of forms, for words that have a form.

    Every step joins the chains with themselves, which doubles the part of a
    chain already followed. A form is several times as frequent as its word, so
    chains are short and never closed.
    """
    chains = stored(forms.select("word", F.col("form").alias("root")), "word-chains")
    while True:
        onward = chains.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stored(chains.join(onward, "root", "left"), "word-chains")
        if not joined.filter(F.col("next").isNotNull()).limit(1).count():
            return chains
        chains = joined.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(docs: DataFrame, text: str = "text", min_letters: int = 6, min_count: int = 5,
                      ratio: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of the texts.

    Two words are near if one edit separates them. A word's form is its most
    frequent near word (of several the first by code points) if that is at least
    ``ratio`` times as frequent, else null; ``root`` is where following the
    forms ends, the word itself if it has none. ``n`` and ``form_n`` count
    occurrences, ``n_near`` the near words. See :func:`word_counts` for what a
    word is. Texts without words add nothing; without any the result is empty.
    """
    words = stored(word_counts(docs, text, min_letters, min_count), "words")
    pairs = stored(near_words(words, words.count()), "near-words")
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both.join(words.select(F.col("word").alias("b"), F.col("n").alias("near_n")), "b").groupBy(
        F.col("a").alias("word")).agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "b")).alias("best"))
    has_form = -F.col("best.col1") >= ratio * F.col("n")
    words = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(has_form, F.col("best.b")).alias("form"),
        F.when(has_form, -F.col("best.col1")).alias("form_n")), "word-forms")
    roots = _roots(words.filter(F.col("form").isNotNull()))
    return words.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

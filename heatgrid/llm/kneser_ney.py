"""Text probabilities from an interpolated modified Kneser-Ney n-gram model.

Spark counts words, then runs of ``order`` words: tasks send packed arrays of their
counts to the shard that each run belongs to, where they are merged and written as
files of sorted hashes and their counts. Each shard then tells the next lower order
what its runs say about their first and last words. Workers that score texts map
these files into memory, so the model may be larger than a worker's memory.

A word is known by the 64-bit hash of its bytes and numbered by its place among all
sorted hashes. The end of a text is a token; a text's first words are seen as
following such ends.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatgrid.llm.files import mapped_array, write_file
from heatgrid.llm.tables import read_corpus
from heatgrid.session import output_dir, stored

ORDER = 3
SHARD_TOKENS = 2_000_000
# Words repeat more than runs do, so a shard of them takes more text.
WORD_SHARD_TOKENS = 8_000_000
BLOCK_TOKENS = 500_000
# Distinct runs of words that a task holds before it sends them on.
TASK_GRAMS = 1_500_000
# Per word or run of words: its count (for all but the longest runs, the number of words seen before it), then the
# summed counts of the runs that add a word to it, and how many of these have count 1, 2 and more.
STATS = 5


END = xxhash.xxh64_intdigest(b"")


def token_blocks(texts: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Token hashes of whole texts and the number of tokens per text, about ``BLOCK_TOKENS`` at a time."""
    block, sizes, total = [], [], 0
    for text in texts:
        words = (text or "").encode().lower().split()
        block.append(np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)))
        block.append(np.array([END], dtype=np.uint64))
        sizes.append(len(words) + 1)
        total += len(words) + 1
        if total >= BLOCK_TOKENS:
            yield np.concatenate(block), np.array(sizes)
            block, sizes, total = [], [], 0
    if sizes:
        yield np.concatenate(block), np.array(sizes)


def places(keys: np.ndarray, exact: bool = True) -> np.ndarray:
    """Places of 64-bit numbers in ascending order; if not ``exact``, numbers equal in their upper bits may stay mixed.

    The upper bits are sorted together with the place, which takes a third of the time of ``argsort``.
    """
    low = np.uint64((1 << max(1, len(keys) - 1).bit_length()) - 1)
    order = (np.sort((keys & ~low) | np.arange(len(keys), dtype=np.uint64)) & low).astype(np.int64)
    if exact:
        found = keys[order]
        if (found[1:] < found[:-1]).any():
            order = order[np.argsort(found, kind="stable")]
    return order


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct 64-bit numbers, a place of each, and for every number its place among them."""
    order = places(keys)
    found = keys[order]
    new = np.concatenate([[True], found[1:] != found[:-1]])[:len(found)]
    back = np.empty(len(keys), np.int64)
    back[order] = np.cumsum(new) - 1
    return found[new], order[new], back


def merged(keys: list[np.ndarray], values: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys with the sums of their values."""
    key, value = np.concatenate(keys), np.concatenate(values)
    order = np.argsort(key, kind="stable")
    key, value = key[order], value[order]
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, int)
    return key[first], np.add.reduceat(value, first, axis=0) if len(key) else value


class Counter:
    """Counts of keys in a task, merged whenever as many new ones have come in."""

    def __init__(self):
        self.keys, self.counts, self.new, self.held = [], [], 0, 0

    def add(self, keys: np.ndarray) -> None:
        keys, counts = np.unique(keys, return_counts=True)
        self.keys.append(keys)
        self.counts.append(counts)
        self.new += len(keys)
        if self.new > max(self.held, BLOCK_TOKENS):
            self.total()

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        if self.keys:
            keys, counts = merged(self.keys, self.counts)
            self.keys, self.counts, self.new, self.held = [keys], [counts], 0, len(keys)
            return keys, counts
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)


PARTS = "shard int, keys binary, counts binary"


def mix(key: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers."""
    key = (key ^ (key >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    key = (key ^ (key >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return key ^ (key >> np.uint64(32))


def gram_hashes(grams: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row of word numbers."""
    found = np.zeros(len(grams), dtype=np.uint64)
    for column in grams.T:
        found = mix(found * np.uint64(0x9E3779B97F4A7C15) + column.astype(np.uint64) + np.uint64(1))
    return found


def combined(grams: np.ndarray, columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of words in the order of their hashes, and a row with the sum of each column."""
    keys = gram_hashes(grams)
    order = places(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    del keys
    rows = np.zeros((len(first), len(columns)), dtype=np.int64)
    for i, column in enumerate(columns if len(first) else ()):
        rows[:, i] = np.add.reduceat(column[order], first, dtype=np.int64)
    return np.take(grams, order[first], axis=0), rows


def pack(table: np.ndarray) -> bytes:
    """A table of integers, compressed by columns and by the bytes of each column."""
    octets = np.ascontiguousarray(table.T).view(np.uint8).reshape(table.shape[1], len(table), table.itemsize)
    return zstandard.compress(np.ascontiguousarray(octets.transpose(0, 2, 1)), 1)


def unpack(data: bytes, width: int, dtype: str) -> np.ndarray:
    octets = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(width, np.dtype(dtype).itemsize, -1)
    return np.ascontiguousarray(octets.transpose(0, 2, 1)).view(dtype)[:, :, 0].T


def word_parts(shards: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> pd.DataFrame:
    """One row per shard with its sorted word hashes, as steps from one to the next, and their counts."""
    cuts = np.searchsorted(shards, np.unique(shards))
    rows = [(int(shards[a]), pack(np.diff(keys[a:b], prepend=np.uint64(0))[:, None]), pack(counts[a:b, None].astype("<i8")))
            for a, b in zip(cuts, [*cuts[1:], len(shards)])]
    return pd.DataFrame(rows, columns=["shard", "keys", "counts"])


def gram_parts(shards: np.ndarray, grams: np.ndarray, rows: np.ndarray) -> pd.DataFrame:
    """One row per shard with its runs of words and their rows, sorted so that they compress well."""
    home = max(0, grams.shape[1] - 2)
    other = 0 if home else grams.shape[1] - 1
    if not len(grams):
        return pd.DataFrame({"shard": [], "keys": [], "counts": []}).astype({"shard": int})
    # Shard, then word, then as much of the other word as fits.
    key, free = np.zeros(len(grams), np.uint64), 64
    for column in (shards, grams[:, home], grams[:, other]):
        free -= int(column.max()).bit_length()
        column = column.astype(np.uint64)
        key |= column << np.uint64(free) if free >= 0 else column >> np.uint64(-free)
        free = max(free, 0)
    order = places(key, exact=False)
    shards, grams, rows = shards[order], np.take(grams, order, axis=0), np.take(rows, order, axis=0)
    cuts = np.flatnonzero(np.diff(shards)) + 1
    found = []
    for a, b in zip([0, *cuts], [*cuts, len(shards)]):
        if b > a:
            part = grams[a:b].copy()
            part[1:, home] -= grams[a:b - 1, home]
            found.append((int(shards[a]), pack(part), pack(rows[a:b].astype("<i8"))))
    return pd.DataFrame(found, columns=["shard", "keys", "counts"])


def read_parts(group: pd.DataFrame, size: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of ``size`` words of a shard and the sums of their rows."""
    grams = []
    for data in group["keys"]:
        part = unpack(data, size, "<u4").copy()
        part[:, max(0, size - 2)] = np.cumsum(part[:, max(0, size - 2)], dtype=np.uint32)
        grams.append(part)
    rows = np.concatenate([unpack(data, width, "<i8") for data in group["counts"]])
    return combined(np.concatenate(grams), list(rows.T))


class Vocabulary:
    """Sorted word hashes in files by hash range, with a table of statistics beside each."""

    def __init__(self, path: str, sizes: list[int], tokens: int):
        self.path, self.tokens = path, tokens
        self.bits = (len(sizes) - 1).bit_length()
        self.starts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        self.words = int(self.starts[-1])

    def shard(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - self.bits)).astype(np.int64) if self.bits else np.zeros(len(hashes), np.int64)

    def number(self, hashes: np.ndarray) -> np.ndarray:
        """Numbers of words given by hash; unknown words get the number ``words``."""
        known, _, back = distinct(hashes)
        found = np.full(len(known), self.words, dtype=np.int64)
        shards = self.shard(known)
        for s in np.unique(shards):
            a, b = np.searchsorted(shards, [s, s + 1])
            table = _open(f"{self.path}/words-{s}", "<u8") if self.starts[s + 1] > self.starts[s] else ()
            if len(table):
                at = np.minimum(np.searchsorted(table, known[a:b]), len(table) - 1)
                found[a:b] = np.where(table[at] == known[a:b], at + self.starts[s], self.words)
        return found[back]

    def stats(self, numbers: np.ndarray, name: str = "stats", width: int = STATS) -> np.ndarray:
        """Rows of a table of statistics; zeros for unknown words."""
        rows, last = np.zeros((len(numbers), width)), len(self.starts) - 1
        shards = (np.searchsorted(self.starts, numbers, side="right") - 1).astype(np.min_scalar_type(last))
        # Gathered by shard once: looking through all numbers for every shard would take longer the more shards there are.
        order = np.argsort(shards, kind="stable")
        edges = np.searchsorted(shards[order], np.arange(last + 1))
        for s in np.flatnonzero(np.diff(edges)):
            some = order[edges[s]:edges[s + 1]]
            table = _open(f"{self.path}/{name}-{s}", "<i8").reshape(-1, width)
            rows[some] = np.take(table, numbers[some] - self.starts[s], axis=0)
        return rows


@lru_cache(maxsize=4096)
def _open(path: str, dtype: str) -> np.ndarray:
    return mapped_array(path, dtype)


def count_words(docs: DataFrame, text: str, path: str) -> Vocabulary:
    """Count all words and write their sorted hashes and counts."""
    rough = docs.select(F.sum(F.octet_length(text))).first()[0] or 0
    bits = max(0, math.ceil(math.log2(max(1, rough / 6 / WORD_SHARD_TOKENS))))
    place = Vocabulary(path, [0] * (1 << bits), 0)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = Counter()
        for batch in batches:
            for tokens, _ in token_blocks(batch[text]):
                words.add(tokens)
        keys, counts = words.total()
        yield word_parts(place.shard(keys), keys, counts)

    def write(group: pd.DataFrame) -> pd.DataFrame:
        keys, counts = merged([np.cumsum(unpack(k, 1, "<u8")[:, 0], dtype=np.uint64) for k in group["keys"]],
                              [unpack(c, 1, "<i8")[:, 0] for c in group["counts"]])
        shard = int(group["shard"].iat[0])
        write_file(f"{path}/words-{shard}", keys.tobytes())
        write_file(f"{path}/counts-{shard}", counts.tobytes())
        return pd.DataFrame({"shard": [shard], "n": [len(keys)], "tokens": [int(counts.sum())]})

    written = stored(docs.select(text).mapInPandas(count, PARTS).groupBy("shard").applyInPandas(
        write, "shard int, n long, tokens long"), "language-model-words").collect()
    sizes = [0] * (1 << bits)
    for row in written:
        sizes[row.shard] = row.n
    return Vocabulary(path, sizes, sum(row.tokens for row in written))


class Model:
    """Counts of runs of up to ``order`` words beside a vocabulary, and the discounts of each length."""

    def __init__(self, words: Vocabulary, order: int):
        self.words, self.order = words, order
        self.shards = max(1, math.ceil(words.tokens / SHARD_TOKENS))
        self.discounts = [np.zeros(4)] * (order + 1)
        self.followed = self.spare = 0.0

    def stream(self, tokens: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers of texts with ends put before each, and the places of the texts' own tokens."""
        pads = self.order - 1
        places = np.arange(len(tokens)) + pads * np.repeat(np.arange(1, len(sizes) + 1), sizes)
        stream = np.full(len(tokens) + pads * len(sizes), self.words.number(np.array([END], np.uint64))[0], np.uint32)
        stream[places] = self.words.number(tokens)
        return stream, places

    def shard(self, grams: np.ndarray) -> np.ndarray:
        """Shard of each run: that of its last word but one, or one of several if that word is very common.

        Runs of three words then mostly lie beside those that share their first two or last two words.
        """
        home, other = grams[:, -2].astype(np.uint64), grams[:, 0 if grams.shape[1] > 2 else 1].astype(np.uint64)
        seen = self.words.stats(home.astype(np.int64), "counts", 1)[:, 0]
        lanes = 1 + (8 * self.shards * seen / max(1, self.words.tokens)).astype(np.uint64)
        return ((mix(home) % np.uint64(self.shards) + mix(other) % lanes) % np.uint64(self.shards)).astype(np.int64)

    def write(self, shard: int, grams: np.ndarray, rows: np.ndarray) -> None:
        """Write a shard's hashes, and for each the place of its row in a table of distinct rows."""
        path = f"{self.words.path}/runs-{grams.shape[1]}-{shard}"
        _, first, codes = np.unique(gram_hashes(rows), return_index=True, return_inverse=True)
        write_file(f"{path}-keys", gram_hashes(grams).tobytes())
        write_file(f"{path}-rows", np.ascontiguousarray(rows[first], dtype="<i8").tobytes())
        write_file(f"{path}-codes", codes.astype(code_type(len(first))).tobytes())

    def rows(self, stream: np.ndarray, size: int) -> np.ndarray:
        """Rows of the runs of ``size`` words that end at each place of a stream; zeros for unknown ones."""
        width = 1 if size == self.order else STATS
        grams = sliding_window_view(stream, size)
        keys, first, back = distinct(gram_hashes(grams))
        # Few bits per shard number make sorting by it cheap.
        shards, found = self.shard(np.take(grams, first, axis=0)).astype(np.min_scalar_type(self.shards)), np.zeros((len(keys), width))
        order = np.argsort(shards, kind="stable")
        edges = np.searchsorted(shards[order], np.arange(self.shards + 1))
        for s in np.flatnonzero(np.diff(edges)):
            some, path = order[edges[s]:edges[s + 1]], f"{self.words.path}/runs-{size}-{s}"
            table = _open(f"{path}-keys", "<u8")
            if len(table):
                at = np.minimum(np.searchsorted(table, keys[some]), len(table) - 1)
                seen = np.flatnonzero(table[at] == keys[some])
                rows = _open(f"{path}-rows", "<i8").reshape(-1, width)
                codes = _open(f"{path}-codes", code_type(len(rows)))
                found[some[seen]] = rows[codes[at[seen]]]
        return np.concatenate([np.zeros((size - 1, width)), np.take(found, back, axis=0)])

    def token_scores(self, tokens: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count in training and log10 probability of each token of some texts, given those before it."""
        if not self.words.tokens:
            return np.zeros(len(tokens)), np.zeros(len(tokens))
        stream, at = self.stream(tokens, sizes)
        rows = self.words.stats(stream.astype(np.int64))
        p = cut(rows[at, 0], self.discounts[1]) / max(1.0, self.followed) + self.spare / max(1.0, self.followed) / (
            self.words.words + 1)
        for size in range(2, self.order + 1):
            before, rows = rows[at - 1], self.rows(stream, size)
            total = np.maximum(before[:, 1], 1)
            left = np.where(before[:, 1] > 0, before[:, 2:] @ self.discounts[size][1:] / total, 1.0)
            p = cut(rows[at, 0], self.discounts[size]) / total + left * p
        return self.words.stats(stream[at].astype(np.int64), "counts", 1)[:, 0], np.log10(p)


def code_type(n: int) -> str:
    """The smallest type for places in a table of ``n`` rows."""
    return "<u1" if n <= 1 << 8 else "<u2" if n <= 1 << 16 else "<u4"


def cut(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    """Counts less their discounts."""
    return counts - discounts[np.minimum(counts, 3).astype(int)]


def discounts(counts: np.ndarray) -> np.ndarray:
    """Discounts for counts 0, 1, 2 and 3 or more, from how many items have count 1 to 4."""
    n1, n2, n3, n4 = np.maximum(counts, 1e-9)
    if min(counts[:3]) <= 0:
        return np.array([0.0, 0.5, 0.75, 0.9])
    y = n1 / (n1 + 2 * n2)
    found = np.array([1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3])
    return np.concatenate([[0.0], np.clip(found, [0.05, 0.05, 0.05], [0.95, 1.95, 2.95])])


def fit_model(docs: DataFrame, text: str = "text", order: int = ORDER) -> Model:
    """Count words and runs of up to ``order`` words (2 or more) of all texts; null texts count as empty ones.

    The files lie below the shared checkpoint folder. Their size grows with the
    number of distinct runs. More than 4 billion distinct words are an error.
    """
    if order < 2:
        raise ValueError("The model needs runs of at least two words.")
    path = output_dir(docs.sparkSession, "language-model")
    words = count_words(docs, text, path)
    model = Model(words, order)
    if not words.tokens:
        return model
    if words.words >= (1 << 32) - 1:
        raise ValueError(f"Runs hold word numbers of 32 bits, but there are {words.words} distinct words.")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        grams, counts = [], []
        for batch in batches:
            for tokens, sizes in token_blocks(batch[text]):
                stream, at = model.stream(tokens, sizes)
                block = sliding_window_view(stream, order)[at - order + 1]
                grams.append(block)
                counts.append(np.ones(len(block), np.int8))
                if sum(map(len, grams)) > TASK_GRAMS:
                    block, found = combined(np.concatenate(grams), [np.concatenate(counts)])
                    grams, counts = [block], [found[:, 0]]
                    if len(block) > TASK_GRAMS // 2:
                        grams, counts = [], []
                        yield gram_parts(model.shard(block), block, found)
        if grams:
            block, found = combined(np.concatenate(grams), [np.concatenate(counts)])
            yield gram_parts(model.shard(block), block, found)

    def sizes_of(size: int, counts: np.ndarray) -> pd.DataFrame:
        """How many runs of one length have count 1 to 4, and the sum of counts, as a part with a negative shard."""
        found = np.array([*((counts == k).sum() for k in range(1, 5)), counts.sum()], dtype="<i8")
        return pd.DataFrame([(-size, b"", found.tobytes())], columns=["shard", "keys", "counts"])

    def summed(group: pd.DataFrame) -> pd.DataFrame:
        total = np.sum([np.frombuffer(c, "<i8") for c in group["counts"]], axis=0)
        return pd.DataFrame([(group["shard"].iat[0], b"", total.tobytes())], columns=["shard", "keys", "counts"])

    def level(size: int):
        def write(group: pd.DataFrame) -> pd.DataFrame:
            """Write the runs of one shard; tell those without their last word and without their first about them."""
            shard = int(group["shard"].iat[0])
            if shard < 0:
                return summed(group)
            grams, rows = read_parts(group, size, 1 if size == order else STATS)
            model.write(shard, grams, rows)
            grams, counts = grams[rows[:, 0] > 0], rows[rows[:, 0] > 0, 0]
            # First the runs without their last word, then those without their first.
            none, one = np.zeros(len(counts), np.int8), np.ones(len(counts), np.int8)
            shorter, found = combined(np.concatenate([grams[:, :-1], grams[:, 1:]]), [
                np.concatenate([none, one]), *(np.concatenate([c, none]) for c in (counts, counts == 1, counts == 2, counts > 2))])
            place = model.shard(shorter) if size > 2 else np.searchsorted(
                words.starts, shorter[:, 0].astype(np.int64), side="right") - 1
            return pd.concat([gram_parts(place, shorter, found), sizes_of(size, counts)])
        return write

    def gather(group: pd.DataFrame) -> pd.DataFrame:
        shard = int(group["shard"].iat[0])
        if shard < 0:
            return summed(group)
        table = np.zeros((words.starts[shard + 1] - words.starts[shard], STATS), dtype="<i8")
        numbers, rows = read_parts(group, 1, STATS)
        table[numbers[:, 0] - words.starts[shard]] = rows
        write_file(f"{path}/stats-{shard}", table.tobytes())
        return sizes_of(1, table[:, 0])

    parts = docs.select(text).mapInPandas(count, PARTS)
    # Each length is a job of its own, so that what was shuffled for it can go before the next.
    for size in range(order, 1, -1):
        parts = stored(parts.groupBy("shard").applyInPandas(level(size), PARTS), "language-model-parts")
    sizes = np.zeros((order + 1, 5))
    for row in parts.groupBy("shard").applyInPandas(gather, PARTS).collect():
        sizes[-row.shard] += np.frombuffer(row.counts, "<i8")
    model.discounts = [np.zeros(4), *(discounts(n[:4]) for n in sizes[1:])]
    model.followed = float(sizes[1, 4])
    # What the discounts take from all words goes to every word alike, an unknown one included.
    more = words.words - sizes[1, 0] - sizes[1, 1]
    model.spare = float(model.discounts[1][1:] @ [sizes[1, 0], sizes[1, 1], more])
    return model


def with_scores(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``base_score`` and ``score`` to every document.

    ``score`` is the log10 probability of the whole text, its end included;
    ``base_score`` is that of a word model with one added to every count.
    Perplexity is ``10 ** (-score / n_tokens)``.
    """
    size, words = model.words.tokens, model.words.words

    @F.pandas_udf("n_tokens long, n_known long, base_score double, score double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for tokens, sizes in token_blocks(texts):
                counts, logs = model.token_scores(tokens, sizes)
                starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
                base = np.log10((counts + 1) / (size + words + 1))
                rows.append(np.column_stack([
                    sizes, *(np.add.reduceat(x.astype(float), starts) for x in (counts > 0, base, logs))]))
            found = np.concatenate(rows) if rows else np.zeros((0, 4))
            yield pd.DataFrame({"n_tokens": found[:, 0].astype("int64"), "n_known": found[:, 1].astype("int64"),
                                "base_score": found[:, 2], "score": found[:, 3]})

    kept = [c for c in docs.columns if c not in ("n_tokens", "n_known", "base_score", "score")]
    return docs.select(*kept, score(F.col(text)).alias("_scores")).select(*kept, "_scores.*")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document; a seventh of the keys is never learned from, to compare models on."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    model = fit_model(docs.filter(~held_out))
    return with_scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.words.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")

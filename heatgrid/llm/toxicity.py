"""Toxicity scores from a weighted lexicon.

Texts are folded first: accents, look-alike letters of other scripts and digits
put in place of letters become plain letters, all else becomes a blank. One
Aho-Corasick automaton then finds every lexicon entry and every exception phrase
in a pass over the text. The summed weights, alone and per 1000 words, give a
probability.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator, Sequence
from functools import cached_property

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatgrid.llm.logistic import bounded_sample, fit_logistic
from heatgrid.llm.tables import read_corpus
from heatgrid.session import stored

THRESHOLD = 0.3
SAMPLE_PER_CLASS = 3000
STEM_LETTERS = range(3, 9)
# An entry must tell the classes apart better than chance terms do; known terms of abuse need less.
MIN_EVIDENCE = 20.0
MIN_EVIDENCE_KNOWN = 4.0
MIN_WEIGHT = math.log(3)

# Letters of other scripts that look like a Latin one.
LOOK_ALIKES = dict(zip("авекмнорстухіјѕһԁԛԝαβεικνορτυχı", "abekmhopctyxijshdqwabeikvoptuxi"))
# Digits and signs put in place of letters. i, l and 1 look alike and become one letter.
SUBSTITUTES = dict(zip("013456789@l", "oieasgtbgai"))
# Common English terms of abuse.
KNOWN_TERMS = ("idiot", "moron", "stupid", "dumb", "loser", "scum", "trash", "garbage", "worthless", "pathetic",
               "disgusting", "clown", "jerk", "creep", "freak", "fool", "imbecile", "bastard", "filth", "vermin")
# Harmless phrases that hold a term of abuse.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "class clown", "stupid simple",
              "sore loser rule", "idiot proof", "pond scum", "soap scum")


class Folding(dict):
    """Translation table for ``str.translate`` that fills itself as characters appear."""

    def __missing__(self, code: int) -> str:
        letters = []
        for c in unicodedata.normalize("NFKD", chr(code)).lower():
            c = LOOK_ALIKES.get(c, c)
            c = SUBSTITUTES.get(c, c)
            if c.isalpha():
                letters.append(c)
            elif not unicodedata.combining(c) and unicodedata.category(c) != "Cf":
                letters.append(" ")
        self[code] = folded = "".join(letters)
        return folded


FOLDING = Folding()


def fold(text: str | None) -> str:
    """Folded words of a text with one blank before, between and after them."""
    return f" {' '.join((text or '').translate(FOLDING).split())} "


class Lexicon:
    """Weighted entries and exception phrases, matched together.

    An entry is folded and starts with a blank; one that also ends with a blank
    is a whole word or phrase, any other is the beginning of a word.
    """

    def __init__(self, weights: dict[str, float], exceptions: Sequence[str] = EXCEPTIONS):
        self.weights = weights
        self.exceptions = [fold(e) for e in exceptions]

    def __getstate__(self) -> dict:
        return {"weights": self.weights, "exceptions": self.exceptions}

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(entry, (len(entry), weight))
        for phrase in self.exceptions:
            found.add_word(phrase, (len(phrase), None))
        found.make_automaton()
        return found

    def measure(self, text: str | None) -> tuple[float, float]:
        """Log of 1 + the summed weights, and log of 1 + their sum per 1000 words.

        Each word counts once, with its heaviest entry, and not at all inside
        an exception phrase.
        """
        words = fold(text)
        if not self.weights or len(words) < 3:
            return 0.0, 0.0
        hits: dict[int, float] = {}
        spared = []
        for end, (length, weight) in self.automaton.iter(words):
            start = end - length + 1
            if weight is None:
                spared.append((start, end))
            elif weight > hits.get(start, 0.0):
                hits[start] = weight
        total = sum(w for at, w in hits.items() if not any(a <= at < b for a, b in spared))
        return math.log1p(total), math.log1p(1000 * total / (words.count(" ") - 1))


def _terms(text: str | None) -> list[str]:
    """Distinct words of a text and their beginnings, in the form of lexicon entries."""
    words = set(fold(text).split())
    return [*{f" {w[:n]}" for w in words for n in STEM_LETTERS if n <= len(w)}, *(f" {w} " for w in words)]


def evidence(t: np.ndarray, c: np.ndarray, toxic: int, clean: int) -> np.ndarray:
    """Likelihood ratio statistic of terms in ``t`` of ``toxic`` and ``c`` of ``clean`` texts against equal shares."""
    def fit(n: np.ndarray, size: int, share: np.ndarray) -> np.ndarray:
        share = np.clip(share, 1e-12, 1 - 1e-12)
        return n * np.log(share) + (size - n) * np.log(1 - share)

    both = (t + c) / (toxic + clean)
    return 2 * (fit(t, toxic, t / toxic) + fit(c, clean, c / clean) - fit(t, toxic, both) - fit(c, clean, both))


def choose_entries(held: Sequence[np.ndarray], y: np.ndarray, needed: np.ndarray) -> dict[int, float]:
    """Numbers of the terms that explain the toxic texts, with their weights.

    ``held`` has the distinct terms of every text. The term with the most
    evidence is taken, the texts that hold it are set aside, and the rest is
    judged anew. So a beginning that toxic and ordinary words share loses to
    the longer toxic one, and words that merely occur in the same texts as a
    term of abuse are not taken. ``needed`` is the least evidence for each term.
    """
    chosen: dict[int, float] = {}
    toxic, clean = int((y == 1).sum()), int((y == 0).sum())
    text, term = np.repeat(np.arange(len(y)), [len(h) for h in held]), np.concatenate([np.zeros(0, int), *held]).astype(int)
    counts = {k: np.bincount(term[y[text] == k], minlength=len(needed)).astype(float) for k in (0, 1)}
    order = np.argsort(term, kind="stable")
    starts = np.searchsorted(term[order], np.arange(len(needed) + 1))
    left = np.ones(len(y), dtype=bool)
    while len(needed):
        t, c = counts[1], counts[0]
        weight = np.log((t + 0.5) / (toxic + 1)) - np.log((c + 0.5) / (clean + 1))
        found = evidence(t, c, toxic, clean)
        found[(weight <= MIN_WEIGHT) | (found < needed)] = 0.0
        if not found.any():
            break
        best = int(found.argmax())
        chosen[best] = float(weight[best])
        for at in text[order[starts[best]:starts[best + 1]]]:
            if left[at]:
                left[at] = False
                counts[int(y[at])][held[at]] -= 1
    return chosen


def learn_lexicon(labelled: DataFrame, text: str, label: str) -> dict[str, float]:
    """Entries that toxic texts hold far more often than others, weighted by the log of that ratio.

    ``labelled`` is a bounded sample. Spark counts its terms; those that are in
    enough toxic texts to be chosen at all, and which texts hold these, reach
    the driver.
    """
    @F.pandas_udf("array<string>")
    def terms(texts: pd.Series) -> pd.Series:
        return texts.map(_terms)

    sizes = dict(labelled.groupBy(label).count().collect())
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return {}
    # A term has the most evidence when no clean text holds it.
    most = evidence(np.arange(toxic + 1.0), np.zeros(toxic + 1), toxic, clean)
    least = {needed: max(2, int((most < needed).sum())) for needed in (MIN_EVIDENCE, MIN_EVIDENCE_KNOWN)}
    known_terms = {fold(w) for w in KNOWN_TERMS}
    counts = labelled.filter(F.col(label) == 1).select(F.explode(terms(F.col(text))).alias("term")).groupBy("term").count()
    common = F.when(F.col("term").isin(*known_terms), least[MIN_EVIDENCE_KNOWN]).otherwise(least[MIN_EVIDENCE])
    best = sorted(r.term for r in counts.filter(F.col("count") >= common).collect())
    number = {term: i for i, term in enumerate(best)}

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held = [[number[w] for w in _terms(t) if w in number] for t in batch[text]]
            yield pd.DataFrame({"y": batch[label], "held": held})

    rows = labelled.select(text, label).mapInPandas(find, "y int, held array<int>").toPandas()
    needed = np.array([MIN_EVIDENCE_KNOWN if term in known_terms else MIN_EVIDENCE for term in best])
    chosen = choose_entries([np.asarray(h, dtype=int) for h in rows["held"]], rows["y"].to_numpy(), needed)
    return {best[i]: weight for i, weight in chosen.items()}


class ToxicityModel:
    """A lexicon and the weights that turn its two measures into a probability."""

    def __init__(self, lexicon: Lexicon, intercept: float, slopes: Sequence[float]):
        self.lexicon, self.intercept, self.slopes = lexicon, intercept, tuple(slopes)

    def score(self, text: str | None) -> float:
        value = self.intercept + sum(s * m for s, m in zip(self.slopes, self.lexicon.measure(text)))
        return 1 / (1 + math.exp(-max(-35.0, min(35.0, value))))


def fit_toxicity(labelled: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
                 per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Learn lexicon and probabilities from about ``per_class`` labelled texts of each class.

    Rows whose label is neither 0 nor 1 are left out. Without texts of both
    classes, every text gets the share of toxic labels seen.
    """
    sample, taken = bounded_sample(labelled.select(key, text, F.col(label).cast("int").alias("_y")), "_y", per_class, key)
    sample = stored(sample, "toxicity-sample")
    lexicon = Lexicon(learn_lexicon(sample, text, "_y"))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(*lexicon.measure(t), y) for t, y in zip(batch[text], batch["_y"])]
            yield pd.DataFrame(rows, columns=["a", "b", "y"])

    rows = np.array(sample.mapInPandas(measure, "a double, b double, y int").collect(), dtype=float).reshape(-1, 3)
    weight = np.array([1 / taken[int(y)] for y in rows[:, 2]])
    return ToxicityModel(lexicon, *fit_logistic(rows[:, :2], rows[:, 2], weight))


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", name: str = "toxicity") -> DataFrame:
    """Add the probability that a text is toxic; empty and null texts get that of a text without matches."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(t) for t in texts], dtype="float64")

    return docs.withColumn(name, score(F.col(text)))


def drop_toxic(docs: DataFrame, labelled: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below ``threshold``, by a model learned from ``labelled``."""
    return with_toxicity(docs, fit_toxicity(labelled), name="_toxicity").filter(
        F.col("_toxicity") < threshold).drop("_toxicity")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the keys is never learned from, to measure accuracy on."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = read_corpus(spark, data_dir, "labels").select("doc_id", "toxic").filter(~held_out)
    scored = with_toxicity(docs, fit_toxicity(docs.join(labels, "doc_id")), name="score")
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))

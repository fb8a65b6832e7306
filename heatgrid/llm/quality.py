"""Document quality by hierarchical empirical Bayes.

A classifier judges each text by its words and its make-up. Its probabilities, averaged per
site and per section of a site, say how good the place is; places with few
documents are shrunk toward the site, and sites toward the whole corpus, by as
much as the data say that places differ. Text evidence and the place's rate
then combine on the log-odds scale.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatgrid.llm.logistic import bounded_sample, fit_logistic, probability
from heatgrid.llm.tables import WORD, group_key, read_corpus
from heatgrid.session import stored

THRESHOLD = 0.5
SAMPLE_PER_CLASS = 3000
WORD_BINS = 4096


def text_features(text: Column) -> list[Column]:
    """Shares of signs, capitals, digits, line breaks and repeated words, the mean word length and the log length.

    Shares are taken as if the text had some more ordinary letters or words,
    which keeps those of very short texts low.
    """
    text = F.coalesce(text, F.lit(""))
    length, words = F.length(text).cast("double"), F.regexp_count(text, F.lit(WORD)).cast("double")
    share = lambda pattern: F.regexp_count(text, F.lit(pattern)) / (length + 50)
    repeated = F.regexp_count(text, F.lit(r"(?<!\S)(\S++)(?=\s++\1(?!\S))")) / (words + 10)
    return [F.sqrt(share(r"[^\p{L}\p{N}\s.,;:'\"()-]")), share(r"\p{Lu}"), share(r"\p{Nd}"), share(r"\n"),
            F.sqrt(repeated), F.least((length + 50) / (words + 10), F.lit(40.0)), F.log(length + 50)]


class Evidence(NamedTuple):
    """Log odds of good texts for each bin of hashed words, and the weights of all evidence."""

    words: np.ndarray
    intercept: float
    slopes: np.ndarray

    def inputs(self, text: Column) -> list[Column]:
        """The mean log odds of a text's words, as if it had ten more neutral ones, and its make-up."""
        bins, odds = word_bins(text), F.lit(self.words)
        total = F.aggregate(bins, F.lit(0.0), lambda total, b: total + F.get(odds, b))
        return [total / (F.size(bins) + 10), *text_features(text)]


def word_bins(text: Column) -> Column:
    """The bin of every word of a text, in lower case."""
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))
    return F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(WORD_BINS)).cast("int"))


def _word_odds(sample: DataFrame, text: str) -> np.ndarray:
    """Log odds per bin from how many good and how many poor texts hold one of its words."""
    sizes = dict(sample.groupBy("_y").count().collect())
    held = np.zeros((2, WORD_BINS))
    for row in sample.select("_y", F.explode(F.array_distinct(word_bins(F.col(text)))).alias("bin")).groupBy("_y", "bin").count().collect():
        held[row["_y"], row["bin"]] = row["count"]
    share = (held + 1) / (np.array([[sizes.get(0, 0)], [sizes.get(1, 0)]]) + 2)
    return np.log(share[1] / share[0])


def fit_evidence(labelled: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
                 per_class: int = SAMPLE_PER_CLASS) -> Evidence:
    """A classifier from about ``per_class`` labelled texts of each class.

    One half of them teaches what words say, the other how much that weighs
    beside the make-up, so that words seen once are not trusted too much.
    """
    rows = labelled.select(key, text, F.col(label).cast("int").alias("_y"))
    sample, taken = bounded_sample(rows, "_y", per_class, key)
    sample = stored(sample.withColumn("_half", F.pmod(F.xxhash64(F.lit(5), key), F.lit(2))), "quality-sample")
    words = Evidence(_word_odds(sample.filter("_half = 0"), text), 0.0, np.zeros(0))
    inputs = words.inputs(F.col(text))
    values = np.array(sample.filter("_half = 1").select(*inputs, F.col("_y").cast("double")).collect(), dtype=float)
    values = values.reshape(-1, len(inputs) + 1)
    weight = np.array([1 / taken[int(y)] for y in values[:, -1]])
    return Evidence(words.words, *fit_logistic(values[:, :-1], values[:, -1], weight))


def _strength(groups: DataFrame, mean: float) -> float:
    """How many documents the prior of a group counts for, by the method of moments.

    Group means vary by the spread within groups over their size plus the true
    spread between groups; the less groups truly differ, the stronger the prior.
    """
    size = F.col("n")
    row = groups.agg(
        F.count("*"), F.sum(size), F.sum(size * size), F.sum(F.col("square") - F.col("total") * F.col("total") / size),
        F.sum(size * F.pow(F.col("total") / size - mean, 2))).first()
    k, n, squares, within, between = (float(v or 0) for v in row)
    if n <= k or k < 2:
        return 1e6
    noise = within / (n - k)
    spread = (between - (k - 1) * noise) / max(n - squares / n, 1e-9)
    return min(1e6, noise / spread) if spread > 0 else 1e6


def with_quality(docs: DataFrame, model: Evidence, host: str = "source", path: str = "lang",
                 text: str = "text", name: str = "quality_score") -> DataFrame:
    """Add the probability that a document is good, given its text and its place.

    ``host`` and ``path`` name the columns of the site and of the section within
    it; nulls form places of their own. A document never counts toward the rate
    of its own place. Null texts are judged as empty ones.
    """
    chance = probability(model.intercept, model.slopes, model.inputs(F.col(text)))
    # Stored, as each text is to be judged once, for the rates of all places and for its own score.
    judged = stored(docs.withColumns({"_p": chance, "_host": group_key(host), "_path": group_key(path)}), "quality-judged")
    sums = [F.count("*").alias("n"), F.sum("_p").alias("total"), F.sum(F.col("_p") * F.col("_p")).alias("square")]
    paths = stored(judged.groupBy("_host", "_path").agg(*sums), "quality-places")
    hosts = paths.groupBy("_host").agg(*[F.sum(c).alias(c) for c in ("n", "total", "square")])
    n, total = paths.agg(F.sum("n"), F.sum("total")).first()
    mean = (total or 0.0) / n if n else 0.5
    by_host, by_path = _strength(hosts, mean), _strength(paths, mean)
    places = paths.select("_host", "_path", F.col("n").alias("_n"), F.col("total").alias("_total")).join(
        hosts.select("_host", F.col("n").alias("_host_n"), F.col("total").alias("_host_total")), "_host")
    own, odds = F.col("_p"), lambda p: F.log(p / (1 - p))
    inside = lambda p: F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), p))
    host_rate = (F.col("_host_total") - own + by_host * mean) / (F.col("_host_n") - 1 + by_host)
    path_rate = (F.col("_total") - own + by_path * host_rate) / (F.col("_n") - 1 + by_path)
    score = odds(inside(own)) + odds(inside(path_rate)) - odds(inside(F.lit(float(mean))))
    return judged.join(places, ["_host", "_path"]).withColumn(name, 1 / (1 + F.exp(-score))).drop(
        "_p", "_host", "_path", "_n", "_total", "_host_n", "_host_total")


def drop_poor(docs: DataFrame, labelled: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents whose quality reaches ``threshold``, by a classifier learned from ``labelled``."""
    return with_quality(docs, fit_evidence(labelled), name="_quality").filter(
        F.col("_quality") >= threshold).drop("_quality")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document of the corpus and whether it is good enough to keep."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text", "source", "lang")
    labels = read_corpus(spark, data_dir, "labels").select("doc_id", "quality")
    scored = with_quality(docs, fit_evidence(docs.join(labels, "doc_id")))
    return scored.select("doc_id", "quality_score", (F.col("quality_score") >= THRESHOLD).alias("kept"))

"""Previews, exact-size seeded samples and a stratified train/test split.

Membership is decided by a seeded 64-bit hash of ``point_id`` (and a purpose
string, so that the sample and the split draw independently). The hash does
not depend on partitioning, so the same seed gives the same rows on any
cluster, and sizes are exact, unlike ``sample``/``randomSplit``.

Exact ranks are computed without a global sort: rows are spread over
``buckets`` hash-prefix buckets, bucket sizes are aggregated (a table of at
most ``classes x buckets`` rows), cumulative offsets come from a window over
that small table, and only the rows within a bucket are sorted, in parallel.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from heatgrid.schema import LABEL
from heatgrid.session import stored

DEFAULT_BUCKETS = 4096
TOP_N_LIMIT = 100_000  # below this, a bounded top-n is cheaper than ranking


def draw_key(purpose: str, seed: int, key: str = "point_id"):
    """Seeded order key: non-negative 63-bit hash of (purpose, seed, key)."""
    return F.xxhash64(F.lit(purpose), F.lit(int(seed)), F.col(key)).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))


def head_points(points: DataFrame, n: int = 200, order=("loaded_at", "point_id")) -> DataFrame:
    """The first ``n`` rows in stored (arrival) order; a bounded top-n, not a sort of the table."""
    return points.orderBy(*order).limit(int(n))


def _ranked(df: DataFrame, order_key, group: list[str], buckets: int) -> DataFrame:
    """Add ``_rank``: the 0-based position of each row within its group by (order_key, point_id)."""
    shift = 63 - int(math.log2(buckets))
    keyed = df.withColumn("_k", order_key).withColumn("_b", F.shiftrightunsigned(F.col("_k"), shift))
    return _ranked_in_buckets(keyed, ["_k", "point_id"], group)


def _ranked_in_buckets(keyed: DataFrame, order: list[str], group: list[str]) -> DataFrame:
    """Add ``_rank`` by ``order``, given buckets ``_b`` whose numbers follow that order."""
    sizes = keyed.groupBy(*group, "_b").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    inner = Window.partitionBy(*group, "_b").orderBy(*order)
    return (
        keyed.join(offsets, [*group, "_b"])
        .withColumn("_rank", F.col("_off") + F.row_number().over(inner) - 1)
        .drop("_off", "_b")
    )


def sample_points(points: DataFrame, n: int = 3000, seed: int = 42, label: str | None = LABEL,
                  buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Exactly ``min(n, N)`` rows without replacement, chosen by the seeded hash.

    With ``label`` set, rows with a null label are left out first. The result
    keeps the input columns unchanged.
    """
    src = points.where(F.col(label).isNotNull()) if label else points
    cols = src.columns
    key = draw_key("sample", seed)
    if n <= TOP_N_LIMIT:
        return src.withColumn("_k", key).orderBy("_k", "point_id").limit(int(n)).select(*cols)
    one = F.lit(0)
    ranked = _ranked(src.withColumn("_g", one), key, ["_g"], buckets)
    return ranked.where(F.col("_rank") < n).select(*cols)


def split_quotas(class_counts: DataFrame, label: str, test_fraction: float = 0.25) -> DataFrame:
    """Training rows per class for a stratified split, as ``quota`` beside ``label`` and ``count``.

    The test set has ``ceil(test_fraction * n)`` rows. Each class first gets
    ``floor(n_train * n_c / n)`` training rows; the remaining training rows go
    to the classes with the largest remainders, ties to the alphabetically
    first label.
    """
    n = class_counts.agg(F.sum("count")).first()[0] or 0
    n_train = n - math.ceil(test_fraction * n)
    share = F.col("count") * F.lit(n_train)
    # The windows run over one row per class.
    whole = Window.partitionBy(F.lit(0))
    turn = F.row_number().over(whole.orderBy(F.desc("_over"), label))
    left = F.lit(n_train) - F.sum("_base").over(whole)
    return (
        class_counts.withColumn("_base", F.floor(share / F.lit(max(n, 1)))).withColumn("_over", share % F.lit(max(n, 1)))
        .withColumn("quota", F.col("_base") + (turn <= left).cast("long")).drop("_base", "_over")
    )


def _checked_quotas(src: DataFrame, label: str, test_fraction: float) -> DataFrame:
    """Training rows per class as ``_grp, _quota``; a class that cannot be split is an error."""
    counts = src.groupBy(label).count()
    small = sorted(r[0] for r in counts.where("count < 2").limit(10).collect())
    if small:
        raise ValueError(f"Classes with fewer than two rows cannot be split, among them: {small}")
    quotas = split_quotas(counts, label, test_fraction).select(F.col(label).alias("_grp"), F.col("quota").alias("_quota"))
    if quotas.isEmpty():
        raise ValueError("No labelled rows to split.")
    return quotas


def _with_split(ranked: DataFrame, quotas: DataFrame) -> DataFrame:
    part = F.when(F.col("_rank") < F.col("_quota"), F.lit("train")).otherwise(F.lit("test"))
    return ranked.join(quotas, "_grp").withColumn("split", part).drop("_grp", "_rank", "_quota")


def stratified_split(points: DataFrame, seed: int = 42, test_fraction: float = 0.25,
                     label: str = LABEL, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``split`` ('train' or 'test') to every labelled row, keeping each class's share.

    A class with fewer than two rows is an error, and so is a table without
    labelled rows. There may be any number of classes.
    """
    src = points.where(F.col(label).isNotNull())
    quotas = _checked_quotas(src, label, test_fraction)
    ranked = _ranked(src.withColumn("_grp", F.col(label)), draw_key("split", seed), ["_grp"], buckets)
    return _with_split(ranked.drop("_k"), quotas)


def chronological_split(points: DataFrame, test_fraction: float = 0.25, label: str = LABEL,
                        order=("loaded_at", "point_id")) -> DataFrame:
    """Like :func:`stratified_split`, but the test rows of a class are its last ones by ``order``.

    Rows are ranked within range partitions. The order is unique, so that many
    readings loaded at one moment still spread over several partitions.
    """
    src = points.where(F.col(label).isNotNull())
    quotas = _checked_quotas(src, label, test_fraction)
    parts = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = src.withColumn("_grp", F.col(label)).repartitionByRange(parts, "_grp", *order)
    # Stored, as sizes and ranks must see the same ranges.
    ranges = stored(ranges.withColumn("_b", F.spark_partition_id()), "time-ranges")
    return _with_split(_ranked_in_buckets(ranges, list(order), ["_grp"]), quotas)

"""Summaries of any period from stored daily sketches.

Each day's values are reduced once to one small row per station, class and feature:
count, moments, extremes and a quantile sketch. These rows merge, so the summary of
a month, a season or one station needs no reading of the points themselves, and a new
day only adds its own rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatgrid.schema import LABEL

# The quantile sketch's size; its rank error is about 0.4% of the number of values.
SKETCH_SIZE = 800
QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}


def daily_sketches(table: DataFrame, columns: list[str], label: str = LABEL, station: str = "station",
                   at: str = "surveyed_at", size: int = SKETCH_SIZE) -> DataFrame:
    """One row per (day, station, class, feature) with a value: ``n``, ``mean``, ``m2``, ``min``, ``max``, ``sketch``.

    Days are those of ``at`` in the session's time zone. ``m2`` is the sum of squared
    deviations from the mean. Null and NaN values and rows without a label are left out;
    rows without a time have a null day, which no period holds.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns])
    values = table.where(F.col(label).isNotNull()).select(
        F.to_date(at).alias("day"), F.col(station).alias("station"), F.col(label).alias(label), F.inline(pairs))
    v = F.col("value")
    return values.where(v.isNotNull() & ~F.isnan(v)).groupBy("day", "station", label, "feature").agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), (F.var_pop(v) * F.count(v)).alias("m2"),
        F.min(v).alias("min"), F.max(v).alias("max"), F.kll_sketch_agg_double(v, size).alias("sketch"))


def store_days(sketches: DataFrame, path: str) -> None:
    """Add sketches to the folders of their days. Readings that arrive late can be added in a later run."""
    sketches.write.mode("append").partitionBy("day").parquet(path)


def period_summary(sketches: DataFrame, by: list[str], first: date | None = None, last: date | None = None,
                   size: int = SKETCH_SIZE) -> DataFrame:
    """Summary of the days ``first`` to ``last`` per group of ``by``: columns of the sketches, or of their day.

    Count, mean, sample deviation (null for one value) and extremes are exact. The
    quartiles are values that occurred, whose rank is off by about 0.4% of the count at
    most; groups of up to ``size`` values have exact ranks.
    """
    day = F.col("day")
    rows = sketches.where(day.isNotNull())
    if first:
        rows = rows.where(day >= F.lit(first))
    if last:
        rows = rows.where(day <= F.lit(last))
    n, mean = F.sum("n"), F.sum(F.col("n") * F.col("mean")) / F.sum("n")
    merged = rows.groupBy(*by).agg(
        n.alias("count"), mean.alias("mean"), F.sum("m2").alias("_within"),
        F.sum(F.col("n") * F.col("mean") * F.col("mean")).alias("_squares"),
        F.min("min").alias("min"), F.max("max").alias("max"), F.kll_merge_agg_double("sketch", size).alias("_sketch"))
    # Deviations of the days' means from the whole mean add to the deviations within days.
    spread = F.col("_within") + F.greatest(F.lit(0.0), F.col("_squares") - F.col("count") * F.col("mean") * F.col("mean"))
    return merged.select(
        *by, "count", "mean", F.when(F.col("count") > 1, F.sqrt(spread / (F.col("count") - 1))).alias("std"), "min",
        *[F.kll_sketch_get_quantile_double("_sketch", F.lit(p)).alias(name) for name, p in QUARTILES.items()], "max")


def monthly_summary(sketches: DataFrame, label: str = LABEL) -> DataFrame:
    """:func:`period_summary` per month, class and feature."""
    months = sketches.withColumn("month", F.trunc("day", "month"))
    return period_summary(months, ["month", label, "feature"])

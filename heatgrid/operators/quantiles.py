"""Exact quantiles by narrowing value ranges, without sorting the values.

Spark's exact ``percentile`` merges every distinct value of a group into one
task's map, and ranking needs a sort and a shuffle of all values. Here the values
stay where they are and are only counted:

1. Every double has a 64-bit integer of the same order (:func:`ordered_bits`).
   A first pass counts the values of each group by the top 16 bits.
2. Running sums over these counts, at most 65,536 a group, tell which range of
   values holds each wanted order statistic, and how many values lie before it.
3. Further passes count only values in those ranges, by 16 more bits each. A range
   that holds one distinct value is settled, so whole numbers mostly take two
   passes; four are enough for any doubles.

Counting combines on the map side, so a value repeated a billion times, or a group
with a third of all rows, costs one row per task.

Quantiles interpolate linearly between order statistics at position
``p * (n - 1)``, as ``percentile`` does: on 1, 2, 3, 4 the first quartile is
1.75 and the median 2.5.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from heatgrid.session import stored

STEP_BITS = 16
_SMALLEST_NORMAL = 2.0 ** -1022


def ordered_bits(value: Column) -> Column:
    """A long that orders as the double does: its bits without the sign, negated for negative values.

    Both zeros give 0; NaN comes after infinity, as in Spark's own order.
    """
    size = F.abs(value)
    # The logarithm may be off by one next to a power of two; powers of two themselves are exact.
    rough = F.floor(F.log2(size))
    exponent = (rough + F.when(size >= F.pow(F.lit(2.0), rough + 1), 1).when(size < F.pow(F.lit(2.0), rough), -1)
                .otherwise(0))
    fraction = (size / F.pow(F.lit(2.0), exponent) - 1) * float(1 << 52)
    bits = (F.when(F.isnan(value), F.lit((2047 << 52) + 1))
            .when(size == float("inf"), F.lit(2047 << 52))
            .when(size < _SMALLEST_NORMAL, (size / F.lit(2.0 ** -1074)).cast("long"))
            .otherwise((exponent + 1023) * F.lit(1 << 52) + fraction.cast("long")))
    return F.when(value < 0, -bits).otherwise(bits)


def exact_quantiles(df: DataFrame, value: str, probs: list[float], groups: list[str] | None = None,
                    names: list[str] | None = None) -> DataFrame:
    """Exact interpolated quantiles of ``value`` per group: one row per group with a non-null value.

    Columns: the group columns, then one double column per probability, named by
    ``names`` (default ``q0``, ``q1``, ...). Nulls are ignored; a group whose
    values are all null has no row. ``df`` is read up to four times, so it should
    be cheap to read, such as a stored table.
    """
    groups = list(groups or [])
    names = list(names or [f"q{i}" for i in range(len(probs))])
    keys = [f"_g{i}" for i in range(len(groups))]
    v = F.col(value).cast("double")
    values = df.where(v.isNotNull()).select(
        *[F.col(g).alias(k) for g, k in zip(groups, keys)], v.alias("_v"), ordered_bits(v).alias("_bits"))

    def same(left: DataFrame, right: DataFrame, *columns: str) -> Column:
        """Equal in the given columns, nulls included; true without columns."""
        found = F.lit(True)
        for c in columns:
            found &= left[c].eqNullSafe(right[f"{c}_r"])
        return found

    def renamed(table: DataFrame) -> DataFrame:
        return table.select([F.col(c).alias(f"{c}_r") for c in table.columns])

    def counted(rows: DataFrame, shift: int) -> DataFrame:
        """Counts and extremes by range, with the number of values before it in the range it is part of."""
        ranges = rows.groupBy(*keys, F.shiftright("_bits", shift).alias("_range")).agg(
            F.count(F.lit(1)).alias("_c"), F.min("_v").alias("_low"), F.max("_v").alias("_high"))
        ranges = ranges.withColumn("_outer", F.shiftright("_range", STEP_BITS) if shift < 64 - STEP_BITS else F.lit(0))
        whole = Window.partitionBy(*keys, "_outer")
        return ranges.withColumns({
            "_before": F.coalesce(F.sum("_c").over(
                whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
            "_n": F.sum("_c").over(whole),
        })

    # One row per group and wanted rank: ``_rank`` in the group, ``_left`` in the range found so far.
    shift = 64 - STEP_BITS
    first = counted(values, shift)
    places = [F.lit(float(p)) * (F.col("_n") - 1) for p in probs]
    wanted = F.array_distinct(F.array(*[f(x) for x in places for f in (F.floor, F.ceil)]))
    inside = F.filter(wanted, lambda r: (r >= F.col("_before")) & (r < F.col("_before") + F.col("_c")))
    ranks = stored(first.withColumn("_rank", F.explode(inside)).select(
        *keys, "_n", "_rank", (F.col("_rank") - F.col("_before")).alias("_left"), "_range", "_low", "_high"), "quantile-ranks")
    settled = F.col("_low") == F.col("_high")
    found = ranks.where(settled)
    while shift and not (ranks := ranks.where(~settled)).isEmpty():
        outer = renamed(ranks.select(*keys, "_range").distinct())
        held = values.withColumn("_range", F.shiftright("_bits", shift))
        held = held.join(outer, same(held, outer, *keys, "_range"), "left_semi")
        shift -= STEP_BITS
        inner = counted(held, shift).drop("_n")
        asked = renamed(ranks.withColumnRenamed("_range", "_outer").drop("_low", "_high"))
        hit = (F.col("_left_r") >= F.col("_before")) & (F.col("_left_r") < F.col("_before") + F.col("_c"))
        ranks = stored(inner.join(asked, same(inner, asked, *keys, "_outer") & hit).select(
            *keys, F.col("_n_r").alias("_n"), F.col("_rank_r").alias("_rank"),
            (F.col("_left_r") - F.col("_before")).alias("_left"), "_range", "_low", "_high"), "quantile-ranks")
        found = found.unionByName(ranks.where(settled))

    picked = []
    for p, name in zip(probs, names):
        place = F.lit(float(p)) * (F.col("_n") - 1)
        low, high = F.floor(place), F.ceil(place)
        at = [F.max(F.when(F.col("_rank") == rank, F.col("_low"))) for rank in (low, high)]
        share = F.max(place - low)
        picked.append(F.when(share == 0, at[0]).otherwise((1 - share) * at[0] + share * at[1]).alias(name))
    return found.groupBy(*[F.col(k).alias(g) for g, k in zip(groups, keys)]).agg(*picked)

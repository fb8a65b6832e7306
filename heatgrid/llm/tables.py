"""Helpers the corpus operators share: stored tables, exact ranks, runs of equal keys."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heatgrid.session import ensure_checkpoint_dir

# A word is a run of anything but the six ASCII blanks.
BLANKS = r"\x20\x09-\x0D"
WORD = rf"[^{BLANKS}]+"
RANK_ROWS = 200_000


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The named Parquet table of a folder."""
    ensure_checkpoint_dir(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def ranked(df: DataFrame, group: str | None, position: str, ties: Sequence[str], rows: int,
           name: str = "rank") -> DataFrame:
    """Exact 0-based rank of each row within its group as ``name``, and the group's size as ``<name>_of``.

    ``position`` is a column of doubles spread evenly over [0, 1). The unit
    interval is cut into cells of about ``RANK_ROWS`` rows; a row's rank is the
    number of rows in earlier cells of its group plus its row number within its
    cell, so a group with a third of all rows still spreads over many tasks.
    ``rows`` is the number of rows of ``df``. Ties of position are ordered by
    ``ties``. ``df`` is read twice, so it should be a stored table. Without a
    group, all rows are ranked together; rows with a null group form one.
    """
    cells = max(1, math.ceil(rows / RANK_ROWS)) * 8
    df = df.withColumns({
        "_group": group_key(group) if group else F.lit(""),
        "_cell": F.least(F.floor(F.col(position) * cells), F.lit(cells - 1)).cast("int"),
    })
    whole = Window.partitionBy("_group")
    before = whole.orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = df.groupBy("_group", "_cell").agg(F.count("*").alias("_n")).select(
        "_group", "_cell", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"),
        F.sum("_n").over(whole).alias(f"{name}_of"))
    row = F.row_number().over(Window.partitionBy("_group", "_cell").orderBy(position, *ties))
    return df.withColumn("_row", row).join(starts, ["_group", "_cell"]).withColumn(
        name, F.col("_start") + F.col("_row") - 1).drop("_group", "_cell", "_row", "_start")


def group_key(column: str) -> Column:
    """The column as a string that is never null, so that rows with a null join each other."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit(""))


def unit_hash(*columns: Column | str) -> Column:
    """A reproducible pseudo-random double in [0, 1) from the given columns."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(1 << 53))


def runs(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Split batches sorted by ``key`` into one frame per value, also across batch borders."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        values = batch[key].to_numpy()
        cuts = np.flatnonzero(values[1:] != values[:-1]) + 1
        starts, ends = [0, *cuts], [*cuts, len(batch)]
        if held and held[0][key].iat[0] != values[0]:
            yield pd.concat(held) if len(held) > 1 else held[0]
            held = []
        for start, end in zip(starts[:-1], ends[:-1]):
            part = batch.iloc[start:end]
            yield pd.concat([*held, part]) if held else part
            held = []
        held.append(batch.iloc[starts[-1]:])
    if held:
        yield pd.concat(held) if len(held) > 1 else held[0]

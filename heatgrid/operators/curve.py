"""Layers stored along a space-filling curve, so that a query of one district reads few row groups.

The curve numbers grid cells by interleaving the bits of their two indices (a
Z-order curve), which keeps most neighbours close. A layer is range-partitioned
and sorted by that number; Parquet then skips the files and pages whose smallest
and largest number lie outside the ranges a query asks for.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CURVE = "curve"
# Cells of one unit still fit: Web Mercator reaches 20,037,509 units from its origin.
INDEX_BITS = 26
MAX_RANGES = 64
MAX_CELLS = 4096


def curve_number(cx: Column, cy: Column) -> Column:
    """Place of a cell on the curve; cells beyond the world share the outermost places."""
    half = 1 << (INDEX_BITS - 1)
    x, y = (F.greatest(F.lit(0), F.least(c + half, F.lit(2 * half - 1))).cast("long") for c in (cx, cy))
    bit = lambda c, i, to: F.shiftleft(F.shiftright(c, i).bitwiseAND(F.lit(1)), to)
    return reduce(Column.__add__, [b for i in range(INDEX_BITS) for b in (bit(x, i, 2 * i), bit(y, i, 2 * i + 1))])


def write_along_curve(table: DataFrame, path: str) -> None:
    """Write a table with cells ``cx, cy`` in the order of the curve, adding their ``curve`` number."""
    table = table.withColumn(CURVE, curve_number(F.col("cx"), F.col("cy")))
    table.repartitionByRange(CURVE).sortWithinPartitions(CURVE).write.mode("overwrite").parquet(path)


def curve_ranges(cells: DataFrame) -> list[tuple[int, int]]:
    """At most ``MAX_RANGES`` inclusive ranges of the curve that cover all given cells.

    Cells are merged into larger squares until few enough are left for the
    driver to join neighbouring ones; the widest gaps stay open.
    """
    at = cells.select(curve_number(F.col("cx"), F.col("cy")).alias("at"))
    steps = range(0, 2 * INDEX_BITS, 4)
    counts = at.agg(*[F.approx_count_distinct(F.shiftright("at", s)).alias(str(s)) for s in steps]).first()
    step = next(s for s in steps if counts[str(s)] <= MAX_CELLS)
    squares = sorted(r[0] for r in at.select(F.shiftright("at", step)).distinct().collect())
    gaps = sorted(range(1, len(squares)), key=lambda i: squares[i - 1] - squares[i])[:MAX_RANGES - 1]
    cuts = [0, *sorted(i for i in gaps if squares[i] - squares[i - 1] > 1), len(squares)]
    return [(squares[a] << step, (squares[b - 1] + 1 << step) - 1) for a, b in zip(cuts, cuts[1:]) if a < b]


def near_cells(table: DataFrame, cells: DataFrame) -> DataFrame:
    """The rows of a table stored along the curve that lie in the ranges of the given cells, and maybe some others."""
    inside = [F.col(CURVE).between(a, b) for a, b in curve_ranges(cells)]
    return table.where(reduce(Column.__or__, inside, F.lit(False)))

"""Grid equi-join for spatial predicates, with salting of hot cells.

A join on a geometric predicate alone would be a nested loop. Instead both
layers are keyed by square grid cells ``(cx, cy) = floor((x, y) / cell_size)``
and joined on equal cells, then an exact test filters the candidates. The
caller arranges that exactly one side carries a single cell per row, so each
candidate pair is produced once and needs no deduplication.

Dense districts, repeated readings at one spot or a group of copied shapes can
put a large share of all rows into one cell. Per cell we count rows on both
sides; a cell with more than ``rows_per_task`` rows on either side, or with
very many candidate pairs, is split. By rows, a side is split into ``ceil(n / rows_per_task)`` salt buckets on that side, and the other side
is replicated over those buckets. The table of hot cells has at most
``(rows_left + rows_right) / rows_per_task`` rows, so its size is bounded by
construction; it is broadcast only after counting it, and joined by shuffle
otherwise.

The same small aggregate also estimates the join's work, the number of
candidate pairs ``sum(n_shape * n_probe)`` over cells. The exact tests after
the join cost CPU per pair, not per shuffled byte, so both sides are
repartitioned on the join key into ``ceil(pairs / pairs_per_task)``
partitions (at least twice the default parallelism) instead of leaving the
count to byte-based coalescing, which would put a whole small-but-busy join
into a couple of tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatgrid.session import stored

CELL_COLS = ["cx", "cy"]
SALT_COLS = ["salt_shape", "salt_probe"]
JOIN_COLS = CELL_COLS + SALT_COLS
# A cell is split when its pairs would keep one task busy for more than so many tasks' share.
HOT_CELL_TASKS = 4


@dataclass(frozen=True)
class GridSpec:
    """Cell size and skew settings of a grid join."""

    cell_size: float
    rows_per_task: int = 200_000
    max_broadcast_cells: int = 1_000_000
    pairs_per_task: int = 500_000
    max_partitions: int = 200_000


def default_grid(max_radius: float, rows_per_task: int = 200_000) -> GridSpec:
    """Cells as wide as the largest radius.

    A buffer's box then covers at most 3x3 cells, and the candidate area per
    point is 2.25 times the box instead of 4 times with cells twice as wide;
    measured on the test tables this halves the join time.
    """
    return GridSpec(cell_size=float(max_radius), rows_per_task=rows_per_task)


def cell_of(v: Column, size: float) -> Column:
    return F.floor(v / F.lit(float(size))).cast("long")


def cells_of_box(xmin: Column, ymin: Column, xmax: Column, ymax: Column, size: float) -> Column:
    """All cells a box touches, as ``array<struct<cx, cy>>``."""
    return F.flatten(
        F.transform(
            F.sequence(cell_of(xmin, size), cell_of(xmax, size)),
            lambda cx: F.transform(
                F.sequence(cell_of(ymin, size), cell_of(ymax, size)),
                lambda cy: F.struct(cx.alias("cx"), cy.alias("cy")),
            ),
        )
    )


def _in_occupied_cells(shapes: DataFrame, probes: DataFrame, spec: GridSpec) -> DataFrame:
    """Shapes in cells that hold a probe, filtered before any shuffle while the list of cells is short."""
    cells = probes.select(*CELL_COLS).distinct()
    if cells.count() > spec.max_broadcast_cells:
        return shapes
    return shapes.join(F.broadcast(cells), CELL_COLS, "left_semi")


def salt_hot_cells(
    shapes: DataFrame,
    probes: DataFrame,
    shape_key: list[str],
    probe_key: list[str],
    spec: GridSpec,
) -> tuple[DataFrame, DataFrame]:
    """Add ``salt_shape`` and ``salt_probe`` columns so that ``JOIN_COLS`` is a balanced join key.

    Both inputs must carry ``cx`` and ``cy``. Rows of a cold cell get salts
    (0, 0). In a hot cell each shape row is hashed into one of ``s_shape``
    buckets and replicated over the ``s_probe`` probe buckets, and vice versa,
    so every (shape, probe) pair of the cell still meets in exactly one task.
    """
    shapes = _in_occupied_cells(shapes, probes, spec)
    per_task = F.lit(int(spec.rows_per_task))
    shape_load = shapes.groupBy(*CELL_COLS).agg(F.count(F.lit(1)).alias("n_shape"))
    probe_load = probes.groupBy(*CELL_COLS).agg(F.count(F.lit(1)).alias("n_probe"))
    # One row per cell; read twice below.
    loads = stored(shape_load.join(probe_load, CELL_COLS, "inner"), "cell-loads")
    # Tasks that the cell's pairs are worth, dealt to both sides in proportion to their rows.
    tasks = F.ceil(F.col("n_shape") * F.col("n_probe") / F.lit(HOT_CELL_TASKS * spec.pairs_per_task))
    is_hot = (F.col("n_shape") > per_task) | (F.col("n_probe") > per_task) | (tasks > 1)
    by_pairs = F.least(F.ceil(F.sqrt(tasks * F.col("n_shape") / F.col("n_probe"))), tasks, F.col("n_shape"))
    hot = loads.where(is_hot).withColumn(
        "s_shape", F.greatest(F.ceil(F.col("n_shape") / per_task), by_pairs).cast("int")
    ).select(
        *CELL_COLS, "s_shape",
        F.greatest(F.ceil(F.col("n_probe") / per_task), F.ceil(tasks / F.col("s_shape"))).cast("int").alias("s_probe"),
    )
    summary = loads.agg(
        F.sum(F.col("n_shape") * F.col("n_probe")).alias("pairs"),
        F.count(F.when(is_hot, 1)).alias("n_hot"),
    ).first()
    pairs = int(summary["pairs"] or 0)
    n_hot = int(summary["n_hot"] or 0)
    spark = shapes.sparkSession
    floor_parts = 2 * spark.sparkContext.defaultParallelism
    parts = min(spec.max_partitions, max(floor_parts, -(-pairs // spec.pairs_per_task)))
    if n_hot == 0:
        zero = F.lit(0).cast("int")
        # Dealt by cell alone: later groupings and the join can then reuse this shuffle.
        salts = {"salt_shape": zero, "salt_probe": zero}
        return (
            shapes.repartition(parts, *CELL_COLS).withColumns(salts),
            probes.repartition(parts, *CELL_COLS).withColumns(salts),
        )
    if n_hot <= spec.max_broadcast_cells:
        hot = F.broadcast(hot)

    def salted(df: DataFrame, own_key: list[str], own: str, other: str) -> DataFrame:
        own_n = F.coalesce(F.col(f"s_{own}"), F.lit(1))
        other_n = F.coalesce(F.col(f"s_{other}"), F.lit(1))
        return (
            df.join(hot, CELL_COLS, "left")
            .withColumn(f"salt_{own}", F.pmod(F.xxhash64(*own_key), own_n).cast("int"))
            .withColumn(f"salt_{other}", F.explode(F.sequence(F.lit(0), other_n - 1)))
            .drop("s_shape", "s_probe")
        )

    return (
        salted(shapes, shape_key, "shape", "probe").repartition(parts, *JOIN_COLS),
        salted(probes, probe_key, "probe", "shape").repartition(parts, *JOIN_COLS),
    )

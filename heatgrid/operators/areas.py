"""Which named areas hold a position.

Outlines are tested in degrees, with straight edges between their vertices. An
area is cut by grid cells: each cell it may cover gets only the edges that a
ray from the cell toward larger longitudes can meet. A position then tests the
edges of its own cell's row, not the whole outline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatgrid.functions import geometry as G
from heatgrid.operators.grid import JOIN_COLS, GridSpec, cell_of, cells_of_box, salt_hot_cells


def _area_cells(areas: DataFrame, name: str, size: float) -> DataFrame:
    """One row per area and cell of its box: ``name``, the cell and the edges that matter there."""
    vertices = F.filter(G.flat_vertices(F.col("geometry"), 3), lambda v: G.is_finite(v["x"]) & G.is_finite(v["y"]))
    xs, ys = F.transform("_v", lambda v: v["x"]), F.transform("_v", lambda v: v["y"])
    boxes = areas.select(name, "geometry", vertices.alias("_v")).where(F.size("_v") > 0)
    cells = cells_of_box(F.array_min(xs), F.array_min(ys), F.array_max(xs), F.array_max(ys), size)
    boxes = boxes.withColumn("_c", F.explode(cells))

    def in_reach(e: Column) -> Column:
        a, b = e["a"], e["b"]
        return ((cell_of(F.least(a["y"], b["y"]), size) <= F.col("_c.cy"))
                & (cell_of(F.greatest(a["y"], b["y"]), size) >= F.col("_c.cy"))
                & (cell_of(F.greatest(a["x"], b["x"]), size) >= F.col("_c.cx")))

    parts = F.transform("geometry", lambda part: F.transform(part, lambda ring: F.filter(G.ring_edges(ring), in_reach)))
    return boxes.select(name, "_c.*", parts.alias("edges"))


def within_areas(spots: DataFrame, areas: DataFrame, name: str, cell_size: float = 0.002,
                 spec: GridSpec | None = None) -> DataFrame:
    """Every row of ``spots`` once for each distinct ``name`` with an area that holds it.

    ``spots`` are distinct rows with finite Longitude and Latitude. A position
    on a border is inside, also on the border of a hole. Both may also be in
    another plane system, with a ``cell_size`` in its units.
    """
    spec = spec or GridSpec(cell_size=cell_size)
    x, y = F.col("Longitude"), F.col("Latitude")
    probes = spots.withColumns({"cx": cell_of(x, spec.cell_size), "cy": cell_of(y, spec.cell_size)})
    shapes, probes = salt_hot_cells(_area_cells(areas, name, spec.cell_size), probes, [name, "edges"],
                                    ["Longitude", "Latitude"], spec)
    held = shapes.join(probes, JOIN_COLS).where(G.edges_hold(F.col("edges"), x, y))
    return held.select(*spots.columns, name).distinct()

"""Footprints and roads turned into projected vertices, boxes and segments, many shapes at once.

Tasks get the geometry of a batch of rows as arrays of numbers. A shape with a
null part has no vertices and must be left out before.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from heatgrid.functions import geometry as G
from heatgrid.operators.cell_tree import SURELY_INSIDE
from heatgrid.schema import CRS_LONLAT

# Pairs of a position and a footprint that are looked at together.
BLOCK = 50_000
OUTLINE = "bldg_area_m2 double, xmin double, xmax double, ymin double, ymax double, x0 double, y0 double"
SEGMENTS = "seg int, road_len_m double, ax double, ay double, bx double, by double, cx long, cy long"


def spread(first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers ``first[i]``, ``first[i] + 1``, ... for each i, ``size[i]`` of them, behind the i of each."""
    row = np.repeat(np.arange(len(size)), size)
    return row, np.arange(len(row)) + np.repeat(first - (np.cumsum(size) - size), size)


def _numbers(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False).astype(np.float64)


def _placed(vertices: pa.Array, crs: str) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Projected x and y of all vertices, and which of each are missing."""
    columns = vertices.flatten()
    missing = [pc.is_null(c).to_numpy(zero_copy_only=False) for c in columns]
    x, y = map(_numbers, columns)
    if crs == CRS_LONLAT:
        with np.errstate(all="ignore"):
            x = G.EARTH_RADIUS_WEB_MERCATOR * np.radians(x)
            slope = np.tan(math.pi / 4 + np.radians(y) / 2)
            y = G.EARTH_RADIUS_WEB_MERCATOR * np.log(slope)
        # The poles and what lies beyond have no place in the plane.
        missing[1] = missing[1] | (slope <= 0)
    return [x, y], missing


def _others(batch: pa.RecordBatch) -> tuple[list[pa.Array], list[str]]:
    names = [n for n in batch.schema.names if n != "geometry"]
    return [batch.column(n) for n in names], names


def _with(df: DataFrame, added: str) -> T.StructType:
    return T.StructType([f for f in df.schema if f.name != "geometry"] + T.StructType.fromDDL(added).fields)


def _ring_areas(x: np.ndarray, y: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Area of each ring, relative to its first vertex; ``size`` are the rings' numbers of vertices."""
    begins = np.cumsum(size) - size
    ring = np.repeat(np.arange(len(size)), size)
    after = np.arange(1, len(x) + 1)
    after[(begins + size - 1)[size > 0]] = begins[size > 0]
    with np.errstate(all="ignore"):
        x, y = x - x[begins[ring]], y - y[begins[ring]]
        area = np.abs(np.bincount(ring, x * y[after] - x[after] * y, len(size))) / 2
    return np.where(size >= 3, area, 0.0)


def with_outlines(footprints: DataFrame, crs: str, packed: bool = False) -> DataFrame:
    """Footprints with ``OUTLINE`` (area, box and first vertex) and ``verts``, in the plane, in place of ``geometry``.

    ``verts`` is an array of all vertices; ``packed``, the bytes of their numbers, which are faster to move and compare.
    """
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            shapes = batch.column("geometry")
            parts = shapes.flatten()
            rings = parts.flatten()
            size = pc.list_value_length(rings).to_numpy(zero_copy_only=False).astype(np.int64)
            of_part = pc.list_parent_indices(parts).to_numpy()
            of_shape = pc.list_parent_indices(shapes).to_numpy()
            row = np.repeat(of_shape[of_part], size)
            places, missing = _placed(rings.flatten(), crs)
            # The first ring of a part is its outline, the others are holes.
            sign = np.where(np.diff(of_part, prepend=-1) > 0, 1.0, -1.0)
            by_part = np.bincount(of_part, sign * _ring_areas(*places, size), len(parts))
            area = np.bincount(of_shape, by_part, len(batch))
            area[row[missing[0] | missing[1]]] = 0.0
            begins = np.flatnonzero(np.diff(row, prepend=-1))
            box = [pa.array(f.reduceat(np.where(m, none, v), begins)) for v, m in zip(places, missing)
                   for f, none in ((np.minimum, np.inf), (np.maximum, -np.inf))]
            vertices = [pa.array(v, mask=m) for v, m in zip(places, missing)]
            ends = np.append(begins, len(row)).astype(np.int32)
            if packed:
                data = np.column_stack([np.where(m, np.nan, v) for v, m in zip(places, missing)])
                outlines = pa.Array.from_buffers(pa.binary(), len(batch), [None, pa.py_buffer(ends * 16), pa.py_buffer(data)])
            else:
                outlines = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(vertices, ["x", "y"]))
            others, names = _others(batch)
            first = [v.take(pa.array(begins)) for v in vertices]
            yield pa.RecordBatch.from_arrays([*others, outlines, pa.array(area), *box, *first], [
                *names, "verts", "bldg_area_m2", "xmin", "xmax", "ymin", "ymax", "x0", "y0"])

    verts = "verts binary, " if packed else "verts array<struct<x: double, y: double>>, "
    return footprints.mapInArrow(place, _with(footprints, verts + OUTLINE))


def _reach(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Smallest radius of a 64-gon around the origin that covers (x, y)."""
    half = math.pi / G.BUFFER_SIDES
    return np.hypot(x, y) * np.cos(np.mod(np.arctan2(y, x), 2 * half) - half) / math.cos(half)


def _farthest(distance: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The largest distance of each footprint, ``size`` numbers each; missing vertices don't count."""
    return np.fmax.reduceat(distance, np.cumsum(size) - size) if len(size) else np.zeros(0)


def _held(x: np.ndarray, y: np.ndarray, first: np.ndarray, size: np.ndarray, px: np.ndarray, py: np.ndarray,
          radius: float) -> np.ndarray:
    """Whether the 64-gon around (px, py) holds all ``size`` vertices from number ``first`` on."""
    pair, vertex = spread(first, size)
    far = np.sqrt(_farthest((x[vertex] - px[pair]) ** 2 + (y[vertex] - py[pair]) ** 2, size))
    held = far <= radius * SURELY_INSIDE
    # Only between the 64-gon and the circle around it the exact outline matters.
    close = np.flatnonzero(~held & (far <= radius * (1 + 1e-9)))
    pair, vertex = spread(first[close], size[close])
    held[close] = _farthest(_reach(x[vertex] - px[close][pair], y[vertex] - py[close][pair]), size[close]) <= radius
    return held


def sums_within(pairs: DataFrame, radii: list[int]) -> DataFrame:
    """``lx, ly`` with ``bldg_count_{r}m`` and ``bldg_area_m2_{r}m``, to be added up per position.

    ``pairs`` are packed footprints (see :func:`with_outlines`) of ``mult`` copies with
    an array of ``places`` (lx, ly). A footprint counts when all its vertices lie inside the buffer.
    """
    names = [c for r in radii for c in (f"bldg_count_{r}m", f"bldg_area_m2_{r}m")]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            xmin, xmax, ymin, ymax, area, copies = (
                _numbers(batch.column(c)) for c in ("xmin", "xmax", "ymin", "ymax", "bldg_area_m2", "mult"))
            outlines, places = batch.column("verts"), batch.column("places")
            size = pc.binary_length(outlines).to_numpy().astype(np.int64) // 16
            start = np.frombuffer(outlines.buffers()[1], np.int32)[outlines.offset] if len(batch) else 0
            x, y = np.frombuffer(outlines.buffers()[2] or b"", np.float64, 2 * size.sum(), start).reshape(-1, 2).T
            first = np.cumsum(size) - size
            all_x, all_y = map(_numbers, places.flatten().flatten())
            ends = np.cumsum(pc.list_value_length(places).to_numpy().astype(np.int64))
            found = []
            # A few at a time, which stay in the processor's cache.
            cuts = np.flatnonzero(np.diff(ends // BLOCK, append=-1)) + 1
            for begin, stop in zip([0, *cuts[:-1]], cuts):
                low = ends[begin - 1] if begin else 0
                row = np.repeat(np.arange(begin, stop), np.diff(ends[begin:stop], prepend=low))
                px, py = all_x[low:ends[stop - 1]], all_y[low:ends[stop - 1]]
                west, east, south, north = px - xmin[row], xmax[row] - px, py - ymin[row], ymax[row] - py
                # No side of the box lies beyond the widest buffer.
                near = np.flatnonzero(np.maximum(np.maximum(west, east), np.maximum(south, north)) <= radii[-1])
                row, px, py, west, east, south, north = (v[near] for v in (row, px, py, west, east, south, north))
                far = np.maximum(np.abs(west), np.abs(east)) ** 2 + np.maximum(np.abs(south), np.abs(north)) ** 2
                close = np.maximum(np.maximum(-west, -east), 0) ** 2 + np.maximum(np.maximum(-south, -north), 0) ** 2
                sums = []
                for r in radii:
                    inside = far <= (r * SURELY_INSIDE) ** 2
                    edge = np.flatnonzero(~inside & (close <= r * r * (1 + 1e-9)))
                    inside[edge] = _held(x, y, first[row[edge]], size[row[edge]], px[edge], py[edge], r)
                    sums += [inside * copies[row], inside * copies[row] * area[row]]
                some = np.flatnonzero(sums[-2])
                found.append(np.column_stack([px[some], py[some], *[v[some] for v in sums]]))
            found = np.concatenate([np.zeros((0, 2 + len(names))), *found])
            place, number = np.unique(found[:, 0] + 1j * found[:, 1], return_inverse=True)
            sums = [np.bincount(number, v, len(place)) for v in found[:, 2:].T]
            yield pa.RecordBatch.from_arrays(
                [pa.array(place.real), pa.array(place.imag),
                 *[pa.array(v.astype(np.int64) if c.startswith("bldg_count") else v) for c, v in zip(names, sums)]],
                ["lx", "ly", *names])

    types = [f"{c} {'long' if c.startswith('bldg_count') else 'double'}" for c in names]
    return pairs.mapInArrow(add, ", ".join(["lx double", "ly double", *types]))


def _cells_near(ends: np.ndarray, radius: float, size: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All cells within ``radius`` of each segment (ax, ay, bx, by), and maybe some others near it, behind its number.

    A long segment is cut into pieces no longer than a cell before covering,
    so a long diagonal does not claim its whole bounding box.
    """
    start, way = ends[:, :2], ends[:, 2:] - ends[:, :2]
    pieces = np.maximum(np.ceil(np.hypot(*way.T) / size), 1).astype(np.int64)
    segment, piece = spread(np.zeros(len(ends), dtype=np.int64), pieces)
    a, b = (start[segment] + ((piece + i) / pieces[segment])[:, None] * way[segment] for i in (0, 1))
    low = np.floor((np.minimum(a, b) - radius) / size).astype(np.int64)
    count = np.floor((np.maximum(a, b) + radius) / size).astype(np.int64) - low + 1
    of_piece, cell = spread(np.zeros(len(low), dtype=np.int64), count.prod(axis=1))
    cx, cy = low[of_piece, 0] + cell // count[of_piece, 1], low[of_piece, 1] + cell % count[of_piece, 1]
    segment = segment[of_piece]
    order = np.lexsort((cy, cx, segment))
    segment, cx, cy = segment[order], cx[order], cy[order]
    new = np.append(True, (np.diff(segment) != 0) | (np.diff(cx) != 0) | (np.diff(cy) != 0))[:len(order)]
    return segment[new], cx[new], cy[new]


def segments_in_cells(roads: DataFrame, crs: str, radius: float, size: float) -> DataFrame:
    """``SEGMENTS`` in place of ``geometry``: each finite segment of a road, once per cell within ``radius`` of it.

    A part with a single vertex is a segment without length.
    """
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = batch.column("geometry")
            parts = lines.flatten()
            of_part = pc.list_parent_indices(parts).to_numpy()
            row = pc.list_parent_indices(lines).to_numpy()[of_part]
            (x, y), missing = _placed(parts.flatten(), crs)
            x[missing[0]], y[missing[1]] = np.nan, np.nan
            single = np.bincount(of_part, minlength=len(parts))[of_part] == 1
            a = np.flatnonzero(np.append(np.diff(of_part) == 0, False)[:len(of_part)] | single)
            b = np.where(single[a], a, a + 1)
            row, broken = row[a], row[missing[0] | missing[1]]
            ends = np.column_stack([x[a], y[a], x[b], y[b]])
            with np.errstate(all="ignore"):
                length = np.bincount(row, np.hypot(ends[:, 2] - ends[:, 0], ends[:, 3] - ends[:, 1]), len(batch))
            length[broken] = 0.0
            number = np.arange(len(row)) - np.searchsorted(row, row)
            finite = np.isfinite(ends).all(axis=1)
            row, ends, number = row[finite], ends[finite], number[finite].astype(np.int32)
            segment, cx, cy = _cells_near(ends, radius, size)
            others, names = _others(batch)
            row = row[segment]
            yield pa.RecordBatch.from_arrays(
                [*[c.take(pa.array(row)) for c in others],
                 *map(pa.array, (number[segment], length[row], *ends[segment].T, cx, cy))],
                [*names, "seg", "road_len_m", "ax", "ay", "bx", "by", "cx", "cy"])

    return roads.mapInArrow(place, _with(roads, SEGMENTS))

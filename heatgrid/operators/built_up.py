"""How much of the ground around positions is built over.

The plane is cut into square tiles. In each tile near a position, the footprints are
merged into strips that don't overlap: pieces between two upright lines, bounded below
and above by straight edges. Ground under several footprints is then counted once, and
the built-up area of a buffer is the sum of its share of every strip.

Places are inside a part of a footprint when a way out crosses its first ring an odd
number of times, and no further ring an odd number of times. Footprints with a null or
non-finite vertex cover nothing.

Tasks work on the edges of many tiles at once, as arrays of numbers; between tasks,
the edges of a footprint or tile travel as the bytes of such an array.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heatgrid.functions import geometry as G
from heatgrid.operators.features import join_positions
from heatgrid.operators.grid import JOIN_COLS, GridSpec, cell_of, cells_of_box, salt_hot_cells
from heatgrid.operators.shape_arrays import spread
from heatgrid.operators.spatial import LOC, point_locations
from heatgrid.schema import CRS_LONLAT, DEFAULT_RADII, layer_crs
from heatgrid.session import stored

TILE = 100.0
# Distinct footprints of a tile that are merged at a time.
MERGED_SHAPES = 500
NUMBERS = T.ArrayType(T.DoubleType())
# An edge is the number of its part and ring, and its ends from left to right.
EDGE = 6
# Tiles that are merged together, and pairs of edges that are looked at together.
MERGED_TILES = 100
BLOCK = 100_000
# Edges of strips that are measured together.
CACHED = 20_000


def _blocks(sizes: np.ndarray, limit: int = BLOCK) -> Iterator[tuple[int, int]]:
    """Ranges of neighbours whose sizes add up to about ``limit`` at most."""
    ends = np.flatnonzero(np.diff(np.cumsum(sizes) // limit, append=-1)) + 1
    yield from zip([0, *ends[:-1].tolist()], ends.tolist())


def _crossings(tile: np.ndarray, left: np.ndarray, right: np.ndarray, edges: np.ndarray, slope: np.ndarray,
               key: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tile and x of the places where edges cross; they are sorted by ``key``, that of their left end."""
    low, high = np.minimum(edges[:, 3], edges[:, 5]), np.maximum(edges[:, 3], edges[:, 5])
    after = np.arange(1, len(key) + 1)
    count = np.maximum(np.searchsorted(key, end, "left") - after, 0)
    tiles, places = [], []
    for begin, stop in _blocks(count):
        i, j = spread(after[begin:stop], count[begin:stop])
        i += begin
        meet = (low[i] <= high[j]) & (low[j] <= high[i])
        i, j = i[meet], j[meet]
        with np.errstate(divide="ignore", invalid="ignore"):
            x = left[j] + (edges[j, 3] + slope[j] * (left[j] - edges[j, 2]) - edges[i, 3] - slope[i] * (
                left[j] - edges[i, 2])) / (slope[i] - slope[j])
        within = (x > left[j]) & (x < np.minimum(right[i], right[j]))
        tiles.append(tile[i[within]])
        places.append(x[within])
    return np.concatenate([tile[:0], *tiles]), np.concatenate([left[:0], *places])


def _covering(slab: np.ndarray, ring: np.ndarray, part: np.ndarray, further: np.ndarray) -> np.ndarray:
    """How the number of parts around a place changes at each edge, on the way up through each slab.

    Edges are sorted by slab and height. A way up crosses every ring an even
    number of times, so entering and leaving take turns.
    """
    change = np.empty(len(slab), dtype=np.int64)
    order = np.lexsort((ring, slab))
    change[order] = 1 - 2 * (np.arange(len(order)) % 2)
    holed = np.isin(part, np.unique(part[further]))
    if holed.any():
        rows = np.flatnonzero(holed)
        rows = rows[np.lexsort((part[rows], slab[rows]))]
        within = np.cumsum(np.where(further[rows], 0, change[rows])) > 0
        within &= np.cumsum(np.where(further[rows], change[rows], 0)) == 0
        change[rows] = np.diff(within.astype(np.int64), prepend=0)
    return change


def merged_tiles(tile: np.ndarray, edges: np.ndarray, side: float = TILE) -> tuple[np.ndarray, np.ndarray]:
    """The strips of :func:`merged_strips` for several tiles, and the tile of each; ``tile`` is that of each edge."""
    left, right = np.clip(edges[:, 2], 0.0, side), np.clip(edges[:, 4], 0.0, side)
    # All tiles side by side on one axis.
    pitch = 2.0 ** math.ceil(math.log2(2 * side))
    order = np.argsort(tile * pitch + left, kind="stable")
    order = order[right[order] > left[order]]
    tile, edges, left, right = tile[order], edges[order], left[order], right[order]
    n = len(edges)
    if not n:
        return tile, np.zeros((0, EDGE))
    key, end = tile * pitch + left, tile * pitch + right
    slope = (edges[:, 5] - edges[:, 3]) / (edges[:, 4] - edges[:, 2])
    crossed = [_crossings(tile, left, right, edges, slope, key, end)]
    for level in (0.0, side):
        with np.errstate(divide="ignore", invalid="ignore"):
            x = edges[:, 2] + (level - edges[:, 3]) / slope
        within = (x > left) & (x < right)
        crossed.append((tile[within], x[within]))
    tiles = np.unique(tile)
    of_cut = np.concatenate([tile, tile, tiles, tiles, *[t for t, _ in crossed]])
    cuts = np.concatenate([left, right, np.zeros(len(tiles)), np.full(len(tiles), side), *[x for _, x in crossed]])
    order = np.argsort(of_cut * pitch + cuts)
    of_cut, cuts = of_cut[order], cuts[order]
    # Cuts that rounding alone keeps apart are one.
    apart = np.append((np.diff(cuts) > 1e-9) | (np.diff(of_cut) > 0), True)
    of_cut, cuts = of_cut[apart], cuts[apart]
    # No two edges cross between neighbouring cuts.
    slabs = np.flatnonzero(np.diff(of_cut) == 0)
    middle = (cuts[slabs] + cuts[slabs + 1]) / 2
    at = of_cut[slabs] * pitch + middle
    first, last = np.searchsorted(at, key), np.searchsorted(at, end)
    # Rings and parts of all tiles get numbers of their own.
    part = np.unique(tile * (edges[:, 0].max() + 1) + edges[:, 0], return_inverse=True)[1]
    ring = np.unique(part * (edges[:, 1].max() + 1) + edges[:, 1], return_inverse=True)[1]
    further = edges[:, 1] > 0
    across = np.cumsum(np.bincount(first, minlength=len(slabs) + 1) - np.bincount(last, minlength=len(slabs) + 1))[:-1]
    found = []
    for begin, stop in _blocks(across):
        some = np.flatnonzero((first < stop) & (last > begin))
        start = np.maximum(first[some], begin)
        edge, slab = spread(start, np.minimum(last[some], stop) - start)
        edge = some[edge]
        height = np.clip(edges[edge, 3] + slope[edge] * (middle[slab] - edges[edge, 2]), -1.0, side + 1)
        order = np.argsort((slab - begin) * pitch + height)
        edge, slab, height = edge[order], slab[order], height[order]
        change = _covering(slab, ring[edge], part[edge], further[edge])
        covers = np.cumsum(change)
        lower, upper = np.flatnonzero((covers > 0) & (covers == change)), np.flatnonzero((covers == 0) & (change < 0))
        seen = np.minimum(height[upper], side) > np.maximum(height[lower], 0.0)
        lower, upper = lower[seen], upper[seen]
        # The lower and the upper side of the tile are the last two lines.
        found.append(np.column_stack([np.where(height[lower] > 0, edge[lower], n),
                                      np.where(height[upper] < side, edge[upper], n + 1), slabs[slab[lower]]]))
    found = np.concatenate(found)
    # A strip goes on through neighbouring slabs between the same two edges.
    found = found[np.lexsort(found.T[::-1])]
    begins = np.append(True, np.any(np.diff(found, axis=0) != [0, 0, 1], axis=1))[:len(found)]
    ends = np.append(begins[1:], True)[:len(found)]
    a, b = cuts[found[begins, 2]], cuts[found[ends, 2] + 1]
    strips = np.zeros((len(a), 2, EDGE))
    strips[:, :, 0] = np.arange(len(a))[:, None]
    x0, y0, slope = np.append(edges[:, 2], [0.0, 0.0]), np.append(edges[:, 3], [0.0, side]), np.append(slope, [0.0, 0.0])
    for i in (0, 1):
        line = found[begins, i]
        height = lambda x: np.clip(y0[line] + slope[line] * (x - x0[line]), 0.0, side)
        strips[:, i, 2:] = np.column_stack([a, height(a), b, height(b)])
    of_strip = of_cut[found[begins, 2]]
    order = np.argsort(of_strip, kind="stable")
    return np.repeat(of_strip[order], 2), strips[order].reshape(-1, EDGE)


def merged_strips(edges: np.ndarray, side: float = TILE) -> np.ndarray:
    """The ground that polygons cover in the tile from (0, 0) to (side, side), as strips that don't overlap.

    Each strip is a part of its own, of two edges, the lower one first. Upright
    edges are left out.
    """
    return merged_tiles(np.zeros(len(edges), dtype=np.int64), edges, side)[1]


# Corners of the upper half of a 64-gon of radius 1 from right to left, and the area under it to the right of each.
_CORNERS = np.arange(33) * math.pi / 32
_CORNERS = np.column_stack([np.cos(_CORNERS), np.sin(_CORNERS)])
_UNDER = np.append(0.0, np.cumsum((_CORNERS[:-1, 0] - _CORNERS[1:, 0]) * (_CORNERS[:-1, 1] + _CORNERS[1:, 1]) / 2))


def _under_border(x: np.ndarray) -> np.ndarray:
    """Area between the middle line and the upper border of a 64-gon of radius 1, from its left corner to ``x``."""
    k = np.minimum((np.arccos(x) * (32 / math.pi)).astype(np.int64), 31)
    (right, high), (left, low) = _CORNERS[k].T, _CORNERS[k + 1].T
    border = high + (low - high) * (right - x) / (right - left)
    return _UNDER[-1] - _UNDER[k] - (right - x) * (high + border) / 2


# The outward direction of each side of a 64-gon, from the one next to the right corner upwards.
_NORMALS = (np.arange(64) + 0.5) * math.pi / 32
_NORMALS = np.column_stack([np.cos(_NORMALS), np.sin(_NORMALS)])
_APOTHEM = math.cos(math.pi / 64)


def _part_within(x0: np.ndarray, y0: np.ndarray, dx: np.ndarray, dy: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where edges enter and leave the 64-gon of radius 1 around (0, 0), as shares of the edge; 1 and 1 if they miss it."""
    # An edge's line leaves the polygon through a side near the place where it leaves the circle, and enters likewise.
    away = (x0 * dy - y0 * dx) / np.hypot(dx, dy)
    foot = np.arctan2(-dx, dy)
    half = np.arccos(np.clip(away, -1.0, 1.0))
    enter, leave = np.zeros(len(x0)), np.ones(len(x0))
    for angle in (foot + half, foot - half):
        side = np.floor(angle * (32 / math.pi)).astype(np.int64)
        for k in (side - 1, side, side + 1):
            nx, ny = _NORMALS[:, 0][k & 63], _NORMALS[:, 1][k & 63]
            out, room = dx * nx + dy * ny, _APOTHEM - x0 * nx - y0 * ny
            with np.errstate(divide="ignore", invalid="ignore"):
                t = room / out
            leave = np.where(out > 0, np.minimum(leave, t), np.where((out == 0) & (room < 0), -1.0, leave))
            enter = np.where(out < 0, np.maximum(enter, t), enter)
    outside = leave <= enter
    return np.where(outside, 1.0, enter), np.where(outside, 1.0, leave)


def _areas_below(x0: np.ndarray, y0: np.ndarray, x1: np.ndarray, y1: np.ndarray) -> np.ndarray:
    """Area between edges and the middle line, within the 64-gon of radius 1 around (0, 0); negative below that line."""
    dx, dy = x1 - x0, y1 - y0
    area = dx * (y0 + y1) / 2
    rest = np.flatnonzero(np.maximum(x0 * x0 + y0 * y0, x1 * x1 + y1 * y1) > _APOTHEM ** 2)
    x0, y0, x1, dx, dy = x0[rest], y0[rest], x1[rest], dx[rest], dy[rest]
    # Most edges are wholly inside or outside; only those that come near the border are cut.
    nearest = np.clip(-(x0 * dx + y0 * dy) / (dx * dx + dy * dy), 0.0, 1.0)
    near = np.flatnonzero((x0 + nearest * dx) ** 2 + (y0 + nearest * dy) ** 2 < 1)
    found = np.zeros(len(rest))

    def beyond(some: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
        """Beyond the border an edge counts as the border above or below it."""
        a, b = np.clip(a, -1.0, 1.0), np.clip(b, -1.0, 1.0)
        wide = np.flatnonzero(b > a)
        some, a, b = some[wide], a[wide], b[wide]
        above = np.sign(y0[some] * dx[some] + ((a + b) / 2 - x0[some]) * dy[some])
        found[some] += above * (_under_border(b) - _under_border(a))

    enter, leave = _part_within(x0[near], y0[near], dx[near], dy[near])
    a, b = x0[near] + enter * dx[near], x0[near] + leave * dx[near]
    found[near] = (b - a) * (y0[near] + (enter + leave) / 2 * dy[near])
    beyond(near, x0[near], a)
    beyond(near, b, x1[near])
    far = np.ones(len(rest), dtype=bool)
    far[near] = False
    far = np.flatnonzero(far)
    beyond(far, x0[far], x1[far])
    area[rest] = found
    return area


def areas_in_buffers(strips: np.ndarray, tile: np.ndarray, place: np.ndarray, x: np.ndarray, y: np.ndarray,
                     radius: float, side: float = TILE) -> np.ndarray:
    """Area within the 64-gon buffer around each place (x, y) of its tile's strips.

    ``tile``, ascending, is the tile of each edge of the strips, and ``place`` that of each place.
    """
    sign = np.where(np.arange(len(strips)) % 2, 1.0, -1.0)
    _, _, x0, y0, x1, y1 = strips.T
    tiles = int(place.max(initial=-1)) + 1
    total = np.bincount(tile, sign * (y0 + y1) / 2 * (x1 - x0), tiles)
    nearest = np.hypot(np.maximum(np.maximum(x - side, -x), 0.0), np.maximum(np.maximum(y - side, -y), 0.0))
    whole = np.hypot(np.maximum(x, side - x), np.maximum(y, side - y)) <= radius * _APOTHEM
    area = np.where(whole, total[place], 0.0)
    crossed = np.flatnonzero((nearest < radius) & ~whole)
    count = np.bincount(tile, minlength=tiles)
    first = np.cumsum(count) - count
    # A few at a time, which stay in the processor's cache.
    for begin, stop in _blocks(count[place[crossed]], CACHED):
        some = crossed[begin:stop]
        row, edge = spread(first[place[some]], count[place[some]])
        cx, cy = x[some][row], y[some][row]
        ends = [(v[edge] - c) / radius for v, c in ((x0, cx), (y0, cy), (x1, cx), (y1, cy))]
        area[some] = np.bincount(row, _areas_below(*ends) * sign[edge], len(some)) * radius ** 2
    return area


def area_in_buffer(strips: np.ndarray, x: float, y: float, radius: float, side: float = TILE) -> float:
    """Area of a tile's strips within the 64-gon buffer around (x, y)."""
    tile = np.zeros(len(strips), dtype=np.int64)
    return float(areas_in_buffers(strips, tile, np.array([0]), np.array([x]), np.array([y]), radius, side)[0])


def _unpacked(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The edges in a column of bytes, and the row of each."""
    if not len(column):
        return np.zeros((0, EDGE)), np.zeros(0, dtype=np.int64)
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    count = int(ends[-1] - ends[0]) // 8
    numbers = np.frombuffer(column.buffers()[2], np.float64, count, int(ends[0])) if count else np.zeros(0)
    return numbers.reshape(-1, EDGE), np.repeat(np.arange(len(column)), np.diff(ends) // (8 * EDGE))


def _packed(edges: np.ndarray, row: np.ndarray, rows: int) -> pa.Array:
    """A column of ``rows`` rows with the bytes of their edges; ``row``, ascending, is that of each edge."""
    ends = np.append(0, np.cumsum(np.bincount(row, minlength=rows))) * 8 * EDGE
    data = np.ascontiguousarray(edges, dtype=np.float64)
    return pa.Array.from_buffers(pa.binary(), rows, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])


@F.arrow_udf(T.BinaryType())
def _near(edges: pa.Array, cx: pa.Array) -> pa.Array:
    """Edges above, below or in a tile; those beside it don't matter."""
    found, row = _unpacked(edges)
    west = cx.to_numpy(zero_copy_only=False)[row] * TILE
    kept = (found[:, 2] < west + TILE) & (found[:, 4] > west)
    return _packed(found[kept], row[kept], len(edges))


@F.arrow_udf(T.BinaryType())
def _merged(shapes: pa.Array, cx: pa.Array, cy: pa.Array, corner: pa.Array) -> pa.Array:
    """Strips of lists of shapes. ``corner``: these are footprints, placed in the plane, and not strips of the tile."""
    edges, shape = _unpacked(shapes.flatten())
    tile = pc.list_parent_indices(shapes).to_numpy()[shape]
    edges = edges.copy()
    # Parts of different shapes get different numbers.
    edges[:, 0] += shape * (edges[:, 0].max(initial=0.0) + 1)
    shift = corner.to_numpy(zero_copy_only=False)[tile] * TILE
    west, south = (c.to_numpy(zero_copy_only=False)[tile] * shift for c in (cx, cy))
    edges[:, 2:] -= np.column_stack([west, south, west, south])
    found = [(tile[:0], edges[:0])]
    for begin in range(0, len(shapes), MERGED_TILES):
        some = slice(*np.searchsorted(tile, [begin, begin + MERGED_TILES]))
        kept = edges[some, 4] > edges[some, 2]
        of_strip, strips = merged_tiles(tile[some][kept] - begin, edges[some][kept])
        found.append((of_strip + begin, strips))
    return _packed(np.concatenate([s for _, s in found]), np.concatenate([t for t, _ in found]), len(shapes))


def _placed(projected: bool):
    """Function that turns geometry into boxes and edges in the plane; ``projected``: it lies there already."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            footprints = batch.column(0)
            parts, rings = footprints.flatten(), footprints.flatten().flatten()
            of_ring = pc.list_parent_indices(rings).to_numpy()
            of_part = pc.list_parent_indices(parts).to_numpy()[of_ring]
            row = pc.list_parent_indices(footprints).to_numpy()[of_part]
            x, y = (c.to_numpy(zero_copy_only=False).astype(np.float64) for c in rings.flatten().flatten())
            if not projected:
                with np.errstate(all="ignore"):
                    x = G.EARTH_RADIUS_WEB_MERCATOR * np.radians(x)
                    y = G.EARTH_RADIUS_WEB_MERCATOR * np.log(np.tan(math.pi / 4 + np.radians(y) / 2))
            broken = np.bincount(row, ~(np.isfinite(x) & np.isfinite(y)), len(batch)) > 0
            kept = ~broken[row]
            x, y, row, of_part, of_ring = x[kept], y[kept], row[kept], of_part[kept], of_ring[kept]
            if not len(x):
                continue
            # Each vertex is joined to the next one of its ring, the last to the first.
            begins = np.flatnonzero(np.diff(of_ring, prepend=-1))
            after = np.arange(1, len(x) + 1)
            after[np.append(begins[1:], len(x)) - 1] = begins
            first_ring = of_ring[np.flatnonzero(np.diff(of_part, prepend=-1))]
            further = ~np.isin(of_ring, first_ring) * (of_ring + 1.0)
            swap = x > x[after]
            a, b = np.where(swap, after, np.arange(len(x))), np.where(swap, np.arange(len(x)), after)
            shapes = np.flatnonzero(np.diff(row, prepend=-1))
            number = np.cumsum(np.diff(row, prepend=-1) > 0) - 1
            # Counted from the footprint's first part and ring, so that copies have equal bytes.
            part = of_part - of_part[shapes][number]
            further = np.where(further > 0, further - of_ring[shapes][number], 0.0)
            edges = np.column_stack([part, further, x[a], y[a], x[b], y[b]])
            slanted = edges[:, 2] < edges[:, 4]
            box = [f.reduceat(c, shapes) for c in (x, y) for f in (np.minimum, np.maximum)]
            packed = _packed(edges[slanted], number[slanted], len(shapes))
            yield pa.RecordBatch.from_arrays([packed, *map(pa.array, box)], ["edges", "xmin", "xmax", "ymin", "ymax"])

    return place


def built_up_tiles(footprints: DataFrame, tiles: DataFrame) -> DataFrame:
    """(cx, cy, strips) of the built-up ground in those of ``tiles`` (distinct cx, cy) that have any.

    Footprints meet tiles through larger squares, as large as the footprint, so
    that a very large one isn't listed under each tile of the plane it covers.
    """
    place = _placed(layer_crs(footprints, "footprint") != CRS_LONLAT)
    shapes = footprints.select("geometry").mapInArrow(
        place, "edges binary, xmin double, xmax double, ymin double, ymax double").distinct()
    width = F.greatest(F.col("xmax") - F.col("xmin"), F.col("ymax") - F.col("ymin"), F.lit(TILE))
    shapes = stored(shapes.withColumn("level", F.ceil(F.log2(width / TILE)).cast("int")), "built-up-shapes")
    levels = [r[0] for r in shapes.select("level").distinct().collect()]
    box = [cell_of(F.col(c), TILE) for c in ("xmin", "ymin", "xmax", "ymax")]
    up = lambda c: F.floor(c / F.pow(F.lit(2.0), "level")).cast("long")
    squares = F.flatten(F.transform(F.sequence(up(box[0]), up(box[2])), lambda i: F.transform(
        F.sequence(up(box[1]), up(box[3])), lambda j: F.struct(i.alias("sx"), j.alias("sy")))))
    shapes = shapes.withColumn("_s", F.explode(squares)).select("*", "_s.*").drop("_s")
    tiles = tiles.withColumn("level", F.explode(F.array(*map(F.lit, levels)) if levels else F.array().cast("array<int>")))
    tiles = tiles.withColumns({"sx": up(F.col("cx")), "sy": up(F.col("cy"))})
    west, south = F.col("cx") * TILE, F.col("cy") * TILE
    met = shapes.join(tiles, ["level", "sx", "sy"]).where(
        (F.col("xmin") < west + TILE) & (F.col("xmax") > west) & (F.col("ymin") < south + TILE) & (F.col("ymax") > south))
    met = met.select("cx", "cy", _near("edges", "cx").alias("edges")).where(F.length("edges") > 0).distinct()
    met = stored(met, "built-up-tiles")
    # A crowded tile is merged in parts first.
    crowded = met.groupBy("cx", "cy").agg(F.count("*").alias("_n")).where(F.col("_n") > MERGED_SHAPES)
    parts = F.coalesce(F.ceil(F.col("_n") / MERGED_SHAPES), F.lit(1))
    met = met.join(crowded, ["cx", "cy"], "left").withColumn("part", F.pmod(F.xxhash64("edges"), parts))
    met = met.groupBy("cx", "cy", "part").agg(F.collect_list("edges").alias("shapes"))
    met = met.select("cx", "cy", _merged("shapes", "cx", "cy", F.lit(True)).alias("strips"))
    met = met.groupBy("cx", "cy").agg(F.collect_list("strips").alias("shapes"))
    several = F.when(F.size("shapes") > 1, F.col("shapes")).otherwise(F.array().cast("array<binary>"))
    strips = F.when(F.size("shapes") > 1, _merged(several, "cx", "cy", F.lit(False))).otherwise(F.get("shapes", F.lit(0)))
    return met.select("cx", "cy", strips.alias("strips"))


def built_up_share(points: DataFrame, footprints: DataFrame, radii=DEFAULT_RADII) -> DataFrame:
    """Append ``built_m2_{r}m`` and ``built_share_{r}m`` for each radius: built-up area in the buffer, and its share.

    Footprints across the edge of the buffer count with the part inside, and
    ground under several of them counts once. Points without usable
    coordinates get 0.
    """
    radii = sorted(int(r) for r in radii)
    widest, (x, y) = radii[-1], map(F.col, LOC)
    cells = cells_of_box(x - widest, y - widest, x + widest, y + widest, TILE)
    probes = point_locations(points).withColumn("_c", F.explode(cells)).select(*LOC, "_c.*")
    probes = stored(probes, "built-up-places")
    ground = stored(built_up_tiles(footprints, probes.select("cx", "cy").distinct()), "built-up-ground")

    @F.arrow_udf(T.ArrayType(NUMBERS))
    def areas(strips: pa.Array, cx: pa.Array, cy: pa.Array, places: pa.Array) -> pa.Array:
        edges, tile = _unpacked(strips)
        place = pc.list_parent_indices(places).to_numpy()
        x, y = (p.to_numpy(zero_copy_only=False) - c.to_numpy(zero_copy_only=False)[place] * TILE
                for p, c in zip(places.flatten().flatten(), (cx, cy)))
        found = np.column_stack([areas_in_buffers(edges, tile, place, x, y, r) for r in radii])
        of_place = pa.ListArray.from_arrays(np.arange(0, found.size + 1, len(radii), dtype=np.int32), found.ravel())
        ends = np.append(0, np.cumsum(np.bincount(place, minlength=len(places))))
        return pa.ListArray.from_arrays(ends.astype(np.int32), of_place)

    ground, probes = salt_hot_cells(ground, probes, ["cx", "cy"], LOC, GridSpec(cell_size=TILE, pairs_per_task=20_000))
    # The places of a tile come together, so that its strips are sent to Python once.
    probes = probes.groupBy(*JOIN_COLS).agg(F.collect_list(F.struct(*LOC)).alias("places"))
    pairs = ground.join(probes, JOIN_COLS).select("places", areas("strips", "cx", "cy", "places").alias("areas"))
    pairs = pairs.select(F.explode(F.arrays_zip("places", "areas")).alias("_p")).select("_p.places.*", "_p.areas")
    found = pairs.groupBy(*LOC).agg(*[F.sum(F.get("areas", F.lit(i))).alias(f"built_m2_{r}m") for i, r in enumerate(radii)])
    added = []
    for r in radii:
        full = 32 * r * r * math.sin(math.pi / 32)
        area = F.least(F.greatest(F.coalesce(f"built_m2_{r}m", F.lit(0.0)), F.lit(0.0)), F.lit(full))
        added += [area.alias(f"built_m2_{r}m"), (area / full).alias(f"built_share_{r}m")]
    return join_positions(points, found).select(*points.columns, *added)

"""Geometry as Spark column expressions.

Geometry is stored as nested arrays of ``struct<x, y>``: a point is one struct,
a (multi)line is ``array<array<XY>>`` (parts, vertices) and a (multi)polygon is
``array<array<array<XY>>>`` (parts, closed rings with the shell first, vertices).
Every function here builds a Catalyst expression, so the work stays in the JVM
and runs wherever Spark places the rows; nothing calls back into Python.

Distances, areas and radii are Web Mercator units (EPSG:3857). They are not
ground metres: lengths are inflated by about ``1/cos(latitude)``.

A radius-``r`` buffer is the regular 64-gon with a vertex on each axis, the
polygon a 16-segments-per-quarter circle approximation produces. A vertex at
offset ``(dx, dy)`` from the centre lies inside or on that 64-gon exactly when
its *reach* is at most ``r``::

    reach = hypot(dx, dy) * cos((atan2(dy, dx) mod pi/32) - pi/64) / cos(pi/64)
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_WEB_MERCATOR = 6378137.0
BUFFER_SIDES = 64
_SECTOR = math.pi / 32  # angle between buffer vertices
_HALF = math.pi / 64
_COS_HALF = math.cos(_HALF)  # apothem / circumradius of the 64-gon


def _lit(v: float) -> Column:
    return F.lit(float(v))


# ---------------------------------------------------------------- projection
def mercator_x(lon: Column) -> Column:
    return _lit(EARTH_RADIUS_WEB_MERCATOR) * F.radians(lon)


def mercator_y(lat: Column) -> Column:
    return _lit(EARTH_RADIUS_WEB_MERCATOR) * F.log(F.tan(_lit(math.pi / 4) + F.radians(lat) / 2))


def lonlat_of(x: Column, y: Column) -> tuple[Column, Column]:
    """Longitude and latitude in degrees of a Web Mercator position."""
    return (F.degrees(x / _lit(EARTH_RADIUS_WEB_MERCATOR)),
            F.degrees(F.atan(F.sinh(y / _lit(EARTH_RADIUS_WEB_MERCATOR)))))


def project_xy(v: Column) -> Column:
    """Project one lon/lat vertex struct to Web Mercator."""
    return F.struct(mercator_x(v["x"]).alias("x"), mercator_y(v["y"]).alias("y"))


def project_line(geom: Column) -> Column:
    return F.transform(geom, lambda part: F.transform(part, project_xy))


def project_polygon(geom: Column) -> Column:
    return F.transform(
        geom, lambda part: F.transform(part, lambda ring: F.transform(ring, project_xy))
    )


def is_finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))


# -------------------------------------------------------------------- shapes
def buffer_ring(cx: Column, cy: Column, r: Column) -> Column:
    """Closed ring of the 64-gon buffer: vertex k at angle k*pi/32, k = 0..64.

    The angle of the closing vertex is taken as that of vertex 0, so the ring
    closes exactly.
    """
    return F.transform(
        F.sequence(F.lit(0), F.lit(BUFFER_SIDES)),
        lambda k: F.struct(
            (cx + r * F.cos((k % BUFFER_SIDES) * _lit(math.pi) / 32)).alias("x"),
            (cy + r * F.sin((k % BUFFER_SIDES) * _lit(math.pi) / 32)).alias("y"),
        ),
    )


def buffer_polygon(cx: Column, cy: Column, r: Column) -> Column:
    return F.array(F.array(buffer_ring(cx, cy, r)))


def reach(dx: Column, dy: Column) -> Column:
    """Smallest buffer radius whose 64-gon covers the offset (dx, dy)."""
    return (
        F.hypot(dx, dy)
        * F.cos(F.pmod(F.atan2(dy, dx), _lit(_SECTOR)) - _lit(_HALF))
        / _lit(_COS_HALF)
    )


def max_reach(vertices: Column, cx: Column, cy: Column) -> Column:
    """Largest reach over a flat vertex array: the radius at which all of it is within."""
    return F.aggregate(
        vertices,
        _lit(0.0),
        lambda acc, v: F.greatest(acc, reach(v["x"] - cx, v["y"] - cy)),
    )


def farthest_vertex(vertices: Column, cx: Column, cy: Column, few: int = 12) -> Column:
    """Distance from (cx, cy) to the farthest of a flat vertex array.

    The first ``few`` vertices, all that most footprints have, are compared in
    compiled code; only a longer array needs the much slower loop.
    """
    square = lambda v: (v["x"] - cx) * (v["x"] - cx) + (v["y"] - cy) * (v["y"] - cy)
    rest = F.aggregate(vertices, _lit(0.0), lambda acc, v: F.greatest(acc, square(v)))
    return F.sqrt(F.greatest(_lit(0.0), *[square(F.get(vertices, F.lit(i))) for i in range(few)],
                             F.when(F.size(vertices) > few, rest)))


def flat_vertices(geom: Column, depth: int) -> Column:
    """All vertices of a geometry as one array (depth 2 for lines, 3 for polygons)."""
    out = geom
    for _ in range(depth - 1):
        out = F.flatten(out)
    return out


# ---------------------------------------------------------------- measures
def ring_area(ring: Column) -> Column:
    """Absolute shoelace area of one ring, taken relative to its first vertex.

    Translating first keeps small footprints exact although projected
    coordinates are in the millions. The wrap-around term makes unclosed
    rings work too; for a closed ring it adds zero.
    """
    n = F.size(ring)
    x0 = F.get(ring, 0)["x"]
    y0 = F.get(ring, 0)["y"]

    def term(acc, i):
        a = F.get(ring, i)
        b = F.get(ring, (i + 1) % n)
        return acc + ((a["x"] - x0) * (b["y"] - y0) - (b["x"] - x0) * (a["y"] - y0))

    s = F.aggregate(F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0))), _lit(0.0), term)
    return F.when(n >= 3, F.abs(s) / 2).otherwise(_lit(0.0))


def polygon_area(geom: Column) -> Column:
    """Planar area of a (multi)polygon: per part the shell minus its holes, summed.

    Winding order plays no part; null or empty geometry has area 0.
    """

    def part_area(acc, part):
        holes = F.aggregate(
            F.slice(part, 2, F.greatest(F.size(part), F.lit(1))),
            _lit(0.0),
            lambda h, ring: h + ring_area(ring),
        )
        shell = F.coalesce(ring_area(F.get(part, 0)), _lit(0.0))
        return acc + F.when(F.size(part) > 0, shell - holes).otherwise(_lit(0.0))

    return F.coalesce(F.aggregate(geom, _lit(0.0), part_area), _lit(0.0))


def _pairs(part: Column) -> Column:
    """Consecutive vertex pairs of one part as ``struct<a, b>``."""
    m = F.greatest(F.size(part) - 1, F.lit(0))
    return F.arrays_zip(F.slice(part, 1, m).alias("a"), F.slice(part, 2, m).alias("b"))


def line_length(geom: Column) -> Column:
    """Planar length of a (multi)line: the sum of straight segment lengths over all parts."""

    def part_len(acc, part):
        return acc + F.aggregate(
            _pairs(part),
            _lit(0.0),
            lambda s, p: s + F.hypot(p["b"]["x"] - p["a"]["x"], p["b"]["y"] - p["a"]["y"]),
        )

    return F.coalesce(F.aggregate(geom, _lit(0.0), part_len), _lit(0.0))


def line_segments(geom: Column) -> Column:
    """Segments of a (multi)line as ``array<struct<a, b>>``.

    A single-vertex part becomes the degenerate segment (v, v), so it still
    meets a buffer that contains the vertex and adds no length.
    """
    return F.flatten(
        F.transform(
            geom,
            lambda part: F.when(
                F.size(part) == 1,
                F.array(F.struct(F.get(part, 0).alias("a"), F.get(part, 0).alias("b"))),
            ).otherwise(_pairs(part)),
        )
    )


# ------------------------------------------------------- points in polygons
def ring_edges(ring: Column) -> Column:
    """Edges of a ring as ``array<struct<a, b>>``, with the one from its last vertex to its first."""
    return F.transform(ring, lambda v, i: F.struct(v.alias("a"), F.get(ring, (i + 1) % F.size(ring)).alias("b")))


def edges_hold(parts: Column, x: Column, y: Column) -> Column:
    """Whether (x, y) is inside or on the border of a polygon given as parts, rings and :func:`ring_edges`.

    Edges that a ray from (x, y) toward larger x can't meet may be left out.
    """

    def side(e: Column) -> Column:  # above 0: left of the edge, 0: on its line
        a, b = e["a"], e["b"]
        return (b["x"] - a["x"]) * (y - a["y"]) - (b["y"] - a["y"]) * (x - a["x"])

    def touches(e: Column) -> Column:
        a, b = e["a"], e["b"]
        return ((side(e) == 0) & x.between(F.least(a["x"], b["x"]), F.greatest(a["x"], b["x"]))
                & y.between(F.least(a["y"], b["y"]), F.greatest(a["y"], b["y"])))

    def crosses(e: Column) -> Column:
        rises = e["b"]["y"] > e["a"]["y"]
        return ((e["a"]["y"] > y) != (e["b"]["y"] > y)) & F.when(rises, side(e) > 0).otherwise(side(e) < 0)

    on_border = lambda ring: F.exists(ring, touches)
    encloses = lambda ring: F.size(F.filter(ring, crosses)) % 2 == 1

    def holds(part: Column) -> Column:
        shell, holes = F.get(part, 0), F.slice(part, 2, F.greatest(F.size(part), F.lit(1)))
        return (on_border(shell) | encloses(shell)) & ~F.exists(holes, lambda hole: encloses(hole) & ~on_border(hole))

    return F.exists(parts, holds)


# ------------------------------------------------------------ great circle
def haversine_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column,
                radius: float = 6371009.0) -> Column:
    """Great-circle distance in metres on a sphere of the given radius."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return _lit(2 * radius) * F.asin(F.sqrt(F.least(h, _lit(1.0))))


# --------------------------------------------------------- segment vs 64-gon
_NORMALS = [(math.cos((k + 0.5) * _SECTOR), math.sin((k + 0.5) * _SECTOR)) for k in range(BUFFER_SIDES)]


def with_clip(df: DataFrame, ax: str, ay: str, dx: str, dy: str, r: float, name: str,
              need: Column | None = None) -> DataFrame:
    """Add ``{name}_lo``, ``{name}_hi``, ``{name}_ok``: the Cyrus-Beck clip of ``a + t*d`` to the 64-gon.

    With ``need`` the work is done only on rows where it is true; the other
    rows get nulls.

    ``a`` is the segment start relative to the buffer centre and ``d`` its
    direction; the segment meets the closed radius-``r`` polygon when ``ok``
    and ``lo <= hi``, and the part inside is ``t`` in ``[lo, hi]``.

    Edge k has outward normal at angle ``(k + 0.5) * pi/32`` and constraint
    ``n_k . (a + t*d) <= r*cos(pi/64)``. Of the 64 constraints only six can
    bind: the polygon lies inside the circle of radius r, so the clipped part
    lies on the chord where the segment's line crosses that circle, and where
    the line enters or leaves the polygon it is within pi/64 of the chord's
    end angles. Along the chord the polygon coincides with the half-planes of
    the sectors around its two ends, so the edges of those two sectors and
    their neighbours, together with the chord itself, give the exact interval.

    The intermediate values are added as columns in stages, so each is
    computed once per row and the generated code stays small.
    """
    col = F.col
    p = f"_{name}_"
    a_x, a_y, d_x, d_y = col(ax), col(ay), col(dx), col(dy)
    gate = need if need is not None else F.lit(True)
    df = df.withColumns({p + "need": gate})
    on = col(p + "need")
    df = df.withColumns({
        p + "dd": F.when(on, d_x * d_x + d_y * d_y),
        p + "ad": F.when(on, a_x * d_x + a_y * d_y),
        p + "aa": F.when(on, a_x * a_x + a_y * a_y),
    })
    dd, ad = col(p + "dd"), col(p + "ad")
    df = df.withColumns({p + "disc": ad * ad - dd * (col(p + "aa") - _lit(float(r) * r))})
    df = df.withColumns({p + "root": F.sqrt(F.greatest(col(p + "disc"), _lit(0.0)))})
    root = col(p + "root")
    df = df.withColumns({
        p + "t1": F.try_divide(-ad - root, dd),
        p + "t2": F.try_divide(-ad + root, dd),
    })
    sectors = {}
    for end in ("1", "2"):
        t = col(p + "t" + end)
        angle = F.pmod(F.atan2(a_y + t * d_y, a_x + t * d_x), _lit(2 * math.pi))
        sectors[p + "s" + end] = F.floor(angle / _lit(_SECTOR))
    df = df.withColumns(sectors)
    edges, normals = [], {}
    for end in ("1", "2"):
        for shift in (-1, 0, 1):
            e = f"{p}e{end}{shift + 1}"
            ang = (col(p + "s" + end) + _lit(shift + 0.5)) * _lit(_SECTOR)
            normals[e + "x"] = F.cos(ang)
            normals[e + "y"] = F.sin(ang)
            edges.append(e)
    df = df.withColumns(normals)
    terms = {}
    for e in edges:
        terms[e + "num"] = _lit(r * _COS_HALF) - (col(e + "x") * a_x + col(e + "y") * a_y)
        terms[e + "den"] = col(e + "x") * d_x + col(e + "y") * d_y
    df = df.withColumns(terms)
    enter = [F.when(col(e + "den") < 0, col(e + "num") / col(e + "den")) for e in edges]
    leave = [F.when(col(e + "den") > 0, col(e + "num") / col(e + "den")) for e in edges]
    blocked = _any([(col(e + "den") == 0) & (col(e + "num") < 0) for e in edges])
    moving = dd > 0
    skip = ~F.coalesce(on, F.lit(False))
    df = df.withColumns({
        f"{name}_lo": F.when(skip, F.lit(None)).when(moving, F.greatest(_lit(0.0), col(p + "t1"), *enter))
        .otherwise(_lit(0.0)),
        f"{name}_hi": F.when(skip, F.lit(None)).when(moving, F.least(_lit(1.0), col(p + "t2"), *leave))
        .otherwise(_lit(1.0)),
        f"{name}_ok": F.when(skip, F.lit(None)).when(moving, (col(p + "disc") >= 0) & ~blocked)
        .otherwise(reach(a_x, a_y) <= _lit(float(r))),
    })
    return df.drop(*[c for c in df.columns if c.startswith(p)])


def _any(conds):
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def segment_distance(ax: Column, ay: Column, dx: Column, dy: Column) -> Column:
    """Distance from the centre (origin) to the segment ``a + t*d``, t in [0, 1]."""
    dd = dx * dx + dy * dy
    t = F.when(dd > 0, F.least(F.greatest(-(ax * dx + ay * dy) / dd, _lit(0.0)), _lit(1.0)))
    t = F.coalesce(t, _lit(0.0))
    return F.hypot(ax + t * dx, ay + t * dy)


def meets_by_edges(ax: Column, ay: Column, dx: Column, dy: Column, r: float) -> Column:
    """Exact meeting test of the segment ``a + t*d`` against all 64 edge half-planes.

    A compact per-row loop over the edges; it is used only for the rare rows
    that no cheaper test decides (see :func:`segment_meets`), so its cost does
    not matter and it keeps the generated code small.
    """
    normals = F.array(*[F.struct(_lit(nx).alias("nx"), _lit(ny).alias("ny")) for nx, ny in _NORMALS])
    apothem = _lit(r * _COS_HALF)

    def step(acc, n):
        num = apothem - (n["nx"] * ax + n["ny"] * ay)
        den = n["nx"] * dx + n["ny"] * dy
        return F.struct(
            F.when(den < 0, F.greatest(acc["lo"], num / den)).otherwise(acc["lo"]).alias("lo"),
            F.when(den > 0, F.least(acc["hi"], num / den)).otherwise(acc["hi"]).alias("hi"),
            (acc["ok"] & ~((den == 0) & (num < 0))).alias("ok"),
        )

    start = F.struct(_lit(0.0).alias("lo"), _lit(1.0).alias("hi"), F.lit(True).alias("ok"))
    iv = F.aggregate(normals, start, step)
    return iv["ok"] & (iv["lo"] <= iv["hi"])


def needs_length_clip(dist: Column, reach_a: Column, reach_b: Column, r: float) -> Column:
    """Rows whose clipped length at radius r needs the clip interval."""
    return (dist <= _lit(float(r))) & ~((reach_a <= r) & (reach_b <= r))


def segment_meets(ax: Column, ay: Column, dx: Column, dy: Column, dist: Column, reach_a: Column,
                  reach_b: Column, r: float) -> Column:
    """Whether the segment ``a + t*d`` meets the closed radius-``r`` 64-gon around the origin.

    Inside the inscribed circle it surely does, beyond the circumscribed circle
    it surely does not, and with an end inside the polygon it does; only the
    rest of the thin band between the two circles runs the exact edge test.
    """
    return (
        F.when(dist <= _lit(r * _COS_HALF), F.lit(True))
        .when(dist > _lit(float(r)), F.lit(False))
        .when((reach_a <= r) | (reach_b <= r), F.lit(True))
        .otherwise(meets_by_edges(ax, ay, dx, dy, r))
    )


def segment_clipped_length(seg_len: Column, dist: Column, reach_a: Column, reach_b: Column,
                           lo: Column, hi: Column, ok: Column, r: float) -> Column:
    """Length of the part of a segment inside the closed radius-``r`` 64-gon."""
    clipped = F.when(ok, F.greatest(hi - lo, _lit(0.0)) * seg_len).otherwise(_lit(0.0))
    return (
        F.when((reach_a <= r) & (reach_b <= r), seg_len)
        .when(dist > _lit(float(r)), _lit(0.0))
        .otherwise(clipped)
    )

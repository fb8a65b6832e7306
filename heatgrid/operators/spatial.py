"""Spatial joins of survey points against footprints (within) and road edges (intersects).

Both joins are grid equi-joins (see :mod:`heatgrid.operators.grid`) followed by
exact tests written as column expressions. One join at the largest radius
answers every radius, because the buffers are nested: a footprint's largest
vertex reach and a segment's distance to the point decide all radii at once.

Two granularities are offered:

* *pair* functions keep ``point_id`` and ``building_id`` / ``road_id`` and list
  every match, as a spatial join does;
* *location* functions feed the density features. They collapse points that
  share a position and shapes that share a geometry (copies, and the two
  directions of a two-way street) before joining, weight each distinct shape
  by its number of copies, and aggregate per position. The results are the
  same sums, but a spot with many repeated readings or a geometry copied many
  times costs one row instead of many.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatgrid.functions import geometry as G
from heatgrid.operators.cell_tree import BOX, SURELY_INSIDE, box_distances, build_tree, sums_in_buffers
from heatgrid.operators.curve import CURVE, near_cells, write_along_curve
from heatgrid.operators.grid import (
    JOIN_COLS,
    GridSpec,
    cell_of,
    cells_of_box,
    default_grid,
    salt_hot_cells,
)
from heatgrid.operators.shape_arrays import segments_in_cells, sums_within, with_outlines
from heatgrid.schema import CRS_LONLAT, layer_crs
from heatgrid.session import stored

LOC = ["lx", "ly"]  # projected position of a survey point
PLACES = 500  # positions that are compared with a footprint at a time


@dataclass(frozen=True)
class PreparedLayer:
    """A footprint or road layer projected, collapsed by geometry and keyed by grid cell.

    Built by :func:`prepare_footprints` or :func:`prepare_roads` for joins up
    to ``max_radius`` on cells of ``cell_size``. The preparation does not
    depend on the points, so a layer that is joined many times (every
    micro-batch of a stream) is prepared and stored once.
    """

    table: DataFrame
    max_radius: float
    cell_size: float

    def spec_for(self, max_radius: float, spec: GridSpec | None) -> GridSpec:
        if float(max_radius) != self.max_radius:
            raise ValueError(f"layer prepared for radius {self.max_radius}, used with {max_radius}")
        if spec is not None and spec.cell_size != self.cell_size:
            raise ValueError(f"layer prepared for cells of {self.cell_size}, used with {spec.cell_size}")
        return spec or GridSpec(cell_size=self.cell_size)

    def stored(self, path: str) -> PreparedLayer:
        """Write the table to ``path`` along a space-filling curve and return the layer reading it back."""
        write_along_curve(self.table, path)
        return PreparedLayer(self.table.sparkSession.read.parquet(path), self.max_radius, self.cell_size)

    def near(self, probes: DataFrame) -> DataFrame:
        """The rows around the cells of ``probes``; of a stored layer only their surroundings are read."""
        if CURVE not in self.table.columns:
            return self.table
        return near_cells(self.table, probes.select("cx", "cy").distinct()).drop(CURVE)


# ------------------------------------------------------------------ layers
def with_location(points: DataFrame, lon: str = "Longitude", lat: str = "Latitude") -> DataFrame:
    """Add the projected position ``lx, ly``; null when a coordinate is null or non-finite."""
    ok = G.is_finite(F.col(lon)) & G.is_finite(F.col(lat))
    x = G.mercator_x(F.col(lon))
    y = G.mercator_y(F.col(lat))
    return points.withColumn("lx", F.when(ok & G.is_finite(y), x)).withColumn(
        "ly", F.when(ok & G.is_finite(y), y)
    )


def point_locations(points: DataFrame) -> DataFrame:
    """Distinct finite projected positions of the survey points."""
    return with_location(points).select(*LOC).where(F.col("lx").isNotNull()).distinct()


def _polygon_parts(df: DataFrame, geom: str, crs: str) -> DataFrame:
    """Projected geometry, its vertices, bounding box and area for a polygon column."""
    g = G.project_polygon(F.col(geom)) if crs == CRS_LONLAT else F.col(geom)
    df = df.withColumns({"_g": g})
    df = df.withColumns({"verts": G.flat_vertices(F.col("_g"), 3), "bldg_area_m2": G.polygon_area(F.col("_g"))})
    xs, ys = F.col("verts.x"), F.col("verts.y")
    box = F.struct(F.array_min(xs).alias("xmin"), F.array_max(xs).alias("xmax"),
                   F.array_min(ys).alias("ymin"), F.array_max(ys).alias("ymax"))
    # A filter on generated columns stays above them; on others it would project every shape again for each side of the box.
    return df.select("*", F.inline(F.array(box))).drop("_g")


def _has_vertices(geom: Column, depth: int) -> Column:
    return geom.isNotNull() & (F.size(G.flat_vertices(geom, depth)) > 0)


# ------------------------------------------------------------ within join
def _footprint_cells(footprints: DataFrame, size: float, crs: str) -> DataFrame:
    """Footprints with vertices, keyed by the cell ``cx, cy`` of the first vertex of any part."""
    first = F.get(G.flat_vertices(F.col("geometry"), 3), 0)
    shapes = footprints.where(_has_vertices(F.col("geometry"), 3)).withColumn(
        "_v0", G.project_xy(first) if crs == CRS_LONLAT else first
    )
    return shapes.withColumn("cx", cell_of(F.col("_v0.x"), size)).withColumn(
        "cy", cell_of(F.col("_v0.y"), size)
    ).drop("_v0").where(F.col("cx").isNotNull() & F.col("cy").isNotNull())


def _shape_bounds(shapes: DataFrame, max_radius: float, crs: str) -> DataFrame:
    """Projected vertices, area and box; a footprint wider or taller than the largest buffer is dropped."""
    R = float(max_radius)
    shapes = _polygon_parts(shapes, "geometry", crs).drop("geometry")
    return shapes.where((F.col("xmax") - F.col("xmin") <= 2 * R) & (F.col("ymax") - F.col("ymin") <= 2 * R))


def prepare_footprints(footprints: DataFrame, max_radius: float, spec: GridSpec | None = None) -> PreparedLayer:
    """Footprints as a tree of pre-summed cells (see :mod:`heatgrid.operators.cell_tree`)."""
    spec = spec or default_grid(max_radius)
    crs = layer_crs(footprints, "footprint")
    shapes = _footprint_cells(footprints.select("geometry"), spec.cell_size, crs)
    shapes = shapes.groupBy("cx", "cy", "geometry").agg(F.count(F.lit(1)).alias("mult"))
    tree = build_tree(_shape_bounds(shapes, max_radius, crs), spec.cell_size)
    return PreparedLayer(tree, float(max_radius), spec.cell_size)


def probe_cells(probes: DataFrame, probe_key: list[str], radius: float, size: float) -> DataFrame:
    """The probes' key and position, once per cell that a buffer's box covers."""
    x, y = F.col("lx"), F.col("ly")
    cells = cells_of_box(x - radius, y - radius, x + radius, y + radius, size)
    return probes.withColumn("_c", F.explode(cells)).select(
        *probe_key, *[c for c in LOC if c not in probe_key], F.col("_c.cx").alias("cx"), F.col("_c.cy").alias("cy"))


def _salted_outlines(probes: DataFrame, probe_key: list[str], footprints: DataFrame, max_radius: float, spec: GridSpec,
                     packed: bool = False) -> tuple[DataFrame, DataFrame]:
    """Projected footprints and the probes around them, both with ``JOIN_COLS``.

    Each footprint is keyed by the cell of its first vertex (a contained
    footprint has that vertex inside the buffer) and each probe by the up to
    3x3 cells its buffer box covers. Footprints too wide for any buffer are left out.
    """
    R = float(max_radius)
    shapes = with_outlines(footprints.where(_has_vertices(F.col("geometry"), 3)), layer_crs(footprints, "footprint"), packed)
    shapes = shapes.where((F.col("xmax") - F.col("xmin") <= 2 * R) & (F.col("ymax") - F.col("ymin") <= 2 * R))
    shapes = shapes.withColumns({c: cell_of(F.col(v), spec.cell_size) for c, v in (("cx", "x0"), ("cy", "y0"))}).drop("x0", "y0")
    # Stored, as cells are counted before the join.
    shapes = stored(shapes.where(F.col("cx").isNotNull() & F.col("cy").isNotNull()), "footprint-outlines")
    probes = probe_cells(probes, probe_key, R, spec.cell_size)
    return salt_hot_cells(shapes, probes, ["building_id"], probe_key, spec)


def _within_pairs(
    probes: DataFrame,
    probe_key: list[str],
    footprints: DataFrame,
    max_radius: float,
    spec: GridSpec,
    dedupe: bool,
    attributes: Sequence[str] = (),
    radii: Sequence[int] = (),
) -> DataFrame:
    """Pairs (probe, footprint) with the footprint wholly inside the probe's largest buffer.

    ``probes`` carries ``lx, ly`` and ``probe_key``.
    With ``dedupe`` footprints with equal geometry and ``attributes`` are one
    row with ``mult`` copies instead of a ``building_id``. With ``radii``
    ``reach_m`` only tells which of these buffers hold the footprint: the vertices
    are looked at where a buffer's edge crosses the footprint's box.
    """
    R = float(max_radius)
    shapes_s, probes_s = _salted_outlines(probes, probe_key, footprints, R, spec)
    # Collapsing copies after the salted repartition reuses its partitioning: no extra shuffle.
    if dedupe:
        # Two hashes, of 96 bits together, stand for the outline.
        same = [F.xxhash64("verts", "bldg_area_m2").alias("_h"), F.hash("verts").alias("_g")]
        shapes_s = shapes_s.groupBy(*JOIN_COLS, *same, *attributes).agg(
            F.count(F.lit(1)).alias("mult"), *[F.first(c).alias(c) for c in ("verts", "bldg_area_m2", *BOX)]).drop("_h", "_g")
    pairs = shapes_s.join(probes_s, JOIN_COLS).where(
        (F.col("xmin") >= F.col("lx") - R)
        & (F.col("xmax") <= F.col("lx") + R)
        & (F.col("ymin") >= F.col("ly") - R)
        & (F.col("ymax") <= F.col("ly") + R)
    )
    reach = G.max_reach(F.col("verts"), F.col("lx"), F.col("ly"))
    if radii:
        near, far = box_distances(F.col("lx"), F.col("ly"), *map(F.col, BOX))
        pairs = pairs.withColumns({"_near": near, "_far": far})
        near, far = F.col("_near"), F.col("_far")
        crossed = F.greatest(*[(far > r * SURELY_INSIDE) & (near <= r) for r in radii], F.lit(False))
        # The farthest vertex decides, unless it lies between the 64-gon and the circle around it.
        pairs = pairs.withColumn("_far", F.when(crossed, G.farthest_vertex(F.col("verts"), F.col("lx"), F.col("ly"))).otherwise(far))
        close = F.greatest(*[far.between(r * SURELY_INSIDE, r * (1 + 1e-9)) for r in radii], F.lit(False))
        reach = F.when(close, reach).otherwise(far)
    # A filter on generated columns stays above them; on others it would work the reach out a second time.
    pairs = pairs.select("*", F.inline(F.array(F.struct(reach.alias("reach_m"))))).drop("_near", "_far")
    return pairs.where(F.col("reach_m") <= R).drop(*JOIN_COLS, "verts", "xmin", "xmax", "ymin", "ymax")


def building_location_features(
    points: DataFrame,
    footprints: DataFrame | PreparedLayer,
    radii=(50, 100, 200),
    spec: GridSpec | None = None,
) -> DataFrame:
    """Per distinct point position: footprint count and area within each radius.

    ``footprints`` is the layer itself or its :func:`prepare_footprints` form.
    Only positions with at least one footprint within the largest radius get a row.
    """
    radii = sorted(int(r) for r in radii)
    if isinstance(footprints, PreparedLayer):
        spec = footprints.spec_for(max(radii), spec)
        probes = probe_cells(point_locations(points), LOC, max(radii), spec.cell_size)
        trees, probes = salt_hot_cells(footprints.near(probes), probes, ["px", "py", "part"], LOC, spec)
        return sums_in_buffers(trees.join(probes, JOIN_COLS), radii, LOC)
    spec = spec or default_grid(max(radii))
    footprints = footprints.select("building_id", "geometry")
    shapes, probes = _salted_outlines(point_locations(points), LOC, footprints, max(radii), spec, packed=True)
    shapes = shapes.groupBy(*JOIN_COLS, "verts", "bldg_area_m2", *BOX).agg(F.count(F.lit(1)).alias("mult"))
    # Each footprint meets all positions around its cell in a few rows.
    places = probes.groupBy(*JOIN_COLS).agg(F.collect_list(F.struct(*LOC)).alias("places"))
    slices = F.transform(F.sequence(F.lit(0), F.floor((F.size("places") - 1) / PLACES).cast("int")),
                         lambda i: F.slice("places", i * PLACES + 1, PLACES))
    places = places.select(*JOIN_COLS, F.explode(slices).alias("places"))
    found = sums_within(shapes.join(places, JOIN_COLS).drop(*JOIN_COLS), radii)
    return found.groupBy(*LOC).agg(*[F.sum(c).alias(c) for c in found.columns if c not in LOC])


def height_location_features(points: DataFrame, footprints: DataFrame, radii=(50, 100, 200),
                             height: str = "height_m", spec: GridSpec | None = None) -> DataFrame:
    """Per distinct point position and radius: footprints of known height, their mean height and built volume.

    A height that is null, not finite or not above zero is unknown.
    """
    radii = sorted(int(r) for r in radii)
    h = F.col(height)
    known = footprints.where(G.is_finite(h) & (h > 0)).select("building_id", "geometry", h.alias("height"))
    pairs = _within_pairs(point_locations(points), LOC, known, max(radii), spec or default_grid(max(radii)),
                          dedupe=True, attributes=["height"], radii=radii)
    aggs = []
    for r in radii:
        total = lambda value: F.sum(F.when(F.col("reach_m") <= float(r), value))
        n = total(F.col("mult"))
        aggs += [n.alias(f"bldg_known_{r}m"),
                 (total(F.col("mult") * F.col("height")) / n).alias(f"bldg_height_m_{r}m"),
                 total(F.col("mult") * F.col("bldg_area_m2") * F.col("height")).alias(f"bldg_volume_m3_{r}m")]
    return pairs.groupBy(*LOC).agg(*aggs)


def within_pairs(
    points: DataFrame,
    footprints: DataFrame,
    radii=(50, 100, 200),
    spec: GridSpec | None = None,
) -> DataFrame:
    """Every (point, footprint, radius) with the footprint wholly inside the point's buffer."""
    radii = sorted(int(r) for r in radii)
    spec = spec or default_grid(max(radii))
    probes = with_location(points).select("point_id", *LOC).where(F.col("lx").isNotNull())
    pairs = _within_pairs(
        probes, ["point_id"], footprints.select("building_id", "geometry"), max(radii), spec,
        dedupe=False,
    )
    rad = F.explode(F.array(*[F.lit(r) for r in radii])).alias("radius_m")
    return (
        pairs.select("point_id", "building_id", "reach_m", "bldg_area_m2", rad)
        .where(F.col("reach_m") <= F.col("radius_m"))
        .select("point_id", "building_id", "radius_m", "reach_m", "bldg_area_m2")
    )


# --------------------------------------------------------- intersects join
def _road_shapes(roads: DataFrame) -> DataFrame:
    """Roads with vertices, under ``rkey``: equal for copies and for a line and its reverse.

    The two directed edges of a two-way street are such a pair; intersection
    and lengths do not depend on direction, so both get the same vertex order.
    """
    rev = F.reverse(F.transform(F.col("geometry"), lambda part: F.reverse(part)))
    shapes = roads.where(_has_vertices(F.col("geometry"), 2)).withColumn("geometry", F.least(F.col("geometry"), rev))
    # Two hashes, of 96 bits together, stand for the geometry, which then need not be shuffled.
    return shapes.withColumn("rkey", F.struct(F.xxhash64("geometry").alias("h"), F.hash("geometry").alias("g")))


def segment_cells(radius: float, size: float) -> Column:
    """All cells within ``radius`` of the segment from ``ax, ay`` to ``bx, by``, and maybe some others near it.

    A long segment is cut into pieces no longer than a cell before covering,
    so a long diagonal does not claim its whole bounding box.
    """
    ax, ay, bx, by = (F.col(c) for c in ("ax", "ay", "bx", "by"))
    n = F.greatest(F.ceil(F.hypot(bx - ax, by - ay) / size), F.lit(1))

    def piece_cells(j: Column) -> Column:
        (x0, y0), (x1, y1) = ((ax + t * (bx - ax), ay + t * (by - ay)) for t in (j / n, (j + 1) / n))
        return cells_of_box(F.least(x0, x1) - radius, F.least(y0, y1) - radius, F.greatest(x0, x1) + radius,
                            F.greatest(y0, y1) + radius, size)

    return F.array_distinct(F.flatten(F.transform(F.sequence(F.lit(0), n.cast("int") - 1), piece_cells)))


def prepare_roads(roads: DataFrame, max_radius: float, spec: GridSpec | None = None) -> PreparedLayer:
    """Road segments keyed by every cell within ``max_radius``; a line, its reverse and copies are one shape."""
    spec = spec or default_grid(max_radius)
    shapes = _road_shapes(roads.select("geometry")).groupBy("rkey").agg(
        F.first("geometry").alias("geometry"), F.count(F.lit(1)).alias("mult"))
    cells = segments_in_cells(shapes, layer_crs(roads, "road"), float(max_radius), spec.cell_size)
    return PreparedLayer(cells, float(max_radius), spec.cell_size)


def _intersect_pairs(
    probes: DataFrame,
    probe_key: list[str],
    roads: DataFrame | PreparedLayer,
    radii: list[int],
    clip_radii: list[int],
    spec: GridSpec,
    dedupe: bool,
) -> DataFrame:
    """Per (probe, road): whether it meets each radius buffer and its clipped lengths.

    Columns: probe_key, rkey, mult, road_len_m, ``meets_{r}`` per radius and
    ``clip_{r}`` per clip radius. Only pairs meeting the largest buffer are kept.
    """
    R = float(max(radii))
    size = spec.cell_size
    probes = probes.withColumn("cx", cell_of(F.col("lx"), size)).withColumn("cy", cell_of(F.col("ly"), size))
    if isinstance(roads, PreparedLayer):
        segs_s, probes_s = salt_hot_cells(roads.near(probes), probes, ["rkey"], probe_key, spec)
    else:
        shapes = _road_shapes(roads) if dedupe else roads.where(_has_vertices(F.col("geometry"), 2)).withColumns(
            {"rkey": F.col("road_id"), "mult": F.lit(1).cast("long")})
        segs = segments_in_cells(shapes, layer_crs(roads, "road"), R, size)
        # All segments of a road get the same salt, and only those near a probe are shuffled.
        segs_s, probes_s = salt_hot_cells(segs, probes, ["road_id"], probe_key, spec)
        if dedupe:
            ends = ["ax", "ay", "bx", "by"]
            segs_s = segs_s.groupBy(*JOIN_COLS, "rkey", "seg").agg(
                F.count(F.lit(1)).alias("mult"), *[F.first(c).alias(c) for c in ("road_len_m", *ends)])
    cand = segs_s.join(probes_s, JOIN_COLS)
    ax = F.col("ax") - F.col("lx")
    ay = F.col("ay") - F.col("ly")
    cand = cand.select(
        *probe_key, *[c for c in LOC if c not in probe_key], "rkey", "salt_shape", "mult", "road_len_m",
        ax.alias("rax"), ay.alias("ray"),
        (F.col("bx") - F.col("ax")).alias("rdx"), (F.col("by") - F.col("ay")).alias("rdy"),
    )
    a_x, a_y, d_x, d_y = F.col("rax"), F.col("ray"), F.col("rdx"), F.col("rdy")
    cand = cand.withColumn("dist", G.segment_distance(a_x, a_y, d_x, d_y)).where(F.col("dist") <= R)
    cand = cand.withColumns({
        "seg_len": F.hypot(d_x, d_y),
        "reach_a": G.reach(a_x, a_y),
        "reach_b": G.reach(a_x + d_x, a_y + d_y),
    })
    dist, ra, rb = F.col("dist"), F.col("reach_a"), F.col("reach_b")
    for r in clip_radii:
        cand = G.with_clip(cand, "rax", "ray", "rdx", "rdy", r, f"c{r}", G.needs_length_clip(dist, ra, rb, r))
    found = {f"meets_{r}": G.segment_meets(a_x, a_y, d_x, d_y, dist, ra, rb, r) for r in radii}
    for r in clip_radii:
        lo, hi, ok = F.col(f"c{r}_lo"), F.col(f"c{r}_hi"), F.col(f"c{r}_ok")
        found[f"clip_{r}"] = G.segment_clipped_length(F.col("seg_len"), dist, ra, rb, lo, hi, ok, r)
    # Worked out before the grouping: its own code stays short enough to be compiled.
    cand = cand.select(*dict.fromkeys([*probe_key, "rkey", "salt_shape", "mult", "road_len_m"]),
                       *[value.alias(c) for c, value in found.items()])
    aggs = [F.first(c).alias(c) for c in ("mult", "road_len_m")]
    aggs += [(F.max if c.startswith("meets") else F.sum)(c).alias(c) for c in found]
    # Copies of a road may have different salts; each salt holds its own number of them.
    out = cand.groupBy(*probe_key, "rkey", "salt_shape").agg(*aggs).drop("salt_shape")
    return out.where(F.col(f"meets_{int(R)}"))


def road_location_features(
    points: DataFrame,
    roads: DataFrame | PreparedLayer,
    radii=(50, 100, 200),
    clip_radii=(200,),
    spec: GridSpec | None = None,
    unclipped_prefix: str = "road_len_m",
    clipped_prefix: str = "road_clip_m",
    count_prefix: str | None = None,
) -> DataFrame:
    """Per distinct point position: whole length of roads touching each buffer, and clipped lengths.

    Columns ``{unclipped_prefix}_{r}m`` for each radius (the whole planar
    length of every touching edge, both directions of two-way streets) and
    ``{clipped_prefix}_{r}m`` for each clip radius (only the part inside);
    with ``count_prefix`` also the number of touching edges per radius.
    ``roads`` is the layer itself or its :func:`prepare_roads` form for the
    largest of all radii. Only positions with at least one touching road get a row.
    """
    radii = sorted(int(r) for r in radii)
    clip_radii = sorted(int(r) for r in clip_radii)
    all_radii = sorted(set(radii) | set(clip_radii))
    if isinstance(roads, PreparedLayer):
        spec = roads.spec_for(max(all_radii), spec)
    else:
        spec = spec or default_grid(max(all_radii))
        roads = roads.select("road_id", "geometry")
    pairs = _intersect_pairs(point_locations(points), LOC, roads, all_radii, clip_radii, spec, dedupe=True)
    aggs = []
    for r in radii:
        aggs.append(
            F.sum(F.when(F.col(f"meets_{r}"), F.col("mult") * F.col("road_len_m")).otherwise(0.0)).alias(
                f"{unclipped_prefix}_{r}m"
            )
        )
    for r in clip_radii:
        aggs.append(F.sum(F.col("mult") * F.col(f"clip_{r}")).alias(f"{clipped_prefix}_{r}m"))
    if count_prefix:
        for r in radii:
            aggs.append(
                F.sum(F.when(F.col(f"meets_{r}"), F.col("mult")).otherwise(0)).cast("long").alias(
                    f"{count_prefix}_{r}m"
                )
            )
    return pairs.groupBy(*LOC).agg(*aggs)


def intersect_pairs(
    points: DataFrame,
    roads: DataFrame,
    radii=(50, 100, 200),
    clip_radii=(),
    spec: GridSpec | None = None,
) -> DataFrame:
    """Per (point, road): ``road_len_m``, ``meets_{r}`` flags and ``clip_{r}`` lengths."""
    radii = sorted(int(r) for r in radii)
    clip_radii = sorted(int(r) for r in clip_radii)
    all_radii = sorted(set(radii) | set(clip_radii))
    spec = spec or default_grid(max(all_radii))
    probes = with_location(points).select("point_id", *LOC).where(F.col("lx").isNotNull())
    pairs = _intersect_pairs(
        probes, ["point_id"], roads.select("road_id", "geometry"), all_radii, clip_radii, spec,
        dedupe=False,
    )
    return pairs.withColumnRenamed("rkey", "road_id").drop("mult")


def road_pairs(places: DataFrame, key: list[str], roads: DataFrame, radii=(50, 100, 200), clip_radii=()) -> DataFrame:
    """As :func:`intersect_pairs` for places with a projected position ``lx, ly``; ``road_id`` may have any type."""
    radii = sorted({int(r) for r in (*radii, *clip_radii)})
    pairs = _intersect_pairs(places, key, roads.select("road_id", "geometry"), radii, sorted(map(int, clip_radii)),
                             default_grid(max(radii)), dedupe=False)
    return pairs.withColumnRenamed("rkey", "road_id").drop("mult")


def buffers(points: DataFrame, radii=(50, 100, 200)) -> DataFrame:
    """The 64-gon buffer of each radius around each point with finite coordinates."""
    pts = with_location(points).where(F.col("lx").isNotNull())
    rad = F.explode(F.array(*[F.lit(int(r)) for r in sorted(radii)])).alias("radius_m")
    return pts.select("point_id", "lx", "ly", rad).select(
        "point_id",
        "radius_m",
        G.buffer_polygon(F.col("lx"), F.col("ly"), F.col("radius_m").cast("double")).alias("geometry"),
    )


__all__ = [
    "with_location",
    "point_locations",
    "building_location_features",
    "height_location_features",
    "within_pairs",
    "road_location_features",
    "intersect_pairs",
    "road_pairs",
    "buffers",
]

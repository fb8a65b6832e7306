"""Density features per survey point: building count and area, road length, at several radii.

Every survey point keeps its row and columns; features are appended in a fixed
order and points without matches, or without usable coordinates, get zeros.
The spatial work happens once per distinct position (see
:mod:`heatgrid.operators.spatial`); the per-position results are joined back
to the points on the projected position, a single equi-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heatgrid.operators import spatial
from heatgrid.operators.grid import GridSpec
from heatgrid.schema import DEFAULT_RADII, building_feature_names, road_feature_names


def join_positions(points: DataFrame, loc_features: DataFrame) -> DataFrame:
    """All points with the features of their position, null where it has none.

    Points without a position match nothing; a number hashed from their columns
    keeps them from meeting in one task.
    """
    x, y = spatial.LOC
    located = spatial.with_location(points)
    hashed = F.xxhash64(*[f.name for f in points.schema if not isinstance(f.dataType, T.MapType)])
    apart = F.when(F.col(x).isNull(), F.pmod(hashed, F.lit(10_000)) + 1).otherwise(0)
    located = located.withColumns({"_apart": apart, x: F.coalesce(x, F.lit(0.0)), y: F.coalesce(y, F.lit(0.0))})
    return located.join(loc_features.withColumn("_apart", F.lit(0).cast("long")), [x, y, "_apart"], "left").drop("_apart")


def _zero_filled(points: DataFrame, loc_features: DataFrame, columns: list[str],
                 types: dict[str, str]) -> DataFrame:
    """Left-join per-position features onto the points and fill missing values with zero."""
    original = points.columns
    joined = join_positions(points, loc_features)
    out = [F.col(c) for c in original]
    for c in columns:
        zero = F.lit(0).cast(types[c])
        out.append(F.coalesce(F.col(c).cast(types[c]), zero).alias(c))
    return joined.select(*out)


def _types(columns: list[str]) -> dict[str, str]:
    return {c: ("bigint" if c.startswith("bldg_count") else "double") for c in columns}


def building_features(points: DataFrame, footprints: DataFrame, radii=DEFAULT_RADII,
                      spec: GridSpec | None = None) -> DataFrame:
    """Append ``bldg_count_{r}m`` and ``bldg_area_m2_{r}m`` for each radius, ascending.

    A footprint counts for a point when it lies wholly inside the point's
    64-gon buffer; copies under other ids count again.
    """
    cols = building_feature_names(radii)
    loc = spatial.building_location_features(points, footprints, radii, spec)
    return _zero_filled(points, loc, cols, _types(cols))


def building_count_feature(points: DataFrame, footprints: DataFrame, radius: int = 100,
                           spec: GridSpec | None = None) -> DataFrame:
    """Append only ``bldg_count_{radius}m``."""
    col = f"bldg_count_{int(radius)}m"
    loc = spatial.building_location_features(points, footprints, [radius], spec).select(*spatial.LOC, col)
    return _zero_filled(points, loc, [col], _types([col]))


def building_height_features(points: DataFrame, footprints: DataFrame, radii=DEFAULT_RADII) -> DataFrame:
    """Append per radius the number, mean height and built volume of the footprints whose height is known.

    Without such footprints number and volume are 0 and the mean is null.
    """
    loc = spatial.height_location_features(points, footprints, radii)
    added = [c for c in loc.columns if c not in spatial.LOC]
    filled = [F.col(c) if c.startswith("bldg_height") else F.coalesce(c, F.lit(0)).alias(c) for c in added]
    return join_positions(points, loc).select(*points.columns, *filled)


def road_features(points: DataFrame, roads: DataFrame, radii=DEFAULT_RADII,
                  spec: GridSpec | None = None) -> DataFrame:
    """Append the unclipped ``road_len_m_{r}m``: whole length of every edge touching each buffer."""
    cols = road_feature_names(radii)
    loc = spatial.road_location_features(points, roads, radii, clip_radii=(), spec=spec)
    return _zero_filled(points, loc, cols, _types(cols))


def clipped_road_features(points: DataFrame, roads: DataFrame, radii=DEFAULT_RADII,
                          spec: GridSpec | None = None, prefix: str = "road_clip_m") -> DataFrame:
    """Append ``{prefix}_{r}m``: road length inside each buffer, clipped to the 64-gon."""
    radii = sorted(int(r) for r in radii)
    cols = [f"{prefix}_{r}m" for r in radii]
    loc = spatial.road_location_features(
        points, roads, radii=(), clip_radii=radii, spec=spec, clipped_prefix=prefix
    ).select(*spatial.LOC, *cols)
    return _zero_filled(points, loc, cols, _types(cols))


def feature_table(points: DataFrame, footprints: DataFrame, roads: DataFrame, radii=DEFAULT_RADII,
                  clipped_radii=(200,), spec: GridSpec | None = None) -> DataFrame:
    """The model's feature table: input columns, building features, then road lengths.

    Road length is the whole length of touching edges at each radius, except
    at the radii in ``clipped_radii`` where it is the length inside the buffer.
    Both feature sets are aggregated per position and share one join back to
    the points.
    """
    radii = sorted(int(r) for r in radii)
    clipped = sorted(int(r) for r in clipped_radii if int(r) in radii)
    unclipped = [r for r in radii if r not in clipped]
    bcols = building_feature_names(radii)
    rcols = road_feature_names(radii)
    bloc = spatial.building_location_features(points, footprints, radii, spec)
    rloc = spatial.road_location_features(
        points, roads, radii=unclipped, clip_radii=clipped, spec=spec,
        unclipped_prefix="road_len_m", clipped_prefix="road_len_m",
    ).select(*spatial.LOC, *rcols)
    loc = bloc.join(rloc, spatial.LOC, "full")
    return _zero_filled(points, loc, bcols + rcols, _types(bcols + rcols))


def whole_and_clipped_features(points: DataFrame, footprints: DataFrame, roads: DataFrame, radii=DEFAULT_RADII,
                               clipped_radii=(200,)) -> DataFrame:
    """Building features, whole road lengths at every radius, and ``road_clip_m_{r}m`` at ``clipped_radii``."""
    cols = building_feature_names(radii) + road_feature_names(radii) + [f"road_clip_m_{int(r)}m" for r in clipped_radii]
    loc = spatial.building_location_features(points, footprints, radii).join(
        spatial.road_location_features(points, roads, radii, clipped_radii), spatial.LOC, "full")
    return _zero_filled(points, loc, cols, _types(cols))


def merge_features(building_table: DataFrame, road_table: DataFrame, clipped_table: DataFrame,
                   radii=DEFAULT_RADII, clipped_radius: int = 200) -> DataFrame:
    """Join building and road feature tables of the same points on ``point_id``.

    The road column at ``clipped_radius`` is taken from ``clipped_table``
    instead of the unclipped one; points missing on a road side get 0.0.
    """
    radii = sorted(int(r) for r in radii)
    keep = [f"road_len_m_{r}m" for r in radii if r != clipped_radius]
    road = road_table.select("point_id", *keep)
    clip_col = f"road_len_m_{clipped_radius}m"
    clip = clipped_table.select("point_id", clip_col)
    out = building_table.join(road, "point_id", "left").join(clip, "point_id", "left")
    cols = [F.col(c) for c in building_table.columns]
    for r in radii:
        c = f"road_len_m_{r}m"
        cols.append(F.coalesce(F.col(c), F.lit(0.0)).alias(c))
    return out.select(*cols)

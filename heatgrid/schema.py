"""Shared types, column names and layer conventions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

CRS_LONLAT = "EPSG:4326"
CRS_WEB_MERCATOR = "EPSG:3857"

# Radii of the density features, in Web Mercator units.
DEFAULT_RADII = (50, 100, 200)

# Heat classes in the sorted order used for label codes and report rows.
HEAT_CLASSES = ("High", "Low", "Medium")

XY = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
LINE = T.ArrayType(T.ArrayType(XY))  # parts, vertices
POLYGON = T.ArrayType(T.ArrayType(T.ArrayType(XY)))  # parts, rings, vertices

# Accepted coordinate column names, in order of preference.
LATITUDE_ALIASES = ("Latitude", "latitude", "LAT", "lat")
LONGITUDE_ALIASES = ("Longitude", "longitude", "LON", "lon")

LABEL = "UHI_Class"
POINT_ID = "point_id"

POINT_COLUMNS = (
    "point_id",
    "Longitude",
    "Latitude",
    "UHI_Class",
    "station",
    "surveyed_at",
    "loaded_at",
    "remarks",
)


def building_feature_names(radii=DEFAULT_RADII) -> list[str]:
    cols = []
    for r in sorted(radii):
        cols += [f"bldg_count_{r}m", f"bldg_area_m2_{r}m"]
    return cols


def road_feature_names(radii=DEFAULT_RADII) -> list[str]:
    return [f"road_len_m_{r}m" for r in sorted(radii)]


def feature_names(radii=DEFAULT_RADII) -> list[str]:
    """The nine model features: building count and area per radius, then road length per radius."""
    return building_feature_names(radii) + road_feature_names(radii)


def with_crs(df: DataFrame, column: str = "geometry", crs: str = CRS_LONLAT) -> DataFrame:
    """Record the coordinate reference system of a geometry column in its field metadata."""
    meta = dict(df.schema[column].metadata)
    meta["crs"] = crs
    return df.withMetadata(column, meta)


def crs_of(df: DataFrame, column: str = "geometry") -> str | None:
    return df.schema[column].metadata.get("crs")


def layer_crs(layer: DataFrame, name: str, default: str | None = CRS_LONLAT) -> str:
    """The system a layer is stored in, ``default`` if none is recorded; any but the two known ones is an error."""
    crs = crs_of(layer) or default
    if crs not in (CRS_LONLAT, CRS_WEB_MERCATOR):
        raise ValueError(f"The {name} layer is stored in {crs or 'no recorded system'}, "
                         f"not in {CRS_LONLAT} or {CRS_WEB_MERCATOR}.")
    return crs

"""Readers and writers for the point, footprint and road layers.

Layers are Parquet tables with nested geometry columns. The coordinate
reference system is kept in the geometry field's metadata, which Spark stores
in the Parquet schema, so a written layer reads back with its CRS.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatgrid.schema import CRS_LONLAT, crs_of, with_crs

# Quotes are doubled and blanks kept, as common CSV readers expect.
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
OPTIONAL_ROAD_COLUMNS = ("highway", "name", "length")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(jpath).isDirectory()


def read_table(spark: SparkSession, path: str, what: str = "table") -> DataFrame:
    """Read a Parquet table; a missing path raises ``FileNotFoundError``."""
    if not _exists(spark, path):
        raise FileNotFoundError(f"{what} not found: {path}")
    return spark.read.parquet(path)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def ingest_footprints(spark: SparkSession, path: str, crs: str = CRS_LONLAT) -> DataFrame:
    """All footprint sheets as one building layer, attributes kept, with ``geometry_ok``.

    ``geometry_ok`` is false when the geometry is null, has no parts, or every
    ring has fewer than four vertices. The CRS is recorded on the geometry.
    """
    df = read_table(spark, path, "footprint source")
    geom = F.col("geometry")
    rings = F.flatten(geom)
    usable = F.exists(rings, lambda ring: F.size(ring) >= 4)
    ok = geom.isNotNull() & (F.size(geom) > 0) & F.coalesce(usable, F.lit(False))
    return with_crs(df.withColumn("geometry_ok", ok), "geometry", crs_of(df) or crs)


def select_layer_columns(roads: DataFrame, keep_geometry: bool = True) -> DataFrame:
    """``road_id``, then whichever of geometry, highway, name, length exist, in that order."""
    wanted = (["geometry"] if keep_geometry else []) + list(OPTIONAL_ROAD_COLUMNS)
    present = [c for c in wanted if c in roads.columns]
    return roads.select("road_id", *present)


def ingest_road_layer(spark: SparkSession, path: str, crs: str = CRS_LONLAT) -> DataFrame:
    """The stored road layer for feature jobs: every directed edge, nothing deduplicated."""
    df = read_table(spark, path, "road layer")
    out = select_layer_columns(df)
    return with_crs(out, "geometry", crs_of(df) or crs)


def write_layer(df: DataFrame, path: str, crs: str = CRS_LONLAT, geometry: str = "geometry") -> None:
    """Write a layer as Parquet, replacing any earlier one, with the CRS on its geometry."""
    with_crs(df, geometry, crs_of(df, geometry) or crs).write.mode("overwrite").parquet(path)


def write_roads(spark: SparkSession, roads: DataFrame, path: str, crs: str = CRS_LONLAT) -> DataFrame:
    """Store the road layer (road_id and the present layer columns) and return it read back."""
    write_layer(select_layer_columns(roads), path, crs)
    return spark.read.parquet(path)


def write_table_csv(df: DataFrame, path: str, drop_geometry: bool = True) -> None:
    """Write a table as header-bearing CSV parts, replacing earlier output, without an index column.

    Geometry and other nested columns have no CSV form and are left out.
    """
    flat = [
        f.name for f in df.schema.fields
        if not (drop_geometry and f.dataType.typeName() in ("array", "struct", "map"))
    ]
    df.select(*flat).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_table_csv(spark: SparkSession, path: str) -> DataFrame:
    """A table written by :func:`write_table_csv`, as text columns."""
    return spark.read.options(**CSV_OPTIONS, multiLine=True).csv(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").json(path)

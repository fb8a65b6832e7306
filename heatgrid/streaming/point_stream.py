"""Structured Streaming jobs over arriving survey readings.

Readings arrive as Parquet files in a source folder. Each micro-batch is
processed with ``foreachBatch``, and every batch writes its output under a
folder named after the batch id with overwrite semantics. A batch that is
replayed after a failure (Spark re-runs the last uncommitted batch from the
checkpointed offsets) therefore rewrites the same folder with the same rows:
no reading is lost and none is emitted twice.

Feature computation joins each batch against fixed footprint and road layers
with the same grid joins as the batch jobs, so a reading's features do not
depend on when it arrives: late readings are processed like any other. Given
a ``layers_dir``, the layers are projected, collapsed and keyed by grid cell
once when the stream starts and stored there; every batch then joins the
stored tables instead of preparing the layers again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from heatgrid.operators import features as feat
from heatgrid.operators import spatial
from heatgrid.schema import DEFAULT_RADII, LABEL


# Stored readings that one batch takes; a batch takes one file at least.
BATCH_BYTES = 256 << 20


def reading_stream(spark: SparkSession, source_dir: str, schema, glob: str | None = None,
                   batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Arriving readings: Parquet files in ``source_dir`` (optionally only names matching ``glob``).

    Batches are cut by size, so readings in many small files don't pay the fixed cost of a batch for every file.
    """
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(source_dir)


def prepare_layers(footprints: DataFrame, roads: DataFrame, layers_dir: str, radii=DEFAULT_RADII):
    """Prepare both fixed layers for the largest radius, store them below ``layers_dir`` and read them back."""
    r = max(int(x) for x in radii)
    return (
        spatial.prepare_footprints(footprints, r).stored(os.path.join(layers_dir, "footprints")),
        spatial.prepare_roads(roads, r).stored(os.path.join(layers_dir, "roads")),
    )


def _fixed_layers(footprints, roads, layers_dir: str | None):
    if layers_dir is None:
        return footprints, roads
    return prepare_layers(footprints, roads, layers_dir)


def _run(query: StreamingQuery, until_done: bool) -> StreamingQuery:
    if until_done:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(f"stream failed: {query.exception()}")
    return query


def start_point_features(readings: DataFrame, footprints: DataFrame, roads: DataFrame, out_dir: str,
                         checkpoint_dir: str, available_now: bool = True,
                         layers_dir: str | None = None) -> StreamingQuery:
    """Compute the nine density features of every arriving reading and append them to ``out_dir``.

    With ``layers_dir`` the fixed layers are prepared and stored once at the
    start; without it each batch prepares them inside its feature join.
    """
    footprints, roads = _fixed_layers(footprints, roads, layers_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table = feat.feature_table(batch, footprints, roads)
        table.write.mode("overwrite").parquet(os.path.join(out_dir, f"batch={batch_id:08d}"))

    writer = readings.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return _run(writer.start(), available_now)


def read_point_features(spark: SparkSession, out_dir: str) -> DataFrame:
    """All rows the feature stream has written so far."""
    return spark.read.parquet(out_dir).drop("batch")


def start_class_distribution(readings: DataFrame, out_dir: str, checkpoint_dir: str,
                             available_now: bool = True) -> StreamingQuery:
    """Running count of readings per non-null heat class, kept in the stream's state store.

    After each batch the complete counts replace the stored snapshot in
    ``out_dir``; the state store and the checkpointed offsets make a restart
    continue without counting any reading twice.
    """
    counts = readings.where(F.col(LABEL).isNotNull()).groupBy(LABEL).agg(F.count(F.lit(1)).alias("count"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_dir)

    writer = (
        counts.writeStream.outputMode("complete").foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return _run(writer.start(), available_now)


def read_class_distribution(spark: SparkSession, out_dir: str) -> DataFrame:
    counts = spark.read.parquet(out_dir)
    # The window spans the stored snapshot: one row per class.
    n = F.count(F.lit(1)).over(Window.partitionBy())
    return counts.select(LABEL, F.col("count").cast("long"), n.cast("long").alias("n_classes"))


# ------------------------------------------------------------------ upsert
def newest_per_key(rows: DataFrame, key: str = "point_id", order=("loaded_at", "surveyed_at")) -> DataFrame:
    """One row per ``key``: the newest by ``order``, ties broken by the remaining columns.

    The choice depends only on the rows, so a replayed batch keeps the same
    row. The window holds the rows of one key of one batch.
    """
    present = [c for c in order if c in rows.columns]
    # Maps have no order; every other column takes part in the tie-break.
    rest = [f.name for f in rows.schema.fields
            if f.name != key and f.name not in present and not isinstance(f.dataType, T.MapType)]
    w = Window.partitionBy(key).orderBy(*[F.col(c).desc_nulls_last() for c in present + rest])
    return rows.withColumn("_newest", F.row_number().over(w)).where(F.col("_newest") == 1).drop("_newest")


def merge_by_key(updates: DataFrame, table_dir: str, batch: int, key: str = "point_id") -> str:
    """Add ``updates`` to the table under ``table_dir`` as partition ``batch``; returns the partition's folder.

    A key keeps its newest row (see :func:`newest_per_key`). Earlier batches
    are left as they are, so a merge costs the size of the batch. The same
    batch again replaces its own partition.
    """
    target = os.path.join(table_dir, f"batch={batch}")
    newest_per_key(updates, key).write.mode("overwrite").parquet(target)
    return target


def read_merged(spark: SparkSession, table_dir: str, key: str = "point_id") -> DataFrame:
    """The current table: per key, the row of its last batch.

    ``max_by`` combines rows before the shuffle, so a key that every batch
    updates is not collected into one task.
    """
    rows = spark.read.parquet(table_dir)
    cols = [c for c in rows.columns if c != "batch"]
    return rows.groupBy(key).agg(F.max_by(F.struct(*cols), "batch").alias("_row")).select("_row.*")


def start_feature_upsert(readings: DataFrame, footprints: DataFrame, roads: DataFrame, table_dir: str,
                         checkpoint_dir: str, available_now: bool = True,
                         layers_dir: str | None = None) -> StreamingQuery:
    """Keep a stored feature table current: each batch's features are merged in by ``point_id``.

    A batch replayed after a restart replaces its own partition, which leaves
    the table unchanged. Read it with :func:`read_merged`. ``layers_dir`` works as in
    :func:`start_point_features`.
    """
    footprints, roads = _fixed_layers(footprints, roads, layers_dir)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        table = feat.feature_table(batch, footprints, roads)
        merge_by_key(table, table_dir, batch_id)

    writer = readings.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return _run(writer.start(), available_now)


__all__ = [
    "reading_stream",
    "prepare_layers",
    "start_point_features",
    "read_point_features",
    "start_class_distribution",
    "read_class_distribution",
    "newest_per_key",
    "merge_by_key",
    "read_merged",
    "start_feature_upsert",
]

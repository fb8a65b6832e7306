"""Spark session settings and shared output folders."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on: UTC timestamps, adaptive execution with skew-join
# splitting and partition coalescing, and Arrow for pandas interchange. The
# feature jobs build large column expressions on the Python side; without the
# per-call debugging context each expression costs about a third of the JVM
# round trips.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Whether Spark deletes a query's shuffle files when the query ends, not when the session drops its last reference.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# The JVM never compiles a method of more bytes, and the long expressions of the spatial joins then run many times slower.
SHORT_METHODS = {"spark.sql.codegen.hugeMethodLimit": "8000"}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "heatgrid",
                  extra: dict | None = None) -> SparkSession:
    """A local session for development and tests, with a checkpoint folder when none is set."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    A cluster names it in ``spark.checkpoint.dir``; only when nothing is set
    (a local run) is a fresh folder created. On a cluster, a folder of the
    machine the session runs on would be out of the executors' reach, so a
    missing setting is an error there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and not sc.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a folder that all executors share.")
    if not configured:
        configured = tempfile.mkdtemp(prefix="heatgrid-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, below the shared checkpoint folder."""
    base = spark.conf.get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)
    return os.path.join(base.rstrip("/"), "heatgrid-output", job, uuid.uuid4().hex)


@contextmanager
def settings(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    """Run the jobs inside under ``conf``."""
    before = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Later steps read the files instead of computing the rows again, also after
    an executor is lost. What was shuffled for them is deleted at once.
    """
    spark, path = df.sparkSession, output_dir(df.sparkSession, name)
    with settings(spark, {SHUFFLE_CLEANUP: "true"}):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

import time
from pathlib import Path
from types import SimpleNamespace

import pytest

from heatgrid.session import SHORT_METHODS, SHUFFLE_CLEANUP, ensure_checkpoint_dir, settings, stored


def test_cluster_needs_a_shared_folder():
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default: default))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(session)


def test_stored_rows_leave_no_shuffle_files(spark):
    conf = spark.conf.get(SHUFFLE_CLEANUP, None)
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    files = lambda: {path for folder in folders for path in Path(folder).rglob("shuffle_*.data")}
    before = files()
    assert len(stored(spark.range(1000).repartition(5, "id"), "numbers").collect()) == 1000
    deadline = time.time() + 20
    while files() - before and time.time() < deadline:
        time.sleep(0.1)
    assert not files() - before and spark.conf.get(SHUFFLE_CLEANUP, None) == conf


def test_settings_hold_for_the_jobs_inside(spark):
    name = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(name)
    with settings(spark, SHORT_METHODS):
        assert int(spark.conf.get(name)) <= 8000
    assert spark.conf.get(name) == before

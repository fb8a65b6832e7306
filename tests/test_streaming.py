"""Streams resume after a stop without losing or repeating readings."""

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq

from heatgrid.operators import features as feat
from heatgrid.operators import stats
from heatgrid.plans import runners
from heatgrid.streaming import point_stream


def _arrivals(data_root, parts=4):
    """The odd point table cut into arrival files in loaded_at order."""
    table = pq.read_table(os.path.join(data_root, "odd", "heat_points.parquet"))
    table = table.take(pc.sort_indices(table, [("loaded_at", "ascending"), ("point_id", "ascending")]))
    step = -(-table.num_rows // parts)
    return [table.slice(i * step, step) for i in range(parts)]


def _layers(spark, data_root):
    d = os.path.join(data_root, "odd")
    return (spark.read.parquet(os.path.join(d, "heat_points.parquet")),
            spark.read.parquet(os.path.join(d, "footprints.parquet")),
            spark.read.parquet(os.path.join(d, "road_edges.parquet")))


def test_feature_stream_resumes(spark, data_root):
    pts, fp, rd = _layers(spark, data_root)
    work = tempfile.mkdtemp(prefix="heatgrid-stream-")
    src, out, ckpt = (os.path.join(work, n) for n in ("src", "out", "ckpt"))
    os.makedirs(src)
    parts = _arrivals(data_root)
    for i, part in enumerate(parts[:2]):
        pq.write_table(part, os.path.join(src, f"arrival-{i}.parquet"))
    point_stream.start_point_features(point_stream.reading_stream(spark, src, pts.schema), fp, rd, out, ckpt)
    assert point_stream.read_point_features(spark, out).count() == parts[0].num_rows + parts[1].num_rows
    for i, part in enumerate(parts[2:], start=2):
        pq.write_table(part, os.path.join(src, f"arrival-{i}.parquet"))
    # The resumed run joins layers prepared and stored once at its start.
    point_stream.start_point_features(point_stream.reading_stream(spark, src, pts.schema), fp, rd, out, ckpt,
                                      layers_dir=os.path.join(work, "layers"))
    got = point_stream.read_point_features(spark, out)
    expected = feat.feature_table(pts, fp, rd)
    assert got.count() == pts.count() == got.select("point_id").distinct().count()
    assert_same_rows(got.select(*expected.columns).collect(), expected.collect())


def assert_same_rows(got, expected):
    """Equal rows by point_id; sums of floats may differ in the last bits with the order of addition."""
    g = {r.point_id: r.asDict() for r in got}
    e = {r.point_id: r.asDict() for r in expected}
    assert g.keys() == e.keys()
    for k, row in e.items():
        for c, v in row.items():
            w = g[k][c]
            if isinstance(v, float) and isinstance(w, float):
                assert abs(v - w) <= 1e-9 * max(1.0, abs(v)), (k, c, v, w)
            else:
                assert v == w, (k, c, v, w)


def test_class_distribution_stream_resumes(spark, data_root):
    pts, _, _ = _layers(spark, data_root)
    work = tempfile.mkdtemp(prefix="heatgrid-stream-")
    src, out, ckpt = (os.path.join(work, n) for n in ("src", "out", "ckpt"))
    os.makedirs(src)
    parts = _arrivals(data_root, 3)
    for i, part in enumerate(parts):
        pq.write_table(part, os.path.join(src, f"arrival-{i}.parquet"))
        point_stream.start_class_distribution(point_stream.reading_stream(spark, src, pts.schema), out, ckpt)
    got = sorted(tuple(r) for r in point_stream.read_class_distribution(spark, out).collect())
    assert got == sorted(tuple(r) for r in stats.class_distribution(pts).collect())


def test_upsert_replay_is_idempotent(spark, data_root):
    pts, fp, rd = _layers(spark, data_root)
    table_dir = os.path.join(tempfile.mkdtemp(prefix="heatgrid-upsert-"), "table")
    full = feat.feature_table(pts, fp, rd).cache()
    first = full.where("point_id % 2 = 0")
    point_stream.merge_by_key(first, table_dir, 1)
    point_stream.merge_by_key(full, table_dir, 2)
    once = sorted(point_stream.read_merged(spark, table_dir).collect())
    point_stream.merge_by_key(full, table_dir, 2)  # the same batch again
    assert sorted(point_stream.read_merged(spark, table_dir).collect()) == once == sorted(full.collect())


def test_merge_replaces_and_inserts(spark):
    # Made-up feature rows: point 1 is updated by every batch, point 2 by the last, point 3 only inserted.
    table_dir = os.path.join(tempfile.mkdtemp(prefix="heatgrid-merge-"), "table")
    batches = [
        [(1, "t1", 1.0), (2, "t1", 2.0)],
        [(1, "t2", 10.0), (3, "t2", 3.0)],
        # The key repeated within the batch keeps its newest row.
        [(1, "t3", 100.0), (1, "t4", 7.0), (2, "t3", None)],
    ]
    expected = [
        [(1, "t1", 1.0), (2, "t1", 2.0)],
        [(1, "t2", 10.0), (2, "t1", 2.0), (3, "t2", 3.0)],
        [(1, "t4", 7.0), (2, "t3", None), (3, "t2", 3.0)],
    ]
    for number, (rows, current) in enumerate(zip(batches, expected)):
        batch = spark.createDataFrame(rows, "point_id long, loaded_at string, f double")
        point_stream.merge_by_key(batch, table_dir, number)
        assert sorted(tuple(r) for r in point_stream.read_merged(spark, table_dir).collect()) == current


def test_upsert_stream_resumes(spark, data_root):
    points, footprints, roads = _layers(spark, data_root)
    work = tempfile.mkdtemp(prefix="heatgrid-upsert-")
    source, table_dir, checkpoint = (os.path.join(work, n) for n in ("source", "table", "checkpoint"))
    os.makedirs(source)
    for i, part in enumerate(_arrivals(data_root, 2)):
        pq.write_table(part, os.path.join(source, f"arrival-{i}.parquet"))
        readings = point_stream.reading_stream(spark, source, points.schema)
        point_stream.start_feature_upsert(readings, footprints, roads, table_dir, checkpoint)
    written = spark.read.parquet(table_dir)
    assert written.select("batch").distinct().count() == 2 and written.count() == points.count()
    counts = lambda t: sorted(t.select("point_id", "bldg_count_200m").collect())
    assert counts(point_stream.read_merged(spark, table_dir)) == counts(feat.feature_table(points, footprints, roads))


def test_newest_per_key_is_deterministic(spark):
    # Made-up readings: point 1 arrives three times, twice with the same load time.
    rows = [
        (1, "2024-01-01 00:00:00", "2023-12-31 00:00:00", "a"),
        (1, "2024-01-02 00:00:00", "2023-12-31 00:00:00", "b"),
        (1, "2024-01-02 00:00:00", "2023-12-31 00:00:00", "c"),
        (2, None, None, "x"),
        (2, "2024-01-01 00:00:00", None, "y"),
        (3, "2024-01-01 00:00:00", "2023-12-30 00:00:00", "z"),
    ]
    df = spark.createDataFrame(rows, "point_id long, loaded_at string, surveyed_at string, remarks string")
    df = df.selectExpr("point_id", "cast(loaded_at as timestamp) loaded_at",
                       "cast(surveyed_at as timestamp) surveyed_at", "remarks")
    picks = []
    for parts in (1, 3):
        got = point_stream.newest_per_key(df.repartition(parts))
        picks.append(sorted((r["point_id"], r["remarks"]) for r in got.collect()))
    assert picks[0] == picks[1] == [(1, "c"), (2, "y"), (3, "z")]


def test_streams_read_tables_stored_as_folders(spark, data_root, tmp_path):
    points = spark.read.parquet(os.path.join(data_root, "sf0.001", "heat_points.parquet"))
    points.repartition(3).write.parquet(str(tmp_path / "heat_points.parquet"))
    streamed = runners.stream_class_distribution(spark, str(tmp_path)).collect()
    single = runners.stream_class_distribution(spark, os.path.join(data_root, "sf0.001")).collect()
    assert sorted(map(str, streamed)) == sorted(map(str, single)) and streamed


def test_many_small_files_share_a_batch(spark, data_root, tmp_path):
    points, _, _ = _layers(spark, data_root)
    source, sizes = str(tmp_path / "source"), []
    points.repartition(6).write.parquet(source)
    for name, limit in (("whole", {}), ("single", {"batch_bytes": 1})):
        stream = point_stream.reading_stream(spark, source, points.schema, **limit).writeStream.foreachBatch(
            lambda batch, number: sizes.append(batch.count())).trigger(availableNow=True)
        stream.option("checkpointLocation", str(tmp_path / name)).start().awaitTermination()
        assert len(sizes) == (1 if name == "whole" else 6) and sum(sizes) == points.count()
        sizes.clear()


def _in_small_files(spark, data_root, folder):
    """The smallest layers, with the readings in six files."""
    for name in ("heat_points", "footprints", "road_edges"):
        table = spark.read.parquet(os.path.join(data_root, "sf0.001", f"{name}.parquet"))
        table.repartition(6 if name == "heat_points" else 1).write.parquet(f"{folder}/{name}.parquet")


def _batches(monkeypatch, tmp_path):
    """Let the jobs write below a known folder; the function returned counts the batches they committed."""
    monkeypatch.setattr(runners, "output_dir", lambda spark, job: str(tmp_path / job))
    return lambda job: len([f for f in os.listdir(tmp_path / job / "checkpoint" / "commits") if f.isdigit()])


def test_small_files_are_merged_into_the_table_at_once(spark, data_root, tmp_path, monkeypatch):
    _in_small_files(spark, data_root, str(tmp_path))
    batches = _batches(monkeypatch, tmp_path)
    merged = runners.upsert_point_features(spark, str(tmp_path))
    assert batches("upsert_point_features") == 1
    assert merged.count() == spark.read.parquet(str(tmp_path / "heat_points.parquet")).count()


def test_small_files_are_counted_at_once(spark, data_root, tmp_path, monkeypatch):
    _in_small_files(spark, data_root, str(tmp_path))
    batches = _batches(monkeypatch, tmp_path)
    counted = runners.stream_class_distribution(spark, str(tmp_path)).collect()
    assert batches("stream_class_distribution") == 1
    assert sorted(counted) == sorted(stats.class_distribution(spark.read.parquet(str(tmp_path / "heat_points.parquet"))).collect())

"""Ready-to-run jobs over a folder of input tables.

Every function here takes a session and the folder that holds the layer
tables (``heat_points``, ``footprints``, ``road_edges``, ``osm_nodes``,
``osm_ways``, ``point_files``, ``district_areas``, one Parquet table each) and returns the job's
result as a DataFrame. Jobs that also store results write them below the
session's shared checkpoint folder (``spark.checkpoint.dir``), one fresh
folder per run.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatgrid.functions import geometry as G
from heatgrid.operators import built_up
from heatgrid.operators import features as feat
from heatgrid.operators import metrics, model, nearest, roads, sampling, spatial, stats, summaries
from heatgrid.plans import jobs
from heatgrid.schema import DEFAULT_RADII, LABEL, feature_names
from heatgrid.session import ensure_checkpoint_dir, output_dir, stored
from heatgrid.sources import column_types, layers, point_files
from heatgrid.streaming import point_stream

FEATURES = feature_names(DEFAULT_RADII)


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return layers.read_table(spark, layers.table_path(data_dir, name), name)


def _points(spark, d):
    return _read(spark, d, "heat_points")


def _footprints(spark, d):
    return _read(spark, d, "footprints")


def _roads(spark, d):
    return _read(spark, d, "road_edges")


# ------------------------------------------------------------- geometry
def make_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point geometry (x = Longitude, y = Latitude) per survey point; null if a coordinate is null."""
    p = _points(spark, data_dir)
    geom = F.when(
        F.col("Longitude").isNotNull() & F.col("Latitude").isNotNull(),
        F.struct(F.col("Longitude").alias("x"), F.col("Latitude").alias("y")),
    )
    return p.select("point_id", geom.alias("geometry"))


def to_web_mercator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every layer's geometry in Web Mercator, as polygon-shaped nesting (parts, rings, vertices)."""
    p = _points(spark, data_dir)
    pt = F.when(
        F.col("Longitude").isNotNull() & F.col("Latitude").isNotNull(),
        F.array(F.array(F.array(G.project_xy(F.struct(F.col("Longitude").alias("x"), F.col("Latitude").alias("y")))))),
    )
    points = p.select(F.lit("points").alias("layer"), F.col("point_id").alias("id"), pt.alias("geometry"))
    b = _footprints(spark, data_dir).select(
        F.lit("buildings").alias("layer"), F.col("building_id").alias("id"),
        G.project_polygon(F.col("geometry")).alias("geometry"),
    )
    r = _roads(spark, data_dir).select(
        F.lit("roads").alias("layer"), F.col("road_id").alias("id"),
        F.transform(G.project_line(F.col("geometry")), lambda part: F.array(part)).alias("geometry"),
    )
    return points.unionByName(b).unionByName(r)


def buffer_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50, 100 and 200 unit 64-gon buffers of every point with finite coordinates."""
    return spatial.buffers(_points(spark, data_dir), DEFAULT_RADII)


def footprint_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planar Web Mercator area of every footprint (0 for null or empty geometry)."""
    f = _footprints(spark, data_dir)
    return f.select("building_id", G.polygon_area(G.project_polygon(F.col("geometry"))).alias("bldg_area_m2"))


def road_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planar Web Mercator length of every road edge; the stored length is ignored."""
    r = _roads(spark, data_dir)
    return r.select("road_id", G.line_length(G.project_line(F.col("geometry"))).alias("road_len_m"))


# ---------------------------------------------------------------- joins
def join_within(spark: SparkSession, data_dir: str) -> DataFrame:
    """(point, footprint, radius) for every footprint wholly inside a point's buffer."""
    return spatial.within_pairs(_points(spark, data_dir), _footprints(spark, data_dir), DEFAULT_RADII)


def join_intersects(spark: SparkSession, data_dir: str) -> DataFrame:
    """(point, road edge, radius) for every edge touching a point's buffer, with its whole length."""
    pairs = spatial.intersect_pairs(_points(spark, data_dir), _roads(spark, data_dir), DEFAULT_RADII)
    rad = F.explode(
        F.array(*[F.struct(F.lit(r).alias("radius_m"), F.col(f"meets_{r}").alias("m")) for r in DEFAULT_RADII])
    ).alias("_r")
    return (
        pairs.select("point_id", "road_id", "road_len_m", rad)
        .where(F.col("_r.m"))
        .select("point_id", "road_id", F.col("_r.radius_m").alias("radius_m"), "road_len_m")
    )


def clip_roads(spark: SparkSession, data_dir: str, radius: int = 200) -> DataFrame:
    """Length of each touching road edge inside each point's buffer."""
    pairs = spatial.intersect_pairs(
        _points(spark, data_dir), _roads(spark, data_dir), [radius], clip_radii=[radius]
    )
    return pairs.select("point_id", "road_id", F.col(f"clip_{radius}").alias("clipped_len_m"))


def attach_buffers(spark: SparkSession, data_dir: str, radius: int = 200) -> DataFrame:
    """Each (point, touching road) pair with the point's buffer polygon."""
    pts = _points(spark, data_dir)
    pairs = spatial.intersect_pairs(pts, _roads(spark, data_dir), [radius]).select("point_id", "road_id")
    # Positions are joined, and polygons built after that.
    placed = pairs.join(spatial.with_location(pts).select("point_id", *spatial.LOC), "point_id")
    return placed.select("point_id", "road_id", G.buffer_polygon(
        F.col("lx"), F.col("ly"), F.lit(float(radius))).alias("buffer"))


# ------------------------------------------------------- per-point sums
def building_count(spark: SparkSession, data_dir: str, radius: int = 100) -> DataFrame:
    """Footprints within the buffer, for points with at least one."""
    pts = _points(spark, data_dir)
    loc = spatial.building_location_features(pts, _footprints(spark, data_dir), [radius])
    col = f"bldg_count_{radius}m"
    return (
        spatial.with_location(pts).join(loc, spatial.LOC)
        .where(F.col(col) > 0)
        .select("point_id", F.col(col).alias("bldg_count"))
    )


def building_area_sum(spark: SparkSession, data_dir: str, radius: int = 100) -> DataFrame:
    """Total area of the footprints within the buffer, for points with at least one."""
    pts = _points(spark, data_dir)
    loc = spatial.building_location_features(pts, _footprints(spark, data_dir), [radius])
    return (
        spatial.with_location(pts).join(loc, spatial.LOC)
        .where(F.col(f"bldg_count_{radius}m") > 0)
        .select("point_id", F.col(f"bldg_area_m2_{radius}m").alias("bldg_area_m2"))
    )


def road_length_sum(spark: SparkSession, data_dir: str, radius: int = 100) -> DataFrame:
    """Whole length of the road edges touching the buffer, for points with at least one."""
    pts = _points(spark, data_dir)
    loc = spatial.road_location_features(pts, _roads(spark, data_dir), [radius], (), count_prefix="n")
    return (
        spatial.with_location(pts).join(loc, spatial.LOC)
        .where(F.col(f"n_{radius}m") > 0)
        .select("point_id", F.col(f"road_len_m_{radius}m").alias("road_len_m"))
    )


def attach_zero_filled(spark: SparkSession, data_dir: str, radius: int = 100) -> DataFrame:
    """Every point with its building count at the radius, zero when nothing is within."""
    return feat.building_count_feature(_points(spark, data_dir), _footprints(spark, data_dir), radius)


def building_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every point with building count and area at 50, 100 and 200 units."""
    return feat.building_features(_points(spark, data_dir), _footprints(spark, data_dir))


def building_height_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number, mean height and built volume of the buildings of known height around every point."""
    pts = _points(spark, data_dir).select("point_id", "Longitude", "Latitude")
    return feat.building_height_features(pts, _footprints(spark, data_dir)).drop("Longitude", "Latitude")


def road_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every point with the whole length of touching roads at 50, 100 and 200 units."""
    return feat.road_features(_points(spark, data_dir), _roads(spark, data_dir))


def road_length_clipped(spark: SparkSession, data_dir: str, radius: int = 200) -> DataFrame:
    """Every point with the road length inside its buffer."""
    t = feat.clipped_road_features(_points(spark, data_dir), _roads(spark, data_dir), [radius],
                                   prefix="road_len_m")
    return t.select("point_id", f"road_len_m_{radius}m")


def clipped_road_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every point with the clipped road length at 50, 100 and 200 units."""
    t = feat.clipped_road_features(_points(spark, data_dir), _roads(spark, data_dir))
    return t.select("point_id", *[f"road_clip_m_{r}m" for r in DEFAULT_RADII])


def merge_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Building features, then unclipped road lengths, with the clipped length at 200 units."""
    pts = _points(spark, data_dir)
    rd = _roads(spark, data_dir)
    b = feat.building_features(pts, _footprints(spark, data_dir))
    r = feat.road_features(pts, rd)
    c = feat.clipped_road_features(pts, rd, [200], prefix="road_len_m")
    return feat.merge_features(b, r, c)


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine-feature table of every point, also stored as CSV."""
    return jobs.build_feature_table(
        _points(spark, data_dir), _footprints(spark, data_dir), _roads(spark, data_dir),
        output_dir(spark, "build_feature_table"),
    )


def density_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Building count within 100 units of the first 200 points, summarized per heat class."""
    return jobs.density_by_class(
        _points(spark, data_dir), _footprints(spark, data_dir), output_dir(spark, "density_by_class")
    )


# ---------------------------------------------------------------- stats
def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points per heat class and the number of classes."""
    return stats.class_distribution(_points(spark, data_dir))


def describe_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of the 100-unit building count over all points."""
    t = feat.building_count_feature(_points(spark, data_dir), _footprints(spark, data_dir), 100)
    return stats.describe_feature(stored(t, "features"), "bldg_count_100m")


def describe_feature_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """As describe_feature, with quartiles from a mergeable sketch (rank error about 0.1%)."""
    t = feat.building_count_feature(_points(spark, data_dir), _footprints(spark, data_dir), 100)
    return stats.describe_feature(t, "bldg_count_100m", approx_accuracy=1000)


def _feature_table(spark, data_dir):
    return feat.feature_table(_points(spark, data_dir), _footprints(spark, data_dir), _roads(spark, data_dir))


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of each of the nine features."""
    return stats.describe_features(stored(_feature_table(spark, data_dir), "features"), FEATURES)


def station_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and survey month: class mix, its change against the station's whole record, feature means."""
    return stats.station_drift(_feature_table(spark, data_dir), FEATURES)


def monthly_class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, heat class and feature: moments, extremes and quartiles, merged from stored daily sketches."""
    path = output_dir(spark, "daily-sketches")
    summaries.store_days(summaries.daily_sketches(_feature_table(spark, data_dir), FEATURES), path)
    return summaries.monthly_summary(spark.read.parquet(path))


def summary_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per heat class: count, mean, median, deviation and extremes of the 100-unit building count."""
    t = feat.building_count_feature(_points(spark, data_dir), _footprints(spark, data_dir), 100)
    return stats.summary_by_class(stored(t, "features"), "bldg_count_100m")


def summary_by_class_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """As summary_by_class, with the median from a mergeable sketch."""
    t = feat.building_count_feature(_points(spark, data_dir), _footprints(spark, data_dir), 100)
    return stats.summary_by_class(t, "bldg_count_100m", approx_accuracy=1000)


def feature_summary_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per heat class and feature: the class summary of each of the nine features."""
    return stats.feature_summary_by_class(stored(_feature_table(spark, data_dir), "features"), FEATURES)


def padded_bbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extent of all points widened by 0.01 degrees."""
    out = stats.padded_bbox(_points(spark, data_dir), 0.01)
    stats.bbox_values(_points(spark, data_dir), 0.01)
    return out


def map_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean latitude and longitude of all points."""
    return stats.map_center(_points(spark, data_dir))


def profile_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns, CRS and height-like columns of the point, building and road layers."""
    p = stats.profile_layer(_points(spark, data_dir), "points")
    b = stats.profile_layer(_footprints(spark, data_dir), "buildings", max_columns=40)
    r = stats.profile_layer(_roads(spark, data_dir), "roads")
    return p.unionByName(b).unionByName(r)


def validate_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per point: usable coordinates and usable label; bad rows are also stored for review."""
    flags = stats.validate_points(_points(spark, data_dir))
    flags.where(~F.col("coords_ok") | ~F.col("label_ok")).write.parquet(
        os.path.join(output_dir(spark, "validate_points"), "quarantine"))
    return flags.select("point_id", "coords_ok", "label_ok")


# ------------------------------------------------------------- sampling
def head_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 200 points in arrival order."""
    return sampling.head_points(_points(spark, data_dir), 200)


def sample_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded sample of exactly min(3000, N) labelled points."""
    return sampling.sample_points(_points(spark, data_dir), 3000, 42)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 75/25 train/test split of the labelled points by class."""
    return sampling.stratified_split(_points(spark, data_dir), 42).select("point_id", LABEL, "split")


# ---------------------------------------------------------------- model
def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heat class labels with their codes in sorted order."""
    return model.encode_labels(_points(spark, data_dir))


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled points as feature arrays with labels and label codes."""
    return model.feature_matrix(_feature_table(spark, data_dir), FEATURES)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scored feature arrays of the labelled points."""
    table = jobs._checkpoint(_feature_table(spark, data_dir).where(F.col(LABEL).isNotNull()))
    return model.standardize_features(table, FEATURES)


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balanced training weight of every labelled point."""
    return model.balanced_weights(_points(spark, data_dir)).select("point_id", LABEL, "weight")


def _fitted_on_all(spark, data_dir):
    table = jobs._checkpoint(_feature_table(spark, data_dir))
    return table, model.fit_classifier(table, FEATURES)


def fit_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the balanced classifier fitted on all labelled points."""
    _, fitted = _fitted_on_all(spark, data_dir)
    return fitted.coefficients(spark)


def feature_importance_by_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which feature and radius weigh most for each heat class in the model fitted on all labelled points."""
    _, fitted = _fitted_on_all(spark, data_dir)
    return model.feature_importance(fitted.coefficients(spark))


def predict_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted heat class of every labelled point under the model fitted on all of them."""
    table, fitted = _fitted_on_all(spark, data_dir)
    lab = table.where(F.col(LABEL).isNotNull())
    return fitted.predict(lab, keep=["point_id", LABEL]).select("point_id", LABEL, "pred_index", "pred_class")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """True against predicted heat classes of the labelled points."""
    return metrics.confusion_matrix(predict_classes(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support of the predictions on the labelled points."""
    return metrics.classification_report(confusion_matrix(spark, data_dir))


def prediction_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map markers of the predicted labelled points, also stored as JSON lines."""
    table, fitted = _fitted_on_all(spark, data_dir)
    lab = table.where(F.col(LABEL).isNotNull())
    pred = fitted.predict(lab, keep=["point_id", "Longitude", "Latitude", LABEL])
    markers = metrics.prediction_markers(pred)
    layers.write_json_lines(markers, os.path.join(output_dir(spark, "prediction_markers"), "markers.json"))
    return markers


def evaluate_building_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test metrics of the six building features on a 3000-point sample."""
    ev = jobs.evaluate_model(_points(spark, data_dir), _footprints(spark, data_dir), None,
                             output_dir(spark, "evaluate_building_model"))
    return ev.report


def evaluate_full_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test metrics of the nine features on a 3000-point sample."""
    ev = jobs.evaluate_model(_points(spark, data_dir), _footprints(spark, data_dir), _roads(spark, data_dir),
                             output_dir(spark, "evaluate_full_model"))
    return ev.report


def prediction_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located test predictions of the nine-feature model, also stored as CSV."""
    out = output_dir(spark, "prediction_table")
    ev = jobs.evaluate_model(_points(spark, data_dir), _footprints(spark, data_dir), _roads(spark, data_dir), out)
    pred = ev.test_predictions
    layers.write_table_csv(pred.drop("point_id"), os.path.join(out, "predictions.csv"))
    return pred


def predict_map_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Styled map markers of the test predictions, with CSV, JSON and map-centre outputs."""
    layer = jobs.predict_map_layer(_points(spark, data_dir), _footprints(spark, data_dir),
                                   _roads(spark, data_dir), output_dir(spark, "predict_map_layer"))
    return layer.markers


def score_new_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class probabilities and predicted class of every point; the model is stored."""
    model_dir = os.path.join(output_dir(spark, "score_new_points"), "model")
    return jobs.score_new_points(_points(spark, data_dir), _footprints(spark, data_dir),
                                 _roads(spark, data_dir), model_dir)


def desealing_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much predicted heat would fall around every street if its surface were unsealed."""
    return jobs.desealing_gain(_points(spark, data_dir), _footprints(spark, data_dir), _roads(spark, data_dir))


def tune_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each penalty predicts districts the classifier never saw; the best one's classifier is stored."""
    return jobs.tune_classifier(
        _points(spark, data_dir), _footprints(spark, data_dir), _roads(spark, data_dir),
        _read(spark, data_dir, "district_areas"), os.path.join(output_dir(spark, "tune_classifier"), "model"))


def heat_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted heat class of every 100 unit cell with buildings, also stored as a coloured map layer."""
    footprints = _footprints(spark, data_dir)
    grid = jobs.score_elsewhere(_points(spark, data_dir), footprints, _roads(spark, data_dir),
                                jobs.built_up_cells(footprints), ["cell_x", "cell_y", "Longitude", "Latitude"])
    cell = F.concat_ws("/", "cell_x", "cell_y")
    layer = metrics.prediction_markers(grid.withColumns({"point_id": cell, LABEL: F.lit(None).cast("string")}))
    layers.write_json_lines(layer.withColumnRenamed("point_id", "cell"),
                            os.path.join(output_dir(spark, "heat_grid"), "cells.json"))
    return grid


def map_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted heat classes per map tile at every zoom level, also stored as JSON lines."""
    return jobs.map_tiles(_points(spark, data_dir), _footprints(spark, data_dir), _roads(spark, data_dir),
                          os.path.join(output_dir(spark, "map_tiles"), "tiles.json"))


def proximity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance of every point to the nearest building and the nearest road."""
    return nearest.proximity_features(_points(spark, data_dir), _footprints(spark, data_dir), _roads(spark, data_dir))


def built_up_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Built-up area around every point, and its share of the ground."""
    points = _points(spark, data_dir).select("point_id", "Longitude", "Latitude")
    return built_up.built_up_share(points, _footprints(spark, data_dir)).drop("Longitude", "Latitude")


def heat_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected clusters of High readings, largest first."""
    return jobs.heat_hotspots(_points(spark, data_dir), _footprints(spark, data_dir))


def district_heat_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heat class shares and mean building density of every district."""
    return jobs.district_heat_summary(_points(spark, data_dir), _footprints(spark, data_dir),
                                      _read(spark, data_dir, "district_areas"))


def compare_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each refinement of the features adds to the classifier, tested on later readings."""
    return jobs.compare_feature_sets(_points(spark, data_dir), _footprints(spark, data_dir), _roads(spark, data_dir),
                                     output_dir(spark, "compare_feature_sets"))


# --------------------------------------------------------- layers, files
def select_layer_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The road layer reduced to road_id, geometry and the optional columns."""
    return layers.select_layer_columns(_roads(spark, data_dir))


def ingest_road_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored road layer as the feature jobs read it."""
    ensure_checkpoint_dir(spark)
    return layers.ingest_road_layer(spark, layers.table_path(data_dir, "road_edges"))


def ingest_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """All footprint sheets with a usable-geometry flag and the layer's CRS."""
    ensure_checkpoint_dir(spark)
    return layers.ingest_footprints(spark, layers.table_path(data_dir, "footprints"))


def write_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The road layer written with its CRS and read back."""
    path = os.path.join(output_dir(spark, "write_roads"), "roads")
    return layers.write_roads(spark, _roads(spark, data_dir), path)


def write_table_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The survey point table written as header-bearing CSV and read back as text columns."""
    path = os.path.join(output_dir(spark, "write_table_csv"), "points.csv")
    layers.write_table_csv(_points(spark, data_dir), path)
    return layers.read_table_csv(spark, path)


def scan_points_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded CSV lines as (file, line, header-name -> field) rows."""
    return point_files.scan_points_csv(_read(spark, data_dir, "point_files"))


def normalize_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded points with coordinate aliases resolved; files without them are stored with the reason."""
    res = point_files.normalize_point_files(_read(spark, data_dir, "point_files"))
    res.rejected_files.write.parquet(os.path.join(output_dir(spark, "normalize_points"), "rejected_files"))
    return res.points


def ingest_point_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The canonical point table of the uploads; quarantine tables and the table are stored."""
    res = point_files.ingest_point_files(_read(spark, data_dir, "point_files"))
    out = output_dir(spark, "ingest_point_files")
    res.rejected_files.write.mode("overwrite").parquet(os.path.join(out, "rejected_files"))
    res.bad_lines.write.mode("overwrite").parquet(os.path.join(out, "bad_lines"))
    res.points.write.mode("overwrite").parquet(os.path.join(out, "points"))
    return spark.read.parquet(os.path.join(out, "points"))


def infer_point_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type of every column of the uploads; their lines are also stored as one table of these types."""
    return column_types.infer_point_types(_read(spark, data_dir, "point_files"),
                                          os.path.join(output_dir(spark, "infer_point_types"), "points"))


def score_point_files(points: DataFrame, footprints: DataFrame, roads_df: DataFrame, folder: str,
                      out_dir: str) -> DataFrame:
    """Predicted heat class of every point in a folder of uploaded CSV files.

    The predictions and the list of rejected files are written below ``out_dir``.
    """
    uploads = point_files.ingest_point_files(point_files.read_point_files(points.sparkSession, folder))
    uploads.rejected_files.write.parquet(os.path.join(out_dir, "rejected_files"))
    scored = jobs.score_elsewhere(points, footprints, roads_df, uploads.points,
                                  ["file_name", "line_no", "Longitude", "Latitude"])
    layers.write_table_csv(scored, os.path.join(out_dir, "predictions.csv"))
    return scored


# ---------------------------------------------------------- street network
def drivable_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw ways that belong to the drivable street network."""
    return roads.drivable_ways(_read(spark, data_dir, "osm_ways")).drop("node_ids")


def road_edges_in_bbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directed drivable edges inside the padded extent of the survey points."""
    bbox = stats.bbox_values(_points(spark, data_dir), 0.01)
    return roads.road_edges_in_bbox(_read(spark, data_dir, "osm_nodes"), _read(spark, data_dir, "osm_ways"), bbox)


def road_network_from_osm(spark: SparkSession, data_dir: str) -> DataFrame:
    """The drivable street layer covering the survey points, written and read back."""
    path = os.path.join(output_dir(spark, "road_network_from_osm"), "roads")
    return jobs.road_network_from_osm(
        _points(spark, data_dir), _read(spark, data_dir, "osm_nodes"), _read(spark, data_dir, "osm_ways"), path
    )


def simplify_road_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """The connected main network with edges between true junctions, written as the road layer and read back."""
    path = os.path.join(output_dir(spark, "simplify_road_network"), "roads")
    return jobs.simplify_road_network(
        _points(spark, data_dir), _read(spark, data_dir, "osm_nodes"), _read(spark, data_dir, "osm_ways"), path)


# -------------------------------------------------------------- streaming
def _reading_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    schema = _points(spark, data_dir).schema
    path = layers.table_path(data_dir, "heat_points")
    if layers.is_folder(spark, path):
        return point_stream.reading_stream(spark, path, schema)
    return point_stream.reading_stream(spark, data_dir, schema, glob="heat_points.parquet")


def stream_point_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of the survey readings computed as a stream; the rows written once all arrived."""
    out = output_dir(spark, "stream_point_features")
    point_stream.start_point_features(
        _reading_stream(spark, data_dir), _footprints(spark, data_dir), _roads(spark, data_dir),
        os.path.join(out, "features"), os.path.join(out, "checkpoint"), layers_dir=os.path.join(out, "layers"),
    )
    return point_stream.read_point_features(spark, os.path.join(out, "features"))


def upsert_point_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored feature table after merging every arriving batch of readings by point_id."""
    out = output_dir(spark, "upsert_point_features")
    point_stream.start_feature_upsert(
        _reading_stream(spark, data_dir), _footprints(spark, data_dir), _roads(spark, data_dir),
        os.path.join(out, "table"), os.path.join(out, "checkpoint"), layers_dir=os.path.join(out, "layers"),
    )
    return point_stream.read_merged(spark, os.path.join(out, "table"))


def stream_class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-class counts of the arriving readings, as stored after the last batch."""
    out = output_dir(spark, "stream_class_distribution")
    point_stream.start_class_distribution(
        _reading_stream(spark, data_dir), os.path.join(out, "counts"), os.path.join(out, "checkpoint")
    )
    return point_stream.read_class_distribution(spark, os.path.join(out, "counts"))

"""End-to-end jobs: feature tables, model evaluation, prediction maps, street layers.

Each job takes DataFrames and output paths and returns its headline result
as a DataFrame. Results that several later steps read (the sampled feature
table, the scored test rows) are written once as Parquet below the session's
shared checkpoint folder and read back. That cuts the lineage back to the
spatial joins, so a lost executor is replaced without recomputing them, and
unlike ``DataFrame.checkpoint`` on an uncached plan it computes the result
only once.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatgrid.functions import geometry as G
from heatgrid.operators import features as feat
from heatgrid.operators import cross_validation, hotspots, metrics, model, roads, sampling, stats
from heatgrid.operators.areas import within_areas
from heatgrid.operators.desealing import desealing_gain as street_gains
from heatgrid.operators.grid import cell_of
from heatgrid.operators.network import simplify_network
from heatgrid.operators.tiles import tile_pyramid
from heatgrid.schema import (
    CRS_LONLAT,
    DEFAULT_RADII,
    HEAT_CLASSES,
    LABEL,
    building_feature_names,
    feature_names,
    layer_crs,
)
from heatgrid.session import SHORT_METHODS, ensure_checkpoint_dir, settings, stored
from heatgrid.sources import layers
from heatgrid.streaming import point_stream


def _checkpoint(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once to a fresh folder below the shared checkpoint folder and read it back."""
    ensure_checkpoint_dir(df.sparkSession)
    with settings(df.sparkSession, SHORT_METHODS):
        return stored(df, name)


def density_by_class(points: DataFrame, footprints: DataFrame, out_dir: str | None = None,
                     n: int = 200, radius: int = 100) -> DataFrame:
    """Building count within ``radius`` for the first ``n`` points, summarized per heat class.

    With ``out_dir`` the n-point density table is written as CSV
    (``density.csv``) and the overall description of the count as
    ``describe.csv``.
    """
    # Each job of the join reads these rows.
    head = _checkpoint(sampling.head_points(points, n), "first_points")
    col = f"bldg_count_{int(radius)}m"
    dens = _checkpoint(feat.building_count_feature(head, footprints, radius))
    if out_dir:
        layers.write_table_csv(dens, os.path.join(out_dir, "density.csv"))
        layers.write_table_csv(stats.describe_feature(dens, col), os.path.join(out_dir, "describe.csv"))
    return stats.summary_by_class(dens, col, keep_type=True)


def build_feature_table(points: DataFrame, footprints: DataFrame, roads_df: DataFrame,
                        out_dir: str | None = None, radii=DEFAULT_RADII, clipped_radii=(200,)) -> DataFrame:
    """The nine-feature table of every point; stored as CSV under ``out_dir``/features.csv."""
    table = _checkpoint(feat.feature_table(points, footprints, roads_df, radii, clipped_radii))
    if out_dir:
        layers.write_table_csv(table, os.path.join(out_dir, "features.csv"))
    return table


def features_from_layers(points: DataFrame, footprints_path: str, roads_path: str) -> DataFrame:
    """``point_id`` and the nine features from stored layers, each in the coordinate system recorded with it.

    A layer without a recorded system, or in an unknown one, is an error.
    """
    spark = points.sparkSession
    footprints = layers.read_table(spark, footprints_path, "footprint layer")
    roads_df = layers.read_table(spark, roads_path, "road layer")
    for layer, name in ((footprints, "footprint"), (roads_df, "road")):
        layer_crs(layer, name, default=None)
    return feat.feature_table(points, footprints, roads_df).select("point_id", *feature_names(DEFAULT_RADII))


@dataclass
class Evaluation:
    report: DataFrame
    confusion: DataFrame
    test_predictions: DataFrame  # point_id, Longitude, Latitude, UHI_Class, pred_class
    model: model.HeatModel


def evaluate_model(points: DataFrame, footprints: DataFrame, roads_df: DataFrame | None = None,
                   out_dir: str | None = None, n: int = 3000, seed: int = 42,
                   test_fraction: float = 0.25, classes=HEAT_CLASSES) -> Evaluation:
    """Sample labelled points, build features, split by class, fit, and evaluate on the test rows.

    Without ``roads_df`` the six building features are used, otherwise the
    nine features of :func:`build_feature_table`. The sample with its features
    and the confusion matrix are written as CSV under ``out_dir``.
    """
    # The sample is small and every spatial step reads it; write it once.
    sample = _checkpoint(sampling.sample_points(points, n, seed), "sample")
    if roads_df is None:
        cols = building_feature_names(DEFAULT_RADII)
        table = feat.building_features(sample, footprints)
    else:
        cols = feature_names(DEFAULT_RADII)
        table = feat.feature_table(sample, footprints, roads_df)
    # Written once: the split's class counts and both split halves read it back.
    table = _checkpoint(table, "sample_features")
    if out_dir:
        layers.write_table_csv(table, os.path.join(out_dir, "features.csv"))
    table = sampling.stratified_split(table, seed, test_fraction)
    labels = model.distinct_labels(table)
    if len(labels) < 2:
        raise ValueError(f"Need at least two classes to evaluate a classifier, found {labels}.")
    train = table.where(F.col("split") == "train")
    test = table.where(F.col("split") == "test")
    fitted = model.fit_classifier(train, cols, labels=labels)
    pred = _checkpoint(
        fitted.predict(test, keep=["point_id", "Longitude", "Latitude", LABEL]).select(
            "point_id", "Longitude", "Latitude", LABEL, "pred_class"
        )
    )
    cm = metrics.confusion_matrix(pred, classes)
    if out_dir:
        layers.write_table_csv(cm, os.path.join(out_dir, "confusion_matrix.csv"))
    return Evaluation(metrics.classification_report(cm, classes), cm, pred, fitted)


# Each set refines the one before it.
FEATURE_SETS = {
    "count_100m": ["bldg_count_100m"],
    "counts": [f"bldg_count_{r}m" for r in DEFAULT_RADII],
    "buildings": building_feature_names(DEFAULT_RADII),
    "roads_whole": feature_names(DEFAULT_RADII),
    "roads_clipped": [*building_feature_names(DEFAULT_RADII), "road_len_m_50m", "road_len_m_100m", "road_clip_m_200m"],
}


def compare_feature_sets(points: DataFrame, footprints: DataFrame, roads_df: DataFrame, out_dir: str,
                         test_fraction: float = 0.25, classes=HEAT_CLASSES) -> DataFrame:
    """Accuracy and macro F1 of the classifier for each of ``FEATURE_SETS``.

    It learns from the earlier readings of each class and is tested on the
    later ones. The readings with features, split and predictions are stored
    under ``out_dir``/sample, and a confusion matrix per set as CSV.
    """
    labelled = points.where(F.col(LABEL).isin(*classes))
    table = _checkpoint(feat.whole_and_clipped_features(labelled, footprints, roads_df), "features")
    table = _checkpoint(sampling.chronological_split(table, test_fraction), "split")
    labels = model.distinct_labels(table)
    if len(labels) < 2:
        raise ValueError(f"Need at least two classes to compare feature sets, found {labels}.")
    train = table.where(F.col("split") == "train")
    n_train = train.count()
    for name, cols in FEATURE_SETS.items():
        fitted = model.fit_classifier(train, cols, labels=labels)
        table = fitted.predict(table, keep=table.columns).select(*table.columns, F.col("pred_class").alias(f"pred_{name}"))
    sample = os.path.join(out_dir, "sample")
    table.write.parquet(sample)
    test = points.sparkSession.read.parquet(sample).where(F.col("split") == "test")

    def scores(name: str) -> DataFrame:
        confusion = metrics.confusion_matrix(test, classes, pred=f"pred_{name}")
        layers.write_table_csv(confusion, os.path.join(out_dir, f"confusion_{name}.csv"))
        of_row = lambda row, value: F.max(F.when(F.col("row_label") == row, F.col(value)))
        return metrics.classification_report(confusion, classes).agg(
            F.lit(name).alias("feature_set"), F.lit(len(FEATURE_SETS[name])).alias("n_features"),
            F.lit(n_train).cast("long").alias("train_rows"), of_row("accuracy", "support").alias("test_rows"),
            of_row("accuracy", "f1").alias("accuracy"), of_row("macro avg", "f1").alias("macro_f1"))

    return reduce(DataFrame.unionByName, map(scores, FEATURE_SETS))


@dataclass
class MapLayer:
    markers: DataFrame
    center: DataFrame


def predict_map_layer(points: DataFrame, footprints: DataFrame, roads_df: DataFrame,
                      out_dir: str | None = None, n: int = 3000, seed: int = 42) -> MapLayer:
    """Refit the nine-feature model and style its test predictions as map markers.

    Writes the prediction table (CSV), the marker table (JSON lines) and the
    map centre under ``out_dir``.
    """
    ev = evaluate_model(points, footprints, roads_df, out_dir, n, seed)
    pred = ev.test_predictions
    styled = metrics.prediction_markers(pred)
    markers = pred.join(styled.drop("Latitude", "Longitude"), "point_id").select(
        "point_id", "Longitude", "Latitude", LABEL, "pred_class", "color", "radius", "fill_opacity", "popup"
    )
    center = stats.map_center(pred)
    if out_dir:
        layers.write_table_csv(pred.select("Longitude", "Latitude", LABEL, "pred_class"),
                               os.path.join(out_dir, "predictions.csv"))
        layers.write_json_lines(markers, os.path.join(out_dir, "markers.json"))
        layers.write_table_csv(center, os.path.join(out_dir, "map_center.csv"))
    return MapLayer(markers, center)


def fit_all_labelled(table: DataFrame, classes=HEAT_CLASSES, features: list[str] | None = None) -> model.HeatModel:
    """Fit the classifier on every row of the feature table whose label is one of ``classes``."""
    features = features or feature_names(DEFAULT_RADII)
    train = table.where(F.col(LABEL).isin(*classes))
    return model.fit_classifier(train, features)


def score_new_points(points: DataFrame, footprints: DataFrame, roads_df: DataFrame,
                     model_dir: str | None = None, classes=HEAT_CLASSES) -> DataFrame:
    """Fit on all labelled points, then give every point class probabilities and a predicted class.

    The fitted pipeline is stored under ``model_dir`` for later scoring.
    """
    table = _checkpoint(feat.feature_table(points, footprints, roads_df))
    fitted = fit_all_labelled(table, classes)
    if model_dir:
        fitted.save(model_dir)
    scored = fitted.predict(table, keep=["point_id"])
    probs = [F.col(f"p_{c.lower()}") for c in fitted.labels]
    return scored.select("point_id", *probs, "pred_class")


def desealing_gain(points: DataFrame, footprints: DataFrame, roads_df: DataFrame) -> DataFrame:
    """Per street: how much less High heat the model fitted on all labelled points would predict without it."""
    table = _checkpoint(feat.feature_table(points, footprints, roads_df))
    return street_gains(table, roads_df, fit_all_labelled(table))


PENALTIES = (0.01, 0.1, 1.0, 10.0, 100.0)


def tune_classifier(points: DataFrame, footprints: DataFrame, roads_df: DataFrame, areas: DataFrame, model_dir: str,
                    penalties=PENALTIES, classes=HEAT_CLASSES) -> DataFrame:
    """Accuracy and macro F1 per penalty, each district predicted by classifiers fitted on the others.

    A point belongs to the first district that holds it; points outside all
    districts are one more group. The classifier with the best macro F1, fitted
    on all points used, is stored under ``model_dir``.
    """
    cols = feature_names(DEFAULT_RADII)
    table = feat.feature_table(points.where(F.col(LABEL).isin(*classes)), footprints, roads_df)
    table = _checkpoint(table.select("Longitude", "Latitude", LABEL, *cols), "labelled_features")
    x, y = F.col("Longitude"), F.col("Latitude")
    spots = table.where(G.is_finite(x) & G.is_finite(y)).select("Longitude", "Latitude").distinct()
    held = within_areas(_checkpoint(spots, "spots"), areas, "district").groupBy("Longitude", "Latitude").agg(
        F.concat(F.lit("="), F.min("district")).alias("group"))
    # Standardized over all rows, so that the sums of every classifier are well scaled.
    scaled = F.array(*model.fit_standardizer(table, cols).columns())
    rows = table.join(held, ["Longitude", "Latitude"], "left").select(
        F.coalesce("group", F.lit("")).alias("group"), model.label_index_column(list(classes)).alias("y"), scaled.alias("x"))
    rows = _checkpoint(rows, "grouped_features")
    fitted = cross_validation.fit_without_groups(rows, penalties, len(classes), len(cols))
    found = _checkpoint(cross_validation.predict_groups(rows, fitted), "group_predictions")
    # Sums per class; a ratio without rows counts as 0, as in the classification report.
    per_class = reduce(DataFrame.unionByName, [found.groupBy("penalty").agg(
        F.sum(F.when((F.col("y") == k) & (F.col("predicted") == k), F.col("n")).otherwise(0)).alias("hits"),
        F.sum(F.when(F.col("y") == k, F.col("n")).otherwise(0)).alias("rows"),
        F.sum(F.when(F.col("predicted") == k, F.col("n")).otherwise(0)).alias("given")) for k in range(len(classes))])
    f1 = F.coalesce(F.try_divide(2 * F.col("hits"), F.col("rows") + F.col("given")), F.lit(0.0))
    scores = per_class.groupBy(F.col("penalty").alias("penalty_c")).agg(
        F.sum("rows").alias("test_rows"), (F.sum("hits") / F.sum("rows")).alias("accuracy"), F.avg(f1).alias("macro_f1"))
    scores = _checkpoint(scores, "penalty_scores")
    best = scores.orderBy(F.desc("macro_f1"), "penalty_c").first().penalty_c
    model.fit_classifier(table, cols, C=best).save(model_dir)
    return scores.withColumn("chosen", F.col("penalty_c") == best)


def map_tiles(points: DataFrame, footprints: DataFrame, roads_df: DataFrame, out_path: str,
              max_zoom: int = 18) -> DataFrame:
    """Predicted heat classes of all points per map tile and zoom level, written as JSON lines."""
    table = _checkpoint(feat.feature_table(points, footprints, roads_df))
    scored = fit_all_labelled(table).predict(table, keep=["Longitude", "Latitude"])
    tiles = _checkpoint(tile_pyramid(scored, max_zoom), "map_tiles")
    layers.write_json_lines(tiles, out_path)
    return tiles


def score_elsewhere(points: DataFrame, footprints: DataFrame, roads_df: DataFrame, places: DataFrame,
                    keep: list[str]) -> DataFrame:
    """Fit on all labelled survey points, then score ``places``: the columns ``keep``, ``p_*`` and ``pred_class``.

    ``places`` have Longitude and Latitude; any labels of theirs are not used.
    """
    # Stored, as each job of the joins reads them; one feature table for both reads the layers once.
    known = points.where(F.col(LABEL).isin(*HEAT_CLASSES)).select("Longitude", "Latitude", LABEL, F.lit(True).alias("_known"))
    both = known.unionByName(places.select(*keep, F.lit(False).alias("_known")), allowMissingColumns=True)
    table = _checkpoint(feat.feature_table(_checkpoint(both, "places"), footprints, roads_df))
    fitted = fit_all_labelled(table.where("_known"))
    probs = [f"p_{c.lower()}" for c in fitted.labels]
    return _checkpoint(fitted.predict(table.where("NOT _known"), keep=keep).select(*keep, *probs, "pred_class"))


def built_up_cells(footprints: DataFrame, size: float = 100.0) -> DataFrame:
    """Square cells that hold a footprint vertex: ``cell_x, cell_y`` and their centre in degrees."""
    shape = F.col("geometry")
    if layer_crs(footprints, "footprint") == CRS_LONLAT:
        shape = G.project_polygon(shape)
    cell = lambda v: F.struct(cell_of(v["x"], size).alias("cell_x"), cell_of(v["y"], size).alias("cell_y"))
    vertices = F.filter(G.flat_vertices(shape, 3), lambda v: G.is_finite(v["x"]) & G.is_finite(v["y"]))
    cells = footprints.select(F.explode(F.array_distinct(F.transform(vertices, cell))).alias("c")).select("c.*").distinct()
    lon, lat = G.lonlat_of((F.col("cell_x") + 0.5) * size, (F.col("cell_y") + 0.5) * size)
    return cells.withColumns({"Longitude": lon, "Latitude": lat})


def heat_hotspots(points: DataFrame, footprints: DataFrame, distance: float = 100.0) -> DataFrame:
    """Clusters of High readings by size, with their centre and mean building count within 100 units."""
    hot = stats.validate_points(points).where(F.col("coords_ok") & (F.col(LABEL) == "High"))
    hot = hotspots.cluster_points(hot.select("point_id", "Longitude", "Latitude"), distance)
    counted = feat.building_count_feature(_checkpoint(hot), footprints, 100)
    found = counted.groupBy(F.col("cluster").alias("hotspot_id")).agg(
        F.count("*").alias("points"), F.avg("Longitude").alias("Longitude"), F.avg("Latitude").alias("Latitude"),
        F.avg("bldg_count_100m").alias("mean_bldg_count_100m"))
    return hotspots.ranked_by_size(_checkpoint(found), "points", "hotspot_id", "hotspot_rank").select(
        "hotspot_id", "points", "Longitude", "Latitude", "mean_bldg_count_100m", "hotspot_rank")


def district_heat_summary(points: DataFrame, footprints: DataFrame, areas: DataFrame) -> DataFrame:
    """Per district of the footprints: its readings, their heat class shares and mean building count within 100 units.

    A reading belongs to every district with an area around it. Shares are of
    the readings with a known class.
    """
    x, y = F.col("Longitude"), F.col("Latitude")
    of_class = {c: F.count(F.when(F.col(LABEL) == c, 1)).alias(f"n_{c.lower()}") for c in HEAT_CLASSES}
    spots = points.where(G.is_finite(x) & G.is_finite(y)).groupBy("Longitude", "Latitude").agg(
        F.count("*").alias("n"), *of_class.values())
    spots = _checkpoint(feat.building_count_feature(_checkpoint(spots, "spots"), footprints, 100), "spots")
    n, known = F.sum("n"), F.sum(F.col("n_low") + F.col("n_medium") + F.col("n_high"))
    share = lambda c: F.try_divide(F.sum(f"n_{c}"), known).alias(f"share_{c}")
    found = within_areas(spots, areas, "district").groupBy("district").agg(
        n.alias("points"), share("low"), share("medium"), share("high"),
        (F.sum(F.col("n") * F.col("bldg_count_100m")) / n).alias("mean_bldg_count_100m"))
    return footprints.select("district").distinct().join(found, "district", "left").withColumn(
        "points", F.coalesce("points", F.lit(0).cast("long")))


def refresh_features(table_dir: str, sheet: DataFrame, footprints: DataFrame) -> DataFrame:
    """Bring a stored feature table up to date with a new footprint sheet; the points it changes.

    ``footprints`` is the whole layer, the sheet included. Only points with a
    footprint of the sheet in their widest buffer are computed again, from the
    whole layer, so that a sheet that arrives twice changes nothing. The table
    is one kept by :func:`heatgrid.streaming.point_stream.merge_by_key`; no
    stream may write to it at the same time.
    """
    spark = sheet.sparkSession
    table = point_stream.read_merged(spark, table_dir)
    cols = building_feature_names(DEFAULT_RADII)
    widest = f"bldg_count_{max(DEFAULT_RADII)}m"
    kept = table.select(*[c for c in table.columns if c not in cols], F.col(widest).alias("_before"))
    near = feat.building_count_feature(kept, sheet, max(DEFAULT_RADII)).where(F.col(widest) > 0).drop(widest)
    fresh = feat.building_features(_checkpoint(near, "near_sheet"), footprints)
    changed = fresh.where(F.col(widest) != F.col("_before")).select(*table.columns)
    last = spark.read.parquet(table_dir).agg(F.max("batch")).first()[0]
    written = point_stream.merge_by_key(changed, table_dir, last + 1)
    return spark.read.schema(table.schema).parquet(written).select("point_id", *cols)


def road_network_from_osm(points: DataFrame, nodes: DataFrame, ways: DataFrame, out_path: str,
                          margin: float = 0.01) -> DataFrame:
    """Directed drivable edges in the padded box of all points, written as the road layer.

    The box is one small aggregate over the points; its four numbers become
    filters that Parquet can push down into the node scan. The layer replaces
    any earlier one and is returned as read back.
    """
    bbox = stats.bbox_values(points, margin)
    edges = roads.road_edges_in_bbox(nodes, ways, bbox)
    layers.write_layer(edges, out_path)
    return points.sparkSession.read.parquet(out_path)


def simplify_road_network(points: DataFrame, nodes: DataFrame, ways: DataFrame, out_path: str,
                          margin: float = 0.01) -> DataFrame:
    """The main street network around the points with edges between true junctions, written as the road layer."""
    edges = roads.road_edges_in_bbox(nodes, ways, stats.bbox_values(points, margin), with_nodes=True)
    layers.write_layer(simplify_network(edges), out_path)
    return points.sparkSession.read.parquet(out_path)

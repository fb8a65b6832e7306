"""Descriptive statistics, class counts, extents and layer profiles.

Moments and counts are single aggregations with partial aggregation on the
map side; exact quantiles count values in narrowing ranges (see
:mod:`heatgrid.operators.quantiles`). All of them scale with the table and
return a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from heatgrid.functions.geometry import is_finite
from heatgrid.operators.quantiles import exact_quantiles
from heatgrid.schema import CRS_LONLAT, HEAT_CLASSES, LABEL

QUARTILES = (0.25, 0.5, 0.75)
QUARTILE_NAMES = ("q25", "q50", "q75")


def labelled(points: DataFrame, label: str = LABEL) -> DataFrame:
    return points.where(F.col(label).isNotNull())


def class_distribution(points: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows per distinct non-null label, and the number of distinct labels on every row."""
    counts = labelled(points, label).groupBy(label).agg(F.count(F.lit(1)).alias("count"))
    # The window spans the aggregated table: one row per distinct label.
    n = F.count(F.lit(1)).over(Window.partitionBy())
    return counts.select(label, "count", n.cast("long").alias("n_classes"))


def _moments(c):
    return [
        F.count(c).alias("count"),
        F.avg(c).alias("mean"),
        F.stddev_samp(c).alias("std"),
        F.min(c).cast("double").alias("min"),
    ]


def describe_feature(df: DataFrame, column: str, approx_accuracy: int | None = None) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of one column.

    Quartiles interpolate linearly between order statistics (on 1..4 the first
    quartile is 1.75), found by :func:`exact_quantiles` so that no task holds
    the whole column. With ``approx_accuracy`` they come from the mergeable
    quantile sketch of ``percentile_approx`` instead, whose rank error is about
    ``1/approx_accuracy`` of the row count.
    """
    c = F.col(column).cast("double")
    if approx_accuracy:
        q = F.percentile_approx(c, list(QUARTILES), approx_accuracy)
        out = df.agg(*_moments(c), q.alias("_q"), F.max(c).alias("max"))
        return out.select(
            F.col("count").cast("long"), "mean", "std", "min",
            F.col("_q")[0].cast("double").alias("q25"), F.col("_q")[1].cast("double").alias("q50"),
            F.col("_q")[2].cast("double").alias("q75"), "max",
        )
    moments = df.agg(*_moments(c), F.max(c).alias("max")).withColumn("_one", F.lit(1))
    quarts = exact_quantiles(df, column, list(QUARTILES), names=list(QUARTILE_NAMES)).withColumn("_one", F.lit(1))
    # Both sides hold one row; the left join keeps the row of an all-null column.
    return moments.join(quarts, "_one", "left").select(
        F.col("count").cast("long"), "mean", "std", "min", *QUARTILE_NAMES, "max",
    )


def _long_features(df: DataFrame, columns: list[str], keep: list[str]) -> DataFrame:
    """Unpivot feature columns into (feature, value) rows, keeping ``keep`` columns."""
    return df.select(
        *keep,
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns])
        ).alias("_kv"),
    ).select(*keep, "_kv.feature", "_kv.value")


def describe_features(df: DataFrame, columns: list[str]) -> DataFrame:
    """:func:`describe_feature` for several columns, one row per column.

    The columns are unpivoted into (feature, value) rows, so one aggregation
    gives the moments and one search gives the quartiles of all of them.
    """
    long = _long_features(df, columns, [])
    moments = long.groupBy("feature").agg(*_moments(F.col("value")), F.max("value").alias("max"))
    quarts = exact_quantiles(long, "value", list(QUARTILES), groups=["feature"], names=list(QUARTILE_NAMES))
    order = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("feature"))
    return moments.join(quarts, "feature", "left").select(
        "feature", F.col("count").cast("long"), "mean", "std", "min", *QUARTILE_NAMES,
        F.col("max").cast("double"), order.alias("_o"),
    ).orderBy("_o").drop("_o")


def summary_by_class(df: DataFrame, column: str, label: str = LABEL,
                     approx_accuracy: int | None = None, keep_type: bool = False) -> DataFrame:
    """count, mean, median, sample std, min and max of a column per non-null label.

    The median is the exact middle value (the mean of the two middle values for
    an even count), found by :func:`exact_quantiles` so that a class with most
    of the rows is not held by one task, or, with ``approx_accuracy``, a sketch
    estimate.
    """
    c = F.col(column)
    out_t = c if keep_type else c.cast("double")
    rows = labelled(df, label)
    aggs = [
        F.count(c).alias("count"),
        F.avg(c).alias("mean"),
        F.stddev_samp(c).alias("std"),
        F.min(out_t).alias("min"),
        F.max(out_t).alias("max"),
    ]
    if approx_accuracy:
        aggs.append(F.percentile_approx(c, 0.5, approx_accuracy).cast("double").alias("median"))
        out = rows.groupBy(label).agg(*aggs)
    else:
        medians = exact_quantiles(rows, column, [0.5], groups=[label], names=["median"])
        out = rows.groupBy(label).agg(*aggs).join(medians, label, "left")
    return out.select(label, F.col("count").cast("long"), "mean", "median", "std", "min", "max")


def feature_summary_by_class(df: DataFrame, columns: list[str], label: str = LABEL) -> DataFrame:
    """:func:`summary_by_class` for several columns: one row per (label, feature)."""
    long = _long_features(labelled(df, label), columns, [label])
    v = F.col("value")
    moments = long.groupBy(label, "feature").agg(
        F.count(v).cast("long").alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    )
    medians = exact_quantiles(long, "value", [0.5], groups=[label, "feature"], names=["median"])
    return moments.join(medians, [label, "feature"], "left").select(
        label, "feature", "count", "mean", "median", "std", "min", "max",
    )


def station_drift(table: DataFrame, features: list[str], label: str = LABEL, station: str = "station",
                  at: str = "surveyed_at", classes=HEAT_CLASSES) -> DataFrame:
    """Per (station, survey month): class mix and feature means, and how the mix moves.

    Columns: station, month (start of the UTC month of ``at``), n_readings,
    n_labelled, ``share_<class>`` (of the labelled readings), ``share_change_<class>``
    (the month's share minus the station's share over all its months) and
    ``mean_<feature>``. A station whose mix or densities jump between months
    was probably moved or miscalibrated. The grouping aggregates map-side
    first, so a station with most of the readings costs one partial row per
    task; the per-station window spans that station's months only.
    """
    lab = F.col(label)
    aggs = [F.count(F.lit(1)).alias("n_readings"), F.count(lab).alias("n_labelled")]
    aggs += [F.sum(F.when(lab == c, 1).otherwise(0)).alias(f"_n_{c}") for c in classes]
    aggs += [F.avg(F.col(f)).alias(f"mean_{f}") for f in features]
    months = table.groupBy(F.col(station).alias("station"), F.date_trunc("month", F.col(at)).alias("month")).agg(*aggs)
    whole = Window.partitionBy("station")
    shares, changes = [], []
    for c in classes:
        # Months or stations without labelled readings get null shares.
        share = F.try_divide(F.col(f"_n_{c}"), F.col("n_labelled"))
        overall = F.try_divide(F.sum(f"_n_{c}").over(whole), F.sum("n_labelled").over(whole))
        shares.append(share.alias(f"share_{c}"))
        changes.append((share - overall).alias(f"share_change_{c}"))
    return months.select(
        "station", "month", F.col("n_readings").cast("long"), F.col("n_labelled").cast("long"),
        *shares, *changes, *[f"mean_{f}" for f in features],
    )


def padded_bbox(points: DataFrame, margin: float = 0.01, lon: str = "Longitude",
                lat: str = "Latitude") -> DataFrame:
    """Extent of all points with finite coordinates, widened by ``margin`` degrees on each side."""
    ok = points.where(is_finite(F.col(lon)) & is_finite(F.col(lat)))
    m = F.lit(float(margin))
    return ok.agg(
        (F.min(lon) - m).alias("min_lon"),
        (F.min(lat) - m).alias("min_lat"),
        (F.max(lon) + m).alias("max_lon"),
        (F.max(lat) + m).alias("max_lat"),
    )


def bbox_values(points: DataFrame, margin: float = 0.01) -> tuple[float, float, float, float]:
    """The padded box as four numbers; fails when no point has finite coordinates."""
    row = padded_bbox(points, margin).first()
    if row is None or row["min_lon"] is None:
        raise ValueError("No survey point has finite coordinates; cannot derive a bounding box.")
    return row["min_lon"], row["min_lat"], row["max_lon"], row["max_lat"]


def map_center(points: DataFrame, lon: str = "Longitude", lat: str = "Latitude") -> DataFrame:
    """Mean of the finite latitudes and of the finite longitudes."""
    def finite(c):
        return F.when(is_finite(F.col(c)), F.col(c))

    return points.agg(F.avg(finite(lat)).alias("center_lat"), F.avg(finite(lon)).alias("center_lon"))


def _height_like(name: str) -> bool:
    low = name.lower()
    return any(k in low for k in ("height", "hgt", "elev"))


def profile_layer(df: DataFrame, layer: str, crs: str = CRS_LONLAT, max_columns: int | None = None) -> DataFrame:
    """One row: layer, row count, column count, column names, CRS and height-like column names."""
    cols = df.columns
    shown = cols[:max_columns] if max_columns else cols
    heights = [c for c in cols if _height_like(c)]

    def arr(xs):
        return F.array(*[F.lit(x) for x in xs]).cast(T.ArrayType(T.StringType()))

    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(layer).alias("layer"),
        F.col("rows").cast("long"),
        F.lit(len(cols)).cast("int").alias("n_columns"),
        arr(shown).alias("columns"),
        F.lit(crs).alias("crs"),
        arr(heights).alias("height_columns"),
    )


def validate_points(points: DataFrame, lon: str = "Longitude", lat: str = "Latitude",
                    label: str = LABEL) -> DataFrame:
    """Every point with ``coords_ok`` and ``label_ok``: whether its coordinates and its label are usable."""
    x, y = F.col(lon), F.col(lat)
    coords_ok = (
        is_finite(x) & is_finite(y) & x.between(-180.0, 180.0) & y.between(-90.0, 90.0)
    )
    label_ok = F.coalesce(F.col(label).isin(*HEAT_CLASSES), F.lit(False))
    return points.withColumns({"coords_ok": F.coalesce(coords_ok, F.lit(False)), "label_ok": label_ok})

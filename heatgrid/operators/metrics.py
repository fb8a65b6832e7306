"""Evaluation of predicted heat classes: confusion counts, per-class report, map markers.

The confusion counts are one small aggregate over (true, predicted) pairs; the
report is arithmetic over those K x K counts, so neither depends on the number
of scored rows beyond that first aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from heatgrid.schema import HEAT_CLASSES

MARKER_COLORS = {"Low": "blue", "Medium": "orange", "High": "red"}  # colour by predicted class
MARKER_DEFAULT_COLOR = "gray"
MARKER_RADIUS = 3
MARKER_FILL_OPACITY = 0.75


def confusion_matrix(pairs: DataFrame, classes=HEAT_CLASSES, truth: str = "UHI_Class",
                     pred: str = "pred_class") -> DataFrame:
    """One row per class (``true_<class>``) with ``pred_<class>`` counts, zero when absent."""
    classes = list(classes)
    counts = pairs.groupBy(truth).pivot(pred, classes).agg(F.count(F.lit(1)))
    spark = pairs.sparkSession
    order = spark.createDataFrame([(c, i) for i, c in enumerate(classes)], f"`{truth}` string, _o int")
    out = F.broadcast(order).join(counts, truth, "left")
    cols = [F.concat(F.lit("true_"), F.col(truth)).alias("row_label")]
    cols += [F.coalesce(F.col(f"`{c}`"), F.lit(0)).cast("long").alias(f"pred_{c}") for c in classes]
    return out.orderBy("_o").select(*cols)


def classification_report(confusion: DataFrame, classes=HEAT_CLASSES) -> DataFrame:
    """Per-class precision, recall, F1 and support; accuracy; macro and weighted means.

    An undefined ratio counts as 0. The accuracy row carries accuracy in f1 and
    the total in support; the two average rows carry the total as support.
    """
    classes = list(classes)
    pcols = [f"pred_{c}" for c in classes]
    rows = confusion.select(
        F.regexp_replace("row_label", "^true_", "").alias("cls"),
        F.array(*[F.col(c) for c in pcols]).alias("counts"),
    )
    idx = F.array_position(F.array(*[F.lit(c) for c in classes]), F.col("cls")) - 1
    per = rows.select(
        "cls",
        idx.alias("k"),
        F.aggregate("counts", F.lit(0).cast("long"), lambda a, x: a + x).alias("support"),
        F.get(F.col("counts"), idx.cast("int")).alias("tp"),
        F.col("counts"),
    )
    # Column totals (predicted counts) and the grand total, as windows over the K rows.
    whole = Window.partitionBy()
    pred_tot = F.array(*[F.sum(F.get(F.col("counts"), i)).over(whole) for i in range(len(classes))])
    joined = per.select(
        "*",
        pred_tot.alias("pred_tot"),
        F.sum("support").over(whole).alias("total"),
        F.sum("tp").over(whole).alias("correct"),
    )
    pred_tot = F.col("pred_tot")
    prec = F.coalesce(F.try_divide(F.col("tp"), F.get(pred_tot, F.col("k").cast("int"))), F.lit(0.0))
    rec = F.coalesce(F.try_divide(F.col("tp"), F.col("support")), F.lit(0.0))
    cls_rows = joined.select(
        F.col("cls").alias("row_label"),
        prec.cast("double").alias("precision"),
        rec.cast("double").alias("recall"),
        F.col("support").cast("long"),
        "total", "correct", "k",
    ).withColumn(
        "f1",
        F.coalesce(
            F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")),
            F.lit(0.0),
        ),
    )
    summary = cls_rows.agg(
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        (F.sum(F.col("precision") * F.col("support")) / F.first("total")).alias("wp"),
        (F.sum(F.col("recall") * F.col("support")) / F.first("total")).alias("wr"),
        (F.sum(F.col("f1") * F.col("support")) / F.first("total")).alias("wf"),
        F.first("total").alias("total"),
        F.first("correct").alias("correct"),
    )
    def row(label, p, r, f, k):
        return F.struct(
            F.lit(label).alias("row_label"), p.cast("double").alias("precision"),
            r.cast("double").alias("recall"), f.cast("double").alias("f1"),
            F.col("total").cast("long").alias("support"), F.lit(k).alias("k"),
        )

    accuracy = F.coalesce(F.try_divide(F.col("correct"), F.col("total")), F.lit(0.0))
    none = F.lit(None).cast("double")
    k = len(classes)
    extra = summary.select(
        F.explode(
            F.array(
                row("accuracy", none, none, accuracy, k),
                row("macro avg", F.col("mp"), F.col("mr"), F.col("mf"), k + 1),
                row("weighted avg", F.col("wp"), F.col("wr"), F.col("wf"), k + 2),
            )
        ).alias("r")
    ).select("r.*")
    out = cls_rows.select("row_label", "precision", "recall", "f1", "support", "k").unionByName(extra)
    return out.orderBy("k").drop("k")


def prediction_markers(predictions: DataFrame, truth: str = "UHI_Class",
                       pred: str = "pred_class") -> DataFrame:
    """Map marker per predicted point: colour by predicted class, fixed size and opacity, popup text."""
    color = F.lit(MARKER_DEFAULT_COLOR)
    for cls, col in reversed(list(MARKER_COLORS.items())):
        color = F.when(F.col(pred) == cls, F.lit(col)).otherwise(color)
    popup = F.concat(F.lit("True: "), F.coalesce(F.col(truth), F.lit("None")), F.lit(" | Pred: "),
                     F.coalesce(F.col(pred), F.lit("None")))
    return predictions.select(
        "point_id", "Latitude", "Longitude",
        color.alias("color"),
        F.lit(MARKER_RADIUS).cast("int").alias("radius"),
        F.lit(MARKER_FILL_OPACITY).alias("fill_opacity"),
        popup.alias("popup"),
    )

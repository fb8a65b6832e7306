import pytest

from heatgrid.operators import metrics


def _pairs(spark):
    # Confusion rows High 2,0,1; Low 0,4,0; Medium 1,2,0.
    rows = [("High", "High")] * 2 + [("High", "Medium")] + [("Low", "Low")] * 4 + \
        [("Medium", "High")] + [("Medium", "Low")] * 2
    return spark.createDataFrame([(i, t, p) for i, (t, p) in enumerate(rows)],
                                 "point_id long, UHI_Class string, pred_class string")


def test_confusion_and_report(spark):
    cm = metrics.confusion_matrix(_pairs(spark))
    assert [tuple(r) for r in cm.collect()] == [
        ("true_High", 2, 0, 1), ("true_Low", 0, 4, 0), ("true_Medium", 1, 2, 0)]
    rep = {r.row_label: r for r in metrics.classification_report(cm).collect()}
    assert rep["accuracy"].f1 == pytest.approx(0.6)
    assert rep["accuracy"].precision is None and rep["accuracy"].support == 10
    assert rep["macro avg"].f1 == pytest.approx(0.488889, abs=1e-6)
    assert rep["weighted avg"].f1 == pytest.approx(0.52)
    assert rep["Medium"].precision == 0 and rep["Medium"].f1 == 0
    assert rep["Low"].precision == pytest.approx(2 / 3) and rep["Low"].f1 == pytest.approx(0.8)


def test_confusion_has_every_class_row(spark):
    df = spark.createDataFrame([(1, "Low", "Low")], "point_id long, UHI_Class string, pred_class string")
    rows = [tuple(r) for r in metrics.confusion_matrix(df).collect()]
    assert rows == [("true_High", 0, 0, 0), ("true_Low", 0, 1, 0), ("true_Medium", 0, 0, 0)]


def test_markers(spark):
    df = spark.createDataFrame(
        [(1, 1.0, 2.0, "Low", "High"), (2, 1.0, 2.0, "High", "Other")],
        "point_id long, Longitude double, Latitude double, UHI_Class string, pred_class string",
    )
    m = {r.point_id: r for r in metrics.prediction_markers(df).collect()}
    assert m[1].color == "red" and m[1].popup == "True: Low | Pred: High"
    assert m[2].color == "gray" and m[2].radius == 3 and m[2].fill_opacity == 0.75

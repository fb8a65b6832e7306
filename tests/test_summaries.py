import datetime as dt

import numpy as np
import pytest

from heatgrid.operators.summaries import daily_sketches, monthly_summary, period_summary, store_days


def made_up_readings(n=6000):
    random = np.random.default_rng(8)
    start = dt.datetime(2022, 1, 20, 12)
    return [(f"s{i % 5}", start + dt.timedelta(days=int(random.integers(0, 40))), ("High", "Low")[i % 3 == 0],
             float(random.exponential(50)), float(i % 4)) for i in range(n)]


def check(row, values):
    ordered = np.sort(values)
    assert row["count"] == len(values) and (row["min"], row["max"]) == (ordered[0], ordered[-1])
    assert row["mean"] == pytest.approx(np.mean(values)) and row["std"] == pytest.approx(np.std(values, ddof=1))
    for name, p in (("q25", 0.25), ("median", 0.5), ("q75", 0.75)):
        low, high = np.searchsorted(ordered, row[name], "left"), np.searchsorted(ordered, row[name], "right")
        assert high > low, "a quartile is one of the values"
        assert low - 0.01 * len(values) - 1 <= p * len(values) <= high + 0.01 * len(values) + 1


def test_periods_come_from_the_stored_days(spark, tmp_path):
    rows = made_up_readings()
    odd = [("s1", None, "High", 1.0, 1.0), ("s1", rows[0][1], None, 1.0, 1.0), ("s1", rows[0][1], "Low", None, float("nan"))]
    schema = "station string, surveyed_at timestamp_ltz, UHI_Class string, a double, b double"
    path = str(tmp_path / "days")
    # The last readings arrive late, for days that are stored already.
    for part in (rows[:5000] + odd, rows[5000:]):
        store_days(daily_sketches(spark.createDataFrame(part, schema), ["a", "b"]), path)
    days = spark.read.parquet(path)
    found = {(r.month, r.UHI_Class, r.feature): r for r in monthly_summary(days).collect()}
    assert len(found) == 8
    for (month, kind, feature), r in found.items():
        check(r, [x[3 + (feature == "b")] for x in rows if x[1].month == month.month and x[2] == kind])
    first, last = dt.date(2022, 2, 3), dt.date(2022, 2, 9)
    week = {r.station: r for r in period_summary(days.where("feature = 'a'"), ["station"], first, last).collect()}
    for station, r in week.items():
        check(r, [x[3] for x in rows if x[0] == station and first <= x[1].date() <= last])
    assert len(week) == 5

"""Drift detection on the request log: the shifted feature alerts, the stable one does not."""

import datetime as dt

from attrition.plans import drift
from tests.support import tables

SHIFT_DAY = dt.datetime(2026, 3, 25)


def test_daily_alerts_follow_the_bill_shift(spark):
    alerts = drift.daily_drift_alerts(spark, tables("sf0.01")).collect()
    assert alerts
    assert {a["feature"] for a in alerts} == {"MonthlyCharges"}
    assert all(a["window_start"] >= SHIFT_DAY for a in alerts)
    assert all(a["distance"] > a["threshold"] for a in alerts)


def test_min_rows_only_removes_small_windows(spark):
    folder = tables("sf0.01")
    every = {(a["window_start"], a["feature"]): a["n_rows"] for a in drift.drift_alerts(spark, folder).collect()}
    large = {(a["window_start"], a["feature"]): a["n_rows"] for a in drift.drift_alerts(spark, folder, 50).collect()}
    assert large == {k: n for k, n in every.items() if n >= 50}

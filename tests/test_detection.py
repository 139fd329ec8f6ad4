"""Detectors in use: alerts in landed files, aging over weeks, and forecasts held against what came."""

from __future__ import annotations

import datetime as dt

import pytest
from flowsight.operators import forecast


def _series(name, counts):
    start = dt.datetime(2026, 3, 2)
    return [(name, start + dt.timedelta(hours=k), n) for k, n in enumerate(counts)]


def test_backtest_compares_forecasts_with_what_came(spark):
    day = [(k * 7) % 11 for k in range(24)]
    ramp = [day[k % 24] + k // 24 for k in range(240)]
    rows = _series("exact", day * 12) + _series("ramp", ramp) + _series("short", day * 8) + _series("zero", [0] * 216)
    schema = "attack_type string, bucket timestamp_ntz, attacks long"
    found = {r["attack_type"]: r for r in forecast.backtest(spark.createDataFrame(rows, schema)).collect()}
    assert found.keys() == {"exact", "ramp", "zero"}
    assert (found["exact"]["naive_mae"], found["exact"]["n_train"], found["exact"]["better"]) == (0, 120, "naive")
    assert found["exact"]["actual_total"] == 7 * sum(day)
    # The last seen day repeats, so the error grows by one a day for seven days.
    assert found["ramp"]["naive_mae"] == pytest.approx(4) and found["ramp"]["n_train"] == 72
    # Other counts in the held-out week change errors, not forecasts: shifting all of them up shifts the naive error.
    shifted = [(a, b, n + 100 * (a == "ramp" and k >= 72)) for a, b, n, k in
               ((*r, (r[1] - dt.datetime(2026, 3, 2)) // dt.timedelta(hours=1)) for r in rows)]
    again = {r["attack_type"]: r for r in forecast.backtest(spark.createDataFrame(shifted, schema)).collect()}
    assert again["ramp"]["naive_mae"] == pytest.approx(104) and again["exact"] == found["exact"]

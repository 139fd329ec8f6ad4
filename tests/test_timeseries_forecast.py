"""Gap-free series and forecasts."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowsight.functions import sarima
from flowsight.operators import forecast, timeseries


def _ts(h, m=0):
    return dt.datetime(2026, 3, 2, h, m)


def test_hourly_attacks_fill_gaps(spark):
    rows = [(_ts(0, 10), "DDoS"), (_ts(0, 50), "PortScan"), (_ts(3, 0), "DDoS"), (None, "DDoS"),
            (_ts(1, 30), "Benign"), (_ts(4, 59), "Benign")]
    flows = spark.createDataFrame(rows, "timestamp timestamp_ntz, label string")
    got = [r["attacks"] for r in timeseries.attacks_over_time(flows).orderBy("bucket").collect()]
    assert got == [2, 0, 0, 1, 0]


def _series(spark, key, values):
    start = dt.datetime(2026, 3, 2)
    rows = [(key, start + dt.timedelta(hours=i), int(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "attack_type string, bucket timestamp_ntz, attacks long")


def test_forecastable_needs_48_buckets(spark):
    s = _series(spark, "A", [1] * 47).unionByName(_series(spark, "B", [1] * 48))
    assert [r["attack_type"] for r in timeseries.forecastable_series(s).collect()] == ["B"]


def test_seasonal_naive_repeats_an_exact_pattern(spark):
    pattern = list(range(24))
    fc = forecast.seasonal_naive(_series(spark, "A", pattern * 4), steps=48).orderBy("step").collect()
    assert [r["forecast"] for r in fc] == [float(v) for v in pattern * 2]
    assert all(r["lower_ci"] == r["forecast"] == r["upper_ci"] for r in fc)
    assert fc[0]["bucket"] == dt.datetime(2026, 3, 2) + dt.timedelta(hours=96)


def test_all_zero_series_forecasts_zero(spark):
    fc = forecast.sarima(_series(spark, "Z", [0] * 72), steps=24).collect()
    assert len(fc) == 24 and all(r["forecast"] == 0.0 for r in fc)


def test_sarima_recovers_ar_coefficient():
    rng = np.random.default_rng(1)
    y = np.zeros(2000)
    e = rng.normal(size=2000)
    for t in range(1, 2000):
        y[t] = 0.7 * y[t - 1] + e[t]
    fit = sarima.fit(y, (1, 0, 0), (0, 0, 0, 24))
    assert fit.params[0] == pytest.approx(0.7, abs=0.05)
    assert fit.sigma2 == pytest.approx(1.0, abs=0.1)


def test_sarima_per_key_runs_in_parallel(spark):
    rng = np.random.default_rng(2)
    s = _series(spark, "A", rng.poisson(3, 96)).unionByName(_series(spark, "B", rng.poisson(5, 96)))
    out = forecast.sarima(s, steps=12).groupBy("attack_type").agg(
        F.count(F.lit(1)).alias("n"), F.min("step").alias("lo"), F.max("step").alias("hi")).collect()
    assert sorted((r["attack_type"], r["n"], r["lo"], r["hi"]) for r in out) == [("A", 12, 1, 12), ("B", 12, 1, 12)]


def test_weeks_start_on_monday_and_months_on_the_first(spark):
    from flowsight.operators.timeseries import attacks_over_time
    flows = spark.createDataFrame([("2026-03-04 10:00:00", "DDoS"), ("2026-05-05 00:00:00", "Benign")], "t string, label string") \
        .selectExpr("cast(t as timestamp_ntz) as timestamp", "label")
    weeks = [r["bucket"] for r in attacks_over_time(flows, every="1 week").orderBy("bucket").collect()]
    assert (str(weeks[0]), str(weeks[-1]), len(weeks)) == ("2026-03-02 00:00:00", "2026-05-04 00:00:00", 10)
    months = attacks_over_time(flows, every="1 month").orderBy("bucket").collect()
    assert [(str(r["bucket"])[:10], r["attacks"]) for r in months] == [("2026-03-01", 1), ("2026-04-01", 0), ("2026-05-01", 0)]

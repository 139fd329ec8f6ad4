"""Feature drift against exact distributions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowsight.operators.drift import feature_drift
from flowsight.sources.tables import read_flows

SPLIT = "2026-03-30 00:00:00"


def _exact(before: np.ndarray, after: np.ndarray) -> float:
    before, after = (np.sort(np.where(np.isfinite(x), x, -np.inf)) for x in (before, after))
    points = np.concatenate([before, after])
    return float(np.max(np.abs(np.searchsorted(before, points, "right") / len(before)
                               - np.searchsorted(after, points, "right") / len(after))))


def test_distance_is_close_to_the_exact_one(spark, sf001):
    columns = ["timestamp", "dst_port", "flow_duration", "flow_byts_s", "flow_pkts_s", "protocol", "init_fwd_win_byts"]
    flows = read_flows(spark, sf001, "branch_flows").select(*columns)
    got = {r["feature"]: r for r in feature_drift(flows, SPLIT).collect()}
    rows = flows.where("timestamp IS NOT NULL").toPandas()
    late = (rows["timestamp"] >= SPLIT).to_numpy()
    assert set(got) == set(columns) - {"timestamp"}
    for name, r in got.items():
        values = rows[name].to_numpy(dtype="float64", na_value=np.nan)
        assert r["ks"] == pytest.approx(_exact(values[~late], values[late]), abs=0.01)
        assert (r["baseline_rows"], r["current_rows"]) == (int((~late).sum()), int(late.sum()))
        assert r["current_missing"] == int((~np.isfinite(values[late])).sum())


def test_a_period_without_rows_has_no_distance(spark, sf001):
    flows = read_flows(spark, sf001).select("timestamp", "dst_port").where(F.col("timestamp") < F.lit(SPLIT))
    r = feature_drift(flows, SPLIT).first()
    assert (r["current_rows"], r["ks"], r["drifted"]) == (0, None, None)

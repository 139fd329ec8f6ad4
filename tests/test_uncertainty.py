"""Bootstrap intervals against redraws made one by one."""

from __future__ import annotations

import numpy as np
import pytest

from flowsight.operators import uncertainty


def _auc(actual, score):
    order = np.searchsorted(np.sort(score[actual == 0]), score[actual == 1], side="left")
    upto = np.searchsorted(np.sort(score[actual == 0]), score[actual == 1], side="right")
    return ((order + upto) / 2).mean() / (actual == 0).sum()


def test_draws_are_poisson_and_independent():
    draws = uncertainty.poisson_draws(np.arange(20_000), 50)
    assert draws.mean() == pytest.approx(1, abs=0.01) and draws.var() == pytest.approx(1, abs=0.02)
    assert np.abs(np.corrcoef(draws.T) - np.eye(50)).max() < 0.04
    assert (uncertainty.poisson_draws(np.array([7, 3]), 50) == draws[[7, 3]]).all()


def test_intervals_match_plain_redraws(spark):
    rng = np.random.default_rng(1)
    n = 3000
    actual = (rng.random(n) < 0.15).astype(int)
    scores = {"a": np.round(0.3 * actual + rng.random(n) * 0.8, 2), "b": None, "c": None}
    scores["b"] = np.round(scores["a"] + rng.normal(size=n) * 0.02, 2)
    scores["c"] = np.round(0.1 * actual + rng.random(n) * 0.8, 2)
    name = ["BENIGN", "MALICIOUS"]
    rows = [(m, k, name[actual[k]], name[int(s[k] > 0.7)], float(s[k])) for m, s in scores.items() for k in range(n)]
    rows += [("rule", k, name[actual[k]], name[int(scores["a"][k] > 0.6)], None) for k in range(n)]
    frame = spark.createDataFrame(rows, "model string, row_id long, actual string, predicted string, score double")
    found = {(r["model"], r["metric"]): r for r in uncertainty.model_uncertainty(frame).collect()}
    assert found.keys() == {(m, x) for m in "abc" for x in ("roc_auc", "f1")} | {("rule", "f1")}
    for m, s in scores.items():
        drawn = []
        for _ in range(3000):
            at = rng.integers(0, n, n)
            drawn.append(_auc(actual[at], s[at]))
        low, high = np.percentile(drawn, [2.5, 97.5])
        r = found[m, "roc_auc"]
        assert r["value"] == pytest.approx(_auc(actual, s))
        assert abs(r["lower_ci"] - low) < 0.1 * (high - low) and abs(r["upper_ci"] - high) < 0.1 * (high - low)
        assert 0 <= found[m, "f1"]["lower_ci"] <= found[m, "f1"]["value"] <= found[m, "f1"]["upper_ci"] <= 1
    assert [found[m, "roc_auc"]["tied_with_best"] for m in "abc"] == [True, True, False]

"""SMOTE against brute force, scaling, and models that must learn a planted signal."""

from __future__ import annotations

import random

import numpy as np
import pytest

from flowsight.operators import features


def _points(spark, n_min=23, n_maj=60, dim=4, seed=3):
    # Made-up two-class points; the minority is small so exact neighbours can be checked by hand.
    rng = random.Random(seed)
    rows = [([rng.gauss(0, 1) for _ in range(dim)], "MALICIOUS", i) for i in range(n_min)]
    rows += [([rng.gauss(3, 1) for _ in range(dim)], "BENIGN", n_min + i) for i in range(n_maj)]
    return spark.createDataFrame(rows, "features array<double>, label string, __rid long")


def test_scale_factors_use_population_deviation(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (3.0, 6.0, 5.0)], "a double, b double, c double")
    f = {r["feature"]: (r["deviation"], r["factor"]) for r in features.fit_scale_factors(df).collect()}
    assert f["a"] == (1.0, 1.0) and f["b"] == (2.0, 0.5) and f["c"] == (0.0, 1.0)

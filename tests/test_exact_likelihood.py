"""The exact likelihood of seasonal ARIMA models against a dense normal density, and the fits and forecasts built on it."""

from __future__ import annotations

import numpy as np
import pytest

from flowsight.functions import sarima

MODELS = [((1, 0, 1), (1, 0, 1, 24), [0.6, 0.5, -0.3, 0.4]), ((2, 0, 1), (0, 0, 1, 4), [0.5, 0.2, 0.4, -0.7]),
          ((1, 0, 0), (0, 0, 0, 24), [0.9]), ((0, 0, 2), (0, 0, 0, 24), [0.5, 0.3])]


def _covariance(params, order, seasonal, size: int) -> np.ndarray:
    """Covariance matrix of ``size`` values, from a long moving average that equals the model."""
    ar, ma = sarima._polys(np.array(params), order, seasonal)
    psi = np.zeros(4000)
    psi[:len(ma)] = ma
    for j in range(len(psi)):
        psi[j] -= sum(ar[i] * psi[j - i] for i in range(1, min(j, len(ar) - 1) + 1))
    by_lag = np.array([psi[:len(psi) - lag] @ psi[lag:] for lag in range(size)])
    return by_lag[np.abs(np.subtract.outer(np.arange(size), np.arange(size)))]


@pytest.mark.parametrize("order,seasonal,params", MODELS)
@pytest.mark.parametrize("n", [10, 60])
def test_likelihood_equals_the_dense_density(order, seasonal, params, n):
    w = np.random.default_rng(n).normal(size=n).cumsum()
    cov = _covariance(params, order, seasonal, n)
    variance = w @ np.linalg.solve(cov, w) / n
    dense = -n / 2 * (np.log(2 * np.pi * variance) + 1) - np.linalg.slogdet(cov)[1] / 2
    assert sarima.log_likelihood(w, params, order, seasonal) == pytest.approx(dense, rel=1e-9)


@pytest.mark.parametrize("order,seasonal,params", MODELS)
@pytest.mark.parametrize("n", [10, 60])
def test_forecast_is_the_conditional_mean(order, seasonal, params, n):
    w = np.random.default_rng(n).normal(size=n)
    cov = _covariance(params, order, seasonal, n + 30)
    expected = cov[n:, :n] @ np.linalg.solve(cov[:n, :n], w)
    shocks, _, _, carried_over = sarima._exact_residuals(w, *sarima._polys(np.array(params), order, seasonal))
    fitted = sarima.Fit(np.array(params), 1.0, shocks, True, carried_over)
    assert sarima.forecast(w, fitted, 30, order, seasonal)[0] == pytest.approx(expected, abs=1e-8)


@pytest.mark.parametrize("order,seasonal", [((1, 0, 1), (1, 0, 1, 24)), ((1, 1, 1), (0, 1, 1, 24))])
@pytest.mark.parametrize("kind", ["steady", "daily", "rare", "short"])
def test_exact_fit_is_at_least_as_likely_as_the_conditional_one(order, seasonal, kind):
    rng = np.random.default_rng(5)
    y = {"steady": rng.poisson(3, 336), "daily": np.tile(np.arange(24), 14) + rng.normal(size=336),
         "rare": rng.random(336) < 0.03, "short": rng.poisson(3, 48)}[kind].astype("float64")
    first, exact = sarima.fit(y, order, seasonal), sarima.fit_exact(y, order, seasonal)
    reached = sarima.log_likelihood(y, exact.params, order, seasonal)
    assert np.isfinite(reached) and reached >= sarima.log_likelihood(y, first.params, order, seasonal)
    mean, error = sarima.forecast(y, exact, 168, order, seasonal)
    assert np.all(np.isfinite(mean)) and np.all(np.diff(error) >= 0)


def test_parameters_outside_the_model_have_no_likelihood():
    assert sarima.log_likelihood(np.arange(50.0), [1.1], (1, 0, 0), (0, 0, 0, 24)) == -np.inf


def test_zeros_are_forecast_as_zeros():
    y = np.zeros(72)
    mean, error = sarima.forecast(y, sarima.fit_exact(y), 24)
    assert not mean.any() and not error.any()

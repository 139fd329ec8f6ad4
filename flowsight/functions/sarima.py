"""Seasonal ARIMA for one short series, in NumPy.

Model (Box and Jenkins, *Time Series Analysis*):
``phi(B) Phi(B^s) (1-B)^d (1-B^s)^D y_t = theta(B) Theta(B^s) e_t`` with no
constant.  Two fits are offered, both by Levenberg-Marquardt steps on a
numerical Jacobian:

* ``fit`` minimises the conditional sum of squares: residuals before the first
  full lag set are taken as 0, stationarity and invertibility are not imposed;
* ``fit_exact`` starts there and maximises the exact Gaussian likelihood among
  stationary, invertible models.

Forecasts run the recursion forward with future shocks 0; their standard errors
come from the psi weights of the integrated model.

This kernel is called per series inside a grouped pandas UDF; a series is one
key's hourly counts, bounded by the time range, not by the data volume.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

# Greatest partial autocorrelation of a fitted factor; 1 would be a unit root.
NEAREST_TO_UNIT_ROOT = 0.9999


@dataclass
class Fit:
    params: np.ndarray
    sigma2: float
    residuals: np.ndarray
    converged: bool
    carried_over: np.ndarray = field(default_factory=lambda: np.zeros(0))  # see _exact_residuals


def _poly_mul(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.convolve(a, b)


def _lag_poly(coefs, step: int, sign: float) -> np.ndarray:
    """1 + sign*c1*B^step + sign*c2*B^(2 step) ... as coefficients by power."""
    out = np.zeros(len(coefs) * step + 1)
    out[0] = 1.0
    for i, c in enumerate(coefs, start=1):
        out[i * step] = sign * c
    return out


def _split(params, order, seasonal):
    p, _, q = order
    sp, _, sq, _ = seasonal
    i = 0
    ar = params[i:i + p]; i += p
    sar = params[i:i + sp]; i += sp
    ma = params[i:i + q]; i += q
    sma = params[i:i + sq]
    return ar, sar, ma, sma


def _polys(params, order, seasonal):
    """AR polynomial (1 - ...) and MA polynomial (1 + ...) of the ARMA part."""
    s = seasonal[3]
    ar, sar, ma, sma = _split(params, order, seasonal)
    ar_poly = _poly_mul(_lag_poly(ar, 1, -1.0), _lag_poly(sar, s, -1.0))
    ma_poly = _poly_mul(_lag_poly(ma, 1, 1.0), _lag_poly(sma, s, 1.0))
    return ar_poly, ma_poly


def _difference(y: np.ndarray, d: int, big_d: int, s: int) -> np.ndarray:
    w = y.astype("float64")
    for _ in range(d):
        w = w[1:] - w[:-1]
    for _ in range(big_d):
        w = w[s:] - w[:-s]
    return w


def _undo_ma(v: np.ndarray, ma_poly: np.ndarray) -> np.ndarray:
    """The e that gives ``ma(B) e = v`` with nothing before the first value."""
    lags = [(j, float(c)) for j, c in enumerate(ma_poly) if j and c != 0.0]
    longest = len(ma_poly) - 1
    e = [0.0] * longest + v.tolist()  # plain floats: faster than array elements one at a time
    for t in range(longest, len(e)):
        value = e[t]
        for j, c in lags:
            value -= c * e[t - j]
        e[t] = value
    return np.array(e[longest:])


def _residuals(w: np.ndarray, ar_poly: np.ndarray, ma_poly: np.ndarray) -> np.ndarray:
    """Shocks from the first value with a full set of AR lags on, those before taken as 0."""
    return _undo_ma(np.convolve(w, ar_poly)[len(ar_poly) - 1:len(w)], ma_poly)


def _least_squares(res, theta: np.ndarray, max_iter: int, tolerance: float = 1e-10):
    """Minimise the squared length of ``res(theta)``; returns theta, that vector and whether it converged."""
    k = len(theta)
    r = res(theta)
    sse = float(r @ r)
    lam = 1e-3
    converged = k == 0
    for _ in range(max_iter if k else 0):
        jac = np.empty((len(r), k))
        for i in range(k):
            h = 1e-6 * max(1.0, abs(theta[i]))
            t2 = theta.copy()
            t2[i] += h
            jac[:, i] = (res(t2) - r) / h
        g = jac.T @ r
        a = jac.T @ jac
        improved = False
        for _ in range(10):
            step = np.linalg.solve(a + lam * np.diag(np.diag(a) + 1e-12), -g)
            cand = theta + step
            rc = res(cand)
            sc = float(rc @ rc)
            if np.isfinite(sc) and sc < sse:
                rel = (sse - sc) / max(sse, 1e-300)
                theta, r, sse = cand, rc, sc
                lam = max(lam / 10, 1e-12)
                improved = True
                if rel < tolerance or np.max(np.abs(step)) < 1e-8:
                    converged = True
                break
            lam *= 10
        if not improved or converged:
            converged = converged or not improved
            break
    return theta, r, converged


def fit(y: np.ndarray, order=(1, 0, 1), seasonal=(1, 0, 1, 24), max_iter: int = 60) -> Fit:
    """Fit by conditional sum of squares; returns parameters and residual variance."""
    w = _difference(np.asarray(y, dtype="float64"), order[1], seasonal[1], seasonal[3])
    k = order[0] + seasonal[0] + order[2] + seasonal[2]

    def res(th):
        return np.clip(_residuals(w, *_polys(th, order, seasonal)), -1e12, 1e12)

    theta, r, converged = _least_squares(res, np.zeros(k), max_iter)
    return Fit(theta, float(r @ r) / max(len(r), 1), r, converged)


def _start_covariance(ar_poly: np.ndarray, ma_poly: np.ndarray) -> np.ndarray:
    """Covariance, in units of the shock variance, of what the time before the series adds to its first values.

    Both polynomials have the same length r + 1.  The sum that lags before the first
    value contribute to value t is 0 for t > r.
    """
    r = len(ar_poly) - 1
    lag = np.arange(r)
    psi = np.zeros(r + 1)
    for k in range(r + 1):
        psi[k] = ma_poly[k] - ar_poly[1:k + 1] @ psi[:k][::-1]
    # Autocovariances solve sum_i ar_i gamma_|k-i| = sum_j>=k ma_j psi_(j-k), k = 0..r.
    k, i = np.indices((r + 1, r + 1))
    system = np.zeros((r + 1, r + 1))
    np.add.at(system, (k, np.abs(k - i)), ar_poly[i])
    gamma = np.linalg.solve(system, [ma_poly[k:] @ psi[:r + 1 - k] for k in range(r + 1)])
    ahead = lag[:, None] + lag[None, :] + 1  # value t meets the past value j steps before the start at lag t + j
    from_values = np.where(ahead <= r, -ar_poly[np.minimum(ahead, r)], 0.0)
    from_shocks = np.where(ahead <= r, ma_poly[np.minimum(ahead, r)], 0.0)
    older = lag[None, :] - lag[:, None]
    both = from_values @ np.where(older >= 0, psi[np.maximum(older, 0)], 0.0) @ from_shocks.T
    return from_values @ gamma[np.abs(older)] @ from_values.T + both + both.T + from_shocks @ from_shocks.T


def _exact_residuals(w: np.ndarray, ar_poly: np.ndarray, ma_poly: np.ndarray):
    """Expected shocks, the time before the series in the same units, a weight, and what that time carries over.

    The time before the series reaches it only through a few sums, one for each of
    the first r values.  They are normal with a known covariance, so their
    expectation given the series is a ridge regression.  With S the summed squares
    of the first two results, S / n is the best shock variance, and there
    -2 log likelihood is ``n (log(2 pi weight^2 S / n) + 1)``.
    """
    n, r = len(w), max(len(ar_poly), len(ma_poly)) - 1
    covariance = _start_covariance(np.pad(ar_poly, (0, r + 1 - len(ar_poly))), np.pad(ma_poly, (0, r + 1 - len(ma_poly))))
    size, axes = np.linalg.eigh(covariance)
    root = axes * np.sqrt(np.maximum(size, 0.0)) @ axes.T
    shocks = _undo_ma(np.convolve(w, ar_poly)[:n], ma_poly)
    response = _undo_ma(np.eye(1, n)[0], ma_poly)
    effect = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(np.pad(response, (r - 1, 0)), r)[:, ::-1])
    gram = np.eye(r) + root @ (effect.T @ effect) @ root
    start = np.linalg.solve(gram, root @ (effect.T @ shocks))
    carried_over = root @ start
    return shocks - effect @ carried_over, start, np.exp(np.linalg.slogdet(gram)[1] / (2 * n)), carried_over


def _weighted(w: np.ndarray, ar_poly: np.ndarray, ma_poly: np.ndarray) -> np.ndarray:
    """The vector that is shortest where the exact likelihood is greatest."""
    shocks, start, weight, _ = _exact_residuals(w, ar_poly, ma_poly)
    return np.concatenate([shocks, start]) * weight


def _to_coefficients(free: np.ndarray) -> np.ndarray:
    """Coefficients of a stationary factor from unbounded numbers, by way of partial autocorrelations."""
    out = np.empty(0)
    for partial in NEAREST_TO_UNIT_ROOT * free / np.sqrt(1 + free ** 2):
        out = np.append(out - partial * out[::-1], partial)
    return out


def _to_free(coefs: np.ndarray) -> np.ndarray:
    """Inverse of ``_to_coefficients``; factors outside or close to its range are moved inside."""
    partials = []
    while len(coefs):
        partials.append(np.clip(coefs[-1], -0.98, 0.98))
        coefs = (coefs[:-1] + partials[-1] * coefs[:-1][::-1]) / (1 - partials[-1] ** 2)
    scaled = np.array(partials[::-1]) / NEAREST_TO_UNIT_ROOT
    return scaled / np.sqrt(1 - scaled ** 2)


def log_likelihood(y: np.ndarray, params: np.ndarray, order=(1, 0, 1), seasonal=(1, 0, 1, 24)) -> float:
    """Exact Gaussian log likelihood of the differenced series at the best shock variance.

    -inf for parameters that aren't stationary and invertible.
    """
    ar, sar, ma, sma = _split(np.asarray(params, dtype="float64"), order, seasonal)
    for factor in (ar, sar, -ma, -sma):
        if np.any(np.abs(np.roots(_lag_poly(factor, 1, -1.0))) >= 1):
            return -np.inf
    w = _difference(np.asarray(y, dtype="float64"), order[1], seasonal[1], seasonal[3])
    r = _weighted(w, *_polys(params, order, seasonal))
    return -len(w) / 2 * (np.log(2 * np.pi * (r @ r) / len(w)) + 1)


def fit_exact(y: np.ndarray, order=(1, 0, 1), seasonal=(1, 0, 1, 24), max_iter: int = 60) -> Fit:
    """Fit by exact maximum likelihood, starting from the conditional fit.

    A series that the conditional fit explains without error, such as one of zeros,
    keeps that fit, as does a model without parameters.
    """
    first = fit(y, order, seasonal)
    if not len(first.params) or first.sigma2 == 0:
        return first
    w = _difference(np.asarray(y, dtype="float64"), order[1], seasonal[1], seasonal[3])

    def coefficients(free):
        ar, sar, ma, sma = map(_to_coefficients, _split(free, order, seasonal))
        return np.concatenate([ar, sar, -ma, -sma])

    ar, sar, ma, sma = _split(first.params, order, seasonal)
    start = np.concatenate([_to_free(factor) for factor in (ar, sar, -ma, -sma)])
    free, _, converged = _least_squares(lambda x: _weighted(w, *_polys(coefficients(x), order, seasonal)),
                                        start, max_iter, tolerance=1e-6)
    params = max(coefficients(free), first.params, key=lambda p: log_likelihood(y, p, order, seasonal))
    shocks, before, _, carried_over = _exact_residuals(w, *_polys(params, order, seasonal))
    return Fit(params, float(shocks @ shocks + before @ before) / len(w), shocks, converged, carried_over)


def forecast(y: np.ndarray, fitted: Fit, steps: int, order=(1, 0, 1), seasonal=(1, 0, 1, 24)):
    """Mean forecasts and standard errors for ``steps`` ahead."""
    y = np.asarray(y, dtype="float64")
    d, big_d, s = order[1], seasonal[1], seasonal[3]
    ar_poly, ma_poly = _polys(fitted.params, order, seasonal)
    differences = np.ones(1)
    for step in [1] * d + [s] * big_d:
        differences = _poly_mul(differences, _lag_poly([1.0], step, -1.0))
    w = _difference(y, d, big_d, s)
    n = len(w)
    shocks = np.concatenate([np.zeros(n - len(fitted.residuals)), fitted.residuals, np.zeros(steps)])
    w, ext = np.concatenate([w, np.zeros(steps)]), np.concatenate([y, np.zeros(steps)])
    for t in range(n, n + steps):
        past_w, past_shocks = min(t, len(ar_poly) - 1), min(t, len(ma_poly) - 1)
        w[t] = (ma_poly[1:past_shocks + 1] @ shocks[t - past_shocks:t][::-1]
                - ar_poly[1:past_w + 1] @ w[t - past_w:t][::-1])
        if t < len(fitted.carried_over):  # a series shorter than the longest lag
            w[t] += fitted.carried_over[t]
        at, lags = t + len(y) - n, len(differences) - 1
        ext[at] = w[t] - differences[1:] @ ext[at - lags:at][::-1]
    full_ar = _poly_mul(ar_poly, differences)
    psi = np.zeros(steps)
    for j in range(steps):
        lags = min(j, len(full_ar) - 1)
        psi[j] = (ma_poly[j] if j < len(ma_poly) else 0.0) - full_ar[1:lags + 1] @ psi[j - lags:j][::-1]
    return ext[len(y):], np.sqrt(fitted.sigma2 * np.cumsum(psi ** 2))

"""Maximum-likelihood fits of regressions with ARMA(p, q) errors to many short series at once.

This is the body of the forecast jobs: Spark differences and lags the series
of all sites and hands the weekly rows of some dozens of sites to one call.

The Gaussian likelihood is taken given the first ``p`` values and with no
shocks before them.  With the variance concentrated out, maximising it means
minimising the sum of squared shocks, a least-squares problem that damped
Gauss-Newton steps (Levenberg-Marquardt) solve with exact derivatives.  The
series take their steps side by side, each with its own damping, so that
NumPy's fixed costs are shared.  The moving-average part is kept invertible:
every other one has an invertible twin of the same likelihood.  A fit that
still gains when its steps are used up is reported as not converged.

Arrays may have leading axes, one entry for each series.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass, field

import numpy as np

#: A fit has converged once ``WINDOW`` steps together raise the log-likelihood by less than ``GAIN``; it gets ``STEPS`` steps.
STEPS, WINDOW, GAIN = 250, 10, 0.1
#: Rows multiplied at once: products this small stay in one thread, as fits already run side by side on every core.
ROWS = 64
#: Weeks whose shocks follow from those before in one product.
BLOCK = 16


@dataclass
class ArmaFit:
    """Result of :func:`fit_arma`; everything but the status is empty unless that is ``ok``."""

    status: str
    terms: list[str] = field(default_factory=list)
    params: np.ndarray | None = None
    p_values: np.ndarray | None = None
    forecast: np.ndarray | None = None


def moving_average(z: np.ndarray) -> np.ndarray:
    """Coefficients of an invertible moving average; any real ``z`` (transformed partial autocorrelations) gives one.

    Each column of a matrix ``z`` gives its own.
    """
    found = np.zeros((0, *z.shape[1:]), z.dtype)
    for part in np.tanh(z):
        found = np.concatenate((found + part * found[::-1], part[None]))
    return found


def response(ma: np.ndarray, n: int) -> np.ndarray:
    """How the first ``n`` shocks answer a unit more of the first, for moving-average coefficients ``ma``."""
    q = ma.shape[-1]
    found = np.zeros((*ma.shape[:-1], q + n))
    found[..., q] = 1.0
    for at in range(1, n):
        found[..., q + at] = -np.einsum("...i,...i", ma[..., ::-1], found[..., at:at + q])
    return found[..., q:]


def without_average(ma: np.ndarray, a: np.ndarray) -> np.ndarray:
    """The columns whose moving averages with coefficients ``ma`` are those of ``a``.

    Each value follows from the ones just before it, ``BLOCK`` rows at a time.
    """
    n, q = a.shape[-2], ma.shape[-1]
    if not q:
        return a
    row, column = np.indices((BLOCK, BLOCK))
    undo = np.where(row >= column, response(ma, BLOCK)[..., row - column], 0.0)
    lag = np.arange(BLOCK)[:, None] + np.arange(q, 0, -1)
    earlier = np.where(lag <= q, ma[..., np.minimum(lag, q) - 1], 0.0)
    both = np.concatenate((-undo @ earlier, undo), axis=-1)
    found = np.zeros((*a.shape[:-2], q + -(-n // BLOCK) * BLOCK, a.shape[-1]))
    found[..., q:q + n, :] = a
    for at in range(0, n, BLOCK):
        found[..., at + q:at + q + BLOCK, :] = both @ found[..., at:at + q + BLOCK, :]
    return found[..., q:q + n, :]


class _Model:
    """Shocks of series for given parameters (regression, AR, transformed MA), and their derivatives.

    Series shorter than the longest are filled up; ``sizes`` has their own lengths.
    """

    def __init__(self, y: np.ndarray, x: np.ndarray, p: int, q: int, sizes: np.ndarray | None = None):
        self.y, self.x, self.p, self.q, self.k = y, x, p, q, x.shape[-1]
        self.rows = y.shape[-1] - p
        self.sizes = np.full(y.shape[:-1], y.shape[-1]) if sizes is None else sizes
        self.own = np.arange(self.rows) < self.sizes[..., None] - p

    def of(self, chosen: np.ndarray) -> _Model:
        """The model of the ``chosen`` series alone."""
        return _Model(self.y[chosen], self.x[chosen], self.p, self.q, self.sizes[chosen])

    def parts(self, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Errors of the regression, AR and MA coefficients."""
        k, p = self.k, self.p
        return self.y - (self.x @ b[..., :k, None])[..., 0], b[..., k:k + p], moving_average(b[..., k + p:].T).T

    def unexplained(self, ar: np.ndarray, a: np.ndarray) -> np.ndarray:
        """What the ``p`` rows before each row of ``a`` leave of it."""
        found = a[..., self.p:, :].copy()
        for lag in range(1, self.p + 1):
            found -= ar[..., lag - 1, None, None] * a[..., self.p - lag:a.shape[-2] - lag, :]
        return found

    def shocks(self, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The shocks from the p-th value on, and how they answer a unit more of the first."""
        errors, ar, ma = self.parts(b)
        first = np.zeros((*self.y.shape[:-1], self.rows, 1))
        first[..., 0, 0] = 1.0
        found = without_average(ma, np.concatenate((self.unexplained(ar, errors[..., None]), first), axis=-1))
        return found[..., 0] * self.own, found[..., 1]

    def slopes(self, b: np.ndarray, shocks: np.ndarray, answer: np.ndarray) -> np.ndarray:
        """Derivatives of the shocks by the regression, AR and MA coefficients."""
        k, p, q, n = self.k, self.p, self.q, self.rows
        errors, ar, ma = self.parts(b)
        before = errors[..., p - 1:p - 1 + n] if p else shocks
        plain = without_average(ma, np.concatenate((self.unexplained(ar, self.x), before[..., None], shocks[..., None]), axis=-1))
        found = np.zeros((*shocks.shape, k + p + q))
        found[..., :k] = plain[..., :k]
        if p:
            found[..., k] = plain[..., k]
        for lag in range(2, p + 1):
            # One lag more is the same a row later, and what one more early error adds.
            found[..., k + lag - 1] = answer * errors[..., p - lag, None]
            found[..., 1:, k + lag - 1] += found[..., :-1, k + lag - 2]
        for lag in range(1, min(q, n - 1) + 1):
            found[..., lag:, k + p + lag - 1] = plain[..., :-lag, k + 1]
        return -found * self.own[..., None]

    def turn(self, b: np.ndarray) -> np.ndarray:
        """Derivatives of all coefficients by the parameters (by a complex step, so without rounding)."""
        own, tiny = self.k + self.p, 1e-20
        found = np.zeros((*b.shape, b.shape[-1])) + np.eye(b.shape[-1])
        nearby = np.moveaxis(b[..., own:, None] + 1j * tiny * np.eye(self.q), -2, 0)
        found[..., own:, own:] = np.moveaxis(moving_average(nearby).imag, 0, -2) / tiny
        return found


def _squares(a: np.ndarray) -> np.ndarray:
    """Products of all pairs of columns of ``a``."""
    parts = [a[..., at:at + ROWS, :] for at in range(0, a.shape[-2], ROWS)]
    return sum(np.swapaxes(part, -1, -2) @ part for part in parts)


def _steps(normal: np.ndarray, pull: np.ndarray) -> np.ndarray:
    """Solutions of the normal equations; not a number where there is none."""
    try:
        return np.linalg.solve(normal, pull[..., None])[..., 0]
    except np.linalg.LinAlgError:
        return np.concatenate([_steps(normal[i:i + 1], pull[i:i + 1]) for i in range(len(pull))]) if len(pull) > 1 else np.full_like(pull, np.nan)


def _minimum(model: _Model) -> tuple[np.ndarray, np.ndarray]:
    """Parameters with the least sum of squared shocks, and whether the search has settled, for each series."""
    shape, width = model.y.shape[:-1], model.k + model.p + model.q
    if not width:
        return np.zeros((*shape, 0)), np.ones(shape, bool)
    count = math.prod(shape)
    model = _Model(model.y.reshape(count, -1), model.x.reshape(count, model.y.shape[-1], model.k), model.p, model.q, model.sizes.reshape(count))
    found, settled = np.zeros((count, width)), np.zeros(count, bool)
    # What follows is kept for the series that are still searched, whose places are ``at``.
    at, b, damping, taken = np.arange(count), np.zeros((count, width)), np.full(count, 1e-2), np.zeros(count, int)
    shocks, answer = model.shocks(b)
    totals = np.zeros((count, STEPS + 1))
    totals[:, 0] = np.sum(shocks ** 2, axis=-1)
    normal, pull, moved = np.zeros((count, width, width)), np.zeros((count, width)), np.ones(count, bool)
    while len(at):
        if moved.any():
            here = b[moved]
            slopes, turn = model.of(moved).slopes(here, shocks[moved], answer[moved]), model.turn(here)
            products = _squares(np.concatenate((slopes, shocks[moved][..., None]), axis=-1))
            back = np.swapaxes(turn, -1, -2)
            normal[moved], pull[moved] = back @ products[:, :-1, :-1] @ turn, -(back @ products[:, :-1, -1:])[..., 0]
        weight = damping[:, None] * np.maximum(np.einsum("bii->bi", normal), 1e-9)
        tried = b + _steps(normal + weight[..., None] * np.eye(width), pull)
        new_shocks, new_answer = model.shocks(tried)
        total, last = np.sum(new_shocks ** 2, axis=-1), totals[np.arange(len(at)), taken]
        moved = total < last
        done = ~moved & (damping > 1e12)  # no step however small gains anything
        damping = np.where(moved, damping / 6, damping * 4)
        b[moved], shocks[moved], answer[moved] = tried[moved], new_shocks[moved], new_answer[moved]
        taken += moved
        totals[moved, taken[moved]] = total[moved]
        earlier = totals[np.arange(len(at)), np.maximum(taken - WINDOW, 0)]
        slow = (taken >= WINDOW) & ((model.sizes - model.p) / 2 * np.log(earlier / total) < GAIN)
        done |= moved & ((total < 1e-20) | slow)
        over = done | (taken >= STEPS)
        if over.any():
            found[at[over]], settled[at[over]] = b[over], done[over]
            model = model.of(~over)
            at, b, damping, taken, shocks, answer, totals, normal, pull, moved = (
                a[~over] for a in (at, b, damping, taken, shocks, answer, totals, normal, pull, moved))
    return found.reshape(*shape, width), settled.reshape(shape)


def fit_arma(y: np.ndarray, x: np.ndarray, p: int, q: int, x_future: np.ndarray, names: list[str]) -> ArmaFit:
    """Fits ``y`` on the columns ``names`` of ``x`` with ARMA(p, q) errors and forecasts one value per row of ``x_future``."""
    return fit_many([(y, x, x_future, names)], p, q)[0]


def fit_many(series: list[tuple[np.ndarray, np.ndarray, np.ndarray, list[str]]], p: int, q: int) -> list[ArmaFit]:
    """:func:`fit_arma` for each (y, x, x_future, names) of ``series``."""
    fits, alike = [ArmaFit("null values")] * len(series), defaultdict(list)
    for i, (y, x, x_future, _) in enumerate(series):
        if np.isfinite(y).all() and np.isfinite(x).all() and np.isfinite(x_future).all():
            if len(y) - max(p, q + 1) <= x.shape[1] + p + q + 1:
                fits[i] = ArmaFit("too few train rows")
            else:
                alike[x.shape[1]].append(i)
    for k, places in alike.items():
        for i, fit in zip(places, _fit_alike([series[i] for i in places], k, p, q)):
            fits[i] = fit
    return fits


def _fit_alike(series: list[tuple[np.ndarray, np.ndarray, np.ndarray, list[str]]], k: int, p: int, q: int) -> list[ArmaFit]:
    """Fits of series with ``k`` regressors each."""
    sizes = np.array([len(y) for y, *_ in series])
    ys, xs = np.zeros((len(series), sizes.max())), np.zeros((len(series), sizes.max(), k))
    for i, (y, x, *_) in enumerate(series):
        ys[i, :len(y)], xs[i, :len(y)] = y, x
    units, scales = np.abs(ys).max(axis=1), np.abs(xs).max(axis=1)
    units[units == 0], scales[scales == 0] = 1.0, 1.0
    model = _Model(ys / units[:, None], xs / scales[:, None], p, q, sizes)
    with np.errstate(all="ignore"):
        found, settled = _minimum(model)
        shocks, answer = model.shocks(found)
        errors, ars, mas = model.parts(found)
        squares = _squares(model.slopes(found, shocks, answer))
        return [_result(*series[i][2:], found[i, :k], ars[i], mas[i], errors[i, :n], shocks[i, :n - p], squares[i], units[i], scales[i])
                if settled[i] else ArmaFit("not converged") for i, n in enumerate(sizes)]


def _result(x_future: np.ndarray, names: list[str], by_x: np.ndarray, ar: np.ndarray, ma: np.ndarray, errors: np.ndarray,
            shocks: np.ndarray, squares: np.ndarray, unit: float, scale: np.ndarray) -> ArmaFit:
    """Terms, p-values and forecast of one series from its fitted coefficients."""
    p, q = len(ar), len(ma)
    variance = shocks @ shocks / len(shocks)
    try:
        z = np.abs(np.concatenate((by_x, ar, ma))) / np.sqrt(np.diag(np.linalg.pinv(squares)) * variance)
    except np.linalg.LinAlgError as exc:  # one series' failure must not fail the others
        return ArmaFit(f"fit failed: {type(exc).__name__}")
    past, spent = list(errors), [0.0] * q + list(shocks)
    for _ in range(len(x_future)):
        past.append(ar @ past[:-p - 1:-1] + ma @ spent[:-q - 1:-1])
        spent.append(0.0)
    forecast = unit * (np.array(past[len(errors):]) + x_future / scale @ by_x)
    if not np.isfinite(forecast).all():
        return ArmaFit("fit failed")
    terms = [*names, *(f"ar.L{i + 1}" for i in range(p)), *(f"ma.L{i + 1}" for i in range(q)), "sigma2"]
    params = np.concatenate((by_x * unit / scale, ar, ma, [variance * unit * unit]))
    return ArmaFit("ok", terms, params, np.array([math.erfc(v / math.sqrt(2)) for v in [*z, math.sqrt(len(shocks) / 2)]]), forecast)

"""Ridge regression on the per-cell sufficient statistics of a time series."""

from collections import namedtuple
from collections.abc import Sequence

import numpy as np
import pandas as pd

# Per cell: number of points, mean time in seconds, mean value, centred sums of squares and
# products, and mean time of day as a fraction.
Cells = namedtuple("Cells", "n x y sxx sxy syy phase")
# Weights, residual standard deviation, unscaled covariance of the weights, and the index of the
# selected penalty row.
Fit = namedtuple("Fit", "weights sigma covariance choice")

HARMONICS = (1, 2, 3, 4)
SECONDS_PER_DAY = 86_400

# Candidate trend changepoints, with time normalised to [-1, 0].
_CHANGEPOINTS = np.arange(-27, -2) / 28
_SHAPE_PENALTIES = np.logspace(-4, 2, 7)
# The first penalty is negligible, so a linear series is extrapolated exactly.
_SLOPE_PENALTIES = (1e-10, 1e-3, 1e-1, 1e1)


def _build_uniform_penalties(
    slope_penalties: Sequence[float], n_shape_terms: int
) -> np.ndarray:
    """Build a penalty grid: zero for the intercept, one for the slope, one for all shape terms."""
    grid = [
        (0, slope, shape) for slope in slope_penalties for shape in _SHAPE_PENALTIES
    ]
    return np.repeat(grid, [1, 1, n_shape_terms], axis=1)


def _build_trend_penalties() -> np.ndarray:
    """Build the uniform grid, plus a row per changepoint that allows a sharp change only there."""
    weak, strong = _SHAPE_PENALTIES[[0, -1]]
    per_changepoint = np.where(
        np.eye(len(_CHANGEPOINTS), len(_CHANGEPOINTS) + 2), weak, strong
    )
    sharp = [(0, weak, *shape_penalties) for shape_penalties in per_changepoint]
    return np.vstack(
        [_build_uniform_penalties(_SLOPE_PENALTIES, per_changepoint.shape[1]), sharp]
    )


_TREND_PENALTIES = _build_trend_penalties()
_CYCLE_PENALTIES = _build_uniform_penalties(_SLOPE_PENALTIES[:1], 2 * len(HARMONICS))


def solve_trends(cells: pd.Series, first: pd.Series, last: pd.Series) -> pd.DataFrame:
    """Fit a piecewise-linear trend per series; return level, slope and sigma at its last point."""
    fits = [
        _fit_trend(unpack(flat), start, end)
        for flat, start, end in zip(cells, first, last)
    ]
    return pd.DataFrame(fits, columns=["level", "slope", "sigma"])


def solve_daily_cycles(cells: pd.Series) -> pd.DataFrame:
    """Fit daily seasonality per series; return intercept, time and Fourier weights, and sigma."""
    fits = [_fit_daily_seasonality(unpack(flat)) for flat in cells]
    return pd.DataFrame(fits, columns=["weights", "sigma"])


def _fit_trend(cells: Cells, first: float, last: float) -> tuple[float, float, float]:
    # Normalise time to [-1, 0]. All shape terms have zero value and slope at the last point, so
    # the first two weights are the level and slope there.
    span = last - first
    time = (cells.x - last) / span
    ones = np.ones_like(time)
    hinges = np.minimum(time[:, None] - _CHANGEPOINTS, 0)
    # Linear segments overshoot at the end of a curve, so include a daily sinusoid as well.
    omega = 2 * np.pi * span / SECONDS_PER_DAY
    angle = omega * time
    basis = [ones, time, hinges, np.cos(angle) - 1, np.sin(angle) - angle]
    slopes = [
        0 * ones,
        ones,
        hinges < 0,
        -omega * np.sin(angle),
        omega * (np.cos(angle) - 1),
    ]
    weights, sigma, covariance, _ = fit_ridge(
        cells, np.column_stack(basis), np.column_stack(slopes) / span, _TREND_PENALTIES
    )
    return weights[0], weights[1] / span, sigma * np.sqrt(1 + covariance[0, 0])


def _fit_daily_seasonality(cells: Cells) -> tuple[np.ndarray, float]:
    angles = 2 * np.pi * np.outer(cells.phase, HARMONICS)
    basis = np.column_stack(
        [np.ones_like(cells.x), cells.x, np.sin(angles), np.cos(angles)]
    )
    # A cell covers the same time of day over several days, so only the trend varies within it.
    slopes = np.zeros_like(basis)
    slopes[:, 1] = 1
    weights, sigma, *_ = fit_ridge(cells, basis, slopes, _CYCLE_PENALTIES)
    return weights, sigma


def fit_ridge(
    cells: Cells, basis: np.ndarray, slopes: np.ndarray, penalties: np.ndarray
) -> Fit:
    """Fit a ridge regression to all the points that the cells summarise.

    ``basis`` holds each term's value at a cell's mean time, and ``slopes`` its derivative within
    the cell. The row of ``penalties`` is selected by restricted maximum likelihood (REML), which
    favours strong regularisation for noise and weak regularisation for a clear signal.
    """
    n_points = cells.n.sum()
    mean = np.average(cells.y, weights=cells.n)
    gram = (basis.T * cells.n) @ basis + (slopes.T * cells.sxx) @ slopes
    systems = gram + penalties[:, None] * np.eye(len(gram))
    moments = basis.T @ (cells.n * (cells.y - mean)) + slopes.T @ cells.sxy
    weights = np.linalg.solve(systems, moments)
    weights[:, 0] += mean

    slope = weights @ slopes.T
    rss_between = (cells.y - weights @ basis.T) ** 2 @ cells.n
    rss_within = cells.syy.sum() - 2 * slope @ cells.sxy + slope**2 @ cells.sxx
    rss = np.maximum(rss_between + rss_within, 0)
    penalised_rss = rss + (penalties * weights**2).sum(axis=1) + np.finfo(float).tiny
    complexity = np.linalg.slogdet(systems).logabsdet - np.log(penalties[:, 1:]).sum(
        axis=1
    )
    best = np.argmin((n_points - 1) * np.log(penalised_rss) + complexity)

    covariance = np.linalg.inv(systems[best])
    residual_dof = max(n_points - np.sum(covariance * gram), 1)
    return Fit(weights[best], np.sqrt(rss[best] / residual_dof), covariance, best)


def unpack(flat: np.ndarray) -> Cells:
    """Convert a flat, row-major array of cell fields to ``Cells``."""
    return Cells(*np.reshape(flat, (-1, len(Cells._fields))).T)

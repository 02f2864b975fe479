"""Long-range forecasts of a series' trend and daily seasonality, with predictive variance.

The level can drift within each segment of the history, and the slope can change between segments.
A ridge penalty on these changes corresponds to a prior variance, so the best-fitting penalty also
estimates how much they will accumulate if they continue at the same rate. The predictive variance
combines this term with the covariance of the fitted weights and the noise, and grows with the horizon.

Slope changepoints are not allowed within the last day of history. Otherwise the trend could absorb
part of the daily seasonality and diverge when extrapolated.
"""

from itertools import product

import numpy as np
import pandas as pd

from fleetscope.kernels.regression import SECONDS_PER_DAY, Cells, fit_ridge, unpack

N_SEGMENTS = 16
FORECAST_SCHEMA = "history_mean double, centre array<double>, sigma array<double>"

# Segment start times, with the history normalized to [-1, 0].
_KNOTS = np.arange(-N_SEGMENTS, 0) / N_SEGMENTS
_HARMONICS = np.arange(1, 13)
_N_LOW_HARMONICS = 3
# Penalties for the intercept, slope, slope changes, level drift, and low and high harmonics.
_PENALTY_GRID = [
    (0, *trend, *seasonal)
    for trend in product((1e-9, 10), (1e-7, 0.1, 100), (0.3, 5, 300))
    for seasonal in [(1e-6, 1e-3), (1e-2, 10), (1e-2, 1e4), (30, 1e4)]
]
_N_TERMS = [
    1,
    1,
    N_SEGMENTS,
    N_SEGMENTS,
    2 * _N_LOW_HARMONICS,
    2 * (len(_HARMONICS) - _N_LOW_HARMONICS),
]
_PENALTIES = np.repeat(_PENALTY_GRID, _N_TERMS, axis=1)
# Cells more than this many standard deviations from the fit are treated as outliers.
_SPIKE_SIGMAS = 3
# Median absolute deviation (MAD) of the standard normal distribution.
_MAD_PER_SIGMA = 0.6745


def solve_outlooks(
    cells: pd.Series, first: pd.Series, last: pd.Series, times: pd.Series
) -> pd.DataFrame:
    """Forecast each series at ``times``, returning one ``FORECAST_SCHEMA`` row per series.

    Times are in seconds since a reference midnight.
    """
    forecasts = map(_compute_forecast, map(unpack, cells), first, last, times)
    return pd.DataFrame(forecasts, columns=["history_mean", "centre", "sigma"])


def _compute_forecast(
    cells: Cells, first: float, last: float, times: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    span = last - first
    time = (cells.x - last) / span
    horizon = (times - last) / span
    changepoint_mask = (_KNOTS > -1) & (_KNOTS * span <= -SECONDS_PER_DAY)
    basis, slopes = _build_basis(time, cells.phase, changepoint_mask)
    slopes /= span
    initial_weights = fit_ridge(cells, basis, slopes, _PENALTIES).weights
    fit = fit_ridge(
        _clip_outliers(cells, basis @ initial_weights, slopes @ initial_weights),
        basis,
        slopes,
        _PENALTIES,
    )

    forecast_basis, _ = _build_basis(horizon, times / SECONDS_PER_DAY, changepoint_mask)
    changepoint_penalty, drift_penalty = _PENALTY_GRID[fit.choice][2:4]
    weight_variance = np.sum(forecast_basis @ fit.covariance * forecast_basis, axis=1)
    process_variance = N_SEGMENTS * (
        horizon**3 / 3 / changepoint_penalty + horizon / drift_penalty
    )
    sigma = fit.sigma * np.sqrt(1 + np.maximum(weight_variance, 0) + process_variance)
    return np.average(cells.y, weights=cells.n), forecast_basis @ fit.weights, sigma


def _build_basis(
    time: np.ndarray, phase: np.ndarray, changepoint_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Evaluate the basis functions and their within-cell slopes at the given times.

    A cell aggregates the same time of day across one segment, so only the trend varies within it.
    """
    ones = np.ones_like(time)
    hinges = np.maximum(time[:, None] - _KNOTS, 0)
    drift_terms = np.minimum(N_SEGMENTS * hinges, 1)
    # Each harmonic's cosine and sine are in adjacent columns.
    fourier_terms = np.exp(2j * np.pi * np.outer(phase, _HARMONICS)).view(float)
    after_knot = hinges > 0
    in_segment = (hinges > 0) & (drift_terms < 1)
    values = [ones, time, changepoint_mask * hinges, drift_terms, fourier_terms]
    slopes = [
        0 * ones,
        ones,
        changepoint_mask & after_knot,
        N_SEGMENTS * in_segment,
        0 * fourier_terms,
    ]
    return np.column_stack(values), np.column_stack(slopes)


def _clip_outliers(cells: Cells, level: np.ndarray, slope: np.ndarray) -> Cells:
    """Return the cells with their residuals clipped to the expected noise range."""
    residuals = (cells.y - level) * np.sqrt(cells.n)
    sigma = np.median(np.abs(residuals)) / _MAD_PER_SIGMA
    y = level + np.clip(
        residuals, -_SPIKE_SIGMAS * sigma, _SPIKE_SIGMAS * sigma
    ) / np.sqrt(cells.n)

    residual_sxy = cells.sxy - slope * cells.sxx
    dof = cells.n - 1
    rss = np.maximum(
        cells.syy - slope * (cells.sxy + residual_sxy), np.finfo(float).tiny
    )
    clipped_rss = np.minimum(rss, sigma**2 * (dof + 2 * _SPIKE_SIGMAS * np.sqrt(dof)))
    residual_sxy *= np.sqrt(clipped_rss / rss)
    sxy = slope * cells.sxx + residual_sxy
    return cells._replace(y=y, sxy=sxy, syy=clipped_rss + slope * (sxy + residual_sxy))

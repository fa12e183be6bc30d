"""Vectorised least-squares fits for market pairs, run on executors for hundreds of pairs at a time.

Each fit takes the pairs as zero-padded matrices and returns a mask of valid fits and its result columns.
"""

import math
from typing import NamedTuple

import numpy as np

# A mean squared residual below this indicates a perfect fit, whose test statistic would be numerical noise.
PERFECT_FIT_TOLERANCE = 1e-12

# MacKinnon (1994), two variables with a constant: polynomial coefficients, lowest power first, mapping the
# statistic to the p-value's normal quantile below and above the switch point, valid within the fitted range.
_P_SMALL = (2.92, 1.5012, 0.039796)
_P_LARGE = (2.1945, 0.64695, -0.29198, -0.042377)
_P_SWITCH = -2.62
_P_RANGE = (-18.86, 0.92)

Fit = tuple[np.ndarray, list[np.ndarray]]


class PairBatch(NamedTuple):
    """Aligned series with one row per pair. Each side holds `counts` values in date order, then zero padding."""

    a: np.ndarray
    b: np.ndarray
    counts: np.ndarray

    def filled(self, skip: int = 0) -> np.ndarray:
        """Return a mask of the non-padding cells, starting at column `skip`."""
        return np.arange(skip, self.a.shape[1]) < self.counts[:, None]

    def both_vary(self) -> np.ndarray:
        """Return a mask of the pairs in which neither side is constant."""
        return np.all(
            [
                ((side != side[:, :1]) & self.filled()).any(axis=1)
                for side in (self.a, self.b)
            ],
            axis=0,
        )


def _demean(values: np.ndarray, mask: np.ndarray) -> np.ndarray:
    return (values - values.mean(axis=1, keepdims=True, where=mask)) * mask


def _slope(x: np.ndarray, y: np.ndarray, mask: np.ndarray) -> np.ndarray:
    x = _demean(x, mask)
    return np.vecdot(x, _demean(y, mask)) / np.vecdot(x, x)


def _fit_long_run_regression(
    pairs: PairBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit a = alpha + beta * b and return the validity mask, beta and residuals."""
    mask = pairs.filled()
    beta = _slope(pairs.b, pairs.a, mask)
    residuals = _demean(pairs.a, mask) - beta[:, None] * _demean(pairs.b, mask)
    return (
        pairs.both_vary()
        & (np.vecdot(residuals, residuals) >= PERFECT_FIT_TOLERANCE * pairs.counts),
        beta,
        residuals,
    )


def engle_granger(pairs: PairBatch) -> Fit:
    """Compute the count, long-run alpha and beta, and the residuals' gamma and Dickey-Fuller statistic."""
    is_valid, beta, residuals = _fit_long_run_regression(pairs)
    alpha = (pairs.a.sum(axis=1) - beta * pairs.b.sum(axis=1)) / pairs.counts
    lagged = residuals[:, :-1] * pairs.filled(1)
    diffs = np.diff(residuals) * pairs.filled(1)
    gamma = np.vecdot(lagged, diffs) / np.vecdot(lagged, lagged)
    rss = np.sum((diffs - gamma[:, None] * lagged) ** 2, axis=1)
    statistic = gamma / np.sqrt(rss / (pairs.counts - 2) / np.vecdot(lagged, lagged))
    return is_valid & (rss >= PERFECT_FIT_TOLERANCE * (pairs.counts - 1)), [
        pairs.counts,
        alpha,
        beta,
        gamma,
        statistic,
    ]


def error_correction(pairs: PairBatch) -> Fit:
    """Compute the count, beta, each side's adjustment speed, and the fraction of a deviation left after one step."""
    is_valid, beta, residuals = _fit_long_run_regression(pairs)
    speed_a, speed_b = (
        _slope(residuals[:, :-1], np.diff(side), pairs.filled(1))
        for side in (pairs.a, pairs.b)
    )
    return is_valid, [
        pairs.counts,
        beta,
        speed_a,
        speed_b,
        1 + speed_a - beta * speed_b,
    ]


def correlation(pairs: PairBatch) -> Fit:
    """Compute the count and Pearson correlation, which is NaN if either side is constant."""
    a, b = (_demean(side, pairs.filled()) for side in (pairs.a, pairs.b))
    correlations = np.vecdot(a, b) / np.sqrt(np.vecdot(a, a) * np.vecdot(b, b))
    return np.ones(len(correlations), bool), [
        pairs.counts,
        np.where(pairs.both_vary(), correlations, np.nan),
    ]


def _lagged_regressions(
    residuals: np.ndarray, counts: np.ndarray, lags: int
) -> np.ndarray:
    """Return each pair's R factor from a QR factorisation of [lagged level, `lags` lagged differences, difference]."""
    diffs = np.lib.stride_tricks.sliding_window_view(
        np.diff(residuals), lags + 1, axis=1
    )[:, :, ::-1]
    augmented_matrix = np.concatenate(
        [residuals[:, lags:-1, None], diffs[:, :, 1:], diffs[:, :, :1]], axis=2
    )
    mask = np.arange(lags + 1, residuals.shape[1]) < counts[:, None]
    return np.linalg.qr(augmented_matrix * mask[:, :, None], mode="r")


def augmented_engle_granger(pairs: PairBatch) -> Fit:
    """Compute the count, beta, lag order, augmented Dickey-Fuller statistic and p-value.

    The lag order minimises AIC on a common sample, searching up to the cube root of the number of differences.
    """
    is_valid, beta, residuals = _fit_long_run_regression(pairs)
    max_lags = np.cbrt(pairs.counts - 1).astype(int)
    lags = np.zeros_like(max_lags)
    statistics = np.zeros(len(max_lags))
    for max_lag in np.unique(max_lags[is_valid]):
        pair_mask = is_valid & (max_lags == max_lag)
        num_obs = pairs.counts[pair_mask, None] - 1 - max_lag
        r_factors = _lagged_regressions(
            residuals[pair_mask], pairs.counts[pair_mask], max_lag
        )
        # Each regression's RSS is the sum of squared entries in R's last column below its last regressor.
        rss = np.cumsum(r_factors[:, :0:-1, -1] ** 2, axis=1)[:, ::-1]
        aic = num_obs * np.log(
            np.maximum(rss / num_obs, PERFECT_FIT_TOLERANCE)
        ) + 2 * np.arange(max_lag + 1)
        lags[pair_mask] = aic.argmin(axis=1)

    for order in np.unique(lags[is_valid]):
        indices = np.flatnonzero(is_valid & (lags == order))
        r_factors = _lagged_regressions(
            residuals[indices], pairs.counts[indices], order
        )
        num_obs = pairs.counts[indices] - 1 - order
        is_valid[indices] = is_full_rank = (
            np.min(np.diagonal(r_factors, axis1=1, axis2=2) ** 2, axis=1)
            >= PERFECT_FIT_TOLERANCE * num_obs
        )
        r_factors = r_factors[is_full_rank]
        dof = num_obs[is_full_rank] - order - 1
        r_inv_level = np.linalg.inv(r_factors[:, :-1, :-1])[:, 0]
        standard_errors = np.abs(r_factors[:, -1, -1]) * np.sqrt(
            np.vecdot(r_inv_level, r_inv_level) / dof
        )
        statistics[indices[is_full_rank]] = (
            np.vecdot(r_inv_level, r_factors[:, :-1, -1]) / standard_errors
        )
    return is_valid, [
        pairs.counts,
        beta,
        lags,
        statistics,
        cointegration_p_value(statistics),
    ]


def cointegration_p_value(statistics: np.ndarray | float) -> np.ndarray:
    """Return the asymptotic p-values of Engle-Granger statistics for two series."""
    statistics = np.clip(statistics, *_P_RANGE)
    z_small, z_large = (
        np.polynomial.polynomial.polyval(statistics, coefficients)
        for coefficients in (_P_SMALL, _P_LARGE)
    )
    quantiles = np.where(statistics <= _P_SWITCH, z_small, z_large)
    return np.vectorize(math.erfc, otypes=[float])(-quantiles / math.sqrt(2)) / 2

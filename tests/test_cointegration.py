"""Validate the statistical tests on simulated prices with known properties and against an OLS reference."""

import numpy as np
import pytest

from pricelake.analytics import cointegration, regressions
from tests.builders import bronze, collect_sorted, make_series_rows, table


def random_walk(rng, days=300):
    return np.cumsum(rng.normal(0, 0.03, days))


def fit_pairs(fit, *pairs) -> list[tuple]:
    """Fit series pairs of varying lengths in one batch and return the results of the valid fits."""
    counts = np.array([len(a) for a, _ in pairs])
    a, b = (
        np.array([np.pad(series, (0, counts.max() - len(series))) for series in side])
        for side in zip(*pairs)
    )
    with np.errstate(divide="ignore", invalid="ignore"):
        valid_mask, columns = fit(regressions.PairBatch(a, b, counts))
    return list(zip(*(column[valid_mask] for column in columns)))


def least_squares_adf(residuals, lags, skip):
    """Return the AIC and ADF statistic for a lag order, excluding the first `skip` differences."""
    diffs = np.diff(residuals)
    x = np.array(
        [[residuals[t], *diffs[t - lags : t]] for t in range(skip, len(diffs))]
    )
    coefficients, (rss,), *_ = np.linalg.lstsq(x, diffs[skip:])
    variance = rss / (len(x) - lags - 1) * np.linalg.inv(x.T @ x)[0, 0]
    return len(x) * np.log(rss / len(x)) + 2 * lags, coefficients[0] / np.sqrt(variance)


@pytest.mark.parametrize("seed", range(8))
def test_augmented_engle_granger_matches_ols_reference(seed):
    rng = np.random.default_rng(seed)
    b = random_walk(rng, 130)
    a = 1 + 0.8 * b + np.convolve(rng.normal(0, 0.02, 132), [1, 0.9, 0.5], "valid")
    residuals = a - np.polyval(np.polyfit(b, a, 1), b)
    best_lags = min(
        range(6), key=lambda lags: least_squares_adf(residuals, lags, skip=5)[0]
    )

    ((_, _, lags, statistic, _),) = fit_pairs(
        regressions.augmented_engle_granger, (a, b)
    )
    assert (lags, statistic) == (
        best_lags,
        pytest.approx(least_squares_adf(residuals, best_lags, skip=best_lags)[1]),
    )


def test_p_values_match_published_critical_values():
    p_values = [
        regressions.cointegration_p_value(statistic)
        for statistic in (-50, -3.90, -3.34, -3.04, 50)
    ]
    assert p_values == pytest.approx([0, 0.01, 0.05, 0.10, 0.993], abs=0.002)


def test_false_positive_rate_is_near_nominal_for_independent_random_walks():
    rng = np.random.default_rng(0)
    walks = [(random_walk(rng), random_walk(rng)) for _ in range(1_500)]
    results = fit_pairs(regressions.augmented_engle_granger, *walks)
    assert 0.03 < np.mean([result[-1] < 0.05 for result in results]) < 0.075


@pytest.mark.parametrize(
    "fit",
    [
        regressions.engle_granger,
        regressions.error_correction,
        regressions.augmented_engle_granger,
    ],
)
def test_skips_constant_and_collinear_series(fit):
    walk = random_walk(np.random.default_rng(0))
    constant = np.full(300, 0.1)
    assert (
        fit_pairs(
            fit, (walk, constant), (constant[:40], walk[:40]), (2 * walk + 1, walk)
        )
        == []
    )


@pytest.mark.parametrize(
    "name",
    ["engle_granger", "error_correction", "augmented_engle_granger", "correlation"],
)
def test_batched_fits_match_individual_fits(name):
    rng = np.random.default_rng(1)
    fit = getattr(regressions, name)
    pairs = [
        (random_walk(rng, days), random_walk(rng, days))
        for days in (30, 31, 64, 66, 200)
    ]
    assert fit_pairs(fit, *pairs) == [
        pytest.approx(fit_pairs(fit, pair)[0]) for pair in pairs
    ]


def test_q_values_match_benjamini_hochberg_across_blocks(spark):
    p = np.random.default_rng(0).beta(0.4, 1, 80).round(2)
    rank = np.array([(p <= value).sum() for value in p])
    expected = [min(p[p >= value] * len(p) / rank[p >= value]) for value in p]
    p_values_df = table(spark, "id int, p_value double", enumerate(p))
    corrected_df = cointegration.add_q_values(p_values_df, block_size=7)
    assert [
        q for _, q in collect_sorted(corrected_df, "id", "q_value")
    ] == pytest.approx(expected)


def test_detects_cointegration_between_leading_and_lagging_markets(spark):
    rng = np.random.default_rng(3)
    leader = random_walk(rng, 301)
    log_prices = {
        "A leads": leader[1:],
        "B follows": leader[:-1] + rng.normal(0, 0.003, 300),
        "C": random_walk(rng),
    }
    prices_df = bronze(
        spark,
        [
            row
            for name in log_prices
            for row in make_series_rows(1_000 * np.exp(log_prices[name]), market=name)
        ],
    )
    pair_filter = "market_a = 'A leads' and market_b = 'B follows'"

    cointegrated_df = cointegration.augmented_pair_tests(prices_df).filter(
        "cointegrated"
    )
    assert collect_sorted(cointegrated_df, "dependent_market", "other_market") == [
        ("A leads", "B follows"),
        ("B follows", "A leads"),
    ]
    assert collect_sorted(
        cointegration.market_groups(prices_df), "group_market", "links"
    ) == [("A leads", 1)] * 2 + [("C", 0)]
    assert collect_sorted(
        cointegration.lead_lag(prices_df).filter(
            f"{pair_filter} and correlation > 0.9"
        ),
        "lag_days",
    ) == [(1,)]
    speeds = cointegration.adjustment_speeds(prices_df).filter(pair_filter).first()
    assert abs(speeds.speed_a) < 0.2 and speeds.speed_b > 0.9

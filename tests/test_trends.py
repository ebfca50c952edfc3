"""Tests that compare polynomial trend fits with NumPy on synthetic series."""

import numpy as np
import pytest
from pyspark.sql.functions import array, col

from ratecast.operators import forecasts
from ratecast.operators.series import (
    interpolate_gaps,
    roll_up_points,
    explode_series,
    aggregate_yearly_points,
    build_yearly_series,
)
from ratecast.operators.trends import (
    fit_series,
    fit_trends,
    evaluate_nested_fits,
    r_squared,
    evaluate_trend,
)
from ratecast.settings import YearRange
from tests.support import create_dataframe, collect_sorted_rows

SERIES_KEYS = ["series"]
RATES_SCHEMA = "series int, year int, data_value double"


@pytest.fixture(scope="module")
def observed() -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Return (years, rates) by series key, with 1 to 11 points per series and magnitudes from 1 to 1e6."""
    rng = np.random.default_rng(3)
    years_per_series = [
        np.sort(rng.choice(range(2010, 2021), 1 + n % 11, replace=False))
        for n in range(44)
    ]
    return {
        n: (years, 10.0 ** (n % 7) + rng.normal(0, 1, len(years)))
        for n, years in enumerate(years_per_series)
    }


@pytest.fixture(scope="module")
def series(spark, observed):
    rows = [
        (key, int(year), rate)
        for key, points in observed.items()
        for year, rate in zip(*points)
    ]
    return build_yearly_series(create_dataframe(spark, RATES_SCHEMA, rows), SERIES_KEYS)


@pytest.mark.parametrize("shape", ["points", "series"])
def test_fits_match_numpy_for_all_degrees(series, observed, shape):
    trends_df = (
        fit_trends(explode_series(series), SERIES_KEYS, range(5))
        if shape == "points"
        else fit_series(series, range(5))
    )
    fits = trends_df.select(
        "series", "degree", "rmse", evaluate_trend(trends_df, 2030)
    ).collect()
    assert len(fits) == sum(min(len(years), 5) for years, _ in observed.values())
    for key, degree, rmse, prediction_2030 in fits:
        years, rates = observed[key]
        numpy_fit = np.polynomial.Polynomial.fit(
            years, rates, degree, domain=(2010, 2020)
        )
        assert prediction_2030 == pytest.approx(numpy_fit(2030), rel=1e-7, abs=1e-4)
        assert rmse == pytest.approx(
            np.sqrt(np.mean((numpy_fit(years) - rates) ** 2)), abs=1e-6
        )


def test_fits_ignore_points_after_forecast_origin(series, observed):
    trends_df = fit_series(series, [2], YearRange(2010, 2016))
    predictions = dict(
        trends_df.select("series", evaluate_trend(trends_df, 2020)).collect()
    )
    training_data = {
        key: (years[years <= 2016], rates[years <= 2016])
        for key, (years, rates) in observed.items()
    }
    expected = {
        key: np.polynomial.Polynomial.fit(*points, 2)(2020)
        for key, points in training_data.items()
        if len(points[0]) > 2
    }
    assert predictions == pytest.approx(expected, rel=1e-8)


def test_leverage_matches_hat_matrix_diagonal(series, observed):
    points_df = explode_series(fit_series(series, [3]))
    fits_col = array(
        *(array(*fit) for fit in evaluate_nested_fits(points_df, col("year")))
    )
    for key, year, fits_by_degree in points_df.select(
        "series", "year", fits_col
    ).collect():
        years, rates = observed[key]
        year_index = list(years).index(year)
        for degree, actual in enumerate(fits_by_degree):
            design_matrix = np.vander(years - 2015.0, degree + 1)
            hat_matrix = design_matrix @ np.linalg.pinv(design_matrix)
            assert actual == pytest.approx(
                [hat_matrix[year_index] @ rates, hat_matrix[year_index, year_index]]
            )


def test_calendar_year_coefficients_use_powers_of_uncentered_year(spark):
    rows = [(1, year, 0.5 * year**2 - 2000.0 * year + 7) for year in range(2010, 2021)]
    trends_df = fit_trends(
        aggregate_yearly_points(
            create_dataframe(spark, RATES_SCHEMA, rows), SERIES_KEYS
        ),
        SERIES_KEYS,
        [2],
    )
    assert trends_df.select(forecasts.to_calendar_year_coefficients(2)).first()[
        0
    ] == pytest.approx([0.5, -2000, 7], abs=1e-5)


def test_constant_series_has_zero_error_and_null_r_squared(spark):
    points_df = aggregate_yearly_points(
        create_dataframe(
            spark, RATES_SCHEMA, [(1, year, 0.1) for year in range(2010, 2021)]
        ),
        SERIES_KEYS,
    )
    forecast_df = forecasts.forecast(
        fit_trends(points_df, SERIES_KEYS), YearRange(2030, 2030)
    )
    assert collect_sorted_rows(
        forecast_df.select("pred", "lower", "upper", r_squared())
    ) == [(*[pytest.approx(0.1)] * 3, None)]


def test_empty_horizon_returns_no_rows(series):
    assert forecasts.forecast(
        fit_trends(explode_series(series), SERIES_KEYS), YearRange(2030, 2021)
    ).isEmpty()


def test_forecast_weights_years_equally_and_requires_three_rows_and_two_years(spark):
    rows = [(1, 2010, 10.0)] * 50 + [(1, 2011, 30.0), (1, 2012, 20.0)]
    rows += [(2, 2010, 1.0)] * 3 + [(3, 2010, 1.0), (3, 2011, 2.0)]
    result_df = forecasts.target_year_forecast(
        aggregate_yearly_points(
            create_dataframe(spark, RATES_SCHEMA, rows), SERIES_KEYS
        ),
        SERIES_KEYS,
        target_year=2013,
    )
    assert collect_sorted_rows(
        result_df.select("series", "year", "predicted_rate")
    ) == [(1, 2013, pytest.approx(30.0))]


def test_roll_up_weights_means_by_row_count(spark):
    points_df = aggregate_yearly_points(
        create_dataframe(
            spark, RATES_SCHEMA, [(1, 2010, 10.0)] * 3 + [(None, 2010, 50.0)]
        ),
        SERIES_KEYS,
    )
    assert collect_sorted_rows(roll_up_points(points_df, [])) == [(2010, 20.0, 4)]


def test_null_values_are_excluded_from_mean(spark):
    series_df = build_yearly_series(
        create_dataframe(spark, RATES_SCHEMA, [(1, 2010, 10.0), (1, 2010, None)]),
        SERIES_KEYS,
        YearRange(2010, 2011),
    )
    assert collect_sorted_rows(series_df) == [(1, [10.0, None], 1)]


def test_only_interior_gaps_are_interpolated(spark):
    series_df = build_yearly_series(
        create_dataframe(
            spark,
            RATES_SCHEMA,
            [(1, 2012, 10.0), (1, 2015, 40.0), (1, 2016, 0.0), (2, 2013, 5.0)],
        ),
        SERIES_KEYS,
    )
    assert collect_sorted_rows(interpolate_gaps(series_df, SERIES_KEYS)) == [
        (1, 2013, 2012, 2015, 20.0),
        (1, 2014, 2012, 2015, 30.0),
    ]

"""Tests for the models against known ground truth. All test data is synthetic."""

import math
import random
from itertools import product

import numpy as np
import pytest

from ratecast.jobs.forest_training import run_holdout, run_outlook
from ratecast.models import (
    bootstrap,
    exponential,
    group_forests,
    mix_index,
    pooled_forest,
    pooled_linear,
    robust,
    withheld,
)
from ratecast.models.clusters import cluster_trends
from ratecast.models.pooled_forest import ForestCandidate
from ratecast.operators import geography, intervals
from ratecast.operators.series import build_yearly_series
from ratecast.operators.trends import fit_series
from ratecast.settings import SERIES, ForestSettings, YearRange
from ratecast.sources.tables import SCHEMAS, SERIES_SCHEMA
from tests.support import create_dataframe, collect_sorted_rows

YEARS = range(2010, 2021)
RATES_SCHEMA = "series int, year int, data_value double"
COUNTY_RATES_SCHEMA = f"{SERIES_SCHEMA}, year int, data_value double"


def complete(
    spark,
    raw_values: list[tuple[tuple[int, str, int], str | None]],
    counties=(),
    population=(),
):
    """Run ``impute_rates`` on raw values keyed by county, stratum and year."""
    rates = [
        {
            "locationid": county,
            "topic": "Stroke",
            "stratification1": stratum,
            "year": str(year),
            "data_value": value,
        }
        for (county, stratum, year), value in raw_values
    ]
    tables = {
        "mortality_rates": rates,
        "counties": counties,
        "county_population": population,
    }
    return withheld.impute_rates(
        *(create_dataframe(spark, SCHEMAS[name], rows) for name, rows in tables.items())
    )


def test_imputation_outperforms_national_mean_baseline(spark):
    """Rates increase from west to east. Entire counties, entire series and individual years are suppressed."""
    rng = random.Random(11)
    counties = [(n, "AA", None, float(n // 10), float(n % 10) / 5) for n in range(200)]
    county_effects = {
        n: 0.06 * longitude + rng.gauss(0, 0.05) for n, _, _, longitude, _ in counties
    }
    base_rates = {"Overall": 200, "Men": 260, "Women": 150}
    true_rates = {
        (n, stratum, year): base_rates[stratum]
        * math.exp(county_effects[n] - 0.02 * (year - 2010) + rng.gauss(0, 0.02))
        for n, stratum, year in product(county_effects, base_rates, YEARS)
    }
    suppressed_keys = {
        key
        for key in true_rates
        if key[0] % 13 == 0 or (key[0] % 7, key[1]) == (0, "Men") or rng.random() < 0.05
    }
    raw_values = [
        (key, rng.choice([None, "~", "NA"]) if key in suppressed_keys else str(rate))
        for key, rate in true_rates.items()
    ]

    population = [
        (n, 2015, stratum, rng.randint(500, 90_000))
        for n in county_effects
        for stratum in base_rates
    ]
    rates_pdf = complete(spark, raw_values, counties, population).toPandas()
    rates_pdf["truth"] = [
        true_rates[key]
        for key in zip(
            rates_pdf["locationid"], rates_pdf["stratification1"], rates_pdf["year"]
        )
    ]
    rates_pdf["national"] = rates_pdf.groupby(["stratification1", "year"])[
        "rate"
    ].transform("mean")
    imputed_pdf = rates_pdf[rates_pdf["rate"].isna()]
    relative_errors = (
        imputed_pdf[["estimated_rate", "national"]].div(imputed_pdf["truth"], axis=0)
        - 1
    ).abs()
    error_by_basis = relative_errors.groupby(imputed_pdf["basis"]).mean()
    assert len(imputed_pdf) == len(suppressed_keys)
    assert sorted(error_by_basis.index) == [
        "nearby_counties",
        "other_groups",
        "own_years",
    ]
    assert (error_by_basis["estimated_rate"] < error_by_basis["national"] / 3).all()


def test_imputation_weights_counties_by_population(spark):
    """Log rates are weighted by the square root of the population, giving a 3:1 ratio here."""
    raw_values = [
        ((1, "Men", 2015), "16"),
        ((2, "Men", 2015), "256"),
        ((3, "Men", 2015), "~"),
    ]
    rates_df = complete(
        spark, raw_values, population=[(1, 2015, "Men", 900), (2, 2015, "Men", 100)]
    )
    assert rates_df.where("rate IS NULL").first().estimated_rate == pytest.approx(32)


def test_published_rate_takes_precedence_over_suppressed_duplicate(spark):
    rates_df = complete(
        spark,
        [((1, "Men", 2015), "80"), ((1, "Men", 2015), "~"), ((1, "Women", 2015), None)],
    )
    assert collect_sorted_rows(
        rates_df.select("stratification1", "rate", "estimated_rate")
    ) == [
        ("Men", 80.0, None),
        ("Women", None, None),
    ]


def test_holdout_values_do_not_leak_into_predictions(spark, tmp_path):
    rng = random.Random(3)
    rows = [
        (n, "Stroke", "Overall", year, rng.uniform(90, 110) * n)
        for n in range(1, 60)
        for year in YEARS
    ]
    perturbed_rows = [
        (*key, year, -rate if year > 2018 else rate) for *key, year, rate in rows
    ]
    small_forest = ForestCandidate("past_and_group", ForestSettings(trees=5, depth=3))
    baseline_predictions, perturbed_predictions = (
        collect_sorted_rows(
            run_holdout(
                create_dataframe(spark, COUNTY_RATES_SCHEMA, dataset),
                str(tmp_path),
                small_forest,
            ).drop("actual")
        )
        for dataset in (rows, perturbed_rows)
    )
    assert len(baseline_predictions) == 2 * 59
    assert baseline_predictions == perturbed_predictions


def test_forest_training_keeps_all_examples_with_unclipped_labels_and_distinct_category_codes(
    spark,
):
    rows = [
        (n, "Stroke", f"Group {n}", year, 5000.0 if year == 2018 else 100.0)
        for n in range(40)
        for year in YEARS
    ]
    training_df = pooled_forest.build_training_examples(
        build_yearly_series(create_dataframe(spark, COUNTY_RATES_SCHEMA, rows), SERIES),
        2018,
    )
    assert collect_sorted_rows(training_df.select("locationid", "year")) == list(
        product(range(40), range(2011, 2019))
    )
    outlier_label = training_df.where("year = 2018").first().label
    assert 100 + 100 * pooled_forest.SMALL_CHANGE * math.expm1(
        outlier_label
    ) == pytest.approx(5000)
    encoded_df = pooled_forest.train(
        training_df, ForestCandidate(forest=ForestSettings(trees=1))
    ).encoder.transform(training_df)
    assert encoded_df.select("stratum_code").distinct().count() == 40


@pytest.mark.parametrize("levels", [300, 4300])
def test_pooled_regression_is_accurate_at_low_and_high_cardinality(spark, levels):
    def true_rate(level: int, kind: int, year: int) -> float:
        return math.exp(math.sin(level) + kind - 0.02 * (year - 2015))

    keys = [
        (n, (n + k) % 3, 2010 + (n * k + k) % 11)
        for n in range(levels)
        for k in range(1 + n % 4)
    ]
    rates_df = create_dataframe(
        spark,
        "level int, kind int, year int, data_value double",
        [(*key, true_rate(*key)) for key in keys],
    )
    predictions = pooled_linear.pooled_forecast(rates_df, ["level", "kind"]).collect()
    np.testing.assert_allclose(
        [row.pred_2030 for row in predictions],
        [true_rate(*row[:2], 2030) for row in predictions],
        rtol=1e-10,
    )


def test_solvers_raise_when_not_converged_within_max_iterations(spark, monkeypatch):
    monkeypatch.setattr(exponential, "MOST_STEPS", 1)
    monkeypatch.setattr(pooled_linear, "MOST_STEPS", 1)
    with pytest.raises(ArithmeticError, match="still move"):
        exponential.solve_growth(np.array([[1.0, 5.0, 90.0]]), np.arange(3.0))
    with pytest.raises(ArithmeticError, match="still moves"):
        pooled_linear.pooled_forecast(
            create_dataframe(spark, RATES_SCHEMA, [(1, 2010, 2.0), (1, 2011, 3.0)]),
            ["series"],
        )


def test_forest_forecast_extrapolates_upward_and_downward_trends(spark, tmp_path):
    def true_rate(county: int, year: int) -> float:
        return (100.0 + county) * (1.04 if county % 2 else 0.95) ** (year - 2020)

    rows = [
        (n, "Stroke", "Overall", year, true_rate(n, year))
        for n in range(20)
        for year in YEARS
    ]
    forecast_df = run_outlook(
        create_dataframe(spark, COUNTY_RATES_SCHEMA, rows),
        str(tmp_path),
        ForestCandidate(forest=ForestSettings(trees=30)),
    )
    for row in forecast_df.collect():
        expected = true_rate(row.locationid, row.year)
        last_observed = true_rate(row.locationid, 2020)
        assert abs(row.pred - expected) < abs(last_observed - expected)


def test_prediction_intervals_have_95_percent_coverage_at_long_horizon(spark):
    noise = np.random.default_rng(5).normal(0, 3, (4000, 6))
    rows = [
        (n, 2010 + offset, 100.0 - offset + noise[n, offset])
        for n in range(len(noise))
        for offset in range(5)
    ]
    trends_df = fit_series(
        build_yearly_series(create_dataframe(spark, RATES_SCHEMA, rows), ["series"])
    )
    bounds_df = intervals.compute_prediction_intervals(
        trends_df, YearRange(2030, 2030)
    ).select("series", "lower", "upper")
    covered = [
        lower <= 80 + noise[n, 5] <= upper for n, lower, upper in bounds_df.collect()
    ]
    assert np.mean(covered) == pytest.approx(0.95, abs=0.012)


def test_robust_trend_is_less_sensitive_to_outliers_than_least_squares(spark):
    rows = [(1, year, 100.0 + shift) for year in YEARS for shift in range(-20, 21)] + [
        (1, 2020, 1000.0)
    ] * 2
    robust_fit = robust.fit_robust_trends(
        create_dataframe(spark, RATES_SCHEMA, rows), ["series"]
    ).first()
    _, years, rates = zip(*rows)
    assert (
        abs(robust_fit.pred_2030 - 100)
        < abs(np.polyval(np.polyfit(years, rates, 1), 2030) - 100) / 5
    )


def test_robust_trend_is_numerically_stable_under_large_offset(spark):
    rng = random.Random(8)
    noise = [
        (year, rng.gauss(0, 0.3) + 9 * (rng.random() < 0.05))
        for year in YEARS
        for _ in range(30)
    ]
    rows = [
        (n, year, offset + rate)
        for n, offset in enumerate([0.0, 1e9])
        for year, rate in noise
    ]
    baseline_fit, shifted_fit = sorted(
        robust.fit_robust_trends(
            create_dataframe(spark, RATES_SCHEMA, rows), ["series"]
        ).collect()
    )
    assert shifted_fit.pred_2030 - 1e9 == pytest.approx(
        baseline_fit.pred_2030, abs=1e-5
    )


def test_mix_adjusted_index_is_null_for_years_disconnected_from_base_year(spark):
    rows = [
        (1, 2010, 10.0),
        (1, 2011, 20.0),
        (2, 2011, 7.0),
        (2, 2012, 21.0),
        (3, 2015, 5.0),
        (3, 2016, 6.0),
    ]
    index_df = mix_index.mix_adjusted_index(
        build_yearly_series(create_dataframe(spark, RATES_SCHEMA, rows), ["series"])
    )
    expected = [
        (2010, 1, 1.0),
        (2011, 2, 2.0),
        (2012, 1, 6.0),
        (2015, 1, None),
        (2016, 1, None),
    ]
    assert collect_sorted_rows(index_df) == [pytest.approx(row) for row in expected]


def test_cluster_count_does_not_exceed_distinct_trend_shapes(spark):
    rows = [
        (n, year, 2.0**n * (2 if n % 2 and year > 2015 else 1))
        for n in range(12)
        for year in YEARS
    ]
    clusters_pdf = cluster_trends(
        build_yearly_series(create_dataframe(spark, RATES_SCHEMA, rows), ["series"]),
        ["series"],
    ).toPandas()
    assert sorted(
        clusters_pdf.groupby(clusters_pdf["series"] % 2)["cluster_id"]
        .unique()
        .map(list)
    ) == [[0], [1]]
    assert clusters_pdf["distance"].max() < 1e-12


def test_five_trend_shapes_yield_five_clusters_despite_uneven_distances(spark):
    step_sizes = [0.0, 1e-4, 1e-3, 0.1, 10.0]
    rows = [
        (n, year, math.exp(step * (year > 2015)))
        for n, step in enumerate(step_sizes)
        for year in YEARS
    ]
    clusters_df = cluster_trends(
        build_yearly_series(create_dataframe(spark, RATES_SCHEMA, rows), ["series"]),
        ["series"],
        seeds=[1],
    )
    assert collect_sorted_rows(clusters_df.select("cluster_id")) == list(zip(range(5)))


def test_contiguous_areas_connect_long_diagonal_chains_without_longitude_wraparound(
    spark,
):
    zigzag = [(x, x % 2) for x in range(-360, 300)]
    cells = [("Stroke", x, y, 1.0) for x, y in [*zigzag, (360, 0), (0, 3)]] + [
        ("Other", 0, 2, 1.0)
    ]
    areas_df = geography.find_contiguous_areas(
        create_dataframe(
            spark, "topic string, cell_x int, cell_y int, mean_rate double", cells
        )
    )
    assert collect_sorted_rows(
        areas_df.groupBy("topic", "area_x", "area_y", "area_cells").count()
    ) == [
        ("Other", 0, 2, 1, 1),
        ("Stroke", -360, 0, 660, 660),
        ("Stroke", 0, 3, 1, 1),
        ("Stroke", 360, 0, 1, 1),
    ]


def fit_reference_tree(
    rates: np.ndarray, weights: np.ndarray, depth: int
) -> np.ndarray:
    """Fit a single regression tree by exhaustive split search and return its fitted values."""

    def squared_error(segment: slice) -> float:
        return (
            weights[segment]
            @ (rates[segment] - np.average(rates[segment], weights=weights[segment]))
            ** 2
        )

    candidate_splits = np.flatnonzero(weights)[:-1] + 1
    if depth == 0 or not candidate_splits.size:
        return np.full(len(rates), np.average(rates, weights=weights))
    best_split = min(
        candidate_splits,
        key=lambda split: squared_error(slice(split))
        + squared_error(slice(split, None)),
    )
    return np.concatenate(
        [
            fit_reference_tree(rates[segment], weights[segment], depth - 1)
            for segment in (slice(best_split), slice(best_split, None))
        ]
    )


@pytest.mark.parametrize("depth", [1, 2, 8])
def test_vectorized_forest_matches_mean_of_reference_trees(depth):
    rng = np.random.default_rng(depth)
    rates = rng.uniform(50, 150, 11)
    weights = rng.multinomial(11, np.full(11, 1 / 11), 40)
    expected = np.mean(
        [fit_reference_tree(rates, tree_weights, depth) for tree_weights in weights],
        axis=0,
    )
    np.testing.assert_allclose(
        group_forests.fit_predict_forest(rates, weights, depth), expected
    )


def test_solve_growth_recovers_exact_parameters_for_extreme_growth_rates():
    offsets = np.arange(-5.0, 6.0)
    growth_factors = np.array([1e-3, 0.5, 1.0, 1.01, 40.0])
    rates = 70 * growth_factors[:, None] ** offsets
    rates[:, [0, 4, 5]] = 0
    log_level, growth = exponential.solve_growth(rates, offsets)
    np.testing.assert_allclose(np.exp(log_level), 70)
    np.testing.assert_allclose(np.exp(growth), growth_factors)


def test_bootstrap_draws_across_blocks_sum_to_county_count():
    block_sizes = [500, 0, 1, 99, 400]
    draws = np.array(
        [
            bootstrap.count_block_draws(block, block_sizes, 2000, seed=1)
            for block, n in enumerate(block_sizes)
            if n
        ]
    )
    assert (draws.sum(axis=0) == sum(block_sizes)).all()
    np.testing.assert_allclose(
        draws.mean(axis=1), [n for n in block_sizes if n], rtol=0.1
    )

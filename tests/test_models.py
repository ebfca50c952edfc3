"""Test queries that have no SQL equivalent against brute-force implementations and their expected properties."""

import json

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import Row

from ratecast.plans import inputs_sql
from ratecast.settings import SERIES

KEYS = list(SERIES)
STATE_GROUP_KEYS = ["locationabbr", "topic", "stratification1"]


def check_forest_curve(
    curve: pd.DataFrame, observed: pd.Series, future_years: list[int]
) -> None:
    history = curve[curve["rate"].notna()].sort_values("year")
    future = curve[curve["rate"].isna()]
    assert history["year"].tolist() == observed.index.tolist()
    assert sorted(future["year"]) == future_years
    np.testing.assert_allclose(history["rate"], observed)
    assert history[["lower", "upper"]].isna().all(axis=None)
    assert curve["pred"].between(observed.min() - 1e-9, observed.max() + 1e-9).all()

    assert future["pred"].nunique() == 1
    recency_weighted_mean = np.average(
        observed, weights=np.exp(np.arange(len(observed)))
    )
    assert (
        abs(future["pred"].iloc[0] - recency_weighted_mean)
        <= np.ptp(observed) / 5 + 1e-9
    )
    rmse = np.sqrt(((history["pred"] - history["rate"]) ** 2).mean())
    np.testing.assert_allclose(future["lower"], future["pred"] - 1.96 * rmse)
    np.testing.assert_allclose(future["upper"], future["pred"] + 1.96 * rmse)


@pytest.mark.queries("national_forest_forecast", twice=True)
def test_national_forest_forecast_tracks_recent_observations(results, rows):
    curve = results.repeatable("national_forest_forecast").rename(
        columns={"death_rate": "rate"}
    )
    assert curve.empty == rows.empty
    if not rows.empty:
        check_forest_curve(
            curve, rows.groupby("year")["data_value"].mean(), list(range(2021, 2031))
        )


@pytest.mark.queries("state_forest_forecast", twice=True)
def test_state_forest_forecasts_track_recent_observations(results, rows):
    curves = results.repeatable("state_forest_forecast")
    states = {
        code: group
        for code, group in rows.groupby("locationabbr")
        if len(group) >= 3 and group["year"].nunique() >= 2
    }
    assert set(curves["locationabbr"]) == set(states)
    for code, curve in curves.groupby("locationabbr"):
        check_forest_curve(
            curve, states[code].groupby("year")["data_value"].mean(), [2030]
        )


@pytest.mark.queries("robust_state_trends")
def test_robust_trends_minimize_huber_loss(results, rows):
    """The Huber loss is convex, so a zero gradient implies a global minimum."""
    fits = results.pandas("robust_state_trends").set_index(STATE_GROUP_KEYS)
    groups = {
        key: group
        for key, group in rows.groupby(STATE_GROUP_KEYS)
        if group["year"].nunique() >= 5
    }
    assert sorted(fits.index) == sorted(groups)
    for key, fit in fits.iterrows():
        x = groups[key]["year"].to_numpy() - 2015.0
        y = groups[key]["data_value"].to_numpy()
        threshold = 1.345 * np.sqrt(
            np.mean((y - np.polyval(np.polyfit(x, y, 1), x)) ** 2)
        )
        residuals = y - fit["fit_2015"] - (fit["pred_2030"] - fit["fit_2015"]) / 15 * x
        clipped_residuals = (
            residuals if threshold < 1e-9 else np.clip(residuals, -threshold, threshold)
        )
        assert fit["row_count"] == len(y)
        assert (
            max(abs(clipped_residuals.mean()), abs((clipped_residuals * x).mean()))
            < 1e-6
        )


@pytest.mark.queries("mix_adjusted_yearly_rates")
def test_mix_adjusted_index_matches_alternating_least_squares(results, points):
    valid_points = points[points["rate"] > 0.0001]
    log_rates = np.log(valid_points["rate"])
    series_ids = valid_points.groupby(KEYS).ngroup()
    year_effects = 0
    for _ in range(100):
        series_effects = (
            (log_rates - year_effects).groupby(series_ids).transform("mean")
        )
        year_effects = (
            (log_rates - series_effects).groupby(valid_points["year"]).transform("mean")
        )
    expected = year_effects.groupby(valid_points["year"]).agg(["first", "size"])

    actual = results.pandas("mix_adjusted_yearly_rates")
    assert actual["year"].tolist() == expected.index.tolist()
    assert actual["point_count"].tolist() == expected["size"].tolist()
    effects = expected["first"].to_numpy()
    np.testing.assert_allclose(
        actual["rate_index"], np.exp(effects - effects[:1]), rtol=1e-9
    )


@pytest.mark.queries("series_exponential_trends")
def test_exponential_trends_satisfy_score_equations(results, points):
    valid_points = points[points["rate"] > 0.0001]
    valid_points = valid_points[
        valid_points.groupby(KEYS)["rate"].transform("size") >= 3
    ]
    curves = results.pandas("series_exponential_trends")
    assert len(curves) == valid_points.groupby(KEYS).ngroups
    np.testing.assert_allclose(
        curves["pred_2030"], curves["rate_2015"] * curves["yearly_factor"] ** 15
    )

    joined = valid_points.merge(curves, on=KEYS)
    residuals = joined["rate"] - joined["rate_2015"] * joined["yearly_factor"] ** (
        joined["year"] - 2015
    )
    sums = (
        joined.assign(plain=residuals, timed=residuals * (joined["year"] - 2015))
        .groupby(KEYS)
        .sum()
    )
    assert len(joined) == len(valid_points)
    assert (sums[["plain", "timed"]].abs().max(axis=1) <= 1e-10 * sums["rate"]).all()


@pytest.mark.queries("pooled_linear_forecast")
def test_pooled_regression_matches_least_squares_on_all_rows(results, rows):
    valid_rows = rows[rows["data_value"] > 0].dropna(subset=STATE_GROUP_KEYS)
    result = (
        results.pandas("pooled_linear_forecast")
        .set_index(STATE_GROUP_KEYS)
        .sort_index()
    )
    assert (
        result["row_count"].to_dict()
        == valid_rows.groupby(STATE_GROUP_KEYS).size().to_dict()
    )
    if not valid_rows.empty:
        design = pd.get_dummies(valid_rows[STATE_GROUP_KEYS], dtype=float).assign(
            offset=valid_rows["year"] - 2015.0
        )
        coefs = np.linalg.lstsq(design, np.log(valid_rows["data_value"]), rcond=1e-10)[
            0
        ]
        expected = (
            valid_rows.assign(pred=np.exp(design.assign(offset=15.0) @ coefs))
            .groupby(STATE_GROUP_KEYS)["pred"]
            .first()
        )
        np.testing.assert_allclose(result["pred_2030"], expected, rtol=1e-7)


@pytest.mark.queries("bootstrap_forecast_interval", twice=True)
def test_bootstrap_interval_is_close_to_reference_bootstrap(results, rows):
    interval = results.repeatable("bootstrap_forecast_interval").sort_values("year")
    by_county = rows.groupby(["locationid", "year"])["data_value"]
    if rows.empty:
        assert interval.empty
        return
    totals, counts = by_county.sum().unstack(fill_value=0), by_county.size().unstack(
        fill_value=0
    )
    years, totals, counts = (
        totals.columns.to_numpy(),
        totals.to_numpy(),
        counts.to_numpy(),
    )

    def forecast(county_indices):
        total = totals[county_indices].sum(axis=0)
        count = counts[county_indices].sum(axis=0)
        has_data = count > 0
        return np.polyval(
            np.polyfit(years[has_data], total[has_data] / count[has_data], 1),
            range(2021, 2031),
        )

    resamples = np.random.default_rng(1).integers(len(totals), size=(3000, len(totals)))
    lower, upper = np.percentile(
        [forecast(county_indices) for county_indices in resamples], [2.5, 97.5], axis=0
    )
    np.testing.assert_allclose(interval["pred"], forecast(np.arange(len(totals))))
    assert (abs(interval["lower"] - lower) <= (upper - lower) / 8 + 1e-6).all()
    assert (abs(interval["upper"] - upper) <= (upper - lower) / 8 + 1e-6).all()


@pytest.mark.queries("series_trend_clusters", twice=True)
def test_clusters_are_compact_and_stable(results, points):
    result = results.repeatable("series_trend_clusters").set_index(KEYS).sort_index()
    positive_rates = points[points["rate"] > 0.0001].pivot(
        index=KEYS, columns="year", values="rate"
    )
    log_rates = np.log(
        positive_rates.reindex(columns=range(2010, 2021)).dropna().sort_index()
    )
    assert result.index.tolist() == log_rates.index.tolist()
    if log_rates.empty:
        return
    features = log_rates.sub(log_rates.mean(axis=1), axis=0).to_numpy()
    labels = result["cluster_id"].to_numpy()
    assert set(labels) == set(range(5))
    distances = np.linalg.norm(
        features[:, None]
        - np.array([features[labels == n].mean(axis=0) for n in range(5)]),
        axis=2,
    )
    np.testing.assert_allclose(
        result["distance"], distances[np.arange(len(labels)), labels], atol=1e-9
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (result["distance"] ** 2).sum() <= 0.8 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.queries("pooled_forest_holdout")
def test_saved_forest_beats_group_mean_baseline_on_holdout_years(results, points):
    predictions = results.pandas("pooled_forest_holdout")
    training = points[points["year"] <= 2018]
    holdout = points[points["year"] > 2018].merge(training[KEYS].drop_duplicates())
    group_means = training.groupby(KEYS[1:], as_index=False).agg(
        group_mean=("rate", "mean")
    )
    joined = holdout.merge(predictions).merge(group_means)
    assert len(joined) == len(predictions) == len(holdout)
    np.testing.assert_allclose(joined["actual"], joined["rate"])
    assert np.isfinite(joined["pred"]).all()

    out_dir = results.out_dir("pooled_forest_holdout")
    model = RandomForestRegressionModel.load(str(out_dir / "forest_model"))
    assert (model.getNumTrees, model.getMaxDepth(), model.getSeed()) == (200, 8, 42)
    if len(joined) > 1:
        errors = joined["actual"] - joined["pred"]
        assert (
            errors.abs().mean() < (joined["actual"] - joined["group_mean"]).abs().mean()
        )
        report = json.loads(next(out_dir.glob("holdout_accuracy/part-*")).read_text())
        assert report["rmse"] == pytest.approx(np.sqrt((errors**2).mean()))
        assert report["r2"] == pytest.approx(
            1 - (errors**2).mean() / joined["actual"].var(ddof=0)
        )


@pytest.mark.queries("pooled_forest_outlook")
def test_outlook_forecasts_two_years_for_every_series(results, points):
    outlook = results.pandas("pooled_forest_outlook")
    expected = [
        (*key, year) for key in points.groupby(KEYS).groups for year in (2021, 2022)
    ]
    assert sorted(
        outlook[[*KEYS, "year"]].itertuples(index=False, name=None)
    ) == sorted(expected)
    assert np.isfinite(outlook["pred"]).all()


@pytest.mark.queries("forest_tuning")
def test_tuning_saves_model_with_lowest_mae(results):
    scores = results.pandas("forest_tuning").fillna({"mae": 0})
    assert (scores[["features", "depth", "trees"]].nunique() > 1).all()
    (best,) = scores[scores["chosen"]].itertuples()
    assert best.mae == pytest.approx(scores["mae"].min(), abs=1e-6)
    out_dir = results.out_dir("forest_tuning")
    model = RandomForestRegressionModel.load(str(out_dir / "forest_model"))
    assert (model.getNumTrees, model.getMaxDepth()) == (best.trees, best.depth)
    assert 200 in set(scores["trees"]) and (out_dir / "forest_outlook").exists()


@pytest.mark.queries("withheld_rate_estimates", "completed_state_rates")
def test_every_withheld_rate_is_imputed_once(results, duck):
    withheld = duck.sql(
        f"""
        SELECT {inputs_sql.SERIES_KEYS}, {inputs_sql.parse_year("year")} AS figure_year FROM mortality_rates
        WHERE {inputs_sql.all_not_null(inputs_sql.SERIES_KEYS)} AND figure_year IS NOT NULL
        GROUP BY {inputs_sql.SERIES_KEYS}, figure_year
        HAVING count({inputs_sql.parse_number("data_value")}) = 0
           AND bool_or(data_value IS NULL OR {inputs_sql.matches_pattern("data_value", "~|NA")})"""
    ).fetchall()
    estimates = [
        Row(**row) for row in results.arrow("withheld_rate_estimates").to_pylist()
    ]
    assert sorted(row[:4] for row in estimates) == sorted(withheld)
    assert all(row.estimated_rate > 0 for row in estimates if row.basis)

    estimates_with_state = [
        row for row in estimates if row.basis and row.locationabbr is not None
    ]
    states = results.pandas("completed_state_rates").fillna(0)
    imputed_totals = states["completed_rate"] * (
        states["published_figures"] + states["estimated_figures"]
    )
    imputed_totals -= states["published_rate"] * states["published_figures"]
    assert states["estimated_figures"].sum() == len(estimates_with_state)
    assert imputed_totals.sum() == pytest.approx(
        sum(row.estimated_rate for row in estimates_with_state), abs=1e-3
    )


@pytest.mark.queries("calibrated_band_widths")
def test_calibrated_bands_achieve_nominal_coverage(results, duck):
    backtest_sql = "SELECT *, year <= origin AS trains FROM (SELECT *, unnest(range(2013, 2020)) AS origin FROM points)"
    errors = duck.sql(f"""
        WITH {inputs_sql.clean()}, {inputs_sql.points(inputs_sql.SERIES_KEYS)}
        SELECT topic, year - origin AS years_ahead, abs(rate - pred) - 0.0001 AS miss, rmse
        FROM ({inputs_sql.build_fit_query(backtest_sql, f"{inputs_sql.SERIES_KEYS}, origin", 1)})
        WHERE trained_on >= 4 AND NOT trains""").df()
    errors["z"] = (errors["miss"] / errors["rmse"].round(9)).clip(lower=0)
    widths = results.pandas("calibrated_band_widths").set_index(
        ["topic", "years_ahead"]
    )
    groups = errors.groupby(["topic", "years_ahead"])["z"]
    assert widths["forecasts"].to_dict() == groups.size().to_dict()
    for key, z in groups:
        width = widths.loc[key]
        assert width["coverage"] == pytest.approx((z <= 1.96).mean())
        assert (z <= width["needed_z"] * (1 + 1e-6)).mean() >= 0.949
        assert (z < width["needed_z"] * (1 - 1e-6)).mean() <= 0.951


@pytest.mark.queries("approx_rate_quantiles")
def test_approx_quantiles_are_observed_values_within_rank_tolerance(results, rows):
    groups = {
        key: group.to_numpy()
        for key, group in rows.fillna({"topic": "?"}).groupby(["topic", "year"])[
            "data_value"
        ]
    }
    quantiles = results.pandas("approx_rate_quantiles").fillna({"topic": "?"})
    assert len(quantiles) == 5 * len(groups)
    for key, group in quantiles.sort_values("pct").groupby(["topic", "year"]):
        values = groups[key]
        assert group["pct"].tolist() == [5, 25, 50, 75, 95]
        assert (
            group["rate"].is_monotonic_increasing
            and (group["row_count"] == len(values)).all()
        )
        for probability, rate in zip(group["pct"] / 100, group["rate"]):
            assert rate in values
            assert (values < rate).sum() <= (probability + 0.005) * len(values) + 1
            assert (values <= rate).sum() >= (probability - 0.005) * len(values) - 1


@pytest.mark.queries("approx_distinct_counts", twice=True)
def test_approx_distinct_counts_are_within_tolerance(results, duck):
    estimates = results.repeatable("approx_distinct_counts")
    assert sorted(estimates["column_name"]) == sorted(
        duck.table("mortality_rates").columns
    )
    for name, non_null_count, estimate in estimates.itertuples(index=False):
        count, distinct = duck.sql(
            f"SELECT count({name}), count(DISTINCT {name}) FROM mortality_rates"
        ).fetchall()[0]
        assert non_null_count == count
        assert abs(estimate - distinct) <= 0.03 * distinct


@pytest.mark.queries("sampled_yearly_rates", twice=True)
def test_ten_percent_sample_is_representative(results, rows):
    sample = results.repeatable("sampled_yearly_rates").set_index("year")
    assert sample["row_count"].to_dict() == rows.groupby("year").size().to_dict()
    for year, values in rows.groupby("year")["data_value"]:
        stats = sample.loc[year]
        assert (
            abs(stats["sample_rows"] - len(values) / 10) <= 2 + 1.5 * len(values) ** 0.5
        )
        if stats["sample_rows"]:
            assert (
                abs(stats["sample_rate"] - values.mean())
                <= 6 * values.std(ddof=0) / stats["sample_rows"] ** 0.5
            )
        else:
            assert np.isnan(stats["sample_rate"])

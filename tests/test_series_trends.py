"""Compare trend breaks, trend tests, partial pooling, reconciliation and nearest neighbours with brute-force results."""

import math
import random
from collections import Counter
from itertools import combinations
from statistics import NormalDist, median

import numpy as np
import pytest

from ratecast.models.partial_pooling import fit_pooled_trends
from ratecast.operators import neighbours
from ratecast.operators.series import build_yearly_series
from ratecast.settings import SERIES
from tests.support import create_dataframe, collect_sorted_rows

SERIES_KEYS = list(SERIES)


def least_squares_rmse(features: list[np.ndarray], y: np.ndarray) -> float:
    design = np.column_stack([np.ones(len(y)), *features])
    return math.sqrt(np.mean((y - design @ np.linalg.lstsq(design, y)[0]) ** 2))


def collect_by_series(results, name: str) -> dict[tuple, tuple]:
    return {row[:3]: row[3:] for row in zip(*results.arrow(name).to_pydict().values())}


@pytest.fixture(scope="session")
def series(points) -> dict[tuple, tuple[np.ndarray, np.ndarray]]:
    """Map each series key to its years (as offsets from 2015) and its rates."""
    x = points["year"].to_numpy() - 2015.0
    y = points["rate"].to_numpy()
    return {
        key: (x[indices], y[indices])
        for key, indices in points.groupby(SERIES_KEYS).indices.items()
    }


@pytest.mark.queries("series_trend_breaks")
def test_trend_breaks_match_exhaustive_breakpoint_search(results, rows, series):
    breaks = collect_by_series(results, "series_trend_breaks")
    row_counts = rows.groupby(SERIES_KEYS).size().to_dict()
    assert set(breaks) == {
        key for key, (x, _) in series.items() if len(x) >= 2 and row_counts[key] >= 3
    }
    for key, actual in breaks.items():
        x, y = series[key]
        scores = {
            year: least_squares_rmse([x, np.maximum(x - year, 0)], y)
            for year in x[2:-2]
        }
        best = next(
            (
                year
                for year, score in scores.items()
                if score <= min(scores.values()) + 1e-4
            ),
            None,
        )
        if best is None or scores[best] + 1e-4 >= len(x) ** (
            -1.5 / len(x)
        ) * least_squares_rmse([x], y):
            year, before, after = None, x == x, x == x
        else:
            year, before, after = 2015 + best, x <= best, x >= best
        coefs = np.polyfit(x[after], y[after], 1)
        expected = (
            year,
            np.polyfit(x[before], y[before], 1)[0],
            coefs[0],
            np.polyval(coefs, 15),
        )
        assert actual == pytest.approx(expected, abs=1e-6)


@pytest.mark.queries("series_trend_tests")
def test_trend_tests_match_theil_sen_mann_kendall_and_benjamini_hochberg(
    results, series
):
    expected = {}
    for key, (x, y) in series.items():
        if (n := len(x)) >= 4:
            pairs, rounded = list(combinations(range(n), 2)), y.round(6).tolist()
            score = sum(
                (rounded[j] > rounded[i]) - (rounded[j] < rounded[i]) for i, j in pairs
            )
            tie_correction = sum(
                t * (t - 1) * (2 * t + 5) for t in Counter(rounded).values()
            )
            variance = (n * (n - 1) * (2 * n + 5) - tie_correction) / 18
            p_value = (
                2 * NormalDist().cdf((1 - abs(score)) / math.sqrt(variance))
                if score
                else 1
            )
            expected[key] = (
                median((y[j] - y[i]) / (x[j] - x[i]) for i, j in pairs),
                score,
                p_value,
            )
    actual = collect_by_series(results, "series_trend_tests")
    q_value = 1.0
    assert set(actual) == set(expected)
    for rank, key in reversed(
        list(enumerate(sorted(expected, key=lambda key: expected[key][2]), start=1))
    ):
        q_value = min(q_value, expected[key][2] * len(expected) / rank)
        direction = (
            "unclear"
            if q_value > 0.05
            else "rising" if expected[key][1] > 0 else "falling"
        )
        assert actual[key] == pytest.approx(
            (*expected[key], q_value, direction), abs=1e-9
        )


@pytest.mark.queries("partially_pooled_trends")
def test_pooled_trends_are_fitted_only_for_groups_with_enough_series(results, series):
    point_counts = {key: (y > 0.0001).sum() for key, (_, y) in series.items()}
    eligible_series_counts = Counter(
        key[1:] for key, count in point_counts.items() if count >= 3
    )
    has_trend = {
        key: None not in values
        for key, values in collect_by_series(results, "partially_pooled_trends").items()
    }
    assert has_trend == {
        key: eligible_series_counts[key[1:]] >= 10
        for key, count in point_counts.items()
        if count
    }


def test_pooled_trends_match_converged_expectation_maximisation(spark):
    rng = np.random.default_rng(4)
    x = np.arange(-5.0, 6.0)
    mask = np.argsort(rng.random((44, 11))) <= np.arange(44)[:, None] % 11
    intercepts = rng.normal(5, 0.5, (44, 1))
    slopes = rng.normal(-0.02, 0.03, (44, 1))
    log_rates = mask * (intercepts + slopes * x + rng.normal(0, 0.1, (44, 11)))
    design = mask[:, :, None] * np.column_stack([np.ones(11), x])
    gram = design.mT @ design
    xty = np.einsum("sya,sy->sa", design, log_rates)
    means = np.zeros(2)
    variances = np.ones(2)
    noise_var = 1.0
    for _ in range(3000):
        covariance = np.linalg.inv(gram / noise_var + np.diag(1 / variances))
        trends = np.einsum(
            "sab,sb->sa", covariance, xty / noise_var + means / variances
        )
        means = trends.mean(axis=0)
        variances = trends.var(axis=0) + covariance.mean(axis=0).diagonal()
        noise_var = (
            ((log_rates - np.einsum("sya,sa->sy", design, trends)) ** 2).sum()
            + (gram * covariance).sum()
        ) / mask.sum()

    observed = [
        (int(n), "all", 2010 + int(year_idx), math.exp(log_rates[n, year_idx]))
        for n, year_idx in np.argwhere(mask)
    ]
    keys = ["series", "kind"]
    series_df = build_yearly_series(
        create_dataframe(
            spark, "series int, kind string, year int, data_value double", observed
        ),
        keys,
    )
    actual = (
        fit_pooled_trends(series_df, keys, ["kind"])
        .orderBy("series")
        .select("yearly_factor", "pred_2030")
        .collect()
    )
    np.testing.assert_allclose(actual, np.exp(trends @ [[0, 1], [1, 15]]), rtol=1e-6)


@pytest.mark.queries("reconciled_forecasts")
def test_reconciled_forecasts_match_weighted_least_squares_across_hierarchy(
    results, rows, duck
):
    valid_rows = rows.drop(columns="locationabbr").merge(
        duck.sql("SELECT locationid, locationabbr FROM counties").df()
    )
    valid_rows = valid_rows.dropna(subset=[*SERIES_KEYS, "locationabbr"])
    years = valid_rows.groupby(SERIES_KEYS)["year"]
    groups = valid_rows[
        (years.transform("size") >= 3) & (years.transform("nunique") >= 2)
    ].groupby(SERIES_KEYS[1:])
    actual = {
        row[:5]: row[5:]
        for row in zip(*results.arrow("reconciled_forecasts").to_pydict().values())
    }
    for key, group in groups:
        year = group["year"].to_numpy(int) - 2010
        rate = group["data_value"].to_numpy()
        counties = group.groupby(["locationabbr", "locationid"]).indices
        areas = {
            ("county", *key, *county): indices for county, indices in counties.items()
        }
        states = group.groupby("locationabbr").indices
        areas |= {
            ("state", *key, state, None): indices for state, indices in states.items()
        }
        areas["nation", *key, None, None] = np.arange(len(group))
        county_codes = group.groupby("locationid").ngroup().to_numpy()
        shares = np.array(
            [
                np.bincount(county_codes[idx], minlength=len(counties)) / len(idx)
                for idx in areas.values()
            ]
        )
        weights = np.array([len(indices) for indices in areas.values()])
        base_forecasts = []
        for indices in areas.values():
            observed_years = np.unique(year[indices])
            means = (
                np.bincount(year[indices], rate[indices])[observed_years]
                / np.bincount(year[indices])[observed_years]
            )
            base_forecasts.append(np.polyval(np.polyfit(observed_years, means, 1), 20))
        reconciled = shares @ np.linalg.solve(
            shares.T * weights @ shares, shares.T * weights @ base_forecasts
        )
        np.testing.assert_allclose(
            [actual.pop(area) for area in areas],
            np.c_[weights, base_forecasts, reconciled],
            atol=1e-6,
        )
    assert not actual


def test_nearest_neighbours_are_exact_for_poles_antimeridian_dense_clusters_and_isolated_points(
    spark, monkeypatch
):
    rng = random.Random(6)
    positions = [(rng.gauss(10, 0.001), rng.gauss(50, 0.001)) for _ in range(1500)] + [
        (10.0, 50.0)
    ] * 900
    positions += [
        (rng.choice([-1, 1]) * rng.uniform(179, 180), rng.uniform(-1, 1))
        for _ in range(40)
    ]
    positions += [
        (rng.uniform(-180, 180), rng.choice([90, 89.9, -90])) for _ in range(40)
    ] + [(-70.0, -30.0)]
    positions += [(float(lon), float(lat)) for lon in range(5) for lat in range(-2, 3)]
    rng.shuffle(positions)
    schema = "topic string, locationid bigint, rate double, longitude double, latitude double"
    counties_df = create_dataframe(
        spark,
        schema,
        [("Stroke", n, 1.0, *position) for n, position in enumerate(positions)],
    )
    original_join = neighbours.salted_join
    joined_dfs = []
    monkeypatch.setattr(
        neighbours,
        "salted_join",
        lambda *args: joined_dfs.append(original_join(*args)) or joined_dfs[-1],
    )
    actual_df = (
        neighbours.with_nearest_neighbours(counties_df, ["topic"], 8)
        .orderBy("locationid")
        .select("nearest.locationid")
    )

    lon, lat = np.radians(positions).T
    haversine = np.sin((lat - lat[:, None]) / 2) ** 2
    haversine += (
        np.cos(lat) * np.cos(lat[:, None]) * np.sin((lon - lon[:, None]) / 2) ** 2
    )
    distances = (2 * 6371 * np.arcsin(np.sqrt(haversine.clip(max=1)))).round(6)
    np.fill_diagonal(distances, np.inf)
    assert [ids for (ids,) in actual_df.collect()] == np.argsort(
        distances, kind="stable"
    )[:, :8].tolist()
    assert max(pairs_df.count() for pairs_df in joined_dfs) < len(positions) ** 2 / 10


@pytest.mark.parametrize(
    "limits",
    [{}, {"MOST_PAIRS": 100, "SEARCHES_PER_TASK": 12}],
    ids=["together", "dealt"],
)
def test_nearest_neighbours_keep_duplicate_ids_and_small_groups_and_drop_null_keys(
    spark, monkeypatch, limits
):
    for name, limit in limits.items():
        monkeypatch.setattr(neighbours, name, limit)
    # Synthetic counties on the equator, so distance is proportional to the difference in longitude.
    # Twelve counties share one position and three share another.
    longitudes = [n * n / 64 for n in range(40)] + [3.0] * 12 + [20.0] * 3
    valid_counties = [("Stroke", n, lon) for n, lon in enumerate(longitudes)]
    valid_counties += [
        valid_counties[5],
        valid_counties[40],
        valid_counties[48],
        ("Stroke", 6, 50.0),
        ("Alone", 1, 0.0),
    ]
    valid_counties += [("Few", n, 45.0 * n) for n in range(4)]
    rows = [
        (*county, 0.0, 1.0)
        for county in [*valid_counties, (None, 1, 0.0), ("Stroke", 99, None)]
    ]
    counties_df = create_dataframe(
        spark,
        "topic string, locationid bigint, longitude double, latitude double, rate double",
        rows,
    )

    def find_nearest_ids(topic: str, location_id: int, longitude: float) -> list[int]:
        closest = sorted(
            (abs(lon - longitude), n)
            for group, n, lon in valid_counties
            if group == topic
        )[:9]
        return [n for _, n in closest if n != location_id][:8]

    actual_df = neighbours.with_nearest_neighbours(counties_df, ["topic"], 8)
    expected = sorted((*county, find_nearest_ids(*county)) for county in valid_counties)
    assert (
        collect_sorted_rows(
            actual_df.select("topic", "locationid", "longitude", "nearest.locationid")
        )
        == expected
    )
    assert neighbours.with_nearest_neighbours(
        counties_df.limit(0), ["topic"], 8
    ).isEmpty()

"""Test that every query with an exact result returns the same rows as its reference SQL."""

from importlib import import_module
from importlib.util import find_spec

import pyarrow.compute as pc
import pytest

from ratecast.plans import national_sql, reports_sql
from ratecast.plans.catalog import QUERIES
from tests.support import assert_same_rows

FOREST_COLUMNS = ["forest_pred", "forest_lower", "forest_upper"]


def get_sql_statement(name: str) -> str | None:
    """Return the SQL constant named after the query from its sibling ``_sql`` module, or None if there is none."""
    module_name = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module_name), name.upper(), None)
        if find_spec(module_name)
        else None
    )


SQL_STATEMENTS = {
    name: get_sql_statement(name) for name in QUERIES if get_sql_statement(name)
}
SQL_STATEMENTS["national_regression_forecast"] = national_sql.NATIONAL_LINEAR_FORECAST


def make_query_param(name: str, *values):
    return pytest.param(name, *values, id=name, marks=pytest.mark.queries(name))


@pytest.mark.parametrize("name", [make_query_param(name) for name in SQL_STATEMENTS])
def test_query_matches_sql(results, duck, name):
    assert_same_rows(
        results.arrow(name), duck.sql(SQL_STATEMENTS[name]).to_arrow_table()
    )


@pytest.mark.parametrize(
    ("name", "sql", "horizon"),
    [
        make_query_param(
            "forecast_job", reports_sql.FORECAST_JOB_WITHOUT_FOREST, range(2021, 2031)
        ),
        make_query_param(
            "forecast_job_rerun",
            reports_sql.FORECAST_JOB_RERUN_WITHOUT_FOREST,
            range(2025, 2036),
        ),
    ],
)
def test_forecast_job_matches_sql_and_forest_forecast_is_constant(
    results, duck, name, sql, horizon
):
    has_non_forest_values = (
        pc.field("death_rate").is_valid() | pc.field("linear_pred").is_valid()
    )
    without_forest = (
        results.arrow(name).drop_columns(FOREST_COLUMNS).filter(has_non_forest_values)
    )
    assert_same_rows(without_forest, duck.sql(sql).to_arrow_table())

    result = results.pandas(name)
    observed = result["death_rate"].dropna()
    forest_forecast = result.dropna(subset=FOREST_COLUMNS)
    assert sorted(forest_forecast["year"]) == (list(horizon) if len(observed) else [])
    assert len(forest_forecast[FOREST_COLUMNS].drop_duplicates()) <= 1
    assert forest_forecast["forest_pred"].between(observed.min(), observed.max()).all()


@pytest.mark.queries("forecast_comparison", "national_forest_forecast")
def test_comparison_matches_sql_and_forest_forecast(results, duck):
    curves = results.arrow("forecast_comparison")
    is_forest = pc.field("curve") == "forest"
    assert_same_rows(
        curves.filter(~is_forest),
        duck.sql(national_sql.COMPARISON_WITHOUT_FOREST).to_arrow_table(),
    )

    forest_forecast = duck.from_arrow(results.arrow("national_forest_forecast")).filter(
        "death_rate IS NULL"
    )
    expected_curve = forest_forecast.select(
        "'forest' AS curve, year, 'forecast' AS kind, pred AS rate, lower, upper"
    )
    assert_same_rows(curves.filter(is_forest), expected_curve.to_arrow_table())


@pytest.mark.queries("evaluation_summary", "national_forest_forecast")
def test_evaluation_matches_sql_and_forest_forecast(results, duck):
    expected = duck.sql(national_sql.EVALUATION_WITHOUT_FOREST).to_arrow_table()
    assert_same_rows(
        results.arrow("evaluation_summary").drop_columns(["forest_rmse", "forest_r2"]),
        expected,
    )

    for summary in results.pandas("evaluation_summary").itertuples():
        fitted = results.pandas("national_forest_forecast").dropna(subset="death_rate")
        mse = ((fitted["pred"] - fitted["death_rate"]) ** 2).mean()
        assert summary.forest_rmse == pytest.approx(mse**0.5)
        assert summary.forest_r2 == pytest.approx(
            1 - mse / fitted["death_rate"].var(ddof=0)
        )
        assert 0.4 <= summary.forest_r2 < 1

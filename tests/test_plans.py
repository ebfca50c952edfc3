"""Test the physical plan properties that determine whether a query scales to 1000x the data."""

import re

import pytest

from ratecast.operators.lookups import BROADCAST_LIMIT_SETTING, lookup
from ratecast.operators.neighbours import with_nearest_neighbours
from ratecast.plans.catalog import QUERIES
from ratecast.session import session_settings
from ratecast.sources.tables import read_table
from tests import made_up_tables
from tests.support import computed_frames, physical_plan, measure_shuffle_row_counts

SERIES_COLUMNS = {"year", "data_value", "locationid", "topic", "stratification1"}
# Query name -> (exact set of columns scanned, maximum number of shuffles).
PLAN_BUDGETS = {
    "state_average_rates": ({"year", "data_value", "locationabbr"}, 1),
    "top_states": ({"year", "data_value", "locationabbr"}, 1),
    "state_horizon_forecasts": ({"year", "data_value", "locationabbr"}, 2),
    "polynomial_degree_comparison": ({"year", "data_value"}, 1),
    "county_quadratic_forecasts": (SERIES_COLUMNS, 1),
    "series_gap_fill": (SERIES_COLUMNS, 1),
    "series_model_selection": (SERIES_COLUMNS, 1),
    "series_exponential_trends": (SERIES_COLUMNS, 1),
    "trend_outliers": (SERIES_COLUMNS, 1),
    "series_trend_breaks": (SERIES_COLUMNS, 1),
    "rolling_origin_backtest": (SERIES_COLUMNS, 2),
    "repeated_observations": (SERIES_COLUMNS, 2),
}
# Queries that use ``lookup`` for their joins.
LOOKUP_JOIN_QUERIES = (
    "county_hot_spots",
    "csv_file_validation",
    "csv_load_and_clean",
    "incremental_file_load",
    "rate_repair_job",
    "reconciled_forecasts",
    "refresh_series_forecasts",
    "requested_forecasts",
    "robust_state_trends",
    "stream_band_alerts",
    "stream_csv_ingest",
    "withheld_rate_estimates",
)


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    return made_up_tables.write_tables(
        tmp_path_factory.mktemp("tables"), made_up_tables.sparse()
    )


def get_plan_operators(plan: str) -> list[str]:
    """Return the operator names in a physical plan, bottom-up from the scans."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.queries(*QUERIES)
def test_plans_avoid_cross_joins_and_row_at_a_time_python_udfs(results):
    slow_operators = {"CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"}
    assert [
        plan
        for plan in results.plans()
        if slow_operators.intersection(get_plan_operators(plan))
    ] == []


@pytest.mark.parametrize(
    "name",
    [
        pytest.param(name, marks=pytest.mark.queries(name, twice=True))
        for name in LOOKUP_JOIN_QUERIES
    ],
)
def test_results_are_unchanged_when_tables_are_too_large_to_broadcast(results, name):
    results.repeatable(name)


@pytest.mark.parametrize("name", PLAN_BUDGETS)
def test_rates_are_scanned_once_and_aggregated_before_shuffle(spark, tables, name):
    expected_columns, max_shuffles = PLAN_BUDGETS[name]
    with session_settings(
        spark, {BROADCAST_LIMIT_SETTING: "0"}
    ), computed_frames() as captured_dfs:
        captured_dfs.append(QUERIES[name](spark, tables))
    plan = "".join(map(physical_plan, captured_dfs))
    operators = get_plan_operators(plan)
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert set(re.findall(r"(\w+):", read_schema)) == expected_columns
    assert operators.count("Exchange") <= max_shuffles
    assert operators[operators.index("Exchange") - 1] == "HashAggregate"


def test_large_lookup_scans_join_keys_once_and_full_rows_once(spark, tables):
    rates_df, counties_df = (
        read_table(spark, tables, name) for name in ("mortality_rates", "counties")
    )
    with session_settings(
        spark, {BROADCAST_LIMIT_SETTING: "0"}
    ), computed_frames() as captured_dfs:
        captured_dfs.append(
            lookup(rates_df, counties_df.select("locationid"), ["locationid"])
        )
    plans = "".join(map(physical_plan, captured_dfs))
    scans = re.findall(
        r"mortality_rates.parquet]\n(?:.*\n)??ReadSchema: struct<(.*)>", plans
    )
    assert [scan.count(":") for scan in scans] == [1, len(rates_df.columns)]


def test_summary_statistics_scan_each_column_once_and_shuffle_one_row_per_task(
    spark, tables
):
    plan = physical_plan(QUERIES["summary_statistics"](spark, tables))
    scanned_columns = re.findall(
        r"(\w+):", ",".join(re.findall(r"ReadSchema: struct<(.*)>", plan))
    )
    assert sorted(scanned_columns) == sorted(
        read_table(spark, tables, "mortality_rates").columns
    )
    assert get_plan_operators(plan).count("Exchange") == plan.count(
        "Arguments: SinglePartition"
    )


def test_top_counties_pushes_down_filter_and_window_group_limit(spark, tables):
    plan = physical_plan(QUERIES["top_counties_per_state"](spark, tables))
    assert re.search(r"PushedFilters: .*EqualTo\(stratification1,Overall\)", plan)
    operators = get_plan_operators(plan)
    assert operators[operators.index("WindowGroupLimit") + 1] == "Exchange"


def test_neighbour_search_avoids_shuffling_candidate_pairs_or_all_grid_levels(spark):
    coordinate_exprs = "20 * rand(1) AS longitude", "30 + 20 * rand(2) AS latitude"
    ids_df = spark.range(2000, numPartitions=2)
    counties_df = ids_df.selectExpr(
        "id AS locationid", "'Stroke' AS topic", "1D AS rate", *coordinate_exprs
    )
    with computed_frames() as captured_dfs:
        captured_dfs.append(with_nearest_neighbours(counties_df, ["topic"], 8))
    assert 2000 < sum(measure_shuffle_row_counts(captured_dfs)) < 20 * 2000

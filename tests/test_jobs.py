"""Tests for batch job outputs, failure recovery and idempotency. All test data is synthetic."""

import json
from datetime import datetime

import pytest

from ratecast import cli
from ratecast.jobs import outputs, requests
from ratecast.jobs.forecast import IncompleteRunError, read_forecast, run_forecast
from ratecast.jobs.revisions import ForecastStore, RateStore
from ratecast.operators.cleaning import clean
from ratecast.operators.lookups import BROADCAST_LIMIT_BYTES, BROADCAST_LIMIT_SETTING
from ratecast.plans import national
from ratecast.plans.catalog import QUERIES
from ratecast.session import session_settings
from ratecast.settings import OBSERVED_YEARS, YearRange
from ratecast.sources.batch_tables import AppendTable
from ratecast.sources.sinks import CsvOutput
from ratecast.sources.tables import SCHEMAS, read_table, get_table_path
from tests import made_up_tables
from tests.made_up_tables import message
from tests.support import (
    Stopped,
    assert_same_rows,
    computed_frames,
    create_dataframe,
    collect_sorted_rows,
    measure_shuffle_row_counts,
    make_failing_method,
    write_files,
    read_output_lines,
)

# Small enough to check by hand. AK has one year, AZ two rows, three rows have no state, and the last five are invalid.
SAMPLE_CSV = """Year,LocationAbbr,Data_Value,Stratification1
2010,AL,100,Men
2010,AL,110,Women
2011,AL,120,Men
2012,AL,130,Men
2010,AK,50,Men
2010,AK,60,Women
2010,AK,70,Men
2010,AZ,10,Men
2011,AZ,20,Men
2010,,200,Men
2011,,210,Men
2012,,220,Men
2009,AL,10,Men
2010 - 2019,AL,5,Men
2011,AL,,Men
2011,AL,~,Women
2021,AL,99,Men
"""
JANUARY, MARCH, MAY = (datetime(2021, month, 1) for month in (1, 3, 5))


@pytest.fixture
def extract(tmp_path) -> str:
    return write_files(tmp_path, {"extract.csv": SAMPLE_CSV}) + "/extract.csv"


def parse_csv_floats(line: str) -> list[float]:
    return [float(field) for field in line.split(",")]


def create_raw_rates_df(spark, rates: dict[tuple[int, int], float]):
    """Create a raw rates DataFrame from values keyed by county and year."""
    series_fields = {"topic": "Stroke", "stratification1": "Overall"}
    rows = [
        series_fields
        | {"locationid": key[0], "year": str(key[1]), "data_value": str(v)}
        for key, v in rates.items()
    ]
    return create_dataframe(spark, SCHEMAS["mortality_rates"], rows)


def create_revisions_df(spark, *messages: dict):
    return create_dataframe(spark, SCHEMAS["rate_revisions"], messages)


def test_forecast_command_output_matches_hand_calculated_values(
    spark, extract, tmp_path, capsys
):
    out_dir = tmp_path / "out"
    cli.main(["forecast", "--data_path", extract, "--out_dir", str(out_dir)])
    header, *rate_lines = read_output_lines(out_dir / "national_yearly_rates")
    assert header == "Year,death_rate"
    expected_means = [
        [2010, pytest.approx(600 / 7)],
        [2011, pytest.approx(350 / 3)],
        [2012, 175],
    ]
    assert [parse_csv_floats(line) for line in rate_lines] == expected_means

    header, *linear_lines = read_output_lines(out_dir / "predictions_linear")
    margin = 1.96 * 6.453752
    assert (
        header
        == read_output_lines(out_dir / "predictions_forest")[0]
        == "Year,pred,lower,upper"
    )
    assert [parse_csv_floats(row)[0] for row in linear_lines] == list(range(2021, 2031))
    assert parse_csv_floats(linear_lines[-1]) == pytest.approx(
        [2030, 974.007937, 974.007937 - margin, 974.007937 + margin]
    )

    header, *poly2_lines = read_output_lines(out_dir / "predictions_poly2")
    assert header == "Year,pred"
    assert parse_csv_floats(poly2_lines[0]) + parse_csv_floats(
        poly2_lines[-1]
    ) == pytest.approx([2021, 1932.142857, 2030, 5907.142857])
    assert (
        read_output_lines(out_dir / "state_predictions")[0]
        == "LocationAbbr,Year,Predicted_Rate"
    )
    assert collect_sorted_rows(outputs.STATE_FORECAST.read(spark, str(out_dir))) == [
        ("AL", 2030, pytest.approx(355.833333))
    ]
    assert len(read_output_lines(out_dir / "forecast_comparison")) == 1 + 3 + 3 * 10

    summary = json.loads(*read_output_lines(out_dir / "evaluation_summary"))
    output_paths = {
        "out_dir": str(out_dir),
        "chart_data": str(out_dir / "forecast_comparison"),
    }
    assert output_paths | summary == json.loads(capsys.readouterr().out)
    assert list(summary) == ["linear", "random_forest", "poly2_coeffs"]
    linear_fit = summary["linear"]
    assert [linear_fit["rmse"], linear_fit["r2"]] == pytest.approx([6.453752, 0.969605])
    assert linear_fit["coefficients"] == pytest.approx([44.642857])


def test_reading_incomplete_forecast_raises_until_rerun_overwrites_outputs(
    spark, extract, tmp_path, monkeypatch
):
    out_dir = str(tmp_path / "out")
    fresh_dir = str(tmp_path / "fresh")
    run_forecast(spark, extract, out_dir)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(
            CsvOutput,
            "write",
            make_failing_method(outputs.POLY2_FORECAST, CsvOutput.write),
        )
        run_forecast(spark, extract, out_dir, 2040, 2045)
    with pytest.raises(IncompleteRunError):
        read_forecast(spark, out_dir)

    for target_dir in (out_dir, fresh_dir):
        run_forecast(spark, extract, target_dir, 2025, 2026, target_year=2035)
    assert collect_sorted_rows(read_forecast(spark, out_dir)) == collect_sorted_rows(
        read_forecast(spark, fresh_dir)
    )
    assert sorted(row.year for row in read_forecast(spark, out_dir).collect()) == [
        2010,
        2011,
        2012,
        2025,
        2026,
        2035,
    ]


def test_forecast_command_supports_parquet_input_and_custom_year_ranges(
    spark, tmp_path
):
    rows = [(year, "AA", 500.0 - 2 * (year - 1960)) for year in range(1955, 2005)]
    create_dataframe(
        spark, "Year int, LocationAbbr string, Data_Value double", rows
    ).write.parquet(f"{tmp_path}/rates")
    options = "--format parquet --years 1960 1999 --start 2000 --end 2001 --target-year 2010".split()
    cli.main(
        [
            "forecast",
            "--data-path",
            f"{tmp_path}/rates",
            "--out-dir",
            f"{tmp_path}/out",
            *options,
        ]
    )
    result_df = read_forecast(spark, f"{tmp_path}/out")
    assert result_df.filter("death_rate IS NOT NULL").count() == 40
    predictions_df = result_df.filter("death_rate IS NULL").select(
        "year", "linear_pred", "poly2_pred"
    )
    assert collect_sorted_rows(predictions_df) == [
        pytest.approx(row)
        for row in [(2000, 420, 420), (2001, 418, 418), (2010, 400, None)]
    ]


def test_empty_forecast_horizon_writes_header_only_csv(spark, tmp_path):
    data_dir = made_up_tables.write_tables(tmp_path, made_up_tables.sparse())
    assert national.national_linear_forecast(
        spark, data_dir, str(tmp_path), start_year=2031
    ).isEmpty()
    assert read_output_lines(tmp_path / "predictions_linear") == [
        "Year,pred,lower,upper"
    ]


def test_explore_command_writes_every_section(spark, extract, tmp_path):
    cli.main(["explore", "--data-path", extract, "--out-dir", str(tmp_path / "out")])
    report = {
        section_dir.name: spark.read.parquet(str(section_dir))
        for section_dir in (tmp_path / "out").iterdir()
    }
    assert collect_sorted_rows(report["schema"]) == [
        (1, "year", "string", 17),
        (2, "locationabbr", "string", 14),
        (3, "data_value", "string", 16),
        (4, "stratification1", "string", 17),
    ]
    stats = report["statistics"].filter("column_name = 'data_value'").first()
    assert (stats.number_count, stats.min_number, stats.max_number, stats.max_text) == (
        15,
        5,
        220,
        "~",
    )
    assert report["raw_preview"].count() == report["clean_preview"].count() == 5
    assert dict(report["missing"].collect()) == {
        "year": 0,
        "locationabbr": 3,
        "data_value": 0,
        "stratification1": 0,
    }
    assert report["top_states"].collect() == [
        (None, 210, 1),
        ("AL", 115, 2),
        ("AK", 60, 3),
        ("AZ", 15, 4),
    ]
    assert report["strata"].collect() == [("Men", 113, 1), ("Women", 85, 2)]
    assert [row.year for row in report["years"].collect()] == [2010, 2011, 2012]


@pytest.mark.parametrize(
    ("command", "table", "rows"),
    [
        ("check", "validation", 1),
        ("load", "observations", 12),
        ("add", "totals/changes", 9),
    ],
)
def test_csv_commands_write_output_tables(
    spark, extract, tmp_path, command, table, rows
):
    cli.main([command, "--data-path", extract, "--out-dir", str(tmp_path / "out")])
    assert spark.read.parquet(f"{tmp_path}/out/{table}").count() == rows


def test_list_query_and_revise_commands_produce_expected_output(
    spark, tmp_path, capsys
):
    data_dir = made_up_tables.write_tables(tmp_path, made_up_tables.sparse())
    cli.main(["list"])
    assert [
        line.split(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)

    cli.main(
        [
            "query",
            "state_forecast_2030",
            "--data-path",
            data_dir,
            "--out-dir",
            f"{tmp_path}/query",
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/query/state_forecast_2030/result")
    ) == [("AA", 2030, 15.0)]
    assert (
        read_output_lines(tmp_path / "query/state_forecast_2030/state_predictions")[1]
        == "AA,2030,15.0"
    )

    input_args = [
        "--rates",
        get_table_path(data_dir, "mortality_rates"),
        "--data-path",
        get_table_path(data_dir, "rate_revisions"),
    ]
    cli.main(["revise", *input_args, "--batch", "1", "--out-dir", f"{tmp_path}/store"])
    assert collect_sorted_rows(ForecastStore(spark, f"{tmp_path}/store").report(1)) == [
        (1, "Stroke", "Overall", 2, 1, 15.0, None)
    ]


def test_quarantine_and_sample_preserve_all_columns(spark, tmp_path):
    data_dir = made_up_tables.write_tables(tmp_path, made_up_tables.awkward())
    rates_df = read_table(spark, data_dir, "mortality_rates")
    QUERIES["rejected_rates"](spark, data_dir, str(tmp_path))
    QUERIES["sampled_yearly_rates"](spark, data_dir, str(tmp_path))
    quarantine_df, sample_df = (
        spark.read.parquet(str(tmp_path / name))
        for name in ("rejected_rates", "rate_sample")
    )
    assert quarantine_df.count() + clean(rates_df).count() == rates_df.count()
    assert quarantine_df.drop("reason").exceptAll(rates_df).isEmpty()
    assert not sample_df.isEmpty() and sample_df.exceptAll(clean(rates_df)).isEmpty()


def test_unanswered_requests_are_written_with_rejection_reason(spark, tmp_path):
    observations = [("AA", year, 1.0) for year in (2010, 2010, 2011)]
    rates_df = create_dataframe(
        spark, "locationabbr string, year int, data_value double", observations
    )
    requests_by_id = {
        1: ("AA", "linear", 2030, None, None),
        2: ("AA", "poly2", None, None, "too_little_data"),
        3: ("nation", "linear", None, None, "too_little_data"),
        4: (None, "Linear", None, None, "unknown_model"),
        5: (None, "linear", None, 20300, "year_out_of_range"),
        6: (None, "linear", 2031, None, "start_after_end"),
    }
    requests.fit_and_save_trends(rates_df, str(tmp_path))
    requests_df = create_dataframe(
        spark,
        SCHEMAS["forecast_requests"],
        [(n, *request) for n, request in requests_by_id.items()],
    )
    assert collect_sorted_rows(
        requests.answer_requests(requests_df, str(tmp_path))
    ) == [(1, 2030, 1.0, 1.0, 1.0)]
    unanswered_df = spark.read.parquet(str(tmp_path / requests.UNANSWERED_TABLE))
    assert collect_sorted_rows(unanswered_df) == [
        (n, *request) for n, request in requests_by_id.items() if request[-1]
    ]


def test_late_arriving_revisions_do_not_override_newer_updates_or_deletes(
    spark, tmp_path
):
    store = RateStore(spark, str(tmp_path))
    store.start(
        create_raw_rates_df(spark, {(1, 2015): 10, (2, 2015): 20, (3, 2015): 30})
    )
    newer_df = create_revisions_df(
        spark,
        message(1, MAY, "11"),
        message(2, MAY, None, locationid=2),
        message(3, MAY, "44", locationid=4),
    )
    older_df = create_revisions_df(
        spark,
        message(8, MARCH, "12"),
        message(9, MARCH, "22", locationid=2),
        message(7, MAY, "~"),
    )
    for batch_id, revisions_df in [
        (1, newer_df),
        (2, older_df),
        (2, older_df),
        (3, newer_df),
    ]:
        store.merge(revisions_df, batch_id)
        rates_df = store.rates().select("locationid", "rate", "revision_id")
        assert collect_sorted_rows(rates_df) == [(1, 11, 1), (3, 30, None), (4, 44, 3)]
    assert collect_sorted_rows(
        store.quarantine.read().select("revision_id", "reason")
    ) == [(7, "value_unusable")]


def test_reusing_batch_id_with_different_revisions_raises(spark, tmp_path):
    store = ForecastStore(spark, str(tmp_path))
    store.start(create_raw_rates_df(spark, {(1, 2015): 10}))
    assert store.refresh(create_revisions_df(spark, message(1, MAY, "11"))) == 1
    with pytest.raises(ValueError, match="other messages"):
        store.refresh(create_revisions_df(spark, message(1, MAY, "12")), 1)


@pytest.mark.parametrize("name", ["merge_revisions", "refresh_series_forecasts"])
def test_incremental_run_is_idempotent_and_matches_full_rebuild(spark, tmp_path, name):
    tables = made_up_tables.awkward()
    early_revisions = [
        row for row in tables["rate_revisions"] if row["received_at"].year <= 2021
    ]

    def run_query(revisions: list[dict], out_subdir: str) -> tuple:
        (tmp_path / str(len(revisions))).mkdir(exist_ok=True)
        data_dir = made_up_tables.write_tables(
            tmp_path / str(len(revisions)), tables | {"rate_revisions": revisions}
        )
        result = QUERIES[name](spark, data_dir, f"{tmp_path}/{out_subdir}").toArrow()
        return (
            result,
            RateStore(spark, f"{tmp_path}/{out_subdir}").quarantine.read().toArrow(),
        )

    run_query(early_revisions, "used")
    incremental_results = run_query(tables["rate_revisions"], "used")
    paths_before_rerun = set(tmp_path.glob("used/**"))
    for rerun_results in (
        run_query(tables["rate_revisions"], "used"),
        run_query(tables["rate_revisions"], "fresh"),
    ):
        for actual, expected in zip(incremental_results, rerun_results):
            assert_same_rows(actual, expected)
    assert set(tmp_path.glob("used/**")) == paths_before_rerun


def test_refresh_writes_only_affected_series_and_resumes_after_failure(
    spark, tmp_path, monkeypatch
):
    store = ForecastStore(spark, str(tmp_path), target_year=2016)
    store.start(
        create_raw_rates_df(
            spark, {(county, year): 10 for county in (1, 2, 3) for year in (2014, 2015)}
        )
    )
    revisions_df = create_revisions_df(
        spark, message(1, JANUARY, "20"), message(2, JANUARY, None, locationid=2)
    )
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(
            AppendTable,
            "append",
            make_failing_method(store.forecasts.changes, AppendTable.append),
        )
        store.refresh(revisions_df, 1)
    for _ in range(2):
        store.refresh(revisions_df, 1)
        assert collect_sorted_rows(
            store.forecasts.read().select("locationid", "predicted_rate")
        ) == [(1, 30.0), (3, 10.0)]
    assert collect_sorted_rows(store.forecasts.changes.read().select("locationid")) == [
        (1,),
        (2,),
    ]


@pytest.mark.parametrize(
    ("limit", "refitted_rows"), [(BROADCAST_LIMIT_BYTES, 20 + 20), (0, 100 + 20 + 20)]
)
def test_initial_load_and_refit_shuffle_one_row_per_series(
    spark, tmp_path, limit, refitted_rows
):
    """A refit shuffles stored and changed series. Without a broadcast, it shuffles all stored series and the lookup keys."""

    def max_shuffle_rows(dfs: list, column: str) -> int:
        return max(
            measure_shuffle_row_counts(
                df for df in dfs if {"bucket", column} <= set(df.columns)
            )
        )

    store = ForecastStore(spark, str(tmp_path))
    with computed_frames() as initial_load_dfs:
        store.start(
            create_raw_rates_df(
                spark,
                {
                    (county, year): 10
                    for county in range(100)
                    for year in OBSERVED_YEARS
                },
            ).coalesce(1)
        )
    with session_settings(
        spark, {BROADCAST_LIMIT_SETTING: str(limit)}
    ), computed_frames() as refresh_dfs:
        store.refresh(
            create_revisions_df(
                spark,
                *(
                    message(county, MAY, "11", locationid=county)
                    for county in range(20)
                ),
            )
        )
    assert max_shuffle_rows(initial_load_dfs, "rate") == 100
    assert max_shuffle_rows(refresh_dfs, "predicted_rate") == refitted_rows


@pytest.mark.parametrize("limit", [BROADCAST_LIMIT_BYTES, 0])
def test_refit_uses_latest_rates_for_all_stored_years_despite_duplicates_and_null_keys(
    spark, tmp_path, limit
):
    rates_df = create_raw_rates_df(
        spark,
        {(county, year): 10 for county in (1, 2, 3, None) for year in (2014, 2015)},
    )
    ForecastStore(spark, str(tmp_path), 2016).start(
        rates_df.union(rates_df).union(create_raw_rates_df(spark, {(4, 2015): 10}))
    )
    store = ForecastStore(spark, str(tmp_path), 2016, YearRange(2015, 2020))

    def refresh_and_report(*messages: dict) -> list[tuple]:
        with session_settings(spark, {BROADCAST_LIMIT_SETTING: str(limit)}):
            return collect_sorted_rows(
                store.report(store.refresh(create_revisions_df(spark, *messages))).drop(
                    "topic", "stratification1"
                )
            )

    update = message(1, JANUARY, "20")
    null_key_update = message(2, JANUARY, "20", locationid=None)
    deletes = [
        message(10 + county, JANUARY, None, locationid=county) for county in (2, 4, 5)
    ]
    assert refresh_and_report(update, update, null_key_update, *deletes) == [
        (1, 2, 2, 10.0, 30.0),
        (2, 2, 1, 10.0, None),
        (4, 1, 0, None, None),
        (5, 0, 0, None, None),
    ]
    assert refresh_and_report(
        message(3, MAY, None), message(4, MAY, "5", locationid=2)
    ) == [
        (1, 2, 1, 30.0, None),
        (2, 1, 2, None, 0.0),
    ]
    assert refresh_and_report() == []
    assert collect_sorted_rows(
        store.forecasts.read().select("locationid", "predicted_rate")
    ) == [(2, 0.0), (3, 10.0)]

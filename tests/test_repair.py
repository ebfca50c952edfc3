"""Test the repair job's handling of dirty rows and its shuffle behaviour. All input is synthetic."""

import re

import pytest

from ratecast.jobs import repair
from ratecast.sources.tables import SERIES_SCHEMA
from tests.support import (
    computed_frames,
    create_dataframe,
    physical_plan,
    collect_sorted_rows,
    measure_shuffle_row_counts,
)

RAW_SCHEMA = f"{SERIES_SCHEMA}, year string, locationabbr string, data_value string"


@pytest.fixture
def state_codes(spark):
    return create_dataframe(spark, "locationabbr string", [("AA",), ("BB",)])


def build_repaired_rates_df(
    spark, state_codes, out_dir, num_rows: int, county_expr: str
):
    """Run the job on generated rows and return the DataFrame it writes as ``repaired_rates``.

    ``county_expr`` is a SQL expression that derives each row's county from its ``id``.
    """
    rates_df = spark.range(num_rows, numPartitions=2).selectExpr(
        f"{county_expr} AS locationid",
        "'Stroke' AS topic",
        "'Overall' AS stratification1",
        "string(2010 + id % 10) AS year",
        "'AA' AS locationabbr",
        "string(id % 7) AS data_value",
    )
    with computed_frames() as captured_dfs:
        columns = repair.repair_rates(rates_df, state_codes, str(out_dir))[
            "repaired_rates"
        ].columns
    return next(
        df for df in captured_dfs if df.columns == columns and not df.inputFiles()
    )


@pytest.mark.parametrize(
    "most_rows",
    [None, 2, 0],
    ids=["no county oversized", "one oversized", "all oversized"],
)
def test_handles_duplicates_null_keys_and_invalid_codes_regardless_of_county_size(
    spark, state_codes, tmp_path, monkeypatch, most_rows
):
    if most_rows is not None:
        monkeypatch.setattr(repair, "MOST_ROWS_PER_COUNTY", most_rows)
    repairable_rows = [
        (1, "Stroke", "Men", "2015", "AA", "10"),
        (1, "Stroke", "Men", "2015", "AA", "10"),
        (1, "stroke ", "Men", " 2015", "bb", "1e1"),
        (1, "Stroke", "MEN", "2015", None, "40"),
        (1, "Stroke", "Men", "2016", "ZZ", "40"),
        (2, "Stroke", "Men", "2015", None, "0.0"),
        (2, "Stroke", "Men", "2015", "ZZ", "-0.0"),
        (3, "", "Men", "2015", "bb", "7"),
    ]
    invalid_rows = [
        (1, "Stroke", "Men", "2015", "BB", None),
        (1, "Stroke", "Men", None, "BB", "1"),
        (1, "Stroke", None, "2015", "BB", "1"),
        (1, None, "Men", "2015", "BB", "1"),
        (None, "Stroke", "Men", "2015", "BB", "1"),
    ]
    tables = repair.repair_rates(
        create_dataframe(spark, RAW_SCHEMA, repairable_rows + invalid_rows),
        state_codes,
        str(tmp_path),
    )
    assert collect_sorted_rows(tables["repaired_rates"]) == [
        (1, "Stroke", "Men", 2015, "AA", 25.0, 4),
        (1, "Stroke", "Men", 2016, "AA", 40.0, 1),
        (2, "Stroke", "Men", 2015, None, 0.0, 2),
        (3, "", "Men", 2015, "BB", 7.0, 1),
    ]
    assert collect_sorted_rows(tables["repair_quarantine"]) == invalid_rows
    assert collect_sorted_rows(tables["replacements"]) == [
        ("locationabbr", "ZZ", None, 2),
        ("locationabbr", "bb", "BB", 2),
        ("stratification1", "MEN", "Men", 1),
        ("topic", "stroke ", "Stroke", 1),
    ]


def test_rows_are_shuffled_once_into_partitions_of_bounded_size(
    spark, state_codes, tmp_path, monkeypatch
):
    repaired_df = build_repaired_rates_df(
        spark, state_codes, tmp_path, 2000, "id DIV 10"
    )
    assert [
        row_count
        for row_count in measure_shuffle_row_counts([repaired_df])
        if row_count > 500
    ] == [2000]
    assert not re.search(r"Keys \[\d+]: .*year", physical_plan(repaired_df))

    monkeypatch.setattr(repair, "MOST_ROWS_PER_PARTITION", 100)
    assert (
        build_repaired_rates_df(
            spark, state_codes, tmp_path, 2000, "id DIV 10"
        ).rdd.getNumPartitions()
        == 20
    )


def test_skewed_county_is_aggregated_before_shuffle(spark, state_codes, tmp_path):
    repaired_df = build_repaired_rates_df(
        spark, state_codes, tmp_path, 60_000, "IF(id < 2000, id DIV 10, -1)"
    )
    assert max(measure_shuffle_row_counts([repaired_df])) == 2000

"""Tests for year and value validation. Inputs are synthetic, and most are intentionally malformed."""

import math
import re
from itertools import product

import pytest
from pyspark.sql.functions import col

from ratecast.functions import numbers
from ratecast.operators.cleaning import clean, get_rejected_rows
from ratecast.settings import OBSERVED_YEARS, YearRange
from tests import made_up_tables
from tests.support import create_dataframe, physical_plan, collect_sorted_rows

WHITESPACE = " \t\n\x0b\x0c\r"
RAW_SCHEMA = "year string, data_value string"


def parse_finite_float(text: str) -> float | None:
    text = text.strip(WHITESPACE)
    if re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text
    ) and math.isfinite(float(text)):
        return float(text)
    return None


def test_to_finite_double_matches_python_parsing(spark):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product("19.e+- d\n", repeat=length)
    ]
    texts += [
        text
        for text in made_up_tables.INVALID_VALUES + made_up_tables.EDGE_CASE_VALUES
        if text is not None
    ]
    texts += [
        "1" * 400,
        "1" * 400 + ".5",
        "0." + "1" * 400,
        "1.7976931348623157e308",
        "1.8e308",
    ]
    parsed_df = create_dataframe(spark, "text string", zip(texts)).withColumn(
        "number", numbers.to_finite_double(col("text"))
    )
    assert dict(parsed_df.collect()) == {
        text: parse_finite_float(text) for text in texts
    }


def test_year_validation_allows_only_padding_and_sign(spark):
    valid_years = ["2010", "2020", " 2015", "2015\t", "+2015", "02015", "\n+002011 "]
    years_df = create_dataframe(
        spark, "year string", zip(valid_years + made_up_tables.INVALID_YEARS)
    )
    assert collect_sorted_rows(
        years_df.filter(numbers.is_year_in(col("year"), OBSERVED_YEARS))
    ) == sorted(zip(valid_years))
    assert years_df.filter(
        numbers.is_year_in(col("year"), YearRange(2020, 2010))
    ).isEmpty()


def test_clean_casts_year_and_value_and_preserves_other_columns(spark):
    rows = [
        (" 2012", "1e2", " aa "),
        (" 2012", "1e2", " aa "),
        ("2013", "-1", None),
        ("2021", "5", "AA"),
    ]
    cleaned_df = clean(
        create_dataframe(spark, f"{RAW_SCHEMA}, locationabbr string", rows)
    )
    assert cleaned_df.dtypes == [
        ("year", "int"),
        ("data_value", "double"),
        ("locationabbr", "string"),
    ]
    assert collect_sorted_rows(cleaned_df) == [
        (2012, 100.0, " aa "),
        (2012, 100.0, " aa "),
        (2013, -1.0, None),
    ]
    assert collect_sorted_rows(clean(cleaned_df)) == collect_sorted_rows(cleaned_df)


@pytest.mark.parametrize(
    ("schema", "values"),
    [
        (RAW_SCHEMA, ["1", "NaN", "-inf", "~", None]),
        ("year string, data_value double", [1, math.nan, -math.inf, None]),
    ],
)
def test_drops_nan_and_infinity_unless_finite_only_is_false(spark, schema, values):
    rates_df = create_dataframe(spark, schema, [("2015", value) for value in values])
    assert collect_sorted_rows(clean(rates_df)) == [(2015, 1.0)]
    assert sorted(
        str(value) for _, value in clean(rates_df, finite_only=False).collect()
    ) == ["-inf", "1.0", "nan"]


def test_clean_accepts_custom_columns_and_year_range(spark):
    sales_df = create_dataframe(
        spark, "season int, amount double", [(1995, 1.0), (1996, 2.0), (2015, 3.0)]
    )
    cleaned_df = clean(
        sales_df, YearRange(1996, 2000), year_column="season", value_column="amount"
    )
    assert collect_sorted_rows(cleaned_df.select("year", "data_value")) == [(1996, 2.0)]


@pytest.mark.parametrize(
    ("kind", "year", "upper_bound"),
    [
        ("int", 2015, "LessThan(year,2021)"),
        ("string", "2015", "LessThanOrEqual(year,2020!)"),
    ],
)
def test_year_filter_is_pushed_down_to_scan(spark, tmp_path, kind, year, upper_bound):
    create_dataframe(
        spark, f"year {kind}, data_value double", [(year, 1.0)]
    ).write.parquet(str(tmp_path / "rates"))
    plan = physical_plan(clean(spark.read.parquet(str(tmp_path / "rates"))))
    (pushed_filters,) = re.findall(r"PushedFilters: (.*)", plan)
    assert (
        "GreaterThanOrEqual(year,2010)" in pushed_filters
        and upper_bound in pushed_filters
    )


def test_rejected_rows_report_first_failed_check(spark):
    invalid_rows = [
        (None, "~", "year_missing"),
        (" ", "1", "year_missing"),
        ("FY2015", None, "year_unreadable"),
        ("9" * 30, "1", "year_out_of_range"),
        ("2015", "\t", "value_missing"),
        ("2015", "NaN", "value_unreadable"),
    ]
    rates_df = create_dataframe(spark, RAW_SCHEMA, [*invalid_rows, ("2015", "0")])
    assert set(collect_sorted_rows(get_rejected_rows(rates_df))) == set(invalid_rows)
    assert clean(rates_df).count() == 1

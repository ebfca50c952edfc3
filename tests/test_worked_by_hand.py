"""Tests that compare query output with hand-computed results on small synthetic tables with ties and nulls."""

import math
from datetime import date, datetime

import pytest

from ratecast.plans.catalog import QUERIES
from tests.made_up_tables import message, write_tables
from tests.support import collect_sorted_rows

GROUP = ("Stroke", "Overall")


def series(
    state: str | None,
    county: int | None,
    values_by_year: dict[int, object],
    **overrides
) -> list[dict]:
    """Build raw rows for one county from a mapping of year to value."""
    keys = {
        "locationabbr": state,
        "locationid": county,
        "topic": "Stroke",
        "stratification1": "Overall",
    }
    return [
        keys | overrides | {"year": str(year), "data_value": str(value)}
        for year, value in values_by_year.items()
    ]


def make_stratum_rows(
    state: str, county: int, category: str, values_by_stratum: dict[str | None, float]
) -> list[dict]:
    """Build raw 2010 rows for one county from a mapping of stratum to value."""
    stratum_fields = [
        {"stratification1": stratum, "data_value": str(value)}
        for stratum, value in values_by_stratum.items()
    ]
    return [
        series(state, county, {2010: 0}, stratificationcategory1=category)[0] | fields
        for fields in stratum_fields
    ]


# Both states have a mean of 130. AA rises by 10 a year until 2017 and is 30 above that trend line in 2020.
RISING_SERIES = series(
    "AA",
    1,
    {2014: 100, 2015: 110, 2016: 120, 2017: 130, 2019: "~", 2020: 190},
    longitude=-0.5,
    latitude=2.5,
)
CONSTANT_SERIES = series(
    "BB",
    3,
    dict.fromkeys([2014, 2015, 2016, 2017, 2020], 130),
    longitude=0.0,
    latitude=0.0,
)
RISING_FORECAST_2030 = 130 + (2030 - 2016.4) * 320 / 21.2
INPUT_TABLES = {
    "mortality_rates": RISING_SERIES + CONSTANT_SERIES + series(None, None, {2014: 40}),
    "counties": [
        (n, "AA", name, None, None) for n, name in [(1, "One"), (2, "Two"), (3, None)]
    ],
    "state_codes": [
        ("AA", "Aland", "North"),
        ("BB", "Beland", "North"),
        ("CC", "Celand", None),
    ],
    "county_population": [
        (county, year, "Overall", population)
        for county, year, population in [
            (1, 2014, 100),
            (1, 2014, 300),
            (3, 2014, 100),
            (1, 2015, 0),
            (3, 2015, None),
        ]
    ],
    "rate_revisions": [message(1, datetime(2021, 4, 1), None)],
}

# (state, county, age group, rates by year, population by year). County 1's population ages while its rates
# fall by 20%; county 2 is missing a population count and county 3 is missing a rate.
AGE_GROUP_DATA = [
    ("AA", 1, "Young", {2010: 100, 2020: 80}, {2010: 300, 2020: 200}),
    ("AA", 1, "Old", {2010: 500, 2020: 400}, {2010: 100, 2020: 200}),
    ("AA", 2, "Young", {2010: 100, 2020: 100}, {2010: 900, 2020: None}),
    ("AA", 2, "Old", {2010: 500, 2020: 500}, {2010: 900, 2020: 900}),
    ("BB", 3, "Young", {2010: 100, 2020: 100}, {2010: 100, 2020: 100}),
    ("BB", 3, "Old", {2010: 500, 2020: "~"}, {2010: 100, 2020: 100}),
]

# Query name -> (overrides for INPUT_TABLES, filter applied to the result, expected rows).
CASES = {
    "rate_change_decomposition": (
        {
            "mortality_rates": [
                row
                for state, county, age_group, rates, _ in AGE_GROUP_DATA
                for row in series(
                    state,
                    county,
                    rates,
                    stratification1=age_group,
                    stratificationcategory1="Age group",
                )
            ],
            "county_population": [
                (county, year, age_group, count)
                for _, county, age_group, _, populations in AGE_GROUP_DATA
                for year, count in populations.items()
            ],
        },
        "true",
        [("AA", "Stroke", 1, 200, 240, -50, 90)],
    ),
    "county_inequality": (
        {
            "mortality_rates": series("AA", 1, {2014: 0, 2015: 0, 2016: 0})
            + series("AA", 2, {2014: 200, 2015: 0, 2016: -1})
            + series("BB", 3, {2014: 100, 2015: 100})
            + series("BB", 4, {2014: 900}),
            "counties": [
                (n, state, None, None, None)
                for n, state in enumerate(["AA", "AA", "BB", None], start=1)
            ],
            "county_population": [
                (n, year, "Overall", 200 if n == 3 else 100)
                for n in range(1, 5)
                for year in (2014, 2015, 2016)
            ],
        },
        "true",
        [
            (*GROUP, 2014, 3, 100, math.log(2) / 2, 0, math.log(2) / 2),
            (*GROUP, 2015, 3, 50, math.log(2), math.log(2), 0),
            (*GROUP, 2016, 1, 0, None, None, None),
        ],
    ),
    "state_rank_shift": (
        {},
        "true",
        [("AA", 130, RISING_FORECAST_2030, 1, 1, 0), ("BB", 130, 130, 1, 2, -1)],
    ),
    "state_holdout_backtest": (
        {},
        "true",
        [
            (state, model, 1, 0, error, error)
            for state, error in [("AA", 30), ("BB", 0)]
            for model in ("linear", "poly2")
        ],
    ),
    "rolling_origin_backtest": (
        {},
        "true",
        [
            (model, origin, 2020 - origin, 2, error / 2, error / math.sqrt(2))
            for model, error in [("linear", 30), ("naive", 60), ("poly2", 30)]
            for origin in (2017, 2018, 2019)
        ],
    ),
    "band_coverage": ({}, "true", [("Stroke", 2020, 0, 1, 1, 0.5)]),
    "excess_rates_2020": (
        {},
        "true",
        [(1, *GROUP, 190, 160, 30, True), (3, *GROUP, 130, 130, 0, False)],
    ),
    "state_yearly_change": (
        {},
        "year IN (2014, 2017, 2020)",
        [
            ("AA", 2014, 100, None, 100 / 90, 2),
            ("AA", 2017, 130, 130 / 120, 1, 1),
            ("AA", 2020, 190, None, 190 / 160, 1),
            ("BB", 2014, 130, None, 130 / 90, 1),
            ("BB", 2017, 130, 1, 1, 1),
            ("BB", 2020, 130, None, 130 / 160, 2),
        ],
    ),
    "rate_rollup": (
        {},
        "year IS NULL OR grain = 'nation_year' AND year = 2014",
        [
            ("nation", None, None, None, 11, 1340 / 11),
            ("nation_year", None, None, 2014, 3, 90),
            ("region", "North", None, None, 10, 130),
            ("region", None, None, None, 1, 40),
            ("state", "North", "AA", None, 5, 130),
            ("state", "North", "BB", None, 5, 130),
            ("state", None, None, None, 1, 40),
        ],
    ),
    "state_forecast_eligibility": (
        {
            "mortality_rates": RISING_SERIES
            + series("aa", 1, {2010: 1}) * 3
            + series(None, 1, {2010: 1})
        },
        "NOT locationabbr <=> 'CC'",
        [
            ("AA", True, 5, 5, "eligible"),
            ("BB", True, 0, 0, "too_few_rows"),
            ("aa", False, 3, 1, "too_few_years"),
            (None, False, 1, 1, "no_state"),
        ],
    ),
    "county_reporting_coverage": (
        {},
        "year = 2014",
        [("AA", 2014, 3, 2, 0), ("BB", 2014, 0, 0, 1), ("CC", 2014, 0, 0, 0)],
    ),
    "population_weighted_rates": ({}, "true", [(*GROUP, 2014, 2, 400, 107.5, 115)]),
    "bottom_up_state_forecast": (
        {},
        "true",
        [
            (
                "AA",
                "Stroke",
                2,
                400,
                (3 * RISING_FORECAST_2030 + 130) / 4,
                (3 * RISING_FORECAST_2030 + 130) / 1000,
            )
        ],
    ),
    "national_rates_as_of": (
        {},
        "year = 2015 AND as_of BETWEEN '2021-04-01' AND '2021-07-01'",
        [(date(2021, 4, 1), 2015, 2, 120), (date(2021, 7, 1), 2015, 1, 130)],
    ),
    "geographic_distribution": (
        {},
        "true",
        [(-1, 2, 5, 1, 130, 100, 190), (None, None, 6, 1, 115, 40, 130)],
    ),
    "top_counties_per_state": (
        {
            "mortality_rates": series("AA", 9, {2010: 130})
            + RISING_SERIES
            + series("AA", None, {2010: 999})
        },
        "true",
        [("AA", "Stroke", 1, 1, "One", 130), ("AA", "Stroke", 2, 9, None, 130)],
    ),
    "stratum_gaps": (
        {
            "mortality_rates": make_stratum_rows(
                "AA", 1, "Income", {"b": 9, "a": 9, "d": 2, "c": 2, None: 99}
            )
        },
        "true",
        [("AA", "Stroke", "Income", 2010, "a", 9, "c", 2, 7)],
    ),
    "repeated_observations": (
        {
            "mortality_rates": RISING_SERIES
            + series(None, 1, {2014: "1.00e2", 2015: 5})
            + series("AA", None, {2010: 1}) * 2
        },
        "true",
        [(1, *GROUP, 2014, 2, 1, 100, 100), (1, *GROUP, 2015, 2, 2, 5, 110)],
    ),
    # A tiny deviation in a steep series is an outlier; a similar but exactly linear series has no outliers.
    "trend_outliers": (
        {
            "mortality_rates": series(
                "AA", 1, {2009 + n: 1000 * n + 0.002 * (n == 6) for n in range(1, 12)}
            )
            + series("AA", 2, {2009 + n: 1000.1 * n for n in range(1, 12)})
        },
        "true",
        [(1, *GROUP, 2015, 6000.002, 6000 + 0.002 / 11, math.sqrt(10))],
    ),
    # AA and BB have equal age-specific rates but opposite age distributions. CC has no rate for the young
    # age group, which is half of the national population.
    "age_standardized_rates": (
        {
            "mortality_rates": make_stratum_rows(
                "AA", 1, "Age group", {"Young": 10, "Old": 110}
            )
            + make_stratum_rows(
                "BB", 2, "Age group", {"Young": 10, "Old": 110, "old": 999}
            )
            + make_stratum_rows("CC", 3, "Age group", {"Old": 110}),
            "county_population": [
                (county, 2010, stratum, population)
                for county, young_population in [(1, 90), (2, 10), (3, 50)]
                for stratum, population in [
                    ("Young", young_population),
                    ("Old", 100 - young_population),
                    ("Overall", 100),
                ]
            ],
        },
        "true",
        [
            ("AA", "Stroke", 2010, 2, 1, 100, 20, 60),
            ("BB", "Stroke", 2010, 2, 1, 100, 100, 60),
            ("CC", "Stroke", 2010, 1, 0.5, 50, 110, None),
        ],
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_query_matches_hand_computed_results(spark, tmp_path, name):
    table_overrides, condition, expected = CASES[name]
    result_df = QUERIES[name](
        spark, write_tables(tmp_path, INPUT_TABLES | table_overrides)
    )
    assert collect_sorted_rows(result_df.filter(condition)) == [
        pytest.approx(row, abs=1e-6) for row in expected
    ]

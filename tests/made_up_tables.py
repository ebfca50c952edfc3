"""Small input tables for tests. All rows are synthetic, and many are intentionally corrupted."""

import csv
import io
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from ratecast.sources.tables import SCHEMAS, get_table_path
from tests.support import create_arrow_table

STATES = [
    "AA",
    "BB",
    "bb",
    "BB ",
    " ",
    "",
    'Q"T',
    "C,D",
    "E\\F",
    "#G",
    "null",
    "ﬁ",
    "😀",
    None,
]
STATES_WITH_LINE_BREAKS = ["L\nM", "N\r\nO", "P\rQ"]
TOPICS = ["Stroke", "Heart, chronic", ""]
STRATA = {"Overall": "Overall", "Men": "Sex", "Women": "Sex", "men ": "Sex"}
YEAR_FORMATS = ["{}"] * 30 + [" {}", "\t{}\x0b", "\x0c+{}", "000{}"]
INVALID_YEARS = [
    "2009",
    "2021",
    "-2015",
    "2015.0",
    "FY2015",
    "2010 - 2019",
    "",
    " ",
    "２０１５",
    "\x012015",
    "9" * 30,
    None,
]
VALUE_FORMATS = ["{:.1f}"] * 30 + [
    " {:.1f}\t",
    "{:+.2f}",
    "{:.4e}",
    "{:.0f}",
    "{:.0f}.",
    "{:.3E}\x0b",
]
NON_FINITE_VALUES = ["NaN", " nan ", "-Inf", "Infinity", "1e999"]
INVALID_VALUES = [
    "~",
    "NA",
    "",
    " ",
    *NON_FINITE_VALUES,
    "1,234.5",
    "<80",
    "1d",
    "0x1p3",
    ".",
    None,
]
EDGE_CASE_VALUES = ["0", "-0.0", "-1", ".5", "1e-400", "1.5\xa0", "2.5 "]
EDGE_CASE_COORDINATES = [
    (0.0, 0.0),
    (180.0, 90.0),
    (-180.0, -90.0),
    (math.nan, 1.0),
    (None, 2.0),
    (40.0, -100.0),
    (0.0, -0.25),
]


def write_tables(data_dir: Path, tables: dict[str, list]) -> str:
    """Write every input table to ``data_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            get_table_path(str(data_dir), name),
            row_group_size=1000,
        )
    return str(data_dir)


def to_csv_line_rows(files: dict[int, list[str]]) -> list[tuple[int, int, str]]:
    """Flatten files into (file ID, line number, line) rows for the ``rate_csv_lines`` table."""
    return [
        (file_id, line_number, line)
        for file_id, lines in files.items()
        for line_number, line in enumerate(lines, start=1)
    ]


def message(
    revision_id: int, published: datetime, value: str | None, **overrides
) -> dict:
    """Build a revision message for a fixed key that sets ``value``, or withdraws the record if it is None."""
    return {
        "revision_id": revision_id,
        "published_at": published,
        "received_at": published,
        "change_type": "withdraw" if value is None else "set",
        "year": "2015",
        "locationabbr": "AA",
        "data_value": value,
        "stratification1": "Overall",
        "topic": "Stroke",
        "locationid": 1,
    } | overrides


def sparse() -> dict[str, list]:
    """Build tables with a single two-year series, enough for a linear fit but not a quadratic one."""
    series_key = {
        "locationabbr": "AA",
        "stratification1": "Overall",
        "topic": "Stroke",
        "locationid": 1,
    }
    values = [("2018", "100"), ("2018", "110"), ("2020", "90")]
    return {
        "mortality_rates": [
            series_key | {"year": year, "data_value": value} for year, value in values
        ]
        + [{}],
        "rate_csv_lines": to_csv_line_rows({7: ["Data_Value,Year", "12.5,2011"]}),
        "rate_revisions": [message(1, datetime(2021, 5, 5), None, year="2020")],
        "county_population": [(1, 2018, "Overall", 1000)],
        "counties": [(1, "AA", "Lone County", 10.0, 10.0)],
        "forecast_requests": [
            (1, "AA", "linear", None, None),
            (2, None, "poly2", None, None),
        ],
        "state_codes": [("AA", "Aland", None)],
    }


def awkward() -> dict[str, list]:
    """Build tables with every kind of dirty data their schemas allow, and a third of the rows on one hot key."""
    rng = random.Random(7)
    counties = _generate_counties(rng)
    rates = _rates(rng, counties)
    years = [None, 1999, 2000, 2015, 2021, 2024, 2030, 2100, 20300, -(2**31), 2**31 - 1]
    return {
        "mortality_rates": rates,
        "rate_csv_lines": to_csv_line_rows(_generate_csv_files(rng, rates)),
        "rate_revisions": _generate_revisions(rng, rates),
        "county_population": [
            (
                county["locationid"],
                year,
                stratum,
                rng.choice([None, 0, -1, *rng.sample(range(50, 90_000), 9)]),
            )
            for county in counties[3:]
            for year in range(2009, 2023)
            for stratum in rng.choices([*STRATA, None], k=5)
        ],
        "counties": [
            (
                county | {"locationabbr": rng.choice(STATES)}
                if county["locationid"] % 7 == 0
                else county
            )
            for county in counties[2:]
        ],
        "forecast_requests": [
            (
                n,
                rng.choice([*STATES, "ZZ"]),
                rng.choice(["linear", "poly2"] * 3 + ["Linear", None]),
            )
            + tuple(rng.choices(years, k=2))
            for n in range(300)
        ],
        "state_codes": [
            (code, f"State {n}", ["North", "South", None][n % 3])
            for n, code in enumerate(["ZZ", *STATES[:8]])
        ],
    }


def _generate_counties(rng: random.Random) -> list[dict]:
    states = STATES + STATES_WITH_LINE_BREAKS
    counties = []
    for location_id in range(-5, 65):
        default_coords = (round(rng.uniform(-3, 2), 2), round(rng.uniform(-2, 2), 2))
        longitude, latitude = (
            EDGE_CASE_COORDINATES[location_id]
            if 0 <= location_id < len(EDGE_CASE_COORDINATES)
            else default_coords
        )
        county = {
            "locationid": location_id,
            "locationabbr": states[location_id % len(states)],
            "locationdesc": f"Côte {location_id}",
        }
        counties.append(county | {"longitude": longitude, "latitude": latitude})
    return counties


def _generate_series_values(rng: random.Random) -> dict[int, float]:
    """Generate a constant, linear or noisy time series, possibly with missing years."""
    level = rng.randint(40, 900)
    slope = rng.choice([-3, -1, 2])
    curvature = rng.choice([-0.02, 0, 0.02])
    shape = rng.choice(["constant", "straight"] + ["noisy"] * 6)
    values = {}
    for year in rng.sample(
        range(2010, 2021), rng.choice([1, 2, 3, 4, 5, 8] + [11] * 8)
    ):
        year_offset = year - 2015
        noisy_value = level * math.exp(
            slope * year_offset / 40
            + curvature * year_offset * year_offset
            + rng.gauss(0, 0.03)
        )
        outlier_factor = 10 if rng.random() < 0.004 else 1
        values[year] = {
            "constant": level,
            "straight": level + slope * year_offset,
            "noisy": noisy_value * outlier_factor,
        }[shape]
    return values


def _rates(rng: random.Random, counties: list[dict]) -> list[dict]:
    rows = [
        county
        | {
            "topic": topic,
            "stratification1": stratum,
            "stratificationcategory1": STRATA[stratum],
        }
        | {
            "year": rng.choice(YEAR_FORMATS).format(year),
            "data_value": rng.choice(VALUE_FORMATS).format(value),
        }
        | {"confidence_limit_low": rng.choice([value * 0.9, math.nan, math.inf, None])}
        | {
            "data_value_footnote": rng.choice(
                [None] * 8 + ['Said "maybe", twice', "\tNAN", "12"]
            )
        }
        for county in counties
        for topic in rng.sample(TOPICS, 2)
        for stratum in ["Overall", *rng.sample(list(STRATA)[1:], 2)]
        for year, value in _generate_series_values(rng).items()
    ]
    corruptions = [{"year": year} for year in INVALID_YEARS] + [
        {"data_value": value} for value in INVALID_VALUES + EDGE_CASE_VALUES
    ]
    corruptions += [
        {key: None}
        for key in ("locationid", "topic", "stratification1", "stratificationcategory1")
    ]
    for corruption in corruptions * 3:
        rows[rng.randrange(len(rows))] |= corruption
        rows.append(
            rng.choice(rows) | rng.choice([{}, corruption, {"data_value": "77.7"}])
        )
    hot_key = counties[12] | {
        "topic": "Stroke",
        "stratification1": "Overall",
        "stratificationcategory1": "Overall",
    }
    rows += [
        hot_key
        | {
            "year": rng.choice(["2015"] * 5 + ["2011", "2019"]),
            "data_value": rng.choice(["250", "251.5"]),
        }
        for _ in range(len(rows) // 2)
    ]
    sparse_state_years = {
        "X1": [2015] * 3,
        "X2": [2015, 2016],
        "X3": [2010, 2010, 2020],
        "X4": [2018, 2019, 2020],
    }
    for code, years in sparse_state_years.items():
        rows += [
            {"locationabbr": code, "year": str(year), "data_value": "5000"}
            for year in years
        ]
    rng.shuffle(rows)
    return [*rows, {}, {"locationabbr": "X5", "year": "2015", "data_value": "~"}]


def _format_csv_line(fields: list, quoting: int) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
    return buffer.getvalue()


def _generate_csv_files(rng: random.Random, rates: list[dict]) -> dict[int, list[str]]:
    single_line_rows = [
        row for row in rates if row.get("locationabbr") not in STATES_WITH_LINE_BREAKS
    ]
    file_specs = [
        (
            ["Year", "LocationAbbr", "Data_Value", "Stratification1"],
            csv.QUOTE_MINIMAL,
            900,
        ),
        (
            [
                "locationabbr",
                "LOCATIONID",
                "Data_Value_Footnote",
                "topic",
                "data_value",
                "YEAR",
            ],
            csv.QUOTE_MINIMAL,
            300,
        ),
        (
            [
                "Topic",
                "Data_Value",
                "Year",
                "Stratification1",
                "LocationAbbr",
                "Longitude",
            ],
            csv.QUOTE_ALL,
            300,
        ),
        (["Year", "LocationAbbr", "Confidence_Limit_Low"], csv.QUOTE_MINIMAL, 20),
        (["Year", "Data_Value"], csv.QUOTE_MINIMAL, 0),
    ]
    files = {}
    for file_id, (header, quoting, num_rows) in enumerate(file_specs, start=-1):
        records = [
            [row.get(name.lower()) for name in header]
            for row in rng.sample(single_line_rows, num_rows)
        ]
        ragged_records = [
            rng.choice([fields] * 20 + [fields[:-1], fields[:2], [*fields, "x,y", ""]])
            for fields in records
        ]
        files[file_id] = [
            _format_csv_line(fields, quoting) for fields in [header, *ragged_records]
        ]
    files[-1][40:40] = ["", "   ", ",,,", files[-1][0]]
    files[-1].append("End of extract")
    files[10], files[2**40] = files[0], files[0]
    files[11] = [files[0][0], *reversed(files[0][1:])]
    files[12] = [
        "Year,LocationID,Data_Value,Latitude,Longitude,Topic,LocationDesc",
        "2012,2147483648,1,NaN, 7,,+5",
        "+2023,-9223372036854775808,9223372036854775808,-Infinity,8,,-2147483648",
    ]
    files[13] = [
        "Year,Data_Value,LocationID",
        "2012,1,9223372036854775808",
        "2012,2, +7 ",
        "2012,3,7.0",
    ]
    files[14] = [
        'Place,Value,column_name,"a.b `c`, d",file_id,field0,,Year,Data_Value,LocationAbbr',
        '#1,2,3,4,5,6,7,2014,8,"a ""b"", c"',
        '\0,\\,"\\",,,,,2014,9,\\N',
        '"","""",""",",,,,,"2015"," 10 ","  "',
    ]
    return files


def _generate_revisions(rng: random.Random, rates: list[dict]) -> list[dict]:
    start_time = datetime(2021, 1, 1)
    timestamps = [
        start_time + timedelta(days=rng.randrange(730), hours=rng.randrange(24))
        for _ in range(60)
    ]
    timestamps += [datetime(2021, 4, 1), datetime(2021, 3, 14, 2, 30)]
    timestamps += [datetime(2022, 1, 2, 23, 59, 59), datetime(2022, 1, 3)]
    week = timedelta(hours=168)
    delays = [
        timedelta(0),
        timedelta(hours=5),
        timedelta(days=-200),
        week,
        week + timedelta(microseconds=1),
        25 * week,
    ]
    records = rng.sample(rates, 400)
    messages = []
    for revision_id in rng.sample(range(-100, 5000), 1200):
        record = rng.choice(records)
        published = rng.choice(timestamps)
        fields = {
            key: record.get(key)
            for key in (
                "year",
                "locationabbr",
                "stratification1",
                "topic",
                "locationid",
            )
        }
        fields |= rng.choice(
            [{}] * 10
            + [
                {"locationid": 999},
                {"year": "2013"},
                {"year": rng.choice(INVALID_YEARS)},
            ]
        )
        fields["change_type"] = rng.choice(
            ["set"] * 12 + ["withdraw"] * 4 + ["SET", "note", None]
        )
        new_value = f"{rng.uniform(20, 900):.1f}"
        value = rng.choice(
            [new_value] * 5 + [record.get("data_value"), rng.choice(INVALID_VALUES)]
        )
        messages.append(
            message(
                revision_id,
                published,
                value,
                received_at=published + rng.choice(delays),
                **fields,
            )
        )
    return messages + rng.choices(messages, k=100) + messages[:1] * 500

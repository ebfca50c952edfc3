"""DuckDB SQL equivalents of the queries in ``quality``."""

from ratecast.plans.inputs_sql import (
    OBSERVATION_KEYS,
    INTEGER_PATTERN,
    clean,
    matches_pattern,
    parse_number,
    all_not_null,
    trim_whitespace,
    parse_year,
)

CLEAN_RATES = f"WITH {clean()} SELECT * FROM clean"

REJECTED_RATES = f"""
SELECT locationabbr,
       CASE WHEN coalesce({trim_whitespace("year")}, '') = '' THEN 'year_missing'
            WHEN NOT {matches_pattern("year", INTEGER_PATTERN)} THEN 'year_unreadable'
            WHEN {parse_year("year")} IS NULL THEN 'year_out_of_range'
            WHEN coalesce({trim_whitespace("data_value")}, '') = '' THEN 'value_missing'
            WHEN {parse_number("data_value")} IS NULL THEN 'value_unreadable' END AS reason,
       count(*) AS row_count
FROM mortality_rates GROUP BY locationabbr, reason HAVING reason IS NOT NULL"""

REPEATED_OBSERVATIONS = f"""
WITH {clean()}
SELECT {OBSERVATION_KEYS}, count(*) AS row_count, count(DISTINCT data_value) AS distinct_values,
       min(data_value) AS min_value, max(data_value) AS max_value
FROM clean WHERE {all_not_null(OBSERVATION_KEYS)} GROUP BY ALL HAVING count(*) >= 2"""

COUNTY_REPORTING_COVERAGE = f"""
WITH {clean()},
grid AS (SELECT locationabbr, unnest(range(2010, 2021))::INT AS year FROM state_codes),
registered AS (SELECT locationabbr, count(*) AS n FROM counties GROUP BY ALL),
reporting AS (
    SELECT counties.locationabbr, year, count(DISTINCT locationid) AS n
    FROM clean JOIN counties USING (locationid) GROUP BY ALL),
unmatched AS (
    SELECT locationabbr, year, count(DISTINCT locationid) AS n
    FROM clean ANTI JOIN counties USING (locationid, locationabbr) GROUP BY ALL)
SELECT locationabbr, year, coalesce(registered.n, 0) AS registered, coalesce(reporting.n, 0) AS reporting,
       coalesce(unmatched.n, 0) AS unmatched
FROM grid
LEFT JOIN registered USING (locationabbr)
LEFT JOIN reporting USING (locationabbr, year)
LEFT JOIN unmatched USING (locationabbr, year)"""

STATE_FORECAST_ELIGIBILITY = f"""
WITH {clean()},
codes AS (SELECT locationabbr FROM state_codes UNION SELECT locationabbr FROM mortality_rates),
counted AS (
    SELECT codes.locationabbr, count(year) AS row_count, count(DISTINCT year)::INT AS year_count
    FROM codes LEFT JOIN clean ON codes.locationabbr IS NOT DISTINCT FROM clean.locationabbr GROUP BY ALL)
SELECT locationabbr, state_name IS NOT NULL AS known, row_count, year_count,
       CASE WHEN locationabbr IS NULL THEN 'no_state' WHEN row_count < 3 THEN 'too_few_rows'
            WHEN year_count < 2 THEN 'too_few_years' ELSE 'eligible' END AS status
FROM counted LEFT JOIN state_codes USING (locationabbr)"""


def _normalize_label_sql(expr: str) -> str:
    stripped_expr = (
        f"regexp_replace(replace({expr}, chr(8211), '-'), '[ \\t-\\r\\xA0]', '', 'g')"
    )
    return f"translate({stripped_expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def _canonical_labels_sql(column: str) -> str:
    window_spec = (
        f"PARTITION BY {_normalize_label_sql(column)} ORDER BY count(*) DESC, {column}"
    )
    return f"(SELECT {column}, first({column}) OVER ({window_spec}) AS right_{column} FROM used GROUP BY {column})"


RATE_REPAIR_JOB = f"""
WITH {clean()}, used AS (FROM clean WHERE {all_not_null(OBSERVATION_KEYS)}),
codes AS (SELECT {_normalize_label_sql("locationabbr")} AS gist, min(locationabbr) AS code FROM state_codes GROUP BY ALL),
states AS (
    SELECT locationid, code FROM used JOIN codes ON {_normalize_label_sql("locationabbr")} = gist GROUP BY locationid, code
    QUALIFY row_number() OVER (PARTITION BY locationid ORDER BY count(*) DESC, code) = 1)
SELECT locationid, right_topic AS topic, right_stratification1 AS stratification1, year, code AS locationabbr,
       avg(DISTINCT data_value) AS rate, count(*) AS row_count
FROM used JOIN {_canonical_labels_sql("topic")} USING (topic) JOIN {_canonical_labels_sql("stratification1")} USING (stratification1)
LEFT JOIN states USING (locationid) GROUP BY ALL"""

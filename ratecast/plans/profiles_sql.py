"""DuckDB SQL equivalents of the exact (non-approximate) queries in ``profiles``."""

from ratecast.plans.inputs_sql import (
    DECIMAL_PATTERN,
    matches_pattern,
    parse_number,
    parse_year,
)
from ratecast.sources.tables import SCHEMAS

_IS_STRING_COLUMN = {
    name: data_type == "string"
    for name, data_type in map(str.split, SCHEMAS["mortality_rates"].split(","))
}


def _column_statistics_sql(name: str) -> str:
    numeric_expr = (
        parse_number(name)
        if _IS_STRING_COLUMN[name]
        else f"CASE WHEN isfinite({name}::DOUBLE) THEN {name}::DOUBLE END"
    )
    return f"""
    SELECT '{name}' AS column_name, count(raw) AS filled, count(number) AS number_count, avg(number) AS mean,
           stddev_samp(number) AS stddev, min(number) AS min_number, max(number) AS max_number,
           min(words) AS min_text, max(words) AS max_text
    FROM (SELECT {name} AS raw, {numeric_expr} AS number, {name if _IS_STRING_COLUMN[name] else "NULL::VARCHAR"} AS words
          FROM mortality_rates)"""


def _missing_counts_sql(name: str) -> str:
    is_nan = (
        matches_pattern(f"lower({name})", "nan")
        if _IS_STRING_COLUMN[name]
        else f"isnan({name}::DOUBLE)"
    )
    is_castable = f"{parse_year('year')} IS NOT NULL AND {matches_pattern('data_value', f'(?i){DECIMAL_PATTERN}|nan|[+-]?inf|[+-]?infinity')}"
    return f"""
    SELECT '{name}' AS column_name, count(*) AS raw_missing, count(*) FILTER ({is_castable}) AS kept_missing
    FROM mortality_rates WHERE {name} IS NULL OR {is_nan}"""


SUMMARY_STATISTICS = " UNION ALL ".join(map(_column_statistics_sql, _IS_STRING_COLUMN))

MISSING_VALUE_COUNTS = " UNION ALL ".join(map(_missing_counts_sql, _IS_STRING_COLUMN))

PREVIEW_ROWS = f"""
WITH staged AS (
    SELECT 'raw' AS stage, * FROM mortality_rates
    UNION ALL
    SELECT 'clean', * FROM mortality_rates
    WHERE {parse_year("year")} IS NOT NULL AND {parse_number("data_value")} IS NOT NULL)
SELECT stage,
       row_number() OVER (
           PARTITION BY stage ORDER BY locationid, year, locationabbr, stratification1, data_value)::INT AS place,
       locationid, year, locationabbr, stratification1, data_value
FROM staged QUALIFY place <= 5"""

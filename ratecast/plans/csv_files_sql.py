"""DuckDB reference queries for ``csv_files``."""

from ratecast.plans.inputs_sql import (
    CSV_RECORDS_CTE,
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    clean,
    matches_pattern,
    parse_integer,
    parse_number,
    trim_whitespace,
)

CSV_SCHEMA_INFERENCE = f"""
WITH {CSV_RECORDS_CTE},
named AS (SELECT file_id, generate_subscripts(written, 1)::INT AS ordinal, unnest(written) AS column_name FROM headers),
cells AS (
    SELECT named.*, nullif(fields[ordinal], '') AS cell, regexp_full_match(cell, '{INTEGER_PATTERN}') AS whole
    FROM named LEFT JOIN records USING (file_id))
SELECT file_id, ordinal, column_name,
       CASE WHEN bool_and(whole AND try_cast(cell AS INT) IS NOT NULL) FILTER (cell IS NOT NULL) THEN 'int'
            WHEN bool_and(whole AND try_cast(cell AS BIGINT) IS NOT NULL) FILTER (cell IS NOT NULL) THEN 'bigint'
            WHEN bool_and(regexp_full_match(cell, ' *({DECIMAL_PATTERN}|NaN|-?Infinity) *')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(cell) AS filled
FROM cells GROUP BY file_id, ordinal, column_name"""

CSV_FILE_VALIDATION = f"""
WITH {CSV_RECORDS_CTE}, {clean("records")}
SELECT file_id,
       coalesce(array_to_string(list_filter(['year', 'locationabbr', 'data_value', 'stratification1'],
                                            lambda name: NOT list_contains(headers.names, name)), ','), '')
           AS missing_columns,
       count(*) FILTER (line_text = '') AS empty_lines, count(*) FILTER (line_text != '') AS records,
       count(*) FILTER (line_text != '' AND len(fields) < len(headers.names)) AS short_records,
       count(*) FILTER (line_text != '' AND len(fields) > len(headers.names)) AS long_records,
       coalesce(max(clean_rows), 0) AS clean_rows
FROM headers
LEFT JOIN records USING (file_id)
LEFT JOIN (SELECT file_id, count(*) AS clean_rows FROM clean GROUP BY ALL) USING (file_id)
GROUP BY file_id, headers.names"""

CSV_LOAD_AND_CLEAN = f"""
WITH {CSV_RECORDS_CTE}, {clean("records")}
SELECT file_id, year, locationabbr, data_value, stratification1, topic, {parse_integer("locationid")} AS locationid
FROM clean"""


def _field_sql(name: str) -> str:
    return f"nullif(fields[list_position(names, '{name}')], '')"


def _double_field_sql(name: str) -> str:
    field_expr = _field_sql(name)
    non_finite_expr = f"CASE WHEN {matches_pattern(field_expr, 'NaN|-?Infinity')} THEN try_cast({trim_whitespace(field_expr)} AS DOUBLE) END"
    return f"coalesce({parse_number(field_expr)}, {non_finite_expr}) AS {name}"


CSV_LOAD_ALL_COLUMNS = f"""
WITH {CSV_RECORDS_CTE}, {clean("records")}
SELECT file_id, year, locationabbr, data_value, stratification1,
       {_field_sql("stratificationcategory1")} AS stratificationcategory1, topic, {parse_integer("locationid")} AS locationid,
       {", ".join(f"{_field_sql(name)} AS {name}" for name in ("locationdesc", "data_value_unit", "data_value_footnote"))},
       {", ".join(map(_double_field_sql, ("confidence_limit_low", "confidence_limit_high", "longitude", "latitude")))}
FROM clean"""

INCREMENTAL_FILE_LOAD = f"""
WITH {CSV_RECORDS_CTE}, {clean("records")},
contents AS (SELECT file_id, list(line_text ORDER BY line_no) AS content FROM rate_csv_lines GROUP BY ALL)
SELECT locationabbr, year, count(DISTINCT file_id) AS file_count, count(*) AS row_count, avg(data_value) AS rate
FROM clean WHERE file_id IN (SELECT min(file_id) FROM contents GROUP BY content) GROUP BY ALL"""

"""Common table expressions that the DuckDB statements share.

They take another road than the library on purpose: casts before filters, joins instead of arrays,
and orthogonal polynomials with explicit residuals instead of normal equations.
"""

SERIES_KEYS = "locationid, topic, stratification1"
OBSERVATION_KEYS = f"{SERIES_KEYS}, year"
INTEGER_PATTERN = "[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def trim_whitespace(text: str) -> str:
    """The text without ASCII white space around it."""
    return f"trim({text}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


def matches_pattern(text: str, pattern: str) -> str:
    """Whether the trimmed text fits the pattern."""
    return f"regexp_full_match({trim_whitespace(text)}, '{pattern}')"


def parse_integer(text: str) -> str:
    """The 64-bit integer that the text states, else null."""
    return f"CASE WHEN {matches_pattern(text, INTEGER_PATTERN)} THEN try_cast({trim_whitespace(text)} AS BIGINT) END"


def parse_year(text: str) -> str:
    """The year from 2010 to 2020 that the text states, else null."""
    return f"CASE WHEN {parse_integer(text)} BETWEEN 2010 AND 2020 THEN try_cast({trim_whitespace(text)} AS INT) END"


def parse_number(text: str) -> str:
    """The finite decimal number that the text states, else null."""
    number = f"try_cast({trim_whitespace(text)} AS DOUBLE)"
    return f"CASE WHEN {matches_pattern(text, DECIMAL_PATTERN)} AND isfinite({number}) THEN {number} END"


def all_not_null(keys: str) -> str:
    """Whether none of the comma-separated keys is null."""
    return " AND ".join(f"{key} IS NOT NULL" for key in keys.split(", "))


def clean(source: str = "mortality_rates", name: str = "clean") -> str:
    """The usable rows of ``source``, with year and value as numbers."""
    return f"""{name} AS (
    SELECT * FROM (
        SELECT * REPLACE ({parse_year("year")} AS year, {parse_number("data_value")} AS data_value) FROM {source})
    WHERE year IS NOT NULL AND data_value IS NOT NULL)"""


def points(
    keys: str, condition: str | None = None, name: str = "points", source: str = "clean"
) -> str:
    """Yearly means per group, with the group's rows and points in all. By default no key may be null."""
    return f"""{name} AS (
    SELECT {keys}, year, avg(data_value) AS rate, count(*) AS row_count,
           sum(count(*)) OVER (PARTITION BY {keys})::BIGINT AS group_rows,
           count(*) OVER (PARTITION BY {keys})::INT AS group_points
    FROM {source} WHERE {condition or all_not_null(keys)} GROUP BY {keys}, year)"""


def build_fit_query(rows: str, keys: str, degree: int) -> str:
    """A query that gives all ``rows`` the ``pred`` and ``rmse`` of a fit to those that ``trains`` marks."""

    def projections(target: str, count: int) -> str:
        inner = "sum(CASE WHEN trains THEN {} END) OVER (PARTITION BY " + keys + ")"
        return " + ".join(
            f"p{k} * {inner.format(f'{target} * p{k}')} / {inner.format(f'p{k} * p{k}')}"
            for k in range(count)
        )

    query = f"""SELECT *, 1::DOUBLE AS p0, count(*) FILTER (trains) OVER (PARTITION BY {keys}) AS trained_on
        FROM ({rows}) QUALIFY trained_on > {degree}"""
    for k in range(1, degree + 1):
        raised = f"(year - 2015) * p{k - 1}"
        query = (
            f"SELECT *, {raised} - ({projections(raised, k)}) AS p{k} FROM ({query})"
        )
    return f"""
    SELECT * EXCLUDE ({", ".join(f"p{k}" for k in range(degree + 1))}), {degree} AS degree,
           sqrt(avg((rate - pred) ^ 2) FILTER (trains) OVER (PARTITION BY {keys})) AS rmse,
           pred - 1.96 * rmse AS lower, pred + 1.96 * rmse AS upper
    FROM (SELECT *, {projections("rate", degree + 1)} AS pred FROM ({query}))"""


def forecast(
    source: str, keys: str, degree: int, first: int = 2021, last: int = 2030
) -> str:
    """A query for the years ``first`` to ``last`` of each group's fit to its points in ``source``."""
    rows = f"""SELECT *, true AS trains FROM {source}
        UNION ALL BY NAME
        SELECT *, unnest(range({first}, {last + 1}))::INT AS year, false AS trains
        FROM (SELECT DISTINCT {keys}, group_rows, group_points FROM {source})"""
    return f"SELECT * FROM ({build_fit_query(rows, keys, degree)}) WHERE NOT trains"


def zero_if_negligible(number: str) -> str:
    """The number, or 0 if it is below 0.0001."""
    return f"CASE WHEN {number} < 0.0001 THEN 0 ELSE {number} END"


NATIONAL_POINTS_CTE = points(
    "nation", name="national", source="(SELECT *, 1 AS nation FROM clean)"
)

CSV_RECORDS_CTE = f"""split AS (
    SELECT *, list_transform(
        regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda field: CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END) AS fields
    FROM rate_csv_lines),
headers AS (
    SELECT file_id, fields AS written, list_transform(fields, lambda field: lower(field)) AS names
    FROM split WHERE line_no = 1),
records AS (
    SELECT file_id, line_text, fields, names, {", ".join(
        f"nullif(fields[list_position(names, '{name}')], '') AS {name}"
        for name in ("year", "locationabbr", "data_value", "stratification1", "topic", "locationid"))}
    FROM split JOIN headers USING (file_id) WHERE line_no > 1)"""

VALID_REVISIONS_CTE = f"""usable AS (
    SELECT * FROM (
        SELECT {SERIES_KEYS}, {parse_year("year")} AS year, revision_id, published_at, received_at, change_type,
               CASE WHEN change_type = 'set' THEN {parse_number("data_value")} END AS rate
        FROM rate_revisions)
    WHERE {all_not_null(OBSERVATION_KEYS)} AND (change_type = 'withdraw' OR rate IS NOT NULL)),
winners AS (
    SELECT * FROM usable
    QUALIFY row_number() OVER (PARTITION BY {OBSERVATION_KEYS} ORDER BY published_at DESC, revision_id DESC) = 1)"""

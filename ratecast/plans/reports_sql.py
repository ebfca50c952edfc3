"""DuckDB SQL equivalents of the queries in ``reports``, excluding the random forest."""

from ratecast.plans.inputs_sql import (
    CSV_RECORDS_CTE,
    NATIONAL_POINTS_CTE,
    clean,
    forecast,
    points,
)


def _forecast_outputs_sql(start_year: int, end_year: int) -> str:
    return f"""{NATIONAL_POINTS_CTE}, {points("locationabbr")}
SELECT NULL::VARCHAR AS locationabbr, year, rate AS death_rate FROM national
UNION ALL BY NAME
SELECT year, line.pred AS linear_pred, line.lower AS linear_lower, line.upper AS linear_upper,
       parabola.pred AS poly2_pred
FROM ({forecast("national", "nation", 1, start_year, end_year)}) line
LEFT JOIN ({forecast("national", "nation", 2, start_year, end_year)}) parabola USING (year)
UNION ALL BY NAME
SELECT locationabbr, year, pred AS linear_pred
FROM ({forecast("points", "locationabbr", 1, first=2030)}) WHERE group_rows >= 3"""


FORECAST_JOB_WITHOUT_FOREST = (
    f"WITH {CSV_RECORDS_CTE}, {clean('records')}, {_forecast_outputs_sql(2021, 2030)}"
)

FORECAST_JOB_RERUN_WITHOUT_FOREST = (
    f"WITH {clean()}, {_forecast_outputs_sql(2025, 2035)}"
)

EXPLORATION_JOB = f"""
WITH {CSV_RECORDS_CTE}, {clean("records")},
means AS (
    SELECT 'top_state' AS section, locationabbr AS label, avg(data_value) AS amount FROM clean GROUP BY locationabbr
    UNION ALL SELECT 'stratum', stratification1, avg(data_value) FROM clean GROUP BY stratification1)
SELECT section, row_number() OVER (PARTITION BY section ORDER BY round(amount, 6) DESC, label)::INT AS place,
       label, amount
FROM means QUALIFY section = 'stratum' OR place <= 10
UNION ALL SELECT 'year', row_number() OVER (ORDER BY year)::INT, year::VARCHAR, avg(data_value) FROM clean GROUP BY year
UNION ALL SELECT 'missing', 1, 'year', count(*) - count(year) FROM clean
UNION ALL SELECT 'missing', 2, 'locationabbr', count(*) - count(locationabbr) FROM clean
UNION ALL SELECT 'missing', 3, 'data_value', count(*) - count(data_value) FROM clean
UNION ALL SELECT 'missing', 4, 'stratification1', count(*) - count(stratification1) FROM clean"""

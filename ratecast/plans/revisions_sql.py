"""DuckDB SQL equivalents of the queries in ``revisions``."""

from ratecast.plans.inputs_sql import (
    OBSERVATION_KEYS,
    SERIES_KEYS,
    VALID_REVISIONS_CTE,
    clean,
    points,
)

_MERGED_CTES = f"""
WITH {clean()}, {points(SERIES_KEYS)}, {VALID_REVISIONS_CTE},
merged AS (
    SELECT {OBSERVATION_KEYS}, points.rate AS old_rate, revision_id,
           CASE WHEN revision_id IS NULL THEN points.rate ELSE winners.rate END AS new_rate
    FROM points FULL JOIN winners USING ({OBSERVATION_KEYS}))"""

MERGE_REVISIONS = f"{_MERGED_CTES} SELECT {OBSERVATION_KEYS}, new_rate AS rate, revision_id FROM merged WHERE new_rate IS NOT NULL"

REFRESH_SERIES_FORECASTS = f"""{_MERGED_CTES}
SELECT {SERIES_KEYS}, count(old_rate)::INT AS old_years, count(new_rate)::INT AS new_years,
       CASE WHEN old_years >= 2 THEN regr_intercept(old_rate, year) + 2030 * regr_slope(old_rate, year) END AS old_pred,
       CASE WHEN new_years >= 2 THEN regr_intercept(new_rate, year) + 2030 * regr_slope(new_rate, year) END AS new_pred
FROM merged GROUP BY {SERIES_KEYS} HAVING count(revision_id) > 0"""

NATIONAL_RATES_AS_OF = f"""
WITH {clean()}, {points(SERIES_KEYS)}, {VALID_REVISIONS_CTE},
versions AS (
    SELECT *, unnest(generate_series(DATE '2021-01-01', DATE '2023-04-01', INTERVAL 3 MONTH))::DATE AS as_of
    FROM (FROM points UNION ALL BY NAME FROM usable)),
known AS (
    FROM versions WHERE revision_id IS NULL OR received_at < as_of
    QUALIFY row_number() OVER (
        PARTITION BY as_of, {OBSERVATION_KEYS} ORDER BY published_at DESC NULLS LAST, revision_id DESC) = 1)
SELECT as_of, year, count(*) AS figure_count, avg(rate) AS death_rate FROM known WHERE rate IS NOT NULL GROUP BY ALL"""

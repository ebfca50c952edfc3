"""DuckDB SQL for the expected output of the ``streams`` jobs after all input has been processed."""

from ratecast.plans.inputs_sql import (
    CSV_RECORDS_CTE,
    OBSERVATION_KEYS,
    NATIONAL_POINTS_CTE,
    SERIES_KEYS,
    VALID_REVISIONS_CTE,
    clean,
    forecast,
    points,
)

STREAM_CSV_INGEST = f"""
WITH {CSV_RECORDS_CTE}, {clean("records")}
SELECT file_id, year, count(*) AS row_count, avg(data_value) AS mean_rate FROM clean GROUP BY ALL"""

STREAM_NATIONAL_TREND = f"""
WITH {clean()}, {NATIONAL_POINTS_CTE}
SELECT year, row_count, rate AS death_rate FROM national
UNION ALL BY NAME
SELECT year, 0 AS row_count, pred, lower, upper FROM ({forecast("national", "nation", 1)})"""

STREAM_STATE_FORECAST = f"""
WITH {clean()}, {points("locationabbr")},
states AS (
    SELECT locationabbr, count(*) AS row_count, count(DISTINCT year)::INT AS year_count, avg(data_value) AS avg_rate
    FROM clean WHERE locationabbr IS NOT NULL GROUP BY ALL)
SELECT states.*, CASE WHEN group_rows >= 3 THEN pred END AS predicted_rate
FROM states LEFT JOIN ({forecast("points", "locationabbr", 1, first=2030)}) USING (locationabbr)"""

STREAM_LATEST_REVISIONS = f"""
WITH {VALID_REVISIONS_CTE}
SELECT {OBSERVATION_KEYS}, revision_id, change_type = 'withdraw' AS withdrawn, rate, revision_count
FROM winners
JOIN (SELECT {OBSERVATION_KEYS}, count(DISTINCT revision_id) AS revision_count FROM usable GROUP BY ALL) USING ({OBSERVATION_KEYS})"""

STREAM_REVISION_ACTIVITY = """
SELECT date_trunc('week', published_at)::DATE AS week_start, locationabbr, count(*) AS messages,
       count(*) FILTER (change_type = 'withdraw') AS withdrawals,
       count(*) FILTER (epoch_us(received_at) - epoch_us(published_at) > 168 * 3600e6) AS late_messages
FROM (SELECT DISTINCT * FROM rate_revisions) GROUP BY week_start, locationabbr"""

STREAM_BAND_ALERTS = f"""
WITH {clean()}, {points(SERIES_KEYS)}, {clean("rate_revisions", "messages")}
SELECT DISTINCT revision_id, {OBSERVATION_KEYS}, data_value, lower, upper
FROM messages JOIN ({forecast("points", SERIES_KEYS, 1, 2010, 2020)}) USING ({OBSERVATION_KEYS})
WHERE change_type = 'set' AND group_points >= 3 AND (lower - data_value > 0.0001 OR data_value - upper > 0.0001)"""

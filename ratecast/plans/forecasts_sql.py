"""DuckDB SQL equivalents of the queries in ``forecasts``."""

from ratecast.plans.inputs_sql import (
    NATIONAL_POINTS_CTE,
    SERIES_KEYS,
    clean,
    forecast,
    points,
    all_not_null,
    zero_if_negligible,
)

_STATE_CTES = f"WITH {clean()}, {points('locationabbr')}"
_OVERALL_FILTER = f"stratification1 = 'Overall' AND {all_not_null('locationid, topic')}"
_COUNTY_CTES = f"WITH {clean()}, {points('locationid, topic', _OVERALL_FILTER)}"

STATE_FORECAST_2030 = f"""{_STATE_CTES}
SELECT locationabbr, year, pred AS predicted_rate
FROM ({forecast("points", "locationabbr", 1, first=2030)}) WHERE group_rows >= 3"""

SERIES_FORECAST_2030 = f"""
WITH {clean()}, {points(SERIES_KEYS)}
SELECT {SERIES_KEYS}, group_rows AS row_count, group_points AS year_count, pred AS predicted_rate
FROM ({forecast("points", SERIES_KEYS, 1, first=2030)}) WHERE group_rows >= 3"""

STATE_TREND_METRICS = f"""{_STATE_CTES},
lines AS (
    SELECT locationabbr, count(*)::INT AS year_count, regr_slope(rate, year) AS slope,
           regr_intercept(rate, year) AS intercept, var_pop(rate) AS spread
    FROM points WHERE group_rows >= 3 AND group_points >= 2 GROUP BY ALL),
errors AS (
    SELECT locationabbr, avg((rate - intercept - slope * year) ^ 2) AS mse
    FROM points JOIN lines USING (locationabbr) GROUP BY ALL)
SELECT locationabbr, year_count, slope, intercept, {zero_if_negligible("sqrt(mse)")} AS rmse,
       CASE WHEN spread >= 1e-8 THEN 1 - mse / spread END AS r2
FROM lines JOIN errors USING (locationabbr)"""

STATE_HORIZON_FORECASTS = f"""{_STATE_CTES}
SELECT locationabbr, ['linear', 'poly2'][degree] AS model, year, pred, lower, upper
FROM ({forecast("points", "locationabbr", 1)} UNION ALL {forecast("points", "locationabbr", 2)})
WHERE group_rows >= 3"""

# The 97.5% quantiles of Student's t for one to nine degrees of freedom.
_T_CRITICAL_VALUES = """[12.7062047362, 4.3026527297, 3.1824463053, 2.7764451052, 2.5705818356,
    2.4469118511, 2.3646242516, 2.3060041352, 2.2621571628]"""

STATE_PREDICTION_INTERVALS = f"""{_STATE_CTES},
spans AS (
    SELECT locationabbr, count(*) AS n, avg(year) AS middle, regr_sxx(rate, year) AS sxx FROM points GROUP BY ALL),
widths AS (
    SELECT *, {_T_CRITICAL_VALUES}[n - 2] * rmse * sqrt(n / (n - 2) * (1 + 1 / n + (year - middle) ^ 2 / sxx)) AS width
    FROM ({forecast("points", "locationabbr", 1)}) JOIN spans USING (locationabbr) WHERE n >= 3)
SELECT locationabbr, year, pred, pred - width AS lower, pred + width AS upper FROM widths"""

STRATUM_FORECASTS = f"""
WITH {clean()}, {points("topic, stratification1", "true")}
SELECT topic, stratification1, year, pred, lower, upper
FROM ({forecast("points", "topic, stratification1", 1)}) WHERE group_rows >= 3"""

COUNTY_QUADRATIC_FORECASTS = f"""{_COUNTY_CTES}
SELECT locationid, topic, year, pred, lower, upper FROM ({forecast("points", "locationid, topic", 2)})"""

STATE_RANK_SHIFT = f"""
WITH {clean()},
means AS (SELECT locationabbr, avg(data_value) AS avg_rate FROM clean GROUP BY ALL)
SELECT locationabbr, avg_rate, predicted_rate,
       rank() OVER (ORDER BY round(avg_rate, 4) DESC)::INT AS observed_place,
       rank() OVER (ORDER BY round(predicted_rate, 4) DESC)::INT AS forecast_place,
       observed_place - forecast_place AS places_risen
FROM means JOIN ({STATE_FORECAST_2030}) USING (locationabbr)"""

_ALL_FORECASTS_SQL = " UNION ALL BY NAME ".join(
    forecast(source, key, degree, 2000, 2100)
    for source, key in (("points", "locationabbr"), ("national", "nation"))
    for degree in (1, 2)
)

REQUESTED_FORECASTS = f"""{_STATE_CTES}, {NATIONAL_POINTS_CTE},
asked AS (
    SELECT *, coalesce(start_year, 2021) AS first_year, coalesce(end_year, 2030) AS last_year FROM forecast_requests)
SELECT request_id, year, pred, lower, upper
FROM asked JOIN ({_ALL_FORECASTS_SQL}) answers
  ON asked.locationabbr IS NOT DISTINCT FROM answers.locationabbr AND model = ['linear', 'poly2'][degree]
WHERE group_rows >= 3 AND first_year >= 2000 AND last_year <= 2100 AND year BETWEEN first_year AND last_year"""

BOTTOM_UP_STATE_FORECAST = f"""{_COUNTY_CTES},
weights AS (
    SELECT locationid, first(population ORDER BY year DESC, population DESC) AS weight
    FROM county_population WHERE stratification1 = 'Overall' AND population > 0 GROUP BY ALL)
SELECT locationabbr, topic, count(*) AS county_count, sum(weight)::BIGINT AS population,
       sum(pred * weight) / sum(weight) AS predicted_rate, predicted_rate * population / 100000 AS expected_deaths
FROM ({forecast("points", "locationid, topic", 1, first=2030)})
JOIN weights USING (locationid) JOIN counties USING (locationid)
WHERE group_rows >= 3 AND locationabbr IS NOT NULL GROUP BY locationabbr, topic"""

SERIES_GAP_FILL = f"""
WITH {clean()}, {points(SERIES_KEYS)},
gaps AS (
    SELECT *, unnest(range(2010, 2021))::INT AS year FROM (SELECT DISTINCT {SERIES_KEYS} FROM points)
    EXCEPT SELECT {SERIES_KEYS}, year FROM points),
ends AS (
    SELECT {SERIES_KEYS}, gaps.year,
           max(points.year) FILTER (points.year < gaps.year) AS previous_year,
           min(points.year) FILTER (points.year > gaps.year) AS next_year,
           arg_max(rate, points.year) FILTER (points.year < gaps.year) AS previous_rate,
           arg_min(rate, points.year) FILTER (points.year > gaps.year) AS next_rate
    FROM gaps JOIN points USING ({SERIES_KEYS}) GROUP BY ALL)
SELECT {SERIES_KEYS}, year, previous_year, next_year,
       (previous_rate * (next_year - year) + next_rate * (year - previous_year))
           / (next_year - previous_year) AS filled_rate
FROM ends WHERE previous_year IS NOT NULL AND next_year IS NOT NULL"""

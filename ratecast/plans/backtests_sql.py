"""DuckDB reference queries for ``backtests``. Models are refitted for every forecast origin and leave-one-out fold."""

from ratecast.plans.inputs_sql import (
    SERIES_KEYS,
    clean,
    build_fit_query,
    forecast,
    points,
    zero_if_negligible,
)

_SERIES_CTES = f"WITH {clean()}, {points(SERIES_KEYS)}"
_HOLDOUT_SPLIT_SQL = "SELECT *, year <= 2017 AS trains FROM points"

STATE_HOLDOUT_BACKTEST = f"""
WITH {clean()}, {points("locationabbr")}
SELECT locationabbr, ['linear', 'poly2'][degree] AS model, count(*)::INT AS test_points,
       {zero_if_negligible("max(rmse)")} AS train_rmse, {zero_if_negligible("sqrt(avg((rate - pred) ^ 2))")} AS test_rmse,
       {zero_if_negligible("avg(abs(rate - pred))")} AS test_mae
FROM ({build_fit_query(_HOLDOUT_SPLIT_SQL, "locationabbr", 1)} UNION ALL {build_fit_query(_HOLDOUT_SPLIT_SQL, "locationabbr", 2)})
WHERE trained_on >= 4 AND NOT trains GROUP BY locationabbr, degree"""

ROLLING_ORIGIN_BACKTEST = f"""{_SERIES_CTES},
replays AS (
    SELECT *, year <= origin_year AS trains FROM (SELECT *, unnest(range(2013, 2020))::INT AS origin_year FROM points)),
predictions AS (
    SELECT *, 'naive' AS model, arg_max(rate, year) FILTER (trains) OVER replay AS pred,
           count(*) FILTER (trains) OVER replay AS trained_on
    FROM replays WINDOW replay AS (PARTITION BY {SERIES_KEYS}, origin_year)
    UNION ALL BY NAME SELECT *, 'linear' AS model FROM ({build_fit_query("FROM replays", f"{SERIES_KEYS}, origin_year", 1)})
    UNION ALL BY NAME SELECT *, 'poly2' AS model FROM ({build_fit_query("FROM replays", f"{SERIES_KEYS}, origin_year", 2)}))
SELECT model, origin_year, year - origin_year AS years_ahead, count(*) AS forecasts,
       avg(abs(rate - pred)) AS mae, sqrt(avg((rate - pred) ^ 2)) AS rmse
FROM predictions WHERE trained_on >= 4 AND NOT trains GROUP BY model, origin_year, years_ahead"""

BAND_COVERAGE = f"""{_SERIES_CTES}
SELECT topic, year, count(*) FILTER (lower - rate > 0.0001) AS below_band,
       count(*) FILTER (lower - rate <= 0.0001 AND rate - upper <= 0.0001) AS inside_band,
       count(*) FILTER (rate - upper > 0.0001) AS above_band, inside_band / count(*) AS coverage
FROM ({build_fit_query(_HOLDOUT_SPLIT_SQL, SERIES_KEYS, 1)}) WHERE trained_on >= 3 AND NOT trains GROUP BY topic, year"""

SERIES_MODEL_SELECTION = f"""{_SERIES_CTES},
folds AS (
    SELECT *, year != left_out AS trains
    FROM (SELECT *, unnest(range(2010, 2021)) AS left_out FROM points WHERE group_points >= 5)),
scores AS (
    SELECT {SERIES_KEYS}, degree, sqrt(avg((rate - pred) ^ 2)) AS score
    FROM ({" UNION ALL ".join(build_fit_query("FROM folds", f"{SERIES_KEYS}, left_out", degree) for degree in (0, 1, 2))})
    WHERE NOT trains GROUP BY ALL),
chosen AS (
    SELECT {SERIES_KEYS}, min(degree) AS degree, arg_min(score, degree) AS score
    FROM (FROM scores QUALIFY score <= min(score) OVER (PARTITION BY {SERIES_KEYS}) + 0.0001) GROUP BY ALL)
SELECT {SERIES_KEYS}, degree, {zero_if_negligible("score")} AS cv_rmse, pred AS pred_2030
FROM chosen
JOIN ({" UNION ALL ".join(forecast("points", SERIES_KEYS, degree, first=2030) for degree in (0, 1, 2))})
USING ({SERIES_KEYS}, degree)"""

EXCESS_RATES_2020 = f"""{_SERIES_CTES}
SELECT {SERIES_KEYS}, rate AS observed, pred AS expected, rate - pred AS excess,
       rate - pred > 0.0001 + 1.96 * rmse AS above_band
FROM ({build_fit_query("SELECT *, year < 2020 AS trains FROM points", SERIES_KEYS, 1)}) WHERE trained_on >= 3 AND year = 2020"""

TREND_OUTLIERS = f"""{_SERIES_CTES}
SELECT {SERIES_KEYS}, year, rate, pred AS fitted, (rate - pred) / rmse AS score
FROM ({build_fit_query("SELECT *, true AS trains FROM points", SERIES_KEYS, 1)})
WHERE trained_on >= 3 AND abs(rate - pred) > 0.0001 + 1.96 * rmse"""

"""DuckDB reference queries for ``averages``."""

from ratecast.plans.inputs_sql import (
    NATIONAL_POINTS_CTE,
    SERIES_KEYS,
    clean,
    points,
    all_not_null,
)

STATE_AVERAGE_RATES = f"""
WITH {clean()}
SELECT locationabbr, avg(data_value) AS avg_rate, count(*) AS row_count FROM clean GROUP BY ALL"""

TOP_STATES = f"""
SELECT row_number() OVER (ORDER BY round(avg_rate, 6) DESC, locationabbr)::INT AS place, locationabbr, avg_rate
FROM ({STATE_AVERAGE_RATES}) QUALIFY place <= 10"""

STRATUM_AVERAGE_RATES = f"""
WITH {clean()}
SELECT *, row_number() OVER (ORDER BY round(avg_rate, 6) DESC, stratification1)::INT AS place
FROM (SELECT stratification1, avg(data_value) AS avg_rate FROM clean GROUP BY ALL)"""

STATE_YEARLY_RATES = f"WITH {clean()}, {points('locationabbr')} SELECT locationabbr, year, rate, row_count FROM points"

RATE_ROLLUP = f"""
WITH {clean()}
SELECT CASE WHEN grouping(locationabbr) = 0 THEN 'state' WHEN grouping(region_name) = 0 THEN 'region' ELSE 'nation' END
           || CASE WHEN grouping(year) = 0 THEN '_year' ELSE '' END AS grain,
       region_name, locationabbr, year, count(*) AS row_count, avg(data_value) AS mean_rate
FROM (SELECT * FROM clean LEFT JOIN state_codes USING (locationabbr))
GROUP BY ROLLUP (region_name, locationabbr), ROLLUP (year) HAVING count(*) > 0"""

STATE_YEARLY_CHANGE = f"""
WITH {clean()}, {points("locationabbr")}, {NATIONAL_POINTS_CTE}
SELECT own.locationabbr, own.year, own.rate,
       CASE WHEN abs(previous.rate) >= 1e-9 THEN own.rate / previous.rate END AS ratio_to_previous,
       CASE WHEN abs(national.rate) >= 1e-9 THEN own.rate / national.rate END AS ratio_to_nation,
       rank() OVER (PARTITION BY own.year ORDER BY round(own.rate, 6) DESC)::INT AS place
FROM points own
JOIN national ON national.year = own.year
LEFT JOIN points previous ON previous.locationabbr = own.locationabbr AND previous.year = own.year - 1"""

STRATUM_GAPS = f"""
WITH {clean()}, {points("locationabbr, topic, stratificationcategory1, stratification1")}
SELECT locationabbr, topic, stratificationcategory1, year,
       first(stratification1 ORDER BY round(rate, 6) DESC, stratification1) AS high_stratum,
       first(rate ORDER BY round(rate, 6) DESC, stratification1) AS high_rate,
       first(stratification1 ORDER BY round(rate, 6), stratification1) AS low_stratum,
       first(rate ORDER BY round(rate, 6), stratification1) AS low_rate,
       high_rate - low_rate AS gap
FROM points GROUP BY locationabbr, topic, stratificationcategory1, year HAVING count(*) >= 2"""

TOP_COUNTIES_PER_STATE = f"""
WITH {clean()},
means AS (
    SELECT locationabbr, topic, locationid, avg(data_value) AS avg_rate FROM clean
    WHERE stratification1 = 'Overall' AND {all_not_null("locationabbr, topic, locationid")} GROUP BY ALL)
SELECT locationabbr, topic,
       row_number() OVER (PARTITION BY locationabbr, topic ORDER BY round(avg_rate, 6) DESC, locationid)::INT AS place,
       locationid, locationdesc, avg_rate
FROM means LEFT JOIN (SELECT locationid, locationdesc FROM counties) USING (locationid) QUALIFY place <= 10"""

POPULATION_WEIGHTED_RATES = f"""
WITH {clean()}, {points(SERIES_KEYS)},
weights AS (SELECT locationid, year, stratification1, max(population) AS weight FROM county_population GROUP BY ALL)
SELECT topic, stratification1, year, count(*) AS county_count, sum(weight)::BIGINT AS population,
       sum(rate * weight) / sum(weight) AS weighted_rate, avg(rate) AS plain_rate
FROM points JOIN weights USING (locationid, year, stratification1) WHERE weight > 0 GROUP BY ALL"""

_WEIGHTS_CTE = """weights AS (
    SELECT locationid, year, stratification1, max(population) AS weight FROM county_population
    GROUP BY ALL HAVING weight > 0)"""

_AGE_GROUP_CTES = f"""{clean()}, by_age AS (FROM clean WHERE stratificationcategory1 = 'Age group'),
{points(f"locationabbr, {SERIES_KEYS}", source="by_age")}, {_WEIGHTS_CTE},
ages AS (
    SELECT stratification1 FROM clean GROUP BY ALL
    HAVING 2 * count(*) FILTER (stratificationcategory1 = 'Age group') > count(stratificationcategory1)),
standard AS (
    SELECT stratification1, sum(weight) AS standard FROM weights JOIN ages USING (stratification1)
    WHERE year = 2010 GROUP BY ALL),
groups AS (
    SELECT locationabbr, topic, year, stratification1, sum(weight) AS people, sum(rate * weight) AS deaths
    FROM points JOIN weights USING (locationid, year, stratification1) GROUP BY ALL)"""

AGE_STANDARDIZED_RATES = f"""
WITH {_AGE_GROUP_CTES}
SELECT locationabbr, topic, year, count(*) AS strata,
       sum(standard) / (SELECT sum(standard) FROM standard) AS covered_share,
       sum(people)::BIGINT AS population, sum(deaths) / sum(people) AS crude_rate,
       CASE WHEN count(*) = (SELECT count(*) FROM standard)
            THEN sum(deaths / people * standard) / sum(standard) END AS standardized_rate
FROM groups JOIN standard USING (stratification1) GROUP BY locationabbr, topic, year"""

RATE_CHANGE_DECOMPOSITION = f"""
WITH {_AGE_GROUP_CTES},
complete AS (
    FROM points JOIN weights USING (locationid, year, stratification1) JOIN standard USING (stratification1)
    WHERE year IN (2010, 2020)
    QUALIFY count(*) OVER (PARTITION BY locationabbr, topic, locationid) = 2 * (SELECT count(*) FROM standard)),
shares AS (
    SELECT locationabbr, topic, year, stratification1, count(*) AS counties, sum(rate * weight) / sum(weight) AS rate,
           sum(weight) / sum(sum(weight)) OVER (PARTITION BY locationabbr, topic, year) AS share
    FROM complete GROUP BY locationabbr, topic, year, stratification1)
SELECT locationabbr, topic, max(a.counties) AS county_count,
       sum(a.rate * a.share) AS first_rate, sum(b.rate * b.share) AS last_rate,
       sum((b.rate - a.rate) * (a.share + b.share) / 2) AS rate_effect,
       sum((b.share - a.share) * (a.rate + b.rate) / 2) AS mix_effect
FROM shares a JOIN shares b USING (locationabbr, topic, stratification1)
WHERE a.year = 2010 AND b.year = 2020 GROUP BY ALL"""

COUNTY_INEQUALITY = f"""
WITH {clean()}, {points(SERIES_KEYS)}, {_WEIGHTS_CTE},
compared AS (
    SELECT topic, stratification1, year, rate,
           sum(rate * weight) OVER nation / sum(weight) OVER nation AS nation_rate,
           sum(rate * weight) OVER state / sum(weight) OVER state AS state_rate,
           nullif(rate, 0) * weight / sum(rate * weight) OVER nation AS share
    FROM points JOIN weights USING (locationid, year, stratification1) JOIN counties USING (locationid)
    WHERE rate >= 0 AND locationabbr IS NOT NULL
    WINDOW nation AS (PARTITION BY topic, stratification1, year),
           state AS (PARTITION BY topic, stratification1, year, locationabbr))
SELECT topic, stratification1, year, count(*) AS county_count, max(nation_rate) AS weighted_rate,
       sum(share * ln(nullif(rate, 0) / nation_rate)) AS theil_index,
       sum(share * ln(nullif(state_rate, 0) / nation_rate)) AS between_states,
       sum(share * ln(nullif(rate, 0) / state_rate)) AS within_states
FROM compared GROUP BY ALL"""

GEOGRAPHIC_DISTRIBUTION = f"""
WITH {clean()}
SELECT CASE WHEN located THEN floor(longitude) END::INT AS cell_lon,
       CASE WHEN located THEN floor(latitude) END::INT AS cell_lat,
       count(*) AS row_count, count(DISTINCT locationid) AS county_count,
       avg(data_value) AS mean_rate, min(data_value) AS min_rate, max(data_value) AS max_rate
FROM (
    SELECT *, isfinite(longitude + latitude) AND abs(longitude) <= 180 AND abs(latitude) <= 90
              AND (longitude != 0 OR latitude != 0) AS located
    FROM clean)
GROUP BY cell_lon, cell_lat"""

HIGH_RATE_AREAS = f"""
WITH RECURSIVE {clean()},
used AS (
    SELECT topic, floor(2 * c.longitude)::INT AS cell_x, floor(2 * c.latitude)::INT AS cell_y, data_value,
           avg(data_value) OVER (PARTITION BY topic) AS overall
    FROM clean JOIN counties c USING (locationid)
    WHERE stratification1 = 'Overall' AND topic IS NOT NULL
      AND isfinite(c.longitude + c.latitude) AND abs(c.longitude) <= 180 AND abs(c.latitude) <= 90),
high AS (
    SELECT topic, cell_x, cell_y, avg(data_value) AS mean_rate FROM used
    GROUP BY ALL HAVING avg(data_value) > max(overall) + 0.0001),
reached AS (
    SELECT topic, cell_x, cell_y, cell_x AS from_x, cell_y AS from_y FROM high
    UNION
    SELECT high.topic, high.cell_x, high.cell_y, from_x, from_y
    FROM reached JOIN high ON high.topic = reached.topic
     AND abs(high.cell_x - reached.cell_x) <= 1 AND abs(high.cell_y - reached.cell_y) <= 1
     AND [from_x, from_y] < [high.cell_x, high.cell_y]),
labelled AS (SELECT topic, cell_x, cell_y, min([from_x, from_y]) AS area FROM reached GROUP BY ALL)
SELECT topic, cell_x, cell_y, mean_rate, area[1] AS area_x, area[2] AS area_y,
       count(*) OVER (PARTITION BY topic, area) AS area_cells
FROM high JOIN labelled USING (topic, cell_x, cell_y)"""

COUNTY_HOT_SPOTS = f"""
WITH {clean()},
located AS (
    SELECT topic, locationid, avg(data_value) AS rate, radians(c.longitude) AS east, radians(c.latitude) AS north
    FROM clean JOIN counties c USING (locationid)
    WHERE stratification1 = 'Overall' AND topic IS NOT NULL
      AND isfinite(c.longitude + c.latitude) AND abs(c.longitude) <= 180 AND abs(c.latitude) <= 90
    GROUP BY ALL),
members AS (
    SELECT topic, a.locationid, a.rate, b.rate AS other_rate,
           2 * 6371 * asin(least(1, sqrt(
               sin((a.north - b.north) / 2) ^ 2 + cos(a.north) * cos(b.north) * sin((a.east - b.east) / 2) ^ 2))) AS km
    FROM located a JOIN located b USING (topic)
    QUALIFY row_number() OVER (
        PARTITION BY topic, a.locationid ORDER BY a.locationid != b.locationid, round(km, 6), b.locationid) <= 9),
causes AS (SELECT topic, count(*) AS n, avg(rate) AS mean, stddev_pop(rate) AS sd FROM located GROUP BY ALL)
SELECT topic, locationid, rate, max(km) AS radius_km, avg(other_rate) AS local_rate,
       CASE WHEN n >= 10 AND sd >= 0.0001 THEN (local_rate - mean) / (sd * sqrt((n - 9) / (9 * n - 9))) END AS z_score
FROM members JOIN causes USING (topic) GROUP BY topic, locationid, rate, n, mean, sd"""

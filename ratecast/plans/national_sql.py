"""DuckDB SQL equivalents of the queries in ``national``, excluding the random forest."""

from ratecast.plans.inputs_sql import (
    NATIONAL_POINTS_CTE,
    clean,
    forecast,
    zero_if_negligible,
)

_NATIONAL_CTES = f"WITH {clean()}, {NATIONAL_POINTS_CTE}"

NATIONAL_YEARLY_RATES = (
    f"{_NATIONAL_CTES} SELECT year, rate AS death_rate FROM national"
)

NATIONAL_LINEAR_FORECAST = f"{_NATIONAL_CTES} SELECT year, pred, lower, upper FROM ({forecast('national', 'nation', 1)})"

NATIONAL_QUADRATIC_FORECAST = f"{_NATIONAL_CTES} SELECT year, pred, lower, upper FROM ({forecast('national', 'nation', 2)})"

COMPARISON_WITHOUT_FOREST = f"""
SELECT 'observed' AS curve, year, 'history' AS kind, death_rate AS rate, NULL::DOUBLE AS lower, NULL::DOUBLE AS upper
FROM ({NATIONAL_YEARLY_RATES})
UNION ALL SELECT 'linear', year, 'forecast', pred, lower, upper FROM ({NATIONAL_LINEAR_FORECAST})
UNION ALL SELECT 'poly2', year, 'forecast', pred, NULL, NULL FROM ({NATIONAL_QUADRATIC_FORECAST})"""

# Up to degree four, finite differences of the five fitted values for 2013 to 2017 give the exact 2015-centred coefficients.
_POLYNOMIAL_CTES = f"""{_NATIONAL_CTES},
curves AS (
    SELECT degree, max(rmse) AS rmse, list(pred ORDER BY year) AS v
    FROM ({" UNION ALL ".join(forecast("national", "nation", degree, 2013, 2030) for degree in (1, 2, 3, 4))})
    GROUP BY degree),
polynomials AS (
    SELECT degree, v[3] AS c0, (v[1] - 8 * v[2] + 8 * v[4] - v[5]) / 12 AS c1,
           CASE WHEN degree >= 2 THEN (-v[1] + 16 * v[2] - 30 * v[3] + 16 * v[4] - v[5]) / 24 END AS c2,
           CASE WHEN degree >= 3 THEN (-v[1] + 2 * v[2] - 2 * v[4] + v[5]) / 12 END AS c3,
           CASE WHEN degree >= 4 THEN (v[1] - 4 * v[2] + 6 * v[3] - 4 * v[4] + v[5]) / 24 END AS c4,
           rmse, v[-1] AS pred_2030
    FROM curves)"""

POLYNOMIAL_DEGREE_COMPARISON = f"{_POLYNOMIAL_CTES} SELECT * REPLACE ({zero_if_negligible('rmse')} AS rmse) FROM polynomials"

EVALUATION_WITHOUT_FOREST = f"""{_POLYNOMIAL_CTES}
SELECT line.rmse AS linear_rmse, CASE WHEN spread >= 1e-12 THEN 1 - line.rmse ^ 2 / spread END AS linear_r2,
       line.c0 - 2015 * line.c1 AS linear_intercept, line.c1 AS linear_slope, parabola.c2 AS poly2_a,
       parabola.c1 - 2 * 2015 * parabola.c2 AS poly2_b,
       parabola.c0 - 2015 * parabola.c1 + 2015 * 2015 * parabola.c2 AS poly2_c
FROM (SELECT *, (SELECT var_pop(rate) FROM national) AS spread FROM polynomials WHERE degree = 1) line
JOIN polynomials parabola ON parabola.degree = line.degree + 1"""

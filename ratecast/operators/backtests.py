"""Evaluation of trends against observed data, mainly out of sample.

All functions take the output of ``build_yearly_series``. Each series keeps its observations through
the fit, so trends never need to be joined back to them.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    percentile_approx,
    posexplode,
    sqrt,
    try_divide,
    when,
)

from ratecast.functions.columns import evaluate_once
from ratecast.functions.numbers import safe_divide, zero_below
from ratecast.operators.forecasts import above_band, below_band, explode_years
from ratecast.operators.series import explode_series
from ratecast.operators.trends import (
    fit_series,
    model_name,
    evaluate_nested_fits,
    predict,
    evaluate_trend,
)
from ratecast.settings import (
    BAND_CONFIDENCE_LEVEL,
    BAND_Z_SCORE,
    ZERO_TOLERANCE,
    OBSERVED_YEARS,
    TARGET_YEAR,
    TREND_MODELS,
    YearRange,
)

LAST_TRAINING_YEAR = 2017
BACKTEST_ORIGIN_YEARS = YearRange(2013, 2019)

_NAIVE_DEGREE = 0


def score_points(
    series: DataFrame,
    train_end_year: int,
    degrees: Sequence[int] = (1,),
    years: YearRange = OBSERVED_YEARS,
    min_points: int = 3,
) -> DataFrame:
    """Fit trends on the years through ``train_end_year`` and return every point with its ``pred`` and prediction band."""
    trends = fit_series(series, degrees, YearRange(years.first, train_end_year)).filter(
        col("point_count") >= min_points
    )
    return predict(explode_series(trends, years))


def compute_holdout_errors(
    series: DataFrame,
    keys: Sequence[str],
    train_end_year: int = LAST_TRAINING_YEAR,
    years: YearRange = OBSERVED_YEARS,
) -> DataFrame:
    """Compute training and test errors per series and model, holding out the years after ``train_end_year``."""
    scored = score_points(
        series, train_end_year, list(TREND_MODELS.values()), years, min_points=4
    )
    error = col("rate") - col("pred")
    test_error = when(col("year") > train_end_year, error)
    training_error = when(col("year") <= train_end_year, error)
    metrics = {
        "train_rmse": sqrt(avg(training_error**2)),
        "test_rmse": sqrt(avg(test_error**2)),
        "test_mae": avg(F.abs(test_error)),
    }
    return (
        scored.groupBy(*keys, model_name().alias("model"))
        .agg(
            count(test_error).cast("int").alias("test_points"),
            *(
                zero_below(value, ZERO_TOLERANCE).alias(name)
                for name, value in metrics.items()
            ),
        )
        .filter("test_points > 0")
    )


def band_coverage(
    series: DataFrame,
    report_by: Sequence[str],
    train_end_year: int = LAST_TRAINING_YEAR,
    years: YearRange = OBSERVED_YEARS,
) -> DataFrame:
    """Count the holdout points below, inside and above the prediction band of their series' linear trend."""
    is_below, is_above = below_band(), above_band()
    inside_count = count_if(~(is_below | is_above))
    return (
        score_points(series, train_end_year, years=years)
        .filter(col("year") > train_end_year)
        .groupBy(*report_by, "year")
        .agg(
            count_if(is_below).alias("below_band"),
            inside_count.alias("inside_band"),
            count_if(is_above).alias("above_band"),
            (inside_count / count("*")).alias("coverage"),
        )
    )


def compute_excess_rates(
    series: DataFrame, keys: Sequence[str], years: YearRange = OBSERVED_YEARS
) -> DataFrame:
    """Compute each series' observed minus expected rate in the last year, using a linear fit to the earlier years."""
    last_points = score_points(series, years.last - 1, years=years).filter(
        col("year") == years.last
    )
    return last_points.withColumn("above_band", above_band()).selectExpr(
        *keys,
        "rate AS observed",
        "pred AS expected",
        "rate - pred AS excess",
        "above_band",
    )


def find_outliers(
    series: DataFrame, keys: Sequence[str], years: YearRange = OBSERVED_YEARS
) -> DataFrame:
    """Return the points outside the prediction band of their series' linear trend, scored as residual / RMSE."""
    outliers = score_points(series, years.last, years=years).filter(
        below_band() | above_band()
    )
    return outliers.selectExpr(
        *keys,
        "year",
        "rate",
        "pred AS fitted",
        "try_divide(rate - pred, rmse) AS score",
    )


def backtest_forecasts(
    series: DataFrame,
    degrees: Sequence[int],
    origins: YearRange = BACKTEST_ORIGIN_YEARS,
    years: YearRange = OBSERVED_YEARS,
    min_points: int = 4,
) -> DataFrame:
    """Run a rolling-origin backtest, returning the ``error`` per series, degree, ``origin_year`` and ``years_ahead``.

    Degree 0 denotes the naive model, which carries the last observation forward.
    """
    train_length = col("origin_year") - years.first + 1
    splits = series.withColumn("origin_year", explode_years(origins)).withColumns(
        {
            "known": F.slice("rates", 1, train_length),
            "later": F.slice("rates", train_length + 1, len(years)),
        }
    )
    last_observed = coalesce(
        *(expr(f"get(known, {index})") for index in reversed(range(len(years))))
    )
    test_points = (
        fit_series(
            splits, degrees, YearRange(years.first, origins.last), column="known"
        )
        .filter(col("point_count") >= min_points)
        .withColumn(
            "c0",
            when(col("degree") == _NAIVE_DEGREE, last_observed).otherwise(col("c0")),
        )
        .select("*", posexplode("later").alias("slot", "rate"))
        .filter("rate IS NOT NULL")
        .withColumn("years_ahead", col("slot") + 1)
    )
    pred = evaluate_trend(test_points, col("origin_year") + col("years_ahead"))
    return test_points.withColumn("error", col("rate") - pred)


def compute_rolling_origin_errors(
    series: DataFrame,
    origins: YearRange = BACKTEST_ORIGIN_YEARS,
    years: YearRange = OBSERVED_YEARS,
) -> DataFrame:
    """Compute the backtest MAE and RMSE across all series by model, origin year and forecast horizon."""
    backtest = backtest_forecasts(
        series, [_NAIVE_DEGREE, *TREND_MODELS.values()], origins, years
    )
    error = col("error")
    metrics = backtest.groupBy("degree", "origin_year", "years_ahead").agg(
        count("*").alias("forecasts"),
        avg(F.abs(error)).alias("mae"),
        sqrt(avg(error * error)).alias("rmse"),
    )
    model = when(col("degree") == _NAIVE_DEGREE, "naive").otherwise(model_name())
    return metrics.select(
        model.alias("model"), "origin_year", "years_ahead", "forecasts", "mae", "rmse"
    )


def calibrate_bands(
    series: DataFrame,
    report_by: Sequence[str],
    origins: YearRange = BACKTEST_ORIGIN_YEARS,
    years: YearRange = OBSERVED_YEARS,
    level: float = BAND_CONFIDENCE_LEVEL,
) -> DataFrame:
    """Compute, per forecast horizon, the default linear band's ``coverage`` and the ``needed_z`` to reach ``level``.

    ``needed_z`` can be passed to ``forecast`` in place of 1.96. Its rank error is at most 0.001, and it is
    infinite when too many trends have zero training RMSE but a non-zero forecast error.
    """
    abs_error = F.abs("error") - ZERO_TOLERANCE
    z = when(abs_error <= 0, 0.0).otherwise(
        coalesce(safe_divide(abs_error, col("rmse")), lit(math.inf))
    )
    return (
        backtest_forecasts(series, [TREND_MODELS["linear"]], origins, years)
        .select(*report_by, "years_ahead", evaluate_once(z.alias("z")))
        .groupBy(*report_by, "years_ahead")
        .agg(
            count("*").alias("forecasts"),
            avg((col("z") <= BAND_Z_SCORE).cast("int")).alias("coverage"),
            percentile_approx("z", level).alias("needed_z"),
        )
    )


def select_degree(
    series: DataFrame,
    keys: Sequence[str],
    max_degree: int = 2,
    target_year: int = TARGET_YEAR,
    years: YearRange = OBSERVED_YEARS,
    min_points: int = 5,
) -> DataFrame:
    """Select each series' polynomial degree by leave-one-out cross-validation and forecast with it.

    Ties go to the lowest degree. No refitting is needed: a point's leave-one-out error is its
    residual divided by one minus its leverage.
    """
    trends = fit_series(series, [max_degree], years).filter(
        col("point_count") >= min_points
    )
    degrees = range(max_degree + 1)
    forecasts = {
        f"pred{degree}": fit.value
        for degree, fit in zip(degrees, evaluate_nested_fits(trends, target_year))
    }
    loo_errors = [
        try_divide(col("rate") - fit.value, 1 - fit.leverage)
        for fit in evaluate_nested_fits(trends, col("year"))
    ]
    scores = (
        explode_series(trends.withColumns(forecasts), years)
        .groupBy(*keys)
        .agg(
            *(
                sqrt(avg(loo_errors[degree] ** 2)).alias(f"score{degree}")
                for degree in degrees
            ),
            *(F.max(name).alias(name) for name in forecasts),
        )
    )
    score_threshold = (
        array_min(array(*(f"score{degree}" for degree in degrees))) + ZERO_TOLERANCE
    )
    best_degree = coalesce(
        *(when(col(f"score{degree}") <= score_threshold, degree) for degree in degrees)
    )

    def get_for_best_degree(prefix: str) -> Column:
        return get(array(*(f"{prefix}{degree}" for degree in degrees)), "degree")

    return scores.withColumn("degree", best_degree).select(
        *keys,
        "degree",
        zero_below(get_for_best_degree("score"), ZERO_TOLERANCE).alias("cv_rmse"),
        get_for_best_degree("pred").alias(f"pred_{target_year}"),
    )

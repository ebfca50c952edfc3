"""The national series and its three models: linear, quadratic and random forest."""

from functools import cached_property, reduce
from threading import Lock

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, struct

from ratecast.models.mllib import random_forest
from ratecast.operators.forecasts import (
    to_calendar_year_coefficients,
    explode_years,
    forecast,
    with_fit_errors,
)
from ratecast.operators.trends import fit_trends, r_squared
from ratecast.settings import (
    DEFAULT_FOREST_SETTINGS,
    FORECAST_HORIZON,
    NATIONAL_KEYS,
    OBSERVED_YEARS,
    ForestSettings,
    YearRange,
)
from ratecast.sources.workspace import checkpoint


def fit_regressor_curve(
    regressor: Estimator, points: DataFrame, horizon: YearRange = FORECAST_HORIZON
) -> DataFrame:
    """Fit any MLlib regressor of ``rate`` on ``year`` to one series, and predict observed and future years.

    ``points`` has one row per year and is read several times, so it should be materialized. The result
    contains the points with their fitted ``pred``, and the horizon years with a null ``rate`` and an error band.
    """
    mean_year, midrange = points.agg(
        avg("year"), (F.min("rate") + F.max("rate")) / 2
    ).first()
    history_df = points.select("year", "rate")
    if midrange is None:
        return with_fit_errors(
            history_df.withColumn("pred", col("rate")), NATIONAL_KEYS
        )

    def with_features(df: DataFrame) -> DataFrame:
        offsets_df = df.withColumn("offset", col("year") - mean_year)
        return VectorAssembler(inputCols=["offset"], outputCol="features").transform(
            offsets_df
        )

    # A forest's bootstrap samples depend on row order. A tree with an empty sample predicts 0, which
    # stays within the observed range only because the label is centred on the midrange.
    training_df = (
        history_df.coalesce(1)
        .sortWithinPartitions("year")
        .withColumn("label", col("rate") - midrange)
    )
    model = regressor.fit(with_features(training_df))
    future_df = points.sparkSession.range(1, numPartitions=1).select(
        explode_years(horizon).alias("year")
    )
    predictions_df = model.transform(
        with_features(
            history_df.unionByName(future_df, allowMissingColumns=True).coalesce(1)
        )
    )
    return with_fit_errors(
        predictions_df.select(
            "year", "rate", (col("prediction") + midrange).alias("pred")
        ),
        NATIONAL_KEYS,
    )


class NationalModels:
    """Forecasts and reports from the national ``points``, which are computed only once. Thread-safe."""

    def __init__(
        self,
        points: DataFrame,
        horizon: YearRange = FORECAST_HORIZON,
        years: YearRange = OBSERVED_YEARS,
        forest: ForestSettings = DEFAULT_FOREST_SETTINGS,
    ):
        self.points = checkpoint(points.select("year", "rate")).coalesce(1)
        self.horizon = horizon
        self.years = years
        self.forest = forest
        self._training = Lock()

    def rates(self) -> DataFrame:
        """Return the observed ``death_rate`` per ``year``."""
        return self.points.withColumnRenamed("rate", "death_rate")

    @cached_property
    def trends(self) -> DataFrame:
        """The linear and quadratic fits, each included only if there are enough points."""
        return fit_trends(self.points, NATIONAL_KEYS, (1, 2), self.years)

    def trend_forecast(self, degree: int) -> DataFrame:
        """Return ``pred``, ``lower`` and ``upper`` over the horizon for the linear (1) or quadratic (2) trend."""
        return forecast(self.trends.filter(f"degree = {degree}"), self.horizon).select(
            "year", "pred", "lower", "upper"
        )

    @property
    def forest_curve(self) -> DataFrame:
        """The forest's fitted values and forecast. Trees can't extrapolate, so the forecast is flat."""
        with self._training:
            return self._trained_curve

    @cached_property
    def _trained_curve(self) -> DataFrame:
        return checkpoint(
            fit_regressor_curve(random_forest(self.forest), self.points, self.horizon)
        )

    def forest_forecast(self) -> DataFrame:
        """Return ``pred``, ``lower`` and ``upper`` over the horizon for the random forest."""
        return self.forest_curve.filter("rate IS NULL").select(
            "year", "pred", "lower", "upper"
        )

    def comparison(self) -> DataFrame:
        """Return the observed curve and the three forecasts for charting. The quadratic has no error band."""
        forecasts = {
            "linear": self.trend_forecast(1),
            "forest": self.forest_forecast(),
            "poly2": self.trend_forecast(2).drop("lower", "upper"),
        }
        curves_df = self.points.selectExpr(
            "'observed' AS curve", "year", "'history' AS kind", "rate"
        )
        for name, forecast_df in forecasts.items():
            labelled_df = forecast_df.selectExpr(
                f"'{name}' AS curve",
                "'forecast' AS kind",
                "pred AS rate",
                "* EXCEPT (pred)",
            )
            curves_df = curves_df.unionByName(labelled_df, allowMissingColumns=True)
        return curves_df

    def evaluation(self) -> DataFrame:
        """Return one row of in-sample metrics and calendar-year coefficients, null for any unfitted model."""
        metrics = [col("rmse"), r_squared().alias("r2")]
        linear_coefficients = to_calendar_year_coefficients(1)
        summaries = {
            "linear": self.trends.filter("degree = 1").select(
                struct(
                    *metrics,
                    linear_coefficients[1].alias("intercept"),
                    array(linear_coefficients[0]).alias("coefficients"),
                )
            ),
            "random_forest": self.forest_curve.select(struct(*metrics)),
            "poly2_coeffs": self.trends.filter("degree = 2").select(
                to_calendar_year_coefficients(2)
            ),
        }
        combined_df = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            (summary_df.toDF(name) for name, summary_df in summaries.items()),
        )
        return combined_df.agg(*(F.max(name).alias(name) for name in summaries))

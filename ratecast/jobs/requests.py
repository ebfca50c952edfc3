"""Fit and persist trend models once, then serve forecast requests from the stored coefficients."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from ratecast.operators.forecasts import fit_eligible_trends
from ratecast.operators.lookups import lookup
from ratecast.operators.series import roll_up_points, aggregate_yearly_points
from ratecast.operators.trends import model_name, predict
from ratecast.settings import (
    FORECAST_HORIZON,
    OBSERVED_YEARS,
    STATE_KEYS,
    TREND_MODELS,
    YearRange,
)
from ratecast.sources.sinks import publish_table

REQUESTABLE_YEARS = YearRange(2000, 2100)
TRENDS_TABLE = "trends"
UNANSWERED_TABLE = "unanswered_requests"

_TRENDS_SCHEMA = "area string, model string, centre int, c0 double, c1 double, c2 double, rmse double"
# The prefix prevents a state code from colliding with the 'nation' key.
_AREA_EXPR = "IF(locationabbr IS NULL, 'nation', concat('state:', locationabbr))"


def fit_and_save_trends(
    df: DataFrame, out_dir: str, years: YearRange = OBSERVED_YEARS
) -> None:
    """Fit every model for the nation and each state in one scan, and overwrite the trends table."""
    areas = expr(f"explode(array_distinct(array('nation', {_AREA_EXPR})))")
    points = roll_up_points(
        aggregate_yearly_points(df, STATE_KEYS).withColumn("area", areas), ["area"]
    )
    trends = fit_eligible_trends(
        points, ["area"], list(TREND_MODELS.values()), years
    ).withColumn("model", model_name())
    publish_table(
        trends.select("area", "model", "centre", "c0", "c1", "c2", "rmse"),
        out_dir,
        TRENDS_TABLE,
    )


def read_trends(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the trends table that ``fit_and_save_trends`` wrote to ``out_dir``."""
    return spark.read.schema(_TRENDS_SCHEMA).parquet(f"{out_dir}/{TRENDS_TABLE}")


def answer_requests(requests: DataFrame, out_dir: str) -> DataFrame:
    """Forecast each request's years from the stored trends, and write rejected requests with a ``reason``."""
    resolved_requests = requests.withColumns(
        {
            "area": expr(_AREA_EXPR),
            "first_year": coalesce("start_year", lit(FORECAST_HORIZON.first)),
            "last_year": coalesce("end_year", lit(FORECAST_HORIZON.last)),
        }
    )
    min_year = least("first_year", "last_year")
    max_year = greatest("first_year", "last_year")
    rejection_reason = (
        when(col("model").isNull() | ~col("model").isin(*TREND_MODELS), "unknown_model")
        .when(
            (min_year < REQUESTABLE_YEARS.first) | (max_year > REQUESTABLE_YEARS.last),
            "year_out_of_range",
        )
        .when(col("first_year") > col("last_year"), "start_after_end")
        .when(col("centre").isNull(), "too_little_data")
    )
    trends = read_trends(requests.sparkSession, out_dir)
    joined = lookup(resolved_requests, trends, ["area", "model"], "left").withColumn(
        "reason", rejection_reason
    )
    publish_table(
        joined.filter("reason IS NOT NULL").select(*requests.columns, "reason"),
        out_dir,
        UNANSWERED_TABLE,
    )
    request_years = joined.filter("reason IS NULL").withColumn(
        "year", explode(sequence("first_year", "last_year"))
    )
    return predict(request_years).select("request_id", "year", "pred", "lower", "upper")

"""Validation and deduplication of the revision feed, and its effect on the rates.

An *observation* is keyed by county, cause, stratum and year. Its most recently published revision
takes precedence, regardless of arrival order. A withdrawal is represented as a revision with a null ``rate``.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    date_from_unix_date,
    expr,
    inline,
    lit,
    struct,
    unix_date,
    when,
)

from ratecast.functions.columns import all_not_null
from ratecast.operators.cleaning import has_valid_value, has_valid_year
from ratecast.operators.forecasts import above_band, below_band
from ratecast.operators.lookups import lookup
from ratecast.operators.trends import predict
from ratecast.settings import OBSERVATION_KEYS, OBSERVED_YEARS, SERIES, YearRange

LATE_THRESHOLD_HOURS = 168
# Structs compare field by field, so the max of this struct is an observation's latest revision.
_VERSION_STRUCT = "struct(published_at, revision_id, rate)"


def _get_rejection_reason(messages: DataFrame, years: YearRange) -> Column:
    """Return the reason a message fails validation, or null if it is valid."""
    change_error = (
        when(col("change_type") == "withdraw", None)
        .when(~col("change_type").eqNullSafe("set"), "change_type_unknown")
        .when(has_valid_value(messages), None)
        .otherwise("value_unusable")
    )
    return (
        when(~all_not_null(SERIES), "series_incomplete")
        .when(has_valid_year(messages, years), change_error)
        .otherwise("year_unusable")
    )


def get_valid_revisions(
    messages: DataFrame, years: YearRange = OBSERVED_YEARS
) -> DataFrame:
    """Return the messages that withdraw an observation or set it to a number, with typed ``year`` and ``rate``."""
    return messages.filter(_get_rejection_reason(messages, years).isNull()).selectExpr(
        *SERIES,
        "try_cast(year AS INT) AS year",
        "revision_id",
        "published_at",
        "received_at",
        "IF(change_type = 'set', try_cast(data_value AS DOUBLE), NULL) AS rate",
    )


def get_rejected_revisions(
    messages: DataFrame, years: YearRange = OBSERVED_YEARS
) -> DataFrame:
    """All other messages, unchanged, with their ``reason``."""
    return messages.withColumn("reason", _get_rejection_reason(messages, years)).filter(
        "reason IS NOT NULL"
    )


def published_figures(df: DataFrame) -> DataFrame:
    """Return each observation's ``rate`` before any revision: the mean of its clean rows."""
    return (
        df.filter(all_not_null(SERIES))
        .groupBy(*OBSERVATION_KEYS)
        .agg(avg("data_value").alias("rate"))
    )


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return each observation's latest revision and its ``revision_count`` of input rows. Supports streaming."""
    return (
        revisions.groupBy(*OBSERVATION_KEYS)
        .agg(
            expr(f"max({_VERSION_STRUCT}) AS winner"),
            count("*").alias("revision_count"),
        )
        .select(*OBSERVATION_KEYS, "winner.*", "revision_count")
    )


def filter_newer_revisions(
    latest_revisions: DataFrame, target_df: DataFrame
) -> DataFrame:
    """Keep the revisions that are newer than the one, if any, already in ``target_df`` for the same observation."""
    version = "struct(published_at, revision_id)"
    applied_versions = target_df.filter("revision_id IS NOT NULL").selectExpr(
        *OBSERVATION_KEYS, f"{version} AS applied"
    )
    return (
        latest_revisions.join(applied_versions, list(OBSERVATION_KEYS), "left")
        .filter(f"applied IS NULL OR {version} > applied")
        .drop("applied")
    )


def build_receipt_period_filters(messages: DataFrame, num_periods: int) -> list[Column]:
    """Build filters that split a feed into equal-length ``received_at`` periods, earliest first."""
    day = unix_date(col("received_at").cast("date"))
    first_day, last_day = (
        bound or 0 for bound in messages.agg(F.min(day), F.max(day)).first()
    )
    boundary_days = [
        first_day + (last_day + 1 - first_day) * period // num_periods
        for period in range(num_periods + 1)
    ]
    boundaries = [
        date_from_unix_date(lit(day)).cast("timestamp_ntz") for day in boundary_days
    ]
    return [
        (col("received_at") >= start) & (col("received_at") < end)
        for start, end in zip(boundaries, boundaries[1:])
    ]


def compute_rates_as_of(
    observations: DataFrame, revisions: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Compute the point-in-time observation count and mean rate per year, as of the start of each date.

    Each date is a separate column in a single join, which avoids replicating the observations per date.
    """
    latest_aggs, snapshots = [], []
    for as_of in dates:
        latest_col = f"winner_{as_of:%Y%m%d}"
        latest_aggs.append(
            expr(
                f"max({_VERSION_STRUCT}) FILTER (WHERE received_at < TIMESTAMP_NTZ '{as_of}') AS {latest_col}"
            )
        )
        rate = expr(f"IF({latest_col} IS NULL, rate, {latest_col}.rate)")
        metrics = [count(rate).alias("figure_count"), avg(rate).alias("death_rate")]
        snapshots.append(struct(lit(as_of).alias("as_of"), *metrics))
    return (
        observations.join(
            revisions.groupBy(*OBSERVATION_KEYS).agg(*latest_aggs),
            list(OBSERVATION_KEYS),
            "full",
        )
        .groupBy("year")
        .agg(array(*snapshots).alias("views"))
        .select("year", inline("views"))
        .filter("figure_count > 0")
        .select("as_of", "year", "figure_count", "death_rate")
    )


def aggregate_weekly_activity(messages: DataFrame) -> DataFrame:
    """Count messages, withdrawals and late arrivals per state and publication week. Supports streaming."""
    week = expr("trunc(CAST(published_at AS DATE), 'week') AS week_start")
    return messages.groupBy(week, "locationabbr").agg(
        expr("count(*) AS messages"),
        expr("count_if(change_type = 'withdraw') AS withdrawals"),
        expr(
            f"count_if(received_at > published_at + INTERVAL {LATE_THRESHOLD_HOURS} HOURS) AS late_messages"
        ),
    )


def find_out_of_band_revisions(
    revisions: DataFrame, trends: DataFrame, trend_bytes: int | None = None
) -> DataFrame:
    """Find revised values outside their series' prediction band. ``trend_bytes`` is the size of ``trends``, if known."""
    return (
        predict(
            lookup(
                revisions.filter("rate IS NOT NULL"),
                trends,
                SERIES,
                table_bytes=trend_bytes,
            )
        )
        .filter(below_band() | above_band())
        .selectExpr(
            "revision_id",
            *OBSERVATION_KEYS,
            "rate AS data_value",
            "lower",
            "upper",
            "published_at",
        )
    )

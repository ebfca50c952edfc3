"""Hierarchical reconciliation of independently fitted county, state and national forecasts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, zip_with

from ratecast.functions.arrays import aggregate_elementwise
from ratecast.functions.columns import all_not_null, weighted_mean
from ratecast.operators.lookups import lookup
from ratecast.operators.series import yearly_array_agg
from ratecast.operators.trends import fit_series, evaluate_trend
from ratecast.settings import (
    CAUSE_STRATUM_KEYS,
    MIN_ROWS,
    OBSERVED_YEARS,
    SERIES,
    STATE_KEYS,
    TARGET_YEAR,
    YearRange,
)
from ratecast.sources.workspace import checkpoint

_STATE_GROUP_KEYS = (*CAUSE_STRATUM_KEYS, *STATE_KEYS)


def reconciled_forecasts(
    observations_df: DataFrame,
    counties_df: DataFrame,
    target_year: int = TARGET_YEAR,
    years: YearRange = OBSERVED_YEARS,
) -> DataFrame:
    """Return the linear trend forecast ``base_pred`` and reconciled ``pred`` per cause and stratum at each ``level``.

    A state or national ``pred`` is the mean of its counties' ``pred`` values, weighted by row count.
    The adjustments minimize the sum of squares under the same weights. At that minimum, the adjustments
    for a county, its state and the nation sum to zero. Averaging this condition over the nation, then
    over each state, gives a top-down solution.
    """

    def add_base_forecast(df: DataFrame) -> DataFrame:
        trends_df = fit_series(
            df.withColumn("rates", zip_with("totals", "counts", try_divide)),
            years=years,
        )
        return checkpoint(
            trends_df.select(
                *df.columns, evaluate_trend(trends_df, target_year).alias("base_pred")
            )
        )

    def pooled(
        child_df: DataFrame, group_keys: Sequence[str], **mean_cols: str
    ) -> DataFrame:
        sum_aggs = [
            aggregate_elementwise(F.sum, col(name), len(years)).alias(name)
            for name in ("totals", "counts")
        ]
        mean_aggs = [
            weighted_mean(source_col, "row_count").alias(name)
            for name, source_col in mean_cols.items()
        ]
        return add_base_forecast(
            child_df.groupBy(*group_keys).agg(
                *sum_aggs, *mean_aggs, F.sum("row_count").alias("row_count")
            )
        )

    yearly_aggs = [
        yearly_array_agg("sum(data_value)", years).alias("totals"),
        yearly_array_agg("count(*)", years).alias("counts"),
    ]
    county_series_df = add_base_forecast(
        observations_df.filter(all_not_null(SERIES))
        .groupBy(*SERIES)
        .agg(*yearly_aggs, count("*").alias("row_count"))
        .filter(col("row_count") >= MIN_ROWS)
        .join(
            counties_df.filter(all_not_null(STATE_KEYS)).select(
                "locationid", *STATE_KEYS
            ),
            "locationid",
        )
    )
    states_df = pooled(county_series_df, _STATE_GROUP_KEYS, county_mean="base_pred")
    nation_df = pooled(
        states_df, CAUSE_STRATUM_KEYS, county_mean="county_mean", state_mean="base_pred"
    )

    nation_df = nation_df.selectExpr(
        "*", "(county_mean + state_mean + base_pred) / 3 AS pred"
    )
    states_df = lookup(
        states_df,
        nation_df.selectExpr(*CAUSE_STRATUM_KEYS, "pred - base_pred AS change"),
        CAUSE_STRATUM_KEYS,
    )
    states_df = states_df.selectExpr(
        "*", "(county_mean + base_pred - change) / 2 AS pred"
    )
    county_series_df = lookup(
        county_series_df,
        states_df.selectExpr(*_STATE_GROUP_KEYS, "pred - county_mean AS change"),
        _STATE_GROUP_KEYS,
    )

    measure_cols = ["row_count", "base_pred"]
    return (
        county_series_df.selectExpr(
            "'county' AS level",
            *_STATE_GROUP_KEYS,
            "locationid",
            *measure_cols,
            "base_pred + change AS pred"
        )
        .union(
            states_df.selectExpr(
                "'state'", *_STATE_GROUP_KEYS, "NULL", *measure_cols, "pred"
            )
        )
        .union(
            nation_df.selectExpr(
                "'nation'", *CAUSE_STRATUM_KEYS, "NULL", "NULL", *measure_cols, "pred"
            )
        )
    )

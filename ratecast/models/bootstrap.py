"""County-level cluster bootstrap measuring how sensitive the national trend is to which counties report.

Counties are aggregated to yearly sums once. Sampling them with replacement follows a multinomial
distribution, which can be decomposed into successive binomial splits: first across partitions, then
across a partition's batches, then across a batch's counties. The resamples are therefore exact and
need no shuffle per resample.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    percentile,
    spark_partition_id,
    when,
)

from ratecast.operators.forecasts import forecast
from ratecast.operators.series import yearly_array_agg
from ratecast.operators.trends import fit_trends
from ratecast.settings import FORECAST_HORIZON, OBSERVED_YEARS, YearRange
from ratecast.sources.workspace import checkpoint_deterministically


def count_block_draws(
    partition_id: int, partition_sizes: Sequence[int], num_resamples: int, seed: int
) -> np.ndarray:
    """Return how many of each resample's draws fall in one partition, given the county count of every partition.

    Each bisection of the partition range has its own seed, so all tasks agree without coordination.
    """
    offsets = np.concatenate([[0], np.cumsum(partition_sizes)])
    draws = np.full(num_resamples, offsets[-1])
    low, high = 0, len(partition_sizes)
    while high - low > 1:
        middle = (low + high) // 2
        lower_fraction = (offsets[middle] - offsets[low]) / (
            offsets[high] - offsets[low]
        )
        lower_draws = np.random.default_rng([seed, low, high]).binomial(
            draws, lower_fraction
        )
        draws, low, high = (
            (lower_draws, low, middle)
            if partition_id < middle
            else (draws - lower_draws, middle, high)
        )
    return draws


def bootstrap_yearly_means(
    df: DataFrame, num_resamples: int, seed: int, years: YearRange = OBSERVED_YEARS
) -> DataFrame:
    """Return the yearly mean ``rate`` for each ``resample`` of the counties. Resample 0 is the original data."""
    yearly_sums = concat(
        yearly_array_agg("sum(data_value)", years), yearly_array_agg("count(*)", years)
    )
    county_sums_df = (
        df.where("locationid IS NOT NULL")
        .groupBy("locationid")
        .agg(yearly_sums.alias("totals_then_counts"))
    )
    checkpointed_df, _ = checkpoint_deterministically(county_sums_df, ["locationid"])
    counties_df = checkpointed_df.select(
        spark_partition_id().alias("block"), "totals_then_counts"
    )
    size_by_partition = dict(counties_df.groupBy("block").count().collect())
    partition_sizes = [
        size_by_partition.get(partition_id, 0)
        for partition_id in range(max(size_by_partition, default=0) + 1)
    ]
    calendar_years = list(years)

    def resample_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((num_resamples + 1, 2 * len(calendar_years)))
        for index, batch in enumerate(batches):
            partition_id = int(batch["block"].iloc[0])
            if index == 0:
                rng = np.random.default_rng([seed, partition_id, partition_id + 1])
                draws_left = count_block_draws(
                    partition_id, partition_sizes, num_resamples, seed
                )
                counties_left = partition_sizes[partition_id]
            draws = rng.binomial(draws_left, len(batch) / counties_left)
            draws_left = draws_left - draws
            counties_left = counties_left - len(batch)
            values = np.nan_to_num(np.stack(batch["totals_then_counts"]))
            sums[0] += values.sum(axis=0)
            for resample_id, draw_count in enumerate(draws, start=1):
                sums[resample_id] += (
                    np.bincount(
                        rng.integers(len(batch), size=draw_count), minlength=len(batch)
                    )
                    @ values
                )
        total, row_count = np.hsplit(sums, 2)
        resample_id, year = np.meshgrid(
            range(num_resamples + 1), calendar_years, indexing="ij"
        )
        yield pd.DataFrame(
            {
                "resample": resample_id.ravel(),
                "year": year.ravel(),
                "total": total.ravel(),
                "row_count": row_count.ravel(),
            }
        )

    return (
        counties_df.mapInPandas(
            resample_partition, "resample int, year int, total double, row_count double"
        )
        .where("row_count > 0")
        .groupBy("resample", "year")
        .agg(expr("sum(total) / sum(row_count) AS rate"))
    )


def forecast_interval(
    df: DataFrame,
    horizon: YearRange = FORECAST_HORIZON,
    years: YearRange = OBSERVED_YEARS,
    num_resamples: int = 1000,
    confidence_level: float = 0.95,
    seed: int = 42,
) -> DataFrame:
    """Return the linear forecast ``pred`` with its percentile bootstrap confidence interval."""
    trends_df = fit_trends(
        bootstrap_yearly_means(df, num_resamples, seed, years),
        ["resample"],
        years=years,
    )
    resampled_pred = when(col("resample") > 0, col("pred"))
    return (
        forecast(trends_df, horizon)
        .groupBy("year")
        .agg(
            expr("max(IF(resample = 0, pred, NULL)) AS pred"),
            percentile(resampled_pred, (1 - confidence_level) / 2).alias("lower"),
            percentile(resampled_pred, (1 + confidence_level) / 2).alias("upper"),
        )
    )

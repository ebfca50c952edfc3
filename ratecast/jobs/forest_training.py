"""Train, evaluate, tune and save the random forest pooled over all county series."""

import pyarrow as pa
from pyspark.sql import DataFrame

from ratecast.functions.columns import all_not_null
from ratecast.models import pooled_forest
from ratecast.models.pooled_forest import (
    CANDIDATES,
    YEARS_AHEAD,
    ForestCandidate,
    PooledForest,
)
from ratecast.operators.series import build_yearly_series
from ratecast.settings import OBSERVED_YEARS, SERIES, YearRange
from ratecast.sources.sinks import RecordOutput, publish_table
from ratecast.sources.workspace import staged

HOLDOUT_ACCURACY = RecordOutput(
    "holdout_accuracy", "points bigint, mae double, rmse double, r2 double"
)

_TUNING_SCHEMA = pa.schema(
    {
        "features": pa.string(),
        "depth": pa.int32(),
        "trees": pa.int32(),
        "points": pa.int64(),
        "mae": pa.float64(),
        "rmse": pa.float64(),
        "r2": pa.float64(),
        "chosen": pa.bool_(),
    }
)


def _build_county_series(df: DataFrame, years: YearRange) -> DataFrame:
    return build_yearly_series(df.filter(all_not_null(SERIES)), SERIES, years).drop(
        "row_count"
    )


def _train_and_save(
    series_df: DataFrame,
    cutoff_year: int,
    candidate: ForestCandidate,
    years: YearRange,
    out_dir: str,
) -> None:
    pooled_forest.train(
        pooled_forest.build_training_examples(series_df, cutoff_year, years), candidate
    ).save(out_dir)


def score_with_saved_model(
    series_df: DataFrame,
    origin_year: int,
    out_dir: str,
    years: YearRange = OBSERVED_YEARS,
) -> DataFrame:
    """Compute each series' ``pred`` for the years after ``origin_year`` using the model saved in ``out_dir``."""
    return pooled_forest.score(
        pooled_forest.examples(series_df, [origin_year], years),
        {"pred": PooledForest.load(out_dir)},
    )


def run_holdout(
    df: DataFrame,
    out_dir: str,
    candidate: ForestCandidate = ForestCandidate(),
    years: YearRange = OBSERVED_YEARS,
) -> DataFrame:
    """Train with the last two years held out, save the model, and score those years with the saved copy.

    Returns each held-out point with its ``pred``. Overall accuracy metrics are also written to ``out_dir``.
    """
    cutoff_year = years.last - YEARS_AHEAD
    with staged(_build_county_series(df, years)) as series_df:
        _train_and_save(series_df, cutoff_year, candidate, years, out_dir)
        scored_df = score_with_saved_model(
            series_df, cutoff_year, out_dir, years
        ).filter("actual IS NOT NULL")
        predictions_df = publish_table(scored_df, out_dir, "holdout_predictions")
    HOLDOUT_ACCURACY.write(
        predictions_df.agg(*pooled_forest.accuracy_metrics("pred")), out_dir
    )
    return predictions_df


def run_outlook(
    df: DataFrame,
    out_dir: str,
    candidate: ForestCandidate = ForestCandidate(),
    years: YearRange = OBSERVED_YEARS,
) -> DataFrame:
    """Train on all years, save the model, then write and return a two-year forecast for every series."""
    with staged(_build_county_series(df, years)) as series_df:
        return _publish_outlook(series_df, candidate, years, out_dir)


def _publish_outlook(
    series_df: DataFrame, candidate: ForestCandidate, years: YearRange, out_dir: str
) -> DataFrame:
    _train_and_save(series_df, years.last, candidate, years, out_dir)
    return publish_table(
        score_with_saved_model(series_df, years.last, out_dir, years).drop("actual"),
        out_dir,
        "forest_outlook",
    )


def run_tuning(
    df: DataFrame,
    out_dir: str,
    candidates: tuple[ForestCandidate, ...] = CANDIDATES,
    years: YearRange = OBSERVED_YEARS,
) -> DataFrame:
    """Evaluate the candidates on the last two years, then retrain and forecast with the best, as in ``run_outlook``.

    Returns one row per candidate. Selection uses the lowest MAE, because squared errors are dominated
    by data entry errors that no model could predict. Ties go to the first candidate.
    """
    with staged(_build_county_series(df, years)) as series_df:
        scores = pooled_forest.evaluate_candidates(
            series_df, years.last - YEARS_AHEAD, candidates, years
        )
        best_index = min(
            range(len(candidates)),
            key=lambda index: round(scores[index]["mae"] or 0, 6),
        )
        _publish_outlook(series_df, candidates[best_index], years, out_dir)
    results = [
        {
            "features": c.features,
            "depth": c.forest.depth,
            "trees": c.forest.trees,
            **score,
            "chosen": index == best_index,
        }
        for index, (c, score) in enumerate(zip(candidates, scores))
    ]
    results_df = df.sparkSession.createDataFrame(
        pa.Table.from_pylist(results, _TUNING_SCHEMA)
    )
    return publish_table(results_df.coalesce(1), out_dir, "tuning_results")

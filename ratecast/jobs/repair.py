"""Standardize labels and state codes, and deduplicate to one row and one rate per observation."""

import math
from functools import reduce
from string import ascii_lowercase, ascii_uppercase, whitespace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    lag,
    min_by,
    nullif,
    struct,
    translate,
)

from ratecast.functions.columns import all_not_null
from ratecast.operators.cleaning import clean, is_clean
from ratecast.operators.lookups import lookup
from ratecast.session import get_shuffle_partitions
from ratecast.settings import (
    CAUSE_STRATUM_KEYS,
    OBSERVATION_KEYS,
    OBSERVED_YEARS,
    SERIES,
    YearRange,
)
from ratecast.sources.sinks import publish_tables
from ratecast.sources.workspace import MOST_ROWS_PER_PARTITION, checkpoint

# Skew threshold: a county with more rows than this is aggregated across multiple tasks.
MOST_ROWS_PER_COUNTY = MOST_ROWS_PER_PARTITION // 10


def repair_rates(
    rates: DataFrame,
    state_codes: DataFrame,
    out_dir: str,
    years: YearRange = OBSERVED_YEARS,
) -> dict[str, DataFrame]:
    """Overwrite the tables ``repaired_rates``, ``repair_quarantine`` and ``replacements``, and return them by name.

    Labels that differ only in case, whitespace or dash type are mapped to their most frequent
    spelling. Each county gets the code in ``state_codes`` that most of its rows match. Ties are broken
    lexicographically. An observation's rate is the mean of its distinct values, so duplicates don't
    bias it. Rows that fail validation or have a null in their series key are quarantined unchanged.
    """
    valid_rates = clean(rates, years).filter(all_not_null(SERIES))
    # Count labels and counties in separate grouping sets; grouping by both would create one group per series.
    location_keys = ("locationid", "locationabbr")
    grouped = valid_rates.groupingSets(
        [CAUSE_STRATUM_KEYS, location_keys], *CAUSE_STRATUM_KEYS, *location_keys
    )
    counts = checkpoint(grouped.agg(count("*").alias("row_count")))
    replacements = {
        label: _build_replacements(counts, label) for label in CAUSE_STRATUM_KEYS
    }
    canonical_codes = state_codes.groupBy(_normalize_label("locationabbr")).agg(
        F.min("locationabbr").alias("replacement")
    )
    replacements["locationabbr"] = _build_replacements(
        counts, "locationabbr", canonical_codes
    )

    def apply_replacements(df: DataFrame, column: str) -> DataFrame:
        joined = lookup(
            df,
            replacements[column].selectExpr(f"original AS {column}", "replacement"),
            [column],
        )
        return joined.withColumn(column, col("replacement")).drop("replacement")

    code_counts = apply_replacements(counts, "locationabbr").filter(
        "locationabbr IS NOT NULL"
    )
    relabelled = reduce(
        apply_replacements,
        CAUSE_STRATUM_KEYS,
        valid_rates.select(*OBSERVATION_KEYS, "data_value"),
    )
    observations = _aggregate_rates(
        relabelled,
        _most_frequent_by_key(code_counts, "locationabbr", "locationid"),
        counts,
    )
    reports = [
        df.selectExpr(f"'{name}' AS column_name", "*")
        for name, df in replacements.items()
    ]
    tables = {
        "repaired_rates": observations.select(
            *OBSERVATION_KEYS, "locationabbr", "rate", "row_count"
        ),
        "repair_quarantine": rates.filter(
            ~(is_clean(rates, years) & all_not_null(SERIES)).eqNullSafe(True)
        ),
        "replacements": reduce(DataFrame.union, reports).filter(
            "NOT original <=> replacement"
        ),
    }
    return publish_tables(tables, out_dir)


def _aggregate_rates(
    df: DataFrame, county_states: DataFrame, counts: DataFrame
) -> DataFrame:
    """Compute ``rate`` and ``row_count`` per observation, and join the state code from ``county_states``.

    Duplicates are rare, so a hash aggregation would hold nearly all rows in memory before and after
    each shuffle. It only pays off for skewed counties. The rest are repartitioned once, by county.
    """
    county_sizes = (
        counts.filter(all_not_null(["locationid"]))
        .groupBy("locationid")
        .agg(F.sum("row_count").alias("county_rows"))
    )
    total_rows, max_rows = (
        value or 0
        for value in county_sizes.agg(
            F.sum("county_rows"), F.max("county_rows")
        ).first()
    )
    num_partitions = max(
        get_shuffle_partitions(df.sparkSession),
        math.ceil(total_rows / MOST_ROWS_PER_PARTITION),
    )

    def deduplicate_by_county(unskewed_df: DataFrame) -> DataFrame:
        return _merge_duplicates_by_sort(
            unskewed_df.repartition(num_partitions, "locationid")
        ).join(county_states, "locationid", "left")

    if max_rows <= MOST_ROWS_PER_COUNTY:
        return deduplicate_by_county(df)
    skewed_counties = checkpoint(
        county_sizes.filter(col("county_rows") > MOST_ROWS_PER_COUNTY)
    )
    flagged = lookup(df, skewed_counties, ["locationid"], "left")
    skewed_rates = (
        flagged.filter("county_rows IS NOT NULL")
        .groupBy(*OBSERVATION_KEYS)
        .agg(expr("avg(DISTINCT data_value) AS rate"), count("*").alias("row_count"))
        .join(county_states, "locationid", "left")
    )
    return deduplicate_by_county(flagged.filter("county_rows IS NULL")).unionByName(
        skewed_rates
    )


def _merge_duplicates_by_sort(df: DataFrame) -> DataFrame:
    """Compute ``rate`` and ``row_count`` per observation with a single sort that makes duplicate values adjacent."""
    ordered_window = Window.partitionBy(*OBSERVATION_KEYS).orderBy("data_value")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    aggs = {
        "rate": avg(nullif("data_value", "previous")).over(full_window),
        "row_count": count("*").over(full_window),
    }
    return (
        df.withColumn("previous", lag("data_value").over(ordered_window))
        .withColumns(aggs)
        .filter("previous IS NULL")
        .select(*OBSERVATION_KEYS, *aggs)
    )


def _normalize_label(column: str) -> Column:
    """Build a label's match key: lowercase ASCII letters, convert en dashes to hyphens and remove whitespace.

    ``translate`` deletes the source characters that have no replacement.
    """
    source_chars = f"{ascii_uppercase}\N{EN DASH}{whitespace}\N{NO-BREAK SPACE}"
    return translate(column, source_chars, f"{ascii_lowercase}-").alias("gist")


def _most_frequent_by_key(counts: DataFrame, text: str, key: str) -> DataFrame:
    """Return the most frequent value of the ``text`` column for each ``key``."""
    totals = counts.groupBy(key, text).agg(F.sum("row_count").alias("row_count"))
    return totals.groupBy(key).agg(
        min_by(text, struct(-col("row_count"), text)).alias(text)
    )


def _build_replacements(
    counts: DataFrame, column: str, canonical_values: DataFrame | None = None
) -> DataFrame:
    """Map each ``original`` value of a column to its ``replacement`` and ``row_count``.

    Without ``canonical_values``, the replacement is the most frequent spelling.
    """
    grouped = counts.filter(all_not_null([column])).groupBy(
        col(column).alias("original")
    )
    spellings = grouped.agg(F.sum("row_count").alias("row_count")).select(
        "*", _normalize_label("original")
    )
    if canonical_values is None:
        canonical_values = _most_frequent_by_key(
            spellings, "original", "gist"
        ).withColumnRenamed("original", "replacement")
    return checkpoint(
        spellings.join(canonical_values, "gist", "left").select(
            "original", "replacement", "row_count"
        )
    )

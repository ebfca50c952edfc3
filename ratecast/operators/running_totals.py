"""Running totals over groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct


def exclusive_running_total(
    value: Column, group: Sequence[str | Column], order: Sequence[str | Column]
) -> Column:
    """Return a window expression that sums ``value`` over the group's preceding rows, or 0 for its first row."""
    preceding_window = (
        Window.partitionBy(*group)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value).over(preceding_window), lit(0))


def with_exclusive_running_total(
    df: DataFrame,
    value: Column,
    output_col: str,
    group: Sequence[str],
    section: str,
    order: Sequence[str | Column],
) -> DataFrame:
    """Add the ``exclusive_running_total`` ordered by ``section`` and then ``order``, with a window partition per section.

    Only a group's section subtotals are shuffled to a single task. Null is a valid group or section
    key. The input is scanned twice, so it should be materialized or cheap to recompute.
    """
    keyed_df = df.withColumn("section_key", struct(*group, section))
    subtotals = keyed_df.groupBy("section_key").agg(F.sum(value).alias("total"))
    section_offset = exclusive_running_total(
        col("total"),
        [f"section_key.{key}" for key in group],
        [f"section_key.{section}"],
    )
    return (
        keyed_df.join(
            subtotals.select("section_key", section_offset.alias("carried")),
            "section_key",
        )
        .withColumn(
            output_col,
            col("carried") + exclusive_running_total(value, ["section_key"], order),
        )
        .drop("section_key", "carried")
    )

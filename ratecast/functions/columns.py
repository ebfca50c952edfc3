"""Column helpers for name quoting, weighting and ranking."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, struct


def named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def all_not_null(col_names: Iterable[str]) -> Column:
    """Check that all given columns are non-null, in a form that supports predicate pushdown."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in col_names) or "true")


def evaluate_once(*columns: Column) -> Column:
    """Wrap expensive or long expressions in a single-row generator so they are evaluated only once.

    With a plain projection, every downstream filter would recompute them. A generator also starts
    a new method in the generated code, which keeps each method small enough for the JVM to compile.
    """
    return inline(array(struct(*columns)))


def weighted_mean(value_col: str, weight_col: str) -> Column:
    """Aggregate the mean of ``value_col`` weighted by ``weight_col``, which must be 0 where the value is null."""
    return expr(
        f"try_divide(sum({value_col} * {weight_col}), sum(CAST({weight_col} AS DOUBLE)))"
    )


def desc_rounded(score_col: str, decimals: int = 6) -> Column:
    """Return a descending sort expression on the rounded score.

    The last digits of a mean depend on the order in which partitions were summed. Rounding keeps
    that floating-point noise from breaking ties, so rankings are deterministic.
    """
    return F.round(score_col, decimals).desc()

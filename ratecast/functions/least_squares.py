"""SQL expression builders for polynomial least squares over named columns.

A series array is unpacked into columns, one pair per year. Its coefficients depend only on the means and
covariances of its variables: the powers ``x1``, ``x2``, ... of the centred year, and the rate ``y``. For a linear fit:

    mean_x1, mean_y, cov_x1_x1, cov_x1_y, cov_y_y     the moments
    step1_x1_y = cov_x1_y / cov_x1_x1                 the slope

Each additional degree takes one more step of this Gauss-Jordan elimination, so fitting the highest degree
also yields all lower-degree fits. The expressions are SQL strings because there are hundreds of terms, and
every operation on a ``Column`` is a call into the JVM.
"""

from collections.abc import Iterable, Sequence
from itertools import combinations_with_replacement


def polynomial_powers(degree: int) -> dict[str, int]:
    """Map each variable name to its power of the year for a fit of the given degree."""
    return {f"x{power}": power for power in range(1, degree + 1)}


def entry(step: int, row: str, column: str) -> str:
    """Return the column name of a covariance matrix entry after ``step`` elimination steps.

    At that point each remaining variable has been regressed on the first ``step`` powers: their rows
    hold its coefficients, and its own row holds its residual variance.
    """
    return (
        f"step{step}_{row}_{column}"
        if step
        else "cov_" + "_".join(sorted([row, column]))
    )


def unpack_array_exprs(array_col: str, length: int) -> list[str]:
    """Unpack each array element into a 0/1 mask ``has<n>`` and a value ``rate<n>``. Both are 0 for nulls."""
    mask_exprs = [
        f"IF(get({array_col}, {n}) IS NULL, 0D, 1D) AS has{n}" for n in range(length)
    ]
    return mask_exprs + [
        f"coalesce(get({array_col}, {n}), 0D) AS rate{n}" for n in range(length)
    ]


def point_count_expr(length: int) -> str:
    """Build the ``point_count`` expression, which counts the non-null unpacked elements."""
    return f"CAST({' + '.join(f'has{n}' for n in range(length))} AS INT) AS point_count"


def mean_exprs(degree: int, offsets: Sequence[int]) -> list[str]:
    """Build the mean expressions from the unpacked columns and ``point_count``. ``offsets`` are the centred years."""
    means = {
        x: masked_mean_expr(offset**power for offset in offsets)
        for x, power in polynomial_powers(degree).items()
    }
    means["y"] = masked_mean_expr(f"rate{n}" for n in range(len(offsets)))
    return [f"{mean} AS mean_{name}" for name, mean in means.items()]


def covariance_exprs(degree: int, offsets: Sequence[int]) -> list[str]:
    """Build the covariance expressions on top of ``mean_exprs``. Rates are centred first for numerical stability."""
    deviations = [f"(rate{n} - mean_y)" for n in range(len(offsets))]
    covariances = {
        ("y", "y"): masked_mean_expr(
            f"{deviation} * {deviation}" for deviation in deviations
        )
    }
    for x, power in polynomial_powers(degree).items():
        covariances[x, "y"] = masked_mean_expr(
            f"{offset**power} * {deviations[n]}" for n, offset in enumerate(offsets)
        )
    for (a, power_a), (b, power_b) in combinations_with_replacement(
        polynomial_powers(degree).items(), 2
    ):
        covariances[a, b] = (
            f"{masked_mean_expr(offset ** (power_a + power_b) for offset in offsets)} - mean_{a} * mean_{b}"
        )
    return [
        f"{covariance} AS {entry(0, a, b)}"
        for (a, b), covariance in covariances.items()
    ]


def masked_mean_expr(terms: Iterable[str | int]) -> str:
    """Build the mean of one term per array element, excluding elements with a null rate."""
    total = " + ".join(f"has{n} * {term}" for n, term in enumerate(terms))
    return f"({total}) / greatest(point_count, 1)"


def elimination_step_exprs(step: int, max_degree: int) -> list[str]:
    """Build the matrix entries for elimination step ``step`` (1-based) from those of the previous step."""
    variables = [*polynomial_powers(max_degree), "y"]
    prev_step, pivot = step - 1, variables[step - 1]
    entries = []
    for column in variables[step:]:
        factor = f"try_divide({entry(prev_step, pivot, column)}, {entry(prev_step, pivot, pivot)})"
        for row in variables:
            reduced = f"{entry(prev_step, row, column)} - {entry(prev_step, row, pivot)} * {factor}"
            entries.append(
                f"{factor if row == pivot else reduced} AS {entry(step, row, column)}"
            )
    return entries


def coefficients_expr(degree: int, max_degree: int) -> str:
    """Build a struct of ``degree`` and the coefficients ``c0``, ``c1``, ... from the reduced matrix."""
    slopes = {x: entry(degree, x, "y") for x in polynomial_powers(degree)}
    intercept = " - ".join(
        ["mean_y", *(f"{slope} * mean_{x}" for x, slope in slopes.items())]
    )
    values = [
        intercept,
        *slopes.values(),
        *["CAST(NULL AS DOUBLE)"] * (max_degree - degree),
    ]
    coefficients = ", ".join(
        f"{value} AS c{power}" for power, value in enumerate(values)
    )
    return f"struct({degree} AS degree, {coefficients})"


def residual_exprs(max_degree: int, offsets: Sequence[int]) -> list[str]:
    """Build one residual expression (observed rate minus fitted value) per array element."""
    terms = (
        " - ".join(
            f"{offset**power} * coalesce(c{power}, 0D)"
            for power in range(max_degree + 1)
        )
        for offset in offsets
    )
    return [f"(rate{n} - {polynomial})" for n, polynomial in enumerate(terms)]


def root_mean_square_expr(terms: Iterable[str]) -> str:
    """Build the masked root mean square. Unlike a difference of variances, it stays precise for small errors."""
    return f"sqrt({masked_mean_expr(f'pow({term}, 2)' for term in terms)})"

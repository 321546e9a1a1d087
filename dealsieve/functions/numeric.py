"""Numeric expressions that are safe on dirty data, with or without ANSI mode."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    signum,
    try_divide,
    when,
)

ColumnOrName = Column | str

INT_RANGE = (-(2**31), 2**31 - 1)

# Avoids division by zero in relative drift when the reference mean is zero.
DRIFT_EPSILON = 1e-9


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def is_finite(col_name: str) -> Column:
    """Return whether the column is neither NaN nor infinite, or null for null input."""
    return expr(f"abs(double(`{col_name}`)) < double('inf')")


def finite_or_default(col_name: str, default: float | None = None) -> Column:
    """Cast the column to double, replacing null, NaN and infinities with `default`."""
    default_sql = "NULL" if default is None else f"double('{float(default)!r}')"
    return expr(
        f"if(abs(double(`{col_name}`)) < double('inf'), double(`{col_name}`), {default_sql})"
    )


def truncate_to_int(col_name: str, default: int | None = None) -> Column:
    """Truncate the column toward zero, returning `default` if the result is not a 32-bit integer.

    The range is checked up front because `try_cast` incurs the cost of an exception for every value that overflows.
    """
    low, high = INT_RANGE
    in_range = f"`{col_name}` > {low - 1} AND `{col_name}` < {high + 1}"
    return expr(
        f"if({in_range}, int(`{col_name}`), {'NULL' if default is None else int(default)})"
    )


def is_valid_label(col_name: str) -> Column:
    """Return whether the column holds a known outcome (0 or 1)."""
    return col(col_name).isin(0, 1)


def label_or_null(col_name: str) -> Column:
    """Return the label if it is 0 or 1, else null, so that aggregates skip unknown outcomes."""
    return when(is_valid_label(col_name), col(col_name))


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio, or 0 if it is undefined, following the convention for precision, recall and F1."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def percent_change(value: ColumnOrName, base: ColumnOrName) -> Column:
    """Return the percent change from `base` to `value`, or null if `base` is 0."""
    return try_divide(100 * (as_column(value) - as_column(base)), base)


def percent_drift(mean: ColumnOrName, reference_mean: ColumnOrName) -> Column:
    """Return the absolute difference between two means as a percentage of the reference mean."""
    abs_diff = F.abs(as_column(mean) - as_column(reference_mean))
    return 100 * abs_diff / (F.abs(reference_mean) + DRIFT_EPSILON)


def clip(value: Column, low: Column, high: Column) -> Column:
    """Clip `value` to [low, high]. Return null if any argument is null."""
    all_non_null = value.isNotNull() & low.isNotNull() & high.isNotNull()
    return when(all_non_null, least(greatest(value, low), high))


def compare_rate_gap(
    rate_a: tuple[str, str], rate_b: tuple[str, str], threshold: float
) -> Column:
    """Return -1, 0 or 1 if the absolute gap between two rates is below, at or above `threshold`.

    Each rate is a pair of column names, (count, total). The result is null if either total is 0. The comparison uses
    integer arithmetic, because in floating point 0.35 - 0.30 is below 0.05 and 0.40 - 0.30 is above 0.10.
    """
    count_a, total_a, count_b, total_b = (
        col(name).cast("decimal(19,0)") for name in (*rate_a, *rate_b)
    )
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    excess = (
        F.abs(count_a * total_b - count_b * total_a) * denominator
        - total_a * total_b * numerator
    )
    return when((total_a > 0) & (total_b > 0), signum(excess))

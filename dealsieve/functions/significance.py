"""P-values for the drift tests, computed as series expansions in Spark expressions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    exp,
    floor,
    lit,
    log,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

MIN_P_VALUE = 1e-9
SERIES_TERMS = 100

# Below this scaled statistic the Kolmogorov series converges slowly, and its sum is 1 to twelve digits.
MIN_KOLMOGOROV_Z = 0.2


def kolmogorov_p_value(
    statistic: Column, first_size: Column, second_size: Column
) -> Column:
    """Return the asymptotic p-value of a two-sample Kolmogorov-Smirnov statistic."""
    z = statistic * sqrt(
        try_divide(first_size.cast("double") * second_size, first_size + second_size)
    )
    series = aggregate(
        _int_sequence(1, SERIES_TERMS),
        lit(0.0),
        lambda acc, j: acc + 2 * F.pow(-1.0, j - 1) * exp(-2 * F.pow(j * z, 2)),
    )
    return when(z < MIN_KOLMOGOROV_Z, 1.0).otherwise(_clamp_p_value(series))


def chi_square_p_value(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Return the upper-tail probability of the chi-square distribution, or 1 for zero degrees of freedom.

    With y = statistic / 2, the tail is the finite sum of exp(-y) y^s / Gamma(s + 1) over s = 0, 1, ...
    for even degrees, or over s = 1/2, 3/2, ... plus erfc(sqrt y) for odd ones (Abramowitz and Stegun 26.4).
    Terms are computed in log space to avoid overflow and underflow with thousands of degrees of freedom.
    """
    y = statistic / 2
    is_odd = degrees_of_freedom % 2 == 1
    first_power = when(is_odd, 0.5).otherwise(0.0)
    initial = struct(
        when(is_odd, _erfc(sqrt(y))).otherwise(0.0).alias("total"),
        (when(is_odd, log(y) / 2 - math.lgamma(1.5)).otherwise(0.0) - y).alias(
            "log_term"
        ),
    )
    n_terms = floor(degrees_of_freedom / 2)
    tail = aggregate(
        when(n_terms > 0, sequence(lit(1), n_terms)).otherwise(array()),
        initial,
        lambda acc, step: struct(
            (acc["total"] + exp(acc["log_term"])).alias("total"),
            (acc["log_term"] + log(y / (first_power + step))).alias("log_term"),
        ),
        lambda acc: _clamp_p_value(acc["total"]),
    )
    is_degenerate = (degrees_of_freedom < 1) | (statistic <= 0)
    return when(statistic.isNotNull(), when(is_degenerate, 1.0).otherwise(tail))


def _erfc(x: Column) -> Column:
    """Compute the complementary error function for x >= 0: a power series near 0, a continued fraction elsewhere."""
    descending_indices = _int_sequence(SERIES_TERMS, 1)
    series = aggregate(
        descending_indices, lit(1.0), lambda acc, n: 1 + acc * 2 * x * x / (2 * n + 1)
    )
    fraction = aggregate(descending_indices, x, lambda acc, n: x + n / 2 / acc)
    scale = exp(-x * x) / math.sqrt(math.pi)
    return when(x < 2, 1 - 2 * x * scale * series).otherwise(scale / fraction)


def _int_sequence(first: int, last: int) -> Column:
    return sequence(lit(first), lit(last))


def _clamp_p_value(p_value: Column) -> Column:
    return when(p_value < MIN_P_VALUE, 0.0).when(p_value > 1, 1.0).otherwise(p_value)

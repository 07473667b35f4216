"""Sums and ratios that safely handle empty groups and zero denominators."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    greatest,
    lit,
    regr_sxy,
    sqrt,
    try_divide,
    when,
)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def as_double(value: Column | str) -> Column:
    """Cast a column, given by name or as an expression, to double."""
    return _to_column(value).cast("double")


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide without rounding, returning null if the denominator is zero.

    Both operands are cast to double because Spark reduces high-precision decimal division to scale 6.
    """
    return try_divide(as_double(numerator), as_double(denominator))


def sum_or_zero(value: Column | str) -> Column:
    """Sum the values, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum the values of rows that match the condition, returning 0 if there are none."""
    return sum_or_zero(when(condition, _to_column(value)))


def rounded_percent(count: Column, total: Column) -> Column:
    """Return `count` as a percentage of `total`, rounded half up to one decimal place.

    Rounding uses integer arithmetic, so floating-point error cannot affect ties.
    """
    return call_function("div", count * 2000 + total, total * 2) / 10


def pooled_stddev(size: Column, mean: Column, variance: Column) -> Column:
    """Aggregate per-group statistics into the overall sample standard deviation.

    Each row holds one group's size, mean and population variance. The between-group sum of squares
    uses centred products to avoid catastrophic cancellation from subtracting raw sums of squares.
    """
    n_values = F.sum(when(mean.isNotNull(), size))
    overall_mean = ratio(F.sum(size * mean), n_values)
    ss_within = F.sum(size * variance)
    ss_between = regr_sxy(size * mean, mean) - overall_mean * regr_sxy(size, mean)
    return sqrt(ratio(ss_within + greatest(ss_between, lit(0.0)), n_values - 1))

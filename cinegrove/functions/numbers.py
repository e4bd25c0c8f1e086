"""Numeric expressions that handle missing values and empty groups."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_FEATURE_MAGNITUDE = 1e11


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null. Spark otherwise propagates NaN in sums and sorts it highest."""
    return F.nanvl(value, F.lit(None).cast("double"))


def fill_missing(value: Column) -> Column:
    """Replace null and NaN with 0."""
    return F.coalesce(nan_to_null(value), F.lit(0.0))


def clip(value: Column, limit: float = MAX_FEATURE_MAGNITUDE) -> Column:
    """Clamp a value to ``[-limit, limit]``, preserving nulls."""
    return F.when(value < -limit, -limit).when(value > limit, limit).otherwise(value)


def share(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide safely, returning 0 if the denominator is 0 or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def total(amount: Column | str) -> Column:
    """Sum a group, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0))


def split_for_exact_sum(value: Column) -> tuple[Column, Column, Column]:
    """Split a number into a multiple of 2^-8, a multiple of 2^-32, and the remainder.

    For values on the scale of ratings, each part sums without rounding error over billions of rows
    (pre-rounding; Demmel and Nguyen, 2013), so the sums are independent of row order.
    """
    coarse = F.when(
        F.abs(value) < 2.0**52, F.rint(value * 2.0**8) / 2.0**8
    ).otherwise(value)
    fine = F.rint((value - coarse) * 2.0**32) / 2.0**32
    return coarse, fine, value - coarse - fine


def weighted_gini(row_count: Column, good_count: Column) -> Column:
    """Compute the Gini impurity ``2p(1 - p)``, weighted by row count so that it is additive."""
    return share(2.0 * good_count * (row_count - good_count), row_count)


def sorted_quantile(values: Column, fraction: float) -> Column:
    """Compute a quantile of a sorted, non-empty array using linear interpolation."""
    position = (F.size(values) - 1) * fraction
    lower_index = F.floor(position).cast("int")
    lower_value = values[lower_index]
    upper_value = values[F.ceil(position).cast("int")]
    return lower_value + (upper_value - lower_value) * (position - lower_index)


def first_highest(values: Column) -> Column:
    """Return the zero-based index of an array's first maximum (argmax), or null if it has none."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")

"""Null-safe arithmetic. Missing values are always null, never NaN, and flags are never null."""

import math

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinities with null. Spark orders NaN above every number, so it would exceed any threshold."""
    return F.when(F.abs(value) < math.inf, column(value))


def false_if_null(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return F.coalesce(condition, F.lit(False))


def zero_if_null(value: ColumnOrName) -> Column:
    return F.coalesce(value, F.lit(0))


def safe_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is not positive."""
    return F.when(column(denominator) > 0, F.try_divide(numerator, denominator))


def share_where(condition: Column) -> Column:
    """Aggregate function: return the fraction of rows that meet the condition."""
    return F.avg(false_if_null(condition).cast("double"))


def value_range(value: ColumnOrName) -> Column:
    """Aggregate function: return the maximum minus the minimum."""
    return F.max(value) - F.min(value)


def rolling_median(value: ColumnOrName, window: WindowSpec) -> Column:
    """Return the upper median over a small sliding window. Spark's ``median`` does not support sliding frames."""
    sorted_values = F.sort_array(F.collect_list(value).over(window))
    return F.get(sorted_values, F.floor(F.size(sorted_values) / 2).cast("int"))

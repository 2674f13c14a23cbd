"""Aggregate expressions shared by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from aftermath.functions.numbers import nan_to_null


def total(col: Column | str) -> Column:
    """Return the sum, ignoring nulls and NaNs, or 0 if no values remain."""
    return F.coalesce(F.sum(nan_to_null(col)), F.lit(0.0))


def mean(col: Column | str) -> Column:
    """Return the mean, ignoring nulls and NaNs, or null if no values remain."""
    return F.avg(nan_to_null(col))


def stable_mean(col: Column | str) -> Column:
    """Return the mean, avoiding floating-point summation error when all values are equal."""
    return F.when(_is_constant(col), F.min(col)).otherwise(F.avg(col))


def stable_variance(col: Column | str) -> Column:
    """Return the population variance, which is exactly 0 when all values are equal."""
    return F.when(_is_constant(col), 0.0).otherwise(F.var_pop(col))


def rmse(error: Column) -> Column:
    """Return the root mean squared error."""
    return F.sqrt(F.avg(error * error))


def mae(error: Column) -> Column:
    """Return the mean absolute error."""
    return F.avg(F.abs(error))


def r2(error: Column, actual: Column | str) -> Column:
    """Return the coefficient of determination (R-squared), or null if `actual` is constant."""
    return 1 - F.try_divide(F.avg(error * error), stable_variance(actual))


def _is_constant(col: Column | str) -> Column:
    return F.min(col) == F.max(col)

"""Aggregates that are exact on constant input.

Spark merges partial means and variances in floating point, so a constant column can end up with
a variance near 1e-30. Scalers and test statistics divide by that value and need an exact zero.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_constant(value: Column) -> Column:
    """Return whether all values are equal, or null if there are no values."""
    return F.min(value) == F.max(value)


def mean(value: Column) -> Column:
    """Return the mean, with no rounding error for a constant column."""
    return F.when(is_constant(value), F.min(value)).otherwise(F.avg(value))


def population_variance(value: Column) -> Column:
    """Return the population variance, which is exactly zero for a constant column."""
    return F.when(is_constant(value), 0.0).otherwise(F.var_pop(value))


def sample_stddev(value: Column) -> Column:
    """Return the sample standard deviation, or null for fewer than two values."""
    return F.when(is_constant(value) & (F.count(value) > 1), 0.0).otherwise(
        F.stddev_samp(value)
    )


def sum_of_squares(value: Column) -> Column:
    """Return the sum of squared deviations from the mean."""
    return population_variance(value) * F.count(value)

"""Numeric helpers for the 32-bit property values."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(value: Column) -> Column:
    """True when a value is neither NULL nor NaN."""
    return value.isNotNull() & ~F.isnan(value)


def usable_double(value: Column) -> Column:
    """The value widened to double, NULL when NULL or NaN."""
    v = value.cast("double")
    return F.when(usable(v), v)


def float_threshold(threshold: float) -> Column:
    """A threshold rounded to 32-bit float, so it compares like the stored values."""
    return F.lit(float(threshold)).cast("float")


def missing_last(value: Column) -> Column:
    """Sort key that is 1 for NULL or NaN, so they sort after every number in both directions."""
    return F.when(usable(value), F.lit(0)).otherwise(F.lit(1))

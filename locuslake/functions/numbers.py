"""Checks and arithmetic on the numeric columns of an association."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Genome-wide significance (p = 5e-8) as -log10(p) and as |z|, and p = 0.05 as |z|.
GENOME_WIDE_MLOGP = 7.3
GENOME_WIDE_Z = 5.4513
NOMINAL_Z = 1.95996


def is_finite(column: str) -> Column:
    """Check that the value is neither NaN nor infinite.

    A range check supports predicate pushdown, and excludes NaN as Spark sorts it above infinity.
    """
    return (F.col(column) > -math.inf) & (F.col(column) < math.inf)


def finite(column: str) -> Column:
    """Return the value if it is finite, otherwise null."""
    return F.when(is_finite(column), F.col(column))


def is_proportion(column: str) -> Column:
    return F.col(column).between(0.0, 1.0)


def is_significant(column: str = "mlogp") -> Column:
    return (F.col(column) >= GENOME_WIDE_MLOGP) & (F.col(column) < math.inf)


def has_standard_error() -> Column:
    return (F.col("se") > 0.0) & (F.col("se") < math.inf)


def has_effect() -> Column:
    """Check that `beta / se` is well defined: both are finite and `se` is positive."""
    return is_finite("beta") & has_standard_error()


def z_score(effect_column: str = "beta") -> Column:
    return F.try_divide(F.col(effect_column), F.col("se"))


def floor_to(value: Column, width: int) -> Column:
    """Round an integer down to the nearest multiple of `width`."""
    return value - F.pmod(value, F.lit(width))


def zero_below(value: Column, threshold: float) -> Column:
    """Replace values below `threshold` with 0 to suppress floating-point noise."""
    return F.when(value < threshold, 0.0).otherwise(value)

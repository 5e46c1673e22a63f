"""Numeric helpers that handle extreme logged values without overflow errors in ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def wide(name: str) -> Column:
    """Cast an integer column to long, so that sums, differences and absolute values cannot overflow."""
    return F.col(name).cast("long")


def try_cast_int(value: Column) -> Column:
    """Cast a long to int, returning null on overflow."""
    return value.try_cast("int")


def floor_to_multiple(value: Column, step: int) -> Column:
    """Round an integer toward negative infinity to a multiple of ``step``."""
    return value - F.pmod(value, F.lit(step))


def have_opposite_signs(left: Column, right: Column) -> Column:
    """Return whether one value is negative and the other positive. False if either is zero."""
    return F.signum(left) * F.signum(right) < 0


def clamp(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))

"""Numeric column expressions with consistent handling of null, NaN and infinite values."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide, when

# Computed values within this tolerance count as equal, so floating-point noise triggers no signal.
NOISE_TOLERANCE = 1e-6
# For the same reason, values are rounded to this many decimal places before ranking.
DECIMALS = 6


def is_finite(value: Column | str) -> Column:
    """Return true for a finite number, false for NaN or infinity, and null for null."""
    return F.abs(value) < math.inf


def is_positive(value: Column) -> Column:
    """Return true for a finite positive number. NaN fails, as Spark orders it above infinity."""
    return (value > 0) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    """Cast the value to double, replacing NaN and infinities with null."""
    number = value.cast("double")
    return when(is_finite(number), number)


def exceeds(value: Column | float, other: Column | float) -> Column:
    """Return true where ``value`` exceeds ``other`` by more than ``NOISE_TOLERANCE``."""
    return value - other > NOISE_TOLERANCE


def percent_change(value: Column, base: Column) -> Column:
    """Return the percent change from ``base`` to ``value``, or null when the base is zero."""
    return 100 * (try_divide(value, base) - 1)


def clip(value: Column, low: float, high: float) -> Column:
    """Clip a value to the range ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def total(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of the given columns."""
    return reduce(operator.add, terms)


def varies(value: Column | str) -> Column:
    """Return an aggregate that is true if the values differ. Unlike a variance, it is exact."""
    return F.min(value) < F.max(value)

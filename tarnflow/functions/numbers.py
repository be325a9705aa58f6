"""Numeric parsing and validation for untrusted strings and sensor data."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal with optional sign, point, exponent and surrounding spaces. Spark's cast alone would
# also accept "NaN", "1d" and hexadecimal floats.
_DECIMAL_PATTERN = r"\A *+[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)? *+\z"


def is_finite(value: Column) -> Column:
    """Check that ``value`` is neither infinite nor NaN, which Spark orders above infinity. Null input gives null."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace infinities and NaN with null so that aggregates skip them."""
    return F.when(is_finite(value), value)


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a double, or return null if it is invalid or not finite."""
    return F.when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))

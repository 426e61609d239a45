"""Numeric helpers: NaN handling, white space and decimal text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number written as text: optional sign, digits, optional fraction and exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL so that aggregates and comparisons treat it as missing."""
    return F.nanvl(c, F.lit(None).cast("double"))


# White space that JSON and CSV text may carry around a value.
_SPACE = " \t\n\r\f\u000b"


def strip_space(text: Column) -> Column:
    """Text without surrounding white space (spaces, tabs, line ends)."""
    return F.trim(text, F.lit(_SPACE))


def parse_decimal(text: Column) -> Column:
    """Trimmed text read as a finite double, NULL when empty or not a number."""
    t = strip_space(text)
    # Text matching the pattern casts to a finite value or, on overflow, to an infinity.
    value = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)

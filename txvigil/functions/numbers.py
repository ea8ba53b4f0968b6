"""Column expressions for numbers read from loosely typed JSON."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A JSON number, or a decimal number written inside a string.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def lenient_double(text: Column) -> tuple[Column, Column]:
    """Read a measure that arrived as JSON text.

    Returns ``(value, bad)``.  Null and the empty string give a null value that
    is not bad; a decimal number gives its double; any other text (words,
    NaN, infinity, objects, booleans) and numbers that overflow a double give
    null and ``bad`` true.
    """
    as_double = text.try_cast("double")
    finite = as_double.isNotNull() & ~F.isnan(as_double) & (F.abs(as_double) < F.lit(float("inf")))
    ok = text.rlike(DECIMAL_TEXT) & finite
    value = F.when(ok, as_double)
    bad = F.when(text.isNull() | (text == ""), F.lit(False)).otherwise(~ok)
    return value, bad


def half_up_2(x: Column) -> Column:
    """Round a double to two places, halves away from zero, on its decimal
    text (the shortest representation), not on its binary value."""
    return F.round(x, 2)


def truncate_to_int(x: Column) -> Column:
    """Truncate toward zero; null outside the 32-bit signed range."""
    return x.try_cast("int")


def half_up_to_int(x: Column) -> Column:
    """Round to an integer with halves toward positive infinity; null outside
    the 32-bit signed range."""
    return F.floor(x + F.lit(0.5)).try_cast("int")


def strict_int(text: Column) -> Column:
    """A base-10 integer (optional sign) surrounded by optional spaces, within
    32 bits; anything else is null."""
    t = F.trim(text)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))

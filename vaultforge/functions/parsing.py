"""Number recognition and parsing of numbers that arrive as text.

A text is a number when, after trimming spaces, it is an optional sign, digits
with an optional decimal fraction, or that in exponent form. Anything else,
including the empty string, is not a number and parses to NULL. Parsing rounds
half away from zero (Spark's decimal casts round HALF_UP on the magnitude).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expression for a number written as text, spaces allowed around it.
NUMBER_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
# A number whose digits are all zero, whatever its exponent.
ZERO_PATTERN = r"^ *[+-]?(0+(\.0*)?|\.0+)([eE][+-]?[0-9]+)? *\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number(c: Column | str) -> Column:
    """True when the text is a number; False for NULL and for anything else."""
    return F.coalesce(_col(c).rlike(NUMBER_PATTERN), F.lit(False))


def _zero(c: Column) -> Column:
    # Spark's text-to-decimal cast refuses a zero with a large exponent ('0E40')
    # as too wide, although its value is 0.
    return F.coalesce(c.rlike(ZERO_PATTERN), F.lit(False))


def parse_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """Parse to decimal(precision, scale), rounding once; NULL on junk or overflow."""
    c = _col(c)
    target = f"decimal({precision},{scale})"
    return F.when(_zero(c), F.lit(0).cast(target)).when(is_number(c), F.trim(c).try_cast(target))


def parse_whole(c: Column | str) -> Column:
    """Parse to a whole bigint, rounding half away from zero; NULL on junk or overflow."""
    c = _col(c)
    parsed = F.trim(c).try_cast("decimal(38,0)").try_cast("bigint")
    return F.when(_zero(c), F.lit(0).cast("bigint")).when(is_number(c), parsed)

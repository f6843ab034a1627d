"""Number parsing and return arithmetic as Spark column expressions.

All of it stays in the JVM: regular expressions decide what counts as a
number, ``try_cast`` converts, and nothing raises under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal literal: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.  Anything else -- words, "NaN", "inf", hex,
# Java suffixes such as "1d" -- is not a number.
DECIMAL_LITERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# An optional sign and digits only.
INTEGER_LITERAL = r"^[+-]?[0-9]+$"

# Exact decimal wide enough for any epoch value a BIGINT can hold, with room to
# see a fractional millisecond.
_EXACT = "decimal(38,18)"


def strip_space(col: Column) -> Column:
    """Remove surrounding white space (blanks, tabs, line breaks)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def lenient_double(col: Column) -> Column:
    """Text to DOUBLE: trimmed decimal literals only, everything else null."""
    text = strip_space(col.cast("string"))
    return F.when(text.rlike(DECIMAL_LITERAL), text.try_cast("double"))


def lenient_epoch_ms(col: Column) -> tuple[Column, Column]:
    """Text to epoch milliseconds.

    Returns ``(millis, fractional)``: ``millis`` is the integer when the text is
    an integral decimal literal ("1706231400000.0" included) and null
    otherwise; ``fractional`` is true exactly when the literal has a non-zero
    fractional part.
    """
    text = strip_space(col.cast("string"))
    exact = F.when(text.rlike(DECIMAL_LITERAL), text.try_cast(_EXACT))
    fractional = F.coalesce(exact != F.floor(exact), F.lit(False))
    millis = F.when(~fractional, exact.try_cast("bigint"))
    return millis, fractional


def nan_to_null(col: Column) -> Column:
    """Spark keeps NaN as an ordinary value; the jobs treat it as missing."""
    return F.when(~F.isnan(col), col)


def safe_return(current: Column, future: Column) -> Column:
    """Simple return ``(future - current) / current`` in DOUBLE.

    Zero when the base is null or zero, when the future is missing, or when the
    result is not finite.  A future of 0 is valid and gives -1.
    """
    ret = F.try_divide(future - current, current)
    finite = ~F.isnan(ret) & (F.abs(ret) != F.lit(float("inf")))
    return F.when(current.isNull() | (current == 0) | future.isNull(), F.lit(0.0)).when(
        ret.isNull() | ~finite, F.lit(0.0)
    ).otherwise(ret)


def to_label(ret: Column) -> Column:
    """Narrow a DOUBLE return to the stored FLOAT (beyond range -> infinity)."""
    return ret.cast("float")

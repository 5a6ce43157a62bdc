"""Lenient number parsing that never throws under ANSI mode.

Spark's ANSI casts raise on bad input and ``try_cast`` alone is not lenient in
the right places (``'12.0'`` is not a long, ``'1e3'`` and ``'NaN'`` are
doubles), so each parser extracts the exact grammar it accepts with one
anchored regular expression and casts only what matched. Leading and trailing
characters U+0000 to U+0020 are ignored; anything else, including an empty
value, gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EDGE = r"[\x00-\x20]*"
# A decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_TEXT = rf"^{_EDGE}([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?){_EDGE}\z"
# A whole number, optionally followed by a fraction that is dropped; group 1 is the integer part.
INTEGER_TEXT = rf"^{_EDGE}([+-]?[0-9]+)(?:\.[0-9]*)?{_EDGE}\z"
# Only the ignorable edge characters, or nothing at all.
BLANK_TEXT = rf"^{_EDGE}\z"

_DOUBLE_MAX = 1.7976931348623157e308


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _matched(col: Column | str, pattern: str) -> Column:
    return F.nullif(F.regexp_extract(_col(col), pattern, 1), F.lit(""))


def is_blank_text(col: Column | str) -> Column:
    """True for NULL and for text made only of U+0000-U+0020 characters."""
    return F.coalesce(_col(col).rlike(BLANK_TEXT), F.lit(True))


def parse_double(col: Column | str) -> Column:
    """A decimal number as a finite double; NaN, infinity, overflow and other text give NULL."""
    value = _matched(col, DECIMAL_TEXT).try_cast("double")
    return F.when(F.abs(value) <= F.lit(_DOUBLE_MAX), value)


def parse_int(col: Column | str) -> Column:
    """A decimal number truncated toward zero to an int; NULL outside the int range."""
    return _matched(col, DECIMAL_TEXT).try_cast("double").try_cast("int")


def parse_long(col: Column | str) -> Column:
    """The integer part of ``[sign]digits[.digits]`` as a bigint, exact beyond 2^53.

    Exponents and any other text give NULL, as does a value outside bigint.
    """
    return _matched(col, INTEGER_TEXT).try_cast("bigint")

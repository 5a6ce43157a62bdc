"""Bucketing and exact rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bucket(col: Column | str, width: int = 10) -> Column:
    """``x - x mod width``: the start of the bucket holding ``x`` (a decade for years)."""
    column = F.col(col) if isinstance(col, str) else col
    return (column - F.pmod(column, F.lit(width))).cast("int")


def ratio_half_up(numerator: Column, denominator: Column, digits: int = 4) -> Column:
    """``numerator / denominator`` rounded half up to ``digits`` decimals, exactly.

    Both sides are non-negative counts. The rounded value is
    ``floor((2 * n * 10^d + m) / (2 * m)) / 10^d``; the floor division is done
    on longs and decimals, so no binary fraction sits between the exact ratio
    and its rounding. NULL when the denominator is 0 or NULL.
    """
    scale = 10**digits
    n = numerator.cast("bigint")
    m2 = denominator.cast("bigint") * F.lit(2)
    x = n * F.lit(2 * scale) + denominator.cast("bigint")
    whole = ((x - F.pmod(x, m2)).cast("decimal(38,0)") / m2.cast("decimal(38,0)")).cast("bigint")
    return F.when(m2 > 0, whole.cast("double") / F.lit(float(scale)))

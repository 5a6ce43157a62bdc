"""Missing-value tests used by the quality profile."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_blank(col: Column | str) -> Column:
    """True when a string is empty once leading and trailing U+0020 spaces are removed.

    Spark's ``trim`` strips only U+0020, so U+3000 and tabs count as content.
    """
    return F.trim(F.col(col) if isinstance(col, str) else col) == ""


def is_missing(col: str, dtype: str, sentinel: object | None = None) -> Column:
    """True for NULL, for a blank string, and for ``sentinel`` when one is given."""
    column = F.col(col)
    missing = column.isNull()
    if dtype == "string":
        missing = missing | is_blank(column)
    if sentinel is not None:
        missing = missing | (column == F.lit(sentinel))
    return F.coalesce(missing, F.lit(True))

"""One row per key, chosen by an order, with map-side combining."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def winner_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep, for every key, the row that is largest in ``order`` (compared column by column).

    NULL ranks below every value. Remaining ties are broken by the other
    columns, so the result is deterministic. This is an aggregation, not a
    window: each task first reduces its own rows to one per key before the
    shuffle, so a key holding a large share of the rows costs no more than any
    other.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in [*order, *rest]])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in [*order, *rest]]).select(
        *df.columns
    )

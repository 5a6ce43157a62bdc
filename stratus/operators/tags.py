"""Multi-valued tag fields ('a/b/c') and statistics over them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions.text import split_tags


def explode_tags(df: DataFrame, col: str, out: str, sep: str = "/") -> DataFrame:
    """One row per trimmed, non-empty tag of ``col``; a tag repeated within a row gives repeated rows."""
    return df.withColumn(out, F.explode(split_tags(col, sep)))


def group_stats(
    df: DataFrame,
    keys: str | Sequence[str],
    value: str = "rating_score",
    digits: int = 2,
    count_name: str = "cnt",
    mean_name: str = "avg_rating",
) -> DataFrame:
    """Row count and mean of ``value`` (rounded half up) per group, combined map-side before the shuffle."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name), F.round(F.avg(value), digits).alias(mean_name)
    )


def tag_pairs(df: DataFrame, col: str, sep: str = "/") -> DataFrame:
    """How many rows hold each unordered pair of distinct tags: ``genre_a, genre_b, cnt``.

    Pairs are formed inside each row from its sorted distinct tags, so the work
    per row is bounded by that row's own tag count, and the counts are then
    combined per pair like any aggregate.
    """
    tags = F.array_sort(F.array_distinct(split_tags(col, sep)))
    with_tags = df.select(tags.alias("_tags"))
    n = F.size("_tags")
    pairs = F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
            lambda i: F.transform(
                F.slice("_tags", i + 1, F.greatest(n - i, F.lit(0))),
                lambda b: F.struct(F.element_at("_tags", i).alias("genre_a"), b.alias("genre_b")),
            ),
        )
    )
    exploded = with_tags.where(n >= 2).select(F.explode(pairs).alias("_pair"))
    return exploded.groupBy(F.col("_pair.genre_a").alias("genre_a"), F.col("_pair.genre_b").alias("genre_b")).agg(
        F.count(F.lit(1)).alias("cnt")
    )

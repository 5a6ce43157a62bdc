"""Top-k, best row per group, and comparison with group means."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, order: Sequence[Column], n: int = 10, rank: str | None = "rank") -> DataFrame:
    """The first ``n`` rows in ``order``, optionally numbered 1..n in a ``rank`` column.

    ``order`` should end in a unique key so ties cannot reorder results. The
    filter on ``row_number`` lets Spark keep only the best ``n`` rows of each
    task before they meet in one partition, so no full sort takes place.
    """
    numbered = df.withColumn("_rank", F.row_number().over(Window.orderBy(*order)))
    limited = numbered.where(F.col("_rank") <= n)
    if rank is None:
        return limited.drop("_rank")
    return limited.withColumnRenamed("_rank", rank).select(rank, *df.columns)


def top_per_group(
    df: DataFrame, group: str | Sequence[str], order: Sequence[Column], k: int = 1, rank: str | None = None
) -> DataFrame:
    """The first ``k`` rows of every group in ``order``, numbered in ``rank`` when it is given.

    Spark plans the ``row_number <= k`` filter with a per-task group limit
    ahead of the shuffle, so a large group sends only ``k`` rows per task.
    """
    groups = [group] if isinstance(group, str) else list(group)
    window = Window.partitionBy(*groups).orderBy(*order)
    limited = df.withColumn("_rn", F.row_number().over(window)).where(F.col("_rn") <= k)
    return limited.drop("_rn") if rank is None else limited.withColumnRenamed("_rn", rank)


def group_mean(df: DataFrame, key: str | Column, value: str, name: str = "group_mean", key_name: str | None = None) -> DataFrame:
    """Unrounded mean of ``value`` per group."""
    key_col = F.col(key) if isinstance(key, str) else key
    alias = key_name or (key if isinstance(key, str) else "group_key")
    return df.groupBy(key_col.alias(alias)).agg(F.avg(value).alias(name))


def above_group_mean(
    df: DataFrame,
    key: str,
    value: str,
    support: str,
    at_least: int,
    bounded_groups: bool = False,
) -> DataFrame:
    """Rows with ``support >= at_least`` whose ``value`` beats the mean of their group.

    The mean is taken over all rows of the group, before the support filter,
    and joined back on the key. Pass ``bounded_groups=True`` only when the
    number of groups has a known small bound; the means are then broadcast
    and the large side is never shuffled (a shuffle on few keys would also be
    badly skewed). Otherwise adaptive execution measures the aggregated side
    at run time and broadcasts it only when it is small.
    """
    means = group_mean(df, key, value, name="_group_mean")
    joined = df.join(F.broadcast(means) if bounded_groups else means, key, "inner")
    return joined.where((F.col(support) >= at_least) & (F.col(value) > F.col("_group_mean")))


def bucket_trend(df: DataFrame, col: str, value: str, width: int = 10, digits: int | None = 2,
                 bucket_name: str = "decade", mean_name: str = "avg_rating") -> DataFrame:
    """Row count and mean of ``value`` per bucket ``col - col mod width``, in bucket order.

    ``digits=None`` leaves the mean unrounded. Empty buckets have no row.
    """
    bucketed = df.withColumn(bucket_name, (F.col(col) - F.pmod(F.col(col), F.lit(width))).cast("int"))
    mean = F.avg(value) if digits is None else F.round(F.avg(value), digits)
    return bucketed.groupBy(bucket_name).agg(F.count(F.lit(1)).alias("cnt"), mean.alias(mean_name)).orderBy(bucket_name)

"""Memory history beyond the retention of raw samples: a stored hourly summary per series.

Each stored row is one hour of one series: its summary, and the samples behind it as a
packed list. With the list, a sample that arrives late, or a second time, corrects its
hour exactly instead of counting twice, however the samples were dealt into batches.
Rows are stored by hour, so a batch rewrites only the hours that it has samples of.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.time import epoch_micros, grid_floor
from stratus.operators.series import MEMORY_SERIES, label
from stratus.sources.merge import merge_rows, read_bucketed, write_bucketed

HOUR_MICROS = 3_600_000_000
#: Stored hours are dealt into so many buckets; a batch rewrites the buckets of its hours.
BUCKETS = 168
SUMMARY = ["samples", "min_bytes", "max_bytes", "mean_bytes", "last_bytes"]


def hourly(samples: DataFrame) -> DataFrame:
    """One row per series and hour with its summary and its ``points``, from rows ``*series, ts, value``.

    Samples of a series with the same ``ts`` count once, with their largest value.
    Null labels read as '', and NaN and null values are left out.
    """
    kept = samples.where(F.col("value").isNotNull() & ~F.isnan("value"))
    hour = F.timestamp_micros(grid_floor(epoch_micros("ts"), HOUR_MICROS)).alias("hour")
    once = kept.groupBy(*[label(c).alias(c) for c in MEMORY_SERIES], hour, "ts").agg(F.max("value").alias("value"))
    return once.groupBy(*MEMORY_SERIES, "hour").agg(
        F.count(F.lit(1)).alias("samples"), F.min("value").alias("min_bytes"), F.max("value").alias("max_bytes"),
        F.avg("value").alias("mean_bytes"), F.max_by("value", "ts").alias("last_bytes"), F.collect_list(F.struct("ts", "value")).alias("points"),
    )


def start_summary(spark: SparkSession, path: str, samples: DataFrame, buckets: int = BUCKETS) -> None:
    """Store the summary of a first batch, which may be empty, as a new table."""
    write_bucketed(hourly(samples), path, "hour", buckets)


def update_summary(spark: SparkSession, path: str, samples: DataFrame) -> None:
    """Bring the stored summary up to date with a batch; a batch that was there before changes nothing."""
    again = lambda rows: hourly(rows.select(*MEMORY_SERIES, F.inline("points")))
    merge_rows(spark, path, hourly(samples), "hour", again)


def memory_summary(spark: SparkSession, path: str) -> DataFrame:
    """The stored summary, one row per series and hour."""
    return read_bucketed(spark, path).select(*MEMORY_SERIES, "hour", *SUMMARY)

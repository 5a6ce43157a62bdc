"""Sinks that keep running results on storage, safe across restarts.

Aggregations without a watermark run in update mode: every micro-batch
emits the keys whose totals changed. ``start_update_log`` appends those rows
to a table partitioned by batch id, overwriting the batch's own partition,
so a batch replayed after a failure replaces rather than duplicates its
rows. ``latest_totals`` reads the current value of every key back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

BATCH_COLUMN = "batch_id"


def start_update_log(
    updates: DataFrame,
    path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start writing an update-mode aggregation's changed rows to ``path``, one partition per batch."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn(BATCH_COLUMN, F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COLUMN)
            .parquet(path)
        )

    writer = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def latest_totals(
    spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str], schema: StructType | None = None
) -> DataFrame:
    """The latest value of every key in an update log (the row from the highest batch id).

    When no batch has been written yet, the result is empty, with ``schema``
    (the updates' schema) when it is given.
    """
    try:
        log = spark.read.parquet(path)
    except AnalysisException as missing:
        if schema is None or missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], schema).select(*keys, *values)
    latest = F.max_by(F.struct(*[F.col(v) for v in values]), F.col(BATCH_COLUMN)).alias("_latest")
    if keys:
        grouped = log.groupBy(*keys).agg(latest)
    else:
        grouped = log.agg(latest)
    return grouped.select(*keys, *[F.col(f"_latest.{v}").alias(v) for v in values])


def start_append(
    rows: DataFrame, path: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Start writing a watermarked (append-mode) result to Parquet files with exactly-once commits."""
    writer = rows.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(path)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything that was there when it started."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()

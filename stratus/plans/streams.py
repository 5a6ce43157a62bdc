"""Streaming queries run over a table's files until caught up, then read back from their sinks.

Every run gets a fresh checkpoint and output folder below the shared folder.
To keep a job running instead, build the same stream with
``stratus.streaming`` and start it with a processing-time trigger on a fixed
checkpoint folder; a restart then resumes from the saved offsets and state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.session import run_dir
from stratus.streaming import counters, windows
from stratus.streaming.sinks import latest_totals, run_to_end, start_append, start_update_log
from stratus.streaming.sources import stream_table


def run_update_log(spark: SparkSession, updates: DataFrame, name: str, keys: list[str], values: list[str], folder: str | None = None) -> DataFrame:
    """Run an update-mode aggregation to the end of its input and return the latest totals."""
    folder = folder or run_dir(spark, name)
    run_to_end(start_update_log(updates, f"{folder}/out", f"{folder}/checkpoint"))
    return latest_totals(spark, f"{folder}/out", keys, values, updates.schema)


def run_append(spark: SparkSession, rows: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Run an append-mode (watermarked) query to the end of its input and return everything it emitted."""
    folder = folder or run_dir(spark, name)
    run_to_end(start_append(rows, f"{folder}/out", f"{folder}/checkpoint"))
    return spark.read.schema(rows.schema).parquet(f"{folder}/out")


def visit_counter_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The durable running visit count over the request log read as a stream."""
    stream = stream_table(spark, source_dir, "request_log")
    return run_update_log(spark, counters.visit_counter(stream), "visit_counter", [], ["visits"])


def outcome_tally_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """The running per-path success and failure tally over the request log read as a stream."""
    stream = stream_table(spark, source_dir, "request_log")
    return run_update_log(
        spark, counters.outcome_tally(stream), "outcome_tally", ["path"], ["ok_requests", "failed_requests", "total_requests"]
    )


def word_count_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running word counts over the text lines read as a stream."""
    stream = stream_table(spark, source_dir, "text_lines")
    return run_update_log(spark, counters.word_counts(stream), "word_count", ["word"], ["cnt"])


def request_window_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-path requests and failures in one-minute windows, emitted as the watermark closes them."""
    stream = stream_table(spark, source_dir, "request_log")
    return run_append(spark, windows.request_window_counts(stream), "request_windows")


def stream_utilisation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-node CPU utilisation kept current over the counter samples, each window emitted once closed."""
    stream = stream_table(spark, source_dir, "cpu_samples")
    return run_append(spark, windows.stream_utilisation(stream), "stream_utilisation")

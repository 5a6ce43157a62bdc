"""Questions about the web tier's access log (the ``request_log`` table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.functions.time import epoch_micros, to_micros
from stratus.operators import requests as ops, traffic
from stratus.operators.series import cpu_utilisation
from stratus.plans.metrics import CPU_TARGET, SPAN_END, cpu_samples
from stratus.sources.tables import read_table

LOG_TABLE = "request_log"
LOAD_REPORT_START = "2026-03-02 08:00:00"


def request_log(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, LOG_TABLE)


def distinct_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """The access log with repeated lines removed."""
    return ops.distinct_requests(request_log(spark, source_dir))


def visit_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total page visits."""
    return ops.visit_count(request_log(spark, source_dir))


def visits_per_pod(spark: SparkSession, source_dir: str) -> DataFrame:
    """Page visits served by each backend pod."""
    return ops.visits_per_pod(request_log(spark, source_dir))


def outcome_tally(spark: SparkSession, source_dir: str) -> DataFrame:
    """Successful, failed and total requests per path."""
    return ops.outcome_tally(request_log(spark, source_dir))


def load_test_tally(spark: SparkSession, source_dir: str) -> DataFrame:
    """Successful, failed and total requests to the compute endpoint, as a load generator reports them."""
    return ops.outcome_tally(request_log(spark, source_dir), path=ops.COMPUTE_PATH)


def distinct_clients_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct requests and estimated distinct clients per hour and backend pod."""
    return ops.distinct_clients_approx(request_log(spark, source_dir))


def active_backends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backend pods serving traffic, and their requests, per minute."""
    return ops.active_backends(request_log(spark, source_dir))


def request_latency_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile latency per path."""
    return ops.latency_quantiles(request_log(spark, source_dir))


def client_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each client's sessions: how long clients stay, and how many requests and page visits they make."""
    return traffic.client_sessions(request_log(spark, source_dir))


def peak_concurrency(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most requests each backend pod had in flight at once, per minute."""
    return traffic.peak_concurrency(request_log(spark, source_dir))


def load_test_report(spark: SparkSession, source_dir: str, start: str = LOAD_REPORT_START, end: str = SPAN_END) -> DataFrame:
    """Requests and failures at the compute endpoint beside the nodes' CPU utilisation, for every minute of the span."""
    begin, stop = to_micros(start), to_micros(end)
    log = request_log(spark, source_dir).where(ops.on_path("path", ops.COMPUTE_PATH))
    requests = log.select("request_id", epoch_micros("ts").alias("us"), (~ops.succeeded()).alias("failed")).distinct()
    utilisation = cpu_utilisation(cpu_samples(spark, source_dir), begin + traffic.MINUTE, stop, step="1 minute")
    return traffic.load_report(requests, utilisation, begin, stop, CPU_TARGET)

"""Dashboard questions over scraped metric samples (``cpu_samples`` and ``mem_samples``).

Evaluation instants are always explicit. The defaults below are the span
the sample tables cover: six hours stepped every 30 seconds, with the
dashboard panels looking at the last 30 minutes of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.operators import availability
from stratus.operators import series as ops
from stratus.sources.tables import read_table

CPU_TABLE = "cpu_samples"
MEMORY_TABLE = "mem_samples"

# First and last evaluation instants of the monitored span (UTC), and the start of the panels' last 30 minutes.
SPAN_START = "2026-03-02 08:00:30"
SPAN_END = "2026-03-02 14:00:00"
PANEL_START = "2026-03-02 13:30:00"

# The memory panel's label filter: watched namespaces, and only series that belong to a named pod.
WATCHED_NAMESPACES = "default|monitoring|spark-operator"

# The CPU utilisation, in percent, above which the autoscaler adds pods.
CPU_TARGET = 60.0

# Memory limits, in MiB, of the web application's containers in the namespace `default`.
MEMORY_LIMITS = {"backend": 512, "redis": 256, "frontend": 128}


def cpu_samples(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, CPU_TABLE)


def memory_samples(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, MEMORY_TABLE)


def watched_pods(samples: DataFrame) -> DataFrame:
    return ops.select_series(samples, ne={"pod": ""}, regex={"namespace": WATCHED_NAMESPACES})


def select_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Memory samples of the watched namespaces that belong to a named pod."""
    return watched_pods(memory_samples(spark, source_dir))


def counter_rate(spark: SparkSession, source_dir: str, start: str = SPAN_START, end: str = SPAN_END) -> DataFrame:
    """Per-second rate of every CPU counter series over trailing five-minute windows, every 30 seconds."""
    return ops.counter_rate(cpu_samples(spark, source_dir), start, end)


def cpu_utilisation(spark: SparkSession, source_dir: str, start: str = SPAN_START, end: str = SPAN_END) -> DataFrame:
    """CPU utilisation in percent per node, every 30 seconds over the span."""
    return ops.cpu_utilisation(cpu_samples(spark, source_dir), start, end)


def cpu_dashboard_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """The CPU panel: utilisation per node every 30 seconds over the last 30 minutes."""
    return ops.cpu_utilisation(cpu_samples(spark, source_dir), PANEL_START, SPAN_END)


def latest_sample(spark: SparkSession, source_dir: str, at: str = SPAN_END) -> DataFrame:
    """The last value of every memory series at the end of the span, looking back five minutes."""
    return ops.latest_sample(memory_samples(spark, source_dir), at)


def memory_dashboard_panel(spark: SparkSession, source_dir: str, at: str = SPAN_END) -> DataFrame:
    """The memory panel: the ten pods with the largest working set, in MiB, at the end of the span."""
    latest = ops.latest_sample(select_series(spark, source_dir), at)
    return ops.top_gauges(latest, "pod", 10)


def pod_memory_ranking(spark: SparkSession, source_dir: str, start: str = SPAN_START, end: str = SPAN_END) -> DataFrame:
    """The memory panel's top ten pods at every 30-second step of the span."""
    return ops.gauge_ranking(select_series(spark, source_dir), start, end)


def counter_resets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resets and covered time range of every CPU counter series."""
    return ops.counter_resets(cpu_samples(spark, source_dir))


def cpu_mode_share(spark: SparkSession, source_dir: str, start: str = SPAN_START, end: str = SPAN_END) -> DataFrame:
    """Share of CPU time per mode (idle, user, system, iowait, ...) per node, every 30 seconds, in percent."""
    return ops.mode_share(ops.counter_rate(cpu_samples(spark, source_dir), start, end))


def node_memory_usage(spark: SparkSession, source_dir: str, start: str = SPAN_START, end: str = SPAN_END) -> DataFrame:
    """Working-set memory of each node in MiB, every 30 seconds: that of its root cgroup, which covers all others."""
    return ops.gauge_grid(ops.select_series(memory_samples(spark, source_dir), eq={"id": "/"}), start, end, "node")


def time_above_cpu_target(spark: SparkSession, source_dir: str, target: float = CPU_TARGET) -> DataFrame:
    """How long each node spends above the autoscaler's CPU target, in total and at a stretch."""
    return ops.time_above(cpu_utilisation(spark, source_dir), target)


def memory_limit_headroom(spark: SparkSession, source_dir: str) -> DataFrame:
    """How close the web application's containers came to their memory limits."""
    samples = ops.select_series(memory_samples(spark, source_dir), eq={"namespace": "default"})
    return ops.peak_against_limit(samples, MEMORY_LIMITS)


def node_outages(spark: SparkSession, source_dir: str) -> DataFrame:
    """When each node was down or out of reach, for how long, and whether it had rebooted."""
    return availability.node_outages(cpu_samples(spark, source_dir))


def workload_memory_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each workload cost the cluster in memory, in GiB-hours over all its pods."""
    return availability.workload_memory_hours(memory_samples(spark, source_dir))

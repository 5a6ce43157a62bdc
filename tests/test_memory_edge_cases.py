"""Hand-built memory samples for the dashboard's label filter and latest-value rules (made-up series)."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest

from stratus.operators import series as ops
from stratus.plans.metrics import watched_pods

AT = datetime(2026, 3, 2, 14, 0, tzinfo=timezone.utc)
MIB = 1024 * 1024
SCHEMA = "namespace string, pod string, container string, node string, id string, ts timestamp, value double, received_at timestamp"


def sample(ns, pod, container, seconds_before, mib, series_id="c1"):
    ts = AT - timedelta(seconds=seconds_before)
    return (ns, pod, container, "n1", series_id, ts, float(mib) * MIB, ts)


@pytest.fixture(scope="module")
def samples(spark):
    rows = [
        sample("default", "web", "app", 10, 100),
        sample("default", "web", "app", 40, 90),  # older than the latest: ignored
        sample("monitoring", "web", "exporter", 20, 5),  # same pod name, other namespace: merged
        sample("default-staging", "web", "app", 10, 1000),  # namespace must match wholly
        sample("Default", "api", "app", 10, 1000),  # case-sensitive
        sample("default", "", None, 10, 1000),  # empty pod
        sample(None, None, None, 10, 1000),  # node-level series
        sample("spark-operator", "op", "c", 299, 7),  # just inside the five-minute lookback
        sample("spark-operator", "gone", "c", 300, 9),  # exactly five minutes old: outside
        sample("monitoring", "nan", "c", 5, float("nan")),  # only a NaN sample in the lookback
        sample("monitoring", "nan", "c", 50, 3),
        sample("monitoring", "later", "c", -30, 50),  # after the instant
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_label_filter(samples):
    kept = {(r.namespace, r.pod) for r in watched_pods(samples).collect()}
    assert kept == {("default", "web"), ("monitoring", "web"), ("spark-operator", "op"), ("spark-operator", "gone"),
                    ("monitoring", "nan"), ("monitoring", "later")}


def test_panel(samples):
    latest = ops.latest_sample(watched_pods(samples), AT)
    ranked = [(r.rank, r.pod, r.mib) for r in ops.top_gauges(latest, "pod", 10).collect()]
    assert ranked == [(1, "web", pytest.approx(105.0)), (2, "op", pytest.approx(7.0)), (3, "nan", pytest.approx(3.0))]


def test_latest_reads_absent_labels_as_empty(samples):
    rows = {(r.namespace, r.pod, r.container): r.value / MIB for r in ops.latest_sample(samples, AT).collect()}
    assert rows[("", "", "")] == 1000 and rows[("default", "", "")] == 1000
    assert rows[("default", "web", "app")] == 100

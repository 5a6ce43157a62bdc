"""The stored hourly summary: any split into batches gives what one computation over all rows gives."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from stratus.plans.metrics import memory_samples
from stratus.plans.rollup import memory_summary, start_summary, update_summary
from stratus.session import run_dir
from tests.conftest import assert_same_rows, rows_of

START = datetime(2026, 3, 2, 8)
SCHEMA = "namespace string, pod string, container string, node string, id string, ts timestamp, value double"


def by_hand(rows) -> list[tuple]:
    samples = {}
    for r in rows:
        if r.value is not None and not math.isnan(r.value):
            key = *(v or "" for v in (r.namespace, r.pod, r.container, r.node, r.id)), r.ts
            samples[key] = max(samples.get(key, -math.inf), r.value)
    hours = defaultdict(dict)
    for (*series, ts), value in samples.items():
        hours[*series, ts.replace(minute=0, second=0, microsecond=0)][ts] = value
    return [(*key, len(v), min(v.values()), max(v.values()), sum(v.values()) / len(v), v[max(v)]) for key, v in hours.items()]


def summarise(spark, batches, buckets=4):
    path = run_dir(spark, "summary-test")
    start_summary(spark, path, batches[0], buckets)
    for batch in batches[1:]:
        update_summary(spark, path, batch)
    return rows_of(memory_summary(spark, path))


def test_batches_give_the_whole(spark, source_dir):
    samples = memory_samples(spark, source_dir)
    expected = by_hand(samples.collect())
    part = F.pmod(F.xxhash64("id", "ts"), F.lit(3))
    assert_same_rows(summarise(spark, [samples]), expected)
    assert_same_rows(summarise(spark, [samples.where(part == k) for k in (2, 0, 1, 0)]), expected)


def test_late_repeated_and_odd_samples(spark):
    at = lambda minutes: START + timedelta(minutes=minutes)
    series = ("ns", None, "c", "n", "/x")
    first = [(*series, at(1), 5.0), (*series, at(59), 7.0), (*series, at(60), 1.0), (*series, at(2), math.nan)]
    late = [(*series, at(1), 9.0), (*series, at(30), 2.0), ("ns", "", "c", "n", "/x", at(59), 7.0), (*series, at(2), None)]
    frames = [spark.createDataFrame(rows, SCHEMA) for rows in ([], first, late, first, [])]
    expected = [("ns", "", "c", "n", "/x", at(0), 3, 2.0, 9.0, 6.0, 7.0), ("ns", "", "c", "n", "/x", at(60), 1, 1.0, 1.0, 1.0, 1.0)]
    assert_same_rows(summarise(spark, frames[1:]), expected)
    assert_same_rows(summarise(spark, [frames[3], frames[2], frames[1], frames[2]]), expected)
    assert_same_rows(summarise(spark, frames), expected)
    assert summarise(spark, frames[:1]) == []

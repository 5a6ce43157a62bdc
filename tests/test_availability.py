"""Node outages and memory hours against plain Python, over the sample tables and random made-up samples."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from stratus.operators import availability
from stratus.plans import metrics
from tests.conftest import assert_same_rows, rows_of

START = datetime(2026, 3, 2, 8)
CPU = "instance string, job string, cpu string, mode string, ts timestamp, value double"
MEMORY = "namespace string, pod string, container string, node string, id string, ts timestamp, value double"


def outages_by_hand(rows, gap=timedelta(minutes=2)) -> list[tuple]:
    times, series = defaultdict(set), defaultdict(lambda: defaultdict(dict))
    for r in rows:
        if not math.isnan(r.value):
            times[r.instance].add(r.ts)
            points = series[r.instance][r.job, r.cpu, r.mode]
            points[r.ts] = max(points.get(r.ts, -math.inf), r.value)
    latest = max((t for seen in times.values() for t in seen), default=None)
    result = []
    for instance, seen in times.items():
        seen = sorted(seen)
        for down, up in zip(seen, seen[1:]):
            if up - down > gap:
                rebooted = False
                for points in series[instance].values():
                    before, after = [t for t in points if t <= down], [t for t in points if t >= up]
                    rebooted |= bool(before and after) and points[min(after)] < points[max(before)]
                result.append((instance, down, up, (up - down) / timedelta(minutes=1), rebooted))
        if latest - seen[-1] > gap:
            result.append((instance, seen[-1], None, (latest - seen[-1]) / timedelta(minutes=1), None))
    return result


def hours_by_hand(rows) -> list[tuple]:
    series, pods, amounts = defaultdict(dict), defaultdict(set), defaultdict(float)
    for r in rows:
        if r.container and not math.isnan(r.value):
            points = series[r.namespace or "", r.pod or "", r.container, r.node or "", r.id or ""]
            points[r.ts] = max(points.get(r.ts, -math.inf), r.value)
    for (namespace, pod, *_), points in series.items():
        parts = pod.split("-")
        key = namespace, "-".join(parts[:-2]) if len(parts) > 2 else pod
        pods[key].add(pod)
        order = sorted(points)
        amounts[key] += sum(points[a] / 2**30 * min(b - a, timedelta(minutes=5)).total_seconds() / 3600 for a, b in zip(order, order[1:]))
    return [(*key, len(names), amounts[key]) for key, names in pods.items()]


def random_times(rng: random.Random):
    t = START
    while t < START + timedelta(hours=3):
        yield t
        t += timedelta(seconds=rng.choice([15, 30, 30, 30, 120, 121, 400] if rng.random() < 0.3 else [30]))


def made_up_cpu(seed: int) -> list[tuple]:
    rng, rows = random.Random(seed), []
    for node in range(4):
        value = 1000.0
        for t in random_times(rng):
            value = 1.0 if rng.random() < 0.02 else value + 1
            for cpu in range(3):
                if rng.random() < 0.6 and (node or t < START + timedelta(hours=2)):
                    number = rng.choice([value, value, value, value - 2, math.nan])
                    rows += [(f"n{node}", "j", str(cpu), None, t, number)] * rng.choice([1, 1, 2])
    rng.shuffle(rows)
    return rows


def made_up_memory(seed: int) -> list[tuple]:
    rng, rows = random.Random(seed), []
    for pod in ["web-5f-x1", "web-5f-x2", "web-7-a-b", "db-0", "a--", None, "", "one\nline-1-2"]:
        for container in ["app", "", None]:
            for t in random_times(rng):
                value = rng.choice([math.nan, rng.uniform(0, 2**31), rng.uniform(0, 2**31)])
                rows += [(rng.choice(["default", None]), pod, container, "n", None, t, value)] * rng.choice([1, 2])
    rng.shuffle(rows)
    return rows


def test_outages_of_the_tables(spark, source_dir):
    assert_same_rows(rows_of(metrics.node_outages(spark, source_dir)), outages_by_hand(metrics.cpu_samples(spark, source_dir).collect()))


def test_memory_hours_of_the_tables(spark, source_dir):
    expected = hours_by_hand(metrics.memory_samples(spark, source_dir).collect())
    assert expected
    assert_same_rows(rows_of(metrics.workload_memory_hours(spark, source_dir)), expected)


@pytest.mark.parametrize("seed", [1, 2])
def test_random_samples(spark, seed):
    cpu, memory = spark.createDataFrame(made_up_cpu(seed), CPU), spark.createDataFrame(made_up_memory(seed), MEMORY)
    expected = outages_by_hand(cpu.collect())
    assert {row[4] for row in expected} == {True, False, None}
    assert_same_rows(rows_of(availability.node_outages(cpu)), expected)
    assert_same_rows(rows_of(availability.workload_memory_hours(memory)), hours_by_hand(memory.collect()))


def test_no_samples(spark):
    assert rows_of(availability.node_outages(spark.createDataFrame([], CPU))) == []
    assert rows_of(availability.workload_memory_hours(spark.createDataFrame([], MEMORY))) == []

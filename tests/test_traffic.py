"""Sessions, requests in flight and the load report against plain Python over the log's rows."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from stratus.operators import series, traffic
from stratus.plans import metrics as mq
from stratus.plans import requests as rq
from tests.conftest import assert_same_rows, rows_of

START = datetime(2026, 3, 2, 8)
SCHEMA = "request_id long, ts timestamp, path string, status int, latency_ms double, upstream string, client_addr string"


def log_rows(df) -> list:
    """One row per request id."""
    rows = df.select(*(f.split()[0] for f in SCHEMA.split(", "))).collect()
    return list({r.request_id: r for r in rows}.values())


def sessions_by_hand(rows, gap=timedelta(minutes=30)) -> list[tuple]:
    clients = defaultdict(list)
    for r in rows:
        clients[r.client_addr].append((r.ts, r.path is not None and r.path.split("?")[0] == "/api/visits" and r.status == 200))
    result = []
    for client, requests in clients.items():
        requests.sort()
        sessions = [[requests[0]]]
        for before, this in zip(requests, requests[1:]):
            if this[0] - before[0] > gap:
                sessions.append([])
            sessions[-1].append(this)
        result += [(client, s[0][0], s[-1][0], len(s), sum(v for _, v in s)) for s in sessions]
    return result


def peaks_by_hand(rows) -> list[tuple]:
    minute = timedelta(minutes=1)
    flights = defaultdict(list)
    for r in rows:
        if r.upstream is not None and r.latency_ms is not None and math.isfinite(r.latency_ms) and r.latency_ms > 0:
            length = timedelta(microseconds=math.floor(r.latency_ms * 1000 + 0.5))
            if length:
                flights[r.upstream].append((r.ts, r.ts + length))
    result = Counter()
    for pod, spans in flights.items():
        per_minute = defaultdict(list)
        for a, b in spans:
            m = a.replace(second=0, microsecond=0)
            while m < b:
                per_minute[m].append((a, b))
                m += minute
        for m, inside in per_minute.items():
            instants = {max(a, m) for a, _ in inside}
            result[m, pod] = max(sum(a <= t < b for a, b in inside) for t in instants)
    return [(m, pod, n) for (m, pod), n in result.items()]


def made_up_log(spark):
    """Requests that begin, end and pause at the same instants; also very long ones, repeats, and odd latencies."""
    rng = random.Random(4)
    rows = []
    for i in range(600):
        at = START + timedelta(seconds=30 * rng.randint(0, 700))
        latency = rng.choice([30_000.0, 60_000.0, 90_000.0, 0.0004, 0.0006, 0.0, -5.0, None, math.nan, math.inf, 1_800_000.0])
        rows.append((i, at, rng.choice(["/api/visits?_=1", "/x", None]), rng.choice([200, 500, None]), latency, rng.choice(["p1", "p2", None]), rng.choice(["a", "A", None])))
    edge = [(1000 + k, START + timedelta(minutes=30 * k), "/api/visits", 200, 1.0, "p9", "steady") for k in range(5)]
    edge.append((1005, edge[-1][1] + timedelta(minutes=30, microseconds=1), "/x", 200, 1.0, "p9", "steady"))
    return spark.createDataFrame([*rows, *edge, *rows[:50]], SCHEMA).repartition(3)


def test_sessions(spark, source_dir):
    log = rq.request_log(spark, source_dir)
    got = rows_of(rq.client_sessions(spark, source_dir))
    assert_same_rows(got, sessions_by_hand(log_rows(log)))
    assert sum(r[3] for r in got) == rq.distinct_requests(spark, source_dir).count()
    assert sum(r[4] for r in got) == rq.visit_count(spark, source_dir).first()[0]


def test_sessions_of_made_up_requests(spark):
    log = made_up_log(spark)
    got = rows_of(traffic.client_sessions(log))
    assert_same_rows(got, sessions_by_hand(log_rows(log)))
    assert sorted(r[3] for r in got if r[0] == "steady") == [1, 5], "half an hour apart is one session, longer is not"
    assert traffic.client_sessions(log.where("false")).count() == 0


def test_requests_in_flight(spark, source_dir):
    log = rq.request_log(spark, source_dir)
    assert_same_rows(rows_of(rq.peak_concurrency(spark, source_dir)), peaks_by_hand(log_rows(log)))


def test_made_up_requests_in_flight(spark):
    log = made_up_log(spark)
    assert_same_rows(rows_of(traffic.peak_concurrency(log)), peaks_by_hand(log_rows(log)))
    assert traffic.peak_concurrency(log.where("false")).count() == 0


def test_load_report(spark, source_dir):
    got = {r.minute: r for r in rq.load_test_report(spark, source_dir).collect()}
    assert sorted(got) == [START + timedelta(minutes=m) for m in range(360)]
    requests, failed = Counter(), Counter()
    for r in log_rows(rq.request_log(spark, source_dir)):
        if r.path is not None and r.path.split("?")[0] == "/api/compute":
            minute = r.ts.replace(second=0, microsecond=0)
            requests[minute] += 1
            failed[minute] += r.status is None or not 200 <= r.status <= 399
    nodes = defaultdict(list)
    for r in mq.cpu_utilisation(spark, source_dir).collect():
        if not r.ts.second:
            nodes[r.ts - timedelta(minutes=1)].append(r.utilisation)
    for minute, row in got.items():
        values = nodes[minute]
        assert (row.requests, row.failed, row.nodes_above) == (requests[minute], failed[minute], sum(v > 60 for v in values))
        assert row.utilisation is None if not values else math.isclose(row.utilisation, sum(values) / len(values), rel_tol=1e-9)


def test_memory_limits(spark, root):
    # The smaller tables hold none of these containers.
    source_dir = f"{root}/sf0.1"
    limits = {"backend": 512, "redis": 256, "frontend": 128}
    best = {}
    for r in mq.memory_samples(spark, source_dir).where(~F.isnan("value")).collect():
        if r.namespace == "default" and r.container in limits:
            key = r.pod or "", r.container
            best[key] = min(best.get(key, (0, None)), (-r.value, r.ts), key=lambda v: (v[0], v[1] or datetime.max))
    expected = [(*k, -v / 2**20, ts, limits[k[1]], 100 * -v / 2**20 / limits[k[1]]) for k, (v, ts) in best.items()]
    assert expected
    assert_same_rows(rows_of(mq.memory_limit_headroom(spark, source_dir)), expected)


def test_memory_peaks_of_made_up_samples(spark):
    late, early = START + timedelta(hours=1), START
    rows = [
        ("default", None, "redis", late, 2.0**28), ("default", "", "redis", early, 2.0**28), ("default", "", "redis", early, math.nan),
        ("default", "p", "redis", early, 1.0), ("default", "p", "redis", early, 2.0**20), ("default", "p", "redis", early, 2.0**20),
        ("Default", "p", "redis", early, 1.0), ("default", "p", None, early, 1.0), ("default", "p", "Redis", early, 1.0),
    ]
    samples = spark.createDataFrame(rows, "namespace string, pod string, container string, ts timestamp, value double")
    got = rows_of(series.peak_against_limit(series.select_series(samples, eq={"namespace": "default"}), {"redis": 256, "backend": 512}))
    assert_same_rows(got, [("", "redis", 256.0, early, 256, 100.0), ("p", "redis", 1.0, early, 256, 100 / 256)])


def test_the_largest_of_several_latest_samples_counts(spark):
    labels = ["namespace", "pod", "container", "node", "id"]
    rows = [("n", "p", "c", "w", "/", START + timedelta(seconds=s), v) for s, v in ((10, 9.0), (20, 1.0), (20, 3.0), (20, 2.0))]
    samples = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in labels) + ", ts timestamp, value double").repartition(4)
    assert series.latest_sample(samples, "2026-03-02 08:01:00").first().value == 3.0
    ranking = series.gauge_ranking(samples, "2026-03-02 08:01:00", "2026-03-02 08:01:00", scale=1.0)
    assert [r.mib for r in ranking.collect()] == [3.0]

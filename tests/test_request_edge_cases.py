"""Hand-built access-log lines for the visit and outcome rules (made-up requests)."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from stratus.operators import requests as ops

SCHEMA = (
    "request_id bigint, ts timestamp, logged_at timestamp, method string, path string, status int, "
    "latency_ms double, upstream string, client_addr string, user_agent string, bytes_sent bigint"
)


@pytest.fixture(scope="module")
def log(spark):
    at = datetime(2026, 3, 2, 9, 30, tzinfo=timezone.utc)
    late = datetime(2026, 3, 2, 10, 5, tzinfo=timezone.utc)
    rows = [
        (1, at, at, "GET", "/api/visits", 200, 1.0, "pod-a", "10.0.0.1", "ua", 10),
        (1, at, at, "GET", "/api/visits", 200, 1.0, "pod-a", "10.0.0.1", "ua", 10),  # stored twice
        (2, at, at, "GET", "/api/visits?_=123", 200, 2.0, "pod-b", "10.0.0.2", "ua", 10),
        (3, at, at, "GET", "/api/visits/", 200, 2.0, "pod-b", "10.0.0.2", "ua", 10),
        (4, at, at, "GET", "/API/visits", 200, 2.0, "pod-b", "10.0.0.2", "ua", 10),
        (5, at, at, "GET", "/api/visits", 304, 2.0, "pod-b", "10.0.0.3", None, 0),
        (6, at, at, "GET", "/api/visits", 200, None, None, "10.0.0.3", "ua", 10),
        (7, at, at, "GET", "/api/compute", 502, 9.0, "pod-a", "10.0.0.4", "ua", 0),
        (8, at, at, "GET", "/api/compute?x=1", None, None, None, "10.0.0.4", "ua", 0),
        (9, late, late, "POST", "/api/compute", 399, 3.0, "pod-c", "10.0.0.5", "ua", 5),
        (10, late, late, "GET", "/api/compute", 400, 3.0, "pod-c", "10.0.0.5", "ua", 5),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_visits(log):
    assert ops.visit_count(log).first().visits == 3
    per_pod = {r.upstream: r.visits for r in ops.visits_per_pod(log).collect()}
    assert per_pod == {"pod-a": 1, "pod-b": 1, None: 1}


def test_outcomes(log):
    tally = {r.path: (r.ok_requests, r.failed_requests, r.total_requests) for r in ops.outcome_tally(log).collect()}
    assert tally["/api/visits"] == (4, 0, 4)
    assert tally["/api/visits/"] == (1, 0, 1) and tally["/API/visits"] == (1, 0, 1)
    assert tally["/api/compute"] == (1, 3, 4)
    assert tuple(ops.outcome_tally(log, path="/api/compute").first()) == (1, 3, 4)


def test_distinct_requests_and_clients(log):
    assert ops.distinct_requests(log).count() == 10
    hours = {(r.hour.hour, r.upstream): (r.requests, r.clients) for r in ops.distinct_clients_approx(log).collect()}
    assert hours[(9, "pod-b")] == (4, 2)
    assert hours[(9, None)] == (2, 2)
    assert hours[(10, "pod-c")] == (2, 1)


def test_backends_and_latency(log):
    minutes = {r.minute.minute: (r.backends, r.requests) for r in ops.active_backends(log).collect()}
    assert minutes == {30: (2, 6), 5: (1, 2)}
    latency = {r.path: (r.n, r.p50_ms) for r in ops.latency_quantiles(log).collect()}
    assert latency["/api/compute"] == (3, 3.0)

"""Counter rates and resets against a brute-force evaluation on random made-up series."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta, timezone

import pytest

from stratus.operators import series as ops

START = datetime(2026, 1, 1, tzinfo=timezone.utc)


def made_up_samples(seed: int):
    rng = random.Random(seed)
    rows = []
    for series in range(4):
        t = START + timedelta(seconds=rng.uniform(0, 30))
        value = rng.uniform(0, 1000)
        while t < START + timedelta(minutes=40):
            r = rng.random()
            if r < 0.05:
                value = rng.uniform(0, 5)  # reset
            elif r < 0.08:
                rows.append((f"n{series % 2}", "j", str(series), "idle", t, float("nan")))
            else:
                value += rng.uniform(0, 30)
            rows.append((f"n{series % 2}", "j", str(series), "idle", t, value))
            if rng.random() < 0.05:
                rows.append((f"n{series % 2}", "j", str(series), "idle", t, value))  # delivered twice
            t += timedelta(seconds=rng.choice([15, 30, 30, 30, 45, 200, 420]))
    return rows


def brute_rates(rows, start, end, window=300, step=30):
    by_series = {}
    for inst, job, cpu, mode, ts, v in rows:
        if not math.isnan(v):
            by_series.setdefault((inst, job, cpu, mode), {})[ts] = v
    out = {}
    t = start
    while t <= end:
        for key, samples in by_series.items():
            inside = sorted((ts, v) for ts, v in samples.items() if t - timedelta(seconds=window) < ts <= t)
            if len(inside) >= 2:
                inc = sum((b - a) if b >= a else b for (_, a), (_, b) in zip(inside, inside[1:]))
                seconds = (inside[-1][0] - inside[0][0]).total_seconds()
                out[(*key, t.replace(tzinfo=None))] = (inc / seconds, len(inside))
        t += timedelta(seconds=step)
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_counter_rate_matches_brute_force(spark, monkeypatch, seed):
    monkeypatch.setattr(ops, "CHUNK", "2 minutes")
    rows = made_up_samples(seed)
    df = spark.createDataFrame(rows, "instance string, job string, cpu string, mode string, ts timestamp, value double")
    start, end = START + timedelta(seconds=30), START + timedelta(minutes=40)
    got = {(r.instance, r.job, r.cpu, r.mode, r.ts): (r.rate, r.samples) for r in ops.counter_rate(df, start, end).collect()}
    expected = brute_rates(rows, start, end)
    assert set(got) == set(expected)
    for key, (rate, n) in expected.items():
        assert got[key][1] == n and got[key][0] == pytest.approx(rate, rel=1e-9, abs=1e-12)


@pytest.mark.parametrize("seed", [4, 5])
def test_counter_resets_match_brute_force(spark, monkeypatch, seed):
    monkeypatch.setattr(ops, "CHUNK", "2 minutes")
    rows = made_up_samples(seed)
    df = spark.createDataFrame(rows, "instance string, job string, cpu string, mode string, ts timestamp, value double")
    got = {(r.instance, r.job, r.cpu, r.mode): (r.resets, r.samples) for r in ops.counter_resets(df).collect()}
    by_series = {}
    for inst, job, cpu, mode, ts, v in rows:
        if not math.isnan(v):
            by_series.setdefault((inst, job, cpu, mode), {})[ts] = v
    for key, samples in by_series.items():
        values = [v for _, v in sorted(samples.items())]
        falls = sum(b < a for a, b in zip(values, values[1:]))
        assert got[key] == (falls, len(values))

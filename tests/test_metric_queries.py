"""Metric queries against reference SQL, plus a hand-computed counter."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stratus.operators import series as ops
from stratus.plans import metrics as m
from stratus.plans import metrics_sql as sql
from tests.conftest import assert_same_rows, duck, rows_of

CASES = [
    ("counter_rate", m.counter_rate, sql.COUNTER_RATE_SQL, {5: 1e-6}),
    ("cpu_utilisation", m.cpu_utilisation, sql.CPU_UTILISATION_SQL, {2: 1e-6}),
    ("cpu_dashboard_panel", m.cpu_dashboard_panel, sql.CPU_DASHBOARD_PANEL_SQL, {2: 1e-6}),
    ("select_series", m.select_series, sql.SELECT_SERIES_SQL, {}),
    ("latest_sample", m.latest_sample, sql.LATEST_SAMPLE_SQL, {}),
    ("memory_dashboard_panel", m.memory_dashboard_panel, sql.MEMORY_DASHBOARD_PANEL_SQL, {2: 1e-6}),
    ("pod_memory_ranking", m.pod_memory_ranking, sql.POD_MEMORY_RANKING_SQL, {3: 1e-6}),
    ("counter_resets", m.counter_resets, sql.COUNTER_RESETS_SQL, {}),
    ("cpu_mode_share", m.cpu_mode_share, sql.CPU_MODE_SHARE_SQL, {3: 1e-6}),
    ("node_memory_usage", m.node_memory_usage, sql.NODE_MEMORY_USAGE_SQL, {2: 1e-6}),
    ("time_above_cpu_target", m.time_above_cpu_target, sql.TIME_ABOVE_CPU_TARGET_SQL, {}),
]


@pytest.mark.parametrize("name,query,reference,loose", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, source_dir, name, query, reference, loose):
    actual = rows_of(query(spark, source_dir))
    expected = [tuple(r) for r in duck(source_dir).execute(reference).fetchall()]
    assert_same_rows(actual, expected, loose=loose)


def test_hand_computed_counter(spark):
    from datetime import datetime, timezone

    def at(seconds):
        return datetime.fromtimestamp(1_767_225_600 + seconds, tz=timezone.utc)

    rows = [("n", "j", "0", "idle", at(s), v) for s, v in [(30, 0.0), (60, 15.0), (90, 30.0), (120, 6.0)]]
    rows.append(("n", "j", "0", "idle", at(60), 15.0))  # the same sample delivered twice
    rows.append(("n", "j", "0", "idle", at(100), float("nan")))  # a stale marker
    df = spark.createDataFrame(rows, "instance string, job string, cpu string, mode string, ts timestamp, value double")
    rates = {r.ts.replace(tzinfo=None): (r.rate, r.samples) for r in ops.counter_rate(df, at(30), at(120)).collect()}
    assert rates[at(120).replace(tzinfo=None)] == pytest.approx((0.4, 4))
    assert at(30).replace(tzinfo=None) not in rates
    util = ops.cpu_utilisation(df, at(120), at(120)).collect()
    assert util[0].utilisation == pytest.approx(60.0)
    resets = ops.counter_resets(df).collect()[0]
    assert (resets.resets, resets.samples) == (1, 4)


def test_rates_do_not_depend_on_chunking(spark, source_dir, monkeypatch):
    base = rows_of(m.counter_rate(spark, source_dir))
    monkeypatch.setattr(ops, "CHUNK", "10 minutes")
    assert_same_rows(rows_of(m.counter_rate(spark, source_dir)), base, loose={5: 1e-9})
    assert_same_rows(rows_of(m.counter_resets(spark, source_dir)), rows_of(ops.counter_resets(m.cpu_samples(spark, source_dir))))


def test_mode_shares_sum_to_100(spark, source_dir):
    shares = m.cpu_mode_share(spark, source_dir)
    totals = shares.groupBy("instance", "ts").agg(F.sum("share").alias("t"))
    assert totals.where("abs(t - 100) > 1e-6").count() == 0


def test_mode_share_from_known_rates(spark):
    from datetime import datetime

    t = datetime(2026, 1, 1, 0, 0, 30)
    # Made-up rates for one node with two CPUs.
    rates = spark.createDataFrame(
        [("n", "j", "0", "idle", t, 0.5, 2), ("n", "j", "1", "idle", t, 0.25, 2),
         ("n", "j", "0", "user", t, 0.25, 2), ("n", "j", "1", "user", t, 0.5, 2),
         ("n", "j", "0", "system", t, 0.5, 2)],
        "instance string, job string, cpu string, mode string, ts timestamp, rate double, samples int",
    )
    shares = {r.mode: r.share for r in ops.mode_share(rates).collect()}
    assert shares == pytest.approx({"idle": 37.5, "user": 37.5, "system": 25.0})

"""Streams fed in stages from files cut out of the tables, restarted from their checkpoints."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stratus.plans import metrics, requests, streams
from stratus.session import run_dir
from stratus.streaming import counters, windows
from stratus.streaming.sources import stream_table
from tests.conftest import assert_same_rows, rows_of


def staged_slices(spark, frame, order_col, parts):
    """Write ``frame`` as ``parts`` Parquet files in ``order_col`` order; returns the file paths in order."""
    work = tempfile.mkdtemp(prefix="slices-")
    ranked = frame.withColumn("_slice", F.ntile(parts).over(Window.orderBy(order_col, *frame.columns)))
    paths = []
    for i in range(1, parts + 1):
        out = os.path.join(work, f"s{i}")
        ranked.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.parquet(out)
        paths.append(glob.glob(os.path.join(out, "*.parquet"))[0])
    return paths


def feed(paths, table_dir):
    os.makedirs(table_dir, exist_ok=True)
    for path in paths:
        n = len(os.listdir(table_dir))
        target = os.path.join(table_dir, f"part-{n:04d}.parquet")
        shutil.copy(path, target)
        os.utime(target, (1_700_000_000 + n, 1_700_000_000 + n))


@pytest.fixture(scope="module")
def sf(root):
    return os.path.join(root, "sf0.01")


def _two_stage(spark, sf, table, order_col, build, finish, parts=4):
    frame = spark.read.parquet(os.path.join(sf, f"{table}.parquet"))
    slices = staged_slices(spark, frame, order_col, parts)
    source = tempfile.mkdtemp(prefix="stream-src-")
    folder = run_dir(spark, f"restart-{table}")
    feed(slices[: parts // 2], os.path.join(source, f"{table}.parquet"))
    first = finish(build(stream_table(spark, source, table, files_per_batch=1)), folder)
    feed(slices[parts // 2 :], os.path.join(source, f"{table}.parquet"))
    final = finish(build(stream_table(spark, source, table, files_per_batch=1)), folder)
    return first, final, folder


def test_visit_counter_survives_restart_and_never_decreases(spark, sf):
    def finish(updates, folder):
        return rows_of(streams.run_update_log(spark, updates, "visits", [], ["visits"], folder=folder))

    first, final, folder = _two_stage(spark, sf, "request_log", "logged_at", counters.visit_counter, finish)
    assert final == rows_of(requests.visit_count(spark, sf))
    history = [r.visits for r in spark.read.parquet(f"{folder}/out").orderBy("batch_id").collect()]
    assert history == sorted(history) and len(history) >= 4
    assert first[0][0] <= final[0][0]


def test_outcome_tally_stream_survives_restart(spark, sf):
    values = ["ok_requests", "failed_requests", "total_requests"]

    def finish(updates, folder):
        return rows_of(streams.run_update_log(spark, updates, "tally", ["path"], values, folder=folder))

    _, final, _ = _two_stage(spark, sf, "request_log", "logged_at", counters.outcome_tally, finish)
    assert_same_rows(final, rows_of(requests.outcome_tally(spark, sf)))


def _late_instants(frame, arrival, ts_col, delay, window, key):
    """Keys and instants whose window holds a sample arriving more than ``delay`` behind the newest one."""
    rows = sorted(frame.select(arrival, ts_col, key).collect(), key=lambda r: r[0])
    newest = None
    hit = set()
    for r in rows:
        ts = r[1].replace(tzinfo=None)
        if newest is not None and ts < newest - delay:
            step = timedelta(seconds=30)
            t = ts.replace(microsecond=0) - timedelta(seconds=ts.second % 30)
            while t < ts + window + step:
                hit.add((r[2], t))
                t += step
        newest = ts if newest is None or ts > newest else newest
    return hit


def test_stream_utilisation_matches_batch_after_restart(spark, sf):
    def finish(rows, folder):
        return streams.run_append(spark, rows, "util", folder=folder)

    _, final, _ = _two_stage(spark, sf, "cpu_samples", "received_at", windows.stream_utilisation, finish)
    got = {(r.instance, r.ts): r.utilisation for r in final.collect()}
    assert len(got) == final.count()
    samples = metrics.cpu_samples(spark, sf)
    newest = samples.agg(F.max("ts")).first()[0].replace(tzinfo=None)
    expected = {
        (r.instance, r.ts): r.utilisation
        for r in metrics.cpu_utilisation(spark, sf).collect()
        if r.ts <= newest - timedelta(minutes=10)
    }
    affected = _late_instants(samples, "received_at", "ts", timedelta(minutes=10), timedelta(minutes=5), "instance")
    checked = [k for k in expected if k not in affected]
    assert len(checked) > 0.5 * len(expected)
    for k in checked:
        assert got[k] == pytest.approx(expected[k], abs=1e-9)
    assert set(got) <= set(expected) | affected


def test_request_windows_match_batch_after_restart(spark, sf):
    def finish(rows, folder):
        return streams.run_append(spark, rows, "windows", folder=folder)

    _, final, _ = _two_stage(spark, sf, "request_log", "logged_at", windows.request_window_counts, finish)
    log = requests.request_log(spark, sf)
    newest = log.agg(F.max("ts")).first()[0].replace(tzinfo=None)
    batch = (
        log.select("request_id", F.window("ts", "1 minute").alias("w"), F.substring_index("path", "?", 1).alias("path"),
                   (~F.coalesce(F.col("status").between(200, 399), F.lit(False))).alias("bad"))
        .distinct()
        .groupBy("w", "path")
        .agg(F.count(F.lit(1)).alias("requests"), F.count_if("bad").alias("failed"))
        .select(F.col("w.start").alias("s"), F.col("w.end").alias("e"), "path", "requests", "failed")
    )
    expected = {(r.s, r.path): (r.requests, r.failed) for r in batch.collect() if r.e <= newest - timedelta(minutes=5)}
    got = {(r.window_start, r.path): (r.requests, r.failed) for r in final.collect()}
    assert len(got) == final.count()
    late = _late_instants(log, "logged_at", "ts", timedelta(minutes=5), timedelta(minutes=1), "path")
    late_windows = {(p, t.replace(second=0)) for p, t in late}
    same = [k for k in expected if (k[1], k[0]) not in late_windows]
    assert len(same) > 0.8 * len(expected)
    for k in same:
        assert got.get(k) == expected[k], k


def test_stream_over_an_empty_folder_gives_empty_totals(spark, sf):
    source = tempfile.mkdtemp(prefix="empty-src-")
    table_dir = os.path.join(source, "text_lines.parquet")
    os.makedirs(table_dir)
    schema = spark.read.parquet(os.path.join(sf, "text_lines.parquet")).schema
    stream = spark.readStream.schema(schema).parquet(table_dir)
    totals = streams.run_update_log(spark, counters.word_counts(stream), "empty", ["word"], ["cnt"])
    assert totals.count() == 0 and totals.columns == ["word", "cnt"]

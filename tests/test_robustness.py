"""Inputs that are easy to get wrong: odd line ends, empty files, changed tables, other bucket counts."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from stratus.functions.parsing import is_blank_text, parse_int
from stratus.operators.series import mode_share, select_series
from stratus.session import run_dir
from stratus.sources.merge import merge_by_key, read_bucketed, write_bucketed
from stratus.streaming.sinks import run_to_end, start_append
from stratus.streaming.windows import stream_utilisation


@pytest.mark.parametrize("end", ["\u0085", "\u2028"])
def test_a_final_line_end_is_not_part_of_a_number(spark, end):
    df = spark.createDataFrame([("2004" + end, end)], "year string, blank string")
    assert df.select(parse_int("year"), is_blank_text("blank")).first() == (None, False)


def test_labels_match_as_a_whole(spark):
    df = spark.createDataFrame([("default",), ("default\n",)], "namespace string")
    assert select_series(df, regex={"namespace": "default|kube"}).count() == 1
    assert select_series(df, not_regex={"namespace": "default|kube"}).count() == 1


def test_merge_that_fails_leaves_the_table_as_it_was(spark):
    path = run_dir(spark, "failed-merge")
    write_bucketed(spark.range(20).select("id", F.lit(1).alias("version")), path, "id", buckets=2)
    stops = F.when(F.col("id") < 15, 2).otherwise(F.raise_error("stopped halfway").cast("int")).alias("version")
    with pytest.raises(Exception, match="stopped halfway"):
        merge_by_key(spark, path, spark.range(10, 25, 1, 4).select("id", stops), "id", ["version"])
    assert {r["id"]: r["version"] for r in read_bucketed(spark, path).collect()} == dict.fromkeys(range(20), 1)
    merge_by_key(spark, path, spark.range(10, 12).select("id", F.lit(3).alias("version")), "id", ["version"])
    assert {r["id"]: r["version"] for r in read_bucketed(spark, path).collect()} == dict.fromkeys(range(20), 1) | {10: 3, 11: 3}


def test_merge_keeps_the_stored_bucket_count(spark):
    path = run_dir(spark, "buckets")
    rows = spark.range(20).select("id", F.lit(1).alias("version"))
    write_bucketed(rows, path, "id", buckets=3)
    merge_by_key(spark, path, spark.range(10, 25).select("id", F.lit(2).alias("version")), "id", ["version"])
    stored = {r["id"]: r["version"] for r in read_bucketed(spark, path).collect()}
    assert stored == {i: 1 if i < 10 else 2 for i in range(25)} and read_bucketed(spark, path).count() == 25


def test_shares_of_an_idle_total_are_null(spark):
    rates = spark.createDataFrame([("n", 1, "idle", 0.0), ("n", 1, "user", 0.0)], "instance string, ts int, mode string, rate double")
    assert [r["share"] for r in mode_share(rates).collect()] == [None, None]


def test_last_due_window_is_emitted(spark):
    """With the newest sample on a 30-second step, the window that ended 10 minutes before it is closed."""
    folder, start = run_dir(spark, "samples"), datetime(2026, 3, 2, 13, 40)
    rows = [("n:1", "node", "0", "idle", start + timedelta(seconds=30 * i), 15.0 * i) for i in range(41)]
    spark.createDataFrame(rows, "instance string, job string, cpu string, mode string, ts timestamp, value double").write.parquet(folder)
    samples = spark.readStream.schema(spark.read.parquet(folder).schema).parquet(folder)
    run_to_end(start_append(stream_utilisation(samples), f"{folder}-out", f"{folder}-checkpoint"))
    assert spark.read.parquet(f"{folder}-out").agg(F.max("ts")).first()[0] == datetime(2026, 3, 2, 13, 50)

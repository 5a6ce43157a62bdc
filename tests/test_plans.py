"""The physical plans have the shape that keeps them fast at scale."""

from __future__ import annotations

import contextlib
import io

import pytest

from stratus.plans import catalog, metrics, requests


def plan_of(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain()
    return buffer.getvalue()


QUERIES = [
    *[getattr(catalog, n) for n in (
        "typed_catalog", "missing_profile", "valid_mean", "cleaned_catalog", "rated_catalog", "cleaning_audit",
        "numeric_summary", "catalog_dedup", "country_stats", "director_stats", "genre_decade_stats", "genre_pairs",
        "rating_distribution", "vote_quantiles_approx", "distinct_movies_approx", "exploded_genres", "genre_stats",
        "top_genres", "top_rated", "decade_trend", "decade_mean", "best_per_genre", "top_genre_winners",
        "above_decade_mean", "classics_above_decade", "genre_share_by_decade")],
    *[getattr(requests, n) for n in ("distinct_requests", "visit_count", "visits_per_pod", "outcome_tally",
                                      "load_test_tally", "distinct_clients_approx", "active_backends",
                                      "request_latency_quantiles")],
    *[getattr(metrics, n) for n in ("select_series", "counter_rate", "cpu_utilisation", "cpu_dashboard_panel",
                                     "latest_sample", "memory_dashboard_panel", "pod_memory_ranking", "counter_resets",
                                     "cpu_mode_share")],
]


@pytest.mark.parametrize("query", QUERIES, ids=[f.__name__ for f in QUERIES])
def test_no_python_in_the_plan(spark, root, query):
    plan = plan_of(query(spark, f"{root}/sf0.01"))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan


def test_best_per_group_limits_before_the_shuffle(spark, root):
    lines = plan_of(catalog.best_per_genre(spark, f"{root}/sf0.01")).splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(genre" in line)
    partial = next(i for i, line in enumerate(lines) if "WindowGroupLimit" in line and line.rstrip().endswith("Partial"))
    # Lines further down the printed tree run earlier: the partial limit feeds the shuffle.
    assert partial > exchange


def test_series_windows_are_cut_by_time(spark, root):
    plan = plan_of(metrics.counter_rate(spark, f"{root}/sf0.01"))
    window_line = next(line for line in plan.splitlines() if "Window [lag" in line)
    assert "_chunk" in window_line


def test_panel_filters_reach_the_scan(spark, root):
    plan = plan_of(metrics.cpu_dashboard_panel(spark, f"{root}/sf0.01"))
    scan = next(line for line in plan.splitlines() if "FileScan" in line)
    assert "GreaterThan(ts," in scan and "EqualTo(mode,idle)" in scan
    plan = plan_of(requests.visit_count(spark, f"{root}/sf0.01"))
    scan = next(line for line in plan.splitlines() if "FileScan" in line)
    assert "StringStartsWith(path,/api/visits)" in scan and "ReadSchema: struct<request_id:bigint,path:string,status:int>" in scan


def test_trend_reads_two_columns(spark, root):
    plan = plan_of(catalog.decade_trend(spark, f"{root}/sf0.01"))
    assert "ReadSchema: struct<year:string,rating_score:string>" in plan

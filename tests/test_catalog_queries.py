"""Catalogue queries against their reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from stratus.plans import catalog as q
from stratus.plans import catalog_sql as sql
from tests.conftest import duck


def test_dedup_keeps_one_row_per_id_and_is_idempotent(spark, source_dir):
    from stratus.operators.catalog import latest_crawl

    deduped = q.catalog_dedup(spark, source_dir)
    expected = duck(source_dir).execute(sql.CATALOG_DEDUP_SQL).fetchall()
    assert deduped.count() == len(expected)
    winners = {r[0]: (r[5], r[9]) for r in expected}
    assert {r.movie_id: (r.rating_count, r.collect_count) for r in deduped.collect()} == winners
    again = latest_crawl(deduped)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, deduped.collect()), key=repr)


def test_approximate_decade_queries_stay_within_bounds(spark, source_dir):
    con = duck(source_dir)
    exact = dict(
        con.execute(
            f"SELECT (year - year % 10)::INT, count(DISTINCT movie_id) FROM ({sql.TYPED_CATALOG_SQL}) t "
            "WHERE year BETWEEN 1920 AND 2025 GROUP BY 1"
        ).fetchall()
    )
    got = {r.decade: r for r in q.distinct_movies_approx(spark, source_dir).collect()}
    assert set(got) == set(exact)
    for decade, n in exact.items():
        assert abs(got[decade].distinct_ids - n) <= 0.05 * n
        assert got[decade].distinct_ids <= got[decade].cleaned_rows
    votes = con.execute(
        f"SELECT (year - year % 10)::INT AS d, list(rating_count ORDER BY rating_count) "
        f"FROM ({sql.RATED_CATALOG_SQL}) r WHERE rating_count IS NOT NULL GROUP BY 1"
    ).fetchall()
    quantiles = {r.decade: r for r in q.vote_quantiles_approx(spark, source_dir).collect()}
    for decade, values in votes:
        row = quantiles[decade]
        n = len(values)
        assert row.n == n
        for qv, got_value in ((0.5, row.p50_votes), (0.9, row.p90_votes)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got_value]
            assert ranks, (decade, got_value)
            assert any(abs(rank - qv * n) <= 0.01 * n + 1 for rank in ranks)

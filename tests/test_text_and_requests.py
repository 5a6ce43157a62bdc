"""Text and request-log queries against reference SQL and hand-built inputs."""

from __future__ import annotations

import pytest

from stratus.operators import text as text_ops
from stratus.plans import requests as rq
from stratus.plans import requests_sql as rsql
from tests.conftest import assert_same_rows, duck, rows_of


def test_tokens_split_on_all_29_separators(spark):
    separators = "\t\n\x0b\x0c\r \x1c\x1d\x1e\x1f\x85\xa0 " + "".join(
        chr(c) for c in range(0x2000, 0x200B)
    ) + "    　"
    assert len(separators) == 29
    line = "a" + "b".join(separators) + "c"
    df = spark.createDataFrame([(1, line), (2, ""), (3, "   "), (4, " Spark, spark (spark) ")], "line_id long, value string")
    got = rows_of(text_ops.tokenize(df, "value", keep=("line_id",)))
    expected = [(1, 0, "a")] + [(1, i + 1, "b") for i in range(28)] + [(1, 29, "c")]
    expected += [(4, 0, "Spark,"), (4, 1, "spark"), (4, 2, "(spark)")]
    assert sorted(got) == sorted(expected)
    # U+200B (zero width space) is not white space and stays inside a token.
    assert rows_of(text_ops.tokenize(spark.createDataFrame([("x​y",)], "value string"))) == [(0, "x​y")]


def test_distinct_clients_within_bounds(spark, source_dir):
    exact = {(r[0].replace(tzinfo=None), r[1]): r for r in duck(source_dir).execute(rsql.DISTINCT_CLIENTS_EXACT_SQL).fetchall()}
    got = rq.distinct_clients_approx(spark, source_dir).collect()
    assert len(got) == len(exact)
    for row in got:
        ref = exact[(row.hour, row.upstream)]
        assert row.requests == ref[2]
        assert abs(row.clients - ref[3]) <= 0.05 * ref[3]
        assert row.clients <= row.requests


def test_active_backends(spark, source_dir):
    actual = rows_of(rq.active_backends(spark, source_dir))
    expected = [tuple(r) for r in duck(source_dir).execute(rsql.ACTIVE_BACKENDS_SQL).fetchall()]
    assert_same_rows(actual, expected)


def test_latency_quantiles_within_rank_error(spark, source_dir):
    lists = dict(duck(source_dir).execute(rsql.LATENCY_LISTS_SQL).fetchall())
    got = {r.path: r for r in rq.request_latency_quantiles(spark, source_dir).collect()}
    assert set(got) == set(lists)
    for path, values in lists.items():
        row = got[path]
        n = len(values)
        assert row.n == n
        for q, value in ((0.5, row.p50_ms), (0.95, row.p95_ms), (0.99, row.p99_ms)):
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and any(abs(rank - q * n) <= 0.001 * n + 1 for rank in ranks)

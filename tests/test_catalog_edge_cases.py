"""Hand-computed catalogue cases: eight made-up rows that exercise every cleaning rule."""

from __future__ import annotations

import pytest

from stratus.operators import catalog as cat
from stratus.plans import catalog as q

# movie_id, year, rating_score, rating_count, genres (made up for the test)
ROWS = [
    ("1", "1994.0", "9.0", "100000", "A/B"),
    ("2", "1994.7", "7.0", "49999", " A / /A"),
    ("3", "1920", "0", "0", None),
    ("4", "2025.5", None, "12.0", "B"),
    ("5", "1919", "2.0", "10", "A"),
    ("6", "n/a", "4.0", "10", "A"),
    ("7", "2001", "8.0", "100000", None),
    ("8", "1990", "8.0", "50000", " "),
]


@pytest.fixture(scope="module")
def raw(spark):
    full = [
        (mid, f"T{mid}", f"O{mid}", year, score, count, genres, "C", f"D{mid}", "5", "s")
        for mid, year, score, count, genres in ROWS
    ]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in cat.CATALOG_COLUMNS))


@pytest.fixture(scope="module")
def typed(raw):
    return cat.type_catalog(raw)


def test_audit(typed):
    assert tuple(cat.cleaning_audit(typed).first()) == (8, 6, 2, 4)


def test_missing_profile(typed):
    ratios = dict(map(tuple, cat.missing_profile(typed).collect()))
    assert ratios["year"] == 0.125
    assert ratios["rating_score"] == 0.25
    assert ratios["rating_count"] == 0.0
    assert ratios["genres"] == 0.375
    assert len(ratios) == 11


def test_mean_and_imputation(typed):
    assert tuple(cat.valid_mean(typed).first()) == (6.33, 6)
    cleaned = {r.movie_id: r for r in cat.clean_catalog(typed).collect()}
    assert set(cleaned) == {"1", "2", "3", "4", "7", "8"}
    assert cleaned["3"].rating_filled == 6.33 and cleaned["4"].rating_filled == 6.33
    assert cleaned["1"].rating_filled == 9.0
    assert cleaned["4"].year == 2025 and cleaned["4"].rating_count == 12
    assert cleaned["3"].genres == "unknown" and cleaned["8"].genres == " "


def test_rejects(raw):
    reasons = {r.movie_id: r.reason for r in cat.catalog_rejects(raw).collect()}
    assert reasons == {"5": "out_of_range", "6": "unparsable"}


def _rated(typed):
    return cat.rated_catalog(typed)


def test_genre_stats(typed):
    stats = {r.genre: (r.cnt, r.avg_rating) for r in q.group_stats(q.exploded(_rated(typed)), "genre").collect()}
    assert stats == {"A": (3, 7.67), "B": (1, 9.0), "unknown": (1, 8.0)}


def test_decades(typed):
    assert [tuple(r) for r in q.decade_trend_of(_rated(typed)).collect()] == [(1990, 3, 8.0), (2000, 1, 8.0)]


def test_rankings(typed):
    rated = _rated(typed)
    assert [r.movie_id for r in q.top_rated_of(rated).collect()] == ["1", "7", "8"]
    best = {r.genre: r.movie_id for r in q.best_per_genre_of(q.exploded(rated)).collect()}
    assert best == {"A": "1", "B": "1", "unknown": "7"}
    above = [(r.movie_id, r.decade_avg) for r in q.above_decade_mean_of(rated).collect()]
    assert above == [("1", 8.0)]


@pytest.mark.parametrize(
    "text,year,score,count",
    [
        (" 2004 ", 2004, 2004.0, 2004),
        ("2004.7", 2004, 2004.7, 2004),
        ("-2004.7", -2004, -2004.7, -2004),
        ("2004年", None, None, None),
        ("1e3", 1000, 1000.0, None),
        ("NaN", None, None, None),
        ("Infinity", None, None, None),
        ("1e400", None, None, None),
        ("2147483648", None, 2147483648.0, 2147483648),
        ("99999999999999999999", None, 1e20, None),
        ("9007199254740993", None, 9007199254740992.0, 9007199254740993),
        ("12.3万", None, None, None),
        ("", None, None, None),
        ("\t\x01 7 \n", 7, 7.0, 7),
        ("+5", 5, 5.0, 5),
        ("0x10", None, None, None),
        ("1.5d", None, None, None),
        (".5", 0, 0.5, None),
    ],
)
def test_lenient_parsing(spark, text, year, score, count):
    df = spark.createDataFrame([(text,)], "v string")
    from stratus.functions.parsing import parse_double, parse_int, parse_long

    row = df.select(parse_int("v"), parse_double("v"), parse_long("v")).first()
    assert tuple(row) == (year, score, count)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], ", ".join(f"{c} string" for c in cat.CATALOG_COLUMNS))


@pytest.fixture(scope="module")
def all_null(spark):
    ids = [(str(i), "t", "o") + (None,) * 8 for i in range(3)]
    return spark.createDataFrame(ids, ", ".join(f"{c} string" for c in cat.CATALOG_COLUMNS))


def test_empty_catalogue(empty):
    typed = cat.type_catalog(empty)
    profile = cat.missing_profile(typed).collect()
    assert len(profile) == 11 and all(r.missing_ratio is None for r in profile)
    assert tuple(cat.valid_mean(typed).first()) == (0.0, 0)
    assert tuple(cat.cleaning_audit(typed).first()) == (0, 0, 0, 0)
    summary = cat.numeric_summary(cat.clean_catalog(typed)).collect()
    assert [r.n for r in summary] == [0] * 5
    assert all(r.mean is None and r.stddev is None and r.min_value is None for r in summary)
    assert q.decade_trend_of(cat.rated_catalog(typed)).count() == 0
    assert q.top_rated_of(cat.rated_catalog(typed)).count() == 0


def test_all_null_catalogue(all_null):
    typed = cat.type_catalog(all_null)
    ratios = dict(map(tuple, cat.missing_profile(typed).collect()))
    assert ratios["movie_id"] == 0.0 and ratios["year"] == 1.0 and ratios["summary"] == 1.0
    assert tuple(cat.valid_mean(typed).first()) == (0.0, 0)
    assert tuple(cat.cleaning_audit(typed).first()) == (3, 0, 3, 0)
    reasons = {r.reason for r in cat.catalog_rejects(all_null).collect()}
    assert reasons == {"missing"}
    assert cat.latest_crawl(typed).count() == 3

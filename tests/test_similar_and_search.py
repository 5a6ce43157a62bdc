"""Similar titles and catalogue search against comparing every pair in plain Python."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest

from stratus.operators import search, similar
from stratus.plans import catalog as q
from stratus.session import run_dir
from tests.conftest import assert_same_rows, rows_of

TITLES = "movie_id string, title string, original_title string, summary string"


def similar_by_hand(rows, k=10) -> dict[str, tuple[list[float], dict[str, float]]]:
    """Per title: the best scores in order, and every partner's score."""
    features = defaultdict(set)
    for r in rows:
        features[r.movie_id] |= {(c, tag.strip(" ")) for c in similar.FEATURE_COLUMNS for tag in (r[c] or "").split("/") if tag.strip(" ")}
    counts = Counter(f for found in features.values() for f in found)
    weight = {f: math.log(len(features) / n) for f, n in counts.items()}
    holders = defaultdict(list)
    for title, found in features.items():
        for f in found:
            holders[f].append(title)
    result = {}
    for title, found in features.items():
        scores = defaultdict(float)
        for f in found:
            for other in holders[f]:
                scores[other] += weight[f]
        scores.pop(title, None)
        scores = {other: s for other, s in scores.items() if s > 0}
        result[title] = sorted(scores.values(), reverse=True)[:k], scores
    return result


def test_similar_titles(spark, source_dir):
    expected = similar_by_hand(q.raw_catalog(spark, source_dir).collect())
    lists = defaultdict(list)
    for title, rank, other, score in sorted(rows_of(q.similar_titles(spark, source_dir))):
        lists[title].append(score)
        assert rank == len(lists[title]) and score == pytest.approx(expected[title][1][other])
    missed = wanted = 0
    for title, (best, _) in expected.items():
        wanted += len(best)
        missed += sum(place >= len(lists[title]) or lists[title][place] < score - 1e-9 for place, score in enumerate(best))
    # Only titles with very many features may miss a partner.
    assert wanted and missed <= wanted / 1000


def test_titles_with_many_features(spark):
    # Made-up titles with more features than are combined; each shares them all with one other.
    many = lambda n: "/".join(f"p{n}-{i}" for i in range(20))
    rows = [(f"{n}{side}", many(n), "g" if n else None, None) for n in range(4) for side in "ab"] + [("alone", "", None, " / ")]
    found = rows_of(similar.similar_titles(spark.createDataFrame(rows, "movie_id string, directors string, genres string, countries string")))
    first = {r[0]: r for r in found if r[1] == 1}
    assert {title: r[2] for title, r in first.items()} == {f"{n}{a}": f"{n}{b}" for n in range(4) for a, b in ("ab", "ba")}
    assert first["0a"][3] == pytest.approx(20 * math.log(9 / 2))


def terms_by_hand(text: str | None) -> set[str]:
    words = re.split(r"[\W_一-鿿]+", text or "")
    return set(re.findall("(?=([一-鿿]{2}))", text or "")) | {w.lower() for w in words if w}


def search_by_hand(rows, queries, k=10) -> list[tuple]:
    documents, titles = defaultdict(set), defaultdict(set)
    for r in rows:
        documents[r.movie_id] |= set().union(*(terms_by_hand(r[c]) for c in search.SEARCHED_COLUMNS))
        titles[r.movie_id].add(r.title)
    counts = Counter(t for found in documents.values() for t in found)
    result = []
    for query in set(queries) - {None}:
        asked, scored = terms_by_hand(query), []
        for title, found in documents.items():
            if asked & found:
                score = round(sum(math.log(1 + len(documents) / counts[t]) for t in asked & found), 6)
                scored.append((-score, query not in titles[title], title))
        result += [(query, i + 1, title, -score) for i, (score, _, title) in enumerate(sorted(scored)[:k])]
    return result


def test_search_of_the_most_voted_titles(spark, source_dir):
    voted = [r.title for r in q.rated_catalog(spark, source_dir).where("rating_count >= 100000").collect()]
    expected = search_by_hand(q.raw_catalog(spark, source_dir).collect(), voted)
    assert_same_rows(rows_of(q.catalog_search_job(spark, source_dir)), expected, digits=5)


def test_search_with_a_stored_index(spark):
    rows = spark.createDataFrame([
        ("1", "Star Wars", None, "A long time ago"), ("1", "Star Wars", "STAR wars!", "A long time ago"), ("2", "star wars", "", None),
        ("3", "星球大战", "Star Wars", "很久以前"), ("4", "大战", None, "x2星球y"), ("5", None, None, None), ("0", "Wars, Star", None, ""),
    ], TITLES)
    path = run_dir(spark, "index")
    search.build_index(rows, path)
    for queries in (["Star Wars", "Star Wars", "星球大战"], ["star wars", "X2", "?", "", None, "大", "nothing"]):
        asked = spark.createDataFrame([(text,) for text in queries], "query string")
        assert_same_rows(rows_of(search.search(spark, path, asked)), search_by_hand(rows.collect(), queries), digits=5)
    best = search.search(spark, path, spark.createDataFrame([("Star Wars",)], "query string")).where("rank = 1").first()
    assert best.movie_id == "1"


def test_empty_catalogue(spark):
    rows = spark.createDataFrame([], TITLES + ", directors string, genres string, countries string")
    assert rows_of(similar.similar_titles(rows)) == []
    path = run_dir(spark, "index")
    search.build_index(rows, path)
    assert rows_of(search.search(spark, path, spark.createDataFrame([("a",)], "query string"))) == []


def test_titles_are_not_dealt_by_their_features(spark, root):
    """Windows and joins over millions of titles use one number for each list of features, not the list."""
    plan = similar.similar_titles(q.raw_catalog(spark, f"{root}/sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(set" in plan and "hashpartitioning(features" not in plan

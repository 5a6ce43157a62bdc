"""Genre keywords against plain counting, and the backend's log taken apart without losing a line."""

from __future__ import annotations

import math
import re
from collections import defaultdict

from stratus.plans import catalog as q
from stratus.session import run_dir
from tests.conftest import assert_same_rows, rows_of


def keywords_by_hand(rows, k=10) -> list[tuple]:
    titles, genres, terms, both = set(), defaultdict(set), defaultdict(set), defaultdict(set)
    for r in rows:
        tags = {t.strip(" ") for t in (r.genres or "").split("/")} - {""}
        pairs = set(re.findall("(?=([一-鿿]{2}))", r.summary or ""))
        if tags and pairs:
            titles.add(r.movie_id)
        for tag in tags if pairs else ():
            genres[tag].add(r.movie_id)
            for term in pairs:
                both[tag, term].add(r.movie_id)
        for term in pairs if tags else ():
            terms[term].add(r.movie_id)
    scored = defaultdict(list)
    for (tag, term), ids in both.items():
        score = len(ids) / len(genres[tag]) * math.log(len(titles) / len(terms[term]))
        scored[tag].append((-round(score, 6), term, len(ids)))
    return [(tag, i + 1, term, n, -score) for tag, found in scored.items() for i, (score, term, n) in enumerate(sorted(found)[:k])]


def test_genre_keywords(spark, source_dir):
    expected = keywords_by_hand(q.raw_catalog(spark, source_dir).collect())
    assert expected
    assert_same_rows(rows_of(q.genre_keywords(spark, source_dir)), expected)

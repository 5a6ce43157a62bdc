"""Predicted scores: better than the mean where columns tell something, never much worse, and never missing."""

from __future__ import annotations

import random

from stratus.operators import catalog as cat
from stratus.operators import scores
from stratus.plans import catalog as q

SCHEMA = "movie_id string, year int, rating_score double, rating_count bigint, collect_count bigint, genres string, countries string, directors string"


def made_up_titles(spark, count: int):
    """Titles whose score depends on their genre and votes, with gaps in every column."""
    rng = random.Random(8)
    rows = []
    for i in range(count):
        genre, votes = rng.choice(["good", "bad / odd", None]), rng.choice([None, 0, 10, 100_000])
        score = 5 + (3 if genre == "good" else -3 if genre else 0) + (1 if votes == 100_000 else 0) + rng.gauss(0, 0.3)
        rows.append((str(i), 2000 + i % 20, min(score, 9.9), votes, rng.choice([None, 5]), genre, rng.choice(["X", None]), f"d{i}"))
    return spark.createDataFrame(rows, SCHEMA)


def test_learns_from_tags_and_counts(spark):
    titles = made_up_titles(spark, 1500)
    model = scores.fit_scores(titles)
    assert model.regression is not None and model.error < 0.5 * model.mean_error
    new = [("new", 2001, None, None, None, "good/never seen", None, None), ("bare", None, None, None, None, None, None, None)]
    got = {r.movie_id: r.predicted_score for r in scores.predict_scores(spark.createDataFrame(new, SCHEMA), model).collect()}
    assert got["new"] > 6.5 and 0 <= got["bare"] <= 10


def test_few_or_no_examples(spark):
    none = made_up_titles(spark, 1).where("false")
    assert scores.fit_scores(none) == scores.ScoreModel(None, 0.0, None, None)
    for count in (1, 2, 7):
        titles = made_up_titles(spark, count)
        rows = scores.predict_scores(titles, scores.fit_scores(titles)).collect()
        assert len(rows) == count and all(0 <= r.predicted_score <= 10 for r in rows)


def test_catalogue(spark, root):
    for name in ("sf0.01", "sf0.1"):
        titles = cat.keep_range(q.catalog_dedup(spark, f"{root}/{name}"), "year")
        model = q.fit_title_scores(titles)
        assert model.error <= 1.05 * model.mean_error
    rows = q.score_model_job(spark, f"{root}/sf0.01").collect()
    titles = cat.keep_range(q.catalog_dedup(spark, f"{root}/sf0.01"), "year").collect()
    assert sorted(r.movie_id for r in rows) == sorted(t.movie_id for t in titles if not t.rating_score)
    assert all(0 <= r.predicted_score <= 10 for r in rows)

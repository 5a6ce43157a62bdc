"""The catalogue's results are there as SQL views; small helpers behave."""

from __future__ import annotations

import pytest

from stratus.operators.ranking import bucket_trend
from stratus.plans import catalog as q
from stratus.plans import views
from stratus.session import run_dir
from tests.conftest import rows_of


def test_views_answer_new_questions(spark, source_dir):
    """A question of its own: how far each genre's winner is above the genre's mean."""
    views.register_catalog_views(spark, source_dir)
    lead = spark.sql(
        "SELECT w.genre, w.rating_score - s.avg_rating AS lead FROM genre_winners w JOIN genre_scores s USING (genre)"
    )
    means = {r["genre"]: r["avg_rating"] for r in q.genre_stats(spark, source_dir).collect()}
    winners = q.best_per_genre(spark, source_dir).collect()
    assert {r["genre"]: round(r["lead"], 6) for r in lead.collect()} == {
        r["genre"]: round(r["rating_score"] - means[r["genre"]], 6) for r in winners
    }


def test_bucket_trend_matches_decade_queries(spark, source_dir):
    rated = q.rated_catalog(spark, source_dir)
    assert rows_of(bucket_trend(rated, "year", "rating_score")) == rows_of(q.decade_trend(spark, source_dir))
    unrounded = bucket_trend(rated, "year", "rating_score", digits=None, mean_name="avg_r")
    assert rows_of(unrounded) == rows_of(q.decade_mean(spark, source_dir))


def test_object_store_options_from_environment(monkeypatch):
    from stratus.sources import object_store_options

    # Made-up credentials for the test.
    monkeypatch.setenv("AWS_ACCESS_KEY_ID", "example-access")
    monkeypatch.setenv("AWS_SECRET_ACCESS_KEY", "example-secret")
    options = object_store_options("store.example.com")
    assert options["spark.hadoop.fs.s3a.endpoint"] == "store.example.com"
    assert options["spark.hadoop.fs.s3a.access.key"] == "example-access"
    assert options["spark.hadoop.fs.s3a.connection.ssl.enabled"] == "true"
    assert options["spark.hadoop.fs.s3a.path.style.access"] == "false"

"""The catalogue's tables and answers as SQL views."""

from __future__ import annotations

from pyspark.sql import SparkSession

from stratus.plans import catalog
from stratus.sources.tables import register_views

VIEWS = {
    "cleaned_titles": catalog.cleaned_catalog,
    "rated_titles": catalog.rated_catalog,
    "genre_tags": catalog.exploded_genres,
    "genre_scores": catalog.genre_stats,
    "genre_winners": catalog.best_per_genre,
    "decade_scores": catalog.decade_mean,
}


def register_catalog_views(spark: SparkSession, source_dir: str) -> None:
    """Register the results in ``VIEWS`` under their names; each is computed when SQL reads it."""
    register_views(**{name: query(spark, source_dir) for name, query in VIEWS.items()})

"""End-to-end jobs: the catalogue analysis, the timed trend query, the word count and the backend's log.

Each reads files rather than tables: the catalogue as CSV (summaries hold
line breaks, hence multi-line parsing) and the text as plain lines.
"""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from stratus.functions.numeric import bucket
from stratus.operators import catalog as cat
from stratus.operators import text as text_ops
from stratus.operators.backend_log import other_lines, request_lines
from stratus.plans import catalog as q
from stratus.sources.csv import read_csv
from stratus.sources.datasets import preview
from stratus.sources.text import read_lines, write_lines

log = logging.getLogger(__name__)


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """The raw catalogue from CSV, every column as text."""
    return read_csv(spark, path, ", ".join(f"{c} string" for c in cat.CATALOG_COLUMNS))


def trend_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """Count and mean score of rated titles per decade, straight from the CSV, without imputation or caching.

    One plan: scan, parse two columns, filter, partial and final aggregation, sort.
    """
    raw = read_catalog_csv(spark, path).select("year", "rating_score")
    typed = cat.coerce(raw, {"year": "int", "rating_score": "double"})
    kept = cat.keep_rated(cat.keep_range(typed, "year"))
    per_decade = kept.groupBy(bucket("year", 10).alias("decade")).agg(
        F.count(F.lit(1)).alias("cnt"), F.round(F.avg("rating_score"), 2).alias("avg_r")
    )
    return q.in_decade_order(per_decade)


def timed_trend_from_csv(spark: SparkSession, path: str) -> tuple[list[Row], float]:
    """Run the cold trend query and return its rows with the elapsed seconds of read plus aggregate."""
    started = time.perf_counter()
    rows = trend_from_csv(spark, path).collect()
    elapsed = time.perf_counter() - started
    log.info("trend from %s: %d decades in %.3f s", path, len(rows), elapsed)
    return rows, elapsed


@dataclass
class CatalogReport:
    """What the catalogue analysis delivers: the kept tables and the small answers."""

    cleaned: DataFrame
    rated: DataFrame
    raw_rows: int = 0
    answers: dict[str, list[Row]] = field(default_factory=dict)
    decade_mean_seconds: float = 0.0

    def release(self) -> None:
        self.rated.unpersist()
        self.cleaned.unpersist()


def catalog_analysis_job(
    spark: SparkSession, path: str, storage: StorageLevel = StorageLevel.MEMORY_AND_DISK, partitions: int | None = None
) -> CatalogReport:
    """Read the raw CSV, type and profile it, clean and keep it, then answer the catalogue questions.

    Multi-line CSV parsing is the costly step, so the typed table is persisted
    while the profile, the audit and the cleaning read it, and released once
    the cleaned table is materialised. The cleaned and rated tables stay
    persisted (memory, spilling to disk) for the questions; a lost executor's
    blocks are recomputed from the lineage. Small answers come back to the
    driver, and ``decade_mean`` is timed on the kept rated table. Call
    ``release`` when done.

    Large CSV files are read in parts. ``partitions`` says how many parts their
    rows are dealt into; without it they stay as read.
    """
    raw = read_catalog_csv(spark, path)
    typed = cat.type_catalog(raw.repartition(partitions) if partitions else raw).persist(storage)
    preview(typed)
    answers: dict[str, list[Row]] = {
        "missing_profile": cat.missing_profile(typed).collect(),
        "cleaning_audit": cat.cleaning_audit(typed).collect(),
    }
    cleaned = cat.clean_catalog(typed).persist(storage)
    cleaned.count()
    typed.unpersist()
    rated = cat.keep_rated(cleaned).persist(storage)
    report = CatalogReport(cleaned=cleaned, rated=rated, raw_rows=answers["cleaning_audit"][0]["raw_rows"], answers=answers)
    exploded = q.exploded(rated)
    answers["numeric_summary"] = cat.numeric_summary(cleaned).collect()
    answers["top_genres"] = q.top_genres_of(q.group_stats(exploded, "genre")).collect()
    answers["top_rated"] = q.top_rated_of(rated).collect()
    answers["decade_trend"] = q.decade_trend_of(rated).collect()
    answers["top_genre_winners"] = q.top_genre_winners_of(q.best_per_genre_of(exploded)).collect()
    answers["classics_above_decade"] = q.classics_above_decade_of(q.above_decade_mean_of(rated)).collect()
    started = time.perf_counter()
    answers["decade_mean"] = q.decade_mean_of(rated).collect()
    report.decade_mean_seconds = time.perf_counter() - started
    log.info("decade mean over the kept rated table: %.3f s", report.decade_mean_seconds)
    return report


def word_count_frame(spark: SparkSession, path: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent whitespace-separated words of a text file: ``rank, word, cnt``."""
    return text_ops.top_words(text_ops.word_counts(read_lines(spark, path)), n)


def word_count_job(spark: SparkSession, path: str, n: int = 10) -> list[Row]:
    """Read a text file line by line and return its top ``n`` words to the driver."""
    return word_count_frame(spark, path, n).collect()


def backend_log_job(spark: SparkSession, path: str, other_path: str) -> DataFrame:
    """The requests in the backend's text log at ``path``; all other lines are written, unchanged, to ``other_path``."""
    lines = read_lines(spark, path)
    write_lines(other_lines(lines), other_path)
    return request_lines(lines)

"""A training corpus from raw documents, in five stages.

Each stage takes the rows that the one before kept and returns the same columns;
the last returns token ids. Between stages the rows are stored as Parquet, so a
stage can be run again from there.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from stratus.llm import byte_bpe
from stratus.llm.decontamination import find_benchmark
from stratus.llm.frames import free_name, stored
from stratus.llm.near_duplicates import near_duplicates
from stratus.llm.quality import judge_quality
from stratus.llm.secrets import find_secrets, redact
from stratus.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject; null and empty texts are among them."""
    verdict = free_name(docs, "quality")
    return judge_quality(docs, into=verdict).filter(f"{verdict}.kept").drop(verdict)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id, null first, of each near-duplicate class.

    Rows are told apart by id and text, so ids may be null or stand for several
    texts; rows that repeat both count as one.
    """
    place = free_name(docs, "place")
    placed = docs.withColumn(place, F.struct("doc_id", F.md5("text").alias("copy")))
    first = near_duplicates(placed, key=place).filter(F.col(place) == F.col("class_id")).select(place)
    return placed.join(first, place, "left_semi").dropDuplicates([place]).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that repeat ten or more words in a row of a benchmark item, or a whole shorter item."""
    leaks = free_name(docs, "leaks")
    found = find_benchmark(docs, read_table(spark, source_dir, "benchmark"), into=leaks)
    return found.filter(F.size(f"{leaks}.spans") == 0).drop(leaks)


def hide_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace secrets in the texts with a mark; ``n_chars`` follows."""
    spans = free_name(docs, "secrets")
    clean = docs.withColumn(spans, find_secrets(F.col("text"))).withColumn("text", redact(F.col("text"), F.col(spans)))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Each document's byte-level token ids, and whether they decode to its text."""
    ranks = byte_bpe.read_ranks()
    encoded = docs.select("doc_id", "text", byte_bpe.encode_text(F.col("text"), ranks).alias("ids"))
    same = byte_bpe.decode_ids(F.col("ids"), ranks) == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.select("doc_id", F.size("ids").alias("n_tokens"), "ids", same.alias("decodes"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", hide_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the last one's rows."""
    rows = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        rows = stored(stage(spark, rows, source_dir), f"corpus-{name}")
    return rows

"""Whitespace tokens and word frequencies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions.text import split_tokens
from stratus.operators.ranking import top_n


def tokenize(df: DataFrame, col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token occurrence: ``*keep, position, token`` (position is 0-based within the line)."""
    return df.select(*keep, F.posexplode(split_tokens(col)).alias("position", "token"))


def word_counts(df: DataFrame, col: str = "value") -> DataFrame:
    """Occurrences of each distinct token: ``word, cnt``.

    Counting combines map-side, so a very frequent word costs one partial row
    per task rather than one shuffled row per occurrence.
    """
    words = df.select(F.explode(split_tokens(col)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def top_words(counts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most frequent words; ties go to the word first in code-point order."""
    return top_n(counts, [F.col("cnt").desc(), F.col("word").asc()], n).select("rank", "word", "cnt")


def distinct_words_approx(df: DataFrame, col: str = "value", rsd: float = 0.01) -> DataFrame:
    """Exact token count and a HyperLogLog++ estimate of distinct tokens (never above the count)."""
    words = df.select(F.explode(split_tokens(col)).alias("word"))
    stats = words.agg(F.count(F.lit(1)).alias("tokens"), F.approx_count_distinct("word", rsd).alias("_distinct"))
    return stats.select("tokens", F.least("_distinct", "tokens").alias("distinct_words"))


def frequent_words(df: DataFrame, col: str = "value", support: float = 0.001) -> DataFrame:
    """Every word making up at least ``support`` of all tokens, with its count: ``word, cnt_estimate``.

    Counts are combined map-side per task and then filtered against the total,
    which comes from the same partial counts; the returned counts are exact, so
    they satisfy any error bound a sketch would.
    """
    counts = word_counts(df, col)
    total = counts.agg(F.sum("cnt").alias("_total"))
    # The total is one row, so broadcasting it is safe at any scale.
    frequent = counts.crossJoin(F.broadcast(total)).where(F.col("cnt") >= F.col("_total") * F.lit(support))
    return frequent.select("word", F.col("cnt").alias("cnt_estimate"))

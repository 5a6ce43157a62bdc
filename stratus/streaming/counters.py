"""Running counts over streams: visits, per-path outcomes and words.

These run without a watermark, so every row counts however late it comes.
De-duplicating by request id then keeps every seen id in the state store;
on large streams use the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``) so state lives on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions.text import path_key, split_tokens
from stratus.operators.requests import is_visit, succeeded


def running_count(events: DataFrame, keys: tuple[str, ...] = (), name: str = "count") -> DataFrame:
    """A running row count per key (one total without keys); its state survives restarts via the checkpoint."""
    return events.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def visit_counter(log: DataFrame) -> DataFrame:
    """One running total, ``visits``: distinct request ids of successful visits."""
    visits = log.where(is_visit()).select("request_id").dropDuplicates(["request_id"])
    return visits.agg(F.count(F.lit(1)).alias("visits"))


def outcome_tally(log: DataFrame) -> DataFrame:
    """Running successful, failed and total requests per path, each request id counted once."""
    requests = log.select("request_id", path_key("path").alias("path"), succeeded().alias("ok"))
    requests = requests.dropDuplicates(["request_id"])
    return requests.groupBy("path").agg(
        F.count_if("ok").alias("ok_requests"),
        F.count_if(~F.col("ok")).alias("failed_requests"),
        F.count(F.lit(1)).alias("total_requests"),
    )


def word_counts(lines: DataFrame, col: str = "value") -> DataFrame:
    """Running occurrences of every whitespace-separated token."""
    words = lines.select(F.explode(split_tokens(col)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))

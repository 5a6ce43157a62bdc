"""Keyed merges into a stored Parquet table, rewriting only the touched buckets.

Rows are stored by hash bucket of their key. A merge reads only the buckets that
the incoming batch touches, picks the winning row per key, and writes those
buckets as a new version beside the old ones. Once they are complete, one small
file names them as current, and readers switch to them. A merge that stops
halfway leaves the table as it was. One merge may run at a time.

Replaced versions stay on storage, so readers that began before can finish. To
drop them, write ``read_bucketed`` to a new table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stratus.operators.dedup import winner_per_key

BUCKET_COLUMN = "key_bucket"
VERSION_COLUMN = "table_version"
_CURRENT_SCHEMA = f"{BUCKET_COLUMN} int, {VERSION_COLUMN} string, merges int, buckets int, row_schema string"
_SOURCE_COLUMN = "_stored"


def _with_bucket(df: DataFrame, key: str, buckets: int) -> DataFrame:
    return df.withColumn(BUCKET_COLUMN, F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int"))


def _add_version(df: DataFrame, path: str, touched: Iterable[int], merges: int, buckets: int) -> None:
    """Write the rows of the ``touched`` buckets, then name them as current."""
    version = f"v{uuid.uuid4().hex}"
    # The hint gathers each bucket's rows in few tasks, so that a bucket gets few files.
    rows = df.hint("rebalance", BUCKET_COLUMN)
    rows.write.partitionBy(BUCKET_COLUMN).parquet(f"{path}/rows/{VERSION_COLUMN}={version}")
    # The schema is kept too, as a table without rows has no file to read it from.
    schema = df.schema.json()
    current = df.sparkSession.createDataFrame([(b, version, merges, buckets, schema) for b in touched], _CURRENT_SCHEMA)
    current.coalesce(1).write.mode("append" if merges else "errorifexists").parquet(f"{path}/current")


def _current(spark: SparkSession, path: str) -> list[Row]:
    """The current version of each bucket: as many rows as there are buckets."""
    named = spark.read.schema(_CURRENT_SCHEMA).parquet(f"{path}/current")
    latest = F.max(F.struct("merges", VERSION_COLUMN, "buckets", "row_schema")).alias("latest")
    return named.groupBy(BUCKET_COLUMN).agg(latest).select(BUCKET_COLUMN, "latest.*").collect()


def _read(spark: SparkSession, path: str, current: list[Row]) -> DataFrame:
    """The rows of the given buckets; both columns are folders, so no other files are read."""
    buckets: dict[str, list[int]] = {}
    for row in current:
        buckets.setdefault(row[VERSION_COLUMN], []).append(row[BUCKET_COLUMN])
    folders = [f"{path}/rows/{VERSION_COLUMN}={version}" for version in buckets]
    schema = StructType.fromJson(json.loads(current[0]["row_schema"])).add(VERSION_COLUMN, "string")
    rows = spark.read.schema(schema).option("basePath", f"{path}/rows").parquet(*folders)
    wanted = ((F.col(VERSION_COLUMN) == v) & F.col(BUCKET_COLUMN).isin(b) for v, b in buckets.items())
    return rows.where(reduce(lambda a, b: a | b, wanted)).drop(VERSION_COLUMN)


def write_bucketed(df: DataFrame, path: str, key: str, buckets: int = 64) -> None:
    """Store ``df`` as a new table by hash bucket of ``key``; an existing table is an error."""
    _add_version(_with_bucket(df, key, buckets), path, range(buckets), 0, buckets)


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    """The stored rows without the bucket column."""
    return _read(spark, path, _current(spark, path)).drop(BUCKET_COLUMN)


def merge_rows(spark: SparkSession, path: str, batch: DataFrame, key: str, combine: Callable[[DataFrame], DataFrame]) -> None:
    """Merge ``batch`` into the table at ``path``, which is stored by ``key``.

    ``combine`` gets the stored and the new rows of all touched buckets and returns
    the rows to store, each with the ``key`` of the rows it comes from. Its input has
    one more column, ``_stored``, which is 1 for stored rows and 0 for new ones.
    """
    current = _current(spark, path)
    buckets, merges = current[0]["buckets"], max(row["merges"] for row in current)
    incoming = _with_bucket(batch, key, buckets)
    # At most `buckets` small integers, whatever the data size.
    touched = {row[0] for row in incoming.select(BUCKET_COLUMN).distinct().collect()}
    if not touched:
        return
    stored = _read(spark, path, [row for row in current if row[BUCKET_COLUMN] in touched])
    candidates = stored.select(*incoming.columns).withColumn(_SOURCE_COLUMN, F.lit(1)).unionByName(
        incoming.withColumn(_SOURCE_COLUMN, F.lit(0))
    )
    merged = _with_bucket(combine(candidates.drop(BUCKET_COLUMN)), key, buckets)
    _add_version(merged, path, sorted(touched), merges + 1, buckets)


def merge_by_key(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    key: str,
    order: Sequence[str],
) -> None:
    """Merge ``batch`` into the table at ``path``.

    A batch row with a new key is inserted. One with a stored key replaces the
    stored row only when it is strictly larger in ``order``; on a tie the
    stored row stays. Within the batch the same order picks one row per key.
    """
    best = lambda rows: winner_per_key(rows, key, [*order, _SOURCE_COLUMN]).drop(_SOURCE_COLUMN)
    merge_rows(spark, path, batch, key, best)

"""Tables read as streams of files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from stratus.sources.tables import table_path


def stream_table(spark: SparkSession, source_dir: str, name: str, files_per_batch: int | None = 1000) -> DataFrame:
    """Read table ``name`` of ``source_dir`` as a stream; new files are picked up batch by batch.

    ``files_per_batch`` bounds the size of one micro-batch (``None``: every
    file that has arrived).

    A table stored as a folder streams that folder. A table stored as a
    single file streams its parent folder, restricted to that file name.
    """
    path = table_path(source_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    local = path.startswith("/") or path.startswith("file:")
    if local and os.path.isfile(path.removeprefix("file:")):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)

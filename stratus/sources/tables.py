"""Named Parquet tables in a source folder, and SQL views over DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(source_dir: str, name: str) -> str:
    """Where table ``name`` is stored below ``source_dir``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``source_dir``; filters and projections push into the scan."""
    return spark.read.parquet(table_path(source_dir, name))


def register_views(**frames: DataFrame) -> None:
    """Name DataFrames as temporary views so that SQL can query them."""
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)

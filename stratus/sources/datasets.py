"""Publishing a DataFrame as a dataset in one of the stored formats, and looking at one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stratus.sources.csv import write_csv
from stratus.sources.text import write_lines


def write_dataset(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
    mode: str = "errorifexists",
) -> None:
    """Write ``df`` to ``path`` as ``csv``, ``text`` or ``parquet``; ``mode='overwrite'`` replaces what was there.

    CSV keeps line breaks inside quoted fields and doubles inner quotes; text
    writes the single string column one line per row; Parquet may be
    partitioned so later reads prune whole folders.
    """
    if fmt == "csv" and not partition_by:
        write_csv(df, path, mode)
    elif fmt == "text" and not partition_by:
        write_lines(df, path, df.columns[0], mode)
    elif fmt in ("csv", "text", "parquet"):
        writer = df.write.mode(mode)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if fmt == "csv":
            writer = writer.options(header="true", quote='"', escape='"', ignoreLeadingWhiteSpace="false",
                                    ignoreTrailingWhiteSpace="false")
        writer.format(fmt).save(path)
    else:
        raise ValueError(f"unsupported format: {fmt}")


def preview(df: DataFrame, n: int = 5, truncate: int = 30) -> None:
    """Print the schema and the first ``n`` rows, with long values cut to ``truncate`` characters."""
    df.printSchema()
    df.show(n, truncate=truncate)

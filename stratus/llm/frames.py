"""Small helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from stratus.session import run_dir


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each place of an array of integers from 0 up, all numbers up to it combined, such as their sum.

    Every pass doubles how far back a place has looked, so the number of passes
    grows with the logarithm of the length. Appending to an array step by step
    would copy it each time.
    """
    steps = F.sequence(F.lit(0), F.ceil(F.log2(F.greatest(F.size(numbers), F.lit(1)))).cast("int"))
    distances = F.transform(steps, lambda k: F.pow(F.lit(2), k).cast("int"))
    look = lambda done, back: F.transform(done, lambda n, i: combine(n, F.coalesce(F.get(done, i - back), F.lit(0))))
    return F.aggregate(distances, numbers, look)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder in the shared storage and read back.

    Later steps start from the files, so they neither repeat the work nor
    depend on the executors that did it.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: A key with more than this part of all rows counts as frequent, so there are at most as many frequent keys.
FREQUENT = 1000


def join_frequent(rows: DataFrame, lookup: DataFrame, key: str, count: str) -> DataFrame:
    """``rows`` with their row of ``lookup``, which has one per ``key`` and the ``count`` of rows with it.

    Rows of frequent keys meet a broadcast of those keys, at most ``FREQUENT``
    short rows whatever the input. So no task gets all rows of one key. ``count``
    is left out. Both inputs are read twice.
    """
    total = lookup.agg(F.sum(count)).first()[0] or 0
    often = F.col(count) * FREQUENT > total
    frequent = F.broadcast(lookup.filter(often).drop(count))
    seldom = rows.join(frequent.select(key), key, "left_anti").join(lookup.filter(~often).drop(count), key)
    return rows.join(frequent, key).unionByName(seldom)

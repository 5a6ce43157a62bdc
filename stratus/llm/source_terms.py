"""How far the wording of each source lies from that of the others in its language.

Counting the terms of all texts is the bulk of the work. Inside tasks it runs on
whole batches of texts in NumPy. Terms of up to 8 bytes become one unsigned 64-bit
integer, those of up to 16 bytes two; these are radix-sorted, and equal neighbours
are counted. Longer terms are sorted as bytes in a bucket of their own. So what leaves
a task is one row per term and source of each batch, and Spark adds those up.

Shares are whole numbers of a billionth, and all sums are of whole numbers, so the
results don't depend on the order of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from stratus.llm.frames import stored

#: A term counts once it is in so many documents of its language.
LEAST_DOCUMENTS = 10
TOP_TERMS = 10
#: Bytes of text whose terms are sorted together; a longer text is sorted alone.
TEXT_BYTES = 8_000_000

_BYTES = np.arange(256)
_CAPITAL = (_BYTES >= ord("A")) & (_BYTES <= ord("Z"))
_LOWERED = np.where(_CAPITAL, _BYTES + 32, _BYTES).astype(np.uint8)
#: Terms are runs of ASCII letters and of all characters beyond ASCII.
_IN_TERM = (_BYTES >= 0x80) | _CAPITAL | ((_BYTES >= ord("a")) & (_BYTES <= ord("z")))


def _radix_sorted(order: np.ndarray, *words: np.ndarray) -> np.ndarray:
    """``order`` sorted by the words, the first one first; equal ones keep their order."""
    for word in reversed(words):
        for shift in range(0, 64, 16):
            digits = (word[order] >> np.uint64(shift)).astype(np.uint16)
            order = order[np.argsort(digits, kind="stable")]
    return order


def _differs(values: np.ndarray) -> np.ndarray:
    """Which values differ from the one before; the first does."""
    return np.concatenate([[True], values[1:] != values[:-1]]) if len(values) else np.empty(0, bool)


def _buckets(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The terms in three buckets by length: their sorted places, and where a new term begins among them."""
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    eight = np.ndarray(len(data) + 9, "<u8", padded, strides=(1,))
    packed = lambda at, count: eight[at] & (np.uint64(2**64 - 1) >> (np.uint64(64) - np.uint64(8) * count.astype(np.uint64)))

    short = np.flatnonzero(size <= 8)
    word = np.zeros(len(size), np.uint64)
    word[short] = packed(start[short], size[short])
    order = _radix_sorted(short, word)
    yield order, _differs(word[order])

    middle = np.flatnonzero((size > 8) & (size <= 16))
    rest = np.zeros(len(size), np.uint64)
    word[middle], rest[middle] = eight[start[middle]], packed(start[middle] + 8, size[middle] - 8)
    order = _radix_sorted(middle, word, rest)
    yield order, _differs(word[order]) | _differs(rest[order])

    long = np.flatnonzero(size > 16)
    held = data.tobytes()
    terms = [held[a: a + n] for a, n in zip(start[long].tolist(), size[long].tolist())]
    places = sorted(range(len(long)), key=terms.__getitem__)
    new = [i == 0 or terms[places[i - 1]] != terms[p] for i, p in enumerate(places)]
    yield long[np.array(places, np.int64)], np.array(new, bool)


def _gathered(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> pa.Array:
    """The strings that begin at ``start`` in ``data``."""
    ends = np.concatenate([[0], np.cumsum(size)])
    at = np.arange(ends[-1]) + np.repeat(start - ends[:-1], size)
    buffers = [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data[at])]
    return pa.Array.from_buffers(pa.string(), len(size), buffers)


def count_terms(texts: list[bytes], groups: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Terms, groups, occurrences and documents, one of each per term and group.

    ``groups`` numbers the group of each text, in ascending order.
    """
    # A zero byte after each text keeps the terms of neighbours apart.
    data = _LOWERED[np.frombuffer(b"\0".join([*texts, b""]), np.uint8)]
    edge = np.diff(_IN_TERM[data].astype(np.int8), prepend=0, append=0)
    start, stop = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    size = stop - start
    text_of = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), start, side="right")
    found = []
    for order, new_term in _buckets(data, start, size):
        text = text_of[order]
        group = groups[text]
        new_run = new_term | _differs(group)
        runs = np.flatnonzero(new_run)
        if len(runs):
            documents = np.add.reduceat((new_run | _differs(text)).astype(np.int64), runs)
            found.append((order[runs], group[runs], np.diff(runs, append=len(order)), documents))
    if not found:
        return pa.array([], pa.string()), *(np.empty(0, np.int64),) * 3
    first, group, occurrences, documents = map(np.concatenate, zip(*found))
    return _gathered(data, start[first], size[first]), group, occurrences, documents


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the terms of batches with the columns ``lang, source, text``."""
    for batch in batches:
        rows = pa.Table.from_batches([batch]).sort_by([("lang", "ascending"), ("source", "ascending")]).combine_chunks()
        langs, sources = rows["lang"].to_pylist(), rows["source"].to_pylist()
        groups = np.cumsum([i > 0 and (langs[i - 1], sources[i - 1]) != pair for i, pair in enumerate(zip(langs, sources))])
        firsts = pa.array(np.flatnonzero(np.diff(groups, prepend=-1)))
        of_group = rows.select(["lang", "source"]).take(firsts)
        texts, begin, held = [], 0, 0
        for i, text in enumerate(rows["text"]):
            texts.append(text.as_py().encode())
            held += len(texts[-1])
            if held > TEXT_BYTES or i + 1 == len(groups):
                terms, group, occurrences, documents = count_terms(texts, groups[begin: i + 1])
                names = of_group.take(pa.array(group)).combine_chunks()
                columns = [names["lang"], names["source"], terms, occurrences, documents]
                yield from pa.table(columns, ["lang", "source", "term", "n", "documents"]).to_batches()
                texts, begin, held = [], i + 1, 0


def share(count: Column, total: Column) -> Column:
    """The smoothed share of ``count`` in ``total``, in billionths, from 1; exact at any size."""
    return F.call_function("div", (count.cast("decimal(19,0)") + 2) * F.lit(10**9).cast("decimal(10,0)"), total.cast("decimal(19,0)")) + 1


def divergence(p: Column, q: Column) -> Column:
    """The squared difference of two shares by their sum, rounded down."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def _pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For rows ``lang, shares``, sum the divergence of each two places in ``shares``, per language and batch."""
    for batch in batches:
        for lang in batch["lang"].unique():
            shares = batch.filter(pc.equal(batch["lang"], lang))["shares"]
            table = shares.flatten().to_numpy().reshape(len(shares), -1)
            for place in range(table.shape[1]):
                one = table[:, place: place + 1]
                sums = ((table - one) ** 2 // (table + one)).sum(axis=0)
                names = [[lang.as_py()] * len(sums), [place] * len(sums), range(len(sums)), sums]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(names, [pa.string(), pa.int32(), pa.int32(), pa.int64()])], ["lang", "place", "other", "value"])


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """How each source differs from the others of its language: ``lang, source, part, item, value, rank``.

    Rows of part ``pair`` rank all other sources by their divergence from this one,
    summed over all terms in at least ``least_documents`` documents of the language;
    without such terms it is 0. Rows of part ``term`` list the ``top`` terms that a
    source uses more than its language does. Ties go to the smaller item. Null
    languages, sources and texts count as empty ones. Repeated rows are documents like
    any other; other columns are ignored.
    """
    filled = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counted = filled.mapInArrow(_count_batches, "lang string, source string, term string, n long, documents long")
    per_source = counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    # A term's list is as long as its language has sources, whose pairs are the result.
    terms = per_source.groupBy("lang", "term").agg(
        F.sum("n").alias("n"), F.sum("documents").alias("documents"), F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("by_source")
    )
    terms = stored(terms.filter(F.col("documents") >= least_documents).drop("documents"), "source-terms")

    langs = terms.groupBy("lang").agg((F.sum("n") + 2 * F.count("*")).alias("lang_total"), F.count("*").alias("terms"))
    uses = terms.select("lang", "term", F.col("n").alias("lang_n"), F.explode("by_source").alias("source", "n"))
    sums = uses.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    sources = filled.select("lang", "source").distinct().join(sums, ["lang", "source"], "left").join(langs, "lang", "left")
    sources = sources.select("lang", "source", "lang_total", (F.coalesce("n", F.lit(0)) + 2 * F.col("terms")).alias("total"))
    sources = stored(sources, "source-totals")

    compared = uses.join(sources, ["lang", "source"]).withColumn("p", share(F.col("n"), F.col("total"))).withColumn("q", share(F.col("lang_n"), F.col("lang_total")))
    typical = compared.filter("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), divergence(F.col("p"), F.col("q")).alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    typical = typical.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)

    listed = sources.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "total"))).alias("sources"))
    of_source = lambda s: share(F.coalesce(F.element_at("by_source", s["source"]), F.lit(0)), s["total"])
    shares = terms.join(listed, "lang").select("lang", F.transform("sources", of_source).alias("shares"))
    values = shares.mapInArrow(_pair_sums, "lang string, place int, other int, value long").groupBy("lang", "place", "other").agg(F.sum("value").alias("value"))
    placed = listed.select("lang", F.posexplode("sources.source").alias("place", "source"))
    pairs = placed.join(placed.select("lang", F.col("place").alias("other"), F.col("source").alias("item")), "lang").filter("place != other")
    pairs = pairs.join(values, ["lang", "place", "other"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(typical)

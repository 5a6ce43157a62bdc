"""Benchmark text inside training documents, found by a prefix-filtered containment join.

A window is ten consecutive words of a benchmark item, or a whole shorter item.
A document can hold a window only if it holds the window's rarest word, so only
the offsets at which a word is the rarest of some window are listed under it. At
each place where a document has a listed word, each offset gives one range that
could be a window. If it fits between the document's ends, all its words are
looked up at once, however many windows or items share the word.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from stratus.llm.frames import stored

WINDOW = 10
#: Benchmark characters searched for at a time; their index takes some 20 times as much memory.
BLOCK_CHARACTERS = 8_000_000
#: Lower-cases A-Z and makes white space of the other characters up to U+007F, but for digits and letters.
_WORDS = bytes(i if i > 127 or chr(i).isalnum() else 32 for i in range(256)).lower()
FOUND = "struct<n_words:long, spans:array<struct<start:int, end:int>>, items:array<string>>"


class Index(NamedTuple):
    """Windows with the items that hold them, and per word the ``(offset, length)`` pairs of windows it is the rarest of."""

    places: dict[bytes, set[tuple[int, int]]]
    windows: dict[tuple[bytes, ...], set[str]]


def words_of(text: str | None) -> list[bytes]:
    """The lower-case words of a text: runs of letters, digits and non-ASCII characters."""
    return (text or "").encode().translate(_WORDS).split()


def index_windows(items: list[tuple[str, str | None]], window: int = WINDOW) -> Index:
    """Gather the windows of the ``(id, text)`` items, each once, and where their rarest words are.

    Words are ranked by their count in the items; of equally rare ones the
    longest comes first.
    """
    texts = [(key, words_of(text)) for key, text in items]
    counts = Counter(w for _, words in texts for w in words)
    places, windows = defaultdict(set), defaultdict(set)
    for key, words in texts:
        for start in range(max(1, len(words) - window + 1) if words else 0):
            windows[tuple(words[start: start + window])].add(key)
    for own in windows:
        at = min(range(len(own)), key=lambda i: (counts[own[i]], -len(own[i]), i))
        places[own[at]].add((at, len(own)))
    return Index(dict(places), dict(windows))


def find_windows(words: list[bytes], index: Index) -> tuple[list[tuple[int, int]], set[str]]:
    """The word ranges that windows cover in a document, merged, and the items they come from."""
    found, known = set(), set()
    for at in [i for i, w in enumerate(words) if w in index.places]:
        for offset, length in index.places[words[at]]:
            start = at - offset
            own = tuple(words[start: start + length]) if 0 <= start <= len(words) - length else ()
            if own in index.windows:
                found.add((start, start + length))
                known.add(own)
    items = set().union(*(index.windows[own] for own in known))
    merged: list[tuple[int, int]] = []
    for start, end in sorted(found):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged, items


def _search(text: Column, index: Index) -> Column:
    def search(texts: pa.Array) -> pa.Array:
        rows = []
        for t in texts:
            words = words_of(t.as_py())
            spans, items = find_windows(words, index)
            rows.append({"n_words": len(words), "spans": [{"start": a, "end": b} for a, b in spans], "items": sorted(items)})
        spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("spans", spans), ("items", pa.list_(pa.string()))]))

    return F.arrow_udf(search, FOUND)(text)


def _merge(spans: Column) -> Column:
    """Ranges that touch or overlap, joined."""
    none = F.array().cast("array<struct<start:int, end:int>>")

    def add(done: Column, s: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"))
        return F.when(s["start"] <= last["end"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))).otherwise(F.concat(done, F.array(s)))

    return F.aggregate(F.array_sort(spans), none, add)


def find_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text", into: str = "leaks", block: int = BLOCK_CHARACTERS) -> DataFrame:
    """``docs`` with a struct column ``into``: ``n_words``, the ``spans`` of words that windows cover, the ``items``.

    ``benchmark`` has ``item_id`` and ``text``. Items without words and null
    texts are never found; repeated items count once by id; without items
    nothing is found. A column named ``into`` is replaced.

    The index travels to every task. A benchmark of more than ``block``
    characters is searched for in several passes of about that size, with the
    rows stored in between.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").filter("item_id is not null and text is not null")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = max(1, -(-size // block))
    for k in range(passes):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect()
        found = _search(F.col(text), index_windows([(r["item_id"], r["text"]) for r in rows]))
        if k == 0:
            docs = docs.withColumn(into, found)
        else:
            both = F.struct(found.alias("new"), F.col(into).alias("old"))
            docs = docs.withColumn(into, both).withColumn(into, F.struct(
                F.col(f"{into}.new.n_words").alias("n_words"),
                _merge(F.concat(f"{into}.new.spans", f"{into}.old.spans")).alias("spans"),
                F.array_sort(F.array_union(f"{into}.new.items", f"{into}.old.items")).alias("items"),
            ))
        if passes > 1:
            docs = stored(docs, "decontamination")
    return docs


def n_hit(leaks: Column) -> Column:
    """How many of a document's words the benchmark's windows cover."""
    return F.aggregate(leaks["spans"], F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])

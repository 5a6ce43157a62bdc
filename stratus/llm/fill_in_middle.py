"""Fill-in-the-middle training texts: cut into three pieces and stored with the middle at the end.

The cut works on whole batches with Arrow's compute functions. All texts of a batch
become lists of units (code points), which are flattened together with the text that
each unit belongs to. Its place in that text decides its role: prefix, middle or
suffix. The units of each role are filtered out, grouped into lists again and joined.

Where a text is cut, and whether it is cut at all, follows from a hash of its key, so
a repeated run gives the same result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARK = "<[PSM]>"
#: Of 100 texts, so many stay plain, and so many of the others have their suffix first.
PLAIN, SUFFIX_FIRST = 10, 20
ROLES = ["prefix", "middle", "suffix"]
#: Units that are worked on together; longer texts take several steps.
UNITS = 1_000_000


def _units(texts: pa.StringArray) -> pa.ListArray:
    """Each text as a list of its code points, which stay where they are in memory."""
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int32)[texts.offset: texts.offset + len(texts) + 1]
    first, last = int(ends[0]), int(ends[-1])
    held = np.frombuffer(data, np.uint8)[first:last] if last > first else np.empty(0, np.uint8)
    # Bytes 10xxxxxx continue a code point; all others begin one.
    begins = np.flatnonzero(held & 0xC0 != 0x80).astype(np.int32) + np.int32(first)
    units = pa.StringArray.from_buffers(len(begins), pa.py_buffer(np.append(begins, np.int32(last))), data)
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(begins, ends).astype(np.int32)), units)


def _cut_together(texts: pa.StringArray, begin: np.ndarray, end: np.ndarray) -> list[pa.Array]:
    """The three pieces of each text, cut before the units ``begin`` and ``end``."""
    lists = _units(texts)
    parent, units = pc.list_parent_indices(lists), pc.list_flatten(lists)
    place = pc.subtract(pa.array(np.arange(len(units))), pc.take(lists.offsets, parent))
    from_begin = pc.greater_equal(place, pc.take(pa.array(begin), parent))
    from_end = pc.greater_equal(place, pc.take(pa.array(end), parent))
    roles = [pc.invert(from_begin), pc.and_not(from_begin, from_end), from_end]
    sizes = [begin, end - begin, np.diff(lists.offsets.to_numpy()) - end]
    pieces = []
    for role, size in zip(roles, sizes, strict=True):
        offsets = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
        pieces.append(pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), pc.filter(units, role)), ""))
    return pieces


def _cut_long(text: str, begin: int, end: int) -> list[pa.Array]:
    """The pieces of one text of more than ``UNITS`` units, cut in steps."""
    starts = np.arange(0, len(text), UNITS)
    steps = [text[i: i + UNITS] for i in starts]
    sizes = np.array([len(s) for s in steps])
    parts = [_cut_together(pa.array([s]), np.clip([begin - at], 0, n), np.clip([end - at], 0, n)) for s, at, n in zip(steps, starts, sizes)]
    return [pa.array(["".join(p[role][0].as_py() for p in parts)]) for role in range(3)]


def _cut(texts: pa.Array, begin: pa.Array, end: pa.Array) -> pa.Array:
    sizes, begin, end = pc.utf8_length(texts).to_numpy(), begin.to_numpy(), end.to_numpy()
    found, at = [], 0
    while at < len(texts):
        stop = at + max(1, int(np.searchsorted(np.cumsum(sizes[at:]), UNITS, side="right")))
        if sizes[at] > UNITS:
            found.append(_cut_long(texts[at].as_py(), int(begin[at]), int(end[at])))
        else:
            found.append(_cut_together(texts[at:stop], begin[at:stop], end[at:stop]))
        at = stop
    pieces = [pa.concat_arrays([f[role] for f in found]) if found else pa.array([], pa.string()) for role in range(3)]
    return pa.StructArray.from_arrays(pieces, ROLES)


def _numbers(key: Column) -> list[Column]:
    """Four fixed pseudo-random numbers below 2^32 for each key."""
    digest = F.sha2(F.concat(F.lit("1:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", into: str = "rearranged") -> DataFrame:
    """``docs`` with a new column ``into``: the text rearranged for fill-in-the-middle training.

    It holds ``form``, the ``text`` as stored, and ``n``, ``prefix_chars`` and
    ``middle_chars`` in code points. Form ``psm`` stores prefix, suffix, middle;
    ``spm`` suffix, prefix, middle, each after its mark. Form ``plain`` leaves the
    text as it is and has no piece lengths; empty texts and those that hold a mark
    are always plain, so ``restore`` can undo every form. A null text counts as
    empty and a null key as the empty one. Rows with the same key are cut alike in
    proportion. A column named ``into`` is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    h1, h2, h3, h4 = _numbers(F.col(key))
    n = F.char_length(whole).cast("long")
    plain = (n == 0) | whole.rlike(MARK) | (h3 % 100 >= 100 - PLAIN)
    form = F.when(plain, "plain").when(h4 % 100 < SUFFIX_FIRST, "spm").otherwise("psm")
    begin, end = F.least(h1 % (n + 1), h2 % (n + 1)), F.greatest(h1 % (n + 1), h2 % (n + 1))
    # Plain texts go through as empty ones: they are not cut.
    cut = F.arrow_udf(_cut, "struct<prefix:string,middle:string,suffix:string>")
    some = lambda value, other: F.when(plain, F.lit(other)).otherwise(value)
    pieces = cut(some(whole, ""), some(begin, 0).cast("long"), some(end, 0).cast("long"))
    ready = docs.withColumn(into, F.struct(form.alias("form"), n.alias("n"), begin.alias("begin"), end.alias("end"), pieces.alias("pieces")))
    field = lambda name: F.col(f"`{into}`.{name}")
    piece = lambda name: field(f"pieces.{name}")
    psm = F.concat(F.lit(PREFIX), piece("prefix"), F.lit(SUFFIX), piece("suffix"), F.lit(MIDDLE), piece("middle"))
    spm = F.concat(F.lit(SUFFIX), piece("suffix"), F.lit(PREFIX), piece("prefix"), F.lit(MIDDLE), piece("middle"))
    is_cut = field("form") != "plain"
    stored = F.when(field("form") == "psm", psm).when(field("form") == "spm", spm).otherwise(whole)
    return ready.withColumn(into, F.struct(
        field("form").alias("form"), stored.alias("text"), field("n").alias("n"),
        F.when(is_cut, field("begin")).alias("prefix_chars"), F.when(is_cut, field("end") - field("begin")).alias("middle_chars"),
    ))


def restore(text: Column, form: Column) -> Column:
    """The original text of a rearranged one."""
    pieces = F.split(text, MARK)
    return F.when(form == "psm", F.concat(pieces[1], pieces[3], pieces[2])).when(form == "spm", F.concat(pieces[2], pieces[3], pieces[1])).otherwise(text)

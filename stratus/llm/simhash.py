"""Groups of documents whose SimHash fingerprints differ in few bits.

Each bit of a fingerprint is the majority vote of the hashes of a text's
three-word shingles, so alike texts have fingerprints that differ in few bits.

To find all such pairs without comparing everything, a fingerprint is cut into 32
segments of two bits. The number of ones in each is a coordinate of a point, and
changing one bit moves the point by exactly one. The Manhattan distance of two
points is thus a lower bound for the number of differing bits. Points within
distance ``d`` differ in at most ``d`` coordinates; with the coordinates dealt into
``d + 3`` groups, they agree in three whole groups at least. Each choice of three
groups makes a grid whose cells hold points that agree there, so every pair that is
close enough shares a cell of some grid. Within the cells all bits are compared.

Equal fingerprints are joined into one before. A cell returns only as many links as
connect its fingerprints, never all pairs, and large cells are compared in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from stratus.llm.frames import join_frequent, stored
from stratus.llm.near_duplicates import connected

SHINGLE = 3
DISTANCE = 3
SEED = 42
#: Words that are hashed together; a longer text takes several steps.
WORDS = 200_000
SEGMENTS = 32
#: Groups of coordinates that a grid looks at.
AXES = 3
#: Fingerprints of a cell that are compared with one another at once; larger cells are cut into blocks.
BLOCK = 4096
_LOW_BITS = 0x5555555555555555


def _shingle_hashes(text: str) -> Iterator[np.ndarray]:
    """The hashes of all three-word shingles; a text of fewer words is one shingle."""
    rest, words, found = text.encode().lower(), [], False
    while rest:
        new = rest.split(None, WORDS)
        rest = new.pop() if len(new) > WORDS else b""
        words = words[1 - SHINGLE:] + new
        shingles = zip(*(words[k:] for k in range(SHINGLE)))
        hashes = [xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles]
        if hashes:
            found = True
            yield np.array(hashes, np.uint64)
    if words and not found:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(words), SEED)], np.uint64)


def text_fingerprint(text: str | None) -> int:
    """The fingerprint as a signed 64-bit integer: bits set in over half the shingle hashes; 0 without words."""
    ones, total = np.zeros(64, np.int64), 0
    for hashes in _shingle_hashes(text or ""):
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def _fingerprints(texts: pa.Array) -> pa.Array:
    return pa.array([text_fingerprint(t.as_py()) for t in texts], pa.int64())


def fingerprint(text: Column) -> Column:
    """Each text's fingerprint as a long; null texts and those without words have 0."""
    return F.arrow_udf(_fingerprints, "long")(text)


def ones_per_segment(bits: Column) -> Column:
    """The number of ones in each segment, as 32 fields of two bits in one long."""
    beside = F.shiftrightunsigned(bits, 1)
    both = bits.bitwiseAND(beside).bitwiseAND(F.lit(_LOW_BITS))
    one = bits.bitwiseXOR(beside).bitwiseAND(F.lit(_LOW_BITS))
    return F.shiftleft(both, 1).bitwiseOR(one)


def grids(distance: int) -> list[int]:
    """For each grid, a signed 64-bit mask of the coordinates that it looks at."""
    fields = np.array_split(np.arange(SEGMENTS, dtype=np.uint64), distance + AXES)
    groups = [np.bitwise_or.reduce(np.uint64(3) << (np.uint64(2) * f)) for f in fields]
    return [int(reduce(np.bitwise_or, chosen).view(np.int64)) for chosen in combinations(groups, AXES)]


def _spanning(points: np.ndarray, distance: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links that connect all points that chains of at most ``distance`` bits a step connect.

    Each point is compared only with those that no link has reached yet.
    """
    left = points
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            point = reached.pop()
            near = np.bitwise_count((left ^ point).view(np.uint64)) <= distance
            if near.any():
                found, left = left[near], left[~near]
                yield point, found
                reached.extend(found)


def cell_links(distance: int):
    """A function that takes lists of fingerprints and returns, for each, its links ``a, b``."""

    def links(cells: pa.Array) -> pa.Array:
        offsets, values = cells.offsets.to_numpy(), cells.values.to_numpy()
        a, b, counts = [], [], np.zeros(len(cells) + 1, np.int32)
        for i, (start, end) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
            for point, found in _spanning(values[start:end], distance):
                a.append(np.full(len(found), point))
                b.append(found)
                counts[i + 1] += len(found)
        none = np.empty(0, np.int64)
        pairs = pa.StructArray.from_arrays([np.concatenate([none, *a]), np.concatenate([none, *b])], ["a", "b"])
        return pa.ListArray.from_arrays(pa.array(np.cumsum(counts, dtype=np.int32)), pairs)

    return F.arrow_udf(links, "array<struct<a:long,b:long>>")


def close_links(points: DataFrame, distance: int = DISTANCE, block: int = BLOCK) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``fingerprint`` values at most ``distance`` bits apart."""
    ones = ones_per_segment(F.col("fingerprint"))
    cells = [F.xxhash64(F.lit(i), ones.bitwiseAND(F.lit(mask))) for i, mask in enumerate(grids(distance))]
    members = points.select("fingerprint", F.explode(F.array(*cells)).alias("cell"))
    sizes = members.groupBy("cell").agg(F.count("*").alias("n")).filter("n > 1")
    # A cell of several blocks is compared block by block, so each member meets every other one once at least.
    blocks = F.ceil(F.col("n") / block)
    own = F.pmod(F.xxhash64("fingerprint", F.lit(1)), blocks)
    met = members.join(sizes, "cell").select("cell", "fingerprint", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    near = met.groupBy("cell", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    lists = near.agg(F.collect_list("fingerprint").alias("points")).filter(F.size("points") > 1)
    return lists.select(F.inline(cell_links(distance)("points"))).distinct()


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", distance: int = DISTANCE) -> DataFrame:
    """One row per document: ``key``, ``fingerprint`` (a long) and ``component_id``.

    ``component_id`` is the smallest key that links of at most ``distance``
    differing bits reach, the document's own included. Null and empty texts, and
    those without words, have fingerprint 0 and are linked like any other. Repeated
    rows stay rows. Null keys never become a component's id unless it has no other.
    Columns other than the two are left out.
    """
    signed = stored(docs.select(F.col(key).alias("key"), fingerprint(F.col(text)).alias("fingerprint")), "simhash-fingerprints")
    points = signed.groupBy("fingerprint").agg(F.min("key").alias("first"), F.count("*").alias("copies"))
    points = stored(points, "simhash-points")
    roots = connected(close_links(points, distance))
    placed = points.join(roots, F.col("fingerprint") == F.col("node"), "left").withColumn("root", F.coalesce("root", "fingerprint"))
    components = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    named = stored(placed.join(components, "root").select("fingerprint", "copies", "component_id"), "simhash-components")
    return join_frequent(signed, named, "fingerprint", "copies").select(F.col("key").alias(key), "fingerprint", "component_id")

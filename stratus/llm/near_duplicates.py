"""Groups of near-duplicate documents, found by dart MinHash signatures and banded joins.

Texts are compared by their five-word shingles, repeats counted. Signature
bands put alike texts into the same buckets. First the most central text of each
bucket, the one that meets the most others over all bands, is compared with the
rest. Central texts are those that the others were copied from, so this joins
most groups at the cost of one comparison per text. Buckets whose other texts are
still of several classes are then compared as a whole inside tasks: one matrix
product gives the shared shingles of all their texts, and only the links that join
classes leave the task. So the classes are those that comparing all pairs of each
bucket would give, but no pairs are written or shuffled. Large buckets are compared in
blocks. The comparison is exact, on all shingles of both texts, and links of at least
the wanted similarity join texts into classes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from stratus.llm.dart_minhash import mix, signatures, strips
from stratus.llm.frames import stored

SHINGLE = 5
SIMILARITY = 0.8
#: At a similarity of 0.8 two texts miss each other in all bands once in 190,000 cases.
BANDS, ROWS = 40, 6
#: Texts and shingles that are worked on together.
GROUP_TEXTS, GROUP_SHINGLES = 4096, 1_000_000
#: Texts, and bytes of their shingles, that a block of a bucket holds on average; blocks are compared two at a time.
BLOCK_TEXTS, BLOCK_BYTES = 2048, 16_000_000
#: Shingles that one matrix product counts.
COLUMNS = 2048


def shingle_strips(text: str | None) -> np.ndarray:
    """A hash for each five-word shingle, sorted by its words; a shorter text is one shingle. Case is ignored."""
    words = (text or "").encode().lower().split()
    hashes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    count = max(1, len(words) - SHINGLE + 1) if len(words) else 0
    joined = np.full(count, min(len(words), SHINGLE), np.uint64)
    for k in range(min(len(words), SHINGLE)):
        joined = mix(joined + hashes[k: k + count])
    return strips(joined)


def _groups(texts: pa.Array) -> Iterator[list[np.ndarray]]:
    group, size = [], 0
    for text in texts:
        group.append(shingle_strips(text.as_py()))
        size += len(group[-1])
        if size > GROUP_SHINGLES or len(group) == GROUP_TEXTS:
            yield group
            group, size = [], 0
    yield group


def _bands(texts: pa.Array) -> pa.Array:
    """One hash per band of each text's signature; texts without words have none."""
    found, lengths = [], []
    for group in _groups(texts):
        full = [s for s in group if len(s)]
        lengths += [BANDS if len(s) else 0 for s in group]
        if full:
            signs = signatures(full, BANDS * ROWS).reshape(len(full), BANDS, ROWS)
            keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(full), BANDS))
            for row in range(ROWS):
                keys = mix(keys + signs[:, :, row])
            found.append(keys.reshape(-1).view(np.int64))
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found or [np.empty(0, np.int64)])))


def _packed(texts: pa.Array) -> pa.Array:
    """Each text's shingle hashes, shortened to 32 bits and sorted."""
    return pa.array([np.sort(shingle_strips(t.as_py()).astype(np.uint32)).tobytes() for t in texts], pa.binary())


def _similarity(left: pa.Array, right: pa.Array) -> pa.Array:
    """The Jaccard similarity of packed shingles."""
    found = []
    for a, b in zip(left, right, strict=True):
        x, y = np.frombuffer(a.as_py(), np.uint32), np.frombuffer(b.as_py(), np.uint32)
        at = np.minimum(np.searchsorted(y, x), len(y) - 1)
        both = int((y[at] == x).sum())
        found.append(both / (len(x) + len(y) - both))
    return pa.array(found, pa.float64())


def _buckets(nodes: DataFrame) -> DataFrame:
    """``band, node`` for each bucket of two or more texts, with their number ``n``."""
    members = nodes.select("node", F.explode("bands").alias("band"))
    sizes = members.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1")
    return stored(members.join(sizes, "band"), "near-duplicate-buckets")


def _centres(buckets: DataFrame) -> DataFrame:
    """``band, centre`` for each bucket: the text that meets the most others over all bands."""
    ranked = buckets.join(buckets.groupBy("node").agg(F.sum("n").alias("met")), "node")
    return ranked.groupBy("band").agg(F.max(F.struct("met", "node")).alias("top")).select("band", F.col("top.node").alias("centre"))


def _unsettled(members: DataFrame) -> DataFrame:
    """``band, blocks`` for buckets whose ``members``, rows ``band, node, root, size``, are of several classes.

    Alike texts share many bands; of buckets with the same members only one is kept.
    """
    marks = [F.bit_xor(F.xxhash64("node", F.lit(i))).alias(f"mark_{i}") for i in range(2)]
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("size") / BLOCK_BYTES)).alias("blocks")
    classes = members.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high"), blocks, *marks)
    return classes.filter("low != high").groupBy("mark_0", "mark_1").agg(F.min(F.struct("band", "blocks")).alias("one")).select("one.*")


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two sets share."""
    flat, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, counts = np.unique(flat, return_inverse=True, return_counts=True)
    # Elements of a single set are shared by none.
    number = np.cumsum(counts > 1) - 1
    common = counts[column] > 1
    owner, column = owner[common], number[column[common]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        part = slice(*np.searchsorted(column, [first, first + COLUMNS]))
        held = np.zeros((len(sets), COLUMNS), np.float32)
        held[owner[part], column[part] - first] = 1
        shared += held @ held.T
    return shared


def class_links(sets: list[np.ndarray], roots: np.ndarray, similarity: float) -> list[tuple[int, int]]:
    """Links between the classes ``roots`` of the sets: as many as connect those that alike sets connect."""
    shared, sizes = _shared(sets), np.array([len(s) for s in sets])
    alike = shared >= similarity * (sizes[:, None] + sizes - shared)
    alike |= roots[:, None] == roots
    links, left = [], np.arange(len(sets))
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            text = reached.pop()
            near = alike[text, left]
            found, left = left[near], left[~near]
            links += [(int(roots[text]), int(roots[f])) for f in found if roots[f] != roots[text]]
            reached.extend(found)
    return links


def _groups_of(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each key, from batches that are sorted by their keys."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = (pa.concat_tables([held, rows]) if held is not None else rows).combine_chunks()
        new = np.zeros(len(rows), bool)
        for key in keys:
            values = rows[key].to_numpy()
            new[1:] |= values[1:] != values[:-1]
        starts = [0, *np.flatnonzero(new).tolist()]
        yield from (rows.slice(a, b - a) for a, b in zip(starts, starts[1:]))
        held = rows.slice(starts[-1])
    if held is not None and len(held):
        yield held


def _links_within(members: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links ``a, b`` between the classes of all alike texts that share a bucket."""
    unsettled = _unsettled(members)
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    met = members.join(unsettled, "band").select("band", "node", "root", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    keys = ["band", "low", "high"]
    pairs = met.select("band", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "node", "root")
    rows = pairs.join(sets.select("node", "shingles"), "node").drop("node").repartition(*keys).sortWithinPartitions(*keys)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups_of(batches, keys):
            texts = [np.frombuffer(s.as_py(), np.uint32) for s in group["shingles"]]
            links = class_links(texts, group["root"].to_numpy(), similarity)
            if links:
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*links)], ["a", "b"])

    return rows.mapInArrow(compare, "a long, b long").distinct()


def _moved(rows: DataFrame, moves: DataFrame) -> DataFrame:
    """``rows`` with each ``root`` replaced by the one that ``moves``, a result of ``connected``, has for it."""
    to = moves.select(F.col("node").alias("root"), F.col("root").alias("to"))
    return rows.join(to, "root", "left").withColumn("root", F.coalesce("to", "root")).drop("to")


def connected(links: DataFrame) -> DataFrame:
    """The smallest node that each node of the links ``a, b`` is connected to, as ``node, root``.

    Each round takes over the smallest root among a node's neighbours, then the
    root's own root, so the rounds grow with the logarithm of the longest chain.
    """
    both = stored(links.union(links.select("b", "a")).distinct(), "links")
    roots = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root")), "roots")
    while True:
        near = both.join(roots, F.col("b") == F.col("node")).groupBy("a").agg(F.min("root").alias("near"))
        nearer = roots.join(near, F.col("node") == F.col("a")).select("node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        above = roots.select(F.col("node").alias("root"), F.col("root").alias("above"))
        rows = nearer.join(above, "root").select("node", "old", F.least("root", "above").alias("root"))
        found = stored(rows, "roots")
        if not found.filter("root != old").limit(1).count():
            return found.select("node", "root")
        roots = found.select("node", "root")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: ``key`` and ``class_id``, the smallest key among its near-duplicates and itself.

    Documents share a class if links of at least ``similarity`` connect them;
    equal texts always do. Null texts and those without words are alone in their
    class. Repeated rows are documents like any other, and each stays a row.
    Columns other than the two are left out.
    """
    copy = F.md5(F.col(text)).alias("copy")
    bands = F.arrow_udf(_bands, "array<long>")
    signed = stored(docs.select(F.col(key).alias("key"), copy, bands(text).alias("bands")), "near-duplicate-signatures")
    worded = signed.filter(F.size("bands") > 0)
    nodes = worded.groupBy("copy").agg(F.first("bands").alias("bands")).withColumn("node", F.monotonically_increasing_id())
    nodes = stored(nodes, "near-duplicate-texts")
    buckets = _buckets(nodes)

    wanted = buckets.select("node").distinct().join(nodes.select("node", "copy"), "node")
    texts = docs.select(copy, F.col(text).alias("text")).join(wanted, "copy").groupBy("node").agg(F.first("text").alias("text"))
    packed = F.arrow_udf(_packed, "binary")
    sets = texts.select("node", packed("text").alias("shingles")).withColumn("size", F.octet_length("shingles"))
    sets = stored(sets, "near-duplicate-shingles")
    side = lambda name: sets.select(F.col("node").alias(name), F.col("shingles").alias(f"of_{name}"))
    measure = F.arrow_udf(_similarity, "double")

    centres = stored(_centres(buckets), "near-duplicate-centres")
    others = buckets.join(centres, "band").filter("node != centre")
    pairs = others.select(F.col("centre").alias("a"), F.col("node").alias("b")).distinct()
    alike = pairs.join(side("a"), "a").join(side("b"), "b").filter(measure("of_a", "of_b") >= similarity)
    moves = connected(alike.select("a", "b"))
    roots = _moved(nodes.select("copy", F.col("node").alias("root")), moves)

    members = _moved(others.select("band", "node", F.col("node").alias("root")), moves).join(sets.select("node", "size"), "node")
    members = stored(members, "near-duplicate-members")
    roots = _moved(roots, connected(_links_within(members, sets, similarity)))

    placed = worded.select("key", "copy").join(roots, "copy").select("key", "root")
    classes = placed.groupBy("root").agg(F.min("key").alias("class_id"))
    alone = signed.filter((F.size("bands") == 0) | F.col("bands").isNull()).select("key", F.col("key").alias("class_id"))
    return placed.join(classes, "root").select("key", "class_id").union(alone).withColumnRenamed("key", key)

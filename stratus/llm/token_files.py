"""Token ids in ORC files, for training jobs that read whole stripes.

Documents are sorted by id and every stored row knows where its tokens begin in
its file's part of the token stream. ORC packs the ids with integer run-length
encoding. Its row indexes and a Bloom filter on the document ids let a reader
skip stripes when it looks for a document.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from stratus.llm.arrow import lists_of_ids, rows_of_ids

TOKENIZER_FILE = "word_bpe_49k.json"
END = 2
#: Beyond so many known words, those not met since the last such time are forgotten.
KNOWN_WORDS = 300_000
#: Texts whose new words are encoded together.
TEXTS = 500
#: Letters that lower-casing turns into single letters, wherever they stand, and that composing leaves alone.
LETTERS = re.compile("[a-zÀ-ÖØ-öø-\u012f\u0131-ɏЀ-ҁ一-龥]+")
#: Marks after a word, which the tokenizer takes as a piece of their own.
MARKS = b"!#$%&()*+,-./:;<=>?@[]^_{|}~"


class WordTokenizer:
    """A tokenizer that lower-cases text and drops white space, so each word's ids can be looked up.

    It keeps the ids of words seen before, as packed 32-bit integers, and forgets
    those that it hasn't met for long. New words of letters go through the tokenizer
    together. Each of them is one piece, and the last token of a piece is one of
    those that end a word, which tells their ids apart.
    """

    def __init__(self, config: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_buffer(config)
        self.whole.encode_special_tokens = True
        # Lower-cased letters between blanks need none of the tokenizer's own cleaning and splitting.
        to_bytes = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}
        splitting = {"type": "Sequence", "pretokenizers": [{"type": "WhitespaceSplit"}, to_bytes]}
        plain = json.loads(config) | {"normalizer": None, "pre_tokenizer": splitting, "added_tokens": []}
        self.letters = Tokenizer.from_str(json.dumps(plain))
        # Splitting leaves an empty word before or after outer white space.
        self.known: dict[bytes, bytes] = {b"": b""}
        self.older: dict[bytes, bytes] = {}
        vocabulary = self.whole.get_vocab(with_added_tokens=False)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def encode(self, texts: list[str] | pa.Array) -> list[np.ndarray]:
        """The ids of each whole text, as the tokenizer itself would give them. A null text has none."""
        split = pc.ascii_split_whitespace(pc.ascii_lower(pa.array(texts, pa.string()).fill_null("")))
        # Each distinct word is looked up once; Arrow puts the ids in the order of the text.
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.cast(pa.binary()).to_pylist()
        packed = self._look_up(distinct)
        ends = np.cumsum(np.fromiter(chain([0], map(len, packed)), np.int64, len(packed) + 1)) // 4
        ids_of = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), np.int32)))
        ids = ids_of.take(words.indices)
        limits = ids.offsets.to_numpy()[split.offsets.to_numpy() - split.offsets[0].as_py()]
        values = ids.values.to_numpy()
        return [values[a:b] for a, b in zip(limits[:-1], limits[1:], strict=True)]

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        new = {w for w in words if w not in self.known}
        if new and len(self.known) > KNOWN_WORDS:
            self.older, self.known = self.known, {b"": b""}
            new = set(words) - {b""}
        met_again = new & self.older.keys()
        self.known.update((w, self.older[w]) for w in met_again)
        self._learn(new - met_again)
        return [self.known[w] for w in words]

    def _learn(self, words: set[bytes]) -> None:
        known, letters, marked, others = self.known, {}, [], set()
        for w in words:
            stem = w.rstrip(MARKS)
            if stem.isalpha() or LETTERS.fullmatch(stem.decode()):
                if stem not in known:
                    letters[stem] = None
                if stem != w:
                    marked.append((w, stem, w[len(stem):]))
            else:
                others.add(w)
        # Until here only A-Z are lower-cased.
        [joined] = self.letters.encode_batch_fast([b" ".join(letters).decode().lower()], add_special_tokens=False)
        ids = np.array(joined.ids, np.int32)
        ends, packed = (4 * (np.flatnonzero(self.ends_word[ids]) + 1)).tolist(), ids.tobytes()
        known.update(zip(letters, (packed[a:b] for a, b in zip([0, *ends], ends)), strict=True))
        others |= {tail for _, _, tail in marked if tail not in known}
        encoded = self.whole.encode_batch_fast([w.decode() for w in others], add_special_tokens=False)
        known.update((w, np.array(e.ids, np.int32).tobytes()) for w, e in zip(others, encoded, strict=True))
        known.update((w, known[stem] + known[tail]) for w, stem, tail in marked)


@lru_cache(maxsize=2)
def _tokenizer(config: bytes) -> WordTokenizer:
    return WordTokenizer(config)


def read_config(folder: str | None = None) -> bytes:
    """The tokenizer file's content, from ``folder`` or the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE).read_bytes()


def write_tokens(docs: DataFrame, path: str, config: bytes, key: str = "doc_id", text: str = "text") -> None:
    """Write each document's token ids and an end id to ORC files at ``path``, in ascending order of ``key``.

    Rows hold ``key``, ``part`` (the file's place in that order), ``start`` (the
    tokens before the row in its part), ``n_tokens`` and ``ids``. Null and empty texts have the
    end id alone. A null key comes first, equal keys follow each other by text,
    and repeated rows are all written. Other columns are left out.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, part, start = _tokenizer(config), TaskContext.get().partitionId(), 0
        for batch in batches:
            groups = (own.encode(batch.column(1).slice(i, TEXTS)) for i in range(0, batch.num_rows, TEXTS))
            ids = [np.append(row, np.int32(END)) for row in chain.from_iterable(groups)]
            ends = start + np.cumsum([len(x) for x in ids], dtype=np.int64)
            starts = np.concatenate([[start], ends[:-1]]).astype(np.int64)[: len(ids)]
            start = int(ends[-1]) if len(ids) else start
            parts = np.full(len(ids), part, np.int32)
            columns = [batch.column(0), pa.array(parts), pa.array(starts), pa.array([len(x) for x in ids], pa.int64()), lists_of_ids(ids)]
            yield pa.RecordBatch.from_arrays(columns, names=[key, "part", "start", "n_tokens", "ids"])

    kind = docs.schema[key].dataType.simpleString()
    ordered = docs.select(key, text).repartitionByRange(key).sortWithinPartitions(key, text)
    rows = ordered.mapInArrow(encode, f"`{key}` {kind}, part int, start long, n_tokens long, ids array<int>")
    rows.write.option("orc.bloom.filter.columns", key).option("orc.bloom.filter.fpp", "0.01").orc(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The rows that ``write_tokens`` wrote, with ``start`` counted over all files in order.

    A filter on the document ids reaches the files: their row indexes and Bloom
    filters then skip the stripes and rows without them. What ``start`` needs of the
    other rows are their numbers of tokens, not the tokens.
    """
    rows = spark.read.orc(path)
    sizes = rows.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    # One row per file, far fewer than the documents.
    return rows.join(F.broadcast(offsets), "part").withColumn("start", F.col("start") + F.col("offset")).drop("part", "offset")


def ids_crc32(ids: Column) -> Column:
    """The CRC-32 of ids as little-endian unsigned 32-bit integers."""
    def crc(lists: pa.Array) -> pa.Array:
        return pa.array([zlib.crc32(row.astype("<u4").tobytes()) for row in rows_of_ids(lists)], pa.int64())

    return F.arrow_udf(crc, "long")(ids)

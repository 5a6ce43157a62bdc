"""Byte-level BPE as a tree reduction: halves are encoded apart and joined at their seam.

Encoding halves apart can only change tokens near the seam. The tokenizer first
splits a text into pieces and encodes each alone, and no piece goes on past a
letter or digit that white space or a mark follows. Such a place is a *cut*: the
tokens of a text are those before the cut plus those after it. A join looks for
the nearest cut on either side of the seam in a window that doubles until it
holds one, re-encodes the text between the two cuts, and keeps all other tokens.
The result equals encoding the text in one go. Joining is associative, so parts
may be encoded anywhere and joined in any order.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, functions as F

from stratus.llm.arrow import lists_of_ids, rows_of_ids

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
LEAF = 4096
#: A letter or digit before white space or a mark, for letters whose class no Unicode version changes.
CUT = re.compile(r"(?<=[0-9A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ一-龥])(?=[\t-\r .,;:!?()、。，])")
#: Runs of white space that are too long for the split pattern's engine, which keeps a state per character.
LONG_BLANK = 100_000
BLANK = re.compile(rf"[^\S\x1c-\x1f]{{{LONG_BLANK},}}")


class ByteBpe:
    """A byte-level vocabulary that encodes texts and decodes ids."""

    def __init__(self, ranks: bytes, pattern: str = SPLIT_PATTERN, leaf: int = LEAF) -> None:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.whole = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={})
        self.blank = tiktoken.Encoding("blank", pat_str=r"\s+", mergeable_ranks=table, special_tokens={})
        self.leaf = leaf

    def encode(self, text: str) -> list[int]:
        return self._encode(text, 0, len(text))

    def _encode(self, text: str, start: int, end: int) -> list[int]:
        if end - start <= self.leaf:
            return self._encode_at_once(text[start:end])
        seam = (start + end) // 2
        return self.join(text, (start, seam, end), self._encode(text, start, seam), self._encode(text, seam, end))

    def join(self, text: str, places: tuple[int, int, int], left: list[int], right: list[int]) -> list[int]:
        """The tokens of ``text[start:end]`` from those of its parts before and after ``seam``."""
        start, seam, end = places
        first, last = _cut_before(text, start, seam), _cut_after(text, seam, end)
        again = self._encode_at_once
        keep = len(left) - len(again(text[first:seam]))
        return left[:keep] + again(text[first:last]) + right[len(again(text[seam:last])):]

    def _encode_at_once(self, text: str) -> list[int]:
        """The tokens of ``text``; of a long blank run, the last character goes with the word that follows."""
        ids, done = [], 0
        for run in BLANK.finditer(text) if len(text) >= LONG_BLANK else ():
            end = run.end() - (run.end() < len(text))
            ids += self.whole.encode_ordinary(text[done: run.start()]) + self.blank.encode_ordinary(text[run.start(): end])
            done = end
        return ids + self.whole.encode_ordinary(text[done:])

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of ``ids``: those of the first half, then those of the second."""
        if len(ids) <= self.leaf:
            return self.whole.decode_bytes(ids)
        return self.decode(ids[: len(ids) // 2]) + self.decode(ids[len(ids) // 2:])


def _cut_before(text: str, start: int, seam: int) -> int:
    """The last cut inside ``text[start:seam]``, or ``start``."""
    reach = 32
    while True:
        low = max(start, seam - reach)
        cuts = [m.start() for m in CUT.finditer(text, low, seam) if m.start() > start]
        if cuts or low == start:
            return cuts[-1] if cuts else start
        reach *= 2


def _cut_after(text: str, seam: int, end: int) -> int:
    """The first cut inside ``text[seam:end]``, or ``end``."""
    found = CUT.search(text, seam + 1, end)
    return found.start() if found else end


@lru_cache(maxsize=2)
def _tokenizer(ranks: bytes) -> ByteBpe:
    return ByteBpe(ranks)


def read_ranks(folder: str | None = None) -> bytes:
    """The rank file's content, from ``folder`` or the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE).read_bytes()


def encode_text(text: Column, ranks: bytes) -> Column:
    """The token ids of each whole text, as ``array<int>``; null and empty texts have none."""
    def encode(texts: pa.Array) -> pa.Array:
        own = _tokenizer(ranks)
        return lists_of_ids(own.encode(t.as_py() or "") for t in texts)

    return F.arrow_udf(encode, "array<int>")(text)


def decode_ids(ids: Column, ranks: bytes) -> Column:
    """The bytes that the token ids stand for; null and empty lists give no bytes."""
    def decode(lists: pa.Array) -> pa.Array:
        own = _tokenizer(ranks)
        return pa.array([own.decode(row.tolist()) for row in rows_of_ids(lists)], pa.binary())

    # With a built-in function in between, ids that come from ``encode_text`` are computed once and not again for this.
    return F.arrow_udf(decode, "binary")(F.coalesce(ids, F.array().cast("array<int>")))

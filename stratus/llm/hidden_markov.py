"""A hidden Markov language model over an open vocabulary.

Latent states stand for kinds of text, such as languages or registers. Each
emits symbols: frequent words have a symbol of their own, and the others share
one per word ending. Given its ending, a rare word has its corpus count plus 0.1
as its weight, as has an unseen word with a count of 0. So every text has a
probability, and the exact counts of all words enter it.

Training is Baum-Welch: every task adds up the expected counts of its texts, and
the sums over all tasks give the next model. Scores come from the forward
recursion, scaled at each word, over whole texts.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from stratus.llm.arrow import lists_of_ids, rows_of_ids
from stratus.llm.frames import stored

STATES, ROUNDS = 8, 3
#: A word has a symbol of its own if it makes up this share of the training words, so at most so many do.
MOST_WORDS = 400_000
LEAST_COUNT = 5
ENDINGS = 1024
#: Texts that the first model is made from, and their rounds.
SEED_TEXTS, SEED_ROUNDS = 400, 12
#: Words that training takes in one piece; the next piece of the text starts from equal chances.
PIECE, LANES = 256, 4096
UNSEEN = 0.1
END = 0
KNOWN_WORDS = 500_000


def words_of(text: str | None) -> list[bytes]:
    """The words of a text between white space, A-Z in lower case."""
    return (text or "").encode().lower().split()


def _hash(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word) - 2**63


def _ending(word: bytes) -> int:
    return (word[-1] % 32) * 32 + (word[-2] if len(word) > 1 else 0) % 32


def count_words(texts: DataFrame) -> DataFrame:
    """How often each word occurs in the column ``text``, as ``word`` (a 64-bit hash), ``ending`` and ``n``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(words_of(text.as_py()))
                if len(counts) > KNOWN_WORDS:
                    yield table(counts)
                    counts.clear()
        yield table(counts)

    def table(counts: Counter[bytes]) -> pa.RecordBatch:
        size = len(counts)
        return pa.RecordBatch.from_arrays([
            pa.array(np.fromiter(map(_hash, counts), np.int64, size)),
            pa.array(np.fromiter(map(_ending, counts), np.int32, size)),
            pa.array(np.fromiter(counts.values(), np.int64, size)),
        ], names=["word", "ending", "n"])

    found = texts.select("text").mapInArrow(count, "word long, ending int, n long")
    return found.groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n"))


@dataclass(frozen=True)
class Vocabulary:
    """The frequent words, ordered by hash, and what scoring needs of the counts.

    Symbols: ``END``, then one per ending, then one per frequent word.
    ``counts`` has the training count of each symbol. ``base`` is log10 of a
    frequent word's count plus 0.1, and ``rare`` the log10 weight of all rare
    words with an ending.
    """

    words: np.ndarray
    counts: np.ndarray
    base: np.ndarray
    rare: np.ndarray
    total: int
    distinct: int


def read_vocabulary(counts: DataFrame, n_texts: int) -> Vocabulary:
    """Split the counted words into frequent ones, at most ``MOST_WORDS``, and sums per ending."""
    words, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = (F.col("n") >= LEAST_COUNT) & (F.col("n") * MOST_WORDS >= words)
    own = sorted((r["word"], r["n"]) for r in counts.filter(frequent).select("word", "n").collect())
    sums = counts.filter(~frequent).groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).collect()
    size = 1 + ENDINGS + len(own)
    seen, base, rare = np.zeros(size), np.zeros(size), np.full(size, 0.0)
    seen[END], base[END] = n_texts, math.log10(n_texts + UNSEEN)
    rare[1: ENDINGS + 1] = math.log10(UNSEEN)
    for r in sums:
        seen[1 + r["ending"]] = r["n"]
        rare[1 + r["ending"]] = math.log10(r["n"] + UNSEEN * (r["kinds"] + 1))
    seen[1 + ENDINGS:] = [n for _, n in own]
    base[1 + ENDINGS:] = np.log10(seen[1 + ENDINGS:] + UNSEEN)
    return Vocabulary(np.array([w for w, _ in own], np.int64), seen, base, rare, words + n_texts, distinct + (n_texts > 0))


def _encode(texts: Column, frequent: np.ndarray) -> Column:
    """The symbols of each text with the end, and the hashes of its rare words."""
    def encode(column: pa.Array) -> pa.Array:
        place = {w: 1 + ENDINGS + i for i, w in enumerate(frequent.tolist())}
        known: dict[bytes, int] = {}
        rare: dict[bytes, int] = {}
        symbols, others = [], []
        for text in column:
            words = words_of(text.as_py())
            if len(known) > KNOWN_WORDS:
                known, rare = {}, {}
            for w in set(words).difference(known):
                h = _hash(w)
                known[w] = place.get(h) or 1 + _ending(w)
                if h not in place:
                    rare[w] = h
            symbols.append(np.fromiter(map(known.__getitem__, words), np.int32, len(words)))
            others.append(np.array([rare[w] for w in words if w in rare], np.int64))
        ends = (np.append(s, np.int32(END)) for s in symbols)
        offsets = np.concatenate([[0], np.cumsum([len(o) for o in others])]).astype(np.int32)
        hashes = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.empty(0, np.int64), *others])))
        return pa.StructArray.from_arrays([lists_of_ids(ends), hashes], names=["symbols", "rare"])

    return F.arrow_udf(encode, "struct<symbols:array<int>, rare:array<long>>")(texts)


@dataclass(frozen=True)
class MarkovModel:
    """Start, transition and emission probabilities; ``emit`` has a row per symbol."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    def log10(self, texts: list[np.ndarray]) -> np.ndarray:
        """The log10 probability of each symbol sequence. All texts advance together, the longest first."""
        order = np.argsort([-len(t) for t in texts], kind="stable")
        lengths = np.array([len(texts[i]) for i in order])
        flat = np.concatenate([texts[i] for i in order])
        first = np.cumsum(lengths) - lengths
        total, ones = np.zeros(len(texts)), np.ones(len(self.start))
        states = np.repeat(self.start[:, None], len(texts), axis=1)
        active = len(texts)
        for step in range(int(lengths[0]) if len(lengths) else 0):
            while lengths[active - 1] <= step:
                active -= 1
            if step:
                states = self.move.T @ states[:, :active]
            states = states * self.emit[flat[first[:active] + step]].T
            scale = ones @ states
            states /= scale
            total[:active] += np.log10(scale)
        found = np.empty(len(texts))
        found[order] = total
        return found

    def expect(self, texts: list[np.ndarray], sums: np.ndarray) -> None:
        """Add the expected counts to ``sums``: a row per symbol, then one per state left, then the starts."""
        pieces = [(t[i: i + PIECE], i == 0) for t in texts for i in range(0, len(t), PIECE)]
        pieces.sort(key=lambda p: -len(p[0]))
        for i in range(0, len(pieces), LANES):
            self._expect([p for p, _ in pieces[i: i + LANES]], np.array([f for _, f in pieces[i: i + LANES]]), sums)

    def _expect(self, pieces: list[np.ndarray], begins: np.ndarray, sums: np.ndarray) -> None:
        """The forward and backward recursions over pieces side by side, the longest first; states are rows.

        Shares of 32 bits are exact enough here; the sums over texts have 64.
        """
        n, states = len(self.emit), len(self.start)
        emit, move, ones = (np.asarray(x, np.float32) for x in (self.emit, self.move, np.ones(states)))
        lengths = np.array([len(p) for p in pieces])
        active = [int((lengths > s).sum()) for s in range(int(lengths[0]))]
        table = np.zeros((len(active), len(pieces)), np.int32)
        for lane, piece in enumerate(pieces):
            table[: len(piece), lane] = piece
        ahead = []
        now = np.where(begins, self.start[:, None], 1 / states).astype(np.float32)
        for s, lanes in enumerate(active):
            now = (move.T @ now[:, :lanes] if s else now) * emit[table[s, :lanes]].T
            now /= ones @ now
            ahead.append(now)
        moves, shares = np.zeros((states, states)), ahead.copy()
        behind = np.ones((states, active[-1]), np.float32)
        for s in range(len(active) - 1, -1, -1):
            if behind.shape[1] < active[s]:
                behind = np.hstack([behind, np.ones((states, active[s] - behind.shape[1]), np.float32)])
            both = ahead[s] * behind
            both /= ones @ both
            shares[s] = both
            if s:
                later = emit[table[s, : active[s]]].T * behind
                before = ahead[s - 1][:, : active[s]]
                behind = move @ later
                moves += (before / (ones @ (before * behind))) @ later.T
                behind /= ones @ behind
        used = np.concatenate([table[s, :lanes] for s, lanes in enumerate(active)])
        for k, share in enumerate(np.hstack(shares)):
            sums[:n, k] += np.bincount(used, share, n)
        sums[n: n + states] += moves * self.move
        sums[n + states] += shares[0][:, begins].sum(axis=1)


def _model(sums: np.ndarray, counts: np.ndarray) -> MarkovModel:
    """The most likely model for expected counts, smoothed by the words' overall shares."""
    n, states = len(counts), sums.shape[1]
    share = (counts + UNSEEN) / (counts + UNSEEN).sum()
    emit = sums[:n] + 100 * share[:, None]
    move = sums[n: n + states] + 0.1 + 10 * np.eye(states)
    start = sums[n + states] + 0.1
    return MarkovModel(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


def _first_model(texts: list[np.ndarray], counts: np.ndarray, states: int) -> MarkovModel:
    """A model from a few texts: each state starts from a text that the earlier ones explain worst."""
    n = len(counts)
    share = (counts + UNSEEN) / (counts + UNSEEN).sum()
    texts = [t for t in texts if len(t) > 20] or [np.array([END], np.int32)]
    worth = np.full(len(texts), -np.inf)
    chosen, sums = 0, np.full((n + states + 1, states), 0.0)
    for k in range(states):
        seen = np.bincount(texts[chosen], minlength=n) / len(texts[chosen])
        sums[:n, k] = 1000 * (0.5 * seen + 0.5 * share)
        gain = np.log((0.5 * seen + 0.5 * share) / share)
        worth = np.maximum(worth, [gain[t].mean() for t in texts])
        chosen = int(worth.argmin())
    sums[n: n + states] = 1000 * np.eye(states)
    model = _model(sums, counts)
    for _ in range(SEED_ROUNDS):
        sums = np.zeros_like(sums)
        model.expect(texts, sums)
        model = _model(sums, counts)
    return model


def train(encoded: DataFrame, vocabulary: Vocabulary, states: int = STATES, rounds: int = ROUNDS) -> MarkovModel:
    """Baum-Welch over the column ``symbols`` of all rows; a few texts chosen by hash give the first model."""
    n = len(vocabulary.counts)
    seeds = encoded.orderBy(F.xxhash64("row")).limit(SEED_TEXTS).select("symbols").collect()
    model = _first_model([np.array(r["symbols"], np.int32) for r in seeds], vocabulary.counts, states)
    for _ in range(rounds):
        def expect(batches: Iterator[pa.RecordBatch], model: MarkovModel = model) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((n + states + 1, states))
            for batch in batches:
                model.expect([*rows_of_ids(batch.column(0))], sums)
            used = np.flatnonzero(sums.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), *(pa.array(sums[used, k]) for k in range(states))], names=["at", *names])

        names = [f"s{k}" for k in range(states)]
        parts = encoded.select("symbols").mapInArrow(expect, ", ".join(["at int", *(f"{c} double" for c in names)]))
        # One row per symbol of the bounded vocabulary.
        rows = parts.groupBy("at").agg(*(F.sum(c).alias(c) for c in names)).toPandas()
        sums = np.zeros((n + states + 1, states))
        sums[rows["at"].to_numpy()] = rows[names].to_numpy()
        model = _model(sums, vocabulary.counts)
    return model


def score_texts(docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Learn from the rows where ``learn`` holds and score all rows.

    Returns ``key``, ``learned``, ``n_tokens`` (words and one end), ``n_known``
    (those that the training texts hold), ``train_tokens``, ``base_score`` (log10
    probability under independent words with their counts plus 0.1) and
    ``score`` (log10 probability under the hidden Markov model). Null and empty
    texts have the end alone. Repeated rows are scored alike, and each stays a
    row. Without training texts all words are unseen. Other columns are left out.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(learn, F.lit(False)).alias("learned"), F.col(text).alias("text"))
    counts = stored(count_words(rows.filter("learned")), "word-counts")
    vocabulary = read_vocabulary(counts, rows.filter("learned").count())
    encoded = rows.select("key", "learned", _encode(F.col("text"), vocabulary.words).alias("e"))
    encoded = encoded.select("key", "learned", "e.symbols", "e.rare", F.monotonically_increasing_id().alias("row"))
    encoded = stored(encoded, "encoded-texts")
    model = train(encoded.filter("learned"), vocabulary)

    def score(column: pa.Array) -> pa.Array:
        texts = [*rows_of_ids(column)]
        spread = np.array([vocabulary.rare[t].sum() for t in texts])
        base = np.array([vocabulary.base[t].sum() for t in texts])
        known = np.array([int(((t > ENDINGS) | (t == END) & (vocabulary.counts[END] > 0)).sum()) for t in texts], np.int64)
        names = ["model", "base", "known"]
        return pa.StructArray.from_arrays([pa.array(model.log10(texts) - spread), pa.array(base), pa.array(known)], names=names)

    own = encoded.select("key", "learned", "row", F.size("symbols").cast("long").alias("n_tokens"),
                         F.arrow_udf(score, "struct<model:double, base:double, known:long>")("symbols").alias("s"))
    words = encoded.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word", "left")
    rare = words.groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + UNSEEN)).alias("weight"), F.count("n").alias("found"))
    weight = F.coalesce("weight", F.lit(0.0))
    norm = math.log10(vocabulary.total + UNSEEN * (vocabulary.distinct + 1))
    return own.join(rare, "row", "left").select(
        F.col("key").alias(key), "learned", "n_tokens",
        (F.col("s.known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        (F.col("s.base") + weight - F.col("n_tokens") * norm).alias("base_score"),
        (F.col("s.model") + weight).alias("score"),
    )

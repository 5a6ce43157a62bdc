"""Toxic text, found by a support vector machine with a string subsequence kernel.

Two words are alike if they share subsequences of four characters, with up to two
others in between, each of which lowers the weight. So an insult is still known
with characters inserted, dropped or swapped for digits. Word starts and ends
count as characters.

Labels mark documents, not words. Words that toxic texts hold far more often
than others are taken as toxic examples, and words of clean texts as clean ones.
The kernel is approximated from landmark words (Nyström), in which space a
linear machine is trained. As the kernel is a product of subsequence weights,
the machine comes down to one weight per subsequence, which scores a new word
without comparing it with any landmark. A document's score rests on its three
most toxic words and is calibrated on the labelled documents.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from stratus.llm.frames import stored

#: Labelled documents that are learned from at most, half of them toxic if there are so many.
TRAINING_DOCUMENTS = 20_000
POSITIVES, NEGATIVES, LANDMARKS = 400, 8_000, 160
DECAY, LENGTH, SPAN = 0.6, 4, 6
PATTERNS = [(0, *rest) for rest in itertools.combinations(range(1, SPAN), LENGTH - 1)]
ALPHABET = 32
TOP = 3
KNOWN_WORDS = 500_000


def _character_codes() -> tuple[bytes, bytes]:
    """Codes of UTF-8 bytes, and the bytes to leave out: white space 0, letters 1-26, other alphabets' 27-31.

    Digits that stand in for letters count as those.
    """
    codes, dropped = bytearray(256), bytearray()
    digits = dict(zip(b"013457@", b"oieasta"))
    for byte in range(256):
        letter = digits.get(byte, byte | 32 if byte < 128 else byte)
        if 97 <= letter <= 122 and (byte >= 65 or byte in digits):
            codes[byte] = letter - 96
        elif 128 <= byte < 192:
            codes[byte] = 27 + (byte | 32) % 5
        elif byte not in b" \t\n\r\x0b\x0c":
            dropped.append(byte)
    return bytes(codes), bytes(dropped)


CODES, DROPPED = _character_codes()


def subsequences(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The subsequences of all words: the word's index, the subsequence's number, and its weight.

    A word's squared weights sum to one, or to zero if it is too short to have any.
    """
    codes = np.frombuffer((b" " + b" ".join(words) + b" ").translate(CODES, DROPPED), np.uint8).astype(np.int32)
    borders = np.flatnonzero(codes == 0)
    word = np.cumsum(codes == 0) - 1
    last = np.append(borders, len(codes))[word + 1]
    found = []
    for pattern in PATTERNS:
        at = np.arange(max(0, len(codes) - pattern[-1]))
        at = at[at + pattern[-1] <= np.minimum(last[at], len(codes) - 1)]
        number = np.zeros(len(at), np.int32)
        for step in pattern:
            number = number * ALPHABET + codes[at + step]
        found.append((word[at], number, np.full(len(at), DECAY ** (pattern[-1] + 1 - LENGTH), np.float32)))
    row, number, weight = (np.concatenate(x) for x in zip(*found, strict=True))
    norm = np.sqrt(np.bincount(row, weight**2, len(words)))
    return row, number, weight / norm[row]


@dataclass(frozen=True)
class ToxicityModel:
    """One weight per subsequence, the machine's offset, and the line from margins to log odds."""

    weights: bytes
    offset: float
    slope: float = 1.0
    intercept: float = 0.0

    def margins(self, words: list[bytes]) -> np.ndarray:
        row, number, weight = subsequences(words)
        return np.bincount(row, weight * np.frombuffer(self.weights, np.float32)[number], len(words)) + self.offset


def fit_words(toxic: list[bytes], clean: list[bytes], cost: float = 10.0) -> ToxicityModel:
    """Train the machine on example words; landmarks are taken evenly from both kinds.

    Without examples of both kinds all words get a margin of -1.
    """
    if not toxic or not clean:
        return ToxicityModel(np.zeros(ALPHABET**LENGTH, np.float32).tobytes(), -1.0)
    landmarks = toxic[: LANDMARKS // 2] + clean[: LANDMARKS // 2]
    row, number, weight = subsequences(landmarks)
    numbers, column = np.unique(number, return_inverse=True)
    marks = np.zeros((len(landmarks), len(numbers)), np.float32)
    np.add.at(marks, (row, column), weight)
    place = np.full(ALPHABET**LENGTH, -1, np.int32)
    place[numbers] = np.arange(len(numbers))

    def kernel(words: list[bytes]) -> np.ndarray:
        row, number, weight = subsequences(words)
        own = place[number] >= 0
        seen = np.zeros((len(words), len(numbers)), np.float32)
        np.add.at(seen, (row[own], place[number[own]]), weight[own])
        return seen @ marks.T

    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    used = values > 1e-4
    root = vectors[:, used] / np.sqrt(values[used])
    words = toxic + clean
    features = np.concatenate([kernel(words[i: i + 1000]) for i in range(0, len(words), 1000)]) @ root
    features = np.hstack([features, np.ones((len(words), 1))])
    kind = np.where(np.arange(len(words)) < len(toxic), 1.0, -1.0)
    balance = np.where(kind > 0, cost * math.sqrt(len(clean) / len(toxic)), cost)
    plane = np.zeros(features.shape[1])
    for _ in range(50):  # Newton steps on the squared hinge loss, until the support vectors stay the same
        inside = kind * (features @ plane) < 1
        own = features[inside] * balance[inside, None]
        new = np.linalg.solve(own.T @ features[inside] + np.eye(len(plane)), own.T @ kind[inside])
        if np.allclose(new, plane, atol=1e-6):
            break
        plane = new
    weights = np.zeros(ALPHABET**LENGTH, np.float32)
    weights[numbers] = marks.T @ (root @ plane[:-1])
    return ToxicityModel(weights.tobytes(), float(plane[-1]))


class _Scorer:
    """Scores texts and keeps the margins of words seen before."""

    def __init__(self, model: ToxicityModel) -> None:
        self.model, self.known = model, {}

    def margin(self, text: str) -> float:
        """The mean margin of the text's three most toxic words; missing words count -1."""
        words = text.encode().lower().split()
        new = [*set(words).difference(self.known)]
        if new:
            if len(self.known) > KNOWN_WORDS:
                self.known.clear()
                new = [*set(words)]
            self.known.update(zip(new, self.model.margins(new).tolist(), strict=True))
        found = np.fromiter(map(self.known.__getitem__, words), np.float64, len(words))
        top = np.partition(found, -TOP)[-TOP:] if len(found) > TOP else found
        return float((top.sum() - (TOP - len(top))) / TOP)


@lru_cache(maxsize=2)
def _scorer(model: ToxicityModel) -> _Scorer:
    return _Scorer(model)


def text_margin(text: Column, model: ToxicityModel) -> Column:
    """How far a whole text lies on the toxic side; null and empty texts have -1."""
    def measure(texts: pa.Array) -> pa.Array:
        scorer = _scorer(model)
        return pa.array([scorer.margin(t.as_py() or "") for t in texts], pa.float64())

    return F.arrow_udf(measure, "double")(text)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The probability that a whole text is toxic."""
    return 1 / (1 + F.exp(-(text_margin(text, model) * model.slope + model.intercept)))


def _calibrate(margins: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """The line from margins to log odds with the highest likelihood, drawn to a gentle one by a small penalty."""
    line, x = np.array([1.0, 0.0]), np.column_stack([margins, np.ones(len(margins))])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        curve = (x * (chance * (1 - chance))[:, None]).T @ x + np.diag([0.1, 0.01])
        step = np.linalg.solve(curve, x.T @ (toxic - chance) - np.array([0.1, 0.01]) * (line - [1.0, 0.0]))
        line = line + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(line[0]), float(line[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", documents: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Learn from at most ``documents`` rows of ``labels``, which has ``key`` and ``toxic`` (0 or 1; null rows don't count).

    The rows are chosen by a hash of their key, toxic and clean ones up to half
    each. Without labels of both kinds every text gets about the same score.
    """
    known = labels.select(F.col(key).alias("key"), F.col("toxic").cast("int").alias("toxic")).filter("toxic in (0, 1)")
    pick = lambda kind: known.filter(F.col("toxic") == kind).orderBy(F.xxhash64("key"), "key").limit(documents // 2)
    # At most ``documents`` pairs of numbers.
    chosen = F.broadcast(pick(1).union(pick(0)))
    sample = stored(docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(chosen, "key"), "toxicity-sample")
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)

    plain = F.regexp_replace(F.lower("text"), r"[^\p{L}\s]+", "")
    words = sample.select("toxic", F.explode(F.array_distinct(F.split(plain, r"\s+"))).alias("word")).filter("word != ''")
    counts = words.groupBy("word").agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b"))
    share = (F.col("a") + F.col("b")) / F.lit(max(1, n_toxic + n_clean))
    excess = (F.col("a") - n_toxic * share) / F.sqrt(n_toxic * share * (1 - share) + 0.5)
    ranked = stored(counts.withColumn("excess", excess), "toxicity-words")
    telling = (F.col("a") >= 3) & (F.col("excess") > 3) & (F.col("a") * max(1, n_clean) > 4 * F.col("b") * max(1, n_toxic))
    toxic = ranked.filter(telling).orderBy(F.desc("excess"), "word").limit(POSITIVES).collect()
    common = ranked.filter((F.col("excess") < 1) & (F.col("b") > 0))
    clean = common.orderBy(F.desc("b"), "word").limit(NEGATIVES // 4).union(common.orderBy(F.xxhash64("word")).limit(NEGATIVES)).distinct().collect()
    model = fit_words([r["word"].encode() for r in toxic], sorted(r["word"].encode() for r in clean)[::-1])
    if not n_toxic or not n_clean:
        return model
    margins = sample.select("toxic", text_margin(F.col("text"), model).alias("margin")).collect()
    line = _calibrate(np.array([r["margin"] for r in margins]), np.array([r["toxic"] for r in margins], np.float64))
    return ToxicityModel(model.weights, model.offset, *line)

"""Text quality by weak supervision: rules vote or abstain, and their accuracies are learned without labels.

Symptom rules each look at one measure of a text and vote *bad* above a bound.
Other rules vote *good* on evidence of their own: function words, and sentences of
ordinary length. Expectation-maximisation over all
documents' votes estimates each rule's accuracy from its agreement with the
others, and then the share of good documents. A document's quality is the
posterior probability of being good, given its votes. So a text may show a symptom that is often a false alarm, and one
reliable rule can reject it.

All row work is in DataFrame functions. Documents with equal votes count as one
row with a weight, so the estimation sees at most ``2 ** len(rules)`` rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F

from stratus.llm.frames import free_name, let, stored

SPACES = r"[\x20\x09-\x0D]+"
SPACE_CHARACTERS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
#: Frequent function words of English, German, French and Spanish. Texts in other languages get no vote from them.
FUNCTION_WORDS = (
    "the of and to in is that for with are "
    "der die das und ist von den mit nicht ein "
    "le les des et est une dans que pour du "
    "el los las de en es una por con para"
)


def rule_votes(measures: str) -> dict[str, Column]:
    """The vote of every rule on a column made by ``measure_text``: 1 good, -1 bad, 0 abstains."""
    m = lambda name: F.col(f"{measures}.{name}").cast("double")
    words, characters = F.greatest(m("n_words"), F.lit(1.0)), F.greatest(m("word_chars"), F.lit(1.0))
    symbols, repeated, capitals = m("n_symbols") / words, m("n_repeat_words") / words, m("n_capitals") / characters
    bad = lambda symptom: F.when(symptom, -1).otherwise(0)
    good = lambda evidence: F.when(evidence, 1).otherwise(0)
    return {
        "too_short": bad(m("n_words") < 10),
        "symbols": bad(symbols > 0.2),
        "repeated_passages": bad(repeated > 0.2),
        "repeated_lines": bad(m("n_dup_lines") / (m("n_lines") + 5) > 0.3),
        "capitals": bad(capitals > 0.4),
        "long_words": bad(characters / words > 20),
        "function_words": good(m("n_function_words") / words > 0.1),
        "sentences": good((m("n_sentences") > 0) & (words / F.greatest(m("n_sentences"), F.lit(1.0))).between(3, 40)),
    }


def measure_text(docs: DataFrame, text: str = "text", into: str = "measures") -> DataFrame:
    """Add a struct column ``into`` with counts over each whole text.

    Words are runs of characters other than space, tab and line breaks.
    - ``n_words``, ``word_chars``: words, and the code points in them
    - ``n_symbols``: characters of ``#*$%&|<>``
    - ``n_lines``, ``n_dup_lines``: lines with a word, and those equal to an earlier one
    - ``n_repeat_words``: words inside any five-word passage that the text holds twice or more
    - ``n_capitals``: letters A-Z
    - ``n_function_words``: lower-case words of ``FUNCTION_WORDS``, with at most a comma or full stop behind them
    - ``n_sentences``: full stops, question and exclamation marks before a capitalised word

    A null, empty or blank text has 0 everywhere.
    """
    words, windows = free_name(docs, "words"), free_name(docs, "windows")
    whole = F.coalesce(F.col(text), F.lit(""))
    bare = F.btrim(whole, F.lit(SPACE_CHARACTERS))
    split = docs.withColumn(words, F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, SPACES)))
    at = F.col(words)
    hashes = F.transform(at, lambda w, i: F.xxhash64(w, *(F.get(at, i + k) for k in range(1, WINDOW))))
    hashed = split.withColumn(windows, F.slice(hashes, 1, F.greatest(F.size(at) - (WINDOW - 1), F.lit(0))))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.btrim(line, F.lit(SPACE_CHARACTERS)) != "")
    keys = F.col(windows)
    measures = F.struct(
        F.size(at).cast("long").alias("n_words"),
        F.length(F.array_join(at, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(whole, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace(whole, "[^A-Z]+", "")).cast("long").alias("n_capitals"),
        F.regexp_count(whole, F.lit(rf"(?<!\S)(?:{FUNCTION_WORDS.replace(' ', '|')})[,.]?(?!\S)")).cast("long").alias("n_function_words"),
        F.regexp_count(whole, F.lit(r"[.?!]\s+\p{Lu}\p{Ll}*[ ,]")).cast("long").alias("n_sentences"),
        F.when(F.size(F.array_distinct(keys)) == F.size(keys), 0).otherwise(_covered(keys)).cast("long").alias("n_repeat_words"),
        let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n"), F.size(F.array_distinct(x)).cast("long").alias("distinct"))).alias("lines"),
    )
    counted = hashed.withColumn(into, measures)
    m = F.col(into)
    flat = [m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_repeat_words", "n_capitals", "n_function_words", "n_sentences")]
    flat += [m["lines"]["n"].alias("n_lines"), (m["lines"]["n"] - m["lines"]["distinct"]).alias("n_dup_lines")]
    return counted.withColumn(into, F.struct(*flat)).drop(words, windows)


def _covered(keys: Column) -> Column:
    """How many words the windows cover whose key occurs again; ``keys`` has one key for each window start."""
    placed = F.sort_array(F.transform(keys, lambda k, i: F.struct(k.alias("key"), i.alias("at"))))
    repeated = lambda z: F.filter(z, lambda s, i: (s["key"] == F.get(z, i - 1)["key"]) | (s["key"] == F.get(z, i + 1)["key"]))
    starts = let(placed, lambda z: F.sort_array(F.transform(repeated(z), lambda s: s["at"])))
    steps = lambda p: F.transform(p, lambda x, i: F.least(F.coalesce(F.get(p, i + 1) - x, F.lit(WINDOW)), F.lit(WINDOW)))
    return let(starts, lambda p: F.aggregate(steps(p), F.lit(0), lambda total, n: total + n))


def fit_accuracies(patterns: list[tuple[tuple[int, ...], int]], n_rules: int, rounds: int = 100) -> list[float]:
    """Estimate each rule's accuracy from ``(votes, documents)`` pairs by expectation-maximisation.

    An accuracy is the part of right votes if good and bad documents were
    equally many. So a rule that votes alike on both gains no weight from most
    documents being good; the odds start even for the same reason. Every rule starts from some imagined votes of which
    nine in ten are right, and stays better than chance and short of certain.
    Without documents the start is the result.
    """
    accuracies, total = [0.9] * n_rules, sum(n for _, n in patterns)
    imagined = 10 / (total + 10)
    for _ in range(rounds):
        good = [n * _probability(votes, accuracies, 0.5) for votes, n in patterns]
        n_good, n_bad = sum(good) + 1, total - sum(good) + 1
        right, cast = [0.9 * imagined] * n_rules, [imagined] * n_rules
        for (votes, n), g in zip(patterns, good, strict=True):
            rates = {1: g / n_good, -1: (n - g) / n_bad}
            for rule, vote in enumerate(votes):
                if vote:
                    cast[rule] += rates[1] + rates[-1]
                    right[rule] += rates[vote]
        accuracies = [min(0.99, max(0.55, r / c)) for r, c in zip(right, cast, strict=True)]
    return accuracies


def _probability(votes: tuple[int, ...], accuracies: list[float], share: float) -> float:
    odds = math.log(share / (1 - share)) + sum(v * math.log(a / (1 - a)) for v, a in zip(votes, accuracies, strict=True))
    return 1 / (1 + math.exp(-odds))


def good_share(patterns: list[tuple[tuple[int, ...], int]], accuracies: list[float], rounds: int = 100) -> float:
    """Estimate the share of good documents from ``(votes, documents)`` pairs and the rules' accuracies.

    It is at least a half, so a text without any vote isn't rejected, and at most 0.95.
    """
    share, total = 0.5, sum(n for _, n in patterns)
    for _ in range(rounds if total else 0):
        share = min(0.95, max(0.5, sum(n * _probability(votes, accuracies, share) for votes, n in patterns) / total))
    return share


def good_probability(votes: list[Column], accuracies: list[float], share: float = 0.5) -> Column:
    """The posterior probability of a good text; ``share`` if every rule abstains."""
    odds = F.lit(math.log(share / (1 - share)))
    for vote, accuracy in zip(votes, accuracies, strict=True):
        odds = odds + vote * math.log(accuracy / (1 - accuracy))
    return 1 / (1 + F.exp(-odds))


def judge_quality(docs: DataFrame, text: str = "text", into: str = "quality", threshold: float = 0.5, keep: list[str] | None = None) -> DataFrame:
    """Return the columns ``keep`` of ``docs``, all by default, with a struct column ``into``: the measures, ``base_failed``, ``probability`` and ``kept``.

    ``base_failed`` marks texts of fewer than 10 words and those with over 20%
    of their words in repeated passages; they are never kept. Others are kept if
    their probability of being good is at least ``threshold``. Null and empty
    texts fail. Repeated rows are judged alike, and each stays a row. A column
    that has the name ``into`` is replaced. The rows are stored once, with their
    measures, between learning the votes and applying them.
    """
    kept = [F.col(f"`{c}`") for c in (docs.columns if keep is None else keep) if c.lower() != into.lower()]
    measured = stored(measure_text(docs, text, into).select(*kept, into), "quality")
    votes = [*rule_votes(into).values()]
    patterns = measured.groupBy(F.array(*votes).alias("votes")).count().collect()
    counted = sorted((tuple(r["votes"]), r["count"]) for r in patterns)
    accuracies = fit_accuracies(counted, len(votes))
    m = F.col(into)
    failed = (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])
    probability = good_probability(votes, accuracies, good_share(counted, accuracies))
    return measured.withColumn(into, F.struct(
        *(m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_function_words", "n_sentences")),
        failed.alias("base_failed"),
        probability.alias("probability"),
        (~failed & (probability >= threshold)).alias("kept"),
    ))

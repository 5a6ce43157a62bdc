"""Source divergence against plain counting of every term."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from stratus.llm import source_terms
from stratus.llm.source_terms import source_divergence


def by_hand(rows: list[tuple], least: int, top: int = 10) -> set[tuple]:
    counts, documents, langs = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        counts[lang, source].update(terms)
        documents[lang].update(set(terms))
        langs[lang].add(source)
    result = set()
    for lang, sources in langs.items():
        kept = [t for t, n in documents[lang].items() if n >= least]
        whole = sum((counts[lang, s] for s in sources), Counter())

        def share(counter, term):
            return 1 + 10**9 * (counter[term] + 2) // (sum(counter[t] for t in kept) + 2 * len(kept))

        p = {s: {t: share(counts[lang, s], t) for t in kept} for s in sources}
        q = {t: share(whole, t) for t in kept}
        f = lambda a, b: (a - b) ** 2 // (a + b)
        for s in sources:
            pairs = [(sum(f(p[s][t], p[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(f(p[s][t], q[t]), t) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, items, limit in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(items, key=lambda x: (-x[0], x[1].encode()))[:limit]
                result |= {(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(ranked)}
    return result


def some_rows() -> list[tuple]:
    rng = random.Random(3)
    words = ["a", "Ab", "abcdefgh", "abcdefghi", "abcdefghijklmnop", "abcdefghijklmnopq", "ABCDEFGHIJKLMNOPQRSTUVWXYZ" * 3, "É", "é", "école", "漢字" * 4, "don't", "x1y", " "]
    words += [f"{a}{b}" for a in "klmnopqr" for b in "stuvwxyz"]
    rows = [(rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "s3", "", None]), " ".join(rng.choices(words, k=rng.randint(0, 30)))) for _ in range(300)]
    return [*rows, rows[0], ("fr", "s1", None), ("fr", "s2", "one word"), ("en", "quiet", "!!! 123"), ("en", "s1", "word " * 30_000)]


def as_rows(frame) -> list[tuple]:
    return [tuple(r) for r in frame.select("lang", "source", "part", "item", "value", "rank").collect()]


def test_equals_plain_counting(spark):
    rows = some_rows()
    docs = spark.createDataFrame([(*r, 1, "n") for r in rows], "lang string, source string, text string, n int, term string")
    got = as_rows(source_divergence(docs.repartition(5)))
    assert len(got) == len(set(got)) and set(got) == by_hand(rows, 10)


def test_no_documents_and_no_kept_terms(spark):
    schema = "lang string, source string, text string"
    assert source_divergence(spark.createDataFrame([], schema)).count() == 0
    few = [("en", "b", "one"), ("en", "a", "two"), ("en", None, "")]
    assert set(as_rows(source_divergence(spark.createDataFrame(few, schema)))) == by_hand(few, 10)


def test_shares_stay_exact_for_large_counts(spark):
    n, total = 3 * 10**12 + 1, 7 * 10**12 + 3
    row = spark.createDataFrame([(n, total)], "n long, total long").select(source_terms.share(F.col("n"), F.col("total")).alias("p")).first()
    assert row.p == 1 + 10**9 * (n + 2) // total

"""SimHash groups against a comparison of all pairs, and the bounds that the grids rest on."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from stratus.llm import simhash
from stratus.llm.simhash import similar_documents


def plain_fingerprint(text: str | None) -> int:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i: i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints: dict[int, int], distance: int = 3) -> dict[int, int]:
    root = {key: key for key in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= distance:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {key: find(key) for key in prints}


def found(rows) -> dict:
    return {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in rows}


def test_components_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 200))) for _ in range(60)]
    for _ in range(340):  # copies with a few changed words, also copies of copies
        changed = rng.choice(texts).split()
        for _ in range(rng.randint(0, 3)):
            changed[rng.randrange(len(changed))] = rng.choice(words)
        texts.append(" ".join(changed))
    rows = [(i, text) for i, text in enumerate(texts)]
    prints = {i: plain_fingerprint(text) for i, text in rows}
    expected = plain_components(prints)
    assert len(set(expected.values())) < len(set(prints.values())), "some different fingerprints are linked"
    got = found(similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == {i: (prints[i], expected[i]) for i in prints}


def test_blocks_of_a_large_cell_lose_no_link(spark):
    rng = random.Random(6)
    points = {0}
    while len(points) < 300:  # a dense cloud: every point is close to another one
        points.add(rng.choice(sorted(points)) ^ sum(1 << b for b in rng.sample(range(63), rng.randint(1, 3))))
    points |= {rng.getrandbits(63) for _ in range(100)}
    frame = spark.createDataFrame([(p,) for p in points], "fingerprint long")
    links = simhash.close_links(frame, block=16).collect()
    assert all((a ^ b).bit_count() <= 3 for a, b in links)
    keys = {p: p for p in points}
    root = plain_components(keys)
    groups = {p: p for p in points}

    def find(x):
        while groups[x] != x:
            x = groups[x]
        return x

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        groups[high] = low
    assert {p: find(p) for p in points} == root


def test_every_close_pair_shares_a_grid_cell(spark):
    rng = random.Random(7)
    pairs = []
    for _ in range(500):
        a = rng.getrandbits(64)
        b = a ^ sum(1 << bit for bit in rng.sample(range(64), 3))
        pairs.append(tuple(int(np.uint64(x).view(np.int64)) for x in (a, b)))
    frame = spark.createDataFrame(pairs, "a long, b long")
    counted = frame.select("a", simhash.ones_per_segment(frame.a).alias("x"), simhash.ones_per_segment(frame.b).alias("y"))
    masks = simhash.grids(3)
    assert len(masks) == 20
    for a, x, y in counted.collect():
        bits, ones = f"{a % 2**64:064b}", f"{x % 2**64:064b}"
        assert [int(ones[i: i + 2], 2) for i in range(0, 64, 2)] == [bits[i: i + 2].count("1") for i in range(0, 64, 2)]
        assert any(x & m == y & m for m in masks)


def test_odd_rows(odd_docs, no_docs):
    rows = similar_documents(odd_docs).collect()
    assert sorted(r.doc_id for r in rows) == sorted(r.doc_id for r in odd_docs.collect())
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    expected = plain_components({i: plain_fingerprint(t) for i, t in texts.items()})
    assert found(rows) == {i: (plain_fingerprint(t), expected[i]) for i, t in texts.items()}
    assert similar_documents(no_docs).count() == 0


def test_null_keys_name_no_component(spark):
    rows = spark.createDataFrame([(None, "a b c d"), (7, "a b c d"), (3, "A B C D"), (None, "x")], "doc_id long, text string")
    got = sorted(((r.doc_id, r.component_id) for r in similar_documents(rows).collect()), key=str)
    assert got == sorted([(None, 3), (7, 3), (3, 3), (None, None)], key=str)
    assert similar_documents(rows.withColumn("copies", rows.doc_id)).count() == 4


def test_long_texts_are_hashed_in_steps(monkeypatch):
    text = " ".join(f"W{i % 97}" for i in range(1000)) + " \n"
    expected = simhash.text_fingerprint(text)
    monkeypatch.setattr(simhash, "WORDS", 7)
    assert simhash.text_fingerprint(text) == expected
    assert expected % 2**64 == plain_fingerprint(text)

"""Near-duplicates against all pairs, language-model scores against the definition, toxicity on held-out labels."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from stratus.llm import hidden_markov, near_duplicates, toxicity
from stratus.llm.dart_minhash import signatures, strips


def test_signatures_estimate_weighted_similarity():
    draw = np.random.default_rng(1)
    a = draw.integers(0, 2**63, 300).astype(np.uint64)
    b = np.concatenate([a[:240], a[:60], draw.integers(0, 2**63, 60).astype(np.uint64)])
    x, y = Counter(a.tolist()), Counter(b.tolist())
    true = (x & y).total() / (x | y).total()
    one, other = signatures([strips(a), strips(b)], 4096)
    assert abs((one == other).mean() - true) < 0.03


def classes_of_all_pairs(texts: list[str | None]) -> dict[int, int]:
    sets = [set(near_duplicates.shingle_strips(t).tolist()) for t in texts]
    root = list(range(len(texts)))
    links = [(a, b) for a, b in itertools.combinations(root, 2) if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    while wrong := [(a, b) for a, b in links if root[a] != root[b]]:
        for a, b in wrong:
            root[a] = root[b] = min(root[a], root[b])
    return dict(enumerate(root))


def test_classes_equal_all_pairs(spark):
    """Made-up texts: an original with many edited copies, exact copies, and unrelated texts."""
    pick = random.Random(3)
    words = [f"w{i}" for i in range(3000)]
    base = pick.choices(words, k=200)
    texts = [" ".join(base)]
    for i in range(60):
        copy = base.copy()
        for _ in range(pick.randint(0, 8)):
            copy[pick.randrange(200)] = f"new{pick.random()}"
        texts.append(" ".join(copy))
    texts += [" ".join(pick.choices(words, k=50)) for _ in range(30)] + [texts[5]] * 5 + ["", None, "one two", "one two"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").withColumn("node", F.lit(1))
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == classes_of_all_pairs(texts)


def test_texts_of_shared_passages(spark):
    """Made-up texts of 14 out of 20 passages: most pairs of a bucket are too different, and no text is the others' origin."""
    pick = random.Random(5)
    passages = [" ".join(f"p{i}w{k}" for k in range(40)) for i in range(20)]
    texts = [" ".join(passages[i] for i in sorted(pick.sample(range(20), 14))) for _ in range(400)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == classes_of_all_pairs(texts)


def test_connected_follows_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(50, 40)], "a long, b long")
    assert {r["node"]: r["root"] for r in near_duplicates.connected(links).collect()} == {i: 0 for i in range(31)} | {40: 40, 50: 40}


def test_base_scores_equal_their_definition(documents):
    scored = hidden_markov.score_texts(documents, F.col("doc_id") % 10 != 0).collect()
    words = {r["doc_id"]: [*hidden_markov.words_of(r["text"]), None] for r in documents.collect()}
    counts = Counter(w for k, ws in words.items() if k % 10 for w in ws)
    total, kinds = counts.total(), len(counts)
    for r in scored:
        own = words[r["doc_id"]]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in own)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(w in counts for w in own), total)
        assert abs(r["base_score"] - base) < 1e-6 * max(1, -base)
    held = [r for r in scored if not r["learned"]]
    assert sum(r["score"] for r in held) > 0.95 * sum(r["base_score"] for r in held)


def test_recursion_equals_the_sum_over_all_paths():
    draw = np.random.default_rng(0)
    share = lambda *shape: (x := draw.random(shape)) / x.sum(axis=-1, keepdims=True)
    model = hidden_markov.MarkovModel(share(3), share(3, 3), share(3, 5).T)
    texts = [np.array(t, np.int32) for t in ([1, 4, 2, 0], [0], [3, 3, 0])]
    for text, found in zip(texts, model.log10(texts), strict=True):
        total = sum(
            model.start[p[0]] * math.prod(model.move[a, b] for a, b in itertools.pairwise(p)) * math.prod(model.emit[s, k] for s, k in zip(text, p))
            for p in itertools.product(range(3), repeat=len(text))
        )
        assert abs(found - math.log10(total)) < 1e-12


def test_toxicity_on_held_out_labels(spark, root):
    docs, labels = (spark.read.parquet(f"{root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit_toxicity(docs, labels.filter(~held))
    own = docs.join(labels.filter(held), "doc_id").select("toxic", toxicity.toxicity(F.col("text"), model).alias("p")).collect()
    toxic, clean = ([r["p"] for r in own if r["toxic"] == k] for k in (1, 0))
    assert np.mean([a > b for a in toxic for b in clean]) > 0.9
    # Made-up spellings of insults that the labelled texts hold.
    margins = model.margins([b"idiot", b"idi-ot", b"id1ot", b"idxiot", b"the", b"thing"])
    assert margins[:4].min() > margins[4:].max()


def test_odd_rows_and_empty_tables(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(3, 1), (7, 0), (8, None)], "doc_id long, toxic int")
    for docs in (odd_docs, no_docs):
        n = docs.count()
        assert near_duplicates.near_duplicates(docs).count() == n
        assert hidden_markov.score_texts(docs, F.col("doc_id") % 2 == 0).filter("score is not null").count() == n
        for known in (labels, labels.limit(0)):
            scores = docs.select(toxicity.toxicity(F.col("text"), toxicity.fit_toxicity(docs, known)).alias("p"))
            assert scores.filter("p between 0 and 1").count() == n


def test_pipeline_stages(spark, root):
    source, rows = f"{root}/sf0.01", spark.read.parquet(f"{root}/sf0.01/documents.parquet")
    kept = corpus_pipeline.run(spark, source)
    assert 0.5 * rows.count() < kept.count() < rows.count() and kept.filter("not decodes").count() == 0
    for _, stage in corpus_pipeline.STAGES[:-1]:
        made = stage(spark, rows, source)
        assert made.columns == rows.columns and made.count() > 0.7 * rows.count()
        assert stage(spark, rows.limit(0), source).count() == 0


def test_one_document_of_each_group_stays(spark):
    """Ids may be null, repeat with the same text, or stand for two texts."""
    one, near, other, third = (" ".join(f"{k}{i}" for i in range(60)) for k in "aacd")
    near = f"{near} end"
    rows = [(4, one, "x"), (4, one, "x"), (7, near, "x"), (4, other, "x"), (None, other, "x"), (None, third, "x"), (9, None, "x"), (8, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, place string")
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert {*map(tuple, kept.collect())} == {rows[0], *rows[4:]} and kept.count() == 5


def test_blocks_of_a_bucket_lose_no_link(spark, monkeypatch):
    rng = random.Random(12)
    passages = [" ".join(f"p{i}w{k}" for k in range(30)) for i in range(12)]
    texts = [(i, " ".join(rng.sample(passages, 9))) for i in range(150)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    whole = {tuple(r) for r in near_duplicates.near_duplicates(docs).collect()}
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 3)
    monkeypatch.setattr(near_duplicates, "COLUMNS", 50)
    assert {tuple(r) for r in near_duplicates.near_duplicates(docs).collect()} == whole


def test_class_links_connect_what_alike_sets_connect():
    rng = random.Random(13)
    for _ in range(60):
        base = rng.sample(range(1000), 40)
        sets = [np.array(sorted(set(base) - set(rng.sample(base, rng.randint(0, 9)))), np.uint32) for _ in range(12)]
        sets += [np.array(rng.sample(range(1000), 5), np.uint32) for _ in range(3)]
        roots = np.array([rng.randrange(10) for _ in sets])
        groups = {r: r for r in roots.tolist()}

        def joined(links):
            root = dict(groups)
            for _ in links:
                for a, b in links:
                    root = {k: min(root[a], root[b]) if v in (root[a], root[b]) else v for k, v in root.items()}
            return root

        alike = [(int(roots[i]), int(roots[j])) for i, j in itertools.combinations(range(len(sets)), 2)
                 if len(np.intersect1d(sets[i], sets[j])) >= 0.8 * len(np.union1d(sets[i], sets[j]))]
        links = near_duplicates.class_links(sets, roots, 0.8)
        assert len(links) < len(sets) and joined(links) == joined(alike)

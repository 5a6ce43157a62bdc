"""Pipeline stages over odd rows: null ids and texts, very long and repeated ones, clashing columns, and no rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

PROSE = (
    "The river rose slowly during the night, and by morning the lower fields were under water. Nobody in the village was surprised. "
    "They had moved the animals to the hill two days before, when the wind turned and the first heavy clouds came in from the sea."
)
#: Made up for this test.
SECRET = "Log in with password = hunter2hunter2XYZ and go on."


@pytest.fixture(scope="module")
def rows(spark, root, odd_docs):
    item = spark.read.parquet(f"{root}/sf0.01/benchmark.parquet").where("size(split(text, ' ')) > 15").orderBy("item_id").first()["text"]
    extra = [(100, PROSE), (100, PROSE), (None, PROSE), (101, SECRET), (102, f"{PROSE} {item}"), (None, None)]
    more = spark.createDataFrame(extra, "doc_id long, text string")
    return odd_docs.unionByName(more, allowMissingColumns=True).withColumn("n_chars", F.length("text").cast("long"))


def ids(df) -> list:
    return sorted((r.doc_id for r in df.select("doc_id").collect()), key=lambda i: (i is not None, i))


def test_quality(spark, rows, root):
    kept = corpus_pipeline.keep_good_texts(spark, rows, f"{root}/sf0.01")
    assert kept.columns == rows.columns
    texts = [r.text for r in kept.select("text").collect()]
    assert texts.count(PROSE) == 3 and not {None, "", "one"} & set(texts)


def test_decontamination(spark, rows, root):
    kept = corpus_pipeline.drop_benchmark_leaks(spark, rows, f"{root}/sf0.01")
    assert kept.columns == rows.columns
    assert ids(kept) == [i for i in ids(rows) if i != 102]


def test_secrets(spark, rows, root):
    clean = corpus_pipeline.hide_secrets(spark, rows, f"{root}/sf0.01")
    assert clean.schema.simpleString() == rows.schema.simpleString() and ids(clean) == ids(rows)
    assert clean.where("n_chars IS DISTINCT FROM length(text)").count() == 0
    changed = clean.select("doc_id", "text").exceptAll(rows.select("doc_id", "text")).collect()
    assert [r.doc_id for r in changed] == [101] and "hunter2" not in changed[0].text


def test_tokens(spark, rows, root):
    tokens = corpus_pipeline.tokenize(spark, rows, f"{root}/sf0.01")
    assert ids(tokens) == ids(rows)
    assert tokens.where("NOT decodes OR n_tokens != size(ids)").count() == 0


def test_no_rows(spark, rows, root):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, rows.limit(0), f"{root}/sf0.01").count() == 0

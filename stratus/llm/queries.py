"""Ready-made queries over the tables ``documents``, ``benchmark``, ``labels`` and ``conversations``.

Each applies one operator to a whole table and returns a compact, comparable
row per document or conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from stratus.llm import (
    byte_bpe, chat_template, decontamination, fill_in_middle, hidden_markov, licenses, near_duplicates, quality, secrets, simhash, source_terms, token_files,
    toxicity,
)
from stratus.session import run_dir
from stratus.sources.tables import read_table


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _remainder(key: str, by: int) -> Column:
    """A fixed pseudo-random number from 0 to ``by`` - 1 for each key."""
    return F.crc32(F.col(key).cast("string")) % by


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document with its near-duplicate class: the smallest document id in it."""
    return near_duplicates.near_duplicates(read_table(spark, source_dir, "documents"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's text measures, the probability that it is good, and whether it is kept."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    judged = quality.judge_quality(docs, keep=["doc_id"])
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "probability"]
    return judged.select("doc_id", *(f"quality.{c}" for c in columns))


def byte_tokens(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Each document's number of byte-level tokens, and digests of the ids and of what they decode to."""
    ranks = byte_bpe.read_ranks(tokenizer_dir)
    docs = read_table(spark, source_dir, "documents")
    ids = docs.select("doc_id", byte_bpe.encode_text(F.col("text"), ranks).alias("ids"))
    return ids.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _sha256(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
        _sha256(byte_bpe.decode_ids(F.col("ids"), ranks)).alias("decoded_sha256"),
    )


def token_files_written(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents' token ids to ORC files and describe each document as the files hold it."""
    path = run_dir(spark, "token-files")
    token_files.write_tokens(read_table(spark, source_dir, "documents"), path, token_files.read_config(tokenizer_dir))
    rows = token_files.read_tokens(spark, path)
    return rows.select("doc_id", "start", "n_tokens", token_files.ids_crc32(F.col("ids")).alias("ids_crc32"))


def document_likelihood(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's log10 probability under a language model learned from nine tenths of them."""
    docs = read_table(spark, source_dir, "documents")
    scored = hidden_markov.score_texts(docs, _remainder("doc_id", 10) != 0)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's probability of being toxic, learned from four fifths of the labels."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    held_out = _remainder("doc_id", 5) == 0
    model = toxicity.fit_toxicity(docs, read_table(spark, source_dir, "labels").filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's secrets: their number per known form, and the places of all."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = secrets.scan_secrets(docs).select("doc_id", "secrets")
    known = F.filter("secrets", lambda s: s["kind"] != "entropy")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *(count(form.kind).alias(f"n_{form.kind}") for form in secrets.FORMS),
        _sha256(places(known)).alias("base_sha256"), places(F.col("secrets")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark(docs, read_table(spark, source_dir, "benchmark")).select("doc_id", "leaks")
    hit = decontamination.n_hit(F.col("leaks"))
    return found.select(
        "doc_id", F.col("leaks.n_words").alias("n_words"), hit.alias("n_hit"), F.size("leaks.items").cast("long").alias("n_items"),
        _sha256(F.array_join("leaks.items", ",")).alias("items_sha256"), (hit > 0).alias("contaminated"),
    )


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format the conversations in ``rows`` and describe each as it reads back from the formatted text."""
    formatted = chat_template.format_conversations(rows)
    back = formatted.select("conv_id", F.length("text").cast("long").alias("formatted_chars"), chat_template.read_back(F.col("text"), F.col("learned")).alias("b"))
    lines = F.transform("b.turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select(
        "conv_id", F.size("b.turns").cast("long").alias("n_turns"), _sha256(F.array_join(lines, "")).alias("turns_sha256"),
        F.length("b.learned").cast("long").alias("loss_chars"), _sha256(F.col("b.learned")).alias("loss_sha256"), "formatted_chars",
    )


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document with the licences that its text states, and where."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = licenses.scan_licenses(docs).select("doc_id", "licenses")
    return found.select("doc_id", F.size("licenses").alias("n_licenses"), F.array_sort(F.array_distinct("licenses.license")).alias("names"), F.col("licenses").alias("matches"))


def similar_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint, and the smallest document id that chains of close fingerprints reach."""
    found = simhash.similar_documents(read_table(spark, source_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def rearranged_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's form and piece lengths for fill-in-the-middle training, and digests of it and of what it restores to."""
    made = fill_in_middle.fill_in_middle(read_table(spark, source_dir, "documents").select("doc_id", "text"))
    text, form = F.col("rearranged.text"), F.col("rearranged.form")
    return made.select(
        "doc_id", *(f"rearranged.{c}" for c in ("n", "form", "prefix_chars", "middle_chars")),
        _sha256(text).alias("output_sha256"), _sha256(fill_in_middle.restore(text, form)).alias("restored_sha256"),
    )


def source_wording(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each source's wording lies from the others of its language, and which terms mark it."""
    return source_terms.source_divergence(read_table(spark, source_dir, "documents"))

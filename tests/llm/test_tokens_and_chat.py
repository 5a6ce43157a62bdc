"""Token ids equal the tokenizers' own, files read back whole, and chat text is reversible."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stratus.llm import byte_bpe, chat_template, token_files
from stratus.session import run_dir

PARTS = ["a", "the", "'s", "'", "  ", "\n", "\t", "é", "ü", "1", "23", ".", "...", "，", "中文", "!", "'re", "́", "😀", "\x85", " ", "İ", "Σ", "&&", "K"]


def texts(n: int) -> list[str]:
    pick = random.Random(1)
    return ["".join(pick.choice(PARTS) for _ in range(pick.randint(0, 60))) for _ in range(n)]


def test_joined_halves_equal_the_whole():
    ranks = byte_bpe.read_ranks()
    halved, whole = byte_bpe.ByteBpe(ranks, leaf=8), byte_bpe.ByteBpe(ranks, leaf=10**9)
    for text in [*texts(3000), "x" * 5000, " " * 5000]:
        assert halved.encode(text) == whole.encode(text)
        assert halved.decode(halved.encode(text)) == text.encode()


def test_long_blank_runs():
    """Up to some 500,000 blanks in a row the split pattern's engine can tell the tokens; beyond, it fails."""
    own = byte_bpe.ByteBpe(byte_bpe.read_ranks())
    for text in (" " * 150_000, "a \x1c" + " " * 150_000 + "b\n\t" + " \n" * 70_000 + "\n. x"):
        assert own.encode(text) == own.whole.encode_ordinary(text)
    text = "x" + "\n" * 1_500_000 + "x"
    assert own.decode(own.encode(text)) == text.encode()


def test_looked_up_words_equal_the_tokenizer():
    own = token_files.WordTokenizer(token_files.read_config())
    some = texts(3000)
    for text, ids in zip(some, own.encode(some), strict=True):
        assert ids.tolist() == own.whole.encode(text, add_special_tokens=False).ids


def test_a_slice_of_an_arrow_column_is_encoded():
    own = token_files.WordTokenizer(token_files.read_config())
    some = ["not in the slice", " \t two  blanks\n", None, "", "\x0b\r\x0c", "blanks two", "two\u3000two\x1ftwo", "nor this"]
    ids = own.encode(pa.array(some).slice(1, 6))
    assert [x.tolist() for x in ids] == [own.whole.encode(t or "", add_special_tokens=False).ids for t in some[1:7]]


def test_capital_letters_equal_the_tokenizer():
    """Every letter from Latin to Cyrillic and some beyond, alone, inside words and before marks."""
    own = token_files.WordTokenizer(token_files.read_config())
    letters = [c for c in map(chr, [*range(0x80, 0x530), *range(0x1E00, 0x2000), 0x212A, 0x4E2D]) if c.isalpha()]
    some = [f"{c} {c}tre l{c} A{c}b{c}. {c}{c}!" for c in letters] + ["Élan élan ÉLAN! Ünder Äpfel, ÇA Жук"]
    for text, ids in zip(some, own.encode(some), strict=True):
        assert ids.tolist() == own.whole.encode(text, add_special_tokens=False).ids, text


def test_documents_decode_to_their_text(documents, odd_docs, no_docs):
    ranks = byte_bpe.read_ranks()
    for docs in (documents, odd_docs, no_docs):
        same = byte_bpe.decode_ids(byte_bpe.encode_text(F.col("text"), ranks), ranks) == F.coalesce("text", F.lit("")).cast("binary")
        assert docs.filter(~same).count() == 0


def test_chat_text_reads_back():
    """Made-up turns built from pieces of control strings."""
    pick, render = random.Random(2), chat_template.compile_template(chat_template.CHATML)
    pieces = ["<|im_end|>", "<|im_start|>", "assistant", "\n", "<", "|", "\\", "<\\|", "a"]
    for _ in range(3000):
        turns = [{"role": pick.choice(["user", "assistant", "", "a\nb", "\\n", "<|\\\n", "<\\"]), "text": "".join(pick.choices(pieces, k=pick.randint(0, 8)))} for _ in range(pick.randint(0, 4))]
        out = render(turns)
        text = "".join(out.parts)
        assert chat_template.read_turns(text) == [(t["role"], t["text"]) for t in turns]
        learned = "".join(chat_template.unescape(text[a:b]) for a, b in out.learned)
        assert learned == "".join(t["text"] for t in turns if t["role"] == "assistant")


def test_template_language():
    run = lambda source, *rows: "".join(chat_template.compile_template(source)(list(rows)).parts)
    rows = [{"role": "user", "text": " hi "}, {"role": "tool", "text": "x"}]
    assert run("{% for m in messages %}{{ loop.index0 }}{{ m.text|trim|upper }}{% if not loop.last %},{% endif %}{% endfor %}", *rows) == "0HI,1X"
    branch = "{% for m in messages %}{% if m.role == 'user' %}U{% elif m.role == 'tool' and 1 %}T{% else %}?{% endif %}{% endfor %}"
    assert run(branch, *rows, {"role": "x"}) == "UT?"
    assert chat_template.fold(chat_template._Reader("'a' + 'b'|upper").whole()) == chat_template.Node("constant", "aB")
    for wrong in ("{{ a.__class__() }}", "{% for x %}", "{% if 1 %}", "{{ 'a'|open }}", "{% import os %}", "{{ }}"):
        with pytest.raises(ValueError):
            chat_template.compile_template(wrong)


def test_conversations_with_odd_rows(spark):
    """Made-up turns: out of order, repeated, with null texts and roles."""
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, 0, "user", "a"), (2, 0, None, None), (None, 0, "user", "z")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("turns", F.lit(1))
    made = chat_template.format_conversations(table)
    back = {r["conv_id"]: r["b"] for r in made.select("conv_id", chat_template.read_back(F.col("text"), F.col("learned")).alias("b")).collect()}
    assert [tuple(t) for t in back[1]["turns"]] == [("user", "a"), ("user", "a"), ("assistant", "b")] and back[1]["learned"] == "b"
    assert [tuple(t) for t in back[2]["turns"]] == [("", "")] and len(back) == 3
    assert chat_template.format_conversations(table.limit(0)).count() == 0

"""Finding credentials in text: known forms by pattern, unknown ones by the entropy of their characters.

All work is in DataFrame functions over one row at a time, without a shuffle.

Known forms are assignments to names like ``password`` or ``api_key``, access
key ids and long hexadecimal runs. Other candidates are long unbroken strings
that mix letters and digits. A window slides over each; the counts of the
characters in it change by one in and one out per step, and with them the
window's Shannon entropy. A string is reported if its best window reaches the
threshold of its character class and no allow-list pattern matches it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from stratus.llm.frames import let, running

SPANS = "array<struct<start:int, rank:int, end:int, kind:string, value:string>>"


@dataclass(frozen=True)
class Form:
    """A known form: matches of ``pattern`` whose ``group`` has at least ``shortest`` characters."""

    kind: str
    pattern: str
    group: int
    shortest: int


FORMS = (
    Form("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Form("access", r"AKIA[A-Z0-9]+", 0, 18),
    Form("hex", r"(?<![0-9a-f])[0-9a-f]{16,}", 0, 16),
)

WINDOW = 20
#: Characters per block of a text that is being masked.
CUT = 1024
#: Long strings of key characters that hold a letter and a digit.
CANDIDATE = (
    r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?=[0-9+/_=-]*+[A-Za-z])[A-Za-z0-9+/_=-]{20,}"
)
#: Bits per character that a window of random characters of the class nearly always reaches.
THRESHOLDS = (("^[0-9A-F-]+$|^[0-9a-f-]+$", 2.8), ("^[0-9a-z_-]+$|^[0-9A-Z_-]+$", 3.5), ("", 3.7))
#: Harmless strings that look random: UUIDs, placeholders, alphabets, words and numbers that only joiners separate.
ALLOWED = (
    r"(?i)^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$",
    r"(?i)example|placeholder|changeme|your[_-]|xxxx|0123456789|abcdefgh",
    r"^(?!.*(?:[A-Za-z][0-9]|[0-9][A-Za-z]))",
)


def _spans(text: Column, form: Form, rank: int) -> Column:
    """The places and values of a form's matches: each match ends where the gaps and matches up to it add up to."""
    sized = F.arrays_zip(
        F.regexp_extract_all(text, F.lit(form.pattern), F.lit(0)).alias("found"),
        F.slice(F.split(text, form.pattern, -1), 1, F.regexp_count(text, F.lit(form.pattern))).alias("gap"),
        F.regexp_extract_all(text, F.lit(form.pattern), F.lit(form.group)).alias("value"),
    )

    def place(matches: Column, ends: Column) -> Column:
        spans = F.transform(matches, lambda x, i: F.struct(
            (F.get(ends, i) - F.length(x["found"])).alias("start"), F.lit(rank).alias("rank"), F.get(ends, i).alias("end"),
            F.lit(form.kind).alias("kind"), x["value"].alias("value"),
        ))
        return F.filter(spans, lambda s: F.length(s["value"]) >= form.shortest)

    lengths = lambda matches: F.transform(matches, lambda x: F.length(x["gap"]) + F.length(x["found"]))
    found = let(sized, lambda m: let(running(lengths(m), lambda total, n: total + n), lambda ends: place(m, ends)))
    return F.when(F.regexp_like(text, F.lit(form.pattern)), found).otherwise(F.array().cast(SPANS))


def window_entropy(value: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any ``window`` characters in a row."""
    weigh = lambda n: F.when(n > 1, n * F.log2(n)).otherwise(0.0)

    def slide(codes: Column, kinds: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            new, old = F.get(codes, i), F.when(i >= window, F.get(codes, i - window)).otherwise(-1)
            counts = state["counts"]
            grown = F.get(counts, new - 1)
            fell = F.when(old > 0, F.get(counts, old - 1)).otherwise(1)
            change = F.when(old == new, 0.0).otherwise(weigh(grown + 1) - weigh(grown) + weigh(fell - 1) - weigh(fell))
            moved = F.transform(counts, lambda n, k: n + (k == new - 1).cast("int") - (k == old - 1).cast("int"))
            total = state["total"] + change
            best = F.when(i >= window - 1, F.least(state["best"], total)).otherwise(state["best"])
            return F.struct(moved.alias("counts"), total.alias("total"), best.alias("best"))

        none = F.struct(F.transform(kinds, lambda _: F.lit(0)).alias("counts"), F.lit(0.0).alias("total"), F.lit(1e9).alias("best"))
        return F.aggregate(F.sequence(F.lit(0), F.size(codes) - 1), none, step, lambda s: F.log2(F.lit(float(window))) - s["best"] / window)

    characters = F.split(value, "")
    coded = let(F.array_distinct(characters), lambda kinds: F.struct(
        kinds.alias("kinds"), F.transform(characters, lambda c: F.array_position(kinds, c).cast("int")).alias("codes")))
    return F.when(F.length(value) >= window, let(coded, lambda x: slide(x["codes"], x["kinds"]))).otherwise(0.0)


def _is_random(value: Column) -> Column:
    least = F.lit(THRESHOLDS[-1][1])
    for pattern, bits in reversed(THRESHOLDS[:-1]):
        least = F.when(F.regexp_like(value, F.lit(pattern)), bits).otherwise(least)
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | F.regexp_like(value, F.lit(pattern))
    return ~allowed & (window_entropy(value) >= least)


def find_secrets(text: Column) -> Column:
    """All secrets in a text: an array of ``start, rank, end, kind`` by start, then kind.

    Positions are code points, the end exclusive. Spans of one known form don't
    overlap; those of different forms may. A span of kind ``entropy`` overlaps no
    known form. Null and empty texts give an empty array.
    """
    whole = F.coalesce(text, F.lit(""))
    forms = (*FORMS, Form("entropy", CANDIDATE, 0, WINDOW))
    known = lambda s: s["rank"] < len(FORMS)

    def choose(spans: Column, reach: Column) -> Column:
        """Candidates don't overlap each other, so a known span that begins within one comes right after it."""
        before = lambda i: F.coalesce(F.get(reach, i - 1), F.lit(0))
        after = lambda i: F.coalesce(F.get(spans, i + 1)["start"], F.length(whole))
        apart = lambda s, i: (before(i) <= s["start"]) & (s["end"] <= after(i))
        return F.filter(spans, lambda s, i: known(s) | (apart(s, i) & _is_random(s["value"])))

    spans = F.sort_array(F.concat(*(_spans(whole, form, rank) for rank, form in enumerate(forms))))
    ends = lambda z: F.transform(z, lambda s: F.when(known(s), s["end"]).otherwise(0))
    chosen = let(spans, lambda z: let(running(ends(z), F.greatest), lambda reach: choose(z, reach)))
    return F.transform(chosen, lambda s: F.struct(*(s[c].alias(c) for c in ("start", "rank", "end", "kind"))))


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with ``mark`` in place of every span; overlapping spans share one mark. Null stays null.

    ``spans`` are in the order of their starts. The text is cut into blocks
    first, as finding a place in a long text means walking to it.
    """
    def part(blocks: Column, start: Column, end: Column) -> Column:
        first, last = F.floor(start / CUT).cast("int"), F.floor(end / CUT).cast("int")
        near = F.concat(F.get(blocks, first), F.coalesce(F.get(blocks, first + 1), F.lit("")))
        around = F.when(last <= first + 1, near).otherwise(F.array_join(F.slice(blocks, first + 1, last - first + 1), ""))
        return F.when(start < end, F.substring(around, start % CUT + 1, end - start)).otherwise("")

    def join(blocks: Column, reach: Column) -> Column:
        before = lambda i: F.coalesce(F.get(reach, i - 1), F.lit(0))
        marked = F.transform(spans, lambda s, i: F.when(s["start"] >= before(i), F.concat(part(blocks, before(i), s["start"]), F.lit(mark))).otherwise(""))
        return F.concat(F.array_join(marked, ""), part(blocks, F.element_at(reach, -1), F.length(text)))

    cut = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CUT}}}+"), F.lit(0))
    reach = running(F.transform(spans, lambda s: s["end"]), F.greatest)
    return F.when(F.size(spans) > 0, let(cut, lambda blocks: let(reach, lambda r: join(blocks, r)))).otherwise(text)


def scan_secrets(docs: DataFrame, text: str = "text", into: str = "secrets") -> DataFrame:
    """``docs`` with the array column ``into`` of the secrets in each whole text; a column of that name is replaced."""
    return docs.withColumn(into, find_secrets(F.col(text)))

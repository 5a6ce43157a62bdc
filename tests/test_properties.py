"""Property tests: the column functions agree with plain Python on generated input."""

from __future__ import annotations

import math
import re
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stratus.functions.numeric import ratio_half_up
from stratus.functions.parsing import parse_double, parse_int, parse_long
from stratus.functions.text import split_tags, split_tokens
from stratus.operators.tags import group_stats
from tests.conftest import rows_of

# The characters Python's argument-free str.split() breaks on.
SPACES = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0 " + "".join(map(chr, range(0x2000, 0x200B))) + "    　"
SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

text = st.text(alphabet=st.sampled_from(list(SPACES) + list("aB,(.)é日x​/")), max_size=40)


def test_the_separator_set_is_pythons():
    assert len(SPACES) == 29
    assert all(c.isspace() for c in SPACES)
    assert not any(chr(c).isspace() for c in range(0x110000) if chr(c) not in SPACES)


@SETTINGS
@given(st.lists(text, min_size=1, max_size=20))
def test_tokens_match_python_split(spark, lines):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, v string")
    got = dict(rows_of(df.select("i", split_tokens("v"))))
    assert {i: list(got[i]) for i in got} == {i: line.split() for i, line in enumerate(lines)}


@SETTINGS
@given(st.lists(st.one_of(st.none(), text), min_size=1, max_size=20))
def test_tags_match_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = dict(rows_of(df.select("i", split_tags("v"))))
    for i, v in enumerate(values):
        expected = None if v is None else [t.strip(" ") for t in v.split("/") if t.strip(" ")]
        assert (None if got[i] is None else list(got[i])) == expected


_EDGE = "".join(map(chr, range(0x21)))
_DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
_INTEGER = re.compile(r"([+-]?[0-9]+)(\.[0-9]*)?")


def python_parse(value):
    if value is None:
        return None, None, None
    core = value.strip(_EDGE)
    number = float(core) if _DECIMAL.fullmatch(core) else None
    if number is not None and not math.isfinite(number):
        number = None
    year = int(number) if number is not None and -(2**31) <= math.trunc(number) < 2**31 else None
    match = _INTEGER.fullmatch(core)
    whole = int(match.group(1)) if match and -(2**63) <= int(match.group(1)) < 2**63 else None
    return year, number, whole


numbers = st.one_of(
    st.none(),
    st.from_regex(r"\A[ \t]?[+-]?[0-9]{0,12}(\.[0-9]{0,3})?([eE][+-]?[0-9]{1,3})?[ \n]?\Z"),
    st.sampled_from(["NaN", "inf", "-Infinity", "1e400", "2004年", "12.3万", "0x1A", "1.5d", "", " ", "９"]),
)


@SETTINGS
@given(st.lists(numbers, min_size=1, max_size=30))
def test_parsing_matches_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r[0]: tuple(r[1:]) for r in df.select("i", parse_int("v"), parse_double("v"), parse_long("v")).collect()}
    for i, v in enumerate(values):
        assert got[i] == python_parse(v), v


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 10**12), st.integers(1, 10**12)), min_size=1, max_size=30))
def test_ratio_half_up_is_exact(spark, pairs):
    pairs = [(min(n, m), m) for n, m in pairs]
    df = spark.createDataFrame(pairs, "n bigint, m bigint")
    got = [r[0] for r in df.select(ratio_half_up(F.col("n"), F.col("m"), 4)).collect()]
    for (n, m), value in zip(pairs, got):
        expected = math.floor(Fraction(n, m) * 10000 + Fraction(1, 2)) / 10000
        assert value == expected


def test_group_stats_do_not_depend_on_partitioning(spark, source_dir):
    from stratus.plans import catalog as q

    exploded = q.exploded_genres(spark, source_dir)
    baseline = sorted(rows_of(group_stats(exploded.coalesce(1), "genre")))
    for parts in (3, 17):
        assert sorted(rows_of(group_stats(exploded.repartition(parts), "genre"))) == baseline

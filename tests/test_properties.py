"""Property tests on generated text: normalisers are idempotent and ignore
ASCII case, number parsing follows its written rule, and the row draw does
not depend on partitioning."""

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from songcast.functions import names
from songcast.functions.parsing import parse_double, parse_int
from songcast.operators import models

TOKENS = list("aAbBzZ019 \t,;.!_&$+-«»’éÉ光") + ["and", "feat", "vs", "AND"]
TEXT = st.lists(st.sampled_from(TOKENS), max_size=12).map("".join)


@settings(max_examples=25, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=30))
def test_normalisers_idempotent_and_case_blind(spark, values):
    df = spark.createDataFrame([(v, v.swapcase()) for v in values], "x string, y string")
    for fn in (names.basic, names.strict):
        once = df.select(fn("x").alias("a"), fn("y").alias("b"))
        rows = once.select("a", "b", fn("a").alias("aa")).collect()
        for r in rows:
            assert r["aa"] == r["a"]
    ascii_only = [v for v in values if v.isascii()]
    if ascii_only:
        d2 = spark.createDataFrame([(v, v.swapcase()) for v in ascii_only], "x string, y string")
        for fn in (names.basic, names.strict, names.connectors):
            for r in d2.select(fn("x").alias("a"), fn("y").alias("b")).collect():
                assert r["a"] == r["b"]


def _expected_double(text):
    if text is None:
        return None
    m = re.fullmatch(r"\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*", text)
    if not m:
        return None
    value = float(m.group(1))
    return value if math.isfinite(value) else None


def _expected_int(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    value = int(text)
    return value if -(2**31) <= value < 2**31 else None


NUMBERS = st.one_of(
    st.none(),
    st.text(alphabet=st.sampled_from(list("0123456789+-.eE ,xNa")), max_size=12),
    st.integers(min_value=-(2**33), max_value=2**33).map(str),
    st.floats(allow_nan=True, allow_infinity=True).map(repr),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(NUMBERS, min_size=1, max_size=40))
def test_number_parsing_follows_its_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    got = df.select(parse_double("x").alias("d"), parse_int("x").alias("i")).collect()
    for v, r in zip(values, got):
        exp = _expected_double(v)
        if exp is None:
            assert r["d"] is None, v
        else:
            assert r["d"] == exp, v
        assert r["i"] == _expected_int(v), v


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.text(max_size=6), st.integers(-5, 5)), min_size=1, max_size=50), st.integers(1, 9))
def test_row_draw_ignores_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "k string, v int")
    a = sorted((r["k"], r["v"], r["d"]) for r in df.select("k", "v", models.row_draw(["k", "v"], 42).alias("d")).collect())
    b = sorted(
        (r["k"], r["v"], r["d"])
        for r in df.repartition(parts).select("k", "v", models.row_draw(["k", "v"], 42).alias("d")).collect()
    )
    assert a == b

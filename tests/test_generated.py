"""Scalar rules checked on generated inputs against plain Python definitions."""

import json
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rankcast.functions import json as J
from rankcast.functions.columns import clamp_rank, season_from_text

SETTINGS = settings(max_examples=15, deadline=None)


def season_rule(text):
    if text is None:
        return None
    t = text.strip(" ")
    if t and all(c in "0123456789" for c in t):
        value = int(t)
        return value if value <= 2**31 - 1 else None
    return None


def clamp_rule(x):
    if x is None or math.isnan(x):
        return None
    return 1.0 if x <= 1 else 20.0 if x >= 20 else x


season_texts = st.one_of(
    st.none(),
    st.from_regex(r"\A ?[0-9]{1,4}(/[0-9]{2})? ?\Z"),
    st.text(alphabet=" 0123456789/x\t", max_size=6))


@SETTINGS
@given(st.lists(season_texts, min_size=1, max_size=30))
def test_season_text(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(season_from_text("s")).collect()]
    assert got == [season_rule(t) for t in texts]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.floats(allow_infinity=True, allow_nan=True)),
                min_size=1, max_size=30))
def test_clamp(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(clamp_rank("x")).collect()]
    assert got == [clamp_rule(v) for v in values]


json_values = st.one_of(st.none(), st.integers(-2**40, 2**40), st.floats(allow_nan=False, allow_infinity=False),
                        st.text(max_size=4), st.booleans(), st.lists(st.integers(), max_size=2))


@SETTINGS
@given(st.lists(json_values, min_size=1, max_size=30))
def test_only_json_integers_count(spark, values):
    docs = [json.dumps({"n": v}) for v in values]
    df = spark.createDataFrame([(d,) for d in docs], "s string")
    got = [r[0] for r in df.select(J.json_int(F.try_parse_json("s"), "$.n")).collect()]
    want = [v if isinstance(v, int) and not isinstance(v, bool) and -2**31 <= v < 2**31 else None
            for v in values]
    assert got == want

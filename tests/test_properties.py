"""Property checks of the text rules against plain Python definitions of the same rules."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starling.functions import text

# Letters, digits, punctuation, Latin accents and every kind of Unicode whitespace.
ALPHABET = st.sampled_from(list("aZ9 -.'\t\r\n\x0b\x0c\x1c\x85\xa0 　ÇçÃãéÉüßø😀中"))
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=60)


def spark_values(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[1] for r in df.select("i", fn(F.col("v"))).orderBy("i").collect()]


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(TEXTS)
def test_strip_and_token_match_python(spark, values):
    assert spark_values(spark, values, text.strip) == [v.strip() for v in values]
    assert spark_values(spark, values, text.normalize_token) == [v.strip().lower() for v in values]


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(TEXTS)
def test_state_and_zip_match_python(spark, values):
    want_state = [re.sub(r"[^A-Z\s]", "", v.strip().upper()) for v in values]
    assert spark_values(spark, values, text.normalize_state) == want_state
    want_zip = [re.sub(r"[^0-9]", "", v).zfill(5) for v in values]
    assert spark_values(spark, values, text.normalize_zip) == want_zip


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(TEXTS)
def test_city_is_ascii_single_spaced_and_title_cased(spark, values):
    for v, got in zip(values, spark_values(spark, values, text.normalize_city)):
        assert re.fullmatch(r"[A-Za-z ]*", got), (v, got)
        assert "  " not in got
        assert all(w[:1].isupper() and w[1:] == w[1:].lower() for w in got.split(" ") if w)

"""Event-time parsing against the plain-Python rule on random texts (made up
for the test): ISO-8601 date-times with and without fractions and offsets,
and near misses that must not parse."""

from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import brute
from tidemark.functions import parse_event_time

digits = st.integers(min_value=0, max_value=10**9 - 1)
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


@st.composite
def iso_texts(draw):
    year = draw(st.integers(min_value=2000, max_value=2030))
    month = draw(st.integers(min_value=1, max_value=12))
    day = draw(st.integers(min_value=1, max_value=28))
    h, m, s = draw(st.integers(0, 23)), draw(st.integers(0, 59)), draw(st.integers(0, 59))
    text = f"{year:04d}-{month:02d}-{day:02d}T{h:02d}:{m:02d}:{s:02d}"
    frac = draw(st.integers(min_value=0, max_value=9))
    if frac:
        text += "." + str(draw(digits)).zfill(9)[:frac]
    zone = draw(st.sampled_from(["", "Z", "+00:00", "+05:30", "-03:00", "+14:00"]))
    text += zone
    return draw(st.sampled_from([text, text.replace("T", " "), text[:10], text + " ", "x" + text, text[:-1]]))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(iso_texts(), min_size=5, max_size=30))
def test_event_time_parse_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(F.unix_micros(parse_event_time(F.col("s")))).collect()]
    for text, micros in zip(texts, got):
        expected = brute.parse_time(text)
        if expected is None:
            assert micros is None, text
        else:
            assert micros == (expected - EPOCH) // timedelta(microseconds=1), text

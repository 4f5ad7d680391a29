"""The creation-time rule equals an independent Python reading of it on
random, partly corrupted time texts."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hourglass.functions.times import parse_event_time

RULE = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})")
EPOCH = dt.datetime(1970, 1, 1)


def reference(text):
    m = RULE.fullmatch(text) if text is not None else None
    if not m:
        return None
    y, mo, d, h, mi, s = (int(g) for g in m.groups()[:6])
    micros = int((m.group(7)[1:] + "000000")[:6]) if m.group(7) else 0
    zone = m.group(8)
    offset = 0
    if zone != "Z":
        oh, om = int(zone[1:3]), int(zone[4:6])
        if om > 59 or oh > 18 or (oh == 18 and om > 0):
            return None
        offset = (1 if zone[0] == "+" else -1) * (oh * 60 + om)
    if s >= 60:
        return None
    try:
        local = dt.datetime(y, mo, d, h, mi, s, micros)
    except ValueError:
        return None
    utc = local - dt.timedelta(minutes=offset)
    return (utc - EPOCH) // dt.timedelta(microseconds=1)


two = st.integers(0, 99).map(lambda n: f"{n:02d}")
texts = st.builds(
    lambda y, mo, d, h, mi, s, frac, zone, sep, pad: f"{pad}{y:04d}-{mo}-{d}{sep}{h}:{mi}:{s}{frac}{zone}",
    st.integers(1000, 2999), two, two, two, two, two,
    st.one_of(st.just(""), st.integers(0, 9999999).map(lambda n: "." + str(n)), st.just(".")),
    st.one_of(st.just("Z"), st.just(""), st.builds(lambda sg, h, m: f"{sg}{h}:{m}", st.sampled_from("+-"), two, two)),
    st.sampled_from(["T", "T", "T", " ", "t"]),
    st.sampled_from(["", "", "", " "]),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(texts, st.text(max_size=30)), min_size=50, max_size=150))
def test_time_rule_matches_reference(spark, batch):
    df = spark.createDataFrame([(t,) for t in batch], "t string")
    got = [r.m for r in df.select(F.unix_micros(parse_event_time(F.col("t"))).alias("m")).collect()]
    assert got == [reference(t) for t in batch]

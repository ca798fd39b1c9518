"""Event-time parsing against a plain-Python reading of the same rule, on
generated timestamp texts (valid, impossible and malformed)."""

from __future__ import annotations

import re
from datetime import datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickflow.functions import eventtime

RULE = re.compile(r"^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?"
                  r"(Z|[+-]\d{2}:\d{2})?)?$")


def expected(text: str):
    m = RULE.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, off = m.groups()
    try:
        t = datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0),
                     int((frac or "").ljust(6, "0")))
    except ValueError:
        return None
    if off and off != "Z":
        sign = 1 if off[0] == "+" else -1
        hours, minutes = int(off[1:3]), int(off[4:6])
        if hours > 18 or minutes > 59:
            return "skip"
        t -= sign * timedelta(hours=hours, minutes=minutes)
    return t


two = st.integers(0, 39).map(lambda n: f"{n:02d}")
texts = st.builds(
    lambda y, mo, d, sep, h, mi, s, frac, off, junk: (
        f"{y:04d}-{mo}-{d}" + (f"{sep}{h}:{mi}:{s}{frac}{off}" if sep else "") + junk),
    st.integers(1, 9999), two, two, st.sampled_from(["", "T", " ", "t"]), two, two, two,
    st.sampled_from(["", ".1", ".123", ".123456", ".1234567", "."]),
    st.sampled_from(["", "Z", "+05:30", "-03:00", "+00:00", "+5:30"]),
    st.sampled_from(["", "", "", " ", "x"]))


@settings(max_examples=5, deadline=None)
@given(st.lists(texts, min_size=40, max_size=80))
def test_event_time_follows_the_rule(spark, batch):
    df = spark.createDataFrame([(t,) for t in batch], "t string")
    got = {r.t: r.et for r in df.select("t", eventtime.event_time(F.col("t")).alias("et")).collect()}
    for text in batch:
        want = expected(text)
        if want == "skip":
            continue
        assert got[text] == want, text

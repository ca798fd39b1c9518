"""Column helpers: event time, headers, frames, text, event-file lines."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from clickflow.functions import eventtime, frames, headers


def test_event_time_and_day_key(spark):
    cases = [
        ("2024-01-01T00:00:07.179575", datetime(2024, 1, 1, 0, 0, 7, 179575), "2024-01-01"),
        ("2022-05-25T23:41:33.648681-05:00", datetime(2022, 5, 26, 4, 41, 33, 648681), "2022-05-25"),
        ("2022-05-25", datetime(2022, 5, 25), "2022-05-25"),
        ("2026-03-02T10:00:00.123Z", datetime(2026, 3, 2, 10, 0, 0, 123000), "2026-03-02"),
        ("2026-03-02 10:00:00", datetime(2026, 3, 2, 10), "2026-03-02"),
        ("junk", None, "junk"), ("", None, ""), (" 2026-03-02", None, " 2026-03-0"),
        ("1772000000000", None, "1772000000"), ("2026-02-30T00:00:00", None, "2026-02-30"),
        ("2026-03-02T25:00:00", None, "2026-03-02"),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "t string")
    got = df.select(eventtime.event_time(F.col("t")).alias("et"),
                    eventtime.day_key(F.col("t")).alias("day")).collect()
    for (text_in, expected, day), row in zip(cases, got):
        assert row.et == expected, text_in
        assert row.day == day


def test_headers_build_and_lookup(spark):
    df = spark.createDataFrame([("c1", "e1"), ("c1", None), (None, ""), ("", "e2")], "c string, e string")
    built = df.select(headers.correlation_headers(F.col("c"), F.col("e")).alias("h")).collect()
    assert [[(x.key, bytes(x.value)) for x in r.h] for r in built] == [
        [("X-Correlation-ID", b"c1"), ("X-Error-Message", b"e1")],
        [("X-Correlation-ID", b"c1")], [], [("X-Error-Message", b"e2")]]
    hs = spark.createDataFrame(
        [([("X-Correlation-ID", b"c1"), ("other", b"x"), ("X-Correlation-ID", b"c2")],),
         ([("x-correlation-id", b"c3")],), (None,), ([("X-Correlation-ID", b"")],)],
        "h array<struct<key:string,value:binary>>")
    got = hs.select(headers.last_header(F.col("h"), "X-Correlation-ID").alias("c"),
                    headers.header_count(F.col("h")).alias("n"),
                    headers.headers_to_map(F.col("h")).alias("m")).collect()
    assert [(r.c, r.n) for r in got] == [("c2", 3), (None, 1), (None, 0), ("", 1)]
    assert got[0].m == {"X-Correlation-ID": "c2", "other": "x"}


def test_frames(spark):
    values = [None, b"", b"\x00\x00", b"\x00\x00\x00\x01\x02rest", b"\x01\x00\x00\x00\x03"]
    df = spark.createDataFrame([(v,) for v in values], "value binary")
    got = df.select(frames.magic_byte(F.col("value")).alias("m"),
                    frames.frame_schema_id(F.col("value")).alias("s"),
                    frames.frame_status(F.col("value"), [258]).alias("st")).collect()
    assert [(r.m, r.s, r.st) for r in got] == [
        (None, None, "null_value"), (None, None, "short"), (0, None, "short"),
        (0, 258, None), (1, 3, "bad_magic")]


def test_event_time_with_a_final_line_feed_is_not_a_time(spark):
    from clickflow.functions import eventtime
    texts = spark.createDataFrame([("2026-03-02\n",), ("2026-03-02T10:00:00Z\n",)], "t string")
    assert all(r[0] is None for r in texts.select(eventtime.event_time(F.col("t"))).collect())

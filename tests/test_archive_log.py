"""The archive's log of live files, and the streams that build on it."""

import glob
import json
from collections import Counter

import pyarrow as pa
import pytest

from clickflow import schemas as S
from clickflow.operators import ingest
from clickflow.plans import stream_queries, topic_queries
from clickflow.sources.catalog import Resolved
from clickflow.sources.tables import read_catalog, read_messages, read_topic
from clickflow.streaming import jobs, places


@pytest.fixture(scope="module")
def raw(spark, sf001):
    return Resolved(read_catalog(spark, sf001), S.RAW_SUBJECT)


@pytest.fixture(scope="module")
def messages(spark, sf001):
    """A part of the raw topic that repeats a stretch of offsets."""
    return read_topic(spark, sf001, "raw_messages").where("offset % 4 < 2").cache()


def contents(df):
    return Counter(map(str, df.collect()))


def test_places_are_merged_ranges(spark, scratch):
    def batch(*offsets):
        return spark.createDataFrame([(0, o) for o in offsets], "partition int, offset long")

    ledger = f"{scratch}/places"
    assert places.unseen(batch(1, 2, 2, 3), ledger, 0).count() == 3
    places.remember(batch(1, 2, 2, 3), ledger, 0)
    new = places.unseen(batch(3, 4, 9, 1 << 30), ledger, 1)
    assert sorted(r.offset for r in new.collect()) == [4, 9, 1 << 30]
    for _ in range(2):
        places.remember(batch(3, 4, 9, 1 << 30), ledger, 1)
    assert sorted(map(tuple, places.seen_before(spark, ledger, 2).collect())) == [
        (0, 0, 1, 4), (0, 0, 9, 9), (0, 1024, 1 << 30, 1 << 30)]


@pytest.mark.parametrize("held", ["timestamp < '2026-03-15'", "false"])
def test_tail_begins_behind_what_the_topic_holds(spark, messages, scratch, held):
    topic = f"{scratch}/topic"

    def follow():
        jobs.run_available(jobs.tail_from_latest(spark, topic, f"{scratch}/out", f"{scratch}/progress"))

    messages.where(held).write.parquet(topic)
    follow()
    for part in (0, 1):
        messages.where(f"not ({held}) and offset % 2 = {part}").write.mode("append").parquet(topic)
        follow()
    assert contents(read_messages(spark, f"{scratch}/out")) == contents(
        messages.where(f"not ({held})").dropDuplicates(["partition", "offset"]))


def test_dead_letters_need_not_be_text(spark):
    letters = spark.createDataFrame([(b"\xff\xfe{}",), (b'{"id":1}',)], "value binary")
    checked = topic_queries._payload_verdicts(letters)
    assert {r.error for r in checked.collect()} == {"not_object:$", "missing:type"}
    assert ingest.RAW_V1["name"]


def test_daily_count_folders(spark, sf001):
    rows = stream_queries.archive_unique_users_daily(spark, sf001).collect()
    assert len({r.TIMESTAMP for r in rows}) == len(rows) > 20
    for r in rows:
        dated = r.year is not None
        assert (r.hour == "00") == dated
        assert not dated or f"{r.year}-{r.month}-{r.day}" == r.TIMESTAMP


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()

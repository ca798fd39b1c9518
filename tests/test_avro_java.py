"""Cross-checks with the Avro Java library that ships with Spark: archive
files open with its container reader, and its binary decoder reads the
bodies the Spark expressions encode."""

from __future__ import annotations

import glob
import json
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow import schemas as S
from clickflow.functions import avro
from clickflow.sources.tables import read_catalog, read_topic

RAW = S.parse_schema(S.RAW_EVENT_SCHEMA_V1)


def _jvm(spark):
    return spark.sparkContext._jvm


def _java_decode(spark, schema_json: str, body: bytes):
    jvm = _jvm(spark)
    schema = jvm.org.apache.avro.Schema.Parser().parse(schema_json)
    reader = jvm.org.apache.avro.generic.GenericDatumReader(schema)
    decoder = jvm.org.apache.avro.io.DecoderFactory.get().binaryDecoder(body, None)
    record = reader.read(None, decoder)
    assert decoder.isEnd()
    return json.loads(jvm.org.apache.avro.generic.GenericData.get().toString(record))


texts = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12)
longs = st.integers(min_value=-(2 ** 63), max_value=2 ** 63 - 1)
events = st.fixed_dictionaries({
    "id": longs, "type": texts,
    "event": st.fixed_dictionaries({
        "user_agent": texts, "ip": texts, "customer_id": st.none() | longs, "timestamp": texts,
        "page": st.none() | texts, "query": st.none() | texts, "product": st.none() | longs,
        "referrer": st.none() | texts, "position": st.none() | longs})})


@settings(max_examples=12, deadline=None)
@given(st.lists(events, min_size=1, max_size=8))
def test_spark_encoding_matches_java_decoder(spark, records):
    schema = T.StructType([T.StructField("r", S.spark_type(RAW))])
    df = avro.with_avro_value(spark.createDataFrame([(r,) for r in records], schema),
                              F.col("r"), RAW, "b")
    for row in df.select("r", "b").collect():
        got = _java_decode(spark, S.RAW_EVENT_SCHEMA_V1, bytes(row.b))
        assert got == row.r.asDict(recursive=True)


def test_python_decoder_matches_java_on_topic(spark, sf001):
    rng = random.Random(2)
    rows = (read_topic(spark, sf001, "raw_messages").where(F.col("value").isNotNull())
            .select("value").collect())
    catalog = {r.schema_id: r.schema_json for r in read_catalog(spark, sf001).collect()}
    decoders = {k: avro.generated_decoder(S.parse_schema(v), S.parse_schema(v))
                for k, v in catalog.items()}
    checked = 0
    for row in rng.sample(rows, 200):
        value = bytes(row.value)
        sid = int.from_bytes(value[1:5], "big")
        if len(value) < 5 or value[0] != 0 or sid not in (1, 3):
            continue
        mine = decoders[sid](value[5:])
        try:
            theirs = _java_decode(spark, catalog[sid], value[5:])
        except Exception:
            theirs = None
        if mine is None:
            assert theirs is None
            continue
        assert theirs is not None
        assert mine["id"] == theirs["id"] and mine["event"]["timestamp"] == theirs["event"]["timestamp"]
        checked += 1
    assert checked > 50

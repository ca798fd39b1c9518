"""Message headers: an ordered list of (key text, value bytes) pairs in which
a key may repeat."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickflow import schemas as S


def build_headers(*pairs: tuple[str, Column]) -> Column:
    """Headers from (key, text) pairs in order, each value UTF-8 encoded.
    Pairs whose text is null or empty are left out."""
    entries = [F.struct(F.lit(key).alias("key"), F.encode(text, "UTF-8").alias("value"))
               for key, text in pairs]
    return F.filter(F.array(*entries),
                    lambda h: F.coalesce(F.octet_length(h["value"]) > 0, F.lit(False)))


def correlation_headers(correlation_id: Column, error: Column | None = None) -> Column:
    pairs = [(S.CORRELATION_HEADER, correlation_id)]
    if error is not None:
        pairs.append((S.ERROR_HEADER, error))
    return build_headers(*pairs)


def last_header_bytes(headers: Column, key: str) -> Column:
    """Value bytes of the last header whose key equals ``key`` exactly; null
    when there is none or the list is null."""
    matches = F.filter(headers, lambda h: h["key"] == F.lit(key))
    return F.when(F.size(matches) > 0, F.element_at(matches, -1)["value"])


def last_header(headers: Column, key: str) -> Column:
    """UTF-8 text of the last header with ``key`` (the current one when a key
    repeats)."""
    return last_header_bytes(headers, key).cast("string")


def header_count(headers: Column) -> Column:
    """Number of headers; 0 when the list is null."""
    return F.when(headers.isNull(), F.lit(0)).otherwise(F.size(headers)).cast("int")


def headers_to_map(headers: Column) -> Column:
    """Text-to-text map of the headers; for a repeated key the last wins, even
    with a null value.  Headers without a key are left out; a null list gives
    null."""
    named = F.filter(headers, lambda h: h["key"].isNotNull())
    keys = F.array_distinct(F.transform(named, lambda h: h["key"]))
    return F.map_from_arrays(keys, F.transform(
        keys, lambda key: F.element_at(F.filter(named, lambda h: h["key"] == key), -1)["value"]
        .cast("string")))

"""The wire frame of a message value: byte 0, a 4-byte big-endian schema id,
then the Avro body."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FRAME_BYTES = 5


def value_length(value: Column) -> Column:
    return F.octet_length(value)


def magic_byte(value: Column) -> Column:
    """First byte as 0-255; null for a null or empty value."""
    return F.when(F.octet_length(value) >= 1,
                  F.conv(F.hex(F.substring(value, 1, 1)), 16, 10).cast("int"))


def frame_schema_id(value: Column) -> Column:
    """Bytes 2-5 as an unsigned big-endian integer; null when the value is
    null or shorter than the frame."""
    return F.when(F.octet_length(value) >= FRAME_BYTES,
                  F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("long"))


def strip_frame(value: Column) -> Column:
    """The Avro body after the five frame bytes."""
    return F.substring(value, FRAME_BYTES + 1, 2 ** 31 - 1)


def frame_status(value: Column, known_ids: list[int]) -> Column:
    """First problem of a frame: null_value, short, bad_magic,
    unknown_schema; null when the frame is sound."""
    return (F.when(value.isNull(), F.lit("null_value"))
            .when(F.octet_length(value) < FRAME_BYTES, F.lit("short"))
            .when(magic_byte(value) != 0, F.lit("bad_magic"))
            .when(~frame_schema_id(value).isin(known_ids), F.lit("unknown_schema")))

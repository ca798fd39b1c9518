"""Avro binary encoding and decoding of records in DataFrame columns.

Encoding is a native Spark expression generated from the schema: longs become
zig-zag varints built from shifts and masks, strings a varint byte length and
their UTF-8 bytes, nullable unions a branch index and the value, records the
concatenation of their fields.  The record is assembled as hex text and turned
into bytes with one ``unhex``, so it stays inside whole-stage code generation.

Decoding walks variable-length bytes, which Spark's expressions cannot do
efficiently, so it runs in an Arrow-batched UDF: each batch of bodies is
decoded by a small interpreter compiled once per executor from the writer
schemas, and projected onto the reader schema by field name (fields the writer
lacks are null).  A body that is not exactly one record of its writer schema
(truncated, trailing bytes, bad varint, bad UTF-8) decodes to null.
"""

from __future__ import annotations

from typing import Any, Callable

import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow import schemas as S

# Ship this module's code with the UDFs, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(S)

# ---------------------------------------------------------------- encoding


def zigzag(n: Column) -> Column:
    """Zig-zag mapping of a signed 64-bit integer onto unsigned bits."""
    n = n.cast("long")
    return F.shiftleft(n, 1).bitwiseXOR(F.shiftright(n, 63))


def _groups_hex(z: Column, n: int, more: bool = False) -> Column:
    """Hex text of the first ``n`` bytes of a varint; with ``more`` others follow."""
    flags = sum(128 << 8 * k for k in range(0 if more else 1, n))
    bits = F.lit(flags - (1 << 64) if flags >> 63 else flags).cast("long")
    for k in range(n):
        group = F.shiftrightunsigned(z, 7 * k).bitwiseAND(F.lit(127))
        bits = bits.bitwiseOR(F.shiftleft(group, 8 * (n - 1 - k)))
    return F.lpad(F.hex(bits), 2 * n, "0")


def varint_hex(z: Column) -> Column:
    """Hex text of the varint of zig-zagged bits ``z`` (pass a column
    reference: the expression refers to ``z`` many times)."""
    rest = F.shiftrightunsigned(z, 56)
    long = F.concat(_groups_hex(z, 8, more=True),
                    F.when(rest < 128, _groups_hex(rest, 1)).otherwise(_groups_hex(rest, 2)))
    out = F.when(z < 0, long)
    for n in range(1, 9):
        out = out.when(z < 1 << 7 * n, _groups_hex(z, n))
    return out.otherwise(long)


def long_hex(n: Column) -> Column:
    """Hex of the Avro encoding of one long (for small literal use)."""
    return varint_hex(zigzag(n))


def _leaves(avro_type, path):
    """(path, primitive type) of every primitive reachable in a record."""
    inner, _, _ = S.unwrap(avro_type)
    if isinstance(inner, dict):
        out = []
        for field in inner["fields"]:
            out.extend(_leaves(field["type"], path + [field["name"]]))
        return out
    return [(path, inner)]


def _get(record: Column, path: list[str]) -> Column:
    col = record
    for name in path:
        col = col.getField(name)
    return col


def with_avro_value(df: DataFrame, record: Column, schema: dict, out: str,
                    schema_id: int | None = None) -> DataFrame:
    """Add column ``out``: the Avro body of struct ``record`` under ``schema``,
    prefixed with the wire frame of ``schema_id`` when one is given.

    Fields of the struct are matched by name; a required field that is null
    makes the whole value null, since Avro cannot encode it.  Works on
    streaming frames too (three narrow projections)."""
    leaves = _leaves(schema, [])
    tmp = {tuple(p): f"_av{i}" for i, (p, _) in enumerate(leaves)}
    step1 = []
    for path, kind in leaves:
        value = _get(record, path)
        if kind == "string":
            value = F.encode(value, "UTF-8")
        step1.append(value.alias(tmp[tuple(path)]))
    df = df.select("*", *step1)
    # One expression for the varints of all fields: with one for each, the code that
    # Spark generates is too long for the JVM to compile.
    numbers = {}
    for path, kind in leaves:
        value = F.col(tmp[tuple(path)])
        if kind in ("long", "int"):
            numbers[tuple(path)] = zigzag(value)
        elif kind in ("string", "bytes"):
            numbers[tuple(path)] = zigzag(F.octet_length(value))
    df = df.select("*", F.transform(F.array(*numbers.values()), varint_hex).alias("_avs"))
    varints = {path: F.get(F.col("_avs"), F.lit(i)) for i, path in enumerate(numbers)}

    def hex_of(avro_type, path):
        inner, nullable, null_index = S.unwrap(avro_type)
        if isinstance(inner, dict):
            body = F.concat(*[hex_of(f["type"], path + [f["name"]])
                              for f in inner["fields"]])
            present = _get(record, path) if path else None
        else:
            v = F.col(tmp[tuple(path)])
            present = v
            if inner in ("long", "int"):
                body = varints[tuple(path)]
            elif inner in ("string", "bytes"):
                body = F.concat(varints[tuple(path)], F.hex(v))
            elif inner == "boolean":
                body = F.when(v, F.lit("01")).otherwise(F.lit("00"))
            else:
                raise ValueError(f"cannot encode Avro type {inner!r}")
        if nullable:
            null_hex = "00" if null_index == 0 else "02"
            value_hex = "02" if null_index == 0 else "00"
            return F.when(present.isNull(), F.lit(null_hex)).otherwise(
                F.concat(F.lit(value_hex), body))
        return body

    prefix = [F.lit(frame_prefix_hex(schema_id))] if schema_id is not None else []
    value = F.unhex(F.concat(*prefix, hex_of(schema, [])))
    return df.withColumn(out, value).drop(*tmp.values(), "_avs")


def frame_prefix_hex(schema_id: int) -> str:
    """Hex of the five-byte wire prefix: magic byte 0 and a 4-byte big-endian
    schema id."""
    if not 0 <= schema_id < 2 ** 32:
        raise ValueError(f"schema id {schema_id} does not fit in four bytes")
    return f"00{schema_id:08X}"


# ---------------------------------------------------------------- decoding


class BadBody(Exception):
    pass


def _read_long(buf: bytes, pos: int) -> tuple[int, int]:
    n = 0
    shift = 0
    while True:
        if pos >= len(buf) or shift > 63:
            raise BadBody("bad varint")
        b = buf[pos]
        pos += 1
        n |= (b & 0x7F) << shift
        shift += 7
        if not b & 0x80:
            break
    if n >> 64:
        raise BadBody("varint overflow")
    return (n >> 1) ^ -(n & 1), pos


def _compile(writer: Any, reader: Any) -> Callable[[bytes, int], tuple[Any, int]]:
    inner, nullable, null_index = S.unwrap(writer)
    if nullable:
        reader_inner = S.unwrap(reader)[0] if reader is not None else None
        body = _compile(inner, reader_inner)
        value_index = 1 - null_index

        def read_union(buf, pos):
            index, pos = _read_long(buf, pos)
            if index == null_index:
                return None, pos
            if index != value_index:
                raise BadBody("bad union branch")
            return body(buf, pos)
        return read_union
    if isinstance(inner, dict):
        reader_inner = S.unwrap(reader)[0] if reader is not None else None
        reader_names = ([f["name"] for f in reader_inner["fields"]]
                        if isinstance(reader_inner, dict) else [])
        reader_types = ({f["name"]: f["type"] for f in reader_inner["fields"]}
                        if isinstance(reader_inner, dict) else {})
        steps = []
        for field in inner["fields"]:
            name = field["name"]
            keep = name in reader_types
            steps.append((name if keep else None,
                          _compile(field["type"], reader_types.get(name))))

        def read_record(buf, pos):
            out = dict.fromkeys(reader_names)
            for name, step in steps:
                value, pos = step(buf, pos)
                if name is not None:
                    out[name] = value
            return out, pos
        return read_record
    if inner in ("long", "int"):
        return _read_long
    if inner in ("string", "bytes"):
        text = inner == "string"

        def read_bytes(buf, pos):
            size, pos = _read_long(buf, pos)
            end = pos + size
            if size < 0 or end > len(buf):
                raise BadBody("bad length")
            raw = buf[pos:end]
            if text:
                try:
                    return raw.decode("utf-8"), end
                except UnicodeDecodeError as exc:
                    raise BadBody("bad UTF-8") from exc
            return raw, end
        return read_bytes
    if inner == "boolean":
        def read_bool(buf, pos):
            if pos >= len(buf) or buf[pos] > 1:
                raise BadBody("bad boolean")
            return buf[pos] == 1, pos + 1
        return read_bool
    raise ValueError(f"cannot decode Avro type {inner!r}")


class _Source:
    """Python source of a decoder specialised to one (writer, reader) pair:
    one flat function with the varint loops inlined, instead of a call per
    field.  Built from the schema only, never from data."""

    def __init__(self):
        self.lines: list[str] = []
        self.names = 0

    def var(self) -> str:
        self.names += 1
        return f"v{self.names}"

    def emit(self, depth: int, line: str) -> None:
        self.lines.append("    " * depth + line)

    def long(self, depth: int, target: str) -> None:
        e = self.emit
        e(depth, "b = buf[pos]; pos += 1; z = b & 127; s = 7")
        e(depth, "while b & 128:")
        e(depth + 1, "if s > 63: raise BadBody('bad varint')")
        e(depth + 1, "b = buf[pos]; pos += 1; z |= (b & 127) << s; s += 7")
        e(depth, "if z >> 64: raise BadBody('varint overflow')")
        e(depth, f"{target} = (z >> 1) ^ -(z & 1)")

    def value(self, depth: int, writer, reader, target: str) -> None:
        inner, nullable, null_index = S.unwrap(writer)
        if nullable:
            branch = self.var()
            self.long(depth, branch)
            self.emit(depth, f"if {branch} == {null_index}:")
            self.emit(depth + 1, f"{target} = None")
            self.emit(depth, f"elif {branch} == {1 - null_index}:")
            reader_inner = S.unwrap(reader)[0] if reader is not None else None
            self.value(depth + 1, inner, reader_inner, target)
            self.emit(depth, "else:")
            self.emit(depth + 1, "raise BadBody('bad union branch')")
            return
        if isinstance(inner, dict):
            reader_inner = S.unwrap(reader)[0] if reader is not None else None
            types = ({f["name"]: f["type"] for f in reader_inner["fields"]}
                     if isinstance(reader_inner, dict) else {})
            got = {}
            for field in inner["fields"]:
                slot = self.var()
                self.value(depth, field["type"], types.get(field["name"]), slot)
                got[field["name"]] = slot
            if isinstance(reader_inner, dict):
                items = ", ".join(f"{f['name']!r}: {got.get(f['name'], 'None')}"
                                  for f in reader_inner["fields"])
                self.emit(depth, f"{target} = {{{items}}}")
            else:
                self.emit(depth, f"{target} = None")
            return
        if inner in ("long", "int"):
            self.long(depth, target)
            return
        if inner in ("string", "bytes"):
            size = self.var()
            self.long(depth, size)
            self.emit(depth, f"end = pos + {size}")
            self.emit(depth, f"if {size} < 0 or end > n: raise BadBody('bad length')")
            if inner == "string":
                self.emit(depth, f"{target} = buf[pos:end].decode('utf-8'); pos = end")
            else:
                self.emit(depth, f"{target} = bytes(buf[pos:end]); pos = end")
            return
        if inner == "boolean":
            self.emit(depth, "b = buf[pos]; pos += 1")
            self.emit(depth, "if b > 1: raise BadBody('bad boolean')")
            self.emit(depth, f"{target} = b == 1")
            return
        raise ValueError(f"cannot decode Avro type {inner!r}")


def generated_decoder(writer: dict, reader: dict):
    """A function ``decode(buf) -> dict or None`` for one writer schema shown
    under ``reader``: None unless ``buf`` is exactly one record."""
    src = _Source()
    src.emit(0, "def decode(buf):")
    src.emit(1, "n = len(buf); pos = 0")
    src.emit(1, "try:")
    src.value(2, writer, reader, "out")
    src.emit(1, "except (BadBody, IndexError, UnicodeDecodeError):")
    src.emit(2, "return None")
    src.emit(1, "return out if pos == n else None")
    scope = {"BadBody": BadBody}
    exec("\n".join(src.lines), scope)
    return scope["decode"]


def generated_reader(writer: dict, reader: dict):
    """A function ``read(buf, pos) -> (record, end)`` for records of one writer
    schema that follow each other in ``buf``, shown under ``reader``."""
    src = _Source()
    src.emit(0, "def read(buf, pos):")
    src.emit(1, "n = len(buf)")
    src.value(1, writer, reader, "out")
    src.emit(1, "return out, pos")
    scope = {"BadBody": BadBody}
    exec("\n".join(src.lines), scope)
    return scope["read"]


def arrow_type(avro_type: Any) -> pa.DataType:
    inner, _, _ = S.unwrap(avro_type)
    if isinstance(inner, dict):
        return pa.struct([(f["name"], arrow_type(f["type"])) for f in inner["fields"]])
    return {"long": pa.int64(), "int": pa.int32(), "string": pa.string(),
            "bytes": pa.binary(), "boolean": pa.bool_()}[inner]


def record_decoder(writers: dict[int, dict], reader: dict):
    """Build ``decode(body, schema_id) -> struct`` for a set of writer schemas
    keyed by schema id, shown under ``reader``.  Unknown ids and bad bodies
    give null.  The schemas are small catalog entries captured in the UDF's
    closure; decoders are compiled once per Python worker."""
    writers = {int(k): S.parse_schema(v) for k, v in writers.items()}
    reader = S.parse_schema(reader)
    out_type = arrow_type(reader)
    compiled: dict[int, Callable] = {}

    def decode(bodies: pa.Array, ids: pa.Array) -> pa.Array:
        if not compiled:
            for key, schema in writers.items():
                compiled[key] = generated_decoder(schema, reader)
        out = []
        for body, sid in zip(bodies.to_pylist(), ids.to_pylist()):
            fn = compiled.get(sid) if body is not None else None
            out.append(fn(body) if fn is not None else None)
        return pa.array(out, type=out_type)

    # Marked non-deterministic only so that a filter on the decoded record is
    # never pushed below the decoding, which would decode every body twice.
    return F.arrow_udf(decode, S.spark_type(reader)).asNondeterministic()

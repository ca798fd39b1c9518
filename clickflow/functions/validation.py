"""Schema checks on parsed JSON, generated from an Avro record schema.

An element is valid exactly when the Avro serializer would accept it: every
required field is present with the right JSON type, every nullable field is
absent, null or of the right type, and unknown keys are ignored.  Types are
strict: a long is a JSON integer within 64 bits (``7.0``, ``"7"`` and ``true``
are not), a string is a JSON string.  Field names are case-sensitive.

The checks read the JSON type of each field from a variant with
``schema_of_variant`` (which reports ``BIGINT`` only for integers that fit in
64 bits), so they run as native Spark expressions.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow import schemas as S


def variant_path(path: list[str]) -> str:
    return "$" + "".join(f"['{p}']" for p in path)


def _tag(v: Column, path: list[str]) -> Column:
    return F.schema_of_variant(F.variant_get(v, variant_path(path), "variant"))


_JSON_TAG = {"long": "BIGINT", "int": "BIGINT", "string": "STRING",
             "boolean": "BOOLEAN", "bytes": "STRING"}


def _type_ok(v: Column, path: list[str], inner: Any, tag: Column) -> Column:
    if isinstance(inner, dict):
        return tag.startswith("OBJECT<")
    ok = tag == F.lit(_JSON_TAG[inner])
    if inner == "int":
        value = F.try_variant_get(v, variant_path(path), "bigint")
        ok = ok & value.between(-(2 ** 31), 2 ** 31 - 1)
    return ok


def _checks(v: Column, record: dict, prefix: list[str]) -> list[tuple[str, Column]]:
    """(path text, error column or null) for every field, depth first in
    schema order."""
    out = []
    for field in record["fields"]:
        path = prefix + [field["name"]]
        inner, nullable, _ = S.unwrap(field["type"])
        tag = _tag(v, path)
        name = ".".join(path)
        if nullable:
            bad = tag.isNotNull() & (tag != "VOID") & ~_type_ok(v, path, inner, tag)
            err = F.when(bad, F.lit(f"type:{name}"))
        else:
            missing = "default" not in field
            err = (F.when(tag.isNull() & F.lit(missing), F.lit(f"missing:{name}"))
                   .when(tag == "VOID", F.lit(f"null:{name}"))
                   .when(tag.isNotNull() & ~_type_ok(v, path, inner, tag),
                         F.lit(f"type:{name}")))
        out.append((name, err))
        if isinstance(inner, dict):
            out.extend(_checks(v, inner, path))
    return out


def first_error(v: Column, schema: dict) -> Column:
    """Error text ``<kind>:<field>`` for the first field, in schema order, that
    breaks the schema; ``not_object:$`` when the value is not a JSON object
    (JSON null and unparsed values included); null when the value is valid."""
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT<"), F.lit(False))
    errors = [F.when(~is_object, F.lit("not_object:$"))]
    errors += [err for _, err in _checks(v, schema, [])]
    return F.coalesce(*errors)


def _fields(record: dict, prefix: list[str]):
    """(path, field) of every field, depth first in schema order."""
    for field in record["fields"]:
        path = prefix + [field["name"]]
        yield path, field
        inner, _, _ = S.unwrap(field["type"])
        if isinstance(inner, dict):
            yield from _fields(inner, path)


def with_error(df: DataFrame, v: str, schema: dict, out: str = "error") -> DataFrame:
    """Add ``out``, the same verdict as ``first_error``, computed in two
    projections: first the JSON type of every field once, as columns, then
    the rule per field over those columns.  Keeping each expression small
    lets Spark compile and JIT the generated code; one expression holding
    every rule would be re-evaluated per branch and too large to compile."""
    fields = list(_fields(schema, []))
    value = F.col(v)
    tags = [F.schema_of_variant(value).alias("_vt_root")]
    for i, (path, _) in enumerate(fields):
        tags.append(F.schema_of_variant(F.variant_get(value, variant_path(path), "variant"))
                    .alias(f"_vt_{i}"))
    tagged = df.select("*", *tags)
    root = F.col("_vt_root")
    errors = [F.when(~F.coalesce(root.startswith("OBJECT<"), F.lit(False)),
                     F.lit("not_object:$"))]
    for i, (path, field) in enumerate(fields):
        inner, nullable, _ = S.unwrap(field["type"])
        tag = F.col(f"_vt_{i}")
        name = ".".join(path)
        ok = _type_ok(value, path, inner, tag)
        if nullable:
            errors.append(F.when(tag.isNotNull() & (tag != "VOID") & ~ok, F.lit(f"type:{name}")))
        else:
            missing = "default" not in field
            errors.append(F.when(tag.isNull() & F.lit(missing), F.lit(f"missing:{name}"))
                          .when(tag == "VOID", F.lit(f"null:{name}"))
                          .when(tag.isNotNull() & ~ok, F.lit(f"type:{name}")))
    return (tagged.withColumn(out, F.coalesce(*errors))
            .drop("_vt_root", *[f"_vt_{i}" for i in range(len(fields))]))


def error_field(error: Column) -> Column:
    """The field named by an error text: ``not_object``, a dotted field path,
    or null for a valid value."""
    return F.when(error.startswith("not_object:"), F.lit("not_object")).otherwise(
        F.substring_index(error, ":", -1))


def conform(v: Column, schema: dict, prefix: list[str] | None = None) -> Column:
    """Typed struct of a valid value under ``schema``: absent optional fields
    become null, unknown keys are dropped, text is kept exactly."""
    prefix = prefix or []
    cols = []
    for field in schema["fields"]:
        path = prefix + [field["name"]]
        inner, _, _ = S.unwrap(field["type"])
        if isinstance(inner, dict):
            cols.append(conform(v, inner, path).alias(field["name"]))
        else:
            target = S.spark_type(inner).simpleString()
            cols.append(F.try_variant_get(v, variant_path(path), target).alias(field["name"]))
    return F.struct(*cols)

"""Registering schema versions in the catalog.

A candidate version of a subject is accepted when readers of it can still
read data written with the subject's newest version (backward
compatibility): every field the candidate adds, at any record depth, needs a
default, and every field both have keeps its type.  A candidate equal (as
parsed JSON) to a registered version adds nothing.  Accepted versions get the
next version number and the next free schema id.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow import schemas as S
from clickflow.sources.catalog import newest_schema, schema_map


@dataclass
class Registration:
    catalog: DataFrame
    added: bool
    refused: list[str] = field(default_factory=list)


def incompatibilities(candidate: dict, newest: dict, path: str = "") -> list[str]:
    """Paths of fields that stop ``candidate`` from reading ``newest`` data."""
    problems = []
    old = {f["name"]: f for f in newest.get("fields", [])}
    for f in candidate.get("fields", []):
        where = f"{path}.{f['name']}" if path else f["name"]
        if f["name"] not in old:
            if "default" not in f:
                problems.append(f"{where}: added without a default")
            continue
        new_type, old_type = f["type"], old[f["name"]]["type"]
        new_inner, new_null, _ = S.unwrap(new_type)
        old_inner, old_null, _ = S.unwrap(old_type)
        if isinstance(new_inner, dict) and isinstance(old_inner, dict) and new_null == old_null:
            problems.extend(incompatibilities(new_inner, old_inner, where))
        elif new_type != old_type:
            problems.append(f"{where}: type changed")
    return problems


def register(catalog: DataFrame, subject: str, candidate_text: str) -> Registration:
    """Register ``candidate_text`` for ``subject``; returns the resulting
    catalog (schema_id, subject, version, schema_json) and any refusals."""
    columns = ["schema_id", "subject", "version", "schema_json"]
    candidate = json.loads(candidate_text)
    versions = schema_map(catalog, subject)
    if any(json.loads(text) == candidate for text in versions.values()):
        return Registration(catalog.select(*columns), False)
    _, newest = newest_schema(catalog, subject)
    refused = incompatibilities(candidate, newest)
    if refused:
        return Registration(catalog.select(*columns), False, refused)
    next_version = (catalog.where(F.col("subject") == subject)
                    .select((F.max("version") + 1).cast("int")).scalar())
    next_id = catalog.select((F.max("schema_id") + 1).cast("long")).scalar()
    row = catalog.limit(1).select(next_id.alias("schema_id"), F.lit(subject).alias("subject"),
                                  next_version.alias("version"),
                                  F.lit(candidate_text).alias("schema_json"))
    return Registration(catalog.select(*columns).unionByName(row), True)


def with_optional_field(catalog: DataFrame, subject: str, name: str) -> str:
    """The subject's newest schema text with a trailing optional string field
    ``name`` (default null) in its ``event`` record."""
    _, newest = newest_schema(catalog, subject)
    evolved = json.loads(json.dumps(newest))
    for f in evolved["fields"]:
        inner, _, _ = S.unwrap(f["type"])
        if f["name"] == "event" and isinstance(inner, dict):
            inner["fields"].append({"name": name, "type": ["null", "string"], "default": None})
    return json.dumps(evolved, indent=2)

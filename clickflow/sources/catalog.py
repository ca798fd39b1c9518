"""The schema catalog: versioned Avro schemas by subject, each with an id.

The catalog is resolved once, when a plan is built, the way a producer or
consumer fetches its schemas at start-up.  It holds one row per registered
schema version, so it does not grow with the messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow import schemas as S


def latest_per_subject(catalog: DataFrame) -> DataFrame:
    """One row per subject: its greatest version with that version's id and
    schema text."""
    newest = F.max_by(F.struct("version", "schema_id", "schema_json"), "version")
    return (catalog.groupBy("subject").agg(newest.alias("v"))
            .select("subject", "v.version", "v.schema_id", "v.schema_json"))


def schema_map(catalog: DataFrame, subject: str) -> dict[int, str]:
    """``{schema_id: schema_json}`` for every version of ``subject``."""
    rows = (catalog.where(F.col("subject") == subject)
            .select("schema_id", "schema_json").collect())
    if not rows:
        raise ValueError(f"subject {subject} is not in the schema catalog")
    return {int(r.schema_id): r.schema_json for r in rows}


def newest_schema(catalog: DataFrame, subject: str) -> tuple[int, dict]:
    """(schema id, parsed schema) of the subject's greatest version."""
    row = (catalog.where(F.col("subject") == subject)
           .orderBy(F.col("version").desc(), F.col("schema_id").desc())
           .select("schema_id", "schema_json").first())
    if row is None:
        raise ValueError(f"subject {subject} is not in the schema catalog")
    return int(row.schema_id), S.parse_schema(row.schema_json)


class Resolved:
    """The writer schemas of a subject and its newest version, resolved from
    the catalog."""

    def __init__(self, catalog: DataFrame, subject: str):
        self.subject = subject
        self.writers = schema_map(catalog, subject)
        self.newest_id, self.newest = newest_schema(catalog, subject)

    @property
    def ids(self) -> list[int]:
        return sorted(self.writers)

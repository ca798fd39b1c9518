"""Queries over the schema catalog."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from clickflow.operators import registry
from clickflow.sources.catalog import latest_per_subject
from clickflow.sources.tables import read_catalog
from clickflow import schemas as S

log = logging.getLogger(__name__)


def latest_schema_per_subject(spark: SparkSession, folder: str) -> DataFrame:
    """Each subject's newest registered schema and its id."""
    return latest_per_subject(read_catalog(spark, folder))


def schema_register(spark: SparkSession, folder: str, subject: str = S.RAW_SUBJECT,
                    candidate: str | None = None) -> DataFrame:
    """The catalog after registering ``candidate`` for ``subject``.

    By default the candidate is the subject's newest schema with one more
    trailing optional field (``event.referrer_campaign``, default null) - a
    backward-compatible change that is accepted."""
    catalog = read_catalog(spark, folder)
    if candidate is None:
        candidate = registry.with_optional_field(catalog, subject, "referrer_campaign")
    result = registry.register(catalog, subject, candidate)
    for problem in result.refused:
        log.warning("schema for %s refused: %s", subject, problem)
    return result.catalog


# Reference SQL (DuckDB, over views named after the tables) stating what
# latest_schema_per_subject returns.
LATEST_SCHEMA_PER_SUBJECT_SQL = """
SELECT subject, max(version) AS version, arg_max(schema_id, version) AS schema_id,
       arg_max(schema_json, version) AS schema_json
FROM schema_catalog GROUP BY subject
"""

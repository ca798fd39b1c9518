"""clickflow: a PySpark engine for clickstream data.

Browsers post JSON arrays of events; an ingest job checks each event against
an Avro schema and splits valid events (framed Avro on the raw topic) from
invalid ones (JSON dead letters); an enrichment job adds lineage metadata; a
running count tracks distinct customers per day; archives keep every topic in
hourly folders.  Every step is a DataFrame -> DataFrame function that works on
batch and streaming frames alike.

Sub-packages:

* ``sources``   - readers for topic dumps, the schema catalog, event files and
  request bodies.
* ``functions`` - column-level building blocks: strict JSON, Avro encoding and
  decoding, wire frames, headers, event-time parsing, text normalisation.
* ``operators`` - table-level jobs: validation, decoding, enrichment, unique
  users, reports, sessions, graphs, archives, the schema registry.
* ``streaming`` - the Structured Streaming forms of the long-running jobs.
* ``plans``     - one function per named query, each taking
  ``(spark, folder)`` and returning a DataFrame.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

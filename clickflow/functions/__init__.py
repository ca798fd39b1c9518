"""Column-level building blocks: strict JSON, schema checks, Avro encoding
and decoding, Avro container files, wire frames, headers, event time and
text normalisation."""

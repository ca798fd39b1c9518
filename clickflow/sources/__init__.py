"""Readers for the clickstream tables, the schema catalog and the hourly Avro
archive."""

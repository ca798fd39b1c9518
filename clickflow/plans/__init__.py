"""One function per named query, each taking ``(spark, folder)`` and
returning a DataFrame."""

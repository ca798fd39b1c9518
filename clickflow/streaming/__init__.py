"""Structured Streaming forms of the long-running jobs."""

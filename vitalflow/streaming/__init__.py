"""Structured Streaming versions of the ingest, summary and count jobs."""

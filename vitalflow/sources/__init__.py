"""Readers: Parquet tables, JSON Lines feeds and plain text lines."""

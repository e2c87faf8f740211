"""Plain text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files at ``path``, as column ``value``.

    No trimming, case change or Unicode normalisation; empty lines are kept.
    """
    return spark.read.text(path)


def scan_text_lines(text_lines: DataFrame) -> DataFrame:
    """``line_id`` and ``value`` of a ``text_lines`` table, every row kept."""
    return text_lines.select("line_id", "value")


# Reference SQL (DuckDB).
SCAN_TEXT_SQL = "SELECT line_id, value FROM text_lines"

"""Streaming sources: files of raw feed lines and of text lines arriving in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitalflow.sources.tables import FEED_LINES_SCHEMA, TEXT_LINES_SCHEMA

#: Data read in one micro-batch, so that neither many small files nor one large backlog make odd batches.
MAX_BYTES_PER_TRIGGER = 64 << 30


def table_path(tables_dir: str, name: str) -> str:
    """A pattern for a table that is one Parquet file or a folder of part files.

    A stream reads a folder's files, but takes a plain path to one file for a
    folder; a pattern works for both.
    """
    return f"{tables_dir}/{name}.parque[t]"


def _stream(spark: SparkSession, path: str, schema, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        return reader.option("maxFilesPerTrigger", max_files).parquet(path)
    return reader.option("maxBytesPerTrigger", MAX_BYTES_PER_TRIGGER).parquet(path)


def feed_lines_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of raw feed lines landing in ``path``, oldest first."""
    return _stream(spark, path, FEED_LINES_SCHEMA, max_files_per_trigger)


def text_lines_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of text lines landing in ``path``."""
    return _stream(spark, path, TEXT_LINES_SCHEMA, max_files_per_trigger)

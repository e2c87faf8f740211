"""Reading the Parquet tables a deployment keeps in one folder.

Every table is read with an explicit schema, so no job depends on schema
inference and column pruning reaches the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from vitalflow.feeds import FEEDS

TEMP_AVG_MONTH_SCHEMA = T.StructType(
    [
        T.StructField("month", T.TimestampType()),
        T.StructField("daytime", T.StringType()),
        T.StructField("avg_temp", T.DoubleType()),
        T.StructField("max_temp", T.DoubleType()),
        T.StructField("min_temp", T.DoubleType()),
    ]
)

FEED_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

TEXT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)


def table_schema(name: str) -> T.StructType | None:
    """The fixed schema of a known table, or None to read the file's own."""
    for spec in FEEDS.values():
        if name == spec.feed_table:
            return spec.schema
        if name == spec.table:
            return spec.summary_schema
    return {
        "temp_avg_month": TEMP_AVG_MONTH_SCHEMA,
        "feed_lines": FEED_LINES_SCHEMA,
        "text_lines": TEXT_LINES_SCHEMA,
    }.get(name)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with the table's fixed schema."""
    schema = table_schema(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_feed(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    return read_table(spark, tables_dir, FEEDS[feed].feed_table)


def read_feeds(spark: SparkSession, tables_dir: str, feeds=None) -> dict[str, DataFrame]:
    names = list(FEEDS) if feeds is None else list(feeds)
    return {n: read_feed(spark, tables_dir, n) for n in names}

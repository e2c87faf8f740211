"""Row-level operators on reading feeds: conform, validate and filter.

All of them are narrow transformations (no shuffle).  Filters on the raw
``bigint`` time column compare with literals so Catalyst pushes them into the
Parquet scan (``PushedFilters: [GreaterThan(upTime, ...)]``).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalflow import defaults
from vitalflow.feeds import FEEDS, FeedSpec
from vitalflow.functions import ids, periods

LONG_COLUMNS = ["feed", "id", "reading_time", "measure", "low_value"]


def to_long(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """One feed in the common long shape: feed, id, reading_time, measure, low_value."""
    low = F.col(spec.low_measure) if spec.low_measure else F.lit(None).cast("double")
    return df.select(
        F.lit(spec.name).alias("feed"),
        F.col("id").cast("string").alias("id"),
        F.col(spec.time_col).cast("bigint").alias("reading_time"),
        F.col(spec.main_measure).cast("double").alias("measure"),
        low.cast("double").alias("low_value"),
    )


def conform_all(feeds: dict[str, DataFrame]) -> DataFrame:
    """Union of any subset of the four feeds in the long shape; nothing filtered."""
    parts = [to_long(df, FEEDS[name]) for name, df in feeds.items()]
    return reduce(DataFrame.unionByName, parts)


def with_reject_reason(long_df: DataFrame) -> DataFrame:
    """Label each long-shape row with its first failing check (null when valid)."""
    reason = ids.reject_reason("id", "reading_time", ["measure", "low_value"])
    return long_df.withColumn("reject_reason", reason)


def validate_long(long_df: DataFrame) -> DataFrame:
    """Validate long-shape rows: normalise valid ids and add ``reject_reason``."""
    return with_reject_reason(long_df).withColumn("id", ids.normalized_id("id")).select(
        *LONG_COLUMNS, "reject_reason"
    )


def valid_readings(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Valid readings of one feed in its own shape, ids lower-cased."""
    ok = ids.is_valid("id", spec.time_col, list(spec.measures))
    return df.where(ok).withColumn("id", F.lower("id"))


def split_valid(df: DataFrame, spec: FeedSpec) -> tuple[DataFrame, DataFrame]:
    """(valid rows with lower-cased ids, rejected rows with ``reject_reason``)."""
    reason = ids.reject_reason("id", spec.time_col, list(spec.measures))
    labelled = df.withColumn("reject_reason", reason)
    valid = labelled.where(F.col("reject_reason").isNull()).drop("reject_reason")
    return valid.withColumn("id", F.lower("id")), labelled.where(F.col("reject_reason").isNotNull())


def since(df: DataFrame, spec: FeedSpec, cutoff_ms: int) -> DataFrame:
    """Rows with time strictly after ``cutoff_ms``; null times drop out."""
    return df.where(F.col(spec.time_col) > F.lit(cutoff_ms))


def between(df: DataFrame, spec: FeedSpec, start_ms: int, end_ms: int) -> DataFrame:
    """Rows with ``start_ms <= time < end_ms``."""
    t = F.col(spec.time_col)
    return df.where((t >= F.lit(start_ms)) & (t < F.lit(end_ms)))


def filter_since_midnight(df: DataFrame, spec: FeedSpec, run_date: dt.date | str, tz: str = "UTC") -> DataFrame:
    """Rows strictly after the run day's local midnight, otherwise unchanged.

    There is no upper bound: later days and future-dated readings stay.
    """
    return since(df, spec, periods.midnight_ms(run_date, tz))


def drop_short_ids(df: DataFrame) -> DataFrame:
    """Rows whose id is not null and has at least ten characters."""
    return df.where(~ids.is_short_id("id"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the default run day, used by the tests.

_UUID_SQL = "regexp_full_match(lower(id), '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')"

CONFORM_READINGS_SQL = """
SELECT 'temperature' AS feed, id, upTime AS reading_time, value AS measure, CAST(NULL AS DOUBLE) AS low_value FROM temperature_feed
UNION ALL SELECT 'heart_rate', id, time, current_heart_rate, NULL FROM heart_rate_feed
UNION ALL SELECT 'spo2', id, time, spo2_current, NULL FROM spo2_feed
UNION ALL SELECT 'blood_pressure', id, time, high_value, low_value FROM blood_pressure_feed
"""

VALIDATE_READINGS_SQL = f"""
SELECT feed, CASE WHEN {_UUID_SQL} THEN lower(id) ELSE id END AS id, reading_time, measure, low_value,
  CASE WHEN id IS NULL OR length(id) < 10 THEN 'short_id'
       WHEN NOT {_UUID_SQL} THEN 'bad_uuid'
       WHEN reading_time IS NULL THEN 'no_time'
       WHEN measure IS NULL AND low_value IS NULL THEN 'no_value' END AS reject_reason
FROM ({CONFORM_READINGS_SQL})
"""

FILTER_SINCE_MIDNIGHT_SQL = f"""
SELECT id, upTime, value FROM temperature_feed WHERE upTime > {periods.midnight_ms(defaults.RUN_DATE)}
"""

DROP_SHORT_IDS_SQL = "SELECT id, upTime, value FROM temperature_feed WHERE id IS NOT NULL AND length(id) >= 10"

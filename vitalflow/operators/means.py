"""Means as mergeable (sum, count) states, and the truncated integer mean.

A mean is kept as the pair ``(value_sum, value_count)``; states merge by
adding both parts, and the mean is ``value_sum / value_count`` at the end.
That is what ``avg`` does inside one aggregation, exposed as columns so
daily states can be stored and rolled up later (to months, or across
micro-batches) without re-reading raw readings.  The mean of merged states
equals the plain mean of all readings, never the mean of means.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalflow import defaults
from vitalflow.feeds import TEMPERATURE
from vitalflow.functions import periods
from vitalflow.operators import readings as R


def mean_state(value: str | Column) -> list[Column]:
    """Aggregates building a (value_sum, value_count) state over non-null values."""
    v = F.col(value) if isinstance(value, str) else value
    return [F.sum(v.cast("double")).alias("value_sum"), F.count(v).alias("value_count")]


def merge_states(states: DataFrame, keys: list[str | Column]) -> DataFrame:
    """Add up (value_sum, value_count) states per key."""
    return states.groupBy(*keys).agg(
        F.sum("value_sum").alias("value_sum"), F.sum("value_count").cast("bigint").alias("value_count")
    )


def finish_mean(states: DataFrame) -> DataFrame:
    """Append ``mean = value_sum / value_count`` (null for an empty state)."""
    return states.withColumn("mean", F.try_divide(F.col("value_sum"), F.col("value_count").cast("double")))


def daily_states(readings: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per (lower-cased id, local date) temperature states over valid readings."""
    valid = R.valid_readings(readings, TEMPERATURE).where(F.col("value").isNotNull())
    dated = valid.withColumn("date", periods.local_date("upTime", tz))
    return dated.groupBy("id", "date").agg(*mean_state("value"))


def monthly_mean(readings: DataFrame, tz: str = "UTC") -> DataFrame:
    """Monthly mean temperature per id, rolled up from daily states."""
    days = daily_states(readings, tz).withColumn("month_date", periods.local_month_start("date"))
    months = merge_states(days, ["id", "month_date"])
    return finish_mean(months).select(
        "id",
        periods.ms_to_timestamp(periods.local_midnight_ms("month_date", tz)).alias("month"),
        "value_sum",
        "value_count",
        "mean",
    )


def truncated(value: str | Column) -> Column:
    """A double truncated toward zero to a whole number; NaN gives null.

    Doubles from 2^53 on are whole already and stay as they are, infinities too.
    """
    v = F.col(value) if isinstance(value, str) else value
    return F.when(~F.isnan(v), F.when(F.abs(v) >= float(2**53), v).otherwise(v.try_cast("bigint").cast("double")))


def integer_mean_column(value: str | Column) -> Column:
    """Mean of values truncated to whole numbers, as a double (null if none)."""
    return F.avg(truncated(value))


def integer_mean(readings: DataFrame, run_date: dt.date | str, tz: str = "UTC") -> DataFrame:
    """Integer mean of the run day's temperature per valid lower-cased id."""
    c = periods.midnight_ms(run_date, tz)
    valid = R.valid_readings(R.since(readings, TEMPERATURE, c), TEMPERATURE)
    return valid.groupBy("id").agg(integer_mean_column("value").alias("int_mean"))


# Reference SQL (DuckDB) for the default parameters.
_UUID = "regexp_full_match(lower(id), '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')"
_C = periods.midnight_ms(defaults.RUN_DATE)

INTEGER_MEAN_SQL = f"""
SELECT lower(id) AS id, avg(CASE WHEN NOT isnan(value) THEN trunc(value) END) AS int_mean
FROM temperature_feed
WHERE {_UUID} AND upTime > {_C} AND value IS NOT NULL
GROUP BY lower(id)
"""

MERGEABLE_MEAN_SQL = f"""
WITH d AS (
  SELECT lower(id) AS id, CAST(floor(upTime / 86400000) AS BIGINT) AS dn, value
  FROM temperature_feed WHERE {_UUID} AND upTime IS NOT NULL AND value IS NOT NULL
), m AS (
  SELECT id, date_trunc('month', DATE '1970-01-01' + CAST(dn AS INTEGER)) AS md,
         sum(value) AS value_sum, count(value) AS value_count
  FROM d GROUP BY 1, 2
)
SELECT id, to_timestamp(epoch(md)) AS month, value_sum, value_count, value_sum / value_count AS mean
FROM m
"""

"""Streaming daily statistics of all four feeds from raw lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitalflow.feeds import BLOOD_PRESSURE
from vitalflow.functions import periods
from vitalflow.operators import lines as L
from vitalflow.plans import store
from vitalflow.streaming.jobs import BATCH, start_daily

KEY = ["feed", "id", store.PARTITION, "date"]
STATES_SCHEMA = (
    "feed string, id string, date date, readings bigint, total double, n_values bigint, max_value double, "
    f"min_value double, low_total double, n_low bigint, {store.PARTITION} bigint, {BATCH} bigint"
)


def dated_readings(lines: DataFrame, tz: str) -> DataFrame:
    """Valid lines of all feeds with their local date, day and arrival time in milliseconds."""
    valid = L.parse_feed_lines(lines, keep=["received_at"]).where(F.col("reject_reason").isNull())
    return valid.withColumn("date", periods.local_date("reading_time", tz)).select(
        "line_id",
        "feed",
        "id",
        "reading_time",
        "measure",
        "low_value",
        "date",
        periods.local_midnight_ms("date", tz).alias(store.PARTITION),
        periods.next_local_midnight_ms("date", tz).alias("day_end_ms"),
        F.unix_millis("received_at").alias("received_ms"),
    )


def _fold(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*KEY).agg(
        F.count("*").alias("readings"),
        F.sum("measure").alias("total"),
        F.count("measure").alias("n_values"),
        F.max("measure").alias("max_value"),
        F.min("measure").alias("min_value"),
        F.sum("low_value").alias("low_total"),
        F.count("low_value").alias("n_low"),
    )


def _merge(states: DataFrame) -> DataFrame:
    """Statistics for each feed, id and day.  Blood pressure has two independent means and no extremes."""
    sums = ["readings", "total", "n_values", "low_total", "n_low"]
    merged = states.groupBy(*KEY).agg(
        *(F.sum(c).alias(c) for c in sums), F.max("max_value").alias("max_value"), F.min("min_value").alias("min_value")
    )
    single = F.col("feed") != BLOOD_PRESSURE.name
    return merged.select(
        "feed",
        "id",
        periods.ms_to_timestamp(F.col(store.PARTITION)).alias("day"),
        periods.date_label("date").alias("daytime"),
        "readings",
        F.try_divide("total", "n_values").alias("avg_value"),
        F.when(single, F.col("max_value")).alias("max_value"),
        F.when(single, F.col("min_value")).alias("min_value"),
        F.try_divide("low_total", "n_low").alias("low_avg"),
        store.PARTITION,
    )


def start_daily_vitals(
    lines: DataFrame,
    out_path: str,
    checkpoint: str,
    tz: str = "UTC",
    lateness: str = "2 hours",
    landing_delay: str = "1 hour",
    available_now: bool = True,
) -> StreamingQuery:
    """Daily statistics per feed and id, each day emitted once it closes (see :func:`start_daily`)."""
    return start_daily(
        dated_readings(lines, tz), _fold, _merge, STATES_SCHEMA, out_path, checkpoint, tz, lateness, landing_delay, available_now
    )


def daily_vitals_result(spark: SparkSession, out_path: str) -> DataFrame:
    """Every day so far, open or closed."""
    return _merge(spark.read.schema(STATES_SCHEMA).parquet(f"{out_path}/states")).drop(store.PARTITION)

"""Alerts for readings outside their normal range, raised as their lines arrive."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitalflow.feeds import FEEDS
from vitalflow.operators import lines as L
from vitalflow.streaming.jobs import BATCH, start_batches, write_batch

#: Lowest and highest normal value of each measure.
NORMAL = {
    "value": (35.0, 38.0),
    "current_heart_rate": (50.0, 120.0),
    "spo2_current": (92.0, 100.0),
    "high_value": (90.0, 180.0),
    "low_value": (60.0, 110.0),
}
ALERT_COLUMNS = ["feed", "id", "reading_time", "measure", "low_value"]
ALERTS_SCHEMA = f"feed string, id string, reading_time bigint, measure double, low_value double, {BATCH} bigint"


def is_abnormal(normal: Mapping[str, tuple[float, float]] = NORMAL) -> Column:
    """Some measure of an ingested reading lies outside its range; NaN lies above every range."""

    def outside(feed: str, column: str, measure: str) -> Column:
        lowest, highest = normal[measure]
        value = F.col(column)
        return (F.col("feed") == feed) & ((value < lowest) | (value > highest))

    tests = [
        outside(name, column, measure)
        for name, spec in FEEDS.items()
        for column, measure in zip(("measure", "low_value"), spec.measures)
    ]
    return reduce(or_, [F.coalesce(t, F.lit(False)) for t in tests])


def abnormal_readings(lines: DataFrame, normal: Mapping[str, tuple[float, float]] = NORMAL) -> DataFrame:
    """Distinct valid readings among raw ``lines`` that lie outside their normal range."""
    valid = L.parse_feed_lines(lines).where(F.col("reject_reason").isNull())
    # Adding zero turns -0.0 into 0.0, which count as equal.
    zeroed = [F.col(c) if c not in ("measure", "low_value") else (F.col(c) + F.lit(0.0)).alias(c) for c in ALERT_COLUMNS]
    return valid.where(is_abnormal(normal)).select(*zeroed).dropDuplicates(ALERT_COLUMNS)


def start_vital_alerts(
    lines: DataFrame,
    out_path: str,
    checkpoint: str,
    normal: Mapping[str, tuple[float, float]] = NORMAL,
    available_now: bool = True,
) -> StreamingQuery:
    """Write an alert for each abnormal reading in the batch its line arrives in, and never again.

    The state store keeps every reading that has alerted, without a watermark,
    so a line that is resent months later still raises nothing.  A batch that
    is replayed after a stop rewrites its own alerts.  Only alerts take up
    state; keep it in RocksDB where they are many.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_path, batch_id)

    return start_batches(abnormal_readings(lines, normal), write, checkpoint, available_now)


def alerts(spark: SparkSession, out_path: str) -> DataFrame:
    """All alerts so far."""
    return spark.read.schema(ALERTS_SCHEMA).parquet(out_path).select(*ALERT_COLUMNS)

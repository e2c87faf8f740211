"""Stored daily means against each id's own recent days."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalflow.feeds import FEEDS
from vitalflow.functions import periods

#: Vital signs by name, with the feed whose summary table keeps their daily mean, and its column.
DAILY_MEANS = {
    "temperature": ("temperature", "avg_temp_day"),
    "heart_rate": ("heart_rate", "heart_rate_avg"),
    "spo2": ("spo2", "spo2_avg"),
    "blood_pressure_high": ("blood_pressure", "high_avg"),
    "blood_pressure_low": ("blood_pressure", "low_avg"),
}


def daily_vitals_trend(summaries: dict[str, DataFrame], days: int = 7, tz: str = "UTC") -> DataFrame:
    """Each stored daily mean beside the mean of the id's means on the 1 to ``days`` calendar days before.

    ``summaries`` holds the stored tables by feed.  The window counts local
    dates, so missing days shorten a baseline instead of reaching further
    back, and a change of the clock moves no day.
    """
    means = [
        summaries[feed].select(F.lit(sign).alias("vital_sign"), "id", "day", F.col(column).alias("value"))
        for sign, (feed, column) in DAILY_MEANS.items()
        if feed in summaries
    ]
    stored = reduce(DataFrame.unionByName, means).where(F.col("value").isNotNull())
    date = F.unix_date(periods.local_date(F.unix_millis("day"), tz))
    before = Window.partitionBy("vital_sign", "id").orderBy(date).rangeBetween(-days, -1)
    return stored.select(
        "vital_sign",
        "id",
        "day",
        "value",
        F.avg("value").over(before).alias("baseline"),
        F.count("value").over(before).alias("baseline_days"),
    )


_MEANS_SQL = " UNION ALL ".join(
    f"SELECT '{sign}' AS vital_sign, id, day, {column} AS value FROM {FEEDS[feed].table} WHERE {column} IS NOT NULL"
    for sign, (feed, column) in DAILY_MEANS.items()
)

DAILY_VITALS_TREND_SQL = f"""
WITH means AS ({_MEANS_SQL})
SELECT a.vital_sign, a.id, a.day, a.value, avg(b.value) AS baseline, count(b.value) AS baseline_days
FROM means a LEFT JOIN means b ON a.vital_sign = b.vital_sign AND a.id = b.id
  AND date_diff('day', b.day, a.day) BETWEEN 1 AND 7
GROUP BY ALL
"""

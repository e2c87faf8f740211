"""vitalflow: daily vital-sign summaries on Apache Spark.

Readings of four feeds (temperature, heart rate, SpO2, blood pressure) are
validated, summarised per id for a run day and merged into date-partitioned
summary tables.  Every step is a DataFrame transformation that runs on the
cluster; no data rows are collected to the driver.
"""

from vitalflow.feeds import BLOOD_PRESSURE, FEEDS, HEART_RATE, SPO2, TEMPERATURE, FeedSpec

__all__ = ["FEEDS", "FeedSpec", "TEMPERATURE", "HEART_RATE", "SPO2", "BLOOD_PRESSURE"]

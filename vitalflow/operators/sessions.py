"""Monitoring sessions: stretches of readings without a longer gap.

Time is cut into ranges as long as the allowed gap, so the readings of one id
in one range always belong together.  They are summed up before the shuffle,
and only these partial sessions are put in order and merged.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalflow.feeds import FEEDS
from vitalflow.functions import periods
from vitalflow.operators import readings as R
from vitalflow.operators.timeline import SIGN_READINGS_SQL, range_of

COUNTS = list(FEEDS)


def monitoring_sessions(feeds: dict[str, DataFrame], gap: int = periods.MS_PER_DAY) -> DataFrame:
    """Each id's sessions, with their readings from each feed.

    A session ends where more than ``gap`` milliseconds pass without a valid
    reading from any feed; exactly ``gap`` continues it.  Repeated rows count
    each time.
    """
    times = reduce(
        DataFrame.unionByName,
        [
            R.valid_readings(df, FEEDS[name]).select("id", F.col(FEEDS[name].time_col).alias("time"), F.lit(name).alias("feed"))
            for name, df in feeds.items()
        ],
    )
    partial = times.groupBy("id", range_of(F.col("time"), gap).alias("_range")).agg(
        F.min("time").alias("start"), F.max("time").alias("end"), *(F.count_if(F.col("feed") == f).alias(f) for f in COUNTS)
    )
    by_time = Window.partitionBy("id").orderBy("_range")
    # A difference that no bigint can hold is longer than any gap.
    goes_on = F.coalesce(F.try_subtract("start", F.lag("end").over(by_time)) <= F.lit(gap), F.lit(False))
    numbered = partial.withColumn("_new", F.when(goes_on, 0).otherwise(1)).withColumn("_session", F.sum("_new").over(by_time))
    return (
        numbered.groupBy("id", "_session")
        .agg(F.min("start").alias("session_start"), F.max("end").alias("session_end"), *(F.sum(f).alias(f) for f in COUNTS))
        .drop("_session")
    )


MONITORING_SESSIONS_SQL = f"""
WITH readings AS (
  SELECT *, CASE WHEN time - lag(time) OVER (PARTITION BY id ORDER BY time) <= {periods.MS_PER_DAY} THEN 0 ELSE 1 END AS starts
  FROM ({SIGN_READINGS_SQL})),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY id ORDER BY time, starts DESC ROWS UNBOUNDED PRECEDING) AS session FROM readings)
SELECT id, min(time) AS session_start, max(time) AS session_end, count(temperature) AS temperature,
  count(heart_rate) AS heart_rate, count(spo2) AS spo2, count(coalesce(high, low)) AS blood_pressure
FROM numbered GROUP BY id, session
"""

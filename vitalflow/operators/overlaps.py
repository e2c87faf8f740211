"""Stretches of time in which two conditions hold at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalflow.feeds import SPO2, TEMPERATURE
from vitalflow.functions import periods
from vitalflow.operators import readings as R
from vitalflow.operators.timeline import _UUID_SQL, latest_known, range_of

FEVER, LOW_OXYGEN, HOLD = 38.0, 95.0, periods.MS_PER_DAY


def join_touching(stretches: DataFrame, width: int = periods.MS_PER_DAY) -> DataFrame:
    """Stretches (id, start, end, high, low) of one id that touch become one.

    They must not overlap.  Those that start in one range of time are joined
    first, so only what is left of each range is put in order for the whole id.
    """

    def joined(rows: DataFrame, keys: list[str]) -> DataFrame:
        by_time = Window.partitionBy(*keys).orderBy("start")
        touches = F.equal_null(F.lag("end").over(by_time), F.col("start"))
        numbered = rows.withColumn("_new", (~touches).cast("int")).withColumn("_stretch", F.sum("_new").over(by_time))
        return numbered.groupBy(*keys, "_stretch").agg(
            F.min("start").alias("start"), F.max("end").alias("end"), F.max("high").alias("high"), F.min("low").alias("low")
        )

    parts = joined(stretches.withColumn("_range", range_of(F.col("start"), width)), ["id", "_range"])
    return joined(parts.drop("_stretch"), ["id"]).select("id", "start", "end", "high", "low")


def fever_with_low_oxygen(
    temperature: DataFrame,
    spo2: DataFrame,
    fever: float = FEVER,
    low_oxygen: float = LOW_OXYGEN,
    hold: int = HOLD,
    width: int = periods.MS_PER_DAY,
) -> DataFrame:
    """When an id's latest temperature was ``fever`` or more and its latest SpO2 below ``low_oxygen``.

    A reading counts until the next one of its feed, but for less than ``hold``
    milliseconds.  Of readings at one time the highest temperature and the
    lowest SpO2 count.  NaN ranks above every number.  Both feeds are put on one
    line of time, so each moment is looked at once and no intervals are paired.
    """
    hot = R.valid_readings(temperature, TEMPERATURE).select("id", F.col("upTime").alias("time"), F.col("value").alias("high"), F.lit(None).cast("double").alias("low"))
    thin = R.valid_readings(spo2, SPO2).select("id", "time", F.lit(None).cast("double").alias("high"), F.col("spo2_current").alias("low"))
    known = latest_known(hot.unionByName(thin), {"high": F.max, "low": F.min}, width=width)
    ends = [F.try_add(F.col(f"{s}_known.time"), F.lit(hold)) for s in ("high", "low")]
    both = known.where((F.col("high_known.value") >= fever) & (F.col("low_known.value") < low_oxygen)).select(
        "id",
        F.col("time").alias("start"),
        F.least("next_time", *ends, F.lit(2**63 - 1)).alias("end"),
        F.col("high_known.value").alias("high"),
        F.col("low_known.value").alias("low"),
    )
    return join_touching(both.where("end > start"), width).toDF(
        "id", "overlap_start", "overlap_end", "max_temperature", "min_spo2"
    )


def _held_sql(feed: str, time: str, value: str, pick: str, test: str) -> str:
    return f"""
  SELECT id, time AS a, least(coalesce(lead(time) OVER (PARTITION BY id ORDER BY time), time + {HOLD}), time + {HOLD}) AS b, v
  FROM (SELECT lower(id) AS id, {time} AS time, {pick}({value}) AS v FROM {feed}
        WHERE {_UUID_SQL} AND {time} IS NOT NULL AND {value} IS NOT NULL GROUP BY ALL) QUALIFY {test}"""


# Pairs overlapping intervals of both feeds, which is plain but compares all of an id's intervals.
FEVER_WITH_LOW_OXYGEN_SQL = f"""
WITH hot AS ({_held_sql("temperature_feed", "upTime", "value", "max", f"v >= {FEVER}")}),
thin AS ({_held_sql("spo2_feed", "time", "spo2_current", "min", f"v < {LOW_OXYGEN}")}),
pairs AS (SELECT hot.id, greatest(hot.a, thin.a) AS a, least(hot.b, thin.b) AS b, hot.v AS t, thin.v AS s
         FROM hot JOIN thin ON hot.id = thin.id AND hot.a < thin.b AND thin.a < hot.b),
marked AS (SELECT *, CASE WHEN lag(b) OVER (PARTITION BY id ORDER BY a) = a THEN 0 ELSE 1 END AS starts FROM pairs),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY id ORDER BY a) AS stretch FROM marked)
SELECT id, min(a) AS overlap_start, max(b) AS overlap_end, max(t) AS max_temperature, min(s) AS min_spo2
FROM numbered GROUP BY id, stretch
"""

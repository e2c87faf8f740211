"""Joining the feeds in time: what was known about an id at each moment.

Readings of one id are put in order of time, but never in one task: they are
cut into ranges of time.  Each range is scanned by itself, and the last values
of a range are handed on to the later ones.  Only one row for each id and range
takes part in handing on, so an id with a large share of all readings spreads
over as many tasks as it has ranges.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalflow.feeds import FEEDS
from vitalflow.functions import periods
from vitalflow.operators import readings as R

#: Vital signs by name, with the feed and measure they come from.
VITAL_SIGNS = {
    "temperature": ("temperature", "value"),
    "heart_rate": ("heart_rate", "current_heart_rate"),
    "spo2": ("spo2", "spo2_current"),
    "high": ("blood_pressure", "high_value"),
    "low": ("blood_pressure", "low_value"),
}
HOUR_MS = 3_600_000


def range_of(time: Column, width: int) -> Column:
    """The number of the range of ``width`` milliseconds that a time lies in; exact for any bigint."""
    whole = F.call_function("div", time, F.lit(width))
    return whole - F.when(time % F.lit(width) < 0, 1).otherwise(0)


def sign_readings(feeds: dict[str, DataFrame]) -> DataFrame:
    """Valid readings of all feeds: id, time and a column for each vital sign, null where the feed lacks it."""

    def signs(name: str, df: DataFrame) -> DataFrame:
        spec = FEEDS[name]
        own = {sign: F.col(measure) for sign, (feed, measure) in VITAL_SIGNS.items() if feed == name}
        values = [own.get(sign, F.lit(None)).cast("double").alias(sign) for sign in VITAL_SIGNS]
        return R.valid_readings(df, spec).select("id", F.col(spec.time_col).alias("time"), *values)

    return reduce(DataFrame.unionByName, [signs(name, df) for name, df in feeds.items()])


def latest_known(
    readings: DataFrame, signs: dict[str, Callable[[Column], Column]], before: bool = False, width: int = periods.MS_PER_DAY
) -> DataFrame:
    """One row for each id and time, with ``<sign>_known`` for each sign: time and value of its latest value.

    ``readings`` have an id, a time and a column for each sign.  ``signs`` names
    them, with ``F.max`` or ``F.min`` to choose from several values at one time.
    A value at the moment itself counts, unless ``before`` asks for earlier
    ones only.  It is null if there is none yet.  ``next_time`` is the id's next
    moment.  ``width`` is the length of a range in milliseconds.
    """
    # Both uses below start from this one shuffle.  Without the filter, the join would add one to a single side.
    rows = readings.withColumn("_range", range_of(F.col("time"), width)).where("id IS NOT NULL AND _range IS NOT NULL")
    rows = rows.repartition("id", "_range")
    # Spark merges pairs of time and value in sorted order, which the windows need anyway, and not in a table in memory.
    known = {s: F.when(F.col(s).isNotNull(), F.struct("time", F.col(s).alias("value"))) for s in signs}
    rows = rows.groupBy("id", "_range", "time").agg(*(choose(known[s]).alias(s) for s, choose in signs.items()))
    so_far = Window.partitionBy("id", "_range").orderBy("time").rowsBetween(Window.unboundedPreceding, -1 if before else 0)
    by_time = Window.partitionBy("id", "_range").orderBy("time")
    own = rows.select(
        "*",
        F.lead("time").over(by_time).alias("_next_own"),
        *(F.last(s, ignorenulls=True).over(so_far).alias(f"_{s}_own") for s in signs),
    )
    ends = rows.groupBy("id", "_range").agg(F.min("time").alias("_first"), *(F.max(s).alias(s) for s in signs))
    ranges = Window.partitionBy("id").orderBy("_range")
    earlier = ranges.rowsBetween(Window.unboundedPreceding, -1)
    handed = ends.select(
        "id",
        "_range",
        F.lead("_first").over(ranges).alias("_next_handed"),
        *(F.last(s, ignorenulls=True).over(earlier).alias(f"_{s}_handed") for s in signs),
    )
    return own.join(handed, ["id", "_range"]).select(
        "id",
        "time",
        *(F.col(f"{s}.value").alias(s) for s in signs),
        F.coalesce("_next_own", "_next_handed").alias("next_time"),
        *(F.coalesce(f"_{s}_own", f"_{s}_handed").alias(f"{s}_known") for s in signs),
    )


def vitals_timeline(feeds: dict[str, DataFrame], width: int = periods.MS_PER_DAY) -> DataFrame:
    """At each moment an id was measured, the latest known value of every vital sign and its time.

    Of several values of a sign at one time the largest counts; NaN ranks
    above every number.  Values never expire.
    """
    signs = dict.fromkeys(VITAL_SIGNS, F.max)
    known = latest_known(sign_readings(feeds), signs, width=width)
    values = (F.col(f"{s}_known")[part].alias(name) for s in signs for part, name in (("value", s), ("time", f"{s}_time")))
    return known.select("id", "time", *values)


def hourly_vitals(feeds: dict[str, DataFrame], max_gap: int = 6 * HOUR_MS, width: int = periods.MS_PER_DAY) -> DataFrame:
    """Every vital sign of an id at full hours, on straight lines between its readings.

    A line joins two neighbouring values that are at most ``max_gap``
    milliseconds apart; longer gaps stay empty.  Null, NaN and infinite values
    are ignored, and of several at one time the largest counts.
    """
    signs = dict.fromkeys(VITAL_SIGNS, F.max)
    finite = {s: F.when(~F.isnan(s) & (F.abs(s) < float("inf")), F.col(s)) for s in signs}
    before = latest_known(sign_readings(feeds).withColumns(finite), signs, before=True, width=width)
    # One row for each value, with the one before it.
    pairs = before.select(
        "id", "time", F.inline(F.array(*(F.struct(F.lit(s).alias("sign"), F.col(s).alias("value"), F.col(f"{s}_known").alias("last")) for s in signs)))
    ).where(F.col("value").isNotNull())
    hour = F.lit(HOUR_MS)
    near = F.coalesce(F.try_subtract("time", "last.time") <= F.lit(max_gap), F.lit(False))
    first = F.when(near, range_of(F.col("last.time"), HOUR_MS) + 1)
    last = range_of(F.col("time"), HOUR_MS)
    on_hour = F.when(F.col("time") % hour == 0, F.array(last))
    hours = F.when(first <= last, F.sequence(first, last)).otherwise(F.coalesce(on_hour, F.array().cast("array<bigint>")))
    grid = pairs.withColumn("hour", F.explode(hours)).withColumn("hour", F.col("hour") * hour)
    share = (F.col("hour") - F.col("last.time")) / (F.col("time") - F.col("last.time"))
    line = F.col("last.value") * (1 - share) + F.col("value") * share
    between = F.least(F.greatest(line, F.least("last.value", "value")), F.greatest("last.value", "value"))
    value = F.when(F.col("hour") == F.col("time"), F.col("value")).otherwise(between)
    return grid.groupBy("id", "hour").agg(*(F.max(F.when(F.col("sign") == s, value)).alias(s) for s in signs))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), used by the tests.

_UUID_SQL = "regexp_full_match(lower(id), '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')"

SIGN_READINGS_SQL = f"""
SELECT lower(id) AS id, time, temperature, heart_rate, spo2, high, low FROM (
  SELECT id, upTime AS time, value AS temperature, NULL::DOUBLE AS heart_rate, NULL::DOUBLE AS spo2, NULL::DOUBLE AS high, NULL::DOUBLE AS low FROM temperature_feed
  UNION ALL SELECT id, time, NULL, current_heart_rate, NULL, NULL, NULL FROM heart_rate_feed
  UNION ALL SELECT id, time, NULL, NULL, spo2_current, NULL, NULL FROM spo2_feed
  UNION ALL SELECT id, time, NULL, NULL, NULL, high_value, low_value FROM blood_pressure_feed)
WHERE {_UUID_SQL} AND time IS NOT NULL AND coalesce(temperature, heart_rate, spo2, high, low) IS NOT NULL
"""

VITALS_TIMELINE_SQL = f"""
WITH moments AS (
  SELECT id, time, {", ".join(f"max({s}) AS {s}" for s in VITAL_SIGNS)} FROM ({SIGN_READINGS_SQL}) GROUP BY ALL)
SELECT id, time, {", ".join(
    f"last_value({s} IGNORE NULLS) OVER so_far AS {s}, "
    f"last_value(CASE WHEN {s} IS NOT NULL THEN time END IGNORE NULLS) OVER so_far AS {s}_time"
    for s in VITAL_SIGNS)}
FROM moments WINDOW so_far AS (PARTITION BY id ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

_LONG_SIGNS_SQL = " UNION ALL ".join(f"SELECT id, time, '{s}' AS sign, {s} AS value FROM readings WHERE isfinite({s})" for s in VITAL_SIGNS)

HOURLY_VITALS_SQL = f"""
WITH readings AS ({SIGN_READINGS_SQL}),
"values" AS (SELECT id, sign, time, max(value) AS value FROM ({_LONG_SIGNS_SQL}) GROUP BY ALL),
hours AS (SELECT DISTINCT id, sign, unnest([(time // {HOUR_MS} + k) * {HOUR_MS} for k in range(0, 8)]) AS hour FROM "values"),
near AS (
  SELECT h.*, p.time AS t0, p.value AS v0, n.time AS t1, n.value AS v1 FROM hours h
  ASOF JOIN "values" p ON h.id = p.id AND h.sign = p.sign AND h.hour >= p.time
  ASOF JOIN "values" n ON h.id = n.id AND h.sign = n.sign AND h.hour <= n.time
  WHERE n.time - p.time <= {6 * HOUR_MS}),
lines AS (SELECT id, hour, sign, CASE WHEN t0 = t1 THEN v0 ELSE v0 + (v1 - v0) * (hour - t0) / (t1 - t0) END AS value FROM near)
SELECT id, hour, {", ".join(f"max(value) FILTER (sign = '{s}') AS {s}" for s in VITAL_SIGNS)} FROM lines GROUP BY ALL
"""

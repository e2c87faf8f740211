"""Per-id summaries of reading feeds.

Every summary is one ``groupBy`` on the lower-cased id with built-in
aggregates, so Spark plans ``HashAggregate (partial) -> Exchange ->
HashAggregate (final)``: map-side partial aggregation absorbs hot ids, and
each summary costs one scan and one shuffle of at most one row per id and
task.  Statistics skip nulls; NaN ranks above every number, so a NaN reading
makes ``max`` and ``avg`` NaN but not ``min``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalflow import defaults
from vitalflow.feeds import BLOOD_PRESSURE, FEEDS, HEART_RATE, SPO2, TEMPERATURE, FeedSpec
from vitalflow.functions import ids, periods
from vitalflow.operators import readings as R

_AGG = {"avg": F.avg, "max": F.max, "min": F.min}


def stat_columns(spec: FeedSpec) -> list[Column]:
    """The feed's summary aggregates, named as in its stored table."""
    return [_AGG[s.func](s.measure).alias(s.output) for s in spec.stats]


def _summarise(kept: DataFrame, spec: FeedSpec, start_ms: int, label: str) -> DataFrame:
    valid = R.valid_readings(kept, spec)
    return (
        valid.groupBy("id")
        .agg(*stat_columns(spec))
        .select(
            "id",
            periods.ms_to_timestamp(start_ms).alias("day"),
            F.lit(label).alias("daytime"),
            *spec.stat_columns,
        )
    )


def daily_summary(
    readings: DataFrame,
    spec: FeedSpec,
    run_date: dt.date | str,
    tz: str = "UTC",
    bounded: bool = False,
) -> DataFrame:
    """Summary per lower-cased id of the valid readings of one run day.

    By default the window is ``time > local midnight`` with no upper bound,
    so a reading at exactly midnight is left out and later or future-dated
    readings count.  ``bounded=True`` takes exactly one local calendar day,
    ``midnight <= time < next midnight``, for rerunning a past day.
    """
    start = periods.midnight_ms(run_date, tz)
    if bounded:
        kept = R.between(readings, spec, start, periods.next_midnight_ms(run_date, tz))
    else:
        kept = R.since(readings, spec, start)
    return _summarise(kept, spec, start, periods.day_label(run_date))


def lookback_summary(
    readings: DataFrame, spec: FeedSpec, run_date: dt.date | str, n: int = 2, tz: str = "UTC"
) -> DataFrame:
    """The daily summary keyed ``n`` days before ``run_date``; all later readings count."""
    return daily_summary(readings, spec, periods.as_date(run_date) - dt.timedelta(days=n), tz)


def with_local_date(df: DataFrame, time_col: str, tz: str = "UTC", name: str = "date") -> DataFrame:
    return df.withColumn(name, periods.local_date(time_col, tz))


def daily_history(readings: DataFrame, spec: FeedSpec, tz: str = "UTC") -> DataFrame:
    """Summary per (lower-cased id, local calendar date) over the whole feed.

    ``readings`` counts the valid rows, each of which has a non-null measure.
    """
    valid = with_local_date(R.valid_readings(readings, spec), spec.time_col, tz)
    grouped = valid.groupBy("id", "date").agg(F.count(F.lit(1)).alias("readings"), *stat_columns(spec))
    return grouped.select(
        "id",
        periods.ms_to_timestamp(periods.local_midnight_ms("date", tz)).alias("day"),
        periods.date_label("date").alias("daytime"),
        "readings",
        *spec.stat_columns,
    )


def month_to_date(readings: DataFrame, run_date: dt.date | str, tz: str = "UTC") -> DataFrame:
    """One global temperature row since the start of the run month.

    Every reading after the cut-off counts, whatever its id.  No row is
    returned when no non-null value is kept.
    """
    first = periods.month_start(run_date)
    m = periods.midnight_ms(first, tz)
    kept = R.since(readings, TEMPERATURE, m)
    agg = kept.agg(
        F.count("value").alias("_n"),
        F.avg("value").alias("avg_temp"),
        F.max("value").alias("max_temp"),
        F.min("value").alias("min_temp"),
    )
    return agg.where(F.col("_n") > 0).select(
        periods.ms_to_timestamp(m).alias("month"),
        F.lit(periods.month_label(first)).alias("daytime"),
        "avg_temp",
        "max_temp",
        "min_temp",
    )


def month_to_date_by_id(readings: DataFrame, run_date: dt.date | str, tz: str = "UTC") -> DataFrame:
    """Month-to-date temperature statistics per valid lower-cased id."""
    first = periods.month_start(run_date)
    m = periods.midnight_ms(first, tz)
    valid = R.valid_readings(R.since(readings, TEMPERATURE, m), TEMPERATURE)
    return valid.groupBy("id").agg(
        F.avg("value").alias("avg_temp"), F.max("value").alias("max_temp"), F.min("value").alias("min_temp")
    ).select(
        "id",
        periods.ms_to_timestamp(m).alias("month"),
        F.lit(periods.month_label(first)).alias("daytime"),
        "avg_temp",
        "max_temp",
        "min_temp",
    )


WIDE_MEASURES = [c for spec in FEEDS.values() for c in spec.stat_columns]


def daily_wide(feeds: dict[str, DataFrame], run_date: dt.date | str, tz: str = "UTC") -> DataFrame:
    """All four daily summaries side by side, one row per id.

    Instead of three full outer joins, the kept readings of every feed are
    unioned in the long shape and summarised by one ``groupBy(id)`` with
    per-feed conditional aggregates: one shuffle for all four feeds.
    """
    start = periods.midnight_ms(run_date, tz)
    parts = []
    for name, df in feeds.items():
        spec = FEEDS[name]
        parts.append(R.to_long(R.since(df, spec, start), spec))
    long_df = parts[0]
    for p in parts[1:]:
        long_df = long_df.unionByName(p)
    valid = long_df.where(ids.is_valid("id", "reading_time", ["measure", "low_value"])).withColumn(
        "id", F.lower("id")
    )
    aggs = []
    for spec in FEEDS.values():
        in_feed = F.col("feed") == spec.name
        for s in spec.stats:
            source = "low_value" if s.measure == spec.low_measure else "measure"
            aggs.append(_AGG[s.func](F.when(in_feed, F.col(source))).alias(s.output))
    return valid.groupBy("id").agg(*aggs).select(
        "id",
        periods.ms_to_timestamp(start).alias("day"),
        F.lit(periods.day_label(run_date)).alias("daytime"),
        *WIDE_MEASURES,
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the default run day, used by the tests.

_UUID_SQL = "regexp_full_match(lower(id), '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')"
_C = periods.midnight_ms(defaults.RUN_DATE)
_E = periods.next_midnight_ms(defaults.RUN_DATE)
_LABEL = periods.day_label(defaults.RUN_DATE)


def _valid_sql(spec: FeedSpec) -> str:
    any_value = " OR ".join(f"{m} IS NOT NULL" for m in spec.measures)
    return f"{_UUID_SQL} AND {spec.time_col} IS NOT NULL AND ({any_value})"


def _daily_sql(spec: FeedSpec, where: str, start: int, label: str) -> str:
    stats = ", ".join(f"{s.func}({s.measure}) AS {s.output}" for s in spec.stats)
    return (
        f"SELECT lower(id) AS id, to_timestamp({start} / 1000) AS day, '{label}' AS daytime, {stats} "
        f"FROM {spec.feed_table} WHERE {_valid_sql(spec)} AND {where} GROUP BY lower(id)"
    )


TEMPERATURE_DAILY_SQL = _daily_sql(TEMPERATURE, f"upTime > {_C}", _C, _LABEL)
HEART_RATE_DAILY_SQL = _daily_sql(HEART_RATE, f"time > {_C}", _C, _LABEL)
SPO2_DAILY_SQL = _daily_sql(SPO2, f"time > {_C}", _C, _LABEL)
BLOOD_PRESSURE_DAILY_SQL = _daily_sql(BLOOD_PRESSURE, f"time > {_C}", _C, _LABEL)
TEMPERATURE_DAILY_BOUNDED_SQL = _daily_sql(TEMPERATURE, f"upTime >= {_C} AND upTime < {_E}", _C, _LABEL)

_LB_DAY = defaults.RUN_DATE - dt.timedelta(days=defaults.LOOKBACK_DAYS)
_LB_C = periods.midnight_ms(_LB_DAY)
LOOKBACK_SUMMARY_SQL = _daily_sql(TEMPERATURE, f"upTime > {_LB_C}", _LB_C, periods.day_label(_LB_DAY))

_M = periods.midnight_ms(periods.month_start(defaults.RUN_DATE))
_M_LABEL = periods.month_label(defaults.RUN_DATE)
TEMPERATURE_MONTH_TO_DATE_SQL = f"""
SELECT to_timestamp({_M} / 1000) AS month, '{_M_LABEL}' AS daytime,
       avg(value) AS avg_temp, max(value) AS max_temp, min(value) AS min_temp
FROM temperature_feed WHERE upTime > {_M}
HAVING count(value) > 0
"""

TEMPERATURE_MONTH_TO_DATE_BY_ID_SQL = f"""
SELECT lower(id) AS id, to_timestamp({_M} / 1000) AS month, '{_M_LABEL}' AS daytime,
       avg(value) AS avg_temp, max(value) AS max_temp, min(value) AS min_temp
FROM temperature_feed WHERE {_valid_sql(TEMPERATURE)} AND upTime > {_M}
GROUP BY lower(id)
"""

def _history_sql(spec: FeedSpec) -> str:
    picks = ", ".join(spec.measures)
    stats = ", ".join(f"{s.func}({s.measure}) AS {s.output}" for s in spec.stats)
    return f"""
WITH v AS (
  SELECT lower(id) AS id, CAST(floor({spec.time_col} / 86400000) AS BIGINT) AS dn, {picks}
  FROM {spec.feed_table} WHERE {_valid_sql(spec)}
)
SELECT id, to_timestamp(dn * 86400) AS day,
       strftime(DATE '1970-01-01' + CAST(dn AS INTEGER), '%d%m%Y') AS daytime,
       count(*) AS readings, {stats}
FROM v GROUP BY id, dn
"""


TEMPERATURE_DAILY_HISTORY_SQL = _history_sql(TEMPERATURE)
HEART_RATE_DAILY_HISTORY_SQL = _history_sql(HEART_RATE)
SPO2_DAILY_HISTORY_SQL = _history_sql(SPO2)
BLOOD_PRESSURE_DAILY_HISTORY_SQL = _history_sql(BLOOD_PRESSURE)

DAILY_VITALS_WIDE_SQL = f"""
WITH t AS ({TEMPERATURE_DAILY_SQL}), h AS ({HEART_RATE_DAILY_SQL}),
     s AS ({SPO2_DAILY_SQL}), b AS ({BLOOD_PRESSURE_DAILY_SQL}),
     k AS (SELECT id FROM t UNION SELECT id FROM h UNION SELECT id FROM s UNION SELECT id FROM b)
SELECT k.id, to_timestamp({_C} / 1000) AS day, '{_LABEL}' AS daytime,
       t.avg_temp_day, t.max_temp, t.min_temp, h.heart_rate_avg, h.heart_rate_max, h.heart_rate_min,
       s.spo2_avg, s.spo2_max, s.spo2_min, b.high_avg, b.low_avg
FROM k LEFT JOIN t USING (id) LEFT JOIN h USING (id) LEFT JOIN s USING (id) LEFT JOIN b USING (id)
"""

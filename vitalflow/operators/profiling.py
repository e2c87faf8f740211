"""Data-quality and volume profiles of the reading feeds.

Each profile is a union of the feeds in the long shape followed by built-in
aggregates.  Distinct counts are written as two-level ``groupBy`` (distinct
rows first, then counts), which treats nulls as equal and shuffles partial
results only.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalflow import defaults
from vitalflow.feeds import FEEDS
from vitalflow.functions import ids, periods
from vitalflow.operators import readings as R

ROW_COLUMNS = ["id", "reading_time", "measure", "low_value"]


def _valid_long(feeds: dict[str, DataFrame]) -> DataFrame:
    long_df = R.conform_all(feeds)
    ok = ids.is_valid("id", "reading_time", ["measure", "low_value"])
    return long_df.where(ok).withColumn("id", F.lower("id"))


def readings_per_day(feeds: dict[str, DataFrame], tz: str = "UTC") -> DataFrame:
    """Valid readings, distinct ids and repeated rows per feed and local date."""
    dated = _valid_long(feeds).withColumn("date", periods.local_date("reading_time", tz))
    rows = dated.groupBy("feed", "date", *ROW_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_id = rows.groupBy("feed", "date", "id").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("distinct_rows"))
    return per_id.groupBy("feed", "date").agg(
        F.sum("n").cast("bigint").alias("readings"),
        F.count(F.lit(1)).alias("ids"),
        (F.sum("n") - F.sum("distinct_rows")).cast("bigint").alias("repeats"),
    )


def approx_distinct_ids_per_day(feeds: dict[str, DataFrame], tz: str = "UTC", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct valid ids per feed and local date."""
    dated = _valid_long(feeds).withColumn("date", periods.local_date("reading_time", tz))
    return dated.groupBy("feed", "date").agg(F.approx_count_distinct("id", rsd).alias("ids"))


def duplicate_readings(feeds: dict[str, DataFrame]) -> DataFrame:
    """Exact repeats per feed over raw rows (ids compare exactly, nulls equal)."""
    parts = []
    for name, df in feeds.items():
        spec = FEEDS[name]
        groups = df.groupBy(*spec.columns).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            groups.agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
                F.count(F.lit(1)).alias("distinct_rows"),
                F.count(F.when(F.col("n") > 1, 1)).alias("keys_repeated"),
            ).select(
                F.lit(name).alias("feed"),
                "rows",
                "distinct_rows",
                (F.col("rows") - F.col("distinct_rows")).alias("repeated"),
                "keys_repeated",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def id_spelling_variants(feeds: dict[str, DataFrame]) -> DataFrame:
    """Valid ids written in more than one spelling (letter case) across feeds."""
    long_df = R.conform_all(feeds).where(ids.is_uuid("id"))
    spellings = long_df.groupBy("id").agg(F.count(F.lit(1)).alias("n")).withColumn("lid", F.lower("id"))
    return (
        spellings.groupBy("lid")
        .agg(F.count(F.lit(1)).alias("spellings"), F.sum("n").cast("bigint").alias("readings"))
        .where(F.col("spellings") >= 2)
        .select(F.col("lid").alias("id"), "spellings", "readings")
    )


def window_edge_readings(feeds: dict[str, DataFrame], run_date: dt.date | str, tz: str = "UTC") -> DataFrame:
    """Valid readings at the run day's cut-off, inside the day, and after it ended."""
    c = periods.midnight_ms(run_date, tz)
    e = periods.next_midnight_ms(run_date, tz)
    parts = []
    for name, df in feeds.items():
        spec = FEEDS[name]
        t = F.col(spec.time_col)
        valid = df.where(ids.is_valid("id", spec.time_col, list(spec.measures)) & (t >= F.lit(c)))
        parts.append(
            valid.agg(
                F.count(F.when(t == F.lit(c), 1)).alias("at_cutoff"),
                F.count(F.when((t > F.lit(c)) & (t < F.lit(e)), 1)).alias("in_day"),
                F.count(F.when(t >= F.lit(e), 1)).alias("after_day"),
            ).select(F.lit(name).alias("feed"), "at_cutoff", "in_day", "after_day")
        )
    return reduce(DataFrame.unionByName, parts)


def reject_reason_counts(feeds: dict[str, DataFrame]) -> DataFrame:
    """Invalid rows per feed and first failing reason."""
    labelled = R.with_reject_reason(R.conform_all(feeds))
    return (
        labelled.where(F.col("reject_reason").isNotNull())
        .groupBy("feed", "reject_reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def ingest_reject_counts(ingested: DataFrame) -> DataFrame:
    """Rejected raw lines per feed and reason."""
    return (
        ingested.where(F.col("reject_reason").isNotNull())
        .groupBy("feed", "reject_reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def late_arrivals(ingested: DataFrame, tz: str = "UTC") -> DataFrame:
    """Valid raw lines per feed and reading date that arrived after the date ended.

    ``ingested`` is the output of ``parse_feed_lines`` keeping ``received_at``.
    """
    valid = ingested.where(F.col("reject_reason").isNull())
    dated = valid.withColumn("date", periods.local_date("reading_time", tz)).withColumn(
        "received_ms", F.unix_millis("received_at")
    )
    return dated.groupBy("feed", "date").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("received_ms") >= periods.next_local_midnight_ms("date", tz), 1)).alias("late"),
        F.max(F.try_subtract(F.col("received_ms"), F.col("reading_time"))).alias("max_delay_ms"),
    )


def temperature_quantiles(readings: DataFrame, run_date: dt.date | str, tz: str = "UTC", accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of each id's run-day temperature."""
    from vitalflow.feeds import TEMPERATURE

    c = periods.midnight_ms(run_date, tz)
    valid = R.valid_readings(R.since(readings, TEMPERATURE, c), TEMPERATURE).where(F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.5, 0.95], accuracy)
    return valid.groupBy("id").agg(q.alias("q")).select("id", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def heart_rate_percentiles(readings: DataFrame, tz: str = "UTC", accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th heart-rate percentiles per local date."""
    from vitalflow.feeds import HEART_RATE

    valid = R.valid_readings(readings, HEART_RATE).where(F.col("current_heart_rate").isNotNull())
    dated = valid.withColumn("date", periods.local_date("time", tz))
    q = F.percentile_approx("current_heart_rate", [0.05, 0.5, 0.95], accuracy)
    return dated.groupBy("date").agg(q.alias("q")).select(
        "date", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95")
    )


# Reference SQL (DuckDB) for the default parameters.
_UUID = "regexp_full_match(lower(id), '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')"
_C = periods.midnight_ms(defaults.RUN_DATE)
_E = periods.next_midnight_ms(defaults.RUN_DATE)

_LONG_SQL = """
SELECT 'temperature' AS feed, id, upTime AS reading_time, value AS measure, CAST(NULL AS DOUBLE) AS low_value FROM temperature_feed
UNION ALL SELECT 'heart_rate', id, time, current_heart_rate, NULL FROM heart_rate_feed
UNION ALL SELECT 'spo2', id, time, spo2_current, NULL FROM spo2_feed
UNION ALL SELECT 'blood_pressure', id, time, high_value, low_value FROM blood_pressure_feed
"""

_VALID_LONG_SQL = f"""
SELECT feed, lower(id) AS id, reading_time, measure, low_value FROM ({_LONG_SQL})
WHERE {_UUID} AND reading_time IS NOT NULL AND (measure IS NOT NULL OR low_value IS NOT NULL)
"""

READINGS_PER_DAY_SQL = f"""
WITH v AS (SELECT *, DATE '1970-01-01' + CAST(floor(reading_time / 86400000) AS INTEGER) AS date FROM ({_VALID_LONG_SQL})),
     r AS (SELECT feed, date, id, reading_time, measure, low_value, count(*) AS n FROM v GROUP BY ALL)
SELECT feed, date, sum(n)::BIGINT AS readings, count(DISTINCT id) AS ids, (sum(n) - count(*))::BIGINT AS repeats
FROM r GROUP BY feed, date
"""

REJECT_REASON_COUNTS_SQL = f"""
WITH l AS (
  SELECT feed, CASE
    WHEN id IS NULL OR length(id) < 10 THEN 'short_id'
    WHEN NOT {_UUID} THEN 'bad_uuid'
    WHEN reading_time IS NULL THEN 'no_time'
    WHEN measure IS NULL AND low_value IS NULL THEN 'no_value' END AS reject_reason
  FROM ({_LONG_SQL}))
SELECT feed, reject_reason, count(*) AS rows FROM l WHERE reject_reason IS NOT NULL GROUP BY ALL
"""

ID_SPELLING_VARIANTS_SQL = f"""
SELECT lower(id) AS id, count(DISTINCT id) AS spellings, count(*) AS readings
FROM ({_LONG_SQL}) WHERE {_UUID}
GROUP BY lower(id) HAVING count(DISTINCT id) >= 2
"""

WINDOW_EDGE_READINGS_SQL = f"""
WITH f AS (SELECT * FROM (VALUES ('temperature'), ('heart_rate'), ('spo2'), ('blood_pressure')) t(feed)),
     v AS ({_VALID_LONG_SQL})
SELECT f.feed,
       count(*) FILTER (WHERE reading_time = {_C}) AS at_cutoff,
       count(*) FILTER (WHERE reading_time > {_C} AND reading_time < {_E}) AS in_day,
       count(*) FILTER (WHERE reading_time >= {_E}) AS after_day
FROM f LEFT JOIN v USING (feed) GROUP BY f.feed
"""

DUPLICATE_READINGS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS feed, sum(n)::BIGINT AS rows, count(*) AS distinct_rows,
       (sum(n) - count(*))::BIGINT AS repeated, count(*) FILTER (WHERE n > 1) AS keys_repeated
FROM (SELECT {', '.join(spec.columns)}, count(*) AS n FROM {spec.feed_table} GROUP BY ALL)"""
    for name, spec in FEEDS.items()
)


def summary_coverage(feeds: dict[str, DataFrame], stored: dict[str, DataFrame], tz: str = "UTC") -> DataFrame:
    """Per feed and day: ids with valid readings against ids in the stored table.

    A reading belongs to the local day of its time.  ``missing`` counts ids
    with readings but no stored row for that day (a run still to do);
    ``extra`` counts stored rows without any reading that day.  All feeds go
    through one distinct per side and one full outer join on (feed, id, day):
    the keys are de-duplicated before the join, so no id is hot in it, and
    the join reuses the partitioning of the two distincts.
    """
    seen_parts, kept_parts = [], []
    for name, df in feeds.items():
        spec = FEEDS[name]
        day = periods.local_midnight_ms(periods.local_date(spec.time_col, tz), tz)
        seen_parts.append(R.valid_readings(df, spec).select(F.lit(name).alias("feed"), "id", day.alias("day_ms")))
        kept_parts.append(stored[name].select(F.lit(name).alias("feed"), "id", F.unix_millis("day").alias("day_ms")))
    key = ["feed", "id", "day_ms"]
    seen = reduce(DataFrame.unionByName, seen_parts).distinct().withColumn("has_readings", F.lit(True))
    kept = reduce(DataFrame.unionByName, kept_parts).distinct().withColumn("has_row", F.lit(True))
    both = seen.join(kept, key, "full_outer")
    return both.groupBy("feed", "day_ms").agg(
        F.count("has_readings").alias("ids_with_readings"),
        F.count("has_row").alias("ids_stored"),
        F.count(F.when(F.col("has_row").isNull(), 1)).alias("missing"),
        F.count(F.when(F.col("has_readings").isNull(), 1)).alias("extra"),
    ).select(
        "feed",
        periods.ms_to_timestamp(F.col("day_ms")).alias("day"),
        "ids_with_readings",
        "ids_stored",
        "missing",
        "extra",
    )


def feed_freshness(ingested: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per feed: how current the landed lines are and how late they arrive.

    ``ingested`` is ``parse_feed_lines`` keeping ``received_at``.  Columns:
    lines, valid lines, latest reading time and latest arrival among valid
    lines, and the approximate median and 95th percentile of the arrival
    delay (``received_at`` minus reading time, in ms).
    """
    delay = F.try_subtract(F.unix_millis("received_at"), F.col("reading_time")).cast("double")
    valid = F.col("reject_reason").isNull()
    q = F.percentile_approx(F.when(valid, delay), [0.5, 0.95], accuracy)
    return ingested.groupBy("feed").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(valid, 1)).alias("valid_lines"),
        F.max(F.when(valid, F.col("reading_time"))).alias("latest_reading_ms"),
        F.max(F.when(valid, F.col("received_at"))).alias("latest_received_at"),
        q.alias("q"),
    ).select(
        "feed",
        "lines",
        "valid_lines",
        "latest_reading_ms",
        "latest_received_at",
        F.col("q")[0].cast("bigint").alias("median_delay_ms"),
        F.col("q")[1].cast("bigint").alias("p95_delay_ms"),
    )


SUMMARY_COVERAGE_SQL = " UNION ALL ".join(
    f"""(WITH seen AS (
  SELECT DISTINCT lower(id) AS id, CAST(floor({spec.time_col} / 86400000) AS BIGINT) * 86400000 AS day_ms
  FROM {spec.feed_table}
  WHERE {_UUID} AND {spec.time_col} IS NOT NULL AND ({' OR '.join(f'{m} IS NOT NULL' for m in spec.measures)})
), kept AS (SELECT DISTINCT id, epoch_ms(day) AS day_ms FROM {spec.table})
SELECT '{name}' AS feed, to_timestamp(coalesce(s.day_ms, k.day_ms) / 1000) AS day,
       count(s.id) AS ids_with_readings, count(k.id) AS ids_stored,
       count(*) FILTER (WHERE k.id IS NULL) AS missing, count(*) FILTER (WHERE s.id IS NULL) AS extra
FROM seen s FULL OUTER JOIN kept k ON s.id = k.id AND s.day_ms = k.day_ms
GROUP BY coalesce(s.day_ms, k.day_ms))"""
    for name, spec in FEEDS.items()
)

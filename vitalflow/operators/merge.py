"""Set-based lookup and merge of fresh summaries into a stored table.

The stored tables are keyed by ``(id, day)``.  A fresh run touches only the
days it summarised, so every merge first splits the stored table into the
touched days and the rest: only the touched days take part in a join, and the
rest passes through untouched (no shuffle, and partition pruning when the
table is partitioned by day).  All joins here are one-row-per-key on both
sides, so hot ids cannot skew them.

Merge rules: a stored key that a fresh row matches takes the fresh measures,
even null ones, and keeps its stored ``daytime``; a fresh key not stored is
inserted with its own ``daytime``; every other stored row stays; nothing is
deleted.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalflow import defaults
from vitalflow.feeds import FEEDS, FeedSpec
from vitalflow.functions import periods
from vitalflow.operators import summaries

KEY = ["id", "day"]
INSERT = "insert"
UPDATE = "update"
KEEP = "keep"


def _touched(stored: DataFrame, days_ms: Iterable[int] | None, time_col: str = "day") -> tuple[DataFrame, DataFrame]:
    """(stored rows on the touched days, all other stored rows)."""
    if days_ms is None:
        return stored, stored.limit(0)
    days = list(days_ms)
    on_days = F.unix_millis(F.col(time_col)).isin(days)
    return stored.where(on_days), stored.where(~on_days)


def lookup(fresh: DataFrame, stored: DataFrame) -> DataFrame:
    """For each fresh ``(id, day)``: ``found`` and the stored ``daytime`` (or null)."""
    old = stored.select(*KEY, F.col("daytime").alias("_stored_daytime"), F.lit(True).alias("_found"))
    return fresh.select(*KEY).join(old, KEY, "left").select(
        *KEY,
        F.coalesce(F.col("_found"), F.lit(False)).alias("found"),
        F.col("_stored_daytime").alias("daytime"),
    )


def classify(fresh: DataFrame, stored: DataFrame) -> DataFrame:
    """Label each fresh key ``insert`` (not stored) or ``update`` (stored)."""
    return lookup(fresh, stored).select(
        *KEY, F.when(F.col("found"), F.lit(UPDATE)).otherwise(F.lit(INSERT)).alias("action")
    )


def merge_with_change(stored: DataFrame, fresh: DataFrame, measures: list[str]) -> DataFrame:
    """Full outer merge on ``(id, day)`` with a ``_change`` column (insert/update/keep)."""
    old = stored.select(*KEY, "daytime", *measures, F.lit(True).alias("_old"))
    new = fresh.select(
        *KEY,
        F.col("daytime").alias("_new_daytime"),
        *[F.col(m).alias(f"_new_{m}") for m in measures],
        F.lit(True).alias("_new"),
    )
    joined = old.join(new, KEY, "full_outer")
    matched_new = F.col("_new").isNotNull()
    change = (
        F.when(F.col("_old").isNull(), F.lit(INSERT))
        .when(matched_new, F.lit(UPDATE))
        .otherwise(F.lit(KEEP))
    )
    return joined.select(
        *KEY,
        F.coalesce(F.col("daytime"), F.col("_new_daytime")).alias("daytime"),
        *[F.when(matched_new, F.col(f"_new_{m}")).otherwise(F.col(m)).alias(m) for m in measures],
        change.alias("_change"),
    )


def upsert(stored: DataFrame, fresh: DataFrame, measures: list[str], days_ms: Iterable[int] | None = None) -> DataFrame:
    """The whole stored table after merging ``fresh`` into it.

    ``days_ms`` lists the days (epoch ms of their midnight) that ``fresh``
    can touch; other stored days bypass the join.
    """
    on_days, rest = _touched(stored, days_ms)
    merged = merge_with_change(on_days, fresh, measures).drop("_change")
    return rest.select(*KEY, "daytime", *measures).unionByName(merged)


def insert_new(stored: DataFrame, fresh: DataFrame, measures: list[str], days_ms: Iterable[int] | None = None) -> DataFrame:
    """Stored rows unchanged plus the fresh rows whose key is not stored."""
    on_days, _ = _touched(stored, days_ms)
    cols = [*KEY, "daytime", *measures]
    new_rows = fresh.select(*cols).join(on_days.select(*KEY), KEY, "left_anti")
    return stored.select(*cols).unionByName(new_rows)


def update_existing(stored: DataFrame, fresh: DataFrame, measures: list[str], days_ms: Iterable[int] | None = None) -> DataFrame:
    """Stored rows, with the measures of fresh-matched keys replaced; no row added."""
    on_days, rest = _touched(stored, days_ms)
    merged = merge_with_change(on_days, fresh.join(on_days.select(*KEY), KEY, "left_semi"), measures)
    return rest.select(*KEY, "daytime", *measures).unionByName(merged.drop("_change"))


def merge_month(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Merge month rows keyed by ``month``: a stored month keeps its daytime."""
    measures = ["avg_temp", "max_temp", "min_temp"]
    old = stored.select("month", "daytime", *measures, F.lit(True).alias("_old"))
    new = fresh.select(
        "month", F.col("daytime").alias("_nd"), *[F.col(m).alias(f"_n_{m}") for m in measures], F.lit(True).alias("_new")
    )
    j = old.join(new, ["month"], "full_outer")
    hit = F.col("_new").isNotNull()
    return j.select(
        "month",
        F.coalesce("daytime", "_nd").alias("daytime"),
        *[F.when(hit, F.col(f"_n_{m}")).otherwise(F.col(m)).alias(m) for m in measures],
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the default run day, used by the tests.


def _sql_parts(spec: FeedSpec) -> tuple[str, list[str]]:
    fresh = summaries._daily_sql(
        spec,
        f"{spec.time_col} > {periods.midnight_ms(defaults.RUN_DATE)}",
        periods.midnight_ms(defaults.RUN_DATE),
        periods.day_label(defaults.RUN_DATE),
    )
    return fresh, spec.stat_columns


def lookup_sql(spec: FeedSpec) -> str:
    fresh, _ = _sql_parts(spec)
    return f"""
SELECT f.id, f.day, s.id IS NOT NULL AS found, s.daytime
FROM ({fresh}) f LEFT JOIN {spec.table} s ON s.id = f.id AND s.day = f.day
"""


def classify_sql(spec: FeedSpec) -> str:
    return f"""
SELECT '{spec.name}' AS feed, id, day, CASE WHEN found THEN 'update' ELSE 'insert' END AS action
FROM ({lookup_sql(spec)})
"""


def insert_sql(spec: FeedSpec) -> str:
    fresh, cols = _sql_parts(spec)
    c = ", ".join(cols)
    return f"""
SELECT id, day, daytime, {c} FROM {spec.table}
UNION ALL
SELECT f.id, f.day, f.daytime, {", ".join("f." + x for x in cols)}
FROM ({fresh}) f ANTI JOIN {spec.table} s ON s.id = f.id AND s.day = f.day
"""


def update_sql(spec: FeedSpec) -> str:
    fresh, cols = _sql_parts(spec)
    picks = ", ".join(f"CASE WHEN f.id IS NOT NULL THEN f.{x} ELSE s.{x} END AS {x}" for x in cols)
    return f"""
SELECT s.id, s.day, s.daytime, {picks}
FROM {spec.table} s LEFT JOIN ({fresh}) f ON s.id = f.id AND s.day = f.day
"""


def upsert_sql(spec: FeedSpec, fresh: str | None = None) -> str:
    if fresh is None:
        fresh, cols = _sql_parts(spec)
    else:
        cols = spec.stat_columns
    picks = ", ".join(f"CASE WHEN f.id IS NOT NULL THEN f.{x} ELSE s.{x} END AS {x}" for x in cols)
    return f"""
SELECT coalesce(s.id, f.id) AS id, coalesce(s.day, f.day) AS day, coalesce(s.daytime, f.daytime) AS daytime, {picks}
FROM {spec.table} s FULL OUTER JOIN ({fresh}) f ON s.id = f.id AND s.day = f.day
"""


_SPECS = FEEDS
LOOKUP_TEMPERATURE_SQL = lookup_sql(_SPECS["temperature"])
LOOKUP_HEART_RATE_SQL = lookup_sql(_SPECS["heart_rate"])
LOOKUP_SPO2_SQL = lookup_sql(_SPECS["spo2"])
LOOKUP_BLOOD_PRESSURE_SQL = lookup_sql(_SPECS["blood_pressure"])
CLASSIFY_CHANGES_SQL = " UNION ALL ".join(f"({classify_sql(s)})" for s in _SPECS.values())
INSERT_TEMPERATURE_SQL = insert_sql(_SPECS["temperature"])
INSERT_HEART_RATE_SQL = insert_sql(_SPECS["heart_rate"])
INSERT_SPO2_SQL = insert_sql(_SPECS["spo2"])
INSERT_BLOOD_PRESSURE_SQL = insert_sql(_SPECS["blood_pressure"])
UPDATE_TEMPERATURE_SQL = update_sql(_SPECS["temperature"])
UPDATE_HEART_RATE_SQL = update_sql(_SPECS["heart_rate"])
UPDATE_SPO2_SQL = update_sql(_SPECS["spo2"])
UPDATE_BLOOD_PRESSURE_SQL = update_sql(_SPECS["blood_pressure"])
DAILY_TEMPERATURE_JOB_SQL = upsert_sql(_SPECS["temperature"])
DAILY_HEART_RATE_JOB_SQL = upsert_sql(_SPECS["heart_rate"])
DAILY_SPO2_JOB_SQL = upsert_sql(_SPECS["spo2"])
DAILY_BLOOD_PRESSURE_JOB_SQL = upsert_sql(_SPECS["blood_pressure"])

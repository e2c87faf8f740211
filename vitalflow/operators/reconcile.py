"""Compare stored daily temperature summaries with a recomputation from the feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalflow.feeds import TEMPERATURE
from vitalflow.functions import periods
from vitalflow.operators import readings as R
from vitalflow.operators import summaries as S

RELATIVE_TOLERANCE = 1e-9
PAIRS = [("avg_temp_day", "new_avg"), ("max_temp", "new_max"), ("min_temp", "new_min")]


def _same(a: Column, b: Column) -> Column:
    close = (a == b) | (F.abs(a - b) <= F.lit(RELATIVE_TOLERANCE) * F.greatest(F.abs(a), F.abs(b)))
    return (a.isNull() & b.isNull()) | F.coalesce(close, F.lit(False))


def reconcile(stored: DataFrame, readings: DataFrame, tz: str = "UTC") -> DataFrame:
    """Each stored row beside its recomputed measures and a status.

    The recomputation covers ``day <= upTime < next local midnight`` per id,
    also where the stored day is no local midnight of ``tz``.  Status:
    ``no_readings``, ``match`` (every pair equal within a relative 1e-9, or
    both null) or ``differs``.
    """
    days = stored.select("id", "day", F.unix_millis("day").alias("_from"))
    days = days.withColumn("_date", periods.local_date("_from", tz))
    valid = R.valid_readings(readings, TEMPERATURE).withColumn("_date", periods.local_date("upTime", tz))
    covered = days.join(valid, ["id", "_date"]).where(F.col("upTime") >= F.col("_from"))
    fresh = covered.groupBy("id", "day").agg(*S.stat_columns(TEMPERATURE)).select(
        "id", "day", *[F.col(s).alias(n) for s, n in PAIRS], F.lit(True).alias("_hit")
    )
    j = stored.select("id", "day", *[s for s, _ in PAIRS]).join(fresh, ["id", "day"], "left")
    all_same = reduce_and([_same(F.col(s), F.col(n)) for s, n in PAIRS])
    status = F.when(F.col("_hit").isNull(), F.lit("no_readings")).when(all_same, F.lit("match")).otherwise(F.lit("differs"))
    return j.select("id", "day", *[s for s, _ in PAIRS], *[n for _, n in PAIRS], status.alias("status"))


def reduce_and(cols: list[Column]) -> Column:
    out = cols[0]
    for c in cols[1:]:
        out = out & c
    return out


def _reconcile_sql() -> str:
    from vitalflow.operators.summaries import TEMPERATURE_DAILY_HISTORY_SQL

    def same(a: str, b: str) -> str:
        return f"(({a} IS NULL AND {b} IS NULL) OR coalesce({a} = {b} OR abs({a} - {b}) <= 1e-9 * greatest(abs({a}), abs({b})), false))"

    all_same = " AND ".join(same(f"s.{x}", f"h.{x}") for x, _ in PAIRS)
    return f"""
SELECT s.id, s.day, s.avg_temp_day, s.max_temp, s.min_temp,
       h.avg_temp_day AS new_avg, h.max_temp AS new_max, h.min_temp AS new_min,
       CASE WHEN h.id IS NULL THEN 'no_readings' WHEN {all_same} THEN 'match' ELSE 'differs' END AS status
FROM temp_avg_day s LEFT JOIN ({TEMPERATURE_DAILY_HISTORY_SQL}) h ON s.id = h.id AND s.day = h.day
"""


# Reference SQL (DuckDB), used by the tests.
RECONCILE_TEMPERATURE_SUMMARIES_SQL = _reconcile_sql()

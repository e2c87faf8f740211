"""Readings, means and distinct ids by day, by month and overall, from stored daily states."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalflow.feeds import FEEDS
from vitalflow.functions import periods
from vitalflow.operators import readings as R

#: Base-two logarithm of a sketch's cells; the standard error of 2**14 cells is under 1 %.
SKETCH_BITS = 14
ALL = "all"


def daily_states(feeds: dict[str, DataFrame], tz: str = "UTC") -> DataFrame:
    """feed, date, readings, total and n_values of the main measure, and a sketch of the ids.

    States of several days add up: counts and totals by sums, sketches by
    union.  Readings without a calendar date have a null date.
    """

    def rows(name: str, df: DataFrame) -> DataFrame:
        spec = FEEDS[name]
        date = periods.local_date(spec.time_col, tz)
        return R.valid_readings(df, spec).select(F.lit(name).alias("feed"), date.alias("date"), "id", F.col(spec.main_measure).alias("value"))

    every = reduce(DataFrame.unionByName, [rows(name, df) for name, df in feeds.items()])
    return every.groupBy("feed", "date").agg(
        F.count("*").alias("readings"),
        F.sum("value").alias("total"),
        F.count("value").alias("n_values"),
        F.hll_sketch_agg("id", F.lit(SKETCH_BITS)).alias("ids"),
    )


def rollup(states: DataFrame) -> DataFrame:
    """Every level (day, month, all) for each feed and for all feeds together, in one pass over ``states``."""
    date = F.col("date")
    levels = F.array(
        F.struct(F.lit("day").alias("level"), date.alias("period_start")),
        F.struct(F.lit("month").alias("level"), periods.local_month_start(date).cast("date").alias("period_start")),
        F.struct(F.lit(ALL).alias("level"), F.lit(None).cast("date").alias("period_start")),
    )
    placed = states.withColumn("_level", F.explode(levels)).where((F.col("_level.level") == ALL) | date.isNotNull())
    placed = placed.withColumn("feed", F.explode(F.array("feed", F.lit(ALL))))
    mean = F.when(F.col("feed") != ALL, F.try_divide(F.sum("total"), F.sum("n_values")))
    return placed.groupBy("_level.level", "_level.period_start", "feed").agg(
        F.sum("readings").alias("readings"), mean.alias("avg_value"), F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("ids")
    )

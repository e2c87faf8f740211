"""Every earlier value of the daily summaries, with the time it was valid.

Each local midnight, a run merges the lines that arrived during the day into the
summaries.  It never changes a row: it adds one version for each feed, id and
day that got a line.  So any past state of the four summary tables can be read
back, and a report can be explained by what was known when it was written.

A version also carries the sums behind its means, so a later run reads only newly
arrived lines and the last versions of the ids and days they touch.  One row for
each key and midnight is all that meets in one place, however many readings an id
sends.

Each run writes a folder of its own and then adds one row to a log that names it.
Readers see logged folders only: a run that stops midway leaves no version behind,
and its repetition adds each version once.  One writer at a time is assumed, and
lines are assumed to land before the midnight after their arrival time.  Lines
without an arrival time, or with a reading date outside the years 1 to 9999, give
no version.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalflow.feeds import BLOOD_PRESSURE, FEEDS, FeedSpec
from vitalflow.functions import periods
from vitalflow.plans import store
from vitalflow.streaming.daily import dated_readings

KEY = ["feed", "id", store.PARTITION]
#: What each statistic of the four feeds is called in the versions.
VALUES = {"avg": "avg_value", "max": "max_value", "min": "min_value", "low": "low_avg"}
SUMS, EXTREMES = ["readings", "total", "n_values", "low_total", "n_low"], {"highest": F.max, "lowest": F.min}
STATE = "readings bigint, total double, n_values bigint, low_total double, n_low bigint, highest double, lowest double"
SCHEMA = (
    f"feed string, id string, {store.PARTITION} bigint, version bigint, from_ms bigint, daytime string, "
    f"avg_value double, max_value double, min_value double, low_avg double, {STATE}"
)


def _outputs(spec: FeedSpec) -> dict[str, str]:
    """The summary table's column behind each of VALUES."""
    return {VALUES[s.func if s.measure == spec.main_measure else "low"]: s.output for s in spec.stats}


def _log(spark: SparkSession, path: str) -> list[tuple[int | None, str]]:
    """The last midnight of each finished run, and its folder.  One row for each run."""
    if not store.path_exists(spark, f"{path}/log"):
        return []
    return [tuple(r) for r in spark.read.schema("until_ms bigint, folder string").json(f"{path}/log").collect()]


def _add(rows: DataFrame, path: str) -> bool:
    """Write ``rows`` and log them; False if there are none."""
    folder = f"run-{uuid.uuid4().hex}"
    spark = rows.sparkSession
    written = store.stage(rows, f"{path}/{folder}").agg(F.count("*"), F.max("from_ms")).first()
    if written[0]:
        # One small file, which appears whole or not at all.
        spark.createDataFrame([(written[1], folder)], "until_ms bigint, folder string").coalesce(1).write.mode("append").json(f"{path}/log")
    return bool(written[0])


def _rows(spark: SparkSession, path: str) -> DataFrame:
    folders = [f"{path}/{folder}" for _, folder in _log(spark, path)]
    return spark.read.schema(SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], SCHEMA)


def start_versions(tables: dict[str, DataFrame], path: str) -> None:
    """Take the stored summaries as first versions, unless ``path`` has versions already."""
    spark = next(iter(tables.values())).sparkSession
    if _log(spark, path):
        return

    def first(spec: FeedSpec, table: DataFrame) -> DataFrame:
        outputs = _outputs(spec)
        values = [(F.col(outputs[v]) if v in outputs else F.lit(None)).cast("double").alias(v) for v in VALUES.values()]
        return store.with_partition(table).select(
            F.lit(spec.name).alias("feed"), "id", store.PARTITION, F.lit(1).cast("long").alias("version"),
            F.lit(None).cast("long").alias("from_ms"), "daytime", *values,
        )

    rows = reduce(DataFrame.unionByName, [first(FEEDS[name], table) for name, table in tables.items()])
    _add(rows.unionByName(spark.createDataFrame([], SCHEMA), allowMissingColumns=True), path)


def _arrived(lines: DataFrame, tz: str, since_ms: int | None, until_ms: int | None) -> DataFrame:
    """Sums of the valid lines that arrived in the days from ``since_ms``, for each key and midnight after arrival."""
    if since_ms is not None:
        lines = lines.where(F.col("received_at") >= periods.ms_to_timestamp(since_ms))
    if until_ms is not None:
        lines = lines.where(F.col("received_at") < periods.ms_to_timestamp(until_ms))
    merged_at = periods.next_local_midnight_ms(periods.local_date("received_ms", tz), tz)
    rows = dated_readings(lines, tz).where("date is not null").withColumn("from_ms", merged_at).where("from_ms is not null")
    if until_ms is not None:
        rows = rows.where(F.col("from_ms") <= until_ms)
    return rows.groupBy(*KEY, "date", "from_ms").agg(
        F.count("*").alias("readings"), F.sum("measure").alias("total"), F.count("measure").alias("n_values"),
        F.sum("low_value").alias("low_total"), F.count("low_value").alias("n_low"),
        F.max("measure").alias("highest"), F.min("measure").alias("lowest"),
    )


def add_versions(lines: DataFrame, path: str, tz: str = "UTC", until_ms: int | None = None) -> bool:
    """Merge the lines that arrived since the last run, midnight by midnight up to ``until_ms``.

    Without ``until_ms``, the last day counts as over.  Returns whether any version was added.
    """
    spark = lines.sparkSession
    done = [until for until, _ in _log(spark, path) if until is not None]
    fresh = _arrived(lines, tz, max(done, default=None), until_ms)
    fresh = store.stage(fresh, store.new_work_dir(spark, "arrived-lines"))
    rest = [c for c in _rows(spark, path).columns if c not in (*KEY, "version")]
    last = _rows(spark, path).join(fresh.select(*KEY).distinct(), KEY, "left_semi")
    last = last.groupBy(*KEY).agg(F.max(F.struct("version", *rest)).alias("v")).select(*KEY, "v.*")
    both = fresh.withColumn("daytime", periods.date_label("date")).withColumn("fresh", F.lit(1)).unionByName(last, allowMissingColumns=True)

    so_far = Window.partitionBy(*KEY).orderBy(F.col("fresh").asc_nulls_first(), "from_ms").rowsBetween(Window.unboundedPreceding, 0)
    running = both.select(
        *KEY, "fresh", "from_ms",
        (F.coalesce(F.max("version").over(so_far), F.lit(0)) + F.count("fresh").over(so_far)).alias("version"),
        F.first("daytime", ignorenulls=True).over(so_far).alias("daytime"),
        *(F.sum(c).over(so_far).alias(c) for c in SUMS),
        *(use(c).over(so_far).alias(c) for c, use in EXTREMES.items()),
    ).where("fresh = 1")

    def single(value: str) -> Column:  # blood pressure has two means and no extremes
        return F.when(F.col("feed") != BLOOD_PRESSURE.name, F.col(value))

    values = {
        "avg_value": F.try_divide("total", "n_values"), "max_value": single("highest"),
        "min_value": single("lowest"), "low_avg": F.try_divide("low_total", "n_low"),
    }
    return _add(running.withColumns(values).select(*spark.createDataFrame([], SCHEMA).columns), path)


def read_versions(spark: SparkSession, path: str) -> DataFrame:
    """Every version with the time from which and until which it was valid; null where that is open."""
    order = Window.partitionBy(*KEY).orderBy("version")
    return _rows(spark, path).select(
        "feed", "id", periods.ms_to_timestamp(F.col(store.PARTITION)).alias("day"), "version",
        periods.ms_to_timestamp(F.col("from_ms")).alias("valid_from"),
        periods.ms_to_timestamp(F.lead("from_ms").over(order)).alias("valid_to"),
        "daytime", "readings", *VALUES.values(),
    )


def read_table_as_of(spark: SparkSession, path: str, spec: FeedSpec, moment_ms: int) -> DataFrame:
    """A feed's summary table as it stood at a moment, in the table's own columns."""
    known = _rows(spark, path).where((F.col("feed") == spec.name) & (F.coalesce("from_ms", F.lit(moment_ms)) <= moment_ms))
    last = known.groupBy(*KEY).agg(F.max(F.struct("version", "daytime", *VALUES.values())).alias("v"))
    return last.select(
        "id", periods.ms_to_timestamp(F.col(store.PARTITION)).alias("day"), "v.daytime",
        *(F.col(f"v.{value}").alias(column) for value, column in _outputs(spec).items()),
    )

"""Streaming jobs over raw feed lines and text lines.

Exactly-once output comes from two Spark guarantees: the checkpoint records
which files each micro-batch read and the state it built, and a replayed
batch reads the same files.  Every ``foreachBatch`` writer therefore
replaces the ``batch_id`` partition it owns instead of appending, so a batch
replayed after a stop rewrites the same rows and nothing is lost or counted
twice.

* Counts (rejects, words) are native streaming aggregations whose state
  lives in the checkpoint.
* Daily statistics with allowed lateness keep mergeable partial states
  ``(readings, sum, count, max, min)`` per (id, day) and batch in a table
  partitioned by day, built with built-in aggregates; a day's statistics
  are the merge of its states, reading one day prunes to that day's folder,
  and days close on an arrival-time watermark.
* The streaming upsert is a native aggregation in update mode: running
  totals per (id, day) in the state store, merged into the table per batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitalflow.feeds import FEEDS, TEMPERATURE
from vitalflow.functions import periods
from vitalflow.operators import lines as L
from vitalflow.operators import profiling as P
from vitalflow.operators import words as W
from vitalflow.plans import store
from vitalflow.plans.jobs import merge_days_into_table

BATCH = "batch_id"
#: Partial daily statistics, read with a fixed schema so that a folder without files is an empty table.
STATES_SCHEMA = (
    "id string, date date, readings bigint, value_sum double, value_count bigint, max_temp double, min_temp double, "
    f"{store.PARTITION} bigint, {BATCH} bigint"
)


def write_batch(df: DataFrame, path: str, batch_id: int, extra_partitions: tuple[str, ...] = ()) -> None:
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*extra_partitions, BATCH)
        .parquet(path)
    )


def start_batches(stream: DataFrame, fn, checkpoint: str, available_now: bool, output_mode: str = "append") -> StreamingQuery:
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(fn)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_ingest(lines: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Parse and validate arriving lines; write typed readings per feed and rejects.

    ``<out>/all``: every non-empty line in the ingest shape;
    ``<out>/readings/<feed>``: valid typed readings;
    ``<out>/rejects``: the original line with its reason.
    """
    parsed = L.parse_feed_lines(lines, keep=["line"])

    def write(batch: DataFrame, batch_id: int) -> None:
        staged = store.stage(batch, f"{out_path}/_batch")
        write_batch(staged.select(*L.INGEST_COLUMNS), f"{out_path}/all", batch_id)
        for spec in FEEDS.values():
            write_batch(L.typed_readings(staged, spec), f"{out_path}/readings/{spec.name}", batch_id)
        rejects = staged.where(F.col("reject_reason").isNotNull()).select("line_id", "feed", "line", "reject_reason")
        write_batch(rejects, f"{out_path}/rejects", batch_id)

    return start_batches(parsed, write, checkpoint, available_now)


def ingested_result(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.parquet(f"{out_path}/all").select(*L.INGEST_COLUMNS)


def start_reject_counts(lines: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running counts of rejected lines per feed and reason (state kept in the checkpoint)."""
    counts = P.ingest_reject_counts(L.parse_feed_lines(lines))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)

    return start_batches(counts, write, checkpoint, available_now, output_mode="complete")


def start_word_count(lines: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running word counts (state kept in the checkpoint)."""
    counts = W.word_count(lines)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)

    return start_batches(counts, write, checkpoint, available_now, output_mode="complete")


def _temperature_rows(lines: DataFrame, tz: str) -> DataFrame:
    """Valid temperature lines with their local date, day and arrival time in ms.

    Readings outside the calendar (before year 1 or after 9999) have no date
    and no day; the jobs set them aside.
    """
    parsed = L.parse_feed_lines(lines.where(F.col("feed") == TEMPERATURE.name), keep=["received_at"])
    valid = parsed.where(F.col("reject_reason").isNull())
    dated = valid.withColumn("date", periods.local_date("reading_time", tz))
    return dated.select(
        "line_id",
        "id",
        "reading_time",
        F.col("measure").alias("value"),
        "date",
        periods.local_midnight_ms("date", tz).alias(store.PARTITION),
        periods.next_local_midnight_ms("date", tz).alias("day_end_ms"),
        F.unix_millis("received_at").alias("received_ms"),
    )


def _states(rows: DataFrame) -> DataFrame:
    return rows.groupBy("id", store.PARTITION, "date").agg(
        F.count("value").alias("readings"),
        F.sum("value").alias("value_sum"),
        F.count("value").alias("value_count"),
        F.max("value").alias("max_temp"),
        F.min("value").alias("min_temp"),
    )


def merged_states(states: DataFrame) -> DataFrame:
    """Merge partial states into daily statistics per (id, day)."""
    merged = states.groupBy("id", store.PARTITION, "date").agg(
        F.sum("readings").cast("bigint").alias("readings"),
        F.sum("value_sum").alias("value_sum"),
        F.sum("value_count").alias("value_count"),
        F.max("max_temp").alias("max_temp"),
        F.min("min_temp").alias("min_temp"),
    )
    return statistics(merged)


def statistics(totals: DataFrame) -> DataFrame:
    """Daily statistics from one (id, day) row of merged totals."""
    return totals.select(
        "id",
        periods.ms_to_timestamp(F.col(store.PARTITION)).alias("day"),
        periods.date_label("date").alias("daytime"),
        "readings",
        F.try_divide(F.col("value_sum"), F.col("value_count").cast("double")).alias("avg_temp_day"),
        "max_temp",
        "min_temp",
        store.PARTITION,
    )


def _lateness_ms(lateness: str) -> int:
    number, unit = lateness.split()
    scale = {"second": 1000, "minute": 60_000, "hour": 3_600_000, "day": 86_400_000}
    return int(float(number) * scale[unit.rstrip("s")])


def _arrival_marks(spark: SparkSession, out_path: str, batch_id: int, batch: DataFrame) -> tuple[int | None, int | None]:
    """(watermark before this batch, watermark after it): the latest arrival seen so far.

    Each batch stores the cumulative value in its own partition, so a
    replayed batch reads the same previous mark and writes the same new one.
    """
    marks_path = f"{out_path}/progress"
    previous = None
    if batch_id > 0:
        prior = f"{marks_path}/{BATCH}={batch_id - 1}"
        if store.path_exists(spark, prior):
            previous = spark.read.schema("arrived_ms bigint").parquet(prior).first()[0]
        elif store.path_exists(spark, marks_path):
            previous = spark.read.schema(f"arrived_ms bigint, {BATCH} bigint").parquet(marks_path).where(F.col(BATCH) < batch_id).agg(F.max("arrived_ms")).first()[0]
    latest = batch.agg(F.max("received_ms")).first()[0]
    seen = [v for v in (previous, latest) if v is not None]
    current = max(seen) if seen else None
    mark = spark.createDataFrame([(current,)], "arrived_ms bigint")
    write_batch(mark, marks_path, batch_id)
    return previous, current


def start_daily(
    rows: DataFrame,
    fold: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame], DataFrame],
    states_schema: str,
    out_path: str,
    checkpoint: str,
    tz: str,
    lateness: str,
    landing_delay: str,
    available_now: bool,
) -> StreamingQuery:
    """Daily statistics of dated ``rows``, closing each day after ``lateness``.

    A reading belongs to the local date of its time and counts only if it
    arrived before that date's end plus ``lateness``; later ones go to
    ``<out>/late``.  Each micro-batch adds mergeable partial states of its
    counted readings to ``<out>/states`` (``fold``: built-in aggregates,
    partitioned by day then batch).  The arrival watermark is the latest
    ``received_at`` seen; it follows arrival, not reading time, so far-future
    readings cannot close other days early.  When it passes a day's end plus
    ``lateness``, the day's final row is emitted once to ``<out>/closed``
    (``merge`` of its states), reading only that day's states.  Files may land
    out of order by up to ``landing_delay``: the watermark stays that far
    behind.  An on-time reading that lands later still also goes to
    ``<out>/after_close``, and counts in the final result.  Readings without a
    calendar date go to ``<out>/undated``.
    """
    late_ms, delay_ms = _lateness_ms(lateness), _lateness_ms(landing_delay)
    rows = rows.withColumn("close_ms", F.col("day_end_ms") + F.lit(late_ms))
    spark = rows.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        staged = store.stage(batch, f"{out_path}/_batch")
        write_batch(staged.where(F.col("date").isNull()), f"{out_path}/undated", batch_id)
        on_time = F.col("received_ms") < F.col("close_ms")
        late = staged.where(~on_time).drop("date", store.PARTITION, "day_end_ms", "close_ms")
        write_batch(late, f"{out_path}/late", batch_id)
        write_batch(fold(staged.where(on_time)), f"{out_path}/states", batch_id, (store.PARTITION,))
        previous, current = _arrival_marks(spark, out_path, batch_id, staged)
        previous, current = (None if v is None else v - delay_ms for v in (previous, current))
        if previous is not None:
            missed = staged.where(on_time & (F.col("close_ms") <= previous))
            write_batch(missed, f"{out_path}/after_close", batch_id)
        if current is None or (previous is not None and current <= previous):
            return
        low = -(2**62) if previous is None else previous
        # A day closing in this batch has previous < day end + lateness <= current; its
        # midnight lies at most one local day (25 hours) before its end.
        candidates = spark.read.schema(states_schema).parquet(f"{out_path}/states").where(
            (F.col(store.PARTITION) > F.lit(low - late_ms - 2 * 86_400_000)) & (F.col(store.PARTITION) <= F.lit(current))
        )
        close = periods.next_local_midnight_ms("date", tz) + F.lit(late_ms)
        closing = candidates.where((close > F.lit(low)) & (close <= F.lit(current)))
        write_batch(merge(closing).drop(store.PARTITION), f"{out_path}/closed", batch_id)

    return start_batches(rows, write, checkpoint, available_now)


def start_temperature_daily(
    lines: DataFrame,
    out_path: str,
    checkpoint: str,
    tz: str = "UTC",
    lateness: str = "2 hours",
    landing_delay: str = "1 hour",
    available_now: bool = True,
) -> StreamingQuery:
    """Per-id daily temperature statistics, closing each day after ``lateness`` (see :func:`start_daily`)."""
    rows = _temperature_rows(lines, tz)
    return start_daily(
        rows, _states, merged_states, STATES_SCHEMA, out_path, checkpoint, tz, lateness, landing_delay, available_now
    )


def temperature_daily_result(spark: SparkSession, out_path: str) -> DataFrame:
    """Every day so far, open or closed, merged from its partial states."""
    return merged_states(spark.read.schema(STATES_SCHEMA).parquet(f"{out_path}/states")).drop(store.PARTITION)


def start_temperature_upsert(
    lines: DataFrame,
    table_path: str,
    work_path: str,
    checkpoint: str,
    tz: str = "UTC",
    available_now: bool = True,
) -> StreamingQuery:
    """Keep a ``temp_avg_day`` table current from arriving temperature lines.

    A native streaming aggregation keeps running totals per (id, day) in the
    checkpoint's state store (readings of any age count toward their own
    day, so that state lives as long as the table's keys do).  In update mode
    each batch emits only the keys it changed, with their full totals; the
    sink turns them into statistics and merges them into the table, rewriting
    only the touched day partitions.  A replayed batch emits the same totals,
    so nothing is lost or counted twice.
    """
    totals = _states(_temperature_rows(lines, tz))
    spark = lines.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.where(F.col("date").isNull()), f"{work_path}/undated", batch_id)
        fresh = store.stage(
            statistics(batch.where(F.col("date").isNotNull())).drop("readings"), f"{work_path}/_fresh"
        )
        days = [int(r[0]) for r in fresh.select(store.PARTITION).distinct().collect()]
        if days:
            merge_days_into_table(
                spark, TEMPERATURE, fresh.drop(store.PARTITION), table_path, days, f"{work_path}/_merged",
                report=False,
            )

    return start_batches(totals, write, checkpoint, available_now, output_mode="update")

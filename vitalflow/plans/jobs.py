"""The daily summary jobs and their relatives.

Each job resolves every input first (schemas are bound and table folders
checked before anything is written), so a missing input fails the run
before the first write; any read or write error propagates.  Writes are
idempotent: quarantine folders and day partitions are replaced, never
appended, so a rerun of the same day, or a rerun after a stop, leaves the
same tables as one clean run.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from vitalflow.feeds import FEEDS, TEMPERATURE, FeedSpec
from vitalflow.functions import ids, periods
from vitalflow.operators import lines as L
from vitalflow.operators import merge as M
from vitalflow.operators import readings as R
from vitalflow.operators import summaries as S
from vitalflow.operators import words as W
from vitalflow.plans import store
from vitalflow.sources.json_lines import CORRUPT_COLUMN
from vitalflow.sources.tables import TEMP_AVG_MONTH_SCHEMA


@dataclass
class FeedRunReport:
    """What one feed's daily run read, rejected and merged."""

    feed: str
    readings: int = 0
    rejected: int = 0
    in_window: int = 0
    summaries: int = 0
    inserted: int = 0
    updated: int = 0
    untouched: int = 0

    def as_row(self) -> dict:
        return asdict(self)


def quarantine_rejects(readings: DataFrame, spec: FeedSpec, path: str) -> tuple[int, int]:
    """Write every invalid reading with its ``reject_reason``; return (rows read, rejected).

    The counts are observed during the same scan that writes the rejects.
    Readings parsed from JSON keep ``_corrupt_record``; a malformed line is
    rejected as ``corrupt`` with the line itself.
    """
    if readings.isEmpty():
        return 0, 0  # an empty feed writes nothing, and keeps what an earlier run set aside
    obs = Observation(f"quality_{spec.name}_{uuid.uuid4().hex}")
    corrupt = F.col(CORRUPT_COLUMN).isNotNull() if CORRUPT_COLUMN in readings.columns else None
    reason = ids.reject_reason("id", spec.time_col, list(spec.measures), corrupt=corrupt)
    labelled = readings.withColumn("reject_reason", reason)
    observed = labelled.observe(
        obs, F.count(F.lit(1)).alias("readings"), F.count("reject_reason").alias("rejected")
    )
    observed.where(F.col("reject_reason").isNotNull()).write.mode("overwrite").parquet(path)
    got = obs.get
    return int(got["readings"]), int(got["rejected"])


def summarise_day(
    readings: DataFrame, spec: FeedSpec, run_date: dt.date, tz: str, staging: str
) -> tuple[DataFrame, int, int]:
    """Stage the run day's fresh summaries; return them, the in-window count and the row count.

    The in-window count rides along as a per-id row count in the staged
    aggregate, so no extra pass over the feed is needed.
    """
    c = periods.midnight_ms(run_date, tz)
    kept = R.valid_readings(R.since(readings, spec, c), spec)
    fresh = kept.groupBy("id").agg(F.count(F.lit(1)).alias("_rows"), *S.stat_columns(spec)).select(
        "id",
        periods.ms_to_timestamp(c).alias("day"),
        F.lit(periods.day_label(run_date)).alias("daytime"),
        *spec.stat_columns,
        "_rows",
    )
    staged = store.stage(fresh, staging)
    counts = staged.agg(F.count(F.lit(1)).alias("ids"), F.coalesce(F.sum("_rows"), F.lit(0)).alias("rows")).first()
    return staged.drop("_rows"), int(counts["rows"]), int(counts["ids"])


def merge_days_into_table(
    spark: SparkSession,
    spec: FeedSpec,
    fresh: DataFrame,
    table_path: str,
    days_ms: list[int],
    staging: str,
    report: bool = True,
) -> dict[str, int]:
    """Merge staged fresh rows into the table's touched days.

    Returns inserted, updated and untouched counts when ``report`` is true;
    without a report the merge skips the two small counting jobs.
    """
    stored = store.read_summary_table(spark, table_path, spec.summary_schema)
    stored_rows = stored.count() if report else 0
    on_days = stored.where(F.col(store.PARTITION).isin(days_ms)).drop(store.PARTITION)
    merged = M.merge_with_change(on_days, fresh, spec.stat_columns)
    staged = store.stage(store.with_partition(merged), staging)
    counts = {}
    if report:
        changes = staged.groupBy("_change").agg(F.count(F.lit(1)).alias("n")).collect()
        counts = {r["_change"]: int(r["n"]) for r in changes}
    store.write_days(staged.drop("_change"), table_path)
    if not report:
        return {}
    updated = counts.get(M.UPDATE, 0)
    return {
        "inserted": counts.get(M.INSERT, 0),
        "updated": updated,
        "untouched": stored_rows - updated,
    }


def run_daily_feed(
    spark: SparkSession,
    spec: FeedSpec,
    readings: DataFrame,
    table_path: str,
    run_date: dt.date | str,
    tz: str,
    work_dir: str,
    quarantine_path: str,
) -> FeedRunReport:
    """Summarise one run day of a feed and upsert it into the feed's table.

    Steps: quarantine invalid readings with a reason; stage the fresh
    summaries; merge them with the stored partition of the run day only;
    replace that partition.  An empty day writes no summaries.
    """
    run_date = periods.as_date(run_date)
    report = FeedRunReport(spec.name)
    report.readings, report.rejected = quarantine_rejects(
        readings, spec, f"{quarantine_path}/feed={spec.name}/run_date={run_date.isoformat()}"
    )
    fresh, report.in_window, report.summaries = summarise_day(readings, spec, run_date, tz, f"{work_dir}/{spec.name}/fresh")
    if report.summaries == 0:
        report.untouched = store.read_summary_table(spark, table_path, spec.summary_schema).count()
        return report
    c = periods.midnight_ms(run_date, tz)
    changes = merge_days_into_table(spark, spec, fresh, table_path, [c], f"{work_dir}/{spec.name}/merged")
    report.inserted, report.updated, report.untouched = changes["inserted"], changes["updated"], changes["untouched"]
    return report


def run_concurrently(tasks: list[Callable[[], object]]) -> list:
    """Run independent Spark jobs from parallel threads; results in order, first error raised.

    Spark schedules the jobs of all threads together, so small jobs are not
    held behind large ones.  Every task is waited for before an error is
    raised, so no write is left running in the background.
    """
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = [pool.submit(t) for t in tasks]
        errors = [f.exception() for f in futures]
    for e in errors:
        if e is not None:
            raise e
    return [f.result() for f in futures]


def resolve(readings: dict[str, DataFrame]) -> None:
    """Bind every input's schema now, so a missing path fails before any write."""
    for name, df in readings.items():
        missing = [c for c in FEEDS[name].columns if c not in df.columns]
        if missing:
            raise ValueError(f"feed {name} lacks columns {missing}")


def daily_vitals(
    spark: SparkSession,
    readings: dict[str, DataFrame],
    table_paths: dict[str, str],
    run_date: dt.date | str,
    tz: str,
    work_dir: str,
    quarantine_path: str,
) -> list[FeedRunReport]:
    """Run the daily job for any subset of feeds with one shared run day."""
    resolve(readings)
    unknown = set(readings) - set(table_paths)
    if unknown:
        raise ValueError(f"no summary table given for {sorted(unknown)}")
    return run_concurrently(
        [
            lambda name=name, df=df: run_daily_feed(
                spark, FEEDS[name], df, table_paths[name], run_date, tz, f"{work_dir}/{name}", quarantine_path
            )
            for name, df in readings.items()
        ]
    )


def reports_frame(spark: SparkSession, reports: list[FeedRunReport], columns: list[str] | None = None) -> DataFrame:
    """The run reports as a small DataFrame (one row per feed)."""
    cols = columns or list(FeedRunReport.__dataclass_fields__)
    schema = ", ".join(f"{c} {'string' if c == 'feed' else 'bigint'}" for c in cols)
    return spark.createDataFrame([tuple(r.as_row()[c] for c in cols) for r in reports], schema)


def monthly_temperature(
    spark: SparkSession, readings: DataFrame, table_path: str, run_date: dt.date | str, tz: str, work_dir: str
) -> bool:
    """Upsert the month-to-date temperature row into the month table.

    Returns False (and writes nothing) when no value falls in the month.
    """
    fresh = store.stage(S.month_to_date(readings, run_date, tz), f"{work_dir}/fresh")
    if fresh.count() == 0:
        return False
    if store.path_exists(spark, table_path):
        stored = spark.read.schema(TEMP_AVG_MONTH_SCHEMA).parquet(table_path)
    else:
        stored = spark.createDataFrame([], TEMP_AVG_MONTH_SCHEMA)
    merged = store.stage(M.merge_month(stored, fresh), f"{work_dir}/merged")
    store.write_table(merged, table_path)
    return True


def word_count_job(lines: DataFrame, out_path: str, work_dir: str, col: str = "value") -> tuple[DataFrame, int]:
    """Count words, save ``(word,count)`` text lines; return counts and distinct words."""
    counts = store.stage(W.word_count(lines, col), f"{work_dir}/counts")
    W.as_text_lines(counts).write.mode("overwrite").text(out_path)
    return counts, counts.count()


def ingest_lines(feed_lines: DataFrame, out_path: str) -> DataFrame:
    """Parse and validate raw lines; write typed readings per feed and rejects.

    Layout: ``<out>/readings/<feed>`` typed tables, ``<out>/rejects`` with
    the original line and reason, ``<out>/all`` every non-empty line.
    Valid plus rejected rows equal the non-empty input lines.
    """
    spark = feed_lines.sparkSession
    ingested = store.stage(L.parse_feed_lines(feed_lines, keep=["line"]), f"{out_path}/all")
    for spec in FEEDS.values():
        L.typed_readings(ingested, spec).write.mode("overwrite").parquet(f"{out_path}/readings/{spec.name}")
    ingested.where(F.col("reject_reason").isNotNull()).select(
        "line_id", "feed", "line", "reject_reason"
    ).write.mode("overwrite").parquet(f"{out_path}/rejects")
    return spark.read.parquet(f"{out_path}/all").select(*L.INGEST_COLUMNS)


def daily_vitals_from_lines(
    spark: SparkSession,
    feed_lines: DataFrame,
    table_paths: dict[str, str],
    run_date: dt.date | str,
    tz: str,
    work_dir: str,
) -> list[dict]:
    """The four-feed daily run starting from raw JSON lines."""
    ingested = ingest_lines(feed_lines, f"{work_dir}/ingest")
    line_counts = {
        r["feed"]: (int(r["lines"]), int(r["rejected"]))
        for r in ingested.groupBy("feed")
        .agg(F.count(F.lit(1)).alias("lines"), F.count("reject_reason").alias("rejected"))
        .collect()
    }
    run_date = periods.as_date(run_date)
    c = periods.midnight_ms(run_date, tz)

    def one_feed(name: str, spec: FeedSpec) -> dict:
        # The feed's own typed table holds only its valid rows: no scan of the other feeds.
        readings = spark.read.schema(spec.schema).parquet(f"{work_dir}/ingest/readings/{name}")
        fresh, _, n = summarise_day(readings, spec, run_date, tz, f"{work_dir}/{name}/fresh")
        changes = {"inserted": 0, "updated": 0}
        if n:
            changes = merge_days_into_table(spark, spec, fresh, table_paths[name], [c], f"{work_dir}/{name}/merged")
        lines_n, rejected = line_counts.get(name, (0, 0))
        return {
            "feed": name, "lines": lines_n, "rejected": rejected, "summaries": n,
            "inserted": changes["inserted"], "updated": changes["updated"],
        }

    return run_concurrently([lambda n=name, s=spec: one_feed(n, s) for name, spec in FEEDS.items()])


def backfill_days(
    spark: SparkSession,
    spec: FeedSpec,
    readings: DataFrame,
    table_path: str,
    from_date: dt.date | str,
    to_date: dt.date | str,
    tz: str,
    work_dir: str,
) -> list[int]:
    """Recompute closed-day summaries of one feed for ``from_date..to_date`` and merge them.

    One scan and one ``groupBy(id, local date)`` covers the whole range; only
    the partitions of days in the range are rewritten.  Returns the days
    (epoch ms) in the range.
    """
    first, last = periods.as_date(from_date), periods.as_date(to_date)
    start, end = periods.midnight_ms(first, tz), periods.next_midnight_ms(last, tz)
    kept = R.between(readings, spec, start, end)
    history = S.daily_history(kept, spec, tz).drop("readings")
    fresh = store.stage(history, f"{work_dir}/fresh")
    days = [periods.midnight_ms(first + dt.timedelta(days=i), tz) for i in range((last - first).days + 1)]
    merge_days_into_table(spark, spec, fresh, table_path, days, f"{work_dir}/merged", report=False)
    return days


def backfill_temperature(
    spark: SparkSession,
    readings: DataFrame,
    table_path: str,
    from_date: dt.date | str,
    to_date: dt.date | str,
    tz: str,
    work_dir: str,
) -> list[int]:
    """Closed-day backfill of the temperature table (see :func:`backfill_days`)."""
    return backfill_days(spark, TEMPERATURE, readings, table_path, from_date, to_date, tz, work_dir)


def backfill_vitals(
    spark: SparkSession,
    readings: dict[str, DataFrame],
    table_paths: dict[str, str],
    from_date: dt.date | str,
    to_date: dt.date | str,
    tz: str,
    work_dir: str,
) -> DataFrame:
    """Closed-day backfill of several feeds' tables, all resolved before the first write.

    Returns every row of the tables afterwards in one shape, with what
    happened to it: inserted, updated or untouched.
    """
    resolve(readings)
    missing = set(readings) - set(table_paths)
    if missing:
        raise ValueError(f"no summary table given for {sorted(missing)}")
    days = run_concurrently(
        [
            lambda n=name, df=df: backfill_days(spark, FEEDS[n], df, table_paths[n], from_date, to_date, tz, f"{work_dir}/{n}")
            for name, df in readings.items()
        ]
    )[0]
    actions = F.create_map(*map(F.lit, (M.INSERT, "inserted", M.UPDATE, "updated", M.KEEP, "untouched")))

    def after(spec: FeedSpec) -> DataFrame:
        table = store.read_summary_table(spark, table_paths[spec.name], spec.summary_schema)
        rest = table.where(~F.col(store.PARTITION).isin(days)).withColumn("action", F.lit("untouched"))
        # What was written to the days of the range, with each row's change.
        merged = spark.read.parquet(f"{work_dir}/{spec.name}/merged").withColumn("action", actions[F.col("_change")])
        stats = {s.func if s.measure == spec.main_measure else "low": F.col(s.output) for s in spec.stats}
        names = {"avg": "avg_value", "max": "max_value", "min": "min_value", "low": "low_avg"}
        return rest.unionByName(merged.drop("_change")).select(
            F.lit(spec.name).alias("feed"),
            "id",
            "day",
            "daytime",
            *(stats.get(k, F.lit(None)).cast("double").alias(name) for k, name in names.items()),
            "action",
        )

    return reduce(DataFrame.unionByName, [after(FEEDS[name]) for name in readings])


def replay_temperature_days(
    spark: SparkSession,
    readings: DataFrame,
    table_path: str,
    from_date: dt.date | str,
    to_date: dt.date | str,
    tz: str,
    work_dir: str,
    progress_path: str,
) -> list[dt.date]:
    """Run the daily temperature job for each run date in order.

    Each run date's summaries count every later reading.  All run dates are
    summarised from one scan: each valid reading goes to the bucket of the
    local date of ``time - 1 ms`` (so a reading at exactly midnight belongs to
    the day before, as the strict cut-off demands), per-(id, bucket) states
    are built once, and a run date's summary is the merge of all buckets from
    that date on.  The table is then written once per run date, in order;
    a marker per finished date lets a restart resume at the first unfinished
    date.  Returns the dates written in this call.
    """
    first, last = periods.as_date(from_date), periods.as_date(to_date)
    dates = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    done = {d for d in dates if store.path_exists(spark, f"{progress_path}/{d.isoformat()}")}
    todo = [d for d in dates if d not in done]
    if not todo:
        return []
    c0 = periods.midnight_ms(first, tz)
    valid = R.valid_readings(R.since(readings, TEMPERATURE, c0), TEMPERATURE)
    bucket = periods.local_date(F.col("upTime") - F.lit(1), tz)
    # Buckets after the last run date all count toward every run date: fold them into one.
    capped = F.least(bucket, F.lit(last))
    states = valid.withColumn("b", capped).groupBy("id", "b").agg(
        F.sum("value").alias("s"), F.count("value").alias("n"), F.max("value").alias("mx"), F.min("value").alias("mn"),
        F.count(F.lit(1)).alias("rows"),
    )
    # Totals run from an id's latest date back.  Each holds for the run dates after the id's date before it.
    back = Window.partitionBy("id").orderBy(F.col("b").desc())
    so_far = back.rowsBetween(Window.unboundedPreceding, 0)
    running = states.select(
        "id",
        "b",
        F.lead("b").over(back).alias("before"),
        F.try_divide(F.sum("s").over(so_far), F.sum("n").over(so_far).cast("double")).alias("avg_temp_day"),
        F.max("mx").over(so_far).alias("max_temp"),
        F.min("mn").over(so_far).alias("min_temp"),
    )
    start = F.coalesce(F.date_add("before", 1), F.lit(first))
    expanded = running.withColumn("run_date", F.explode(F.sequence(start, F.col("b")))).where(F.col("run_date").isin(todo))
    fresh_all = expanded.select(
        "id",
        periods.ms_to_timestamp(periods.local_midnight_ms("run_date", tz)).alias("day"),
        periods.date_label("run_date").alias("daytime"),
        "avg_temp_day",
        "max_temp",
        "min_temp",
    )
    staged = store.stage(store.with_partition(fresh_all), f"{work_dir}/fresh")
    written = []
    for d in todo:
        c = periods.midnight_ms(d, tz)
        fresh = staged.where(F.col(store.PARTITION) == c).drop(store.PARTITION)
        merge_days_into_table(
            spark, TEMPERATURE, fresh, table_path, [c], f"{work_dir}/merged-{d.isoformat()}", report=False
        )
        spark.createDataFrame([(d.isoformat(),)], "run_date string").write.mode("overwrite").json(
            f"{progress_path}/{d.isoformat()}"
        )
        written.append(d)
    return written


def apply_fresh_to_day(
    spark: SparkSession,
    spec: FeedSpec,
    fresh: DataFrame,
    table_path: str,
    day_ms: int,
    work_dir: str,
    insert: bool = True,
    update: bool = True,
) -> None:
    """Insert new keys and/or update stored keys of one day, then replace that day.

    ``insert=True, update=False`` leaves stored keys alone; ``insert=False,
    update=True`` adds no row.
    """
    stored = store.read_summary_table(spark, table_path, spec.summary_schema)
    day = stored.where(F.col(store.PARTITION) == day_ms).drop(store.PARTITION)
    if insert and update:
        merged = M.upsert(day, fresh, spec.stat_columns)
    elif insert:
        merged = M.insert_new(day, fresh, spec.stat_columns)
    elif update:
        merged = M.update_existing(day, fresh, spec.stat_columns)
    else:
        return
    staged = store.stage(store.with_partition(merged), f"{work_dir}/merged")
    store.write_days(staged, table_path)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the default parameters, used by the tests.


def _job_sql() -> dict[str, str]:
    from vitalflow import defaults as D
    from vitalflow.operators.summaries import TEMPERATURE_MONTH_TO_DATE_SQL, _daily_sql, _valid_sql

    c = periods.midnight_ms(D.RUN_DATE)
    out = {}
    measures = ["avg_temp", "max_temp", "min_temp"]
    picks = ", ".join(f"CASE WHEN f.month IS NOT NULL THEN f.{m} ELSE s.{m} END AS {m}" for m in measures)
    out["monthly"] = f"""
SELECT coalesce(s.month, f.month) AS month, coalesce(s.daytime, f.daytime) AS daytime, {picks}
FROM temp_avg_month s FULL OUTER JOIN ({TEMPERATURE_MONTH_TO_DATE_SQL}) f ON s.month = f.month
"""
    lo = periods.midnight_ms(D.BACKFILL_FROM)
    hi = periods.next_midnight_ms(D.BACKFILL_TO)
    backfill_fresh = f"""
SELECT id, to_timestamp(dn * 86400) AS day, strftime(DATE '1970-01-01' + CAST(dn AS INTEGER), '%d%m%Y') AS daytime,
       avg(value) AS avg_temp_day, max(value) AS max_temp, min(value) AS min_temp
FROM (SELECT lower(id) AS id, CAST(floor(upTime / 86400000) AS BIGINT) AS dn, value FROM temperature_feed
      WHERE {_valid_sql(TEMPERATURE)} AND upTime >= {lo} AND upTime < {hi})
GROUP BY id, dn
"""
    out["backfill"] = M.upsert_sql(TEMPERATURE, backfill_fresh)
    parts = []
    for spec in FEEDS.values():
        high, low, extremes = spec.main_measure, spec.low_measure or "NULL::DOUBLE", spec.low_measure is None
        most, least = (f"{f}({high})" if extremes else "NULL::DOUBLE" for f in ("max", "min"))
        stored = spec.stat_columns + ["NULL::DOUBLE"] if extremes else [spec.stat_columns[0], "NULL::DOUBLE", "NULL::DOUBLE", spec.stat_columns[1]]
        values = ["avg_value", "max_value", "min_value", "low_avg"]
        parts.append(f"""
SELECT '{spec.name}' AS feed, coalesce(s.id, f.id) AS id, coalesce(s.day, f.day) AS day, coalesce(s.daytime, f.daytime) AS daytime,
  {", ".join(f"CASE WHEN f.id IS NOT NULL THEN f.{v} ELSE s.{v} END AS {v}" for v in values)},
  CASE WHEN s.id IS NULL THEN 'inserted' WHEN f.id IS NULL THEN 'untouched' ELSE 'updated' END AS action
FROM (SELECT id, day, daytime, {", ".join(f"{c} AS {v}" for c, v in zip(stored, values))} FROM {spec.table}) s
FULL JOIN (SELECT lower(id) AS id, to_timestamp({spec.time_col} // 86400000 * 86400) AS day, strftime(make_timestamp({spec.time_col} // 86400000 * 86400000000), '%d%m%Y') AS daytime,
    avg({high}) AS avg_value, {most} AS max_value, {least} AS min_value, avg({low}) AS low_avg
  FROM {spec.feed_table} WHERE {_valid_sql(spec)} AND {spec.time_col} >= {lo} AND {spec.time_col} < {hi} GROUP BY 1, 2, 3) f
ON s.id = f.id AND s.day = f.day""")
    out["backfill_vitals"] = " UNION ALL ".join(parts)
    days = [D.REPLAY_FROM + dt.timedelta(days=i) for i in range((D.REPLAY_TO - D.REPLAY_FROM).days + 1)]
    replay_fresh = " UNION ALL ".join(
        f"({_daily_sql(TEMPERATURE, f'upTime > {periods.midnight_ms(d)}', periods.midnight_ms(d), periods.day_label(d))})"
        for d in days
    )
    out["replay"] = M.upsert_sql(TEMPERATURE, replay_fresh)
    reports = []
    for spec in FEEDS.values():
        fresh, _ = M._sql_parts(spec)
        any_value = " OR ".join(f"{m} IS NOT NULL" for m in spec.measures)
        reports.append(f"""
SELECT '{spec.name}' AS feed,
  (SELECT count(*) FROM {spec.feed_table}) AS readings,
  (SELECT count(*) FROM {spec.feed_table} WHERE NOT ({_valid_sql(spec)})
      OR id IS NULL OR {spec.time_col} IS NULL OR NOT ({any_value})) AS rejected,
  (SELECT count(*) FROM {spec.feed_table} WHERE {_valid_sql(spec)} AND {spec.time_col} > {c}) AS in_window,
  (SELECT count(*) FROM ({fresh})) AS summaries,
  (SELECT count(*) FROM ({fresh}) f ANTI JOIN {spec.table} s ON s.id = f.id AND s.day = f.day) AS inserted,
  (SELECT count(*) FROM ({fresh}) f SEMI JOIN {spec.table} s ON s.id = f.id AND s.day = f.day) AS updated,
  (SELECT count(*) FROM {spec.table}) -
  (SELECT count(*) FROM ({fresh}) f SEMI JOIN {spec.table} s ON s.id = f.id AND s.day = f.day) AS untouched
""")
    out["vitals"] = " UNION ALL ".join(f"({r})" for r in reports)
    return out


_SQL = _job_sql()
MONTHLY_TEMPERATURE_JOB_SQL = _SQL["monthly"]
BACKFILL_DAILY_TEMPERATURE_SQL = _SQL["backfill"]
BACKFILL_DAILY_VITALS_SQL = _SQL["backfill_vitals"]
UPSERT_REPLAY_DAYS_SQL = _SQL["replay"]
DAILY_VITALS_JOB_SQL = _SQL["vitals"]

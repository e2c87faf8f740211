"""Ready-to-run queries over a folder of Parquet tables.

Each function takes a ``SparkSession`` and the folder holding the tables
(``temperature_feed.parquet``, ``temp_avg_day.parquet``, ``feed_lines.parquet``
and so on) and returns a DataFrame.  Parameters take the defaults of
:mod:`vitalflow.defaults`; call the operators in :mod:`vitalflow.operators`
and the jobs in :mod:`vitalflow.plans.jobs` directly to choose others.

Jobs that write tables seed a private copy of the stored table in a fresh
folder under the session's shared work folder (``spark.checkpoint.dir``),
run against it and return the table as it stands afterwards; the source
folder is only ever read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow import defaults as D
from vitalflow.feeds import BLOOD_PRESSURE, FEEDS, HEART_RATE, SPO2, TEMPERATURE, FeedSpec
from vitalflow.functions import periods
from vitalflow.operators import (
    anomaly,
    change_points,
    means,
    merge,
    overlaps,
    profiling,
    readings,
    reconcile,
    rollup,
    sessions,
    summaries,
    timeline,
    trends,
    words,
)
from vitalflow.operators import lines as line_ops
from vitalflow.plans import jobs, store, versions
from vitalflow.sources import json_lines, tables, text
from vitalflow.streaming import alerts as stream_alerts
from vitalflow.streaming import daily as stream_daily
from vitalflow.streaming import jobs as stream_jobs
from vitalflow.streaming import sources as stream_sources


def _feed(spark: SparkSession, tables_dir: str, spec: FeedSpec) -> DataFrame:
    return tables.read_table(spark, tables_dir, spec.feed_table)


def _feeds(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return tables.read_feeds(spark, tables_dir)


def _stored(spark: SparkSession, tables_dir: str, spec: FeedSpec) -> DataFrame:
    return tables.read_table(spark, tables_dir, spec.table)


def _seed_table(spark: SparkSession, tables_dir: str, spec: FeedSpec, work: str) -> str:
    """Copy the stored summary table into a writable, day-partitioned folder."""
    path = f"{work}/tables/{spec.table}"
    store.create_table(_stored(spark, tables_dir, spec), path)
    return path


def _table(spark: SparkSession, path: str, spec: FeedSpec) -> DataFrame:
    return store.read_summary_table(spark, path, spec.summary_schema).select(*spec.summary_schema.fieldNames())


def _fresh(spark: SparkSession, tables_dir: str, spec: FeedSpec) -> DataFrame:
    return summaries.daily_summary(_feed(spark, tables_dir, spec), spec, D.RUN_DATE, D.TZ)


# --- Daily summaries -------------------------------------------------------


def temperature_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, max and min temperature per id since the run day's midnight."""
    return _fresh(spark, tables_dir, TEMPERATURE)


def heart_rate_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, max and min heart rate per id since the run day's midnight."""
    return _fresh(spark, tables_dir, HEART_RATE)


def spo2_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, max and min SpO2 per id since the run day's midnight."""
    return _fresh(spark, tables_dir, SPO2)


def blood_pressure_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Independent systolic and diastolic means per id since the run day's midnight."""
    return _fresh(spark, tables_dir, BLOOD_PRESSURE)


def temperature_daily_bounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature summary per id for exactly one local calendar day."""
    return summaries.daily_summary(_feed(spark, tables_dir, TEMPERATURE), TEMPERATURE, D.RUN_DATE, D.TZ, bounded=True)


def lookback_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature summary keyed n days before the run date, counting every later reading."""
    return summaries.lookback_summary(_feed(spark, tables_dir, TEMPERATURE), TEMPERATURE, D.RUN_DATE, D.LOOKBACK_DAYS, D.TZ)


def temperature_month_to_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One global temperature row since the start of the run month."""
    return summaries.month_to_date(_feed(spark, tables_dir, TEMPERATURE), D.RUN_DATE, D.TZ)


def temperature_month_to_date_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-to-date temperature statistics per valid id."""
    return summaries.month_to_date_by_id(_feed(spark, tables_dir, TEMPERATURE), D.RUN_DATE, D.TZ)


def temperature_daily_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature statistics per id and local calendar day over the whole feed."""
    return summaries.daily_history(_feed(spark, tables_dir, TEMPERATURE), TEMPERATURE, D.TZ)


def heart_rate_daily_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heart-rate statistics per id and local calendar day over the whole feed."""
    return summaries.daily_history(_feed(spark, tables_dir, HEART_RATE), HEART_RATE, D.TZ)


def spo2_daily_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SpO2 statistics per id and local calendar day over the whole feed."""
    return summaries.daily_history(_feed(spark, tables_dir, SPO2), SPO2, D.TZ)


def blood_pressure_daily_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blood-pressure means per id and local calendar day over the whole feed."""
    return summaries.daily_history(_feed(spark, tables_dir, BLOOD_PRESSURE), BLOOD_PRESSURE, D.TZ)


def daily_vitals_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run day's four summaries side by side, one row per id."""
    return summaries.daily_wide(_feeds(spark, tables_dir), D.RUN_DATE, D.TZ)


# --- Readings over time ----------------------------------------------------


def vitals_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """At each moment an id was measured, the latest known value of every vital sign."""
    return timeline.vitals_timeline(_feeds(spark, tables_dir))


def hourly_vitals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every id's vital signs at full hours, interpolated over gaps of up to six hours."""
    return timeline.hourly_vitals(_feeds(spark, tables_dir))


def monitoring_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each id's stretches of readings without a gap of over 24 hours, with readings per feed."""
    return sessions.monitoring_sessions(_feeds(spark, tables_dir))


def fever_with_low_oxygen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of time in which an id had fever and low blood oxygen at once."""
    return overlaps.fever_with_low_oxygen(_feed(spark, tables_dir, TEMPERATURE), _feed(spark, tables_dir, SPO2))


def vital_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where an id's vital sign shifted lastingly to another level."""
    return change_points.change_points(_feeds(spark, tables_dir))


def vitals_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings, means and distinct ids by day, month and overall, from daily states stored once."""
    states = rollup.daily_states(_feeds(spark, tables_dir), D.TZ)
    return rollup.rollup(store.stage(states, f"{store.new_work_dir(spark, 'vitals_rollup')}/daily"))


def daily_vitals_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored daily mean beside the id's own mean over the seven days before."""
    return trends.daily_vitals_trend({name: _stored(spark, tables_dir, spec) for name, spec in FEEDS.items()}, tz=D.TZ)


# --- Means -----------------------------------------------------------------


def mergeable_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly mean temperature per id rolled up from daily (sum, count) states."""
    return means.monthly_mean(_feed(spark, tables_dir, TEMPERATURE), D.TZ)


def integer_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of truncated temperature values per id for the run day."""
    return means.integer_mean(_feed(spark, tables_dir, TEMPERATURE), D.RUN_DATE, D.TZ)


# --- Row-level operators ---------------------------------------------------


def conform_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four feeds bound by name into one long table, nothing filtered."""
    return readings.conform_all(_feeds(spark, tables_dir))


def filter_since_midnight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature rows strictly after the run day's local midnight."""
    return readings.filter_since_midnight(_feed(spark, tables_dir, TEMPERATURE), TEMPERATURE, D.RUN_DATE, D.TZ)


def drop_short_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature rows whose id is not null and has at least ten characters."""
    return readings.drop_short_ids(_feed(spark, tables_dir, TEMPERATURE))


def validate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading labelled with its first failure; rejects written apart from valid rows."""
    work = store.new_work_dir(spark, "validate_readings")
    labelled = store.stage(readings.validate_long(readings.conform_all(_feeds(spark, tables_dir))), f"{work}/all")
    labelled.where(F.col("reject_reason").isNull()).write.parquet(f"{work}/valid")
    labelled.where(F.col("reject_reason").isNotNull()).write.parquet(f"{work}/rejects")
    return labelled


# --- Sources ---------------------------------------------------------------


def _scan(spark: SparkSession, tables_dir: str, spec: FeedSpec) -> DataFrame:
    return json_lines.scan_feed_lines(tables.read_table(spark, tables_dir, "feed_lines"), spec)


def scan_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature JSON lines read with the fixed schema; malformed lines kept visible."""
    return _scan(spark, tables_dir, TEMPERATURE)


def scan_heart_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heart-rate JSON lines read with the fixed schema."""
    return _scan(spark, tables_dir, HEART_RATE)


def scan_spo2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SpO2 JSON lines read with the fixed schema."""
    return _scan(spark, tables_dir, SPO2)


def scan_blood_pressure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blood-pressure JSON lines read with the fixed schema."""
    return _scan(spark, tables_dir, BLOOD_PRESSURE)


def scan_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain text lines, one string per line, exactly as stored."""
    return text.scan_text_lines(tables.read_table(spark, tables_dir, "text_lines"))


def ingest_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines parsed, validated and split into typed readings and rejects."""
    work = store.new_work_dir(spark, "ingest_feed_lines")
    return jobs.ingest_lines(tables.read_table(spark, tables_dir, "feed_lines"), work)


# --- Profiles --------------------------------------------------------------


def readings_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid readings, distinct ids and repeats per feed and local date."""
    return profiling.readings_per_day(_feeds(spark, tables_dir), D.TZ)


def reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid readings per feed and reason."""
    return profiling.reject_reason_counts(_feeds(spark, tables_dir))


def id_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid ids written in more than one letter case."""
    return profiling.id_spelling_variants(_feeds(spark, tables_dir))


def window_edge_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid readings at the run day's cut-off, in the day and after it."""
    return profiling.window_edge_readings(_feeds(spark, tables_dir), D.RUN_DATE, D.TZ)


def duplicate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeated rows per feed."""
    return profiling.duplicate_readings(_feeds(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid raw lines per feed and reading date that arrived after the date ended."""
    lines = tables.read_table(spark, tables_dir, "feed_lines")
    return profiling.late_arrivals(line_ops.parse_feed_lines(lines, keep=["received_at"]), D.TZ)


def summary_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and local day: ids with readings against ids in the stored summary table."""
    stored = {name: _stored(spark, tables_dir, spec) for name, spec in FEEDS.items()}
    return profiling.summary_coverage(_feeds(spark, tables_dir), stored, D.TZ)


def feed_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: latest landed reading and arrival, and typical arrival delay."""
    lines = tables.read_table(spark, tables_dir, "feed_lines")
    return profiling.feed_freshness(line_ops.parse_feed_lines(lines, keep=["received_at"]))


def approx_distinct_ids_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct valid ids per feed and local date."""
    return profiling.approx_distinct_ids_per_day(_feeds(spark, tables_dir), D.TZ)


def approx_temperature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of each id's run-day temperature."""
    return profiling.temperature_quantiles(_feed(spark, tables_dir, TEMPERATURE), D.RUN_DATE, D.TZ)


def approx_heart_rate_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate heart-rate percentiles per local date, all ids together."""
    return profiling.heart_rate_percentiles(_feed(spark, tables_dir, HEART_RATE), D.TZ)


def reading_anomaly_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings far outside their own id's normal range."""
    return anomaly.flag_anomalies(_feeds(spark, tables_dir))


# --- Words -----------------------------------------------------------------


def _text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, "text_lines")


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case-sensitive occurrences of every word in the text lines."""
    return words.word_count(_text_lines(spark, tables_dir))


def distinct_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of distinct words in the text lines."""
    return words.distinct_word_count(_text_lines(spark, tables_dir))


def word_count_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word occurrences over the document corpus, cut into lines first."""
    return words.document_word_count(tables.read_table(spark, tables_dir, "documents"))


def approx_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most frequent words with their counts."""
    return words.top_words(_text_lines(spark, tables_dir), D.TOP_WORDS)


def word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts saved as ``(word,count)`` text lines; returns the counts."""
    work = store.new_work_dir(spark, "word_count_job")
    counts, _ = jobs.word_count_job(_text_lines(spark, tables_dir), f"{work}/word_counts", work)
    return counts


# --- Lookups, classification and merges ------------------------------------


def _stored_day(spark: SparkSession, tables_dir: str, spec: FeedSpec) -> DataFrame:
    c = periods.midnight_ms(D.RUN_DATE, D.TZ)
    return _stored(spark, tables_dir, spec).where(F.unix_millis("day") == F.lit(c))


def _lookup(spark: SparkSession, tables_dir: str, spec: FeedSpec) -> DataFrame:
    return merge.lookup(_fresh(spark, tables_dir, spec), _stored_day(spark, tables_dir, spec))


def lookup_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored temp_avg_day row (found, daytime) for each fresh key of the run day."""
    return _lookup(spark, tables_dir, TEMPERATURE)


def lookup_heart_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored heart_rate_avg row for each fresh key of the run day."""
    return _lookup(spark, tables_dir, HEART_RATE)


def lookup_spo2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored spo2_avg row for each fresh key of the run day."""
    return _lookup(spark, tables_dir, SPO2)


def lookup_blood_pressure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored blood_pressure_avg row for each fresh key of the run day."""
    return _lookup(spark, tables_dir, BLOOD_PRESSURE)


def classify_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fresh key of the four feeds labelled insert or update."""
    parts = [
        merge.classify(_fresh(spark, tables_dir, spec), _stored_day(spark, tables_dir, spec)).select(
            F.lit(spec.name).alias("feed"), "id", "day", "action"
        )
        for spec in FEEDS.values()
    ]
    return reduce(DataFrame.unionByName, parts)


def _apply(spark: SparkSession, tables_dir: str, spec: FeedSpec, insert: bool, update: bool, name: str) -> DataFrame:
    work = store.new_work_dir(spark, name)
    path = _seed_table(spark, tables_dir, spec, work)
    fresh = _fresh(spark, tables_dir, spec)
    jobs.apply_fresh_to_day(
        spark, spec, fresh, path, periods.midnight_ms(D.RUN_DATE, D.TZ), work, insert=insert, update=update
    )
    return _table(spark, path, spec)


def insert_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """temp_avg_day after adding the run day's new keys only."""
    return _apply(spark, tables_dir, TEMPERATURE, True, False, "insert_temperature")


def update_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """temp_avg_day after replacing the measures of matched keys only."""
    return _apply(spark, tables_dir, TEMPERATURE, False, True, "update_temperature")


def insert_heart_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """heart_rate_avg after adding the run day's new keys only."""
    return _apply(spark, tables_dir, HEART_RATE, True, False, "insert_heart_rate")


def update_heart_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """heart_rate_avg after replacing the measures of matched keys only."""
    return _apply(spark, tables_dir, HEART_RATE, False, True, "update_heart_rate")


def insert_spo2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """spo2_avg after adding the run day's new keys only."""
    return _apply(spark, tables_dir, SPO2, True, False, "insert_spo2")


def update_spo2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """spo2_avg after replacing the measures of matched keys only."""
    return _apply(spark, tables_dir, SPO2, False, True, "update_spo2")


def insert_blood_pressure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """blood_pressure_avg after adding the run day's new keys only."""
    return _apply(spark, tables_dir, BLOOD_PRESSURE, True, False, "insert_blood_pressure")


def update_blood_pressure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """blood_pressure_avg after replacing the measures of matched keys only."""
    return _apply(spark, tables_dir, BLOOD_PRESSURE, False, True, "update_blood_pressure")


# --- Jobs ------------------------------------------------------------------


def _daily_job(spark: SparkSession, tables_dir: str, spec: FeedSpec) -> DataFrame:
    work = store.new_work_dir(spark, f"daily_{spec.name}_job")
    path = _seed_table(spark, tables_dir, spec, work)
    jobs.run_daily_feed(
        spark, spec, _feed(spark, tables_dir, spec), path, D.RUN_DATE, D.TZ, f"{work}/run", f"{work}/quarantine"
    )
    return _table(spark, path, spec)


def daily_temperature_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """temp_avg_day after summarising and upserting one run day of temperature."""
    return _daily_job(spark, tables_dir, TEMPERATURE)


def daily_heart_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """heart_rate_avg after summarising and upserting one run day of heart rate."""
    return _daily_job(spark, tables_dir, HEART_RATE)


def daily_spo2_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """spo2_avg after summarising and upserting one run day of SpO2."""
    return _daily_job(spark, tables_dir, SPO2)


def daily_blood_pressure_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """blood_pressure_avg after summarising and upserting one run day of blood pressure."""
    return _daily_job(spark, tables_dir, BLOOD_PRESSURE)


def daily_vitals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report of the daily run over all four feeds with one shared run day."""
    work = store.new_work_dir(spark, "daily_vitals_job")
    paths = dict(
        zip(FEEDS, jobs.run_concurrently([lambda s=spec: _seed_table(spark, tables_dir, s, work) for spec in FEEDS.values()]))
    )
    reports = jobs.daily_vitals(
        spark, _feeds(spark, tables_dir), paths, D.RUN_DATE, D.TZ, f"{work}/run", f"{work}/quarantine"
    )
    return jobs.reports_frame(spark, reports)


def daily_vitals_from_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report of the four-feed daily run started from raw JSON lines."""
    work = store.new_work_dir(spark, "daily_vitals_from_lines")
    paths = dict(
        zip(FEEDS, jobs.run_concurrently([lambda s=spec: _seed_table(spark, tables_dir, s, work) for spec in FEEDS.values()]))
    )
    rows = jobs.daily_vitals_from_lines(
        spark, tables.read_table(spark, tables_dir, "feed_lines"), paths, D.RUN_DATE, D.TZ, f"{work}/run"
    )
    cols = ["feed", "lines", "rejected", "summaries", "inserted", "updated"]
    schema = ", ".join(f"{c} {'string' if c == 'feed' else 'bigint'}" for c in cols)
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schema)


def monthly_temperature_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """temp_avg_month after upserting the run month's temperature row."""
    work = store.new_work_dir(spark, "monthly_temperature_job")
    path = f"{work}/tables/temp_avg_month"
    store.write_table(tables.read_table(spark, tables_dir, "temp_avg_month"), path)
    jobs.monthly_temperature(spark, _feed(spark, tables_dir, TEMPERATURE), path, D.RUN_DATE, D.TZ, f"{work}/run")
    return spark.read.schema(tables.TEMP_AVG_MONTH_SCHEMA).parquet(path)


def backfill_daily_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """temp_avg_day after recomputing closed days of a past range."""
    work = store.new_work_dir(spark, "backfill_daily_temperature")
    path = _seed_table(spark, tables_dir, TEMPERATURE, work)
    jobs.backfill_temperature(
        spark, _feed(spark, tables_dir, TEMPERATURE), path, D.BACKFILL_FROM, D.BACKFILL_TO, D.TZ, f"{work}/run"
    )
    return _table(spark, path, TEMPERATURE)


def backfill_daily_vitals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four summary tables after recomputing closed days of a past range, with what happened to each row."""
    work = store.new_work_dir(spark, "backfill_daily_vitals")
    feeds = _feeds(spark, tables_dir)
    paths = dict(zip(FEEDS, jobs.run_concurrently([lambda s=s: _seed_table(spark, tables_dir, s, work) for s in FEEDS.values()])))
    return jobs.backfill_vitals(spark, feeds, paths, D.BACKFILL_FROM, D.BACKFILL_TO, D.TZ, f"{work}/run")


def summary_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value the four summary tables had, as lines arrived day by day, with the time it was valid."""
    path = store.new_work_dir(spark, "summary_versions")
    versions.start_versions({name: _stored(spark, tables_dir, spec) for name, spec in FEEDS.items()}, path)
    versions.add_versions(tables.read_table(spark, tables_dir, "feed_lines"), path, D.TZ)
    return versions.read_versions(spark, path)


def upsert_replay_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """temp_avg_day after replaying the daily temperature job over a range of run dates."""
    work = store.new_work_dir(spark, "upsert_replay_days")
    path = _seed_table(spark, tables_dir, TEMPERATURE, work)
    jobs.replay_temperature_days(
        spark, _feed(spark, tables_dir, TEMPERATURE), path, D.REPLAY_FROM, D.REPLAY_TO, D.TZ,
        f"{work}/run", f"{work}/progress",
    )
    return _table(spark, path, TEMPERATURE)


def reconcile_temperature_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored temperature summary beside a recomputation for its closed day."""
    return reconcile.reconcile(_stored(spark, tables_dir, TEMPERATURE), _feed(spark, tables_dir, TEMPERATURE), D.TZ)


# --- Streaming -------------------------------------------------------------


def _lines_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_sources.feed_lines_stream(spark, stream_sources.table_path(tables_dir, "feed_lines"))


def streaming_ingest_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines parsed and validated as they arrive; the final output."""
    work = store.new_work_dir(spark, "streaming_ingest_feed_lines")
    stream_jobs.start_ingest(_lines_stream(spark, tables_dir), f"{work}/out", f"{work}/checkpoint").awaitTermination()
    return stream_jobs.ingested_result(spark, f"{work}/out")


def streaming_reject_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running counts of rejected raw lines per feed and reason; the final counts."""
    work = store.new_work_dir(spark, "streaming_reject_counts")
    stream_jobs.start_reject_counts(_lines_stream(spark, tables_dir), f"{work}/out", f"{work}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{work}/out")


def streaming_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running word counts over text lines read as a stream; the final counts."""
    work = store.new_work_dir(spark, "streaming_word_count")
    lines = stream_sources.text_lines_stream(spark, stream_sources.table_path(tables_dir, "text_lines"))
    stream_jobs.start_word_count(lines, f"{work}/out", f"{work}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{work}/out")


def streaming_temperature_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-id daily temperature statistics from the raw stream, with allowed lateness."""
    work = store.new_work_dir(spark, "streaming_temperature_daily")
    stream_jobs.start_temperature_daily(
        _lines_stream(spark, tables_dir), f"{work}/out", f"{work}/checkpoint", D.TZ, D.LATENESS
    ).awaitTermination()
    return stream_jobs.temperature_daily_result(spark, f"{work}/out")


def streaming_daily_vitals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily statistics of all four feeds from the raw stream, with allowed lateness."""
    work = store.new_work_dir(spark, "streaming_daily_vitals")
    stream_daily.start_daily_vitals(
        _lines_stream(spark, tables_dir), f"{work}/out", f"{work}/checkpoint", D.TZ, D.LATENESS
    ).awaitTermination()
    return stream_daily.daily_vitals_result(spark, f"{work}/out")


def streaming_temperature_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """temp_avg_day kept current from the raw temperature stream; the final table."""
    work = store.new_work_dir(spark, "streaming_temperature_upsert")
    path = _seed_table(spark, tables_dir, TEMPERATURE, work)
    stream_jobs.start_temperature_upsert(
        _lines_stream(spark, tables_dir), path, f"{work}/run", f"{work}/checkpoint", D.TZ
    ).awaitTermination()
    return _table(spark, path, TEMPERATURE)


def streaming_vital_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading outside its normal range, raised once as its line arrives."""
    work = store.new_work_dir(spark, "streaming_vital_alerts")
    stream_alerts.start_vital_alerts(_lines_stream(spark, tables_dir), f"{work}/out", f"{work}/checkpoint").awaitTermination()
    return stream_alerts.alerts(spark, f"{work}/out")

"""Each query with reference SQL gives the same rows as DuckDB over the same tables."""

import pytest

from tests.helpers import duckdb_rows, normalised, same_rows, scale_dir
from vitalflow import queries as Q
from vitalflow.operators import (
    change_points,
    means,
    merge,
    overlaps,
    profiling,
    readings,
    reconcile,
    sessions,
    summaries,
    timeline,
    trends,
    words,
)
from vitalflow.plans import jobs
from vitalflow.sources import text

CASES = [
    (Q.temperature_daily, summaries.TEMPERATURE_DAILY_SQL),
    (Q.heart_rate_daily, summaries.HEART_RATE_DAILY_SQL),
    (Q.spo2_daily, summaries.SPO2_DAILY_SQL),
    (Q.blood_pressure_daily, summaries.BLOOD_PRESSURE_DAILY_SQL),
    (Q.temperature_daily_bounded, summaries.TEMPERATURE_DAILY_BOUNDED_SQL),
    (Q.lookback_summary, summaries.LOOKBACK_SUMMARY_SQL),
    (Q.temperature_month_to_date, summaries.TEMPERATURE_MONTH_TO_DATE_SQL),
    (Q.temperature_month_to_date_by_id, summaries.TEMPERATURE_MONTH_TO_DATE_BY_ID_SQL),
    (Q.temperature_daily_history, summaries.TEMPERATURE_DAILY_HISTORY_SQL),
    (Q.heart_rate_daily_history, summaries.HEART_RATE_DAILY_HISTORY_SQL),
    (Q.spo2_daily_history, summaries.SPO2_DAILY_HISTORY_SQL),
    (Q.blood_pressure_daily_history, summaries.BLOOD_PRESSURE_DAILY_HISTORY_SQL),
    (Q.daily_vitals_wide, summaries.DAILY_VITALS_WIDE_SQL),
    (Q.integer_mean, means.INTEGER_MEAN_SQL),
    (Q.mergeable_mean, means.MERGEABLE_MEAN_SQL),
    (Q.readings_per_day, profiling.READINGS_PER_DAY_SQL),
    (Q.reject_reason_counts, profiling.REJECT_REASON_COUNTS_SQL),
    (Q.id_spelling_variants, profiling.ID_SPELLING_VARIANTS_SQL),
    (Q.window_edge_readings, profiling.WINDOW_EDGE_READINGS_SQL),
    (Q.duplicate_readings, profiling.DUPLICATE_READINGS_SQL),
    (Q.summary_coverage, profiling.SUMMARY_COVERAGE_SQL),
    (Q.word_count, words.WORD_COUNT_SQL),
    (Q.distinct_word_count, words.DISTINCT_WORD_COUNT_SQL),
    (Q.word_count_documents, words.WORD_COUNT_DOCUMENTS_SQL),
    (Q.conform_readings, readings.CONFORM_READINGS_SQL),
    (Q.validate_readings, readings.VALIDATE_READINGS_SQL),
    (Q.filter_since_midnight, readings.FILTER_SINCE_MIDNIGHT_SQL),
    (Q.drop_short_ids, readings.DROP_SHORT_IDS_SQL),
    (Q.scan_text, text.SCAN_TEXT_SQL),
    (Q.lookup_temperature, merge.LOOKUP_TEMPERATURE_SQL),
    (Q.lookup_heart_rate, merge.LOOKUP_HEART_RATE_SQL),
    (Q.lookup_spo2, merge.LOOKUP_SPO2_SQL),
    (Q.lookup_blood_pressure, merge.LOOKUP_BLOOD_PRESSURE_SQL),
    (Q.classify_changes, merge.CLASSIFY_CHANGES_SQL),
    (Q.insert_temperature, merge.INSERT_TEMPERATURE_SQL),
    (Q.insert_heart_rate, merge.INSERT_HEART_RATE_SQL),
    (Q.insert_spo2, merge.INSERT_SPO2_SQL),
    (Q.insert_blood_pressure, merge.INSERT_BLOOD_PRESSURE_SQL),
    (Q.update_temperature, merge.UPDATE_TEMPERATURE_SQL),
    (Q.update_heart_rate, merge.UPDATE_HEART_RATE_SQL),
    (Q.update_spo2, merge.UPDATE_SPO2_SQL),
    (Q.update_blood_pressure, merge.UPDATE_BLOOD_PRESSURE_SQL),
    (Q.daily_temperature_job, merge.DAILY_TEMPERATURE_JOB_SQL),
    (Q.daily_heart_rate_job, merge.DAILY_HEART_RATE_JOB_SQL),
    (Q.daily_spo2_job, merge.DAILY_SPO2_JOB_SQL),
    (Q.daily_blood_pressure_job, merge.DAILY_BLOOD_PRESSURE_JOB_SQL),
    (Q.daily_vitals_job, jobs.DAILY_VITALS_JOB_SQL),
    (Q.monthly_temperature_job, jobs.MONTHLY_TEMPERATURE_JOB_SQL),
    (Q.backfill_daily_temperature, jobs.BACKFILL_DAILY_TEMPERATURE_SQL),
    (Q.upsert_replay_days, jobs.UPSERT_REPLAY_DAYS_SQL),
    (Q.reconcile_temperature_summaries, reconcile.RECONCILE_TEMPERATURE_SUMMARIES_SQL),
    (Q.vitals_timeline, timeline.VITALS_TIMELINE_SQL),
    (Q.hourly_vitals, timeline.HOURLY_VITALS_SQL),
    (Q.monitoring_sessions, sessions.MONITORING_SESSIONS_SQL),
    (Q.fever_with_low_oxygen, overlaps.FEVER_WITH_LOW_OXYGEN_SQL),
    (Q.vital_change_points, change_points.VITAL_CHANGE_POINTS_SQL),
    (Q.backfill_daily_vitals, jobs.BACKFILL_DAILY_VITALS_SQL),
    (Q.daily_vitals_trend, trends.DAILY_VITALS_TREND_SQL),
    (Q.streaming_word_count, words.WORD_COUNT_SQL),
    (Q.word_count_job, words.WORD_COUNT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, data_root, scale, query, sql):
    tables_dir = scale_dir(data_root, scale)
    got = normalised(tuple(r) for r in query(spark, tables_dir).collect())
    want = normalised(duckdb_rows(sql, tables_dir))
    assert len(got) == len(want)
    assert same_rows(got, want), [(a, b) for a, b in zip(got, want) if a != b][:3]

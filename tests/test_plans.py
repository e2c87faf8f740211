"""Physical plan checks: pushed filters, pruned scans, one shuffle, no Python in the hot path."""

import re

from vitalflow import queries as Q


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_daily_summary_pushes_cutoff_and_shuffles_once(spark, sf001):
    df = Q.temperature_daily(spark, sf001)
    text = formatted(df)
    assert "GreaterThan(upTime," in text
    assert "ReadSchema: struct<id:string,upTime:bigint,value:double>" in text
    assert text.count("hashpartitioning(") == 1
    assert "Python" not in text and "ArrowEval" not in text


def test_wide_summary_is_one_shuffle_for_four_feeds(spark, sf001):
    text = formatted(Q.daily_vitals_wide(spark, sf001))
    assert text.count("hashpartitioning(") == 1
    assert len(re.findall(r"\n\(\d+\) Scan parquet", text)) == 4
    assert "SortMergeJoin" not in text and "BroadcastHashJoin" not in text


def test_lookup_prunes_stored_table_to_run_day(spark, sf001):
    text = formatted(Q.lookup_temperature(spark, sf001))
    assert "EqualTo(day," in text
    assert "Python" not in text


def test_no_python_in_summary_and_profile_plans(spark, sf001):
    for q in (Q.readings_per_day, Q.duplicate_readings, Q.word_count, Q.mergeable_mean, Q.integer_mean,
              Q.reject_reason_counts, Q.approx_temperature_quantiles, Q.reading_anomaly_model, Q.ingest_feed_lines):
        text = formatted(q(spark, sf001))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "FlatMapGroupsInPandas" not in text, q.__name__


def test_anomaly_join_is_salted(spark, sf001):
    text = formatted(Q.reading_anomaly_model(spark, sf001))
    assert "salt" in text


def test_filters_do_not_copy_the_parse_of_raw_lines(spark, sf001):
    from vitalflow.feeds import TEMPERATURE
    from vitalflow.operators import lines as L
    from vitalflow.operators import readings as R
    from vitalflow.sources.json_lines import scan_feed_lines
    from vitalflow.sources.tables import read_table

    def parses(df) -> int:
        return formatted(df).count("from_json(")

    lines = read_table(spark, sf001, "feed_lines")
    ingested = L.parse_feed_lines(lines)
    filtered = ingested.where("reject_reason is null and reading_time > 0 and measure > 0")
    assert parses(filtered) == parses(ingested)
    scanned = scan_feed_lines(lines, TEMPERATURE)
    assert parses(R.valid_readings(scanned, TEMPERATURE)) == parses(scanned)


def test_raw_lines_are_checked_for_a_single_object_once(spark, sf001):
    from vitalflow.operators import lines as L
    from vitalflow.sources.tables import read_table

    text = formatted(L.parse_feed_lines(read_table(spark, sf001, "feed_lines")))
    assert text.count("from_json(ArrayType(") == 1


READ_ONLY = [
    "temperature_daily", "heart_rate_daily", "spo2_daily", "blood_pressure_daily", "temperature_daily_bounded",
    "lookback_summary", "temperature_month_to_date", "temperature_month_to_date_by_id", "temperature_daily_history",
    "heart_rate_daily_history", "spo2_daily_history", "blood_pressure_daily_history", "daily_vitals_wide",
    "mergeable_mean", "integer_mean", "conform_readings", "filter_since_midnight", "drop_short_ids",
    "scan_temperature", "scan_heart_rate", "scan_spo2", "scan_blood_pressure", "scan_text", "readings_per_day",
    "reject_reason_counts", "id_spelling_variants", "window_edge_readings", "duplicate_readings", "late_arrivals",
    "summary_coverage", "feed_freshness", "approx_distinct_ids_per_day", "approx_temperature_quantiles",
    "approx_heart_rate_percentiles", "reading_anomaly_model", "word_count", "distinct_word_count",
    "word_count_documents", "approx_top_words", "lookup_temperature", "lookup_heart_rate", "lookup_spo2",
    "lookup_blood_pressure", "classify_changes", "reconcile_temperature_summaries",
]


def test_read_only_plans_have_no_cross_joins_or_python(spark, sf001):
    for name in READ_ONLY:
        text = formatted(getattr(Q, name)(spark, sf001))
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                     "FlatMapGroupsInPandas", "MapInPandas"):
            assert node not in text, (name, node)

"""Golden cases for the daily summaries, read from real JSON Lines files.

The readings are made up for the tests.  Run day 2024-01-15 in UTC: the
cut-off is 1705276800000 and the label 15012024.
"""

import math

import pytest

from tests.helpers import by_id, write_lines
from vitalflow.feeds import BLOOD_PRESSURE, HEART_RATE, SPO2, TEMPERATURE
from vitalflow.operators import readings as R
from vitalflow.operators import summaries as S
from vitalflow.sources.json_lines import read_json_feed

A = "aaaaaaaa-0000-4000-8000-000000000001"
B = "bbbbbbbb-0000-4000-8000-000000000002"
C = "cccccccc-0000-4000-8000-000000000003"
RUN = "2024-01-15"
TEMP_COLS = ["avg_temp_day", "max_temp", "min_temp"]

TEMPERATURE_LINES = [
    f'{{"id":"{A}","upTime":1705276799999,"value":30.0}}',
    f'{{"id":"{A}","upTime":1705276800000,"value":35.5}}',
    f'{{"id":"{A}","upTime":1705276800001,"value":36.5}}',
    f'{{"id":"{A}","upTime":1705320000000,"value":37.5}}',
    f'{{"id":"{A}","upTime":1705366800000,"value":40.0}}',
    f'{{"id":"{B}","upTime":1705280400000,"value":37}}',
    '{"id":null,"upTime":1705280400000,"value":36.0}',
    '{"id":"short","upTime":1705280400000,"value":35.5}',
    f'{{"id":"{C}","value":36.6}}',
]


@pytest.fixture()
def temperature(spark, scratch):
    path = write_lines(scratch, "temperature.jsonl", TEMPERATURE_LINES)
    return read_json_feed(spark, path, TEMPERATURE).drop("_corrupt_record")


def test_strict_cutoff_and_no_upper_bound(temperature):
    out = by_id(S.daily_summary(temperature, TEMPERATURE, RUN), TEMP_COLS)
    assert out == {A: (38.0, 40.0, 36.5), B: (37.0, 37.0, 37.0)}


def test_bounded_day_takes_midnight_and_stops_at_next(temperature):
    out = by_id(S.daily_summary(temperature, TEMPERATURE, RUN, bounded=True), TEMP_COLS)
    assert out == {A: (36.5, 37.5, 35.5), B: (37.0, 37.0, 37.0)}


def test_day_and_label(temperature):
    row = S.daily_summary(temperature, TEMPERATURE, RUN).where("id like 'b%'").first()
    assert row.daytime == "15012024"
    assert int(row.day.timestamp() * 1000) == 1705276800000


def test_lookback_moves_key_back_and_counts_later_days(temperature):
    out = S.lookback_summary(temperature, TEMPERATURE, RUN, n=2).collect()
    rows = {r.id: (round(r.avg_temp_day, 6), r.max_temp, r.min_temp, r.daytime) for r in out}
    assert rows == {A: (35.9, 40.0, 30.0, "13012024"), B: (37.0, 37.0, 37.0, "13012024")}


def test_month_to_date_counts_every_id(temperature):
    row = S.month_to_date(temperature, RUN).first()
    assert row.daytime == "012024"
    assert (row.max_temp, row.min_temp) == (40.0, 30.0)
    # The null and short ids count; the reading without a time cannot pass the cut-off.
    assert row.avg_temp == 36.0


def test_month_to_date_has_no_row_without_values(spark):
    empty = spark.createDataFrame([], TEMPERATURE.schema)
    assert S.month_to_date(empty, RUN).count() == 0


def test_heart_rate_whole_numbers_duplicate_and_null(spark, scratch):
    lines = [
        f'{{"id":"{A}","time":1705280400000,"current_heart_rate":60}}',
        f'{{"id":"{A}","time":1705280400000,"current_heart_rate":60}}',
        f'{{"id":"{A}","time":1705284000000,"current_heart_rate":90}}',
        f'{{"id":"{A}","time":1705287600000,"current_heart_rate":null}}',
    ]
    df = read_json_feed(spark, write_lines(scratch, "hr.jsonl", lines), HEART_RATE)
    out = by_id(S.daily_summary(df, HEART_RATE, RUN), ["heart_rate_avg", "heart_rate_max", "heart_rate_min"])
    assert out == {A: (70.0, 90.0, 60.0)}


def test_spo2_id_with_nothing_today(spark, scratch):
    lines = [
        f'{{"id":"{A}","time":1705280400000,"spo2_current":95.0}}',
        f'{{"id":"{A}","time":1705284000000,"spo2_current":99.0}}',
        f'{{"id":"{B}","time":1705190400001,"spo2_current":91.0}}',
    ]
    df = read_json_feed(spark, write_lines(scratch, "spo2.jsonl", lines), SPO2)
    assert by_id(S.daily_summary(df, SPO2, RUN), ["spo2_avg", "spo2_max", "spo2_min"]) == {A: (97.0, 99.0, 95.0)}


def test_blood_pressure_independent_means(spark, scratch):
    lines = [
        f'{{"id":"{A}","time":1705280400000,"high_value":120.0,"low_value":80.0}}',
        f'{{"id":"{A}","time":1705284000000,"high_value":145.0,"low_value":null}}',
        f'{{"id":"{A}","time":1705287600000,"high_value":140.0,"low_value":90.0}}',
        f'{{"id":"{B}","time":1705280400000,"high_value":110.0}}',
    ]
    df = read_json_feed(spark, write_lines(scratch, "bp.jsonl", lines), BLOOD_PRESSURE)
    out = by_id(S.daily_summary(df, BLOOD_PRESSURE, RUN), ["high_avg", "low_avg"])
    assert out == {A: (135.0, 85.0), B: (110.0, None)}


def test_dirty_feed_rejects_and_case_variants(spark, scratch):
    # Deliberately malformed lines, made up for this test.
    lines = [
        "{not json",
        f'{{"id":"{A}","upTime":"2024-01-15T01:00:00Z","value":36.0}}',
        '{"id":"short","upTime":1705280400000,"value":36.0}',
        '{"id":"not-a-uuid-at-all","upTime":1705280400000,"value":36.0}',
        f'{{"id":"{C}","value":36.0}}',
        f'{{"id":"{C}","upTime":1705280400000,"value":null}}',
        f'{{"id":"{B.upper()}","upTime":1705280400000,"value":39.0}}',
        f'{{"battery":80,"id":"{B}","upTime":1705284000000,"value":37.0}}',
    ]
    parsed = read_json_feed(spark, write_lines(scratch, "dirty.jsonl", lines), TEMPERATURE)
    corrupt = parsed.where("_corrupt_record is not null")
    assert corrupt.count() == 2
    assert corrupt.where("id is not null or upTime is not null or value is not null").count() == 0
    typed = parsed.drop("_corrupt_record")
    valid, rejects = R.split_valid(typed, TEMPERATURE)
    reasons = sorted(r.reject_reason for r in rejects.collect())
    assert reasons == ["bad_uuid", "no_time", "no_value", "short_id", "short_id", "short_id"]
    out = by_id(S.daily_summary(typed, TEMPERATURE, RUN), TEMP_COLS)
    assert out == {B: (38.0, 39.0, 37.0)}


def test_nan_ranks_above_numbers(spark):
    df = spark.createDataFrame(
        [(A, 1705280400000, float("nan")), (A, 1705280400001, 36.0)], TEMPERATURE.schema
    )
    row = S.daily_summary(df, TEMPERATURE, RUN).first()
    assert math.isnan(row.avg_temp_day) and math.isnan(row.max_temp) and row.min_temp == 36.0


def test_history_groups_by_local_date(temperature):
    out = S.daily_history(temperature, TEMPERATURE, "UTC").collect()
    days = sorted((r.id[0], r.daytime, r.readings) for r in out)
    assert days == [("a", "14012024", 1), ("a", "15012024", 3), ("a", "16012024", 1), ("b", "15012024", 1)]


def test_wide_matches_single_feed_summaries(spark, sf001):
    from vitalflow.defaults import RUN_DATE
    from vitalflow.sources.tables import read_feeds

    feeds = read_feeds(spark, sf001)
    wide = {r.id: r for r in S.daily_wide(feeds, RUN_DATE).collect()}
    temp = by_id(S.daily_summary(feeds["temperature"], TEMPERATURE, RUN_DATE), TEMP_COLS)
    bp = by_id(S.daily_summary(feeds["blood_pressure"], BLOOD_PRESSURE, RUN_DATE), ["high_avg", "low_avg"])
    assert set(temp) <= set(wide) and set(bp) <= set(wide)
    for i, t in temp.items():
        assert tuple(getattr(wide[i], c) for c in TEMP_COLS) == pytest.approx(t, nan_ok=True)
    for i, row in wide.items():
        if i not in bp:
            assert row.high_avg is None and row.low_avg is None

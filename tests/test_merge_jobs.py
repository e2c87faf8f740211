"""Lookup, merge and the daily jobs on disk.

Stored rows and readings are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.test_summaries import A, B, C, RUN, TEMPERATURE_LINES
from tests.helpers import write_lines
from vitalflow.feeds import FEEDS, TEMPERATURE
from vitalflow.functions import periods
from vitalflow.operators import merge as M
from vitalflow.operators import summaries as S
from vitalflow.plans import jobs, store
from vitalflow.sources.json_lines import read_json_feed

D14 = dt.datetime(2024, 1, 14, tzinfo=dt.timezone.utc)
D15 = dt.datetime(2024, 1, 15, tzinfo=dt.timezone.utc)


@pytest.fixture()
def stored(spark):
    rows = [
        (A, D14, "14012024", 36.0, 36.0, 36.0),
        (A, D15, "kept", 1.0, 1.0, 1.0),
        (C, D15, "15012024", 35.0, 35.0, 35.0),
    ]
    return spark.createDataFrame(rows, TEMPERATURE.summary_schema)


@pytest.fixture()
def readings(spark, scratch):
    return read_json_feed(spark, write_lines(scratch, "t.jsonl", TEMPERATURE_LINES), TEMPERATURE).drop("_corrupt_record")


def table_rows(df):
    return sorted(
        (r.id[0], r.day.date().isoformat(), r.daytime, r.avg_temp_day, r.max_temp, r.min_temp) for r in df.collect()
    )


EXPECTED = [
    ("a", "2024-01-14", "14012024", 36.0, 36.0, 36.0),
    ("a", "2024-01-15", "kept", 38.0, 40.0, 36.5),
    ("b", "2024-01-15", "15012024", 37.0, 37.0, 37.0),
    ("c", "2024-01-15", "15012024", 35.0, 35.0, 35.0),
]


def test_upsert_in_memory(stored, readings):
    fresh = S.daily_summary(readings, TEMPERATURE, RUN)
    cols = TEMPERATURE.stat_columns
    merged = M.upsert(stored, fresh, cols, [periods.midnight_ms(RUN)])
    assert table_rows(merged) == EXPECTED
    again = M.upsert(merged, fresh, cols, [periods.midnight_ms(RUN)])
    assert table_rows(again) == EXPECTED


def test_insert_only_and_update_only(stored, readings):
    fresh = S.daily_summary(readings, TEMPERATURE, RUN)
    cols = TEMPERATURE.stat_columns
    ins = table_rows(M.insert_new(stored, fresh, cols))
    assert ("a", "2024-01-15", "kept", 1.0, 1.0, 1.0) in ins and ("b", "2024-01-15", "15012024", 37.0, 37.0, 37.0) in ins
    upd = table_rows(M.update_existing(stored, fresh, cols))
    assert len(upd) == 3 and ("a", "2024-01-15", "kept", 38.0, 40.0, 36.5) in upd


def test_update_takes_null_measures(spark, stored):
    fresh = spark.createDataFrame([(A, D15, "15012024", None, None, None)], TEMPERATURE.summary_schema)
    out = table_rows(M.upsert(stored, fresh, TEMPERATURE.stat_columns))
    assert ("a", "2024-01-15", "kept", None, None, None) in out


def test_lookup_and_classify(stored, readings):
    fresh = S.daily_summary(readings, TEMPERATURE, RUN)
    found = {r.id[0]: (r.found, r.daytime) for r in M.lookup(fresh, stored).collect()}
    assert found == {"a": (True, "kept"), "b": (False, None)}
    actions = {r.id[0]: r.action for r in M.classify(fresh, stored).collect()}
    assert actions == {"a": "update", "b": "insert"}


def test_daily_job_on_disk_twice_and_empty_feed(spark, stored, readings, scratch):
    table = f"{scratch}/temp_avg_day"
    store.create_table(stored, table)
    work = store.new_work_dir(spark, "test-daily")

    def run(df, tag):
        return jobs.run_daily_feed(spark, TEMPERATURE, df, table, RUN, "UTC", f"{work}/{tag}", f"{work}/q")

    first = run(readings, "1")
    after = table_rows(store.read_summary_table(spark, table, TEMPERATURE.summary_schema))
    assert after == EXPECTED
    assert (first.summaries, first.inserted, first.updated, first.untouched) == (2, 1, 1, 2)
    assert first.readings == 9 and first.rejected == 3 and first.in_window == 4
    rejects = spark.read.parquet(f"{work}/q/feed=temperature/run_date=2024-01-15")
    assert sorted(r.reject_reason for r in rejects.collect()) == ["no_time", "short_id", "short_id"]
    second = run(readings, "2")
    assert second.inserted == 0 and second.updated == 2
    assert table_rows(store.read_summary_table(spark, table, TEMPERATURE.summary_schema)) == EXPECTED
    empty = run(spark.createDataFrame([], TEMPERATURE.schema), "3")
    assert empty.summaries == 0
    assert table_rows(store.read_summary_table(spark, table, TEMPERATURE.summary_schema)) == EXPECTED


def test_daily_job_on_real_tables_reports_laws(spark, sf001):
    from vitalflow import queries as Q
    from vitalflow.defaults import RUN_DATE, TZ
    from vitalflow.sources.tables import read_feeds, read_table

    work = store.new_work_dir(spark, "test-vitals")
    paths = {}
    for name, spec in FEEDS.items():
        paths[name] = f"{work}/tables/{spec.table}"
        store.create_table(read_table(spark, sf001, spec.table), paths[name])
    feeds = read_feeds(spark, sf001)
    first = jobs.daily_vitals(spark, feeds, paths, RUN_DATE, TZ, f"{work}/r1", f"{work}/q")
    for r in first:
        assert r.summaries == r.inserted + r.updated
        assert r.readings >= r.rejected
    snapshot = {n: table_rows_any(spark, p, FEEDS[n]) for n, p in paths.items()}
    second = jobs.daily_vitals(spark, feeds, paths, RUN_DATE, TZ, f"{work}/r2", f"{work}/q")
    assert all(r.inserted == 0 for r in second)
    assert snapshot == {n: table_rows_any(spark, p, FEEDS[n]) for n, p in paths.items()}
    # One feed alone works too.
    only = jobs.daily_vitals(spark, {"spo2": feeds["spo2"]}, paths, RUN_DATE, TZ, f"{work}/r3", f"{work}/q")
    assert [r.feed for r in only] == ["spo2"]
    assert Q.daily_temperature_job(spark, sf001).count() == snapshot_count(snapshot["temperature"])


def table_rows_any(spark, path, spec):
    df = store.read_summary_table(spark, path, spec.summary_schema).drop(store.PARTITION)
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def snapshot_count(rows):
    return len(rows)


def test_missing_feed_path_fails_before_any_write(spark, scratch):
    table = f"{scratch}/t"
    with pytest.raises(Exception):
        feeds = {"temperature": spark.read.schema(TEMPERATURE.schema).parquet(f"{scratch}/missing")}
        jobs.daily_vitals(spark, feeds, {"temperature": table}, RUN, "UTC", f"{scratch}/w", f"{scratch}/q")
    assert not store.path_exists(spark, table)


def test_backfill_equals_bounded_days(spark, sf001):
    from vitalflow.sources.tables import read_table

    work = store.new_work_dir(spark, "test-backfill")
    table = f"{work}/t"
    stored = read_table(spark, sf001, "temp_avg_day")
    store.create_table(stored, table)
    feed = read_table(spark, sf001, "temperature_feed")
    days = jobs.backfill_temperature(spark, feed, table, "2026-12-10", "2026-12-12", "UTC", f"{work}/run")
    after = store.read_summary_table(spark, table, TEMPERATURE.summary_schema).drop(store.PARTITION)
    expected = stored
    for d in ["2026-12-10", "2026-12-11", "2026-12-12"]:
        expected = M.upsert(expected, S.daily_summary(feed, TEMPERATURE, d, bounded=True), TEMPERATURE.stat_columns)
    assert table_rows(after) == table_rows(expected)
    assert len(days) == 3
    # A rerun changes nothing.
    jobs.backfill_temperature(spark, feed, table, "2026-12-10", "2026-12-12", "UTC", f"{work}/run2")
    again = store.read_summary_table(spark, table, TEMPERATURE.summary_schema).drop(store.PARTITION)
    assert table_rows(again) == table_rows(expected)


def test_replay_equals_sequential_daily_runs_and_resumes(spark, sf001):
    from vitalflow.sources.tables import read_table

    work = store.new_work_dir(spark, "test-replay")
    stored = read_table(spark, sf001, "temp_avg_day")
    feed = read_table(spark, sf001, "temperature_feed")
    expected = stored
    for d in ["2026-12-13", "2026-12-14", "2026-12-15"]:
        expected = M.upsert(expected, S.daily_summary(feed, TEMPERATURE, d), TEMPERATURE.stat_columns)
    table = f"{work}/t"
    store.create_table(stored, table)
    progress = f"{work}/progress"
    # A run that stopped after its first date, then a resumed run.
    first = jobs.replay_temperature_days(spark, feed, table, "2026-12-13", "2026-12-13", "UTC", f"{work}/a", progress)
    rest = jobs.replay_temperature_days(spark, feed, table, "2026-12-13", "2026-12-15", "UTC", f"{work}/b", progress)
    assert [d.isoformat() for d in first] == ["2026-12-13"]
    assert [d.isoformat() for d in rest] == ["2026-12-14", "2026-12-15"]
    after = store.read_summary_table(spark, table, TEMPERATURE.summary_schema).drop(store.PARTITION)
    assert rows_close(after, expected)


def rows_close(a, b):
    ka = {(r.id, r.day): r for r in a.collect()}
    kb = {(r.id, r.day): r for r in b.collect()}
    if ka.keys() != kb.keys():
        return False
    for k, r in ka.items():
        s = kb[k]
        if r.daytime != s.daytime:
            return False
        for c in TEMPERATURE.stat_columns:
            x, y = getattr(r, c), getattr(s, c)
            if (x is None) != (y is None) or (x is not None and abs(x - y) > 1e-9 * max(1, abs(x))):
                return False
    return True


def test_monthly_job_upserts_and_reruns_cleanly(spark, sf001):
    from vitalflow.sources.tables import TEMP_AVG_MONTH_SCHEMA, read_table

    work = store.new_work_dir(spark, "test-month")
    table = f"{work}/m"
    store.write_table(read_table(spark, sf001, "temp_avg_month"), table)
    feed = read_table(spark, sf001, "temperature_feed")
    assert jobs.monthly_temperature(spark, feed, table, "2026-11-20", "UTC", f"{work}/r1")
    once = sorted(map(tuple, spark.read.schema(TEMP_AVG_MONTH_SCHEMA).parquet(table).collect()))
    jobs.monthly_temperature(spark, feed, table, "2026-11-20", "UTC", f"{work}/r2")
    twice = sorted(map(tuple, spark.read.schema(TEMP_AVG_MONTH_SCHEMA).parquet(table).collect()))
    assert once == twice
    nov = [r for r in once if r[1] == "112026"]
    assert len(nov) == 1 and len(once) == 8
    fresh = S.month_to_date(feed, "2026-11-20").first()
    assert nov[0][2] == pytest.approx(fresh.avg_temp)
    assert not jobs.monthly_temperature(spark, feed.limit(0), table, "2026-11-20", "UTC", f"{work}/r3")


def test_rerun_after_a_stop_completes_the_table(spark, stored, readings, scratch, monkeypatch):
    table = f"{scratch}/temp_avg_day"
    store.create_table(stored, table)
    work = store.new_work_dir(spark, "test-stop")
    real_write = store.write_days
    calls = {"n": 0}

    def stop_before_publish(df, path):
        calls["n"] += 1
        raise RuntimeError("stopped before the partition was replaced")

    monkeypatch.setattr(store, "write_days", stop_before_publish)
    with pytest.raises(RuntimeError):
        jobs.run_daily_feed(spark, TEMPERATURE, readings, table, RUN, "UTC", f"{work}/a", f"{work}/q")
    assert calls["n"] == 1
    # The stopped run left the table as it was.
    assert table_rows(store.read_summary_table(spark, table, TEMPERATURE.summary_schema)) == table_rows(stored)
    monkeypatch.setattr(store, "write_days", real_write)
    jobs.run_daily_feed(spark, TEMPERATURE, readings, table, RUN, "UTC", f"{work}/a", f"{work}/q")
    assert table_rows(store.read_summary_table(spark, table, TEMPERATURE.summary_schema)) == EXPECTED


def test_concurrent_feeds_wait_for_all_and_raise_the_first_error():
    import threading
    import time

    done = []

    def slow():
        time.sleep(0.3)
        done.append(threading.get_ident())
        return "slow"

    def fails():
        raise ValueError("write failed")

    assert jobs.run_concurrently([slow, lambda: "fast"]) == ["slow", "fast"]
    with pytest.raises(ValueError, match="write failed"):
        jobs.run_concurrently([fails, slow])
    assert len(done) == 2


def test_work_folders_live_under_the_session_checkpoint_dir(spark):
    root = spark.sparkContext.getCheckpointDir()
    assert root
    assert store.shared_root(spark) == root
    first, second = store.new_work_dir(spark, "job"), store.new_work_dir(spark, "job")
    assert first.startswith(root.rstrip("/") + "/") and second.startswith(root.rstrip("/") + "/")
    assert first != second

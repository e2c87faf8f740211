"""Local days in a zone with daylight saving, against plain Python ``zoneinfo``."""

import datetime as dt
from zoneinfo import ZoneInfo

import pytest

from vitalflow.feeds import TEMPERATURE
from vitalflow.functions import periods
from vitalflow.operators import readings as R
from vitalflow.operators import summaries as S
from vitalflow.sources.tables import read_table

TZ = "America/New_York"


def test_history_in_new_york_matches_python(spark, sf001):
    feed = read_table(spark, sf001, "temperature_feed")
    got = {(r.id, r.day): (r.daytime, r.readings, r.max_temp, r.min_temp) for r in S.daily_history(feed, TEMPERATURE, TZ).collect()}
    want = {}
    zone = ZoneInfo(TZ)
    for r in R.valid_readings(feed, TEMPERATURE).collect():
        local = dt.datetime.fromtimestamp(r.upTime / 1000, tz=zone).date()
        start = dt.datetime(local.year, local.month, local.day, tzinfo=zone)
        key = (r.id, start.astimezone(dt.timezone.utc).replace(tzinfo=None))
        label, n, mx, mn = want.get(key, (local.strftime("%d%m%Y"), 0, None, None))
        want[key] = (label, n + 1, r.value if mx is None else max(mx, r.value), r.value if mn is None else min(mn, r.value))
    got_naive = {(i, d.replace(tzinfo=None) if d.tzinfo is None else d.astimezone(dt.timezone.utc).replace(tzinfo=None)): v for (i, d), v in got.items()}
    assert got_naive.keys() == want.keys()
    for k, v in want.items():
        assert got_naive[k] == pytest.approx(v, nan_ok=True)


def test_bounded_day_across_daylight_saving_change(spark):
    # Made-up readings around the 2026-11-01 change in New York (a 25-hour day).
    a = "aaaaaaaa-0000-4000-8000-000000000001"
    start = periods.midnight_ms("2026-11-01", TZ)
    end = periods.next_midnight_ms("2026-11-01", TZ)
    assert end - start == 25 * 3600 * 1000
    rows = [(a, start - 1, 1.0), (a, start, 2.0), (a, end - 1, 3.0), (a, end, 4.0)]
    df = spark.createDataFrame(rows, TEMPERATURE.schema)
    row = S.daily_summary(df, TEMPERATURE, "2026-11-01", TZ, bounded=True).first()
    assert (row.min_temp, row.max_temp, row.daytime) == (2.0, 3.0, "01112026")
    assert int(row.day.timestamp() * 1000) == start


def test_extreme_times_do_not_fail_the_job(spark):
    # Made-up dirty times: the 64-bit extremes, far future and far past.
    a = "aaaaaaaa-0000-4000-8000-000000000001"
    times = [2**63 - 1, -(2**63), 10**17, -(10**17), 253_402_300_799_999, 1794096000000]
    df = spark.createDataFrame([(a, t, 36.6) for t in times], TEMPERATURE.schema)
    for tz in ("UTC", TZ):
        rows = S.daily_history(df, TEMPERATURE, tz).collect()
        dated = [r for r in rows if r.day is not None]
        assert sum(r.readings for r in rows) == len(times)
        assert sum(r.readings for r in dated) == 2
    from vitalflow.operators import profiling as P

    feeds = {"temperature": df}
    assert sum(r.readings for r in P.readings_per_day(feeds).collect()) == len(times)


def test_daily_job_in_new_york_on_a_25_hour_day(spark, sf001):
    from vitalflow.plans import jobs, store

    feed = read_table(spark, sf001, "temperature_feed")
    work = store.new_work_dir(spark, "test-ny")
    table = f"{work}/t"
    report = jobs.run_daily_feed(spark, TEMPERATURE, feed, table, "2026-11-01", TZ, f"{work}/run", f"{work}/q")
    start = periods.midnight_ms("2026-11-01", TZ)
    want = {}
    for r in R.valid_readings(feed, TEMPERATURE).collect():
        if r.upTime > start:
            want.setdefault(r.id, []).append(r.value)
    got = store.read_summary_table(spark, table, TEMPERATURE.summary_schema).collect()
    assert report.summaries == report.inserted == len(want) == len(got)
    for r in got:
        assert int(r.day.timestamp() * 1000) == start and r.daytime == "01112026"
        vals = want[r.id]
        assert (r.max_temp, r.min_temp) == pytest.approx((max(vals), min(vals)), nan_ok=True)
        assert r.avg_temp_day == pytest.approx(sum(vals) / len(vals), nan_ok=True)

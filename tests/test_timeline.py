"""Readings joined in time, against plain versions on small rows made up for these tests."""

import math
import random
import re

import pytest

from tests.helpers import same_rows
from vitalflow import queries as Q
from vitalflow.feeds import FEEDS
from vitalflow.functions import periods
from vitalflow.operators import change_points, overlaps, sessions, timeline, trends

DAY = 86_400_000
A, B = "0a1b2c3d-0000-4000-8000-00000000000a", "0A1B2C3D-0000-4000-8000-00000000000B"
FAR = 2**63 - 1
HOUR = timeline.HOUR_MS


def made_up_feeds(seed, n=120, span=3 * DAY):
    """Rows by feed: two ids, ties, repeats, nulls, NaN, infinity and times at the ends of a bigint."""
    rng = random.Random(seed)
    values = [None, math.nan, math.inf, 36.5, 37.0, 39.5, 0.0, 94.0, 97.0]
    times = [rng.randrange(-span, span) for _ in range(n // 2)] + [0, HOUR, -HOUR, DAY, -DAY, 1, -1, FAR, -FAR - 1, None]
    feeds = {}
    for name, spec in FEEDS.items():
        rows = [
            (rng.choice([A, B, B.lower(), " " + A, None, "short"]), rng.choice(times), *(rng.choice(values) for _ in spec.measures))
            for _ in range(n)
        ]
        feeds[name] = rows + rows[:5]
    return feeds


def frames(spark, feeds):
    return {name: spark.createDataFrame(rows, FEEDS[name].schema) for name, rows in feeds.items()}


def sign_values(feeds):
    """{id: {sign: {time: largest value}}} and each id's valid (time, feed)."""
    found, moments = {}, {}
    rank = lambda v: (math.isnan(v), v)
    for sign, (feed, measure) in timeline.VITAL_SIGNS.items():
        at = FEEDS[feed].measures.index(measure)
        for i, t, *values in feeds[feed]:
            if i in (A, B, B.lower()) and t is not None and any(v is not None for v in values):
                if at == 0:
                    moments.setdefault(i.lower(), []).append((t, feed))
                own = found.setdefault(i.lower(), {}).setdefault(sign, {})
                if values[at] is not None:
                    own[t] = max(own.get(t, values[at]), values[at], key=rank)
    return found, moments


def comparable(rows):
    rows = [tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in rows]
    return sorted(rows, key=lambda r: tuple(map(str, r[:2])))


@pytest.mark.parametrize("seed, width", [(1, DAY), (2, 1000), (3, 10 * DAY)])
def test_timeline_gives_the_latest_value_of_every_sign(spark, seed, width):
    feeds = made_up_feeds(seed)
    found, moments = sign_values(feeds)
    want = []
    for i, times in moments.items():
        for t in {t for t, _ in times}:
            row = [i, t]
            for sign in timeline.VITAL_SIGNS:
                last = max((x for x in found[i][sign] if x <= t), default=None)
                row += [None if last is None else found[i][sign][last], last]
            want.append(row)
    got = timeline.vitals_timeline(frames(spark, feeds), width=width)
    assert comparable(got.collect()) == comparable(want)


@pytest.mark.parametrize("seed, width", [(4, DAY), (5, HOUR)])
def test_hourly_values_lie_on_lines_between_readings(spark, seed, width):
    feeds, gap = made_up_feeds(seed, n=200), 6 * HOUR
    found, _ = sign_values(feeds)
    # Infinite values and NaN are ignored before the largest of one time is taken.
    feeds = {f: [(i, t, *(None if v is not None and not math.isfinite(v) else v for v in vs)) for i, t, *vs in rows] for f, rows in feeds.items()}
    clean, _ = sign_values(feeds)
    want = {}
    for i in found:
        for k, sign in enumerate(timeline.VITAL_SIGNS):
            own = clean.get(i, {}).get(sign, {})
            times = sorted(own)
            for a, b in zip(times, times[1:] + [None]):
                hours = [a] if a % HOUR == 0 else []
                if b is not None and b - a <= gap:
                    hours += [h for h in range((a // HOUR + 1) * HOUR, b, HOUR)]
                for h in hours:
                    value = own[a] if h == a else own[a] + (own[b] - own[a]) * (h - a) / (b - a)
                    want.setdefault((i, h), [None] * 5)[k] = value
    rows = timeline.hourly_vitals(frames(spark, feeds), gap, width).collect()
    assert same_rows(comparable(rows), comparable((*k, *v) for k, v in want.items()))


@pytest.mark.parametrize("gap", [DAY, 1000, 5 * HOUR])
def test_sessions_end_after_more_than_the_gap(spark, gap):
    feeds = made_up_feeds(6)
    feeds["spo2"] += [(A, 20 * DAY, 1.0), (A, 20 * DAY + gap, 1.0), (A, 20 * DAY + 2 * gap + 1, 1.0)]
    _, moments = sign_values(feeds)
    want = []
    for i, times in moments.items():
        last = None
        for t, feed in sorted(times):
            if last is None or t - last > gap:
                want.append([i, t, t, *[0] * 4])
            want[-1][2], last = t, t
            want[-1][3 + list(FEEDS).index(feed)] += 1
    got = comparable(sessions.monitoring_sessions(frames(spark, feeds), gap).collect())
    assert got == comparable(want)
    assert (A, 20 * DAY, 20 * DAY + gap, 0, 0, 2, 0) in got


def test_trend_counts_local_calendar_days(spark):
    # Midnights in Berlin around the change of the clock on 2026-10-25; the 27th has no row.
    rows = [(A, f"2026-10-{d}T{h}:00:00+00:00", float(d), None, None) for d, h in ((23, 22), (24, 22), (25, 23), (27, 23), (28, 23))]
    rows.append((A, "2026-10-29T23:00:00+00:00", math.nan, None, None))
    days = spark.createDataFrame(rows, "id string, t string, avg_temp_day double, max_temp double, min_temp double")
    days = days.selectExpr("id", "to_timestamp(t) AS day", "'x' AS daytime", "avg_temp_day", "max_temp", "min_temp")
    found = trends.daily_vitals_trend({"temperature": days}, days=2, tz="Europe/Berlin").orderBy("day").collect()
    assert [(r.baseline, r.baseline_days) for r in found] == [(None, 0), (23.0, 1), (23.5, 2), (25.0, 1), (27.0, 1), (27.5, 2)]


def test_a_busy_id_is_spread_over_ranges_of_time(spark, sf001):
    from tests.test_plans import formatted

    text = formatted(Q.vitals_timeline(spark, sf001))
    assert "_range" in text and "NestedLoopJoin" not in text and "Python" not in text
    plan = Q.vitals_timeline(spark, sf001)
    plan.collect()
    assert "ReusedExchange" in plan._jdf.queryExecution().executedPlan().toString()


def test_readings_are_not_moved_between_tasks_to_merge_values_of_one_time(spark, sf001):
    for query in (Q.vitals_timeline, Q.hourly_vitals, Q.fever_with_low_oxygen):
        plan = query(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "REPARTITION_BY_COL" in plan and not re.search(r"hashpartitioning\(id#\d+, time#", plan)


def latest(values, t, hold):
    """The value last read up to ``t``, if that is less than ``hold`` ago."""
    last = max((x for x in values if x <= t), default=None)
    return None if last is None or t - last >= hold else values[last]


@pytest.mark.parametrize("seed, width", [(7, 50), (8, 7), (9, DAY)])
def test_fever_with_low_oxygen_at_every_moment(spark, seed, width):
    rng, hold = random.Random(seed), 20
    hot = [(rng.choice([A, B, B.lower()]), rng.randrange(-100, 100), rng.choice([37.0, 38.0, 39.0, math.nan, None])) for _ in range(60)]
    thin = [(rng.choice([A, B, B.lower()]), rng.randrange(-100, 100), rng.choice([94.0, 95.0, 80.0, 90.0, math.nan])) for _ in range(60)]
    want = []
    for i in (A, B.lower()):
        high, low = {}, {}
        for name, t, v in hot:
            if name.lower() == i and v is not None:
                high[t] = max(high.get(t, v), v, key=lambda x: (math.isnan(x), x))
        for name, t, v in thin:
            if name.lower() == i:
                low[t] = min(low.get(t, v), v, key=lambda x: (math.isnan(x), x))
        open_ = None
        for t in range(-101, 130):
            a, b = latest(high, t, hold), latest(low, t, hold)
            if a is not None and b is not None and not a < 38 and b < 95:
                if open_ is None:
                    open_ = [i, t, None, a, b]
                    want.append(open_)
                open_[3], open_[4] = max(open_[3], a, key=lambda x: (math.isnan(x), x)), min(open_[4], b)
            elif open_:
                open_[2], open_ = t, None
    feeds = [spark.createDataFrame(rows, FEEDS[f].schema) for f, rows in (("temperature", hot), ("spo2", thin))]
    got = overlaps.fever_with_low_oxygen(*feeds, hold=hold, width=width).collect()
    assert want and comparable(got) == comparable(want)


@pytest.mark.parametrize("width", [10, DAY])
def test_a_lasting_shift_is_found_and_a_glitch_is_not(spark, width):
    rng = random.Random(10)
    shifted = [(A, t, 36.5 + 1.2 * (t >= 60) + rng.uniform(-0.3, 0.3)) for t in range(100)]
    steady = [(B, t, 36.5 + rng.uniform(-0.3, 0.3)) for t in range(99)] + [(B, 99, -273.1), (B, 99, math.nan)]
    feeds = {"temperature": spark.createDataFrame(shifted + steady, FEEDS["temperature"].schema)}
    for name in ("heart_rate", "spo2", "blood_pressure"):
        feeds[name] = spark.createDataFrame([], FEEDS[name].schema)
    (found,) = change_points.change_points(feeds, width=width).collect()
    assert (found.id, found.vital_sign, found.change_time) == (A, "temperature", 60)
    assert (found.u, found.n_before, found.n_after) == (2400, 60, 40)
    assert abs(found.mean_after - found.mean_before - 1.2) < 0.2


@pytest.mark.parametrize("share", [1.0, 0.001])
def test_change_points_of_small_and_large_ids(spark, monkeypatch, share):
    """Ids that fit in one task, then ids spread over ranges, against all pairs of values."""
    monkeypatch.setattr(change_points, "LARGE_SHARE", share)
    feeds, rank = made_up_feeds(21, n=90), lambda v: (math.isnan(v), 0 if math.isnan(v) else v)
    values = {}
    for name, rows in feeds.items():
        for i, t, *measures in rows:
            for sign, (feed, measure) in timeline.VITAL_SIGNS.items():
                if feed == name and i in (A, B, B.lower()) and t is not None:
                    v = measures[FEEDS[name].measures.index(measure)]
                    if v is not None:
                        values.setdefault((i.lower(), sign), []).append((t, rank(v)))
    want = {}
    for key, own in values.items():
        for t in sorted({t for t, _ in own})[1:]:
            before, after = ([v for s, v in own if (s >= t) == later] for later in (False, True))
            u = sum((b > a) - (b < a) for a in before for b in after)
            if key not in want or abs(u) > abs(want[key][1]):
                want[key] = (t, u, len(before), len(after))
    got = change_points.change_points(frames(spark, feeds), alpha=1.0).collect()
    assert want and {(r.id, r.vital_sign): (r.change_time, r.u, r.n_before, r.n_after) for r in got} == want


def test_change_points_move_the_values_of_small_ids_once(spark):
    values = spark.createDataFrame([(A, "spo2", 1, 97.0)], "id string, vital_sign string, time long, value double")
    plan = change_points._clearest(change_points._moments(values), None)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_change_points_read_each_feed_once_for_small_and_once_for_large_ids(spark, sf001):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else the plan shows reused shuffles only after a run
    try:
        plan = Q.vital_change_points(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert plan.count("FileScan") == 2 * len(FEEDS)


def test_no_readings_have_no_change_points(spark):
    assert change_points.change_points(frames(spark, {name: [] for name in FEEDS})).collect() == []


def test_rollup_levels_match_plain_groups(spark, sf01):
    from collections import defaultdict

    from vitalflow.operators import readings
    from vitalflow.sources.tables import read_feeds

    exact = defaultdict(lambda: [0, set(), []])
    long = readings.validate_long(readings.conform_all(read_feeds(spark, sf01))).where("reject_reason is null")
    for r in long.withColumn("date", periods.local_date("reading_time")).collect():
        dates = [("all", None)] + ([("day", r.date), ("month", r.date.replace(day=1))] if r.date else [])
        for level, start in dates:
            for feed in (r.feed, "all"):
                group = exact[level, start, feed]
                group[0] += 1
                group[1].add(r.id)
                group[2] += [] if r.measure is None or feed == "all" else [r.measure]
    got = {(r.level, r.period_start, r.feed): r for r in Q.vitals_rollup(spark, sf01).collect()}
    assert got.keys() == exact.keys()
    for key, (n, ids, values) in exact.items():
        r = got[key]
        assert r.readings == n and abs(r.ids - len(ids)) <= 0.05 * len(ids)
        mean = sum(values) / len(values) if values else None
        assert same_rows([(str(mean),)], [(str(r.avg_value),)]) or math.isclose(mean, r.avg_value, rel_tol=1e-9)

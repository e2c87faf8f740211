"""Approximate profiles, anomaly flags, late arrivals and reconciliation against brute force."""

import datetime as dt
import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from vitalflow.defaults import RUN_DATE
from vitalflow.feeds import FEEDS, HEART_RATE, TEMPERATURE
from vitalflow.functions import periods
from vitalflow.operators import anomaly
from vitalflow.operators import lines as L
from vitalflow.operators import profiling as P
from vitalflow.operators import readings as R
from vitalflow.operators import reconcile as RC
from vitalflow.sources.tables import read_feeds, read_table


def valid_pandas(df, spec):
    pdf = R.valid_readings(df, spec).toPandas()
    return pdf


def rank_ok(values, got, q):
    """``got`` is a member whose rank lies within max(0.01 n, 1) of q * n (NaN ranks highest)."""
    s = sorted(values, key=lambda v: (math.isnan(v), v))
    n = len(s)
    tol = max(0.01 * n, 1)
    target = q * n
    ranks = [i + 1 for i, v in enumerate(s) if v == got or (math.isnan(v) and math.isnan(got))]
    return any(abs(r - target) <= tol for r in ranks)


def test_temperature_quantiles_within_rank_tolerance(spark, sf01):
    feed = read_table(spark, sf01, "temperature_feed")
    got = {r.id: r for r in P.temperature_quantiles(feed, RUN_DATE).collect()}
    c = periods.midnight_ms(RUN_DATE)
    pdf = valid_pandas(R.since(feed, TEMPERATURE, c), TEMPERATURE)
    groups = pdf.groupby("id")["value"].apply(list).to_dict()
    assert set(got) == set(groups)
    for i, vals in groups.items():
        assert rank_ok(vals, got[i].p50, 0.5) and rank_ok(vals, got[i].p95, 0.95), i


def test_heart_rate_percentiles_within_rank_tolerance(spark, sf01):
    feed = read_table(spark, sf01, "heart_rate_feed")
    got = {r.date: r for r in P.heart_rate_percentiles(feed).collect()}
    pdf = valid_pandas(feed, HEART_RATE).dropna(subset=["current_heart_rate"])
    pdf["date"] = pd.to_datetime(pdf["time"], unit="ms").dt.date
    groups = pdf.groupby("date")["current_heart_rate"].apply(list).to_dict()
    assert set(got) == set(groups)
    for d, vals in groups.items():
        for q, col in [(0.05, "p05"), (0.5, "p50"), (0.95, "p95")]:
            assert rank_ok(vals, got[d][col], q)


def test_approx_distinct_within_five_percent(spark, sf01):
    feeds = read_feeds(spark, sf01)
    got = {(r.feed, r.date): r.ids for r in P.approx_distinct_ids_per_day(feeds).collect()}
    exact = {(r.feed, r.date): r.ids for r in P.readings_per_day(feeds).collect()}
    assert got.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_anomaly_ranges_and_flags_match_brute_force(spark, sf01):
    feeds = read_feeds(spark, sf01)
    metrics = anomaly.metric_readings(feeds)
    model = anomaly.fit(metrics, k=3.0, prior_readings=10)
    got = anomaly.score(metrics, model).toPandas()
    frames = []
    for name, df in feeds.items():
        spec = FEEDS[name]
        pdf = valid_pandas(df, spec)
        for m in spec.measures:
            part = pdf[["id", spec.time_col, m]].rename(columns={spec.time_col: "reading_time", m: "x"})
            part = part[part["x"].notna() & ~part["x"].isin([float("inf"), float("-inf")])]
            part["feed"], part["metric"] = name, m
            frames.append(part)
    allx = pd.concat(frames)
    groups = allx.groupby(["feed", "metric", "id"])["x"].apply(list).to_dict()
    ranges = {(r.feed, r.metric, r.id): r for r in model.collect()}
    everyone = metrics.groupBy("feed", "metric").agg(F.percentile_approx("x", [0.25, 0.75], 10000).alias("q"))
    everyone = {(r.feed, r.metric): r.q for r in everyone.collect()}
    # Every id has a range, and its quartiles are true members near the exact ranks.
    assert set(ranges) == set(groups)
    for k, r in ranges.items():
        vals = groups[k]
        assert rank_ok(vals, r.q1, 0.25) and rank_ok(vals, r.median, 0.5) and rank_ok(vals, r.q3, 0.75)
        own = len(vals) / (len(vals) + 10)
        q1, q3 = (own * mine + (1 - own) * rest for mine, rest in zip((r.q1, r.q3), everyone[k[:2]]))
        assert r.low_bound == pytest.approx(q1 - 3 * (q3 - q1)) and r.high_bound == pytest.approx(q3 + 3 * (q3 - q1))
    # Flags: exactly the readings outside their id's range.
    want = sorted(
        (f, m, i, t)
        for f, m, i, t, x in zip(allx["feed"], allx["metric"], allx["id"], allx["reading_time"], allx["x"])
        if (f, m, i) in ranges and not ranges[(f, m, i)].low_bound <= x <= ranges[(f, m, i)].high_bound
    )
    have = sorted(zip(got["feed"], got["metric"], got["id"], got["reading_time"]))
    assert have == want
    # The glitch values in the feeds are far outside the normal temperature range.
    temp = got[got["feed"] == "temperature"]
    assert len(temp) > 0 and ((temp["value"] < 30) | (temp["value"] > 45)).mean() > 0.5


def test_late_arrivals_match_brute_force(spark, sf01):
    lines = read_table(spark, sf01, "feed_lines")
    got = {(r.feed, r.date): (r.readings, r.late, r.max_delay_ms) for r in P.late_arrivals(L.parse_feed_lines(lines, keep=["received_at"])).collect()}
    pdf = L.parse_feed_lines(lines, keep=["received_at"]).where("reject_reason is null").select(
        "feed", "reading_time", F.unix_millis("received_at").alias("rm")
    ).toPandas()
    want = {}
    for r in pdf.itertuples():
        d = dt.date(1970, 1, 1) + dt.timedelta(days=r.reading_time // 86_400_000)
        end = periods.next_midnight_ms(d)
        n, late, mx = want.get((r.feed, d), (0, 0, None))
        delay = r.rm - r.reading_time
        want[(r.feed, d)] = (n + 1, late + (r.rm >= end), delay if mx is None else max(mx, delay))
    assert got == want


def test_reconcile_statuses(spark, sf001):
    stored = read_table(spark, sf001, "temp_avg_day")
    feed = read_table(spark, sf001, "temperature_feed")
    out = RC.reconcile(stored, feed).collect()
    assert len(out) == stored.count()
    statuses = {r.status for r in out}
    assert statuses <= {"match", "differs", "no_readings"}
    for r in out:
        if r.status == "no_readings":
            assert r.new_avg is None and r.new_max is None and r.new_min is None
    # A stored table rebuilt from the feed matches itself everywhere.
    from vitalflow.operators.summaries import daily_history

    rebuilt = daily_history(feed, TEMPERATURE).drop("readings")
    assert {r.status for r in RC.reconcile(rebuilt, feed).collect()} == {"match"}


def test_window_edges_on_made_up_rows(spark):
    a = "aaaaaaaa-0000-4000-8000-000000000001"
    c = periods.midnight_ms(RUN_DATE)
    e = periods.next_midnight_ms(RUN_DATE)
    temp = spark.createDataFrame([(a, c, 36.0), (a, c + 1, 36.0), (a, e - 1, 1.0), (a, e, 2.0), (a, e, 2.0), (a, c - 1, 3.0)], TEMPERATURE.schema)
    empty = {n: spark.createDataFrame([], s.schema) for n, s in FEEDS.items() if n != "temperature"}
    got = {r.feed: (r.at_cutoff, r.in_day, r.after_day) for r in P.window_edge_readings({"temperature": temp, **empty}, RUN_DATE).collect()}
    assert got == {"temperature": (1, 2, 2), "heart_rate": (0, 0, 0), "spo2": (0, 0, 0), "blood_pressure": (0, 0, 0)}


def test_feed_freshness_matches_brute_force(spark, sf01):
    lines = read_table(spark, sf01, "feed_lines")
    ingested = L.parse_feed_lines(lines, keep=["received_at"])
    got = {r.feed: r for r in P.feed_freshness(ingested).collect()}
    pdf = ingested.select("feed", "reading_time", "reject_reason", F.unix_millis("received_at").alias("rm")).toPandas()
    assert set(got) == set(pdf["feed"])
    for feed, part in pdf.groupby("feed"):
        valid = part[part["reject_reason"].isna()]
        r = got[feed]
        assert r.lines == len(part) and r.valid_lines == len(valid)
        assert r.latest_reading_ms == valid["reading_time"].max()
        assert int(r.latest_received_at.timestamp() * 1000) == valid["rm"].max()
        delays = (valid["rm"] - valid["reading_time"]).astype(float).tolist()
        assert rank_ok(delays, float(r.median_delay_ms), 0.5)
        assert rank_ok(delays, float(r.p95_delay_ms), 0.95)


def test_salting_does_not_change_anomaly_flags(spark, sf001):
    feeds = read_feeds(spark, sf001)
    metrics = anomaly.metric_readings(feeds)
    model = anomaly.fit(metrics)

    def flagged(buckets):
        return sorted(tuple(r) for r in anomaly.score(metrics, model, salt_buckets=buckets).collect())

    one = flagged(1)
    assert one == flagged(7) == flagged(16)
    assert len(one) > 0


def test_id_with_two_readings_is_judged(spark):
    rows = [(f"id{i}", 36.0 + i % 10 / 10) for i in range(200)] + [("few", 36.5), ("few", 255.0)]
    metrics = spark.createDataFrame([("temperature", "value", i, n, x) for n, (i, x) in enumerate(rows)],
                                    "feed string, metric string, id string, reading_time long, x double")
    flagged = anomaly.score(metrics, anomaly.fit(metrics)).collect()
    assert [(r.id, r.value) for r in flagged] == [("few", 255.0)]

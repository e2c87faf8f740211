"""Streaming alerts: once for each reading, also over restarts and resent lines."""

import os

from pyspark.sql import functions as F

from tests.test_streaming import land_in_order
from vitalflow.operators import lines as L
from vitalflow.sources.tables import read_table
from vitalflow.streaming import alerts as S
from vitalflow.streaming import sources as SS

LIMITS = {"temperature": (35, 38), "heart_rate": (50, 120), "spo2": (92, 100), "blood_pressure": (90, 180)}


def abnormal(feed, measure, low):
    """Plain version of the rule; NaN compares false in Python, so it is asked for first."""
    outside = lambda v, lo, hi: v is not None and (v != v or v < lo or v > hi)
    return outside(measure, *LIMITS[feed]) or (feed == "blood_pressure" and outside(low, 60, 110))


def key(r):
    return tuple(str(0.0 if r[c] == 0 else r[c]) for c in S.ALERT_COLUMNS)


def test_restarts_and_resent_lines_raise_each_alert_once(spark, sf001, scratch):
    lines = read_table(spark, sf001, "feed_lines")
    land_in_order(spark, lines, f"{scratch}/all", 4)
    files = sorted(f for f in os.listdir(f"{scratch}/all") if f.endswith(".parquet"))
    src, out, checkpoint = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/checkpoint"
    os.makedirs(src)

    def run():
        S.start_vital_alerts(SS.feed_lines_stream(spark, src, max_files_per_trigger=1), out, checkpoint).awaitTermination()
        return sorted(map(key, S.alerts(spark, out).collect()))

    for f in files[:2]:
        os.link(f"{scratch}/all/{f}", f"{src}/{f}")
    first = run()
    for f in files[2:]:
        os.link(f"{scratch}/all/{f}", f"{src}/{f}")
    # All lines once more, as if they were resent much later.
    lines.withColumn("line_id", F.col("line_id") + 10**9).coalesce(1).write.parquet(f"{scratch}/again")
    name = next(f for f in os.listdir(f"{scratch}/again") if f.endswith(".parquet"))
    second = run()
    os.link(f"{scratch}/again/{name}", f"{src}/z-{name}")
    assert run() == second
    assert 0 < len(first) < len(second)
    valid = L.parse_feed_lines(lines).where("reject_reason is null").collect()
    assert second == sorted({key(r) for r in valid if abnormal(r.feed, r.measure, r.low_value)})


def test_limits_are_normal_and_nan_is_not(spark):
    uuid = "0a1b2c3d-0000-4000-8000-00000000000a"
    texts = [("temperature", '{"id":"%s","upTime":1,"value":%s}', ["35", "38", "38.01", "34.9", "NaN", "-0.0", "0", "0.0"]),
             ("blood_pressure", '{"id":"%s","time":1,"high_value":100,"low_value":%s}', ["60", "110", "null", "59", "NaN"])]
    rows = [(i, f, "x", None, text % (name, v)) for f, text, values in texts for v in values for i, name in ((1, uuid), (2, uuid.upper()))]
    lines = spark.createDataFrame(rows, "line_id long, feed string, source_file string, received_at timestamp, line string")
    got = sorted((r.feed, str(r.measure), str(r.low_value)) for r in S.abnormal_readings(lines).collect())
    assert got == [
        ("blood_pressure", "100.0", "59.0"), ("blood_pressure", "100.0", "nan"), ("temperature", "0.0", "None"),
        ("temperature", "34.9", "None"), ("temperature", "38.01", "None"), ("temperature", "nan", "None"),
    ]

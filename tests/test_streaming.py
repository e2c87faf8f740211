"""Streaming jobs: arrival in several files, restarts, and equality with batch results."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitalflow.feeds import TEMPERATURE
from vitalflow.functions import periods
from vitalflow.operators import lines as L
from vitalflow.operators import merge as M
from vitalflow.operators import profiling as P
from vitalflow.operators import words as W
from vitalflow.plans import store
from vitalflow.sources.tables import read_table
from vitalflow.streaming import jobs as SJ
from vitalflow.streaming import sources as SS


def land_in_order(spark, lines_df, folder, n_files):
    """Write the lines as ``n_files`` parquet files in received_at order (test input)."""
    ranked = lines_df.withColumn("_b", F.ntile(n_files).over(Window.orderBy("received_at", "line_id")))
    for b in range(1, n_files + 1):
        part = ranked.where(F.col("_b") == b).drop("_b").coalesce(1)
        part.write.mode("overwrite").parquet(f"{folder}/_tmp{b}")
        src = [f for f in os.listdir(f"{folder}/_tmp{b}") if f.endswith(".parquet")][0]
        os.rename(f"{folder}/_tmp{b}/{src}", f"{folder}/lines-{b:03d}.parquet")


@pytest.fixture()
def landed(spark, sf001, scratch):
    lines = read_table(spark, sf001, "feed_lines")
    src = f"{scratch}/landing"
    os.makedirs(src)
    land_in_order(spark, lines, src, 4)
    return lines, src


def rows(df, cols):
    return sorted(tuple(str(r[c]) for c in cols) for r in df.collect())


def test_ingest_stream_equals_batch_and_survives_restart(spark, landed, scratch):
    lines, src = landed
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    stream = SS.feed_lines_stream(spark, f"{src}/lines-*.parquet", max_files_per_trigger=1)
    SJ.start_ingest(stream, out, ck).awaitTermination()
    # A restart on the same checkpoint with nothing new repeats no line.
    SJ.start_ingest(SS.feed_lines_stream(spark, f"{src}/lines-*.parquet", max_files_per_trigger=1), out, ck).awaitTermination()
    got = SJ.ingested_result(spark, out)
    want = L.parse_feed_lines(lines)
    assert got.count() == want.count()
    assert rows(got, L.INGEST_COLUMNS) == rows(want, L.INGEST_COLUMNS)
    rejects = spark.read.parquet(f"{out}/rejects")
    assert rejects.count() == want.where("reject_reason is not null").count()


def test_restart_after_partial_run_loses_and_repeats_nothing(spark, sf001, scratch):
    lines = read_table(spark, sf001, "feed_lines")
    src = f"{scratch}/landing"
    os.makedirs(src)
    land_in_order(spark, lines, f"{scratch}/all", 4)
    files = sorted(f for f in os.listdir(f"{scratch}/all") if f.endswith(".parquet"))
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    for f in files[:2]:
        os.link(f"{scratch}/all/{f}", f"{src}/{f}")
    SJ.start_ingest(SS.feed_lines_stream(spark, src), out, ck).awaitTermination()
    for f in files[2:]:
        os.link(f"{scratch}/all/{f}", f"{src}/{f}")
    SJ.start_ingest(SS.feed_lines_stream(spark, src), out, ck).awaitTermination()
    got = SJ.ingested_result(spark, out)
    assert got.count() == got.select("line_id").distinct().count() == L.parse_feed_lines(lines).count()


def test_reject_counts_and_word_counts_equal_batch(spark, landed, sf001, scratch):
    lines, src = landed
    SJ.start_reject_counts(SS.feed_lines_stream(spark, src), f"{scratch}/rc", f"{scratch}/ck1").awaitTermination()
    got = spark.read.parquet(f"{scratch}/rc")
    want = P.ingest_reject_counts(L.parse_feed_lines(lines))
    assert rows(got, ["feed", "reject_reason", "rows"]) == rows(want, ["feed", "reject_reason", "rows"])
    text = read_table(spark, sf001, "text_lines")
    tsrc = f"{scratch}/text"
    text.repartition(3).write.parquet(tsrc)
    SJ.start_word_count(SS.text_lines_stream(spark, tsrc), f"{scratch}/wc", f"{scratch}/ck2").awaitTermination()
    got = spark.read.parquet(f"{scratch}/wc")
    assert rows(got, ["word", "count"]) == rows(W.word_count(text), ["word", "count"])


def brute_force_daily(lines, lateness_ms):
    """Expected streaming daily rows, computed in plain Python from the batch parse."""
    import math

    groups = {}
    for r in lines:
        day = periods.midnight_ms(r["date"])
        end = periods.next_midnight_ms(r["date"])
        if r["received_ms"] >= end + lateness_ms:
            continue
        g = groups.setdefault((r["id"], day), [])
        g.append(r["value"])
    out = {}
    for k, vals in groups.items():
        nums = [v for v in vals if v is not None]
        if not nums:
            out[k] = (0, None, None, None)
            continue
        nan = any(math.isnan(v) for v in nums)
        finite = [v for v in nums if not math.isnan(v)]
        out[k] = (
            len(nums),
            float("nan") if nan else sum(nums) / len(nums),
            float("nan") if nan else max(nums),
            min(finite) if finite else float("nan"),
        )
    return out


def test_streaming_daily_matches_brute_force(spark, landed, scratch):
    lines, src = landed
    out = f"{scratch}/daily"
    SJ.start_temperature_daily(SS.feed_lines_stream(spark, src), out, f"{scratch}/ck", "UTC", "2 hours").awaitTermination()
    got = {
        (r.id, int(r.day.timestamp() * 1000)): (r.readings, r.avg_temp_day, r.max_temp, r.min_temp)
        for r in SJ.temperature_daily_result(spark, out).collect()
    }
    parsed = L.parse_feed_lines(lines.where("feed = 'temperature'"), keep=["received_at"]).where("reject_reason is null")
    base = [
        {"id": r.id, "value": r.measure, "date": r.d, "received_ms": r.rm}
        for r in parsed.select(
            "id", "measure", periods.local_date("reading_time").alias("d"), F.unix_millis("received_at").alias("rm")
        ).collect()
    ]
    want = brute_force_daily(base, 2 * 3_600_000)
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k] == pytest.approx(v, nan_ok=True)
    closed = spark.read.parquet(f"{out}/closed")
    # Closed days are emitted once each, with their final statistics.
    assert closed.count() == closed.select("id", "day").distinct().count()
    assert closed.count() > 0
    for r in closed.collect():
        key = (r.id, int(r.day.timestamp() * 1000))
        assert (r.readings, r.avg_temp_day, r.max_temp, r.min_temp) == pytest.approx(got[key], nan_ok=True)
    late = spark.read.parquet(f"{out}/late")
    assert late.count() == sum(1 for r in base if r["received_ms"] >= periods.next_midnight_ms(r["date"]) + 2 * 3_600_000)


def test_streaming_upsert_equals_batch_upsert(spark, landed, sf001, scratch):
    lines, src = landed
    stored = read_table(spark, sf001, "temp_avg_day")
    table = f"{scratch}/t"
    store.create_table(stored, table)
    SJ.start_temperature_upsert(SS.feed_lines_stream(spark, src), table, f"{scratch}/st", f"{scratch}/ck").awaitTermination()
    got = store.read_summary_table(spark, table, TEMPERATURE.summary_schema).drop(store.PARTITION)
    parsed = L.parse_feed_lines(lines.where("feed = 'temperature'")).where("reject_reason is null")
    typed = L.typed_readings(parsed, TEMPERATURE)
    from vitalflow.operators.summaries import daily_history

    fresh = daily_history(typed, TEMPERATURE).drop("readings")
    want = M.upsert(stored, fresh, TEMPERATURE.stat_columns)
    cols = ["id", "day", "daytime"]
    assert rows(got, cols) == rows(want, cols)
    g = {(r.id, r.day): r for r in got.collect()}
    for r in want.collect():
        for c in TEMPERATURE.stat_columns:
            assert g[(r.id, r.day)][c] == pytest.approx(r[c], nan_ok=True)


def test_streaming_daily_restart_keeps_state(spark, sf001, scratch):
    lines = read_table(spark, sf001, "feed_lines")
    land_in_order(spark, lines, f"{scratch}/all", 4)
    files = sorted(f for f in os.listdir(f"{scratch}/all") if f.endswith(".parquet"))
    src = f"{scratch}/landing"
    os.makedirs(src)
    out, ck = f"{scratch}/daily", f"{scratch}/ck"
    for f in files[:2]:
        os.link(f"{scratch}/all/{f}", f"{src}/{f}")
    SJ.start_temperature_daily(SS.feed_lines_stream(spark, src), out, ck).awaitTermination()
    for f in files[2:]:
        os.link(f"{scratch}/all/{f}", f"{src}/{f}")
    SJ.start_temperature_daily(SS.feed_lines_stream(spark, src), out, ck).awaitTermination()
    restarted = {(r.id, r.day): tuple(r)[2:] for r in SJ.temperature_daily_result(spark, out).collect()}
    once_out = f"{scratch}/once"
    SJ.start_temperature_daily(SS.feed_lines_stream(spark, f"{scratch}/all"), once_out, f"{scratch}/ck2").awaitTermination()
    once = {(r.id, r.day): tuple(r)[2:] for r in SJ.temperature_daily_result(spark, once_out).collect()}
    assert restarted.keys() == once.keys()
    for k, v in once.items():
        assert restarted[k][0] == v[0] and restarted[k][1] == v[1]
        assert restarted[k][2:] == pytest.approx(v[2:], nan_ok=True)


def test_streaming_upsert_restart_equals_one_run(spark, sf001, scratch):
    lines = read_table(spark, sf001, "feed_lines")
    land_in_order(spark, lines, f"{scratch}/all", 4)
    files = sorted(f for f in os.listdir(f"{scratch}/all") if f.endswith(".parquet"))
    stored = read_table(spark, sf001, "temp_avg_day")
    src = f"{scratch}/landing"
    os.makedirs(src)
    restarted, once = f"{scratch}/t1", f"{scratch}/t2"
    store.create_table(stored, restarted)
    store.create_table(stored, once)
    for f in files[:2]:
        os.link(f"{scratch}/all/{f}", f"{src}/{f}")
    SJ.start_temperature_upsert(SS.feed_lines_stream(spark, src), restarted, f"{scratch}/w1", f"{scratch}/ck1").awaitTermination()
    for f in files[2:]:
        os.link(f"{scratch}/all/{f}", f"{src}/{f}")
    SJ.start_temperature_upsert(SS.feed_lines_stream(spark, src), restarted, f"{scratch}/w1", f"{scratch}/ck1").awaitTermination()
    SJ.start_temperature_upsert(SS.feed_lines_stream(spark, f"{scratch}/all"), once, f"{scratch}/w2", f"{scratch}/ck2").awaitTermination()

    def table(path):
        df = store.read_summary_table(spark, path, TEMPERATURE.summary_schema).drop(store.PARTITION)
        return {(r.id, r.day): tuple(r)[2:] for r in df.collect()}

    a, b = table(restarted), table(once)
    assert a.keys() == b.keys()
    for k in a:
        assert a[k][0] == b[k][0] and a[k][1:] == pytest.approx(b[k][1:], nan_ok=True)


def test_streams_read_tables_stored_as_folders(spark, sf001, scratch):
    read_table(spark, sf001, "feed_lines").repartition(3).write.parquet(f"{scratch}/feed_lines.parquet")
    want = read_table(spark, sf001, "feed_lines").where("line <> ''").count()
    for n, tables_dir in enumerate((sf001, scratch)):
        stream = SS.feed_lines_stream(spark, SS.table_path(tables_dir, "feed_lines"))
        SJ.start_ingest(stream, f"{scratch}/out{n}", f"{scratch}/ck{n}").awaitTermination()
        assert SJ.ingested_result(spark, f"{scratch}/out{n}").count() == want


def temperature_line(spark, n, at, arrived):
    line = '{"id":"0a1b2c3d-0000-4000-8000-00000000000a","upTime":%d,"value":36.5}' % at
    return spark.createDataFrame([(n, "temperature", "f", arrived, line)], "line_id long, feed string, source_file string, received_ms long, line string").select(
        "line_id", "feed", "source_file", F.timestamp_millis("received_ms").alias("received_at"), "line"
    )


def test_late_first_batch_and_files_out_of_order(spark, scratch):
    day, hour = 86_400_000, 3_600_000
    files = [
        (1, 0, 5 * day),  # far too late
        (2, 8 * day, 8 * day + 125 * 60_000),  # moves the arrival clock just past the day's close
        (3, 7 * day + hour, 8 * day + 115 * 60_000),  # on time, but lands after the other file
        (4, 9 * day, 9 * day + 20 * hour),
        (5, 7 * day + hour, 8 * day + hour),  # on time, but lands long after the close
    ]
    for n, at, arrived in files:
        temperature_line(spark, n, at, arrived).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = SS.feed_lines_stream(spark, f"{scratch}/in", max_files_per_trigger=1)
        SJ.start_temperature_daily(stream, f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    closed = {r.daytime: r.readings for r in spark.read.parquet(f"{scratch}/out/closed").collect()}
    final = {r.daytime: r.readings for r in SJ.temperature_daily_result(spark, f"{scratch}/out").collect()}
    assert closed == {"08011970": 1, "09011970": 1} and final == {"08011970": 2, "09011970": 1, "10011970": 1}
    assert [r.line_id for r in spark.read.parquet(f"{scratch}/out/late").collect()] == [1]
    assert [r.line_id for r in spark.read.parquet(f"{scratch}/out/after_close").collect()] == [5]


def test_daily_vitals_stream_equals_its_definition_over_a_restart(spark, sf001, scratch):
    from vitalflow.feeds import FEEDS
    from vitalflow.streaming import daily

    lines = read_table(spark, sf001, "feed_lines")
    os.makedirs(f"{scratch}/landing")
    land_in_order(spark, lines, f"{scratch}/all", 4)
    files = sorted(f for f in os.listdir(f"{scratch}/all") if f.endswith(".parquet"))
    for some in (files[:2], files[2:]):
        for f in some:
            os.link(f"{scratch}/all/{f}", f"{scratch}/landing/{f}")
        stream = SS.feed_lines_stream(spark, f"{scratch}/landing", max_files_per_trigger=1)
        daily.start_daily_vitals(stream, f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
    day, late = 86_400_000, 7_200_000
    want = {}
    for r in L.parse_feed_lines(lines, keep=["received_at"]).withColumn("ms", F.unix_millis("received_at")).where("reject_reason is null").collect():
        start = r.reading_time // day * day
        if periods.MIN_CALENDAR_MS <= r.reading_time <= periods.MAX_CALENDAR_MS and r.ms < start + day + late:
            group = want.setdefault((r.feed, r.id, start), [0, [], []])
            group[0] += 1
            group[1] += [] if r.measure is None else [r.measure]
            group[2] += [] if r.low_value is None else [r.low_value]
    got = daily.daily_vitals_result(spark, f"{scratch}/out").withColumn("ms", F.unix_millis("day")).collect()
    assert len(got) == len(want) and len(FEEDS) == len({r.feed for r in got})
    mean = lambda v: sum(v) / len(v) if v else None
    near = lambda a, b: str(a) == str(b) or abs(a - b) <= 1e-9 * abs(b)
    for r in got:
        n, values, lows = want[r.feed, r.id, r.ms]
        assert r.readings == n and near(r.avg_value, mean(values)) and near(r.low_avg, mean(lows))
        if r.feed == "blood_pressure":
            assert r.max_value is None and r.min_value is None
        elif not any(v != v for v in values):
            assert (r.max_value, r.min_value) == (max(values), min(values))
    closed = spark.read.parquet(f"{scratch}/out/closed")
    assert 0 < closed.count() == closed.select("feed", "id", "day").distinct().count()

import datetime as dt
import math
from collections import defaultdict
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from tests.helpers import close
from vitalflow import queries as Q
from vitalflow.feeds import FEEDS, TEMPERATURE
from vitalflow.functions import periods
from vitalflow.operators.lines import parse_feed_lines
from vitalflow.plans import versions as V
from vitalflow.sources.tables import read_table

TYPED = ["feed", "id", "day_ms", "version", "from_ms", "to_ms", "daytime", "readings", "avg_value", "max_value", "min_value", "low_avg"]


def stored(spark, folder):
    return {name: read_table(spark, folder, spec.table) for name, spec in FEEDS.items()}


def rows(df):
    ms = {"day_ms": "day", "from_ms": "valid_from", "to_ms": "valid_to"}
    found = df.select("*", *(F.unix_millis(c).alias(k) for k, c in ms.items())).select(*TYPED).collect()
    return {tuple(r[:4]): tuple(r[4:]) for r in found}


def same(a, b):
    assert a.keys() == b.keys()
    for key in a:
        assert all(close(x, y) if isinstance(x, float) else x == y for x, y in zip(a[key], b[key])), (key, a[key], b[key])


def rank(x):
    return math.isnan(x), x


def mean(xs):
    return sum(xs) / len(xs) if xs else None


def brute_force(lines, tables, tz):
    """Replays every midnight over plain Python rows."""
    zone = ZoneInfo(tz)
    valid = parse_feed_lines(lines, keep=["received_at"]).where("reject_reason is null")
    arrived = defaultdict(list)
    for r in valid.withColumn("ms", F.unix_millis("received_at")).withColumn("date", periods.local_date("reading_time", tz)).collect():
        if r.date is not None:
            date = dt.datetime.fromtimestamp(r.ms / 1000, zone).date()
            arrived[periods.next_midnight_ms(date, tz)].append(r)
    out, labels, seen, count = {}, {}, defaultdict(list), defaultdict(int)
    for name, table in tables.items():
        spec = FEEDS[name]
        for r in table.withColumn("ms", F.unix_millis("day")).collect():
            stats = {("low" if s.measure != spec.main_measure else s.func): r[s.output] for s in spec.stats}
            key = (name, r.id, r.ms)
            count[key], labels[key] = 1, r.daytime
            out[(*key, 1)] = [None, None, r.daytime, None, *(stats.get(k) for k in ("avg", "max", "min", "low"))]
    for midnight in sorted(arrived):
        touched = set()
        for r in arrived[midnight]:
            key = (r.feed, r.id, periods.midnight_ms(r.date, tz))
            seen[key].append((r.measure, r.low_value))
            labels.setdefault(key, periods.day_label(r.date))
            touched.add(key)
        for key in touched:
            high, low = ([x[i] for x in seen[key] if x[i] is not None] for i in (0, 1))
            ends = (max(high, key=rank), min(high, key=rank)) if high and key[0] != "blood_pressure" else (None, None)
            if count[key]:
                out[(*key, count[key])][1] = midnight
            count[key] += 1
            out[(*key, count[key])] = [midnight, None, labels[key], len(seen[key]), mean(high), *ends, mean(low)]
    return {k: tuple(v) for k, v in out.items()}


def test_query_matches_a_replay_of_every_midnight(spark, sf001):
    same(rows(Q.summary_versions(spark, sf001)), brute_force(read_table(spark, sf001, "feed_lines"), stored(spark, sf001), "UTC"))


def test_runs_day_by_day_equal_one_run_and_reruns_add_nothing(spark, sf001, scratch, monkeypatch):
    tz, lines, tables = "America/New_York", read_table(spark, sf001, "feed_lines"), stored(spark, sf001)
    first, last = lines.agg(F.unix_millis(F.min("received_at")), F.unix_millis(F.max("received_at"))).first()
    V.start_versions(tables, scratch)
    V.start_versions(tables, scratch)
    middle = (first + last) // 2
    assert V.add_versions(lines, scratch, tz, until_ms=middle)
    assert not V.add_versions(lines, scratch, tz, until_ms=middle)
    half = rows(V.read_versions(spark, scratch))

    # A run that stops after writing its rows, but before the log names them, leaves no version.
    stage = V.store.stage

    def stop(df, path):
        found = stage(df, path)
        if path.startswith(scratch):
            raise RuntimeError("stopped")
        return found

    monkeypatch.setattr(V.store, "stage", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        V.add_versions(lines, scratch, tz)
    monkeypatch.undo()
    assert rows(V.read_versions(spark, scratch)) == half

    assert V.add_versions(lines, scratch, tz)
    assert not V.add_versions(lines, scratch, tz)
    every = brute_force(lines, tables, tz)
    same(rows(V.read_versions(spark, scratch)), every)

    # The table as it was at a moment is what was valid then.
    then = {(r.id, r.ms): r.avg_temp_day for r in V.read_table_as_of(spark, scratch, TEMPERATURE, middle).withColumn("ms", F.unix_millis("day")).collect()}
    wanted = {k[1:3]: v[4] for k, v in every.items() if k[0] == "temperature" and (v[0] or middle) <= middle and (v[1] is None or v[1] > middle)}
    assert then.keys() == wanted.keys()
    assert all(close(then[k], wanted[k]) for k in then)


def test_no_lines_and_no_stored_rows(spark, sf001, scratch):
    V.start_versions({name: t.limit(0) for name, t in stored(spark, sf001).items()}, scratch)
    assert not V.add_versions(read_table(spark, sf001, "feed_lines").limit(0), scratch)
    assert V.read_versions(spark, scratch).isEmpty()

"""Raw JSON line parsing against a brute-force reference written with ``json``."""

import json
import re

import pytest

from tests.helpers import scale_dir
from vitalflow.feeds import FEEDS
from vitalflow.operators import lines as L
from vitalflow.sources import json_lines
from vitalflow.sources.tables import read_table

UUID = re.compile(r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}")
LONG = 2**63


def number_token(token):
    if token != "NaN":
        raise ValueError(token)
    return float(token)


def reference(feed, line):
    """(id, time, measure, low, reason) by the feed format's rules."""
    spec = FEEDS[feed]
    try:
        obj = json.loads(line, parse_constant=number_token)
    except ValueError:
        obj = None
    ok = isinstance(obj, dict)
    if ok:
        i, t = obj.get("id"), obj.get(spec.time_col)
        ms = [obj.get(m) for m in spec.measures]
        ok = (i is None or isinstance(i, str)) and (
            t is None or (isinstance(t, int) and not isinstance(t, bool) and -LONG <= t < LONG)
        )
        ok = ok and all(m is None or (isinstance(m, (int, float)) and not isinstance(m, bool)) for m in ms)
    if not ok:
        return (None, None, None, None, "corrupt")
    ms = [None if m is None else float(m) for m in ms]
    low = ms[1] if len(ms) > 1 else None
    if i is None or len(i) < 10:
        reason = "short_id"
    elif not UUID.fullmatch(i.lower()):
        reason = "bad_uuid"
    elif t is None:
        reason = "no_time"
    elif all(m is None for m in ms):
        reason = "no_value"
    else:
        reason = None
    out_id = i.lower() if i is not None and UUID.fullmatch(i.lower()) else i
    return (out_id, t, ms[0], low, reason)


def _key(v):
    return "NaN" if isinstance(v, float) and v != v else v


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_matches_reference(spark, data_root, scale):
    tables_dir = scale_dir(data_root, scale)
    feed_lines = read_table(spark, tables_dir, "feed_lines")
    raw = {r.line_id: (r.feed, r.line) for r in feed_lines.collect()}
    got = {r.line_id: r for r in L.parse_feed_lines(feed_lines).collect()}
    expected_ids = {k for k, (f, line) in raw.items() if line != "" and f in FEEDS}
    assert set(got) == expected_ids
    for k in expected_ids:
        feed, line = raw[k]
        r = got[k]
        want = tuple(_key(v) for v in reference(feed, line))
        have = tuple(_key(v) for v in (r.id, r.reading_time, r.measure, r.low_value, r.reject_reason))
        assert have == want, (line, have, want)


def test_scan_keeps_corrupt_lines_visible(spark, sf01):
    feed_lines = read_table(spark, sf01, "feed_lines")
    for name, spec in FEEDS.items():
        scanned = json_lines.scan_feed_lines(feed_lines, spec)
        n_lines = feed_lines.where(f"feed = '{name}' and line <> ''").count()
        assert scanned.count() == n_lines
        corrupt = scanned.where("_corrupt_record is not null")
        assert corrupt.where(" or ".join(f"`{c}` is not null" for c in spec.columns)).count() == 0
        # Corrupt lines are kept unchanged.
        joined = corrupt.join(feed_lines.select("line_id", "line"), "line_id")
        assert joined.where("line <> _corrupt_record").count() == 0


def test_odd_json_shapes(spark):
    # Made-up lines covering shapes the format forbids or allows.
    lines = [
        '{"id":"x","upTime":1,"value":1} trailing',
        '{"id":5,"upTime":1,"value":1}',
        '{"id":"x","upTime":1,"value":"NaN"}',
        '{"id":"x","upTime":1,"value":NaN}',
        '{"id":"x","upTime":1.0,"value":1}',
        '[{"id":"x","upTime":1,"value":1}]',
        '{"ID":"x","upTime":1,"value":1}',
        '{}',
    ]
    df = spark.createDataFrame([(i, "temperature", ln) for i, ln in enumerate(lines)], "line_id long, feed string, line string")
    got = {r.line_id: r.reject_reason for r in L.parse_feed_lines(df).collect()}
    assert [got[i] for i in range(len(lines))] == [
        "corrupt", "corrupt", "corrupt", "short_id", "corrupt", "corrupt", "short_id", "short_id",
    ]


def scan_reference(feed, line):
    """(id as written, time, measures..., corrupt) for one line of a feed."""
    spec = FEEDS[feed]
    parsed = reference(feed, line)
    if parsed[-1] == "corrupt":
        return (None, None, *[None] * len(spec.measures), True)
    obj = json.loads(line, parse_constant=number_token)
    ms = [None if obj.get(m) is None else float(obj.get(m)) for m in spec.measures]
    return (obj.get("id"), obj.get(spec.time_col), *ms, False)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_scans_match_reference(spark, data_root, scale):
    from vitalflow import queries as Q

    tables_dir = scale_dir(data_root, scale)
    raw = {r.line_id: r.line for r in read_table(spark, tables_dir, "feed_lines").collect()}
    scans = {"temperature": Q.scan_temperature, "heart_rate": Q.scan_heart_rate, "spo2": Q.scan_spo2,
             "blood_pressure": Q.scan_blood_pressure}
    for feed, query in scans.items():
        spec = FEEDS[feed]
        out = query(spark, tables_dir)
        assert out.columns == ["line_id", *spec.columns, "_corrupt_record"]
        for r in out.collect():
            want = tuple(_key(v) for v in scan_reference(feed, raw[r.line_id]))
            have = (r.id, r[spec.time_col], *[r[m] for m in spec.measures], r._corrupt_record is not None)
            assert tuple(_key(v) for v in have) == want, raw[r.line_id]
            if r._corrupt_record is not None:
                assert r._corrupt_record == raw[r.line_id]


def test_daily_run_from_lines_matches_reference(spark, sf001):
    from vitalflow import queries as Q
    from vitalflow.defaults import RUN_DATE
    from vitalflow.functions import periods

    c = periods.midnight_ms(RUN_DATE)
    lines = read_table(spark, sf001, "feed_lines").collect()
    stored = {name: {(r.id, int(r.day.timestamp() * 1000)) for r in read_table(spark, sf001, spec.table).collect()}
              for name, spec in FEEDS.items()}
    want = {}
    for name in FEEDS:
        rows = [reference(name, ln.line) for ln in lines if ln.feed == name and ln.line != ""]
        fresh = {r[0] for r in rows if r[4] is None and r[1] > c}
        inserted = sum((i, c) not in stored[name] for i in fresh)
        want[name] = (len(rows), sum(r[4] is not None for r in rows), len(fresh), inserted, len(fresh) - inserted)
    got = {r.feed: (r.lines, r.rejected, r.summaries, r.inserted, r.updated) for r in Q.daily_vitals_from_lines(spark, sf001).collect()}
    assert got == want


UP = "0a1b2c3d-0000-4000-8000-00000000000a"


@pytest.mark.parametrize(
    "line, valid",
    [
        ('{"id":"%s","upTime":1,"value":36.5,"device":{"id":7}}', True),
        ('{"id":"%s","upTime":1,"value":36.5,"cal":{"value":"x"}}', True),
        ('{"id":"%s","upTime":1,"value":NaN,"cal":{"value":"x"}}', True),
        ('{"id":"%s","upTime":1,"value":36.5}{"id":"x"}', False),
        ('{"id":"%s","upTime":1,"value":36.5} junk }', False),
        ('{"id":"%s","upTime":1,"value":36.5},{"id":"end"}]', False),
        ("{'id':'%s','upTime':1,'value':36.5}", False),
        ('{"id":"%s","upTime":1,"value":Infinity}', False),
        ('{"id":"%s","upTime":1,"value":"NaN"}', False),
    ],
)
def test_only_single_well_typed_objects_are_readings(spark, line, valid):
    df = spark.createDataFrame([(line % UP,)], "line string")
    row = json_lines.parse_lines(df, FEEDS["temperature"]).first()
    assert (row._corrupt_record is None) == valid and (row.id == UP) == valid

"""The command line runs the daily job on JSON files, twice, and the word count."""

import json

from tests.helpers import write_lines
from tests.test_summaries import A, B, TEMPERATURE_LINES
from vitalflow.__main__ import main
from vitalflow.feeds import TEMPERATURE
from vitalflow.plans import store


def test_daily_from_json_files_twice(spark, scratch, capsys):
    feed = write_lines(f"{scratch}/landing", "t.jsonl", TEMPERATURE_LINES + ["{not json"])  # made-up broken line
    argv = ["daily", "--run-date", "2024-01-15", "--tables", f"{scratch}/tables",
            "--quarantine", f"{scratch}/q", "--temperature", feed]
    first = main(argv, spark)
    assert [r["feed"] for r in first] == ["temperature"]
    assert first[0]["summaries"] == 2 and first[0]["inserted"] == 2 and first[0]["rejected"] == 4
    printed = [json.loads(x) for x in capsys.readouterr().out.splitlines()]
    assert printed == first
    table = store.read_summary_table(spark, f"{scratch}/tables/temp_avg_day", TEMPERATURE.summary_schema)
    assert {r.id: r.max_temp for r in table.collect()} == {A: 40.0, B: 37.0}
    rejects = spark.read.parquet(f"{scratch}/q/feed=temperature/run_date=2024-01-15")
    assert sorted(r.reject_reason for r in rejects.collect()) == ["corrupt", "no_time", "short_id", "short_id"]
    second = main(argv, spark)
    assert second[0]["inserted"] == 0 and second[0]["updated"] == 2


def test_word_count_command(spark, scratch):
    # Made-up notes for the test.
    src = write_lines(f"{scratch}/notes", "n.txt", ["to be, or not to be", ""])
    out = main(["word-count", "--input", src, "--output", f"{scratch}/counts"], spark)
    assert out == [{"distinct_words": 4}]
    assert sorted(r.value for r in spark.read.text(f"{scratch}/counts").collect()) == [
        "(be,2)", "(not,1)", "(or,1)", "(to,2)",
    ]


def test_backfill_command_matches_bounded_days(spark, sf001, scratch):
    from vitalflow.feeds import SPO2
    from vitalflow.operators import merge as M
    from vitalflow.operators import summaries as S
    from vitalflow.sources.tables import read_table

    stored = read_table(spark, sf001, "spo2_avg")
    store.create_table(stored, f"{scratch}/tables/spo2_avg")
    feed = f"{sf001}/spo2_feed.parquet"
    out = main(["backfill", "--from-date", "2026-12-10", "--to-date", "2026-12-12", "--tables", f"{scratch}/tables",
                "--format", "parquet", "--spo2", feed], spark)
    assert out == [{"feed": "spo2", "days": 3}]
    readings = read_table(spark, sf001, "spo2_feed")
    expected = stored
    for d in ["2026-12-10", "2026-12-11", "2026-12-12"]:
        expected = M.upsert(expected, S.daily_summary(readings, SPO2, d, bounded=True), SPO2.stat_columns)
    got = store.read_summary_table(spark, f"{scratch}/tables/spo2_avg", SPO2.summary_schema).drop(store.PARTITION)
    assert rows_of(got) == rows_of(expected)


def rows_of(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())

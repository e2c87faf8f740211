"""Exact round trips through the readers and writers."""

from pyspark.sql import functions as F

from tests.helpers import write_lines
from vitalflow.feeds import FEEDS
from vitalflow.operators import lines as L
from vitalflow.operators import words as W
from vitalflow.plans import jobs, store
from vitalflow.sources.tables import read_table
from vitalflow.sources.text import read_text


def test_text_lines_round_trip(spark, scratch):
    # Made-up ward notes, including an empty line, a tab and a combining accent.
    lines = ["temp 37.5, pulse 80", "", "Temp\ttab,,TEMP", "café café", "  leading spaces"]
    path = write_lines(scratch, "notes.txt", lines)
    got = [r.value for r in read_text(spark, path).collect()]
    assert got == lines


def test_word_count_job_writes_parsable_lines(spark, sf001):
    text = read_table(spark, sf001, "text_lines")
    work = store.new_work_dir(spark, "test-words")
    counts, distinct = jobs.word_count_job(text, f"{work}/out", work)
    saved = spark.read.text(f"{work}/out").collect()
    parsed = {}
    for r in saved:
        assert r.value.startswith("(") and r.value.endswith(")")
        word, _, n = r.value[1:-1].rpartition(",")
        parsed[word] = int(n)
    assert parsed == {r.word: r["count"] for r in W.word_count(text).collect()}
    assert distinct == len(parsed) == counts.count()


def test_ingest_job_splits_lines_exactly(spark, sf001):
    feed_lines = read_table(spark, sf001, "feed_lines")
    out = store.new_work_dir(spark, "test-ingest")
    ingested = jobs.ingest_lines(feed_lines, out)
    non_empty = feed_lines.where("line <> ''").count()
    typed = sum(spark.read.parquet(f"{out}/readings/{name}").count() for name in FEEDS)
    rejects = spark.read.parquet(f"{out}/rejects")
    assert typed + rejects.count() == non_empty == ingested.count()
    # Rejects keep the original line unchanged.
    joined = rejects.join(feed_lines.select("line_id", F.col("line").alias("raw")), "line_id")
    assert joined.where("line <> raw").count() == 0
    # Typed tables carry the feed's own column names.
    for name, spec in FEEDS.items():
        assert spark.read.parquet(f"{out}/readings/{name}").columns == spec.columns
    assert ingested.columns == L.INGEST_COLUMNS


def test_json_files_read_like_the_lines_table(spark, sf001, scratch):
    from vitalflow.feeds import TEMPERATURE
    from vitalflow.sources.json_lines import read_json_feed, scan_feed_lines

    feed_lines = read_table(spark, sf001, "feed_lines")
    lines = [r.line for r in feed_lines.where("feed = 'temperature'").orderBy("line_id").collect()]
    path = write_lines(scratch, "temperature.jsonl", lines)
    from_file = read_json_feed(spark, path, TEMPERATURE)
    from_table = scan_feed_lines(feed_lines, TEMPERATURE).drop("line_id")

    def bag(df):
        rows = [tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in df.collect()]
        return sorted(rows, key=lambda t: tuple((x is None, str(x)) for x in t))

    assert bag(from_file) == bag(from_table)

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vitalflow.feeds import TEMPERATURE
from vitalflow.operators import means, words

A = "aaaaaaaa-0000-4000-8000-000000000001"


def test_merged_states_give_plain_mean_not_mean_of_means(spark):
    states = spark.createDataFrame([("x", 3.0, 2), ("x", 9.0, 1)], "k string, value_sum double, value_count bigint")
    out = means.finish_mean(means.merge_states(states, ["k"])).first()
    assert out.mean == 4.0


@settings(max_examples=8, deadline=None)
@given(st.lists(st.floats(min_value=-50, max_value=50, allow_nan=False), min_size=1, max_size=40), st.integers(1, 7))
def test_monthly_mean_does_not_depend_on_partitioning(spark, values, parts):
    rows = [(A, 1796000000000 + i * 3_600_000, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, TEMPERATURE.schema).repartition(parts)
    got = means.monthly_mean(df).collect()
    total = sum(r.value_count for r in got)
    assert total == len(values)
    assert math.isclose(sum(r.value_sum for r in got), math.fsum(values), abs_tol=1e-6)
    for r in got:
        assert math.isclose(r.mean, r.value_sum / r.value_count)


def test_integer_mean_truncates_and_skips_nulls(spark):
    df = spark.createDataFrame([(36.9,), (37.9,), (None,), (-1.5,)], "v double")
    assert df.where("v is null or v > 0").agg(means.integer_mean_column("v")).first()[0] == 36.5
    assert df.where("v < 0").agg(means.integer_mean_column("v")).first()[0] == -1.0
    assert df.where("v is null").agg(means.integer_mean_column("v")).first()[0] is None
    nan = spark.createDataFrame([(float("nan"),), (2.5,)], "v double")
    assert nan.agg(means.integer_mean_column("v")).first()[0] == 2.0


def test_word_count_rules(spark):
    lines = spark.createDataFrame(
        [("to be, or not to be",), (",,lead,  trail,",), ("Temp temp\ttab TEMP",), ("",), ("café café",)],
        "value string",
    )
    got = {r.word: r["count"] for r in words.word_count(lines).collect()}
    assert got["to"] == 2 and got["be"] == 2 and got["or"] == 1 and got["not"] == 1
    assert got["lead"] == 1 and got["trail"] == 1 and "" not in got
    assert got["Temp"] == 1 and got["temp\ttab"] == 1 and got["TEMP"] == 1
    assert got["café"] == 1 and got["café"] == 1
    assert words.distinct_word_count(lines).first().words == len(got)
    pieces = sum(len([p for p in s.replace(",", " ").split(" ") if p]) for (s,) in lines.collect())
    assert sum(got.values()) == pieces


def test_distinct_word_count_is_zero_without_words(spark):
    lines = spark.createDataFrame([("",), (" , ",)], "value string")
    assert words.distinct_word_count(lines).first().words == 0


def test_documents_are_cut_into_lines_first(spark):
    docs = spark.createDataFrame([(1, "a b\r\nc,d\re\nf\tg"), (2, None), (3, "a b")], "doc_id long, text string")
    got = {r.word: r["count"] for r in words.document_word_count(docs).collect()}
    assert got == {"a": 2, "b": 2, "c": 1, "d": 1, "e": 1, "f\tg": 1}


def test_top_words_against_exact_counts(spark, sf001):
    from vitalflow.sources.tables import read_table

    lines = read_table(spark, sf001, "text_lines")
    exact = sorted(((r["count"], r.word) for r in words.word_count(lines).collect()), reverse=True)
    top = {r.word: r["count"] for r in words.top_words(lines, 100).collect()}
    assert len(top) == min(100, len(exact))
    t = sorted((c for c, _ in exact), reverse=True)[len(top) - 1]
    for c, w in exact:
        if c > t:
            assert top[w] == c


def test_text_output_lines(spark):
    counts = spark.createDataFrame([("to", 2), ("be", 1)], "word string, count long")
    assert sorted(r.value for r in words.as_text_lines(counts).collect()) == ["(be,1)", "(to,2)"]


def test_integer_mean_keeps_large_and_infinite_values(spark):
    df = spark.createDataFrame([("a", 1e19), ("a", 1.9), ("b", float("inf")), ("c", -2.7), ("c", float("nan"))], "k string, v double")
    got = {r.k: r.m for r in df.groupBy("k").agg(means.integer_mean_column("v").alias("m")).collect()}
    assert got == {"a": (1e19 + 1) / 2, "b": float("inf"), "c": -2.0}

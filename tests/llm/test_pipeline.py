"""The whole corpus pipeline on documents made up for these tests."""

import numpy as np
import pytest

import corpus_pipeline
from vitalflow.llm import mixing, personal_data

RNG = np.random.default_rng(11)
WORDS = ["".join(RNG.choice(list("abcdeghilnorst"), 5)) for _ in range(300)]


def prose(n):
    return " ".join(RNG.choice(WORDS, n))


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string, copy string, cdf string, row string"
EXTRA = ["kept as it is", "a", "b", "c"]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    copy, first, second = prose(200), prose(150), prose(150)
    texts = [(i, prose(100 + 3 * i)) for i in range(60)]
    texts += [(100, copy), (101, copy), (102, copy + " end"), (7, first), (7, second), (None, prose(120)), (None, prose(130)), (200, None), (201, "")]
    texts += [(202, "spam " * 200), (203, prose(9000)), (204, prose(90) + " mail me at made.up@example.org")]
    rows = [(i, t, "en", f"s{k % 3}", len(t or ""), *EXTRA) for k, (i, t) in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, 0) for i in range(60)] + [(202, 0, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, rows, (first, second)


def test_stages_keep_rows_and_columns(spark, tables):
    folder, rows, same_id = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = corpus_pipeline.keep_good(spark, docs, folder)
    assert good.columns == docs.columns and set(r[5:] for r in map(tuple, good.collect())) == {tuple(EXTRA)}
    assert {r.doc_id for r in good.collect()} == {r[0] for r in rows} - {200, 201, 202}
    kept = corpus_pipeline.keep_one_of_each(spark, good, folder).collect()
    texts = [r.text for r in kept]
    assert set(same_id) <= set(texts) and sum(r.doc_id is None for r in kept) == 2
    assert len(kept) == good.count() - 2  # of the three copies one stays
    masked = corpus_pipeline.mask_personal_data(spark, spark.createDataFrame(kept, docs.schema), folder).collect()
    assert sum("<EMAIL>" in r.text for r in masked) == 1 and all(r.n_chars == len(r.text) for r in masked)


def test_pipeline_packs_what_the_stages_keep(spark, tables):
    packed = corpus_pipeline.run(spark, tables[0]).collect()
    assert packed and max(r.offset + r.length for r in packed) <= 4096
    places = sorted((r.sequence_id, r.offset, r.length) for r in packed)
    assert all(b[1] == (a[1] + a[2] if a[0] == b[0] else 0) for a, b in zip(places, places[1:]))
    assert {r.doc_id for r in packed} <= {r[0] for r in tables[1]} - {200, 201, 202}


@pytest.mark.parametrize("rate", [0.3, 5.0, 1e6, 2.7e9])
def test_poisson_tables_have_mean_and_deviation(rate):
    least, cdf = mixing.poisson_table(rate)
    p, k = np.diff([0, *cdf]), np.arange(len(cdf))
    mean = (p * k).sum()
    assert abs(least + mean - rate) < 1e-3 * rate**0.5 + 1e-9
    assert abs(((k - mean) ** 2 * p).sum() / rate - 1) < 1e-3


def test_tiny_source_is_repeated_a_million_times(spark):
    rows = [(1, "a", "tiny", "x", "y", "z"), (2, "b" * 1_000_000, "large", "x", "y", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, cdf string, copy string, _source string")
    mixed = mixing.mix(docs)
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert mixed.columns == [*docs.columns, "_copy"] and abs(counts["tiny"] - 500_000) < 5_000
    tiny = mixed.where("source = 'tiny'").selectExpr("count(distinct _copy)", "min(_copy)", "max(_copy)").first()
    assert tuple(tiny) == (counts["tiny"], 1, counts["tiny"])


def test_personal_data_takes_time_in_proportion_to_the_text():
    import time

    def seconds(text):
        start = time.process_time()
        spans = personal_data.find_spans(text)
        return time.process_time() - start, len(spans)

    for unit, found in (("@a.b ", 0), ("ES91 2100 0418 4502 0005 1332, ", 1)):
        (short, n), (long, m) = seconds(unit * 5_000), seconds(unit * 50_000)
        assert (n, m) == (found * 5_000, found * 50_000)
        assert long < 30 * short + 0.5

"""Quality rules for documents, in built-in expressions only.

Base counts describe the text's form.  The verdict comes from hashed n-gram
counts: the log-likelihood ratio between the texts people marked as
good and the whole corpus, divided by the number of n-grams so that length
does not matter.  Junk is made of n-grams that good texts lack, and falls far
below zero.

Null texts count as empty: they have no words and fail the base rule.
Repeated rows give repeated results, an empty table gives an empty one, and
without any trusted text every ratio is zero, so only the base rule decides.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalflow.llm.common import let

#: Buckets of the hashed n-gram counts.  The model is one array of this length.
BUCKETS = 1 << 14
#: Labelled documents that the trusted counts come from, at most.
TRUSTED_DOCS = 20_000
#: Documents whose mean log-likelihood ratio is lower are rejected.
LEAST_RATIO = -0.5

WINDOW = 8


def _tail(items: Column, start: int) -> Column:
    """``items`` from position ``start`` (from 1) on."""
    return F.slice(items, F.lit(start), F.greatest(F.size(items) - (start - 1), F.lit(0)))


def _pairs(items: Column, apart: int) -> Column:
    """A hash of each item and the one ``apart`` places later (null past the end)."""
    return F.zip_with(items, _tail(items, apart + 1), lambda a, b: F.xxhash64(a, b))


def _covered(windows: Column) -> Column:
    """Words inside windows that occur more than once; ``windows`` has a hash for each start."""

    def repeated_starts(order: Column) -> Column:
        before = F.concat(F.array(F.lit(None).cast("struct<h:bigint,i:int>")), order)
        after = _tail(order, 2)
        flagged = F.zip_with(
            F.zip_with(order, before, lambda x, b: F.struct(x.alias("x"), F.equal_null(x.h, b.h).alias("same"))),
            after,
            lambda x, a: F.when(x.x.isNotNull() & (x.same | F.equal_null(x.x.h, a.h)), x.x.i),
        )
        return F.sort_array(F.array_compact(flagged))

    def length(starts: Column) -> Column:
        return F.aggregate(
            starts,
            F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
            lambda s, i: F.struct((i + WINDOW).alias("end"), (s.n + i + WINDOW - F.greatest(i, s.end)).alias("n")),
            lambda s: s.n,
        )

    numbered = F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    return let(F.sort_array(numbered), lambda order: length(repeated_starts(order)))


def _windows(words: Column) -> Column:
    """A hash of the eight words at each start."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    every = let(hashes, lambda h: let(_pairs(h, 1), lambda h2: let(_pairs(h2, 2), lambda h4: _pairs(h4, 4))))
    return F.slice(every, F.lit(1), F.greatest(F.size(words) - (WINDOW - 1), F.lit(0)))


def base_counts(docs: DataFrame) -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed."""
    text = F.coalesce(F.col("text"), F.lit(""))
    # Arrays that several counts use get a projection of their own, so Spark computes them once.
    found = docs.withColumns(
        {
            "_words": F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), ""),
            "_lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
        }
    ).withColumn("_windows", _windows(F.col("_words")))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    return (
        found.withColumns(
            {
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length(F.array_join("_words", "")).cast("long"),
                "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "n_repeat_words": F.when(repeats, _covered(F.col("_windows"))).otherwise(0).cast("long"),
            }
        )
        .withColumn("base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))
        .drop("_words", "_lines", "_windows")
    )


def ngrams(text: Column) -> Column:
    """Runs of letters and digits cut into n-grams of up to six characters, and runs of other marks."""
    pattern = r"[\p{L}\p{N}]{1,6}+|[^\s\p{L}\p{N}]++"
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), F.lit(0))


def bucket(ngram: Column) -> Column:
    return F.pmod(F.xxhash64(ngram), F.lit(BUCKETS)).cast("int")


def log_ratios(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """For each bucket, log p(trusted) - log p(corpus), add-one smoothed.

    The corpus counts cover all texts.  The trusted ones come from at most
    TRUSTED_DOCS labelled documents, so their ids can go to every task.  Only
    the BUCKETS sums leave the cluster.
    """
    sample = trusted.orderBy(F.xxhash64("doc_id")).limit(TRUSTED_DOCS).select(F.col("doc_id").alias("_trusted"))
    grams = docs.join(F.broadcast(sample), docs["doc_id"] == F.col("_trusted"), "left").select(
        F.explode(ngrams(docs["text"])).alias("ngram"), F.col("_trusted").isNotNull().cast("long").alias("good")
    )
    every, good = [0] * BUCKETS, [0] * BUCKETS
    for row in grams.groupBy(bucket(F.col("ngram")).alias("b")).agg(F.count("*").alias("n"), F.sum("good")).collect():
        every[row[0]], good[row[0]] = row[1], row[2]
    n, n_good = sum(every) + BUCKETS, sum(good) + BUCKETS
    if n_good == BUCKETS:
        return [0.0] * BUCKETS
    return [math.log((g + 1) / n_good) - math.log((e + 1) / n) for e, g in zip(every, good)]


def judge(docs: DataFrame, trusted: DataFrame, least_ratio: float = LEAST_RATIO) -> DataFrame:
    """``docs`` with the base counts, ``ratio`` (mean log-likelihood ratio) and ``kept``."""
    model = " ".join(map(repr, log_ratios(docs, trusted)))
    weights = F.split(F.lit(model), " ").cast("array<double>")  # folded into one constant
    ratio = let(
        ngrams(F.col("text")),
        lambda grams: F.aggregate(grams, F.lit(0.0), lambda total, g: total + F.get(weights, bucket(g)))
        / F.greatest(F.size(grams), F.lit(1)),
    )
    judged = base_counts(docs).withColumn("ratio", ratio)
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= least_ratio))


def trusted_ids(labels: DataFrame) -> DataFrame:
    """The documents that people marked as good."""
    return labels.where(F.col("quality") == 1).select("doc_id").distinct()

"""Repeat and drop documents so that sources meet target shares of the text.

Each source has a mean repetition rate: its target share of all characters
over its present share.  A document's count comes from inverting the Poisson
distribution with that mean at a number hashed from its id, so a rerun gives
the same mixture.  The copies are then shuffled across the whole output.

A null source is a source of its own.  Null texts have no characters; a
source without any characters keeps its documents once.  Rows that repeat an
id share its count.  Texts are only measured, so long ones are no matter.
Other columns pass unchanged, whatever their names, but for ``_copy``, which is
replaced.  An empty table gives an empty one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalflow.llm.common import saved

#: Up to so many sources, their rates are sent to every task; more are joined with a shuffle.
BROADCAST_SOURCES = 10_000
#: Copies made at once from one row.
COPIES = 4096


def poisson_table(rate: float) -> tuple[int, list[float]]:
    """The least count within twelve deviations of the mean, and cumulative probabilities from it on."""
    if rate <= 0:
        return 0, [1.0]
    reach = 12 * math.sqrt(rate) + 12
    least, most = max(0, math.floor(rate - reach)), math.ceil(rate + reach)
    log_p = least * math.log(rate) - rate - math.lgamma(least + 1)
    logs = accumulate(range(least + 1, most + 1), lambda p, k: p + math.log(rate / k), initial=log_p)
    sums = [*accumulate(map(math.exp, logs))]
    return least, [s / sums[-1] for s in sums]


def source_rates(docs: DataFrame, targets: Mapping[str | None, float] | None = None) -> DataFrame:
    """source, least and cdf; ``targets`` weighs sources (others get 0), by default all alike."""
    sizes = docs.groupBy("source").agg(F.sum(F.length("text")).cast("double").alias("chars"))
    if targets is None:
        sizes = sizes.withColumn("weight", F.lit(1.0))
    else:
        table = docs.sparkSession.createDataFrame([(s, float(w)) for s, w in targets.items()], "name string, weight double")
        sizes = sizes.join(table, F.equal_null("source", "name"), "left").drop("name").fillna(0.0, "weight")
    totals = sizes.where("chars > 0").agg(F.sum("chars").alias("c"), F.sum("weight").alias("w"))
    total = totals.first()
    share = F.col("weight") / F.lit(float(total.w or 1.0))
    rate = F.when(F.col("chars") > 0, share * F.lit(float(total.c or 0.0)) / F.col("chars")).otherwise(1.0)

    def tables(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            least, cdf = zip(*map(poisson_table, batch["rate"])) if len(batch) else ((), ())
            yield pd.DataFrame({"source": batch["source"], "least": least, "cdf": cdf})

    return sizes.select("source", rate.alias("rate")).mapInPandas(tables, "source string, least long, cdf array<double>")


def mix(docs: DataFrame, targets: Mapping[str | None, float] | None = None, seed: int = 0) -> DataFrame:
    """The columns of ``docs`` and ``_copy`` (from 1), in random order."""
    rates = saved(source_rates(docs, targets), "mixing-rates")
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    # The documents' columns get numbers for names, so none can clash with those added here.
    columns = [c for c in docs.columns if c != "_copy"]
    names = [f"c{i}" for i in range(len(columns))]
    doc_id, text, source = (F.col(names[columns.index(c)]) for c in ("doc_id", "text", "source"))
    unnamed = F.when(doc_id.isNull(), text)  # tells rows without an id apart
    draw = (F.shiftrightunsigned(F.xxhash64(doc_id, unnamed, F.lit(seed)), 12) + 0.5) / float(1 << 52)
    rows = docs.select(*columns).toDF(*names).join(rates, F.equal_null(source, F.col("source")))
    count = F.col("least") + F.size(F.filter("cdf", lambda c: c < draw))
    rows = rows.select(*names, count.alias("n")).where("n > 0")
    # In two steps, as one array could not hold every number of copies.
    parts = rows.withColumn("part", F.explode(F.sequence(F.lit(0), F.floor((F.col("n") - 1) / COPIES))))
    last = F.least(F.col("n"), (F.col("part") + 1) * COPIES)
    copies = parts.select(*names, F.explode(F.sequence(F.col("part") * COPIES + 1, last)).alias("copy"))
    place = F.xxhash64(doc_id, unnamed, "copy", F.lit(seed + 1))
    placed = copies.withColumn("place", place).repartition("place").sortWithinPartitions("place")
    return placed.drop("place").toDF(*columns, "_copy")

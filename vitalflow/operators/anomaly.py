"""Per-id normal ranges of vital signs and the readings far outside them.

The normal range of each (feed, metric, id) is learned from its valid,
finite readings as Tukey's far-out fences: ``[q1 - k * iqr, q3 + k * iqr]``
with ``iqr = q3 - q1`` and ``k = 3`` by default.  Quartiles are robust to
the sensor glitches the feeds carry (0, 255, -273.1, a Fahrenheit 98.6),
which would inflate a mean and standard deviation and hide them.  The
quartiles come from ``percentile_approx``, a sketch that aggregates
partially, so a hot id costs no more than any other.  The
fewer readings an id has, the more the quartiles of all ids count.  Blood pressure yields two metrics,
``high_value`` and ``low_value``.

Scoring joins every reading back to its id's range.  One id may hold a large
share of all readings, so the join is salted: each reading gets one of
``salt_buckets`` salts from a hash of the row, and each range row is
replicated once per salt.  The hot id's readings then spread over
``salt_buckets`` tasks, and the model grows only by that constant factor.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalflow.feeds import FEEDS
from vitalflow.functions import ids

MODEL_KEY = ["feed", "metric", "id"]


def metric_readings(feeds: dict[str, DataFrame]) -> DataFrame:
    """Valid readings as (feed, metric, id, reading_time, x) with finite x.

    Each feed is scanned once; a feed with two measures yields two rows per
    reading through a generator.
    """
    parts = []
    for name, df in feeds.items():
        spec = FEEDS[name]
        ok = ids.is_valid("id", spec.time_col, list(spec.measures))
        values = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("x")) for m in spec.measures])
        parts.append(
            df.where(ok).select(
                F.lit(name).alias("feed"),
                F.lower("id").alias("id"),
                F.col(spec.time_col).alias("reading_time"),
                F.inline(values),
            ).select("feed", "metric", "id", "reading_time", "x")
        )
    out = reduce(DataFrame.unionByName, parts)
    finite = F.col("x").isNotNull() & ~F.isnan("x") & (F.abs("x") != F.lit(float("inf")))
    return out.where(finite)


def fit(metrics: DataFrame, k: float = 3.0, prior_readings: int = 10, accuracy: int = 10000) -> DataFrame:
    """Per (feed, metric, id): n, quartiles and the normal range ``[low_bound, high_bound]``.

    An id with few readings says little about its own range.  Its quartiles are
    therefore blended with those of all ids, which weigh as much as
    ``prior_readings`` readings; every id gets a range.
    """
    q = F.percentile_approx("x", [0.25, 0.5, 0.75], accuracy)
    model = metrics.groupBy(*MODEL_KEY).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    everyone = metrics.groupBy("feed", "metric").agg(q.alias("all_q"))  # one row for each measure of a feed
    own = F.col("n") / (F.col("n") + F.lit(prior_readings))
    low, high = (own * F.col("q")[i] + (1 - own) * F.col("all_q")[i] for i in (0, 2))
    return model.join(F.broadcast(everyone), ["feed", "metric"]).select(
        *MODEL_KEY,
        "n",
        F.col("q")[0].alias("q1"),
        F.col("q")[1].alias("median"),
        F.col("q")[2].alias("q3"),
        (low - F.lit(k) * (high - low)).alias("low_bound"),
        (high + F.lit(k) * (high - low)).alias("high_bound"),
    )


def score(metrics: DataFrame, model: DataFrame, salt_buckets: int = 16) -> DataFrame:
    """Readings outside their own id's normal range."""
    salted_model = model.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    salt = F.pmod(F.xxhash64("feed", "metric", "id", "reading_time", "x"), F.lit(salt_buckets)).cast("int")
    joined = metrics.withColumn("salt", salt).join(salted_model, [*MODEL_KEY, "salt"], "inner")
    outside = (F.col("x") < F.col("low_bound")) | (F.col("x") > F.col("high_bound"))
    return joined.where(outside).select(
        *MODEL_KEY,
        "reading_time",
        F.col("x").alias("value"),
        "median",
        "low_bound",
        "high_bound",
        "n",
    )


def flag_anomalies(feeds: dict[str, DataFrame], k: float = 3.0, prior_readings: int = 10) -> DataFrame:
    """Fit each id's normal range on the feeds and return the readings far outside it."""
    metrics = metric_readings(feeds)
    return score(metrics, fit(metrics, k, prior_readings))

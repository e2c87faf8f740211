"""Pairs of ids that send nearly the same readings.

Two sets can only be alike if they share one of their rarest readings: a set
that is to keep a share s of itself in common with another can do without its
n - ceil(s n) rarest ones, but not without one more.  So ids meet only on their
rare readings, and readings that very many ids send pair nobody.  How rare a
reading must be is found from counts for each id, not by sorting its readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

READING = ["feed", "reading_time", "measure", "low_value"]


def similar_ids(readings: DataFrame, least_similarity: float = 0.8, least_readings: int = 5) -> DataFrame:
    """id_a, id_b, shared and similarity of every pair whose sets of readings are alike.

    ``readings`` are valid ones in the long shape (feed, id, reading_time,
    measure, low_value).  Readings equal in all but the id are one; nulls are
    equal, and so are NaNs.  Similarity is the number of readings in both sets
    over the number in either.  Ids with fewer than ``least_readings`` take no
    part.
    """
    s = F.lit(least_similarity)
    # As one text, a reading's nulls are equal in joins, and so are its NaNs; adding zero makes -0.0 equal to 0.0.
    values = [F.col(c) + F.lit(0.0) if c in ("measure", "low_value") else F.col(c) for c in READING]
    reading = F.concat_ws(" ", *(F.coalesce(v.cast("string"), F.lit("")) for v in values))
    # Repeats and senders are found in the same task.
    sets = readings.select("id", reading.alias("reading")).repartition("reading").distinct()
    sets = sets.withColumn("senders", F.count("*").over(Window.partitionBy("reading")))
    # For each id, how many of its readings have fewer senders.
    whole = Window.partitionBy("id")
    before = whole.orderBy("senders").rowsBetween(Window.unboundedPreceding, -1)
    counts = sets.groupBy("id", "senders").agg(F.count("*").alias("n")).select(
        "id", "senders", F.sum("n").over(whole).alias("size"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rarer")
    )
    # The small allowance keeps rounding from shortening the part that must be looked at.
    looked_at = F.col("size") - F.ceil(s * F.col("size") - 1e-9) + 1
    rare = counts.where((F.col("size") >= least_readings) & (F.col("rarer") < looked_at))
    rare = rare.groupBy("id", "size").agg(F.max("senders").alias("most_senders")).where("most_senders > 1")
    # All three uses below keep every column, so they share this shuffle and senders are not counted again.
    common = sets.where("senders > 1").repartition("reading", "id", "senders")
    keys = common.join(rare, "id").where("senders <= most_senders").select("reading", "id", "size")
    other = keys.toDF("reading", "id_b", "size_b")
    near = (F.col("size") >= s * F.col("size_b") - 1e-9) & (F.col("size_b") >= s * F.col("size") - 1e-9)
    pairs = keys.join(other, "reading").where((F.col("id") < F.col("id_b")) & near)
    pairs = pairs.groupBy("id", "id_b").agg(F.max("size").alias("size_a"), F.max("size_b").alias("size_b"))
    first = pairs.join(common, "id").withColumnRenamed("id", "id_a")
    both = first.join(common.withColumnRenamed("id", "id_b"), ["reading", "id_b", "senders"])
    found = both.groupBy("id_a", "id_b", "size_a", "size_b").agg(F.count("*").alias("shared"))
    similarity = F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))
    return found.select("id_a", "id_b", "shared", similarity.alias("similarity")).where(F.col("similarity") >= s)

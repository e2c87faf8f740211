"""Lasting shifts of a vital sign, found by ranks, so that single glitches weigh little.

For a split in time, u counts the pairs of an earlier and a later value in
which the later is larger, minus those in which it is smaller.  Each value's
share of u is how many of all values are smaller than it minus how many are
larger, so u is a running sum of these shares.

The values of most ids move between tasks once: a task then has all of an id's
values of a sign.  Ids with a large share of all values would be too much for one
task.  For them, sums run over ranges of time (and of values) first and are then
handed on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalflow.functions import periods
from vitalflow.operators.timeline import SIGN_READINGS_SQL, VITAL_SIGNS, range_of, sign_readings

KEY = ["id", "vital_sign"]
#: Ids with this share of all values are spread over several tasks.
LARGE_SHARE = 0.01
FIRST = Window.unboundedPreceding


def _sums(part: Window, order: str, sums: list[str], after: bool, own: bool = True) -> list[Column]:
    """Sums over the earlier rows of ``part`` and, with ``after``, over the later ones and, with ``own``, the row itself."""
    earlier = part.orderBy(order).rowsBetween(FIRST, -1)
    # Counted from the end, as Spark would sum a frame that ends with the last row anew for each row.
    later = part.orderBy(F.desc(order)).rowsBetween(FIRST, 0 if own else -1)
    return [F.sum(s).over(frame) for frame in [earlier, later][: 1 + after] for s in sums]


def running_sums(rows: DataFrame, order: str, cut: Column | None, sums: list[str], after: bool = False) -> DataFrame:
    """``rows`` with ``<sum>_before``: the sum over the key's rows that come earlier by ``order``, null if there are none.

    ``cut`` numbers ranges of ``order``, which must be distinct within a key.
    Without it, a key's rows are in one task.  With ``after``, ``<sum>_after``
    sums the row itself and all later ones.
    """
    names = [f"{s}_before" for s in sums] + [f"{s}_after" for s in sums if after]
    if cut is None:
        return rows.select("*", *(c.alias(n) for n, c in zip(names, _sums(Window.partitionBy(*KEY), order, sums, after))))
    # A range that cannot be null needs no filter, which would reach the scan and keep it from being shared.
    rows = rows.withColumn("_range", F.coalesce(cut, F.lit(0))).where(" AND ".join(f"{c} IS NOT NULL" for c in KEY))
    rows = rows.repartition(*KEY, "_range")
    own = _sums(Window.partitionBy(*KEY, "_range"), order, sums, after)
    inside = rows.select("*", *(c.alias(f"_own_{n}") for n, c in zip(names, own)))
    totals = rows.groupBy(*KEY, "_range").agg(*(F.sum(s).alias(s) for s in sums))
    others = _sums(Window.partitionBy(*KEY), "_range", sums, after, own=False)
    handed = totals.select(*KEY, "_range", *(c.alias(f"_handed_{n}") for n, c in zip(names, others)))
    either = lambda n: F.coalesce(F.col(f"_own_{n}") + F.col(f"_handed_{n}"), f"_own_{n}", f"_handed_{n}")
    return inside.join(handed, [*KEY, "_range"]).select(*rows.drop("_range").columns, *(either(n).alias(n) for n in names))


def _moments(values: DataFrame) -> DataFrame:
    """Number, sum of shares and total of the values at each time, with all values of a key in one task."""
    key = Window.partitionBy(*KEY)
    # The rank counts the smaller values; the running count also takes in the equal ones.
    share = F.rank().over(key.orderBy("value")) - 1 + F.count("*").over(key.orderBy("value")) - F.count("*").over(key)
    return values.select(*KEY, "time", "value", share.alias("share")).groupBy(*KEY, "time").agg(
        F.count("*").alias("n"), F.sum("share").alias("u"), F.sum("value").alias("total")
    )


def _moments_of_large(values: DataFrame) -> DataFrame:
    """The same, with the values of a key in ranges."""
    counted = values.groupBy(*KEY, "time", "value").agg(F.count("*").alias("n"))
    kinds = counted.groupBy(*KEY, "value").agg(F.sum("n").alias("n"))
    near = F.when(F.isnan("value"), F.lit(2**63 - 1)).otherwise(F.floor(F.least(F.greatest("value", F.lit(-1e15)), F.lit(1e15))))
    ranked = running_sums(kinds, "value", near, ["n"], after=True)
    smaller = F.coalesce("n_before", F.lit(0))
    shares = ranked.select(*KEY, "value", (smaller - F.col("n_after") + F.col("n")).alias("share"))
    return counted.join(shares, [*KEY, "value"]).groupBy(*KEY, "time").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("share")).alias("u"), F.sum(F.col("n") * F.col("value")).alias("total")
    )


def _clearest(moments: DataFrame, cut: Column | None) -> DataFrame:
    """The split of each key with the largest absolute u."""
    splits = running_sums(moments, "time", cut, ["n", "u", "total"], after=True).where("n_before > 0")
    clearest = F.max_by(
        F.struct("time", "u_after", "n_before", "n_after", "total_before", "total_after"),
        F.struct(F.abs("u_after"), -F.col("time").cast("decimal(20,0)")),
    )
    return splits.groupBy(*KEY).agg(clearest.alias("s")).select(*KEY, "s.*")


def change_points(feeds: dict[str, DataFrame], alpha: float = 0.05, width: int = periods.MS_PER_DAY) -> DataFrame:
    """Each id's and vital sign's clearest shift, where its p-value is ``alpha`` at most.

    Values at one time stay on one side.  Of equally clear splits the earliest
    counts.  Repeated rows count each time; NaN equals itself and ranks above
    every number.
    """
    signs = F.array(*(F.struct(F.lit(s).alias("vital_sign"), F.col(s).alias("value")) for s in VITAL_SIGNS))
    values = sign_readings(feeds).select("id", "time", F.inline(signs))
    # Adding zero makes -0.0 and 0.0 one value.  Nulls are dropped after it, so that both uses of large ids' values share a scan.
    values = values.withColumn("value", F.col("value") + F.lit(0.0)).where("value IS NOT NULL")
    large = F.col("id").isin(values.freqItems(["id"], LARGE_SHARE).first()[0] or [])
    best = _clearest(_moments(values.where(~large)), None).unionByName(
        _clearest(_moments_of_large(values.where(large)), range_of(F.col("time"), width))
    )
    n = (F.col("n_before") + F.col("n_after")).cast("double")
    u = F.col("u_after").cast("double")
    return best.withColumn("p_value", F.least(F.lit(1.0), 2 * F.exp(-6 * u * u / (n * n * n + n * n)))).where(F.col("p_value") <= alpha).select(
        *KEY,
        F.col("time").alias("change_time"),
        F.col("u_after").alias("u"),
        "p_value",
        "n_before",
        "n_after",
        (F.col("total_before") / F.col("n_before")).alias("mean_before"),
        (F.col("total_after") / F.col("n_after")).alias("mean_after"),
    )


_ALL_SIGNS_SQL = " UNION ALL ".join(f"SELECT id, time, '{s}' AS sign, {s} AS value FROM readings WHERE {s} IS NOT NULL" for s in VITAL_SIGNS)

# Compares each value with every other one of its id and sign.
VITAL_CHANGE_POINTS_SQL = f"""
WITH readings AS ({SIGN_READINGS_SQL}), long AS ({_ALL_SIGNS_SQL}),
kinds AS (SELECT id, sign, value, count(*) AS n FROM long GROUP BY ALL),
shares AS (SELECT a.id, a.sign, a.value, sum(CASE WHEN b.value < a.value THEN b.n WHEN b.value > a.value THEN -b.n ELSE 0 END) AS share
  FROM kinds a JOIN kinds b ON a.id = b.id AND a.sign = b.sign GROUP BY ALL),
scored AS (SELECT id, sign, time, l.value, share FROM long l JOIN shares USING (id, sign, value)),
splits AS (SELECT DISTINCT id, sign, time,
    sum(share) OVER later AS u, count(*) OVER later AS n_after, avg(value) OVER later AS mean_after,
    count(*) OVER (PARTITION BY id, sign) AS n FROM scored
  WINDOW later AS (PARTITION BY id, sign ORDER BY time RANGE BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
best AS (SELECT * FROM splits WHERE n_after < n QUALIFY row_number() OVER (PARTITION BY id, sign ORDER BY abs(u) DESC, time) = 1)
SELECT b.id, b.sign AS vital_sign, b.time AS change_time, u::BIGINT AS u, least(1, 2 * exp(-6.0 * u * u / (n::DOUBLE ** 3 + n::DOUBLE ** 2))) AS p_value,
  n - n_after AS n_before, n_after, avg(l.value) AS mean_before, mean_after
FROM best b JOIN long l ON b.id = l.id AND b.sign = l.sign AND l.time < b.time
WHERE 2 * exp(-6.0 * u * u / (n::DOUBLE ** 3 + n::DOUBLE ** 2)) <= 0.05 GROUP BY ALL
"""

"""Similar ids against a comparison of all pairs, on readings made up for these tests."""

import math
import random
import re
from itertools import combinations

import pytest

from vitalflow.operators.similarity import similar_ids


@pytest.mark.parametrize("seed, least", [(1, 0.8), (2, 0.5), (3, 1.0)])
def test_every_similar_pair_is_found(spark, seed, least):
    rng = random.Random(seed)
    pool = [("spo2", t, rng.choice([97.0, 0.0, math.nan]), None) for t in range(300)]
    everybody = [("temperature", t, 36.5, None) for t in range(6)]  # readings that all ids send
    sets = {}
    for i in range(40):
        if i % 3 and sets:
            base = rng.choice(list(sets.values()))
            own = {r for r in base if rng.random() > 0.08} | {rng.choice(pool) for _ in range(rng.randrange(3))}
        else:
            own = {*rng.sample(pool, rng.choice([0, 4, 12, 40])), *everybody}
        sets[f"id{i:02}"] = own
    sets["few a"], sets["few b"] = set(pool[:4]), set(pool[:4])
    rows = [(f, i, t, -0.0 if v == 0 and rng.random() < 0.5 else v, low) for i, own in sets.items() for f, t, v, low in own for _ in range(2)]
    readings = spark.createDataFrame(rows, "feed string, id string, reading_time long, measure double, low_value double")
    want = {}
    for a, b in combinations(sorted(sets), 2):
        x, y = ({str(r) for r in sets[i]} for i in (a, b))
        if len(x) >= 5 and len(y) >= 5 and len(x & y) / len(x | y) >= least:
            want[a, b] = (len(x & y), len(x & y) / len(x | y))
    got = {(r.id_a, r.id_b): (r.shared, r.similarity) for r in similar_ids(readings, least).collect()}
    assert want and got == want


def test_repeats_and_senders_need_one_shuffle(spark):
    """Rows go to their reading's task at once, not to a task for each id and reading first."""
    readings = spark.createDataFrame([("spo2", "a", 1, 97.0, None)], "feed string, id string, reading_time long, measure double, low_value double")
    plan = similar_ids(readings)._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_COL" in plan and not re.search(r"hashpartitioning\(id#\d+, [^,]*reading", plan)


def test_senders_are_counted_twice_at_most(spark):
    """Once to find how rare an id's readings must be, and once for all joins of the shared readings."""
    readings = spark.createDataFrame([("spo2", "a", 1, 97.0, None)], "feed string, id string, reading_time long, measure double, low_value double")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else the plan shows reused shuffles only after a run
    try:
        plan = similar_ids(readings)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert len(re.findall(r"Window \[count\(1\) windowspecdefinition\(reading#", plan)) == 2


def test_odd_rows_of_similar_ids(spark):
    """Rows without an id pair nobody; repeats and missing values are equal; no rows give no pairs."""
    schema = "feed string, id string, reading_time long, measure double, low_value double"
    own = [("blood_pressure", t, None, 80.0) for t in range(3)] + [(None, t, math.nan, None) for t in range(3)]
    rows = [(f, i, t, v, low) for i in ("a", "b", None) for f, t, v, low in own * 2]
    assert [tuple(r) for r in similar_ids(spark.createDataFrame(rows, schema)).collect()] == [("a", "b", 6, 1.0)]
    assert similar_ids(spark.createDataFrame([], schema)).collect() == []

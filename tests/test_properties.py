"""Properties over generated readings, including odd rows (nulls, case variants, NaN, repeats)."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from vitalflow.feeds import TEMPERATURE
from vitalflow.functions import periods
from vitalflow.operators import merge as M
from vitalflow.operators import readings as R
from vitalflow.operators import summaries as S

IDS = [
    "aaaaaaaa-0000-4000-8000-000000000001",
    "AAAAAAAA-0000-4000-8000-000000000001",
    "bbbbbbbb-0000-4000-8000-000000000002",
    "short",
    None,
    "not-a-uuid-but-long-enough",
    "cccccccc-0000-4000-8000-000000000003 ",
]
C = periods.midnight_ms("2024-01-15")
TIMES = [None, C - 1, C, C + 1, C + 3_600_000, C + 86_400_000, C + 400 * 86_400_000, 5]
VALUES = st.one_of(st.none(), st.just(float("nan")), st.floats(min_value=-300, max_value=300, allow_nan=False))
ROWS = st.lists(st.tuples(st.sampled_from(IDS), st.sampled_from(TIMES), VALUES), max_size=30)
SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _key(rows):
    return sorted(tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in rows)


@SETTINGS
@given(ROWS)
def test_valid_plus_rejected_is_the_input(spark, rows):
    df = spark.createDataFrame(rows, TEMPERATURE.schema)
    valid, rejected = R.split_valid(df, TEMPERATURE)
    assert valid.count() + rejected.count() == len(rows)
    labelled = R.validate_long(R.conform_all({"temperature": df})).collect()
    assert len(labelled) == len(rows)
    for r in labelled:
        if r.reject_reason is None:
            assert r.id == r.id.lower()


@SETTINGS
@given(ROWS, st.integers(1, 6))
def test_summary_does_not_depend_on_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, TEMPERATURE.schema)
    one = S.daily_summary(df.coalesce(1), TEMPERATURE, "2024-01-15").collect()
    many = S.daily_summary(df.repartition(parts), TEMPERATURE, "2024-01-15").collect()
    a = {r.id: r for r in one}
    b = {r.id: r for r in many}
    assert a.keys() == b.keys()
    for k in a:
        for c in TEMPERATURE.stat_columns:
            x, y = a[k][c], b[k][c]
            assert (math.isnan(x) and math.isnan(y)) or math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)


@SETTINGS
@given(ROWS, st.lists(st.sampled_from([0, 1, 2]), max_size=3, unique=True))
def test_upsert_twice_equals_once(spark, rows, stored_ids):
    day = dt.datetime(2024, 1, 15, tzinfo=dt.timezone.utc)
    other = dt.datetime(2024, 1, 14, tzinfo=dt.timezone.utc)
    # Stored keys are unique, as in a real table: case variants collapse to one id.
    stored_rows = [(i, day, "kept", 1.0, 1.0, 1.0) for i in sorted({IDS[i].lower() for i in stored_ids})]
    stored_rows += [(IDS[0], other, "14012024", 2.0, 2.0, 2.0)]
    stored = spark.createDataFrame(stored_rows, TEMPERATURE.summary_schema)
    fresh = S.daily_summary(spark.createDataFrame(rows, TEMPERATURE.schema), TEMPERATURE, "2024-01-15")
    cols = TEMPERATURE.stat_columns
    once = M.upsert(stored, fresh, cols, [C])
    twice = M.upsert(once, fresh, cols, [C])
    assert _key(map(tuple, once.collect())) == _key(map(tuple, twice.collect()))
    # Nothing stored is lost, and every fresh key is present once.
    keys = [(r.id, r.day) for r in once.collect()]
    assert len(keys) == len(set(keys))
    assert {(r[0], r[1]) for r in stored_rows} <= {(i, d.replace(tzinfo=dt.timezone.utc) if d.tzinfo is None else d) for i, d in keys}
    assert fresh.count() + len(stored_rows) - fresh.join(stored, ["id", "day"], "left_semi").count() == len(keys)

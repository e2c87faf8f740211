"""Generated JSON lines, classified exactly as the Python ``json`` reference does."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.test_lines import _key, reference
from vitalflow.feeds import FEEDS
from vitalflow.operators import lines as L

UUID = "aaaaaaaa-0000-4000-8000-00000000000"
VALUES = st.one_of(
    st.none(),
    st.integers(min_value=-(2**70), max_value=2**70),
    st.floats(allow_nan=False, allow_infinity=False, width=64),
    st.booleans(),
    st.text(max_size=12),
    st.sampled_from([UUID + "1", (UUID + "2").upper(), "short", "12345678-1234-1234-1234-1234567890ab "]),
    st.lists(st.integers(), max_size=2),
    st.dictionaries(st.sampled_from(["a", "b"]), st.integers(), max_size=1),
)


@st.composite
def lines(draw):
    feed = draw(st.sampled_from(list(FEEDS)))
    spec = FEEDS[feed]
    names = ["id", spec.time_col, *spec.measures, "battery", "note"]
    chosen = draw(st.lists(st.sampled_from(names), unique=True, max_size=len(names)))
    obj = {}
    for name in chosen:
        if name == "id":
            obj[name] = draw(st.one_of(VALUES, st.sampled_from([UUID + "1", UUID + "3"])))
        elif name == spec.time_col:
            obj[name] = draw(st.one_of(VALUES, st.integers(min_value=0, max_value=2**41)))
        else:
            obj[name] = draw(VALUES)
    text = json.dumps(obj, separators=(draw(st.sampled_from([",", ", "])), draw(st.sampled_from([":", ": "]))))
    shape = draw(st.sampled_from(["plain", "plain", "plain", "padded", "truncated", "array"]))
    if shape == "padded":
        text = " \t" + text + " "
    elif shape == "truncated" and len(text) > 2:
        text = text[: draw(st.integers(min_value=1, max_value=len(text) - 1))]
    elif shape == "array":
        text = "[" + text + "]"
    return feed, text


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(lines(), min_size=50, max_size=120))
def test_generated_lines_match_reference(spark, batch):
    rows = [(i, feed, text) for i, (feed, text) in enumerate(batch) if text != ""]
    df = spark.createDataFrame(rows, "line_id long, feed string, line string")
    got = {r.line_id: r for r in L.parse_feed_lines(df).collect()}
    assert set(got) == {i for i, _, _ in rows}
    for i, feed, text in rows:
        r = got[i]
        want = tuple(_key(v) for v in reference(feed, text))
        have = tuple(_key(v) for v in (r.id, r.reading_time, r.measure, r.low_value, r.reject_reason))
        assert have == want, text

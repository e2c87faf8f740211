"""Raw JSON feed lines to typed readings and rejects.

``feed_lines`` mixes the four feeds; the ``feed`` column names each line's
schema.  All four feeds are parsed in one scan: a ``CASE`` on ``feed``
evaluates only the matching feed's ``from_json`` for each row, and each
branch returns the common long shape.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalflow.feeds import FEEDS, FeedSpec
from vitalflow.functions import ids
from vitalflow.sources.json_lines import CORRUPT_COLUMN, broken_types, one_object

INGEST_COLUMNS = ["line_id", "feed", "id", "reading_time", "measure", "low_value", "reject_reason"]

_LONG = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("reading_time", T.LongType()),
        T.StructField("measure", T.DoubleType()),
        T.StructField("low_value", T.DoubleType()),
        T.StructField("corrupt", T.BooleanType()),
    ]
)


def _parsed_column(spec: FeedSpec) -> str:
    return f"_json_{spec.name}"


def _parse(spec: FeedSpec, line: Column) -> Column:
    """The feed's ``from_json`` for its own lines, null for other feeds' lines."""
    schema = T.StructType(list(spec.schema.fields) + [T.StructField(CORRUPT_COLUMN, T.StringType())])
    j = F.from_json(line, schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN})
    return F.when(F.col("feed") == spec.name, j).alias(_parsed_column(spec))


def _branch(spec: FeedSpec, line: Column) -> Column:
    """The long-shape struct of one feed's line, read from its parsed column."""
    j = F.col(_parsed_column(spec))
    wrong_type = broken_types(spec, line, j)
    corrupt = F.coalesce(
        j.isNull() | j.getField(CORRUPT_COLUMN).isNotNull() | ~F.col("_one_object") | wrong_type,
        F.lit(True),
    )
    low = j.getField(spec.low_measure) if spec.low_measure else F.lit(None).cast("double")
    return F.struct(
        j.getField("id").alias("id"),
        j.getField(spec.time_col).alias("reading_time"),
        j.getField(spec.main_measure).alias("measure"),
        low.alias("low_value"),
        corrupt.alias("corrupt"),
    )


def parse_feed_lines(feed_lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Non-empty lines of known feeds, parsed to the long shape with ``reject_reason``.

    ``reject_reason`` is the first of corrupt, short_id, bad_uuid, no_time,
    no_value, or null when valid.  Corrupt rows have null id, time and
    measures.  ``id`` is lower-cased when it is valid UUID text, else raw.

    Each line is parsed exactly once.  The feed's ``from_json`` result is its
    own column in a lower projection, and the parsed fields leave through a
    generator (``inline`` of a one-element array).  Catalyst inlines
    projections into filters pushed below them, so without the generator a
    later filter on ``reject_reason`` would carry a copy of the parse for
    every field it touches; filters on a generator's output stay above it.
    """
    keep = keep or []
    line = F.col("line")
    known = feed_lines.where((line != "") & F.col("feed").isin(list(FEEDS)))
    parses = [_parse(spec, line) for spec in FEEDS.values()]
    parsed_cols = known.select("line_id", "feed", *keep, "line", one_object(line).alias("_one_object"), *parses)
    struct = None
    for spec in FEEDS.values():
        cond = F.col("feed") == spec.name
        struct = F.when(cond, _branch(spec, line)) if struct is None else struct.when(cond, _branch(spec, line))
    rows = parsed_cols.select("line_id", "feed", *keep, struct.alias("p"))
    p = F.col("p")
    corrupt = p.getField("corrupt")

    def field(name: str) -> Column:
        return F.when(corrupt, F.lit(None)).otherwise(p.getField(name))

    fields = F.struct(
        field("id").cast("string").alias("id"),
        field("reading_time").cast("bigint").alias("reading_time"),
        field("measure").cast("double").alias("measure"),
        field("low_value").cast("double").alias("low_value"),
        corrupt.alias("_corrupt"),
    )
    typed = rows.select("line_id", "feed", *keep, F.inline(F.array(fields)))
    reason = ids.reject_reason("id", "reading_time", ["measure", "low_value"], corrupt=F.col("_corrupt"))
    return typed.select(
        "line_id",
        "feed",
        *keep,
        ids.normalized_id("id").alias("id"),
        "reading_time",
        "measure",
        "low_value",
        reason.alias("reject_reason"),
    )


def typed_readings(ingested: DataFrame, spec: FeedSpec) -> DataFrame:
    """The valid ingested rows of one feed in that feed's own shape."""
    cols = [F.col("id"), F.col("reading_time").alias(spec.time_col), F.col("measure").alias(spec.main_measure)]
    if spec.low_measure:
        cols.append(F.col("low_value").alias(spec.low_measure))
    return ingested.where((F.col("feed") == spec.name) & F.col("reject_reason").isNull()).select(*cols)

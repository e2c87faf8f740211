"""Parsing JSON Lines readings with each feed's fixed schema.

Lines are parsed with ``from_json`` in PERMISSIVE mode, so a malformed line
becomes a row with ``_corrupt_record`` set instead of failing the job.  Spark
alone is more lenient than the feed format, so three more rules mark a line
corrupt:

* the line must be a single JSON object (no array, scalar or trailing text);
* the id, when present, must be a JSON string or null;
* a measure must be a JSON number (or the bare token ``NaN``), never a quoted
  string such as ``"37.1"`` or ``"NaN"``.

A time must be a JSON integer; ``from_json`` already rejects strings and
fractions for a ``bigint`` field.  Every schema column of a corrupt line is
null and ``_corrupt_record`` holds the line unchanged.  Extra fields are
ignored and missing fields are null.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalflow.feeds import FeedSpec
from vitalflow.functions import ids

CORRUPT_COLUMN = "_corrupt_record"
JSON_WHITESPACE = " \t\r\n"


def one_object(line: Column) -> Column:
    """The line is exactly one JSON object.

    In an array with a marker behind it, it must be the first of two elements;
    a second object or other trailing text adds elements or breaks the array.
    The marker carries the line's own digest, so no line can end in a copy of it.
    """
    body = F.btrim(line, F.lit(JSON_WHITESPACE))
    mark = F.sha2(line, 256)
    listed = F.concat(F.lit("["), line, F.lit(',{"id":"'), mark, F.lit('"}]'))
    items = F.from_json(listed, "array<struct<id: string>>", {"allowSingleQuotes": "false"})
    # The transform of one element keeps the parse in a single place.
    marked = F.transform(F.array(items), lambda i: (F.size(i) == 2) & F.equal_null(F.get(i, F.lit(1)).id, mark))
    return body.startswith("{") & F.element_at(marked, 1)


def broken_types(spec: FeedSpec, line: Column, parsed: Column) -> Column:
    """An id that is no string, a measure that is no number, or an infinite one.

    The fixed schema alone turns other ids into text and accepts "NaN" in
    quotes, so only lines with such values need their own types looked up.
    """
    fields = ["id", *spec.measures]
    kinds = F.from_json(line, ", ".join(f"{f} variant" for f in fields))
    wrong_id = ~F.coalesce(F.schema_of_variant(kinds.id), F.lit("VOID")).isin("STRING", "VOID")
    quoted = [F.coalesce(F.schema_of_variant(kinds[m]), F.lit("VOID")) == "STRING" for m in spec.measures]
    values = [parsed.getField(m) for m in spec.measures]
    odd_id = parsed.getField("id").isNotNull() & ~ids.is_uuid(parsed.getField("id"))
    infinite = reduce(or_, [F.abs(v) == float("inf") for v in values]) & line.rlike("Infinity|INF")
    strange = odd_id | reduce(or_, [F.isnan(v) | (F.abs(v) == float("inf")) for v in values])
    return F.coalesce(infinite, F.lit(False)) | F.when(strange, reduce(or_, quoted, wrong_id)).otherwise(False)


def parse_lines(lines: DataFrame, spec: FeedSpec, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Parse a column of JSON text into the feed's columns plus ``_corrupt_record``.

    ``keep`` names input columns carried through (for example ``line_id``).
    Empty lines are the caller's concern; they parse as corrupt here.

    Each line is parsed once: ``from_json`` and the corrupt flag are columns
    of lower projections, and the fields leave through a generator
    (``inline`` of a one-element array), so filters that callers put on the
    fields are not pushed below it with a copy of the parse per field.
    """
    keep = keep or []
    schema = T.StructType(list(spec.schema.fields) + [T.StructField(CORRUPT_COLUMN, T.StringType())])
    opts = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN}
    parsed = lines.select(
        *keep,
        F.col(line_col).alias("__line"),
        F.from_json(F.col(line_col), schema, opts).alias("__j"),
    )
    corrupt = (
        F.col("__j").isNull()
        | F.col(f"__j.{CORRUPT_COLUMN}").isNotNull()
        | ~one_object(F.col("__line"))
        | broken_types(spec, F.col("__line"), F.col("__j"))
    )
    flagged = parsed.select(*keep, "__line", "__j", F.coalesce(corrupt, F.lit(True)).alias("__corrupt"))
    fields = [
        F.when(F.col("__corrupt"), F.lit(None).cast(f.dataType)).otherwise(F.col(f"__j.{f.name}")).alias(f.name)
        for f in spec.schema.fields
    ]
    record = F.when(F.col("__corrupt"), F.col("__line")).alias(CORRUPT_COLUMN)
    return flagged.select(*keep, F.inline(F.array(F.struct(*fields, record))))


def scan_feed_lines(feed_lines: DataFrame, spec: FeedSpec) -> DataFrame:
    """Non-empty lines of one feed from a ``feed_lines`` table, parsed.

    Columns: ``line_id``, the feed's schema columns, ``_corrupt_record``.
    """
    lines = feed_lines.where((F.col("feed") == spec.name) & (F.col("line") != ""))
    return parse_lines(lines, spec, keep=["line_id"])


def read_json_feed(spark: SparkSession, path: str, spec: FeedSpec) -> DataFrame:
    """Read JSON Lines files of one feed (a file, folder or glob).

    Blank lines are skipped, as Spark's JSON reader does; every other line
    becomes one row, corrupt or not.
    """
    lines = spark.read.text(path).where(F.trim(F.col("value")) != "")
    return parse_lines(lines, spec, line_col="value")

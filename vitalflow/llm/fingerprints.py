"""Merkle fingerprints of documents, in built-in expressions only.

A text is a tree: its paragraphs (lines) are the sections under the root, and
pieces of up to 64 characters are the leaves under a paragraph.  A node's
digest covers its children's digests, so equal roots mean equal texts.  The
fingerprint is the root's digest and a short label for each leaf, paragraphs
apart, so that differing branches show where two texts differ::

    <root, 32 hex digits>:<leaf>.<leaf>/<leaf>...

Null texts count as empty.  Rows without an id come before all others, rows
with one id are ordered by their text, and a lone document follows itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalflow.llm.common import let

LEAF_CHARS = 64
#: Rows that one task orders at once; there are at most MAX_CHUNKS such chunks.
CHUNK_ROWS, MAX_CHUNKS = 4_000, 10_000


def fingerprint(text: Column) -> Column:
    def paragraph(line: Column) -> Column:
        leaves = F.transform(F.regexp_extract_all(line, F.lit(rf"[^\n]{{1,{LEAF_CHARS}}}"), F.lit(0)), F.md5)
        return let(
            leaves,
            lambda d: F.struct(
                F.md5(F.array_join(d, "")).alias("digest"),
                F.array_join(F.transform(d, lambda x: F.left(x, F.lit(8))), ".").alias("leaves"),
            ),
        )

    return let(
        F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), paragraph),
        lambda p: F.concat(F.md5(F.array_join(p.digest, "")), F.lit(":"), F.array_join(p.leaves, "/")),
    )


def likeness(a: Column, b: Column) -> Column:
    """Share of leaves that two fingerprints have in common: 1 for equal texts, 0 for nothing in common."""

    def leaves(f: Column) -> Column:
        return F.array_distinct(F.array_remove(F.split(F.substr(f, F.lit(34)), "[./]"), ""))

    common = let(
        F.struct(leaves(a).alias("a"), leaves(b).alias("b")),
        lambda x: 2.0 * F.size(F.array_intersect(x.a, x.b)) / F.greatest(F.size(x.a) + F.size(x.b), F.lit(1)),
    )
    return F.when(a == b, 1.0).otherwise(common)


def changed_paragraphs(a: Column, b: Column) -> Column:
    """Numbers, from 0, of the paragraphs of ``a`` whose branch differs from the one in ``b``."""
    pair = F.zip_with(
        F.split(F.substr(a, F.lit(34)), "/"), F.split(F.substr(b, F.lit(34)), "/"), lambda x, y: ~F.equal_null(x, y)
    )
    return let(
        F.transform(pair, lambda differs, i: F.when(differs, i)), lambda found: F.array_compact(found)
    )


def _chunk(key: Column, bounds: list[int]) -> Column:
    """How many of the sorted ``bounds`` lie below ``key``, by binary search."""
    if not bounds:
        return F.lit(0)
    table = F.split(F.lit(" ".join(map(str, bounds))), " ").cast("array<bigint>")
    steps = F.array(*[F.lit(1 << p) for p in reversed(range(len(bounds).bit_length()))])
    return F.aggregate(
        steps, F.lit(0), lambda at, step: F.when(F.get(table, at + step - 1) < key, at + step).otherwise(at)
    )


def with_next(docs: DataFrame, derived: dict[str, Column]) -> DataFrame:
    """doc_id, text and ``derived`` for each document and, as next_..., for the one with the next higher id.

    The first document follows the last.  Ids are cut into chunks of similar
    size; each chunk also gets the first document of the one after it.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text"), F.lit("")).alias("text"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("key"),
    )
    n = min(MAX_CHUNKS, rows.count() // CHUNK_ROWS)
    bounds = rows.agg(F.percentile_approx("key", [(i + 1) / (n + 1) for i in range(n)] or [0.5])).first()[0]
    rows = rows.withColumn("chunk", _chunk(F.col("key"), sorted(set(bounds or []))))
    firsts = sorted(tuple(r) for r in rows.groupBy("chunk").agg(F.min("key")).collect())  # one row for each chunk
    follows = [(key, firsts[i - 1][0]) for i, (_, key) in enumerate(firsts)]
    edges = spark.createDataFrame(follows, "first_key long, before int")
    guests = (
        rows.join(F.broadcast(edges), F.col("key") == F.col("first_key"))
        .groupBy("before")
        .agg(F.min(F.struct("text", "doc_id")).alias("d"))
        .select("d.doc_id", "d.text", F.lit(None).cast("long").alias("key"), F.col("before").alias("chunk"))
    )
    both = rows.union(guests).select("*", *[c.alias(name) for name, c in derived.items()])
    order = Window.partitionBy("chunk").orderBy(F.col("key").asc_nulls_last(), "text")
    ahead = [F.lead(c).over(order).alias(f"next_{c}") for c in ("text", *derived)]
    return both.select("doc_id", "text", *derived, "key", *ahead).where(F.col("key").isNotNull()).drop("key")


def compare_with_edit(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text, and of the text with its second half taken from the next document's start."""
    rows = with_next(docs, {"fingerprint": fingerprint(F.col("text"))})
    rows = rows.withColumn("n_chars", F.length("text").cast("long"))
    half = (F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.left("text", F.col("n_chars").cast("int") - half), F.left("next_text", half))
    rows = rows.withColumn("edited", edited)
    rows = rows.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        fingerprint(F.col("edited")).alias("edited_fingerprint"),
        "next_fingerprint",
    )
    return rows.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )

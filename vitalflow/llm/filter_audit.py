"""What each filter of a sequence removes, for every order in which the filters could run.

A document's failures form a mask, one bit for each filter.  Spark counts the
masks of each part of the corpus.  What happens to a mask at each step of each
order is the same for all its documents, so it is written once into wide
integers that hold a field for every step of every order.  A part's counts are
then sums of these integers, and the fields are wide enough for the part's
number of documents, so none overflows into the next.

Null texts count as empty.  A document repeats another if its text equals that
of any smaller id in the whole table; rows without an id never do, and rows
that share an id repeat each other's text only from a smaller one.  A null
part is the part with an empty name.  Rows repeat as often as they occur.  Of
several labels for one id the highest counts.  An empty table gives an empty
result.
"""

from __future__ import annotations

from itertools import permutations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalflow.llm.common import saved

WHITE_SPACE = "\t\n\x0b\x0c\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Outcomes of a step: still there after it, removed by it, failing it but removed before.
KEPT, REMOVED, REDUNDANT = range(3)


def text_failures(text: Column) -> dict[str, Column]:
    """Filters that look at one text only, by letter; true where the text fails.

    A: under 100 words.  B: under 80 % of its words are distinct.  C: over 10 %
    of its characters are capitals A-Z.  D: it holds a symbol of markup or code.
    """
    words = F.array_remove(F.split(F.translate(text, WHITE_SPACE, " " * len(WHITE_SPACE)), " "), "")
    capitals = F.length(text) - F.length(F.translate(text, CAPITALS, ""))
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * capitals > 10 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def flag_documents(docs: DataFrame, labels: DataFrame, part: str) -> DataFrame:
    """part, failures A to E as booleans, good and toxic (0 or 1) for each document."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), text.alias("text")
    ).select("doc_id", "part", F.sha2("text", 256).alias("digest"), *(c.alias(k) for k, c in text_failures(F.col("text")).items()))
    rows = saved(rows, "filter-flags")
    # Joining on the id as well spreads a text with many copies over all tasks.
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    repeated = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return (
        rows.join(first, ["digest", "doc_id"], "left")
        .join(known, "doc_id", "left")
        .select("part", "A", "B", "C", "D", repeated.alias("E"), *(F.coalesce(c, F.lit(0)).alias(c) for c in ("good", "toxic")))
    )


def outcome(mask: int, order: tuple[int, ...], step: int) -> int | None:
    """What happens at ``step`` to documents that fail the filters in ``mask``."""
    before = any(mask >> f & 1 for f in order[:step])
    if mask >> order[step] & 1:
        return REDUNDANT if before else REMOVED
    return None if before else KEPT


def packed_outcomes(n_filters: int, width: int) -> list[list[int]]:
    """For each outcome and mask, an integer with a one in the field of every step that has it."""
    steps = [(order, s) for order in permutations(range(n_filters)) for s in range(n_filters)]
    packed = [[0] * (1 << n_filters) for _ in range(3)]
    for mask in range(1 << n_filters):
        for field, (order, step) in enumerate(steps):
            what = outcome(mask, order, step)
            if what is not None:
                packed[what][mask] |= 1 << field * width
    return packed


def unpack(total: int, fields: int, width: int) -> list[int]:
    size = width // 8
    data = total.to_bytes(fields * size, "little")
    return [int.from_bytes(data[i : i + size], "little") for i in range(0, len(data), size)]


def audit_orders(flagged: DataFrame, filters: str) -> DataFrame:
    """Counts for every part, order of ``filters`` (names of one letter; boolean columns: fails) and step."""
    letters = sorted(filters)
    mask = sum((F.col(f).cast("int") * (1 << i) for i, f in enumerate(letters)), F.lit(0))
    counts = flagged.groupBy("part", mask.alias("mask")).agg(
        F.count("*").alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic")
    )
    names = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]

    def steps(group: pd.DataFrame) -> pd.DataFrame:
        """All steps of one part, from one row for each of its masks."""
        width = -(-int(group["n"].sum()).bit_length() // 8) * 8  # whole bytes
        packed = packed_outcomes(len(letters), width)
        orders = [*permutations(range(len(letters)))]
        fields = len(orders) * len(letters)

        def total(column: str, what: int) -> list[int]:
            return unpack(sum(n * packed[what][m] for m, n in zip(group["mask"].tolist(), group[column].tolist())), fields, width)

        filter_at = [f for order in orders for f in order]
        alone = dict(zip(group["mask"].tolist(), group["n"].tolist()))
        removed = total("n", REMOVED)
        shares = [sum(n for n, f in zip(removed, filter_at) if f == i) for i in range(len(letters))]
        return pd.DataFrame(
            {
                "part": group["part"].iloc[0],
                "filter_order": ["".join(letters[f] for f in order) for order in orders for _ in order],
                "step": [s + 1 for _ in orders for s in range(len(letters))],
                "kept": total("n", KEPT),
                "removed": removed,
                "redundant": total("n", REDUNDANT),
                "unique_fails": [alone.get(1 << f, 0) for f in filter_at],
                "good_lost": total("good", REMOVED),
                "toxic_lost": total("toxic", REMOVED),
                "shapley": [shares[f] for f in filter_at],
            }
        )

    schema = "part string, filter_order string, step int, " + ", ".join(f"{n} long" for n in names)
    return counts.groupBy("part").applyInPandas(steps, schema)


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """The five text filters in all 120 orders, for each value of ``part``.

    E, beside those of ``text_failures``: the text equals that of a smaller id.
    good_lost and toxic_lost count removed documents with that label; shapley
    sums what the step's filter removes over all orders.
    """
    return audit_orders(flag_documents(docs, labels, part), "ABCDE")

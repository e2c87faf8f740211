"""Find and mask personal data.

Patterns propose spans; checksums confirm the kinds that have one (Luhn for
cards, mod 97 for IBANs); words just before a span raise its score.  Kinds
whose pattern alone is weak evidence need such a word, and give way to spans found already.

Null texts count as empty.  Spans are in code points, end exclusive; spans of
one kind never overlap, spans of different kinds may.  Repeated rows give
repeated results, and an empty table gives an empty one.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalflow.llm.common import slices


class Span(NamedTuple):
    start: int
    end: int
    kind: str
    score: float


#: In the order in which spans with one start are listed.
KINDS = ("email", "ip", "card", "phone", "iban", "national_id", "local_phone")
#: Kinds that count as found on their pattern and checksum alone.
CERTAIN = KINDS[:4]

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
# A match can't start inside a run of digits: from its first digit it would match as well.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
#: Letters and digits of an IBAN, by country.  Other countries' codes may have any length.
IBAN_LENGTHS = {
    country: size
    for size, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
        26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
        30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}
NATIONAL_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
LOCAL_PHONE = re.compile(r"(?<![0-9+(.-])\(?[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9.-])")

#: Words that make a kind likelier when they stand close before it.
CONTEXT = {
    "iban": re.compile(r"\b(?:iban|account|konto|compte|cuenta|bank)", re.I),
    "national_id": re.compile(r"\b(?:ssn|social security|national id|tax id|id number)", re.I),
    "local_phone": re.compile(r"\b(?:phone|tel|telephone|mobile|call|fax|telefon|téléphone|teléfono)\b", re.I),
}
CONTEXT_CHARS = 40
PATTERN_SCORE, CHECKSUM_SCORE, CONTEXT_SCORE, LEAST_SCORE = 0.4, 0.4, 0.35, 0.7


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def mod97(iban: str) -> bool:
    code = iban.replace(" ", "")
    return 15 <= len(code) <= 34 and int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def iban_end(text: str, start: int, end: int) -> int | None:
    """Where the IBAN from ``start`` ends, if it is valid: its country's length tells it from words that follow."""
    size = IBAN_LENGTHS.get(text[start : start + 2])
    while size and end > start and len(text[start:end].replace(" ", "")) > size:
        end = text.rfind(" ", start, end)
    iban = text[start : max(start, end)]
    return end if size in (None, len(iban.replace(" ", ""))) and mod97(iban) else None


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """The local part is the run of its characters before the @, found backwards from there."""
    last = 0
    for m in DOMAIN.finditer(text):
        start = last + len(text[last : m.start()].rstrip(LOCAL_PART))
        last = m.start() + 1  # no later local part reaches back over this @
        if start < m.start():
            yield start, m.end()
            last = m.end()


def _overlap_test(spans: list[Span]) -> Callable[[int, int], bool]:
    """Whether a stretch of text overlaps one of ``spans``."""
    by_start = sorted((s.start, s.end) for s in spans)
    starts, furthest = [s for s, _ in by_start], [*accumulate((e for _, e in by_start), max)]

    def overlaps(start: int, end: int) -> bool:
        before = bisect_left(starts, end)
        return before > 0 and furthest[before - 1] > start

    return overlaps


def find_spans(text: str) -> list[Span]:
    """All spans by start, then kind."""
    found: list[Span] = []

    def add(kind: str, start: int, end: int, checksum: bool, taken: Callable[[int, int], bool] | None = None) -> None:
        """``taken`` tells where spans of stronger kinds are; those of one kind never overlap."""
        score = PATTERN_SCORE + CHECKSUM_SCORE * checksum
        if kind in CONTEXT and CONTEXT[kind].search(text, max(0, start - CONTEXT_CHARS), start):
            score += CONTEXT_SCORE
        if taken is None or score >= LEAST_SCORE and not taken(start, end):
            found.append(Span(start, end, kind, round(score, 2)))

    if "@" in text:
        for start, end in _emails(text):
            add("email", start, end, False)
    runs = [(m.start(), m.end()) for m in DIGITS.finditer(text)]
    for start, end in runs:
        if end - start >= 14:
            digits = text[start:end].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                add("card", start, end, True)
    if "." in text:
        for m in IP.finditer(text):
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
                add("ip", m.start(), m.end(), False)
    if "+" in text:
        for m in PHONE.finditer(text):
            if 10 <= sum(map(m[0].count, "0123456789")) <= 15:
                add("phone", m.start(), m.end(), False)
    if runs:
        at, taken = 0, _overlap_test(found)
        while m := IBAN.search(text, at):
            end = iban_end(text, *m.span())
            if end:
                add("iban", m.start(), end, True, taken)
            # Another one may start right after it, or after the first group of a false match.
            at = end or m.start() + 4
        for kind, pattern in (("national_id", NATIONAL_ID), ("local_phone", LOCAL_PHONE)):
            taken = _overlap_test(found)
            for m in pattern.finditer(text):
                add(kind, m.start(), m.end(), False, taken)
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


SPANS = T.ArrayType(
    T.StructType(
        [
            T.StructField("kind", T.StringType()),
            T.StructField("start", T.IntegerType()),
            T.StructField("end", T.IntegerType()),
            T.StructField("score", T.DoubleType()),
        ]
    )
)


def _span_text(spans: Iterable[Span]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


def span_report(docs: DataFrame) -> DataFrame:
    """One row per document: counts by certain kind, a digest of those spans, and all spans as text."""

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [find_spans(t) for t in batch.column("text").to_pylist()]
            certain = [[s for s in spans if s.kind in CERTAIN] for spans in found]
            columns = {"doc_id": batch.column("doc_id")}
            for kind in CERTAIN:
                columns[f"n_{kind}"] = pa.array([sum(s.kind == kind for s in spans) for spans in certain], pa.int64())
            columns["base_sha256"] = [hashlib.sha256(_span_text(spans).encode()).hexdigest() for spans in certain]
            columns["spans"] = [_span_text(spans) for spans in found]
            columns["scores"] = pa.array([[s.score for s in spans] for spans in found], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_pydict(columns)

    counts = ", ".join(f"n_{kind} long" for kind in CERTAIN)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        report, f"doc_id long, {counts}, base_sha256 string, spans string, scores array<double>"
    )


def mask_text(text: str) -> str:
    """``text`` with each span replaced by its kind in angle brackets; overlapping spans become one."""
    out, last = [], 0
    for span in find_spans(text):
        if span.start >= last:
            out += [text[last : span.start], f"<{span.kind.upper()}>"]
        last = max(last, span.end)
    return "".join([*out, text[last:]])


def mask(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text_col`` masked.  Null texts stay null; other columns are unchanged."""

    def masked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([None if t is None else mask_text(t) for t in texts.to_pylist()], pa.string())

    masking = F.arrow_udf(masked, "string", F.ArrowUDFType.SCALAR_ITER)
    return docs.withColumn(text_col, masking(F.col(text_col)))

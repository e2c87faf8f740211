"""Align the tokens of two tokenizers over the same texts.

Both tokenizers encode a space and the text: the first a byte-level one from
the ``tokenizers`` library, the second a ``sentencepiece`` model, which adds
the space itself.  The character spans that the libraries report give coarse
cuts.  Tokens that hold part of a character only (byte-level pieces of a
multi-byte character, byte-fallback tokens) are refined by their decoded
bytes.  Where tokens of both end at the same byte, a group ends; all tokens
of one group are linked to each other.

Neither tokenizer merges across a single space between two visible
characters, so texts are cut there, and each distinct piece of a block of
documents is aligned once.  How many documents hold a pair of linked ids is
counted for the block first and then summed over all blocks, so a pair that
every document holds costs one row for each block.

Texts that are null or empty, or that one tokenizer does not give back byte
for byte (such as those with U+2581, which stands for a space in the second),
have no tokens: their numbers are zero and their groups empty.  Long texts are
aligned whole.  Repeated rows stay repeated and count each time, as do rows
without an id.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalflow.llm.common import saved, slices

#: Text in a block of documents, pieces aligned at once, and pieces joined to one string for the tokenizers.
BLOCK_BYTES, CALL_PIECES, JOINED_PIECES = 8 << 20, 20_000, 100
#: Group texts sent to Spark in one batch.
BATCH_BYTES = 4 << 20
#: A space that no merge crosses: single, between visible characters.
CUT = re.compile(r"(?<=\S) (?=\S)")
#: Texts in which some space is not of that kind.
ODD_SPACE = r"^ | $|[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}] | [\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

DOCUMENT = "doc_id long, n_a long, n_b long, n_groups long, n_links long"
SCHEMA = (
    f"block long, {DOCUMENT}, groups string, pairs array<int>, times array<int>, "
    "a array<int>, b array<int>, n_docs array<int>"
)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers start .. start + size - 1 for each start, one after the other."""
    before = np.cumsum(sizes) - sizes
    return np.arange(int(sizes.sum())) + np.repeat(starts - before, sizes)


def _starts(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(sizes)))


def byte_symbols() -> dict[str, int]:
    """The characters that byte-level vocabularies write for the 256 bytes.

    Printable Latin-1 characters stand for themselves, the others for code
    points from 256 on.
    """
    plain = [b for b in range(256) if chr(b).isprintable() and b != 32]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@dataclass
class Pieces:
    """Aligned pieces: for each its token, group and link counts, its groups as text, and its linked ids."""

    whole: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    groups: list[str]
    links: np.ndarray  # first id << 32 | second id, piece by piece


class _Side:
    """Decoded bytes of one tokenizer's ids."""

    def __init__(self, entries: list[bytes], fallback: np.ndarray):
        self.entries = entries
        self.sizes = np.array([len(e) for e in entries], np.int64)
        self.partial = fallback | np.array([_is_partial(e) for e in entries])
        self.text = [str(i) for i in range(len(entries))]

    def ends(self, ids, counts, piece, coarse, first_byte) -> np.ndarray:
        """Byte after each token: from its span, or from decoded bytes where it holds part of a character."""
        total = np.cumsum(self.sizes[ids])
        before = np.concatenate(([0], total))[_starts(counts)[:-1]]
        return np.where(self.partial[ids], first_byte[piece] + total - before[piece], coarse)

    def gives_back(self, ids: np.ndarray, counts: np.ndarray, raw: list[bytes]) -> np.ndarray:
        joined = b"".join(map(self.entries.__getitem__, ids.tolist()))
        at = _starts(self.sizes[ids])[_starts(counts)]
        if joined == b"".join(raw) and (np.diff(at) == [*map(len, raw)]).all():
            return np.ones(len(raw), bool)
        at = at.tolist()
        return np.array([joined[x:y] == r for x, y, r in zip(at, at[1:], raw)])


def _is_partial(entry: bytes) -> bool:
    try:
        entry.decode()
        return False
    except UnicodeDecodeError:
        return True


class Aligner:
    def __init__(self, first: str, second: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs one task per core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer, processors

        self.a = Tokenizer.from_file(first)
        self.a.encode_special_tokens = True
        self.a.post_processor = processors.ByteLevel(trim_offsets=False)
        self.b = SentencePieceProcessor(model_file=second)
        byte_of = byte_symbols()
        vocabulary = self.a.get_vocab(with_added_tokens=False)
        entries = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            entries[i] = bytes(byte_of[c] for c in token)
        self.side_a = _Side(entries, np.zeros(len(entries), bool))
        size = range(self.b.get_piece_size())
        fallback = np.array([self.b.is_byte(i) for i in size])
        names = [self.b.id_to_piece(i) for i in size]
        self.side_b = _Side(
            [bytes([int(n[3:5], 16)]) if f else n.replace("▁", " ").encode() for n, f in zip(names, fallback)], fallback
        )

    def _encode(self, strings: list[str]):
        """(ids, tokens of each string, characters of " " + string up to each token's end) by both tokenizers."""
        found = self.a.encode_batch([" " + s for s in strings], add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(f.ids for f in found), np.int64)
        spans = np.fromiter((end for f in found for _, end in f.offsets), np.int64, len(ids))
        yield ids, np.array([len(f) for f in found]), spans
        found = self.b.encode(strings, return_type="offset_mapping", num_threads=1)
        ids = np.fromiter(chain.from_iterable(f["ids"] for f in found), np.int64)
        spans = np.fromiter((end for f in found for _, end in f["offsets"]), np.int64, len(ids))
        yield ids, np.array([len(f["ids"]) for f in found]), spans + 1

    def align(self, pieces: list[str]) -> Pieces:
        """Align " " + piece for each of ``pieces``."""
        raw = [f" {p}".encode() for p in pieces]
        points = np.frombuffer("".join(f" {p}" for p in pieces).encode("utf-32-le"), "<u4")
        byte_at = _starts(1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF).astype(np.int64))
        first_char = _starts(np.array([len(p) + 1 for p in pieces]))[:-1]
        first_byte = _starts(np.array([*map(len, raw)]))[:-1]
        strings = _joined(pieces)
        first_of_string = _starts(np.array([len(s) + 1 for s in strings]))[:-1]
        sides, whole = [], np.ones(len(pieces), bool)
        for side, (ids, counts, spans) in zip((self.side_a, self.side_b), self._encode(strings)):
            spans = spans + np.repeat(first_of_string, counts)
            piece = np.searchsorted(first_char, spans - 1, side="right") - 1
            counts = np.bincount(piece, minlength=len(pieces))
            whole &= side.gives_back(ids, counts, raw)
            sides.append((ids, counts, side.ends(ids, counts, piece, byte_at[spans], first_byte)))
        (a, n_a, end_a), (b, n_b, end_b) = (
            (ids[keep := np.repeat(whole, counts)], np.where(whole, counts, 0), ends[keep]) for ids, counts, ends in sides
        )
        cuts = np.intersect1d(end_a, end_b, assume_unique=True)
        group_a, group_b = np.searchsorted(cuts, end_a), np.searchsorted(cuts, end_b)
        in_a, in_b = (np.bincount(g, minlength=len(cuts)) for g in (group_a, group_b))
        links = np.repeat(a, in_b[group_a]) << 32 | b[_ranges(_starts(in_b)[group_a], in_b[group_a])]
        piece = np.searchsorted(first_byte, cuts - 1, side="right") - 1
        count = functools.partial(np.bincount, piece, minlength=len(pieces))
        return Pieces(
            whole, n_a, n_b, count(), count(in_a * in_b).astype(np.int64), self._texts(a, b, group_a, group_b, n_a + n_b), links
        )

    def _texts(self, a, b, group_a, group_b, sizes) -> list[str]:
        """Each piece's groups, every one closed by a semicolon."""
        last_a, last_b = (np.append(g[1:] != g[:-1], True)[: len(g)] for g in (group_a, group_b))
        order = np.argsort(np.concatenate((2 * group_a, 2 * group_b + 1)), kind="stable")
        ids = np.concatenate((a, b))[order].tolist()
        ends = np.concatenate((np.where(last_a, 1, 0), np.where(last_b, 2, 0)))[order].tolist()
        parts = [f"{i}{',|;'[e]}" for i, e in zip(ids, ends)]
        at = _starts(sizes).tolist()
        return ["".join(parts[x:y]) for x, y in zip(at, at[1:])]


def _joined(pieces: list[str]) -> list[str]:
    """``pieces`` in longer strings, which cost less to encode; those with outer white space stay alone."""
    strings = []
    for i in range(0, len(pieces), JOINED_PIECES):
        some = pieces[i : i + JOINED_PIECES]
        plain = all(p and not p[0].isspace() and not p[-1].isspace() for p in some)
        strings += [" ".join(some)] if plain else some
    return strings


@functools.lru_cache(maxsize=2)
def aligner(first: str, second: str) -> Aligner:
    """One aligner for each Python worker, kept between tasks."""
    return Aligner(first, second)


def _cut(texts: pa.Array) -> pa.ListArray:
    """Each text's pieces; only texts with repeated or outer spaces need the exact pattern."""
    odd = pc.match_substring_regex(texts, ODD_SPACE)
    lists = pc.split_pattern(texts, " ")
    if not pc.any(odd).as_py():
        return lists
    rest = pa.array([CUT.split(t) for t in texts.filter(odd).to_pylist()], lists.type)
    place = np.arange(len(texts))
    chosen = np.flatnonzero(odd.to_numpy(zero_copy_only=False))
    place[chosen] = len(texts) + np.arange(len(chosen))
    return pa.concat_arrays([lists, rest]).take(pa.array(place))


def _block(batch: pa.RecordBatch, block: int, tokenizers: Aligner) -> Iterator[pa.RecordBatch]:
    """Rows for the documents of a block, and one with its linked ids."""
    texts = batch.column("text")
    lists = _cut(texts)
    words = lists.flatten().dictionary_encode()
    names, unit = words.dictionary.to_pylist(), words.indices.to_numpy().astype(np.int64)
    parts = [tokenizers.align(names[i : i + CALL_PIECES]) for i in range(0, len(names), CALL_PIECES)]
    whole, n_a, n_b, n_groups, n_links, links = (
        np.concatenate([getattr(p, f) for p in parts] or [np.zeros(0, np.int64)])
        for f in ("whole", "n_a", "n_b", "n_groups", "n_links", "links")
    )
    group_texts = pa.array([t for p in parts for t in p.groups], pa.large_string())
    sizes = pc.list_value_length(lists).to_numpy()
    doc = np.repeat(np.arange(len(texts)), sizes)
    good = np.bincount(doc, ~whole.astype(bool)[unit], len(texts)) == 0
    good &= pc.binary_length(texts).to_numpy() > 0
    totals = [np.bincount(doc, x[unit], len(texts)).astype(np.int64) * good for x in (n_a, n_b, n_groups, n_links)]
    kept = good[doc]
    # Pieces of each document once, then their linked ids once, with how often each occurs.
    keys, times = np.unique(doc[kept] * len(names) + unit[kept], return_counts=True)
    at, piece = np.divmod(keys, max(1, len(names)))
    ids, link = np.unique(links, return_inverse=True)
    rows = n_links[piece]
    pair = np.repeat(at, rows) * len(ids) + link[_ranges(_starts(n_links)[piece], rows)]
    keys, where = np.unique(pair, return_inverse=True)
    times = np.bincount(where, np.repeat(times, rows), len(keys)).astype(np.int32)
    at, pair = np.divmod(keys, max(1, len(ids)))
    n_docs = np.bincount(pair, minlength=len(ids)).astype(np.int32)
    begins, pair = np.searchsorted(at, np.arange(len(texts) + 1)).astype(np.int32), pair.astype(np.int32)

    def batch_of(columns: dict[str, pa.Array], n: int) -> pa.RecordBatch:
        fields = pa.schema(
            [("block", pa.int64()), *((c.split()[0], pa.int64()) for c in DOCUMENT.split(", ")), ("groups", pa.large_string())]
            + [(c, pa.list_(pa.int32())) for c in ("pairs", "times", "a", "b", "n_docs")]
        )
        return pa.RecordBatch.from_arrays(
            [columns.get(f.name, pa.nulls(n, f.type)) for f in fields], schema=fields
        )

    text_size = _starts(np.bincount(doc, pc.binary_length(group_texts).to_numpy()[unit], len(texts)).astype(np.int64))
    first, unit_at = 0, _starts(sizes)
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(text_size, text_size[first] + BATCH_BYTES, side="right")) - 1)
        x, y = unit_at[first], unit_at[last]
        # Taken one after the other, a document's pieces are its text already.
        data = group_texts.take(pa.array(unit[x:y])).buffers()[2]
        ends = pa.py_buffer(text_size[first : last + 1] - text_size[first])
        joined = pc.utf8_slice_codeunits(pa.LargeStringArray.from_buffers(last - first, ends, data), 0, -1)
        lists_of = lambda v: pa.ListArray.from_arrays(pa.array(begins[first : last + 1] - begins[first]), pa.array(v[begins[first] : begins[last]]))
        yield batch_of(
            {"block": pa.array(np.full(last - first, block)), "doc_id": batch.column("doc_id").slice(first, last - first)}
            | {c: pa.array(t[first:last]) for c, t in zip(("n_a", "n_b", "n_groups", "n_links"), totals)}
            | {"groups": pc.if_else(pa.array(good[first:last]), joined, ""), "pairs": lists_of(pair), "times": lists_of(times)},
            last - first,
        )
        first = last
    table = {"a": ids >> 32, "b": ids & 0xFFFFFFFF, "n_docs": n_docs}
    yield batch_of(
        {"block": pa.array([block])} | {c: pa.array([v.astype(np.int32)], pa.list_(pa.int32())) for c, v in table.items()}, 1
    )


def _blocks(docs: DataFrame, first: str, second: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 32
        for i, batch in enumerate(slices(batches, size=BLOCK_BYTES)):
            yield from _block(batch, task + i, aligner(first, second))

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, SCHEMA)


def align(docs: DataFrame, first: str, second: str) -> DataFrame:
    """Per document: doc_id, numbers of tokens, groups and links, and ``groups`` as text.

    A group reads ``a1,a2|b1``: ids of the first tokenizer, then of the
    second.  Groups are divided by semicolons.
    """
    rows = _blocks(docs, first, second).where(F.col("a").isNull())
    return rows.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups")


def link_counts(blocks: DataFrame) -> DataFrame:
    """a, b, count (documents that hold the ids linked) and best (no id has a higher count with ``a``)."""
    totals = blocks.groupBy("a", "b").agg(F.sum("n_docs").alias("count"))
    most = F.max("count").over(Window.partitionBy("a"))  # as many rows as the second vocabulary has at most
    return totals.withColumn("best", F.col("count") == most)


def alignment_report(docs: DataFrame, first: str, second: str) -> DataFrame:
    """``align`` with a digest of the groups, and how common each document's links are in all documents.

    n_best: links whose count is the highest of their first id; count_sum:
    the sum of the counts of all links.
    """
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    rows = saved(_blocks(docs, first, second).withColumn("groups_sha256", digest).drop("groups"), "aligned-tokens")
    pairs = rows.where(F.col("a").isNotNull()).select("block", F.inline(F.arrays_zip("a", "b", "n_docs")))
    priced = pairs.join(link_counts(pairs), ["a", "b"]).select(F.col("block").alias("home"), "a", "b", "count", "best")
    documents = rows.where(F.col("a").isNull()).drop("a", "b", "n_docs")

    def add_counts(docs: pa.Table, prices: pa.Table) -> pa.Table:
        prices = prices.sort_by([("a", "ascending"), ("b", "ascending")])  # the order that pairs refer to
        count, best = (prices[c].to_numpy().astype(np.int64) for c in ("count", "best"))
        docs = docs.combine_chunks()
        sizes = _starts(pc.list_value_length(docs["pairs"]).to_numpy())
        pair, times = (pc.list_flatten(docs[c]).to_numpy() for c in ("pairs", "times"))
        sums = [np.diff(_starts(times * values[pair])[sizes]) for values in (best, count)] if len(pair) else [np.zeros(len(docs), np.int64)] * 2
        docs = docs.select(["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"])
        return docs.add_column(5, "n_best", pa.array(sums[0])).add_column(6, "count_sum", pa.array(sums[1]))

    schema = f"{DOCUMENT}, n_best long, count_sum long, groups_sha256 string"
    return documents.groupBy("block").cogroup(priced.groupBy("home")).applyInArrow(add_counts, schema)

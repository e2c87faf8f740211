"""Remove passages of at least ``length`` bytes that occur earlier in the corpus.

Two steps make exact suffix sorting possible on any amount of text:

1. Each window of ``length`` bytes names an anchor inside it: its 20-byte
   string with the least hash.  Equal windows name equal anchors, so windows
   only need comparing where an anchor repeats.  Neighbouring windows with one
   anchor form a context.  Contexts equal to an earlier one are repeats as a
   whole, so only the first of each kind is compared with other kinds.
2. Contexts that share anchors meet in blocks.  A block's Burrows-Wheeler
   transform is extended backwards, breadth first, which finds the boundaries
   between suffixes by increasing length of their common prefix.  It stops at
   ``length``: suffixes that no boundary parts are equal over at least that
   many bytes, and all but the earliest are repeats.

An anchor with more contexts than a block holds is spread over several blocks.
Each reports its distinct windows, and the earliest of each window is then found
across blocks.

Null texts count as empty.  Rows without an id come before all others; rows
with one id are ordered by a hash of their text, and rows that are equal count
as one document.  An empty table gives an empty one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalflow.llm.common import saved, slices

ANCHOR = 20
#: What orders contexts: their document, then their first window.
PLACE = ["doc", "mark", "first", "last"]
#: Bytes of context in a block, on average.
BLOCK_BYTES = 1 << 20
#: Window starts handled at once in a task; positions fit the low POSITION_BITS of a ranked hash.
CHUNK, POSITION_BITS = 1 << 18, 20

M1, M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _joined(a: np.ndarray, b: np.ndarray, apart: int) -> np.ndarray:
    """Hashes of the strings at ``a`` followed by those ``apart`` bytes later in ``b``."""
    n = min(len(a), len(b) - apart)
    mixed = a[:n] * M1 + b[apart : apart + n]
    return (mixed ^ (mixed >> np.uint64(29))) * M2


def _hashes(data: np.ndarray, length: int) -> Callable[[int], np.ndarray]:
    """A function that hashes all strings of n bytes in ``data``, for any n up to ``length``."""
    h = {1: data.astype(np.uint64) + np.uint64(1)}
    size = 1
    while 2 * size <= length:
        h[2 * size] = _joined(h[size], h[size], size)
        size *= 2

    def whole(n: int) -> np.ndarray:
        parts = [p for p in sorted(h, reverse=True) if n & p]
        found, done = h[parts[0]], parts[0]
        for p in parts[1:]:
            found, done = _joined(found, h[p], done), done + p
        return found[: len(data) - n + 1]

    return whole


def contexts(data: np.ndarray, owner: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """first and last window start, anchor hash and content hash of each context in ``data``.

    ``owner`` numbers the document of each byte; windows never cross documents.
    """
    whole = _hashes(data, length)
    windows = whole(length)
    place = np.arange(len(data) - ANCHOR + 1, dtype=np.uint64)
    least = whole(ANCHOR) >> np.uint64(POSITION_BITS) << np.uint64(POSITION_BITS) | place
    reach, span = length - ANCHOR + 1, 1
    while 2 * span <= reach:
        least = np.minimum(least[: len(least) - span], least[span:])
        span *= 2
    least = np.minimum(least[: len(windows)], least[reach - span : reach - span + len(windows)])
    whose = np.where(owner[: len(windows)] == owner[length - 1 :], owner[: len(windows)], -1)
    new = np.flatnonzero((least[1:] != least[:-1]) | (whose[1:] != whose[:-1])) + 1
    first, last = np.concatenate(([0], new)), np.concatenate((new, [len(windows)])) - 1
    inside = whose[first] >= 0
    first, last = first[inside], last[inside]
    content = (windows[first] * M1 ^ windows[last]) * M2 + (last - first).astype(np.uint64)
    return first, last, least[first] >> np.uint64(POSITION_BITS), content


def _anchors(rows: DataFrame, length: int) -> DataFrame:
    """anchor, content, doc, mark, first and last for each context of each text."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text").cast(pa.large_binary())
            sizes = pc.binary_length(texts).to_numpy()
            data = np.frombuffer(b"".join(texts.to_pylist()), np.uint8)
            owner, begin = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes), np.cumsum(sizes) - sizes
            out = []
            for at in range(0, len(data) - length + 1, CHUNK):
                part = slice(at, at + CHUNK + length - 1)
                first, last, anchor, content = contexts(data[part], owner[part], length)
                row = owner[first + at]
                out.append((row, anchor, content, first + at - begin[row], last + at - begin[row]))
            if out:
                row, anchor, content, first, last = map(np.concatenate, zip(*out))
                row = pa.array(row)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)), batch.column("doc").take(row),
                        batch.column("mark").take(row), pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32)),
                    ],
                    ["anchor", "content", "doc", "mark", "first", "last"],
                )

    return rows.mapInArrow(find, "anchor long, content long, doc long, mark long, first int, last int")


def suffix_order(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes sorted by prefix doubling, and their packed first 8 bytes in that order."""
    n = len(text)
    padded = np.concatenate((text, np.zeros(8, np.uint8)))
    head = np.zeros(n, np.uint64)
    for i in range(8):
        head = head << np.uint64(8) | padded[i : i + n]
    order, known = np.argsort(head), 8
    key = head[order]
    while True:
        new = np.concatenate(([True], key[1:] != key[:-1]))
        if new.all():
            return order, head[order]
        rank = np.empty(n, np.uint64)
        rank[order] = np.cumsum(new)
        later = np.arange(n, 0, -1, dtype=np.uint64)  # of suffixes that end sooner, the shorter is less
        later[: max(0, n - known)] = rank[known:] + np.uint64(known)
        pair = rank << np.uint64(32) | later
        # Only suffixes that are still tied change places, within their group.
        tied = np.flatnonzero(~new | np.concatenate((~new[1:], [False])))
        at = order[tied]
        order[tied] = at[np.argsort(pair[at])]
        key, known = pair[order], 2 * known


def equal_prefixes(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and whether each differs from the one before within ``length`` bytes.

    Intervals of suffixes with a common prefix w are extended to c + w for each
    byte c before them.  Where such an interval ends and no shorter prefix has
    set a boundary yet, the common prefix there is exactly as long as w.
    """
    order, head = suffix_order(text)
    n = len(text)
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    before = text[order - 1]  # the transform
    back = place[order - 1]  # where the suffix one byte longer stands
    bound = np.ones(n + 1, bool)
    bound[1:n] = head[1:] != head[:-1]
    ends = np.flatnonzero(bound[1:]) + 1
    starts = np.concatenate(([0], ends[:-1]))
    inner = np.flatnonzero(ends < n)
    inner = inner[head[ends[inner]] >> np.uint64(8) == head[ends[inner] - 1] >> np.uint64(8)]
    starts, ends = starts[inner], ends[inner]
    for _ in range(8, length):
        if not len(starts):
            break
        width = ends - starts
        owner = np.repeat(np.arange(len(starts)), width)
        at = np.arange(len(owner)) + np.repeat(starts - (np.cumsum(width) - width), width)
        follows = order[at] > 0  # nothing stands before the text's first byte
        owner, at = owner[follows], at[follows]
        if not len(at):
            break
        by = owner * 256 + before[at]
        if len(width) < len(owner):
            turn = np.argsort(by, kind="stable")
            by, at = by[turn], at[turn]
        new = np.concatenate(([True], by[1:] != by[:-1]))
        low, high = back[at[new]], back[at[np.concatenate((new[1:], [True]))]] + 1
        fresh = ~bound[high]
        starts, ends = low[fresh], high[fresh]
        bound[ends] = True
    return order, bound[:n]


def _repeats(group: pd.DataFrame, length: int) -> pd.DataFrame:
    """Byte ranges of a block's contexts that occur earlier in the block.

    Where an anchor is spread over blocks, the first place of each distinct
    window follows, with the window's hash.
    """
    group = group.sort_values(["doc", "mark", "first"], ignore_index=True)
    sizes = group["bytes"].str.len().to_numpy() + 1
    text = np.frombuffer(b"\0".join(group["bytes"]) + b"\0", np.uint8)
    order, bound = equal_prefixes(text, length)
    # Positions follow the order of documents, so the earliest of a class has the least one.
    context = np.repeat(np.arange(len(group)), sizes)
    inside = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    keep = (inside + length < sizes[context])[order]
    at, label = order[keep], np.cumsum(bound)[keep]
    start = np.concatenate(([True], label[1:] != label[:-1]))
    least = np.minimum.reduceat(at, np.flatnonzero(start))
    later = np.sort(at[at != least[np.cumsum(start) - 1]])
    new = np.diff(later, prepend=-2) != 1
    first, last = later[new], later[np.roll(new, -1)]
    single = least[group["spread"].to_numpy()[context[least]]]
    first, last = np.concatenate((first, single)), np.concatenate((last, single))
    owner = group.iloc[context[first]]
    window = pd.Series(_hashes(text, length)(length)[first].view(np.int64), dtype="Int64")
    window[: len(first) - len(single)] = pd.NA
    return pd.DataFrame(
        {
            "anchor": owner["anchor"].to_numpy(), "window": window, "doc": owner["doc"].to_numpy(), "mark": owner["mark"].to_numpy(),
            "start": owner["first"].to_numpy() + inside[first], "end": owner["first"].to_numpy() + inside[last] + length,
        }
    )


def _firsts(anchors: DataFrame, length: int) -> DataFrame:
    """The first context of each kind under repeated anchors.

    anchor, content, n (contexts of this kind), at (place of the first),
    kinds (under the anchor) and size (their bytes).
    """
    kinds = anchors.groupBy("anchor", "content").agg(F.count("*").alias("n"), F.min(F.struct(*PLACE)).alias("at"))
    size = F.col("at.last") - F.col("at.first") + length
    repeated = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.sum("n").alias("total"), F.sum(size).alias("size"))
    return kinds.join(repeated.where("total > 1").drop("total"), "anchor")


def _compared(firsts: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """The first contexts with their bytes and block, where an anchor has several kinds."""
    parts = F.floor(F.col("size") / BLOCK_BYTES) + 1
    part = F.when(parts > 1, F.pmod("content", parts) + 1).otherwise(0).cast("int")
    by_doc = (
        firsts.where("kinds > 1")
        .select("at.doc", "at.mark", F.struct("anchor", "at.first", "at.last", part.alias("part")).alias("context"))
        .groupBy("doc", "mark")
        .agg(F.collect_list("context").alias("contexts"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text").cast(pa.large_binary()).to_pylist()
            lists = batch.column("contexts")
            items, sizes = lists.flatten(), pc.list_value_length(lists).to_numpy()
            row = np.repeat(np.arange(len(sizes)), sizes)
            first, last = (items.field(k).to_numpy() for k in (1, 2))
            found = [texts[r][a : b + length] for r, a, b in zip(row.tolist(), first.tolist(), last.tolist())]
            yield pa.RecordBatch.from_arrays(
                [items.field(0), items.field(3), *(batch.column(c).take(pa.array(row)) for c in ("doc", "mark")), items.field(1), pa.array(found, pa.binary())],
                ["anchor", "part", "doc", "mark", "first", "bytes"],
            )

    return (
        texts.groupBy("doc", "mark").agg(F.first("text").alias("text"))
        .join(by_doc, ["doc", "mark"])
        .mapInArrow(cut, "anchor long, part int, doc long, mark long, first int, bytes binary")
    )


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept_sha256 and kept (the remaining bytes) for each document."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long"),
        text.alias("text"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("doc"),
        F.xxhash64(text).alias("mark"),
    )
    long_enough = rows.where(F.octet_length("text") >= length)
    anchors = _anchors(long_enough, length)
    firsts = saved(_firsts(anchors, length), "first-contexts")
    compared = saved(_compared(firsts, long_enough, length), "compared-contexts")
    total = compared.agg(F.sum(F.octet_length("bytes"))).first()[0] or 0
    block = F.when(F.col("part") > 0, F.xxhash64("anchor", "part")).otherwise(
        F.pmod(F.xxhash64("anchor"), F.lit(total // BLOCK_BYTES + 1))
    )
    found = saved(
        compared.withColumn("spread", F.col("part") > 0)
        .groupBy(block)
        .applyInPandas(lambda group: _repeats(group, length), "anchor long, window long, doc long, mark long, start int, end int"),
        "repeated-ranges",
    )
    copied = firsts.where("n > 1").select("anchor", "content", "at")
    copies = anchors.join(copied, ["anchor", "content"]).where(F.struct(*PLACE) != F.col("at"))
    windows = found.where("window is not null")
    place = F.struct("doc", "mark", "start")
    earliest = windows.groupBy("anchor", "window").agg(F.count("*").alias("n"), F.min(place).alias("at")).where("n > 1")
    across = windows.join(earliest, ["anchor", "window"]).where(place != F.col("at"))
    ranges = (
        found.where("window is null").select("doc", "mark", "start", "end")
        .union(across.select("doc", "mark", "start", "end"))
        .union(copies.select("doc", "mark", "first", F.col("last") + length))
    )
    removed = ranges.groupBy("doc", "mark").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            out = [_without(t, r) for t, r in zip(batch.column("text").cast(pa.large_binary()).to_pylist(), batch.column("ranges"))]
            sizes, kept, spans = zip(*out)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array([n - len(k) for n, k in zip(sizes, kept)], pa.int64()),
                    pa.array(spans, pa.int64()), pa.array([hashlib.sha256(k).hexdigest() for k in kept]), pa.array(kept, pa.binary()),
                ],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
            )

    return (
        rows.join(removed, ["doc", "mark"], "left")
        .select("doc_id", "text", "ranges")
        .mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    )


def _without(text: bytes, ranges: pa.ListScalar) -> tuple[int, bytes, int]:
    """Size of the text, what is left of it, and how many separate runs were removed."""
    if not ranges.is_valid:
        return len(text), text, 0
    start, end = (ranges.values.field(k).to_numpy() for k in (0, 1))
    turn = np.argsort(start, kind="stable")
    start, end = start[turn], np.maximum.accumulate(end[turn])
    new = np.concatenate(([True], start[1:] > end[:-1]))
    start, end = start[new].tolist(), end[np.concatenate((new[1:], [True]))].tolist()
    return len(text), b"".join(text[a:b] for a, b in zip([0, *end], [*start, len(text)])), len(start)

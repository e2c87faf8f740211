"""Near-duplicate documents by SimHash.

Fingerprints that share one of their blocks of bits are compared exactly, tile
by tile, with exclusive-or and bit counts.  Within a radius of r bits, two
fingerprints agree on at least one of r + 1 blocks, so no pair is missed.
Tiles are ordered by population count, and pairs of tiles whose counts differ
by more than the radius are skipped.

Equal fingerprints count once, and a tile reports no more links than it has
rows.  Null texts count as empty; an empty text has fingerprint zero and is
linked like any other.  Documents without an id get the component of their
fingerprint, but never name one.  Repeated rows stay repeated.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalflow.llm.common import saved, slices
from vitalflow.llm.components import components

SEED = 42
#: Fingerprints compared at once, and the most rows of one side of a comparison task.
TILE, TASK_ROWS = 1024, 16_384
#: Hashes whose bits are counted at once.
COUNTED = 1 << 16


def simhash(text: bytes, shingle: int) -> int:
    """Signed 64-bit fingerprint of a UTF-8 text's word shingles, repeats included."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()  # of bytes: A-Z only, and ASCII white space
    if not words:
        return 0
    parts = zip(*[words[i:] for i in range(min(shingle, len(words)))])
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, parts), repeat(SEED)), ">u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), COUNTED):
        bits = np.unpackbits(hashes[i : i + COUNTED].view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id and fingerprint (long)."""

    def batch_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text").cast(pa.large_binary()).to_pylist()
            found = pa.array([simhash(t, shingle) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), found], ["doc_id", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(batch_fingerprints, "doc_id long, fingerprint long")


def _join_groups(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``roots`` (each item's group, named by its least item) after linking items ``a`` and ``b``."""
    while len(a):
        low, high = np.minimum(roots[a], roots[b]), np.maximum(roots[a], roots[b])
        apart = low != high
        a, b = a[apart], b[apart]
        np.minimum.at(roots, high[apart], low[apart])
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def close_groups(left: np.ndarray, right: np.ndarray | None, radius: int) -> np.ndarray:
    """Groups of fingerprints linked by pairs within ``radius`` bits: an index into left, then right.

    Pairs within ``left`` count if ``right`` is None, else only those across.
    """
    sides = [left] if right is None else [left, right]
    order = [np.argsort(np.bitwise_count(s), kind="stable") for s in sides]
    tiles = []
    for k, (side, by) in enumerate(zip(sides, order)):
        for i in range(0, len(side), TILE):
            at = by[i : i + TILE]
            counts = np.bitwise_count(side[at])
            tiles.append((k, at + k * len(left), side[at], int(counts[0]), int(counts[-1])))
    roots = np.arange(sum(map(len, sides)))
    for i, (side, at, values, low, high) in enumerate(tiles):
        for other, at2, values2, low2, high2 in tiles[i:]:
            if low2 - high > radius or low - high2 > radius or (right is not None and side == other):
                continue
            if roots[at[0]] == roots[at2[0]] and (roots[at] == roots[at[0]]).all() and (roots[at2] == roots[at[0]]).all():
                continue  # all linked already
            x, y = np.nonzero(np.bitwise_count(values[:, None] ^ values2[None, :]) <= radius)
            roots = _join_groups(roots, at[x], at2[y])
    return roots


def near_links(nodes: DataFrame, radius: int) -> DataFrame:
    """Links (u, v) that connect all ``nodes`` (node, fingerprint; both distinct) within ``radius`` bits."""
    blocks = radius + 1
    # Blocks of so many bits that a comparison task gets a few thousand rows, as far as the blocks' width goes.
    width = 64 // blocks
    bits = min(width, max(1, (nodes.count() // 4096).bit_length()))
    fp = F.col("fingerprint")
    keys = [F.lit(i) * (1 << bits) + F.shiftrightunsigned(F.shiftleft(fp, i * width), 64 - bits) for i in range(blocks)]
    rows = nodes.select("node", "fingerprint", F.explode(F.array(*keys)).alias("key"))
    # Blocks that many fingerprints share are cut into parts; each pair of parts is a task of its own.
    sizes = rows.groupBy("key").count().select("key", F.ceil(F.col("count") / TASK_ROWS).cast("int").alias("parts"))
    split = rows.join(F.broadcast(sizes), "key")  # at most blocks << bits rows, under 2**18 for a radius of 3
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    split = split.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    split = split.select(
        "key", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "node", "fingerprint"
    )

    def links(group: pd.DataFrame) -> pd.DataFrame:
        low, high = group["low"].iloc[0], group["high"].iloc[0]
        first = group[group["part"] == low]
        second = None if low == high else group[group["part"] == high]
        values = [g["fingerprint"].to_numpy().view(np.uint64) for g in (first, second) if g is not None]
        roots = close_groups(values[0], values[1] if len(values) > 1 else None, radius)
        ids = np.concatenate([g["node"].to_numpy() for g in (first, second) if g is not None])
        linked = roots != np.arange(len(roots))
        return pd.DataFrame({"u": ids[linked], "v": ids[roots[linked]]})

    return split.groupBy("key", "low", "high").applyInPandas(links, "u long, v long")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id, the least doc_id that close fingerprints lead to."""
    prints = saved(fingerprints(docs, shingle), "simhash")
    first = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "simhash-distinct")
    links = near_links(first.where(F.col("node").isNotNull()), radius)
    found = components(links, "simhash-components")
    named = first.join(found, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )

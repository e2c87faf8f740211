"""Pack tokenised documents into as few fixed-length sequences as possible.

Documents are cut into pieces of at most one sequence.  Pieces are dealt at
random into shards of bounded size, and a grouping genetic algorithm packs
each shard.  Several islands, each a Spark task of its own, evolve packings of
a shard: crossover copies whole well-filled sequences from one parent into
the other, drops the sequences that now hold a piece twice, and places their
other pieces where they fit best.  Between rounds each island also gets its
neighbour's best packing.  A packing that reaches the lower bound is final.

Null texts count as empty: they hold just the end token.  Repeated rows are
packed as often as they occur.  An empty table gives an empty one.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalflow.llm.common import saved, slices
from vitalflow.llm.tokens import encoder

#: Text tokenised at once (a longer document passes alone), and memory for the words that a worker remembers.
CUT_BYTES, WORDS_BYTES = 4 << 20, 128 << 20
#: Pieces in a shard, islands for each shard, and rounds with a migration before each but the first.
SHARD_PIECES, ISLANDS, ROUNDS = 16_384, 2, 2
#: Packings on an island, and crossovers in a round.
POPULATION, CROSSOVERS = 3, 12
#: Share of a sequence that makes it worth copying in a crossover.
WELL_FILLED = 0.999


def cut_documents(docs: DataFrame, tokenizer: str, length: int, end_id: int = 1) -> DataFrame:
    """doc_id, piece, start, length and ids_crc32 for each piece of each document."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=CUT_BYTES):
            ids, starts = encoder(tokenizer, end_id, WORDS_BYTES).encode(batch.column("text"))
            sizes = np.diff(starts)
            count = -(-sizes // length)
            doc = np.repeat(np.arange(len(sizes)), count)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
            start = piece * length
            n = np.minimum(length, sizes[doc] - start)
            data, begin = memoryview(ids.tobytes()), starts[doc] + start
            sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(begin.tolist(), (begin + n).tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start), pa.array(n), pa.array(sums, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(pieces, "doc_id long, piece int, start long, length long, ids_crc32 long")


class Packing:
    """Which bin each item is in, with the bins kept by free room."""

    def __init__(self, sizes: np.ndarray, room: int, bins: np.ndarray):
        """``bins``: -1 where an item has no place yet."""
        placed = bins >= 0
        names, bins[placed] = np.unique(bins[placed], return_inverse=True)
        self.sizes, self.room, self.bins = sizes, room, bins
        self.free = (room - np.bincount(bins[placed], sizes[placed], len(names)).astype(np.int64)).tolist()

    def place_rest(self, order: np.ndarray) -> Packing:
        """Put items without a place, in ``order``, where they leave the least room."""
        by_room = sorted((free, b) for b, free in enumerate(self.free) if free)
        for item, size in zip(order.tolist(), self.sizes[order].tolist()):
            at = bisect_left(by_room, (size, -1))
            if at < len(by_room):
                free, b = by_room.pop(at)
            else:
                free, b = self.room, len(self.free)
                self.free.append(free)
            self.bins[item] = b
            self.free[b] = free - size
            if free > size:
                insort(by_room, (free - size, b))
        return self

    def score(self) -> tuple[int, float]:
        """Fewer bins are better, then more uneven ones, which leave room for others."""
        return len(self.free), -float(np.square(np.array(self.free, float)).sum())


def crossover(mother: Packing, father: Packing, rng: np.random.Generator) -> Packing:
    free = np.array(father.free)
    good = np.flatnonzero(free <= (1 - WELL_FILLED) * father.room)
    chosen = np.zeros(len(free), bool)
    chosen[rng.choice(good, len(good) // 2, replace=False)] = True
    injected = chosen[father.bins]
    broken = np.zeros(len(mother.free), bool)
    broken[mother.bins[injected]] = True  # these now hold an item twice
    broken[int(np.argmax(mother.free))] = True
    bins = np.where(injected, father.bins + len(mother.free), np.where(broken[mother.bins], -1, mother.bins))
    rest = np.flatnonzero(bins < 0)
    child = Packing(mother.sizes, mother.room, bins)
    return child.place_rest(rest[np.argsort(-mother.sizes[rest], kind="stable")])


def evolve(sizes: np.ndarray, room: int, seeds: list[np.ndarray], rng: np.random.Generator) -> np.ndarray:
    """The best packing found, starting from ``seeds`` and best-fit packings of disturbed orders."""
    least = -(-int(sizes.sum()) // room)
    group = [Packing(sizes, room, s.copy()) for s in seeds]
    while len(group) < POPULATION and not any(len(p.free) <= least for p in group):
        order = np.argsort(-sizes * rng.uniform(1 - 0.1 * len(group), 1, len(sizes)), kind="stable")
        group.append(Packing(sizes, room, np.full(len(sizes), -1)).place_rest(order))
    for _ in range(CROSSOVERS):
        group.sort(key=Packing.score)
        if len(group[0].free) <= least or len(group) < 2:
            break
        mother, father = rng.choice(len(group), 2, replace=False)
        child = crossover(group[mother], group[father], rng)
        if child.score() < group[-1].score():
            group[-1] = child
    return min(group, key=Packing.score).bins


def assign(pieces: DataFrame, length: int) -> DataFrame:
    """item, sequence_id and offset for ``pieces`` (item: distinct numbers; length)."""
    shards = max(1, -(-pieces.count() // SHARD_PIECES))
    shard = F.pmod(F.xxhash64("item"), F.lit(shards)).cast("int")
    schema = "shard int, island int, item long, length long, bin int"

    def island_round(group: pd.DataFrame) -> pd.DataFrame:
        known = [g.sort_values("item") for _, g in group.groupby("origin")]
        first, island = known[0], int(group["island"].iloc[0])
        seeds = [g["bin"].to_numpy(np.int64) for g in known if g["bin"].iloc[0] >= 0]
        rng = np.random.default_rng([int(first["shard"].iloc[0]), island, len(seeds)])
        bins = evolve(first["length"].to_numpy(np.int64), length, seeds, rng)
        return first[["shard", "island", "item", "length"]].assign(bin=bins.astype(np.int32))

    def best(group: pd.DataFrame) -> pd.DataFrame:
        islands = [g for _, g in group.groupby("island")]
        chosen = min(islands, key=lambda g: g["bin"].nunique()).sort_values(["bin", "item"])
        offset = chosen.groupby("bin")["length"].cumsum() - chosen["length"]
        ids = chosen["shard"].astype(np.int64) * (1 << 32) + chosen["bin"]
        return pd.DataFrame({"item": chosen["item"], "sequence_id": ids, "offset": offset})

    start = F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1)))
    state = pieces.select(shard.alias("shard"), start.alias("island"), "item", "length", F.lit(-1).alias("bin"))
    for _ in range(ROUNDS):
        visits = F.array(F.col("island"), F.pmod(F.col("island") + 1, F.lit(ISLANDS)))
        both = state.select("shard", F.col("island").alias("origin"), F.explode(visits).alias("island"), "item", "length", "bin")
        both = both.where((F.col("bin") >= 0) | (F.col("island") == F.col("origin")))
        state = both.groupBy("shard", "island").applyInPandas(island_round, schema)
    return state.groupBy("shard").applyInPandas(best, "item long, sequence_id long, offset long")


def pack(docs: DataFrame, tokenizer: str, length: int = 4096, end_id: int = 1) -> DataFrame:
    """Each document's pieces with their sequence and their place in it."""
    cut = cut_documents(docs, tokenizer, length, end_id).withColumn("item", F.monotonically_increasing_id())
    pieces = saved(cut, "packing-pieces")
    return pieces.join(assign(pieces.select("item", "length"), length), "item").drop("item")

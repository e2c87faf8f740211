"""Token ids in wavelet matrices: one compressed, searchable structure for each shard.

A shard holds whole documents in ascending doc_id order.  Its ids are stored as
one plane of bits for each binary digit, from the highest; each plane orders
the ids by the digits above it.  Counts of ones before every 512th bit make it
possible to read one token, count a token or find its occurrences without
unpacking the shard.  The file format is Parquet with a row for each shard:

part, shard       place of the shard in the order of documents
doc_ids, ends     its documents, and where each ends among the shard's ids
n                 number of ids
planes            the planes' bits, highest digit first, packed from the highest bit
ones              for each plane, the ones before each block of 512 bits (unsigned 32-bit)

Null texts count as empty and hold just the end token.  Rows without an id come
first; rows with one id are ordered by text.  An empty table gives an empty store.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalflow.llm.common import saved, slices
from vitalflow.llm.tokens import encoder

#: Ids after which a shard is closed.  Documents are never split.
SHARD_IDS = 1 << 20
BLOCK = 512
SCHEMA = "part int, shard int, doc_ids array<long>, ends array<long>, n long, planes array<binary>, ones array<binary>"

STORE = pa.schema(
    [
        ("part", pa.int32()), ("shard", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())),
        ("n", pa.int64()), ("planes", pa.list_(pa.binary())), ("ones", pa.list_(pa.binary())),
    ]
)


class WaveletMatrix:
    """Access, rank and select over a sequence of ids."""

    def __init__(self, n: int, planes: list[bytes], ones: list[bytes]):
        self.n = n
        self.planes = [np.frombuffer(p, np.uint8) for p in planes]
        self.ones = [np.frombuffer(o, "<u4") for o in ones]
        self.zeros = [n - int(o[-1]) for o in self.ones]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        digits = max(1, int(ids.max(initial=0)).bit_length())
        ids = ids.astype(np.uint16 if digits <= 16 else np.uint32)
        planes, ones = [], []
        for digit in reversed(range(digits)):
            bits = (ids >> digit & 1).astype(bool)
            packed = np.packbits(bits)
            padded = np.zeros(-(-len(packed) // (BLOCK // 8)) * (BLOCK // 8), np.uint8)
            padded[: len(packed)] = packed
            counts = np.bitwise_count(padded.view(np.uint64)).reshape(-1, BLOCK // 64).sum(axis=1)
            planes.append(packed.tobytes())
            ones.append(np.concatenate(([0], np.cumsum(counts))).astype("<u4").tobytes())
            ids = np.concatenate((ids[~bits], ids[bits]))
        return cls(len(ids), planes, ones)

    def _rank(self, level: int, at: int) -> int:
        """Ones before position ``at`` of a plane."""
        block = at // BLOCK
        bits = np.unpackbits(self.planes[level][block * BLOCK // 8 : -(-at // 8)], count=at - block * BLOCK)
        return int(self.ones[level][block]) + int(bits.sum())

    def _select(self, level: int, bit: int, k: int) -> int:
        """Position of the k-th (from 0) ``bit`` in a plane."""
        before = self.ones[level].astype(np.int64)
        if not bit:
            before = np.minimum(np.arange(len(before)) * BLOCK, self.n) - before
        block = int(np.searchsorted(before, k, "right")) - 1
        bits = np.unpackbits(self.planes[level][block * BLOCK // 8 : (block + 1) * BLOCK // 8])
        return block * BLOCK + int(np.flatnonzero(bits == bit)[k - before[block]])

    def token(self, at: int) -> int:
        value = 0
        for level, plane in enumerate(self.planes):
            bit = int(plane[at // 8] >> (7 - at % 8) & 1)
            value = 2 * value + bit
            at = self.zeros[level] + self._rank(level, at) if bit else at - self._rank(level, at)
        return value

    def _range(self, token: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` end up below the last plane."""
        low, high = 0, self.n
        if token >> len(self.planes):
            return 0, 0
        for level in range(len(self.planes)):
            ones = self._rank(level, low), self._rank(level, high)
            if token >> (len(self.planes) - 1 - level) & 1:
                low, high = (self.zeros[level] + r for r in ones)
            else:
                low, high = low - ones[0], high - ones[1]
        return low, high

    def count(self, token: int) -> int:
        low, high = self._range(token)
        return high - low

    def occurrences(self, token: int) -> list[int]:
        found = []
        for at in range(*self._range(token)):
            for level in reversed(range(len(self.planes))):
                bit = token >> (len(self.planes) - 1 - level) & 1
                at = self._select(level, bit, at - bit * self.zeros[level])
            found.append(at)
        return sorted(found)

    def ids(self) -> np.ndarray:
        """The whole sequence: from the lowest plane up, each id returns to its place."""
        values = np.zeros(self.n, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for level in reversed(range(len(self.planes))):
            bits = np.unpackbits(self.planes[level], count=self.n).astype(bool)
            digit = values.dtype.type(1 << (len(self.planes) - 1 - level))
            above = np.empty_like(values)
            above[~bits] = values[: self.zeros[level]]
            above[bits] = values[self.zeros[level] :] | digit
            values = above
        return values.astype("<u4")


def write_store(docs: DataFrame, path: str | None, tokenizer: str, end_id: int = 1) -> DataFrame:
    """Encode ``docs`` and write their shards to ``path`` (or the shared work folder); returns the store."""

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, shard = TaskContext.get().partitionId(), 0
        doc_ids, sizes, held = [], [], []

        def close() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.concatenate(held))
            row = {
                "part": part, "shard": shard, "doc_ids": [i for names in doc_ids for i in names],
                "ends": np.cumsum(np.concatenate(sizes)), "n": matrix.n,
                "planes": [p.tobytes() for p in matrix.planes], "ones": [o.tobytes() for o in matrix.ones],
            }
            return pa.RecordBatch.from_pylist([row], STORE)

        for batch in slices(batches):
            ids, starts = encoder(tokenizer, end_id).encode(batch.column("text"))
            names, begin = batch.column("doc_id").to_pylist(), 0
            while begin < len(names):
                room = SHARD_IDS - sum(map(len, held))
                end = max(begin + 1, int(np.searchsorted(starts, starts[begin] + room, "right")) - 1)
                doc_ids.append(names[begin:end])
                sizes.append(np.diff(starts[begin : end + 1]))
                held.append(ids[starts[begin] : starts[end]])
                begin = end
                if sum(map(len, held)) >= SHARD_IDS or begin < len(names):
                    yield close()
                    doc_ids, sizes, held, shard = [], [], [], shard + 1
        if held:
            yield close()

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    store = ordered.mapInArrow(shards, SCHEMA)
    if path is None:
        return saved(store, "token-store")
    store.write.parquet(path)
    return docs.sparkSession.read.schema(store.schema).parquet(path)


def _shard_starts(store: DataFrame) -> DataFrame:
    """part, shard and the number of ids before it: sums by part, then within each part."""
    sizes = store.select("part", "shard", "n")
    parts = sizes.groupBy("part").agg(F.sum("n").alias("all"))
    before = F.sum("all").over(Window.orderBy("part")) - F.col("all")  # one row for each part
    within = F.sum("n").over(Window.partitionBy("part").orderBy("shard")) - F.col("n")
    return sizes.join(parts.select("part", before.alias("before")), "part").select(
        "part", "shard", (F.col("before") + within).alias("first")
    )


def documents_in(store: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of each document, read back from its shard."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = {c: batch.column(c)[row].as_py() for c in batch.schema.names}
                data = memoryview(WaveletMatrix(one["n"], one["planes"], one["ones"]).ids().tobytes())
                ends = np.array(one["ends"], np.int64)
                starts = np.concatenate(([0], ends[:-1]))
                sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_pydict(
                    {
                        "part": pa.array([one["part"]] * len(ends), pa.int32()), "shard": pa.array([one["shard"]] * len(ends), pa.int32()),
                        "doc_id": pa.array(one["doc_ids"], pa.int64()), "start": pa.array(starts), "n_tokens": pa.array(ends - starts),
                        "ids_crc32": pa.array(sums, pa.int64()),
                    }
                )

    rows = store.mapInArrow(read, "part int, shard int, doc_id long, start long, n_tokens long, ids_crc32 long")
    return rows.join(_shard_starts(store), ["part", "shard"]).select(
        "doc_id", (F.col("first") + F.col("start")).alias("start"), "n_tokens", "ids_crc32"
    )


def find_token(store: DataFrame, token: int) -> DataFrame:
    """doc_id and position (from 0, in the document) of each occurrence of ``token``."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                at = np.array(WaveletMatrix(row.n, list(row.planes), list(row.ones)).occurrences(token), np.int64)
                ends = np.asarray(row.ends)
                doc = np.searchsorted(ends, at, "right")
                start = np.concatenate(([0], ends[:-1]))[doc]
                yield pd.DataFrame({"doc_id": pd.array(np.asarray(row.doc_ids, object)[doc], "Int64"), "position": at - start})

    return store.mapInPandas(find, "doc_id long, position long")

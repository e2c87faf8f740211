"""Nearest neighbours by inner product, through a tree of k-means clusters.

A tree is fitted on a bounded sample and sent to all tasks; every vector is
then indexed in the leaf it belongs to.  A query visits leaves best bin first:
a priority queue holds the branches met so far, and the most promising one is
opened next.  How many leaves a query visits is calibrated: for a bounded set
of queries, the true neighbours among all vectors are found by brute force,
and visits are widened until those queries reach the wanted recall.

Leaves and the queries that visit them are cut into parts of bounded size, and
each pair of parts is a task's group of its own, so neither a vector with many
copies nor a popular leaf ends up in one task.

Vectors that are null, zero, or hold null or non-finite components take no
part, nor do those of another length than most.  Of equal scores the smaller
vec_id wins.  A query never finds itself: rows with its vec_id are left out.
Rows without an id can't be found.  If a vec_id repeats, each row is searched
for and found once.  An empty table gives an empty result.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalflow.llm.common import saved

#: Vectors that the tree is fitted on, and queries that calibrate the visits.
SAMPLE, CALIBRATION = 20_000, 200
#: Children of a branch, and the least vectors of the sample in a leaf.
BRANCHES, LEAF_SAMPLE = 8, 50
#: Most vectors and queries of one comparison.
PART_VECTORS, PART_QUERIES = 16_384, 2_048
#: Leaves hold this share of all vectors, but no more than one comparison takes, as far as the sample can part them.
#: A share keeps the results that a query collects from its leaves alike in number as the table grows.
LEAF_SHARE = 0.01


@dataclass
class Tree:
    """Clusters as arrays: node 0 is the root; a node without children is a leaf."""

    centres: list[np.ndarray] = field(default_factory=list)
    children: list[np.ndarray] = field(default_factory=list)

    def grow(self, vectors: np.ndarray, leaf: int, rng: np.random.Generator) -> int:
        node = len(self.centres)
        self.centres.append(vectors.mean(axis=0) if len(vectors) else np.zeros(vectors.shape[1]))
        self.children.append(np.zeros(0, np.int64))
        if len(vectors) > leaf:
            cluster = k_means(vectors, min(BRANCHES, -(-len(vectors) // leaf)), rng)
            groups = [vectors[cluster == c] for c in np.unique(cluster)]
            if len(groups) > 1:  # else all are alike
                self.children[node] = np.array([self.grow(g, leaf, rng) for g in groups])
        return node

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector: the nearest centre at every branch."""
        at = np.zeros(len(vectors), np.int64)
        todo = [(0, np.arange(len(vectors)))]
        while todo:
            node, rows = todo.pop()
            below = self.children[node]
            if not len(below) or not len(rows):
                at[rows] = node
                continue
            centres = np.array([self.centres[c] for c in below])
            near = np.argmax(vectors[rows] @ centres.T - (centres**2).sum(axis=1) / 2, axis=1)
            todo += [(int(c), rows[near == i]) for i, c in enumerate(below)]
        return at

    def visits(self, query: np.ndarray, most: int) -> list[int]:
        """The first ``most`` leaves, the most promising branch first."""
        found, queue = [], [(0.0, 0)]
        while queue and len(found) < most:
            _, node = heapq.heappop(queue)
            below = self.children[node]
            if len(below):
                for child, score in zip(below.tolist(), (np.array([self.centres[c] for c in below]) @ query).tolist()):
                    heapq.heappush(queue, (-score, child))
            else:
                found.append(node)
        return found


def k_means(vectors: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 10) -> np.ndarray:
    """Each vector's cluster."""
    centres = vectors[rng.choice(len(vectors), k, replace=False)]
    for _ in range(rounds):
        cluster = np.argmax(vectors @ centres.T - (centres**2).sum(axis=1) / 2, axis=1)
        sizes = np.bincount(cluster, minlength=k)
        sums = np.zeros((k, vectors.shape[1]))
        np.add.at(sums, cluster, vectors)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return cluster


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id, embedding (doubles) and row, a number for each row, of vectors that take part."""
    v = F.col("embedding").cast("array<double>")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long"), v.alias("embedding")).where(
        finite & F.exists("embedding", lambda x: x != 0)
    )
    sizes = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.size("embedding") == (sizes.n if sizes else 0))
    return rows.withColumn("row", F.monotonically_increasing_id())


def _matrix(vectors) -> np.ndarray:
    """Rows of doubles from an Arrow list column or a series of arrays."""
    if isinstance(vectors, (pa.Array, pa.ChunkedArray)):
        flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
        return flat.flatten().to_numpy().reshape(len(flat), -1)
    return np.stack(vectors)


def inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Row by row, added up in the order of the components, so that equal vectors score the same."""
    total = np.zeros(len(queries))
    for a, b in zip(queries.T, vectors.T):
        total += a * b
    return total


def best_of(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int):
    """Indexes of queries and vectors, and their scores: the k nearest of each query, of equal ones the least ids."""
    # Matrix products may add up in another order, so what lies this close to the k-th is scored again.
    slack = 1e-12 * np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max(initial=0)
    scores = queries @ vectors.T
    scores[query_ids[:, None] == ids] = -np.inf
    kth = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] > k else np.full(len(queries), -np.inf)
    q, v = np.nonzero((scores >= (kth - slack)[:, None]) & (scores > -np.inf))
    exact = inner_products(queries[q], vectors[v])
    order = np.lexsort((ids[v], -exact, q))
    q, v, exact = q[order], v[order], exact[order]
    place = np.arange(len(q)) - np.searchsorted(q, q)
    keep = place < k
    return q[keep], v[keep], exact[keep]


def fit_tree(vectors: DataFrame, n: int) -> Tree:
    """A tree for ``n`` vectors from the ``SAMPLE`` of them whose ids hash lowest."""
    rows = vectors.orderBy(F.xxhash64("vec_id", "embedding")).limit(SAMPLE).select("embedding").toArrow()
    sample = _matrix(rows["embedding"])
    tree = Tree()
    share = min(LEAF_SHARE, PART_VECTORS / n)
    tree.grow(sample, max(LEAF_SAMPLE, int(share * len(sample))), np.random.default_rng(0))
    return tree


def index_vectors(vectors: DataFrame, tree: Tree) -> DataFrame:
    """``vectors`` with each one's leaf."""

    def add_leaf(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("leaf", pa.array(tree.leaves_of(_matrix(batch.column("embedding")))))

    return vectors.mapInArrow(add_leaf, "vec_id long, embedding array<double>, row long, leaf long")


def calibrate(tree: Tree, index: DataFrame, queries: DataFrame, k: int, recall: float) -> int:
    """The fewest leaf visits with which a sample of queries finds ``recall`` of its true neighbours."""
    rows = queries.orderBy(F.xxhash64("vec_id", "row", F.lit(1))).limit(CALIBRATION).select("vec_id", "embedding").toArrow()
    asked, ids = _matrix(rows["embedding"]), rows["vec_id"].to_numpy()

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vec_ids = batch.column("vec_id").to_numpy()
            q, v, score = best_of(asked, ids, _matrix(batch.column("embedding")), vec_ids, k)
            yield pa.RecordBatch.from_arrays(
                [pa.array(q), pa.array(vec_ids[v]), batch.column("leaf").take(pa.array(v)), pa.array(score)], ["q", "vec_id", "leaf", "score"]
            )

    found = index.mapInArrow(nearest, "q long, vec_id long, leaf long, score double")
    truth = _top(found, ["q"], k).select("q", "leaf").toPandas()  # k rows for each sampled query
    order = {q: {leaf: i for i, leaf in enumerate(tree.visits(v, len(tree.centres)), 1)} for q, v in enumerate(asked)}
    needed = np.sort([order[q][leaf] for q, leaf in zip(truth["q"], truth["leaf"])])
    return int(needed[max(0, -(-int(recall * 1000) * len(needed) // 1000) - 1)]) if len(needed) else 1


def _top(found: DataFrame, query: list[str], k: int) -> DataFrame:
    """The k best rows of each query, with their rank."""
    best_first = Window.partitionBy(*query).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)


def _parts(counts: dict[int, int], most: int) -> Column:
    """The number of parts for the leaf of a row; the table has an entry for each leaf that holds over one part."""
    large = {leaf: -(-n // most) for leaf, n in counts.items() if n > most}
    if not large:
        return F.lit(1)
    table = F.create_map(*(F.lit(x) for pair in large.items() for x in pair))
    return F.coalesce(F.element_at(table, F.col("leaf")), F.lit(1))


def nearest(vectors: DataFrame, is_query: Column | str, k: int = 20, recall: float = 0.95) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the ``k`` nearest vectors found for each query.

    ``is_query`` picks the queries among ``vectors`` (vec_id, embedding).
    """
    rows = saved(usable(vectors), "vectors").where(F.col("vec_id").isNotNull())
    n = rows.count()
    queries = rows.where(is_query)
    if n == 0 or queries.isEmpty():
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    tree = fit_tree(rows, n)
    index = saved(index_vectors(rows, tree), "vector-index")
    visits = calibrate(tree, index, queries, k, recall)

    def routes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = [tree.visits(v, visits) for v in _matrix(batch.column("embedding"))]
            at = pa.array(np.repeat(np.arange(len(leaves)), [*map(len, leaves)]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").take(at), pa.array([x for own in leaves for x in own], pa.int64())], ["row", "leaf"]
            )

    routed = saved(queries.mapInArrow(routes, "row long, leaf long"), "vector-routes")
    # A row for each leaf, of which there are fewer than vectors in the sample.
    held, asked = ({r.leaf: r["count"] for r in t.groupBy("leaf").count().collect()} for t in (index, routed))
    vector_parts, query_parts = _parts(held, PART_VECTORS), _parts(asked, PART_QUERIES)

    def dealt(frame: DataFrame, own: str, own_parts: Column, other: str, other_parts: Column) -> DataFrame:
        part = F.pmod(F.xxhash64("row"), own_parts).cast("int")
        return frame.withColumn(own, part).withColumn(other, F.explode(F.sequence(F.lit(0), other_parts - 1)))

    targets = dealt(index, "v", vector_parts, "q", query_parts)
    asking = routed.join(queries.select("row", "vec_id", "embedding"), "row").withColumnRenamed("row", "query_row")
    asking = dealt(asking.withColumnRenamed("query_row", "row"), "q", query_parts, "v", vector_parts)
    asking = asking.select(F.col("leaf").alias("to_leaf"), F.col("v").alias("to_v"), F.col("q").alias("to_q"), "row", "vec_id", "embedding")

    def compare(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asking.empty or held.empty:
            return pd.DataFrame(columns=["query_id", "query_row", "vec_id", "score"])
        query_ids, ids = asking["vec_id"].to_numpy(), held["vec_id"].to_numpy()
        q, v, score = best_of(_matrix(asking["embedding"]), query_ids, _matrix(held["embedding"]), ids, k)
        return pd.DataFrame({"query_id": query_ids[q], "query_row": asking["row"].to_numpy()[q], "vec_id": ids[v], "score": score})

    found = asking.groupBy("to_leaf", "to_v", "to_q").cogroup(targets.groupBy("leaf", "v", "q")).applyInPandas(
        compare, "query_id long, query_row long, vec_id long, score double"
    )
    return _top(found, ["query_id", "query_row"], k).select("query_id", "rank", "vec_id", "score")

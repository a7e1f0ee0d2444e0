"""Approximate nearest neighbours by a forest of random-projection trees.

The trees are fitted on a bounded sample; every vector is then indexed in a
leaf of each tree.  A query walks all trees through one priority queue, nearest
split first, until it has enough leaves.  The vectors of those leaves are
scored exactly and the best are kept.  How many leaves are enough is measured:
some of the queries are compared with the whole table, and their true
neighbours tell how far a search has to go.  Equal vectors are indexed once with
their smallest ids, so a vector that fills the table costs no more than a rare
one.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlens.session import shared_dir
from airlens.sources.tables import read_table

# Vectors that the trees are fitted on, at most.  More of them allow smaller
# leaves in a larger table.
SAMPLE = 20_000
TREES = 8
LEAF_ROWS = 2_048
# Leaves that a query searches at least, and the share of true neighbours that
# it has to find; so many queries are compared with the whole table to see it.
SEARCH_LEAVES = 32
MIN_RECALL = 0.9
PROBES = 256
# A leaf is scored in parts of about this many vectors.
PART_ROWS = 4_096


class Forest:
    """Balanced trees; node ``i`` has the children ``2 i + 1`` and ``2 i + 2``."""

    def __init__(self, sample: np.ndarray, trees: int, depth: int, seed: int):
        rng = np.random.default_rng(seed)
        self.depth, self.trees = depth, trees
        self.normals = np.zeros((trees, 2**depth - 1, sample.shape[1]))
        self.cuts = np.zeros((trees, 2**depth - 1))
        for tree in range(trees):
            members = {0: np.arange(len(sample))}
            for node in range(2**depth - 1):
                rows = members.pop(node)
                normal = rng.normal(size=sample.shape[1])
                if len(rows) > 1:  # towards the difference of two members
                    a, b = sample[rng.choice(rows, 2, replace=False)]
                    normal = a - b if np.any(a != b) else normal
                normal /= np.linalg.norm(normal)
                place = sample[rows] @ normal
                self.normals[tree, node] = normal
                self.cuts[tree, node] = np.median(place) if len(rows) else 0.0
                right = place > self.cuts[tree, node]
                members[2 * node + 1], members[2 * node + 2] = rows[~right], rows[right]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        out = np.zeros((len(vectors), self.trees), dtype=np.int32)
        for tree in range(self.trees):
            node = np.zeros(len(vectors), dtype=np.int64)
            for _ in range(self.depth):
                place = np.einsum("ij,ij->i", vectors, self.normals[tree, node])
                node = 2 * node + 1 + (place > self.cuts[tree, node])
            out[:, tree] = node
        return out

    def search(self, vector: np.ndarray, leaves: int) -> list[tuple[int, int]]:
        """Up to ``leaves`` pairs (tree, leaf), nearest to the vector first."""
        place = self.normals @ vector - self.cuts
        queue = [(0.0, tree, 0) for tree in range(self.trees)]
        found, inner = [], 2**self.depth - 1
        while queue and len(found) < leaves:
            far, tree, node = heapq.heappop(queue)
            while node < inner:
                side = place[tree, node]
                near = 2 * node + 1 + int(side > 0)
                heapq.heappush(queue, (max(far, abs(side)), tree, 4 * node + 3 - near))
                node = near
            found.append((tree, node))
        return found


def _matrix(column: pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = np.asarray(column.flatten(), dtype=np.float64)
    return values.reshape(len(column), -1)


def usable(vector: Column) -> Column:
    """Not null or zero, and without null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def true_neighbours(distinct: DataFrame, probes: np.ndarray, k: int) -> DataFrame:
    """The ``k + 1`` best distinct vectors of each probe, out of all of them."""

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = None
        for batch in batches:
            if not batch.num_rows:
                continue
            there, copies = _matrix(batch.column("vector")), batch.column("copies").to_numpy()
            close = probes @ there.T
            at = np.argpartition(-close, min(k, len(there) - 1), axis=1)[:, : k + 1]
            new = np.take_along_axis(close, at, axis=1), there[at], copies[at]
            if top:
                new = tuple(np.concatenate(pair, axis=1) for pair in zip(top, new))
                at = np.argpartition(-new[0], min(k, new[0].shape[1] - 1), axis=1)[:, : k + 1]
                new = tuple(values[np.arange(len(probes))[:, None], at] for values in new)
            top = new
        if top:
            score, vector, copies = top
            probe = np.repeat(np.arange(len(probes), dtype=np.int32), score.shape[1])
            columns = [probe, score.ravel(), list(vector.reshape(len(probe), -1)), copies.ravel()]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["probe", "score", "vector", "copies"])

    rows = distinct.select("vector", F.size("ids").alias("copies"))
    order = Window.partitionBy("probe").orderBy(F.desc("score"))
    found = rows.mapInArrow(best, "probe int, score double, vector array<double>, copies int")
    return found.withColumn("nth", F.row_number().over(order)).filter(F.col("nth") <= k + 1)


def enough_leaves(forest: Forest, distinct: DataFrame, probes: np.ndarray, k: int) -> int:
    """How many leaves a query must search to find ``MIN_RECALL`` of its ``k`` nearest rows.

    The mean over the probes has to exceed it by three standard errors.
    """
    every = forest.trees * 2**forest.depth
    if every <= SEARCH_LEAVES or not len(probes):
        return SEARCH_LEAVES
    near = true_neighbours(distinct, probes, k).orderBy("probe", "nth").collect()
    leaves = forest.leaves(np.array([row["vector"] for row in near]))
    turn = np.zeros((forest.trees, 2 ** (forest.depth + 1)), dtype=np.int64)
    searched, left = -1, 0
    needs = np.zeros((len(probes), k + 1), dtype=np.int64)
    rows = np.zeros((len(probes), k + 1))
    for row, leaf in zip(near, leaves):
        probe = row["probe"]
        if probe != searched:
            searched, left = probe, k
            order = np.array(forest.search(probes[probe], every))
            turn[order[:, 0], order[:, 1]] = np.arange(1, every + 1)
        # Copies of a vector are rows of their own; the probe itself is none.
        copies = row["copies"] - np.array_equal(row["vector"], probes[probe])
        needs[probe, row["nth"] - 1] = turn[np.arange(forest.trees), leaf].min()
        rows[probe, row["nth"] - 1] = min(copies, left)
        left -= min(copies, left)
    rows /= np.maximum(rows.sum(axis=1, keepdims=True), 1)
    rows, needs = rows[rows.any(axis=1)], needs[rows.any(axis=1)]
    for enough in np.unique(np.maximum(needs, SEARCH_LEAVES)):
        recall = (rows * (needs <= enough)).sum(axis=1)
        if recall.mean() - 3 * recall.std() / len(recall) ** 0.5 >= MIN_RECALL:
            return int(enough)
    return SEARCH_LEAVES  # no probe has a neighbour


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding", seed: int = 0
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's nearest rows.

    Nearness is the largest inner product in double precision; ties go to the
    smaller id.  A query's own row is no candidate, but another row with the
    same id is.  Unusable vectors, and those of another length than most, take
    no part; without a usable query there are no rows.  Other columns are not
    read.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    rows = vectors.select(
        F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), is_query.alias("query")
    ).filter(usable(F.col("vector")))
    code = F.struct(F.xxhash64("vector").alias("a"), F.xxhash64(F.lit(seed), "vector").alias("b"))
    lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    rows = rows.filter(F.size("vector") == (lengths[0]["n"] if lengths else 0)).withColumn("code", code)

    # Distinct vectors with the k + 1 smallest ids of each; Spark applies the
    # limit before the shuffle as well.
    nth = F.row_number().over(Window.partitionBy("code").orderBy("id"))
    few = rows.select("code", "id", "vector").withColumn("nth", nth).filter(F.col("nth") <= k + 1)
    distinct = few.groupBy("code").agg(
        F.any_value("vector").alias("vector"), F.array_sort(F.collect_list("id")).alias("ids")
    ).checkpoint()
    queries = rows.filter("query").select("code", "id")
    asked = distinct.join(queries.select("code").distinct(), "code", "left_semi").select("code", "vector")

    probes = rows.filter("query").orderBy(F.xxhash64(F.lit(seed), "id", "vector")).limit(PROBES).select("vector").collect()
    if not probes:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")

    total = distinct.count()
    sample = [r["vector"] for r in distinct.orderBy("code").limit(SAMPLE).select("vector").collect()]
    depth = int(np.log2(max(1, min(total / LEAF_ROWS, len(sample) / 8))))
    forest = Forest(np.array(sample, dtype=np.float64).reshape(len(sample), -1), TREES, depth, seed)
    leaves = enough_leaves(forest, distinct, np.array([r["vector"] for r in probes], dtype=np.float64), k)
    parts = max(1, round(total / 2**depth / PART_ROWS))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            filed = forest.leaves(_matrix(batch.column("vector")))
            for tree in range(TREES):
                at = [pa.array(np.full(len(filed), tree, np.int32)), pa.array(filed[:, tree].copy())]
                yield pa.RecordBatch.from_arrays([*at, *batch.columns], names=["tree", "leaf", *batch.schema.names])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                some = batch.slice(start, 500)
                found = [forest.search(v, leaves) for v in _matrix(some.column("vector"))]
                row = np.repeat(np.arange(len(found)), [len(f) for f in found])
                at = np.array([pair for f in found for pair in f], dtype=np.int32).reshape(-1, 2)
                taken = some.take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(at[:, 0].copy()), pa.array(at[:, 1].copy()), *taken.columns],
                    names=["tree", "leaf", *batch.schema.names],
                )

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        """The best candidates of one part of a leaf for each of its queries."""
        names = ["query", "code", "score"]
        if not left.num_rows or not right.num_rows:
            return pa.table([pa.array([], f.type) for f in (left.schema.field("code"),) * 2] + [pa.array([], pa.float64())], names=names)
        there, asked = _matrix(left["vector"]), _matrix(right["vector"])
        rows, best = [], []
        for start in range(0, len(asked), 1000):
            close = asked[start : start + 1000] @ there.T
            n = min(k + 1, len(there))
            top = np.argpartition(-close, n - 1, axis=1)[:, :n]
            # Everything that ties with the last of them stays in.
            last = np.take_along_axis(close, top, axis=1).min(axis=1, keepdims=True)
            row, column = np.nonzero(close >= last - 1e-12)
            rows.append(row + start)
            best.append(column)
        row, column = np.concatenate(rows), np.concatenate(best)
        exact = np.einsum("ij,ij->i", asked[row], there[column])
        codes = [right["code"].combine_chunks().take(pa.array(row)), left["code"].combine_chunks().take(pa.array(column))]
        return pa.table([*codes, pa.array(exact)], names=names)

    kind = "struct<a: bigint, b: bigint>"
    schema = f"tree int, leaf int, code {kind}, vector array<double>"
    part = F.pmod(F.col("code.a"), F.lit(parts)).cast("int")
    filed = distinct.select("code", "vector").mapInArrow(index, schema).withColumn("part", part)
    wanted = asked.mapInArrow(search, schema).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    place = ["tree", "leaf", "part"]
    close = filed.groupBy(*place).cogroup(wanted.groupBy(*place)).applyInArrow(score, f"query {kind}, code {kind}, score double")

    # The best k + 1 distinct vectors hold the best k rows besides the query's own.
    close = close.groupBy("query", "code").agg(F.max("score").alias("score"))
    smallest = distinct.select("code", "ids")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.element_at("ids", 1))
    close = close.join(smallest, "code").withColumn("nth", F.row_number().over(order)).filter(F.col("nth") <= k + 1)
    pairs = queries.withColumnsRenamed({"code": "query", "id": "query_id"}).withColumn("row", F.monotonically_increasing_id())
    own = F.array_position("ids", F.col("query_id"))
    others = F.when(
        (F.col("code") == F.col("query")) & (own > 0),
        F.filter("ids", lambda x, i: i + 1 != own),
    ).otherwise(F.col("ids"))
    ranked = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return (
        pairs.join(close, "query")
        .select("row", "query_id", "score", F.explode(others).alias("vec_id"))
        .withColumn("rank", F.row_number().over(ranked))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest rows of every embedding whose id is divisible by 20."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)

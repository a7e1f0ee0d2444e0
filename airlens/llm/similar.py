"""Groups of near-duplicate texts by the Jaccard similarity of their word n-grams.

Every text becomes a set of hashed n-grams; texts with equal sets are one
class.  Classes that agree in a band of their signature share a bucket, and
each bucket is named by its smallest class, so that one block per name holds
all pairs that could be similar.  Inside a block the sets hang in a signature
tree, whose nodes hold the union of their token bitmaps and the range of their
sizes.  Two nodes are compared before what is below them: if even the largest
possible overlap is too small, all their pairs are skipped, and so are pairs
that are linked already.  What remains is compared exactly.

Bands are so many that a pair at the threshold shares none with a probability
below 1e-9; for sets up to about 350 n-grams it is certain to share one.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.llm.repeats import KEY, text_key
from airlens.llm.words import gram_hashes, mix, slices, span_hashes, text_buffer, word_bounds
from airlens.operators.geo import connected_components
from airlens.session import new_run_dir
from airlens.sources.tables import read_table

# Members of a block that are compared in one task, and under one leaf.
PART_ROWS = 2_000
LEAF_ROWS = 64
BITS = 2048
MISS = 1e-9

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Sorted distinct n-gram hashes of each text, A-Z read as a-z.

    A text with fewer words has one n-gram, its whole word sequence; one
    without words, or null, has none.
    """
    data, offsets = text_buffer(column)
    data = LOWER[data]
    starts, ends, owner = word_bounds(data, offsets)
    codes = span_hashes(data, starts, ends)
    grams = gram_hashes(codes, words)
    edges = np.searchsorted(owner, np.arange(len(offsets))).tolist()
    for start, end in zip(edges[:-1], edges[1:]):
        if end - start >= words:
            yield np.unique(grams[start : end - words + 1])
        else:
            yield gram_hashes(codes[start:end], end - start) if end > start else grams[:0]


def signature(grams: np.ndarray, rows: int, bands: int) -> np.ndarray:
    """Hash of each band that is not empty: the least n-grams of ``rows`` bins."""
    least = np.zeros(rows * bands, dtype=np.uint64)
    # Sorted input, written backwards: the smallest of a bin is written last.
    least[(mix(grams)[::-1] % np.uint64(rows * bands)).astype(np.int64)] = grams[::-1]
    least = least.reshape(bands, rows)
    scale = mix(np.arange(1, rows + 1)) | np.uint64(1)
    codes = mix((least * scale).sum(axis=1, dtype=np.uint64) + mix(np.arange(1, bands + 1)))
    return codes[least.any(axis=1)].view(np.int64)


class SignatureTree:
    """Links between sets of hashes with at least ``percent`` % in common."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        order = sorted(range(len(sets)), key=lambda i: (len(sets[i]), sets[i][0]))
        self.order, self.sets = order, [sets[i] for i in order]
        self.label = np.arange(len(sets))
        self.links: list[tuple[int, int]] = []
        self.nodes: dict[tuple[int, int], tuple[np.ndarray, int, int, int]] = {}
        self.leaves: dict[tuple[int, int], tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        self._build(0, len(sets))

    def _build(self, low: int, high: int) -> tuple[np.ndarray, int, int, int]:
        """Bitmap, least and most tokens, and most tokens beyond the bits they set."""
        if high - low <= LEAF_ROWS:
            bits = np.zeros((high - low, BITS), dtype=np.float32)
            for row, tokens in enumerate(self.sets[low:high]):
                bits[row, (tokens % np.uint64(BITS)).astype(np.int64)] = 1
            size = np.array([len(tokens) for tokens in self.sets[low:high]])
            extra = size - bits.sum(axis=1).astype(int)
            self.leaves[low, high] = (bits, size, extra)
            node = (np.packbits(bits.any(axis=0)).view(np.uint64), int(size.min()), int(size.max()), int(extra.max()))
        else:
            middle = (low + high) // 2
            a, b = self._build(low, middle), self._build(middle, high)
            node = (a[0] | b[0], min(a[1], b[1]), max(a[2], b[2]), max(a[3], b[3]))
        self.nodes[low, high] = node
        return node

    def _possible(self, a: tuple[int, int], b: tuple[int, int]) -> bool:
        bits_a, least_a, most_a, extra_a = self.nodes[a]
        bits_b, least_b, most_b, extra_b = self.nodes[b]
        overlap = int(np.bitwise_count(bits_a & bits_b).sum()) + min(extra_a, extra_b)
        overlap = min(overlap, most_a, most_b)
        return 100 * overlap >= self.percent * (least_a + least_b - overlap)

    def _compare(self, a: tuple[int, int], b: tuple[int, int]) -> None:
        """Link the sets under two leaves, exactly where their bitmaps allow it."""
        (bits_a, size_a, extra_a), (bits_b, size_b, extra_b) = self.leaves[a], self.leaves[b]
        overlap = (bits_a @ bits_b.T).astype(int) + np.minimum(extra_a[:, None], extra_b)
        overlap = np.minimum(overlap, np.minimum(size_a[:, None], size_b))
        x, y = np.nonzero(100 * overlap >= self.percent * (size_a[:, None] + size_b - overlap))
        x, y = x + a[0], y + b[0]
        while len(x):
            apart = self.label[x] != self.label[y]
            x, y = x[apart], y[apart]
            for i, j in zip(x.tolist(), y.tolist()):
                if self._similar(i, j):
                    self.links.append((self.order[i], self.order[j]))
                    self.label[self.label == self.label[j]] = self.label[i]
                    break
                x, y = x[1:], y[1:]

    def _similar(self, a: int, b: int) -> bool:
        x, y = self.sets[a], self.sets[b]
        at = np.minimum(np.searchsorted(x, y), len(x) - 1)
        both = int((x[at] == y).sum())
        return 100 * both >= self.percent * (len(x) + len(y) - both)

    def join(self) -> list[tuple[int, int]]:
        """Links that connect what any chain of similar sets connects."""
        whole = (0, len(self.sets))
        pairs = [(whole, whole)]
        while pairs:
            a, b = pairs.pop()
            labels = self.label[a[0] : a[1]]
            if (labels == self.label[b[0]]).all() and (self.label[b[0] : b[1]] == labels[0]).all():
                continue
            if a in self.leaves and b in self.leaves:
                self._compare(a, b)
            elif a == b:
                middle = (a[0] + a[1]) // 2
                left, right = (a[0], middle), (middle, a[1])
                # The halves first, so that links inside them save work across.
                pairs += [(left, right), (right, right), (left, left)]
            elif self._possible(a, b):
                if a in self.leaves or (b not in self.leaves and a[1] - a[0] < b[1] - b[0]):
                    a, b = b, a
                middle = (a[0] + a[1]) // 2
                pairs += [((middle, a[1]), b), ((a[0], middle), b)]
        return self.links


def similar_groups(
    docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key``, ``text_key``, ``n_shingles``, ``group`` and ``component_id`` of every row.

    Two rows link when the sets of their ``words``-word n-grams have at least
    ``percent`` % of their union in common; ``component_id`` is the smallest
    key reachable by links, ``group`` a code of all rows so reached.  Rows without words are linked with nothing.
    Repeated rows are linked; null keys are passed over for the smallest.
    """
    spark = docs.sparkSession
    share = percent / 100
    rows = max(1, int(log(0.4) / log(share))) if share < 1 else 1
    bands = ceil(log(MISS) / log(1 - min(share, 0.999) ** rows))
    # Sets below this size are similar only if they are equal.
    smallest = percent / (100 - percent) if percent < 100 else float("inf")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = list(shingle_sets(part.column("text"), words))
                size = np.array([len(s) for s in sets], dtype=np.int64)
                scale = np.uint64(0x9E3779B97F4A7C15)
                a = np.array([int((mix(s) * scale).sum(dtype=np.uint64)) for s in sets], dtype=np.uint64).view(np.int64)
                b = np.array([int(mix(s + scale).sum(dtype=np.uint64)) for s in sets], dtype=np.uint64).view(np.int64)
                found = [signature(s, rows, bands) if len(s) >= smallest else [] for s in sets]
                code = pa.StructArray.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])
                columns = [part.column("id"), part.column("key"), code, pa.array(size), pa.array(found, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "key", "code", "n", "bands"])

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = [s.tobytes() for s in shingle_sets(part.column("text"), words)]
                yield pa.RecordBatch.from_arrays([part.column("code"), pa.array(sets, pa.binary())], names=["code", "grams"])

    def link(block: pa.Table) -> pa.Table:
        codes = block["code"].combine_chunks()
        tree = SignatureTree([np.frombuffer(g, np.uint64) for g in block["grams"].to_pylist()], percent)
        tree.join()
        # All that hang together point to their smallest code, which saves rounds later.
        order = np.array(tree.order)
        a, b = (np.asarray(codes.field(i))[order] for i in (0, 1))
        at = np.lexsort((b, a, tree.label))
        first = np.append(True, tree.label[at][1:] != tree.label[at][:-1])
        least = at[np.flatnonzero(first)[np.cumsum(first) - 1]]
        ends = [codes.take(pa.array(order[rows[~first]])) for rows in (at, least)]
        return pa.table(ends, names=["src", "dst"])

    keyed = docs.select(docs[key].alias("id"), docs[text].alias("text"), text_key(text).alias("key"))
    folder = new_run_dir(spark, "signatures")
    kind = keyed.schema["id"].dataType.simpleString()
    signed = keyed.mapInArrow(sign, f"id {kind}, key {KEY}, code {KEY}, n long, bands array<long>")
    signed.write.parquet(folder)
    signed = spark.read.schema(signed.schema).parquet(folder)

    # Buckets of two or more classes; all their members meet under one name.
    spread = signed.select("code", F.explode("bands").alias("band"))
    buckets = spread.groupBy("band").agg(F.min("code").alias("name"), F.max("code").alias("last")).filter("name < last")
    members = spread.join(buckets.select("band", "name"), "band").select("name", "code").distinct().checkpoint()
    text_of = signed.groupBy("code").agg(F.min("key").alias("key"))
    text_of = text_of.join(members.select("code").distinct(), "code", "left_semi")
    sets = keyed.select("key", "text").join(text_of, "key").mapInArrow(collect, f"code {KEY}, grams binary")
    sets = sets.dropDuplicates(["code"])
    target = new_run_dir(spark, "shingle_sets")
    sets.write.parquet(target)
    sets = spark.read.schema(sets.schema).parquet(target)

    sizes = members.groupBy("name").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts"))
    placed = members.join(sizes, "name").withColumn("part", F.pmod(F.hash("code"), F.col("parts")))
    # The class that names a block is in all its parts.
    every = F.when(F.col("code") == F.col("name"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array("part"))
    first = placed.select("name", "code", F.explode(every).alias("part")).join(sets, "code")
    links = first.groupBy("name", "part").applyInArrow(link, f"src {KEY}, dst {KEY}").checkpoint()
    found = connected_components(links)

    # Members of a divided block that are not linked to its name yet meet all others.
    group = found.select(F.col("node").alias("code"), F.col("component").alias("own"))
    named = found.select(F.col("node").alias("name"), F.col("component").alias("common"))
    divided = placed.filter("parts > 1").join(group, "code", "left").join(named, "name", "left")
    apart = divided.filter(~F.coalesce(F.col("own") == F.col("common"), F.lit(False)) & (F.col("code") != F.col("name")))
    apart = apart.select("name", "parts", F.col("part").alias("other"), "code").checkpoint()
    rest = apart.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    asked = apart.select("name", "other").distinct()
    across = divided.join(asked, "name").select("name", "part", "other", "code")
    across = across.unionByName(rest.select("name", "part", "other", "code")).distinct().join(sets, "code")
    more = across.groupBy("name", "part", "other").applyInArrow(link, f"src {KEY}, dst {KEY}").checkpoint()
    if not more.isEmpty():
        stars = found.select(F.col("node").alias("src"), F.col("component").alias("dst"))
        found = connected_components(stars.unionByName(more))

    classes = signed.groupBy("code").agg(F.min("id").alias("least"))
    classes = classes.join(found.withColumnRenamed("node", "code"), "code", "left")
    classes = classes.withColumn("component", F.coalesce("component", "code"))
    least = classes.groupBy("component").agg(F.min("least").alias("component_id"))
    named = classes.join(least, "component").select("code", F.col("component").alias("group"), "component_id")
    return signed.join(named, "code").select(
        F.col("id").alias(key),
        F.col("key").alias("text_key"),
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("group")).alias("group"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document: 90 % of their three-word n-grams."""
    found = similar_groups(read_table(spark, folder, "documents"), words=3, percent=90)
    return found.select("doc_id", "n_shingles", "component_id")

"""Which windows of a text occur anywhere else, without comparing all texts.

A window is ``width`` consecutive units (words or bytes).  Equal windows have
the same smallest n-gram hash, their anchor, so texts are first searched for
anchors that occur twice or more.  Only around those are segments cut out: the
windows that share one anchor, with all their units.  Equal segments are merged
before anything else, which takes the weight out of large groups of copies.
Segments of one anchor then meet in a block, where a solver finds the windows
they have in common, and the finds travel back to the texts.

An anchor with very many different segments is not solved in one block; its
windows are grouped by their own hash instead, with the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.llm.words import BASE, BYTE_CODES, gram_hashes, mix, powers, slices, span_hashes, text_buffer, word_bounds
from airlens.session import new_run_dir

# An anchor with more occurrences than this is not solved in one block.
BLOCK_SEGMENTS = 5_000
# Bytes of segments that are solved together; the arrays over them stay in the processor's cache.
BLOCK_BYTES = 30_000
# Spark's setting that deletes shuffle files at the end of a query.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass
class Windows:
    """What is a unit, how wide a window is, and the length of the n-grams."""

    words: bool
    width: int
    gram: int

    def units(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Code, start, end and text index of every unit of a buffer of texts."""
        if self.words:
            starts, ends, owner = word_bounds(data, offsets)
            return span_hashes(data, starts, ends), starts, ends, owner
        at = np.arange(len(data))
        return BYTE_CODES[data], at, at + 1, np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))

    def runs(self, codes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First window, number of windows and anchor of each run.

        A run is the windows of one text that share one occurrence of their
        smallest n-gram, so equal windows have equal anchors.
        """
        n = len(codes) - self.width + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        grams = gram_hashes(codes, self.gram)
        low, span, want = grams, 1, self.width - self.gram + 1
        while span < want:  # minimum over a doubling span
            step = min(span, want - span)
            low = np.minimum(low[: len(low) - step], low[step:])
            span += step
        inside = owner[:n] == owner[self.width - 1 :]
        new = inside.copy()
        # The next window has another anchor if this one's leaves with its first unit.
        new[1:] &= ~inside[:-1] | (low[1:] != low[:-1]) | (grams[: n - 1] == low[:-1])
        first = np.flatnonzero(new)
        length = np.diff(np.append(np.cumsum(inside)[first] - 1, inside.sum()))
        return first, length, low[first].view(np.int64)


# Stands for a missing document id; it comes after all others.
NO_KEY = 2**63 - 1
KEY = "struct<a: bigint, b: bigint>"


def text_key(text: str = "text"):
    """128 bits that stand for a text."""
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))


def range_hashes(codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit hashes of the units in each range."""
    out = []
    for base in (BASE, BASE ^ 0x5DEECE66C):
        sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(codes * powers(base, len(codes)), out=sums[1:])
        scale = powers(pow(base, -1, 2**64), len(codes) + 1)
        out.append(mix((sums[end] - sums[start]) * scale[start] + (end - start).astype(np.uint64)).view(np.int64))
    return out[0], out[1]


# Finds of a solver: per segment, runs [start, end) of its windows that occur
# twice or more among the segments, and the smallest document id with them.
Solver = Callable[[list[bytes], np.ndarray, np.ndarray], list[list[tuple[int, int, int]]]]
FOUND = "array<struct<start: int, end: int, doc: bigint>>"


def runs_by_segment(values: np.ndarray, owner: np.ndarray, base: np.ndarray) -> list[list[tuple[int, int, int]]]:
    """Runs of equal values that are not negative, per segment from its ``base``."""
    out: list[list[tuple[int, int, int]]] = [[] for _ in base]
    if len(values):
        new = np.flatnonzero(np.append(True, (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])))
        ends = np.append(new[1:], len(values))
        kept = values[new] >= 0
        row = owner[new[kept]]
        found = zip(row.tolist(), (new[kept] - base[row]).tolist(), (ends[kept] - base[row]).tolist(), values[new[kept]].tolist())
        for segment, start, end, value in found:
            out[segment].append((start, end, value))
    return out


def recurring_anchors(docs: DataFrame, windows: Windows) -> DataFrame:
    """Per text (``a`` of its key) the anchors that recur: ``hits``, and ``hot`` ones among them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                codes, _, _, owner = windows.units(*text_buffer(part.column("text")))
                first, _, anchors = windows.runs(codes, owner)
                keys = np.asarray(part.column("a"))[owner[first]]
                yield pa.RecordBatch.from_arrays([pa.array(anchors), pa.array(keys)], names=["anchor", "a"])

    # Texts are searched and shuffled once: the count and the join both read this exchange, with all its columns.
    found = docs.select("text", "key.a").mapInArrow(run, "anchor long, a long").repartition("anchor")
    often = found.groupBy("anchor").agg(F.count("a").alias("count")).filter("count > 1")
    hot = F.when(F.col("count") > BLOCK_SEGMENTS, F.col("anchor"))
    both = found.join(often.hint("shuffle_hash"), "anchor")
    return both.groupBy("a").agg(F.collect_set("anchor").alias("hits"), F.collect_set(hot).alias("hot"))


def cut_segments(texts: DataFrame, windows: Windows, content: bool) -> DataFrame:
    """Segments around the ``hits`` of each text: either their place or their content.

    ``a`` and ``b`` hash the content.  A place is the text's ``row`` and the
    first unit; content comes with its anchor and the text's ``doc``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                data, offsets = text_buffer(part.column("text"))
                codes, starts, ends, owner = windows.units(data, offsets)
                base = np.searchsorted(owner, np.arange(part.num_rows))
                unit, length, anchors = windows.runs(codes, owner)
                kept = np.isin(anchors, np.asarray(part.column("hits").flatten()))
                unit, length, anchors = unit[kept], length[kept], anchors[kept]
                row, last = owner[unit], unit + length + windows.width - 2
                # Hash of the units, so words may be apart by any white space.
                a, b = range_hashes(codes, unit, last + 1)
                columns = {"a": a, "b": b}
                if content:
                    text = data.tobytes()
                    found = [text[s:e] for s, e in zip(starts[unit].tolist(), ends[last].tolist())]
                    if windows.words:
                        found = [b" ".join(f.split()) for f in found]
                    hot = np.isin(anchors, np.asarray(part.column("hot").flatten()))
                    columns |= {"doc": part.column("doc").take(pa.array(row)), "anchor": anchors, "hot": hot}
                    columns["content"] = pa.array(found, pa.binary())
                else:
                    columns |= {"row": part.column("row").take(pa.array(row)), "start": (unit - base[row]).astype(np.int32)}
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], names=list(columns))

    rest = "doc long, anchor long, hot boolean, content binary" if content else "row long, start int"
    return texts.select("row", "doc", "text", "hits", "hot").mapInArrow(run, f"a long, b long, {rest}")


def solve_blocks(segments: DataFrame, solve: Solver) -> DataFrame:
    """``a``, ``b`` and ``found`` of segments; those of one anchor meet in a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def solved(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(parts).combine_chunks()
            docs = table["doc"].fill_null(NO_KEY)
            found = solve(table["content"].to_pylist(), np.asarray(table["copies"]), np.asarray(docs))
            some = pa.array([i for i, runs in enumerate(found) if runs], pa.int64())
            rows = [[{"start": s, "end": e, "doc": d} for s, e, d in runs] for runs in found if runs]
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("doc", pa.int64())]))
            codes = [table[c].combine_chunks().take(some) for c in ("a", "b")]
            return pa.RecordBatch.from_arrays([*codes, pa.array(rows, kind)], names=["a", "b", "found"])

        # Rows come sorted by anchor; a block ends where an anchor does.
        held: list[pa.RecordBatch] = []
        size, last = 0, None
        for batch in batches:
            for part in slices(batch, "content", BLOCK_BYTES):
                anchors = np.asarray(part.column("anchor"))
                if size >= BLOCK_BYTES and anchors[-1] != last:
                    cut = int(np.searchsorted(anchors, last, side="right"))
                    yield solved([*held, part.slice(0, cut)])
                    part, held, size = part.slice(cut), [], 0
                held.append(part)
                size, last = size + part.nbytes, anchors[-1]
        if held:
            yield solved(held)

    together = segments.repartition("anchor").sortWithinPartitions("anchor")
    return together.mapInArrow(run, f"a long, b long, found {FOUND}")


def solve_windows(segments: DataFrame, windows: Windows) -> DataFrame:
    """As :func:`solve_blocks`, by grouping every window by its own hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "content"):
                codes, _, _, owner = windows.units(*text_buffer(part.column("content")))
                n = max(0, len(codes) - windows.width + 1)
                at = np.flatnonzero(owner[:n] == owner[windows.width - 1 :][:n])
                base = np.searchsorted(owner, np.arange(part.num_rows))[owner[at]]
                taken = part.select(["a", "b", "copies", "doc"]).take(pa.array(owner[at]))
                wa, wb = gram_hashes(codes, windows.width)[at], gram_hashes(codes[::-1], windows.width)[::-1][at]
                yield pa.RecordBatch.from_arrays(
                    [*taken.columns, pa.array(at - base, pa.int32()), pa.array(wa.view(np.int64)), pa.array(wb.copy().view(np.int64))],
                    names=["a", "b", "copies", "doc", "start", "wa", "wb"],
                )

    each = segments.select("a", "b", "copies", "doc", "content").mapInArrow(
        run, "a long, b long, copies long, doc long, start int, wa long, wb long"
    )
    often = each.groupBy("wa", "wb").agg(F.sum("copies").alias("n"), F.min("doc").alias("least")).filter("n > 1")
    one = F.struct("start", (F.col("start") + 1).alias("end"), F.coalesce("least", F.lit(NO_KEY)).alias("doc"))
    return each.join(often, ["wa", "wb"]).groupBy("a", "b").agg(F.sort_array(F.collect_list(one)).alias("found"))


class StepTables:
    """Tables that the steps of one job hand on, each in a new folder under the shared one.

    A step's shuffle files are deleted as soon as its table is written, and a
    table as soon as no later step reads it, so steps do not add up on disk.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.folders: dict[str, str] = {}

    def write(self, df: DataFrame, step: str) -> DataFrame:
        """``df`` as the table of ``step``, read back."""
        self.folders[step] = folder = new_run_dir(self.spark, step)
        before = self.spark.conf.get(CLEANUP)
        self.spark.conf.set(CLEANUP, "true")
        try:
            df.write.mode("errorifexists").option("compression", "zstd").parquet(folder)
        finally:
            self.spark.conf.set(CLEANUP, before)
        return self.spark.read.schema(df.schema).parquet(folder)

    def delete(self, step: str) -> None:
        """Delete the table of ``step``; a session without file access of its own leaves it in place."""
        jvm = getattr(self.spark, "_jvm", None)
        if jvm is not None:
            folder = jvm.org.apache.hadoop.fs.Path(self.folders.pop(step))
            folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def repeated_windows(docs: DataFrame, windows: Windows, solve: Solver) -> DataFrame:
    """The texts with repeats: ``key``, ``doc``, ``text`` and ``found``.

    ``found`` holds runs ``[start, end)`` of windows, by first unit, that occur
    twice or more in ``docs`` (``text``, ``doc``), each with the smallest
    ``doc`` that holds them.  Texts without any are left out, and rows of equal
    ``text`` and ``doc`` are returned once.
    """
    keyed = docs.select(F.col("doc").cast("long").alias("doc"), "text", text_key().alias("key"))
    tables = StepTables(docs.sparkSession)
    hits = tables.write(recurring_anchors(keyed, windows), "recurring_anchors")
    near = keyed.join(hits, F.col("key.a") == F.col("a")).select("key", "doc", "text", "hits", "hot")
    # Similar texts share their least anchor; side by side, their segments merge early.
    near = near.withColumn("least", F.array_min("hits")).hint("rebalance", "least").drop("least")
    near = tables.write(near.withColumn("row", F.monotonically_increasing_id()), "similar_texts")
    tables.delete("recurring_anchors")

    distinct = cut_segments(near, windows, content=True).groupBy("a", "b", "content").agg(
        F.min("anchor").alias("anchor"), F.max("hot").alias("hot"), F.count("*").alias("copies"), F.min("doc").alias("doc")
    )
    distinct = tables.write(distinct, "segments")
    found = solve_blocks(distinct.filter(~F.col("hot")), solve).unionByName(solve_windows(distinct.filter("hot"), windows))
    found = tables.write(found, "common_windows")
    tables.delete("segments")
    moved = F.transform(
        "found", lambda f: F.struct((f.start + F.col("start")).alias("start"), (f.end + F.col("start")).alias("end"), f.doc.alias("doc"))
    )
    back = cut_segments(near, windows, content=False).join(found, ["a", "b"]).select("row", moved.alias("found"))
    once = near.groupBy("key", "doc").agg(F.min("row").alias("row"))
    back = back.groupBy("row").agg(F.flatten(F.collect_list("found")).alias("found")).join(once.select("row"), "row", "left_semi")
    back = tables.write(back, "found_by_text")
    tables.delete("common_windows")
    return near.select("row", "key", "doc", "text").join(back, "row").drop("row")

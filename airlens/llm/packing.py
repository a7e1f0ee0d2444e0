"""Packing of tokenised documents into as few fixed-length sequences as possible.

A linear grouping scheme (Fernandez de la Vega and Lueker, 1981).  Large
lengths are split into groups of equal cardinality and rounded up to the
largest of their group; for these few sizes the best mix of configurations of
one sequence is a small linear programme, solved by column generation.  Actual
documents then take the places of the rounded ones, and the small documents
are best-fitted into what is left, longest first.

The plan only depends on how many pieces there are of each length, at most one
number per possible length, so it is made on Spark's driver whatever the number
of documents.  Spark counts the lengths, numbers the pieces of each length and
looks every piece up in the plan.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlens.llm.bpe import RANK_FILE, read_ranks, tokenizer_folder
from airlens.llm.coder import TextCoder
from airlens.llm.words import slices
from airlens.session import new_run_dir
from airlens.sources.tables import read_table

SEPARATOR = 0
END_OF_TEXT = "<|endoftext|>"
GROUPS = 16
# Lengths above this part of the capacity are large.
LARGE = 1 / 3

PIECES = "piece int, start long, length long, ids_crc32 long, part int, nth long"


def cut_pieces(
    docs: DataFrame, tokens: list[bytes], capacity: int, carry: tuple[str, ...] = ("doc_id",), text: str = "text"
) -> DataFrame:
    """One row per piece: ``carry`` columns and :data:`PIECES`.

    A document is its token ids and a closing separator; a null text is
    empty.  Only documents longer than ``capacity`` are cut, into full pieces
    after a first one that takes the rest.  ``nth`` numbers the pieces of one
    length inside the Spark partition ``part``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = TextCoder(tokens, {END_OF_TEXT: len(tokens)})
        seen = np.zeros(capacity + 1, dtype=np.int64)
        part = TaskContext.get().partitionId()
        for batch in batches:
            for few in slices(batch, "_text"):
                rows = []
                for row, value in enumerate(few.column("_text").to_pylist()):
                    ids = np.append(coder.encode(value or ""), np.uint32(SEPARATOR)).astype("<u4")
                    ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
                    for piece, end in enumerate(ends):
                        start = max(0, end - capacity) if piece else 0
                        rows.append((row, piece, start, end - start, zlib.crc32(ids[start:end]), part, seen[end - start]))
                        seen[end - start] += 1
                table = np.array(rows, dtype=np.int64)
                kept = few.select(list(carry)).take(pa.array(table[:, 0]))
                kinds = (np.int32, np.int64, np.int64, np.int64, np.int32, np.int64)
                columns = [pa.array(table[:, i + 1].astype(kind)) for i, kind in enumerate(kinds)]
                names = ["piece", "start", "length", "ids_crc32", "part", "nth"]
                yield pa.RecordBatch.from_arrays([*kept.columns, *columns], names=[*carry, *names])

    rows = docs.select(*carry, docs[text].alias("_text"))
    schema = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in carry)
    return rows.mapInArrow(run, f"{schema}, {PIECES}")


def best_configurations(sizes: list[int], demand: list[int], capacity: int) -> list[tuple[np.ndarray, int]]:
    """Configurations (pieces of each size) and how often to use each.

    Solves the linear programme of covering ``demand`` with the fewest
    configurations by column generation and rounds its solution down, so no
    size is used more often than demanded.
    """
    n = len(sizes)
    columns = np.diag([max(1, capacity // size) for size in sizes]).astype(float)
    need = np.array(demand, dtype=float)
    while True:
        use = np.linalg.solve(columns, need)
        price = np.linalg.solve(columns.T, np.ones(n))
        # The most valuable configuration at these prices: a knapsack.
        value, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
        for room in range(1, capacity + 1):
            value[room], last[room] = value[room - 1], -1
            options = [(value[room - size] + worth, i) for i, (size, worth) in enumerate(zip(sizes, price)) if size <= room]
            if options and max(options)[0] > value[room] + 1e-12:
                value[room], last[room] = max(options)
        if value[capacity] <= 1 + 1e-7:
            break
        entering, room = np.zeros(n), capacity
        while room > 0:
            if last[room] < 0:
                room -= 1
            else:
                entering[last[room]] += 1
                room -= sizes[last[room]]
        change = np.linalg.solve(columns, entering)
        ratios = np.where(change > 1e-9, np.maximum(use, 0) / np.where(change > 1e-9, change, 1), np.inf)
        columns[:, int(np.argmin(ratios))] = entering
    return [(columns[:, i].astype(int), int(use[i] + 1e-9)) for i in range(n) if use[i] >= 1 - 1e-9]


def plan_packing(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Places for ``counts[length]`` pieces of each length.

    Rows ``(length, first, number, bin, offset)``: the pieces of this length
    numbered from ``first`` go to consecutive sequences from ``bin`` on, one
    each, at ``offset``.
    """
    runs: list[tuple[int, int, int, int, int]] = []
    placed = dict.fromkeys(counts, 0)
    bins = 0
    # Runs of sequences (first, number) by free room, and the rooms in order.
    free: dict[int, list[tuple[int, int]]] = {}
    rooms: list[int] = []

    def put(length: int, number: int, first_bin: int, used: int) -> None:
        runs.append((length, placed[length], number, first_bin, used))
        placed[length] += number

    def leave(room: int, first_bin: int, number: int) -> None:
        if room and number:
            if room not in free:
                free[room] = []
                insort(rooms, room)
            free[room].append((first_bin, number))

    large = [length for length in sorted(counts, reverse=True) if length > capacity * LARGE]
    total = sum(counts[length] for length in large)
    if total:
        # Groups of equal cardinality; a length may be shared by two groups.
        groups: list[list[list[int]]] = [[]]
        share, room = -(-total // GROUPS), -(-total // GROUPS)
        for length in large:
            left = counts[length]
            while left:
                if not room:
                    groups.append([])
                    room = share
                taken = min(left, room)
                groups[-1].append([length, taken])
                left, room = left - taken, room - taken
        sizes = [group[0][0] for group in groups]
        demand = [sum(number for _, number in group) for group in groups]
        for configuration, times in best_configurations(sizes, demand, capacity):
            # Sequences of this configuration as runs of equal fill.
            filled = [(bins, times, 0)]
            bins += times
            for group, number in enumerate(configuration):
                for _ in range(number):
                    after = []
                    for first, many, used in filled:
                        while many and groups[group]:
                            length, there = groups[group][0]
                            taken = min(many, there)
                            put(length, taken, first, used)
                            after.append((first, taken, used + length))
                            first, many = first + taken, many - taken
                            groups[group][0][1] -= taken
                            if not groups[group][0][1]:
                                groups[group].pop(0)
                        if many:
                            after.append((first, many, used))
                    filled = after
            for first, many, used in filled:
                leave(capacity - used, first, many)

    # Everything else: best fit, longest first.
    for length in sorted(counts, reverse=True):
        left = counts[length] - placed[length]
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                number = min(left, -(-left // (capacity // length)))
                leave(capacity, bins, number)
                bins += number
                continue
            room = rooms[at]
            first, many = free[room].pop()
            if not free[room]:
                del free[room]
                rooms.pop(at)
            taken = min(left, many)
            put(length, taken, first, capacity - room)
            leave(room, first + taken, many - taken)
            leave(room - length, first, taken)
            left -= taken
    return np.array(sorted(runs), dtype=np.int64).reshape(-1, 5)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` (as :func:`cut_pieces` returns them, written) with a place each.

    Adds ``sequence_id`` and ``offset``; sequences are filled without gaps.
    """
    counted = pieces.groupBy("part", "length").count()
    counts = {r["length"]: r["total"] for r in counted.groupBy("length").agg(F.sum("count").alias("total")).collect()}
    plan = plan_packing(counts, capacity)
    key = plan[:, 0] << 40 | plan[:, 1]
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counted.select("part", "length", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    columns = [c for c in pieces.columns if c not in ("part", "nth")]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = (np.asarray(batch.column(c)) for c in ("length", "_number"))
            run = plan[np.searchsorted(key, length << 40 | number, side="right") - 1]
            found = [pa.array(run[:, 3] + number - run[:, 1]), pa.array(run[:, 4])]
            yield pa.RecordBatch.from_arrays([*map(batch.column, columns), *found], names=[*columns, "sequence_id", "offset"])

    numbered = pieces.join(starts, ["part", "length"]).select(*columns, (F.col("nth") + F.col("before")).alias("_number"))
    schema = ", ".join(f"`{c}` {pieces.schema[c].dataType.simpleString()}" for c in columns)
    return numbered.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def pack_texts(docs: DataFrame, capacity: int = 2048, tokenizers: str | None = None) -> DataFrame:
    """Pieces of ``docs`` (``doc_id``, ``text``) and their places in sequences.

    Repeated rows are packed each; other columns are not read; an empty table
    gives no piece.  Pieces are written once to the shared folder.
    """
    spark = docs.sparkSession
    tokens = read_ranks(os.path.join(tokenizer_folder(tokenizers), RANK_FILE))
    cut = cut_pieces(docs, tokens, capacity)
    folder = new_run_dir(spark, "pieces")
    cut.write.parquet(folder)
    return pack_pieces(spark.read.schema(cut.schema).parquet(folder), capacity)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into sequences of 2048 tokens."""
    return pack_texts(read_table(spark, folder, "documents"))

"""How often tokens of two tokenizers stand for the same text.

Both tokenizers cut a text at byte offsets.  Offsets where both cut divide it
into groups, and every token of one side is linked with every token of the
other inside its group.  The count of an id pair is the number of documents
that hold it linked.

Counting spills to compressed runs.  A task collects the pair-document records
of a block of documents, partitions them by the first id and writes one sorted
run per partition with the number of documents of each pair.  The runs of a
partition are merged by a heap, first id by first id, so the highest count of
an id is known as soon as its pairs are summed, and the totals flow back to the
runs in the order of their pairs.  A run holds a pair once however many of its
documents do, so frequent ids weigh no more than rare ones.
"""

from __future__ import annotations

import hashlib
import heapq
import os
from collections.abc import Iterator
from itertools import groupby
from math import isqrt

import numpy as np
import pyarrow as pa
import sentencepiece
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.llm.bpe import RANK_FILE, read_ranks, tokenizer_folder
from airlens.llm.coder import TextCoder
from airlens.llm.words import slices
from airlens.session import new_run_dir
from airlens.sources.tables import read_table

PIECE_FILE = "piece_bpe_32k.model"
# A run is written when its block of documents has so many records.
RUN_RECORDS = 1 << 20
# Ids take 20 bits each in a packed pair, under the number of their partition.
ID_BITS = 20
ID_MASK = (1 << ID_BITS) - 1
# In a group with more token pairs, equal tokens are counted before they are paired.
PAIRED_DIRECTLY = 64

MEASURES = "n_a long, n_b long, n_groups long, n_links long"
RESULT = f"{MEASURES}, n_best long, count_sum long, groups_sha256 string"


def piece_bytes(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes that each id of a piece vocabulary stands for."""
    return [
        bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
        for i, piece in enumerate(model.id_to_piece(list(range(model.get_piece_size()))))
    ]


def starts_of(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes) - sizes


class Side:
    """The tokens of one tokenizer over several texts laid end to end."""

    def __init__(self, ids: list[np.ndarray], lengths: np.ndarray):
        self.ids = np.concatenate(ids).astype(np.int64)
        self.sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        self.ends = np.cumsum(lengths[self.ids])
        self.times = np.ones(len(self.ids), dtype=np.int64)

    def cut(self, other: np.ndarray, n_bytes: int) -> None:
        """Number the groups: a group ends where ``other`` has an end as well."""
        marks = np.zeros(n_bytes + 1, dtype=bool)
        marks[other] = True
        self.last = marks[self.ends]
        self.group = np.cumsum(self.last) - self.last
        self.per_group = np.bincount(self.group)

    def count_equal(self, crowded: np.ndarray) -> None:
        """Replace equal tokens of a crowded group by one with its number."""
        inside = crowded[self.group]
        keys, times = np.unique(self.group[inside] << ID_BITS | self.ids[inside], return_counts=True)
        group = np.concatenate([self.group[~inside], keys >> ID_BITS])
        order = np.argsort(group, kind="stable")
        self.group = group[order]
        self.ids = np.concatenate([self.ids[~inside], keys & ID_MASK])[order]
        self.times = np.concatenate([self.times[~inside], times])[order]
        self.per_group = np.bincount(self.group)


class Aligner:
    """Groups and links of texts under two tokenizers."""

    def __init__(self, tokens: list[bytes], model: bytes):
        self.coder = TextCoder(tokens)
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.pieces = piece_bytes(self.model)
        self.lengths = [np.fromiter(map(len, side), np.int64, len(side)) for side in (tokens, self.pieces)]
        size = max(len(tokens), len(self.pieces))
        self.written = [f"{i}{mark}" for mark in ",|;" for i in range(size)]
        self.size = size

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Measures per text, digests, and links as text number, packed pair and times."""
        measures, digests = np.zeros((len(texts), 4), dtype=np.int64), [""] * len(texts)
        none = np.zeros(0, dtype=np.int64)
        rows, a_ids, b_ids = [], [], []
        filled = [i for i, text in enumerate(texts) if text]
        for i, b in zip(filled, self.model.encode([texts[i] for i in filled], num_threads=1)):
            written = f" {texts[i]}"
            if b"".join(map(self.pieces.__getitem__, b)) == written.encode():
                rows.append(i)
                a_ids.append(self.coder.encode(written))
                b_ids.append(np.array(b, dtype=np.int64))
        if not rows:
            return measures, digests, none, none, none
        a, b = (Side(ids, lengths) for ids, lengths in zip((a_ids, b_ids), self.lengths))
        n_bytes = int(a.ends[-1])
        a.cut(b.ends, n_bytes)
        b.cut(a.ends, n_bytes)
        owner = np.repeat(np.arange(len(rows)), a.sizes)[a.last]
        links = a.per_group * b.per_group
        n_groups = np.bincount(owner, minlength=len(rows))
        found = [a.sizes, b.sizes, n_groups, np.add.reduceat(links, starts_of(n_groups))]
        measures[rows] = np.stack(found, axis=1)
        for i, digest in zip(rows, self._digests(a, b)):
            digests[i] = digest

        crowded = links > PAIRED_DIRECTLY
        if crowded.any():
            a.count_equal(crowded)
            b.count_equal(crowded)
        repeats = b.per_group[a.group]
        left = np.repeat(np.arange(len(a.ids)), repeats)
        right = np.arange(len(left)) + np.repeat(starts_of(b.per_group)[a.group] - starts_of(repeats), repeats)
        text = np.array(rows)[owner[a.group[left]]]
        keys = text << 2 * ID_BITS | a.ids[left] << ID_BITS | b.ids[right]
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        times = np.add.reduceat((a.times[left] * b.times[right])[order], first)
        keys = keys[first]
        return measures, digests, keys >> 2 * ID_BITS, keys & ((1 << 2 * ID_BITS) - 1), times

    def _digests(self, a: Side, b: Side) -> Iterator[str]:
        """SHA-256 of the ids of each text, written group by group: ``a1,a2|b1;a3|b2``."""
        start = starts_of(a.per_group + b.per_group)
        codes = np.empty(len(a.ids) + len(b.ids), dtype=np.int64)
        a_last = np.concatenate([a.group[1:] != a.group[:-1], [True]])
        at = start[a.group] + np.arange(len(a.ids)) - starts_of(a.per_group)[a.group]
        codes[at] = a.ids + self.size * a_last
        at = (start + a.per_group)[b.group] + np.arange(len(b.ids)) - starts_of(b.per_group)[b.group]
        codes[at] = b.ids + 2 * self.size * b.last
        end = 0
        for n in (a.sizes + b.sizes).tolist():
            parts = map(self.written.__getitem__, codes[end : end + n].tolist())
            yield hashlib.sha256("".join(parts)[:-1].encode()).hexdigest()
            end += n


class RunBlock:
    """The documents of one block and the records that become its runs."""

    def __init__(self, n_parts: int):
        self.n_parts = n_parts
        self.rows: list[tuple[list[pa.Array], np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]] = []
        self.n_records = 0

    def add(self, carried: list[pa.Array], found: tuple) -> None:
        self.rows.append((carried, *found))
        self.n_records += len(found[2])

    def write(self, run: int, names: list[str], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        """Rows of the documents, then one row per run of the block."""
        pairs = np.concatenate([row[4] for row in self.rows])
        part = (pairs >> ID_BITS) % self.n_parts
        keys, place, n_docs = np.unique(part << 2 * ID_BITS | pairs, return_inverse=True, return_counts=True)
        start = 0
        for carried, measures, digests, text, pairs, times in self.rows:
            offsets = np.searchsorted(text, np.arange(len(digests) + 1)).astype(np.int32)
            lists = [
                pa.ListArray.from_arrays(offsets, values.astype(np.int32))
                for values in (place[start : start + len(pairs)], times)
            ]
            columns = dict(zip(names, carried)) | dict(zip(["n_a", "n_b", "n_groups", "n_links"], measures.T.copy()))
            yield fill(schema, len(digests), columns | {"groups_sha256": digests, "links": lists[0], "times": lists[1], "run": [run] * len(digests)})
            start += len(pairs)
        parts, first = np.unique(keys >> 2 * ID_BITS, return_index=True)
        heads, bodies = [], []
        for low, high in zip(first, [*first[1:], len(keys)]):
            ids, sizes = np.unique(keys[low:high] >> ID_BITS & ID_MASK, return_counts=True)
            body = np.stack([keys[low:high] & ID_MASK, n_docs[low:high]], axis=1)
            heads.append(compress(np.stack([ids, sizes], axis=1)))
            bodies.append(compress(body))
        if len(parts):
            yield fill(schema, len(parts), {"run": [run] * len(parts), "part": parts, "head": heads, "body": bodies})


def compress(numbers: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor().compress(numbers.astype("<u4").tobytes())


def fill(schema: pa.Schema, n: int, columns: dict) -> pa.RecordBatch:
    """A batch of ``n`` rows with nulls in the columns that are not given."""
    arrays = []
    for field in schema:
        values = columns.get(field.name)
        if values is None:
            arrays.append(pa.nulls(n, field.type))
        else:
            arrays.append(values.cast(field.type) if isinstance(values, pa.Array) else pa.array(values, field.type))
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def read_run(number: int, head: bytes, body: bytes) -> Iterator[tuple[int, int, np.ndarray]]:
    """First ids of a run in order, each with its second ids and their numbers of documents."""
    ids = np.frombuffer(zstandard.ZstdDecompressor().decompress(head), "<u4").reshape(-1, 2)
    stream = zstandard.ZstdDecompressor().stream_reader(body)
    for first, size in ids.tolist():
        yield first, number, np.frombuffer(stream.read(8 * size), "<u4").reshape(-1, 2)


def merge_runs(table: pa.Table) -> pa.Table:
    """Total counts for every run of one partition, in the order of the run's pairs.

    The count of a pair that no other pair of its first id exceeds is negative.
    """
    runs = [read_run(i, *row) for i, row in enumerate(zip(table["head"].to_pylist(), table["body"].to_pylist()))]
    totals: list[list[np.ndarray]] = [[] for _ in runs]
    for _, group in groupby(heapq.merge(*runs), key=lambda entry: entry[0]):
        entries = list(group)
        together = np.concatenate([pairs for _, _, pairs in entries]).astype(np.int64)
        _, place = np.unique(together[:, 0], return_inverse=True)
        counts = np.bincount(place, weights=together[:, 1]).astype(np.int64)
        counts[counts == counts.max()] *= -1
        ends = np.cumsum([len(pairs) for _, _, pairs in entries])[:-1]
        for (_, number, _), part in zip(entries, np.split(counts[place], ends)):
            totals[number].append(part)
    lists = pa.array([np.concatenate(parts) for parts in totals], pa.list_(pa.int64()))
    return pa.table({"run": table["run"], "part": table["part"], "totals": lists})


def align_texts(
    docs: DataFrame, tokens: list[bytes], model: bytes, carry: tuple[str, ...] = ("doc_id",), text: str = "text"
) -> DataFrame:
    """Groups, links and corpus-wide counts of every document: ``carry`` columns, then :data:`RESULT`.

    ``tokens`` is a byte-level vocabulary, read with a space before the text;
    ``model`` a serialised piece vocabulary that adds this space itself.
    ``n_best`` numbers the links whose count is the highest of their first id,
    ties included, and ``count_sum`` adds up the counts of all links.  A text
    that is null, empty or altered by a tokenizer has zeros and an empty digest.
    Repeated rows are documents of their own.  ``carry`` may not name a column
    of the result; other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    rows = docs.select(*carry, docs[text].alias("_text"))
    n_parts = min(len(tokens), 64 + 8 * isqrt(rows.rdd.getNumPartitions()))
    names = [f"carry_{i}" for i in range(len(carry))]
    kinds = [rows.schema[c].dataType.simpleString() for c in carry]
    carried = ", ".join(f"{n} {kind}" for n, kind in zip(names, kinds))
    extra = "groups_sha256 string, links array<int>, times array<int>, run long, part int, head binary, body binary"

    def spill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block = Aligner(tokens, model), RunBlock(n_parts)
        run, schema = TaskContext.get().partitionId() << 32, None
        for batch in batches:
            for few in slices(batch, "_text"):
                columns = [few.column(i) for i in range(len(carry))]
                if schema is None:
                    longs = [(n, pa.int64()) for n in ("n_a", "n_b", "n_groups", "n_links")]
                    lists = [(n, pa.list_(pa.int32())) for n in ("links", "times")]
                    schema = pa.schema(
                        [(n, c.type) for n, c in zip(names, columns)] + longs + [("groups_sha256", pa.string())] + lists
                        + [("run", pa.int64()), ("part", pa.int32()), ("head", pa.binary()), ("body", pa.binary())]
                    )
                block.add(columns, aligner.align(few.column("_text").to_pylist()))
                if block.n_records >= RUN_RECORDS:
                    yield from block.write(run, names, schema)
                    run, block = run + 1, RunBlock(n_parts)
        if block.rows:
            yield from block.write(run, names, schema)

    def add_totals(found: pa.Table, totals: pa.Table) -> pa.Table:
        totals = totals.sort_by("part")
        counts = np.concatenate([np.zeros(0, np.int64), *[c.values.to_numpy()[c.offsets[0].as_py() : c.offsets[-1].as_py()] for c in totals["totals"].chunks]])
        links, times = (found[c].combine_chunks() for c in ("links", "times"))
        offsets = links.offsets.to_numpy()
        counts = counts[links.flatten().to_numpy()]
        times = times.flatten().to_numpy().astype(np.int64)

        def per_row(values: np.ndarray) -> np.ndarray:
            sums = np.concatenate([[0], np.cumsum(values)])
            return sums[offsets[1:] - offsets[0]] - sums[offsets[:-1] - offsets[0]]

        columns = {c: found[c] for c in [*names, "n_a", "n_b", "n_groups", "n_links"]}
        columns |= {"n_best": per_row(times * (counts < 0)), "count_sum": per_row(times * np.abs(counts))}
        return pa.table(columns | {"groups_sha256": found["groups_sha256"]})

    target = new_run_dir(spark, "alignment")
    spilled = rows.mapInArrow(spill, f"{carried}, {MEASURES}, {extra}")
    spilled.write.option("compression", "zstd").parquet(target)
    spilled = spark.read.schema(spilled.schema).parquet(target)
    runs = spilled.filter(F.col("part").isNotNull()).select("run", "part", "head", "body")
    totals = runs.groupBy("part").applyInArrow(merge_runs, "run long, part int, totals array<long>")
    found = spilled.filter(F.col("part").isNull()).drop("part", "head", "body")
    result = found.groupBy("run").cogroup(totals.groupBy("run")).applyInArrow(add_totals, f"{carried}, {RESULT}")
    return result.toDF(*carry, *[c for c in result.columns if c not in names])


def align_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Alignment of the byte-level and the piece vocabulary over all documents."""
    tokenizers = tokenizer_folder()
    with open(os.path.join(tokenizers, PIECE_FILE), "rb") as file:
        model = file.read()
    return align_texts(read_table(spark, folder, "documents"), read_ranks(os.path.join(tokenizers, RANK_FILE)), model)

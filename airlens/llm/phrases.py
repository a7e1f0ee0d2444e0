"""Removal of word passages that occur more than once.

Repeated windows are confirmed among segments that share an anchor.  The
passages they form are compiled into Aho-Corasick automata, one per block of
segments, and every segment is streamed through its automaton to locate each
occurrence, whole or in part of a longer text.  All occurrences are removed,
the first included.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.llm.repeats import KEY, Windows, repeated_windows, runs_by_segment, text_key
from airlens.llm.words import WORD_PATTERN, covered, gram_hashes, slices, text_buffer, word_bounds
from airlens.sources.tables import read_table

WIDTH = 35
GRAM = 8


def locate_passages(segments: list[bytes], copies: np.ndarray, docs: np.ndarray, windows: Windows) -> list[list[tuple[int, int, int]]]:
    """Runs of repeated windows per segment, found by one automaton."""
    data, offsets = text_buffer(pa.array(segments, pa.binary()))
    codes, starts, ends, owner = windows.units(data, offsets)
    base = np.searchsorted(owner, np.arange(len(segments)))
    n = len(codes) - windows.width + 1
    if n <= 0:
        return [[] for _ in segments]
    # Confirm: windows with two or more occurrences, and the passages they form.
    at = np.flatnonzero(owner[:n] == owner[windows.width - 1 :])
    _, which = np.unique(gram_hashes(codes, windows.width)[at], return_inverse=True)
    often = np.bincount(which, weights=copies[owner[at]]) > 1
    confirmed = np.full(len(codes), -1)
    confirmed[at[often[which]]] = 0
    passages = ahocorasick.Automaton()
    for segment, runs in enumerate(runs_by_segment(confirmed, owner, base)):
        for start, end, _ in runs:
            first, last = base[segment] + start, base[segment] + end + windows.width - 2
            passages.add_word(" " + data[starts[first] : ends[last]].tobytes().decode("latin-1") + " ", int(last - first + 1))
    if not len(passages):
        return [[] for _ in segments]
    passages.make_automaton()
    # Stream: a line break keeps matches inside one segment.
    stream = " " + " \n ".join(s.decode("latin-1") for s in segments) + " "
    matches = np.array(list(passages.iter(stream)), dtype=np.int64).reshape(-1, 2)
    word_end = ends + 1 + 3 * owner
    last = np.searchsorted(word_end, matches[:, 0])
    first = last - matches[:, 1] + 1
    located = np.zeros(len(codes) + 1, dtype=np.int64)
    np.add.at(located, first, 1)
    np.add.at(located, last - windows.width + 2, -1)
    return runs_by_segment(np.where(np.cumsum(located)[:-1] > 0, 0, -1), owner, base)


def remove_passages(docs: DataFrame, width: int = WIDTH, text: str = "text") -> DataFrame:
    """Texts that lose words: ``key`` (see ``text_key``), ``kept`` and ``n_removed``.

    A word goes when a window of ``width`` words over it also starts anywhere
    else, in the same text or another.  The remaining words are joined by one
    space.  Each different text is returned once; one without such words, or
    null, is not returned.  Repeated rows are copies of each other.
    """
    windows = Windows(words=True, width=width, gram=min(GRAM, width))

    def solve(segments: list[bytes], copies: np.ndarray, doc: np.ndarray) -> list[list[tuple[int, int, int]]]:
        return locate_passages(segments, copies, doc, windows)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                data, offsets = text_buffer(part.column("text"))
                starts, ends, owner = word_bounds(data, offsets)
                edges = np.searchsorted(owner, np.arange(part.num_rows + 1))
                spans = part.column("found").flatten()
                row = np.repeat(edges[:-1], np.asarray(part.column("found").value_lengths()))
                first, last = np.asarray(spans.field("start")) + row, np.asarray(spans.field("end")) + row
                gone = covered(first, last + width - 1 - first, len(owner))
                whole, kept, removed = data.tobytes(), [], []
                for start, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
                    words = start + np.flatnonzero(~gone[start:end])
                    kept.append(b" ".join([whole[s:e] for s, e in zip(starts[words].tolist(), ends[words].tolist())]).decode())
                    removed.append(end - start - len(words))
                columns = [part.column("key"), pa.array(kept, pa.string()), pa.array(removed, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "kept", "n_removed"])

    found = repeated_windows(docs.select(docs[text].alias("text"), F.lit(0).alias("doc")), windows, solve)
    return found.select("key", "text", "found").mapInArrow(cut, f"key {KEY}, kept string, n_removed long")


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without its repeated passages, as counts and a digest."""
    docs = read_table(spark, folder, "documents")
    changed = remove_passages(docs).select("key", "n_removed", F.sha2("kept", 256).alias("digest"))
    words = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(f"({WORD_PATTERN})"))
    own = docs.select(
        "doc_id", text_key().alias("key"), F.size(words).cast("long").alias("n_words"), F.sha2(F.array_join(words, " "), 256).alias("own")
    )
    return own.join(changed, "key", "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), F.coalesce("digest", "own").alias("kept_sha256")
    )

"""Drawing documents that resemble a target collection.

Texts are bags of hashed features: runs of one to three consecutive words,
each in the bucket of its CRC-32.  A bucket's gain is the logarithm of its
share in the target over its share in the documents; a document's weight is
the sum of gains of its features.  With Gumbel noise added, taking the highest
scores draws documents without replacement in proportion to the exponential of
their weight (importance resampling).

An Aho-Corasick automaton over known words, each between two delimiters, finds
the words of whole texts and emits the CRC and byte length of each.  The CRC of
a run of words follows from those of its words, so no run is ever put together
as text.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.llm.words import per_text, slices
from airlens.operators.change import row_number_over
from airlens.session import new_run_dir
from airlens.sources.tables import read_table

BUCKETS = 10_000
MIN_WORDS = 20
DRAWN_PCT = 5
SEED = 42
SLICE_BYTES = 1 << 20
# The dictionary of a task takes words up to this length until it holds so many
# letters; all other words are hashed one by one.
KNOWN_WORD_BYTES = 64
DICTIONARY_BYTES = 1 << 20

# Lower-cases A-Z and turns every other ASCII character but digits and letters
# into a space; bytes of non-ASCII characters stay.
NORMAL = bytes(
    b if b >= 0x80 or chr(b).isdigit() or 0x61 <= b <= 0x7A else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256)
)


def crc_steps() -> np.ndarray:
    """``steps[k, j, b]``: the CRC register ``b << 8 * j`` after ``2 ** k`` zero bytes."""
    one = np.array([zlib.crc32(bytes([b]), 0xFFFFFFFF) ^ 0xFFFFFFFF for b in range(256)], dtype=np.uint32)
    start = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32)[:, None])
    steps = [(start >> 8) ^ one[start & 0xFF]]
    for _ in range(31):
        steps.append(advance(steps[-1], steps[-1]))
    return np.stack(steps)


def advance(crc: np.ndarray, step: np.ndarray) -> np.ndarray:
    return step[0][crc & 0xFF] ^ step[1][crc >> 8 & 0xFF] ^ step[2][crc >> 16 & 0xFF] ^ step[3][crc >> 24]


STEPS = crc_steps()


def joined_crc(left: np.ndarray, right: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC of two strings, one after the other, from theirs and the second one's length."""
    out = left.copy()
    for k in range(int(length.max(initial=0)).bit_length()):
        chosen = np.flatnonzero(length >> k & 1)
        out[chosen] = advance(out[chosen], STEPS[k])
    return out ^ right


class WordScanner:
    """Finds the words of texts by an automaton that learns them on the way."""

    def __init__(self):
        self.automaton = ahocorasick.Automaton()
        self.waiting: dict[bytes, int] = {}
        self.room = DICTIONARY_BYTES
        self.size = 0

    def _learn(self) -> None:
        """Take the waiting words into the automaton once they are worth a rebuild."""
        if len(self.waiting) > self.size // 4:
            for word, payload in self.waiting.items():
                self.automaton.add_word(f" {word.decode('latin-1')} ", payload)
            self.automaton.make_automaton()
            self.size += len(self.waiting)
            self.waiting = {}

    def scan(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, CRC and length of every word of a normalised text between two spaces."""
        inside = np.frombuffer(text, dtype=np.uint8) != 0x20
        starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
        ends = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
        payloads = np.zeros(len(starts), dtype=np.int64)
        if self.size:
            found = np.fromiter(self.automaton.iter(text.decode("latin-1")), dtype=[("end", "i8"), ("payload", "i8")])
            payloads[np.searchsorted(ends, found["end"])] = found["payload"]
        # A payload holds a length, so it is never 0.
        for i in np.flatnonzero(payloads == 0).tolist():
            word = text[starts[i] : ends[i]]
            payload = self.waiting.get(word)
            if payload is None:
                payload = len(word) << 32 | zlib.crc32(word)
                if len(word) <= min(KNOWN_WORD_BYTES, self.room):
                    self.waiting[word] = payload
                    self.room -= len(word)
            payloads[i] = payload
        self._learn()
        return starts, (payloads & 0xFFFFFFFF).astype(np.uint32), payloads >> 32


def bucket_features(scanner: WordScanner, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words per text, and the text number and bucket of every feature."""
    parts = [(text or b"").translate(NORMAL) for text in texts]
    offsets = np.cumsum([1, *[len(part) + 1 for part in parts]])
    starts, crc, length = scanner.scan(b" ".join([b"", *parts, b""]))
    owner = np.searchsorted(offsets, starts, side="right") - 1
    spaced = joined_crc(np.full(len(crc), zlib.crc32(b" "), dtype=np.uint32), crc, length)
    owners, buckets, runs = [owner], [crc % BUCKETS], crc
    for n in (1, 2):
        runs = joined_crc(runs[: max(0, len(crc) - n)], spaced[n:], length[n:] + 1)
        whole = owner[: len(runs)] == owner[n:]
        owners.append(owner[: len(runs)][whole])
        buckets.append(runs[whole] % BUCKETS)
    return per_text(owner, len(texts)), np.concatenate(owners), np.concatenate(buckets).astype(np.int64)


def feature_counts(texts: DataFrame, text: str = "text", min_words: int = MIN_WORDS) -> tuple[np.ndarray, int]:
    """Features in every bucket over all rows, and the number of texts with ``min_words`` words.

    Each task counts its own texts, so one row per bucket and task is shuffled.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner, counts = WordScanner(), np.zeros(BUCKETS + 1, dtype=np.int64)
        for batch in batches:
            for part in slices(batch, "_text", SLICE_BYTES):
                n_words, _, buckets = bucket_features(scanner, part.column("_text").to_pylist())
                counts[:BUCKETS] += np.bincount(buckets, minlength=BUCKETS)
                counts[BUCKETS] += np.count_nonzero(n_words >= min_words)
        filled = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(counts[filled])], names=["bucket", "n"])

    rows = texts.select(texts[text].cast("binary").alias("_text")).mapInArrow(run, "bucket long, n long")
    counts = np.zeros(BUCKETS + 1, dtype=np.int64)
    for row in rows.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts[:BUCKETS], int(counts[BUCKETS])


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares, rounded down."""
    in_source, in_target = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    ratios = ((t + 1.0) * in_source / ((s + 1.0) * in_target) for s, t in zip(source.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], dtype=np.int64)


def gumbel_noise(key: object, seed: int) -> int:
    """Thousandths of a draw from the Gumbel distribution that depends on key and seed alone."""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    return math.floor(-1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 4294967296)))


def score_texts(docs: DataFrame, gains: np.ndarray, key: str = "doc_id", text: str = "text", seed: int = SEED) -> DataFrame:
    """``key``, ``n_words``, ``n_features``, ``weight`` and ``score`` of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = WordScanner()
        for batch in batches:
            for part in slices(batch, "_text", SLICE_BYTES):
                n_words, owner, buckets = bucket_features(scanner, part.column("_text").to_pylist())
                weight = per_text(owner, part.num_rows, gains[buckets])
                noise = np.fromiter((gumbel_noise(k, seed) for k in part.column(0).to_pylist()), np.int64, part.num_rows)
                columns = [n_words, per_text(owner, part.num_rows), weight, weight + noise]
                names = [key, "n_words", "n_features", "weight", "score"]
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, columns)], names=names)

    rows = docs.select(key, docs[text].cast("binary").alias("_text"))
    kind = rows.schema[key].dataType.simpleString()
    return rows.mapInArrow(run, f"`{key}` {kind}, n_words long, n_features long, weight long, score long")


def resample(
    docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", pct: int = DRAWN_PCT,
    min_words: int = MIN_WORDS, seed: int = SEED,
) -> DataFrame:
    """Draw ``pct`` percent of the texts with ``min_words`` words or more towards ``target``.

    One row per document with ``n_features``, ``weight``, ``score`` and
    ``rank``: 1, 2, 3... for the drawn ones by score, ties by ``key``, and null
    for the rest.  A null or blank text has no features and weight 0.  Repeated
    rows count and are drawn one by one; rows without a key share their noise.
    An empty target gives every text the gains of an even spread.  Other
    columns are not read.
    """
    source, n_eligible = feature_counts(docs, text, min_words)
    gains = bucket_gains(source, feature_counts(target, text, min_words)[0])
    folder = new_run_dir(docs.sparkSession, "resampling")
    scored = score_texts(docs, gains, key, text, seed)
    scored.write.parquet(folder)
    scored = docs.sparkSession.read.schema(scored.schema).parquet(folder)
    order = [(F.col("n_words") >= min_words).desc(), F.col("score").desc(), F.col(key).asc()]
    drawn = pct * n_eligible // 100
    place = F.col("_place")
    return row_number_over(scored, order, "_place").select(
        key, "n_features", "weight", "score", F.when(place <= drawn, place).alias("rank"), "n_words"
    )


def resample_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents drawn towards the texts of the benchmark."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))

"""Byte-level BPE encoding and decoding.

A text is cut into pieces by a split pattern and each piece is merged on its
own, lowest rank first, leftmost on ties.  A segment tree over the byte
positions of a piece holds in its root the leftmost pair of lowest rank; a
merge updates the leaves of the merged pair and its live neighbours and their
ancestors, so it costs the logarithm of the piece's length.  The trees of all
new pieces of a batch with about the same length are worked on together, as
the columns of one numpy array.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.llm.words import slices
from airlens.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
# The split pattern that belongs to the rank file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

NONE = np.int64(2**62)
CACHED_PIECES = 400_000
TREES_BYTES = 1 << 18


def tokenizer_folder(folder: str | None = None) -> str:
    """The folder of the tokenizer files: the argument, else ``TOKENIZER_DIR``."""
    return folder or os.environ["TOKENIZER_DIR"]


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file, in order of their ids."""
    with open(path, "rb") as file:
        pairs = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, file))
    if [rank for rank, _ in pairs] != list(range(len(pairs))):
        raise ValueError(f"Ranks in {path} have gaps")
    return [token for _, token in pairs]


class PairMerger:
    """Merges the bytes of pieces by the ranks of a vocabulary."""

    def __init__(self, tokens: list[bytes]):
        self.ids = {token: i for i, token in enumerate(tokens)}
        self.byte_ids = np.array([self.ids[bytes([b])] for b in range(256)], dtype=np.int64)
        pairs = {}
        for token, rank in self.ids.items():
            for cut in range(1, len(token)):
                left, right = self.ids.get(token[:cut]), self.ids.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.keys = np.array(sorted(pairs), dtype=np.int64)
        self.ranks = np.array([pairs[k] for k in self.keys.tolist()], dtype=np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NONE)

    def encode(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece as little-endian unsigned 32-bit integers."""
        out: list[bytes] = [b""] * len(pieces)
        groups: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            whole = self.ids.get(piece)
            if whole is not None:
                out[i] = whole.to_bytes(4, "little")
            else:
                groups.setdefault(max(len(piece) - 1, 1).bit_length(), []).append(i)
        for level, members in groups.items():
            step = max(1, TREES_BYTES >> level)
            for k in range(0, len(members), step):
                part = members[k : k + step]
                for i, ids in zip(part, self._merge([pieces[i] for i in part], 1 << level)):
                    out[i] = ids
        return out

    def _merge(self, pieces: list[bytes], size: int) -> Iterator[bytes]:
        """Pieces of at most ``size`` bytes (a power of two), one tree each."""
        n = len(pieces)
        lengths = np.fromiter(map(len, pieces), np.int64, n)
        flat = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        row = np.repeat(np.arange(n), lengths)
        column = np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        ids = np.full((n, size), -1, dtype=np.int64)
        ids[row, column] = self.byte_ids[flat]
        # Live neighbours; ``size`` stands for no neighbour on the right, -1 on
        # the left.  All arrays are indexed flat: base + position.
        right = np.tile(np.arange(1, size + 1), n)
        base = np.arange(n) * size
        right[base + lengths - 1] = size
        left = np.tile(np.arange(-1, size - 1), n)
        ids = ids.ravel()

        def leaf(base: np.ndarray, at: np.ndarray) -> np.ndarray:
            """rank * size + position, so the minimum is the leftmost of lowest rank."""
            after = right[base + at]
            there = after < size
            rank = self.pair_ranks(ids[base + at], ids[base + np.where(there, after, 0)])
            return np.where(there & (rank < NONE), rank * size + at, NONE)

        tree = np.full((n, 2 * size), NONE, dtype=np.int64)
        tree[row, size + column] = leaf(row * size, column)
        width = size
        while width > 1:
            below = tree[:, width : 2 * width]
            width //= 2
            tree[:, width : 2 * width] = np.minimum(below[:, 0::2], below[:, 1::2])
        tree = tree.ravel()

        def put(base: np.ndarray, at: np.ndarray, value: np.ndarray | np.int64) -> None:
            """Update a leaf of each tree and its ancestors."""
            top, node = 2 * base, at + size
            tree[top + node] = value
            for _ in range(size.bit_length() - 1):
                pair = top + (node & ~1)
                node = node >> 1
                tree[top + node] = np.minimum(tree[pair], tree[pair + 1])

        live = base[tree[2 * base + 1] < NONE]
        while len(live):
            rank, at = np.divmod(tree[2 * live + 1], size)
            gone = right[live + at]
            after = right[live + gone]
            ids[live + at], ids[live + gone] = rank, -1
            right[live + at] = after
            has = after < size
            left[(live + after)[has]] = at[has]
            put(live, gone, NONE)
            put(live, at, leaf(live, at))
            before = left[live + at]
            has = before >= 0
            put(live[has], before[has], leaf(live[has], before[has]))
            live = live[tree[2 * live + 1] < NONE]
        ids = ids.reshape(n, size)
        kept = ids >= 0
        ends = np.cumsum(kept.sum(axis=1)) * 4
        packed = ids[kept].astype("<u4").tobytes()
        start = 0
        for end in ends.tolist():
            yield packed[start:end]
            start = end


def encode_texts(
    docs: DataFrame, tokens: list[bytes], pattern: str = PATTERN, carry: tuple[str, ...] = ("doc_id",), text: str = "text"
) -> DataFrame:
    """Token ids of whole texts: the ``carry`` columns and ``ids`` (binary).

    ``ids`` are little-endian unsigned 32-bit integers; a null or empty text
    has none.  No special tokens are read from or added to the text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger, split = PairMerger(tokens), regex.compile(pattern)
        known: dict[str, bytes] = {}
        for batch in batches:
            for part in slices(batch, "_text"):
                texts = [split.findall(t or "") for t in part.column("_text").to_pylist()]
                if len(known) > CACHED_PIECES:
                    known.clear()
                new = list({piece for pieces in texts for piece in pieces if piece not in known})
                known.update(zip(new, merger.encode([piece.encode() for piece in new])))
                ids = [b"".join([known[piece] for piece in pieces]) for pieces in texts]
                columns = [part.column(c) for c in carry] + [pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=[*carry, "ids"])

    rows = docs.select(*carry, docs[text].alias("_text"))
    schema = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in carry)
    return rows.mapInArrow(run, f"{schema}, ids binary")


def decode_ids(encoded: DataFrame, tokens: list[bytes], ids: str = "ids") -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that its ids stand for; null ids give none."""
    columns = [c for c in encoded.columns if c != "decoded"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            decoded = [
                b"".join([tokens[i] for i in np.frombuffer(x or b"", "<u4").tolist()])
                for x in batch.column(ids).to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([*map(batch.column, columns), pa.array(decoded, pa.binary())], names=[*columns, "decoded"])

    rows = encoded.select(*columns)
    schema = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in columns)
    return rows.mapInArrow(run, f"{schema}, decoded binary")


def encode_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token count and digests of ids and of decoded bytes for every document."""
    tokens = read_ranks(os.path.join(tokenizer_folder(tokenizers), RANK_FILE))
    coded = decode_ids(encode_texts(read_table(spark, folder, "documents"), tokens), tokens)
    return coded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

"""Words, lines and rolling hashes of many texts at once, in numpy.

A column of texts arrives from Arrow as one byte buffer with offsets.  The
functions here split and hash that buffer with array operations, so no text
or word becomes a Python object.  A word is a run of bytes other than space
and the control characters 0x09 to 0x0D.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Texts are worked on in slices of about so many bytes, which bounds memory and
# keeps the arrays over a slice in the processor's cache.
SLICE_BYTES = 100_000

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the splitmix64 finaliser), a bijection."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 2**64)


# Powers up to this exponent are computed once for all slices of a task.
KEPT_POWERS = 2 * SLICE_BYTES
kept_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    if n <= KEPT_POWERS and base in kept_powers:
        return kept_powers[base][:n]
    out = np.full(max(n, KEPT_POWERS), base, dtype=np.uint64)
    out[0] = 1
    out = np.multiply.accumulate(out)
    kept_powers[base] = out[:KEPT_POWERS].copy()
    return out[:n]


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch with about ``limit`` bytes of text each.

    A single longer text is a part of its own.
    """
    _, offsets = text_buffer(batch.column(column))
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        end = min(max(end, start + 1), batch.num_rows)
        yield batch.slice(start, end - start)
        start = end


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the ``n + 1`` offsets; null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offset_buffer, data = column.buffers()
    kind = np.int64 if wide else np.int32
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offset_buffer, dtype=kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text index of every word; words never cross texts."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~SPACE[data]
    change = np.diff(inside)
    starts, ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    # A text that ends in a word and one that starts with a word touch in the
    # buffer: cut the runs at the offsets between texts.
    cuts = np.unique(offsets[1:-1])
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    if len(cuts):
        cuts = cuts[(inside[cuts] == 1) & (inside[cuts + 1] == 1)]
        starts = np.sort(np.concatenate([starts, cuts]), kind="stable")
        ends = np.sort(np.concatenate([ends, cuts]), kind="stable")
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span; equal bytes give equal hashes."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_CODES[data] * powers(BASE, len(data)), out=sums[1:])
    scale = powers(INVERSE, len(data) + 1)
    return mix((sums[ends] - sums[starts]) * scale[starts] + (ends - starts).astype(np.uint64))


def gram_hashes(codes: np.ndarray, n: int) -> np.ndarray:
    """Hash of ``codes[i : i + n]`` for every full window."""
    if len(codes) < n:
        return np.zeros(0, np.uint64)
    # The polynomial over a window as a difference of prefix sums.
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * powers(BASE, len(codes)), out=sums[1:])
    return mix((sums[n:] - sums[:-n]) * powers(INVERSE, len(codes) - n + 1))


def within(owner: np.ndarray, n: int) -> np.ndarray:
    """Whether the window of ``n`` units at each position stays in one text."""
    return owner[: len(owner) - n + 1] == owner[n - 1 :] if len(owner) >= n else np.zeros(0, dtype=bool)


def covered(starts: np.ndarray, n: int | np.ndarray, length: int) -> np.ndarray:
    """Positions under at least one of the windows ``[start, start + n)``."""
    edges = np.bincount(starts, minlength=length + 1).astype(np.int64)
    edges -= np.bincount(starts + n, minlength=length + 1)[: length + 1]
    return np.cumsum(edges[:length]) > 0


def per_text(owner: np.ndarray, n_texts: int, weights: np.ndarray | None = None) -> np.ndarray:
    """Count, or sum of weights, per text as integers."""
    if weights is None:
        return np.bincount(owner, minlength=n_texts).astype(np.int64)
    # Float sums of integers are exact below 2**53.
    return np.bincount(owner, weights=weights, minlength=n_texts).astype(np.int64)


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Masks: value occurs twice or more; value occurred at an earlier index."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later = np.zeros(len(keys), dtype=bool)
    first = np.zeros(len(keys), dtype=bool)
    later[order[1:]] = same
    first[order[:-1]] = same
    return later | first, later

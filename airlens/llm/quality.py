"""Quality rules on repetition inside a text.

Rolling hashes of word n-grams of several lengths are compared within each
text, in numpy over whole batches, to measure how many characters lie inside
repeated n-grams and repeated lines.  A text passes when it is long enough,
not mostly made of repeated three-word windows, and below every coverage
limit.  The work is one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airlens.llm.words import (
    SPACE,
    covered,
    gram_hashes,
    mix,
    per_text,
    repeated,
    slices,
    span_hashes,
    text_buffer,
    within,
    word_bounds,
)
from airlens.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEAT_WORDS_PCT = 50
# n-gram lengths, and the largest share of a text's word characters that may
# lie inside n-grams, or inside lines, that occurred earlier in the text.  One
# repeated line in a short text stays below it.
GRAM_LENGTHS = (5, 6, 7, 8, 9, 10)
MAX_REPEATED_SHARE = 0.20

SYMBOL = np.zeros(256, dtype=bool)
SYMBOL[list(b"#*$%&|<>")] = True

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "dup_line_share double, dup_gram_share double, base_failed boolean, kept boolean"
)


def measure(column: pa.Array) -> dict[str, np.ndarray]:
    """The columns of :data:`MEASURES` for a column of texts."""
    data, offsets = text_buffer(column)
    n = len(offsets) - 1
    starts, ends, owner = word_bounds(data, offsets)
    n_words = per_text(owner, n)

    def count(mask: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(mask)])
        return total[offsets[1:]] - total[offsets[:-1]]

    char = (data & 0xC0) != 0x80
    letters = char & ~SPACE[data]
    word_chars = count(letters)
    total = np.concatenate([[0], np.cumsum(letters)])
    size = total[ends] - total[starts]

    # Lines end at \n or at the end of their text.
    breaks = np.flatnonzero(data == 0x0A)
    line_start = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    line_start = line_start[line_start < len(data)]
    line_end = np.concatenate([line_start[1:], [len(data)]]) if len(line_start) else line_start
    line_end = line_end - ((line_end > line_start) & (data[line_end - 1] == 0x0A)) if len(line_start) else line_end
    line_size = total[line_end] - total[line_start]
    has_word = line_size > 0
    line_start, line_end, line_size = line_start[has_word], line_end[has_word], line_size[has_word]
    line_owner = np.searchsorted(offsets, line_start, side="right") - 1
    _, again = repeated(span_hashes(data, line_start, line_end) ^ mix(line_owner + 1))
    n_dup_lines = per_text(line_owner[again], n)
    share = np.maximum(word_chars, 1)
    line_share = per_text(line_owner[again], n, line_size[again]) / share

    codes = span_hashes(data, starts, ends)
    place = mix(owner + 1)
    fits = np.flatnonzero(within(owner, 3))
    both, later = repeated(gram_hashes(codes, 3)[fits] ^ place[fits])
    n_repeat = per_text(owner[covered(fits[both], 3, len(owner))], n)

    # A longer n-gram can only repeat where its first three words do.
    kept = n_words >= 0
    worst = np.zeros(n)
    candidates = fits[both]
    for length in GRAM_LENGTHS:
        inside = within(owner, length)
        candidates = candidates[candidates < len(inside)]
        candidates = candidates[inside[candidates]]
        both, later = repeated(gram_hashes(codes, length)[candidates] ^ place[candidates])
        under = covered(candidates[later], length, len(owner))
        gram_share = per_text(owner[under], n, size[under]) / share
        kept &= gram_share <= MAX_REPEATED_SHARE
        worst = np.maximum(worst, gram_share)
        candidates = candidates[both]
    base_failed = (n_words < MIN_WORDS) | (100 * n_repeat > MAX_REPEAT_WORDS_PCT * n_words)
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": count(SYMBOL[data]),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": n_repeat,
        "dup_line_share": line_share,
        "dup_gram_share": worst,
        "base_failed": base_failed,
        "kept": kept & (line_share <= MAX_REPEATED_SHARE) & ~base_failed,
    }


def quality_rules(docs: DataFrame, carry: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """Measures and verdict per row: the ``carry`` columns, then :data:`MEASURES`.

    A null or blank text has no words, so it fails.  Repeated rows are judged
    one by one.  ``carry`` may not name a measure; other columns of ``docs``
    are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text"):
                found = measure(part.column("_text"))
                columns = [part.column(c) for c in carry] + [pa.array(v) for v in found.values()]
                yield pa.RecordBatch.from_arrays(columns, names=[*carry, *found])

    rows = docs.select(*carry, docs[text].alias("_text"))
    schema = StructType([*(rows.schema[c] for c in carry), *StructType.fromDDL(MEASURES)])
    return rows.mapInArrow(run, schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures and the verdict of every document."""
    return quality_rules(read_table(spark, folder, "documents"))

"""Document lengths in flat token files that carry no index.

A flat token file is nothing but token ids, one document after another, each
closed by a separator id.  Files are read as blocks that cut documents
anywhere.  A vectorised search finds the separators of each block; a prefix
scan over the blocks of a file (their token counts and last separators) then
stitches documents that cross block boundaries, however many blocks they span.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlens.session import shared_dir

# The scan runs over spans of so many blocks first and then inside each span,
# so no task has to hold all blocks of a very large file.
SPAN_BLOCKS = 1024


def find_separators(blocks: DataFrame, separator: int, width: int) -> DataFrame:
    """``file``, ``block``, its number of tokens and the positions of separators."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ends = [], []
            for data in batch.column("tokens").to_pylist():
                tokens = np.frombuffer(data or b"", dtype=f"<u{width}")
                sizes.append(len(tokens))
                ends.append(np.flatnonzero(tokens == separator))
            columns = [pa.array(sizes, pa.int64()), pa.array(ends, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("file"), batch.column("block"), *columns], names=["file", "block", "size", "ends"]
            )

    kind = blocks.schema["file"].dataType.simpleString()
    return blocks.select("file", F.col("block").cast("long").alias("block"), "tokens").mapInArrow(
        run, f"file {kind}, block long, size long, ends array<long>"
    )


def _before(rows: DataFrame, name: str, value: Column, merge, start: int) -> DataFrame:
    """``rows`` with ``name``: ``value`` merged over all earlier blocks of the file."""
    across = Window.partitionBy("file").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("file", "span").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    spans = rows.groupBy("file", "span").agg(merge(value).alias("_all"))
    spans = spans.select("file", "span", merge("_all").over(across).alias("_spans"))
    both = F.array_compact(F.array(F.lit(start), "_spans", "_inside"))
    total = F.array_max(both) if merge is F.max else F.aggregate(both, F.lit(0).cast("long"), lambda a, b: a + b)
    # Null-safe: a missing file name is a file of its own.
    spans = spans.select(F.col("file").alias("_file"), F.col("span").alias("_span"), "_spans")
    same = rows["file"].eqNullSafe(spans["_file"]) & (rows["span"] == spans["_span"])
    return rows.withColumn("_inside", merge(value).over(within)).join(spans, same).withColumn(name, total).drop("_file", "_span", "_spans", "_inside")


def count_tokens(blocks: DataFrame, separator: int, width: int = 2) -> DataFrame:
    """One row per document: ``file``, ``document`` (from 0), ``start``, ``n_tokens``.

    ``blocks`` holds ``file``, ``block`` (its order) and ``tokens``: unsigned
    little-endian ids of ``width`` bytes.  Separators are not counted; two in a
    row close an empty document; tokens after the last one are a document too.
    Null tokens are an empty block, and other columns are not read.
    """
    shared_dir(blocks.sparkSession)
    found = find_separators(blocks, separator, width).withColumn("span", F.floor(F.col("block") / SPAN_BLOCKS)).checkpoint()
    placed = _before(found, "offset", F.col("size"), F.sum, 0)
    placed = _before(placed, "documents", F.size("ends").cast("long"), F.sum, 0)
    own_last = F.col("offset") + F.array_max("ends")
    placed = _before(placed, "last", own_last, F.max, -1)
    closed = placed.select("file", "offset", "documents", "last", "ends", F.posexplode("ends").alias("i", "end"))
    previous = F.when(F.col("i") == 0, F.col("last")).otherwise(F.col("offset") + F.get("ends", F.col("i") - 1))
    closed = closed.select(
        "file",
        (F.col("documents") + F.col("i")).alias("document"),
        (previous + 1).alias("start"),
        (F.col("offset") + F.col("end") - previous - 1).alias("n_tokens"),
    )
    rest = placed.groupBy("file").agg(
        F.sum(F.size("ends")).alias("document"), F.coalesce(F.max(own_last) + 1, F.lit(0)).alias("start"), F.sum("size").alias("end")
    )
    rest = rest.filter("end > start").select("file", "document", "start", (F.col("end") - F.col("start")).alias("n_tokens"))
    return closed.unionByName(rest)

"""Uniform random shuffle of a table into shards of exact size.

Rows are permuted inside each input partition.  A communication matrix says
how many rows of each partition go to each shard: a multivariate
hypergeometric draw, so every assignment of rows to shards with the given
sizes is equally likely.  Rows then travel to their shard and are permuted
again (Sanders, 1998).  Only Spark expressions touch rows; the matrix, one
line per input partition, is drawn on Spark's driver.
"""

from __future__ import annotations

import random
from math import exp, lgamma

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlens.session import new_run_dir
from airlens.sources.tables import read_table

# The second permutation numbers rows in pieces of about this many rows, so no
# task has to hold a whole shard.
PIECE_ROWS = 10_000


def hypergeometric(rng: random.Random, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` items taken without putting back are good ones.

    Inversion from the mode outwards: the expected number of steps is about
    the standard deviation.
    """
    low, high = max(0, draws - bad), min(good, draws)
    if low == high:
        return low
    mode = min(max((draws + 1) * (good + 1) // (good + bad + 2), low), high)

    def choose(n: int, k: int) -> float:
        return lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1)

    at_mode = exp(choose(good, mode) + choose(bad, draws - mode) - choose(good + bad, draws))
    left = rng.random() - at_mode
    down = up = mode
    p_down = p_up = at_mode
    while left > 0:
        moved = False
        if up < high:
            p_up *= (good - up) * (draws - up) / ((up + 1) * (bad - draws + up + 1))
            up += 1
            left -= p_up
            moved = p_up > 0
            if left <= 0:
                return up
        if down > low:
            p_down *= down * (bad - draws + down) / ((good - down + 1) * (draws - down + 1))
            down -= 1
            left -= p_down
            moved = moved or p_down > 0
            if left <= 0:
                return down
        if not moved:  # rounding left a remainder beyond the last likely value
            return mode
    return mode


def communication_matrix(counts: list[int], sizes: list[int], seed: int) -> list[list[int]]:
    """Rows sent from each partition to each shard; sums match both arguments."""
    rng, free = random.Random(seed), list(sizes)
    matrix = []
    for count in counts:
        line, room = [], sum(free)
        for shard, size in enumerate(free):
            taken = hypergeometric(rng, size, room - size, count - sum(line))
            line.append(taken)
            room -= size
        free = [size - taken for size, taken in zip(free, line)]
        matrix.append(line)
    return matrix


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (gapless from 0 per shard).

    Shard sizes differ by at most one row.  Equal rows, null keys and repeated
    keys are placed like any others; existing columns named ``shard`` or
    ``slot`` are replaced.  The rows are written once to the shared folder,
    which fixes the random order for all later steps.
    """
    spark = rows.sparkSession
    columns = [c for c in rows.columns if c not in ("shard", "slot")]
    folder = new_run_dir(spark, "shards")
    (
        rows.select(F.struct(*[rows[c] for c in columns]).alias("row"), F.rand(seed).alias("key"))
        .sortWithinPartitions("key")
        .select("row", F.monotonically_increasing_id().alias("id"))
        .write.parquet(folder)
    )
    # The upper bits of the id are the partition, the lower 33 the position.
    placed = spark.read.schema(f"row {_struct(rows, columns)}, id long").parquet(folder).select(
        "row", "id", F.shiftright("id", 33).alias("part"), F.col("id").bitwiseAND(2**33 - 1).alias("position")
    )
    found = [(r["part"], r["count"]) for r in placed.groupBy("part").count().orderBy("part").collect()]
    total = sum(count for _, count in found)
    sizes = [total // shards + (i < total % shards) for i in range(shards)]
    matrix = communication_matrix([count for _, count in found], sizes, seed)
    ends = [(part, [sum(line[: i + 1]) for i in range(shards)]) for (part, _), line in zip(found, matrix)]
    plan = spark.createDataFrame(ends, "part long, ends array<long>")

    pieces = max(1, -(-total // (shards * PIECE_ROWS)))
    sent = placed.join(plan, "part").select(
        "row",
        F.size(F.filter("ends", lambda end: end <= F.col("position"))).alias("shard"),
        F.xxhash64("id", F.lit(seed)).alias("key"),
        F.pmod(F.xxhash64("id", F.lit(seed + 1)), F.lit(pieces)).alias("piece"),
        "id",
    )
    # Slots before each piece; there is one line per piece.
    before = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = sent.groupBy("shard", "piece").count().select(
        "shard", "piece", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")
    )
    order = Window.partitionBy("shard", "piece").orderBy("key", "id")
    return sent.join(starts, ["shard", "piece"]).select(
        *[F.col("row").getField(c).alias(c) for c in columns],
        "shard",
        (F.col("start") + F.row_number().over(order) - 1).alias("slot"),
    )


def _struct(rows: DataFrame, columns: list[str]) -> str:
    return "struct<" + ", ".join(f"`{c}`: {rows.schema[c].dataType.simpleString()}" for c in columns) + ">"


def shard_documents(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Every document's shard and slot, with the size and checksum of its text.

    Shards have equal row counts (the law ``rows``), so the number of shards
    is fixed and no place in a grown set is given.
    """
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return shuffle_into_shards(rows, shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )

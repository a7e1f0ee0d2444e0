"""A record store keyed by record id, kept by upsert.

The store holds each record id once, with the fields of its copy in the
earliest snapshot file (file names sort by pull time), that file's name and
the number of copies seen.  A ledger of merged landed lines, keyed by
``(file_name, seq)``, makes merging the same lines again a no-op.

Records lie in folders by a hash of their id.  A merge reads only the folders
of the ids it brings and writes only the records it changes, as one more entry
of a change log, so its cost follows the new lines and not the store.  It counts
once store, ledger and a closing note are written; whatever a stopped merge left
is passed over and written again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlens.sources.changelog import BATCH, REPLACES, ChangeLog, read_log, write_changes
from airlens.sources.schema import RECORD_COLUMNS, RECORD_SCHEMA
from airlens.sources.tables import written_once

STORE_COLUMNS = [*RECORD_COLUMNS, "first_file", "copies"]
LEDGER_COLUMNS = ["file_name", "seq"]
BUCKET = "bucket"
# Folders of a store.  A store keeps the number it was made with; aim at about a
# gigabyte a folder.
BUCKETS = 64
# Tasks that may share the work on one folder.
PARTS = 8

STORE_SCHEMA = T.StructType(
    [
        *RECORD_SCHEMA.fields,
        T.StructField("first_file", T.StringType()),
        T.StructField("copies", T.LongType()),
        T.StructField(BUCKET, T.IntegerType()),
    ]
)
LEDGER_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("seq", T.LongType())])


def collapse(rows: DataFrame, place: tuple[str, ...] = ()) -> DataFrame:
    """One row per id from store rows: the earliest copy, and the copies of all.

    Columns of ``place`` depend on the id alone and stay.  Where rows are marked
    with ``REPLACES``, an id is marked if one of its rows is.
    """
    marks = [REPLACES] if REPLACES in rows.columns else []
    fields = [c for c in RECORD_COLUMNS if c != "id"]
    earliest = F.min_by(F.struct(*fields, "first_file"), F.col("first_file"))
    return (
        rows.groupBy(*place, "id")
        .agg(earliest.alias("_first"), F.sum("copies").alias("copies"), *[F.bool_or(c).alias(c) for c in marks])
        .select("id", *[F.col(f"_first.{c}").alias(c) for c in fields], "_first.first_file", "copies", *place, *marks)
        .select(*STORE_COLUMNS, *place, *marks)
    )


def single_copies(records: DataFrame) -> DataFrame:
    """Records with their ``file_name`` as store rows of one copy each."""
    return records.select(*RECORD_COLUMNS, F.col("file_name").alias("first_file"), F.lit(1).cast("bigint").alias("copies"))


class RecordStore:
    """The store below ``path``; empty until the first merge."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS):
        self.spark, self.path, self.buckets = spark, path, buckets
        self.log = ChangeLog(spark, f"{path}/records", STORE_SCHEMA, ["id", BUCKET], (BUCKET,), wide=True)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(self.buckets)).cast("int")

    def _last_merge(self) -> int:
        return read_log(self.spark, f"{self.path}/merges", T.StructType()).agg(F.max(BATCH)).first()[0] or 0

    def _write(self, rows: DataFrame, ledger: DataFrame, number: int) -> None:
        # One shuffle brings the copies of an id together and the rows of a folder into few tasks.
        part = F.pmod(F.xxhash64(F.lit(1), "id"), F.lit(PARTS)).cast("int")
        placed = rows.withColumn(BUCKET, self._bucket()).withColumn("_part", part).repartition(BUCKET, "_part")
        self.log.write(collapse(placed, (BUCKET, "_part")).drop("_part"), number, gathered=True)
        write_changes(ledger, f"{self.path}/ledger", number)
        write_changes(self.spark.range(1), f"{self.path}/merges", number)

    def is_new(self) -> bool:
        return self._last_merge() == 0

    def add_history(self, history: DataFrame) -> None:
        """Start a new store from history records; every row counts as a copy."""
        if not self.is_new():
            raise ValueError(f"The store in {self.path} is not new")
        self._write(single_copies(history), self.spark.createDataFrame([], LEDGER_SCHEMA), 1)

    def merge(self, landed: DataFrame) -> None:
        """Upsert accepted landed records: record columns, ``file_name`` and ``seq``.

        Each line counts once by ``(file_name, seq)``, in this merge and all
        earlier ones.  Without a new line nothing is written.  NULL is an id like
        any other.
        """
        last = self._last_merge()
        ledger = read_log(self.spark, f"{self.path}/ledger", LEDGER_SCHEMA).filter(F.col(BATCH) <= last)
        new = landed.join(ledger, LEDGER_COLUMNS, "left_anti").dropDuplicates(LEDGER_COLUMNS)
        new = written_once(new.withColumn(BUCKET, self._bucket()), "new_records")
        # One number per folder at most; as a list it lets Spark skip the other folders.
        folders = [row[BUCKET] for row in new.select(BUCKET).distinct().collect()]
        if not folders:
            return
        known = self.log.latest(last, among=F.col(BUCKET).isin(folders))
        ids = new.select(F.col("id").alias("_id")).distinct()
        same = F.col("id").eqNullSafe(F.col("_id"))
        # Usually few ids are known; found first, they spare the store's rows a shuffle.
        ids = written_once(known.select("id").join(ids, same, "left_semi").select(F.col("id").alias("_id")), "known_ids")
        known = known.join(ids, same, "left_semi").select(*STORE_COLUMNS)
        rows = known.withColumn(REPLACES, F.lit(True)).unionByName(single_copies(new).withColumn(REPLACES, F.lit(False)))
        self._write(rows, new.select(*LEDGER_COLUMNS), last + 1)

    def records(self) -> DataFrame:
        """Every record id once, after the last complete merge."""
        return self.log.latest(self._last_merge()).select(*STORE_COLUMNS)

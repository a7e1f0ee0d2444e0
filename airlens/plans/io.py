"""Jobs that read landed text, archive raw records and keep the record store.

Written tables go under a run folder in the shared folder; each job returns
what it wrote, read back under the fixed schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.session import new_run_dir
from airlens.sources.landed import parse_with_flag
from airlens.sources.schema import HISTORY_COLUMNS, HISTORY_SCHEMA, RECORD_COLUMNS
from airlens.sources.sinks import read_json, write_json, write_parquet
from airlens.sources.store import RecordStore
from airlens.sources.tables import read_history, read_landed

STATUS = "status"
ACCEPTED = "accepted"
QUARANTINED = "quarantined"


def parse_landed_to(spark: SparkSession, lines: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Parse landed lines once and write both outcomes under ``path``.

    The table is partitioned by ``status``: accepted rows carry the record
    columns, quarantined rows their ``file_name, seq, line``.  Returns
    (accepted records with ``file_name`` and ``seq``, quarantine).
    """
    parsed = parse_with_flag(lines).withColumn(
        STATUS, F.when(F.col("accepted"), F.lit(ACCEPTED)).otherwise(F.lit(QUARANTINED))
    ).select(*RECORD_COLUMNS, "file_name", "seq", "line", STATUS)
    write_parquet(parsed, path, partition_by=[STATUS])
    # Read back under the written schema: with no lines there are no files.
    table = spark.read.schema(parsed.schema).parquet(path)
    accepted = table.filter(F.col(STATUS) == ACCEPTED).select(*RECORD_COLUMNS, "file_name", "seq")
    quarantine = table.filter(F.col(STATUS) == QUARANTINED).select("file_name", "seq", "line")
    return accepted, quarantine


def read_snapshots(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Landed JSON lines parsed under the fixed record schema.

    Lines that do not fit are quarantined whole (``<run>/status=quarantined``).
    Returns one row per accepted line with its ``file_name``.
    """
    path = out_dir or new_run_dir(spark, "read_snapshots")
    accepted, _ = parse_landed_to(spark, read_landed(spark, folder), path)
    return accepted.select(*HISTORY_COLUMNS)


def archive_raw(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Back up the raw history as JSON Lines and return the archive read back."""
    path = out_dir or new_run_dir(spark, "archive_raw")
    write_json(read_history(spark, folder), path)
    return read_json(spark, path, HISTORY_SCHEMA).select(*HISTORY_COLUMNS)


def merge_landed_records(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Upsert the history and the accepted landed records into a record store.

    A later call with the same ``out_dir`` goes on with its store and adds only
    landed lines that it does not hold yet.
    """
    path = out_dir or new_run_dir(spark, "merge_landed_records")
    store = RecordStore(spark, f"{path}/store")
    if store.is_new():
        store.add_history(read_history(spark, folder))
    # Stored first, so that the text is parsed only once.
    accepted, _ = parse_landed_to(spark, read_landed(spark, folder), new_run_dir(spark, "landed"))
    store.merge(accepted)
    return store.records()

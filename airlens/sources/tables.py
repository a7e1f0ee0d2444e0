"""Readers of the stored tables of one data folder.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``).
Reads name their columns, so Parquet scans prune nested fields and receive
pushed-down filters.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airlens.session import new_run_dir
from airlens.sources.schema import HISTORY_COLUMNS

SNAPSHOT_RECORDS = "snapshot_records"
LANDED_LINES = "landed_lines"
COUNTRIES = "countries"
PLACES = "places"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def stream_path(folder: str, pattern: str) -> str:
    """A path for file streams: tables of ``folder`` whose names match ``pattern``.

    A stream reads a table stored as one file, or as a folder of part files,
    only through a pattern; a plain name is turned into one.
    """
    if not any(c in pattern for c in "*?[{"):
        pattern = f"{pattern[:-1]}[{pattern[-1]}]"
    return f"{folder.rstrip('/')}/{pattern}"


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """The history of snapshot records, one row per array element of a file."""
    return read_table(spark, folder, SNAPSHOT_RECORDS).select(*HISTORY_COLUMNS)


def read_written(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A written table, empty while nothing has been written to ``path`` yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def written_once(df: DataFrame, job: str) -> DataFrame:
    """``df`` as a table in the shared folder, for steps that read it more than once."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_landed(spark: SparkSession, folder: str) -> DataFrame:
    """Landed snapshot text not yet in the history, one row per element."""
    return read_table(spark, folder, LANDED_LINES).select("file_name", "landed_at", "seq", "line")


def read_country_table(spark: SparkSession, folder: str) -> DataFrame:
    """The country dimension as stored (ISO 3166 columns, all text)."""
    return read_table(spark, folder, COUNTRIES)


def read_places(spark: SparkSession, folder: str) -> DataFrame:
    """The gazetteer of named places."""
    return read_table(spark, folder, PLACES)

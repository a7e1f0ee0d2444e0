"""The manifest of snapshot files in the history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.functions.parse import parse_snapshot_time


def snapshot_manifest(raw: DataFrame) -> DataFrame:
    """One row per snapshot file: its pull time and row count.

    ``snapshot_ts`` is the time in a ``data_24h_YYYYMMDD_HHMM.json`` name,
    NULL for a name of another form; ``n_rows`` counts repeats too.
    """
    return (
        raw.groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select("file_name", parse_snapshot_time(F.col("file_name")).alias("snapshot_ts"), "n_rows")
    )

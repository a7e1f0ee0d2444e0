"""Jobs over the raw history: cleaning, scoring and data-quality reports.

Each job takes a session and a data folder (holding ``snapshot_records``,
``countries`` and friends as Parquet tables) and returns a DataFrame.  Jobs
that the pipeline persists also write their table under a run folder in the
shared folder (see :mod:`airlens.session`) and return the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airlens.operators import change as change_ops
from airlens.operators import readings as ops
from airlens.session import new_run_dir
from airlens.sources.countries import read_countries as countries_dimension
from airlens.sources.manifest import snapshot_manifest as manifest_of
from airlens.sources.schema import READING_SCHEMA
from airlens.sources.sinks import read_csv, write_csv, write_parquet
from airlens.sources.tables import read_country_table, read_history


def load_countries(spark: SparkSession, folder: str) -> DataFrame:
    return countries_dimension(read_country_table(spark, folder))


def clean_readings_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Clean readings as a lazy DataFrame (not written)."""
    return ops.clean_readings(read_history(spark, folder))


def scored_readings_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Scored readings as a lazy DataFrame (not written)."""
    return ops.score_readings(clean_readings_frame(spark, folder), load_countries(spark, folder))


def by_date(readings: DataFrame) -> DataFrame:
    """Gather readings by date before a date-partitioned write.

    A date folder gets few files instead of one per task; Spark splits a date
    that is too large for one task and joins small ones.
    """
    return readings.hint("rebalance", "date")


def clean_readings(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """One typed particulate reading per sensor and calendar day, written as Parquet.

    The table is partitioned by date, so later jobs that look at a few days
    prune the rest.
    """
    path = out_dir or new_run_dir(spark, "clean_readings")
    write_parquet(by_date(clean_readings_frame(spark, folder)), path, partition_by=["date"])
    return spark.read.schema(READING_SCHEMA).parquet(path).select(*[f.name for f in READING_SCHEMA.fields])


def score_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Clean readings with country attributes, AQI and AQI category."""
    return scored_readings_frame(spark, folder)


def pivot_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """Wide readings before deduplication, one row per distinct record."""
    return ops.pivot_measurements(read_history(spark, folder))


def explode_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """One row per measurement element of every raw record."""
    return ops.explode_measurements(read_history(spark, folder))


def flatten_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records with nested fields lifted to columns."""
    return ops.flatten_fields(read_history(spark, folder))


def measurement_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw row, the first P1 and P2 values as numbers."""
    return ops.measurement_by_type(read_history(spark, folder))


def aqi_upper_inclusive(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row scored on the gap-free 0-10 scale, with its snapshot time."""
    return change_ops.upper_inclusive_scores(read_history(spark, folder))


def duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Sensor-days with more than one distinct reading before deduplication."""
    return ops.duplicate_report(ops.pivot_measurements(read_history(spark, folder)))


def sensor_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct sensor positions of the clean readings."""
    return ops.sensor_locations(clean_readings_frame(spark, folder))


def unmatched_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Country codes of clean readings unknown to the country dimension."""
    return ops.unmatched_countries(clean_readings_frame(spark, folder), load_countries(spark, folder))


def reject_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine table: raw rows that yield no clean reading, with a reason."""
    path = out_dir or new_run_dir(spark, "reject_report")
    report = ops.reject_report(read_history(spark, folder))
    write_parquet(report, path)
    return spark.read.schema(report.schema).parquet(path)


def read_countries(spark: SparkSession, folder: str) -> DataFrame:
    """The country dimension as code, name, region and sub-region."""
    return load_countries(spark, folder)


def snapshot_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot files of the history with their pull time and row count."""
    return manifest_of(read_history(spark, folder))


def export_cleaned_csv(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Clean readings exported as CSV with a header, read back with types."""
    path = out_dir or new_run_dir(spark, "export_cleaned_csv")
    write_csv(clean_readings_frame(spark, folder), path)
    return read_csv(spark, path, READING_SCHEMA)

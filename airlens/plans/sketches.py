"""Approximate counts and quantiles over the history and clean readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.operators.sketches import approx_distinct_per_key, approx_quantiles_per_key
from airlens.plans.readings import clean_readings_frame
from airlens.sources.tables import read_history


def approx_sensor_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct sensors and locations per country code, all history."""
    raw = read_history(spark, folder).select(
        F.col("location.country").alias("country_code"),
        F.col("sensor.id").alias("sensor_id"),
        F.col("location.id").alias("location_id"),
    )
    return approx_distinct_per_key(
        raw, "country_code", {"sensors_est": "sensor_id", "locations_est": "location_id"}
    ).select("country_code", "n_rows", "sensors_est", "locations_est")


def approx_pm_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of PM2.5 per country code."""
    return approx_quantiles_per_key(
        clean_readings_frame(spark, folder), "country_code", "pm25", {"pm25_p50": 0.5, "pm25_p90": 0.9}
    )

"""Jobs that set readings against their surroundings: humidity, the days before, neighbouring sensors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airlens.operators import conditions as ops
from airlens.operators import forecast
from airlens.operators.readings import pivot_measurements
from airlens.plans.readings import clean_readings_frame
from airlens.sources.tables import read_history


def reading_humidity(spark: SparkSession, folder: str) -> DataFrame:
    """Latest humidity at the site of every clean reading, since damp air makes optical sensors read too high."""
    return ops.reading_humidity(clean_readings_frame(spark, folder), read_history(spark, folder))


def running_day_aqi(spark: SparkSession, folder: str) -> DataFrame:
    """Every record scored on its sensor's 24-hour running means, for which the index scale is made."""
    return ops.running_day_aqi(pivot_measurements(read_history(spark, folder)))


def sensor_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Typical distance of each sensor from the others at its location, to find faulty ones."""
    return ops.sensor_agreement(clean_readings_frame(spark, folder))


def forecast_pm25(spark: SparkSession, folder: str) -> DataFrame:
    """PM2.5 that each sensor can expect tomorrow, with the forecasts of the last seven days to judge it by."""
    return forecast.forecast_pm25(clean_readings_frame(spark, folder))

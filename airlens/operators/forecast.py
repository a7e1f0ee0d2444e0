"""Next-day forecast of PM2.5 per sensor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.sources.tables import written_once

# Days whose forecasts can be compared with what was measured.
TESTED_DAYS = 7
# Weight of the latest value; the rest is the sensor's usual level.
LATEST_WEIGHT = 0.6
# The optical sensors measure no higher concentration (in ug/m3).
HIGHEST = 999.9


def forecast_pm25(readings: DataFrame) -> DataFrame:
    """Expected PM2.5 of each sensor on the last seven days and the day after them.

    Bad air fades towards what is usual at a place, so a forecast lies between
    the latest value and the mean of all earlier ones, both on a log scale where
    single peaks weigh less.  Only readings of earlier dates count.  ``pm25`` is
    the value measured on the date, NULL if there is none.

    Values are held between 0 and the sensors' limit for the forecast; ``pm25``
    stays as measured.  Of several readings of a sensor and date the highest
    counts as the latest.  Readings without sensor, date or PM2.5 take no part.
    """
    known = "sensor_id IS NOT NULL AND date IS NOT NULL AND pm25 IS NOT NULL"
    own = written_once(readings.select("sensor_id", "date", "pm25").filter(known), "forecast")
    last = own.select(F.max("date")).scalar()
    before = F.date_sub(last, TESTED_DAYS)
    level = F.log1p(F.least(F.greatest("pm25", F.lit(0.0)), F.lit(HIGHEST)))
    # All that precedes the tested days becomes one row per sensor.
    days = own.groupBy("sensor_id", F.greatest("date", before).alias("day")).agg(
        F.sum(level).alias("total"),
        F.count("pm25").alias("n"),
        F.max(F.struct("date", level.alias("level"))).alias("latest"),
        F.max("pm25").alias("pm25"),
    )
    dates = F.sequence(F.greatest("day", F.date_add(before, 1)), F.date_add(last, 1))
    earlier = F.col("day") < F.col("date")
    dated = days.withColumn("date", F.explode(dates)).groupBy("sensor_id", "date").agg(
        F.sum(F.when(earlier, F.col("total"))).alias("total"),
        F.sum(F.when(earlier, F.col("n"))).alias("n"),
        F.max(F.when(earlier, F.col("latest"))).alias("latest"),
        F.max(F.when(~earlier, F.col("pm25"))).alias("pm25"),
    )
    expected = LATEST_WEIGHT * F.col("latest.level") + (1 - LATEST_WEIGHT) * F.col("total") / F.col("n")
    return dated.filter("n > 0").select("sensor_id", "date", F.expm1(expected).alias("forecast"), "pm25")

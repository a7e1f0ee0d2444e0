"""How daily means changed while later snapshot files brought late records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airlens.functions.aqi import aqi_index
from airlens.functions.rounding import half_up_hundredths_of_mean, hundredths_to_double
from airlens.operators.readings import typed_records


def reading_changes(raw: DataFrame) -> DataFrame:
    """What each file adds to and takes from the readings of a country and day.

    Within a file only the latest record of a sensor and day can matter; it
    replaces the sensor's reading if it is later than those of all earlier files.
    ``n_readings`` is 1 for a new reading and -1 for the one it replaces, with
    ``n_scored`` and ``total`` of its AQI alike.
    """
    valid = typed_records(raw, keep=("file_name",)).filter("has_pm AND has_location AND has_pm_value AND date IS NOT NULL")
    reading = F.struct("ts", "id", "country_code", aqi_index(F.col("pm10"), F.col("pm25")).alias("aqi"))
    latest = valid.groupBy("sensor_id", "date", "file_name").agg(F.max(reading).alias("new"))
    earlier = Window.partitionBy("sensor_id", "date").orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    replaced = latest.withColumn("old", F.max("new").over(earlier))
    later = F.struct("new.ts", "new.id") > F.struct("old.ts", "old.id")
    both = replaced.filter(F.col("old").isNull() | later).select(
        "date", "file_name", F.inline(F.array(F.struct(F.col("new").alias("reading"), F.lit(1).alias("n")), F.struct(F.col("old").alias("reading"), F.lit(-1).alias("n"))))
    )
    aqi = F.col("reading.aqi")
    return both.filter("reading IS NOT NULL").select(
        F.col("reading.country_code").alias("country_code"),
        "date",
        "file_name",
        F.col("n").alias("n_readings"),
        F.when(aqi.isNull(), 0).otherwise(F.col("n")).alias("n_scored"),
        (F.coalesce(aqi, F.lit(0)) * F.col("n")).alias("total"),
    )


def daily_aqi_revisions(raw: DataFrame, countries: DataFrame) -> DataFrame:
    """Daily mean AQI per country after every snapshot file that changed it.

    Files count in the order of their names.  One row per country, date and file
    whose records changed the mean or its counts; a day that lost its last
    reading has a NULL mean and counts of 0.  Changes add up, so no file is
    compared with the whole history before it.
    """
    sums = ["n_readings", "n_scored", "total"]
    changes = reading_changes(raw).groupBy("country_code", "date", "file_name").agg(*[F.sum(c).alias(c) for c in sums])
    named = changes.join(countries.select("country_code", "country_name"), "country_code").filter("country_name IS NOT NULL")
    files = Window.partitionBy("country_name", "date").orderBy("file_name")
    so_far = files.rowsBetween(Window.unboundedPreceding, 0)
    after = named.select("country_name", "date", "file_name", *[F.sum(c).over(so_far).alias(c) for c in sums])
    mean = hundredths_to_double(half_up_hundredths_of_mean(F.col("total"), F.col("n_scored")))
    state = F.struct(mean.alias("avg_aqi"), "n_readings", "n_scored")
    nothing = F.struct(F.lit(None).cast("double").alias("avg_aqi"), F.lit(0).cast("bigint").alias("n_readings"), F.lit(0).cast("bigint").alias("n_scored"))
    stated = after.select("country_name", "date", "file_name", state.alias("state"))
    stated = stated.withColumn("before", F.coalesce(F.lag("state").over(files), nothing))
    return stated.filter(~F.col("state").eqNullSafe(F.col("before"))).select("country_name", "date", "file_name", "state.*")

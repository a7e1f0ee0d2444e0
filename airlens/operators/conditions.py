"""What surrounds a reading: the damp of its site, the day before it, the sensors beside it.

Each operator looks back over a limited time, so its groups are cut into
calendar days.  Rows that the next day still needs are lent to it, and equal
times are combined first, which leaves at most one row per second in a day of
a group however often it reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlens.functions.aqi import aqi_upper_inclusive
from airlens.functions.parse import first_measurement, parse_number, parse_time, round_coordinate
from airlens.operators.readings import COORDINATE_DIGITS
from airlens.sources.tables import written_once

DAY_SECONDS = 86_400
SITE_DIGITS = 2


def second_of_time(ts: Column) -> Column:
    """Seconds since 1970 on the clock of a zone-free time."""
    return F.unix_date(F.to_date(ts)) * F.lit(DAY_SECONDS).cast("bigint") + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def humidity_reports(raw: DataFrame) -> DataFrame:
    """Time, site and value of every record that measured humidity."""
    return raw.select(
        "id",
        parse_time("timestamp").alias("ts"),
        round_coordinate("location.latitude", COORDINATE_DIGITS).alias("latitude"),
        round_coordinate("location.longitude", COORDINATE_DIGITS).alias("longitude"),
        parse_number(first_measurement("sensordatavalues", "humidity")).alias("humidity"),
    ).dropna()


def latest_within_a_day(rows: DataFrame, reports: DataFrame, keys: list[str], value: str, tie: str) -> DataFrame:
    """``rows`` with ``value`` and ``{value}_ts`` of the latest report of the same ``keys``.

    A report counts from its ``ts`` until 24 hours later, both ends included.
    Of reports at the same time the one with the highest ``tie`` wins, then the
    highest value.  Rows without a ``ts`` or such a report keep NULL.  ``keys``
    match exactly; a row with a NULL key finds nothing.

    Reports and rows of one day are put in order of time together and the last
    report is carried forward, so no row meets more than one report.
    """
    seconds = reports.groupBy(*keys, "ts").agg(F.max(F.struct(tie, value)).alias("_best"))
    day = F.to_date("ts")
    lent = seconds.select(
        *keys,
        F.explode(F.array(day, F.date_add(day, 1))).alias("_day"),
        "ts",
        F.struct("ts", F.col(f"_best.{value}").alias("value")).alias("_report"),
    )
    whole = F.struct(*rows.columns)
    # A row that cannot match is a group of its own, so that many of them spread.
    lone = F.when(F.greatest(*[F.col(c).isNull() for c in [*keys, "ts"]]), F.xxhash64(whole))
    asking = rows.select(*keys, day.alias("_day"), "ts", lone.alias("_lone"), whole.alias("_row"))
    order = Window.partitionBy(*keys, "_day", "_lone").orderBy("ts", F.col("_row").isNotNull())
    carried = F.last("_report", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    found = asking.unionByName(lent, allowMissingColumns=True).withColumn("_found", carried).filter(F.col("_row").isNotNull())
    recent = F.col("_found.ts") >= F.col("ts") - F.expr("INTERVAL 24 HOURS")
    return found.select(
        "_row.*", F.when(recent, F.col("_found.value")).alias(value), F.when(recent, F.col("_found.ts")).alias(f"{value}_ts")
    )


def reading_humidity(readings: DataFrame, raw: DataFrame) -> DataFrame:
    """Clean readings with the latest humidity that any sensor of their site reported in the 24 hours before."""
    wanted = readings.select("id", "sensor_id", "date", "ts", "pm10", "pm25", "latitude", "longitude")
    found = latest_within_a_day(wanted, humidity_reports(raw), ["latitude", "longitude"], "humidity", tie="id")
    return found.drop("latitude", "longitude")


def running_day_aqi(records: DataFrame) -> DataFrame:
    """Every record scored on its sensor's mean PM10 and PM2.5 of the last 24 hours.

    The record itself and others of the same time count, one exactly 24 hours
    older does not.  Records without sensor or time are left out.  A mean without
    values is NULL and scores 0, as zero and negative means do.
    """
    timed = records.filter("sensor_id IS NOT NULL AND ts IS NOT NULL").select("id", "sensor_id", "ts", "pm10", "pm25")
    timed = written_once(timed, "running_day")
    kinds = ("pm10", "pm25")
    totals = [F.sum(c).alias(f"{c}_sum") for c in kinds] + [F.count(c).alias(f"{c}_n") for c in kinds]
    seconds = timed.groupBy("sensor_id", "ts").agg(*totals).withColumn("_second", second_of_time(F.col("ts")))
    day = F.to_date("ts")
    lent = seconds.select("*", F.posexplode(F.array(day, F.date_add(day, 1))).alias("_lent", "_day"))
    last_day = Window.partitionBy("sensor_id", "_day").orderBy("_second").rangeBetween(1 - DAY_SECONDS, 0)
    means = [
        F.try_divide(F.sum(f"{c}_sum").over(last_day), F.sum(f"{c}_n").over(last_day)).alias(f"{c}_24h") for c in kinds
    ]
    means_at = lent.select("sensor_id", "ts", "_lent", *means).filter("_lent = 0").drop("_lent")
    return timed.join(means_at, ["sensor_id", "ts"]).select(
        "id", "sensor_id", "ts", "pm10_24h", "pm25_24h", aqi_upper_inclusive(F.col("pm10_24h"), F.col("pm25_24h")).alias("aqi")
    )


def sensor_agreement(readings: DataFrame) -> DataFrame:
    """How far each sensor's PM2.5 typically lies from that of the others at its location.

    A reading is compared with the median of the other sensors at the same
    location (coordinates to two decimals) and date; ``deviation`` is the median
    of a sensor's differences and ``days_compared`` their number.  A median of an
    even count is the lower middle value.  Readings without sensor, date or
    PM2.5 take no part; expects one reading per sensor and date.

    Leaving out one of ``n`` values moves the median between two neighbours in
    their common order: with ``k = n div 2`` it is value ``k + 1`` for the
    readings up to value ``k``, and value ``k`` for those above.  So a location
    needs only these two values, found from counts of distinct values.
    """
    site = ["_latitude", "_longitude", "date"]
    used = readings.filter("sensor_id IS NOT NULL AND date IS NOT NULL AND pm25 IS NOT NULL").select(
        "sensor_id", "date", "pm25", F.round("latitude", SITE_DIGITS).alias("_latitude"), F.round("longitude", SITE_DIGITS).alias("_longitude")
    )
    used = written_once(used, "sensor_agreement")
    values = used.groupBy(*site, "pm25").agg(F.count(F.lit(1)).alias("_n"))
    together = Window.partitionBy(*site)
    up_to = F.sum("_n").over(together.orderBy("pm25").rowsBetween(Window.unboundedPreceding, 0))
    middle = F.call_function("div", F.sum("_n").over(together), F.lit(2))
    ranked = values.select(*site, "pm25", up_to.alias("_up_to"), middle.alias("_middle")).filter("_middle > 0")
    medians = ranked.groupBy(*site).agg(
        F.min(F.when(F.col("_up_to") >= F.col("_middle"), F.col("pm25"))).alias("_lower"),
        F.min(F.when(F.col("_up_to") > F.col("_middle"), F.col("pm25"))).alias("_upper"),
    )
    others = F.when(F.col("pm25") <= F.col("_lower"), F.col("_upper")).otherwise(F.col("_lower"))
    differences = used.join(medians, site).select("sensor_id", F.abs(F.col("pm25") - others).alias("difference"))
    return differences.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("days_compared"), F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY difference)").alias("deviation")
    )

"""From raw snapshot records to one typed reading per sensor and day.

Everything up to the choice of the latest reading is a per-record
projection: the PM values come straight out of the measurement array with
higher-order functions, so no explode and pivot shuffle is needed.  The only
shuffle is the final choice per ``(sensor_id, date)``, an aggregate whose
map-side partial step also collapses copies of a record and hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.functions.aqi import aqi_category, aqi_index
from airlens.functions.parse import (
    first_measurement,
    parse_number,
    parse_time,
    round_coordinate,
)
from airlens.sources.schema import READING_COLUMNS

PM_TYPES = ("P1", "P2")  # P1 is PM10, P2 is PM2.5; the match is case-sensitive
COORDINATE_DIGITS = 4


def flatten_fields(raw: DataFrame) -> DataFrame:
    """Nested location and sensor fields lifted to columns, array dropped."""
    return raw.select(
        "id",
        "sampling_rate",
        "timestamp",
        F.col("location.id").alias("location_id"),
        F.col("location.latitude").alias("latitude"),
        F.col("location.longitude").alias("longitude"),
        F.col("location.altitude").alias("altitude"),
        F.col("location.country").alias("country_code"),
        F.col("location.exact_location").alias("exact_location"),
        F.col("location.indoor").alias("indoor"),
        F.col("sensor.id").alias("sensor_id"),
        F.col("sensor.pin").alias("pin"),
        F.col("sensor.sensor_type.id").alias("sensor_type_id"),
        F.col("sensor.sensor_type.name").alias("sensor_type"),
        F.col("sensor.sensor_type.manufacturer").alias("manufacturer"),
        "file_name",
    )


def explode_measurements(raw: DataFrame) -> DataFrame:
    """Long form: one row per measurement element, with its array position.

    A NULL or empty array yields no row; text is passed through unchanged.
    """
    return raw.select(
        "id",
        "file_name",
        F.col("sensor.id").alias("sensor_id"),
        F.col("location.id").alias("location_id"),
        F.col("location.country").alias("country_code"),
        "timestamp",
        F.posexplode("sensordatavalues").alias("pos", "m"),
    ).select(
        "id",
        "file_name",
        "sensor_id",
        "location_id",
        "country_code",
        "timestamp",
        F.col("pos").cast("int").alias("pos"),
        F.col("m.id").alias("value_id"),
        F.col("m.value_type").alias("value_type"),
        F.col("m.value").alias("value"),
    )


def measurement_by_type(raw: DataFrame) -> DataFrame:
    """Per raw row, the first P1 and P2 values as numbers; rows are kept."""
    return raw.select(
        "id",
        "file_name",
        parse_number(first_measurement("sensordatavalues", "P1")).alias("pm10"),
        parse_number(first_measurement("sensordatavalues", "P2")).alias("pm25"),
    )


def typed_records(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every raw row with reading columns and the flags that decide validity.

    Flags: ``has_pm`` (some element is exactly P1 or P2), ``has_location``
    (both rounded coordinates non-NULL and non-zero) and ``has_pm_value``
    (a P1 or P2 element has non-NULL value text).  PM values are the first
    element with non-NULL text; junk text such as ``unavailable`` still
    counts as present and reads as NULL.
    """
    ts = parse_time(F.col("timestamp"))
    pm10_text = first_measurement("sensordatavalues", "P1", skip_null_text=True)
    pm25_text = first_measurement("sensordatavalues", "P2", skip_null_text=True)
    lat = round_coordinate(F.col("location.latitude"), COORDINATE_DIGITS)
    lon = round_coordinate(F.col("location.longitude"), COORDINATE_DIGITS)
    return raw.select(
        "id",
        ts.alias("ts"),
        F.to_date(ts).alias("date"),
        F.hour(ts).cast("int").alias("hour"),
        F.minute(ts).cast("int").alias("minute"),
        lat.alias("latitude"),
        lon.alias("longitude"),
        F.col("location.country").alias("country_code"),
        F.col("sensor.id").alias("sensor_id"),
        F.col("sensor.sensor_type.name").alias("sensor_type"),
        parse_number(pm10_text).alias("pm10"),
        parse_number(pm25_text).alias("pm25"),
        F.coalesce(
            F.exists("sensordatavalues", lambda x: x["value_type"].isin(*PM_TYPES)), F.lit(False)
        ).alias("has_pm"),
        F.coalesce((lat != 0) & (lon != 0), F.lit(False)).alias("has_location"),
        (pm10_text.isNotNull() | pm25_text.isNotNull()).alias("has_pm_value"),
        *keep,
    )


def valid_readings(raw: DataFrame) -> DataFrame:
    """Readings of every usable raw row, copies not yet removed."""
    return (
        typed_records(raw)
        .filter(F.col("has_pm") & F.col("has_location") & F.col("has_pm_value"))
        .select(*READING_COLUMNS)
    )


def pivot_measurements(raw: DataFrame) -> DataFrame:
    """One row per distinct valid record with its PM10 and PM2.5.

    Copies of a record (same id and content, in any file) count once.
    """
    return valid_readings(raw).distinct()


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Keep, per ``keys``, the row that is greatest by ``order``.

    A single aggregate: ``max_by`` over a struct of the other columns runs a
    partial aggregation before the shuffle, so a hot key is reduced on the
    map side instead of being sorted whole in one task.  Rows tied on
    ``order`` must be identical for the result to be deterministic.
    """
    others = [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*others), F.struct(*order))
    return df.groupBy(*keys).agg(best.alias("_best")).select(*keys, "_best.*").select(*df.columns)


def dedup_latest(readings: DataFrame) -> DataFrame:
    """Latest reading per ``(sensor_id, date)``, ties to the higher id.

    NULL sensor or date values form groups of their own.  Copies of a record
    tie and are identical, so this also collapses them.
    """
    return latest_per_key(readings, ["sensor_id", "date"], ["ts", "id"])


def clean_readings(raw: DataFrame) -> DataFrame:
    """Raw records to one typed particulate reading per sensor and day."""
    return dedup_latest(valid_readings(raw))


def score_readings(readings: DataFrame, countries: DataFrame) -> DataFrame:
    """Country attributes, AQI (1-10 or NULL) and its category per reading.

    ``countries`` is :func:`airlens.sources.countries.read_countries` output.
    The left join keeps readings of unknown codes with NULL attributes; the
    dimension is small, so Spark broadcasts it by its measured size.
    """
    aqi = aqi_index(F.col("pm10"), F.col("pm25"))
    return (
        readings.join(countries, on="country_code", how="left")
        .withColumn("aqi", aqi)
        .withColumn("aqi_category", aqi_category(F.col("aqi")))
        .select(*READING_COLUMNS, "country_name", "region", "sub_region", "aqi", "aqi_category")
    )


def duplicate_report(readings: DataFrame) -> DataFrame:
    """Sensor-days holding more than one distinct reading before dedup."""
    return (
        readings.groupBy("sensor_id", "date")
        .agg(F.count(F.lit(1)).alias("n_readings"))
        .filter(F.col("n_readings") > 1)
    )


def sensor_locations(readings: DataFrame) -> DataFrame:
    """Distinct ``(latitude, longitude, sensor_id)`` positions."""
    return readings.select("latitude", "longitude", "sensor_id").distinct()


def unmatched_countries(readings: DataFrame, countries: DataFrame) -> DataFrame:
    """Country codes of readings that the dimension does not know.

    NULL codes form one group.  ``readings`` counts rows, ``sensors``
    distinct non-NULL sensor ids.
    """
    known = countries.select("country_code")
    return (
        readings.join(known, on="country_code", how="left_anti")
        .groupBy("country_code")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_distinct("sensor_id").alias("sensors"),
        )
    )


REJECT_REASONS = ("no_pm", "bad_location", "no_pm_value", "repeat", "superseded")


def reject_report(raw: DataFrame) -> DataFrame:
    """Every raw row that yields no clean reading, with the first reason.

    Reasons in order: ``no_pm`` (no element of type exactly P1 or P2),
    ``bad_location`` (a rounded coordinate NULL or 0), ``no_pm_value`` (all
    P1 and P2 text NULL), ``repeat`` (an identical copy in an earlier file,
    or earlier in the same file, is kept instead) and ``superseded`` (a
    later reading of the sensor and day won).  Exactly one source row of
    each clean reading is left out.

    Built from aggregates only, so a hot record, sensor or day is reduced
    map-side: copies are counted per ``(record, file)``, the first file of
    each record and the winning record of each sensor-day are chosen, and
    the counts are expanded back into rows.
    """
    typed = typed_records(raw, keep=("file_name",))
    first_reason = (
        F.when(~F.col("has_pm"), F.lit("no_pm"))
        .when(~F.col("has_location"), F.lit("bad_location"))
        .when(~F.col("has_pm_value"), F.lit("no_pm_value"))
    )
    flagged = typed.withColumn("reason", first_reason)
    invalid = flagged.filter(F.col("reason").isNotNull()).select("id", "file_name", "sensor_id", "reason")

    valid = flagged.filter(F.col("reason").isNull()).withColumn("_rk", F.struct(*READING_COLUMNS))
    per_file = valid.groupBy("_rk", "file_name").agg(F.count(F.lit(1)).alias("_m"))
    firsts = per_file.groupBy("_rk").agg(F.min("file_name").alias("_first_file"))
    winners = dedup_latest(firsts.select("_rk.*")).select(
        F.struct(*READING_COLUMNS).alias("_rk"), F.lit(True).alias("_is_winner")
    )
    records = firsts.join(winners, on="_rk", how="left")

    first_copy = F.col("file_name") == F.col("_first_file")
    kept_here = first_copy & F.coalesce(F.col("_is_winner"), F.lit(False))
    superseded_here = first_copy & F.col("_is_winner").isNull()
    n_listed = F.when(kept_here, F.col("_m") - 1).otherwise(F.col("_m"))
    listed = (
        per_file.join(records, on="_rk")
        .withColumn("_n", n_listed)
        .filter(F.col("_n") > 0)
        .select("_rk", "file_name", superseded_here.alias("_sup"), F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("_k"))
    )
    losers = listed.select(
        F.col("_rk.id").alias("id"),
        "file_name",
        F.col("_rk.sensor_id").alias("sensor_id"),
        F.when(F.col("_sup") & (F.col("_k") == 1), F.lit("superseded")).otherwise(F.lit("repeat")).alias("reason"),
    )
    return invalid.unionByName(losers)

"""Fixed schemas of raw sensor records.

A snapshot file holds one JSON array of records.  Every field is nullable.
Coordinates, times and values arrive as text and are parsed later, so a
malformed value never rejects its record.  ``sensordatavalues`` stays an
array: nothing keeps its ``value_type`` keys unique, so it is not a map.
"""

from __future__ import annotations

from pyspark.sql import types as T

LOCATION_TYPE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("latitude", T.StringType()),
        T.StructField("longitude", T.StringType()),
        T.StructField("altitude", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("exact_location", T.IntegerType()),
        T.StructField("indoor", T.IntegerType()),
    ]
)

SENSOR_TYPE_TYPE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("manufacturer", T.StringType()),
    ]
)

SENSOR_TYPE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("pin", T.StringType()),
        T.StructField("sensor_type", SENSOR_TYPE_TYPE),
    ]
)

MEASUREMENT_TYPE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("value_type", T.StringType()),
    ]
)

# One record of a snapshot file.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("sampling_rate", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("location", LOCATION_TYPE),
        T.StructField("sensor", SENSOR_TYPE),
        T.StructField("sensordatavalues", T.ArrayType(MEASUREMENT_TYPE)),
    ]
)

# A record of the history, with the snapshot file it came from.
HISTORY_SCHEMA = T.StructType(RECORD_SCHEMA.fields + [T.StructField("file_name", T.StringType())])

RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]
HISTORY_COLUMNS = [f.name for f in HISTORY_SCHEMA.fields]

# Landed snapshot text: one row per element of a file's top-level array.
LANDED_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("seq", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# Typed readings, one per record after cleaning.
READING_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("date", T.DateType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("minute", T.IntegerType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("sensor_id", T.LongType()),
        T.StructField("sensor_type", T.StringType()),
        T.StructField("pm10", T.DoubleType()),
        T.StructField("pm25", T.DoubleType()),
    ]
)

READING_COLUMNS = [f.name for f in READING_SCHEMA.fields]

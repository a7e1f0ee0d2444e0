"""Band edges, parsing and rounding of single values."""

import pytest
from pyspark.sql import functions as F

from airlens.functions import aqi, parse


def _eval(spark, expr, values, dtype="double"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_main_pm10_band_edges(spark):
    values = [-0.5, 0.0, 16.99, 17.0, 33.5, 50.99, 51.0, 99.5, 100.0, 100.01, None]
    assert _eval(spark, aqi.pm10_band, values) == [None, 1, 1, 2, 2, 3, 4, 9, 9, 10, None]


def test_main_pm25_band_gaps(spark):
    values = [0.0, 11.0, 11.5, 12.0, 23.5, 35.0, 35.5, 41.5, 64.5, 70.0, 70.5]
    assert _eval(spark, aqi.pm25_band, values) == [1, 1, None, 2, None, 3, None, None, None, 9, 10]


def test_worse_band_wins_and_nulls_are_skipped(spark):
    df = spark.createDataFrame([(20.0, 5.0), (None, 11.5), (None, 71.0), (16.5, None)], "a double, b double")
    got = [r[0] for r in df.select(aqi.aqi_index(F.col("a"), F.col("b"))).collect()]
    assert got == [2, None, 10, 1]


def test_upper_inclusive_scale(spark):
    df = spark.createDataFrame(
        [(0.0, 0.0), (16.0, None), (16.5, None), (None, 11.0), (None, 11.5), (100.0, 70.0), (100.1, None), (None, None), (-3.0, -1.0)],
        "a double, b double",
    )
    got = [r[0] for r in df.select(aqi.aqi_upper_inclusive(F.col("a"), F.col("b"))).collect()]
    assert got == [0, 1, 2, 1, 2, 9, 10, 0, 0]


def test_categories_and_good_flag(spark):
    assert _eval(spark, aqi.aqi_category, [1, 3, 4, 6, 7, 9, 10, 0, None], "int") == [
        "Low", "Low", "Medium", "Medium", "High", "High", "Very High", None, None
    ]
    assert _eval(spark, aqi.good_air_flag, [0, 1, 3, 4, None], "int") == [0, 1, 1, 0, 0]


def test_number_parsing(spark):
    values = ["12.5", " 7 ", "", "x", "nan", "NaN", "Infinity", "1e400", "-1.00", "1.5d", "1" + "0" * 300, None, "-9,9"]
    got = _eval(spark, parse.parse_number, values, "string")
    assert got[:2] == [12.5, 7.0]
    assert got[2:8] == [None] * 6
    assert got[8] == -1.0 and got[9] is None
    assert got[10] == pytest.approx(1e300) and got[11] is None and got[12] is None


def test_time_parsing(spark):
    values = ["2025-02-03 10:11:12", "2025-02-03", "2025-02-03T10:11:12", "2025-02-03 24:00:00", "2025-02-30 10:00:00", "", None]
    got = _eval(spark, parse.parse_time, values, "string")
    assert got[0].isoformat() == "2025-02-03T10:11:12"
    assert got[1:] == [None] * 6


def test_snapshot_time_from_name(spark):
    values = ["data_24h_20250213_2341.json", "data_24h_20250213.json", "other.json"]
    got = _eval(spark, parse.parse_snapshot_time, values, "string")
    assert got[0].isoformat() == "2025-02-13T23:41:00" and got[1:] == [None, None]


def test_first_measurement_by_position(spark):
    df = spark.createDataFrame(
        [([(1, "7", "P1"), (2, "9", "P1")],), ([(1, None, "P1"), (2, "9", "P1")],), ([],), (None,), ([(1, "3", "p1")],)],
        "m array<struct<id:bigint,value:string,value_type:string>>",
    )
    got = df.select(
        parse.first_measurement("m", "P1").alias("a"), parse.first_measurement("m", "P1", skip_null_text=True).alias("b")
    ).collect()
    assert [(r["a"], r["b"]) for r in got] == [("7", "7"), (None, "9"), (None, None), (None, None), (None, None)]

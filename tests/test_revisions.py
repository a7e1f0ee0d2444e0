"""Revisions of daily means by late records; all records are made up."""

import datetime as dt

from airlens.operators.revisions import daily_aqi_revisions
from airlens.sources.schema import HISTORY_SCHEMA


def record(rid, time, country, sensor, pm10, file):
    location = (1, "50.0", "10.0", None, country, 0, 0)
    return (rid, None, time, location, (sensor, "1", None), [(1, str(pm10), "P1")], file)


def test_a_later_record_moves_a_reading_to_another_country(spark):
    rows = [
        record(1, "2025-03-01 10:00:00", "AA", 1, 5, "f1"),
        record(1, "2025-03-01 10:00:00", "AA", 1, 5, "f2"),  # a copy changes nothing
        record(2, "2025-03-01 09:00:00", "BB", 1, 95, "f2"),  # earlier than the reading it meets
        record(3, "2025-03-01 11:00:00", "BB", 1, 20, "f3"),
        record(4, "2025-03-01 08:00:00", "BB", 2, -1, "f4"),  # no score
        record(5, "2025-03-01 12:00:00", "CC", 2, 5, "f5"),
        record(6, "2025-03-01 13:00:00", "BB", 2, -1, "f5"),  # the same file takes it back
    ]
    countries = spark.createDataFrame([("AA", "A land"), ("BB", "B land"), ("CC", "C land")], "country_code string, country_name string")
    found = daily_aqi_revisions(spark.createDataFrame(rows, HISTORY_SCHEMA), countries).orderBy("file_name", "country_name").collect()
    day = dt.date(2025, 3, 1)
    assert [tuple(r) for r in found] == [
        ("A land", day, "f1", 1.0, 1, 1),
        ("A land", day, "f3", None, 0, 0),
        ("B land", day, "f3", 2.0, 1, 1),
        ("B land", day, "f4", 2.0, 2, 1),
    ]

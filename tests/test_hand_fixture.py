"""Fourteen hand-written records with known answers for the main quirks.

All records, sensors and places below are made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from airlens.operators import change, readings
from airlens.sources.schema import HISTORY_SCHEMA

# (id, sensor, time, lat, lon, country, P1, P2): None means no element of that type.
RECORDS = [
    (1, 10, "2024-11-06 12:00:00", "52.52", "13.41", "DE", "10", "5"),
    (2, 10, "2024-11-07 12:00:00", "52.52", "13.41", "DE", "20", "5"),
    (3, 10, "2024-11-09 12:00:00", "52.52", "13.41", "DE", "40", "11.5"),
    (4, 10, "2024-11-10 08:00:00", "52.52", "13.41", "DE", "5", "5"),
    (5, 10, "2024-11-10 20:00:00", "52.52", "13.41", "DE", "70", "20"),
    (6, 11, "2024-11-09 12:00:00", "48.14", "11.58", "DE", None, "11.5"),
    (7, 11, "2024-11-10 12:00:00", "48.14", "11.58", "DE", "16.5", None),
    (8, 20, "2024-11-09 12:00:00", "-22.56", "17.08", "NA", "101", "3"),
    (9, 20, "2024-11-10 12:00:00", "-22.56", "17.08", "NA", "0", "0"),
    (10, 30, "2024-11-09 12:00:00", "42.66", "21.17", "XK", "55", None),
    (11, 30, "2024-11-10 12:00:00", "42.66", "21.17", "XK", "unavailable", None),
    (12, 40, "2024-11-10 12:00:00", "51.48", "0.0", "GB", "10", None),
    (13, 50, "2024-11-10 12:00:00", "52.52", "13.41", "DE", None, None),
    (14, 60, "2024-11-10 12:00:00", "25.03", "121.57", "TW", None, "70"),
]

COUNTRIES = [
    ("DE", "Germany", "Europe", "Western Europe"),
    ("NA", "Namibia", "Africa", "Sub-Saharan Africa"),
    ("GB", "United Kingdom of Great Britain and Northern Ireland", "Europe", "Northern Europe"),
    ("TW", "Taiwan, Province of China", None, None),
]


def _record(rid, sensor, ts, lat, lon, country, p1, p2):
    values = []
    if p1 is not None:
        values.append((rid * 10 + 1, p1, "P1"))
    if p2 is not None:
        values.append((rid * 10 + 2, p2, "P2"))
    if not values:
        values.append((rid * 10 + 3, "21.5", "temperature"))
    day = ts[:10].replace("-", "")
    return (
        rid,
        None,
        ts,
        (rid + 1000, lat, lon, "100.0", country, 0, 0),
        (sensor, "1", (14, "PMX-100", "Dustwell")),
        values,
        f"data_24h_{day}_2300.json",
    )


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame([_record(*r) for r in RECORDS], HISTORY_SCHEMA)


@pytest.fixture(scope="module")
def countries(spark):
    return spark.createDataFrame(COUNTRIES, "country_code string, country_name string, region string, sub_region string")


@pytest.fixture(scope="module")
def scored(raw, countries):
    return readings.score_readings(readings.clean_readings(raw), countries)


def test_clean_rows_and_scores(raw, scored):
    assert readings.clean_readings(raw).count() == 11
    aqi = {r["id"]: r["aqi"] for r in scored.collect()}
    assert aqi == {1: 1, 2: 2, 3: 3, 5: 6, 6: None, 7: 1, 8: 10, 9: 1, 10: 4, 11: None, 14: 9}


def test_duplicate_sensor_day(raw):
    dup = readings.duplicate_report(readings.pivot_measurements(raw)).collect()
    assert [(r["sensor_id"], r["date"], r["n_readings"]) for r in dup] == [(10, dt.date(2024, 11, 10), 2)]


def test_country_ranking(scored):
    rows = change.rank_change(scored, "country_name").orderBy("rank").collect()
    got = [(r["rank"], r["country_name"], r["previous_avg_aqi"], r["current_avg_aqi"], r["improvement"]) for r in rows]
    assert got == [(1, "Germany", 3.0, 3.5, 0.5), (2, "Namibia", 10.0, 1.0, -9.0)]
    from_sums = change.rank_change_from_sums(change.daily_sums(scored, "country_name"), "country_name")
    assert sorted(map(tuple, from_sums.collect())) == sorted(map(tuple, rows))


def test_country_trend(raw):
    steps = change.snapshot_step(change.snapshot_mean(change.upper_inclusive_scores(raw)))
    top = change.top_keys(change.mean_improvement(steps), "improvement", "country_code", 10).collect()
    got = [(r["country_code"], None if r["improvement"] is None else round(r["improvement"], 5)) for r in top]
    assert got == [("NA", 10.0), ("XK", 4.0), ("DE", -0.41667), ("GB", None), ("TW", None)]


def test_reject_reasons(raw):
    got = {r["id"]: r["reason"] for r in readings.reject_report(raw).collect()}
    assert got == {4: "superseded", 12: "bad_location", 13: "no_pm"}


def test_copies_collapse_and_are_reported(raw):
    doubled = raw.unionByName(raw.filter("id = 1").withColumn("file_name", F.lit("data_24h_20241107_2300.json")))
    assert readings.clean_readings(doubled).count() == 11
    reasons = [(r["id"], r["reason"]) for r in readings.reject_report(doubled).collect()]
    assert sorted(reasons) == [(1, "repeat"), (4, "superseded"), (12, "bad_location"), (13, "no_pm")]
    repeat = [r for r in readings.reject_report(doubled).collect() if r["reason"] == "repeat"][0]
    assert repeat["file_name"] == "data_24h_20241107_2300.json"


def test_cleaner_direction_flips_the_ranking(scored):
    rows = change.rank_change(scored, "country_name", direction="cleaner").orderBy("rank").collect()
    assert [(r["rank"], r["country_name"], r["improvement"]) for r in rows] == [(1, "Namibia", 9.0), (2, "Germany", -0.5)]
    with pytest.raises(ValueError):
        change.rank_change(scored, "country_name", direction="sideways")

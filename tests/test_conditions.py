"""Humidity, running means and agreement of sensors against plain loops; all records are made up."""

import datetime as dt
import os
import random
from collections import defaultdict

import pytest

from airlens.operators import conditions as ops
from airlens.plans import conditions, conditions_sql
from compare import assert_same, duck
from conftest import data_root

START = dt.datetime(2025, 3, 1)
DAY = dt.timedelta(hours=24)
READING = "id long, sensor_id long, date date, ts timestamp_ntz, pm10 double, pm25 double, latitude double, longitude double"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["reading_humidity", "running_day_aqi", "sensor_agreement"])
def test_job_equals_its_statement(spark, folder, name):
    path = os.path.join(data_root(), folder)
    assert_same(getattr(conditions, name)(spark, path), duck(path), getattr(conditions_sql, f"{name.upper()}_SQL"))


def times(rng, n):
    """Times of three days, many of them equal or exactly a day apart."""
    return [START + dt.timedelta(days=rng.randint(0, 2), seconds=rng.choice([0, 1, 43200, 86399, rng.randint(0, 86399)])) for _ in range(n)]


def test_latest_report_within_a_day(spark):
    rng = random.Random(1)
    # Site 1.0 holds most of the reports.
    reports = [(i % 70, t, rng.choice([1.0, 1.0, 1.0, 2.0, None]), 5.0, rng.choice([20.0, 50.0, 130.0])) for i, t in enumerate(times(rng, 400))]
    rows = [(i, i, t.date() if t else None, t, 1.0, None, rng.choice([1.0, 2.0, 3.0, None]), 5.0) for i, t in enumerate([*times(rng, 300), None, None])]
    left = spark.createDataFrame(rows, READING)
    right = spark.createDataFrame(reports, "id long, ts timestamp_ntz, latitude double, longitude double, humidity double")
    found = ops.latest_within_a_day(left, right, ["latitude", "longitude"], "humidity", tie="id").collect()
    assert len(found) == len(rows)
    for row in found:
        fits = [(t, i, h) for i, t, lat, _, h in reports if row["ts"] and lat is not None and lat == row["latitude"] and row["ts"] - DAY <= t <= row["ts"]]
        best = max(fits, default=(None, None, None))
        assert (row["humidity_ts"], row["humidity"]) == (best[0], best[2])


def test_running_means_with_equal_times_and_a_busy_sensor(spark):
    rng = random.Random(2)
    rows = []
    for i, t in enumerate(times(rng, 500)):
        values = [rng.choice([None, -3.0, 0.0, 12.5, 80.0, 1e300]) if i % 5 == 0 else rng.uniform(0, 90) for _ in range(2)]
        rows.append((i, 1 if i % 3 == 0 else i % 40, t.date(), t, *values, 1.0, 1.0))
    rows += [(900, None, START.date(), START, 1.0, 1.0, 1.0, 1.0), (901, 1, None, None, 1.0, 1.0, 1.0, 1.0)]
    found = ops.running_day_aqi(spark.createDataFrame(rows, READING)).collect()
    assert len(found) == 500
    by_id = {row[0]: row for row in rows}
    for row in found:
        _, sensor, _, ts, *_ = by_id[row["id"]]
        for column, at in (("pm10_24h", 4), ("pm25_24h", 5)):
            values = [r[at] for r in rows if r[1] == sensor and r[3] and ts - DAY < r[3] <= ts and r[at] is not None]
            assert row[column] == (pytest.approx(sum(values) / len(values)) if values else None)
        if row["pm10_24h"] is None and row["pm25_24h"] is None:
            assert row["aqi"] == 0


def lower_median(values):
    return sorted(values)[(len(values) - 1) // 2]


def test_agreement_leaves_out_the_sensor_itself(spark):
    rng = random.Random(3)
    rows = []
    for sensor in range(60):
        # A third of the sensors stand at one location, few of the others have company.
        latitude = 10.004 if sensor % 3 == 0 else 20 + sensor // 4 * 0.01
        for day in range(6):
            if rng.random() < 0.8:
                date = START.date() + dt.timedelta(days=day)
                rows.append((len(rows), sensor, date, START, 1.0, rng.choice([5.0, 5.0, 7.5, -1.0, 1e300, rng.random()]), latitude, 3.0))
    rows += [(800, None, START.date(), START, 1.0, 9.0, 10.0, 3.0), (801, 99, START.date(), START, 1.0, None, 10.0, 3.0)]
    used = [(r[1], r[2], r[5], round(r[6], 2)) for r in rows if r[1] is not None and r[5] is not None]
    differences = defaultdict(list)
    for sensor, date, value, site in used:
        peers = [v for s, d, v, at in used if s != sensor and d == date and at == site]
        if peers:
            differences[sensor].append(abs(value - lower_median(peers)))
    found = {r["sensor_id"]: (r["days_compared"], r["deviation"]) for r in ops.sensor_agreement(spark.createDataFrame(rows, READING)).collect()}
    assert found == {sensor: (len(d), lower_median(d)) for sensor, d in differences.items()} and len(found) > 40

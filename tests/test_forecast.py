"""Forecasts against a plain loop, on made-up readings, and against the latest value on the stored ones."""

import datetime as dt
import math
import random
import statistics

import pytest

from airlens.operators.forecast import forecast_pm25
from airlens.plans import conditions
from airlens.plans.readings import clean_readings_frame

START = dt.date(2025, 3, 1)
SCHEMA = "sensor_id long, date date, pm25 double"


def made_up_readings():
    rng = random.Random(5)
    rows = [
        (sensor, START + dt.timedelta(days=day), rng.choice([None, -1.0, 0.0, 1e299, rng.uniform(0, 60), rng.uniform(0, 60)]))
        for sensor in range(12)
        for day in range(20)
        if rng.random() < 0.6
    ]
    last = START + dt.timedelta(days=20)
    # A sensor that has been silent for long, one seen only on the last date, and rows that do not count.
    return rows + [(50, START - dt.timedelta(days=900), 7.0), (51, last, 8.0), (None, last, 1.0), (52, None, 1.0)], last


def test_forecast_equals_a_plain_loop(spark):
    rows, last = made_up_readings()
    found = {(r["sensor_id"], r["date"]): (r["forecast"], r["pm25"]) for r in forecast_pm25(spark.createDataFrame(rows, SCHEMA)).collect()}
    values = {(s, d): v for s, d, v in rows if None not in (s, d, v)}
    expected = {}
    for date in [last + dt.timedelta(days=n) for n in range(-6, 2)]:
        for sensor in {s for s, _ in values}:
            past = [math.log1p(min(max(v, 0), 999.9)) for (s, d), v in sorted(values.items()) if s == sensor and d < date]
            if past:
                expected[sensor, date] = math.expm1(0.6 * past[-1] + 0.4 * statistics.fmean(past)), values.get((sensor, date))
    assert found.keys() == expected.keys()
    for key, (forecast, measured) in expected.items():
        assert found[key][0] == pytest.approx(forecast) and found[key][1] == measured


def test_no_readings_give_no_forecast(spark):
    assert forecast_pm25(spark.createDataFrame([], SCHEMA)).count() == 0


def test_forecast_beats_the_latest_value(spark, sf_dir):
    history = {}
    for row in clean_readings_frame(spark, sf_dir).select("sensor_id", "date", "pm25").dropna().collect():
        history.setdefault(row["sensor_id"], {})[row["date"]] = row["pm25"]
    ours, naive = [], []
    for row in conditions.forecast_pm25(spark, sf_dir).filter("pm25 IS NOT NULL").collect():
        past = history[row["sensor_id"]]
        ours.append(abs(row["forecast"] - row["pm25"]))
        naive.append(abs(past[max(d for d in past if d < row["date"])] - row["pm25"]))
    assert len(ours) > 1000
    assert statistics.median(ours) <= 0.95 * statistics.median(naive)

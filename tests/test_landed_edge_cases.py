"""Landed lines and tables in forms that are rare but valid, or nearly valid.

All lines are made up for the tests.
"""

import json
import tempfile

import pytest
from pyspark.sql import functions as F

from airlens.functions.parse import parse_time
from airlens.operators.change import mean_improvement
from airlens.plans import sketches
from airlens.sources.tables import read_written


def test_time_with_a_line_break_is_rejected(spark):
    frame = spark.createDataFrame([("2025-02-01 10:00:00\n",), ("2025-02-01 10:00:00",)], "t string")
    assert [r[0] is not None for r in frame.select(parse_time("t")).collect()] == [False, True]


def test_equal_means_are_equal_in_any_order(spark):
    steps = [("A", 0.1), ("A", 0.2), ("A", 0.3), ("B", 0.3), ("B", 0.2), ("B", 0.1)]
    frame = spark.createDataFrame(steps, "country_code string, step double")
    assert mean_improvement(frame).select("improvement").distinct().count() == 1


def test_a_read_error_is_not_an_empty_table(spark, small_dir):
    schema = spark.range(0).schema
    assert read_written(spark, tempfile.mkdtemp() + "/none", schema).count() == 0
    with pytest.raises(Exception):
        read_written(spark, "nosuchscheme://x/y", schema).count()


def test_sensor_counts_of_small_groups(spark, sf_dir):
    found = sketches.approx_sensor_counts(spark, sf_dir)
    column = next(c for c in found.columns if "sensor" in c)
    assert found.filter(F.col(column) <= 0).count() == 0

"""Streaks, histograms and sketches against plain computations."""

import os
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from airlens.plans import readings as reading_jobs
from airlens.plans import sketches


def loop_streaks(goods):
    out, run = [], 0
    for g in goods:
        run = run + 1 if g else 0
        out.append(run)
    return out


def test_distinct_estimates_within_five_percent(spark, sf_dir):
    raw = pd.read_parquet(os.path.join(sf_dir, "snapshot_records.parquet"))
    code = raw["location"].map(lambda l: None if l is None else l["country"])
    sensor = raw["sensor"].map(lambda s: None if s is None else s["id"])
    location = raw["location"].map(lambda l: None if l is None else l["id"])
    exact = pd.DataFrame({"c": code.fillna("<null>"), "s": sensor, "l": location}).groupby("c").agg(
        n=("c", "size"), s=("s", "nunique"), l=("l", "nunique")
    )
    got = sketches.approx_sensor_counts(spark, sf_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        e = exact.loc[r["country_code"] if r["country_code"] is not None else "<null>"]
        assert r["n_rows"] == e["n"]
        assert abs(r["sensors_est"] - e["s"]) <= 0.05 * e["s"]
        assert abs(r["locations_est"] - e["l"]) <= 0.05 * e["l"]


def test_quantiles_within_rank_tolerance(spark, sf_dir):
    clean = reading_jobs.clean_readings_frame(spark, sf_dir).select("country_code", "pm25").toPandas()
    got = sketches.approx_pm_quantiles(spark, sf_dir).collect()
    for r in got:
        vals = clean.loc[(clean["country_code"] == r["country_code"]) if r["country_code"] is not None else clean["country_code"].isna(), "pm25"].dropna().sort_values().to_numpy()
        assert r["n"] == len(vals)
        for q, v in ((0.5, r["pm25_p50"]), (0.9, r["pm25_p90"])):
            target = int(np.ceil(q * len(vals)))
            ranks = np.nonzero(vals == v)[0] + 1
            assert len(ranks) and np.min(np.abs(ranks - target)) <= 0.01 * len(vals) + 1e-9


def test_distributed_row_number_equals_a_sort(spark):
    from airlens.operators.change import row_number_over

    rng = random.Random(3)
    rows = [(i, rng.choice([None, rng.randint(-50, 50)])) for i in range(3000)]
    df = spark.createDataFrame(rows, "k int, v int").repartition(9)
    got = row_number_over(df, [F.col("v").desc_nulls_last(), F.col("k").asc()]).collect()
    expected = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert [r["k"] for r in sorted(got, key=lambda r: r["rank"])] == [k for k, _ in expected]
    assert sorted(r["rank"] for r in got) == list(range(1, len(rows) + 1))

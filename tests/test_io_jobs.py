"""Landed-line parsing, archives, the record store and the ingest stream."""

import json
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from airlens.plans import io
from airlens.sources.tables import read_history

INT_FIELDS = {("id",), ("location", "id"), ("location", "exact_location"), ("location", "indoor"),
              ("sensor", "id"), ("sensor", "sensor_type", "id")}
OBJECTS = {("location",), ("sensor",), ("sensor", "sensor_type")}


def fits(line: str) -> bool:
    """Brute-force restatement of the acceptance rule for one landed line."""
    try:
        obj = json.loads(line)
    except ValueError:
        return False
    if not isinstance(obj, dict):
        return False

    def ok(value, path):
        if value is None:
            return True
        if path in INT_FIELDS:
            return isinstance(value, int) and not isinstance(value, bool) and -(2**63) <= value < 2**63
        if path in OBJECTS:
            return isinstance(value, dict) and all(ok(v, path + (k,)) for k, v in value.items())
        if path == ("sensordatavalues",):
            return isinstance(value, list) and all(
                e is None or (isinstance(e, dict) and all(ok(v, ("m", k)) for k, v in e.items())) for e in value
            )
        if path == ("m", "id"):
            return isinstance(value, int) and not isinstance(value, bool)
        return True

    return all(ok(v, (k,)) for k, v in obj.items())


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf_dir(request):
    from conftest import data_root

    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def landed(sf_dir):
    return pd.read_parquet(os.path.join(sf_dir, "landed_lines.parquet"))


def test_read_snapshots_accepts_exactly_the_fitting_lines(spark, sf_dir, landed):
    out = tempfile.mkdtemp(prefix="read-snapshots-")
    got = io.read_snapshots(spark, sf_dir, out_dir=f"{out}/run")
    expected = landed[landed["line"].map(fits)]
    assert got.count() == len(expected)
    by_file = {r["file_name"]: r["count"] for r in got.groupBy("file_name").count().collect()}
    assert by_file == expected.groupby("file_name").size().to_dict()
    quarantine = spark.read.parquet(f"{out}/run").filter("status = 'quarantined'")
    assert quarantine.count() == len(landed) - len(expected)
    assert quarantine.filter(F.col("line").isNull() | F.col("seq").isNull()).count() == 0


def test_read_snapshots_keeps_number_text_and_rejects_quoted_ids(spark):
    # Made-up landed lines for the test.
    rows = [
        ("f.json", 1, '{"id": 1, "location": {"latitude": 52.52, "country": "DE"}}'),
        ("f.json", 2, '{"id": "2"}'),
        ("f.json", 3, '{"id": 3, "sensordatavalues": {"id": 1}}'),
        ("f.json", 4, "null"),
        ("f.json", 5, '{"id": 5, "extra": {"fw": "1"}}'),
        ("f.json", 6, '{"id": 6, "timestamp": "2025-03-01 10:00:0'),
    ]
    from datetime import datetime

    lines = spark.createDataFrame(
        [(f, datetime(2025, 3, 1), s, l) for f, s, l in rows], "file_name string, landed_at timestamp_ntz, seq long, line string"
    )
    out = tempfile.mkdtemp(prefix="read-snapshots-")
    accepted, quarantine = io.parse_landed_to(spark, lines, f"{out}/run")
    assert sorted(r["id"] for r in accepted.collect()) == [1, 5]
    assert accepted.filter("id = 1").first()["location"]["latitude"] == "52.52"
    assert sorted(r["seq"] for r in quarantine.collect()) == [2, 3, 4, 6]


def test_archive_round_trip_equals_history(spark, sf_dir):
    out = tempfile.mkdtemp(prefix="archive-")
    back = io.archive_raw(spark, sf_dir, out_dir=f"{out}/run")
    source = read_history(spark, sf_dir)
    assert back.count() == source.count()
    assert back.exceptAll(source).count() == 0
    assert source.exceptAll(back).count() == 0


def test_merge_landed_records_counts_copies_once(spark, sf_dir, landed):
    out = tempfile.mkdtemp(prefix="merge-")
    store = io.merge_landed_records(spark, sf_dir, out_dir=f"{out}/run")
    history = read_history(spark, sf_dir)
    ok = landed[landed["line"].map(fits)].drop_duplicates(["file_name", "seq"])
    landed_ids = [json.loads(line).get("id") for line in ok["line"]]
    ids = set(r["id"] for r in history.select("id").distinct().collect()) | set(landed_ids)
    assert store.count() == len(ids)
    assert store.agg(F.sum("copies")).first()[0] == history.count() + len(ok)
    firsts = history.groupBy("id").agg(F.min("file_name").alias("f"))
    joined = store.join(firsts, "id").filter(F.col("f") < F.col("first_file"))
    assert joined.count() == 0
    again = io.merge_landed_records(spark, sf_dir, out_dir=f"{out}/run")
    assert again.exceptAll(store).isEmpty() and again.count() == len(ids)



def pa_equal(table, name):
    import pyarrow.compute as pc

    return pc.equal(table.column("file_name"), name)


def test_two_objects_on_one_line_are_quarantined(spark):
    from datetime import datetime

    # Made-up landed lines for the test.
    rows = [
        (1, '{"id": 1} {"id": 2}'),
        (2, '{"id": 3, "s": "a } { b"}'),
        (3, '{"id": 4, "s": "quote \\" } {"}'),
        (7, '{"id": 8, "s": "slash \\\\" } {"}'),
        (4, '{"id": 5, "sensordatavalues": [{"id": 1, "value": "]", "value_type": "P1"}]}'),
        (5, '{"id": 6}}'),
        (6, '  {"id": 7}  '),
    ]
    lines = spark.createDataFrame(
        [("f.json", datetime(2025, 3, 1), s, l) for s, l in rows], "file_name string, landed_at timestamp_ntz, seq long, line string"
    )
    out = tempfile.mkdtemp(prefix="read-snapshots-")
    accepted, quarantine = io.parse_landed_to(spark, lines, f"{out}/run")
    assert sorted(r["id"] for r in accepted.collect()) == [3, 4, 5, 7]
    assert sorted(r["seq"] for r in quarantine.collect()) == [1, 5, 7]

"""The record store against a plain dictionary; all records are made up."""

import os
import random
import re
import tempfile

import pytest
from pyspark.sql import types as T

from airlens.sources import store
from airlens.sources.schema import HISTORY_SCHEMA

LANDED = T.StructType(HISTORY_SCHEMA.fields + [T.StructField("seq", T.LongType())])


def record(rid, file_name):
    return (rid, None, f"time {rid}", None, None, [], file_name)


def rows_of(records):
    return {r["id"]: (r["first_file"], r["copies"]) for r in records.collect()}


def test_a_merge_writes_only_the_folders_of_its_ids(spark):
    path = tempfile.mkdtemp(prefix="store-") + "/store"
    records = store.RecordStore(spark, path, buckets=16)
    records.add_history(spark.createDataFrame([record(i, "f1") for i in range(200)], HISTORY_SCHEMA))
    records.merge(spark.createDataFrame([(*record(7, "f2"), 1), (*record(7, "f2"), 2)], LANDED))
    folders = {number: [d for d in os.listdir(f"{path}/records/changes/batch_id={number}") if d.startswith("bucket=")] for number in (1, 2)}
    assert len(folders[1]) == 16 and len(folders[2]) == 1
    assert spark.read.parquet(f"{path}/records/changes/batch_id=2").count() == 1


def test_a_merge_and_a_read_shuffle_only_ids_of_stored_records(spark):
    path = tempfile.mkdtemp(prefix="store-") + "/store"
    records = store.RecordStore(spark, path, buckets=2)
    records.add_history(spark.createDataFrame([record(i, "f1") for i in range(50)], HISTORY_SCHEMA))
    records.merge(spark.createDataFrame([(*record(i, "f2"), i) for i in (3, 60)], LANDED))
    table = records.records()
    assert rows_of(table) == {i: ("f1", 1) for i in range(50)} | {3: ("f1", 2), 60: ("f2", 1)}
    replaced = [n for n in table.inputFiles() if "/replaced_keys/" in n]
    assert spark.read.parquet(*replaced).select("_key.id").collect() == [(3,)]

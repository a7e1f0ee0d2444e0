"""From raw documents to packed training sequences.

Every stage reads what its predecessor wrote, so a run can be followed, and
taken up again, between stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airlens.llm import stages
from airlens.session import new_run_dir
from airlens.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return stages.keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return stages.keep_one_of_similar(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return stages.cut_repeated_passages(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return stages.pack(docs)


STAGES = [
    ("quality_rules", quality),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        target = f"{folder}/{number}_{name}"
        result = stage(spark, docs, sf_dir)
        result.write.parquet(target)
        docs = spark.read.schema(result.schema).parquet(target)
    return docs

"""Stages that turn a table of documents into packed training sequences.

Each stage takes documents and returns documents with the same columns; the
last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.llm.packing import pack_texts
from airlens.llm.phrases import remove_passages
from airlens.llm.quality import quality_rules
from airlens.llm.repeats import text_key
from airlens.llm.similar import similar_groups


def nested(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, its key and the whole row, so that no column of a document clashes with one of a stage."""
    row = F.struct(*[docs[f"`{c}`"] for c in docs.columns])
    return docs.select("doc_id", "text", text_key().alias("text_key"), row.alias("row"))


def keep_good(docs: DataFrame) -> DataFrame:
    """Documents that pass the quality rules; a null text has no words and goes."""
    return quality_rules(nested(docs), ("row",)).filter("kept").select("row.*")


def keep_one_of_similar(docs: DataFrame) -> DataFrame:
    """The document of smallest id of each near-duplicate group.

    Of equal rows one stays.  Documents without words are in no group and stay.
    """
    groups = similar_groups(docs)
    row = F.struct("doc_id", "text_key")
    kept = groups.filter("n_shingles > 0").groupBy("group").agg(F.min(row).alias("kept")).select("kept")
    kept = kept.unionByName(groups.filter("n_shingles = 0").select(row.alias("kept")).distinct())
    docs = nested(docs)
    same = docs["text_key"].eqNullSafe(kept["kept.text_key"]) & docs["doc_id"].eqNullSafe(kept["kept.doc_id"])
    return docs.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text_key"]).select("row.*")


def cut_repeated_passages(docs: DataFrame) -> DataFrame:
    """Documents without the passages that occur more than once.

    The text and character count of other documents, null texts among them,
    stay as they are.
    """
    kinds = {field.name: field.dataType for field in docs.schema if field.name in ("text", "n_chars")}
    changed = remove_passages(docs).select(F.col("key").alias("text_key"), F.col("kept").alias("new_text"))
    found = nested(docs).join(changed, "text_key", "left")
    new = {"text": F.col("new_text"), "n_chars": F.length("new_text")}
    row = F.col("row")
    for name, kind in kinds.items():
        row = row.withField(name, F.when(F.col("new_text").isNull(), F.col("row")[name]).otherwise(new[name]).cast(kind))
    return found.select(row.alias("row")).select("row.*")


def pack(docs: DataFrame) -> DataFrame:
    """Pieces of all documents and their places in sequences."""
    return pack_texts(docs)

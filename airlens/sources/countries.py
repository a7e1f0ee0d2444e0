"""The country dimension: ISO 3166 codes with names and UN regions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _empty_as_null(c: Column) -> Column:
    return F.when(c != F.lit(""), c)


def read_countries(countries: DataFrame) -> DataFrame:
    """``(country_code, country_name, region, sub_region)`` from the stored table.

    Text is kept as stored (no trimming or case change); only empty text
    becomes NULL.  The code ``NA`` (Namibia) is a code, never a missing value.
    """
    return countries.select(
        F.col("alpha_2").alias("country_code"),
        _empty_as_null(F.col("name")).alias("country_name"),
        _empty_as_null(F.col("region")).alias("region"),
        _empty_as_null(F.col("sub_region")).alias("sub_region"),
    )


def read_country_csv(spark: SparkSession, path: str) -> DataFrame:
    """The ISO 3166 list as a CSV file with a header, all text, ready for :func:`read_countries`.

    Header names may be written with hyphens (``alpha-2``) or underscores.
    """
    listed = spark.read.option("header", "true").option("escape", '"').option("multiLine", "true").csv(path)
    return listed.toDF(*[name.strip().replace("-", "_") for name in listed.columns])

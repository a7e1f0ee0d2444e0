"""Mergeable sketches for counts and quantiles over large groups.

Both aggregates keep a small fixed-size state per group that Spark merges
map-side, so a country holding a large share of the rows costs no more
shuffle than a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog registers as a power of two: exact for small groups, and well
# inside 5% for large ones.
SKETCH_BITS = 14
# Quantile sketch accuracy: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000


def approx_distinct_per_key(df: DataFrame, key: str, targets: dict[str, str]) -> DataFrame:
    """Exact row count and estimated distinct non-NULL values per ``key``.

    ``targets`` maps output names to the columns to count.
    """
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[
            F.hll_sketch_estimate(F.hll_sketch_agg(column, SKETCH_BITS)).cast("double").alias(name)
            for name, column in targets.items()
        ],
    )


def approx_quantiles_per_key(df: DataFrame, key: str, value: str, quantiles: dict[str, float]) -> DataFrame:
    """Per ``key``: non-NULL count ``n`` and approximate quantiles of ``value``.

    Each quantile is a value of the group whose rank is within ``n / 10000``
    of the exact one.  Groups without values are left out.
    """
    probs = list(quantiles.values())
    sketch = F.percentile_approx(value, probs, QUANTILE_ACCURACY)
    return (
        df.groupBy(key)
        .agg(F.count(value).alias("n"), sketch.alias("_q"))
        .filter(F.col("n") > 0)
        .select(key, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(quantiles)])
    )

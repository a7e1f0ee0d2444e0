"""How AQI changed: day over day by key, and snapshot to snapshot.

Day-over-day (main scale): ``current_day`` is the latest date of the whole
input, ``previous_day`` the calendar day before.  Both are kept lazy as one
scalar subquery, so the date filter is applied before the shuffle instead
of collecting the date to the driver.  Means are of the integer AQI, rounded
half-up to 2 decimals before subtracting, exactly (see
:mod:`airlens.functions.rounding`).  By default a positive change means the
AQI rose, so rank 1 is the key whose air got dirtiest.

Snapshot-to-snapshot (snapshot scale): the mean AQI per key and snapshot,
each step this snapshot's mean minus the next one's (positive means the air
got cleaner), and the mean step per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlens.functions.aqi import aqi_upper_inclusive
from airlens.functions.parse import first_measurement, parse_number, parse_snapshot_time
from airlens.functions.rounding import (
    half_up_hundredths_of_mean,
    half_up_hundredths_of_ratio,
    hundredths_to_double,
)

WORSE = "worse"  # positive change: the AQI rose
CLEANER = "cleaner"  # positive change: the AQI fell


def daily_mean_aqi(scored: DataFrame, key: str = "country_name") -> DataFrame:
    """Mean AQI per ``(key, date)``, rounded half-up to 2 decimals.

    Rows with a NULL key or date are left out.  ``n_readings`` counts rows,
    ``n_scored`` rows with an AQI; ``avg_aqi`` is NULL when none is scored.
    """
    return (
        scored.filter(F.col(key).isNotNull() & F.col("date").isNotNull())
        .groupBy(key, "date")
        .agg(
            F.sum("aqi").alias("_sum"),
            F.count("aqi").alias("n_scored"),
            F.count(F.lit(1)).alias("n_readings"),
        )
        .select(
            key,
            "date",
            hundredths_to_double(half_up_hundredths_of_mean(F.col("_sum"), F.col("n_scored"))).alias("avg_aqi"),
            "n_readings",
            "n_scored",
        )
    )


def rank_change(scored: DataFrame, key: str, direction: str = WORSE) -> DataFrame:
    """Rank keys by the change of mean AQI between the last two days.

    One row per non-NULL key with rows on both days; a key whose AQI is all
    NULL on a day keeps its row with a NULL change, ranked last.  Ranks are
    1..n by change descending, ties by key ascending.  Ranking runs on the
    aggregated rows only (one per key).
    """
    if direction not in (WORSE, CLEANER):
        raise ValueError(f"direction must be {WORSE!r} or {CLEANER!r}")
    current = scored.select(F.max("date")).scalar()
    previous = F.date_sub(current, 1)
    marked = scored.select(
        key,
        "aqi",
        (F.col("date") == previous).alias("_on_prev"),
        (F.col("date") == current).alias("_on_cur"),
    ).filter(F.col(key).isNotNull() & (F.col("_on_prev") | F.col("_on_cur")))
    per_key = (
        marked.groupBy(key)
        .agg(
            F.count_if("_on_prev").alias("_prev_rows"),
            F.count_if("_on_cur").alias("_cur_rows"),
            F.sum(F.when(F.col("_on_prev"), F.col("aqi"))).alias("_prev_sum"),
            F.count(F.when(F.col("_on_prev"), F.col("aqi"))).alias("_prev_n"),
            F.sum(F.when(F.col("_on_cur"), F.col("aqi"))).alias("_cur_sum"),
            F.count(F.when(F.col("_on_cur"), F.col("aqi"))).alias("_cur_n"),
        )
        .filter((F.col("_prev_rows") > 0) & (F.col("_cur_rows") > 0))
        .withColumn("_prev_h", half_up_hundredths_of_mean(F.col("_prev_sum"), F.col("_prev_n")))
        .withColumn("_cur_h", half_up_hundredths_of_mean(F.col("_cur_sum"), F.col("_cur_n")))
    )
    delta = F.col("_cur_h") - F.col("_prev_h")
    if direction == CLEANER:
        delta = -delta
    ranked = per_key.withColumn("_delta_h", delta)
    order = Window.orderBy(F.col("_delta_h").desc_nulls_last(), F.col(key).asc_nulls_last())
    return ranked.select(
        F.row_number().over(order).cast("int").alias("rank"),
        key,
        previous.alias("previous_day"),
        current.alias("current_day"),
        hundredths_to_double(F.col("_prev_h")).alias("previous_avg_aqi"),
        hundredths_to_double(F.col("_cur_h")).alias("current_avg_aqi"),
        hundredths_to_double(F.col("_delta_h")).alias("improvement"),
    )


def daily_sums(scored: DataFrame, key: str) -> DataFrame:
    """Additive daily totals per ``(key, date)``, NULL key and date included.

    ``_sum`` and ``n_scored`` total the non-NULL AQI, ``n_readings`` the
    rows.  Totals combine by addition, so tables kept up to date by streams
    can recompute or merge them group by group.
    """
    return scored.groupBy(key, "date").agg(
        F.sum("aqi").alias("_sum"),
        F.count("aqi").alias("n_scored"),
        F.count(F.lit(1)).alias("n_readings"),
    )


def daily_mean_from_sums(sums: DataFrame, key: str) -> DataFrame:
    """:func:`daily_mean_aqi` from :func:`daily_sums` rows."""
    return sums.filter(F.col(key).isNotNull() & F.col("date").isNotNull() & (F.col("n_readings") > 0)).select(
        key,
        "date",
        hundredths_to_double(half_up_hundredths_of_mean(F.col("_sum"), F.col("n_scored"))).alias("avg_aqi"),
        F.col("n_readings").cast("bigint").alias("n_readings"),
        F.col("n_scored").cast("bigint").alias("n_scored"),
    )


def row_number_over(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Number the rows 1..n in ``order`` without gathering them in one task.

    The rows are range-partitioned and sorted by ``order``, then
    checkpointed so the partitions and their order are fixed.  Each row's
    number is its position in its partition plus the row count of all
    earlier partitions; those counts are one row per partition, so the
    table broadcast to add them is bounded by the partition count.
    """
    from airlens.session import shared_dir

    shared_dir(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint()
    tagged = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    return (
        tagged.join(F.broadcast(offsets), on="_pid")
        .withColumn(name, F.col("_offset") + F.col("_pos") + 1)
        .drop("_pid", "_pos", "_offset")
    )


def rank_change_from_sums(
    sums: DataFrame, key: str, direction: str = WORSE, bounded_keys: bool = True
) -> DataFrame:
    """:func:`rank_change` from :func:`daily_sums` rows of all keys.

    ``current_day`` is the latest date of any row, NULL keys included, as
    when ranking from the readings themselves.  With ``bounded_keys`` (the
    keys come from a small dimension such as countries or clusters) the
    ranking is one window over one row per key; otherwise the rows are
    numbered with :func:`row_number_over`, which scales with the key count.
    """
    current = sums.filter(F.col("n_readings") > 0).select(F.max("date")).scalar()
    previous = F.date_sub(current, 1)
    # The day flags are plain columns before the aggregate: aggregate
    # arguments may not hold a subquery whose plan Spark cannot prove
    # deterministic (model predictions, for example).
    marked = sums.select(
        key,
        "_sum",
        "n_scored",
        "n_readings",
        (F.col("date") == previous).alias("_on_prev"),
        (F.col("date") == current).alias("_on_cur"),
    ).filter(F.col(key).isNotNull() & (F.col("_on_prev") | F.col("_on_cur")))
    on_prev, on_cur = F.col("_on_prev"), F.col("_on_cur")
    per_key = (
        marked.groupBy(key)
        .agg(
            F.sum(F.when(on_prev, F.col("n_readings"))).alias("_prev_rows"),
            F.sum(F.when(on_cur, F.col("n_readings"))).alias("_cur_rows"),
            F.sum(F.when(on_prev, F.col("_sum"))).alias("_prev_sum"),
            F.sum(F.when(on_prev, F.col("n_scored"))).alias("_prev_n"),
            F.sum(F.when(on_cur, F.col("_sum"))).alias("_cur_sum"),
            F.sum(F.when(on_cur, F.col("n_scored"))).alias("_cur_n"),
        )
        .filter((F.col("_prev_rows") > 0) & (F.col("_cur_rows") > 0))
        .withColumn("_prev_h", half_up_hundredths_of_mean(F.col("_prev_sum"), F.col("_prev_n")))
        .withColumn("_cur_h", half_up_hundredths_of_mean(F.col("_cur_sum"), F.col("_cur_n")))
    )
    delta = F.col("_cur_h") - F.col("_prev_h")
    if direction == CLEANER:
        delta = -delta
    order = [F.col("_delta_h").desc_nulls_last(), F.col(key).asc_nulls_last()]
    deltas = per_key.withColumn("_delta_h", delta)
    if bounded_keys:
        ranked = deltas.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    else:
        ranked = row_number_over(deltas, order).withColumn("rank", F.col("rank").cast("int"))
    return ranked.select(
        "rank",
        key,
        previous.alias("previous_day"),
        current.alias("current_day"),
        hundredths_to_double(F.col("_prev_h")).alias("previous_avg_aqi"),
        hundredths_to_double(F.col("_cur_h")).alias("current_avg_aqi"),
        hundredths_to_double(F.col("_delta_h")).alias("improvement"),
    )


def upper_inclusive_scores(raw: DataFrame, keep: tuple[Column, ...] = ()) -> DataFrame:
    """Every raw row scored on the gap-free 0-10 snapshot scale.

    PM values are the first P1 and P2 elements by position; missing ones
    score 0, so rows without particulates count with AQI 0.  ``keep`` adds
    further column expressions over the raw row.
    """
    pm10 = parse_number(first_measurement("sensordatavalues", "P1"))
    pm25 = parse_number(first_measurement("sensordatavalues", "P2"))
    return raw.select(
        "id",
        "file_name",
        parse_snapshot_time(F.col("file_name")).alias("snapshot_ts"),
        F.col("location.country").alias("country_code"),
        pm10.alias("pm10"),
        pm25.alias("pm25"),
        *keep,
    ).withColumn("aqi", aqi_upper_inclusive(F.col("pm10"), F.col("pm25")))


def snapshot_mean(scores: DataFrame, key: str = "country_code") -> DataFrame:
    """Exact mean AQI per ``(key, snapshot_ts)``, zeros and repeats included.

    Also returns the integer ``_sum`` so later steps can stay exact.
    """
    return (
        scores.filter(F.col(key).isNotNull())
        .groupBy(key, "snapshot_ts")
        .agg(
            F.avg("aqi").alias("avg_aqi"),
            F.count(F.lit(1)).alias("n_rows"),
            F.sum("aqi").alias("_sum"),
        )
    )


def snapshot_step(means: DataFrame, key: str = "country_code") -> DataFrame:
    """Per key and snapshot, this mean minus the next snapshot's mean.

    Computed on the exact means (``_sum / n_rows``) and rounded half-up to
    2 decimals; NULL for a key's last snapshot.  The window runs over
    aggregated rows, one per snapshot of the key.
    """
    w = Window.partitionBy(key).orderBy("snapshot_ts")
    s1, n1 = F.col("_sum"), F.col("n_rows")
    s2, n2 = F.lead("_sum").over(w), F.lead("n_rows").over(w)
    num = s1.cast("decimal(38,0)") * n2 - s2.cast("decimal(38,0)") * n1
    step_h = half_up_hundredths_of_ratio(num, n1.cast("decimal(38,0)") * n2)
    return means.select(
        key, "snapshot_ts", "avg_aqi", hundredths_to_double(step_h).alias("step"), "n_rows", "_sum"
    )


def last_snapshot_change(means: DataFrame, key: str = "country_code") -> DataFrame:
    """``check_change``: each key's mean at the latest snapshot minus that at the one before.

    The two snapshots are the latest ones of all keys together.  Computed on the
    exact means, like :func:`snapshot_step` but positive when the AQI rose; NULL
    for a key that lacks one of them.
    """
    times = means.filter("snapshot_ts IS NOT NULL").select("snapshot_ts").distinct().orderBy(F.desc("snapshot_ts")).limit(2)
    last = times.select(F.max("snapshot_ts")).scalar()
    before = times.select(F.when(F.count("snapshot_ts") == 2, F.min("snapshot_ts"))).scalar()

    def at(time: Column, name: str) -> list[Column]:
        return [F.max(F.when(F.col("snapshot_ts") == time, F.col(c)).cast("decimal(38,0)")).alias(name + c) for c in ("_sum", "n_rows")]

    both = means.groupBy(key).agg(*at(last, "last"), *at(before, "before"))
    rise = F.col("last_sum") * F.col("beforen_rows") - F.col("before_sum") * F.col("lastn_rows")
    exact = half_up_hundredths_of_ratio(rise, F.col("lastn_rows") * F.col("beforen_rows"))
    return both.select(key, hundredths_to_double(exact).alias("check_change"))


def mean_improvement(steps: DataFrame, key: str = "country_code") -> DataFrame:
    """Mean of each key's non-NULL steps (NULL with one snapshot)."""
    # Steps have two decimals; integer sums make equal means equal to the last bit.
    total = F.sum(F.round(F.col("step") * 100).cast("long"))
    return steps.groupBy(key).agg(
        F.try_divide(total, F.count("step") * 100).alias("improvement"), F.count(F.lit(1)).alias("n_snapshots")
    )


def top_keys(ranking: DataFrame, score: str, key: str, n: int) -> DataFrame:
    """The ``n`` rows with the highest ``score``, NULLs last, ties by ``key``.

    Spark plans the sort and limit as a distributed top-k.
    """
    return ranking.orderBy(F.col(score).desc_nulls_last(), F.col(key).asc_nulls_last()).limit(n)

"""Jobs that rank how air quality changed.

Main scale: day-over-day change of the mean AQI per country, sub-region or
sensor.  Snapshot scale: per country code, the mean AQI of every
snapshot, the step to the next snapshot and the mean step over the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.operators import change as ops
from airlens.operators import revisions
from airlens.plans.readings import load_countries, scored_readings_frame
from airlens.session import new_run_dir, shared_dir
from airlens.sources.sinks import read_csv, write_csv
from airlens.sources.tables import read_history



def _ranking_schema(key: str, key_type: str) -> str:
    return (
        f"rank INT, {key} {key_type}, previous_day DATE, current_day DATE, "
        "previous_avg_aqi DOUBLE, current_avg_aqi DOUBLE, improvement DOUBLE"
    )


def ranked_by_change(spark: SparkSession, folder: str, key: str, bounded_keys: bool = True) -> DataFrame:
    """Day-over-day ranking by ``key`` from checkpointed daily totals.

    The daily totals per ``(key, date)`` are small; checkpointing them runs
    the cleaning once, and the latest date and both days' means then come
    from the stored totals.
    """
    shared_dir(spark)
    sums = ops.daily_sums(scored_readings_frame(spark, folder), key).checkpoint()
    return ops.rank_change_from_sums(sums, key, bounded_keys=bounded_keys)


def country_change(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Countries ranked by day-over-day AQI change, written as CSV.

    Positive change means the AQI rose, so rank 1 got dirtiest.  Returns
    the written ranking read back.
    """
    ranking = ranked_by_change(spark, folder, "country_name")
    path = out_dir or new_run_dir(spark, "country_change")
    write_csv(ranking.coalesce(1), path)
    return read_csv(spark, path, _ranking_schema("country_name", "STRING"))


def sensor_change(spark: SparkSession, folder: str) -> DataFrame:
    """Sensors ranked by day-over-day AQI change.

    Sensors are not a bounded dimension, so the ranking is numbered across
    partitions instead of in one window.
    """
    return ranked_by_change(spark, folder, "sensor_id", bounded_keys=False)


def subregion_change(spark: SparkSession, folder: str) -> DataFrame:
    """Sub-regions ranked by day-over-day change of their mean AQI."""
    return ranked_by_change(spark, folder, "sub_region")


def daily_mean_aqi(spark: SparkSession, folder: str) -> DataFrame:
    """Daily mean AQI per country over the whole history."""
    return ops.daily_mean_aqi(scored_readings_frame(spark, folder), "country_name")


def _snapshot_means(spark: SparkSession, folder: str) -> DataFrame:
    return ops.snapshot_mean(ops.upper_inclusive_scores(read_history(spark, folder)))


def country_snapshot_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Exact mean snapshot-scale AQI per country code and snapshot."""
    return _snapshot_means(spark, folder).select("country_code", "snapshot_ts", "avg_aqi", "n_rows")


def snapshot_step(spark: SparkSession, folder: str) -> DataFrame:
    """Per country code and snapshot, the AQI change to the next snapshot."""
    return ops.snapshot_step(_snapshot_means(spark, folder)).select(
        "country_code", "snapshot_ts", "avg_aqi", "step"
    )


def daily_aqi_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Daily mean AQI per country after each snapshot file that changed it, to tell when a day's figure is final."""
    return revisions.daily_aqi_revisions(read_history(spark, folder), load_countries(spark, folder))


def cross_check_change(spark: SparkSession, folder: str) -> DataFrame:
    """The day-over-day change of each country beside its change between the last two snapshots.

    Both are positive when the air got worse; ``agrees`` says whether they have
    the same direction, and is NULL where one is missing.
    """
    shared_dir(spark)
    main = ranked_by_change(spark, folder, "country_name").select("country_name", F.col("improvement").alias("main_change"))
    check = ops.last_snapshot_change(_snapshot_means(spark, folder).checkpoint())
    codes = load_countries(spark, folder).select("country_name", "country_code")
    agrees = F.signum("main_change") == F.signum("check_change")
    return main.join(codes, "country_name", "left").join(check, "country_code", "left").select(
        "country_name", "country_code", "main_change", "check_change", agrees.alias("agrees")
    )


def mean_improvement(spark: SparkSession, folder: str) -> DataFrame:
    """Mean step-to-step AQI gain per country code, for every code."""
    return ops.mean_improvement(ops.snapshot_step(_snapshot_means(spark, folder)))


def country_trend(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Top country codes by mean step-to-step AQI gain over the history."""
    trend = ops.mean_improvement(ops.snapshot_step(_snapshot_means(spark, folder)))
    top = ops.top_keys(trend, "improvement", "country_code", n)
    names = load_countries(spark, folder).select("country_code", "country_name")
    return top.join(names, on="country_code", how="left").select(
        "country_name", "country_code", F.col("improvement")
    )

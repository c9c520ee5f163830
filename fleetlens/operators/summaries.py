"""Percentiles over any range of days from stored daily summaries.

A summary is a quantile sketch: a few kilobytes that answer percentiles within a known
rank error, and that merge without looking at the values again.  One is kept for each
service and day, so a new day only adds its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import SECONDS_PER_DAY, time_bucket

SKETCH_SIZE = 1600  # keeps the rank error near 0.2 %
WEEK = 7
PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def service_days(container_usage: DataFrame, memberships: DataFrame) -> DataFrame:
    """(app_du, day, n, sketch): the CPU samples of each service and day; ``memberships`` maps containers to services.

    A container listed under several services counts in each; samples without a value don't count.
    """
    samples = container_usage.where(F.col("cpu_util_percent").isNotNull()).select(
        "container_id", time_bucket("time_stamp", SECONDS_PER_DAY).alias("day"), "cpu_util_percent")
    return samples.join(memberships, "container_id").groupBy("app_du", "day").agg(
        F.count("*").alias("n"), F.kll_sketch_agg_bigint("cpu_util_percent", SKETCH_SIZE).alias("sketch"))


def store_days(days: DataFrame, path: str) -> None:
    """Write summaries to the table at ``path``; of the days there, only those in ``days`` are replaced."""
    days.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def rolling_percentiles(days: DataFrame, width: int = WEEK) -> DataFrame:
    """CPU percentiles of each service over ``width`` days up to each day on which it has samples."""
    last = F.col("day").cast("bigint")
    windows = days.select("app_du", "n", "sketch", last.alias("day"), F.explode(F.sequence(last, last + (width - 1))).alias("until"))
    merged = windows.groupBy("app_du", "until").agg(
        F.max("day").alias("latest"), F.count("*").alias("days"), F.sum("n").alias("n"),
        F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch")).where("latest = until")
    return merged.select("app_du", F.col("until").alias("day"), "days", "n", *[
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(p)).alias(name) for name, p in PERCENTILES.items()])

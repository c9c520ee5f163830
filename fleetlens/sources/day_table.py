"""A table of samples stored by day, to which late samples can be added day by day.

Each row keeps the ``delivery`` it came with, '' for those present when its day was
closed.  Adding a delivery rewrites the days that it touches and no others, and a
delivery that is added again replaces itself, so repeated rows need no telling apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.columns import SECONDS_PER_DAY, time_bucket
from fleetlens.sources.exports import part_files
from fleetlens.sources.staging import run_folder, stage_parquet

AT_CLOSE = ""


def _by_day(samples: DataFrame, delivery: str) -> DataFrame:
    return samples.withColumn("delivery", F.lit(delivery)).withColumn("day", time_bucket("time_stamp", SECONDS_PER_DAY))


def close_days(samples: DataFrame, path: str) -> None:
    """Store ``samples`` by day at ``path``, in place of any table there."""
    _by_day(samples, AT_CLOSE).write.mode("overwrite").partitionBy("day").parquet(path)


def add_late(samples: DataFrame, path: str, delivery: str) -> None:
    """Add samples that arrived after their days were closed, rewriting only those days.

    ``delivery`` names the samples; running the same delivery again changes nothing.
    """
    spark = samples.sparkSession
    late = _by_day(samples, delivery)
    touched = [r["day"] for r in late.select("day").distinct().collect()]  # as many as the table has days, at most
    if not touched:
        return
    stored = spark.read.parquet(path).where(F.col("day").isin(touched)) if _has_days(spark, path) else late.limit(0)
    kept = stored.where(F.col("delivery") != delivery).unionByName(late)
    # The days are read completely before they are written to.
    fresh = stage_parquet(kept.repartitionByRange("day", "time_stamp"), run_folder(spark, "touched-days"))
    fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def _has_days(spark: SparkSession, path: str) -> bool:
    """Whether the table at ``path`` holds any day yet; one without rows has no files to read."""
    return bool(part_files(spark, f"{path}/day=*"))


def day_summary(stored: DataFrame) -> DataFrame:
    """Samples, late samples, and the mean CPU without and with the late ones, for each stored day."""
    at_close = F.col("delivery") == AT_CLOSE
    return stored.groupBy(F.col("day").cast("bigint").alias("day")).agg(
        F.count("*").alias("samples"), F.count_if(~at_close).alias("late_samples"),
        F.avg(F.when(at_close, F.col("cpu_util_percent"))).alias("cpu_at_close"), F.avg("cpu_util_percent").alias("cpu"))

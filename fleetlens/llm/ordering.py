"""Positions and running totals over a whole table, range by range."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.sources.staging import run_folder, stage_parquet


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder in the session's shared folder and scan it from there."""
    return stage_parquet(df, run_folder(df.sparkSession, label))


def with_running_total(df: DataFrame, order: list[str], amount: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over all rows before this one in ``order``.

    Rows are dealt into ranges of ``order`` and staged; each range sums its own
    rows, and a table with one row per range supplies what lies before it.
    ``order`` should tell all rows apart, or the order among equals is arbitrary.
    """
    ranged = stage(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = (ranged.groupBy("_range").agg(F.sum(amount).alias("_sum"))
              .select("_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before")))
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.withColumn("_within", F.coalesce(F.sum(amount).over(within), F.lit(0)))
            .join(before, "_range")
            .withColumn(name, F.col("_before") + F.col("_within"))
            .drop("_range", "_before", "_within"))

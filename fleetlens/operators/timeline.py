"""Histories in time order: what held before a row, totals over time, and unbroken periods.

Rows are dealt into ranges of group and time, each range is worked through in its own
task, and a small table carries what one range leaves to the next.  So a group may hold
any share of the rows without landing in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.distributions import prefix_sum
from fleetlens.sources.staging import run_folder, stage_parquet


def carry_forward(df: DataFrame, by: list[str], order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the latest non-null ``value`` among the rows before this one in its group.

    Rows are ordered by ``order``, which should tell the rows of a group apart; groups must
    not be null.  A struct counts as non-null even if its fields are null, so a value that
    may be null itself can be carried inside one.
    """
    ranged = df.repartitionByRange(*by, *order).withColumn("_range", F.spark_partition_id())
    rows = stage_parquet(ranged, run_folder(df.sparkSession, "timeline"))
    earlier = Window.partitionBy(*by, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    latest = rows.groupBy(*by, "_range").agg(
        F.max_by(value, F.when(F.col(value).isNotNull(), F.struct(*order))).alias("_latest"))
    before = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # Only the first group of a range can have begun before it, so this holds one row a range at most.
    carried = latest.select(*by, "_range", F.last("_latest", ignorenulls=True).over(before).alias("_carried")).where(
        F.col("_carried").isNotNull())
    return (rows.withColumn("_near", F.last(value, ignorenulls=True).over(earlier))
            .join(F.broadcast(carried), [*by, "_range"], "left")
            .withColumn(name, F.coalesce("_near", "_carried")).drop("_near", "_carried", "_range"))


def unbroken_periods(moments: DataFrame, by: str, time: str, holds: Column) -> DataFrame:
    """Rows for which ``holds`` is true, numbered by ``period``: runs that no other row interrupts.

    ``moments`` has one row per group and time.  A period's number is the count of
    interrupting rows before it in its group, so it is unique within the group.
    """
    marked = moments.withColumn("_breaks", F.when(holds, 0).otherwise(1).cast("bigint"))
    counted = prefix_sum(marked, [by], time, "_breaks", "period")
    return counted.where("_breaks = 0").drop("_breaks")

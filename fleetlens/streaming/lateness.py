"""Exact per-row lateness in arrival order.

A row counts if its time stamp is at most ``allowed`` seconds behind the
greatest time stamp among the rows that arrived before it.  Spark's event-time
watermark only moves between micro-batches, so within a batch this is
computed exactly: an exclusive running maximum in arrival order, found range
by range (each range's running maximum in its own task, plus the maximum of
all earlier ranges from a small table) and combined with the maximum carried
over from earlier batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _ranges(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def batch_summary(df: DataFrame, order_col: str, time_col: str) -> tuple[int, float | None, list]:
    """Row count, greatest time stamp and arrival-order range bounds of a batch, in one pass."""
    p = _ranges(df)
    fractions = [i / p for i in range(1, p)] or [0.5]
    row = df.agg(F.count("*"), F.max(time_col),
                 F.percentile_approx(order_col, fractions, 10 * p)).collect()[0]
    n, top, bounds = int(row[0]), row[1], list(row[2] or [])
    if p == 1:
        bounds = []
    return n, top, bounds


def max_before(df: DataFrame, order_col: str, value_col: str, out_col: str,
               bounds: list | None = None) -> DataFrame:
    """Add ``out_col``: the greatest ``value_col`` among rows earlier in ``order_col`` order.

    ``bounds`` cut the arrival order into ranges (none: a single range).
    """
    if bounds:
        edges = F.array(*[F.lit(b) for b in bounds])
        work = df.withColumn("_r", F.size(F.filter(edges, lambda b: b < F.col(order_col))))
    else:
        work = df.withColumn("_r", F.lit(0))
    inside = Window.partitionBy("_r").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = work.withColumn("_in", F.max(value_col).over(inside))
    if not bounds:
        return local.withColumnRenamed("_in", out_col).drop("_r")
    per_range = work.groupBy("_r").agg(F.max(value_col).alias("_m"))
    earlier = Window.orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select("_r", F.max("_m").over(earlier).alias("_before"))
    out = local.join(F.broadcast(offsets), "_r")
    return out.withColumn(out_col, F.greatest("_in", "_before")).drop("_r", "_in", "_before")


def flag_late(df: DataFrame, order_col: str, time_col: str, carried_max: float | None,
              allowed: float, bounds: list | None = None) -> DataFrame:
    """Add boolean ``late``: the row is more than ``allowed`` behind an earlier time stamp.

    ``carried_max`` is the greatest time stamp of all earlier batches (None at the start);
    ``bounds`` come from ``batch_summary`` (computed here if not given).
    """
    if bounds is None:
        _, _, bounds = batch_summary(df, order_col, time_col)
    tagged = max_before(df, order_col, time_col, "_prior", bounds)
    prior: Column = F.col("_prior")
    if carried_max is not None:
        prior = F.greatest(prior, F.lit(float(carried_max)))
    late = F.coalesce(F.col(time_col) < prior - F.lit(float(allowed)), F.lit(False))
    return tagged.withColumn("late", late).drop("_prior")

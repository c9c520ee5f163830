"""Tumbling-window means maintained as samples stream in, with exact late-row handling.

Each micro-batch: flag rows more than ``allowed_lateness`` seconds behind the
greatest earlier time stamp (see ``lateness``) and write them to the late-row
output; sum the counted rows per key and window; merge those partial sums into
the open windows left by the previous batch; and move every window that no
future row can still reach (its end at or before the running maximum minus
the allowed lateness) to the emitted output.  Sums and counts merge exactly,
so the means equal a batch computation over the counted rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions.columns import time_bucket
from fleetlens.streaming import state
from fleetlens.streaming.arrivals import arriving
from fleetlens.streaming.lateness import batch_summary, flag_late


@dataclass(frozen=True)
class WindowedMeans:
    """What to average: keys, window width and metric columns of the prepared rows."""

    keys: tuple[str, ...]
    width: int
    bucket_name: str
    metrics: tuple[str, ...]
    prepare: Callable[[DataFrame], DataFrame]
    time_col: str = "time_stamp"
    order_col: str = "seq"
    allowed_lateness: float = 6 * 3600.0
    require_all_means: bool = False


def _folders(root: str) -> dict[str, str]:
    return {name: f"{root}/{name}" for name in ("windows", "late", "marks")}


def _partial(rows: DataFrame, spec: WindowedMeans) -> DataFrame:
    prepared = spec.prepare(rows)
    for k in spec.keys:
        prepared = prepared.where(F.col(k).isNotNull())
    aggs: list[Column] = []
    for m in spec.metrics:
        aggs += [F.sum(m).cast("double").alias(f"{m}_sum"), F.count(m).alias(f"{m}_n")]
    bucket = time_bucket(spec.time_col, spec.width).alias(spec.bucket_name)
    return prepared.groupBy(*spec.keys, bucket).agg(*aggs)


def _merge(parts: list[DataFrame], spec: WindowedMeans) -> DataFrame:
    both = parts[0]
    for p in parts[1:]:
        both = both.unionByName(p)
    aggs: list[Column] = []
    for m in spec.metrics:
        aggs += [F.sum(f"{m}_sum").alias(f"{m}_sum"), F.sum(f"{m}_n").alias(f"{m}_n")]
    return both.groupBy(*spec.keys, spec.bucket_name).agg(*aggs)


def process_batch(batch: DataFrame, batch_id: int, spec: WindowedMeans, root: str,
                  carry: dict | None = None) -> None:
    """Handle one micro-batch; safe to rerun for the same ``batch_id``.

    Windows are written under ``windows/batch_id=N`` split by ``final``: final
    windows are emitted once and never change; the others are the open state the
    next batch merges into.  ``carry`` holds the running maximum the previous
    batch of this run committed; without it the stored mark is read.
    """
    spark = batch.sparkSession
    paths = _folders(root)
    if carry is not None and carry.get("batch_id") == batch_id - 1:
        carried = carry["max_time"]
    else:
        previous_mark = state.read_batch(spark, paths["marks"], batch_id - 1)
        carried = previous_mark.collect()[0]["max_time"] if previous_mark is not None else None
    rows = batch.persist()
    _, batch_max, bounds = batch_summary(rows, spec.order_col, spec.time_col)
    tagged = flag_late(rows, spec.order_col, spec.time_col, carried, spec.allowed_lateness,
                       bounds).persist()
    state.write_batch(tagged.where(F.col("late")).drop("late"), paths["late"], batch_id)
    known = [v for v in (carried, batch_max) if v is not None]
    running = max(known) if known else None
    parts = [_partial(tagged.where(~F.col("late")).drop("late"), spec)]
    previous = None
    if batch_id > 0:
        previous = state.read_path(spark, f"{state.batch_path(paths['windows'], batch_id - 1)}/final=false")
    if previous is not None:
        parts.append(previous)
    merged = _merge(parts, spec)
    if running is None:
        final = F.lit(False)
    else:
        end = (F.col(spec.bucket_name) + 1) * F.lit(spec.width)
        final = end <= F.lit(float(running) - spec.allowed_lateness)
    merged.withColumn("final", final).write.mode("overwrite").partitionBy("final").parquet(
        state.batch_path(paths["windows"], batch_id))
    mark = spark.createDataFrame([(None if running is None else float(running),)],
                                 T.StructType([T.StructField("max_time", T.DoubleType())]))
    state.write_batch(mark, paths["marks"], batch_id)
    if carry is not None:
        carry.update(batch_id=batch_id, max_time=running)
    tagged.unpersist()
    rows.unpersist()


def run(spark: SparkSession, source: str, schema: T.StructType, spec: WindowedMeans, root: str,
        checkpoint: str, files_per_batch: int | None = 1) -> None:
    """Process every file now in ``source`` and stop; rerun to pick up newly landed files.

    Lateness is exact if each micro-batch holds only rows that arrived after all earlier batches.
    """
    carry: dict = {}
    query = (
        arriving(spark, source, schema, files_per_batch)
        .writeStream.foreachBatch(lambda df, bid: process_batch(df, bid, spec, root, carry))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def result(spark: SparkSession, spec: WindowedMeans, root: str) -> DataFrame:
    """Means of every window so far: emitted windows plus those still open after the last batch."""
    windows_root = _folders(root)["windows"]
    stored = state.read_all(spark, windows_root)
    last = state.last_batch(spark, windows_root)
    if stored is None or last is None:
        raise RuntimeError(f"no batch has been processed under {root}")
    is_final = F.col("final").cast("string") == F.lit("true")
    keep = is_final | (F.col("batch_id") == F.lit(last))
    merged = _merge([stored.where(keep).drop("batch_id", "final")], spec)
    means = [F.try_divide(F.col(f"{m}_sum"), F.col(f"{m}_n")).alias(m) for m in spec.metrics]
    out = merged.select(*spec.keys, spec.bucket_name, *means)
    if spec.require_all_means:
        out = out.dropna(subset=list(spec.metrics))
    return out


def late_rows(spark: SparkSession, root: str) -> DataFrame | None:
    """Rows set aside as too late, with the batch that received them."""
    return state.read_all(spark, _folders(root)["late"])

"""A current-state table of batch tasks, upserted as task records stream in.

The merge of task records is associative and ignores arrival order: per
(job_name, task_name) it keeps the greatest record by (start_time, end_time,
status, instance_num) and adds up record counts.  So the table is kept as a
base plus deltas: each micro-batch writes only its own records, reduced to
one row per task, and every ``COMPACT_EVERY`` batches the latest base and the
newer deltas are merged into a new base.  A batch costs work in proportion
to its own size; the whole table is rewritten only at compaction.  Reading
merges the latest base with the deltas written after it.  Everything a batch
writes is keyed by its batch id and derived only from what earlier batches
committed, so a replayed batch rewrites the same files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.streaming import state
from fleetlens.streaming.arrivals import arriving

KEYS = ["job_name", "task_name"]
ORDER = ["start_time", "end_time", "status", "instance_num"]
COLUMNS = ["job_name", "task_name", "status", "start_time", "end_time", "instance_num", "records"]
# A new base is written after every this many batches.
COMPACT_EVERY = 8


def _reduce(rows: DataFrame) -> DataFrame:
    best = rows.groupBy(*KEYS).agg(F.max(F.struct(*ORDER)).alias("_best"),
                                   F.sum("records").alias("records"))
    return best.select(*KEYS, *[F.col(f"_best.{c}").alias(c) for c in ORDER],
                       F.col("records").cast("bigint").alias("records")).select(*COLUMNS)


def _snapshot(spark: SparkSession, root: str, upto: int | None) -> DataFrame | None:
    """Latest base at or before ``upto`` plus the deltas after it (unreduced), or None."""
    bases = state.read_all(spark, f"{root}/base")
    base_id = None
    if bases is not None:
        cand = bases.select("batch_id").distinct()
        if upto is not None:
            cand = cand.where(F.col("batch_id") <= F.lit(upto))
        base_id = cand.agg(F.max("batch_id")).collect()[0][0]
    parts = []
    if base_id is not None:
        parts.append(state.read_batch(spark, f"{root}/base", int(base_id)).select(*COLUMNS))
    deltas = state.read_all(spark, f"{root}/delta")
    if deltas is not None:
        cond = F.lit(True)
        if base_id is not None:
            cond = cond & (F.col("batch_id") > F.lit(int(base_id)))
        if upto is not None:
            cond = cond & (F.col("batch_id") <= F.lit(upto))
        parts.append(deltas.where(cond).select(*COLUMNS))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def process_batch(batch: DataFrame, batch_id: int, root: str, compact_every: int = COMPACT_EVERY) -> None:
    """Write one micro-batch's reduced records; compact into a new base when due."""
    spark = batch.sparkSession
    incoming = batch.where(F.col("job_name").isNotNull() & F.col("task_name").isNotNull()).select(
        *KEYS, *ORDER, F.lit(1).cast("bigint").alias("records"))
    state.write_batch(_reduce(incoming), f"{root}/delta", batch_id)
    if (batch_id + 1) % compact_every == 0:
        snapshot = _snapshot(spark, root, batch_id)
        if snapshot is not None:
            state.write_batch(_reduce(snapshot), f"{root}/base", batch_id)


def run(spark: SparkSession, source: str, schema: T.StructType, root: str, checkpoint: str,
        files_per_batch: int | None = 1) -> None:
    """Upsert every task file now in ``source`` and stop; rerun to pick up new files."""
    query = (
        arriving(spark, source, schema, files_per_batch)
        .writeStream.foreachBatch(lambda df, bid: process_batch(df, bid, root))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current(spark: SparkSession, root: str) -> DataFrame:
    """The current task table: the latest base merged with the deltas after it."""
    snapshot = _snapshot(spark, root, None)
    if snapshot is None:
        raise RuntimeError(f"no task record has been processed under {root}")
    return _reduce(snapshot)

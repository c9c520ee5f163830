"""Small per-batch state folders kept beside a streaming job's output.

A job keeps its state as Parquet partitions named by batch id; a replayed
batch overwrites its own partition, and a batch reads the state its
predecessor committed, never its own.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write (or rewrite, on replay) the partition of one batch."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def read_path(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet data at ``path``, or None if nothing was written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":  # unreadable state must not pass for none
            raise
        return None


def read_batch(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    """The partition one batch wrote, or None if it wrote none."""
    if batch_id < 0:
        return None
    return read_path(spark, batch_path(root, batch_id))


def read_all(spark: SparkSession, root: str) -> DataFrame | None:
    """Every batch partition with its ``batch_id`` column, or None if there is none yet."""
    return read_path(spark, root)


def last_batch(spark: SparkSession, root: str) -> int | None:
    """Greatest batch id with a partition under ``root``, by the names of its files; their rows are not read."""
    df = read_all(spark, root)
    if df is None:
        return None
    return max(int(re.match(r".*/batch_id=(\d+)/", f)[1]) for f in df.inputFiles())

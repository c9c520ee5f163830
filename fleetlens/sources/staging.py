"""Staging intermediate results in the cluster's shared folder.

Writing a result and scanning it back cuts the lineage, so a lost executor
recomputes from the staged files instead of from the raw trace.  The shared
folder is the one the session names in ``spark.checkpoint.dir``; every call to
``run_folder`` makes a fresh sub-folder, so runs never collide and the library
never has to delete anything.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Spark's CSV writer trims text unless told otherwise; ids must come back exactly as they were.
EXACT_TEXT = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def shared_folder(spark: SparkSession) -> str:
    """The checkpoint folder of the session; staging needs one that every executor sees."""
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "fleetlens stages results under spark.checkpoint.dir; set it to a shared folder "
            "(or call spark.sparkContext.setCheckpointDir) before running this job"
        )
    return folder.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared folder for one run of one job."""
    return f"{shared_folder(spark)}/fleetlens/{label}-{uuid.uuid4().hex}"


def stage_parquet(df: DataFrame, path: str, replace: bool = False) -> DataFrame:
    """Write ``df`` as Parquet and return a scan of what was written.

    With ``replace`` a rerun replaces the folder's contents instead of failing,
    which makes the write idempotent after a stop.
    """
    df.write.mode("overwrite" if replace else "errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def stage_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as multi-file CSV with a header and read it back typed.

    Columns are bound by the header names, not by position, so a reader cannot
    swap two columns of the same type.
    """
    schema = df.schema
    df.write.options(**EXACT_TEXT).option("header", True).csv(path)
    raw = df.sparkSession.read.option("header", True).option("inferSchema", False).csv(path)
    return raw.select([F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in schema.fields])


def export_single_csv(df: DataFrame, path: str, order_by: list[str | Column]) -> None:
    """Write ``df`` sorted as one headerless CSV file (a single part in ``path``).

    A single file has a single writer, so use this for lists a plotting tool
    loads whole, not for intermediate tables.  Equal rows reach that writer once,
    with their count; it sorts the distinct rows and repeats each as it writes.
    """
    run = 1 << 16  # copies made at a time, so that a very frequent row needs no long array
    counted = df.groupBy(*df.columns).agg(F.count("*").alias("_times"))
    (counted.repartition(1).sortWithinPartitions(*order_by)
     .withColumn("_run", F.explode(F.expr(f"sequence(0, (_times - 1) div {run})")))
     .withColumn("_copy", F.explode(F.expr(f"sequence(1, least({run}, _times - _run * {run}))")))
     .select(*df.columns).write.options(**EXACT_TEXT).option("header", False).csv(path))


def read_value_list(spark: SparkSession, path: str, name: str, data_type: T.DataType) -> DataFrame:
    """Load a one-column headerless file of ids or values."""
    schema = T.StructType([T.StructField(name, data_type, True)])
    return spark.read.schema(schema).option("header", False).csv(path)


def write_day_partitioned(df: DataFrame, path: str, day_col: str = "day") -> None:
    """Write samples as Parquet partitioned by day, one folder per day."""
    df.write.partitionBy(day_col).parquet(path)


def read_day(spark: SparkSession, path: str, day: int, day_col: str = "day") -> DataFrame:
    """Scan one day of a day-partitioned folder; the filter prunes the other partitions."""
    return spark.read.parquet(path).where(F.col(day_col) == F.lit(day))


def split_by_machine(usage: DataFrame, path: str, key: str = "machine_id") -> None:
    """Write each machine's samples under its own ``key=<id>`` CSV folder, with headers.

    Samples are gathered by machine first, so a machine has one file; adaptive
    execution splits a machine with a very large share over several.
    A rerun overwrites earlier output at ``path``.
    """
    (usage.hint("rebalance", key).write.mode("overwrite").partitionBy(key)
     .options(**EXACT_TEXT).option("header", True).csv(path))


def read_split_by_machine(spark: SparkSession, path: str, schema: T.StructType,
                          key: str = "machine_id") -> DataFrame:
    """Read back a ``split_by_machine`` folder with the original column order and types."""
    return spark.read.schema(schema).option("header", True).csv(path).select(schema.fieldNames())

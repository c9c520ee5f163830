"""Files at exact places, for tools that open a path.

Spark writes folders of part files.  These helpers move a folder's only part to the exact
file name that a reader expects, through Hadoop's file system, so they work on any store
that Spark can write to.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.sources.staging import export_single_csv, read_value_list


def _hadoop(spark: SparkSession):
    context = spark.sparkContext
    return context._jvm.org.apache.hadoop.fs, context._jsc.hadoopConfiguration()


def part_files(spark: SparkSession, pattern: str) -> list[str]:
    """Paths of the files that match ``pattern``, in name order."""
    fs, conf = _hadoop(spark)
    place = fs.Path(pattern)
    return sorted(f.getPath().toString() for f in place.getFileSystem(conf).globStatus(place) or [])


def place_file(spark: SparkSession, source: str, target: str) -> None:
    """Move a file to ``target``, in place of a file that may be there."""
    fs, conf = _hadoop(spark)
    gateway = spark.sparkContext._gateway
    target_path = fs.Path(target)
    context = fs.FileContext.getFileContext(target_path.getFileSystem(conf).getUri(), conf)
    context.mkdir(target_path.getParent(), fs.permission.FsPermission.getDirDefault(), True)
    options = gateway.new_array(gateway.jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = gateway.jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context.rename(fs.Path(source), target_path, options)


def publish_lists(lists: dict[str, DataFrame], destination: str) -> None:
    """Write each one-column table as one headerless CSV file, ascending, at its path under ``destination``.

    All files are written before the first is moved to its place, so a run that stops
    earlier leaves what was there.  Files already at these places are replaced.
    """
    spark = next(iter(lists.values())).sparkSession
    fresh = f"{destination.rstrip('/')}/.publishing-{uuid.uuid4().hex}"
    for i, df in enumerate(lists.values()):
        export_single_csv(df, f"{fresh}/{i}", df.columns)
    for i, path in enumerate(lists):
        (part,) = part_files(spark, f"{fresh}/{i}/part-*")
        place_file(spark, part, f"{destination.rstrip('/')}/{path}")
    fs, conf = _hadoop(spark)
    fs.Path(fresh).getFileSystem(conf).delete(fs.Path(fresh), True)  # made above, and empty but for markers


def list_summary(df: DataFrame, label: Column) -> DataFrame:
    """One row for a one-column table: its rows, distinct values and extremes as text."""
    value = F.col(df.columns[0])
    return df.agg(F.count("*").alias("rows"), F.count_distinct(value).alias("distinct_values"),
                  F.min(value).cast("string").alias("smallest"), F.max(value).cast("string").alias("largest")
                  ).select(label.alias("path"), "*")


def published_catalog(spark: SparkSession, lists: dict[str, DataFrame], destination: str) -> DataFrame:
    """(path, rows, distinct_values, smallest, largest) of each published list, as read back."""
    out = None
    for path, df in lists.items():
        (field,) = df.schema.fields
        back = read_value_list(spark, f"{destination.rstrip('/')}/{path}", field.name, field.dataType)
        row = list_summary(back, F.lit(path))
        out = row if out is None else out.unionByName(row)
    return out

"""Loading the trace tables.

Parquet tables are read lazily, so column pruning and filter pushdown reach the
scan.  ``read_trace_csv`` reads the raw headerless files by position with a
fixed schema, never inferring one; Spark's permissive mode turns a field that
does not parse into null, pads short rows with nulls and ignores extra fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.schemas import struct_type


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a trace folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_trace_csv(spark: SparkSession, path: str | list[str], table: str) -> DataFrame:
    """Read headerless trace CSV (one file, a glob of shards, or a list) by position."""
    return (
        spark.read.schema(struct_type(table))
        .option("header", False)
        .option("mode", "PERMISSIVE")
        .option("quote", "")  # the files have no quoting; a quote is part of its field
        .csv(path)
    )


def sql_over_views(spark: SparkSession, tables: dict[str, DataFrame], text: str) -> DataFrame:
    """Register each DataFrame as a temporary view under its name and run ``text`` over them."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text)

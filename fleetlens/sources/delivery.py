"""Loading a delivered trace: CSV files in, typed tables and set-aside lines out, every line accounted for."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.schemas import DROPPED, RENAMED, TRACE_SCHEMAS
from fleetlens.sources.lines import parse_lines, stored_layout, with_verdict

QUARANTINE = "quarantine"


def delivered_lines(spark: SparkSession, path: str, table: str) -> DataFrame:
    """(table_name, file, line) of the text files at ``path``, a file, folder or pattern."""
    lines = spark.read.option("lineSep", "\n").text(path)
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))  # Spark gives it encoded
    return lines.select(F.lit(table).alias("table_name"), name.alias("file"),
                        F.col("value").alias("line"))


def loaded_table(spark: SparkSession, destination: str, table: str) -> DataFrame:
    """A typed table that ``load_trace`` stored, with the ``file`` that each row came from."""
    renamed = RENAMED.get(table, {})
    fields = [T.StructField(renamed.get(n, n), t) for n, t in TRACE_SCHEMAS[table] if n not in DROPPED[table]]
    schema = T.StructType([*fields, T.StructField("file", T.StringType())])
    return spark.read.schema(schema).parquet(f"{destination}/{table}.parquet")


def load_trace(spark: SparkSession, sources: dict[str, str], destination: str) -> DataFrame:
    """Load trace files into typed Parquet tables under ``destination`` and account for every line.

    ``sources`` maps table names to the place of their headerless CSV files.  Lines that
    the line audit calls ok become rows of ``<table>.parquet``, in one folder per source
    file; all others go to ``quarantine`` with their table, file and verdict.  A rerun
    replaces all of it.

    Returns one row per source file: its lines, the typed rows stored from it, the lines
    set aside, and the null values in its typed rows.  The first is counted on the files,
    the others on what was stored, so lines = loaded + quarantined shows that none is lost.
    """
    destination = destination.rstrip("/")
    lines = {table: delivered_lines(spark, path, table) for table, path in sources.items()}
    judged = {table: with_verdict(df) for table, df in lines.items()}
    for table, df in judged.items():
        rows = parse_lines(df.where("verdict = 'ok'"), table, keep=("file",))
        (stored_layout(rows, table).write.mode("overwrite").partitionBy("file").parquet(f"{destination}/{table}.parquet"))
    aside = reduce(DataFrame.unionByName, judged.values()).where("verdict <> 'ok'")
    aside.write.mode("overwrite").parquet(f"{destination}/{QUARANTINE}")

    counts = [df.groupBy("table_name", "file").agg(F.count("*").alias("lines")) for df in lines.values()]
    for table in sources:
        stored = loaded_table(spark, destination, table)
        nulls = sum((F.col(c).isNull().cast("bigint") for c in stored.columns if c != "file"), F.lit(0))
        counts.append(stored.groupBy(F.lit(table).alias("table_name"), "file").agg(
            F.count("*").alias("loaded"), F.sum(nulls).alias("nulls")))
    counts.append(spark.read.parquet(f"{destination}/{QUARANTINE}").groupBy("table_name", "file").agg(
        F.count("*").alias("quarantined")))
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), counts)
    return merged.groupBy("table_name", "file").agg(*[
        F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("lines", "loaded", "quarantined", "nulls")])

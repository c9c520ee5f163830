"""Incremental conversion of raw trace lines that arrive as shard files.

The stream reads landed files of raw lines (line_id, file, line), parses them
by position exactly as the batch converters do, and appends the typed rows
to a Parquet folder through Spark's file sink.  The sink's commit log and the
checkpoint make every line land once, across any number of stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fleetlens.sources.lines import parse_lines, stored_layout
from fleetlens.streaming.arrivals import arriving

RAW_LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file", T.StringType()),
    T.StructField("line", T.StringType()),
])


def run(spark: SparkSession, source: str, table: str, sink: str, checkpoint: str,
        files_per_batch: int | None = 1) -> None:
    """Convert every shard file now in ``source`` and stop; rerun to pick up new shards."""
    lines = arriving(spark, source, RAW_LINE_SCHEMA, files_per_batch)
    rows = stored_layout(parse_lines(lines, table), table)
    query = (
        rows.writeStream.format("parquet").option("path", sink)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()


def converted(spark: SparkSession, sink: str) -> DataFrame:
    """The rows committed to the sink so far (read through the sink's commit log)."""
    return spark.read.parquet(sink)

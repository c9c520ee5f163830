"""The stream of Parquet files that arrive in a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def arriving(spark: SparkSession, source: str, schema: T.StructType, files_per_batch: int | None) -> DataFrame:
    """Rows of the files in ``source``, oldest file first.

    Without ``files_per_batch`` all files that a run finds form one micro-batch.  Use that
    where rows delivered together lie in several files written side by side.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)

"""The windowed means kept of usage samples as they arrive.

Both expect the columns of the usage tables and ``seq``, the place of a row in order of arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import parse_entity_id
from fleetlens.streaming.windows import WindowedMeans


def _machine_rows(df: DataFrame) -> DataFrame:
    return df.select(parse_entity_id("machine_id").alias("machine_num"), "time_stamp",
                     F.col("cpu_util_percent").alias("cpu"), F.col("mem_util_percent").alias("mem"))


def _container_rows(df: DataFrame) -> DataFrame:
    return df.select("container_id", "time_stamp", F.col("cpu_util_percent").alias("cpu"),
                     F.col("mem_util_percent").alias("mem"), "mpki", "cpi")


MACHINE_BUCKETS = WindowedMeans(
    keys=("machine_num",), width=900, bucket_name="bucket", metrics=("cpu", "mem"), prepare=_machine_rows)

CONTAINER_HOURS = WindowedMeans(
    keys=("container_id",), width=3600, bucket_name="hour", metrics=("cpu", "mem", "mpki", "cpi"),
    prepare=_container_rows, require_all_means=True)

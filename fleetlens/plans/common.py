"""Helpers shared by the report functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators.cohorts import machine_cohorts
from fleetlens.operators.current_state import merge_latest
from fleetlens.sources.staging import run_folder, stage_parquet
from fleetlens.sources.tables import read_table
from fleetlens.streaming.state import read_path


def load(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Scans of the named tables of a trace folder."""
    return [read_table(spark, data_dir, n) for n in names]


def staged_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The machine cohorts, written once per run and scanned back.

    Staging fixes the dimension before it is joined to fact rows: its size is
    known from the files, so the broadcast decision is checked, and the fact
    plans no longer carry the cohort lineage.
    """
    container_meta, batch_instance = load(spark, data_dir, "container_meta", "batch_instance")
    return stage_parquet(machine_cohorts(container_meta, batch_instance),
                         run_folder(spark, "cohorts"))


def merge_stored(path: str, records: DataFrame, keys: list[str], order: list[str], columns: list[str]) -> DataFrame:
    """Merge time-stamped records into the current-state table at ``path``, and return what is stored then.

    Records that the table has seen before change nothing, so a rerun is safe.
    """
    spark = records.sparkSession
    merged = merge_latest(read_path(spark, path), records.select(*columns), keys, order, columns, require=["time_stamp"])
    # The new table is complete before it replaces the one that it was made from.
    return stage_parquet(stage_parquet(merged, run_folder(spark, "merged-state")), path, replace=True)

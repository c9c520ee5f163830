"""Ingest reports: raw trace lines to typed Parquet tables, and a line-level audit.

The raw lines come from the ``trace_lines`` table (line_id, table_name, file,
line), which holds the headerless CSV lines of all six tables as delivered,
shard files included.  Each conversion parses one table's lines by position
and replaces its Parquet folder, so a rerun never appends a second copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.schemas import DROPPED, RENAMED, TRACE_SCHEMAS, header_line
from fleetlens.plans.common import load
from fleetlens.sources.lines import audit_trace_lines, convert_lines, quarantine_lines, with_verdict
from fleetlens.sources.staging import run_folder


def _long_sql(f: str) -> str:
    return f"CASE WHEN regexp_matches({f}, '^[+-]?[0-9]+$') THEN TRY_CAST({f} AS BIGINT) END"


def _double_sql(f: str) -> str:
    return (f"CASE WHEN regexp_matches({f}, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') "
            f"THEN TRY_CAST({f} AS DOUBLE) END")


def _field_sql(k: int) -> str:
    return f"nullif(coalesce(string_split(line, ',')[{k + 1}], ''), '')"


def _convert_sql(table: str) -> str:
    cols = ["line_id"]
    for k, (name, dtype) in enumerate(TRACE_SCHEMAS[table]):
        if name in DROPPED[table]:
            continue
        f = _field_sql(k)
        kind = dtype.simpleString()
        expr = _long_sql(f) if kind == "bigint" else _double_sql(f) if kind == "double" else f
        cols.append(f"{expr} AS {RENAMED.get(table, {}).get(name, name)}")
    return (f"SELECT {', '.join(cols)} FROM trace_lines "
            f"WHERE table_name = '{table}' AND line IS NOT NULL AND line <> ''")


CONVERT_MACHINE_META_SQL = _convert_sql("machine_meta")
CONVERT_MACHINE_USAGE_SQL = _convert_sql("machine_usage")
CONVERT_CONTAINER_META_SQL = _convert_sql("container_meta")
CONVERT_CONTAINER_USAGE_SQL = _convert_sql("container_usage")
CONVERT_BATCH_TASK_SQL = _convert_sql("batch_task")
CONVERT_BATCH_INSTANCE_SQL = _convert_sql("batch_instance")


def _audit_case(table: str) -> str:
    n = len(TRACE_SCHEMAS[table])
    bad = []
    for k, (_, dtype) in enumerate(TRACE_SCHEMAS[table]):
        kind = dtype.simpleString()
        if kind in ("bigint", "double"):
            f = _field_sql(k)
            parsed = _long_sql(f) if kind == "bigint" else _double_sql(f)
            bad.append(f"({f} IS NOT NULL AND ({parsed}) IS NULL)")
    return (f"WHEN table_name = '{table}' THEN CASE WHEN line = '' THEN 'blank' "
            f"WHEN line = '{header_line(table)}' THEN 'header' WHEN n_fields < {n} THEN 'short' "
            f"WHEN n_fields > {n} THEN 'long' WHEN {' OR '.join(bad)} THEN 'bad_value' ELSE 'ok' END")


TRACE_LINE_AUDIT_SQL = f"""
SELECT line_id, table_name, file, n_fields,
       CASE {' '.join(_audit_case(t) for t in TRACE_SCHEMAS)} END AS verdict
FROM (SELECT *, CAST(CASE WHEN line = '' THEN 0 ELSE len(string_split(line, ',')) END AS BIGINT) AS n_fields
      FROM trace_lines)
"""


def raw_lines(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """The raw lines of one trace table; the table filter is pushed to the scan."""
    (lines,) = load(spark, data_dir, "trace_lines")
    return lines.where(F.col("table_name") == F.lit(table))


def convert_table(spark: SparkSession, data_dir: str, table: str, dst: str | None = None) -> DataFrame:
    """Parse one table's raw lines by position and store them as Parquet at ``dst``.

    Without ``dst`` the table goes to a fresh folder under the shared checkpoint folder.
    """
    dst = dst or run_folder(spark, f"{table}_parquet")
    return convert_lines(raw_lines(spark, data_dir, table), table, dst)


def convert_machine_meta(spark: SparkSession, data_dir: str, destination: str | None = None) -> DataFrame:
    """Raw machine_meta lines to Parquet, without the two failure-domain columns."""
    return convert_table(spark, data_dir, "machine_meta", destination)


def convert_machine_usage(spark: SparkSession, data_dir: str, destination: str | None = None) -> DataFrame:
    """Raw machine_usage lines to Parquet, keeping the utilization columns (mkpi as mpki)."""
    return convert_table(spark, data_dir, "machine_usage", destination)


def convert_container_meta(spark: SparkSession, data_dir: str, destination: str | None = None) -> DataFrame:
    """Raw container_meta lines to Parquet, all columns."""
    return convert_table(spark, data_dir, "container_meta", destination)


def convert_container_usage(spark: SparkSession, data_dir: str, destination: str | None = None) -> DataFrame:
    """Raw container_usage lines of every shard to one Parquet table."""
    return convert_table(spark, data_dir, "container_usage", destination)


def convert_batch_task(spark: SparkSession, data_dir: str, destination: str | None = None) -> DataFrame:
    """Raw batch_task lines to Parquet, all columns."""
    return convert_table(spark, data_dir, "batch_task", destination)


def convert_batch_instance(spark: SparkSession, data_dir: str, destination: str | None = None) -> DataFrame:
    """Raw batch_instance lines of every shard to one Parquet table."""
    return convert_table(spark, data_dir, "batch_instance", destination)


def trace_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict for every raw line; defective lines are written to a quarantine folder."""
    (lines,) = load(spark, data_dir, "trace_lines")
    classified = with_verdict(lines)
    quarantine_lines(classified, run_folder(spark, "trace_quarantine"))
    return audit_trace_lines(lines)

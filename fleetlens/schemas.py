"""Positional schemas of the six trace tables as they arrive in headerless CSV.

The column names and their order are those of the published trace files; a
converter reads field k of a line into column k.  Every integer is a 64-bit
long.  ``DROPPED`` lists the columns each converter leaves out of its Parquet
output and ``RENAMED`` the columns it stores under another name.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D = T.StringType(), T.LongType(), T.DoubleType()

# Raw CSV layouts of the six trace tables, in file column order.
TRACE_SCHEMAS: dict[str, list[tuple[str, T.DataType]]] = {
    "machine_meta": [
        ("machine_id", S), ("time_stamp", L), ("failure_domain_1", L),
        ("failure_domain_2", S), ("cpu_num", L), ("mem_size", L), ("status", S),
    ],
    "machine_usage": [
        ("machine_id", S), ("time_stamp", D), ("cpu_util_percent", L),
        ("mem_util_percent", L), ("mem_gps", D), ("mkpi", L), ("net_in", D),
        ("net_out", D), ("disk_io_percent", D),
    ],
    "container_meta": [
        ("container_id", S), ("machine_id", S), ("time_stamp", L), ("app_du", S),
        ("status", S), ("cpu_request", L), ("cpu_limit", L), ("mem_size", D),
    ],
    "container_usage": [
        ("container_id", S), ("machine_id", S), ("time_stamp", D),
        ("cpu_util_percent", L), ("mem_util_percent", L), ("cpi", D), ("mem_gps", D),
        ("mpki", L), ("net_in", D), ("net_out", D), ("disk_io_percent", D),
    ],
    "batch_task": [
        ("task_name", S), ("instance_num", L), ("job_name", S), ("task_type", S),
        ("status", S), ("start_time", L), ("end_time", L), ("plan_cpu", D), ("plan_mem", D),
    ],
    "batch_instance": [
        ("instance_name", S), ("task_name", S), ("job_name", S), ("task_type", S),
        ("status", S), ("start_time", L), ("end_time", L), ("machine_id", S),
        ("seq_no", L), ("total_seq_no", L), ("cpu_avg", D), ("cpu_max", D),
        ("mem_avg", D), ("mem_max", D),
    ],
}

# Columns the Parquet converters leave out, per table.
DROPPED: dict[str, tuple[str, ...]] = {
    "machine_meta": ("failure_domain_1", "failure_domain_2"),
    "machine_usage": ("mem_gps", "net_in", "net_out", "disk_io_percent"),
    "container_meta": (),
    "container_usage": ("mem_gps", "net_in", "net_out", "disk_io_percent"),
    "batch_task": (),
    "batch_instance": (),
}

# Columns the Parquet converters store under another name, per table.
RENAMED: dict[str, dict[str, str]] = {
    "machine_usage": {"mkpi": "mpki"},
}

TRACE_TABLES = tuple(TRACE_SCHEMAS)


def struct_type(table: str) -> T.StructType:
    """The raw layout of ``table`` as a Spark schema, every field nullable."""
    return T.StructType([T.StructField(n, t, True) for n, t in TRACE_SCHEMAS[table]])


def header_line(table: str) -> str:
    """The header line a trace file of ``table`` would carry: its names joined by commas."""
    return ",".join(n for n, _ in TRACE_SCHEMAS[table])

"""Reading trace tables, parsing raw CSV lines, and staging intermediate results."""

from fleetlens.sources.tables import read_table, read_trace_csv, sql_over_views
from fleetlens.sources.delivery import load_trace, loaded_table
from fleetlens.sources.exports import publish_lists, published_catalog
from fleetlens.sources.staging import (
    export_single_csv,
    read_day,
    read_split_by_machine,
    read_value_list,
    run_folder,
    shared_folder,
    split_by_machine,
    stage_csv,
    stage_parquet,
    write_day_partitioned,
)
from fleetlens.sources.lines import (
    audit_trace_lines,
    convert_lines,
    convert_trace_csv,
    parse_lines,
    quarantine_lines,
    with_verdict,
)

__all__ = [
    "read_table", "read_trace_csv", "sql_over_views", "export_single_csv", "read_day",
    "read_split_by_machine", "read_value_list",
    "run_folder", "shared_folder", "split_by_machine", "stage_csv", "stage_parquet",
    "write_day_partitioned", "audit_trace_lines", "convert_lines", "convert_trace_csv",
    "load_trace", "loaded_table", "publish_lists", "published_catalog", "parse_lines", "quarantine_lines", "with_verdict",
]

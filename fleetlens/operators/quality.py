"""Data-quality reports and cleaning steps for the usage tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns of each usage table whose values are percentages bounded by 0 and 100.
# Container CPU is relative to the container's request and may exceed 100.
PERCENT_COLUMNS = {
    "machine_usage": ("cpu_util_percent", "mem_util_percent", "disk_io_percent"),
    "container_usage": ("mem_util_percent", "disk_io_percent"),
}


def drop_exact_repeats(df: DataFrame) -> DataFrame:
    """One row per distinct row; nulls count as equal, rows differing anywhere all stay."""
    return df.distinct()


def drop_incomplete(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Rows with no null in ``subset`` (all columns by default)."""
    return df.dropna(how="any", subset=subset)


def column_quality(df: DataFrame, table_name: str,
                   percent_columns: tuple[str, ...] = ()) -> DataFrame:
    """(table_name, column_name, rows, nulls, out_of_range, repeated_rows) per column.

    Equal rows are counted together once; every figure, nulls and range violations
    (values below 0 or above 100 in ``percent_columns``) included, is a sum over those
    counts.  The single-row result becomes one row per column.
    """
    def rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("_times"))), F.lit(0))

    columns = [F.col(f"`{c}`") for c in df.columns]
    counts = df.groupBy(*columns).agg(F.count("*").alias("_times")).agg(
        rows_where(F.lit(True)).alias("_rows"), F.count("*").alias("_distinct"),
        *[rows_where(c.isNull()).alias(f"_null_{i}") for i, c in enumerate(columns)],
        *[(rows_where((c < 0) | (c > 100)) if name in percent_columns else F.lit(0).cast("bigint")).alias(f"_oor_{i}")
          for i, (name, c) in enumerate(zip(df.columns, columns))],
    )
    per_col = ", ".join(f"'{c}', `_null_{i}`, `_oor_{i}`" for i, c in enumerate(df.columns))
    stacked = counts.select("_rows", "_distinct", F.expr(
        f"stack({len(df.columns)}, {per_col}) AS (column_name, nulls, out_of_range)"))
    return stacked.select(
        F.lit(table_name).alias("table_name"), "column_name",
        F.col("_rows").cast("bigint").alias("rows"),
        F.col("nulls").cast("bigint").alias("nulls"),
        F.col("out_of_range").cast("bigint").alias("out_of_range"),
        (F.col("_rows") - F.col("_distinct")).cast("bigint").alias("repeated_rows"),
    )


def usage_quality_report(machine_usage: DataFrame, container_usage: DataFrame) -> DataFrame:
    """Null, out-of-range and repeated-row counts for every column of both usage tables."""
    return column_quality(machine_usage, "machine_usage", PERCENT_COLUMNS["machine_usage"]).unionByName(
        column_quality(container_usage, "container_usage", PERCENT_COLUMNS["container_usage"]))

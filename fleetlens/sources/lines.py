"""Parsing raw trace lines by position, converting them to Parquet, and auditing them.

Raw trace files are headerless CSV with no quoting.  The parser splits a line
at every comma and reads field k into column k of the table's schema: missing
trailing fields are null, fields beyond the schema are ignored and an empty
field is null.  A long must be an optional sign and decimal digits within
64-bit range and a double a plain decimal number; anything else becomes null.
All of it is built-in column expressions, so parsing runs in generated code
on every executor with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions.columns import parse_strict_double, parse_strict_long
from fleetlens.schemas import DROPPED, RENAMED, TRACE_SCHEMAS, header_line
from fleetlens.sources.tables import read_trace_csv


def _fields(line: Column) -> Column:
    return F.split(line, ",", -1)


def _field(fields: Column, k: int) -> Column:
    raw = F.get(fields, F.lit(k))
    return F.when(raw != F.lit(""), raw)


def _typed(raw: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, T.LongType):
        return parse_strict_long(raw)
    if isinstance(data_type, T.DoubleType):
        return parse_strict_double(raw)
    return raw


def parse_lines(lines: DataFrame, table: str, line_col: str = "line",
                keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Typed rows of ``table`` from a DataFrame of raw lines, one row per non-empty line.

    ``keep`` names columns of ``lines`` carried in front of the parsed fields.
    All schema columns are returned; see ``convert_lines`` for the stored layout.
    """
    fields = _fields(F.col(line_col))
    parsed = [
        _typed(_field(fields, k), dtype).alias(name)
        for k, (name, dtype) in enumerate(TRACE_SCHEMAS[table])
    ]
    return (
        lines.where(F.col(line_col).isNotNull() & (F.col(line_col) != F.lit("")))
        .select(*[F.col(c) for c in keep], *parsed)
    )


def stored_layout(df: DataFrame, table: str) -> DataFrame:
    """Drop and rename columns as the Parquet converters store ``table``."""
    dropped = set(DROPPED[table])
    renamed = RENAMED.get(table, {})
    return df.select([
        F.col(c).alias(renamed.get(c, c)) for c in df.columns if c not in dropped
    ])


def convert_lines(lines: DataFrame, table: str, dst: str) -> DataFrame:
    """Parse raw lines of ``table`` and store them as Parquet at ``dst``.

    The write replaces ``dst``, so a rerun after a stop leaves one copy of each
    line, never an appended second one.  Returns a scan of the stored table.
    """
    rows = stored_layout(parse_lines(lines, table), table)
    rows.write.mode("overwrite").parquet(dst)
    return lines.sparkSession.read.parquet(dst)


def convert_trace_csv(spark: SparkSession, src: str | list[str], table: str, dst: str) -> DataFrame:
    """Convert headerless trace CSV files (one file or all shards of a table) to Parquet."""
    rows = stored_layout(read_trace_csv(spark, src, table), table)
    rows.write.mode("overwrite").parquet(dst)
    return spark.read.parquet(dst)


def _kind(dtype: T.DataType) -> str:
    if isinstance(dtype, T.LongType):
        return "long"
    if isinstance(dtype, T.DoubleType):
        return "double"
    return "text"


def _table_map(values: dict[str, Column]) -> Column:
    pairs = []
    for table, value in values.items():
        pairs += [F.lit(table), value]
    return F.create_map(*pairs)


def with_verdict(lines: DataFrame) -> DataFrame:
    """Add ``n_fields`` and ``verdict`` to raw lines (line_id, table_name, file, line).

    Verdicts, first that applies: ``blank`` (empty line), ``header`` (the
    table's column names joined by commas), ``short`` / ``long`` (field count
    below / above the schema's), ``bad_value`` (a non-empty long or double field
    that does not parse), else ``ok``.  Empty fields alone keep a line ok and
    text fields never make a line bad.  Lines of unknown tables get a null verdict.
    Each line is split once and checked field by field against its table's
    field kinds, so one compact expression covers every table.
    """
    kinds = _table_map({t: F.array(*[F.lit(_kind(d)) for _, d in s])
                        for t, s in TRACE_SCHEMAS.items()})
    headers = _table_map({t: F.lit(header_line(t)) for t in TRACE_SCHEMAS})
    table = F.col("table_name")
    work = lines.withColumn("_fields", _fields(F.col("line"))).withColumn(
        "_kinds", F.element_at(kinds, table))

    def bad_field(v: Column, k: Column) -> Column:
        filled = v.isNotNull() & (v != F.lit(""))
        bad_long = (k == F.lit("long")) & parse_strict_long(v).isNull()
        bad_double = (k == F.lit("double")) & parse_strict_double(v).isNull()
        return F.coalesce(filled & (bad_long | bad_double), F.lit(False))

    line = F.col("line")
    n_fields = F.when(line == F.lit(""), F.lit(0)).otherwise(F.size("_fields")).cast("bigint")
    expected = F.size("_kinds")
    bad = F.exists(F.zip_with("_fields", "_kinds", bad_field), lambda b: b)
    verdict = (
        F.when(F.col("_kinds").isNull(), F.lit(None).cast("string"))
        .when(line == F.lit(""), F.lit("blank"))
        .when(line == F.element_at(headers, table), F.lit("header"))
        .when(F.col("n_fields") < expected, F.lit("short"))
        .when(F.col("n_fields") > expected, F.lit("long"))
        .when(bad, F.lit("bad_value"))
        .otherwise(F.lit("ok"))
    )
    return (work.withColumn("n_fields", n_fields).withColumn("verdict", verdict)
            .drop("_fields", "_kinds"))


def audit_trace_lines(lines: DataFrame) -> DataFrame:
    """One verdict row per raw line: line_id, table_name, file, n_fields, verdict."""
    return with_verdict(lines).select("line_id", "table_name", "file", "n_fields", "verdict")


def quarantine_lines(classified: DataFrame, dst: str) -> DataFrame:
    """Write lines of ``with_verdict`` output whose verdict is not ``ok`` to ``dst``.

    The quarantine keeps the raw text with its verdict, so defective lines can be
    inspected or repaired without rereading the source files.
    """
    bad = classified.where(F.col("verdict") != F.lit("ok")).select(
        "line_id", "table_name", "file", "line", "n_fields", "verdict")
    bad.write.mode("overwrite").parquet(dst)
    return classified.sparkSession.read.parquet(dst)

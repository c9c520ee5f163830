"""Carrying a caller's own rows and columns through an operator without mixing them up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.ordering import stage


def boxed(docs: DataFrame) -> DataFrame:
    """One column ``doc`` holding each row, so an operator can add columns of any name."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))


def numbered(docs: DataFrame) -> DataFrame:
    """The boxed rows of ``docs`` with a number ``row`` that no two rows share, in order of doc_id.

    Rows of one doc_id are numbered by a hash of their text, and rows without a doc_id come
    last.  Where every row has a doc_id of its own, that is its number.  Other tables are
    written out once with their numbers, which then stay the same however often they are read.
    """
    rows = boxed(docs)
    shared = docs.groupBy("doc_id").agg(F.count("*").alias("times")).where("doc_id is null or times > 1")
    if shared.isEmpty():
        return rows.select(F.col("doc.doc_id").alias("row"), "doc")
    order = [F.col("doc.doc_id").asc_nulls_last(), F.xxhash64("doc.text"), F.col("place")]
    placed = rows.withColumn("place", F.monotonically_increasing_id())
    ordered = placed.repartitionByRange(*order).sortWithinPartitions(*order)
    return stage(ordered.select(F.monotonically_increasing_id().alias("row"), "doc"), "numbered-rows")


def unboxed(rows: DataFrame, names: list[str], **changed: Column) -> DataFrame:
    """The boxed rows again; ``changed`` replaces columns, or adds those not in ``names``."""
    own = [changed.get(c, F.col("doc").getField(c)).alias(c) for c in names]
    return rows.select(*own, *[v.alias(c) for c, v in changed.items() if c not in names])

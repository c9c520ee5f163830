"""Sorted output and repeatable previews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sort_series(df: DataFrame, keys: list[str]) -> DataFrame:
    """Global ascending sort on ``keys`` (a range shuffle; use once, at output)."""
    return df.orderBy(*[F.col(k).asc() for k in keys])


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows sorted by every column, nulls first: the same page on every run.

    Spark runs this as a distributed top-k: each task keeps its best ``n`` rows.
    """
    return df.orderBy(*[F.col(f"`{c}`").asc_nulls_first() for c in df.columns]).limit(n)

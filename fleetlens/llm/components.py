"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.ordering import stage


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every id in ``links`` (a, b).

    Each round an id takes the least label among its neighbours and then the label of
    that label, so the rounds grow with the logarithm of the longest chain.
    """
    both = stage(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))), "links")
    labels = stage(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("component")),
                   "components")
    while True:
        near = (both.join(labels, F.col("b") == F.col("id")).groupBy("a").agg(F.min("component").alias("near")))
        lower = labels.join(near, F.col("a") == F.col("id")).select(
            "id", F.least("component", "near").alias("lower"), "component")
        ends = labels.select(F.col("id").alias("end"), F.col("component").alias("beyond"))
        moved = stage(lower.join(ends, F.col("lower") == F.col("end")).select(
            "id", F.least("lower", "beyond").alias("component"),
            (F.least("lower", "beyond") < F.col("component")).alias("changed")), "components")
        labels = moved.select("id", "component")
        if moved.where("changed").isEmpty():
            return labels

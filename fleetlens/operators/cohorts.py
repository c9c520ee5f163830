"""Machine sets and cohorts: which machines run batch work, online services or both.

The online set is every machine that container metadata places a container on;
the batch set is every machine that ran a batch instance.  Membership covers
the whole trace, so co-located means both kinds of work at some time, not at
the same time.  Null ids belong to no set and ids match exactly.

All three cohorts come from one aggregation of presence flags: each input
contributes (machine_id, online, batch) rows, partial aggregation on the map
side reduces them to distinct machines per partition, and one shuffle by
machine_id finishes the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COLOCATED, ONLINE_ONLY, BATCH_ONLY = "colocated", "online_only", "batch_only"
COHORTS = (COLOCATED, ONLINE_ONLY, BATCH_ONLY)


def machine_ids(df: DataFrame, col: str = "machine_id") -> DataFrame:
    """Distinct non-null machine ids of a table."""
    return df.where(F.col(col).isNotNull()).select(F.col(col).alias("machine_id")).distinct()


def machine_sets(machine_meta: DataFrame, batch_instance: DataFrame,
                 container_meta: DataFrame) -> DataFrame:
    """(set_name, machine_id) for the sets 'all', 'batch' and 'online'; status and time ignored."""
    parts = [("all", machine_meta), ("batch", batch_instance), ("online", container_meta)]
    out = None
    for name, df in parts:
        ids = machine_ids(df).select(F.lit(name).alias("set_name"), "machine_id")
        out = ids if out is None else out.unionByName(ids)
    return out


def machine_cohorts(container_meta: DataFrame, batch_instance: DataFrame) -> DataFrame:
    """(machine_id, cohort) for every machine in the online or the batch set."""
    online = container_meta.where(F.col("machine_id").isNotNull()).select(
        "machine_id", F.lit(True).alias("online"), F.lit(False).alias("batch"))
    batch = batch_instance.where(F.col("machine_id").isNotNull()).select(
        "machine_id", F.lit(False).alias("online"), F.lit(True).alias("batch"))
    flags = online.unionByName(batch).groupBy("machine_id").agg(
        F.bool_or("online").alias("online"), F.bool_or("batch").alias("batch"))
    cohort = (
        F.when(F.col("online") & F.col("batch"), F.lit(COLOCATED))
        .when(F.col("online"), F.lit(ONLINE_ONLY))
        .otherwise(F.lit(BATCH_ONLY))
    )
    return flags.select("machine_id", cohort.alias("cohort"))


def cohort_members(cohorts: DataFrame, cohort: str) -> DataFrame:
    """The machine ids of one cohort."""
    return cohorts.where(F.col("cohort") == F.lit(cohort)).select("machine_id")


def cohort_sizes(cohorts: DataFrame, machine_meta: DataFrame) -> DataFrame:
    """Machines per cohort (0 for an empty one) plus 'all', the distinct machines of machine_meta.

    'all' counts the fleet table, so it need not equal the sum of the cohorts.
    """
    counts = cohorts.agg(*[F.count_if(F.col("cohort") == F.lit(c)).alias(c) for c in COHORTS])
    stacked = ", ".join(f"'{c}', `{c}`" for c in COHORTS)
    per_cohort = counts.select(F.expr(f"stack({len(COHORTS)}, {stacked}) AS (cohort, machines)"))
    fleet = machine_ids(machine_meta).agg(F.count("*").alias("machines")).select(
        F.lit("all").alias("cohort"), "machines")
    return per_cohort.unionByName(fleet).select(
        "cohort", F.col("machines").cast("bigint").alias("machines"))


def reporting_machines(container_usage: DataFrame) -> DataFrame:
    """Machines that report usage for at least one identified container."""
    return machine_ids(container_usage.where(F.col("container_id").isNotNull()))


def active_machines(container_meta: DataFrame, container_usage: DataFrame,
                    batch_instance: DataFrame) -> DataFrame:
    """Machines seen in any workload table: container metadata, container usage or batch."""
    ids = (
        container_meta.select("machine_id")
        .unionByName(container_usage.where(F.col("container_id").isNotNull()).select("machine_id"))
        .unionByName(batch_instance.select("machine_id"))
    )
    return machine_ids(ids)


def orphan_machines(container_usage: DataFrame, container_meta: DataFrame) -> DataFrame:
    """Machines that report container usage but have no container metadata."""
    return reporting_machines(container_usage).join(
        machine_ids(container_meta), "machine_id", "left_anti")


def orphan_triage(orphans: DataFrame, batch_instance: DataFrame) -> DataFrame:
    """Orphan machines with ``ran_batch``: whether they ran any batch instance."""
    batch = machine_ids(batch_instance).withColumn("ran_batch", F.lit(True))
    return orphans.join(batch, "machine_id", "left").select(
        "machine_id", F.coalesce(F.col("ran_batch"), F.lit(False)).alias("ran_batch"))

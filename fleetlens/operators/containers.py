"""Online-service containers: hourly behaviour, lifetime means, reservations and services.

Container CPU utilization is relative to the container's request, so values
above 100 are real and are averaged as given.  Lifetime and per-host means
average raw samples; fleet and cohort series average per-container means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import (
    SECONDS_PER_HOUR,
    bucket_to_days,
    parse_entity_id,
    time_bucket,
    to_cores,
    used_cores,
)

_HOURLY_METRICS = (("cpu", "cpu_util_percent"), ("mem", "mem_util_percent"),
                   ("mpki", "mpki"), ("cpi", "cpi"))


def container_hourly(container_usage: DataFrame, by_machine: bool = False) -> DataFrame:
    """Mean CPU, memory, MPKI and CPI per container-hour, complete groups only.

    A group is dropped if a key or any of the four means is null.  With
    ``by_machine`` the groups are also split by host (null hosts left out).
    """
    keys = ["container_id"]
    src = container_usage
    if by_machine:
        keys = ["machine_id", "container_id"]
        src = src.where(F.col("machine_id").isNotNull())
    out = src.groupBy(*keys, time_bucket("time_stamp", SECONDS_PER_HOUR).alias("hour")).agg(
        *[F.avg(c).alias(name) for name, c in _HOURLY_METRICS])
    return out.dropna(subset=keys + ["hour"] + [n for n, _ in _HOURLY_METRICS])


def _series(df: DataFrame, keys: list[str]) -> DataFrame:
    names = [n for n, _ in _HOURLY_METRICS]
    out = df.groupBy(*keys, "hour").agg(*[F.avg(n).alias(n) for n in names])
    return out.select(*keys, "hour", bucket_to_days("hour", 24).alias("t_days"), *names)


def container_fleet_hourly(hourly: DataFrame) -> DataFrame:
    """Hourly fleet series as means of container-hour means, each container counting once."""
    return _series(hourly, [])


def cohort_container_hourly(hourly_by_machine: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Hourly container series per cohort of the hosting machine."""
    tagged = hourly_by_machine.join(cohorts, "machine_id")
    return _series(tagged, ["cohort"])


def container_usage_by_machine(container_usage: DataFrame) -> DataFrame:
    """Whole-trace mean of raw container samples per host (numeric id)."""
    return (
        container_usage.select(parse_entity_id("machine_id").alias("machine_num"),
                               "cpu_util_percent", "mem_util_percent", "cpi", "mpki")
        .where(F.col("machine_num").isNotNull())
        .groupBy("machine_num")
        .agg(F.avg("cpu_util_percent").alias("cpu"), F.avg("mem_util_percent").alias("mem"),
             F.avg("cpi").alias("cpi"), F.avg("mpki").alias("mpki"))
    )


def container_lifetime_avg(container_usage: DataFrame) -> DataFrame:
    """Whole-trace mean CPU, memory, CPI and MPKI per container (numeric id), on any host."""
    return (
        container_usage.select(parse_entity_id("container_id").alias("container_num"),
                               "cpu_util_percent", "mem_util_percent", "cpi", "mpki")
        .where(F.col("container_num").isNotNull())
        .groupBy("container_num")
        .agg(F.avg("cpu_util_percent").alias("cpu"), F.avg("mem_util_percent").alias("mem"),
             F.avg("cpi").alias("cpi"), F.avg("mpki").alias("mpki"))
    )


def container_reservation(container_meta: DataFrame) -> DataFrame:
    """Mean requested and limit cores per container over its records (not time-weighted)."""
    return (
        container_meta.select(parse_entity_id("container_id").alias("container_num"),
                              to_cores("cpu_request").alias("req"), to_cores("cpu_limit").alias("lim"))
        .where(F.col("container_num").isNotNull())
        .groupBy("container_num")
        .agg(F.avg("req").alias("request_cores"), F.avg("lim").alias("limit_cores"))
    )


def cpu_used_vs_reserved(lifetime: DataFrame, reservation: DataFrame) -> DataFrame:
    """Cores used next to cores requested and the limit; containers missing on a side drop out."""
    return lifetime.join(reservation, "container_num").select(
        "container_num",
        used_cores("cpu", "request_cores").alias("used_cores"),
        "request_cores", "limit_cores",
    )


def container_request_tiers(container_meta: DataFrame) -> DataFrame:
    """Every (container, CPU request) pair, so a resized container shows all its sizes."""
    return (
        container_meta.select(parse_entity_id("container_id").alias("container_num"), "cpu_request")
        .where(F.col("container_num").isNotNull() & F.col("cpu_request").isNotNull())
        .distinct()
    )


def container_samples_hourly(container_usage: DataFrame) -> DataFrame:
    """Each container sample tagged with its hour and day, not aggregated."""
    return container_usage.select(
        "machine_id", "container_id",
        time_bucket("time_stamp", SECONDS_PER_HOUR).alias("hour"),
        time_bucket("time_stamp", 86400).alias("day"),
        F.col("cpu_util_percent").alias("cpu"), F.col("mem_util_percent").alias("mem"), "mpki", "cpi")


def usage_with_request_tier(tiers: DataFrame, lifetime: DataFrame) -> DataFrame:
    """A container's lifetime CPU and CPI beside each request size it had (one row per size)."""
    return tiers.join(lifetime, "container_num").select("container_num", "cpu", "cpi", "cpu_request")


def request_tier_profile(tiers: DataFrame, lifetime: DataFrame) -> DataFrame:
    """Mean lifetime CPU and CPI per request size; a resized container counts in each size."""
    return (
        usage_with_request_tier(tiers, lifetime)
        .groupBy("cpu_request")
        .agg(F.count("*").alias("containers"), F.avg("cpu").alias("cpu"), F.avg("cpi").alias("cpi"))
    )


def containers_per_app(container_meta: DataFrame) -> DataFrame:
    """Distinct (container, service) pairs per service; a null service counts 0."""
    return (
        container_meta.select("container_id", "app_du").distinct()
        .groupBy("app_du").agg(F.count("app_du").alias("containers"))
    )


def app_memberships(container_meta: DataFrame) -> DataFrame:
    """Distinct (container_id, app_du) pairs with both set."""
    return (
        container_meta.where(F.col("container_id").isNotNull() & F.col("app_du").isNotNull())
        .select("container_id", "app_du").distinct()
    )


def app_hourly_usage(container_usage: DataFrame, memberships: DataFrame) -> DataFrame:
    """Hourly CPU and memory of each service with its reporting containers and samples.

    Samples are summed per container-hour before the join, so a container with
    an outsized share of the samples adds one row per hour to the join, and the
    service totals are merged from those partial sums.
    """
    partial = container_usage.where(F.col("container_id").isNotNull()).groupBy(
        "container_id", time_bucket("time_stamp", SECONDS_PER_HOUR).alias("hour")
    ).agg(
        F.count("*").alias("n"),
        F.sum("cpu_util_percent").alias("cpu_sum"), F.count("cpu_util_percent").alias("cpu_n"),
        F.sum("mem_util_percent").alias("mem_sum"), F.count("mem_util_percent").alias("mem_n"),
    )
    joined = partial.join(memberships, "container_id")
    return joined.groupBy("app_du", "hour").agg(
        F.count("*").alias("containers"),
        F.sum("n").alias("samples"),
        F.try_divide(F.sum("cpu_sum"), F.sum("cpu_n")).alias("cpu"),
        F.try_divide(F.sum("mem_sum"), F.sum("mem_n")).alias("mem"),
    )


def machine_vs_container_cpu_hourly(hourly: DataFrame, container_usage: DataFrame) -> DataFrame:
    """Each machine-hour's CPU beside the CPU of the containers it hosts in that hour."""
    hosted = container_usage.where(F.col("machine_id").isNotNull()).groupBy(
        "machine_id", time_bucket("time_stamp", SECONDS_PER_HOUR).alias("hour")
    ).agg(
        F.avg("cpu_util_percent").alias("container_cpu"),
        F.count_distinct("container_id").alias("containers"),
        F.count("*").alias("samples"),
    )
    return hourly.select("machine_id", "hour", F.col("cpu").alias("machine_cpu")).join(
        hosted, ["machine_id", "hour"]
    ).select("machine_id", "hour", "machine_cpu", "container_cpu", "containers", "samples")

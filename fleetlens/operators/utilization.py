"""Machine utilization series: per machine, per cohort and for the whole fleet.

Weighting is part of each metric's meaning.  Fleet and cohort series average
per-machine means, so every machine counts once whatever its sample count;
daily profiles average raw samples, so a machine with more samples weighs more.
Means skip nulls and count repeated rows again, as ``avg`` does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    SECONDS_PER_QUARTER_HOUR,
    bucket_to_days,
    day_label,
    hour_of_day,
    misses_per_instruction,
    parse_entity_id,
    time_bucket,
)


def machine_samples_15m(machine_usage: DataFrame) -> DataFrame:
    """Each sample with a numeric machine id, its quarter-hour bucket and its day."""
    return machine_usage.select(
        parse_entity_id("machine_id").alias("machine_num"),
        "time_stamp",
        F.col("cpu_util_percent").alias("cpu"),
        F.col("mem_util_percent").alias("mem"),
        time_bucket("time_stamp", SECONDS_PER_QUARTER_HOUR).alias("bucket"),
        time_bucket("time_stamp", SECONDS_PER_DAY).alias("day"),
    )


def machine_bucket_avg(samples_15m: DataFrame) -> DataFrame:
    """Mean CPU and memory per machine per quarter-hour; unparsable machine ids are left out."""
    return (
        samples_15m.where(F.col("machine_num").isNotNull())
        .groupBy("machine_num", "bucket")
        .agg(F.avg("cpu").alias("cpu"), F.avg("mem").alias("mem"))
    )


def cluster_bucket_avg(bucket_avg: DataFrame) -> DataFrame:
    """Fleet CPU and memory per quarter-hour as the mean of machine means."""
    return bucket_avg.groupBy("bucket").agg(F.avg("cpu").alias("cpu"), F.avg("mem").alias("mem"))


def daily_profile(machine_usage: DataFrame) -> DataFrame:
    """Each day's 96-point curve of raw-sample CPU and memory means."""
    t = F.col("time_stamp")
    grouped = machine_usage.groupBy(
        time_bucket(t, SECONDS_PER_DAY).alias("day"),
        time_bucket(t, SECONDS_PER_QUARTER_HOUR).alias("bucket"),
    ).agg(F.avg("cpu_util_percent").alias("cpu"), F.avg("mem_util_percent").alias("mem"))
    return grouped.select(
        day_label("day").alias("day_label"), hour_of_day("bucket").alias("hour_of_day"), "cpu", "mem")


def machine_hourly(machine_usage: DataFrame) -> DataFrame:
    """Mean CPU, memory and MPKI per machine-hour; a row whose means are all null is kept."""
    return machine_usage.groupBy(
        "machine_id", time_bucket("time_stamp", SECONDS_PER_HOUR).alias("hour")
    ).agg(
        F.avg("cpu_util_percent").alias("cpu"),
        F.avg("mem_util_percent").alias("mem"),
        F.avg("mkpi").alias("mpki"),
    )


def _hourly_means(df: DataFrame, keys: list[str], metrics: list[str]) -> DataFrame:
    out = df.groupBy(*keys).agg(*[F.avg(m).alias(m) for m in metrics])
    cols = [c for c in keys if c != "hour"]
    return out.select(*cols, "hour", bucket_to_days("hour", 24).alias("t_days"), *metrics)


def cluster_hourly(hourly: DataFrame) -> DataFrame:
    """Fleet hourly series: means of every reporting machine's hourly means."""
    return _hourly_means(hourly, ["hour"], ["cpu", "mem", "mpki"])


def cohort_hourly(hourly: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Hourly series per cohort: means of the hourly means of the cohort's machines."""
    tagged = hourly.join(cohorts, "machine_id")
    return _hourly_means(tagged, ["cohort", "hour"], ["cpu", "mem", "mpki"])


def failure_domain_hourly(hourly: DataFrame, domains: DataFrame) -> DataFrame:
    """Hourly CPU and memory per failure domain: means of its machines' hourly means.

    ``domains`` maps machine_id to failure_domain_1; machines without a domain are left out.
    """
    tagged = hourly.join(domains.where(F.col("failure_domain_1").isNotNull()), "machine_id")
    out = tagged.groupBy("failure_domain_1", "hour").agg(
        F.count("*").alias("machines"), F.avg("cpu").alias("cpu"), F.avg("mem").alias("mem"))
    return out.select("failure_domain_1", "hour", bucket_to_days("hour", 24).alias("t_days"),
                      "machines", "cpu", "mem")


def mpki_series(fleet: DataFrame, per_cohort: DataFrame) -> DataFrame:
    """Hourly MPKI of the fleet ('all') and each cohort, null as 0, also per instruction."""
    both = fleet.select(F.lit("all").alias("series"), "hour", "t_days", "mpki").unionByName(
        per_cohort.select(F.col("cohort").alias("series"), "hour", "t_days", "mpki"))
    filled = fill_missing_mpki(both)
    return filled.withColumn("misses_per_instruction", misses_per_instruction("mpki"))


def cohort_daily_profile(machine_usage: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Each cohort's daily 96-point curves of raw-sample CPU and memory means.

    Samples are first summed per machine and quarter-hour, so the join to the
    cohorts sees one row per machine-bucket however many samples a machine sends.
    """
    t = F.col("time_stamp")
    partial = machine_usage.groupBy(
        "machine_id",
        time_bucket(t, SECONDS_PER_DAY).alias("day"),
        time_bucket(t, SECONDS_PER_QUARTER_HOUR).alias("bucket"),
    ).agg(
        F.sum("cpu_util_percent").alias("cpu_sum"), F.count("cpu_util_percent").alias("cpu_n"),
        F.sum("mem_util_percent").alias("mem_sum"), F.count("mem_util_percent").alias("mem_n"),
    )
    tagged = partial.join(cohorts, "machine_id")
    out = tagged.groupBy("cohort", "day", "bucket").agg(
        F.try_divide(F.sum("cpu_sum"), F.sum("cpu_n")).alias("cpu"),
        F.try_divide(F.sum("mem_sum"), F.sum("mem_n")).alias("mem"),
    )
    return out.select("cohort", day_label("day").alias("day_label"),
                      hour_of_day("bucket").alias("hour_of_day"), "cpu", "mem")


def machine_samples(machine_usage: DataFrame, machine_id: str,
                    time_stamp: float | None = None) -> DataFrame:
    """One machine's raw samples (optionally at one instant); the filter is pushed to the scan."""
    cond = F.col("machine_id") == F.lit(machine_id)
    if time_stamp is not None:
        cond = cond & (F.col("time_stamp") == F.lit(float(time_stamp)))
    return machine_usage.where(cond)


def machine_samples_hourly(machine_usage: DataFrame) -> DataFrame:
    """Each machine sample tagged with its hour, not aggregated: (machine_id, hour, cpu, mem, mpki)."""
    return machine_usage.select(
        "machine_id", time_bucket("time_stamp", SECONDS_PER_HOUR).alias("hour"),
        F.col("cpu_util_percent").alias("cpu"), F.col("mem_util_percent").alias("mem"),
        F.col("mkpi").alias("mpki"))


def fill_missing_mpki(series: DataFrame) -> DataFrame:
    """Null hourly MPKI means as 0; no missing hour is added."""
    return series.fillna(0.0, subset=["mpki"])


def restrict_to_machines(df: DataFrame, machines: DataFrame) -> DataFrame:
    """Rows whose machine is in ``machines`` (a one-column id table), as a semi join.

    The id table is broadcast only if its size is within the limit; no id list
    ever passes through the driver.
    """
    ids = machines.select("machine_id").distinct()
    return df.join(ids, "machine_id", "left_semi")


def metric_values(df: DataFrame, metrics: list[str], keys: tuple[str, ...] = ()) -> DataFrame:
    """Long form (keys..., metric, value) of the given metric columns, nulls dropped."""
    stacked = ", ".join(f"'{m}', CAST(`{m}` AS DOUBLE)" for m in metrics)
    return (
        df.select(*keys, F.expr(f"stack({len(metrics)}, {stacked}) AS (metric, value)"))
        .where(F.col("value").isNotNull())
    )


def utilization_matrix(bucket_avg: DataFrame, metric: str, buckets: list[int]) -> DataFrame:
    """Machine x quarter-hour grid of one metric: a row per machine, a column per bucket.

    Columns are named by the integer bucket and listed up front, so Spark runs
    no discovery job; a missing cell is null.  ``bucket_avg`` has one row per cell.
    """
    return (
        bucket_avg.groupBy("machine_num")
        .pivot("bucket", list(buckets))
        .agg(F.max(metric))
    )

"""Capacity of machines: CPU reserved at once, batch work beside services, quiet periods."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import SECONDS_PER_HOUR, elapsed_seconds, time_bucket, to_cores
from fleetlens.operators.containers import container_hourly
from fleetlens.operators.current_state import CONTAINER_STATE_ORDER, latest_per_key, machine_current_status
from fleetlens.operators.distributions import prefix_sum
from fleetlens.operators.timeline import carry_forward, unbroken_periods


def reservation_changes(container_meta: DataFrame) -> DataFrame:
    """(machine_id, time_stamp, change): by how many hundredths of a core a machine's reservation changes.

    A container's record holds until its next record.  It reserves its CPU request on its
    machine unless the container is stopped, the machine is unknown or the request isn't
    positive.  Of several records at one time the one that ``container_current_state``
    would pick counts.
    """
    keys = ["container_id", "time_stamp"]
    records = latest_per_key(container_meta, keys, CONTAINER_STATE_ORDER[1:],
                             [*keys, "status", "machine_id", "cpu_request"])
    reserves = ~F.col("status").eqNullSafe("stopped") & F.col("machine_id").isNotNull() & (F.col("cpu_request") > 0)
    held = records.select(*keys, F.struct(
        F.when(reserves, F.col("machine_id")).alias("machine_id"), F.col("cpu_request").alias("hundredths")).alias("held"))
    turns = carry_forward(held, ["container_id"], ["time_stamp"], "held", "released")
    changes = turns.select("time_stamp", F.explode(F.array(
        F.struct(F.col("held.machine_id"), F.col("held.hundredths").alias("change")),
        F.struct(F.col("released.machine_id"), (-F.col("released.hundredths")).alias("change")))).alias("c"))
    return (changes.where(F.col("c.machine_id").isNotNull()).groupBy("c.machine_id", "time_stamp")
            .agg(F.sum("c.change").alias("change")))


def machine_overcommit(container_meta: DataFrame, machine_meta: DataFrame) -> DataFrame:
    """Each machine's greatest CPU reservation, when it was first reached, and its share of the cores.

    Machines that never held a reservation have no row; ``overcommit`` is null where the
    number of cores is unknown or 0.
    """
    running = prefix_sum(reservation_changes(container_meta), ["machine_id"], "time_stamp", "change", "reserved")
    peaks = running.groupBy("machine_id").agg(
        F.max(F.struct("reserved", (-F.col("time_stamp")).alias("earlier"))).alias("peak"))
    cores = machine_current_status(machine_meta).select("machine_id", F.col("cpu_num").alias("cores"))
    return (peaks.select("machine_id", to_cores("peak.reserved").alias("peak_cores"), (-F.col("peak.earlier")).alias("peak_from"))
            .join(cores, "machine_id", "left")
            .withColumn("overcommit", F.try_divide("peak_cores", "cores")))


def batch_seconds(batch_instance: DataFrame) -> DataFrame:
    """(machine_id, hour, seconds, change): seconds of batch runs in the hours where they start or end.

    The whole hours that a run fills in between are not listed: ``change`` adds an hour's
    seconds where they begin and takes them away where they end, so that its running total
    is what they occupy in each hour, however long the run.
    """
    runs = batch_instance.distinct().where(F.col("machine_id").isNotNull() & (F.col("end_time") > F.col("start_time")))
    first, last = time_bucket("start_time", SECONDS_PER_HOUR), time_bucket(F.col("end_time") - 1, SECONDS_PER_HOUR)
    zero, full = F.lit(0).cast("bigint"), F.lit(SECONDS_PER_HOUR).cast("bigint")
    parts = F.when(first == last, F.array(
        F.struct(first.alias("hour"), elapsed_seconds("start_time", "end_time").alias("seconds"), zero.alias("change")))
    ).otherwise(F.array(
        F.struct(first.alias("hour"), ((first + 1) * full - F.col("start_time")).alias("seconds"), zero.alias("change")),
        F.struct((first + 1).alias("hour"), zero.alias("seconds"), full.alias("change")),
        F.struct(last.alias("hour"), (F.col("end_time") - last * full).alias("seconds"), (-full).alias("change"))))
    return runs.select("machine_id", F.explode(parts).alias("p")).groupBy("machine_id", "p.hour").agg(
        F.sum("p.seconds").alias("seconds"), F.sum("p.change").alias("change"))


def slowdown_by_batch_load(container_usage: DataFrame, batch_instance: DataFrame) -> DataFrame:
    """Container behaviour by the batch work on the same machine in the same hour.

    ``batch_load`` is the mean number of batch runs at a time, rounded up, so 0 means none
    at all.  Means count each complete container-hour once.  Container-hours are summed per
    machine and hour and merged with the batch seconds there, so nothing is joined.
    """
    metrics = ["cpu", "mem", "mpki", "cpi"]
    zero = F.lit(0).cast("bigint")
    containers = container_hourly(container_usage, by_machine=True).groupBy("machine_id", "hour").agg(
        F.count("*").alias("container_hours"), *[F.sum(m).alias(m) for m in metrics])
    both = batch_seconds(batch_instance).unionByName(
        containers.select("*", zero.alias("seconds"), zero.alias("change")), allowMissingColumns=True)
    hours = both.groupBy("machine_id", "hour").agg(*[F.sum(c).alias(c) for c in both.columns[2:]])
    loaded = prefix_sum(hours, ["machine_id"], "hour", "change", "filled").where(F.col("container_hours") > 0)
    load = F.ceil((F.col("filled") + F.col("seconds")) / SECONDS_PER_HOUR).cast("bigint").alias("batch_load")
    return loaded.groupBy(load).agg(F.sum("container_hours").alias("n"), *[F.sum(m).alias(m) for m in metrics]).select(
        "batch_load", F.col("n").alias("container_hours"), *[(F.col(m) / F.col("n")).alias(m) for m in metrics])


def quiet_periods(machine_usage: DataFrame, level: int) -> DataFrame:
    """Stretches of time in which a machine's CPU stayed below ``level`` percent.

    Samples of one machine at one time count as their greatest value, and samples without
    a value not at all.  Time without samples doesn't end a period.
    """
    moments = (machine_usage.where(F.col("cpu_util_percent").isNotNull() & F.col("machine_id").isNotNull())
               .groupBy("machine_id", "time_stamp").agg(F.max("cpu_util_percent").alias("cpu")))
    quiet = unbroken_periods(moments, "machine_id", "time_stamp", F.col("cpu") < level)
    periods = quiet.groupBy("machine_id", "period").agg(
        F.min("time_stamp").alias("start_time"), F.max("time_stamp").alias("end_time"),
        F.count("*").alias("moments"), F.max("cpu").alias("peak_cpu"))
    return periods.select("machine_id", "start_time", "end_time", (F.col("end_time") - F.col("start_time")).alias("seconds"),
                          "moments", "peak_cpu")

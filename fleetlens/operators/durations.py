"""Batch job, task and instance run times, and task-level checks.

A job's duration is the sum of its finished tasks' run times, not its
wall-clock span; ``job_wall_clock_span`` shows both.  Unfinished records carry
end_time 0, so their run time is negative: it is summed with the rest and a
negative total is then dropped, as is a group with no usable record.  Status
matches 'Terminated' exactly; differently spelled statuses do not count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import elapsed_seconds

FINISHED = "Terminated"
LEVELS = ("job", "task", "instance")
INSTANCE = ["job_name", "task_name", "instance_name"]
TASK_ROWS = 1_000_000


def finished(df: DataFrame) -> DataFrame:
    """Records whose status is exactly 'Terminated' (case and spaces matter)."""
    return df.where(F.col("status") == F.lit(FINISHED))


def valid_durations(totals: DataFrame) -> DataFrame:
    """Totals that are usable: non-null and not negative (zero stays)."""
    return totals.where(F.col("duration") >= 0)


def _total_runtime(df: DataFrame, keys: list[str]) -> DataFrame:
    nonnull = F.lit(True)
    for k in keys:
        nonnull = nonnull & F.col(k).isNotNull()
    out = df.where(nonnull).groupBy(*keys).agg(
        F.sum(elapsed_seconds("start_time", "end_time")).alias("duration"))
    return valid_durations(out)


def job_duration(batch_task: DataFrame) -> DataFrame:
    """Summed run time of each job's finished task records."""
    return _total_runtime(finished(batch_task), ["job_name"])


def task_duration(batch_task: DataFrame) -> DataFrame:
    """Summed run time of each (job, task)'s finished records."""
    return _total_runtime(finished(batch_task), ["job_name", "task_name"])


def instance_duration(batch_instance: DataFrame) -> DataFrame:
    """Summed run time of every attempt under each instance name, in any status or job."""
    return _total_runtime(batch_instance, ["instance_name"])


def durations_by_level(jobs: DataFrame, tasks: DataFrame, instances: DataFrame) -> DataFrame:
    """(level, duration): one value per job, task and instance total."""
    return (
        jobs.select(F.lit("job").alias("level"), "duration")
        .unionByName(tasks.select(F.lit("task").alias("level"), "duration"))
        .unionByName(instances.select(F.lit("instance").alias("level"), "duration"))
    )


def job_wall_clock_span(batch_task: DataFrame) -> DataFrame:
    """Each job's first start, last end and span beside its summed task time."""
    rows = finished(batch_task).where(F.col("start_time").isNotNull() & F.col("end_time").isNotNull())
    out = rows.groupBy("job_name").agg(
        F.count("*").alias("tasks"),
        F.min("start_time").alias("first_start"),
        F.max("end_time").alias("last_end"),
        F.sum(elapsed_seconds("start_time", "end_time")).alias("summed"),
    )
    return out.select("job_name", "tasks", "first_start", "last_end",
                      (F.col("last_end") - F.col("first_start")).alias("span"), "summed")


def task_plan_vs_actual(batch_task: DataFrame, batch_instance: DataFrame) -> DataFrame:
    """Planned CPU and memory of each task beside what its finished instances used.

    Both tables are reduced to one row per task before the join, so a job with
    a very large share of the instances adds only its task count to the join.
    """
    keys = ["job_name", "task_name"]
    plan = batch_task.groupBy(*keys).agg(
        F.avg("plan_cpu").alias("plan_cpu"), F.avg("plan_mem").alias("plan_mem"))
    done = F.col("status") == F.lit(FINISHED)
    used = batch_instance.groupBy(*keys).agg(
        F.count_if(done).alias("instances"),
        F.avg(F.when(done, F.col("cpu_avg"))).alias("cpu_avg"),
        F.avg(F.when(done, F.col("mem_avg"))).alias("mem_avg"),
        F.max(F.when(done, F.col("cpu_max"))).alias("cpu_peak"),
    )
    return plan.join(used, keys).select(*keys, "plan_cpu", "plan_mem", "instances",
                                        "cpu_avg", "mem_avg", "cpu_peak")


def task_instance_count_check(batch_task: DataFrame, batch_instance: DataFrame) -> DataFrame:
    """Tasks whose declared instance count differs from the distinct instances reported."""
    keys = ["job_name", "task_name"]
    expected = (
        batch_task.where(F.col("instance_num").isNotNull())
        .groupBy(*keys).agg(F.max("instance_num").alias("expected"))
    )
    reported = (
        batch_instance.where(F.col("instance_name").isNotNull())
        .select(*keys, "instance_name").distinct()
        .groupBy(*keys).agg(F.count("*").alias("reported"))
    )
    both = expected.join(reported, keys, "left").select(
        *keys, "expected", F.coalesce(F.col("reported"), F.lit(0)).cast("bigint").alias("reported"))
    return both.where(F.col("expected") != F.col("reported"))


def gathered(df: DataFrame, keys: list[str], task_rows: int = TASK_ROWS) -> DataFrame:
    """``df`` with rows of equal ``keys`` in one partition, and about ``task_rows`` rows in each.

    Where hardly two rows are equal, grouping them holds nearly every row of a task in memory.
    The number of tasks therefore follows the number of rows, not the size of the files.
    """
    return df.repartition(df.count() // task_rows + 1, *keys)


def instance_retry_summary(batch_instance: DataFrame) -> DataFrame:
    """Per job: instances, attempts, instances with more than one attempt, and failed attempts.

    An attempt is a job, task, instance name and ``seq_no``: repeated rows of it
    count once, and instances of different tasks that share a name stay apart.
    It failed if any of its rows says so.
    """
    named = batch_instance.where(F.col("instance_name").isNotNull()).select(*INSTANCE, "seq_no", "status")
    attempts = gathered(named, INSTANCE).groupBy(*INSTANCE, "seq_no").agg(
        F.max(F.coalesce(F.col("status") == F.lit("Failed"), F.lit(False)).cast("int")).alias("failed"))
    per_instance = attempts.groupBy(*INSTANCE).agg(F.count("*").alias("attempts"), F.sum("failed").alias("failed"))
    return per_instance.groupBy("job_name").agg(
        F.count("*").alias("instances"),
        F.sum("attempts").cast("bigint").alias("attempts"),
        F.count_if(F.col("attempts") > 1).alias("retried_instances"),
        F.sum("failed").cast("bigint").alias("failed_attempts"))

"""Failed, repeated and slow runs of batch work.

Rows of the instance table that are equal in every column are one attempt; rows that
differ anywhere are different attempts, also under one instance name.  Statuses match
exactly, case and spaces included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import elapsed_seconds
from fleetlens.operators.distributions import frequencies, medians
from fleetlens.operators.durations import INSTANCE, finished, gathered
from fleetlens.operators.timeline import carry_forward
from fleetlens.sources.staging import run_folder, stage_parquet

SLOW = 1.5  # times the median from which a run is a straggler


def failed() -> Column:
    return F.col("status").eqNullSafe("Failed")


def distinct_attempts(batch_instance: DataFrame) -> DataFrame:
    """The attempts of an instance table, each once."""
    return gathered(batch_instance, [*INSTANCE, "seq_no", "start_time"]).distinct()


def failures_by_machine_state(batch_instance: DataFrame, machine_meta: DataFrame) -> DataFrame:
    """Attempts and failures by the status that the machine had when the attempt started.

    That is its latest status record at or before the start, the greatest status if several
    share a time; null if it has none.  Attempts without a machine or start are left out.
    """
    placed = batch_instance.where(F.col("machine_id").isNotNull() & F.col("start_time").isNotNull())
    attempts = distinct_attempts(placed).groupBy("machine_id", F.col("start_time").alias("at")).agg(
        F.count("*").alias("attempts"), F.count_if(failed()).alias("failed"))
    records = (machine_meta.where(F.col("machine_id").isNotNull() & F.col("time_stamp").isNotNull())
               .groupBy("machine_id", F.col("time_stamp").alias("at")).agg(F.struct(F.max("status").alias("status")).alias("record")))
    # A record comes before the attempts of the same second, which it already covers.
    history = records.withColumn("turn", F.lit(0)).unionByName(attempts.withColumn("turn", F.lit(1)), allowMissingColumns=True)
    known = carry_forward(history, ["machine_id"], ["at", "turn"], "record", "latest").where("turn = 1")
    totals = known.groupBy(F.col("latest.status").alias("machine_status")).agg(
        F.sum("attempts").alias("attempts"), F.sum("failed").alias("failed"))
    return totals.withColumn("failed_percent", 100 * F.col("failed") / F.col("attempts"))


def instance_retry_cost(batch_instance: DataFrame) -> DataFrame:
    """Run time that each job lost to failed attempts, and how much of it was tried again.

    An attempt was tried again if its number is below its instance's number of attempts.
    An attempt without both times, or with its end before its start, has no run time.
    """
    ran = elapsed_seconds("start_time", "end_time")
    seconds = F.when(ran > 0, ran).otherwise(0)
    again = failed() & (F.col("seq_no") < F.col("total_seq_no"))
    return distinct_attempts(batch_instance).groupBy("job_name").agg(
        F.count_if(failed()).alias("failed_attempts"),
        F.sum(F.when(failed(), seconds).otherwise(0)).alias("lost_seconds"),
        F.sum(F.when(again, seconds).otherwise(0)).alias("retried_seconds"),
        F.sum(seconds).alias("run_seconds"))


def task_stragglers(batch_instance: DataFrame, slow: float = SLOW) -> DataFrame:
    """Tasks with their median and longest run, their stragglers, and the delay these caused.

    A finished run is a straggler if it took over ``slow`` times its task's median.  The
    delay is how much later the task's last run ended than its last run that is none.
    Runs are counted by their seconds first, so a task with very many runs is only a table
    of distinct run times when its median is sought.  That table is stored, as the median and
    the stragglers are both sought in it and comparing whole attempts is the dearest step.
    """
    task = ["job_name", "task_name"]
    seconds = elapsed_seconds("start_time", "end_time")
    runs = distinct_attempts(finished(batch_instance).where(seconds >= 0))
    counted = runs.groupBy(*task, seconds.alias("value")).agg(F.count("*").alias("n"), F.max("end_time").alias("last_end"))
    # A null name is a task name like any other here, so names travel inside a non-null struct.
    named = stage_parquet(counted.select(F.struct(*task).alias("task"), "value", "n", "last_end"),
                          run_folder(batch_instance.sparkSession, "run-times"))
    middle = medians(named, ["task"])
    late = F.col("value") > slow * F.col("median")
    return (named.join(middle, "task").groupBy("task").agg(
        F.sum("n").alias("runs"), F.first("median").alias("median_seconds"),
        F.max("value").alias("longest_seconds"), F.coalesce(F.sum(F.when(late, F.col("n"))), F.lit(0)).alias("stragglers"),
        (F.max("last_end") - F.max(F.when(~late, F.col("last_end")))).alias("delay_seconds"))
        .select("task.*", "runs", "median_seconds", "longest_seconds", "stragglers", "delay_seconds"))


def recurring_jobs(batch_task: DataFrame, spans: DataFrame) -> DataFrame:
    """Workflows that ran under two or more job names, and how much the span of their runs varies.

    Jobs with the same set of task names are runs of one workflow, since the names hold
    the task graph.  ``spans`` has the job_name and span of finished jobs.  A set is told
    apart by its size and the sums of two 64-bit hashes of its names, so a job's names
    are never gathered in one place.
    """
    names = batch_task.select("job_name", "task_name").distinct()
    hashes = [F.sum(F.xxhash64(F.lit(seed), "task_name").cast("decimal(20,0)")).alias(f"sum{seed}") for seed in (1, 2)]
    shape = F.struct("tasks", "sum1", "sum2").alias("shape")
    jobs = (names.groupBy("job_name").agg(F.count("*").alias("tasks"), *hashes).select("job_name", shape)
            .join(spans.select("job_name", "span"), "job_name", "left"))
    workflows = jobs.groupBy("shape").agg(
        F.min("job_name").alias("workflow"), F.count("*").alias("jobs"), F.count("span").alias("finished_jobs"),
        F.max("span").alias("longest_span"),
        F.min_by("job_name", F.when(F.col("span").isNotNull(), F.struct(-F.col("span"), "job_name"))).alias("slowest_job"))
    middle = medians(frequencies(jobs, "span", ["shape"]), ["shape"])
    return (workflows.where("jobs > 1").join(middle, "shape", "left")
            .select("workflow", "shape.tasks", "jobs", "finished_jobs", F.col("median").alias("median_span"),
                    "longest_span", "slowest_job"))

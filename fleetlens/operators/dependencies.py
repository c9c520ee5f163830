"""Task dependency graphs of batch jobs, parsed from task names.

A task name such as ``M3_1`` is task 3 depending on task 1 of the same job;
``J9_2_5_7`` is task 9 depending on tasks 2, 5 and 7.  Names of another form
(independent tasks named ``task_`` plus letters and digits) carry no number
and no dependencies.

A job's graph is small, so it is gathered in one row and followed in one go, in
order of dependencies.  Jobs with more tasks than WHOLE_JOB are followed level by
level over the whole table instead.  Tasks on or after a cycle of malformed names
are never reached and get nulls.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.durations import task_duration
from fleetlens.sources.staging import run_folder, stage_parquet

# Task names that encode a number and dependencies: letters, the task number,
# then "_" and the number of each task it depends on.
TASK_NAME_PATTERN = r"^[A-Za-z]+([0-9]+)((_[0-9]+)*)\z"
WHOLE_JOB = 50_000  # tasks of a job that are followed in one go
CHAIN_SCHEMA = "job_name string, id string, dependencies bigint, level bigint, chain bigint"


def parse_task_names(batch_task: DataFrame) -> DataFrame:
    """(job_name, task_name, number, deps): distinct named tasks with the numbers in their names.

    Numbers are text without leading zeros, so they compare by value at any length.
    """
    named = batch_task.where(F.col("job_name").isNotNull() & F.col("task_name").isNotNull()).select(
        "job_name", "task_name").distinct()
    plain = lambda digits: F.regexp_replace(digits, "^0+(?=[0-9])", "")
    number = F.regexp_extract("task_name", TASK_NAME_PATTERN, 1)
    tail = F.split(F.regexp_extract("task_name", TASK_NAME_PATTERN, 2), "_")
    return named.select("job_name", "task_name", F.when(number != "", plain(number)).alias("number"),
                        F.array_distinct(F.transform(F.filter(tail, lambda s: s != ""), plain)).alias("deps"))


def follow_chains(numbers: list[str], deps: list[list[str]], weights: list[int]) -> list[tuple]:
    """(dependencies, level, chain) of each task of one job; level and chain are None on or after a cycle.

    A task waits for all tasks whose number it depends on; numbers without a task are ignored.
    """
    left = defaultdict(int)  # tasks of each number still to be reached
    for number in numbers:
        left[number] += 1
    followers = defaultdict(list)
    for i, wanted in enumerate(deps):
        for number in set(wanted) & left.keys():
            followers[number].append(i)
    counts = [len(set(wanted) & left.keys()) for wanted in deps]
    waits, level, chain = list(counts), [0] * len(deps), [0] * len(deps)
    reached = [i for i, n in enumerate(waits) if not n]
    top = defaultdict(lambda: (0, 0))
    for i in reached:  # grows while it is read
        chain[i] += weights[i]
        number = numbers[i]
        top[number] = tuple(map(max, top[number], (level[i] + 1, chain[i])))
        left[number] -= 1
        if not left[number]:
            for j in followers[number]:
                level[j], chain[j] = max(level[j], top[number][0]), max(chain[j], top[number][1])
                waits[j] -= 1
                if not waits[j]:
                    reached.append(j)
    return [(n, None, None) if w else (n, a, b) for n, w, a, b in zip(counts, waits, level, chain)]


def _whole_jobs(tasks: DataFrame) -> DataFrame:
    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for job in batch.to_pylist():
                found = follow_chains(*([t[k] for t in job["tasks"]] for k in ("number", "deps", "weight")))
                rows += [(job["job_name"], t["id"], *f) for t, f in zip(job["tasks"], found)]
            names = ["job_name", "id", "dependencies", "level", "chain"]
            kinds = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names)

    jobs = tasks.groupBy("job_name").agg(F.collect_list(F.struct("id", "number", "deps", "weight")).alias("tasks"))
    return jobs.mapInArrow(solve, CHAIN_SCHEMA)


def _level_by_level(tasks: DataFrame) -> DataFrame:
    """The same for jobs of any size: every round reaches the tasks whose dependencies are all reached."""
    spark, task, folder = tasks.sparkSession, ["job_name", "id"], run_folder(tasks.sparkSession, "task-levels")
    numbers = tasks.select("job_name", F.col("number").alias("dep")).distinct()
    edges = stage_parquet(tasks.select(*task, F.explode("deps").alias("dep")).distinct().join(numbers, ["job_name", "dep"]),
                          run_folder(spark, "task-edges"))
    counts = edges.groupBy(*task).agg(F.count("*").alias("dependencies"))
    left = stage_parquet(tasks.join(counts, task, "left").select(
        *task, "number", "weight", F.coalesce("dependencies", F.lit(0)).cast("bigint").alias("dependencies")), f"{folder}/all")
    everything, done, level = left, None, 0
    while True:
        if done is None:
            ready = left.where("dependencies = 0").select(*task, "number", F.col("weight").alias("chain"))
        else:
            open_numbers = left.select("job_name", "number").distinct()
            tops = (done.groupBy("job_name", "number").agg(F.max("chain").alias("top"))
                    .join(open_numbers, ["job_name", "number"], "left_anti").withColumnRenamed("number", "dep"))
            met = edges.join(tops, ["job_name", "dep"]).groupBy(*task).agg(F.count("*").alias("met"), F.max("top").alias("top"))
            ready = left.join(met, task).where("met = dependencies").select(
                *task, "number", (F.col("weight") + F.col("top")).alias("chain"))
        reached = stage_parquet(ready, f"{folder}/level={level}")
        if reached.isEmpty():
            break
        done = spark.read.option("basePath", folder).parquet(*[f"{folder}/level={i}" for i in range(level + 1)])
        left = everything.join(done, task, "left_anti")
        level += 1
    result = everything.select(*task, "dependencies")
    if done is None:
        return result.selectExpr("*", "cast(null as bigint) as level", "cast(null as bigint) as chain")
    return result.join(done.select(*task, F.col("level").cast("bigint").alias("level"), "chain"), task, "left")


def longest_chains(tasks: DataFrame, whole_job: int = WHOLE_JOB) -> DataFrame:
    """(job_name, id, dependencies, level, chain) of every task in its job's dependency graph.

    ``tasks`` has job_name, id, number, deps and weight; number must not be null.  ``level``
    is the length of the longest chain of dependencies before a task, ``chain`` the greatest
    sum of weights along a chain that ends with it.
    """
    large = tasks.groupBy("job_name").agg(F.count("*").alias("n")).where(F.col("n") > whole_job).select("job_name")
    if large.isEmpty():
        return _whole_jobs(tasks)
    return _whole_jobs(tasks.join(large, "job_name", "left_anti")).unionByName(
        _level_by_level(tasks.join(large, "job_name", "left_semi")))


def task_depths(batch_task: DataFrame) -> DataFrame:
    """(job_name, task_name, task_num, dependencies, depth) for every named task.

    ``dependencies`` counts the distinct tasks of the same job the task depends
    on; depth is null on or after a dependency cycle, 0 for unnumbered tasks.
    Tasks of one number count as one.
    """
    parsed = parse_task_names(batch_task).withColumn("task_num", F.col("number").try_cast("bigint"))
    tasks = stage_parquet(parsed, run_folder(batch_task.sparkSession, "task-names"))
    nodes = tasks.where(F.col("task_num").isNotNull()).groupBy("job_name", "number").agg(
        F.flatten(F.collect_set("deps")).alias("deps"))
    found = longest_chains(nodes.select("job_name", F.col("number").alias("id"), "number", "deps",
                                        F.lit(0).cast("bigint").alias("weight")))
    return tasks.join(found.withColumnRenamed("id", "number"), ["job_name", "number"], "left").select(
        "job_name", "task_name", "task_num", F.coalesce("dependencies", F.lit(0)).cast("bigint").alias("dependencies"),
        F.when(F.col("task_num").isNull(), 0).otherwise(F.col("level")).cast("bigint").alias("depth"))


def critical_paths(batch_task: DataFrame) -> DataFrame:
    """(job_name, tasks, total_seconds, critical_seconds): how long each job must take at least.

    That is the greatest sum of run times along a chain of tasks that wait for one another;
    null if a task waits for itself.  A task without a usable run time counts 0 seconds.
    """
    task = ["job_name", "task_name"]
    timed = parse_task_names(batch_task).join(task_duration(batch_task), task, "left").withColumn(
        "seconds", F.coalesce("duration", F.lit(0)))
    tasks = stage_parquet(timed, run_folder(batch_task.sparkSession, "timed-tasks"))
    chains = longest_chains(tasks.where(F.col("number").isNotNull()).select(
        "job_name", F.col("task_name").alias("id"), "number", "deps", F.col("seconds").alias("weight")))
    alone = tasks.where(F.col("number").isNull()).select("job_name", F.col("seconds").alias("chain"))
    longest = chains.select("job_name", "chain").unionByName(alone).groupBy("job_name").agg(
        F.when(F.count_if(F.col("chain").isNull()) == 0, F.max("chain")).alias("critical_seconds"))
    totals = tasks.groupBy("job_name").agg(F.count("*").alias("tasks"), F.sum("seconds").alias("total_seconds"))
    return totals.join(longest, "job_name")

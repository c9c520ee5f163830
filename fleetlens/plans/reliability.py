"""Reports on failed, repeated and slow batch work, and on how long jobs must take."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import dependencies, durations
from fleetlens.operators import reliability as R
from fleetlens.plans.common import load
from fleetlens.plans.durations import JOB_WALL_CLOCK_SPAN_SQL, TASK_DURATION_SQL

FAILURES_BY_MACHINE_STATE_SQL = """
WITH attempts AS (SELECT row_number() OVER () AS i, * FROM (SELECT DISTINCT * FROM batch_instance)
                  WHERE machine_id IS NOT NULL AND start_time IS NOT NULL),
known AS (
  SELECT a.i, a.status AS outcome, m.status AS machine_status,
         row_number() OVER (PARTITION BY a.i ORDER BY m.time_stamp DESC NULLS LAST, m.status DESC NULLS LAST) AS rn
  FROM attempts a LEFT JOIN machine_meta m ON m.machine_id = a.machine_id AND m.time_stamp <= a.start_time)
SELECT machine_status, count(*) AS attempts, count(*) FILTER (WHERE outcome = 'Failed') AS failed,
       100.0::DOUBLE * count(*) FILTER (WHERE outcome = 'Failed') / count(*) AS failed_percent
FROM known WHERE rn = 1 GROUP BY machine_status
"""

INSTANCE_RETRY_COST_SQL = """
SELECT job_name, count(*) FILTER (WHERE status = 'Failed') AS failed_attempts,
       CAST(coalesce(sum(seconds) FILTER (WHERE status = 'Failed'), 0) AS BIGINT) AS lost_seconds,
       CAST(coalesce(sum(seconds) FILTER (WHERE status = 'Failed' AND seq_no < total_seq_no), 0) AS BIGINT) AS retried_seconds,
       CAST(sum(seconds) AS BIGINT) AS run_seconds
FROM (SELECT *, coalesce(greatest(end_time - start_time, 0), 0) AS seconds FROM (SELECT DISTINCT * FROM batch_instance))
GROUP BY job_name
"""

TASK_STRAGGLERS_SQL = f"""
WITH runs AS (SELECT *, end_time - start_time AS seconds FROM (SELECT DISTINCT * FROM batch_instance)
              WHERE status = 'Terminated' AND end_time >= start_time),
middle AS (SELECT job_name, task_name, median(seconds) AS median_seconds FROM runs GROUP BY 1, 2)
SELECT job_name, task_name, count(*) AS runs, any_value(median_seconds) AS median_seconds, max(seconds) AS longest_seconds,
       count(*) FILTER (WHERE seconds > {R.SLOW} * median_seconds) AS stragglers,
       max(end_time) - max(end_time) FILTER (WHERE seconds <= {R.SLOW} * median_seconds) AS delay_seconds
FROM runs JOIN middle USING (job_name, task_name) GROUP BY job_name, task_name
"""

RECURRING_JOBS_SQL = f"""
WITH shapes AS (SELECT job_name, list_sort(list(DISTINCT task_name)) AS names FROM batch_task GROUP BY job_name),
jobs AS (SELECT s.*, d.span FROM shapes s LEFT JOIN ({JOB_WALL_CLOCK_SPAN_SQL}) d ON s.job_name = d.job_name)
SELECT min(job_name) AS workflow, CAST(len(names) AS BIGINT) AS tasks, count(*) AS jobs, count(span) AS finished_jobs,
       median(span) AS median_span, max(span) AS longest_span,
       first(job_name ORDER BY span DESC, job_name) FILTER (WHERE span IS NOT NULL) AS slowest_job
FROM jobs GROUP BY names HAVING count(*) > 1
"""

JOB_CRITICAL_PATH_SQL = rf"""
WITH RECURSIVE tasks AS (
  SELECT n.job_name, n.task_name, coalesce(d.duration, 0) AS seconds,
         ltrim(regexp_extract(n.task_name, '^[A-Za-z]+([0-9]+)((_[0-9]+)*)\z', 1), '0') AS number,
         regexp_matches(n.task_name, '^[A-Za-z]+([0-9]+)((_[0-9]+)*)\z') AS numbered,
         string_split(regexp_extract(n.task_name, '^[A-Za-z]+([0-9]+)((_[0-9]+)*)\z', 2), '_')[2:] AS deps
  FROM (SELECT DISTINCT job_name, task_name FROM batch_task) n
  LEFT JOIN ({TASK_DURATION_SQL}) d ON n.job_name = d.job_name AND n.task_name = d.task_name),
edges AS (
  SELECT DISTINCT a.job_name, a.task_name, a.seconds, b.task_name AS before
  FROM (SELECT *, unnest(deps) AS dep FROM tasks) a
  JOIN tasks b ON a.job_name = b.job_name AND b.numbered AND ltrim(a.dep, '0') = b.number),
sizes AS (SELECT job_name, count(*) AS tasks, CAST(sum(seconds) AS BIGINT) AS total_seconds FROM tasks GROUP BY job_name),
walk(job_name, task_name, steps, total) AS (
  SELECT job_name, task_name, 1, seconds FROM tasks
  UNION
  SELECT e.job_name, e.task_name, w.steps + 1, w.total + e.seconds
  FROM walk w JOIN edges e ON e.job_name = w.job_name AND e.before = w.task_name
  JOIN sizes s ON s.job_name = w.job_name WHERE w.steps <= s.tasks)
SELECT s.job_name, max(s.tasks) AS tasks, max(s.total_seconds) AS total_seconds,
       CAST(CASE WHEN max(w.steps) <= max(s.tasks) THEN max(w.total) END AS BIGINT) AS critical_seconds
FROM sizes s JOIN walk w ON s.job_name = w.job_name GROUP BY s.job_name
"""


def failures_by_machine_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch attempts and failures by the status of the machine when the attempt started."""
    bi, mm = load(spark, data_dir, "batch_instance", "machine_meta")
    return R.failures_by_machine_state(bi, mm)


def instance_retry_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run time that each job lost to failed attempts, and how much of it was tried again."""
    (bi,) = load(spark, data_dir, "batch_instance")
    return R.instance_retry_cost(bi)


def task_stragglers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tasks held up by a few slow instances, and by how much these delayed their end."""
    (bi,) = load(spark, data_dir, "batch_instance")
    return R.task_stragglers(bi)


def recurring_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workflows that ran under several job names, and how much the span of their runs varies."""
    (bt,) = load(spark, data_dir, "batch_task")
    return R.recurring_jobs(bt, durations.job_wall_clock_span(bt))


def job_critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each job must take at least, by the run times and dependencies of its tasks."""
    (bt,) = load(spark, data_dir, "batch_task")
    return dependencies.critical_paths(bt)

"""Reports on batch run times: job, task and instance totals and their distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.operators import dependencies as G
from fleetlens.operators import distributions as D
from fleetlens.operators import durations as R
from fleetlens.plans.common import load
from fleetlens.sources.staging import export_single_csv, read_value_list, run_folder, stage_parquet

# Evenly spaced grid sizes of the fine duration CDFs, per level.
GRID_POINTS = {"job": 8_000_000, "task": 600_000, "instance": 375_000}
# The share marking the tail of a duration distribution.
TAIL_SHARE = 0.99
# Values per block when shrinking the sorted instance durations.
BLOCK_SIZE = 100
# Fractions and allowed rank error of the approximate duration percentiles.
APPROX_FRACTIONS = (0.5, 0.9, 0.99, 0.999)
APPROX_RANK_ERROR = 0.001

JOB_DURATION_SQL = """
SELECT job_name, CAST(sum(end_time - start_time) AS BIGINT) AS duration FROM batch_task
WHERE status = 'Terminated' AND job_name IS NOT NULL GROUP BY job_name
HAVING sum(end_time - start_time) >= 0
"""

TASK_DURATION_SQL = """
SELECT job_name, task_name, CAST(sum(end_time - start_time) AS BIGINT) AS duration FROM batch_task
WHERE status = 'Terminated' AND job_name IS NOT NULL AND task_name IS NOT NULL GROUP BY job_name, task_name
HAVING sum(end_time - start_time) >= 0
"""

INSTANCE_DURATION_SQL = """
SELECT instance_name, CAST(sum(end_time - start_time) AS BIGINT) AS duration FROM batch_instance
WHERE instance_name IS NOT NULL GROUP BY instance_name HAVING sum(end_time - start_time) >= 0
"""

DURATIONS_BY_LEVEL_SQL = f"""
SELECT 'job' AS level, duration FROM ({JOB_DURATION_SQL})
UNION ALL SELECT 'task', duration FROM ({TASK_DURATION_SQL})
UNION ALL SELECT 'instance', duration FROM ({INSTANCE_DURATION_SQL})
"""

DURATION_CDF_SQL = f"""
SELECT level, duration, n, cum_n, cum_n / sum(n) OVER (PARTITION BY level) AS cdf FROM (
  SELECT level, duration, n,
         CAST(sum(n) OVER (PARTITION BY level ORDER BY duration) AS BIGINT) AS cum_n
  FROM (SELECT level, duration, CAST(count(*) AS BIGINT) AS n FROM ({DURATIONS_BY_LEVEL_SQL}) GROUP BY 1, 2))
"""

DURATION_P99_SQL = f"""
SELECT level, CAST(max(total) AS BIGINT) AS n, min(duration) FILTER (WHERE cum_n * 100 >= 99 * total) AS p99
FROM (SELECT level, duration, cum_n, sum(n) OVER (PARTITION BY level) AS total FROM ({DURATION_CDF_SQL}))
GROUP BY level
"""

DURATION_CDF_GRID_SQL = f"""
WITH v AS ({DURATIONS_BY_LEVEL_SQL}),
g AS (SELECT * FROM (VALUES ('job', {GRID_POINTS['job']}), ('task', {GRID_POINTS['task']}),
                            ('instance', {GRID_POINTS['instance']})) t(level, pts)),
s AS (SELECT v.level, min(duration) AS lo, max(duration) AS hi, count(*) AS n, max(g.pts) AS pts
      FROM v JOIN g ON v.level = g.level GROUP BY v.level),
c AS (SELECT v.level, CASE WHEN s.hi = s.lo THEN 0
             ELSE ((v.duration - s.lo) * (s.pts - 1) + (s.hi - s.lo) - 1) // (s.hi - s.lo) END AS i,
             count(*) AS k
      FROM v JOIN s ON v.level = s.level GROUP BY 1, 2),
grid AS (SELECT s.level, s.lo, s.hi, s.n, s.pts, CAST(r.i AS BIGINT) AS i
         FROM s, LATERAL (SELECT range AS i FROM range(0, s.pts)) r)
SELECT grid.level, grid.i, grid.lo + grid.i * (grid.hi - grid.lo) / (grid.pts - 1) AS x,
       sum(coalesce(c.k, 0)) OVER (PARTITION BY grid.level ORDER BY grid.i) / grid.n AS cdf
FROM grid LEFT JOIN c ON grid.level = c.level AND grid.i = c.i
"""

INSTANCE_DURATION_BLOCK_MEANS_SQL = f"""
SELECT CAST(r // {BLOCK_SIZE} AS BIGINT) AS block, CAST(count(*) AS BIGINT) AS n, avg(duration) AS mean
FROM (SELECT duration, row_number() OVER (ORDER BY duration) - 1 AS r FROM ({INSTANCE_DURATION_SQL}))
GROUP BY 1
"""

DURATION_EXPORT_SQL = DURATIONS_BY_LEVEL_SQL

JOB_WALL_CLOCK_SPAN_SQL = """
SELECT job_name, CAST(count(*) AS BIGINT) AS tasks, min(start_time) AS first_start, max(end_time) AS last_end,
       max(end_time) - min(start_time) AS span, CAST(sum(end_time - start_time) AS BIGINT) AS summed
FROM batch_task WHERE status = 'Terminated' AND start_time IS NOT NULL AND end_time IS NOT NULL
GROUP BY job_name
"""

TASK_PLAN_VS_ACTUAL_SQL = """
WITH p AS (SELECT job_name, task_name, avg(plan_cpu) AS plan_cpu, avg(plan_mem) AS plan_mem
           FROM batch_task GROUP BY 1, 2),
a AS (SELECT job_name, task_name,
             CAST(count(*) FILTER (WHERE status = 'Terminated') AS BIGINT) AS instances,
             avg(cpu_avg) FILTER (WHERE status = 'Terminated') AS cpu_avg,
             avg(mem_avg) FILTER (WHERE status = 'Terminated') AS mem_avg,
             max(cpu_max) FILTER (WHERE status = 'Terminated') AS cpu_peak
      FROM batch_instance GROUP BY 1, 2)
SELECT p.job_name, p.task_name, p.plan_cpu, p.plan_mem, a.instances, a.cpu_avg, a.mem_avg, a.cpu_peak
FROM p JOIN a ON p.job_name = a.job_name AND p.task_name = a.task_name
"""

TASK_INSTANCE_COUNT_CHECK_SQL = """
WITH e AS (SELECT job_name, task_name, max(instance_num) AS expected FROM batch_task
           WHERE instance_num IS NOT NULL GROUP BY 1, 2),
r AS (SELECT job_name, task_name, count(DISTINCT instance_name) AS reported FROM batch_instance GROUP BY 1, 2)
SELECT e.job_name, e.task_name, e.expected, CAST(coalesce(r.reported, 0) AS BIGINT) AS reported
FROM e LEFT JOIN r ON e.job_name = r.job_name AND e.task_name = r.task_name
WHERE e.expected <> coalesce(r.reported, 0)
"""


INSTANCE_RETRY_SUMMARY_SQL = """
SELECT job_name, CAST(count(*) AS BIGINT) AS instances, CAST(sum(attempts) AS BIGINT) AS attempts,
       CAST(count(*) FILTER (WHERE attempts > 1) AS BIGINT) AS retried_instances,
       CAST(sum(failed) AS BIGINT) AS failed_attempts
FROM (SELECT job_name, task_name, instance_name, count(DISTINCT seq_no) AS attempts,
             count(DISTINCT seq_no) FILTER (WHERE status = 'Failed') AS failed
      FROM batch_instance WHERE instance_name IS NOT NULL GROUP BY 1, 2, 3)
GROUP BY job_name
"""


TASK_DEPENDENCY_DEPTH_SQL = r"""
WITH RECURSIVE named AS (
  SELECT DISTINCT job_name, task_name FROM batch_task WHERE job_name IS NOT NULL AND task_name IS NOT NULL),
parsed AS (
  SELECT job_name, task_name,
         CASE WHEN regexp_matches(task_name, '^[A-Za-z]+([0-9]+)((_[0-9]+)*)$')
              THEN TRY_CAST(regexp_extract(task_name, '^[A-Za-z]+([0-9]+)((_[0-9]+)*)$', 1) AS BIGINT) END AS task_num,
         CASE WHEN regexp_matches(task_name, '^[A-Za-z]+([0-9]+)((_[0-9]+)*)$')
              THEN regexp_extract(task_name, '^[A-Za-z]+([0-9]+)((_[0-9]+)*)$', 2) ELSE '' END AS tail
  FROM named),
nodes AS (SELECT DISTINCT job_name, task_num FROM parsed WHERE task_num IS NOT NULL),
sizes AS (SELECT job_name, count(*) AS size FROM nodes GROUP BY job_name),
raw_edges AS (
  SELECT DISTINCT p.job_name, p.task_num, TRY_CAST(d.dep AS BIGINT) AS dep
  FROM parsed p, LATERAL (SELECT unnest(string_split(p.tail, '_')) AS dep) d
  WHERE p.task_num IS NOT NULL AND d.dep <> ''),
edges AS (SELECT e.* FROM raw_edges e JOIN nodes n ON e.job_name = n.job_name AND e.dep = n.task_num),
walk(job_name, task_num, depth) AS (
  SELECT job_name, task_num, 0 FROM nodes
  UNION
  SELECT e.job_name, e.task_num, w.depth + 1 FROM edges e
  JOIN walk w ON e.job_name = w.job_name AND e.dep = w.task_num
  JOIN sizes s ON s.job_name = e.job_name WHERE w.depth < s.size),
depths AS (
  SELECT w.job_name, w.task_num, CASE WHEN max(w.depth) < max(s.size) THEN max(w.depth) END AS depth
  FROM walk w JOIN sizes s ON w.job_name = s.job_name GROUP BY 1, 2),
counts AS (SELECT job_name, task_num, count(*) AS dependencies FROM edges GROUP BY 1, 2)
SELECT p.job_name, p.task_name, p.task_num, CAST(coalesce(c.dependencies, 0) AS BIGINT) AS dependencies,
       CAST(CASE WHEN p.task_num IS NULL THEN 0 ELSE d.depth END AS BIGINT) AS depth
FROM parsed p LEFT JOIN depths d ON p.job_name = d.job_name AND p.task_num = d.task_num
LEFT JOIN counts c ON p.job_name = c.job_name AND p.task_num = c.task_num
"""


def job_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed run time of each job's finished tasks, staged as Parquet."""
    (bt,) = load(spark, data_dir, "batch_task")
    return stage_parquet(R.job_duration(bt), run_folder(spark, "job_duration"))


def task_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed run time of each task's finished records, staged as Parquet."""
    (bt,) = load(spark, data_dir, "batch_task")
    return stage_parquet(R.task_duration(bt), run_folder(spark, "task_duration"))


def instance_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed run time of every attempt of each instance name, staged as Parquet."""
    (bi,) = load(spark, data_dir, "batch_instance")
    return stage_parquet(R.instance_duration(bi), run_folder(spark, "instance_duration"))


def _levels(spark: SparkSession, data_dir: str) -> DataFrame:
    bt, bi = load(spark, data_dir, "batch_task", "batch_instance")
    return R.durations_by_level(R.job_duration(bt), R.task_duration(bt), R.instance_duration(bi))


def duration_cdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact empirical CDFs of job, task and instance durations."""
    cdf = D.ecdf(_levels(spark, data_dir), "duration", ["level"])
    return cdf.select("level", F.col("value").alias("duration"), "n", "cum_n", "cdf")


def duration_p99(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 99th-percentile duration of each level, as an observed value."""
    cum = D.with_cumulative(D.frequencies(_levels(spark, data_dir), "duration", ["level"]), ["level"])
    return D.tail_threshold(cum, TAIL_SHARE, ["level"]).select(
        "level", "n", F.col("threshold").alias("p99"))


def duration_cdf_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration CDFs on fine evenly spaced grids (8,000,000 / 600,000 / 375,000 points)."""
    points = F.lit(None).cast("bigint")
    for level, g in GRID_POINTS.items():
        points = F.when(F.col("level") == F.lit(level), F.lit(g)).otherwise(points)
    levels = _levels(spark, data_dir).withColumn("points", points)
    return D.grid_ecdf(levels, "duration", "points", ["level"])


def instance_duration_block_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted instance durations shrunk to the mean of each run of 100 consecutive values."""
    (bi,) = load(spark, data_dir, "batch_instance")
    cum = D.with_cumulative(D.frequencies(R.instance_duration(bi), "duration"))
    return D.block_means(cum, BLOCK_SIZE)


def duration_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sorted, headerless single-file CSV of durations per level; returns them read back."""
    bt, bi = load(spark, data_dir, "batch_task", "batch_instance")
    parts = {"job": R.job_duration(bt), "task": R.task_duration(bt),
             "instance": R.instance_duration(bi)}
    root = run_folder(spark, "durations_export")
    out = None
    for level, df in parts.items():
        path = f"{root}/{level}"
        export_single_csv(df.select("duration"), path, ["duration"])
        back = read_value_list(spark, path, "duration", T.LongType()).select(
            F.lit(level).alias("level"), "duration")
        out = back if out is None else out.unionByName(back)
    return out


def job_wall_clock_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wall-clock span of each job next to its summed task time."""
    (bt,) = load(spark, data_dir, "batch_task")
    return R.job_wall_clock_span(bt)


def task_plan_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned CPU and memory of each task beside what its finished instances used."""
    bt, bi = load(spark, data_dir, "batch_task", "batch_instance")
    return R.task_plan_vs_actual(bt, bi)


def task_instance_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tasks whose declared instance count differs from the instances reported."""
    bt, bi = load(spark, data_dir, "batch_task", "batch_instance")
    return R.task_instance_count_check(bt, bi)


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and tail durations per level from a mergeable quantile sketch."""
    q = D.approx_quantiles(_levels(spark, data_dir), "duration", list(APPROX_FRACTIONS),
                           APPROX_RANK_ERROR, ["level"])
    names = ["p50", "p90", "p99", "p999"]
    return q.select("level", "n", *[F.col(f"q{i}").alias(n) for i, n in enumerate(names)])


def instance_retry_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job: instances, attempts, retried instances and failed attempts, to spot flaky jobs."""
    (bi,) = load(spark, data_dir, "batch_instance")
    return R.instance_retry_summary(bi)


def task_dependency_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth of every task in its job's dependency graph (parsed from task names such as M3_1).

    A job's greatest depth is the length of its critical chain of dependent tasks.
    """
    (bt,) = load(spark, data_dir, "batch_task")
    return G.task_depths(bt)

"""Reports on online-service containers: behaviour, reservations and service sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import containers as K
from fleetlens.operators import current_state as S
from fleetlens.operators import distributions as D
from fleetlens.operators import utilization as U
from fleetlens.plans.common import load, merge_stored, staged_cohorts
from fleetlens.plans.fleet import MACHINE_COHORTS_SQL
from fleetlens.plans.utilization import MACHINE_HOURLY_SQL
from fleetlens.sources.staging import run_folder, stage_parquet

# Points of the service-size CDF grid and the share that marks its tail.
APP_SIZE_GRID_POINTS = 50
APP_SIZE_TAIL_SHARE = 0.99


def _num(col: str) -> str:
    return (f"TRY_CAST(CASE WHEN regexp_matches(substr({col}, 3), '^[0-9]+$') "
            f"THEN substr({col}, 3) END AS BIGINT)")


CONTAINER_HOURLY_SQL = """
SELECT * FROM (
  SELECT container_id, CAST(floor(time_stamp / 3600) AS BIGINT) AS hour, avg(cpu_util_percent) AS cpu,
         avg(mem_util_percent) AS mem, avg(mpki) AS mpki, avg(cpi) AS cpi
  FROM container_usage GROUP BY 1, 2)
WHERE container_id IS NOT NULL AND cpu IS NOT NULL AND mem IS NOT NULL AND mpki IS NOT NULL AND cpi IS NOT NULL
"""

CONTAINER_FLEET_HOURLY_SQL = f"""
SELECT hour, hour / 24 AS t_days, avg(cpu) AS cpu, avg(mem) AS mem, avg(mpki) AS mpki, avg(cpi) AS cpi
FROM ({CONTAINER_HOURLY_SQL}) GROUP BY hour
"""

COHORT_CONTAINER_HOURLY_SQL = f"""
WITH ch AS (
  SELECT * FROM (
    SELECT machine_id, container_id, CAST(floor(time_stamp / 3600) AS BIGINT) AS hour,
           avg(cpu_util_percent) AS cpu, avg(mem_util_percent) AS mem, avg(mpki) AS mpki, avg(cpi) AS cpi
    FROM container_usage WHERE machine_id IS NOT NULL GROUP BY 1, 2, 3)
  WHERE container_id IS NOT NULL AND cpu IS NOT NULL AND mem IS NOT NULL AND mpki IS NOT NULL
        AND cpi IS NOT NULL)
SELECT c.cohort, ch.hour, ch.hour / 24 AS t_days, avg(ch.cpu) AS cpu, avg(ch.mem) AS mem,
       avg(ch.mpki) AS mpki, avg(ch.cpi) AS cpi
FROM ch JOIN ({MACHINE_COHORTS_SQL}) c ON ch.machine_id = c.machine_id GROUP BY c.cohort, ch.hour
"""

CONTAINER_USAGE_BY_MACHINE_SQL = f"""
SELECT machine_num, avg(cpu_util_percent) AS cpu, avg(mem_util_percent) AS mem, avg(cpi) AS cpi,
       avg(mpki) AS mpki
FROM (SELECT *, {_num('machine_id')} AS machine_num FROM container_usage)
WHERE machine_num IS NOT NULL GROUP BY machine_num
"""

CONTAINER_LIFETIME_AVG_SQL = f"""
SELECT container_num, avg(cpu_util_percent) AS cpu, avg(mem_util_percent) AS mem, avg(cpi) AS cpi,
       avg(mpki) AS mpki
FROM (SELECT *, {_num('container_id')} AS container_num FROM container_usage)
WHERE container_num IS NOT NULL GROUP BY container_num
"""

CONTAINER_RESERVATION_SQL = f"""
SELECT container_num, avg(cpu_request / 100) AS request_cores, avg(cpu_limit / 100) AS limit_cores
FROM (SELECT *, {_num('container_id')} AS container_num FROM container_meta)
WHERE container_num IS NOT NULL GROUP BY container_num
"""

CPU_USED_VS_RESERVED_SQL = f"""
SELECT l.container_num, l.cpu * r.request_cores / 100 AS used_cores, r.request_cores, r.limit_cores
FROM ({CONTAINER_LIFETIME_AVG_SQL}) l JOIN ({CONTAINER_RESERVATION_SQL}) r
  ON l.container_num = r.container_num
"""

CONTAINER_REQUEST_TIERS_SQL = f"""
SELECT DISTINCT {_num('container_id')} AS container_num, cpu_request FROM container_meta
WHERE {_num('container_id')} IS NOT NULL AND cpu_request IS NOT NULL
"""

REQUEST_TIER_PROFILE_SQL = f"""
SELECT t.cpu_request, CAST(count(*) AS BIGINT) AS containers, avg(l.cpu) AS cpu, avg(l.cpi) AS cpi
FROM ({CONTAINER_REQUEST_TIERS_SQL}) t JOIN ({CONTAINER_LIFETIME_AVG_SQL}) l
  ON t.container_num = l.container_num GROUP BY t.cpu_request
"""

CONTAINERS_PER_APP_SQL = """
SELECT app_du, CAST(count(app_du) AS BIGINT) AS containers
FROM (SELECT DISTINCT container_id, app_du FROM container_meta) GROUP BY app_du
"""

APP_SIZE_CDF_SQL = f"""
WITH v AS (SELECT containers AS x FROM ({CONTAINERS_PER_APP_SQL}) WHERE app_du IS NOT NULL),
s AS (SELECT min(x) AS lo, max(x) AS hi, count(*) AS n FROM v),
f AS (SELECT x, count(*) OVER (ORDER BY x RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum FROM v),
p AS (SELECT min(f.x) AS p99 FROM f, s WHERE f.cum * 100 >= 99 * s.n),
g AS (SELECT CAST(i AS BIGINT) AS i FROM range(0, {APP_SIZE_GRID_POINTS}) t(i))
SELECT g.i, s.lo + g.i * (s.hi - s.lo) / {APP_SIZE_GRID_POINTS - 1} AS x,
       (SELECT count(*) FROM v WHERE (v.x - s.lo) * {APP_SIZE_GRID_POINTS - 1} <= g.i * (s.hi - s.lo)) / s.n AS cdf,
       CAST(p.p99 AS BIGINT) AS p99
FROM g, s, p WHERE s.n > 0
"""

APP_HOURLY_USAGE_SQL = """
WITH m AS (SELECT DISTINCT container_id, app_du FROM container_meta
           WHERE container_id IS NOT NULL AND app_du IS NOT NULL)
SELECT m.app_du, CAST(floor(u.time_stamp / 3600) AS BIGINT) AS hour,
       CAST(count(DISTINCT u.container_id) AS BIGINT) AS containers, CAST(count(*) AS BIGINT) AS samples,
       avg(u.cpu_util_percent) AS cpu, avg(u.mem_util_percent) AS mem
FROM container_usage u JOIN m ON u.container_id = m.container_id GROUP BY 1, 2
"""

MACHINE_VS_CONTAINER_CPU_HOURLY_SQL = f"""
SELECT h.machine_id, h.hour, h.cpu AS machine_cpu, c.container_cpu, c.containers, c.samples
FROM ({MACHINE_HOURLY_SQL}) h JOIN (
  SELECT machine_id, CAST(floor(time_stamp / 3600) AS BIGINT) AS hour, avg(cpu_util_percent) AS container_cpu,
         CAST(count(DISTINCT container_id) AS BIGINT) AS containers, CAST(count(*) AS BIGINT) AS samples
  FROM container_usage WHERE machine_id IS NOT NULL GROUP BY 1, 2) c
ON h.machine_id = c.machine_id AND h.hour = c.hour
"""

CONTAINER_CURRENT_STATE_SQL = """
SELECT container_id, machine_id, app_du, time_stamp, status, cpu_request, cpu_limit, mem_size FROM (
  SELECT *, row_number() OVER (PARTITION BY container_id ORDER BY time_stamp DESC, status DESC NULLS LAST,
         cpu_request DESC NULLS LAST, cpu_limit DESC NULLS LAST, machine_id DESC NULLS LAST,
         app_du DESC NULLS LAST, mem_size DESC NULLS LAST) AS rn
  FROM container_meta WHERE container_id IS NOT NULL AND time_stamp IS NOT NULL) WHERE rn = 1
"""


def _hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    (cu,) = load(spark, data_dir, "container_usage")
    return K.container_hourly(cu)


def container_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean CPU, memory, MPKI and CPI per complete container-hour, staged as Parquet."""
    return stage_parquet(_hourly(spark, data_dir), run_folder(spark, "container_hourly"))


def container_fleet_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly fleet series of container behaviour, each container counting once per hour."""
    return K.container_fleet_hourly(_hourly(spark, data_dir))


def cohort_container_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly container behaviour by the cohort of the hosting machine."""
    (cu,) = load(spark, data_dir, "container_usage")
    return K.cohort_container_hourly(K.container_hourly(cu, by_machine=True),
                                     staged_cohorts(spark, data_dir))


def container_usage_by_machine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-trace mean of container samples per host machine."""
    (cu,) = load(spark, data_dir, "container_usage")
    return K.container_usage_by_machine(cu)


def container_lifetime_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-trace mean CPU, memory, CPI and MPKI per container."""
    (cu,) = load(spark, data_dir, "container_usage")
    return K.container_lifetime_avg(cu)


def container_reservation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean requested and limit cores per container."""
    (cm,) = load(spark, data_dir, "container_meta")
    return K.container_reservation(cm)


def cpu_used_vs_reserved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cores each container uses next to the cores it requested and its limit."""
    cu, cm = load(spark, data_dir, "container_usage", "container_meta")
    return K.cpu_used_vs_reserved(K.container_lifetime_avg(cu), K.container_reservation(cm))


def container_request_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every CPU request size each container had."""
    (cm,) = load(spark, data_dir, "container_meta")
    return K.container_request_tiers(cm)


def request_tier_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean CPU utilization and CPI of containers per CPU request size."""
    cu, cm = load(spark, data_dir, "container_usage", "container_meta")
    return K.request_tier_profile(K.container_request_tiers(cm), K.container_lifetime_avg(cu))


def containers_per_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of containers of each online service."""
    (cm,) = load(spark, data_dir, "container_meta")
    return K.containers_per_app(cm)


def app_size_cdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of containers per service on a 50-point grid, with its 99th-percentile size."""
    (cm,) = load(spark, data_dir, "container_meta")
    return size_distribution(cm)


def size_distribution(container_meta: DataFrame) -> DataFrame:
    """(i, x, cdf, p99): see ``app_size_cdf``."""
    sizes = stage_parquet(K.containers_per_app(container_meta).where(F.col("app_du").isNotNull()),
                          run_folder(container_meta.sparkSession, "service_sizes"))
    grid = D.grid_ecdf(sizes, "containers", APP_SIZE_GRID_POINTS)
    tail = D.tail_threshold(D.with_cumulative(D.frequencies(sizes, "containers")),
                            APP_SIZE_TAIL_SHARE)
    return D.attach_summary(grid, tail.select(F.col("threshold").alias("p99"))).select(
        "i", "x", "cdf", "p99")


def app_hourly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly CPU and memory of each service, with its reporting containers and samples."""
    cu, cm = load(spark, data_dir, "container_usage", "container_meta")
    return K.app_hourly_usage(cu, K.app_memberships(cm))


def machine_vs_container_cpu_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each machine's hourly CPU beside the hourly CPU of the containers it hosts."""
    mu, cu = load(spark, data_dir, "machine_usage", "container_usage")
    return K.machine_vs_container_cpu_hourly(U.machine_hourly(mu), cu)


def container_current_state(spark: SparkSession, data_dir: str, destination: str | None = None) -> DataFrame:
    """Current placement, service, status and reservation of each container, merged into the table at ``destination``."""
    (cm,) = load(spark, data_dir, "container_meta")
    return merge_stored(destination or run_folder(spark, "container_state"), cm, ["container_id"], S.CONTAINER_STATE_ORDER,
                        ["container_id", "machine_id", "app_du", "time_stamp", "status", "cpu_request", "cpu_limit", "mem_size"])


def approx_containers_per_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct containers per service from a mergeable sketch, for huge histories."""
    (cm,) = load(spark, data_dir, "container_meta")
    est = D.approx_distinct(cm.where(F.col("app_du").isNotNull()), "container_id", ["app_du"])
    return est.select("app_du", F.col("distinct").cast("bigint").alias("containers"))

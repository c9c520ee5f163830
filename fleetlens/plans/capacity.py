"""Reports for capacity planning: reservations against cores, forecasts, quiet periods, batch work beside services."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import capacity as C
from fleetlens.operators import forecast
from fleetlens.operators import summaries
from fleetlens.operators.containers import app_memberships
from fleetlens.operators.utilization import machine_hourly
from fleetlens.plans.common import load
from fleetlens.plans.utilization import MACHINE_CURRENT_STATUS_SQL
from fleetlens.sources.staging import run_folder, stage_parquet

# A machine is quiet below this CPU percentage.
QUIET_LEVEL = 20
# First hour of the trace's last day, which is forecast from the seven days before it.
FORECAST_HOUR = 168

MACHINE_OVERCOMMIT_SQL = f"""
WITH records AS (
  SELECT container_id, time_stamp, status, machine_id, cpu_request FROM (
    SELECT *, row_number() OVER (PARTITION BY container_id, time_stamp ORDER BY status DESC NULLS LAST,
           cpu_request DESC NULLS LAST, cpu_limit DESC NULLS LAST, machine_id DESC NULLS LAST, app_du DESC NULLS LAST,
           mem_size DESC NULLS LAST) AS rn
    FROM container_meta WHERE container_id IS NOT NULL) WHERE rn = 1),
held AS (SELECT *, lead(time_stamp) OVER (PARTITION BY container_id ORDER BY time_stamp) AS until FROM records),
reserving AS (SELECT * FROM held WHERE status <> 'stopped' AND machine_id IS NOT NULL AND cpu_request > 0),
moments AS (SELECT DISTINCT machine_id, time_stamp AS moment FROM reserving),
reserved AS (
  SELECT m.machine_id, m.moment, sum(r.cpu_request) AS total FROM moments m
  JOIN reserving r ON r.machine_id = m.machine_id AND r.time_stamp <= m.moment AND (r.until IS NULL OR r.until > m.moment)
  GROUP BY 1, 2),
peaks AS (SELECT machine_id, total, moment FROM (
  SELECT *, row_number() OVER (PARTITION BY machine_id ORDER BY total DESC, moment) AS rn FROM reserved) WHERE rn = 1)
SELECT p.machine_id, p.total / 100.0::DOUBLE AS peak_cores, p.moment AS peak_from, s.cpu_num AS cores,
       p.total / 100.0::DOUBLE / nullif(s.cpu_num, 0) AS overcommit
FROM peaks p LEFT JOIN ({MACHINE_CURRENT_STATUS_SQL}) s ON p.machine_id = s.machine_id
"""

ONLINE_SLOWDOWN_BY_BATCH_LOAD_SQL = """
WITH runs AS (SELECT * FROM (SELECT DISTINCT * FROM batch_instance)
              WHERE machine_id IS NOT NULL AND end_time > start_time),
containers AS (
  SELECT machine_id, container_id, CAST(floor(time_stamp / 3600) AS BIGINT) AS hour, avg(cpu_util_percent) AS cpu,
         avg(mem_util_percent) AS mem, avg(mpki) AS mpki, avg(cpi) AS cpi
  FROM container_usage WHERE machine_id IS NOT NULL AND container_id IS NOT NULL GROUP BY 1, 2, 3
  HAVING cpu IS NOT NULL AND mem IS NOT NULL AND avg(mpki) IS NOT NULL AND avg(cpi) IS NOT NULL),
hours AS (SELECT DISTINCT machine_id, hour FROM containers),
load AS (
  SELECT h.machine_id, h.hour,
         sum(least(r.end_time, 3600 * (h.hour + 1)) - greatest(r.start_time, 3600 * h.hour)) AS seconds
  FROM hours h JOIN runs r ON r.machine_id = h.machine_id AND r.start_time < 3600 * (h.hour + 1) AND r.end_time > 3600 * h.hour
  GROUP BY 1, 2)
SELECT CAST(ceil(coalesce(l.seconds, 0) / 3600) AS BIGINT) AS batch_load, count(*) AS container_hours,
       avg(cpu) AS cpu, avg(mem) AS mem, avg(mpki) AS mpki, avg(cpi) AS cpi
FROM containers c LEFT JOIN load l ON c.machine_id = l.machine_id AND c.hour = l.hour GROUP BY 1
"""

QUIET_PERIODS_SQL = f"""
WITH moments AS (
  SELECT machine_id, time_stamp, max(cpu_util_percent) AS cpu FROM machine_usage
  WHERE cpu_util_percent IS NOT NULL AND machine_id IS NOT NULL GROUP BY 1, 2),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY machine_id ORDER BY time_stamp)
          - row_number() OVER (PARTITION BY machine_id, cpu < {QUIET_LEVEL} ORDER BY time_stamp) AS island FROM moments)
SELECT machine_id, min(time_stamp) AS start_time, max(time_stamp) AS end_time,
       max(time_stamp) - min(time_stamp) AS seconds, count(*) AS moments, max(cpu) AS peak_cpu
FROM numbered WHERE cpu < {QUIET_LEVEL} GROUP BY machine_id, island
"""


def machine_overcommit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The greatest CPU reservation that containers held at once on each machine, against its cores."""
    cm, mm = load(spark, data_dir, "container_meta", "machine_meta")
    return C.machine_overcommit(cm, mm)


def online_slowdown_by_batch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Container CPU, memory, MPKI and CPI by how much batch work ran on the machine in the same hour."""
    cu, bi = load(spark, data_dir, "container_usage", "batch_instance")
    return C.slowdown_by_batch_load(cu, bi)


def quiet_periods(spark: SparkSession, data_dir: str, level: int = QUIET_LEVEL) -> DataFrame:
    """Stretches of time in which each machine stayed below a CPU level, for maintenance or extra work."""
    (mu,) = load(spark, data_dir, "machine_usage")
    return C.quiet_periods(mu, level)


def machine_cpu_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast of each machine's hourly CPU for the last day, beside the actual and the plain mean."""
    (mu,) = load(spark, data_dir, "machine_usage")
    hourly = stage_parquet(machine_hourly(mu), run_folder(spark, "machine_hourly"))
    return forecast.forecast_cpu(hourly, FORECAST_HOUR)


def service_weekly_percentiles(spark: SparkSession, data_dir: str, destination: str | None = None) -> DataFrame:
    """Rolling seven-day CPU percentiles of each service, from one stored summary per service and day.

    The summaries stay at ``destination``, where later days can be added to them.
    """
    cu, cm = load(spark, data_dir, "container_usage", "container_meta")
    path = destination or run_folder(spark, "service_days")
    summaries.store_days(summaries.service_days(cu, app_memberships(cm)), path)
    return summaries.rolling_percentiles(spark.read.parquet(path))

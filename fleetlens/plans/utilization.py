"""Reports on machine utilization over time, per machine, per cohort and for the fleet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import current_state as S
from fleetlens.operators.ordering import preview
from fleetlens.operators import quality as Q
from fleetlens.operators import utilization as U
from fleetlens.plans.common import load, merge_stored, staged_cohorts
from fleetlens.plans.fleet import MACHINE_COHORTS_SQL
from fleetlens.schemas import TRACE_SCHEMAS, struct_type
from fleetlens.sources.staging import (
    read_day,
    run_folder,
    split_by_machine,
    stage_csv,
    stage_parquet,
    write_day_partitioned,
)
from fleetlens.sources.staging import read_split_by_machine

# The machine whose samples the lookup report fetches by default.
LOOKUP_MACHINE = "m_7"
# The day the partitioned-read report scans back.
PARTITION_DAY = 3


def _num(col: str) -> str:
    return (f"TRY_CAST(CASE WHEN regexp_matches(substr({col}, 3), '^[0-9]+$') "
            f"THEN substr({col}, 3) END AS BIGINT)")


MACHINE_SAMPLES_15M_SQL = f"""
SELECT {_num('machine_id')} AS machine_num, time_stamp, cpu_util_percent AS cpu,
       mem_util_percent AS mem, CAST(floor(time_stamp / 900) AS BIGINT) AS bucket,
       CAST(floor(time_stamp / 86400) AS BIGINT) AS day
FROM machine_usage
"""

MACHINE_BUCKET_AVG_SQL = f"""
SELECT machine_num, bucket, avg(cpu) AS cpu, avg(mem) AS mem
FROM ({MACHINE_SAMPLES_15M_SQL}) WHERE machine_num IS NOT NULL GROUP BY machine_num, bucket
"""

CLUSTER_BUCKET_AVG_SQL = f"""
SELECT bucket, avg(cpu) AS cpu, avg(mem) AS mem FROM ({MACHINE_BUCKET_AVG_SQL}) GROUP BY bucket
"""

DAILY_PROFILE_SQL = """
SELECT 'day-' || CAST(day AS VARCHAR) AS day_label, CAST(bucket % 96 AS DOUBLE) / 4 AS hour_of_day,
       avg(cpu_util_percent) AS cpu, avg(mem_util_percent) AS mem
FROM (SELECT *, CAST(floor(time_stamp / 86400) AS BIGINT) AS day,
             CAST(floor(time_stamp / 900) AS BIGINT) AS bucket FROM machine_usage)
GROUP BY day, bucket
"""

MACHINE_HOURLY_SQL = """
SELECT machine_id, CAST(floor(time_stamp / 3600) AS BIGINT) AS hour, avg(cpu_util_percent) AS cpu,
       avg(mem_util_percent) AS mem, avg(mkpi) AS mpki
FROM machine_usage GROUP BY 1, 2
"""

CLUSTER_HOURLY_SQL = f"""
SELECT hour, hour / 24 AS t_days, avg(cpu) AS cpu, avg(mem) AS mem, avg(mpki) AS mpki
FROM ({MACHINE_HOURLY_SQL}) GROUP BY hour
"""

COHORT_HOURLY_SQL = f"""
SELECT c.cohort, h.hour, h.hour / 24 AS t_days, avg(h.cpu) AS cpu, avg(h.mem) AS mem, avg(h.mpki) AS mpki
FROM ({MACHINE_HOURLY_SQL}) h JOIN ({MACHINE_COHORTS_SQL}) c ON h.machine_id = c.machine_id
GROUP BY c.cohort, h.hour
"""

MACHINE_MPKI_SERIES_SQL = f"""
SELECT series, hour, t_days, coalesce(mpki, 0) AS mpki, coalesce(mpki, 0) / 1000 AS misses_per_instruction
FROM (SELECT 'all' AS series, hour, t_days, mpki FROM ({CLUSTER_HOURLY_SQL})
      UNION ALL SELECT cohort, hour, t_days, mpki FROM ({COHORT_HOURLY_SQL}))
"""

COHORT_DAILY_PROFILE_SQL = f"""
SELECT c.cohort, 'day-' || CAST(CAST(floor(u.time_stamp / 86400) AS BIGINT) AS VARCHAR) AS day_label,
       CAST(CAST(floor(u.time_stamp / 900) AS BIGINT) % 96 AS DOUBLE) / 4 AS hour_of_day,
       avg(u.cpu_util_percent) AS cpu, avg(u.mem_util_percent) AS mem
FROM machine_usage u JOIN ({MACHINE_COHORTS_SQL}) c ON u.machine_id = c.machine_id
GROUP BY 1, 2, 3
"""

DAY_PARTITION_READ_SQL = f"SELECT * FROM ({MACHINE_SAMPLES_15M_SQL}) WHERE day = {PARTITION_DAY}"

MACHINE_SAMPLES_LOOKUP_SQL = f"SELECT * FROM machine_usage WHERE machine_id = '{LOOKUP_MACHINE}'"

USAGE_DEDUP_SQL = "SELECT DISTINCT * FROM machine_usage"

SPLIT_USAGE_BY_MACHINE_SQL = """
SELECT * FROM machine_usage u WHERE u.machine_id IN (SELECT machine_id FROM machine_meta)
"""

_PREVIEW_ORDER = ", ".join(f"{n} ASC NULLS FIRST" for n, _ in TRACE_SCHEMAS["batch_instance"])
TABLE_PREVIEW_SQL = f"SELECT * FROM batch_instance ORDER BY {_PREVIEW_ORDER} LIMIT 20"


FAILURE_DOMAIN_HOURLY_SQL = f"""
WITH d AS (
  SELECT machine_id, failure_domain_1 FROM (
    SELECT *, row_number() OVER (PARTITION BY machine_id ORDER BY time_stamp DESC,
           status DESC NULLS LAST, cpu_num DESC NULLS LAST, mem_size DESC NULLS LAST,
           failure_domain_1 DESC NULLS LAST) AS rn
    FROM machine_meta WHERE time_stamp IS NOT NULL) WHERE rn = 1 AND failure_domain_1 IS NOT NULL)
SELECT d.failure_domain_1, h.hour, h.hour / 24 AS t_days, CAST(count(*) AS BIGINT) AS machines,
       avg(h.cpu) AS cpu, avg(h.mem) AS mem
FROM ({MACHINE_HOURLY_SQL}) h JOIN d ON h.machine_id = d.machine_id GROUP BY 1, 2
"""


def _quality_sql(table: str, percent: tuple[str, ...]) -> str:
    parts = []
    for name, _ in TRACE_SCHEMAS[table]:
        oor = (f"count(*) FILTER (WHERE {name} < 0 OR {name} > 100)" if name in percent else "0")
        parts.append(
            f"SELECT '{table}' AS table_name, '{name}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
            f"CAST(count(*) - count({name}) AS BIGINT) AS nulls, CAST({oor} AS BIGINT) AS out_of_range, "
            f"CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS BIGINT) "
            f"AS repeated_rows FROM {table}")
    return "\nUNION ALL ".join(parts)


USAGE_QUALITY_REPORT_SQL = (
    _quality_sql("machine_usage", Q.PERCENT_COLUMNS["machine_usage"]) + "\nUNION ALL "
    + _quality_sql("container_usage", Q.PERCENT_COLUMNS["container_usage"]))

MACHINE_CURRENT_STATUS_SQL = """
SELECT machine_id, time_stamp, cpu_num, mem_size, status FROM (
  SELECT *, row_number() OVER (PARTITION BY machine_id ORDER BY time_stamp DESC,
         status DESC NULLS LAST, cpu_num DESC NULLS LAST, mem_size DESC NULLS LAST) AS rn
  FROM machine_meta WHERE time_stamp IS NOT NULL AND machine_id IS NOT NULL) WHERE rn = 1
"""


def machine_samples_15m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every machine sample tagged with its numeric machine id, quarter-hour and day."""
    (mu,) = load(spark, data_dir, "machine_usage")
    return U.machine_samples_15m(mu)


def machine_bucket_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean CPU and memory per machine per quarter-hour, staged as CSV and read back by name."""
    (mu,) = load(spark, data_dir, "machine_usage")
    means = U.machine_bucket_avg(U.machine_samples_15m(mu))
    files = max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return stage_csv(means.repartition(files, "machine_num"), run_folder(spark, "machine_bucket_avg"))


def _cluster_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    (mu,) = load(spark, data_dir, "machine_usage")
    return U.cluster_bucket_avg(U.machine_bucket_avg(U.machine_samples_15m(mu)))


def cluster_bucket_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet CPU and memory per quarter-hour, each machine counting once."""
    return _cluster_bucket(spark, data_dir)


def daily_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's 96-point fleet curve of raw-sample means, staged as CSV and read back."""
    (mu,) = load(spark, data_dir, "machine_usage")
    return stage_csv(U.daily_profile(mu), run_folder(spark, "daily_profile"))


def _machine_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    (mu,) = load(spark, data_dir, "machine_usage")
    return U.machine_hourly(mu)


def machine_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean CPU, memory and MPKI per machine-hour, staged as Parquet."""
    return stage_parquet(_machine_hourly(spark, data_dir), run_folder(spark, "machine_hourly"))


def cluster_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly fleet series as means of machine-hour means."""
    return U.cluster_hourly(_machine_hourly(spark, data_dir))


def cohort_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """How hourly utilization differs between co-located, batch-only and online-only machines."""
    return U.cohort_hourly(_machine_hourly(spark, data_dir), staged_cohorts(spark, data_dir))


def machine_mpki_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly cache-miss series for the fleet and each cohort, nulls as 0, also per instruction."""
    hourly = stage_parquet(_machine_hourly(spark, data_dir), run_folder(spark, "machine_hourly"))
    return U.mpki_series(U.cluster_hourly(hourly),
                         U.cohort_hourly(hourly, staged_cohorts(spark, data_dir)))


def cohort_daily_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cohort's daily 96-point curves of raw-sample CPU and memory means."""
    (mu,) = load(spark, data_dir, "machine_usage")
    return U.cohort_daily_profile(mu, staged_cohorts(spark, data_dir))


def day_partition_read(spark: SparkSession, data_dir: str, day: int = PARTITION_DAY) -> DataFrame:
    """Store tagged samples partitioned by day, then scan back a single day's partition."""
    (mu,) = load(spark, data_dir, "machine_usage")
    path = run_folder(spark, "samples_by_day")
    write_day_partitioned(U.machine_samples_15m(mu), path)
    return read_day(spark, path, day)


def machine_samples_lookup(spark: SparkSession, data_dir: str,
                           machine_id: str = LOOKUP_MACHINE) -> DataFrame:
    """One machine's raw usage samples for inspection."""
    (mu,) = load(spark, data_dir, "machine_usage")
    return U.machine_samples(mu, machine_id)


def usage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Machine usage without exact repeated rows, stored as Parquet."""
    (mu,) = load(spark, data_dir, "machine_usage")
    return stage_parquet(Q.drop_exact_repeats(mu), run_folder(spark, "machine_usage_dedup"))


def split_usage_by_machine(spark: SparkSession, data_dir: str, destination: str | None = None) -> DataFrame:
    """Write each known machine's samples to its own CSV folder; return them read back.

    A rerun with the same ``destination`` replaces what is there.
    """
    mu, mm = load(spark, data_dir, "machine_usage", "machine_meta")
    known = mm.where(F.col("machine_id").isNotNull()).select("machine_id").distinct()
    rows = mu.join(known, "machine_id", "left_semi")
    path = destination or run_folder(spark, "usage_by_machine")
    split_by_machine(rows, path)
    return read_split_by_machine(spark, path, struct_type("machine_usage"))


def table_preview(spark: SparkSession, data_dir: str, table: str = "batch_instance",
                  rows: int = 20) -> DataFrame:
    """A repeatable first page of a trace table: sorted by every column, nulls first."""
    (df,) = load(spark, data_dir, table)
    return preview(df, rows)


def usage_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, out-of-range percentages and repeated rows per column of both usage tables."""
    mu, cu = load(spark, data_dir, "machine_usage", "container_usage")
    return Q.usage_quality_report(mu, cu)


def machine_current_status(spark: SparkSession, data_dir: str, destination: str | None = None) -> DataFrame:
    """Current status and capacity of each machine, merged into the table stored at ``destination``."""
    (mm,) = load(spark, data_dir, "machine_meta")
    return merge_stored(destination or run_folder(spark, "machine_status"), mm, ["machine_id"], S.MACHINE_STATUS_ORDER,
                        ["machine_id", "time_stamp", "cpu_num", "mem_size", "status"])


def utilization_matrix(spark: SparkSession, data_dir: str, metric: str = "cpu") -> DataFrame:
    """Machine x quarter-hour matrix of one metric (``cpu`` or ``mem``), for heat maps.

    The means are computed once and staged.  The bucket list (one value per quarter-hour
    of the trace, 96 a day) is read from them and passed to the pivot, which names a column for each.
    """
    (mu,) = load(spark, data_dir, "machine_usage")
    means = stage_parquet(U.machine_bucket_avg(U.machine_samples_15m(mu)), run_folder(spark, "bucket_means"))
    buckets = [r[0] for r in means.select("bucket").distinct().orderBy("bucket").collect()]
    return U.utilization_matrix(means, metric, buckets)


def failure_domain_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly CPU and memory per failure domain, to see whether load concentrates in racks.

    Each machine takes the failure domain of its latest status record; the
    domain series averages its machines' hourly means, each machine counting once.
    """
    mu, mm = load(spark, data_dir, "machine_usage", "machine_meta")
    domains = stage_parquet(S.machine_failure_domains(mm), run_folder(spark, "failure_domains"))
    return U.failure_domain_hourly(U.machine_hourly(mu), domains)

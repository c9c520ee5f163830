"""Reports on machine sets and cohorts: who runs batch work, online services or both."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fleetlens.operators import cohorts as C
from fleetlens.operators import durations as R
from fleetlens.plans.common import load, staged_cohorts
from fleetlens.sources.exports import publish_lists, published_catalog
from fleetlens.sources.staging import export_single_csv, read_value_list, run_folder

_ONLINE = "SELECT DISTINCT machine_id FROM container_meta WHERE machine_id IS NOT NULL"
_BATCH = "SELECT DISTINCT machine_id FROM batch_instance WHERE machine_id IS NOT NULL"
_REPORTING = ("SELECT DISTINCT machine_id FROM container_usage "
              "WHERE container_id IS NOT NULL AND machine_id IS NOT NULL")

MACHINE_SETS_SQL = f"""
SELECT 'all' AS set_name, machine_id FROM (SELECT DISTINCT machine_id FROM machine_meta WHERE machine_id IS NOT NULL)
UNION ALL SELECT 'batch', machine_id FROM ({_BATCH})
UNION ALL SELECT 'online', machine_id FROM ({_ONLINE})
"""

MACHINE_COHORTS_SQL = f"""
SELECT coalesce(o.machine_id, b.machine_id) AS machine_id,
       CASE WHEN o.machine_id IS NOT NULL AND b.machine_id IS NOT NULL THEN 'colocated'
            WHEN o.machine_id IS NOT NULL THEN 'online_only' ELSE 'batch_only' END AS cohort
FROM ({_ONLINE}) o FULL OUTER JOIN ({_BATCH}) b ON o.machine_id = b.machine_id
"""

COHORT_SIZES_SQL = f"""
WITH c AS ({MACHINE_COHORTS_SQL}),
names AS (SELECT * FROM (VALUES ('colocated'), ('online_only'), ('batch_only')) t(cohort))
SELECT n.cohort, CAST(count(c.machine_id) AS BIGINT) AS machines
FROM names n LEFT JOIN c ON c.cohort = n.cohort GROUP BY n.cohort
UNION ALL
SELECT 'all', CAST(count(DISTINCT machine_id) AS BIGINT) FROM machine_meta
"""

COLOCATED_MACHINES_SQL = f"SELECT machine_id FROM ({MACHINE_COHORTS_SQL}) WHERE cohort = 'colocated'"
ONLINE_ONLY_MACHINES_SQL = f"SELECT machine_id FROM ({MACHINE_COHORTS_SQL}) WHERE cohort = 'online_only'"
BATCH_ONLY_MACHINES_SQL = f"SELECT machine_id FROM ({MACHINE_COHORTS_SQL}) WHERE cohort = 'batch_only'"
REPORTING_MACHINES_SQL = _REPORTING
ACTIVE_MACHINES_SQL = f"({_REPORTING}) UNION ({_ONLINE}) UNION ({_BATCH})"
ORPHAN_MACHINES_SQL = f"SELECT machine_id FROM ({_REPORTING}) EXCEPT SELECT machine_id FROM ({_ONLINE})"
ORPHAN_TRIAGE_SQL = f"""
SELECT o.machine_id, b.machine_id IS NOT NULL AS ran_batch
FROM ({ORPHAN_MACHINES_SQL}) o LEFT JOIN ({_BATCH}) b ON o.machine_id = b.machine_id
"""


def machine_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct machines of the fleet ('all'), of batch work and of online services.

    Each set is stored as its own Parquet folder (``set_name=<name>``) and the
    report is the stored sets read back.
    """
    mm, bi, cm = load(spark, data_dir, "machine_meta", "batch_instance", "container_meta")
    path = run_folder(spark, "machine_sets")
    C.machine_sets(mm, bi, cm).write.partitionBy("set_name").parquet(path)
    return spark.read.parquet(path).select("set_name", "machine_id")


def machine_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every machine that ran work, labelled co-located, online-only or batch-only.

    One id list per cohort is stored (``cohort=<name>`` folders) and read back.
    """
    cm, bi = load(spark, data_dir, "container_meta", "batch_instance")
    path = run_folder(spark, "machine_cohorts")
    C.machine_cohorts(cm, bi).write.partitionBy("cohort").parquet(path)
    return spark.read.parquet(path).select("machine_id", "cohort")


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Machines per cohort, and 'all': the distinct machines of the fleet table."""
    (mm,) = load(spark, data_dir, "machine_meta")
    return C.cohort_sizes(staged_cohorts(spark, data_dir), mm)


def _cohort_list(spark: SparkSession, data_dir: str, cohort: str) -> DataFrame:
    cm, bi = load(spark, data_dir, "container_meta", "batch_instance")
    ids = C.cohort_members(C.machine_cohorts(cm, bi), cohort)
    path = run_folder(spark, f"{cohort}_machines")
    export_single_csv(ids, path, ["machine_id"])
    return read_value_list(spark, path, "machine_id", T.StringType())


def colocated_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Machines that hosted both online containers and batch instances; written as one CSV file."""
    return _cohort_list(spark, data_dir, C.COLOCATED)


def online_only_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Machines with online containers and no batch instance; written as one CSV file."""
    return _cohort_list(spark, data_dir, C.ONLINE_ONLY)


def batch_only_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Machines with batch instances and no container; written as one CSV file."""
    return _cohort_list(spark, data_dir, C.BATCH_ONLY)


def reporting_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alternative online set: hosts that report usage of an identified container."""
    (cu,) = load(spark, data_dir, "container_usage")
    return C.reporting_machines(cu)


def active_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Machines seen in container metadata, container usage or batch instances."""
    cm, cu, bi = load(spark, data_dir, "container_meta", "container_usage", "batch_instance")
    return C.active_machines(cm, cu, bi)


def orphan_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit: hosts reporting container usage that container metadata never mentions."""
    cu, cm = load(spark, data_dir, "container_usage", "container_meta")
    return C.orphan_machines(cu, cm)


def orphan_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan hosts split by whether they ran batch work (candidates for batch-only)."""
    cu, cm, bi = load(spark, data_dir, "container_usage", "container_meta", "batch_instance")
    return C.orphan_triage(C.orphan_machines(cu, cm), bi)


def publish_exports(spark: SparkSession, data_dir: str, destination: str | None = None) -> DataFrame:
    """Publish the machine lists and duration lists at fixed places under ``destination``, with a catalog.

    Each list is one headerless CSV file with one value a line, for tools that open a path.
    A rerun replaces all of them.  The catalog is computed from the files as read back.
    """
    destination = destination or run_folder(spark, "published")
    mm, bt, bi = load(spark, data_dir, "machine_meta", "batch_task", "batch_instance")
    cohorts = staged_cohorts(spark, data_dir)
    lists = {
        "machines_group/colocated.csv": C.cohort_members(cohorts, C.COLOCATED),
        "machines_group/online_only.csv": C.cohort_members(cohorts, C.ONLINE_ONLY),
        "machines_group/batch_only.csv": C.cohort_members(cohorts, C.BATCH_ONLY),
        "machines_group/all_machines.csv": mm.where("machine_id is not null").select("machine_id").distinct(),
        "batch_task_staging/job_duration_csv": R.job_duration(bt).select("duration"),
        "batch_task_staging/task_duration_csv": R.task_duration(bt).select("duration"),
        "batch_instance_staging/ins_reduce_csv": R.instance_duration(bi).select("duration"),
    }
    publish_lists(lists, destination)
    return published_catalog(spark, lists, destination)

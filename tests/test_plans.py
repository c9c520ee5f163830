"""Plan shape: filters reach the scan, columns are pruned, and no Python runs in a plan."""

from __future__ import annotations

from fleetlens.operators import durations as R
from fleetlens.operators import utilization as U
from fleetlens.plans.common import load
from fleetlens.plans import containers, durations, fleet, spread, utilization
from tests.conftest import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_filter_is_pushed_down(spark):
    df = utilization.machine_samples_lookup(spark, data_dir("sf0.001"))
    assert "PushedFilters: [IsNotNull(machine_id), EqualTo(machine_id,m_7)]" in plan_text(df)


def test_hourly_scan_reads_only_needed_columns(spark):
    df = utilization.cluster_hourly(spark, data_dir("sf0.001"))
    text = plan_text(df)
    assert "ReadSchema: struct<machine_id:string,time_stamp:double,cpu_util_percent:bigint," in text
    for unused in ("mem_gps", "net_in", "net_out", "disk_io_percent"):
        assert unused not in text


def test_finished_status_is_pushed_down(spark):
    (bt,) = load(spark, data_dir("sf0.001"), "batch_task")
    assert "EqualTo(status,Terminated)" in plan_text(R.task_duration(bt))


def test_no_python_in_plans(spark):
    folder = data_dir("sf0.001")
    for df in (fleet.active_machines(spark, folder), utilization.cohort_hourly(spark, folder),
               containers.app_hourly_usage(spark, folder), durations.duration_cdf(spark, folder),
               spread.utilization_density(spark, folder)):
        text = plan_text(df)
        assert "PythonEval" not in text and "ArrowEval" not in text and "PythonUDF" not in text


def test_cohort_join_is_broadcast(spark):
    df = utilization.cohort_hourly(spark, data_dir("sf0.001"))
    assert "BroadcastHashJoin" in plan_text(df)
    assert "CartesianProduct" not in plan_text(df) and "NestedLoopJoin" not in plan_text(df)


def test_repartitioning_changes_nothing(spark):
    (mu,) = load(spark, data_dir("sf0.001"), "machine_usage")
    a = sorted(U.machine_hourly(mu).collect())
    b = sorted(U.machine_hourly(mu.repartition(7)).collect())
    assert a == b

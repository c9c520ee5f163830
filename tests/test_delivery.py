"""Loading delivered files, publishing lists at fixed places, and adding late samples by day.  All lines are made up."""

from __future__ import annotations

import os

from fleetlens.plans import fleet, ingest, utilization
from fleetlens.plans.charts import charts_from_delivery
from fleetlens.sources import day_table
from fleetlens.sources.delivery import load_trace, loaded_table
from tests.conftest import data_dir
from tests.test_golden import MU, rows


def _deliver(folder, files):
    for name, lines in files.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("".join(f"{line}\n" for line in lines))


def test_every_line_is_accounted_for(spark, tmp_path):
    _deliver(tmp_path, {
        "usage/part_1.csv": ["m_1,0,10,20,,3,,,", "m_1,0,10,20,,3,,,", "", "m_1,x,10,20,,3,,,", "m_1,0"],
        "usage/part 2.csv": ["m_2,5.5,,20,1,3,1,1,1"],
        "tasks/part_1.csv": ["task_name,instance_num,job_name,task_type,status,start_time,end_time,plan_cpu,plan_mem"]})
    sources = {"machine_usage": str(tmp_path / "usage"), "batch_task": str(tmp_path / "tasks")}
    out = str(tmp_path / "out")
    want = [("batch_task", "part_1.csv", 1, 0, 1, 0), ("machine_usage", "part 2.csv", 1, 1, 0, 1), ("machine_usage", "part_1.csv", 5, 2, 3, 0)]
    assert rows(load_trace(spark, sources, out)) == want
    assert rows(load_trace(spark, sources, out)) == want  # replaced, not appended
    assert rows(loaded_table(spark, out, "machine_usage")) == [
        ("m_1", 0.0, 10, 20, 3, "part_1.csv"), ("m_1", 0.0, 10, 20, 3, "part_1.csv"), ("m_2", 5.5, None, 20, 3, "part 2.csv")]
    assert rows(spark.read.parquet(f"{out}/quarantine"), "file", "verdict") == [
        ("part_1.csv", "bad_value"), ("part_1.csv", "blank"), ("part_1.csv", "header"), ("part_1.csv", "short")]
    # A file that is delivered no more leaves with the next load.
    os.rename(tmp_path / "usage/part 2.csv", tmp_path / "part 2.csv")
    assert len(rows(load_trace(spark, sources, out))) == 2 and loaded_table(spark, out, "machine_usage").count() == 2


def test_exports_are_single_files_and_replaced(spark, tmp_path):
    first = rows(fleet.publish_exports(spark, data_dir("sf0.001"), str(tmp_path)))
    found = {p.relative_to(tmp_path).as_posix(): p.read_text() for p in tmp_path.rglob("*") if p.is_file() and not p.name.startswith(".")}
    assert sorted(found) == [r[0] for r in first] and len(found) == 7
    tasks = [int(v) for v in found["batch_task_staging/task_duration_csv"].split()]
    assert tasks == sorted(tasks) and len(tasks) == {r[0]: r[1] for r in first}["batch_task_staging/task_duration_csv"]
    (tmp_path / "machines_group/colocated.csv").write_text("stale\n")
    assert rows(fleet.publish_exports(spark, data_dir("sf0.001"), str(tmp_path))) == first


def test_reports_replace_or_merge_at_their_destination(spark, tmp_path):
    folder = data_dir("sf0.001")
    for i, report in enumerate((ingest.convert_batch_task, utilization.split_usage_by_machine, utilization.machine_current_status)):
        path = str(tmp_path / str(i))
        assert rows(report(spark, folder, path)) == rows(report(spark, folder, path))


def test_charts_of_a_small_delivery(spark, tmp_path):
    _deliver(tmp_path, {
        "u/a.csv": ["m_1,0,10,20,,3,,,", "m_1,3600,30,40,,3,,,", ",0,90,90,,3,,,"], "m/a.csv": ["c_1,m_1,0,app_1,started,400,800,1"],
        "c/a.csv": ["c_1,m_1,0,50,10,1.5,,2,,,"], "t/a.csv": ["M1,1,j_1,1,Terminated,0,5,1,1"],
        "i/a.csv": ["i_1,M1,j_1,1,Terminated,0,5,m_1,1,1,1,1,1,1"], "s/a.csv": ["m_1,0,1,a,8,1,USING"]})
    sources = {t: str(tmp_path / d) for t, d in {"machine_usage": "u", "container_meta": "m", "container_usage": "c", "batch_task": "t",
                                                 "batch_instance": "i", "machine_meta": "s"}.items()}
    points = rows(charts_from_delivery(spark, sources, str(tmp_path / "out")))
    assert [p for p in points if p[:3] == ("cluster_hourly", "all", "cpu")] == [
        ("cluster_hourly", "all", "cpu", 1, 0.0, 10.0), ("cluster_hourly", "all", "cpu", 2, 1 / 24, 30.0)]
    assert ("cpu_used_vs_reserved", "all", "used_cores", 1, 1.0, 2.0) in points
    assert sorted(p[3] for p in points if p[0] == "app_size_cdf") == list(range(1, 51))
    assert rows(charts_from_delivery(spark, sources, str(tmp_path / "out"))) == points


def test_late_samples_rewrite_only_their_days(spark, tmp_path):
    usage = lambda times: spark.createDataFrame([("m_1", t, c, None, None, None, None, None, None) for t, c in times], MU)
    path = str(tmp_path / "days")
    day_table.close_days(usage([(0.0, 10), (86400.0, 20), (2 * 86400.0, 30)]), path)
    files = lambda day: sorted(p.name for p in (tmp_path / "days" / f"day={day}").glob("part-*"))
    untouched = files(0), files(2)
    late = usage([(86401.0, 40), (86401.0, 40), (5 * 86400.0, None)])
    want = [(0, 1, 0, 10.0, 10.0), (1, 3, 2, 20.0, 100 / 3), (2, 1, 0, 30.0, 30.0), (5, 1, 1, None, None)]
    for _ in range(2):
        day_table.add_late(late, path, "monday")
        assert rows(day_table.day_summary(spark.read.parquet(path))) == want
    assert (files(0), files(2)) == untouched
    day_table.add_late(usage([(2.0, 50)]), path, "tuesday")
    assert rows(day_table.day_summary(spark.read.parquet(path)))[0] == (0, 2, 1, 10.0, 30.0)

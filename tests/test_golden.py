"""Hand-sized cases that pin weighting, null handling and boundaries of each operator."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetlens.functions import columns as C
from fleetlens.operators import cohorts as K
from fleetlens.operators import containers as CT
from fleetlens.operators import distributions as D
from fleetlens.operators import durations as R
from fleetlens.operators import utilization as U

MU = ("machine_id string, time_stamp double, cpu_util_percent bigint, mem_util_percent bigint, "
      "mem_gps double, mkpi bigint, net_in double, net_out double, disk_io_percent double")
CU = ("container_id string, machine_id string, time_stamp double, cpu_util_percent bigint, "
      "mem_util_percent bigint, cpi double, mem_gps double, mpki bigint, net_in double, "
      "net_out double, disk_io_percent double")
BT = ("task_name string, instance_num bigint, job_name string, task_type string, status string, "
      "start_time bigint, end_time bigint, plan_cpu double, plan_mem double")
BI = ("instance_name string, task_name string, job_name string, task_type string, status string, "
      "start_time bigint, end_time bigint, machine_id string, seq_no bigint, total_seq_no bigint, "
      "cpu_avg double, cpu_max double, mem_avg double, mem_max double")
CM = ("container_id string, machine_id string, time_stamp bigint, app_du string, status string, "
      "cpu_request bigint, cpu_limit bigint, mem_size double")


def _order(row):
    return tuple((v is not None, v if v is not None else 0) for v in row)


def rows(df, *cols):
    picked = df.select(*cols) if cols else df
    return sorted((tuple(r) for r in picked.collect()), key=_order)


def groups_before_shuffling(df):
    """Whether the tasks that read the input also group it, which takes memory for each distinct row."""
    return "Aggregate" in df._jdf.queryExecution().executedPlan().toString().rpartition("Exchange")[2]


def test_entity_ids(spark):
    df = spark.createDataFrame([("m_7",), ("m_12345",), ("m_x",), ("m_99999999999999999999",), (None,)],
                               "id string")
    got = [r[0] for r in df.select(C.parse_entity_id("id")).collect()]
    assert got == [7, 12345, None, None, None]


def test_buckets_and_hour_of_day(spark):
    df = spark.createDataFrame([(899.0,), (900.0,), (86399.0,), (86400.0,)], "t double")
    got = df.select(C.time_bucket("t", 900).alias("b")).select(
        "b", C.hour_of_day("b").alias("h"), C.day_label(C.time_bucket(F.col("b") * 900, 86400)).alias("d"))
    assert [tuple(r) for r in got.collect()] == [
        (0, 0.0, "day-0"), (1, 0.25, "day-0"), (95, 23.75, "day-0"), (96, 0.0, "day-1")]


def test_strict_number_parsing(spark):
    df = spark.createDataFrame([("12",), ("+5",), ("-3",), ("12.5",), ("abc",), ("-",), (" 5",),
                                ("99999999999999999999",), ("1e3",)], "s string")
    got = [tuple(r) for r in df.select(C.parse_strict_long("s"), C.parse_strict_double("s")).collect()]
    assert got == [(12, 12.0), (5, 5.0), (-3, -3.0), (None, 12.5), (None, None), (None, None),
                   (None, None), (None, 1e20), (None, 1000.0)]


def _usage(spark, samples):
    return spark.createDataFrame(
        [(m, t, c, 50, None, k, None, None, None) for m, t, c, k in samples], MU)


def test_machine_weighting(spark):
    mu = _usage(spark, [("m_1", 0.0, 10, None), ("m_1", 10.0, 20, None), ("m_1", 20.0, 30, None),
                        ("m_2", 30.0, 80, None)])
    cluster = U.cluster_bucket_avg(U.machine_bucket_avg(U.machine_samples_15m(mu)))
    assert rows(cluster, "bucket", "cpu") == [(0, 50.0)]
    assert rows(U.cluster_hourly(U.machine_hourly(mu)), "hour", "cpu") == [(0, 50.0)]
    assert rows(U.daily_profile(mu), "day_label", "hour_of_day", "cpu") == [("day-0", 0.0, 35.0)]


def test_null_mpki_hour(spark):
    mu = _usage(spark, [("m_1", 0.0, 10, None), ("m_1", 60.0, 20, None)])
    hourly = U.machine_hourly(mu)
    assert rows(hourly, "machine_id", "hour", "mpki") == [("m_1", 0, None)]
    series = U.mpki_series(U.cluster_hourly(hourly),
                           U.cohort_hourly(hourly, spark.createDataFrame([("m_1", "colocated")],
                                                                         "machine_id string, cohort string")))
    assert rows(series, "series", "mpki", "misses_per_instruction") == [
        ("all", 0.0, 0.0), ("colocated", 0.0, 0.0)]
    cu = spark.createDataFrame([("c_1", "m_1", 0.0, 10, 50, 1.0, None, None, None, None, None)], CU)
    assert CT.container_hourly(cu).count() == 0


def _sets(spark):
    mm = spark.createDataFrame([(f"m_{i}",) for i in (1, 2, 3, 4)], "machine_id string")
    cm = spark.createDataFrame([("c_1", "m_1"), ("c_2", "m_1"), ("c_3", "m_2"), ("c_4", None)],
                               "container_id string, machine_id string")
    bi = spark.createDataFrame([("m_2",), ("m_3",), (None,)], "machine_id string")
    cu = spark.createDataFrame([("c_1", "m_1"), ("c_9", "m_3"), ("c_8", "m_5"), (None, "m_6")],
                               "container_id string, machine_id string")
    return mm, cm, bi, cu


def test_cohorts_and_sizes(spark):
    mm, cm, bi, _ = _sets(spark)
    cohorts = K.machine_cohorts(cm, bi)
    assert rows(cohorts) == [("m_1", "online_only"), ("m_2", "colocated"), ("m_3", "batch_only")]
    assert rows(K.cohort_sizes(cohorts, mm)) == [
        ("all", 4), ("batch_only", 1), ("colocated", 1), ("online_only", 1)]
    empty = cohorts.where(F.lit(False))
    assert rows(K.cohort_sizes(empty, mm)) == [
        ("all", 4), ("batch_only", 0), ("colocated", 0), ("online_only", 0)]


def test_orphans_and_active(spark):
    _, cm, bi, cu = _sets(spark)
    assert rows(K.active_machines(cm, cu, bi)) == [("m_1",), ("m_2",), ("m_3",), ("m_5",)]
    orphans = K.orphan_machines(cu, cm)
    assert rows(orphans) == [("m_3",), ("m_5",)]
    assert rows(K.orphan_triage(orphans, bi)) == [("m_3", True), ("m_5", False)]


def _tasks(spark, recs):
    return spark.createDataFrame([(t, 1, j, "1", s, a, b, None, None) for j, t, s, a, b in recs], BT)


def test_job_duration_is_summed_task_time(spark):
    bt = _tasks(spark, [("j", "a", "Terminated", 100, 110), ("j", "b", "Terminated", 100, 130),
                        ("j", "c", "Failed", 0, 500)])
    assert rows(R.job_duration(bt)) == [("j", 40)]
    span = R.job_wall_clock_span(bt).collect()[0]
    assert (span.span, span.summed, span.tasks) == (30, 40, 2)


def test_task_duration_negative_and_zero(spark):
    bt = _tasks(spark, [("j", "a", "Terminated", 10, 0), ("j", "a", "Terminated", 10, 40),
                        ("j", "b", "Terminated", 50, 0), ("j", "c", "Terminated", 5, 5),
                        ("j", "d", "terminated", 5, 9), ("j", "e", "Terminated", None, 9)])
    assert rows(R.task_duration(bt)) == [("j", "a", 20), ("j", "c", 0)]


def test_instance_duration_any_status(spark):
    bi = spark.createDataFrame([("i", "t", "j", "1", "Failed", 0, 5, "m_1", 1, 2, None, None, None, None),
                                ("i", "t", "j", "1", "Terminated", 10, 30, "m_1", 2, 2, None, None, None,
                                 None)], BI)
    assert rows(R.instance_duration(bi)) == [("i", 25)]


def test_reservation_and_tiers(spark):
    cm = spark.createDataFrame([("c_1", "m_1", 0, "a", "started", r, 2000, 1.0) for r in (400, 400, 1000)],
                               CM)
    cu = spark.createDataFrame([("c_1", "m_1", 0.0, 50, 50, 1.0, None, 1, None, None, None)], CU)
    res = CT.container_reservation(cm)
    assert rows(res) == [(1, 6.0, 20.0)]
    assert rows(CT.cpu_used_vs_reserved(CT.container_lifetime_avg(cu), res),
                "container_num", "used_cores") == [(1, 3.0)]
    assert rows(CT.container_request_tiers(cm)) == [(1, 400), (1, 1000)]
    assert rows(CT.request_tier_profile(CT.container_request_tiers(cm), CT.container_lifetime_avg(cu)),
                "cpu_request", "containers") == [(400, 1), (1000, 1)]


def test_containers_per_app_nulls(spark):
    cm = spark.createDataFrame([("c1", "a"), ("c1", "a"), ("c2", "a"), (None, "a"), ("c3", None)],
                               "container_id string, app_du string")
    assert rows(CT.containers_per_app(cm), "app_du", "containers") == [(None, 0), ("a", 3)]


def _values(spark, values, name="v", dtype="bigint"):
    return spark.createDataFrame([(v,) for v in values], f"{name} {dtype}")


def test_ecdf_grid_and_tail(spark):
    df = _values(spark, [1, 1, 2, 10, None])
    assert rows(D.ecdf(df, "v")) == [(1, 2, 2, 0.5), (2, 1, 3, 0.75), (10, 1, 4, 1.0)]
    assert rows(D.grid_ecdf(df, "v", 4)) == [(0, 1.0, 0.5), (1, 4.0, 0.75), (2, 7.0, 0.75), (3, 10.0, 1.0)]
    cum = D.with_cumulative(D.frequencies(df, "v"))
    assert rows(D.tail_threshold(cum, 0.99), "threshold") == [(10,)]
    same = _values(spark, [5, 5])
    assert rows(D.grid_ecdf(same, "v", 3), "cdf") == [(1.0,), (1.0,), (1.0,)]


def test_grid_spans_chunks(spark):
    df = _values(spark, list(range(0, 1000, 7)))
    small = rows(D.grid_ecdf(df, "v", 500, chunk=16))
    whole = rows(D.grid_ecdf(df, "v", 500, chunk=1 << 20))
    assert small == whole and len(small) == 500


def test_block_means(spark):
    cum = D.with_cumulative(D.frequencies(_values(spark, list(range(1, 251))), "v"))
    assert rows(D.block_means(cum, 100)) == [(0, 100, 50.5), (1, 100, 150.5), (2, 50, 225.5)]


def test_block_means_with_repeats(spark):
    values = [3] * 150 + [7] * 60
    cum = D.with_cumulative(D.frequencies(_values(spark, values), "v"))
    assert rows(D.block_means(cum, 100)) == [(0, 100, 3.0), (1, 100, 5.0), (2, 10, 7.0)]


def test_histogram(spark):
    df = _values(spark, [0.0, 1.0, 2.0, 3.0, 4.0], dtype="double")
    got = rows(D.histogram(df, "v", 2), "bin", "n", "density")
    assert got == [(0, 2, 0.2), (1, 3, 0.3)]
    one = rows(D.histogram(_values(spark, [5.0], dtype="double"), "v", 2), "bin", "lo", "hi", "n")
    assert one == [(0, 4.5, 5.0, 0), (1, 5.0, 5.5, 1)]


def test_kernel_density(spark):
    df = _values(spark, [-1.0, 1.0], dtype="double")
    got = rows(D.kernel_density(df, "v", points=3, bandwidth=1.0), "i", "x", "density")
    assert got[1][1] == 0.0
    assert got[1][2] == pytest.approx(0.241971, abs=1e-6)
    assert D.kernel_density(_values(spark, [2.0, 2.0], dtype="double"), "v").count() == 0


def _box(spark, values, fences):
    cum = D.with_cumulative(D.frequencies(_values(spark, values, dtype="double"), "v"))
    box = D.box_summary(cum, fences=fences)
    return cum, box


def test_box_percentile_whiskers(spark):
    cum, box = _box(spark, [float(v) for v in range(1, 21)], D.PERCENTILE_FENCES)
    assert rows(box) == [(20, 5.75, 10.5, 15.25, 2.0, 19.0)]
    assert rows(D.box_outliers(cum, box)) == [(1.0, "low", 1), (20.0, "high", 1)]


def test_box_tukey_whiskers(spark):
    cum, box = _box(spark, [1.0, 2.0, 3.0, 4.0, 100.0], D.TUKEY_FENCES)
    assert rows(box) == [(5, 2.0, 3.0, 4.0, 1.0, 4.0)]
    assert rows(D.box_outliers(cum, box)) == [(100.0, "high", 1)]
    _, clamped = _box(spark, [0.0, 0.0, 0.0, 100.0], D.TUKEY_FENCES)
    assert rows(clamped, "q3", "whisker_hi") == [(25.0, 25.0)]


def test_utilization_matrix(spark):
    cells = spark.createDataFrame([(1, 0, 10.0), (2, 1, 20.0)], "machine_num bigint, bucket bigint, cpu double")
    got = U.utilization_matrix(cells, "cpu", [0, 1])
    assert got.columns == ["machine_num", "0", "1"]
    assert rows(got) == [(1, 10.0, None), (2, None, 20.0)]


def test_task_checks(spark):
    bt = spark.createDataFrame([("t1", 3, "j", "1", "Terminated", 0, 5, 100.0, 0.5),
                                ("t2", 1, "j", "1", "Terminated", 0, 5, 50.0, 0.1)], BT)
    bi = spark.createDataFrame([
        ("i1", "t1", "j", "1", "Terminated", 0, 5, "m_1", 1, 1, 10.0, 20.0, 0.1, 0.2),
        ("i1", "t1", "j", "1", "Terminated", 0, 5, "m_1", 1, 1, 30.0, 40.0, 0.3, 0.4),
        ("i2", "t1", "j", "1", "Failed", 0, 5, "m_1", 1, 1, 90.0, 99.0, 0.9, 0.9),
        ("i3", "t2", "j", "1", "Failed", 0, 5, "m_1", 1, 1, 90.0, 99.0, 0.9, 0.9)], BI)
    assert rows(R.task_instance_count_check(bt, bi)) == [("j", "t1", 3, 2)]
    assert rows(R.task_plan_vs_actual(bt, bi)) == [
        ("j", "t1", 100.0, 0.5, 2, 20.0, 0.2, 40.0), ("j", "t2", 50.0, 0.1, 0, None, None, None)]


def test_small_operators(spark):
    from fleetlens.operators import ordering as O
    from fleetlens.sources.tables import sql_over_views

    mu = _usage(spark, [("m_1", 0.0, 10, 3), ("m_2", 3700.0, 20, None), ("m_3", 10.0, 30, 1)])
    ids = spark.createDataFrame([("m_1",), ("m_3",), ("m_3",)], "machine_id string")
    assert rows(U.restrict_to_machines(mu, ids), "machine_id") == [("m_1",), ("m_3",)]
    assert rows(U.machine_samples_hourly(mu), "machine_id", "hour", "mpki") == [
        ("m_1", 0, 3), ("m_2", 1, None), ("m_3", 0, 1)]
    assert rows(U.machine_samples(mu, "m_3", 10.0), "machine_id") == [("m_3",)]
    assert rows(U.machine_samples(mu, "m_3", 11.0), "machine_id") == []
    assert [r[0] for r in O.preview(mu.select("machine_id"), 2).collect()] == ["m_1", "m_2"]
    assert [r[0] for r in O.sort_series(mu, ["time_stamp"]).select("time_stamp").collect()] == [
        0.0, 10.0, 3700.0]
    got = sql_over_views(spark, {"samples": mu}, "SELECT count(*) AS n FROM (SELECT * FROM samples) s")
    assert got.collect()[0].n == 3
    bands = D.band_shares(_values(spark, [5.0, 15.0, 19.0, 100.0, None], dtype="double"), "v")
    assert rows(bands) == [(0, 1, 25.0), (10, 2, 50.0), (100, 1, 25.0)]


def test_failure_domain_hourly(spark):
    from fleetlens.operators import current_state as S

    mm = spark.createDataFrame([("m_1", 0, 7, "USING"), ("m_1", 100, 8, "USING"), ("m_2", 0, 8, "IDLE"),
                                ("m_3", None, 9, "USING"), ("m_4", 0, None, "USING")],
                               "machine_id string, time_stamp bigint, failure_domain_1 bigint, status string"
                               ).select("machine_id", "time_stamp", "failure_domain_1", F.lit(None).cast("string")
                                        .alias("failure_domain_2"), F.lit(96).cast("bigint").alias("cpu_num"),
                                        F.lit(100).cast("bigint").alias("mem_size"), "status")
    domains = S.machine_failure_domains(mm)
    assert rows(domains) == [("m_1", 8), ("m_2", 8), ("m_4", None)]
    mu = _usage(spark, [("m_1", 0.0, 10, None), ("m_1", 5.0, 30, None), ("m_2", 7.0, 50, None),
                        ("m_3", 9.0, 90, None)])
    got = U.failure_domain_hourly(U.machine_hourly(mu), domains)
    assert rows(got, "failure_domain_1", "hour", "machines", "cpu") == [(8, 0, 2, 35.0)]


def test_instance_retry_summary(spark):
    bi = spark.createDataFrame([
        ("i1", "t", "j", "1", "Failed", 0, 5, "m_1", 1, 2, None, None, None, None),
        ("i1", "t", "j", "1", "Terminated", 6, 9, "m_1", 2, 2, None, None, None, None),
        ("i2", "t", "j", "1", "Terminated", 0, 5, "m_1", 1, 1, None, None, None, None),
        ("i2", "t", "j", "1", "Terminated", 0, 5, "m_1", 1, 1, None, None, None, None),
        ("i2", "u", "j", "1", "Terminated", 7, 8, "m_1", 1, 1, None, None, None, None),
        ("i3", "t", "k", "1", "Failed", 0, 5, "m_1", 1, 1, None, None, None, None)], BI)
    assert rows(R.instance_retry_summary(bi)) == [("j", 3, 4, 1, 1), ("k", 1, 1, 0, 1)]
    assert not groups_before_shuffling(R.instance_retry_summary(bi))


def test_rows_are_gathered_by_key_in_tasks_of_even_size(spark):
    rows_of = spark.range(1000).select((F.col("id") % 500).alias("key"))
    dealt = R.gathered(rows_of, ["key"], task_rows=100).select("key", F.spark_partition_id().alias("task"))
    assert dealt.groupBy("key").agg(F.count_distinct("task").alias("tasks")).where("tasks > 1").isEmpty()
    assert max(r["count"] for r in dealt.groupBy("task").count().collect()) < 200


def test_task_dependency_depth(spark):
    from fleetlens.operators import dependencies as G

    recs = [("j", "M1"), ("j", "M2_1"), ("j", "R3_1"), ("j", "J4_2_3"), ("j", "M5_9"),
            ("j", "task_AbC123"), ("k", "M1_2"), ("k", "M2_1"), ("k", "R3_2"), ("k", "M4")]
    bt = spark.createDataFrame([(t, 1, j, "1", "Terminated", 0, 1, None, None) for j, t in recs], BT)
    got = rows(G.task_depths(bt), "job_name", "task_name", "task_num", "dependencies", "depth")
    assert got == sorted([
        ("j", "task_AbC123", None, 0, 0), ("j", "M1", 1, 0, 0), ("j", "M2_1", 2, 1, 1),
        ("j", "R3_1", 3, 1, 1), ("j", "J4_2_3", 4, 2, 2), ("j", "M5_9", 5, 0, 0),
        ("k", "M1_2", 1, 1, None), ("k", "M2_1", 2, 1, None), ("k", "R3_2", 3, 1, None),
        ("k", "M4", 4, 0, 0)], key=_order)

"""Streaming jobs on small landed inputs: late rows, restarts and replayed batches."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from fleetlens.streaming import ingest, state, upsert, windows
from fleetlens.streaming.lateness import flag_late, max_before

ROWS = "seq bigint, key string, time_stamp double, v bigint"


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _spec():
    return windows.WindowedMeans(keys=("key",), width=900, bucket_name="bucket", metrics=("v",),
                                 prepare=lambda df: df.select("key", "time_stamp", "v"),
                                 allowed_lateness=3600.0)


def _land(spark, folder, j, rows):
    spark.createDataFrame(rows, ROWS).coalesce(1).write.parquet(f"{folder}/chunk-{j:04d}")


def test_flag_late_is_exact_within_a_batch(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        df = spark.createDataFrame(
            [(i, "a", t, 1) for i, t in enumerate([0.0, 5000.0, 1300.0, 1500.0, 9000.0, 5399.0, 5400.0])],
            ROWS)
        got = [r.late for r in flag_late(df, "seq", "time_stamp", None, 3600.0).orderBy("seq").collect()]
        assert got == [False, False, True, False, False, True, False]
        carried = [r.late for r in flag_late(df, "seq", "time_stamp", 8000.0, 3600.0).orderBy("seq").collect()]
        assert carried == [True, False, True, True, False, True, False]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_windowed_means_across_restarts(spark):
    root = scratch()
    landing, state_root, ckpt = f"{root}/landing", f"{root}/state", f"{root}/ckpt"
    spec = _spec()
    batches = [
        [(0, "a", 10.0, 1), (1, "a", 20.0, 3), (2, "b", 950.0, 5)],
        [(3, "a", 8000.0, 7), (4, "a", 100.0, 100), (5, "b", 4500.0, None)],
        [(6, "a", 8100.0, 9), (7, "b", 4600.0, 2)],
    ]
    for j, rows in enumerate(batches):
        _land(spark, landing, j, rows)
        windows.run(spark, f"{landing}/*", spark.createDataFrame([], ROWS).schema, spec, state_root, ckpt)
    got = sorted(tuple(r) for r in windows.result(spark, spec, state_root).collect())
    assert got == [("a", 0, 2.0), ("a", 8, 7.0), ("a", 9, 9.0), ("b", 1, 5.0), ("b", 5, 2.0)]
    late = sorted(r.seq for r in windows.late_rows(spark, state_root).collect())
    assert late == [4]
    emitted = spark.read.parquet(f"{state_root}/windows").where("CAST(final AS STRING) = 'true'").select(
        "key", "bucket").collect()
    assert sorted(tuple(r) for r in emitted) == [("a", 0), ("b", 1)]


def test_rows_delivered_together_in_several_files_form_one_batch(spark):
    root = scratch()
    spec = _spec()
    schema = spark.createDataFrame([], ROWS).schema
    # Row 0 is late only if it is taken to arrive after row 3, which lies in another file.
    deliveries = [[(0, "a", 10.0, 1), (1, "a", 20.0, 3), (2, "a", 9000.0, 5), (3, "a", 9100.0, 7)],
                  [(4, "a", 5000.0, 50), (5, "a", 9200.0, 9)]]
    for j, rows in enumerate(deliveries):
        spark.createDataFrame(list(reversed(rows)), ROWS).repartition(3).write.parquet(f"{root}/landing/turn-{j}")
        windows.run(spark, f"{root}/landing/*", schema, spec, f"{root}/state", f"{root}/ckpt", files_per_batch=None)
    assert sorted(tuple(r) for r in windows.result(spark, spec, f"{root}/state").collect()) == [
        ("a", 0, 2.0), ("a", 10, 7.0)]
    assert [r.seq for r in windows.late_rows(spark, f"{root}/state").collect()] == [4]
    assert {r.batch_id for r in spark.read.parquet(f"{root}/state/marks").collect()} == {0, 1}


def test_replayed_batch_changes_nothing(spark):
    root = scratch()
    spec = _spec()
    rows = spark.createDataFrame([(0, "a", 10.0, 4), (1, "a", 30.0, 6)], ROWS)
    windows.process_batch(rows, 0, spec, root)
    windows.process_batch(rows, 0, spec, root)
    assert [tuple(r) for r in windows.result(spark, spec, root).collect()] == [("a", 0, 5.0)]


def test_last_batch_is_found_without_reading_rows(spark):
    root = f"{scratch()}/batch_id=77/windows"
    assert state.last_batch(spark, root) is None
    for i in (0, 9, 10):
        spark.range(3).selectExpr("id", "id = 1 as final").write.partitionBy("final").parquet(state.batch_path(root, i))
    # A stopped write leaves a folder without finished files.
    spark.range(0).selectExpr("id", "id = 1 as final").write.partitionBy("final").parquet(state.batch_path(root, 11))
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("last-batch", "")
    try:
        spark.read.parquet(root).count()  # a scan is seen
        seen = len(tracker.getJobIdsForGroup("last-batch"))
        spark.read.parquet(root)
        opened = len(tracker.getJobIdsForGroup("last-batch")) - seen
        assert state.last_batch(spark, root) == 10
        assert len(tracker.getJobIdsForGroup("last-batch")) - seen == 2 * opened
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_task_upsert_ignores_arrival_order(spark):
    schema = ("task_name string, instance_num bigint, job_name string, task_type string, status string, "
              "start_time bigint, end_time bigint, plan_cpu double, plan_mem double, seq bigint")
    recs = [("t", 1, "j", "1", "Failed", 10, 20, None, None, 0),
            ("t", 2, "j", "1", "Terminated", 30, 0, None, None, 1),
            ("t", 2, "j", "1", "Terminated", 30, 0, None, None, 2),
            ("u", None, "j", "1", "Waiting", 0, 0, None, None, 3),
            ("v", 1, None, "1", "Waiting", 0, 0, None, None, 4)]
    results = []
    for order in (recs, list(reversed(recs))):
        root = scratch()
        for j, r in enumerate(order):
            spark.createDataFrame([r], schema).coalesce(1).write.parquet(f"{root}/landing/chunk-{j:04d}")
            upsert.run(spark, f"{root}/landing/*", spark.createDataFrame([], schema).schema,
                       f"{root}/state", f"{root}/ckpt")
        results.append(sorted(tuple(x) for x in upsert.current(spark, f"{root}/state").collect()))
    assert results[0] == results[1] == [("j", "t", "Terminated", 30, 0, 2, 3),
                                        ("j", "u", "Waiting", 0, 0, None, 1)]


def test_task_upsert_compaction_keeps_the_answer(spark):
    schema = ("task_name string, instance_num bigint, job_name string, task_type string, status string, "
              "start_time bigint, end_time bigint, plan_cpu double, plan_mem double, seq bigint")
    recs = [(f"t{i % 3}", i, "j", "1", "Terminated", i, i + 1, None, None, i) for i in range(7)]
    roots = []
    for every in (2, 100):
        root = scratch()
        for j, r in enumerate(recs):
            upsert.process_batch(spark.createDataFrame([r], schema), j, root, compact_every=every)
        upsert.process_batch(spark.createDataFrame([recs[-1]], schema), len(recs) - 1, root,
                             compact_every=every)
        roots.append(sorted(tuple(x) for x in upsert.current(spark, root).collect()))
    assert roots[0] == roots[1] == [("j", "t0", "Terminated", 6, 7, 6, 3), ("j", "t1", "Terminated", 4, 5, 4, 2),
                                    ("j", "t2", "Terminated", 5, 6, 5, 2)]


def test_ingest_survives_restarts(spark):
    root = scratch()
    # Made-up shard lines, one of them with a number that does not parse.
    shards = {"a.csv": [(1, "c_1,m_1,10.0,5,6,1.5,,7,,,"), (2, "")],
              "b.csv": [(3, "c_2,m_2,abc,5"), (4, "c_1,m_1,10.0,5,6,1.5,,7,,,")]}
    for j, (name, lines) in enumerate(sorted(shards.items())):
        spark.createDataFrame([(i, name, t) for i, t in lines], ingest.RAW_LINE_SCHEMA).coalesce(1).write.parquet(
            f"{root}/landing/part-{j:04d}")
        ingest.run(spark, f"{root}/landing/*", "container_usage", f"{root}/sink", f"{root}/ckpt")
        ingest.run(spark, f"{root}/landing/*", "container_usage", f"{root}/sink", f"{root}/ckpt")
    got = sorted(tuple(r) for r in ingest.converted(spark, f"{root}/sink").orderBy("line_id").collect())
    assert got == [(1, "c_1", "m_1", 10.0, 5, 6, 1.5, 7), (3, "c_2", "m_2", None, 5, None, None, None),
                   (4, "c_1", "m_1", 10.0, 5, 6, 1.5, 7)]
    assert ingest.converted(spark, f"{root}/sink").where(F.col("line_id") == 2).count() == 0

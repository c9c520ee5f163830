"""Parsing raw lines, converting to Parquet, auditing, and staging round trips."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import types as T

from fleetlens.schemas import header_line
from fleetlens.sources import lines as L
from fleetlens.sources import staging as S
from fleetlens.sources.tables import read_trace_csv

LINES = "line_id bigint, table_name string, file string, line string"


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_csv_reader_is_permissive(spark):
    path = os.path.join(scratch(), "machine_meta.csv")
    # Made-up lines, deliberately malformed: a bad number, a short row and an extra field.
    with open(path, "w") as f:
        f.write("a,12.5,3\nc,1\nd,1,2,x,4,5,USING,extra\n")
    got = [tuple(r)[:3] for r in read_trace_csv(spark, path, "machine_meta").collect()]
    assert got == [("a", None, 3), ("c", 1, None), ("d", 1, 2)]


def _lines(spark, table, texts):
    return spark.createDataFrame([(i, table, f"{table}.csv", t) for i, t in enumerate(texts)], LINES)


def test_parse_lines_by_position(spark):
    # Made-up raw lines with the defects the parser must tolerate.
    texts = ["m_1,10.5,20,30,,7,,,", "m_2,abc,1", "", header_line("machine_usage"),
             "m_3,5,-,12.5,1.0,99999999999999999999,1,2,3,4,5", " m_4 ,1,+2,3,,,,,"]
    got = L.parse_lines(_lines(spark, "machine_usage", texts), "machine_usage").orderBy("line_id")
    rows = [tuple(r) for r in got.select("line_id", "machine_id", "time_stamp", "cpu_util_percent",
                                          "mem_util_percent", "mkpi").collect()]
    assert rows == [(0, "m_1", 10.5, 20, 30, 7), (1, "m_2", None, 1, None, None),
                    (3, "machine_id", None, None, None, None), (4, "m_3", 5.0, None, None, None),
                    (5, " m_4 ", 1.0, 2, 3, None)]


def test_convert_replaces_folder(spark):
    # Made-up usage lines.
    lines = _lines(spark, "machine_usage", ["m_1,10,20,30,1.5,7,1,2,3", "m_1,10,20,30,1.5,7,1,2,3"])
    dst = os.path.join(scratch(), "machine_usage")
    L.convert_lines(lines, "machine_usage", dst)
    again = L.convert_lines(lines, "machine_usage", dst)
    assert again.columns == ["line_id", "machine_id", "time_stamp", "cpu_util_percent",
                             "mem_util_percent", "mpki"]
    assert again.count() == 2


def test_audit_verdicts(spark):
    # Made-up lines, deliberately broken in the ways the audit classifies.
    texts = ["", header_line("batch_task"), "M1,2,j_1", "M1,2,j_1,1,Terminated,1,2,3.0,4.0,5",
             "M1,2,j_1,1,Terminated,abc,2,3.0,4.0", "M1,2,j_1,1,Terminated,,2,3.0,4.0",
             "M1,2,J_1 ,1, terminated,1,2,3.0,4.0", "M1,12.5,j_1,1,Terminated,1,2,3.0,4.0"]
    classified = L.with_verdict(_lines(spark, "batch_task", texts)).orderBy("line_id")
    got = [(r.n_fields, r.verdict) for r in classified.collect()]
    assert got == [(0, "blank"), (9, "header"), (3, "short"), (10, "long"), (9, "bad_value"),
                   (9, "ok"), (9, "ok"), (9, "bad_value")]
    unknown = L.with_verdict(_lines(spark, "elsewhere", ["a,b"])).collect()[0]
    assert unknown.verdict is None
    quarantined = L.quarantine_lines(classified, os.path.join(scratch(), "q"))
    assert quarantined.count() == 6


def test_stage_csv_binds_by_name(spark):
    df = spark.createDataFrame([(1, 0, 10.25, 20.5), (2, 1, None, 1.0 / 3)],
                               "machine_num bigint, bucket bigint, cpu double, mem double")
    back = S.stage_csv(df, os.path.join(scratch(), "means"))
    assert back.schema == df.schema
    assert sorted(back.collect()) == sorted(df.collect())


def test_single_csv_export_is_sorted(spark):
    path = os.path.join(scratch(), "ids")
    df = spark.createDataFrame([(v,) for v in (5, 1, 4, 2, 3, 4)], "d bigint").repartition(3)
    S.export_single_csv(df, path, ["d"])
    parts = [p for p in os.listdir(path) if p.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(path, parts[0])) as f:
        assert f.read().split() == ["1", "2", "3", "4", "4", "5"]
    assert [r[0] for r in S.read_value_list(spark, path, "d", T.LongType()).collect()] == [1, 2, 3, 4, 4, 5]


def test_day_partition_read_prunes(spark):
    path = os.path.join(scratch(), "by_day")
    df = spark.createDataFrame([(1, 10.0, 0), (2, 90000.0, 1), (3, 260000.0, 3)],
                               "m bigint, time_stamp double, day bigint")
    S.write_day_partitioned(df, path)
    one = S.read_day(spark, path, 3)
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan and "(day#" in plan
    assert [tuple(r) for r in one.collect()] == [(3, 260000.0, 3)]


def test_split_by_machine_round_trip(spark):
    from fleetlens.schemas import struct_type

    schema = struct_type("machine_usage")
    df = spark.createDataFrame([("m_1", 1.0, 5, 6, None, 1, None, None, None),
                                ("m_1", 1.0, 5, 6, None, 1, None, None, None),
                                ("m_2", 2.0, 7, 8, 1.5, None, 1.0, 2.0, 3.0)], schema)
    path = os.path.join(scratch(), "split")
    S.split_by_machine(df, path)
    assert sorted(p for p in os.listdir(path) if p.startswith("machine_id=")) == [
        "machine_id=m_1", "machine_id=m_2"]
    back = S.read_split_by_machine(spark, path, schema)
    assert sorted(back.collect()) == sorted(df.collect())
    S.split_by_machine(df, path)
    assert S.read_split_by_machine(spark, path, schema).count() == 3


def test_shared_folder_comes_from_session(spark):
    root = S.shared_folder(spark)
    a, b = S.run_folder(spark, "x"), S.run_folder(spark, "x")
    assert a != b and a.startswith(root)


def test_convert_csv_files_drops_and_renames(spark):
    folder = scratch()
    # Made-up usage shards; the second has a short row and a value that does not parse.
    with open(os.path.join(folder, "machine_usage_000.csv"), "w") as f:
        f.write("m_1,10.0,20,30,1.5,7,0.1,0.2,3.0\n")
    with open(os.path.join(folder, "machine_usage_001.csv"), "w") as f:
        f.write("m_2,abc,5\n")
    out = L.convert_trace_csv(spark, os.path.join(folder, "machine_usage_*.csv"), "machine_usage",
                              os.path.join(folder, "parquet"))
    assert out.columns == ["machine_id", "time_stamp", "cpu_util_percent", "mem_util_percent", "mpki"]
    assert sorted(tuple(r) for r in out.collect()) == [("m_1", 10.0, 20, 30, 7), ("m_2", None, 5, None, None)]


def test_merge_latest_into_stored_state(spark):
    from fleetlens.operators import current_state as CS

    cols = "machine_id string, time_stamp bigint, cpu_num bigint, mem_size bigint, status string"
    first = spark.createDataFrame([("m_1", 0, 64, 100, "USING"), ("m_2", 0, 96, 100, "IDLE")], cols)
    stored = S.stage_parquet(CS.merge_latest(None, first, ["machine_id"], CS.MACHINE_STATUS_ORDER),
                             os.path.join(scratch(), "v1"))
    later = spark.createDataFrame([("m_1", 50, 64, 100, "OFFLINE"), ("m_2", 0, 96, 100, "IDLE"),
                                   ("m_3", None, 8, 1, "USING")], cols)
    merged = CS.merge_latest(stored, later, ["machine_id"], CS.MACHINE_STATUS_ORDER, require=["time_stamp"])
    assert sorted(tuple(r) for r in merged.collect()) == [
        ("m_1", 50, 64, 100, "OFFLINE"), ("m_2", 0, 96, 100, "IDLE")]


def test_stage_parquet_replace(spark):
    path = os.path.join(scratch(), "t")
    df = spark.createDataFrame([(1,), (2,)], "a bigint")
    S.stage_parquet(df, path)
    again = S.stage_parquet(df.where("a = 1"), path, replace=True)
    assert [r.a for r in again.collect()] == [1]

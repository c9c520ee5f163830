"""Hand-sized cases for failures, retries, stragglers, recurring jobs and task graphs."""

from __future__ import annotations

import random

from fleetlens.operators import dependencies as G
from fleetlens.operators import reliability as R
from fleetlens.operators.distributions import medians
from fleetlens.operators.durations import job_wall_clock_span
from tests.test_capacity import MM
from tests.test_golden import BI, BT, groups_before_shuffling, rows


def _attempts(spark, attempts):
    return spark.createDataFrame([(f"i{i}", t, j, "1", s, a, b, m, n, of, None, None, None, None)
                                  for i, j, t, s, a, b, m, n, of in attempts], BI)


def test_failures_take_the_status_at_the_start(spark):
    mm = spark.createDataFrame([(m, t, 1, "a", 8, 1, s) for m, t, s in [
        ("m_1", 0, "USING"), ("m_1", 50, "IDLE"), ("m_1", 50, "OFFLINE"), ("m_1", 50, None), ("m_1", None, "ISOLATED"),
        ("m_1", 90, None), ("m_2", 70, "USING")]], MM)
    starts = [("m_1", 0, "Failed"), ("m_1", 49, "failed"), ("m_1", 50, "Failed"), ("m_1", 89, "Terminated"), ("m_1", 90, "Failed"),
              ("m_2", 69, "Failed"), ("m_3", 5, "Running"), (None, 5, "Failed"), ("m_1", None, "Failed")]
    bi = _attempts(spark, [(i, "j", "t", s, at, 99, m, 1, 1) for i, (m, at, s) in enumerate(starts)])
    got = rows(R.failures_by_machine_state(bi.union(bi), mm))  # exact repeats count once
    assert got == [(None, 3, 2, 200 / 3), ("OFFLINE", 2, 1, 50.0), ("USING", 2, 1, 50.0)]


def test_failures_on_one_busy_machine(spark):
    random.seed(1)
    changes = sorted(random.sample(range(20000), 40))
    mm = spark.createDataFrame([("m_1", t, 1, "a", 8, 1, f"S{i % 3}") for i, t in enumerate(changes)], MM)
    starts = [random.randrange(20000) for _ in range(4000)]
    got = rows(R.failures_by_machine_state(_attempts(spark, [(i, "j", "t", "Failed", a, 0, "m_1", 1, 1) for i, a in enumerate(starts)]), mm),
               "machine_status", "attempts")
    want = {}
    for a in starts:
        before = [i for i, t in enumerate(changes) if t <= a]
        key = f"S{before[-1] % 3}" if before else None
        want[key] = want.get(key, 0) + 1
    assert dict(got) == want


def test_retry_cost(spark):
    bi = _attempts(spark, [
        (1, "j_1", "t", "Failed", 0, 10, "m", 1, 2), (1, "j_1", "t", "Failed", 0, 10, "m", 1, 2), (1, "j_1", "t", "Terminated", 10, 30, "m", 2, 2),
        (2, "j_1", "t", "Failed", 5, 9, "m", 1, 1), (3, "j_1", "t", "Failed", 5, 0, "m", 1, None), (4, "j_2", "t", "failed", None, 9, "m", 1, 1)])
    assert rows(R.instance_retry_cost(bi)) == [("j_1", 3, 14, 10, 34), ("j_2", 0, 0, 0, 0)]
    assert not groups_before_shuffling(R.instance_retry_cost(bi))


def test_stragglers_and_their_delay(spark):
    runs = [(0, 10), (0, 10), (5, 17), (0, 15), (0, 40)]  # median 12, so only 40 is over 18
    bi = _attempts(spark, [(i, "j", "t", "Terminated", a, b, "m", 1, 1) for i, (a, b) in enumerate(runs)]
                   + [(9, "j", "u", "Terminated", 0, 4, "m", 1, 1), (10, "j", "u", "Terminated", 0, 7, "m", 1, 1),
                      (11, "j", "u", "Failed", 0, 99, "m", 1, 1), (12, "j", "u", "Terminated", 9, 0, "m", 1, 1)])
    assert rows(R.task_stragglers(bi)) == [("j", "t", 5, 12.0, 40, 1, 23), ("j", "u", 2, 5.5, 7, 0, 0)]


def test_attempts_are_compared_once_for_stragglers(spark, tmp_path):
    """Repeated rows, null names and rows without times, read from a table that the result no longer needs."""
    runs = [("j", "t", 0, 4), ("j", "t", 0, 4), ("j", "t", 0, 9), (None, "t", 0, 2), ("j", None, 1, 1), ("j", "t", None, 9), ("j", "t", 5, None)]
    bi = _attempts(spark, [(1, j, t, "Terminated", a, b, "m", 1, 1) for j, t, a, b in runs])
    source = str(tmp_path / "batch_instance")
    bi.write.parquet(source)
    found = R.task_stragglers(spark.read.parquet(source))
    assert rows(found) == [(None, "t", 1, 2.0, 2, 0, 0), ("j", None, 1, 0.0, 0, 0, 0), ("j", "t", 2, 6.5, 9, 0, 0)]
    assert not any(source in f for f in found.inputFiles())


def test_medians_leave_other_columns_where_they_are(spark):
    freq = spark.createDataFrame([("a", 1, 2, "x"), ("a", 5, 1, None), ("a", 9, 1, "y"), (None, 4, 1, "x")], "g string, value bigint, n bigint, note string")
    found = medians(freq, ["g"])
    assert rows(found) == [("a", 3.0)]  # a group without a name has no median
    assert "note" not in spark.read.parquet(*found.inputFiles()).columns


def _tasks(spark, tasks):
    return spark.createDataFrame([(n, 1, j, "1", s, a, b, None, None) for j, n, s, a, b in tasks], BT)


def test_recurring_jobs(spark):
    run = lambda job, names, end: [(job, n, "Terminated" if end else "Failed", 0, end) for n in names]
    bt = _tasks(spark, run("j_2", ["M1", "R2_1"], 30) + run("j_1", ["R2_1", "M1", "M1"], 50) + run("j_3", ["M1", "R2_1"], 50)
                + run("j_4", ["M1"], 10) + run("j_5", ["x"], 0) + run("j_6", ["x"], 0))
    assert rows(R.recurring_jobs(bt, job_wall_clock_span(bt))) == [
        ("j_1", 2, 3, 3, 50.0, 50, "j_1"), ("j_5", 1, 2, 0, None, None, None)]


CHAINS = [
    ("j_1", "M1", 10), ("j_1", "M2", 3), ("j_1", "R3_1_2", 5), ("j_1", "J4_3_9", 1), ("j_1", "task_x", 12),  # 9 is unknown
    ("j_2", "M1_1", 4), ("j_3", "M1_2", 1), ("j_3", "M2_1", 1), ("j_3", "M3", 9),  # waiting for themselves
    ("j_4", "M01", 2), ("j_4", "R1", 7), ("j_4", "R2_001", 3),  # both first tasks have number 1
    ("j_5", "M99999999999999999999", 2), ("j_5", "R1_99999999999999999999", 3), ("j_5", "R2_1\n", 50)]


def test_critical_paths(spark):
    bt = _tasks(spark, [(j, n, "Terminated", 0, s) for j, n, s in CHAINS] + [("j_1", "M5", "Failed", 0, 100)])
    assert rows(G.critical_paths(bt)) == [
        ("j_1", 6, 31, 16), ("j_2", 1, 4, None), ("j_3", 3, 11, None), ("j_4", 3, 12, 10), ("j_5", 3, 55, 50)]


def test_large_jobs_are_followed_alike(spark):
    """Jobs too large to gather give the same chains as those followed in one go."""
    random.seed(4)
    names = {("a", f"M{i}" + "".join(f"_{random.randrange(max(i - 9, 0), i + (random.random() < 0.002))}" for _ in range(min(i, 2))))
             for i in range(60)} | {("b", "M1_2"), ("b", "R2"), ("b", "J3_1"), ("c", "M1_1"), ("c", "M2_1"), ("c", "M3")}
    parsed = G.parse_task_names(_tasks(spark, [(j, n, "Terminated", 0, 1) for j, n in names]))
    tasks = parsed.selectExpr("job_name", "task_name as id", "number", "deps", "length(task_name) * 1L as weight")
    assert rows(G.longest_chains(tasks)) == rows(G.longest_chains(tasks, whole_job=2))

"""Hand-sized cases for reservations, batch load, quiet periods, forecasts and stored summaries."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import capacity as C
from fleetlens.operators import forecast, summaries
from fleetlens.operators.timeline import carry_forward
from tests.test_golden import BI, CM, CU, MU, rows

MM = ("machine_id string, time_stamp bigint, failure_domain_1 bigint, failure_domain_2 string, cpu_num bigint, "
      "mem_size bigint, status string")


def _meta(spark, records):
    return spark.createDataFrame([(c, m, t, "app_1", s, r, r, 1.0) for c, m, t, s, r in records], CM)


def test_peak_reservation(spark):
    cm = _meta(spark, [
        ("c_1", "m_1", 0, "started", 400), ("c_1", "m_1", 0, "started", 400),  # a repeated record
        ("c_2", "m_1", 10, "started", 800),
        ("c_1", "m_2", 20, "started", 400),  # moves away: the peak on m_1 lasts from 10 to 20
        ("c_3", "m_1", 20, "started", 400),  # takes its place, and reaches the same peak later
        ("c_2", "m_1", 30, "stopped", 800),
        ("c_4", "m_1", 5, "allocated", 100), ("c_4", "m_1", 5, "started", 0),  # the greater status counts, with no request
        ("c_5", None, 0, "started", 900), (None, "m_1", 0, "started", 900), ("c_6", "m_3", 0, "started", None)])
    mm = spark.createDataFrame([("m_1", 0, 1, "a", 8, 1, "USING"), ("m_2", 0, 1, "a", 0, 1, "USING")], MM)
    assert rows(C.machine_overcommit(cm, mm)) == [("m_1", 12.0, 10, 8, 1.5), ("m_2", 4.0, 20, 0, None)]


def test_peak_of_unknown_machine_and_no_records(spark):
    mm = spark.createDataFrame([], MM)
    assert rows(C.machine_overcommit(_meta(spark, [("c_1", "m_9", 3, "started", 50)]), mm)) == [("m_9", 0.5, 3, None, None)]
    assert rows(C.machine_overcommit(_meta(spark, []), mm)) == []


def test_carry_forward_across_ranges(spark):
    """One group holds nearly all rows, so it spans several ranges."""
    random.seed(3)
    data = [("a", t, t if random.random() < 0.01 else None) for t in range(3000)] + [("b", 5, None), ("b", 6, 1), ("b", 7, None)]
    got = rows(carry_forward(spark.createDataFrame(data, "g string, t bigint, v bigint").repartition(5), ["g"], ["t"], "v", "w"),
               "g", "t", "w")
    want, last = [], {}
    for g, t, v in sorted(data, key=lambda r: r[:2]):
        want.append((g, t, last.get(g)))
        last[g] = last.get(g) if v is None else v
    assert got == sorted(want, key=lambda r: r[:2])


def _runs(spark, runs):
    return spark.createDataFrame([(f"i{i}", "t", "j", "1", "Failed", a, b, m, 1, 1, None, None, None, None)
                                  for i, (m, a, b) in enumerate(runs)], BI)


def test_batch_load_of_long_and_overlapping_runs(spark):
    runs = [("m_1", 1800, 4 * 3600), ("m_1", 3600, 7200), ("m_1", 5000, 5000), ("m_1", 9000, 0), (None, 0, 99999), ("m_2", 0, 10)]
    usage = [("c_1", "m_1", 3600.0 * h, 10 * (h + 1), 1, 1.0, None, 1, None, None, None) for h in range(6)]
    usage += [("c_1", "m_1", 1.0, 10, 1, 1.0, None, 1, None, None, None), ("c_2", "m_1", 1.0, 10, None, 1.0, None, 1, None, None, None)]
    got = rows(C.slowdown_by_batch_load(spark.createDataFrame(usage, CU), _runs(spark, runs)), "batch_load", "container_hours", "cpu")
    # Hour 0 is half filled, hour 1 has two runs, hours 2 and 3 one, hours 4 and 5 none.
    assert got == [(0, 2, 55.0), (1, 3, 80 / 3), (2, 1, 20.0)]


@pytest.mark.parametrize("seed", [1, 2])
def test_quiet_periods_equal_a_loop(spark, seed):
    random.seed(seed)
    samples = [(f"m_{random.choice('1112')}", float(random.randrange(900)), random.choice([5, 19, 20, 60, None])) for _ in range(1500)]
    mu = spark.createDataFrame([(m, t, c, None, None, None, None, None, None) for m, t, c in samples], MU)
    moments = {}
    for m, t, c in samples:
        if c is not None:
            moments[m, t] = max(c, moments.get((m, t), 0))
    want, open_period = [], None
    for (m, t), c in sorted(moments.items()):
        if c < 20 and open_period and open_period[0] == m:
            open_period[2:] = [t, open_period[3] + 1, max(c, open_period[4])]
        elif c < 20:
            open_period = [m, t, t, 1, c]
            want.append(open_period)
        else:
            open_period = None
    got = rows(C.quiet_periods(mu, 20), "machine_id", "start_time", "end_time", "moments", "peak_cpu")
    assert got == [tuple(w) for w in want]


def _hourly(spark, last_day):
    random.seed(5)
    data = [(f"m_{m}", h, 20.0 + 10 * m + 15 * (h % 24 > 11) + random.random()) for m in range(4) for h in range(168)]
    data += [(f"m_{m}", h, last_day(m, h)) for m in range(5) for h in range(168, 192)]
    return spark.createDataFrame(data, "machine_id string, hour bigint, cpu double")


def test_forecast_beats_the_mean_and_ignores_the_last_day(spark):
    real = forecast.forecast_cpu(_hourly(spark, lambda m, h: 20.0 + 10 * m + 15 * (h % 24 > 11)), 168)
    row = real.agg(F.avg(F.abs(F.col("predicted") - F.col("actual"))), F.avg(F.abs(F.col("baseline") - F.col("actual"))),
                   F.count("*"), F.count("predicted")).first()
    assert row[0] < row[1] and row[2] == row[3] == 120
    changed = forecast.forecast_cpu(_hourly(spark, lambda m, h: 99.0), 168)
    keys = ("machine_id", "hour", "baseline", "predicted")
    assert rows(real, *keys) == rows(changed, *keys)


def test_forecast_without_training_rows(spark):
    hourly = spark.createDataFrame([("m_1", 170, 30.0), ("m_1", 171, None)], "machine_id string, hour bigint, cpu double")
    assert rows(forecast.forecast_cpu(hourly, 168)) == [("m_1", 170, 30.0, None, 0.0)]


def test_rolling_percentiles_stay_within_their_rank_error(spark, tmp_path):
    random.seed(7)
    samples = [(f"c_{random.randrange(3)}", 86400.0 * random.choice([0, 1, 4, 8]) + 5, int(random.gammavariate(2, 20)))
               for _ in range(20000)]
    cu = spark.createDataFrame([(c, "m_1", t, v, None, None, None, None, None, None, None) for c, t, v in samples], CU)
    members = spark.createDataFrame([("c_0", "a"), ("c_1", "a"), ("c_1", "b")], "container_id string, app_du string")
    path = str(tmp_path / "days")
    days = summaries.service_days(cu, members)
    summaries.store_days(days.where("day < 8"), path)
    summaries.store_days(days.where("day = 8"), path)  # a new day leaves the stored ones alone
    got = rows(summaries.rolling_percentiles(spark.read.parquet(path)))
    assert [(r[0], r[1], r[2]) for r in got] == [(s, d, n) for s in "ab" for d, n in ((0, 1), (1, 2), (4, 3), (8, 2))]
    for service, day, _, n, *found in got:
        of = {"a": ("c_0", "c_1"), "b": ("c_1",)}[service]
        values = sorted(v for c, t, v in samples if c in of and day - 7 < t // 86400 <= day)
        assert n == len(values)
        for p, value in zip((0.5, 0.95, 0.99), found):
            assert values[max(int((p - 0.01) * n), 1) - 1] <= value <= values[min(int((p + 0.01) * n) + 1, n) - 1]

"""Properties that hold for any input: generated small value lists, including odd ones."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetlens.operators import cohorts as K
from fleetlens.operators import distributions as D

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
values = st.lists(st.one_of(st.none(), st.integers(min_value=-50, max_value=50)), min_size=1, max_size=40)


def frame(spark, xs, dtype="bigint"):
    return spark.createDataFrame([(x,) for x in xs], f"v {dtype}")


@SETTINGS
@given(xs=values)
def test_cdf_never_falls_and_ends_at_one(spark, xs):
    rows = sorted(D.ecdf(frame(spark, xs), "v").collect())
    present = [x for x in xs if x is not None]
    if not present:
        assert rows == []
        return
    cdfs = [r.cdf for r in rows]
    assert all(a <= b for a, b in zip(cdfs, cdfs[1:]))
    assert cdfs[-1] == 1.0
    assert [r.value for r in rows] == sorted(set(present))


@SETTINGS
@given(xs=values, bins=st.integers(min_value=1, max_value=6))
def test_histogram_has_unit_area(spark, xs, bins):
    rows = D.histogram(frame(spark, [None if x is None else float(x) for x in xs], "double"), "v", bins).collect()
    if all(x is None for x in xs):
        assert rows == []
        return
    assert len(rows) == bins
    assert math.isclose(sum(r.density * (r.hi - r.lo) for r in rows), 1.0, rel_tol=1e-9)
    assert sum(r.n for r in rows) == sum(x is not None for x in xs)


@SETTINGS
@given(xs=values, size=st.integers(min_value=1, max_value=7))
def test_block_means_keep_the_total(spark, xs, size):
    present = sorted(x for x in xs if x is not None)
    cum = D.with_cumulative(D.frequencies(frame(spark, xs), "v"))
    rows = sorted(D.block_means(cum, size).collect())
    assert sum(r.n for r in rows) == len(present)
    assert math.isclose(sum(r.n * r.mean for r in rows), sum(present), abs_tol=1e-6)
    expected = [present[i:i + size] for i in range(0, len(present), size)]
    assert [r.n for r in rows] == [len(b) for b in expected]


@SETTINGS
@given(online=st.lists(st.sampled_from(["m_1", "m_2", "m_3", "M_1", " m_1", None]), max_size=8),
       batch=st.lists(st.sampled_from(["m_2", "m_3", "m_4", "m_1 ", None]), max_size=8))
def test_cohorts_are_disjoint_and_cover(spark, online, batch):
    cm = spark.createDataFrame([(m,) for m in online], "machine_id string")
    bi = spark.createDataFrame([(m,) for m in batch], "machine_id string")
    rows = K.machine_cohorts(cm, bi).collect()
    ids = [r.machine_id for r in rows]
    assert len(ids) == len(set(ids))
    assert set(ids) == {m for m in online + batch if m is not None}
    on, ba = set(online) - {None}, set(batch) - {None}
    for r in rows:
        expected = ("colocated" if r.machine_id in on and r.machine_id in ba
                    else "online_only" if r.machine_id in on else "batch_only")
        assert r.cohort == expected


@SETTINGS
@given(times=st.lists(st.integers(min_value=0, max_value=40), min_size=1, max_size=60),
       allowed=st.integers(min_value=0, max_value=15), carried=st.one_of(st.none(), st.integers(0, 40)))
def test_late_flags_match_a_direct_loop(spark, times, allowed, carried):
    from fleetlens.streaming import lateness

    df = spark.createDataFrame([(i, float(t)) for i, t in enumerate(times)], "seq bigint, time_stamp double")
    _, top, bounds = lateness.batch_summary(df, "seq", "time_stamp")
    got = [r.late for r in lateness.flag_late(df, "seq", "time_stamp", carried, allowed, bounds)
           .orderBy("seq").collect()]
    expected, best = [], carried
    for t in times:
        expected.append(best is not None and t < best - allowed)
        best = t if best is None else max(best, t)
    assert got == expected
    assert top == max(times)


@SETTINGS
@given(pairs=st.lists(st.tuples(st.sampled_from(["a", "b", "c"]),
                                st.one_of(st.none(), st.integers(min_value=-20, max_value=20))),
                      min_size=1, max_size=60))
def test_grouped_cdf_matches_direct_counts(spark, pairs):
    df = spark.createDataFrame(pairs, "g string, v bigint")
    got = sorted(tuple(r) for r in D.ecdf(df, "v", ["g"]).collect())
    expected = []
    for g in sorted({g for g, v in pairs if v is not None}):
        vs = sorted(v for gg, v in pairs if gg == g and v is not None)
        for v in sorted(set(vs)):
            cum = sum(1 for x in vs if x <= v)
            expected.append((g, v, vs.count(v), cum, cum / len(vs)))
    assert got == expected


@SETTINGS
@given(xs=st.lists(st.integers(min_value=-30, max_value=30), min_size=1, max_size=30),
       points=st.integers(min_value=2, max_value=40), chunk=st.integers(min_value=1, max_value=12))
def test_grid_cdf_matches_direct_counts(spark, xs, points, chunk):
    got = sorted(tuple(r) for r in D.grid_ecdf(frame(spark, xs), "v", points, chunk=chunk).collect())
    lo, hi, n = min(xs), max(xs), len(xs)
    expected = []
    for i in range(points):
        share = 1.0 if lo == hi else sum(1 for v in xs if (v - lo) * (points - 1) <= i * (hi - lo)) / n
        expected.append((i, lo + i * (hi - lo) / (points - 1), share))
    assert [(i, c) for i, _, c in got] == [(i, c) for i, _, c in expected]
    assert all(math.isclose(a, b, abs_tol=1e-9) for (_, a, _), (_, b, _) in zip(got, expected))


@SETTINGS
@given(pairs=st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(min_value=-9, max_value=9)),
                      min_size=1, max_size=40))
def test_exact_percentiles_match_numpy(spark, pairs):
    import numpy as np

    df = spark.createDataFrame(pairs, "g string, v bigint")
    cum = D.with_cumulative(D.frequencies(df, "v", ["g"]), ["g"])
    got = {r.g: r for r in D.exact_percentiles(cum, [5, 25, 50, 75, 95], ["g"]).collect()}
    for g in {g for g, _ in pairs}:
        vs = np.array([v for gg, v in pairs if gg == g], dtype=float)
        assert got[g].n == len(vs)
        for p in (5, 25, 50, 75, 95):
            assert math.isclose(getattr(got[g], f"p{p}"), float(np.percentile(vs, p)), abs_tol=1e-9)

"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

import math

import pytest

from fleetlens.plans import containers, durations, spread
from fleetlens.plans.fleet import MACHINE_COHORTS_SQL
from fleetlens.plans.utilization import MACHINE_HOURLY_SQL
from tests.conftest import data_dir, duckdb_rows


def _within_rank(value, ordered, p, e):
    n = len(ordered)
    lo = min(max(math.floor((p - e) * n), 1), n)
    hi = min(max(math.ceil((p + e) * n), 1), n)
    return ordered[lo - 1] <= value <= ordered[hi - 1] and value in set(ordered)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_duration_quantiles_rank_error(spark, scale):
    folder = data_dir(scale)
    _, exact = duckdb_rows(folder, f"SELECT level, duration FROM ({durations.DURATIONS_BY_LEVEL_SQL})")
    per_level = {}
    for level, d in exact:
        per_level.setdefault(level, []).append(d)
    got = durations.approx_duration_quantiles(spark, folder).collect()
    assert {r.level for r in got} == set(per_level)
    for r in got:
        ordered = sorted(per_level[r.level])
        assert r.n == len(ordered)
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99), (0.999, r.p999)):
            assert _within_rank(v, ordered, p, durations.APPROX_RANK_ERROR), (r.level, p, v)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cohort_quantiles_rank_error(spark, scale):
    folder = data_dir(scale)
    sql = f"""SELECT c.cohort, m.metric, m.value FROM ({MACHINE_HOURLY_SQL}) h
              JOIN ({MACHINE_COHORTS_SQL}) c ON h.machine_id = c.machine_id,
              LATERAL (SELECT 'cpu' AS metric, h.cpu AS value UNION ALL SELECT 'mem', h.mem
                       UNION ALL SELECT 'mpki', h.mpki) m WHERE m.value IS NOT NULL"""
    _, exact = duckdb_rows(folder, sql)
    groups = {}
    for cohort, metric, v in exact:
        groups.setdefault((cohort, metric), []).append(v)
    got = spread.approx_cohort_quantiles(spark, folder).collect()
    assert {(r.cohort, r.metric) for r in got} == set(groups)
    for r in got:
        ordered = sorted(groups[(r.cohort, r.metric)])
        assert r.n == len(ordered)
        for p, v in ((0.05, r.p05), (0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.95, r.p95)):
            assert _within_rank(v, ordered, p, spread.APPROX_RANK_ERROR), (r.cohort, r.metric, p, v)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_containers_error(spark, scale):
    folder = data_dir(scale)
    _, exact = duckdb_rows(folder, "SELECT app_du, count(DISTINCT container_id) FROM container_meta "
                                   "WHERE app_du IS NOT NULL GROUP BY app_du")
    truth = dict(exact)
    got = {r.app_du: r.containers for r in containers.approx_containers_per_app(spark, folder).collect()}
    assert set(got) == set(truth)
    errors = [abs(got[a] - t) / max(t, 1) for a, t in truth.items()]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_utilization_matrix_matches_pivot(spark, scale):
    from fleetlens.plans import utilization

    folder = data_dir(scale)
    _, cells = duckdb_rows(folder, f"SELECT machine_num, bucket, cpu FROM ({utilization.MACHINE_BUCKET_AVG_SQL})")
    buckets = sorted({b for _, b, _ in cells})
    grid = {}
    for m, b, v in cells:
        grid.setdefault(m, {})[b] = v
    df = utilization.utilization_matrix(spark, folder)
    assert df.columns == ["machine_num"] + [str(b) for b in buckets]
    got = {r[0]: list(r[1:]) for r in df.collect()}
    assert set(got) == set(grid)
    for m, row in got.items():
        expected = [grid[m].get(b) for b in buckets]
        assert all((a is None and e is None) or (a is not None and e is not None and math.isclose(a, e))
                   for a, e in zip(row, expected))

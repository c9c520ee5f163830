"""Every report with a SQL restatement gives the same rows as that SQL run in DuckDB."""

from __future__ import annotations

import importlib
import os
import tempfile

import pytest

from tests.conftest import assert_same_rows, data_dir, duckdb_rows, spark_rows

MODULES = ["fleet", "utilization", "containers", "durations", "spread", "ingest", "capacity", "reliability"]
# Reports whose output is too large to collect; they are compared inside DuckDB.
LARGE = {"duration_cdf_grid"}


def _cases():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"fleetlens.plans.{m}")
        for name in sorted(dir(mod)):
            if not name.endswith("_SQL") or name.startswith("_"):
                continue
            fn = getattr(mod, name[:-4].lower(), None)
            if fn is not None:
                out.append(pytest.param(fn, getattr(mod, name), id=fn.__name__))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("report,sql", _cases())
def test_report_matches_sql(spark, report, sql, scale):
    folder = data_dir(scale)
    df = report(spark, folder)
    if report.__name__ in LARGE:
        import duckdb

        out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "result")
        df.write.parquet(out)
        con = duckdb.connect()
        for t in ("batch_task", "batch_instance"):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
        con.execute(f"CREATE TABLE e AS {sql}")
        con.execute(f"CREATE TABLE a AS SELECT * FROM read_parquet('{out}/*.parquet')")
        counts = con.execute("SELECT (SELECT count(*) FROM a), (SELECT count(*) FROM e)").fetchall()[0]
        assert counts[0] == counts[1]
        bad = con.execute(
            "SELECT count(*) FROM a FULL JOIN e USING (level, i) WHERE a.x IS NULL OR e.x IS NULL "
            "OR abs(a.x - e.x) > 1e-9 * greatest(1, abs(e.x)) OR abs(a.cdf - e.cdf) > 1e-12").fetchall()
        assert bad[0][0] == 0
        return
    cols, expected = duckdb_rows(folder, sql)
    assert cols == df.columns
    assert_same_rows(spark_rows(df), expected)

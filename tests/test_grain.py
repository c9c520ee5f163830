"""Box summaries at the raw-sample grain agree with the same statistics in SQL."""

from __future__ import annotations

import pytest

from fleetlens.plans import spread
from fleetlens.plans.fleet import MACHINE_COHORTS_SQL
from tests.conftest import assert_same_rows, data_dir, duckdb_rows, spark_rows

RAW_VALUES = f"""
SELECT c.cohort, m.metric, m.value FROM machine_usage u
JOIN ({MACHINE_COHORTS_SQL}) c ON u.machine_id = c.machine_id,
LATERAL (SELECT 'cpu' AS metric, CAST(u.cpu_util_percent AS DOUBLE) AS value
         UNION ALL SELECT 'mem', CAST(u.mem_util_percent AS DOUBLE)
         UNION ALL SELECT 'mpki', CAST(u.mkpi AS DOUBLE)) m
WHERE m.value IS NOT NULL
"""


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_sample_grain_matches_sql(spark, scale):
    folder = data_dir(scale)
    df = spread.cohort_box(spark, folder, spread.SAMPLE_GRAIN)
    cols, expected = duckdb_rows(folder, spread._box_sql(RAW_VALUES, ("mpki",)) + "SELECT * FROM w")
    assert cols == df.columns
    assert_same_rows(spark_rows(df), expected)


def test_unknown_grain(spark):
    with pytest.raises(ValueError):
        spread.cohort_values(spark, data_dir("sf0.001"), "weekly")

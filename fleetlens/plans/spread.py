"""Reports on the spread of utilization: histograms, densities, bands and box summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import distributions as D
from fleetlens.operators import utilization as U
from fleetlens.plans.common import load, staged_cohorts
from fleetlens.plans.fleet import MACHINE_COHORTS_SQL
from fleetlens.plans.utilization import CLUSTER_BUCKET_AVG_SQL, MACHINE_HOURLY_SQL
from fleetlens.sources.staging import run_folder, stage_parquet

# Histogram bins per metric of the fleet quarter-hour utilization.
HISTOGRAM_BINS = {"cpu": 5, "mem": 7}
# Points of the kernel density curve.
DENSITY_POINTS = 100
# Width of a utilization band, in percentage points.
BAND_WIDTH = 10
# Percentiles reported by the approximate cohort summary, and its allowed rank error.
APPROX_PERCENTILES = (5, 25, 50, 75, 95)
APPROX_RANK_ERROR = 0.01

# Observation grains of the cohort box summaries.
MACHINE_HOUR_GRAIN, SAMPLE_GRAIN, MIXED_GRAIN = "machine_hour", "sample", "mixed"

_CLUSTER_VALUES = f"""
SELECT 'cpu' AS metric, cpu AS value FROM ({CLUSTER_BUCKET_AVG_SQL}) WHERE cpu IS NOT NULL
UNION ALL SELECT 'mem', mem FROM ({CLUSTER_BUCKET_AVG_SQL}) WHERE mem IS NOT NULL
"""

UTILIZATION_HISTOGRAM_SQL = f"""
WITH v AS ({_CLUSTER_VALUES}),
s0 AS (SELECT metric, count(*) AS n, min(value) AS mn, max(value) AS mx,
              CASE metric WHEN 'cpu' THEN {HISTOGRAM_BINS['cpu']} ELSE {HISTOGRAM_BINS['mem']} END AS b
       FROM v GROUP BY metric),
s AS (SELECT metric, n, b, CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo,
             CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi FROM s0),
c AS (SELECT v.metric, least(s.b - 1, CAST(floor((v.value - s.lo) * s.b / (s.hi - s.lo)) AS BIGINT)) AS bin,
             count(*) AS k FROM v JOIN s ON v.metric = s.metric GROUP BY 1, 2),
bins AS (SELECT s.*, CAST(r.bin AS BIGINT) AS bin FROM s, LATERAL (SELECT range AS bin FROM range(0, s.b)) r)
SELECT bins.metric, bins.bin, bins.lo + bins.bin * ((bins.hi - bins.lo) / bins.b) AS lo,
       bins.lo + (bins.bin + 1) * ((bins.hi - bins.lo) / bins.b) AS hi,
       CAST(coalesce(c.k, 0) AS BIGINT) AS n, coalesce(c.k, 0) / bins.n AS fraction,
       coalesce(c.k, 0) / (bins.n * ((bins.hi - bins.lo) / bins.b)) AS density
FROM bins LEFT JOIN c ON bins.metric = c.metric AND bins.bin = c.bin
"""

UTILIZATION_DENSITY_SQL = f"""
WITH v AS ({_CLUSTER_VALUES}),
s AS (SELECT metric, count(*) AS n, min(value) AS mn, max(value) AS mx,
             stddev_samp(value) * pow(count(*), -0.2) AS h FROM v GROUP BY metric),
g AS (SELECT s.*, CAST(r.i AS BIGINT) AS i,
             (s.mn - 3 * s.h) + r.i * (s.mx - s.mn + 6 * s.h) / {DENSITY_POINTS - 1} AS x
      FROM s, LATERAL (SELECT range AS i FROM range(0, {DENSITY_POINTS})) r WHERE s.n >= 2 AND s.h > 0)
SELECT g.metric, g.i, g.x,
       sum(exp(-(((g.x - v.value) / g.h) * ((g.x - v.value) / g.h)) / 2)) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM g JOIN v ON g.metric = v.metric GROUP BY g.metric, g.i, g.x, g.n, g.h
"""

UTILIZATION_BANDS_SQL = f"""
SELECT metric, CAST(floor(value / {BAND_WIDTH}) * {BAND_WIDTH} AS BIGINT) AS band, CAST(count(*) AS BIGINT) AS n,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY metric) AS percent
FROM ({_CLUSTER_VALUES}) GROUP BY 1, 2
"""

_COHORT_HOURLY_VALUES = f"""
SELECT c.cohort, m.metric, m.value FROM ({MACHINE_HOURLY_SQL}) h
JOIN ({MACHINE_COHORTS_SQL}) c ON h.machine_id = c.machine_id,
LATERAL (SELECT 'cpu' AS metric, h.cpu AS value UNION ALL SELECT 'mem', h.mem
         UNION ALL SELECT 'mpki', h.mpki) m
WHERE m.value IS NOT NULL
"""


def _box_sql(values: str, tukey_metrics: tuple[str, ...]) -> str:
    tukey = ", ".join(f"'{m}'" for m in tukey_metrics) or "NULL"
    return f"""
WITH v AS ({values}),
q AS (SELECT cohort, metric, CAST(count(*) AS BIGINT) AS n, quantile_cont(value, 0.05) AS p5,
             quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3, quantile_cont(value, 0.95) AS p95
      FROM v GROUP BY 1, 2),
f AS (SELECT *, CASE WHEN metric IN ({tukey}) THEN q1 - 1.5 * (q3 - q1) ELSE p5 END AS flo,
                CASE WHEN metric IN ({tukey}) THEN q3 + 1.5 * (q3 - q1) ELSE p95 END AS fhi FROM q),
w AS (SELECT f.cohort, f.metric, f.n, f.q1, f.median, f.q3,
             least(min(v.value) FILTER (WHERE v.value >= f.flo), f.q1) AS whisker_lo,
             greatest(max(v.value) FILTER (WHERE v.value <= f.fhi), f.q3) AS whisker_hi
      FROM f JOIN v ON f.cohort = v.cohort AND f.metric = v.metric
      GROUP BY f.cohort, f.metric, f.n, f.q1, f.median, f.q3)
"""


COHORT_BOX_CPU_MEM_SQL = _box_sql(
    f"SELECT * FROM ({_COHORT_HOURLY_VALUES}) WHERE metric IN ('cpu', 'mem')", ()) + "SELECT * FROM w"
COHORT_BOX_MPKI_SQL = _box_sql(
    f"SELECT * FROM ({_COHORT_HOURLY_VALUES}) WHERE metric = 'mpki'", ("mpki",)) + "SELECT * FROM w"
COHORT_BOX_OUTLIERS_SQL = _box_sql(_COHORT_HOURLY_VALUES, ("mpki",)) + """
SELECT v.cohort, v.metric, v.value, CASE WHEN v.value < w.whisker_lo THEN 'low' ELSE 'high' END AS side,
       CAST(count(*) AS BIGINT) AS n
FROM v JOIN w ON v.cohort = w.cohort AND v.metric = w.metric
WHERE v.value < w.whisker_lo OR v.value > w.whisker_hi GROUP BY 1, 2, 3, 4
"""

_MIXED_VALUES = f"""
SELECT * FROM ({_COHORT_HOURLY_VALUES}) WHERE cohort = 'colocated'
UNION ALL
SELECT c.cohort, m.metric, m.value FROM machine_usage u
JOIN ({MACHINE_COHORTS_SQL}) c ON u.machine_id = c.machine_id,
LATERAL (SELECT 'cpu' AS metric, CAST(u.cpu_util_percent AS DOUBLE) AS value
         UNION ALL SELECT 'mem', CAST(u.mem_util_percent AS DOUBLE)
         UNION ALL SELECT 'mpki', CAST(u.mkpi AS DOUBLE)) m
WHERE c.cohort <> 'colocated' AND m.value IS NOT NULL
"""
COHORT_BOX_MIXED_GRAIN_SQL = _box_sql(_MIXED_VALUES, ("mpki",)) + "SELECT * FROM w"


def fleet_values(machine_usage: DataFrame) -> DataFrame:
    """(metric, value): the fleet's quarter-hour CPU and memory means."""
    cluster = U.cluster_bucket_avg(U.machine_bucket_avg(U.machine_samples_15m(machine_usage)))
    return U.metric_values(cluster, ["cpu", "mem"])


def _cluster_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet_values(*load(spark, data_dir, "machine_usage"))


def utilization_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width histograms of fleet quarter-hour CPU (5 bins) and memory (7 bins)."""
    bins = F.lit(None).cast("bigint")
    for metric, b in HISTOGRAM_BINS.items():
        bins = F.when(F.col("metric") == F.lit(metric), F.lit(b)).otherwise(bins)
    values = _cluster_values(spark, data_dir).withColumn("bins", bins)
    return D.histogram(values, "value", "bins", ["metric"])


def utilization_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density curves of fleet quarter-hour CPU and memory."""
    return D.kernel_density(_cluster_values(spark, data_dir), "value", DENSITY_POINTS, ["metric"])


def utilization_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of quarter-hours the fleet spends in each 10-point utilization band."""
    return D.band_shares(_cluster_values(spark, data_dir), "value", BAND_WIDTH, ["metric"])


def _box(values: DataFrame, tukey_metrics: tuple[str, ...],
         weight_col: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Frequency table and box summary per (cohort, metric); Tukey fences for ``tukey_metrics``."""
    by = ["cohort", "metric"]
    spark = values.sparkSession
    freq = stage_parquet(D.frequencies(values, "value", by, weight_col=weight_col),
                         run_folder(spark, "cohort_values"))
    cum = stage_parquet(D.with_cumulative(freq, by),
                        run_folder(spark, "cohort_value_counts"))
    is_tukey = F.col("metric").isin(*tukey_metrics) if tukey_metrics else F.lit(False)
    box = D.box_summary(cum.where(~is_tukey), by, D.PERCENTILE_FENCES)
    if tukey_metrics:
        box = box.unionByName(D.box_summary(cum.where(is_tukey), by, D.TUKEY_FENCES))
    return cum, box


def cohort_box_cpu_mem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box summary of machine-hour CPU and memory per cohort, whiskers at the 5th/95th percentiles."""
    _, box = _box(cohort_values(spark, data_dir, metrics=("cpu", "mem")), (), weight_col="w")
    return box


def cohort_box_mpki(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box summary of machine-hour MPKI per cohort, with Tukey (1.5 IQR) whiskers."""
    _, box = _box(cohort_values(spark, data_dir, metrics=("mpki",)), ("mpki",), weight_col="w")
    return box


def cohort_box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct machine-hour observations beyond the box whiskers, per cohort and metric."""
    cum, box = _box(cohort_values(spark, data_dir), ("mpki",), weight_col="w")
    return D.box_outliers(cum, box, ["cohort", "metric"])


def cohort_values(spark: SparkSession, data_dir: str, grain: str = MACHINE_HOUR_GRAIN,
                  metrics: tuple[str, ...] = ("cpu", "mem", "mpki")) -> DataFrame:
    """(cohort, metric, value, w): CPU, memory and MPKI observations per cohort, with counts.

    ``machine_hour`` observes machine-hour means, ``sample`` raw samples, and
    ``mixed`` machine-hour means for co-located machines and raw samples for the
    other cohorts.  Raw samples are first counted per machine, metric and
    value, so the join to the cohorts sees one row per distinct value of a
    machine however many samples it sent; ``w`` carries the count.
    """
    (mu,) = load(spark, data_dir, "machine_usage")
    if grain not in (MACHINE_HOUR_GRAIN, SAMPLE_GRAIN, MIXED_GRAIN):
        raise ValueError(f"unknown grain {grain!r}")
    cohorts = staged_cohorts(spark, data_dir)
    metrics = list(metrics)
    parts = []
    if grain in (MACHINE_HOUR_GRAIN, MIXED_GRAIN):
        hourly = U.machine_hourly(mu).join(cohorts, "machine_id")
        if grain == MIXED_GRAIN:
            hourly = hourly.where(F.col("cohort") == F.lit("colocated"))
        parts.append(U.metric_values(hourly, metrics, ("cohort",)).withColumn("w", F.lit(1).cast("bigint")))
    if grain in (SAMPLE_GRAIN, MIXED_GRAIN):
        raw = mu.select("machine_id", F.col("cpu_util_percent").alias("cpu"),
                        F.col("mem_util_percent").alias("mem"), F.col("mkpi").alias("mpki"))
        counts = U.metric_values(raw, metrics, ("machine_id",)).groupBy("machine_id", "metric", "value").agg(
            F.count("*").alias("w"))
        tagged = counts.join(cohorts, "machine_id")
        if grain == MIXED_GRAIN:
            tagged = tagged.where(F.col("cohort") != F.lit("colocated"))
        parts.append(tagged.select("cohort", "metric", "value", "w"))
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def cohort_box(spark: SparkSession, data_dir: str, grain: str = MACHINE_HOUR_GRAIN) -> DataFrame:
    """Box summaries per cohort and metric at a chosen grain (percentile fences for CPU and
    memory, Tukey fences for MPKI)."""
    _, box = _box(cohort_values(spark, data_dir, grain), ("mpki",), weight_col="w")
    return box


def cohort_box_mixed_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box summaries with machine-hour means for co-located machines, raw samples otherwise."""
    return cohort_box(spark, data_dir, MIXED_GRAIN)


def approx_cohort_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate machine-hour CPU, memory and MPKI percentiles per cohort, from quantile sketches."""
    values = cohort_values(spark, data_dir)
    q = D.approx_quantiles(values, "value", [p / 100 for p in APPROX_PERCENTILES], APPROX_RANK_ERROR,
                           ["cohort", "metric"])
    return q.select("cohort", "metric", "n",
                    *[F.col(f"q{i}").alias(f"p{p:02d}") for i, p in enumerate(APPROX_PERCENTILES)])

"""From delivered trace files to the points of every curve that is charted."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import containers as K
from fleetlens.operators import distributions as D
from fleetlens.operators import durations as R
from fleetlens.operators import utilization as U
from fleetlens.operators.cohorts import machine_cohorts
from fleetlens.plans.containers import size_distribution
from fleetlens.plans.spread import DENSITY_POINTS, fleet_values
from fleetlens.sources.delivery import load_trace, loaded_table
from fleetlens.sources.staging import run_folder, stage_parquet

# Columns that are drawn, and those that name a series of curves; other columns give no curve.
MEASURES = ("cpu", "mem", "mpki", "cpi", "cdf", "density", "used_cores", "request_cores", "limit_cores")
SERIES = ("cohort", "day_label", "level", "metric")


def curve_points(report: str, rows: DataFrame, x: str) -> DataFrame:
    """(report, series, measure, x, y) of every curve in a report, without points that lack a value."""
    series = next((F.col(c) for c in SERIES if c in rows.columns), F.lit("all"))
    measures = [m for m in MEASURES if m in rows.columns]
    pairs = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("y")) for m in measures]))
    return (rows.select(F.lit(report).alias("report"), series.alias("series"), F.col(x).cast("double").alias("x"), pairs.alias("p"))
            .select("report", "series", "p.measure", "x", "p.y").where("x is not null and y is not null"))


def chart_points(machine_usage: DataFrame, container_meta: DataFrame, container_usage: DataFrame,
                 batch_task: DataFrame, batch_instance: DataFrame) -> DataFrame:
    """(report, series, measure, point, x, y): the charted reports as numbered points by ascending x."""
    spark = machine_usage.sparkSession
    hourly = stage_parquet(U.machine_hourly(machine_usage), run_folder(spark, "machine_hourly"))
    lifetime = stage_parquet(K.container_lifetime_avg(container_usage), run_folder(spark, "container_lifetime"))
    durations = R.durations_by_level(R.job_duration(batch_task), R.task_duration(batch_task), R.instance_duration(batch_instance))
    curves = [
        ("cluster_hourly", U.cluster_hourly(hourly), "t_days"),
        ("cohort_hourly", U.cohort_hourly(hourly, machine_cohorts(container_meta, batch_instance)), "t_days"),
        ("container_fleet_hourly", K.container_fleet_hourly(K.container_hourly(container_usage)), "t_days"),
        ("daily_profile", U.daily_profile(machine_usage), "hour_of_day"),
        ("duration_cdf", D.ecdf(durations, "duration", ["level"]), "value"),
        ("app_size_cdf", size_distribution(container_meta), "x"),
        ("utilization_density", D.kernel_density(fleet_values(machine_usage), "value", DENSITY_POINTS, ["metric"]), "x"),
        ("request_tier_profile", K.request_tier_profile(K.container_request_tiers(container_meta), lifetime), "cpu_request"),
        ("cpu_used_vs_reserved", K.cpu_used_vs_reserved(lifetime, K.container_reservation(container_meta)), "container_num"),
    ]
    points = reduce(DataFrame.unionByName, [curve_points(*c) for c in curves]).withColumn("one", F.lit(1).cast("bigint"))
    placed = points.withColumn("place", F.struct("x", "y", F.monotonically_increasing_id()))  # also tells equal points apart
    numbered = D.prefix_sum(placed, ["report", "series", "measure"], "place", "one", "point")
    return numbered.select("report", "series", "measure", "point", "x", "y")


def charts_from_delivery(spark: SparkSession, sources: dict[str, str], destination: str) -> DataFrame:
    """Load trace files as ``load_trace`` does, and store the points of all charts at ``destination``.

    Machine samples without a machine or time are loaded but not charted.  A rerun replaces
    the tables and the points.
    """
    load_trace(spark, sources, f"{destination}/tables")
    mu, cm, cu, bt, bi = (loaded_table(spark, f"{destination}/tables", t) for t in (
        "machine_usage", "container_meta", "container_usage", "batch_task", "batch_instance"))
    usable = mu.where("machine_id is not null and time_stamp is not null").withColumnRenamed("mpki", "mkpi")
    return stage_parquet(chart_points(usable, cm, cu, bt, bi), f"{destination}/chart_points", replace=True)

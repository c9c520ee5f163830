"""Hourly CPU forecasts of machines, learned from their own past and the fleet's daily rhythm."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.distributions import attach_summary

DAY = 24
TRUST = (1, 4, 16, 64)  # candidates: days of a machine's own rhythm that weigh as much as the fleet's
RECENT = (0.0, 0.25, 0.5)  # candidates: weight of a machine's last day in its level
DIGITS = 6  # forecasts are rounded, so that the order in which Spark adds values can't show


def fitted_parts(training: DataFrame, last_hour: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What the model knows after ``last_hour``: levels of machines, the fleet's rhythm, machines' own rhythms.

    ``training`` has machine_id, hour and cpu.  The rhythm is the mean distance from a
    machine's level at each hour of the day.
    """
    recent = F.when(F.col("hour") > last_hour - DAY, F.col("cpu"))
    levels = training.groupBy("machine_id").agg(F.avg("cpu").alias("level"), F.coalesce(F.avg(recent), F.avg("cpu")).alias("recent"))
    apart = training.join(levels, "machine_id").select(
        "machine_id", F.pmod("hour", F.lit(DAY)).alias("clock"), (F.col("cpu") - F.col("level")).alias("apart"))
    own = apart.groupBy("machine_id", "clock").agg(F.sum("apart").alias("sum_apart"), F.count("*").alias("days"))
    fleet = own.groupBy("clock").agg((F.sum("sum_apart") / F.sum("days")).alias("rhythm"))
    return levels, fleet, own


def _with_parts(rows: DataFrame, parts: tuple[DataFrame, DataFrame, DataFrame]) -> DataFrame:
    levels, fleet, own = parts
    average = levels.agg(F.avg("level").alias("fleet_level"))
    known = (rows.withColumn("clock", F.pmod("hour", F.lit(DAY))).join(levels, "machine_id", "left")
             .join(F.broadcast(fleet), "clock", "left")  # one row for each hour of the day
             .join(own, ["machine_id", "clock"], "left"))
    return attach_summary(known, average)


def _predicted(trust: float, recent: float) -> Column:
    level = F.coalesce(F.col("recent") * recent + F.col("level") * (1 - recent), F.col("fleet_level"), F.lit(0.0))
    rhythm = F.coalesce("rhythm", F.lit(0.0))
    own = F.coalesce((F.col("sum_apart") + rhythm * trust) / (F.col("days") + trust), rhythm)
    return F.round(F.least(F.greatest(level + own, F.lit(0.0)), F.lit(100.0)), DIGITS)


def choose_weights(training: DataFrame, last_hour: int) -> tuple[float, float]:
    """The candidates with the least mean error when the last training day is forecast from those before it."""
    earlier = last_hour - DAY
    tried = _with_parts(training.where(F.col("hour") > earlier), fitted_parts(training.where(F.col("hour") <= earlier), earlier))
    options = [(t, r) for t in TRUST for r in RECENT]
    errors = tried.agg(*[F.round(F.avg(F.abs(_predicted(t, r) - F.col("cpu"))), DIGITS).alias(f"e{i}")
                         for i, (t, r) in enumerate(options)]).first()
    return min(zip((float("inf") if e is None else e for e in errors), options))[1]


def forecast_cpu(hourly: DataFrame, first_hour: int, hours: int = DAY) -> DataFrame:
    """Forecast each machine-hour from ``first_hour`` on, from the hours 0 to ``first_hour`` - 1.

    ``hourly`` has machine_id, hour and cpu.  Returns machine_id, hour, the actual mean, a
    baseline (the machine's plain mean so far, or the mean of all rows if it has none) and the
    prediction.  A machine's level and daily rhythm are learned from its own past, the latter
    drawn to the fleet's rhythm the fewer days it has; how far, and how much its last day
    counts, is chosen on the last training day.  No value from ``first_hour`` on is used
    for a prediction.  Without any training rows the prediction is 0 and the baseline null.
    """
    values = hourly.where(F.col("cpu").isNotNull() & F.col("machine_id").isNotNull()).select("machine_id", "hour", "cpu")
    training = values.where((F.col("hour") >= 0) & (F.col("hour") < first_hour))
    trust, recent = choose_weights(training, first_hour - 1)
    wanted = values.where((F.col("hour") >= first_hour) & (F.col("hour") < first_hour + hours))
    overall = training.agg(F.avg("cpu").alias("overall"))
    return (attach_summary(_with_parts(wanted, fitted_parts(training, first_hour - 1)), overall)
            .select("machine_id", "hour", F.col("cpu").alias("actual"), F.coalesce("level", "overall").alias("baseline"),
                    _predicted(trust, recent).alias("predicted")))

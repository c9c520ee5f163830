"""Scalar column expressions shared by the operators (all JVM-side, codegen friendly)."""

from fleetlens.functions.columns import (
    bucket_to_days,
    day_label,
    elapsed_seconds,
    hour_of_day,
    misses_per_instruction,
    parse_entity_id,
    parse_strict_double,
    parse_strict_long,
    time_bucket,
    to_cores,
    used_cores,
    value_band,
)

__all__ = [
    "bucket_to_days", "day_label", "elapsed_seconds", "hour_of_day",
    "misses_per_instruction", "parse_entity_id", "parse_strict_double",
    "parse_strict_long", "time_bucket", "to_cores", "used_cores", "value_band",
]

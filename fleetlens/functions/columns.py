"""Column expressions for ids, time buckets and unit conversions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  Spark runs with ANSI mode on by default, so parsing uses
``try_cast`` behind a strict pattern: malformed text becomes null instead of
failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_QUARTER_HOUR = 900
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400
QUARTER_HOURS_PER_DAY = 96

_LONG_PATTERN = r"^[+-]?[0-9]+$"
_DOUBLE_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"
_DIGITS_PATTERN = r"^[0-9]+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_strict_long(text: str | Column) -> Column:
    """An optional sign and decimal digits within 64-bit range, else null."""
    t = _col(text)
    return F.when(t.rlike(_LONG_PATTERN), t.try_cast("bigint"))


def parse_strict_double(text: str | Column) -> Column:
    """A plain decimal number (optionally with an exponent), else null."""
    t = _col(text)
    return F.when(t.rlike(_DOUBLE_PATTERN), t.try_cast("double"))


def parse_entity_id(entity_id: str | Column) -> Column:
    """Numeric part of an id such as ``m_967``: the text after the two-character prefix.

    Null when that rest is not plain digits or does not fit a long.
    """
    rest = F.substring(_col(entity_id), 3, 1 << 30)
    return F.when(rest.rlike(_DIGITS_PATTERN), rest.try_cast("bigint"))


def time_bucket(seconds: str | Column, width: int) -> Column:
    """Index of the ``width``-second bucket holding a time in seconds from trace start."""
    return F.floor(_col(seconds) / F.lit(width)).cast("bigint")


def bucket_to_days(index: str | Column, per_day: int) -> Column:
    """Fractional days of a bucket index, with ``per_day`` buckets per day."""
    return _col(index).cast("double") / F.lit(float(per_day))


def hour_of_day(quarter_hour: str | Column) -> Column:
    """Position of a quarter-hour bucket within its day, 0 to 23.75."""
    return F.pmod(_col(quarter_hour), F.lit(QUARTER_HOURS_PER_DAY)).cast("double") / F.lit(4.0)


def day_label(day: str | Column) -> Column:
    """Label such as ``day-3`` for a 0-based day index."""
    return F.concat(F.lit("day-"), _col(day).cast("string"))


def to_cores(hundredths: str | Column) -> Column:
    """CPU request or limit in cores; the raw unit is a hundredth of a core."""
    return _col(hundredths).cast("double") / F.lit(100.0)


def used_cores(percent: str | Column, request_cores: str | Column) -> Column:
    """Cores in use, given utilization relative to the request and the requested cores."""
    return _col(percent) * _col(request_cores) / F.lit(100.0)


def elapsed_seconds(start: str | Column, end: str | Column) -> Column:
    """Signed run time of one record; unfinished records (end 0) give a negative value."""
    return _col(end) - _col(start)


def misses_per_instruction(mpki: str | Column) -> Column:
    """Cache misses per instruction from misses per thousand instructions."""
    return _col(mpki) / F.lit(1000.0)


def value_band(value: str | Column, width: int = 10) -> Column:
    """Lower edge of the fixed-width band holding a value (100 is a band of its own)."""
    return (F.floor(_col(value) / F.lit(width)) * F.lit(width)).cast("bigint")

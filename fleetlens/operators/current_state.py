"""Current-state tables from time-stamped history, kept up to date by merging.

The latest record of a key is the greatest struct of its ordering columns, so
the reduction is an ordinary ``max`` aggregate: it is associative, runs as a
partial aggregate on the map side, and a key with a very large history costs
one partial row per partition.  The result does not depend on arrival order,
and repeated records change nothing, which is what makes merging a new batch
of records into the stored table safe to redo after a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[str],
                   columns: list[str] | None = None, require: list[str] | None = None) -> DataFrame:
    """One row per key: the record greatest by ``order`` (compared left to right).

    Nulls compare lowest and text compares in byte order.  ``require`` names
    columns that must be non-null for a record to count; rows with a null key
    are left out.  ``columns`` is the output column order (keys first by default).
    """
    columns = columns or keys + [c for c in df.columns if c not in keys]
    rest = [c for c in columns if c not in keys]
    ordering = order + [c for c in rest if c not in order]
    cond = F.lit(True)
    for c in keys + list(require or []):
        cond = cond & F.col(c).isNotNull()
    best = df.where(cond).groupBy(*keys).agg(F.max(F.struct(*ordering)).alias("_best"))
    return best.select(*[F.col(c) if c in keys else F.col(f"_best.{c}").alias(c) for c in columns])


def merge_latest(current: DataFrame | None, updates: DataFrame, keys: list[str], order: list[str],
                 columns: list[str] | None = None, require: list[str] | None = None) -> DataFrame:
    """Fold ``updates`` into a stored current-state table (``None`` for an empty one)."""
    cols = columns or (current.columns if current is not None else None)
    if current is None:
        return latest_per_key(updates, keys, order, cols, require)
    both = current.unionByName(updates.select(current.columns))
    return latest_per_key(both, keys, order, cols, require)


MACHINE_STATUS_ORDER = ["time_stamp", "status", "cpu_num", "mem_size"]
CONTAINER_STATE_ORDER = ["time_stamp", "status", "cpu_request", "cpu_limit", "machine_id",
                         "app_du", "mem_size"]


def machine_current_status(machine_meta: DataFrame) -> DataFrame:
    """Latest status record of each machine; ties go to the greater status, cores, memory."""
    cols = ["machine_id", "time_stamp", "cpu_num", "mem_size", "status"]
    return latest_per_key(machine_meta.select(*cols), ["machine_id"], MACHINE_STATUS_ORDER, cols,
                          require=["time_stamp"])


def machine_failure_domains(machine_meta: DataFrame) -> DataFrame:
    """(machine_id, failure_domain_1) from each machine's latest status record."""
    cols = ["machine_id", "time_stamp", "status", "cpu_num", "mem_size", "failure_domain_1"]
    latest = latest_per_key(machine_meta.select(*cols), ["machine_id"], MACHINE_STATUS_ORDER, cols,
                            require=["time_stamp"])
    return latest.select("machine_id", "failure_domain_1")


def container_current_state(container_meta: DataFrame) -> DataFrame:
    """Latest placement, service, status and reservation of each container."""
    cols = ["container_id", "machine_id", "app_du", "time_stamp", "status", "cpu_request",
            "cpu_limit", "mem_size"]
    return latest_per_key(container_meta.select(*cols), ["container_id"], CONTAINER_STATE_ORDER,
                          cols, require=["time_stamp"])

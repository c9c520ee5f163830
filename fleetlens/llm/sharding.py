"""Sharding documents along a Hilbert curve through their metadata.

Each metadata column is cut into quantile steps, which places a document in a cell
of a small grid.  The Hilbert curve visits neighbouring cells one after another, so
runs cut from that order hold narrow ranges of every column at once, and a reader
can skip most shards whichever column it filters on.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.ordering import stage, with_running_total

SHARDS = 40
GRID_BITS = 5
ROW_BYTES = 16  # what a row takes besides its text


def _ordinals(docs: DataFrame, columns: list[str]) -> list[Column]:
    """A number for each column that rises with its values.

    A string counts by the seven bytes after the prefix that all its values share.
    """
    strings = [c for c in columns if isinstance(docs.schema[c].dataType, T.StringType)]
    ends = docs.agg(*[f(F.col(f"`{c}`")).alias(f"{n}{i}") for i, c in enumerate(strings)
                      for n, f in (("min", F.min), ("max", F.max))]).first() if strings else {}
    out = []
    for c in columns:
        value = F.col(f"`{c}`")
        if c in strings:
            i = strings.index(c)
            shared = len(os.path.commonprefix([(ends[f"{n}{i}"] or "").encode() for n in ("min", "max")]))
            tail = F.hex(F.substring(F.encode(value, "UTF-8"), shared + 1, 7))
            value = F.conv(F.rpad(tail, 14, "0"), 16, 10)
        out.append(F.coalesce(value.cast("double"), F.lit(-1.0)))
    return out


def hilbert_index(cell: Column, dimensions: int, bits: int) -> Column:
    """Place on the Hilbert curve of a cell, given as an array of ``bits``-bit coordinates."""
    levels = F.array(*[F.lit(1 << b).cast("bigint") for b in range(bits - 1, 0, -1)])
    axes = F.array(*[F.lit(i) for i in range(dimensions)])

    def turn(point: Column, level: Column, axis: Column) -> Column:
        """Reflect or swap the lower bits of the first axis, by this axis's bit at this level."""
        low, first, own = level - 1, point[0], point[axis]
        swap = first.bitwiseXOR(own).bitwiseAND(low)
        upper = own.bitwiseAND(level) != 0
        return F.transform(point, lambda x, k: F.when(upper, F.when(k == 0, x.bitwiseXOR(low)).otherwise(x))
                           .when((k == 0) | (k == axis), x.bitwiseXOR(F.when(axis == 0, F.lit(0)).otherwise(swap)))
                           .otherwise(x))

    point = F.aggregate(levels, cell, lambda p, q: F.aggregate(axes, p, lambda r, i: turn(r, q, i)))
    # Gray code: each axis takes in the one before it; the last one's bits then flip all lower bits.
    gray = F.aggregate(axes, F.array().cast("array<bigint>"), lambda done, i: F.concat(done, F.array(
        F.when(i == 0, point[0]).otherwise(point[i].bitwiseXOR(F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0)))))))
    flip = F.aggregate(levels, F.lit(0).cast("bigint"), lambda t, q: F.when(
        gray[dimensions - 1].bitwiseAND(q) != 0, t.bitwiseXOR(q - 1)).otherwise(t))
    # Interleave the bits, highest first.
    places = F.sequence(F.lit(bits * dimensions - 1), F.lit(0), F.lit(-1))
    axis = lambda b: F.lit(dimensions - 1) - b % dimensions
    return F.aggregate(places, F.lit(0).cast("bigint"), lambda t, b: t * 2 + F.getbit(
        gray[axis(b)].bitwiseXOR(flip), F.floor(b / dimensions).cast("int")))


def shard_documents(docs: DataFrame, shards: int = SHARDS, by: tuple[str, ...] = ("source", "lang"),
                    bits: int = GRID_BITS) -> DataFrame:
    """Deal documents into ``shards`` runs of the Hilbert order, with counts at most one apart.

    The grid's dimensions are the columns ``by`` and the text's size.  Returns doc_id,
    size (UTF-8 bytes of the text plus ROW_BYTES; a null text has none), text_crc32,
    curve (the place on the curve), shard and slot (gapless from 0 in each shard).
    Within a cell equal texts stay side by side, then doc_id decides.  A null counts as
    the least value of its column.  Columns not in ``by`` are ignored.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + ROW_BYTES
    axes = [*_ordinals(docs, list(by)), size.cast("double")]
    cuts = [i / (1 << bits) for i in range(1, 1 << bits)]
    steps = docs.agg(*[F.percentile_approx(a, cuts, 10_000).alias(f"axis{i}") for i, a in enumerate(axes)]).first()
    cell = F.array(*[
        F.size(F.filter(F.array(*[F.lit(x) for x in sorted(set(steps[f"axis{i}"] or [0.0]))]), lambda x: x <= a))
        .cast("bigint") for i, a in enumerate(axes)])
    text = F.coalesce("text", F.lit(""))
    rows = stage(docs.select("doc_id", size.alias("size"), F.crc32(text).alias("text_crc32"),
                             F.xxhash64(text).alias("text_hash"), cell.alias("cell")), "shard-cells")
    # The curve is followed once for each cell that holds documents, not for each document.
    curve = stage(rows.select("cell").distinct().withColumn("curve", hilbert_index(F.col("cell"), len(axes), bits)), "shard-curve")
    few = bits * len(axes) <= 15  # 32,768 cells at most
    placed = rows.join(F.broadcast(curve) if few else curve, "cell").drop("cell")
    ranked = with_running_total(placed, ["curve", "text_hash", "doc_id"], F.lit(1).cast("bigint"), "place")
    total = docs.count()
    shard = F.expr(f"(((place + 1) * {shards} - 1) div {total or 1})")
    first = F.expr(f"((shard * {total}) div {shards})")
    return (ranked.withColumn("shard", shard.cast("int")).withColumn("slot", F.col("place") - first)
            .select("doc_id", "size", "text_crc32", "curve", "shard", "slot"))


def write_shards(docs: DataFrame, dealt: DataFrame, path: str) -> None:
    """Write each shard's documents in curve order to a folder of its own under ``path``."""
    (docs.join(dealt.select("doc_id", "shard", "slot"), "doc_id")
     .repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal the documents table into 40 shards of equal row counts for multi-column pruning."""
    dealt = shard_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"), "curve")

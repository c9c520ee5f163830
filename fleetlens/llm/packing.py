"""Packing documents into training sequences of a fixed length.

The packer follows the sum-of-squares rule: it counts the open sequences for
each amount of free room and puts a piece where the sum of the squared counts
comes out smallest.  That keeps many different gaps open, so later pieces find
one that they fill exactly.  Short pieces come last, longest first, and close
the gaps that are left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm import tokens
from fleetlens.llm.ordering import stage

SEQUENCE_TOKENS = 4096
GROUP_PIECES = 50_000  # pieces packed together; wasted room per group is a few sequences at most


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, placed in the given order."""
    counts = np.zeros(capacity + 1, np.int64)  # open sequences by free room
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence = np.empty(len(lengths), np.int64)
    offset = np.empty(len(lengths), np.int64)
    opened = 0
    for i, size in enumerate(lengths.tolist()):
        # Moving a sequence from room g to g - size changes the sum of squares by
        # 2 * (counts[g - size] - counts[g]) + 2; room 0 is closed and doesn't count.
        change = 2 * (counts[:capacity - size] - counts[size:capacity]) + 2
        if size < capacity:
            change[0] = 1 - 2 * counts[size]
            change[counts[size:capacity] == 0] = np.iinfo(np.int64).max
            best = int(change.argmin())
            fresh = 2 * int(counts[capacity - size]) + 1
            if change[best] <= fresh:
                room = best + size
                counts[room] -= 1
                sequence[i] = waiting[room].pop()
                offset[i] = capacity - room
                if best:
                    counts[best] += 1
                    waiting[best].append(sequence[i])
                continue
            counts[capacity - size] += 1
            waiting[capacity - size].append(opened)
        sequence[i], offset[i] = opened, 0
        opened += 1
    return sequence, offset


def cut_documents(docs: DataFrame, capacity: int = SEQUENCE_TOKENS, end_id: int = 1,
                  tokenizer: str | None = None) -> DataFrame:
    """Token ids of every document in pieces: doc_id, piece, start, length, ids_crc32, ids.

    A text's ids are closed by ``end_id``; a null or empty text is the end id alone.
    Only documents longer than ``capacity`` are cut, into full pieces and a rest.
    """
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
    path = tokenizer or tokens.default_tokenizer()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tokens.encode_batches(batches, path, end_id):
            lists = batch.column(1)
            ids = lists.values.to_numpy()
            offsets = lists.offsets.to_numpy().astype(np.int64)
            sizes = np.diff(offsets)
            pieces = -(-sizes // capacity)
            row = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            length = np.minimum(sizes[row] - start, capacity)
            at = offsets[row] + start
            check = [tokens.crc32(ids[a:a + n]) for a, n in zip(at.tolist(), length.tolist())]
            bounds = pa.array(np.append(at, offsets[-1]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length),
                 pa.array(check, pa.int64()), pa.ListArray.from_arrays(bounds, lists.values)], names)

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, ids array<int>")


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give each piece (doc_id, piece, length) its ``sequence_id`` and ``offset`` there.

    Pieces lie in a sequence without gaps from offset 0.  Pieces are dealt by a hash
    into groups of about GROUP_PIECES, each packed by one task, so tasks grow in
    number and not in size.  ``pieces`` is read twice; pass a staged table.
    """
    groups = max(1, -(-pieces.count() // GROUP_PIECES))
    short = capacity // 16
    schema = pieces.drop("sequence_id", "offset").schema
    placed = T.StructType([*schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("_order")
        length = rows["length"].to_numpy()
        rows = rows.iloc[np.argsort(np.where(length < short, short - length, 0), kind="stable")]
        sequence, offset = place(rows["length"].to_numpy(), capacity)
        return rows[schema.names].assign(sequence_id=sequence + (int(key[0]) << 32), offset=offset)

    order = F.xxhash64("doc_id", "piece")
    return (pieces.select(*schema.names, order.alias("_order"), F.pmod(order, F.lit(groups)).alias("_group"))
            .groupBy("_group").applyInPandas(pack, placed))


def pack_documents(docs: DataFrame, capacity: int = SEQUENCE_TOKENS, end_id: int = 1,
                   tokenizer: str | None = None) -> DataFrame:
    """Where every piece of every document goes, with a checksum of its ids.

    Columns: doc_id, piece, start, length, ids_crc32, sequence_id, offset.  Columns of
    ``docs`` other than doc_id and text are ignored; an empty table gives no rows.
    ``fill_sequences`` turns the result into the sequences themselves.
    """
    return pack_pieces(stage(cut_documents(docs, capacity, end_id, tokenizer).drop("ids"), "pieces"), capacity)


def fill_sequences(docs: DataFrame, placed: DataFrame, capacity: int = SEQUENCE_TOKENS, end_id: int = 1,
                   tokenizer: str | None = None) -> DataFrame:
    """The packed sequences: sequence_id and ids, at most ``capacity`` each."""
    pieces = cut_documents(docs, capacity, end_id, tokenizer).select("doc_id", "piece", "ids")
    return (pieces.join(placed.select("doc_id", "piece", "sequence_id", "offset"), ["doc_id", "piece"])
            .groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
            .select("sequence_id", F.flatten("parts.ids").alias("ids")))


def packed_documents(spark, data_dir: str) -> DataFrame:
    """Pack the whole documents table into sequences of 4096 tokens."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))

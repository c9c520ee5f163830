"""Token ids of a corpus in ORC files.

ORC stores integers as runs and deltas, keeps the least and greatest doc_id of
every stripe and row group, and here also a Bloom filter on doc_id.  Files are in
ascending doc_id order, so a reader splits them by stripe and skips what a filter
on doc_id rules out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import tokens
from fleetlens.llm.ordering import with_running_total
from fleetlens.sources.staging import run_folder

STRIPE_BYTES = 64 << 20
ROWS_PER_INDEX_ENTRY = 1000


def write_token_files(docs: DataFrame, path: str, end_id: int = 2, tokenizer: str | None = None) -> None:
    """Encode whole texts and write doc_id and ids to ORC files at ``path``.

    Each file holds one range of doc_id in ascending order.  A null or empty text
    has ``end_id`` alone.  Other columns are ignored.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (tokens.encode_documents(ordered, end_id, tokenizer).write
     .option("compression", "zstd")
     .option("orc.stripe.size", STRIPE_BYTES)
     .option("orc.row.index.stride", ROWS_PER_INDEX_ENTRY)
     .option("orc.bloom.filter.columns", "doc_id")
     .orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id and ids; a filter on doc_id skips stripes and row groups."""
    return spark.read.schema("doc_id bigint, ids array<int>").orc(path)


def token_index(stored: DataFrame) -> DataFrame:
    """Per stored document: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents with a smaller doc_id.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(1).values.to_numpy()
            offsets = batch.column(1).offsets.to_numpy()
            check = [tokens.crc32(ids[a:b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(offsets), pa.int64()), pa.array(check, pa.int64())],
                ["doc_id", "n_tokens", "ids_crc32"])

    each = stored.select("doc_id", "ids").mapInArrow(digest, "doc_id bigint, n_tokens bigint, ids_crc32 bigint")
    return (with_running_total(each, ["doc_id"], F.col("n_tokens"), "start")
            .select("doc_id", "start", "n_tokens", "ids_crc32"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents table as token files, and index what the files hold."""
    path = run_folder(spark, "tokens")
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
    return token_index(read_token_files(spark, path))

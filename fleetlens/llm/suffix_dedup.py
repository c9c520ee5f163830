"""Removing byte strings that a corpus repeats.

Suffixes are ordered only as deep as the threshold, one digit at a time from the most
significant: suffixes that differ in a digit never meet again, and those still together
at full depth begin with the same string.  The first digit is the least of the window's
short substrings, so that neighbouring suffixes travel as one row; the next is the rest
of the run they share; the last is the whole window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import hashing, repeats
from fleetlens.llm.rows import numbered

MATCH_BYTES = 100


def byte_search(width: int) -> repeats.Search:
    part = max(1, width * 2 // 5)  # bytes in an anchor: rare in prose, and many windows share one

    def anchors(sums: np.ndarray, low: int, high: int) -> tuple[np.ndarray, int, int]:
        n = high - low - part + 1
        at = np.arange(n)
        return hashing.span_hash(sums, at, at + part), 0, width - part + 1

    return repeats.Search(width, lambda data, offsets: repeats.Units(data, hashing.EXACT, offsets, anchors), True)


def drop_repeated_bytes(docs: DataFrame, match_bytes: int = MATCH_BYTES) -> DataFrame:
    """Cut every byte that lies in a string of ``match_bytes`` bytes which also starts earlier.

    Earlier means in a document with a smaller doc_id, or before it in the same document.
    Strings are judged on the input, and matches never span documents.  Returns doc_id,
    kept (the remaining bytes), n_bytes, n_removed and n_spans (maximal removed runs).
    Of rows with one doc_id, one counts as earlier; rows without a doc_id come last.
    A null text is empty.  Other columns are ignored.
    """
    docs = numbered(docs.select("doc_id", "text")).select("row", "doc.doc_id", "doc.text")
    spans = repeats.repeated_spans(docs, byte_search(match_bytes))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = hashing.buffers(batch.column(1))
            kept, removed, runs = [], [], []
            for i, found in repeats.each_with_spans(batch):
                text = data[offsets[i]:offsets[i + 1]]
                gone = repeats.covered(len(text), found, match_bytes) if found else None
                kept.append(text.tobytes() if gone is None else text[~gone].tobytes())
                removed.append(0 if gone is None else int(gone.sum()))
                runs.append(0 if gone is None else int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(3), pa.array(kept, pa.binary()), pa.array(np.diff(offsets)), pa.array(removed, pa.int64()),
                 pa.array(runs, pa.int64())], ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return repeats.with_spans(docs, spans).mapInArrow(
        cut, "doc_id bigint, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")


def documents_without_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut repeated 100-byte strings from the documents table; per document the counts and a hash of the rest."""
    return drop_repeated_bytes(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

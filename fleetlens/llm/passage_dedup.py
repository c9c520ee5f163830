"""Removing passages that documents share, found by recompression of their words.

Recompression shortens every text in rounds.  A round gives a name to each pair of equal
neighbours, or to each pair whose left symbol lies in one half of the alphabet and whose
right symbol lies in the other.  Whether two symbols join depends on them and their
nearest neighbours alone, so equal passages get the same symbols except near their ends.
A name is a hash of what it stands for; all tasks agree on it without exchanging names.
The symbols of the last round that are found in several documents reveal the repeats,
which are then verified over their whole length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import hashing, repeats
from fleetlens.llm.rows import numbered

PASSAGE_WORDS = 50


def _join(symbols: np.ndarray, starts: np.ndarray, last: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, ...]:
    """Replace each symbol marked ``left`` and the one after it by one new symbol."""
    at = np.flatnonzero(left)
    symbols, last = symbols.copy(), last.copy()
    symbols[at] = hashing.mix(symbols[at] * hashing.ODD + symbols[at + 1])
    last[at] = last[at + 1]
    keep = np.ones(len(symbols), bool)
    keep[at + 1] = False
    return symbols[keep], starts[keep], last[keep]


def recompress(words: np.ndarray, last: np.ndarray, pair_rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Symbols after one round of runs and ``pair_rounds`` rounds of pairs, and their first words.

    ``last`` marks the last word of each text; no symbol reaches past it.  A symbol covers
    at most 2 ** (pair_rounds + 1) words and depends on as many on either side of it.
    """
    symbols, starts = words, np.arange(len(words))
    if len(words) < 2:
        return symbols, starts
    same = np.zeros(len(words) + 1, bool)  # same[i]: word i equals word i - 1 of its text
    same[1:-1] = (words[1:] == words[:-1]) & ~last[:-1]
    # A run of exactly two gets a name.  Longer runs stay as they are: their length can't be seen from inside.
    double = same[1:-1] & ~same[:-2] & ~same[2:]
    symbols, starts, last = _join(symbols, starts, last, np.append(double, False))
    for turn in range(pair_rounds):
        side = hashing.mix(symbols + np.uint64(turn + 1)) & np.uint64(1) == 0
        pair = side[:-1] & ~side[1:] & ~last[:-1]
        symbols, starts, last = _join(symbols, starts, last, np.append(pair, False))
    return symbols, starts


def word_search(width: int) -> repeats.Search:
    rounds = 0  # as many as still leave a whole symbol well inside every window
    while 2 ** (rounds + 2) * 4 <= width + 1:
        rounds += 1
    reach = 2 ** (rounds + 1)

    def units(data: np.ndarray, offsets: np.ndarray) -> repeats.Units:
        begin, end, first = hashing.word_spans(data, offsets)
        words = hashing.hash_spans(data, begin, end)
        last = np.zeros(len(words), bool)
        last[first[1:][first[1:] > first[:-1]] - 1] = True
        symbols, starts = recompress(words, last, rounds)
        keys = np.full(len(words), np.iinfo(np.uint64).max, np.uint64)
        keys[starts] = hashing.mix(symbols)
        if width < 3 * reach:  # too short for inner symbols: every word is its own anchor
            return repeats.Units(words, None, first, lambda sums, low, high: (words[low:high], 0, width))
        return repeats.Units(words, None, first, lambda sums, low, high: (keys[low:high], reach, width - 3 * reach + 1))

    return repeats.Search(width, units, False)


def drop_repeated_passages(docs: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """Cut every word that lies in a passage which also starts in a document with a smaller doc_id.

    A passage is ``passage_words`` consecutive words of one document, compared word by word;
    words are what blanks separate.  Passages are judged on the input.  Of rows with one doc_id,
    one counts as earlier; rows without a doc_id come last.  Returns doc_id, kept
    (remaining words joined by one space), n_words and n_removed.  A null text has no words.
    Other columns are ignored.
    """
    docs = numbered(docs.select("doc_id", "text")).select("row", "doc.doc_id", "doc.text")
    spans = repeats.repeated_spans(docs, word_search(passage_words))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = hashing.buffers(batch.column(1))
            texts = data.tobytes()
            kept, total, removed = [], [], []
            for i, found in repeats.each_with_spans(batch):
                words = texts[offsets[i]:offsets[i + 1]].split()  # bytes split at the six ASCII blanks
                total.append(len(words))
                if found:
                    gone = repeats.covered(len(words), found, passage_words)
                    words = [words[k] for k in np.flatnonzero(~gone)]
                kept.append(b" ".join(words))
                removed.append(total[-1] - len(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(3), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(total, pa.int64()),
                 pa.array(removed, pa.int64())], ["doc_id", "kept", "n_words", "n_removed"])

    return repeats.with_spans(docs, spans).mapInArrow(
        cut, "doc_id bigint, kept string, n_words bigint, n_removed bigint")


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut shared 50-word passages from the documents table; per document the counts and a hash of the rest."""
    return drop_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))

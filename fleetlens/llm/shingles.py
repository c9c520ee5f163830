"""Sets of word shingles of whole texts."""

from __future__ import annotations

import numpy as np

from fleetlens.llm import hashing

ROW_BITS = np.uint64(16)


def shingle_keys(data: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """Distinct shingles of up to 65,536 texts, ascending: row number above a 48-bit hash.

    A shingle is ``size`` consecutive words with A-Z as a-z.  A text with fewer words has
    one shingle, all of them; a text without words has none.
    """
    begin, end, first = hashing.word_spans(data, offsets)
    words = hashing.hash_spans(data, begin, end, hashing.FOLDED)
    count = np.diff(first)
    found, rows = [], []
    for length in range(1, size + 1):
        own = count >= size if length == size else count == length
        if not own.any():
            continue
        hashes = hashing.sequence_hash(words, length)
        many = np.where(own, count - length + 1, 0)
        row = np.repeat(np.arange(len(count)), many)
        at = np.repeat(first[:-1] - np.cumsum(many) + many, many) + np.arange(len(row))
        found.append(hashes[at])
        rows.append(row)
    if not found:
        return np.empty(0, np.uint64)
    keys = np.concatenate(rows).astype(np.uint64) << np.uint64(48) | np.concatenate(found) >> ROW_BITS
    keys.sort()
    return keys[np.append(True, keys[1:] != keys[:-1])]


def rows_of(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(48)).astype(np.int64)

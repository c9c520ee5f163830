"""Hashing of words and byte windows of whole texts, vectorised over Arrow batches.

Texts arrive as Arrow string columns.  Their UTF-8 bytes lie in one buffer, so a
polynomial prefix sum over that buffer gives the hash of every span of every text
with a few array operations.  Long buffers are worked through in blocks, which
keeps memory flat whatever the length of a text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 20  # bytes hashed at a time
ODD = np.uint64(0x9E3779B97F4A7C15)  # 2**64 divided by the golden ratio, odd

_codes = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
EXACT = _codes
FOLDED = _codes[[b + 32 if 65 <= b <= 90 else b for b in range(256)]]  # A-Z hash as a-z
SECOND = np.random.default_rng(20240301).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n, np.uint64)
    done = 1
    while done < n:
        step = np.uint64(pow(base, done, 2**64))
        out[done:2 * done] = out[:min(done, n - done)] * step
        done *= 2
    return out


_BASE = 0xD1342543DE82EF95
POWER = _powers(_BASE, BLOCK + 1)
INVERSE = _powers(pow(_BASE, -1, 2**64), BLOCK + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word (in a new array)."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def buffers(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offset of each; a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, blank: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of each text's first word; ``blank`` marks the bytes between words."""
    n = len(data)
    solid = ~blank[data]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    filled = offsets[:-1] < offsets[1:]
    at = offsets[:-1][filled]
    first[at] = solid[at]
    at = offsets[1:][filled] - 1
    last[at] = solid[at]
    starts = np.flatnonzero(first) if n else np.empty(0, np.int64)
    ends = np.flatnonzero(last) + 1 if n else np.empty(0, np.int64)
    return starts, ends, np.searchsorted(starts, offsets)


def prefix_sums(codes: np.ndarray) -> np.ndarray:
    """Sums from which ``span_hash`` reads the hash of any span of at most a block."""
    out = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * POWER[:len(codes)], out=out[1:])
    return out


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((sums[ends] - sums[starts]) * INVERSE[starts] + (ends - starts).astype(np.uint64) * ODD)


def hash_spans(units: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: np.ndarray | None = EXACT) -> np.ndarray:
    """Hash of ``units[start:end]`` for spans whose starts and ends both ascend.

    ``table`` gives the code of each byte; units that are hashes themselves need none.
    """
    codes = (lambda a, b: units[a:b]) if table is None else (lambda a, b: table[units[a:b]])
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        low = starts[i]
        j = int(np.searchsorted(ends, low + BLOCK, "right"))
        if j <= i:  # a single span longer than a block
            digest = hashlib.blake2b(codes(low, ends[i]).tobytes(), digest_size=8).digest()
            out[i] = int.from_bytes(digest, "little")
            i += 1
            continue
        sums = prefix_sums(codes(low, ends[j - 1]))
        out[i:j] = span_hash(sums, starts[i:j] - low, ends[i:j] - low)
        i = j
    return out


def sequence_hash(values: np.ndarray, length: int) -> np.ndarray:
    """Hash of ``values[i:i + length]`` for every i at which that many values follow."""
    n = len(values) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    power, width, total, done = values, 1, None, 0
    rest = length
    base = _BASE
    while True:  # a power-of-two window is two windows of half its width
        if rest & 1:
            part = power[done:done + n]
            total = part.copy() if total is None else total * np.uint64(pow(base, width, 2**64)) + part
            done += width
        rest >>= 1
        if not rest:
            return mix(total)
        power = power[:-width] * np.uint64(pow(base, width, 2**64)) + power[width:]
        width *= 2


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of each run of ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def text_slices(offsets: np.ndarray, size: int = BLOCK) -> Iterator[tuple[int, int]]:
    """Cut texts into runs (first text, end text) of at most ``size`` bytes, or a single text."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, "right")) - 1)
        yield i, j
        i = j


def text_blocks(offsets: np.ndarray, overlap: int) -> Iterator[tuple[int, int, int, int]]:
    """Cut texts into blocks: (first text, end text, start byte, end byte).

    Short texts share a block.  A longer text than a block is cut into several,
    each repeating the last ``overlap`` bytes of the one before.
    """
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + BLOCK, "right")) - 1)
        start, end = int(offsets[i]), int(offsets[j])
        while end - start > BLOCK:
            yield i, j, start, start + BLOCK
            start += BLOCK - overlap
        yield i, j, start, end
        i = j

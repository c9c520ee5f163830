"""Token ids of whole texts, encoded word by word.

A tokenizer that drops white space gives a text the ids of its words one after
another, so every distinct word needs encoding only once.  Each Python worker
keeps the ids of the words it has met; a text then costs a hash per word and a
gather.  The ids are those that the tokenizers library gives for the whole text.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetlens.llm import hashing

WORDS_KEPT = 1_500_000  # distinct words a worker remembers before it starts afresh
MARK = "\x01"  # stands between words that are encoded together
LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])


def default_tokenizer() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordEncoder:
    """Encodes texts with a tokenizer whose ids don't depend on white space."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.mark = self._encode([MARK])[0]
        self._forget()

    def _forget(self) -> None:
        self.keys = np.empty(0, np.uint64)  # ascending word hashes
        self.at = np.empty(0, np.int64)  # where the ids of each word start
        self.count = np.empty(0, np.int64)
        self.ids = np.empty(0, np.int32)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.int32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and how many each word has."""
        ids, counts = [], []
        for i in range(0, len(words), 256):
            group = words[i:i + 256]
            joined = self._encode([f" {MARK} ".join(w.decode() for w in group)])[0]
            ends = np.flatnonzero(joined == self.mark[0])
            if len(self.mark) != 1 or len(ends) != len(group) - 1:  # a word holds the mark itself
                each = self._encode([w.decode() for w in group])
                ids += each
                counts.append(np.array([len(x) for x in each], np.int64))
                continue
            ids.append(np.delete(joined, ends))
            counts.append(np.diff(np.concatenate(([-1], ends, [len(joined)]))) - 1)
        return np.concatenate(ids), np.concatenate(counts)

    def _learn(self, keys: np.ndarray, words: list[bytes]) -> None:
        ids, counts = self._encode_words(words)
        at = len(self.ids) + np.cumsum(counts) - counts
        order = np.argsort(merged := np.concatenate((self.keys, keys)), kind="stable")
        self.keys = merged[order]
        self.at = np.concatenate((self.at, at))[order]
        self.count = np.concatenate((self.count, counts))[order]
        self.ids = np.concatenate((self.ids, ids))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the offset of each text's first id."""
        data, offsets = hashing.buffers(texts)
        starts, ends, first = hashing.word_spans(data, offsets)
        if not len(starts):
            return np.empty(0, np.int32), np.zeros(len(offsets), np.int64)
        # A full stop or comma after a letter is always a token of its own.
        stop = np.isin(data[ends - 1], [44, 46]) & (ends - starts > 1) & LETTER[data[np.maximum(ends - 2, 0)]]
        part = np.repeat(np.arange(len(starts)), 1 + stop)
        tail = np.zeros(len(part), bool)
        tail[1:] = part[1:] == part[:-1]
        begin = np.where(tail, ends[part] - 1, starts[part])
        end = np.where(tail | ~stop[part], ends[part], ends[part] - 1)
        # Letters fold to lower case, but a special token's own string is matched as written.
        keys = hashing.hash_spans(data, begin, end, hashing.FOLDED)
        special = np.unique(np.searchsorted(begin, np.flatnonzero(data == 60), "right") - 1)
        keys[special] = hashing.hash_spans(data, begin[special], end[special]) ^ hashing.ODD
        coded = pa.array(keys).dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False)
        word = coded.indices.to_numpy(zero_copy_only=False)
        ascending = np.argsort(distinct)
        asked = distinct[ascending]
        found = self._find(asked)
        if (new := found < 0).any():
            sample = np.empty(len(distinct), np.int64)
            sample[word] = np.arange(len(word))
            sample = sample[ascending]
            if len(self.keys) + new.sum() > WORDS_KEPT:
                self._forget()
                new[:] = True  # all words of these texts are needed at once, however many they are
            chosen = sample[new]
            raw = data.tobytes()
            self._learn(asked[new], [raw[a:b] for a, b in zip(begin[chosen].tolist(), end[chosen].tolist())])
            found = self._find(asked)
        place = np.empty(len(distinct), np.int64)
        place[ascending] = found
        counts = self.count[place[word]]
        total = np.concatenate(([0], np.cumsum(counts)))
        ids = self.ids[np.repeat(self.at[place[word]] - total[:-1], counts) + np.arange(total[-1])]
        return ids, total[np.searchsorted(part, first)]

    def _find(self, asked: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.keys, asked), max(len(self.keys) - 1, 0))
        return np.where(self.keys[at] == asked, at, -1) if len(self.keys) else np.full(len(asked), -1)


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """This worker's encoder for the tokenizer file ``path``."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def encode_batches(batches: Iterator[pa.RecordBatch], path: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """``doc_id`` and ``ids`` of batches of doc_id and text, for use inside a task."""
    for batch in batches:
        for i, j in hashing.text_slices(hashing.buffers(batch.column(1))[1]):
            ids, offsets = encoder(path).encode(batch.column(1)[i:j])
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0)[i:j], lists], ["doc_id", "ids"])


def encode_documents(docs: DataFrame, end_id: int, tokenizer: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids``: each whole text's token ids, closed by ``end_id``.

    A null or empty text has the end id alone.  Other columns are dropped.
    """
    path = tokenizer or default_tokenizer()
    return docs.select("doc_id", "text").mapInArrow(lambda batches: encode_batches(batches, path, end_id), "doc_id bigint, ids array<int>")


def crc32(ids: np.ndarray) -> int:
    """Unsigned CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))

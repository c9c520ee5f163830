"""Finding documents that hold benchmark items, reworded ones included.

Documents are cut into overlapping passages, and passages and benchmark items become
TF-IDF vectors over the benchmark's pairs of neighbouring words, with frequencies counted
over the whole corpus.  Pairs tell apart even items of common words alone.  A randomised
singular value decomposition, its matrix products summed over Spark tasks, gives a space
in which pairs used together lie together.  Passages near an item there are candidates,
and so are passages that hold most of an item beside others that outweigh it.  An item
longer than a passage is cut into passages too, and each piece is searched for.  A
candidate counts if enough of the whole item's words appear in and around it in the same
order, and enough of the item's end, where its answer stands.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import hashing
from fleetlens.llm.ordering import stage
from fleetlens.llm.rows import numbered, unboxed

PASSAGE_WORDS, STRIDE = 48, 16
RANK = 128
COSINE = 0.4
HELD = 0.6  # share of a piece's weight that makes a passage a candidate whatever else it holds
IN_ORDER = 0.6  # share of an item's words that a passage and the text around it hold in order
ANSWER_SHARE = 0.4  # the same for its answer, the last quarter of it
MASS = 0.3  # passages with a smaller share of the lightest piece's weight can't be near any item
TABLE_BITS = 22
PIECES_AT_ONCE = 1_000  # their pairs by RANK make a matrix of about 50 MB


def plain_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word without a closing mark and with A-Z as a-z, and each text's first word."""
    begin, end, first = hashing.word_spans(data, offsets)
    closing = np.isin(data[end - 1], np.frombuffer(b".,;:!?", np.uint8)) & (end - begin > 1)
    return hashing.hash_spans(data, begin, end - closing, hashing.FOLDED), first


def word_pairs(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Hash of each word with the next one; 0 after the last word of each text."""
    out = np.zeros(len(words), np.uint64)
    if len(words):
        out[:-1] = hashing.mix(words[:-1] * hashing.ODD + words[1:])
        out[first[1:][first[1:] > first[:-1]] - 1] = 0
    return out


def passage_starts(size: np.ndarray, stride: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of the text and first word of each passage of texts of ``size`` words; the last one ends its text."""
    rest = np.maximum(size - PASSAGE_WORDS, 0)
    many = np.where(size > 0, 1 + -(-rest // stride), 0)
    text = np.repeat(np.arange(len(size)), many)
    return text, np.minimum((np.arange(len(text)) - np.repeat(np.cumsum(many) - many, many)) * stride, rest[text])


@dataclass
class Benchmark:
    """Items as words and as pieces no longer than a passage, and the weight of every pair of neighbouring words in them."""

    ids: np.ndarray
    words: list[np.ndarray]
    pieces: list[np.ndarray]
    item: np.ndarray  # number of each piece's item
    terms: np.ndarray  # distinct pairs of all items, ascending
    table: np.ndarray  # whether any pair has these leading bits, to pass over most others quickly
    weights: np.ndarray

    def term_of(self, pairs: np.ndarray) -> np.ndarray:
        """Term number of each pair, or -1."""
        out = np.full(len(pairs), -1)
        maybe = np.flatnonzero(self.table[pairs >> np.uint64(64 - TABLE_BITS)])
        at = np.minimum(np.searchsorted(self.terms, pairs[maybe]), len(self.terms) - 1)
        hit = self.terms[at] == pairs[maybe] if len(maybe) else np.zeros(0, bool)
        out[maybe[hit]] = at[hit]
        return out

    def vectors(self, passages: list[np.ndarray], unit: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """TF-IDF vectors, of length 1 if ``unit``, as row, term and value of their entries."""
        first = np.append(0, np.cumsum([len(p) for p in passages], dtype=np.int64))
        row = np.repeat(np.arange(len(passages)), np.diff(first))
        term = self.term_of(word_pairs(np.concatenate(passages), first)) if len(passages) else np.empty(0, np.int64)
        keys, times = np.unique(row[term >= 0] * len(self.terms) + term[term >= 0], return_counts=True)
        row, term = keys // len(self.terms), keys % len(self.terms)
        value = (1 + np.log(times)) * self.weights[term]
        norm = np.sqrt(np.bincount(row, value ** 2, minlength=max(len(passages), 1)))
        return row, term, value / np.maximum(norm[row], 1e-12) if unit else value


def _read_benchmark(rows: pa.Table) -> Benchmark:
    hashes, first = plain_words(*hashing.buffers(rows["text"]))
    words = [hashes[a:b] for a, b in zip(first[:-1], first[1:])]
    terms = np.setdiff1d(word_pairs(hashes, first), np.zeros(1, np.uint64))
    table = np.zeros(1 << TABLE_BITS, bool)
    table[terms >> np.uint64(64 - TABLE_BITS)] = True
    item, start = passage_starts(np.diff(first), PASSAGE_WORDS)
    pieces = [words[i][a:a + PASSAGE_WORDS] for i, a in zip(item, start)]
    return Benchmark(rows["item_id"].to_numpy(), words, pieces, item, terms, table, np.zeros(len(terms)))


def _weigh(docs: DataFrame, benchmark: Benchmark) -> np.ndarray:
    """Inverse document frequency of each term over all documents, plus 1: a term that all hold still counts."""
    shared = docs.sparkSession.sparkContext.broadcast(benchmark)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(shared.value.terms) + 1, np.int64)  # the last counts documents
        for batch in batches:
            data, offsets = hashing.buffers(batch.column(0))
            for i, j in hashing.text_slices(offsets):
                words, first = plain_words(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
                term = shared.value.term_of(word_pairs(words, first))
                keys = (np.repeat(np.arange(j - i), np.diff(first)) * len(held) + term)[term >= 0]
                keys.sort()
                held += np.bincount(keys[np.append(True, keys[1:] != keys[:-1])[:len(keys)]] % len(held), minlength=len(held))
                held[-1] += j - i
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(held[some])], ["term", "held"])

    rows = docs.select("text").mapInArrow(count, "term bigint, held bigint").groupBy("term").agg(F.sum("held")).toArrow()
    held = np.zeros(len(benchmark.terms) + 1)
    held[rows[0].to_numpy()] = rows[1].to_numpy()
    return 1 + np.log((held[-1] + 1) / (held[:-1] + 1))


def _passages(docs: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Stretches of text around passages that hold enough of the benchmark's weight.

    Columns: doc_id, start (the stretch's first word), passages (first words, counted from there) and words.
    Passages whose surroundings meet share a stretch, so no word is written twice.
    """
    shared = docs.sparkSession.sparkContext.broadcast(benchmark)
    row, _, value = benchmark.vectors(benchmark.pieces, unit=False)
    lightest = np.bincount(row, value ** 2)[np.unique(row)].min()
    around = max(map(len, benchmark.words))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = hashing.buffers(batch.column(1))
            for i, j in hashing.text_slices(offsets):
                words, first = plain_words(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
                term = shared.value.term_of(word_pairs(words, first))
                mass = np.append(0, np.cumsum(np.where(term >= 0, shared.value.weights[term] ** 2, 0)))
                text, start = passage_starts(np.diff(first), STRIDE)
                start += first[text]
                end = np.minimum(start + PASSAGE_WORDS, first[text + 1])
                heavy = mass[end] - mass[start] >= MASS * lightest
                text, start, end = text[heavy], start[heavy], end[heavy]
                low, high = np.maximum(start - around, first[text]), np.minimum(end + around, first[text + 1])
                new = np.ones(len(text), bool)
                new[1:] = (text[1:] != text[:-1]) | (low[1:] > high[:-1])
                head = np.flatnonzero(new)
                bounds = np.append(head, len(text))
                low, high, text = low[head], high[bounds[1:] - 1], text[head]
                inner = start - np.repeat(low, np.diff(bounds))
                lists = [words[a:b].view(np.int64) for a, b in zip(low, high)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(text + i)), pa.array(low - first[text]),
                     pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(inner, pa.int64())),
                     pa.array(lists, pa.list_(pa.int64()))], ["doc_id", "start", "passages", "words"])

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id bigint, start bigint, passages array<bigint>, words array<bigint>")


def _batch_passages(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, list[np.ndarray], list[np.ndarray]]]:
    """Up to 1000 passages at a time: row, first word in its stretch, words, and the words of the stretch."""
    starts, lists = batch.column(2), batch.column(3)
    words, bounds = lists.values.to_numpy().view(np.uint64), lists.offsets.to_numpy()
    row = np.repeat(np.arange(len(batch)), np.diff(starts.offsets.to_numpy()))
    inner = starts.flatten().to_numpy()
    for i in range(0, len(row), 1000):
        part, start = row[i:i + 1000], inner[i:i + 1000]
        wide = [words[a:b] for a, b in zip(bounds[part], bounds[part + 1])]
        yield part, start, [w[a:a + PASSAGE_WORDS] for w, a in zip(wide, start)], wide


def _times_gram(passages: DataFrame, benchmark: Benchmark, right: np.ndarray) -> np.ndarray:
    """(A'A) ``right`` for the matrix A of all passages and items, summed by term over the tasks."""
    shared = passages.sparkSession.sparkContext.broadcast((benchmark, right))

    def product(vectors, right: np.ndarray) -> np.ndarray:
        row, term, value = vectors
        out = np.zeros_like(right)
        if len(row):
            starts = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
            left = np.add.reduceat(value[:, None] * right[term], starts)
            np.add.at(out, term, value[:, None] * np.repeat(left, np.diff(np.append(starts, len(row))), axis=0))
        return out

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, right = shared.value
        total = np.zeros_like(right)
        for batch in batches:
            for _, _, inner, _ in _batch_passages(batch):
                total += product(items.vectors(inner), right)
        some = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array([r.tobytes() for r in total[some]], pa.binary())],
                                         ["term", "row"])

    def add(rows: pa.Table) -> pa.Table:
        values = np.frombuffer(b"".join(rows["row"].to_pylist())).reshape(len(rows), -1)
        terms, at = np.unique(rows["term"].to_numpy(), return_inverse=True)
        sums = np.zeros((len(terms), values.shape[1]))
        np.add.at(sums, at, values)
        return pa.table({"term": terms, "row": pa.array([r.tobytes() for r in sums], pa.binary())})

    rows = (passages.mapInArrow(partial, "term bigint, row binary").groupBy(F.col("term") % 64)
            .applyInArrow(add, "term bigint, row binary").toArrow())
    out = product(benchmark.vectors(benchmark.pieces), right)
    if len(rows):
        out[rows["term"].to_numpy()] += np.frombuffer(b"".join(rows["row"].to_pylist())).reshape(len(rows), -1)
    return out


def latent_space(passages: DataFrame, benchmark: Benchmark, rank: int = RANK) -> np.ndarray:
    """The leading right singular vectors of the TF-IDF matrix: one row per term."""
    rank = min(rank, len(benchmark.terms))
    start = np.random.default_rng(3).normal(size=(len(benchmark.terms), rank))
    basis, _ = np.linalg.qr(_times_gram(passages, benchmark, start))
    small = basis.T @ _times_gram(passages, benchmark, basis)
    values, turn = np.linalg.eigh((small + small.T) / 2)
    return basis @ turn[:, values > 1e-9 * max(values[-1], 1e-9)]


def common_subsequence(left: list[int], right: list[int]) -> int:
    """Length of the longest common subsequence, one row of bits at a time."""
    places: dict[int, int] = {}
    for i, word in enumerate(left):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(left)) - 1
    free = full
    for word in right:
        hit = free & places.get(word, 0)
        free = (free + hit | free - hit) & full
    return len(left) - free.bit_count()


def piece_holders(benchmark: Benchmark) -> Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """A search that takes rows and terms of passages and gives rows and the pieces of items they hold most of.

    Pieces are filed under their heaviest pair, so only passages with that pair are compared.
    """
    owner, own, value = benchmark.vectors(benchmark.pieces, unit=False)
    first = np.searchsorted(owner, np.arange(len(benchmark.pieces) + 1))
    total = np.bincount(owner, value ** 2, minlength=len(benchmark.pieces))
    filed = np.flatnonzero(np.diff(first))
    heaviest = own[np.lexsort((-benchmark.weights[own], owner))[first[filed]]]
    order = np.argsort(heaviest, kind="stable")
    filed, heaviest = filed[order], heaviest[order]
    spread = lambda start, size: np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())

    def search(row: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        low = np.searchsorted(heaviest, term)
        many = np.searchsorted(heaviest, term, "right") - low
        text, piece = np.repeat(row, many), filed[spread(low, many)]
        size = first[piece + 1] - first[piece]
        entry = spread(first[piece], size)
        shared = np.isin(np.repeat(text, size) * len(benchmark.terms) + own[entry], row * len(benchmark.terms) + term)
        held = np.bincount(np.repeat(np.arange(len(piece)), size), shared * value[entry] ** 2, minlength=len(piece))
        enough = held >= HELD * total[piece]
        return text[enough], piece[enough]

    return search


def _matches(passages: DataFrame, benchmark: Benchmark, space: np.ndarray) -> DataFrame:
    shared = passages.sparkSession.sparkContext.broadcast((benchmark, space))

    def embed(vectors: tuple[np.ndarray, np.ndarray, np.ndarray], rows: int, space: np.ndarray) -> np.ndarray:
        row, term, value = vectors
        out = np.zeros((rows, space.shape[1]))
        np.add.at(out, row, value[:, None] * space[term])
        return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, space = shared.value
        targets = embed(items.vectors(items.pieces), len(items.pieces), space)
        holders = piece_holders(items)
        lists = [w.tolist() for w in items.words]
        for batch in batches:
            for rows, starts, inner, wide in _batch_passages(batch):
                vectors = items.vectors(inner)
                near = embed(vectors, len(inner), space) @ targets.T
                candidate = near >= COSINE
                candidate[holders(*vectors[:2])] = True
                best: dict[tuple[int, int], float] = {}
                for at, piece in zip(*np.nonzero(candidate)):
                    key = at, items.item[piece]
                    best[key] = max(best.get(key, -1.0), near[at, piece])
                found = []
                for (at, item), cosine in best.items():
                    words, start = lists[item], starts[at]
                    text = wide[at][max(start - len(words), 0):start + PASSAGE_WORDS + len(words)].tolist()
                    answer = words[-max(1, len(words) // 4):]
                    share = common_subsequence(words, text) / len(words)
                    if share >= IN_ORDER and common_subsequence(answer, text) >= ANSWER_SHARE * len(answer):
                        found.append((rows[at], items.ids[item], start, cosine, share))
                row, item, start, cosine, share = zip(*found) if found else ((), (), (), (), ())
                row = pa.array(row, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(row), pa.array(item, pa.int64()),
                     pc.add(batch.column(1).take(row), pa.array(start, pa.int64())), pa.array(cosine, pa.float64()),
                     pa.array(share, pa.float64())], ["doc_id", "item_id", "start", "cosine", "in_order"])

    return passages.mapInArrow(search, "doc_id bigint, item_id bigint, start bigint, cosine double, in_order double")


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Each benchmark item found in each document: doc_id, item_id, start, cosine, in_order.

    ``start`` is the first word of the best passage, ``cosine`` its likeness to the item, or
    to the nearest piece of a long one, and ``in_order`` the share of the item's words found
    in order there, in a stretch of text as long as the item on either side.  Documents without a match
    have no row.  Null and empty texts hold nothing and are held by nothing, nor are items of a single word.  Other columns
    are ignored.  Items are taken in blocks of about PIECES_AT_ONCE pieces, each against all documents.
    """
    docs = docs.select("doc_id", "text")
    items = (benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), "text")
             .where(F.col("item_id").isNotNull() & (F.trim("text") != "")))
    pieces = F.ceil(F.size(F.split(F.trim("text"), r"\s+")) / PASSAGE_WORDS)
    blocks = -(-(items.agg(F.sum(pieces)).first()[0] or 0) // PIECES_AT_ONCE)
    found = docs.sparkSession.createDataFrame(
        [], "doc_id bigint, item_id bigint, start bigint, cosine double, in_order double")
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        known = _read_benchmark(rows)
        if not len(known.terms):
            continue
        known.weights = _weigh(docs, known)
        passages = stage(_passages(docs, known), "passages")
        found = found.unionByName(_matches(passages, known, latent_space(passages, known)))
    best = F.max(F.struct("in_order", "cosine", "start")).alias("best")
    return (found.groupBy("doc_id", "item_id").agg(best)
            .select("doc_id", "item_id", "best.start", "best.cosine", "best.in_order"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item, with all their columns."""
    rows = numbered(docs)
    leaks = benchmark_leaks(rows.select(F.col("row").alias("doc_id"), "doc.text"), benchmark)
    return unboxed(rows.join(leaks.select(F.col("doc_id").alias("row")).distinct(), "row", "left_anti"), docs.columns)


def leaking_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents table."""
    return benchmark_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"),
                           spark.read.parquet(f"{data_dir}/benchmark.parquet"))

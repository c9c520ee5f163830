"""The best documents for each query by word statistics (BM25 in whole numbers), exact over all documents.

What a term adds to a document's score is its impact there.  A sketch folds a document's
impacts into a fixed number of places, each keeping the greatest of the terms that hash
to it.  So the places of a query's terms add up to no less than its true score.  Every task
looks up a batch of queries in the sketches of its documents, scores documents exactly by
falling upper bound, and stops once the bound is below the worst score that it keeps.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm import hashing
from fleetlens.llm.ordering import stage

QUERIES, QUERY_CHARS = 1000, 1 << 20  # looked up together; each batch of them reads the documents once
PLACES = 512  # of a sketch
SCORED = 32  # documents that are scored exactly at a time
IMPACTS = 1 << 22  # numbers in a block of documents by terms
TOP = 10
# All bytes of ASCII but digits and letters lie between terms; those of other characters belong to them.
BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def term_hashes(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of texts (first, end) with the hashes of their terms, A-Z as a-z, and each text's first term."""
    data, offsets = hashing.buffers(texts)
    for i, j in hashing.text_slices(offsets):
        part = data[offsets[i]:offsets[j]]
        begin, end, first = hashing.word_spans(part, offsets[i:j + 1] - offsets[i], BETWEEN)
        yield i, j, hashing.hash_spans(part, begin, end, hashing.FOLDED), first


@dataclass
class Queries:
    """A batch of queries: the hashes of their terms, ascending, and how often each query holds each."""

    ids: list[int]
    terms: np.ndarray
    counts: list[dict[int, int]]  # by number of the term


def _batches(items: DataFrame) -> Iterator[Queries]:
    rows = items.where(F.col("text").isNotNull() & F.col("item_id").isNotNull()).select("item_id", "text").distinct()
    batch, size = [], 0

    def ready() -> Queries:
        hashes = [np.concatenate([h for _, _, h, _ in term_hashes(pa.array([r["text"]]))] or [np.empty(0, np.uint64)]) for r in batch]
        terms = np.unique(np.concatenate(hashes))
        return Queries([r["item_id"] for r in batch], terms, [dict(Counter(np.searchsorted(terms, h).tolist())) for h in hashes])

    for row in rows.toLocalIterator():
        batch.append(row)
        size += len(row["text"])
        if len(batch) == QUERIES or size >= QUERY_CHARS:
            yield ready()
            batch, size = [], 0
    if batch:
        yield ready()


def postings(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """(doc_id, n, terms, counts): a document's number of terms, and how often it holds each of ``terms``."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)  # those of QUERIES queries

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value
        for batch in batches:
            for i, j, hashes, first in term_hashes(batch.column(1)):
                at = np.minimum(np.searchsorted(wanted, hashes), max(len(wanted) - 1, 0))
                hit = np.flatnonzero(wanted[at] == hashes) if len(wanted) else np.empty(0, np.int64)
                text = np.searchsorted(first, hit, "right") - 1
                keys, counts = np.unique(text * len(wanted) + at[hit], return_counts=True)
                ends = pa.array(np.searchsorted(keys, np.arange(j - i + 1) * max(len(wanted), 1)), pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.array(v.astype(np.int64))) for v in (keys % max(len(wanted), 1), counts)]
                yield pa.RecordBatch.from_arrays([batch.column(0)[i:j], pa.array(np.diff(first).astype(np.int64)), *lists],
                                                 ["doc_id", "n", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        count, "doc_id bigint, n bigint, terms array<bigint>, counts array<bigint>")


def _weights(found: DataFrame, terms: int, documents: int) -> np.ndarray:
    """The weight of each term, from the number of documents that hold it."""
    held = np.zeros(terms, np.int64)
    for term, n in found.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[term] = n
    return np.floor(1000 * np.log((2 * documents + 2) / (2 * held + 1))).astype(np.int64)


class _Best:
    """The best documents so far for each query of a batch."""

    def __init__(self, queries: Queries, top: int):
        self.queries, self.top = queries, top
        self.found: list[list[tuple[int, int]]] = [[] for _ in queries.ids]  # (-score, doc_id), ascending
        self.least = np.ones(len(queries.ids))

    def add(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        rows = [(-int(s), int(d)) for s, d in zip(scores, ids) if s >= self.least[query]]
        once: dict[int, int] = {}  # a doc_id that occurs again keeps its best score
        for score, doc in sorted(self.found[query] + rows):
            once.setdefault(doc, score)
        self.found[query] = [(score, doc) for doc, score in once.items()][:self.top]
        if len(self.found[query]) == self.top:
            self.least[query] = -self.found[query][-1][0]


def _ranked(found: DataFrame, queries: Queries, weights: np.ndarray, documents: int, terms_in_all: int, top: int) -> DataFrame:
    """(query, doc_id, score): the best ``top`` documents of every task for each query."""
    place = (queries.terms % np.uint64(PLACES)).astype(np.int64)
    lookups = np.zeros((PLACES, len(queries.ids)))
    for q, counts in enumerate(queries.counts):
        for term, n in counts.items():
            lookups[place[term], q] += n
    shared = found.sparkSession.sparkContext.broadcast((queries, weights, place, lookups))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights, place, lookups = shared.value
        best, step = _Best(queries, top), max(1, min(1024, IMPACTS // max(len(weights), 1)))
        asked = [(np.array(list(c), np.int64), np.array(list(c.values()), np.int64)) for c in queries.counts]
        for whole in batches:
            for at in range(0, len(whole), step):
                batch = whole.slice(at, step)
                ids, n = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1))
                term, count = (batch.column(k).flatten().to_numpy(zero_copy_only=False) for k in (2, 3))
                row = np.repeat(np.arange(len(ids)), np.diff(batch.column(2).offsets.to_numpy()))
                length = 25 + 75 * n * documents // terms_in_all
                impact = weights[term] * (1_000_000_000 * count // (1000 * count + 8 * length[row]))
                sketch = np.zeros((len(ids), PLACES))
                np.maximum.at(sketch, (row, place[term]), impact)
                bounds = sketch @ lookups
                exact = np.zeros((len(ids), len(weights)), np.int64)
                exact[row, term] = impact
                for q in np.flatnonzero((bounds >= best.least).any(axis=0)):
                    order = np.argsort(-bounds[:, q])
                    for i in range(0, len(order), SCORED):
                        some = order[i:i + SCORED]
                        if bounds[some[0], q] < best.least[q]:
                            break
                        best.add(q, exact[np.ix_(some, asked[q][0])] @ asked[q][1], ids[some])
        rows = [(q, d, -s) for q, docs in enumerate(best.found) for s, d in docs]
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.int64()) for k in range(3)], ["query", "doc_id", "score"])

    return found.where((F.size("terms") > 0) & F.col("doc_id").isNotNull()).select("doc_id", "n", "terms", "counts").mapInArrow(
        rank, "query bigint, doc_id bigint, score bigint")


def best_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` documents for each row of ``items`` (item_id, text).

    Terms are runs of letters and digits, where every character beyond ASCII counts as one, with
    A-Z as a-z.  Only documents with a score above 0 are ranked, equal scores by doc_id; documents
    and items without terms or without an id have no rank.  Repeated rows of ``items`` count once, and
    different texts under one item_id compete for its places, a document with its best score.
    """
    spark = docs.sparkSession
    out = spark.createDataFrame([], "item_id bigint, doc_id bigint, score bigint")
    for queries in _batches(items):
        found = stage(postings(docs, queries.terms), "postings")
        documents, terms_in_all = found.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
        if not documents:
            break
        ranked = _ranked(found, queries, _weights(found, len(queries.terms), documents), documents, terms_in_all, top)
        names = spark.createDataFrame([(q, int(i)) for q, i in enumerate(queries.ids)], "query bigint, item_id bigint")
        out = out.unionByName(stage(ranked, "ranked").join(names, "query").select("item_id", "doc_id", "score"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (out.groupBy("item_id", "doc_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("item_id", "rank", "doc_id", "score"))


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents closest in words to each item of the benchmark table."""
    return best_documents(*(spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "benchmark")))

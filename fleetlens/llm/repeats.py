"""Finding every window of a fixed width that occurs more than once in a corpus.

A corpus has about as many windows as units (bytes or words), too many to shuffle.
Each window is therefore filed under an anchor: a short part of it that its own
content picks out.  Neighbouring windows mostly share their anchor, so one row stands
for a run of windows, and equal windows always meet under the same anchor.

1. Runs with equal content are repeats of the first of them, window by window.
2. Where runs of different content share an anchor, only part of them may agree, so
   the windows of the first run of each content are compared one by one.

Within a batch of documents equal rows are settled before the shuffle, so a passage
found in very many documents sends few rows to the task that compares it.  Settled
neighbours travel as one row.

Single windows count as equal only if two hashes of different codes agree, 88 bits in all:
among the trillions of windows of a large corpus, some share a 64-bit hash by chance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm import hashing
from fleetlens.llm.ordering import stage

Anchors = Callable[[np.ndarray, int, int], tuple[np.ndarray, int, int]]
SECOND_BITS = 24
SPANS = "array<struct<start: bigint, count: bigint>>"


@dataclass
class Units:
    """The units of a slice of texts: one value for each, and each text's first unit."""

    values: np.ndarray
    table: np.ndarray | None  # code of each value; None if the values are codes
    offsets: np.ndarray
    anchors: Anchors  # for units [low, high): anchor at each, first one of a window, number in a window

    def second_hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """SECOND_BITS bits for each span that don't depend on its first hash."""
        if self.table is None:
            full = hashing.hash_spans(hashing.mix(self.values + hashing.ODD), starts, ends, None)
        else:
            full = hashing.hash_spans(self.values, starts, ends, hashing.SECOND)
        return (full >> np.uint64(64 - SECOND_BITS)).astype(np.int64)


@dataclass
class Search:
    """What counts as a repeat."""

    width: int  # units in a window
    units: Callable[[np.ndarray, np.ndarray], Units]  # from the bytes and offsets of texts
    within_document: bool  # whether an earlier start in the same document counts


def runs_of_windows(units: Units, width: int) -> tuple[np.ndarray, ...]:
    """All windows as runs with one anchor: text, start, count, anchor, content."""
    found = []
    mask = np.uint64(hashing.BLOCK * 2 - 1)
    for i, j, low, high in hashing.text_blocks(units.offsets, width - 1):
        n = high - low - width + 1
        if n <= 0:
            continue
        codes = units.values[low:high] if units.table is None else units.table[units.values[low:high]]
        sums = hashing.prefix_sums(codes)
        keys, lead, span = units.anchors(sums, low, high)
        packed = keys & ~mask | np.arange(len(keys), dtype=np.uint64)
        least = (hashing.sliding_min(packed[lead:], span)[:n] & mask).astype(np.int32)
        first = np.maximum(units.offsets[i:j] - low, 0)
        stop = np.minimum(units.offsets[i + 1:j + 1] - low - width + 1, n)
        text = np.flatnonzero(stop > first)
        first, stop = first[text], stop[text]
        inside = np.zeros(n + 1, np.int8)
        inside[first] = 1
        inside[stop] = -1
        starts = np.ones(n, bool)
        starts[1:] = least[1:] != least[:-1]
        starts[first] = True
        starts &= np.cumsum(inside[:n], dtype=np.int8) > 0
        begin = np.flatnonzero(starts)
        own = np.searchsorted(first, begin, "right") - 1
        end = np.minimum(np.append(begin[1:], n), stop[own])
        found.append((text[own] + i, begin + low - units.offsets[text[own] + i], end - begin, keys[least[begin]],
                      hashing.span_hash(sums, begin, end - 1 + width)))
    if not found:
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    return tuple(np.concatenate(x) for x in zip(*found))


def later_copies(key: np.ndarray, doc: np.ndarray, within_document: bool,
                 second: np.ndarray | None = None) -> np.ndarray:
    """Which rows repeat an earlier row of the batch; rows are in order of document and start.

    With ``second``, a row must agree in it too with the first row of its key.
    """
    order = np.argsort(key, kind="stable")
    ordered = key[order]
    new = np.ones(len(key), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    leader = order[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
    later = ~new if within_document else doc[order] != doc[leader]
    if second is not None:
        later &= second[order] == second[leader]
    out = np.empty(len(key), bool)
    out[order] = later
    return out


def joined_neighbours(known: np.ndarray, doc: np.ndarray, start: np.ndarray,
                      count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows to keep once ``known`` spans that follow each other in a document are one, and the counts of these rows."""
    goes_on = np.zeros(len(known), bool)
    goes_on[1:] = known[1:] & known[:-1] & (doc[1:] == doc[:-1]) & (start[1:] == start[:-1] + count[:-1])
    head = np.flatnonzero(~goes_on)
    return head, np.add.reduceat(count, head) if len(head) else count


def _slices(batch: pa.RecordBatch, search: Search) -> Iterator[tuple[int, int, Units]]:
    data, offsets = hashing.buffers(batch.column(1))
    for i, j in hashing.text_slices(offsets):
        yield i, j, search.units(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])


def _by_doc(batch: pa.RecordBatch) -> pa.RecordBatch:
    ids = batch.column(0).to_numpy(zero_copy_only=False)
    return batch if (ids[1:] >= ids[:-1]).all() else batch.take(pa.array(np.argsort(ids, kind="stable")))


def carried(docs: DataFrame) -> list[str]:
    """Columns of ``docs`` that only accompany its texts."""
    return [c for c in docs.columns if c not in ("row", "text")]


def repeated_spans(docs: DataFrame, search: Search) -> DataFrame:
    """For each document with repeated windows: its row and ``spans``, runs of such windows.

    ``docs`` has row (a number of its own for each document), text, and columns to carry along.
    A window is repeated if an equal one starts earlier: in a document with a smaller row or,
    with ``within_document``, before it in its own.
    """
    width, within = search.width, search.within_document
    number = lambda x: pa.array(x.view(np.int64) if x.dtype == np.uint64 else x.astype(np.int64))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = _by_doc(batch)
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            parts = [(text + i, *rest) for i, _, units in _slices(batch, search)
                     for text, *rest in [runs_of_windows(units, width)]]
            if not parts:
                continue
            text, start, count, anchor, content = (np.concatenate(x) for x in zip(*parts))
            doc = ids[text]
            known = later_copies(anchor + content * hashing.ODD, doc, within)
            head, count = joined_neighbours(known, doc, start, count)
            known, anchor, content, doc, start = (x[head] for x in (known, anchor, content, doc, start))
            spread = hashing.mix(content + np.arange(len(doc), dtype=np.uint64))  # settled rows need no common task
            # Parts that differ from row to row lie side by side, so that the rest compresses well.
            yield pa.RecordBatch.from_arrays(
                [number(doc), pa.array(known), number(np.where(known, spread, anchor)),
                 number(np.where(known, np.uint64(0), content)), number(start), number(count)],
                ["row", "repeated", "anchor", "content", "start", "count"])

    rows = docs.select("row", "text").mapInArrow(
        runs, "row bigint, repeated boolean, anchor bigint, content bigint, start bigint, count bigint")
    under_anchor = (Window.partitionBy("anchor").orderBy("content", "row", "start")
                    .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    alike = Window.partitionBy("anchor", "content").orderBy("row", "start")
    again = F.row_number().over(alike) > 1 if within else F.col("row") > F.first("row").over(alike)
    judged = stage(
        rows.withColumn("mixed", F.first("content").over(under_anchor) != F.last("content").over(under_anchor))
        .withColumn("repeated", F.col("repeated") | again)
        .where("repeated or mixed").select("row", "start", "count", "repeated"), "window-runs")

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = _by_doc(batch.filter(pc.greater(pc.fill_null(pc.list_value_length(batch.column(2)), 0), 0)))
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            lists = batch.column(2)
            bounds = lists.offsets.to_numpy()
            begin, size = (lists.values.field(k).to_numpy(zero_copy_only=False) for k in (0, 1))
            for i, j, units in _slices(batch, search):
                a, b = bounds[i], bounds[j]
                row = np.repeat(np.arange(j - i), np.diff(bounds[i:j + 1]))
                order = np.lexsort((begin[a:b], row))
                row, first, count = row[order], begin[a:b][order], size[a:b][order]
                at = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
                row = np.repeat(row, count)
                where = units.offsets[row] + at
                key = hashing.hash_spans(units.values, where, where + width, units.table)
                doc = ids[row + i]
                second = units.second_hash(where, where + width)
                known = later_copies(key, doc, within, second)
                head, count = joined_neighbours(known, doc, at, np.ones(len(at), np.int64))
                known, key, doc, at, second = (x[head] for x in (known, key, doc, at, second))
                spread = hashing.mix(key + np.arange(len(key), dtype=np.uint64))
                place = at << SECOND_BITS | np.where(known, 0, second)
                yield pa.RecordBatch.from_arrays(
                    [number(doc), pa.array(known), number(count), number(np.where(known, spread, key)), number(place)],
                    ["row", "repeated", "count", "window", "place"])

    listed = F.collect_list(F.struct("start", "count"))
    open_runs = judged.where("not repeated").groupBy(F.col("row").alias("open_row")).agg(listed.alias("runs"))
    # An outer join, as in with_spans: both then read the same shuffled copy of the texts.
    compared = (docs.join(open_runs, F.col("row") == F.col("open_row"), "left")
                .select("row", "text", "runs", *carried(docs))
                .mapInArrow(windows, "row bigint, repeated boolean, count bigint, window bigint, place bigint")
                .repartition("window")
                .select("row", "repeated", "count", "window", F.shiftright("place", SECOND_BITS).alias("start"),
                        F.col("place").bitwiseAND((1 << SECOND_BITS) - 1).alias("second")))
    same = Window.partitionBy("window", "second").orderBy("row", "start")
    again = F.row_number().over(same) > 1 if within else F.col("row") > F.first("row").over(same)
    single = (compared.withColumn("repeated", F.col("repeated") | again).where("repeated")
              .select("row", "start", "count"))
    return (judged.where("repeated").select("row", "start", "count").unionByName(single)
            .groupBy("row").agg(listed.alias("spans")))


def covered(units: int, spans: list | None, width: int) -> np.ndarray:
    """Which of a text's units lie in a repeated window."""
    edge = np.zeros(units + 1, np.int64)
    if spans is not None and len(spans[0]):
        np.add.at(edge, spans[0], 1)
        np.add.at(edge, spans[0] + spans[1] - 1 + width, -1)
    return np.cumsum(edge[:-1]) > 0


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """row, text, spans and the carried columns of every document; spans is null where nothing repeats."""
    return (docs.join(spans.withColumnRenamed("row", "span_row"), F.col("row") == F.col("span_row"), "left")
            .select("row", "text", "spans", *carried(docs)))


def each_with_spans(batch: pa.RecordBatch) -> Iterator[tuple[int, tuple[np.ndarray, np.ndarray] | None]]:
    """Row number, and starts and counts of its spans, from the third column."""
    lists = batch.column(2)
    bounds = lists.offsets.to_numpy()
    start, count = (lists.values.field(k).to_numpy(zero_copy_only=False) for k in (0, 1))
    for i in range(len(lists)):
        a, b = bounds[i], bounds[i + 1]
        yield i, (start[a:b], count[a:b]) if b > a else None

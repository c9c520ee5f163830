"""Hard negatives for contrastive training, searched exactly through an inverted multi-index.

For an anchor and a positive (a near row of its label), a hard negative is a row of another
label that scores almost as high as the positive, but not so high that its label is in doubt.

A vector is cut into halves, and each half belongs to the nearest centre of its codebook, so
two small codebooks make many cells.  The score of any row of a cell is at most the sum of
two half-scores: that of the centre, plus what the radius around it can add.  A heap visits an
anchor's cells by falling sums and stops once the next cell can't hold anything that
the anchor still looks for; how high that is, a fixed sample of rows tells beforehand.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.ordering import stage

SAMPLE = 4096  # rows that the codebooks and first thresholds are learned from; all rows are indexed
CENTRES = 16  # of each half; their squares are the cells
REGION = 4096  # rows that are scored together
TEAM = 1 << 16  # anchors that meet a region at a time
BLOCK = 512  # anchors whose scores are held at a time
SCALE = 256
ANCHOR = "id bigint, label int, codes array<bigint>, lows array<double>, highs array<double>"


def usable_rows(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """(id, label, codes): rows with a label and a finite vector, components as whole numbers.

    Vectors of another length than most have none to be compared with and are left out, as are
    empty ones.  Of several rows with one vec_id, that with the least label and vector stays.
    """
    finite = F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))), F.lit(False))
    codes = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
    rows = embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select(
        F.col("vec_id").cast("bigint").alias("id"), F.struct(F.col("label").cast("int").alias("label"), codes.alias("codes")).alias("row"))
    rows = rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*")
    rows = stage(rows.where(F.size("codes") > 0), "vectors")
    sizes = rows.groupBy(F.size("codes").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("codes") == (sizes["size"] if sizes else 0))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of equally long lists as one matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _centres(points: np.ndarray, rounds: int = 8) -> np.ndarray:
    """k-means centres, begun from evenly spaced points."""
    centres = np.unique(points, axis=0)
    centres = centres[np.linspace(0, len(centres) - 1, min(CENTRES, len(centres))).astype(int)]
    for _ in range(rounds):
        nearest = _nearest(points, centres)
        centres = np.stack([points[nearest == k].mean(axis=0) if (nearest == k).any() else c for k, c in enumerate(centres)])
    return centres


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


def visited_cells(first: np.ndarray, second: np.ndarray, least: float) -> Iterator[tuple[int, int]]:
    """Cells (i, j) by falling ``first[i] + second[j]``, as long as the sum reaches ``least``."""
    a, b = np.argsort(-first), np.argsort(-second)
    heap = [(-first[a[0]] - second[b[0]], 0, 0)]
    while heap and -heap[0][0] >= least:
        _, i, j = heapq.heappop(heap)
        yield int(a[i]), int(b[j])
        if j + 1 < len(b):
            heapq.heappush(heap, (-first[a[i]] - second[b[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (-first[a[i + 1]] - second[b[0]], i + 1, 0))


def _eligible(scores: np.ndarray, ids: np.ndarray, labels: np.ndarray, others: np.ndarray, other_labels: np.ndarray,
              same: bool) -> np.ndarray:
    """Scores of an anchor block with all rows, those of the wrong label or of the anchor itself at -inf."""
    fits = ((labels[:, None] == other_labels) == same) & (ids[:, None] != others)
    return np.where(fits, scores, -np.inf)


class MultiIndex:
    """The two codebooks, what is known of each cell, and a sample of rows; every task keeps a copy."""

    def __init__(self, rows: DataFrame):
        sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toArrow()
        points = _matrix(sample["codes"])
        self.cut = points.shape[1] // 2
        self.sample = sample["id"].to_numpy(), sample["label"].to_numpy(), points
        self.books = [_centres(half) for half in self._halves(points)]
        self.radii = [np.zeros(len(b)) for b in self.books]
        self.regions: dict[int, range] = {}

    def place(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every row with its cell and its distance from the centre of each half."""
        for batch in batches:
            if not len(batch):
                continue
            halves = self._halves(_matrix(batch.column(2)))
            near = [_nearest(h, b) for h, b in zip(halves, self.books)]
            away = [np.sqrt(((h - b[n]) ** 2).sum(axis=1)) for h, b, n in zip(halves, self.books, near)]
            cell = near[0] * len(self.books[1]) + near[1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell, pa.int32()), *map(pa.array, away)],
                                             ["id", "label", "codes", "cell", "away0", "away1"])

    def arrange(self, rows: DataFrame) -> DataFrame:
        """(id, label, codes, region) of all rows; notes the radii and regions of the cells."""
        size = [len(b) for b in self.books]
        placed = stage(rows.select("id", "label", "codes").mapInArrow(
            self.place, "id bigint, label int, codes array<bigint>, cell int, away0 double, away1 double"), "cells")
        # One row for each cell, CENTRES squared at most.
        cells = placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("away0").alias("r0"), F.max("away1").alias("r1")).collect()
        region, room = 0, REGION
        for c in sorted(cells):
            for half, k in enumerate(divmod(c["cell"], size[1])):
                self.radii[half][k] = max(self.radii[half][k], c[f"r{half}"])
            if c["n"] > room:  # small cells share a region, a large one has several
                region, room = region + 1, REGION
            parts = -(-c["n"] // REGION)
            self.regions[c["cell"]] = range(region, region + parts)
            region, room = region + parts - 1, room - c["n"] if parts == 1 else 0
        lookup = lambda f: F.array(*[F.lit(f(self.regions.get(c, range(1)))) for c in range(size[0] * size[1])])[F.col("cell")]
        return placed.select("id", "label", "codes", (
            lookup(lambda r: r.start) + F.pmod(F.xxhash64("id"), lookup(len))).cast("int").alias("region"))

    def _halves(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return points[:, :self.cut], points[:, self.cut:]

    def _raised(self, ids: np.ndarray, labels: np.ndarray, points: np.ndarray, lows: np.ndarray, highs: np.ndarray, same: bool,
                keep: int) -> np.ndarray:
        """``lows`` raised to the score of the ``keep``-th best row that the sample has in each window."""
        others, other_labels, sample = self.sample
        scores = _eligible(points @ sample.T, ids, labels, others, other_labels, same)
        lows = lows.copy()
        if len(sample) >= keep:
            for k in range(lows.shape[1]):
                inside = np.where(scores <= highs[:, k:k + 1], scores, -np.inf)
                lows[:, k] = np.maximum(lows[:, k], np.partition(inside, -keep, axis=1)[:, -keep])
        return lows

    def visit(self, batches: Iterator[pa.RecordBatch], same: bool, keep: int) -> Iterator[pa.RecordBatch]:
        """Each anchor once for every region that may hold one of the rows it looks for."""
        for whole in batches:
            for at in range(0, len(whole), BLOCK):
                batch = whole.slice(at, BLOCK)
                ids, labels = (batch.column(k).to_numpy() for k in (0, 1))
                points, lows, highs = (_matrix(batch.column(k)) for k in (2, 3, 4))
                lows = self._raised(ids, labels, points, lows, highs, same, keep)
                # Half a point makes up for rounding; scores are whole numbers.
                bounds = [h @ b.T + np.sqrt((h ** 2).sum(axis=1))[:, None] * r + 0.5
                          for h, b, r in zip(self._halves(points), self.books, self.radii)]
                least = np.where(lows <= highs, lows, np.inf).min(axis=1)
                rows, regions = [], []
                for i in np.flatnonzero(least < np.inf):
                    wanted = {r for a, b in visited_cells(bounds[0][i], bounds[1][i], least[i])
                              for r in self.regions.get(a * len(self.books[1]) + b, ())}
                    rows += [i] * len(wanted)
                    regions += wanted
                width = lows.shape[1]
                raised = pa.ListArray.from_arrays(pa.array(np.arange(len(lows) + 1) * width, pa.int32()), pa.array(lows.reshape(-1)))
                out = pa.RecordBatch.from_arrays([*batch.columns[:3], raised, batch.column(4)],
                                                 ["id", "label", "codes", "lows", "highs"]).take(pa.array(rows, pa.int64()))
                yield pa.RecordBatch.from_arrays([*out.columns, pa.array(regions, pa.int32())], [*out.schema.names, "region"])


def best_rows(index: MultiIndex, rows: DataFrame, anchors: DataFrame, same: bool, keep: int) -> DataFrame:
    """(id, number, place, other, score): each anchor's ``keep`` best rows in each of its score windows.

    ``rows`` are arranged by ``index`` and ``anchors`` has the columns of ANCHOR; windows are
    numbered from 0 by their place in lows and highs.  ``same`` tells whether rows of the
    anchor's label or of others are wanted.
    """
    def compare(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        others, other_labels, points = rows["id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["codes"]) if len(rows) else None
        found = [[], [], [], []]
        for at in range(0, len(anchors) if len(rows) else 0, BLOCK):
            part = anchors.slice(at, BLOCK)
            ids, lows, highs = part["id"].to_numpy(), _matrix(part["lows"]), _matrix(part["highs"])
            scores = _eligible(_matrix(part["codes"]) @ points.T, ids, part["label"].to_numpy(), others, other_labels, same)
            for k in range(lows.shape[1]):
                left = np.where((scores >= lows[:, k:k + 1]) & (scores <= highs[:, k:k + 1]), scores, -np.inf)
                for _ in range(min(keep, len(others))):
                    top = left.argmax(axis=1)  # the first of equals, which has the least id
                    value = left[np.arange(len(top)), top]
                    hit = np.flatnonzero(value > -np.inf)
                    for column, values in zip(found, (ids[hit], np.full(len(hit), k), others[top[hit]], value[hit])):
                        column.append(values)
                    left[np.arange(len(top)), top] = -np.inf
        whole = lambda parts: pa.array(np.concatenate(parts).astype(np.int64) if parts else np.empty(0, np.int64))
        return pa.table([whole(c) for c in found], ["id", "number", "other", "score"])

    teams = -(-anchors.count() // TEAM)
    visits = anchors.mapInArrow(partial(index.visit, same=same, keep=keep), f"{ANCHOR}, region int").withColumn(
        "team", F.pmod(F.xxhash64("id"), F.lit(max(teams, 1))).cast("int"))
    dealt = rows.withColumn("team", F.explode(F.sequence(F.lit(0), F.lit(max(teams - 1, 0)))))
    found = visits.groupBy("region", "team").cogroup(dealt.groupBy("region", "team")).applyInArrow(
        compare, "id bigint, number bigint, other bigint, score bigint")
    order = Window.partitionBy("id", "number").orderBy(F.desc("score"), "other")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= keep)


def mine_hard_negatives(embeddings: DataFrame, anchor_every: int = 50, positives: int = 5, negatives: int = 3,
                        low_percent: int = 50, high_percent: int = 95, scale: int = SCALE) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) from a table of vec_id, embedding and label.

    Anchors are the rows whose vec_id is divisible by ``anchor_every``; their positives are their
    ``positives`` best other rows of the same label.  For each, the best ``negatives`` rows of
    other labels follow that score between the two percentages of the positive's score.  A score
    is the inner product of the components times ``scale``, rounded down; ties go to the smaller
    vec_id.  Scores are exact up to 2**53.  The result is exact, not approximate: only cells that
    can't hold a better row are skipped.  Rows without a label or a finite vector take no part
    (see ``usable_rows``); other columns are ignored.
    """
    spark = embeddings.sparkSession
    rows = usable_rows(embeddings, scale)
    if rows.isEmpty():
        return spark.createDataFrame([], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, "
                                         "positive_score bigint, negative_score bigint")
    index = MultiIndex(rows)
    arranged = index.arrange(rows)
    anchors = rows.where(F.col("id") % anchor_every == 0)
    endless = lambda sign: F.array(F.lit(sign * float("inf")))
    near = stage(best_rows(index, arranged, anchors.select("*", endless(-1).alias("lows"), endless(1).alias("highs")), True, positives), "positives")
    # Below 0 a percentage of the score would lie above it, so such positives have no negatives.
    usable = near.where("score >= 0")
    low = F.ceil(F.col("score") * low_percent / 100)
    window = F.struct("place", low.cast("double").alias("low"), F.expr(f"score * {high_percent} div 100").cast("double").alias("high"))
    windows = usable.groupBy("id").agg(F.array_sort(F.collect_list(window)).alias("windows"))
    # Every anchor gets the same number of windows; those without a positive are empty.
    filled = lambda name, empty: F.transform(F.sequence(F.lit(1), F.lit(positives)), lambda k: F.coalesce(
        F.try_element_at("windows", k)[name], F.lit(empty)))
    wanted = anchors.join(windows, "id").select("id", "label", "codes", filled("low", 1.0).alias("lows"), filled("high", 0.0).alias("highs"))
    hard = best_rows(index, arranged, wanted, False, negatives)
    pairs = usable.select("id", (F.col("place") - 1).cast("bigint").alias("number"), F.col("other").alias("positive_id"),
                          F.col("score").alias("positive_score"))
    return hard.join(pairs, ["id", "number"]).select(
        F.col("id").alias("anchor_id"), "positive_id", F.col("place").alias("rank"), F.col("other").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))

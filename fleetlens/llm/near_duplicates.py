"""Near-duplicate documents, found by HyperMinHash sketches and confirmed on whole texts.

A document's shingles are dealt by hash into buckets.  Of the least hash in each bucket a
sketch keeps the number of leading zeros and a few bits after them, two bytes in all.
Documents that agree in a band of buckets are candidates; the share of equal buckets,
less what chance alone makes equal, estimates their similarity and drops most false ones.
The rest are compared on their full shingle sets.

Documents with the same shingles are treated as one throughout, so copies cost nothing.
In a band's group every member is first compared with the group's hubs, which links most
of what belongs together.  Members that are still in another component than most of their
group are then compared with all of it, sketch by sketch in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import hashing
from fleetlens.llm.components import connected_components
from fleetlens.llm.ordering import stage
from fleetlens.llm.rows import numbered, unboxed
from fleetlens.llm.shingles import rows_of, shingle_keys

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
BUCKETS = 64
BAND = 3  # buckets that must agree; a pair at 80 % is missed once in three million
MANTISSA = 10  # bits kept after the leading one
SLACK = 0.27  # an estimate from 64 buckets is this far below 80 % once in three million pairs
FINE_SLACK = 5  # standard errors allowed to an estimate by fine sketches, as rarely exceeded
BLOCK = 512  # sketches on either side of a block of comparisons
FINE_BITS = 11  # a fine sketch has 2 ** FINE_BITS one-byte registers
BAND_BITS = 5  # low bits of a band's key, which hold its number

_borrow = np.argsort(np.random.default_rng(7).random((BUCKETS, BUCKETS)), axis=1)
_borrow = np.array([[j, *row[row != j]] for j, row in enumerate(_borrow)])  # where an empty bucket looks for a value


def sketches(keys: np.ndarray, rows: int) -> np.ndarray:
    """HyperMinHash of each row's shingles: ``rows`` x BUCKETS two-byte registers."""
    bucket = keys >> np.uint64(42)  # row and the upper six bits of the hash
    new = np.append(True, bucket[1:] != bucket[:-1])[:len(keys)]
    least = (keys[new] & np.uint64((1 << 42) - 1)).astype(np.float64) + 1
    fraction, exponent = np.frexp(least)
    out = np.zeros((rows, BUCKETS), np.uint16)
    out.reshape(-1)[bucket[new].astype(np.int64)] = (exponent << MANTISSA) + ((fraction * 2 - 1) * (1 << MANTISSA)).astype(np.int64)
    for part in np.array_split(np.flatnonzero((out == 0).any(axis=1) & (out != 0).any(axis=1)), 1 + rows // 1000):
        filled = (out[part] != 0)[:, _borrow].argmax(axis=2)  # first filled bucket in each bucket's own order
        out[part] = np.take_along_axis(out[part], _borrow[np.arange(BUCKETS), filled], axis=1)
    return out


def chance(n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Probability that unrelated sets of n and m shingles agree in a register."""
    step = 2.0 ** -np.arange(43)
    same = lambda x: np.exp(-np.outer(x / BUCKETS, step / 2)) - np.exp(-np.outer(x / BUCKETS, step))
    return (same(n) * same(m)).sum(axis=1) / (1 << MANTISSA)


def _sketch(docs: DataFrame, words: int) -> DataFrame:
    """row, n_shingles, two sums that tell shingle sets apart, and the sketch."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = hashing.buffers(batch.column(1))
            for i, j in hashing.text_slices(offsets):
                keys = shingle_keys(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], words)
                row = rows_of(keys)
                ends = np.searchsorted(row, np.arange(j - i + 1))
                sums = []
                for seed in (1, 2):
                    total = np.zeros(len(keys) + 1, np.uint64)
                    np.cumsum(hashing.mix((keys & np.uint64((1 << 48) - 1)) * hashing.ODD + np.uint64(seed)), out=total[1:])
                    sums.append(pa.array((total[ends[1:]] - total[ends[:-1]]).view(np.int64)))
                registers = pa.array([r.tobytes() for r in sketches(keys, j - i)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0)[i:j], pa.array(np.diff(ends)), *sums, registers],
                                                 ["row", "n_shingles", "high", "low", "sketch"])

    return docs.select("row", "text").mapInArrow(
        sketch, "row bigint, n_shingles bigint, high bigint, low bigint, sketch binary")


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        registers = _registers(batch.column(1))
        bands = registers[:, :BUCKETS // BAND * BAND].reshape(len(registers), -1, BAND).astype(np.uint64)
        key = np.broadcast_to(np.arange(bands.shape[1], dtype=np.uint64), bands.shape[:2])
        for part in range(BAND):
            key = key << np.uint64(16) | bands[:, :, part]
        key = hashing.mix(key) >> np.uint64(BAND_BITS) << np.uint64(BAND_BITS) | np.arange(bands.shape[1], dtype=np.uint64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(key.reshape(-1).view(np.int64)),
             pa.array(np.repeat(batch.column(0).to_numpy(zero_copy_only=False), bands.shape[1]))], ["band", "id"])


def _alike(left: np.ndarray, right: np.ndarray, n: np.ndarray, m: np.ndarray, percent: int) -> np.ndarray:
    """Which rows of two arrays of sketches, of sets of n and m shingles, may be similar enough."""
    base = chance(n, m)
    share = ((left == right).mean(axis=1) - base) / (1 - base)
    return (share >= percent / 100 - SLACK) & (100 * np.minimum(n, m) >= percent * np.maximum(n, m))


def _first_band(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Number of the first band in which each row of ``left`` agrees with ``right``."""
    return (left == right)[:, :BUCKETS // BAND * BAND].reshape(len(left), BUCKETS // BAND, BAND).all(axis=2).argmax(axis=1)


def _finely_alike(left: np.ndarray, right: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which rows of ``left`` may be similar enough to ``right``, by fine sketches; ``sizes`` are of both sets together.

    The least hashes of the buckets are a sample without replacement of the union of two sets,
    so the error shrinks as the sample nears the whole.  FINE_SLACK standard errors are allowed.
    """
    least = percent / 100
    sample = ((left | right) > 0).sum(axis=1)
    union = np.maximum(sizes / (1 + least), sample)
    error = np.sqrt(least * (1 - least) * (1 / sample - 1 / union)) + 1 / sample
    return ((left == right) & (right > 0)).sum(axis=1) >= (least - FINE_SLACK * error) * sample


def _registers(sketches: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(sketches.to_pylist()), np.uint16).reshape(-1, BUCKETS)


def _band_members(sets: DataFrame) -> DataFrame:
    """band, id and size of every group of two or more shingle sets that agree in a band."""
    bands = stage(sets.select("id", "sketch").mapInArrow(_bands, "band bigint, id bigint"), "bands")
    groups = bands.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    return stage(bands.join(groups, "band"), "band-members")


def _hub_candidates(sets: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of shingle sets, each member of a band's group with the hubs of it."""
    # The text that others were made from shares bands with most of them.  With the first and the
    # last member beside it, groups of up to three have all their pairs compared.
    central = members.groupBy("id").agg(F.sum("size").alias("weight"))
    hubs = members.join(central, "id").groupBy("band").agg(
        F.max(F.struct("weight", "id"))["id"].alias("hub"), F.min("id").alias("first"), F.max("id").alias("last"))
    pairs = (members.join(hubs, "band").select("id", F.explode(F.array("hub", "first", "last")).alias("other"))
             .where("id <> other").select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b"))
             .distinct())

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, m = (batch.column(k).to_numpy(zero_copy_only=False).astype(float) for k in (4, 5))
            keep = _alike(_registers(batch.column(2)), _registers(batch.column(3)), n, m, percent)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    side = lambda name: sets.select(F.col("id").alias(name), F.col("sketch").alias(f"{name}_sketch"),
                                    F.col("n_shingles").alias(f"{name}_size"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .select("a", "b", "a_sketch", "b_sketch", "a_size", "b_size").mapInArrow(alike, "a bigint, b bigint"))


def fine_sketches(keys: np.ndarray, rows: int) -> np.ndarray:
    """A byte of the least hash in each of many buckets of each row's shingles; 0 for an empty bucket."""
    bucket = keys >> np.uint64(48 - FINE_BITS)
    new = np.append(True, bucket[1:] != bucket[:-1])[:len(keys)]
    out = np.zeros(rows << FINE_BITS, np.uint8)
    out[bucket[new].astype(np.int64)] = hashing.mix(keys[new] & np.uint64((1 << 48) - 1)) % np.uint64(255) + np.uint64(1)
    return out.reshape(rows, -1)


def _fine(docs: DataFrame, words: int) -> DataFrame:
    """id and fine sketch of every document."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = hashing.buffers(batch.column(1))
            for i, j in hashing.text_slices(offsets):
                keys = shingle_keys(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], words)
                registers = pa.array([r.tobytes() for r in fine_sketches(keys, j - i)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0)[i:j], registers], ["id", "fine"])

    return docs.select("row", "text").mapInArrow(sketch, "id bigint, fine binary")


def _other_candidates(docs: DataFrame, sets: DataFrame, members: DataFrame, found: DataFrame, words: int,
                      percent: int) -> DataFrame:
    """Pairs (a, b) that share a band but neither a component of ``found`` nor a hub.

    Of each group, the members outside its most frequent component meet all members.  Both
    sides are dealt into blocks, so that a large group spreads over many tasks.
    """
    placed = (members.where("size > 3").join(found, "id", "left")
              .select("band", "id", F.coalesce("component", "id").alias("component")))
    parts = placed.groupBy("band", "component").agg(F.count("*").alias("part"))
    groups = (parts.groupBy("band").agg(F.sum("part").alias("size"), F.max(F.struct("part", "component")).alias("main"))
              .where("main.part < size")
              .select("band", F.col("main.component").alias("main"), F.ceil(F.col("size") / BLOCK).alias("blocks"),
                      F.ceil((F.col("size") - F.col("main.part")) / BLOCK).alias("rest_blocks")))
    open_groups = stage(placed.join(groups, "band"), "open-bands")
    wanted = open_groups.select(F.col("id").alias("row")).distinct()
    sketched = stage(_fine(docs.join(wanted, "row", "left_semi"), words).join(
        sets.select("id", "sketch", "n_shingles"), "id"), "fine-sketches")
    rows = open_groups.join(sketched, "id")
    block = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).alias("block")
    dealt = lambda df, n, name: df.groupBy("band", block(n)).agg(
        F.first("blocks").alias("blocks"), F.first("rest_blocks").alias("rest_blocks"),
        F.collect_list(F.struct("id", "component", "n_shingles", "sketch", "fine")).alias(name))
    every = dealt(rows, "blocks", "every").select(
        "band", "block", F.explode(F.sequence(F.lit(0), F.col("rest_blocks") - 1)).alias("rest_block"), "every")
    rest = dealt(rows.where("component <> main"), "rest_blocks", "rest").select(
        "band", F.col("block").alias("rest_block"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "rest")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                (ids, part, n, left, fine), (others, other_part, m, right, other_fine) = (
                    (*(v.field(k).to_numpy(zero_copy_only=False) for k in range(3)), _registers(v.field(3)),
                     np.frombuffer(b"".join(v.field(4).to_pylist()), np.uint8).reshape(len(v), -1))
                    for v in (batch.column(k)[row].values for k in (0, 1)))
                band = batch.column(2)[row].as_py() & (1 << BAND_BITS) - 1
                pairs = []
                for k in range(len(others)):
                    near = np.flatnonzero(part != other_part[k])
                    size = np.full(len(near), float(m[k]))
                    near = near[_alike(left[near], right[k], n[near].astype(float), size, percent)]
                    near = near[_first_band(left[near], right[k]) == band]  # other bands leave the pair to the first
                    near = near[_finely_alike(fine[near], other_fine[k], n[near] + m[k], percent)]
                    pairs.append(np.stack([np.minimum(ids[near], others[k]), np.maximum(ids[near], others[k])]))
                a, b = np.concatenate(pairs, axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return (every.join(rest, ["band", "block", "rest_block"]).select("every", "rest", "band")
            .mapInArrow(compare, "a bigint, b bigint").distinct())


def _confirmed(docs: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are alike enough."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (left, at), (right, to) = (hashing.buffers(batch.column(k)) for k in (2, 3))
            for i, j in hashing.text_slices(at + to):
                a = shingle_keys(left[at[i]:at[j]], at[i:j + 1] - at[i], words)
                b = shingle_keys(right[to[i]:to[j]], to[i:j + 1] - to[i], words)
                size = lambda keys: np.bincount(rows_of(keys), minlength=j - i)
                both = size(np.intersect1d(a, b, assume_unique=True))
                keep = 100 * both >= percent * (size(a) + size(b) - both)
                yield batch.select(["a", "b"])[i:j].filter(pa.array(keep & (both > 0)))

    text = lambda name: docs.select(F.col("row").alias(name), F.col("text").alias(f"{name}_text"))
    return (pairs.join(text("a"), "a").join(text("b"), "b").select("a", "b", "a_text", "b_text")
            .mapInArrow(compare, "a bigint, b bigint"))


def _grouped_rows(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """row, n_shingles and the first row of its group, for ``docs`` of row and text."""
    sketched = stage(_sketch(docs, words), "sketches")
    sets = stage(sketched.where("n_shingles > 0").groupBy("n_shingles", "high", "low")
                 .agg(F.min("row").alias("id"), F.first("sketch").alias("sketch")), "shingle-sets")
    members = _band_members(sets)
    links = stage(_confirmed(docs, _hub_candidates(sets, members, percent), words, percent), "near-links")
    found = connected_components(links)
    others = stage(_other_candidates(docs, sets, members, found, words, percent), "other-pairs")
    more = stage(_confirmed(docs, others, words, percent), "other-links")
    placed = sets.join(found, "id", "left").select(
        "id", "high", "low", "n_shingles", F.coalesce("component", "id").alias("first_component"))
    # The links found last join whole components, so only those are followed again.
    of = lambda name: placed.select(F.col("id").alias(name), F.col("first_component").alias(f"{name}_component"))
    between = more.join(of("a"), "a").join(of("b"), "b").select(
        F.col("a_component").alias("a"), F.col("b_component").alias("b"))
    joined = connected_components(between).select(F.col("id").alias("first_component"), "component")
    component = placed.join(joined, "first_component", "left").select(
        "high", "low", "n_shingles", F.coalesce("component", "first_component").alias("first_row"))
    return (sketched.join(component, ["n_shingles", "high", "low"], "left")
            .select("row", "n_shingles", F.coalesce("first_row", "row").alias("first_row")))


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every document.

    Documents are linked if their sets of ``words``-word shingles (A-Z as a-z) have a
    Jaccard similarity of ``percent`` or more; component_id is the smallest doc_id that
    links lead to, or the document's own.  A text with fewer words has all of them as
    one shingle.  Texts without words, null ones included, are linked with nothing.
    ``kept`` marks one row of each group, also where rows share a doc_id or have none.
    """
    rows = numbered(docs.select("doc_id", "text"))
    groups = _grouped_rows(rows.select("row", "doc.text"), words, percent)
    own = rows.select("row", "doc.doc_id")
    first = rows.select(F.col("row").alias("first_row"), F.col("doc.doc_id").alias("component_id"))
    return groups.join(own, "row").join(first, "first_row").select(
        "doc_id", "n_shingles", "component_id", (F.col("row") == F.col("first_row")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """One document of each group of near-duplicates, that with the smallest doc_id, with all its columns."""
    rows = numbered(docs)
    kept = _grouped_rows(rows.select("row", "doc.text"), words, percent).where("row = first_row").select("row")
    return unboxed(rows.join(kept, "row", "left_semi"), docs.columns)


def grouped_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents table by similarity of 4-word shingles, and mark the one to keep of each group."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), words=4)

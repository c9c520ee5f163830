"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint has a bit set where most of a text's shingle hashes have it set, so similar
texts get similar fingerprints.  Fingerprints are cut into blocks: two that differ in at most
``bits`` bits agree in all but that many blocks, and are found by joining on every choice
of the blocks that must then be equal.  The Hamming distance confirms each link.

Documents with equal fingerprints are one throughout.  What shares a key is compared by a
search that drops every fingerprint once it is reached, so a crowd of similar ones costs
little more than its size, and a group gives as many links as it has members at most.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.components import connected_components
from fleetlens.llm.ordering import stage

SHINGLE_WORDS = 4
BITS = 4  # fingerprints link at so many differing bits
BLOCKS = 7
SEED = 42
PART = 1024  # members of a key that are always compared in one go
FRONT = 64  # fingerprints from which a search goes on at a time
FAN_OUT = 16
SUMMED = 1 << 16  # hashes whose bits are counted at a time


def shingle_hashes(text: str, words: int = SHINGLE_WORDS) -> Iterator[int]:
    """XXH64 of every run of ``words`` words (A-Z as a-z, single spaces between), repeats included."""
    found = text.encode().lower().split()  # bytes split at ASCII blanks and fold ASCII letters only
    joined = b" ".join(found)
    end, starts, ends = -1, [], []
    for word in found:
        starts.append(end + 1)
        end += len(word) + 1
        ends.append(end)
    last = ends[words - 1:] or ends[-1:]
    return (xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, last))


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text; 0 without words."""
    counts, total = np.zeros(64, np.int64), 0
    hashes = shingle_hashes(text or "", words)
    while len(part := np.fromiter(_take(hashes, SUMMED), ">u8")):
        counts += np.unpackbits(part.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
        total += len(part)
    return int.from_bytes(np.packbits(2 * counts > total).tobytes())


def _take(values: Iterator[int], n: int) -> Iterator[int]:
    return (v for _, v in zip(range(n), values))


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (as a signed number) of every whole text; a null text counts as empty."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(sketch, "doc_id bigint, fingerprint bigint")


def block_masks(bits: int = BITS, blocks: int = BLOCKS) -> list[int]:
    """Masks of every choice of blocks such that fingerprints within ``bits`` bits agree under one of them."""
    edges = [round(i * 64 / blocks) for i in range(blocks + 1)]
    block = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(c) for c in combinations(block, blocks - bits)]


def linked(prints: np.ndarray, bits: int = BITS) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints reachable from one another by steps of at most ``bits`` bits."""
    left, a, b = np.unique(prints), [], []
    while len(left):
        group, front, left = [left[:1]], left[:1], left[1:]
        while len(front) and len(left):
            near = np.zeros(len(left), bool)
            for other in front[:FRONT]:
                near |= np.bitwise_count((left ^ other).view(np.uint64)) <= bits
            group.append(left[near])
            front, left = np.concatenate([front[FRONT:], left[near]]), left[~near]
        members = np.sort(np.concatenate(group))
        # A tree with few branches at each member: none becomes a hot key when links are followed.
        a.append(members[1:])
        b.append(members[(np.arange(1, len(members)) - 1) // FAN_OUT])
    return np.concatenate(a or [left]), np.concatenate(b or [left])


def links(prints: DataFrame, bits: int = BITS) -> DataFrame:
    """Links (a, b) that join all of the distinct fingerprints in ``prints`` within ``bits`` bits of one another."""
    masks = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m).cast("bigint") for m in block_masks(bits)])
    keyed = stage(prints.select("fingerprint", F.posexplode(masks).alias("choice", "mask")).select(
        "fingerprint", "choice", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("shared")), "simhash-keys")
    key = ["choice", "shared"]
    # A large group is cut into parts, and every two of them meet; their number grows with its root.
    parts = F.ceil(F.sqrt(F.col("size") / PART)).cast("int").alias("parts")
    sizes = keyed.groupBy(*key).agg(F.count("*").alias("size")).where("size > 1").select(*key, parts)
    members = stage(keyed.join(sizes, key), "simhash-groups")
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    meets = members.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    pair = [*key, F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [linked(group.values.to_numpy(zero_copy_only=False), bits) for group in batch.column(0)]
            a, b = (np.concatenate([f[k] for f in found]) if found else np.empty(0, np.int64) for k in (0, 1))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    small = meets.where("parts = 1").groupBy(*pair).agg(F.collect_list("fingerprint").alias("prints"))

    def search_group(group: pa.Table) -> pa.Table:
        return pa.table(list(map(pa.array, linked(group["fingerprint"].to_numpy(), bits))), ["a", "b"])

    large = meets.where("parts > 1").select("fingerprint", *pair).groupBy(*key, "low", "high")
    found = small.select("prints").mapInArrow(search, "a bigint, b bigint").unionByName(
        large.applyInArrow(search_group, "a bigint, b bigint"))
    return found.distinct()


def simhash_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, bits: int = BITS) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits) and component_id of every document.

    component_id is the smallest doc_id that can be reached by links between fingerprints that
    differ in at most ``bits`` bits.  A text with fewer words than a shingle is one shingle; texts
    without words, null ones included, have fingerprint 0 and are linked like any other.
    Every row stays, also where rows share a doc_id or have none; a group in which no
    row has a doc_id has a null component_id.  Other columns are ignored.
    """
    prints = stage(fingerprints(docs, words), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc"))
    found = connected_components(links(distinct.select("fingerprint"), bits)).withColumnRenamed("id", "fingerprint")
    placed = stage(distinct.join(found, "fingerprint", "left").select(
        "fingerprint", "first_doc", F.coalesce("component", "fingerprint").alias("component")), "simhash-components")
    groups = placed.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    by_print = placed.join(groups, "component").select("fingerprint", "component_id")
    return prints.join(by_print, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents table by SimHash fingerprints of 4-word shingles."""
    return simhash_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))

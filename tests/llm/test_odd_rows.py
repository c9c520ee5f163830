"""Very long texts, repeated and missing ids, and large benchmarks, all on made-up rows."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from fleetlens.llm import decontamination, fingerprints, line_dedup
from tests.llm.test_corpus import made_up_texts


def edited_texts(rows):
    """Each text with its last half replaced by the start of the next one, by falling doc_id."""
    rows = sorted(rows, reverse=True)
    for (i, text), (_, other) in zip(rows, rows[1:] + rows[:1]):
        half = len(text) // 2
        yield i, text, text[:len(text) - half] + other[:half], other


def test_fingerprints_of_edited_documents(spark, tmp_path):
    rows = [(i, t or "") for i, t in enumerate(made_up_texts())]
    rows += [(100 + k, "\n".join(f"clause {k} {i}" for i in range(300))) for k in range(2)]
    spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in fingerprints.edited_fingerprints(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    for i, text, edited, other in edited_texts(rows):
        r = got[i]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (r.fingerprint == r.edited_fingerprint) >= (text == edited)
        assert 0 <= r.near_edited <= 1 and (r.near_next == 1) >= (text == other)
    assert got[101].near_edited > 0.3 > got[101].near_next + 0.1  # half of the clauses stay in the edited text


def test_fingerprints_of_repeated_and_missing_ids(spark, tmp_path):
    rows = [(1, "one"), (1, "uno"), (None, "two"), (None, "due"), (3, None)]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = fingerprints.edited_fingerprints(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id or 0, r.n_chars) for r in got) == [(0, 3), (0, 3), (1, 3), (1, 3), (3, 0)]


def test_fingerprint_of_a_text_with_very_many_lines(spark):
    lines = [f"line {i}" for i in range(80_000)]
    df = spark.createDataFrame([("\n".join(lines), "\n".join(lines[::-1]), "\n".join(lines[:-1]), lines[-1])], "a string, b string, c string, d string")
    prints = df.select(*[fingerprints.fingerprint(F.col(c)).alias(c) for c in "abcd"])
    back = prints.select("a", "b", fingerprints.combine(F.col("c"), F.col("d")).alias("added"), "c",
                         fingerprints.combine(F.col("a"), F.col("d"), -1).alias("taken")).first()
    assert back.a == back.b == back.added and back.c == back.taken


def test_rows_that_share_an_id_lose_their_own_lines_only(spark):
    licence = "This licence line is far over forty characters long."
    rows = [(1, f"{licence}\nfirst"), (1, f"second text begins with a long line that is its own\n{licence}"), (None, f"{licence}\nlast")]
    rows += [(i, f"{licence}\n{i}") for i in range(2, 6)]
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted(r.text for r in got.collect()) == sorted(
        ["first", "second text begins with a long line that is its own", f"{licence}\nlast", "2", "3", "4", "5"])


def test_texts_that_lose_no_line_stay_where_they_are(spark):
    shared = "This made-up line stands in every tenth text of the table."
    docs = spark.range(0, 600, 1, 6).select(F.col("id").alias("doc_id"), F.concat(
        F.when(F.col("id") % 10 == 0, F.lit(f"{shared}\n")).otherwise(""), F.lit("text "), "id").alias("text"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a table with many lines to drop
    try:
        got = line_dedup.drop_repeated_lines(docs).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert {r.doc_id: r.text for r in got} == {i: f"{shared}\ntext 590" if i == 590 else f"text {i}" for i in range(600)}
    places = {(r.doc_id // 100, r.task) for r in got if r.doc_id % 10}
    assert len(places) == len({task for _, task in places}) == 6


def test_every_word_pair_of_a_large_benchmark_is_known():
    rng = np.random.default_rng(2)
    texts = [" ".join(f"w{w}" for w in rng.integers(1_000_000, size=40)) for _ in range(10_000)]
    items = decontamination._read_benchmark(pa.table({"item_id": np.arange(len(texts)), "text": texts}))
    hashes, first = decontamination.plain_words(*decontamination.hashing.buffers(pa.array(texts)))
    pairs = decontamination.word_pairs(hashes, first)
    found = items.term_of(pairs)
    assert (found[pairs != 0] >= 0).all() and (items.terms[found[pairs != 0]] == pairs[pairs != 0]).all()
    assert (items.term_of(rng.integers(2**63, size=100_000, dtype=np.uint64)) == -1).all()

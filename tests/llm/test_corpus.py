"""Corpus operations against brute-force versions, on small tables with odd rows."""

from __future__ import annotations

import random
import re
import struct
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from fleetlens.llm import (components, decontamination, fingerprints, line_dedup, near_duplicates, packing,
                           passage_dedup, repeats, sharding, suffix_dedup, token_files, tokens, toxicity)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, start string, doc string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> list[str | None]:
    """Invented prose with copies, near copies, shared passages and lines, and odd texts."""
    rng = random.Random(5)
    words = ["".join(rng.choice(["ka", "lo", "mi", "tre", "é", "son"]) for _ in range(rng.randint(1, 4))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage, line = prose(70), "A line, that many documents hold at their top " + prose(3)
    texts: list[str | None] = [prose(rng.randint(1, 160)) for _ in range(20)]
    texts += [f"{line}\n{prose(40)}\n  {line.upper()} \t" for _ in range(7)]
    texts += [f"{prose(30)} {passage} {prose(25)}" for _ in range(4)]
    base = prose(150).split()
    texts += [" ".join([*base[:i], "changed", *base[i + 1:]]) for i in (20, 60, 100)]
    return texts + [texts[3], texts[3], None, "", " \n\t", "\n", "ha " * 400, "x" * 5000, prose(9000), "Ünï, don't. <|endoftext|>"]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else "en", f"s{i % 3}", None, "own", "own") for i, t in texts.items()]
    return spark.createDataFrame(rows[::-1], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df, *names):
    return {r["doc_id"]: tuple(r[n] for n in names) for r in df.collect()}


def library_ids(text):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokens.default_tokenizer()).encode(text or "", add_special_tokens=False).ids


def crc(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def test_token_files_hold_the_librarys_ids(spark, docs, texts, tmp_path):
    token_files.write_token_files(docs, f"{tmp_path}/ids")
    stored = token_files.read_token_files(spark, f"{tmp_path}/ids")
    expected = {i: [*library_ids(t), 2] for i, t in texts.items()}
    assert {r.doc_id: r.ids for r in stored.collect()} == expected
    at, index = 0, by_id(token_files.token_index(stored), "start", "n_tokens", "ids_crc32")
    for i in sorted(expected):
        assert index[i] == (at, len(expected[i]), crc(expected[i]))
        at += len(expected[i])


def test_packing_places_every_token_once(docs, texts, nothing):
    placed = packing.pack_documents(docs, capacity=256)
    filled = {r.sequence_id: r.ids for r in packing.fill_sequences(docs, placed, capacity=256).collect()}
    ids = defaultdict(list)
    rows = sorted(placed.collect(), key=lambda r: (r.doc_id, r.piece))
    for r in rows:
        ids[r.doc_id] += filled[r.sequence_id][r.offset:r.offset + r.length]
    assert ids == {i: [*library_ids(t), 1] for i, t in texts.items()}
    total = sum(r.length for r in rows)
    assert sum(map(len, filled.values())) == total and max(map(len, filled.values())) <= 256
    assert len(filled) <= 1.1 * total / 256 + 1
    assert packing.pack_documents(nothing).count() == 0


def test_shared_lines_go_from_all_but_the_last_document(docs, texts, nothing):
    key = lambda x: x.strip(" \t\n\x0b\x0c\r").translate({c: c + 32 for c in range(65, 91)})
    held = defaultdict(set)
    for i, t in texts.items():
        for x in (t or "").split("\n"):
            held[key(x)].add(i)
    gone = lambda i, x: len(key(x)) >= 40 and len(held[key(x)]) >= 5 and i != max(held[key(x)])
    result = line_dedup.drop_repeated_lines(docs)
    assert result.columns == [*docs.columns, "n_lines", "n_dropped"]
    for i, (text, lines, dropped) in by_id(result, "text", "n_lines", "n_dropped").items():
        kept = [x for x in (texts[i] or "").split("\n") if not gone(i, x)]
        assert (text or "", lines) == ("\n".join(kept), dropped + len(kept))
    assert line_dedup.drop_repeated_lines(nothing).count() == 0


def test_runs_of_earlier_batches_answer_for_new_ones(spark, tmp_path):
    runs = line_dedup.LineRuns(spark, f"{tmp_path}/runs", fan_out=2)
    batch = lambda *rows: spark.createDataFrame(rows, "doc_id bigint, high bigint, low bigint")
    for i in range(5):
        runs.add(batch((i, 1, 1), (i, 10 + i, 0)))
    assert [len(x) for x in runs.levels] == [1, 0, 1]
    assert [tuple(r) for r in runs.repeated(5).collect()] == [(1, 1, 5, 4)]
    assert [r.high for r in runs.unseen(batch((9, 1, 1), (9, 12, 0), (9, 77, 0))).collect()] == [77]


def repeated_units(units, width, seen, document, within):
    gone = np.zeros(len(units), bool)
    for p in range(len(units) - width + 1):
        window = tuple(units[p:p + width])
        if window in seen and (within or seen[window] != document):
            gone[p:p + width] = True
        seen.setdefault(window, document)
    return gone


def test_rows_with_one_hash_by_chance_are_no_copies():
    key, doc = np.array([7, 5, 7, 7, 5], np.uint64), np.array([1, 1, 1, 2, 3])
    second = np.array([4, 9, 4, 8, 9], np.int32)  # row 3 only shares the first hash of rows 0 and 2
    assert repeats.later_copies(key, doc, True, second).tolist() == [False, False, True, False, True]
    assert repeats.later_copies(key, doc, False, second).tolist() == [False, False, False, False, True]
    assert repeats.later_copies(key, doc, False).tolist() == [False, False, False, True, True]


def test_settled_neighbours_become_one_span():
    known = np.array([True, True, False, True, True, True, True])
    doc = np.array([1, 1, 1, 1, 1, 2, 2])
    start = np.array([0, 3, 4, 5, 7, 8, 9])
    count = np.array([3, 1, 1, 1, 1, 1, 2])  # a gap before 7, and another document from 8 on
    head, joined = repeats.joined_neighbours(known, doc, start, count)
    assert head.tolist() == [0, 2, 3, 4, 5] and joined.tolist() == [4, 1, 1, 1, 3]
    assert [len(x) for x in repeats.joined_neighbours(*(x[:0] for x in (known, doc, start, count)))] == [0, 0]


def test_repeated_bytes_are_cut(docs, texts, nothing):
    result, seen = by_id(suffix_dedup.drop_repeated_bytes(docs), "kept", "n_removed", "n_spans"), {}
    for i, t in texts.items():
        data = (t or "").encode()
        gone = repeated_units(data, 100, seen, i, True)
        spans = int((np.diff(gone.astype(int), prepend=0) > 0).sum())
        assert result[i] == (bytes(b for b, g in zip(data, gone) if not g), int(gone.sum()), spans)
    assert suffix_dedup.drop_repeated_bytes(nothing).count() == 0


def test_repeated_passages_are_cut(docs, texts, nothing):
    result, seen = by_id(passage_dedup.drop_repeated_passages(docs), "kept", "n_words", "n_removed"), {}
    for i, t in texts.items():
        words = WORD.findall(t or "")
        gone = repeated_units(words, 50, seen, i, False)
        assert result[i] == (" ".join(w for w, g in zip(words, gone) if not g), len(words), int(gone.sum()))
    assert passage_dedup.drop_repeated_passages(nothing).count() == 0


def test_rows_that_share_a_doc_id_or_have_none(spark):
    rng = random.Random(31)  # invented words
    prose = lambda n: " ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(n))
    same, other, unnamed, item = prose(80), prose(80), prose(80), prose(30)
    rows = [(1, same), (1, same), (1, other), (None, unnamed), (None, unnamed), (None, item), (None, None), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    once = [(1, same), (1, other), (None, unnamed), (None, item)]
    listed = lambda rows: sorted(map(str, rows))
    for cut in (suffix_dedup.drop_repeated_bytes(docs), passage_dedup.drop_repeated_passages(docs)):
        kept = [(r.doc_id, r.kept if isinstance(r.kept, str) else bytes(r.kept).decode()) for r in cut.collect()]
        assert listed(kept) == listed([*once, (1, ""), (None, ""), (None, ""), (2, "")])
    left = [*once, (None, None), (2, None)]
    assert listed(map(tuple, near_duplicates.drop_near_duplicates(docs).collect())) == listed(left)
    found = near_duplicates.near_duplicates(docs).collect()
    assert len(found) == len(rows) and sum(r.kept for r in found) == len(left)
    benchmark = spark.createDataFrame([(0, item)], "item_id bigint, text string")
    clean = decontamination.drop_leaks(docs, benchmark).collect()
    assert listed(map(tuple, clean)) == listed(r for r in rows if r[1] != item)


def linked_by_all_pairs(texts, words=5):
    def shingles(t):
        w = [x.lower() for x in WORD.findall(t or "")]
        return {tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()

    sets = {i: shingles(t) for i, t in texts.items()}
    links = [(i, j) for i in sets for j in sets
             if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    group = {i: i for i in sets}
    for _ in sets:
        for i, j in links:
            group[i] = group[j] = min(group[i], group[j])
    return sets, group


def test_near_duplicates_match_all_pairs(docs, texts, nothing):
    sets, group = linked_by_all_pairs(texts)
    found = by_id(near_duplicates.near_duplicates(docs), "n_shingles", "component_id")
    assert found == {i: (len(s), group[i]) for i, s in sets.items()}
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(group.values())
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_near_duplicates_that_no_hub_links(spark):
    rng = random.Random(11)  # invented words; every text is an edited copy of one
    base = [f"w{rng.randrange(5000)}" for _ in range(400)]
    texts = {}
    for i in range(150):
        words, span = list(base), rng.randrange(0, 350)
        for k in range(span, span + rng.choice([20, 30, 40, 45, 50])):
            words[k % 400] = f"x{i % 75}-{k}" if k % 3 else f"y{i}-{k}"
        texts[i] = " ".join(words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    sets, group = linked_by_all_pairs(texts)
    assert len(set(group.values())) > 1
    assert by_id(near_duplicates.near_duplicates(docs), "component_id") == {i: (g,) for i, g in group.items()}


def test_sketches_rarely_drop_a_pair_at_the_threshold():
    drawn = np.random.default_rng(4).random((2_000_000, near_duplicates.BUCKETS), np.float32) < 0.8
    equal = np.bincount(drawn.sum(axis=1), minlength=near_duplicates.BUCKETS + 1)  # pairs by number of equal buckets
    left = np.ones((len(equal), near_duplicates.BUCKETS), np.uint16)
    right = np.where(np.arange(near_duplicates.BUCKETS) < np.arange(len(equal))[:, None], left, 2)
    size = np.full(len(equal), 1000.0)
    assert equal[~near_duplicates._alike(left, right, size, size, 80)].sum() <= 5


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91)], "a bigint, b bigint")
    found = {r.id: r.component for r in components.connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(41)}, 90: 90, 91: 90}


def test_shards_have_equal_counts_and_follow_the_curve(docs, texts, nothing):
    dealt = sharding.shard_documents(docs, shards=4).collect()
    slots = defaultdict(list)
    for r in sorted(dealt, key=lambda r: (r.shard, r.slot)):
        slots[r.shard].append(r)
        text = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(text) + 16, zlib.crc32(text))
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all([r.slot for r in rows] == list(range(len(rows))) for rows in slots.values())
    order = [r.curve for s in sorted(slots) for r in slots[s]]
    assert order == sorted(order) and sharding.shard_documents(nothing).count() == 0


def test_curve_visits_neighbouring_cells(spark):
    from pyspark.sql import functions as F

    cells = spark.range(512).select(F.array(F.expr("id div 64"), F.expr("id div 8 % 8"), F.expr("id % 8")).alias("cell"))
    rows = sorted(cells.select("cell", sharding.hilbert_index(F.col("cell"), 3, 3).alias("at")).collect(), key=lambda r: r["at"])
    assert [r["at"] for r in rows] == list(range(512))
    assert all(sum(abs(x - y) for x, y in zip(a.cell, b.cell)) == 1 for a, b in zip(rows, rows[1:]))


def test_fingerprints_add_up_and_ignore_order(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([("One, two.\nThree four.", "Three four.\nOne, two.", "One, two.", "Three four.", None)],
                               "a string, b string, c string, d string, e string")
    a, b, c, d, e = df.select(*[fingerprints.fingerprint(F.col(x)).alias(x) for x in "abcde"]).first()
    assert a == b and a != c and [x + y for x, y in zip(c, d)] == a and set(e) == {0}


def test_fingerprints_tell_swapped_values_apart(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([("Height: 3\nWidth: 5", "Height: 5\nWidth: 3")], "a string, b string")
    a, b = df.select(*[fingerprints.fingerprint(F.col(x)).alias(x) for x in "ab"]).first()
    assert a != b


def test_leaks_are_found_and_clean_documents_are_not(spark, docs, texts):
    rng = random.Random(8)
    words = " ".join(t for t in texts.values() if t).split()
    items = [" ".join(rng.choice(words) + rng.choice("abc") for _ in range(30)) for _ in range(6)]
    reworded = items[1].split()
    reworded[4], reworded[17] = "other", "words"
    leaks = spark.createDataFrame([(100, f"{texts[0]} {items[0]} {texts[1]}"), (101, " ".join(reworded)), (102, items[2].upper())],
                                  "doc_id bigint, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (6, None), (7, ""), (8, "word")], "item_id bigint, text string")
    found = decontamination.benchmark_leaks(docs.select("doc_id", "text").unionByName(leaks), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(100, 0), (101, 1), (102, 2)}
    kept = decontamination.drop_leaks(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == len(texts)


def test_items_that_every_document_holds_are_found(spark):
    rng = random.Random(21)  # invented words
    prose = lambda n: " ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(n))
    common, rare = prose(10), [prose(18) for _ in range(12)]
    benchmark = spark.createDataFrame([(0, common), *enumerate(rare, 1)], "item_id bigint, text string")
    table = lambda *texts: spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    pairs = lambda docs: {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(docs, benchmark).collect()}
    assert pairs(table(common)) == {(0, 0)}
    # Between rare items the common one is a small part of every passage.
    beside = f"{rare[0]} {rare[1]} {common} {rare[2]} {rare[3]}"
    assert pairs(table(beside, *[f"{prose(60)} {common}" for _ in range(30)])) == {
        *((i, 0) for i in range(31)), *((0, i) for i in range(1, 5))}


def test_long_items_are_found(spark):
    rng = random.Random(22)  # invented words
    prose = lambda n: " ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(n))
    items = [prose(n) for n in (500, 900, 350, 1300)]
    reworded = [w if k % 8 else "other" for k, w in enumerate(items[1].split())]
    texts = [f"{prose(77)} {items[0]} {prose(300)}", " ".join(reworded), prose(1000),
             f"{prose(20)} {' '.join(items[2].split()[:150])} {prose(400)}", f"{items[3]} {prose(5)} {items[0]}"]
    found = decontamination.benchmark_leaks(
        spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"),
        spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(0, 0), (1, 1), (4, 3), (4, 0)}


def test_common_subsequence():
    assert decontamination.common_subsequence([1, 2, 3, 4, 2], [2, 9, 3, 2, 4]) == 3
    assert decontamination.common_subsequence([], [1]) == 0


def test_classifier_tells_held_out_texts_apart(spark):
    rng = random.Random(3)  # made-up words; "zorg" and "blick" stand for insults
    plain = ["".join(rng.choice("aeioustr") for _ in range(rng.randint(2, 7))) for _ in range(300)]
    rows = []
    for i in range(900):
        words = [rng.choice(plain) for _ in range(rng.randint(5, 60))]
        if i % 3 == 0:
            words[rng.randrange(len(words))] = rng.choice(["Zorgling", "blickest,", "zorgs"])
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    rows.append((900, None, 0))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.train(table, table.where("doc_id % 4 > 0").select("doc_id", "toxic"))
    scores = by_id(toxicity.toxicity_scores(table, model), "score")
    right = [(scores[i][0] >= 0.5) == bool(y) for i, _, y in rows if i % 4 == 0]
    assert len(scores) == len(rows) and sum(right) / len(right) > 0.95
    assert toxicity.drop_toxic(table.where("doc_id < 0"), table.select("doc_id", "toxic")).count() == 0


def test_encoder_keeps_unusual_words_apart():
    texts = ["a\x01b c", "ΑΣ. ΑΣ", "it's, 're. THE. the", "<|endoftext|> <|ENDOFTEXT|>,", "é. É, x..", None, " a b"]
    ids, offsets = tokens.encoder(tokens.default_tokenizer()).encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])] == [library_ids(t) for t in texts]


def test_encoder_holds_more_words_than_it_keeps(monkeypatch):
    monkeypatch.setattr(tokens, "WORDS_KEPT", 50)
    encoder = tokens.WordEncoder(tokens.default_tokenizer())
    for text in (" ".join(f"a{i}" for i in range(40)), " ".join(f"a{i} b{i}" for i in range(80)), "a1 b2 c3"):
        assert encoder.encode(pa.array([text]))[0].tolist() == library_ids(text)


def test_stages_keep_the_columns_of_documents(spark, docs, texts, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 0, 0)], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, "an item that no document holds at all")], "item_id bigint, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    rest = docs
    for _, apply in corpus_pipeline.STAGES[:-1]:
        rest = apply(spark, rest, str(tmp_path))
        assert rest.columns == docs.columns
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {r.doc_id for r in rest.collect()}

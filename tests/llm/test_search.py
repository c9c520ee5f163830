"""Hard negatives, lexical search and SimHash groups against brute-force versions, on made-up rows with odd ones."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from fleetlens.llm import hard_negatives, lexical_search, simhash
from tests.llm.test_corpus import SCHEMA, WORD, made_up_texts

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
VECTORS = "vec_id bigint, embedding array<float>, label int, id string, region string"


def folded(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def best_negatives(rows, every=50):
    """(anchor, positive, rank, negative, both scores) by comparing everything with everything."""
    rows = sorted((i, [math.floor(256 * x) for x in v], label) for i, v, label in rows)
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = []
    for i, v, label in rows:
        if i % every:
            continue
        ranked = sorted((-score(v, w), j, other) for j, w, other in rows if j != i)
        for p, j, _ in [r for r in ranked if r[2] == label][:5]:
            fits = [r for r in ranked if r[2] != label and 50 * -p <= 100 * -r[0] <= 95 * -p][:3]
            out += [(i, j, k + 1, n, -p, -s) for k, (s, n, _) in enumerate(fits)]
    return sorted(out)


def mined(spark, rows):
    df = spark.createDataFrame([(i, v, label, "own", None) for i, v, label in rows], VECTORS).repartition(3)
    return sorted(map(tuple, hard_negatives.mine_hard_negatives(df).collect()))


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, spread):
    """Tight clusters let most cells be skipped; wide ones none.  Small regions make large cells span several."""
    monkeypatch.setattr(hard_negatives, "REGION", 64)
    monkeypatch.setattr(hard_negatives, "TEAM", 5)
    monkeypatch.setattr(hard_negatives, "SAMPLE", 100)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 9))
    points = np.float32(centres[rng.integers(12, size=900)] + spread * rng.normal(size=(900, 9)))
    rows = [(i, v.tolist(), int(rng.integers(4))) for i, v in enumerate(points)]
    rows += [(1000 + i, rows[0][1], i % 3) for i in range(200)]  # one very common vector: ties everywhere
    odd = [(2000, None, 1), (2050, [], 1), (2100, [1.0] * 8 + [float("nan")], 1), (2150, [float("inf")] * 9, 1),
           (2200, [1.0] * 8 + [None], 1), (2250, [1.0] * 9, None), (2300, [1.0] * 4, 1)]
    assert mined(spark, rows + odd + rows[:9]) == best_negatives(rows)


def test_hard_negatives_of_few_rows(spark):
    assert mined(spark, []) == []
    assert mined(spark, [(0, [1.0, 0.0], 1)]) == []
    few = [(0, [1.0, 0.0], 1), (1, [1.0, 0.5], 1), (2, [0.9, 0.0], 2), (3, [-1.0, 0.0], 1)]
    assert mined(spark, few) == best_negatives(few) == [(0, 1, 1, 2, 65536, 58880)]


def test_cells_are_visited_by_falling_sums():
    rng = np.random.default_rng(1)
    a, b = rng.normal(size=7), rng.normal(size=5)
    cells = list(hard_negatives.visited_cells(a, b, 0.2))
    sums = [a[i] + b[j] for i, j in cells]
    assert sums == sorted(sums, reverse=True) and len(set(cells)) == len(cells) == (a[:, None] + b >= 0.2).sum()


def ranked_documents(texts, items, top):
    terms = lambda t: [folded(w) for w in TERM.findall(t or "")]
    docs = {i: Counter(terms(t)) for i, t in texts.items()}
    size = {i: sum(c.values()) for i, c in docs.items() if c}
    df = Counter(t for c in docs.values() for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, n in size.items():
            m = 25 + 75 * n * len(size) // sum(size.values())
            s = sum(math.floor(1000 * math.log((2 * len(size) + 2) / (2 * df[t] + 1))) * (10**9 * docs[i][t] // (1000 * docs[i][t] + 8 * m))
                    for t in terms(text) if docs[i][t])
            scores += [(-s, i)] if s else []
        out += [(item, k + 1, i, -s) for k, (s, i) in enumerate(sorted(scores)[:top])]
    return sorted(out)


def search(spark, texts, items, top=10):
    docs = spark.createDataFrame([(i, t, None, None, None, "own", "own") for i, t in texts], SCHEMA).repartition(3)
    asked = spark.createDataFrame(items, "item_id bigint, text string")
    return sorted(map(tuple, lexical_search.best_documents(docs, asked, top).collect()))


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "PLACES", 8)  # many terms share a place, so bounds are loose
    monkeypatch.setattr(lexical_search, "QUERIES", 3)
    texts = dict(enumerate(made_up_texts()))
    items = [(1, texts[0]), (2, texts[21][:90]), (3, "ha ha Ünï"), (4, "nowhere else"), (5, None), (6, ""), (7, texts[5].upper())]
    want = ranked_documents(texts, items, 10)
    assert {r[0] for r in want} == {1, 2, 3, 7}
    assert search(spark, texts.items(), items) == want
    assert search(spark, texts.items(), items + items) == want


def test_search_with_ties_repeats_and_nothing(spark):
    texts = [(i, "alpha beta") for i in range(30)] + [(40, "gamma"), (None, "alpha"), (3, "alpha beta"), (3, "alpha beta")]
    assert [r[1:3] for r in search(spark, texts, [(1, "Alpha")], 5)] == [(k + 1, k) for k in range(5)]
    assert search(spark, [], [(1, "alpha")]) == search(spark, [(1, None), (2, " .")], [(1, "alpha")]) == search(spark, texts, []) == []


def plain_fingerprint(text):
    words = [folded(w) for w in WORD.findall(text or "")]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(max(len(words) - 3, min(len(words), 1)))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def grouped(prints, bits=4):
    """The least id that steps of at most ``bits`` differing bits lead to, for each id."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints.items():
            least = min(group[j] for j, b in prints.items() if (a ^ b).bit_count() <= bits)
            changed |= least < group[i]
            group[i] = least
    return group


def test_simhash_groups_equal_brute_force(spark):
    texts = dict(enumerate(made_up_texts()))
    docs = spark.createDataFrame([(i, t, None, None, None, "own", "own") for i, t in texts.items()], SCHEMA).repartition(3)
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    groups = grouped(prints)
    got = sorted(map(tuple, simhash.simhash_duplicates(docs).collect()))
    assert got == [(i, f"{prints[i]:016x}", groups[i]) for i in sorted(texts)]


def test_simhash_rows_without_or_with_the_same_id(spark):
    rows = [(5, "a b c d e"), (5, "a b c d e"), (None, "A B c d  e"), (None, "other words are in here"), (None, None), (7, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = sorted((r[0] or 0, r[2] or 0) for r in simhash.simhash_duplicates(docs).collect())
    assert got == [(0, 0), (0, 5), (0, 7), (5, 5), (5, 5), (7, 7)]
    assert simhash.simhash_duplicates(docs.limit(0)).collect() == []


@pytest.mark.parametrize("part", [8, 1024])
def test_crowded_fingerprints_lose_no_link(spark, monkeypatch, part):
    """A crowd of similar fingerprints shares keys; cut into parts or not, its groups are the same."""
    monkeypatch.setattr(simhash, "PART", part)
    rng = random.Random(8)
    crowd = lambda centre, n, flips: [centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, flips))) for _ in range(n)]
    values = crowd(rng.getrandbits(64), 150, 6) + crowd(rng.getrandbits(64), 60, 14) + [0, (1 << 64) - 1]
    prints = {v: v for v in values}
    groups = grouped(prints)
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    found = simhash.links(spark.createDataFrame([(signed(v),) for v in prints], "fingerprint bigint")).collect()
    reached = {v: v for v in prints}
    for _ in prints:
        for a, b in ((r["a"] % 2**64, r["b"] % 2**64) for r in found):
            reached[a] = reached[b] = min(reached[a], reached[b])
    assert reached == groups

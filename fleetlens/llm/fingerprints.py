"""Fingerprints of documents that add up over their paragraphs.

Every line and every clause of it is hashed to a wide vector of bits, and a document's
fingerprint is the sum of these vectors, with each counter kept modulo 2**20 and three
counters to a 64-bit number.  The order of paragraphs doesn't matter, and a paragraph
is added or taken away by adding or subtracting its own fingerprint.  Two fingerprints
with many parts in common have correlated counters, which measures their likeness.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.ordering import stage, with_running_total
from fleetlens.llm.rows import numbered

WIDTH = 40  # 64-bit numbers in a fingerprint
LANES, LANE_BITS = 3, 21  # counters in each, with a spare bit that takes what a sum carries over
ONES = sum(1 << LANE_BITS * i for i in range(LANES))
SPARE = ONES << LANE_BITS - 1
COUNTED = SPARE - ONES  # the bits of all counters without the spare ones
PARTS = r"\n|(?<=[.,;:!?|])\s+"  # ends of lines and clauses; no part spans two lines


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text as an array of WIDTH numbers; a null or empty text has zeros."""
    # A line's own hash keeps its clauses together: values swapped between lines change the sum.
    parts = F.filter(F.concat(F.split(text, "\n"), F.split(text, PARTS)), lambda p: p != "")
    hashes = F.transform(parts, lambda p: F.xxhash64(p))
    zero = F.array_repeat(F.lit(0).cast("bigint"), WIDTH)
    total = F.aggregate(hashes, zero, lambda sums, h: F.transform(
        sums, lambda s, i: (s + F.xxhash64(h, i).bitwiseAND(F.lit(ONES))).bitwiseAND(F.lit(COUNTED))))
    return F.coalesce(total, zero)


def combine(left: Column, right: Column, sign: int = 1) -> Column:
    """Fingerprint after inserting (1) or deleting (-1) the paragraphs that ``right`` stands for."""
    other = (lambda b: b) if sign > 0 else (lambda b: F.lit(SPARE) - b)
    return F.zip_with(left, right, lambda a, b: (a + other(b)).bitwiseAND(F.lit(COUNTED)))


def as_text(print_: Column) -> Column:
    """A fingerprint in hexadecimal."""
    return F.array_join(F.transform(print_, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def _counters(print_: Column) -> Column:
    """The single counters, less their mean."""
    each = F.flatten(F.transform(print_, lambda x: F.array(*[
        F.shiftrightunsigned(x, LANE_BITS * i).bitwiseAND(F.lit((1 << LANE_BITS - 1) - 1)).cast("double") for i in range(LANES)])))
    mean = lambda c: F.aggregate(c, F.lit(0.0), lambda t, x: t + x) / (LANES * WIDTH)
    # The aggregate over a single element gives the counters a name, so they are made once.
    return F.aggregate(F.array(each), F.array().cast("array<double>"), lambda _, c: F.zip_with(
        c, F.array_repeat(mean(c), LANES * WIDTH), lambda x, m: x - m))


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda t, x: t + x)


def likeness(left: Column, right: Column) -> Column:
    """Correlation of two counter arrays (see ``_counters``), from 0 to 1."""
    norm = F.sqrt(_dot(left, left) * _dot(right, right))
    return (F.when(left == right, F.lit(1.0)).when(norm == 0, F.lit(0.0))
            .otherwise(F.least(F.lit(1.0), F.greatest(F.lit(0.0), _dot(left, right) / norm))))


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and an edited form of it, and compare them.

    The edited text has its last half replaced by as many characters from the start of
    the document with the next smaller doc_id (for the smallest one: the largest).  Rows that
    share a doc_id follow one another by text, and rows without one count as the largest.
    """
    rows = numbered(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    text = F.coalesce("doc.text", F.lit("")).alias("text")
    docs = rows.select("row", text)  # both joins below need the same columns, so texts are dealt out once
    sizes = rows.select("row", "doc.doc_id", F.length(text).cast("bigint").alias("n_chars"))
    ranked = stage(with_running_total(sizes, ["row"], F.lit(1).cast("bigint"), "place"), "places")
    total = ranked.count()
    following = ranked.select(F.col("row").alias("next_row"), F.pmod(F.col("place") + 1, F.lit(max(total, 1))).alias("place"))
    links = ranked.join(following, "place").select(F.col("row").alias("to_row"), "doc_id", "next_row", "n_chars")
    # Each document hands the start of its text to the one that it follows.
    heads = docs.join(links, F.col("row") == F.col("next_row")).select(
        "to_row", "doc_id", "n_chars", F.expr("substring(text, 1, int(n_chars div 2))").alias("head"),
        fingerprint(F.col("text")).alias("next_print"))
    edited = docs.join(heads, F.col("row") == F.col("to_row")).select(
        "doc_id", "n_chars", "next_print", fingerprint(F.col("text")).alias("own_print"),
        F.expr("substring(text, 1, int(n_chars - n_chars div 2)) || head").alias("edited"))
    prints = edited.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "own_print", "next_print",
                           fingerprint(F.col("edited")).alias("edited_print"))
    counted = prints.select("*", *[_counters(F.col(f"{c}_print")).alias(f"{c}_counters")
                                   for c in ("own", "edited", "next")])
    return counted.select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("own_print")).alias("fingerprint"),
        as_text(F.col("edited_print")).alias("edited_fingerprint"),
        likeness(F.col("own_counters"), F.col("edited_counters")).alias("near_edited"),
        likeness(F.col("own_counters"), F.col("next_counters")).alias("near_next"))

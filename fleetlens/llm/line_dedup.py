"""Removing lines that many documents repeat, such as headers and licence notices.

What is known about lines lies in sorted runs, one written per batch of documents.
When a level holds enough runs they are merged into one run of the next level, so
a lookup reads few runs and a line is rewritten a few times only.  The runs outlive
a job: later batches are checked against all earlier ones.
"""

from __future__ import annotations

import string
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.ordering import stage
from fleetlens.llm.rows import numbered, unboxed
from fleetlens.sources.staging import run_folder, stage_parquet

LINE_CHARS = 40
LINE_DOCUMENTS = 5
BATCHES = 4
BLANKS = " \t\n\x0b\x0c\r"
KEY = ["high", "low"]  # 128 bits that stand for a line
MARKS = 1 << 24  # bits that tell which rows lose lines; every task holds them


def line_key(line: Column) -> Column:
    """A line without blanks at its ends and with A-Z as a-z."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), string.ascii_uppercase, string.ascii_lowercase)


def keyed_lines(docs: DataFrame, min_chars: int = LINE_CHARS) -> DataFrame:
    """doc_id, number and key of each line whose key has at least ``min_chars`` characters."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("number", "line"))
    return (lines.where(F.length("line") >= min_chars)
            .select("doc_id", "number", line_key(F.col("line")).alias("line"))
            .where(F.length("line") >= min_chars)
            .select("doc_id", "number", F.xxhash64("line").alias("high"), F.xxhash64(F.lit(1), "line").alias("low")))


class LineRuns:
    """Levelled runs of line keys, each with its number of documents and the last of them."""

    def __init__(self, spark: SparkSession, folder: str, fan_out: int = 4):
        self.spark, self.folder, self.fan_out = spark, folder, fan_out
        self.levels: list[list[DataFrame]] = []
        self.written = 0

    def _write(self, run: DataFrame, level: int) -> None:
        self.written += 1
        ordered = run.repartitionByRange(*KEY).sortWithinPartitions(*KEY)
        run = stage_parquet(ordered, f"{self.folder}/level={level}/run-{self.written:06d}")
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == self.fan_out:
            merged = self._merge(self.levels[level])
            self.levels[level] = []
            self._write(merged, level + 1)

    @staticmethod
    def _merge(runs: list[DataFrame]) -> DataFrame:
        return (reduce(DataFrame.unionByName, runs).groupBy(*KEY)
                .agg(F.sum("documents").alias("documents"), F.max("last_doc").alias("last_doc")))

    def add(self, lines: DataFrame) -> None:
        """Add a batch's lines (doc_id and key) as a run; a document belongs to one batch."""
        self._write(lines.select(*KEY, "doc_id").distinct().groupBy(*KEY)
                    .agg(F.count("*").alias("documents"), F.max("doc_id").alias("last_doc")), 0)

    def unseen(self, lines: DataFrame) -> DataFrame:
        """The lines of a new batch that no run holds: an anti-join with each sorted run."""
        return reduce(lambda left, run: left.join(run, KEY, "left_anti"), sum(self.levels, []), lines)

    def repeated(self, min_documents: int) -> DataFrame:
        """Lines found in at least ``min_documents`` documents over all runs."""
        return self._merge(sum(self.levels, [])).where(F.col("documents") >= min_documents)


def split_by_marks(rows: DataFrame, marked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those whose number ``row`` may be in ``marked``, and those where it is not.

    Each number in ``marked`` sets one of ``MARKS`` bits, so every task can hold them however many
    numbers there are, and no row moves.  Rows that share a bit with a marked one are in the first part.
    """
    place = F.pmod(F.xxhash64("row"), F.lit(MARKS))
    word, bit = F.shiftright(place, 6), F.pmod(place, F.lit(64)).cast("int")
    mark = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
    words = marked.groupBy(word.alias("word")).agg(F.bit_or(mark).alias("marks"))
    placed = rows.withColumn("word", word).join(F.broadcast(words), "word", "left")
    found = F.coalesce(F.getbit("marks", bit) == 1, F.lit(False))
    return placed.where(found).select(*rows.columns), placed.where(~found).select(*rows.columns)


@F.pandas_udf(T.StringType())
def without_lines(text: pd.Series, numbers: pd.Series) -> pd.Series:
    def cut(t: str | None, drop) -> str | None:
        if t is None:
            return None
        drop = set(drop)
        return "\n".join(line for i, line in enumerate(t.split("\n")) if i not in drop)

    return pd.Series([cut(t, d) for t, d in zip(text, numbers)], dtype=object)


def drop_repeated_lines(docs: DataFrame, min_chars: int = LINE_CHARS,
                        min_documents: int = LINE_DOCUMENTS) -> DataFrame:
    """``docs`` without the lines that many documents share, plus ``n_lines`` and ``n_dropped``.

    A line counts as its key: blanks at the ends stripped, A-Z lower-cased.  Keys of at
    least ``min_chars`` characters in at least ``min_documents`` documents stay only in
    the document with the largest doc_id; all their lines leave the others.  Every row
    stays.  A null text stays null and counts as one empty line; other columns stay as
    they are, except that n_lines and n_dropped are replaced if ``docs`` has them.
    Every row is a document of its own, also where rows share a doc_id or have none: these
    follow one another by text, and rows without a doc_id come last.
    """
    spark = docs.sparkSession
    rows = numbered(docs)
    lines = stage(keyed_lines(rows.select(F.col("row").alias("doc_id"), "doc.text"), min_chars), "lines")
    runs = LineRuns(spark, run_folder(spark, "line-runs"))
    for batch in range(BATCHES):
        runs.add(lines.where(F.pmod(F.xxhash64("doc_id"), F.lit(BATCHES)) == batch))
    # Written at once, so that the copies of a very common line can be joined in several tasks.
    repeated = stage(runs.repeated(min_documents), "repeated-lines")
    hits = stage(lines.join(repeated, KEY).where(F.col("doc_id") < F.col("last_doc")).select("doc_id", "number"), "line-hits")
    hits = hits.withColumnRenamed("doc_id", "row")
    # Only texts that lose lines travel to meet the numbers of these lines.
    losing, whole = split_by_marks(rows, hits)
    drops = hits.groupBy("row").agg(F.collect_set("number").alias("numbers"))
    rows = losing.join(drops, "row", "left").unionByName(whole, allowMissingColumns=True)
    hit = F.col("numbers").isNotNull()
    cut = without_lines(F.when(hit, F.col("doc.text")), F.when(hit, F.col("numbers")))
    return unboxed(rows, docs.columns, text=F.when(hit, cut).otherwise(F.col("doc.text")),
                   n_lines=F.coalesce(F.size(F.split("doc.text", "\n")), F.lit(1)).cast("bigint"),
                   n_dropped=F.coalesce(F.size("numbers"), F.lit(0)).cast("bigint"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop shared lines from the documents table; per document the line counts and a hash of what stays."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))

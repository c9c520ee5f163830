"""A convolutional classifier for toxic texts, trained here and applied on Spark.

A word is the sum of hashed embeddings of itself and of its first letters, so inflected
and decorated forms of a word count as that word.  Filters of one to three words slide
over a text, the greatest answer of each filter is kept, and a logistic layer weighs them.
The threshold is set for each language, which is guessed from a text's commonest words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import hashing

TOXIC_SAMPLE, CLEAN_SAMPLE = 2500, 3500  # labelled texts a model is fitted on, at most
SAMPLE_CHARS = 50_000  # longer texts are scored whole but not used for fitting
CODE_BITS = 20
PREFIXES = (4, 6)  # bytes
WIDTHS = (1, 2, 3)
FILTERS = 8  # of each width
DIMENSIONS = 12
COMMON_WORDS = {  # frequent words that tell the languages apart
    "en": "the of and to is that for with it was",
    "de": "der die und das den von mit ist nicht ein",
    "fr": "les des et du une que est pour dans qui",
    "es": "los el y las del por con una se para",
}


def word_codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of each word and its prefixes (words x 3), and each text's first word."""
    begin, end, first = hashing.word_spans(data, offsets)
    codes = np.empty((len(begin), len(PREFIXES) + 1), np.int32)
    for i, size in enumerate((*PREFIXES, None)):
        stop = end if size is None else np.minimum(begin + size, end)
        codes[:, i] = hashing.hash_spans(data, begin, stop, hashing.FOLDED) >> np.uint64(64 - CODE_BITS)
    return codes, first


def _language_of_code() -> np.ndarray:
    table = np.zeros(1 << CODE_BITS, np.int8)
    for i, words in enumerate(COMMON_WORDS.values()):
        table[word_codes(*hashing.buffers(pa.array(words.split())))[0][:, -1]] = i + 1
    return table


class Classifier:
    """Embeddings, filters, weights and thresholds; ``score`` is all that tasks call."""

    def __init__(self, row_of_code: np.ndarray, rows: int, seed: int = 1):
        rng = np.random.default_rng(seed)
        normal = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
        self.row_of_code = row_of_code  # 0 for codes too rare to learn from
        self.parameters = {"words": normal(rows, DIMENSIONS, scale=0.1), "bias": np.zeros(1, np.float32),
                           "weights": normal(len(WIDTHS) * FILTERS, scale=0.3)}
        for width in WIDTHS:
            self.parameters[f"filter{width}"] = normal(width, DIMENSIONS, FILTERS, scale=0.4)
            self.parameters[f"shift{width}"] = np.zeros(FILTERS, np.float32)
        self.parameters["words"][0] = 0
        self.languages = _language_of_code()
        self.thresholds = np.zeros(len(COMMON_WORDS) + 1)

    def language(self, codes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Guessed language of each text: 1, 2, ... as in COMMON_WORDS, or 0."""
        found = self.languages[codes[:, -1]]
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        hits = np.bincount(text * (len(COMMON_WORDS) + 1) + found, minlength=(len(first) - 1) * (len(COMMON_WORDS) + 1))
        hits = hits.reshape(len(first) - 1, -1)
        hits[:, 0] = 0
        return hits.argmax(axis=1)

    def _padded(self, rows: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows with blank words after each text, so that no filter sees two texts at once."""
        pad = max(WIDTHS)
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        out = np.zeros((len(rows) + pad * (len(first) - 1), rows.shape[1]), np.int32)
        out[np.arange(len(rows)) + pad * text] = rows
        return out, first[:-1] + pad * np.arange(len(first) - 1)

    def pooled(self, rows: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Greatest answer of every filter in each text, and all answers by width."""
        p, answers = self.parameters, []
        words = sum(p["words"][rows[:, k]] for k in range(rows.shape[1]))
        for width in WIDTHS:
            n = len(words)
            answer = words @ p[f"filter{width}"][0] + p[f"shift{width}"]
            for k in range(1, width):
                answer[:n - k] += words[k:] @ p[f"filter{width}"][k]
            answers.append(answer)
        return np.concatenate([np.maximum.reduceat(a, starts) for a in answers], axis=1), answers

    def margin(self, codes: np.ndarray, first: np.ndarray) -> np.ndarray:
        rows, starts = self._padded(self.row_of_code[codes], first)
        top, _ = self.pooled(rows, starts)
        return np.maximum(top, 0) @ self.parameters["weights"] + self.parameters["bias"][0]

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability-like score of each text; 0.5 is the threshold of its language."""
        codes, first = word_codes(data, offsets)
        above = self.margin(codes, first) - self.thresholds[self.language(codes, first)]
        return 1 / (1 + np.exp(-np.clip(above, -30, 30)))


def _gradients(model: Classifier, rows: np.ndarray, starts: np.ndarray, labels: np.ndarray,
               weight: np.ndarray) -> dict[str, np.ndarray]:
    p = model.parameters
    top, answers = model.pooled(rows, starts)
    active = np.maximum(top, 0)
    error = weight * (1 / (1 + np.exp(-(active @ p["weights"] + p["bias"][0]))) - labels) / len(labels)
    out = {k: np.zeros_like(v) for k, v in p.items()}
    out["weights"] = error @ active
    out["bias"][0] = error.sum()
    back = error[:, None] * p["weights"] * (top > 0)
    ends = np.append(starts[1:], len(rows))
    for i, width in enumerate(WIDTHS):
        own = slice(i * FILTERS, (i + 1) * FILTERS)
        # Only the word at which a filter answered most gets a gradient.
        at = np.array([answers[i][a:b].argmax(axis=0) + a for a, b in zip(starts, ends)])
        grad = back[:, own]
        out[f"shift{width}"] = grad.sum(axis=0)
        for k in range(width):
            inside = at + k < len(rows)
            seen = rows[np.minimum(at + k, len(rows) - 1)]
            value = p["words"][seen].sum(axis=2) * inside[:, :, None]
            out[f"filter{width}"][k] = np.einsum("tf,tfd->df", grad, value)
            change = (grad * inside)[:, :, None] * p[f"filter{width}"][k].T
            for column in range(rows.shape[1]):
                np.add.at(out["words"], seen[:, :, column], change)
    out["words"][0] = 0
    return out


def fit(texts: pa.Array, labels: np.ndarray, steps: int = 900, batch: int = 64, rate: float = 0.02) -> Classifier:
    """Train on labelled texts for about ``steps`` batches; every fifth text only sets the thresholds."""
    epochs = min(40, -(-steps * batch * 5 // (4 * len(labels))))
    data, offsets = hashing.buffers(texts)
    codes, first = word_codes(data, offsets)
    parts = range(0, len(labels), 200)  # keeps the driver's memory flat
    documents = np.zeros(1 << CODE_BITS, np.int64)
    for i in parts:
        ends = first[i:i + 201]
        text = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
        seen = np.unique(text[:, None] << CODE_BITS | codes[ends[0]:ends[-1]]) & ((1 << CODE_BITS) - 1)
        np.add.at(documents, seen, 1)
    common = np.flatnonzero(documents >= 4 + len(labels) // 500)  # rarer ones would be learnt by heart
    row_of_code = np.zeros(1 << CODE_BITS, np.int32)
    row_of_code[common] = np.arange(len(common)) + 1
    model = Classifier(row_of_code, len(common) + 1)
    rows = row_of_code[codes]
    held = np.arange(len(labels)) % 5 == 0
    weight = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-3), 0.5 / max(1 - labels.mean(), 1e-3))
    rng = np.random.default_rng(2)
    mean = {k: np.zeros_like(v) for k, v in model.parameters.items()}
    square = {k: np.zeros_like(v) for k, v in model.parameters.items()}
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(np.flatnonzero(~held))
        for i in range(0, len(order), batch):
            chosen = order[i:i + batch]
            sizes = first[chosen + 1] - first[chosen]
            words = np.repeat(first[chosen] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            part, starts = model._padded(rows[words], np.append(0, np.cumsum(sizes)))
            step += 1
            for k, g in _gradients(model, part, starts, labels[chosen], weight[chosen]).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                move = mean[k] / (1 - 0.9 ** step) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-6)
                model.parameters[k] -= (rate * (1 - epoch / epochs) * (move + 0.01 * model.parameters[k])).astype(np.float32)
            model.parameters["words"][0] = 0
    margins, language = (np.concatenate([f(codes[first[i]:first[min(i + 200, len(labels))]], first[i:i + 201] - first[i])
                                         for i in parts]) for f in (model.margin, model.language))
    overall = _threshold(margins[held], labels[held], 0.0)
    model.thresholds[:] = [_threshold(margins[held & (language == k)], labels[held & (language == k)], overall)
                           for k in range(len(model.thresholds))]
    return model


def _threshold(margins: np.ndarray, labels: np.ndarray, otherwise: float) -> float:
    """The cut with the best F1, in the middle of its gap; ``otherwise`` with under 10 of either label."""
    if min(labels.sum(), len(labels) - labels.sum()) < 10:
        return otherwise
    order = np.argsort(-margins)
    hits = np.cumsum(labels[order])
    best = int((2 * hits / (np.arange(len(labels)) + 1 + labels.sum())).argmax())
    return float(margins[order[best:best + 2]].mean())


def train(docs: DataFrame, labels: DataFrame) -> Classifier:
    """Fit on at most TOXIC_SAMPLE toxic and CLEAN_SAMPLE clean rows of ``labels`` (doc_id, toxic).

    The rows are chosen by a hash of doc_id.  Null texts, null labels and texts over SAMPLE_CHARS
    characters are not used for fitting.  Without labels every text scores 0.5 less a little.
    """
    chosen = [labels.where(F.col("toxic") == value).select("doc_id", "toxic").dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(size) for value, size in ((1, TOXIC_SAMPLE), (0, CLEAN_SAMPLE))]
    sample = F.broadcast(chosen[0].unionByName(chosen[1]).select(F.col("doc_id").alias("label_id"), "toxic"))
    rows = (docs.select("doc_id", "text").where(F.length("text") <= SAMPLE_CHARS)
            .join(sample, F.col("doc_id") == F.col("label_id"))
            .select("doc_id", "text", F.col("toxic").cast("int").alias("toxic")).toArrow())
    if not len(rows):
        model = Classifier(np.zeros(1 << CODE_BITS, np.int32), 1)
        model.thresholds[:] = 0.1
        return model
    rows = rows.take(pa.array(np.argsort(hashing.mix(rows["doc_id"].to_numpy().astype(np.uint64)), kind="stable")))
    return fit(rows["text"].cast(pa.large_string()), rows["toxic"].to_numpy().astype(np.float64))


def toxicity_scores(docs: DataFrame, model: Classifier) -> DataFrame:
    """doc_id and score (0 to 1, toxic from 0.5) of every whole text; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = hashing.buffers(batch.column(1))
            for i, j in hashing.text_slices(offsets, hashing.BLOCK):
                scores = shared.value.score(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
                yield pa.RecordBatch.from_arrays([batch.column(0)[i:j], pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id bigint, score double")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that score 0.5 or more, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(train(docs, labels))

    @F.arrow_udf("boolean")  # only texts go to Python, and only a flag comes back
    def clean(texts: pa.Array) -> pa.Array:
        data, offsets = hashing.buffers(texts)
        scores = [shared.value.score(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
                  for i, j in hashing.text_slices(offsets)]
        return pa.array(np.concatenate([np.empty(0), *scores]) < 0.5)

    return docs.where(clean(F.col("text")))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the documents table for toxicity with a model that never saw a fifth of the labels."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train(docs, spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out))
    return toxicity_scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

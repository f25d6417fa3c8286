"""Quality of whole texts: pooled word vectors, a small network, and calibrated probabilities.

Word vectors come from random indexing: every word and every word form (the
order of its kinds of characters) has a fixed random vector, and a word's own
vector sums those of its neighbours. A text is the mean of its words' vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.llm.texts import BYTE_VALUES, LOWER, annotate, bounds, documents, fold, mix, powers, rewrite, slices, utf8

#: Labelled texts that the model is fitted on; those with the smallest hashes of their ids.
SAMPLE = 6_000
#: Labelled texts above this many bytes are left out of the fit, so that the sample has a size limit.
LONGEST_SAMPLE = 1 << 16
BUCKETS = 1 << 14
SIZE = 24
HIDDEN = 16
STEPS = 400

#: Kinds of bytes: lower case and letters beyond ASCII, upper case, digits; each other byte is a kind of its own.
KIND = np.arange(256, dtype=np.uint8)
KIND[97:123] = KIND[128:] = 97
KIND[65:91] = 65
KIND[48:58] = 48


def word_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The buckets of each word and of its form, and where each text's words begin and the last end.

    A word equal to the one before it has the form of a repetition, bucket 0.
    """
    data, at = utf8(texts)
    start, end = bounds(data, at)
    up, down = powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[LOWER[data]] * up[: len(data)], out=sums[1:])
    word = mix((sums[end] - sums[start]) * down[start])
    kind = KIND[data]
    new = np.ones(len(data), bool)
    new[1:] = kind[1:] != kind[:-1]
    new[start] = True
    run = np.cumsum(new)  # a form is hashed by its runs, whatever their length
    np.cumsum(np.where(new, BYTE_VALUES[kind] * up[run], np.uint64(0)), out=sums[1:])
    form = mix((sums[end] - sums[start]) * down[run[start]]) if len(start) else word
    form = (form % np.uint64(BUCKETS - 1)).astype(np.int64) + 1
    form[1:][word[1:] == word[:-1]] = 0
    return (word % np.uint64(BUCKETS)).astype(np.int64), form, np.searchsorted(start, at)


@dataclass
class QualityModel:
    """Word and form vectors, the scaling of pooled vectors, the network, and its temperature."""

    vectors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float = 1.0

    def pool(self, texts: pa.Array) -> np.ndarray:
        """The mean vectors of the words and of the forms of each text; zero without words."""
        out = []
        for part in slices(pa.RecordBatch.from_arrays([texts], ["text"]), limit=1 << 19):
            word, form, first = word_buckets(part.column(0))
            n, size = len(first) - 1, np.diff(first)
            sums = np.zeros((n, 2 * SIZE))
            if full := np.flatnonzero(size).tolist():
                for ids, table, to in ((word, self.vectors[:BUCKETS], 0), (form, self.vectors[BUCKETS:], SIZE)):
                    sums[full, to : to + SIZE] = np.add.reduceat(table[ids], first[:-1][full], axis=0)
            out.append(sums / np.maximum(size, 1)[:, None])
        return np.concatenate(out) if out else np.zeros((0, 2 * SIZE))

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((pooled - self.mean) / self.scale @ w1 + b1) @ w2 + b2

    def scores(self, pooled: np.ndarray) -> np.ndarray:
        """The calibrated probability that a text is good."""
        return 1 / (1 + np.exp(-np.clip(self.logits(pooled) / self.temperature, -500, 500)))


def random_indexing(texts: pa.Array, rng: np.random.Generator) -> np.ndarray:
    """Vectors of words and forms from the random vectors of what stands beside them, each of length 1."""
    index = rng.choice(np.array([-1, 1], np.float32), (2 * BUCKETS, SIZE))
    total = np.zeros((2 * BUCKETS, SIZE))
    for part in slices(pa.RecordBatch.from_arrays([texts], ["text"])):
        word, form, first = word_buckets(part.column(0))
        form += BUCKETS
        same = np.ones(max(0, len(word) - 1), bool)
        inner = first[1:-1][(first[1:-1] > 0) & (first[1:-1] < len(word))]
        same[inner - 1] = False  # no neighbours across texts
        a, b = np.flatnonzero(same), np.flatnonzero(same) + 1
        pairs = [(word[a], form[b]), (word[b], form[a]), (form[a], form[b]), (form[b], form[a]), (form, form), (word, form)]
        for d in range(SIZE):
            for x, y in pairs:
                total[:, d] += np.bincount(x, index[y, d], 2 * BUCKETS)
    return (total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def fit_quality(texts: pa.Array, good: np.ndarray, seed: int = 5) -> QualityModel:
    """Fit the vectors, then the network on three quarters of the texts, then the temperature on the rest."""
    rng = np.random.default_rng(seed)
    vectors = random_indexing(texts, rng)
    model = QualityModel(vectors, np.zeros(2 * SIZE), np.ones(2 * SIZE), ())
    x, y = model.pool(texts), good.astype(float)
    held = np.arange(len(y)) % 4 == 3
    model.mean, model.scale = x.mean(0), x.std(0) + 1e-6
    z, target = ((x - model.mean) / model.scale)[~held], y[~held]
    layers = [rng.normal(0, (2 * SIZE) ** -0.5, (2 * SIZE, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
    first, second = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    for step in range(1, STEPS + 1):  # gradient descent with moments
        h = np.tanh(z @ layers[0] + layers[1])
        error = (1 / (1 + np.exp(-np.clip(h @ layers[2] + layers[3], -500, 500))) - target) / len(target)
        inner = np.outer(error, layers[2]) * (1 - h * h)
        slopes = [z.T @ inner, inner.sum(0), h.T @ error, error.sum(keepdims=True)]
        for k, slope in enumerate(slopes):
            slope = slope + 1e-4 * layers[k]
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.999 * second[k] + 0.001 * slope**2
            layers[k] = layers[k] - 0.02 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    model.layers = tuple(layers)
    if held.any():
        sign = model.logits(x[held]) * (2 * y[held] - 1)
        grid = np.geomspace(0.25, 16, 60)
        model.temperature = float(grid[np.argmin([np.logaddexp(0, -sign / t).mean() for t in grid])])
    return model


def learn_quality(docs: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Fit a model on documents with a quality label; none if there is no such document.

    The fit sees at most ``SAMPLE`` texts of at most ``LONGEST_SAMPLE`` bytes,
    so what reaches the driver has a size limit. Their choice depends on their ids alone.
    """
    order = F.xxhash64("doc_id")
    known = labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
    chosen = known.orderBy(order, "quality").limit(SAMPLE)
    texts = docs.where("text is not null").where(F.octet_length("text") <= LONGEST_SAMPLE).select("doc_id", "text")
    rows = texts.join(F.broadcast(chosen), "doc_id").orderBy(order, "text").limit(SAMPLE).toArrow()
    if not rows.num_rows:
        return None
    return fit_quality(rows["text"].combine_chunks(), rows["quality"].to_numpy() > 0)


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """Add ``score``, the probability that each whole text is good, and ``predicted``, 1 from 0.5 on.

    Null and empty texts are scored as texts without words. Without a model
    every text has score 0.5. Own columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: pa.Array) -> list[pa.Array]:
        own = shared.value
        score = own.scores(own.pool(texts)) if own else np.full(len(texts), 0.5)
        return [pa.array(score), pa.array((score >= 0.5).astype(np.int32))]

    return annotate(docs, [T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())], compute)


def keep_good(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """The documents whose whole text scores at least 0.5; all of them without a model."""
    if model is None:
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def change(part: pa.RecordBatch) -> pa.RecordBatch:
        own = shared.value
        return part.filter(pa.array(own.scores(own.pool(part.column("text"))) >= 0.5))

    return rewrite(docs, change)


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, its quality score; a third of the documents is held out from the fit."""
    docs = documents(spark, source_dir).select("doc_id", "text")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    out = score_quality(docs, learn_quality(docs, labels.where(fold(3) != 1)))
    return out.select("doc_id", (fold(3) == 1).alias("held_out"), "score", "predicted")

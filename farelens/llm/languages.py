"""Languages of whole texts, also of texts that mix several.

Each word gets a score for each learned language from its letter triples. Its
script leaves only languages that are written in it. A Viterbi pass, with a
penalty for each change, then labels spans of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.llm.texts import LOWER, SPACES, annotate, bounds, documents, fold, slices, utf8

BUCKETS = 1 << 16
#: Log-probability that a change of language between two words costs.
SWITCH = 6.0
#: Share of a language's letters that must be in a script for the language to be written in it.
WRITTEN = 0.02
UNKNOWN = "und"
#: First code point of each script range, and the script: Latin, Greek, Cyrillic, Hebrew, Arabic, Indic, Thai, Kana, Han, Hangul, other.
RANGES = (
    (0x0000, 1), (0x0370, 2), (0x0400, 3), (0x0530, 11), (0x0590, 4), (0x0600, 5), (0x0900, 6), (0x0E00, 7), (0x0E80, 11),
    (0x3040, 8), (0x3100, 11), (0x3400, 9), (0xA000, 11), (0xAC00, 10), (0xD7B0, 11),
)
SCRIPTS = 12


@lru_cache(maxsize=1)
def letter_scripts() -> np.ndarray:
    """The script of each code point that is a letter, 0 for all others."""
    points = np.arange(0x110000)
    first, script = np.array([a for a, _ in RANGES]), np.array([s for _, s in RANGES], np.uint8)
    letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, len(points))
    return np.where(letters, script[np.searchsorted(first, points, "right") - 1], np.uint8(0))


def triples(data: np.ndarray) -> np.ndarray:
    """The bucket of each byte with the two before it; all white space is alike."""
    low = np.where(SPACES[data], np.uint8(32), LOWER[data]).astype(np.uint32)
    code = low.copy()
    code[1:] |= low[:-1] << 8
    code[2:] |= low[:-2] << 16
    return (code * np.uint32(0x9E3779B1)) >> np.uint32(16)


def scripts(data: np.ndarray) -> np.ndarray:
    """The script of the letter that begins at each byte; 0 for other characters and bytes."""
    out = np.zeros(len(data), np.uint8)
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    out[(data & 0xC0) != 0x80] = letter_scripts()[points]
    return out


def learn_languages(docs: DataFrame) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Learned languages, log-probability of each letter triple in each, and which scripts each is written in.

    All rows with a text and a language count. The result's size depends on
    the number of languages alone.
    """
    known = docs.where("text is not null and lang is not null").select("text", "lang")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch):
                names = part.column("lang").to_numpy(zero_copy_only=False)
                for name in set(names):
                    data, _ = utf8(part.column("text").filter(pa.array(names == name)))
                    if name not in total:
                        total[name] = np.zeros(BUCKETS + SCRIPTS, np.int64)
                    total[name][:BUCKETS] += np.bincount(triples(data), minlength=BUCKETS)
                    total[name][BUCKETS:] += np.bincount(scripts(data), minlength=SCRIPTS)
        for name, n in total.items():
            found = np.flatnonzero(n)
            columns = [pa.array([name] * len(found)), pa.array(found, pa.int32()), pa.array(n[found])]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "feature", "n"])

    counts = known.mapInArrow(run, "lang string, feature int, n bigint")
    table = counts.groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    names = sorted(table["lang"].unique())
    n = np.zeros((BUCKETS + SCRIPTS, len(names)))
    n[table["feature"], table["lang"].map({x: k for k, x in enumerate(names)}).astype(int)] = table["n"]
    triple, script = n[:BUCKETS], n[BUCKETS:]
    scores = np.log((triple + 0.5) / (triple.sum(0) + 0.5 * BUCKETS)).astype(np.float32)
    return names, scores, (script >= WRITTEN * script[1:].sum(0)) & (script > 0)


def viterbi(scores: np.ndarray, begins: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The best label of each word; a change costs ``switch``, but nothing where a text begins.

    The words are cut into chunks that run side by side: once from every
    label, to learn what each chunk does to the scores before it, and once
    more from the true scores, to find the path.
    """
    n, k = scores.shape
    width = max(1, int(n**0.5))
    chunks = -(-n // width)
    pad = chunks * width - n
    steps = np.pad(scores, ((0, pad), (0, 0))).reshape(chunks, width, k).transpose(1, 0, 2)
    cost = np.pad(np.where(begins, 0, switch), (0, pad)).astype(np.float32).reshape(chunks, width).T
    gain = np.full((chunks, k, k), -np.inf, np.float32)
    gain[:, range(k), range(k)] = 0
    for e, c in zip(steps, cost):
        np.maximum(gain, gain.max(2, keepdims=True) - c[:, None, None], out=gain)
        gain += e[:, None, :]
    start = np.zeros((chunks, k), np.float64)
    for j in range(1, chunks):
        start[j] = (start[j - 1][:, None] + gain[j - 1]).max(0)
        start[j] -= start[j].max()
    now, back = start, np.empty((width, chunks, k), np.uint8 if k < 256 else np.uint16)
    own = np.arange(k)
    for t, (e, c) in enumerate(zip(steps, cost)):
        best = now.argmax(1)
        top = np.take_along_axis(now, best[:, None], 1) - c[:, None]
        back[t] = np.where(now >= top, own, best[:, None])
        now = np.maximum(now, top) + e
    ends = np.repeat(own[None, :], chunks, 0)
    for t in range(width - 1, -1, -1):
        ends = np.take_along_axis(back[t], ends, 1)
    last = np.zeros(chunks, np.int64)  # the label at the end of each chunk
    last[-1] = now[-1].argmax()
    for j in range(chunks - 1, 0, -1):
        last[j - 1] = ends[j, last[j]]
    out, lanes = np.empty((width, chunks), back.dtype), np.arange(chunks)
    for t in range(width - 1, -1, -1):
        out[t] = last
        last = back[t, lanes, last]
    return out.T.ravel()[:n]


def label(texts: pa.Array, scores: np.ndarray, written: np.ndarray) -> tuple[np.ndarray, ...]:
    """For the words of some texts: label, number of letters, and where each text's begin and the last end."""
    data, at = utf8(texts)
    start, end = bounds(data, at)
    first = np.searchsorted(start, at)
    if not len(start):
        return np.zeros(0, np.uint8), np.zeros(0, np.int64), first
    script = scripts(data)
    letters = np.add.reduceat((script > 0).astype(np.int32), start)
    kind, bucket = np.maximum.reduceat(script, start), triples(data)
    each = np.empty((len(start), scores.shape[1]), np.float32)
    for k in range(scores.shape[1]):
        each[:, k] = np.add.reduceat(scores[:, k][bucket], start)
    allowed = written | ~written.any(1)[:, None]
    each[~allowed[kind] & (letters > 0)[:, None]] -= 1e3
    each[letters == 0] = 0
    begins = np.zeros(len(start) + 1, bool)
    begins[first] = True
    return viterbi(each - each.max(1, keepdims=True), begins[:-1]), letters, first


def find_languages(docs: DataFrame, model: tuple[list[str], np.ndarray, np.ndarray]) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_spans`` from each whole text.

    ``lang_pred`` is the language that labels most letters, ``score`` its share
    of them, and ``lang_spans`` lists runs of words with their language. A text
    that is null or has no letter is ``und`` with score 0 and no spans; so is
    every text if no language was learned. Own columns of these names are replaced.
    """
    names = model[0]
    shared = docs.sparkSession.sparkContext.broadcast(model[1:])

    def compute(texts: pa.Array) -> list[pa.Array]:
        labels, letters, first = label(texts, *shared.value) if names else (np.zeros(0, int),) * 2 + (np.zeros(len(texts) + 1, int),)
        n, text = len(texts), np.repeat(np.arange(len(texts)), np.diff(first))
        votes = np.bincount(text * max(1, len(names)) + labels, letters, n * max(1, len(names))).reshape(n, -1)
        total, best = votes.sum(1), votes.argmax(1)
        words = total[text] > 0
        change = np.ones(len(labels) + 1, bool)
        change[1:-1] = (labels[1:] != labels[:-1]) | (text[1:] != text[:-1])
        cut = np.flatnonzero(change[:-1] & words) if len(labels) else np.zeros(0, int)
        ends = np.append(np.flatnonzero(change)[1:], len(labels))
        size = ends[np.searchsorted(np.flatnonzero(change), cut)] - cut
        spoken = np.array([*names, UNKNOWN], object)
        spans = pa.StructArray.from_arrays([pa.array(spoken[labels[cut]], pa.string()), pa.array(size, pa.int64())], ["lang", "words"])
        return [
            pa.array(np.where(total > 0, spoken[best], UNKNOWN), pa.string()),
            pa.array(np.where(total > 0, votes.max(1) / np.maximum(total, 1), 0.0)),
            pa.ListArray.from_arrays(pa.array(np.searchsorted(cut, first), pa.int32()), spans),
        ]

    kind = T.ArrayType(T.StructType([T.StructField("lang", T.StringType()), T.StructField("words", T.LongType())]))
    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("lang_spans", kind)]
    return annotate(docs, fields, compute)


def language_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, its language; a third of the documents is held out from learning."""
    docs = documents(spark, source_dir).select("doc_id", "text", "lang")
    model = learn_languages(docs.where(fold(3) != 1))
    out = find_languages(docs.select("doc_id", "text"), model)
    return out.select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score", "lang_spans")

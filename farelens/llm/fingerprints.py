"""Fingerprints of whole texts from prefix polynomial hashes.

The sums of a text's bytes times powers of a base, kept for every prefix,
give the hash of any span from two of them. So all runs of words are hashed
at once, two spans are compared in one step, and the longest common extension
of two places is found by binary search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.llm.texts import BYTE_VALUES, bounds, documents, mix, powers, slices, utf8

#: Slots of a fingerprint, each four hexadecimal digits; a power of two.
SLOTS = 64
#: Words in a span.
SPAN = 4


class PrefixHashes:
    """Hashes of all prefixes of a byte string, modulo 2**64."""

    def __init__(self, data: np.ndarray):
        up, self.down = powers(len(data))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * up[: len(data)], out=self.sums[1:])

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The hash of each span of bytes; equal spans have equal hashes, wherever they stand."""
        return mix((self.sums[end] - self.sums[start]) * self.down[start])

    def common(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """For pairs of places, how many bytes from there on are equal, up to ``most``."""
        low, high = np.zeros(len(a), np.int64), np.asarray(most, np.int64).copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.spans(a, a + middle) == self.spans(b, b + middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def slots(texts: pa.Array) -> np.ndarray:
    """A row of slots for each text: the least hashes of its spans, dealt by their top bits; 0 for an empty slot.

    Spans are runs of ``SPAN`` words with what is between them; a text of
    fewer words, or none, is one span.
    """
    data, at = utf8(texts)
    start, end = bounds(data, at)
    first, hashes = np.searchsorted(start, at), PrefixHashes(data)
    n = np.maximum(np.diff(first) - SPAN + 1, 0)
    text = np.repeat(np.arange(len(n)), n)
    word = np.arange(len(text)) - np.repeat(np.cumsum(n) - n - first[:-1], n)
    short = np.flatnonzero(n == 0)
    found = np.concatenate([hashes.spans(start[word], end[word + SPAN - 1]), hashes.spans(at[short], at[short + 1])])
    text = np.concatenate([text, short])
    bits = SLOTS.bit_length() - 1
    slot = text * SLOTS + (found >> np.uint64(64 - bits)).astype(np.int64)
    out = np.full(len(n) * SLOTS, ~np.uint64(0))
    np.minimum.at(out, slot, found << np.uint64(bits))
    return np.where(out == ~np.uint64(0), 0, (out >> np.uint64(8)) % np.uint64(65535) + np.uint64(1)).astype(">u2").reshape(-1, SLOTS)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The share of common spans that rows of slots let expect, from 0 to 1; 1 for equal rows."""
    same, used = ((a == b) & (a > 0)).sum(1), ((a > 0) | (b > 0)).sum(1)
    return 2 * same / np.maximum(same + used, 1)


def written(rows: np.ndarray) -> pa.Array:
    """Fingerprints as text."""
    return pa.array([r.tobytes().hex() for r in rows], pa.string())


FIELDS = [
    ("n_chars", pa.int64(), T.LongType()), ("edited_sha256", pa.string(), T.StringType()),
    ("fingerprint", pa.string(), T.StringType()), ("edited_fingerprint", pa.string(), T.StringType()),
    ("near_edited", pa.float64(), T.DoubleType()), ("near_next", pa.float64(), T.DoubleType()),
    ("common_prefix", pa.int64(), T.LongType()),
]


def compare(own: list[str], following: list[str]) -> list[pa.Array]:
    """The columns of ``FIELDS`` for some texts and the text after each."""
    half = [len(t) // 2 for t in own]
    edited = [t[: len(t) - h] + f[:h] for t, f, h in zip(own, following, half)]
    a, b, c = (slots(pa.array(x, pa.large_string())) for x in (own, edited, following))
    data, at = utf8(pa.array([x for pair in zip(own, edited) for x in pair], pa.large_string()))
    size = np.diff(at)
    common = PrefixHashes(data).common(at[:-1:2], at[1::2], np.minimum(size[::2], size[1::2]))
    sha = [hashlib.sha256(t.encode()).hexdigest() for t in edited]
    columns = [[len(t) for t in own], sha, written(a), written(b), likeness(a, b), likeness(a, c), common]
    return [c if isinstance(c, pa.Array) else pa.array(c, kind) for c, (_, kind, _) in zip(columns, FIELDS)]


def with_next(docs: DataFrame) -> DataFrame:
    """Deal documents to blocks of neighbouring ids; the first of each block also goes, as ``_guest``, to the block before.

    The block limits are ids from the table, so each is the first id of its
    block. The very first document is the guest of the last block.
    """
    parts = max(2, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    shares = ", ".join(str(k / parts) for k in range(1, parts))
    found = docs.agg(F.min("doc_id"), F.expr(f"percentile_approx(doc_id, array({shares}), {100 * parts})")).first()
    limits = np.array(sorted({found[0], *(found[1] or [])} - {None}), np.int64)

    @F.pandas_udf(T.IntegerType())
    def block(ids):
        return ids.__class__(np.searchsorted(limits, ids.to_numpy(np.int64), "right").astype(np.int32) - 1)

    rows = docs.where("doc_id is not null").withColumn("_block", block("doc_id"))
    last = F.lit(max(0, len(limits) - 1))
    before = F.when(F.col("_block") == 0, last).otherwise(F.col("_block") - 1)
    own = F.struct(F.col("_block").alias("b"), F.lit(0).alias("g"))
    guest = F.struct(before.alias("b"), F.when(F.col("_block") == 0, 2).otherwise(1).alias("g"))
    first = F.col("doc_id").isin([]) if not len(limits) else is_limit(F.col("doc_id"), limits)
    rows = rows.withColumn("_to", F.explode(F.when(first, F.array(own, guest)).otherwise(F.array(own))))
    rows = rows.select("doc_id", "text", F.col("_to.b").alias("_block"), F.col("_to.g").alias("_guest"))
    return rows.repartition(parts, "_block").sortWithinPartitions("_block", "_guest", "doc_id", "text")


def is_limit(ids, limits: np.ndarray):
    """Whether an id is one of the limits."""
    known = frozenset(limits.tolist())

    @F.pandas_udf(T.BooleanType())
    def check(values):
        return values.isin(known)

    return check(ids)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint each whole text of ``docs`` (``doc_id``, ``text``), and compare it with an edited text and its successor.

    The edited text has its second half replaced by the beginning of the next
    document's text, by ascending id; the first follows the last. Null counts
    as empty. Rows with equal ids follow each other by text. A row without an
    id has no successor, which counts as an empty one. ``common_prefix`` is
    how many bytes a text and its edited text share from the start.
    """
    schema = T.StructType([docs.schema["doc_id"], *(T.StructField(name, kind) for name, _, kind in FIELDS)])

    def rows_of(ids: pa.Array, own: list[str], following: list[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([ids, *compare(own, following)], schema.names)

    def in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last row so far waits for the one after it
        for batch in batches:
            for part in slices(batch, limit=1 << 20):
                part = pa.Table.from_batches([held, part] if held else [part]).combine_chunks().to_batches()[0]
                texts = [t or "" for t in part.column("text").to_pylist()]
                shown = pa.array([not g for g in part.column("_guest").to_pylist()[:-1]])
                if len(texts) > 1 and shown.true_count:
                    own = [t for t, s in zip(texts, shown.to_pylist()) if s]
                    following = [t for t, s in zip(texts[1:], shown.to_pylist()) if s]
                    yield rows_of(part.column("doc_id")[:-1].filter(shown), own, following)
                held = part.slice(part.num_rows - 1)

    def alone(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=1 << 20):
                texts = [t or "" for t in part.column("text").to_pylist()]
                yield rows_of(part.column("doc_id"), texts, [""] * len(texts))

    docs = docs.select("doc_id", "text")
    return with_next(docs).mapInArrow(in_order, schema).union(docs.where("doc_id is null").mapInArrow(alone, schema))


def fingerprint_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, its fingerprint and how it compares with an edited text and with the next document."""
    return fingerprint_documents(documents(spark, source_dir))

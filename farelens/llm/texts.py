"""Whole texts in Arrow batches as NumPy arrays: slices of bounded size, word bounds and word hashes.

A word is a run of bytes other than space and the five ASCII line and tab
controls. Hashes are polynomial prefix sums over bytes, so the hash of any
word costs two look-ups, whatever its length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Bytes of text handled at once; a longer text is a slice of its own.
SLICE_BYTES = 2 << 20

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The table of documents of a folder."""
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def fold(parts: int) -> Column:
    """A fixed part of the documents, 0 to ``parts`` - 1, from a checksum of the id; 0 for a null id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts, F.lit(0))


#: Bits of the filter that keeps texts without a wanted id out of a shuffle.
FILTER_BITS = 1 << 23


def may_be_in(ids: DataFrame, column: str) -> Column:
    """Whether a row's ``column`` may be one of ``ids``, a table with one column; never false for one that is.

    The filter has a fixed size. With very many ids it lets more rows pass, so an exact join must follow.
    """
    place = F.pmod(F.xxhash64(F.col(column).cast("bigint")), F.lit(FILTER_BITS)).cast("int")
    found = ids.select(F.col(ids.columns[0]).alias(column)).select(place.alias("place")).distinct().toArrow()
    bits = np.zeros(FILTER_BITS, bool)
    bits[found["place"].to_numpy()] = True
    shared = ids.sparkSession.sparkContext.broadcast(np.packbits(bits))

    @F.pandas_udf(T.BooleanType())
    def check(places):
        at = places.to_numpy()
        return places.__class__((shared.value[at >> 3] >> (7 - (at & 7)) & 1).astype(bool))

    return check(place)


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``limit`` bytes."""
    if not batch.num_rows:
        return
    length = pc.list_value_length if pa.types.is_list(batch.schema.field(column).type) else pc.binary_length
    sizes = pc.fill_null(length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes.astype(np.int64)) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)


def annotate(
    docs: DataFrame, fields: list[T.StructField], compute: Callable[[pa.Array], list[pa.Array]], text: str = "text"
) -> DataFrame:
    """Add columns that ``compute`` makes from the texts of some rows.

    All other columns pass through as they are; those that already have one
    of the new names are replaced. A null text reaches ``compute`` as null.
    """
    names = {f.name.lower() for f in fields}
    kept = docs.drop(*[c for c in docs.columns if c.lower() in names])
    schema = T.StructType([*kept.schema.fields, *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                yield pa.RecordBatch.from_arrays([*part.columns, *compute(part.column(text))], schema.names)

    return kept.mapInArrow(run, schema)


def rewrite(docs: DataFrame, change: Callable[[pa.RecordBatch], pa.RecordBatch]) -> DataFrame:
    """Filter or alter rows in runs of bounded size; the columns stay, whatever their names."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield change(part)

    return docs.mapInArrow(run, docs.schema)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text begins and the last ends; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(at) or at[-1] == at[0]:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


class _Powers:
    """Powers of the hash base and of its inverse, as many as any text so far needed."""

    base = 0x9E3779B97F4A7C15
    up = down = np.ones(1, np.uint64)

    @classmethod
    def grow(cls, n: int) -> None:
        cls.up, cls.down = np.full(n, cls.base, np.uint64), np.full(n, pow(cls.base, -1, 1 << 64), np.uint64)
        cls.up[0] = cls.down[0] = 1
        np.cumprod(cls.up, out=cls.up)
        np.cumprod(cls.down, out=cls.down)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the hash base and of its inverse, more than ``n`` of them."""
    if len(_Powers.up) <= n:
        _Powers.grow(max(SLICE_BYTES * 5 // 4, n * 5 // 4) + 1)
    return _Powers.up, _Powers.down


#: Prefix sums can't tell some longer spans apart, so those get a digest.
LONG_SPAN = 1000
BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all bits of the result depend on all bits of the input."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hash of the ordered pair of two hashes."""
    return mix(a * np.uint64(0xD1B54A32D192ED03) + b)


@dataclass
class Words:
    """Words of some texts, in order: byte bounds, hash, and where each text's words begin and the last end."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    @property
    def text(self) -> np.ndarray:
        """The text each word is in."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, value: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """Hash of each span of bytes; ``value`` gives bytes that count as equal one value."""
    up, down = powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(value[data] * up[: len(data)], out=sums[1:])
    out = mix((sums[end] - sums[start]) * down[start])
    for k in np.flatnonzero(end - start > LONG_SPAN):
        out[k] = int.from_bytes(hashlib.blake2b(value[data[start[k] : end[k]]].tobytes(), digest_size=8).digest(), "little")
    return out


def bounds(data: np.ndarray, at: np.ndarray, gaps: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Byte bounds of all words, the runs without a byte of ``gaps``; no word spans two texts."""
    inside = ~gaps[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    return np.flatnonzero(inside & (~before | edge[:-1])), np.flatnonzero(inside & (~after | edge[1:])) + 1


def words(texts: pa.Array, ignore_case: bool = True, gaps: np.ndarray = SPACES) -> Words:
    """Split texts into words; ``ignore_case`` makes the hash ignore the case of A to Z."""
    data, at = utf8(texts)
    start, end = bounds(data, at, gaps)
    hashes = span_hashes(data, start, end, BYTE_VALUES[LOWER] if ignore_case else BYTE_VALUES)
    return Words(data, start, end, hashes, np.searchsorted(start, at))


def shingles(w: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and where each text's begin; a shorter text is one run of all its words."""
    n = np.diff(w.first)
    count = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    first = np.concatenate([[0], np.cumsum(count)])
    at = np.arange(first[-1]) - np.repeat(first[:-1] - w.first[:-1], count)
    last = np.repeat(w.first[1:], count)
    out = w.hash[at]
    for k in range(1, size):
        more = at + k < last
        out[more] = pair(out[more], w.hash[at[more] + k])
    return out, first

"""Passages of a benchmark in whole texts, also when they were edited.

If a passage differs from a test item by at most ``k`` edits, one of ``k + 1``
pieces of the item stands in it unchanged. So the pieces are sought all at
once, and a bit-parallel edit distance checks the text around each hit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.texts import documents, rewrite, slices

#: Edits allowed per character of an item.
ERROR_RATE = 0.05
#: Characters of items that are sought in one pass over the texts; a larger benchmark takes several.
PASS_CHARS = 8_000_000

HITS = "item_id string, distance int, start bigint, end bigint"


def budget(item: str) -> int:
    """Edits allowed for an item."""
    return int(len(item) * ERROR_RATE)


def nearest(item: str, text: str) -> tuple[int, int]:
    """The least edit distance of the item to any part of the text, and the first place where such a part ends.

    Each column of the distance table is two integers with a bit per character
    of the item: where the distance grows, and where it falls.
    """
    bits, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    where: dict[str, int] = {}
    for k, c in enumerate(item):
        where[c] = where.get(c, 0) | 1 << k
    grows, falls, distance = bits, 0, len(item)
    best = (distance, 0)
    for k, c in enumerate(text, 1):
        same = where.get(c, 0)
        across = ((same & grows) + grows) ^ grows | same | falls
        up, down = falls | ~(across | grows) & bits, grows & across
        distance += bool(up & top) - bool(down & top)
        up, down = up << 1 & bits, down << 1 & bits
        grows, falls = down | ~(same | falls | up) & bits, up & (same | falls)
        if distance < best[0]:
            best = (distance, k)
    return best


class Finder:
    """Finds items, given as (id, text), in texts; case is ignored."""

    def __init__(self, items: tuple[tuple[str, str], ...]):
        self.items = [(i, t.lower()) for i, t in items]
        places: dict[str, list[tuple[int, int]]] = {}
        for k, (_, item) in enumerate(self.items):
            parts = budget(item) + 1
            cuts = [len(item) * j // parts for j in range(parts + 1)]
            for a, b in zip(cuts, cuts[1:]):
                places.setdefault(item[a:b], []).append((k, a))
        self.pieces = ahocorasick.Automaton()
        for piece, found in places.items():
            self.pieces.add_word(piece, (len(piece), found))
        self.pieces.make_automaton()

    def __call__(self, text: str) -> list[tuple[str, int, int, int]]:
        """Item id, distance, start and end of each passage found; the start is that of an unedited item."""
        low = text.lower()
        done: dict[int, int] = {}  # by item, up to where the text has been checked
        out = []
        for last, (size, places) in self.pieces.iter(low):
            for k, offset in places:
                item_id, item = self.items[k]
                start = last + 1 - size - offset
                if start + offset < done.get(k, 0):
                    continue
                if low.startswith(item, max(0, start)) and start >= 0:
                    distance, end = 0, start + len(item)
                else:
                    spare = budget(item)
                    begin = max(0, start - spare)
                    distance, end = nearest(item, low[begin : start + len(item) + spare])
                    end += begin
                    if distance > spare:
                        continue
                out.append((item_id, distance, max(0, end - len(item)), end))
                done[k] = end
        return out


@lru_cache(maxsize=1)
def finder(items: tuple[tuple[str, str], ...]) -> Finder:
    """The finder of some items, kept by each worker."""
    return Finder(items)


def shared_items(items: DataFrame) -> Iterator:
    """The distinct items with a text, shared with the workers in parts of a fixed size."""
    named = F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id")
    own = items.where("length(text) > 0").select(named, "text").distinct()
    parts = -(-(own.agg(F.sum(F.length("text"))).first()[0] or 0) // PASS_CHARS)
    for k in range(parts):
        rows = own.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == k).collect()
        yield items.sparkSession.sparkContext.broadcast(tuple(sorted((r[0], r[1]) for r in rows)))


def find_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The passages of ``docs`` (``doc_id``, ``text``) within the error budget of an item (``item_id``, ``text``).

    One row per passage: ``doc_id``, ``item_id`` as text, edit ``distance``,
    and ``start`` and ``end`` in characters of the lower-case text. Null and
    empty texts and items match nothing; repeated items count once. The texts
    are read once for each part of the items.
    """
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {HITS}"
    texts = docs.select("doc_id", "text").where("length(text) > 0")
    found = docs.sparkSession.createDataFrame([], schema)
    for shared in shared_items(items):
        found = found.union(texts.mapInArrow(searcher(shared), schema))
    return found


def searcher(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The function that seeks shared items in batches of texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = finder(shared.value)
        for batch in batches:
            for part in slices(batch):
                rows = [(k, *hit) for k, t in enumerate(part.column("text").to_pylist()) for hit in find(t)]
                at, ids, distance, start, end = zip(*rows) if rows else ((),) * 5
                columns = [part.column("doc_id").take(pa.array(at, pa.int64())), pa.array(ids, pa.string())]
                columns += [pa.array(distance, pa.int32()), pa.array(start, pa.int64()), pa.array(end, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "distance", "start", "end"])

    return run


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents without any passage within the error budget of an item."""

    def without(shared) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
        return lambda part: part.filter(pa.array([not (t and finder(shared.value)(t)) for t in part.column("text").to_pylist()]))

    for shared in shared_items(items):
        docs = rewrite(docs, without(shared))
    return docs


def contamination_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents that hold passages of the benchmark, with each passage."""
    return find_items(documents(spark, source_dir), spark.read.parquet(f"{source_dir}/benchmark.parquet"))

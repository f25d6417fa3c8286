"""The documents that match each query best, found without scoring all of them.

Each word has an impact list: the documents that hold it, most relevant first.
Lists are read from their tops. Every document met is looked up in all lists of
the query at once, which gives its full score and marks its place in each list.
No document left unseen can beat the sum of the scores at the first unseen
places, so a search ends when that sum is below the last score to be returned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.llm.texts import FILTER_BITS, documents, slices, words
from farelens.session import new_run_dir

TOP = 10
#: Bytes between terms: all of ASCII but digits and letters.
GAPS = np.ones(256, bool)
GAPS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
#: Documents whose lists are searched at once.
SHARD = 1 << 14
#: Terms of queries that one broadcast holds; more queries are searched in further blocks.
BLOCK = 1 << 19
#: Places read from the top of each list at first; the number then doubles.
STEP = 32


def counted(rows: DataFrame, key: str, wanted: np.ndarray | None = None) -> DataFrame:
    """Of each row, the number of its terms (``n``) and the distinct ones with their counts; of these, only ``wanted`` ones."""
    shared = None if wanted is None else rows.sparkSession.sparkContext.broadcast(np.packbits(wanted))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = words(part.column("text"), gaps=GAPS)
                text, term = found.text, found.hash
                if shared is not None:
                    place = term % np.uint64(FILTER_BITS)
                    kept = (shared.value[place >> np.uint64(3)] >> (7 - (place & np.uint64(7)).astype(np.uint8)) & 1).astype(bool)
                    text, term = text[kept], term[kept]
                order = np.lexsort((term, text))
                text, term = text[order], term[order]
                new = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (term[1:] != term[:-1]))[: len(text)])
                ends = pa.array(np.searchsorted(text[new], np.arange(part.num_rows + 1)), pa.int32())
                counts = np.diff(np.append(new, len(text)))
                columns = [
                    part.column(key), pa.array(np.diff(found.first)),
                    pa.ListArray.from_arrays(ends, pa.array(term[new].view(np.int64))),
                    pa.ListArray.from_arrays(ends, pa.array(counts, pa.int32())),
                ]
                yield pa.RecordBatch.from_arrays(columns, [key, "n", "terms", "counts"])

    kind = rows.schema[key].dataType.simpleString()
    return rows.select(key, "text").mapInArrow(run, f"{key} {kind}, n bigint, terms array<bigint>, counts array<int>")


def places_of(terms: DataFrame) -> np.ndarray:
    """A filter of fixed size that lets all ``terms`` of queries pass."""
    place = F.pmod("term", F.lit(FILTER_BITS)).cast("int").alias("place")
    bits = np.zeros(FILTER_BITS, bool)
    bits[terms.select(place).distinct().toArrow()["place"].to_numpy()] = True
    return bits


@dataclass
class Query:
    """A query's terms with their weights, times their repeats, and its best documents so far."""

    terms: np.ndarray
    weights: np.ndarray
    scores: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def add(self, scores: np.ndarray, ids: np.ndarray, top: int) -> None:
        """Keep the best of these and earlier documents; of equal scores, the smaller ids."""
        good = scores >= self.least(top)
        scores, ids = np.append(self.scores, scores[good]), np.append(self.ids, ids[good])
        best = np.lexsort((ids, -scores))[:top]
        self.scores, self.ids = scores[best], ids[best]

    def least(self, top: int) -> int:
        """The score that a document must have at least to be returned."""
        return int(self.scores[-1]) if len(self.scores) == top else 1


class Lists:
    """Impact lists of some documents, with direct access to a document's place in each."""

    def __init__(self, ids: np.ndarray, norms: np.ndarray, doc: np.ndarray, term: np.ndarray, count: np.ndarray):
        self.ids = ids
        impact = 1_000_000_000 * count // (1000 * count + 8 * norms[doc])
        order = np.lexsort((doc, -impact, term))
        self.doc, self.impact = doc[order], impact[order]
        self.terms, first, number = np.unique(term[order], return_index=True, return_inverse=True)
        self.first = np.append(first, len(term))
        key = number * len(ids) + self.doc
        self.at = np.argsort(key)
        self.key = key[self.at]

    def search(self, query: Query, top: int) -> None:
        """Add the documents that may be among the best of the query."""
        which = np.searchsorted(self.terms, query.terms)
        known = self.terms[np.minimum(which, len(self.terms) - 1)] == query.terms
        which, weight = which[known], query.weights[known]
        low, high = self.first[which], self.first[which + 1]
        base = np.cumsum(high - low) - (high - low)  # places of all lists in a row
        marked = np.zeros(int((high - low).sum()), bool)
        met, unseen, depth, step = np.zeros(len(self.ids), bool), low.copy(), 0, STEP
        while len(which):
            new = np.concatenate([self.doc[a + depth : min(a + depth + step, b)] for a, b in zip(low, high)])
            new = np.unique(new[~met[new]])
            met[new] = True
            wanted = (which[:, None] * len(self.ids) + new).ravel()
            found = np.minimum(np.searchsorted(self.key, wanted), len(self.key) - 1)
            held = self.key[found] == wanted
            place = self.at[found]
            scores = (np.where(held, self.impact[place], 0).reshape(len(which), -1) * weight[:, None]).sum(0)
            query.add(scores, self.ids[new], top)
            marked[(place.reshape(len(which), -1) + (base - low)[:, None]).ravel()[held]] = True
            limit = 0
            for k, (a, b, c) in enumerate(zip(low, high, base)):
                left = marked[c + unseen[k] - a : c + b - a]
                unseen[k] += len(left) if left.all() else int(left.argmin())
                limit += int(weight[k]) * int(self.impact[unseen[k]]) if unseen[k] < b else 0
            if limit < query.least(top):  # an equal score could still win by its id
                return
            depth, step = depth + step, step * 2


def shards(batches: Iterator[pa.RecordBatch], scale: tuple[int, int]) -> Iterator[Lists]:
    """The impact lists of up to ``SHARD`` documents at a time."""
    n_docs, n_terms = scale

    def lists(rows: list[pa.RecordBatch]) -> Lists:
        table = pa.Table.from_batches(rows).combine_chunks()
        terms = table["terms"].combine_chunks()
        doc = np.repeat(np.arange(table.num_rows), np.diff(terms.offsets.to_numpy()))
        norms = 25 + 75 * table["n"].to_numpy() * n_docs // n_terms
        counts = table["counts"].combine_chunks().flatten().to_numpy().astype(np.int64)
        return Lists(table["doc_id"].to_numpy(), norms, doc, terms.flatten().to_numpy(), counts)

    held: list[pa.RecordBatch] = []
    for batch in batches:
        for a in range(0, batch.num_rows, SHARD):
            part = batch.slice(a, SHARD)
            if held and sum(b.num_rows for b in held) + part.num_rows > SHARD:
                yield lists(held)
                held = []
            held.append(part)
    if held:
        yield lists(held)


def best_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents for each item: ``item_id``, ``rank``, ``doc_id``, ``score``; fewer, if no more have a common term.

    Terms are runs of ASCII letters, digits and all other characters beyond
    ASCII; only A to Z match either case. A score sums, over the terms of the
    item with repeats, the term's rarity times a share that grows with its
    count in the document and falls with the document's length. Of equal
    scores, the smaller id comes first. Null and empty texts match nothing.
    Documents have integer ids; rows without one are left out, and repeated rows are
    documents of their own. Items with equal ids and other texts are ranked
    apart; repeated equal items count once.
    """
    spark = docs.sparkSession
    queries = items.select("item_id", "text").dropDuplicates().withColumn("item", F.struct("item_id", F.xxhash64("text").alias("text_hash")))
    queries = counted(queries.select("item", "text"), "item").select("item", F.explode(F.arrays_zip("terms", "counts")).alias("t"))
    queries = queries.select("item", F.col("t.terms").alias("term"), F.col("t.counts").alias("repeats"))
    path = new_run_dir(spark, "search")
    queries.write.parquet(f"{path}/items")
    queries = spark.read.parquet(f"{path}/items")
    ids = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").where("doc_id is not null")
    counted(ids, "doc_id", places_of(queries)).where("n > 0").write.parquet(f"{path}/documents")
    held = spark.read.parquet(f"{path}/documents")
    scale = held.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    spread = held.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(scale[0]) + 2) / (2 * F.col("df") + 1))).cast("bigint") * F.col("repeats")
    queries.join(spread, "term").select("item", "term", weight.alias("weight")).write.parquet(f"{path}/weights")
    weights = spark.read.parquet(f"{path}/weights")
    blocks = max(1, -(-weights.count() // BLOCK))
    found = None
    for k in range(blocks):  # the queries, never the documents, pass through here
        block = weights.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == k).groupBy("item").agg(F.collect_list("term"), F.collect_list("weight"))
        part = search_block(held, block.toArrow().combine_chunks(), tuple(scale), top)
        found = part if found is None else found.union(part)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return found.select("item.item_id", "rank", "doc_id", "score")


def search_block(held: DataFrame, block: pa.Table, scale: tuple[int, int], top: int) -> DataFrame:
    """The best documents of each task for some queries."""
    shared = held.sparkSession.sparkContext.broadcast(block)
    kind = "item struct<item_id: bigint, text_hash: bigint>, doc_id bigint, score bigint"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, terms, weights = (c.combine_chunks() for c in shared.value.columns)
        queries = [Query(t.values.to_numpy(), w.values.to_numpy()) for t, w in zip(terms, weights)]
        for lists in shards(batches, scale):
            for query in queries:
                lists.search(query, top)
        which = np.repeat(np.arange(len(queries)), [len(q.ids) for q in queries])
        if len(which):
            columns = [items.take(pa.array(which)), *(pa.array(np.concatenate([getattr(q, c) for q in queries])) for c in ("ids", "scores"))]
            yield pa.RecordBatch.from_arrays(columns, ["item", "doc_id", "score"])

    return held.mapInArrow(run, kind)


def search_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The best documents for each benchmark item of a folder."""
    return best_documents(documents(spark, source_dir), spark.read.parquet(f"{source_dir}/benchmark.parquet"))

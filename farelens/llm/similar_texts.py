"""Documents whose sets of word runs are alike, found by chosen paths and confirmed exactly.

Every set follows paths of sampled members: at each step it goes on with the
few members that a hash of the path so far selects. Alike sets share members,
so they choose some of the same paths and meet in small buckets; large ones are
split by further steps. Repeated runs raise the share of pairs that meet. All
sets of a bucket are compared by their sketches, which drops chance meetings,
and whole sets are compared within what is left.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.llm.components import components
from farelens.llm.texts import documents, may_be_in, mix, shingles, slices, words
from farelens.session import checkpointed

SIMILARITY = 0.8
WORDS = 5
#: Independent runs; a pair at the similarity limit meets in each with a chance above one half.
RUNS = 10
#: Mean number of members with which a path goes on.
BRANCHES = 1.6
#: Slots of a sketch, and the share of equal slots from which two sets are compared exactly.
SLOTS = 128
ALIKE = 0.65
#: Sets on a path from which on it is split by further steps, and the steps that each set then takes.
BUCKET = 256
STEPS = 4
#: Sets compared at once; a larger group is compared block by block.
BLOCK = 1024
MEMBER = np.uint64((1 << 48) - 1)
SEEDS = np.random.default_rng(11).integers(1, 1 << 62, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def sets_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of words of each text as sorted 48-bit hashes, and where each text's begin and the last end."""
    runs, first = shingles(words(texts), WORDS)
    out, ends = [], [0]
    for a in range(0, len(texts), 1 << 16):  # the text's number takes the upper 16 bits while sorting
        b = min(len(texts), a + (1 << 16))
        own = np.repeat(np.arange(b - a, dtype=np.uint64), np.diff(first[a : b + 1])) << np.uint64(48)
        both = np.unique(own | runs[first[a] : first[b]] >> np.uint64(16))
        ends.extend((ends[-1] + np.searchsorted(both, np.arange(1, b - a, dtype=np.uint64) << np.uint64(48))).tolist())
        ends.append(ends[0] + sum(map(len, out)) + len(both))
        out.append(both & MEMBER)
    return np.concatenate(out) if out else np.zeros(0, np.uint64), np.array(ends)


def chosen_paths(members: np.ndarray, first: np.ndarray, depth: int, runs: int = RUNS) -> tuple[np.ndarray, np.ndarray]:
    """The set and the hash of each path of ``depth`` steps."""
    size = np.diff(first)
    limit = np.minimum(BRANCHES / np.maximum(size, 1), 1.0) * 2.0**32
    each = np.repeat(limit, size).astype(np.uint64)
    owner = np.repeat(np.arange(len(size)), size)
    found = []
    for seed in SEEDS[:runs]:
        at = np.flatnonzero((members * seed) >> np.uint64(32) < each)
        found.append((owner[at], mix(members[at] * seed + seed)))
    own, path = (np.concatenate(x) for x in zip(*found))
    for _ in range(depth - 1):
        found, total = [], np.cumsum(size[own])
        cuts = np.searchsorted(total, np.arange(0, total[-1] if len(total) else 0, 1 << 20))
        for a, b in zip(cuts, [*cuts[1:], len(own)]):
            n = size[own[a:b]]
            which = np.repeat(np.arange(a, b), n)
            at = np.arange(len(which)) - np.repeat(np.cumsum(n) - n - first[own[a:b]], n)
            kept = (members[at] * (path[which] | np.uint64(1))) >> np.uint64(32) < each[at]
            at, which = at[kept], which[kept]
            found.append((own[which], mix(path[which] * SEEDS[0] + members[at])))
        own, path = (np.concatenate(x) for x in zip(*found)) if found else (own, path)
    return own, path


def sketches(members: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A byte for the least member in each slot of each set; 0 for an empty slot."""
    n, bits = len(first) - 1, SLOTS.bit_length() - 1
    slot = np.repeat(np.arange(n), np.diff(first)) * SLOTS + (members >> np.uint64(48 - bits)).astype(np.int64)
    out = np.full(n * SLOTS, ~np.uint64(0))
    np.minimum.at(out, slot, members)
    return np.where(out == ~np.uint64(0), 0, mix(out) % np.uint64(255) + np.uint64(1)).astype(np.uint8).reshape(n, SLOTS)


def described(docs: DataFrame, depth: int) -> DataFrame:
    """Of each document with a word: a hash of its set, the paths, and the sketch."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                members, first = sets_of(part.column("text"))
                full = np.flatnonzero(np.diff(first))
                if not len(full):
                    continue
                first = np.append(first[:-1][full], first[-1])
                own, path = chosen_paths(members, first, depth)
                order = np.argsort(own, kind="stable")
                ends = np.searchsorted(own[order], np.arange(len(full) + 1)).astype(np.int32)
                total = np.add.reduceat(mix(members + np.uint64(1)), first[:-1])
                columns = [
                    part.column("doc_id").take(pa.array(full)),
                    pa.array(total.view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(path[order].view(np.int64))),
                    pa.array([s.tobytes() for s in sketches(members, first)], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "set", "paths", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, set bigint, paths array<bigint>, sketch binary")


def same_set(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Whether each two sketches are alike enough for their sets to be compared."""
    return ((x == y) & (x > 0)).sum(1) >= ALIKE * ((x > 0) | (y > 0)).sum(1)


def chains(key: np.ndarray, group: np.ndarray, sketch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compare all rows of each key, which stand together: pairs of alike rows that connect whatever isn't connected yet.

    Rows of one group, and those that earlier pairs connect, aren't compared again, so many copies give few pairs.
    """
    n, end = len(key), np.searchsorted(key, key, "right")
    _, first, root = np.unique(group, return_index=True, return_inverse=True)
    root, at, out = first[root], np.arange(n), []
    for step in range(1, n):
        at = at[at + step < end[at]]
        if not len(at):
            break
        apart = at[root[at] != root[at + step]]
        found = [part[same_set(sketch[part], sketch[part + step])] for part in np.array_split(apart, len(apart) // 8192 + 1)]
        one = np.concatenate(found)
        if len(one):
            out.append((one, one + step))
            x, y = root[one], root[one + step]
            up = np.arange(n)
            np.minimum.at(up, np.maximum(x, y), np.minimum(x, y))
            while (up[up] != up).any():
                up = up[up]
            root = up[root]
    return tuple(np.concatenate(x) for x in zip(*out)) if out else (at[:0], at[:0])


def compare_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by ``key``, pairs of documents with alike sketches that connect all groups with such documents on a key."""
    held: list[pa.RecordBatch] = []

    def pairs(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows)
        doc = table["doc_id"].to_numpy()
        sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(-1, SLOTS)
        a, b = chains(table["key"].to_numpy(), table["group"].to_numpy(), sketch)
        return pa.RecordBatch.from_arrays([pa.array(doc[a]), pa.array(doc[b])], ["a", "b"])

    for batch in batches:
        if not batch.num_rows:
            continue
        key = batch.column("key").to_numpy()
        cut = int(np.searchsorted(key, key[-1]))  # the last key may go on in the next batch
        if held and (cut or held[-1].column("key")[-1].as_py() != key[0]):
            yield pairs([*held, batch.slice(0, cut)])
            held = []
        elif cut:
            yield pairs([batch.slice(0, cut)])
        held.append(batch.slice(cut))
    if held:
        yield pairs(held)


def further_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One more step of each path, to the least members in ``STEPS`` slots that the path selects."""
    for batch in batches:
        if not batch.num_rows:
            continue
        path = batch.column("path").to_numpy().view(np.uint64)
        sketch = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint8).reshape(-1, SLOTS)
        begin = mix(path + SEEDS[0])
        for k in range(STEPS):  # an odd stride never selects a slot twice
            slot = ((begin + np.uint64(k) * (begin >> np.uint64(32) | np.uint64(1))) % np.uint64(SLOTS)).astype(np.int64)
            member = sketch[np.arange(len(path)), slot].astype(np.uint64)
            on = mix(path * SEEDS[1] + slot.astype(np.uint64) * np.uint64(256) + member)
            columns = [batch.column("doc_id"), batch.column("group"), pa.array(on.view(np.int64)), batch.column("n")]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "group", "path", "before"])


def first_meetings(on: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of alike sets, each set with the least and the greatest one on each of its paths: most copies, at little cost."""
    ends = on.groupBy("path").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    met = on.join(ends, "path").select(F.col("doc_id").alias("a"), F.explode(F.array("low", "high")).alias("b"))
    met = met.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    for side in ("a", "b"):
        met = met.join(sets.select(F.col("doc_id").alias(side), F.col("sketch").alias(f"sketch_{side}")), side)

    @F.pandas_udf(T.BooleanType())
    def alike(x, y):
        a, b = (np.frombuffer(b"".join(map(bytes, s)), np.uint8).reshape(-1, SLOTS) for s in (x, y))
        return x.__class__(same_set(a, b))

    return met.where(alike("sketch_a", "sketch_b")).select("a", "b")


def blocks_of(count: Column) -> Column:
    """How many blocks that many sets are dealt to."""
    return F.when(count <= BUCKET, 1).otherwise(F.ceil(count / BLOCK)).cast("int")


def within_paths(rows: DataFrame) -> DataFrame:
    """Keys on which each two sets of a path (``path``, ``doc_id``, ``group``) meet, in blocks where they are many."""
    sizes = rows.groupBy("path").agg(blocks_of(F.count("*")).alias("blocks"))
    placed = rows.join(sizes, "path").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return placed.select(F.xxhash64("path", F.least("block", "other"), F.greatest("block", "other")).alias("key"), "doc_id", "group")


def beside_groups(rows: DataFrame) -> DataFrame:
    """Keys on which each member of a group (``main``) meets each other set that shares a path with the group, once for all paths."""
    member = F.col("group") == F.col("main")
    rows = rows.select("main", "doc_id", "group").distinct()
    sizes = rows.groupBy("main").agg(blocks_of(F.count_if(member)).alias("members"), blocks_of(F.count_if(~member)).alias("others"))
    own, across = F.when(member, F.col("members")).otherwise(F.col("others")), F.when(member, F.col("others")).otherwise(F.col("members"))
    placed = rows.join(sizes, "main").withColumn("block", F.pmod(F.xxhash64("doc_id"), own).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), across - 1)))
    places = F.when(member, F.struct("block", "other")).otherwise(F.struct(F.col("other").alias("block"), F.col("block").alias("other")))
    return placed.select(F.xxhash64("main", places, F.lit("group")).alias("key"), "doc_id", "group")


def meetings(sets: DataFrame) -> DataFrame:
    """Pairs of sets with a common path and alike sketches; they connect all such sets.

    All sets on a path are compared, except those connected by their first
    meetings. Where they are many, each goes on by further steps until few are
    left together. Sets that stay together are compared block by block. If half
    of them are one group, such as many near copies, the others are compared
    with that group apart from the path, since they share many paths with it.
    """
    path = F.explode(F.array_distinct("paths")).alias("path")
    found = checkpointed(first_meetings(sets.select("doc_id", path), sets))
    grouped = sets.join(components(found).withColumnRenamed("id", "doc_id"), "doc_id", "left")
    grouped = checkpointed(grouped.select("doc_id", F.coalesce("root", "doc_id").alias("group"), "paths", "sketch"))
    sketch = grouped.select("doc_id", "sketch")
    on = grouped.select("doc_id", "group", path, F.lit(None).cast("bigint").alias("before"))
    while True:
        sizes = on.groupBy("path", "group").agg(F.count("*").alias("n"), F.max("before").alias("before")).groupBy("path")
        sizes = sizes.agg(F.sum("n").alias("n"), F.max("before").alias("before"), F.max(F.struct("n", "group")).alias("most"), F.count("*").alias("groups"))
        main = F.when((F.col("n") > BUCKET) & (F.col("most.n") >= F.col("n") / 2), F.col("most.group")).alias("main")
        left = F.when(main.isNull(), F.col("n")).otherwise(F.col("n") - F.col("most.n")).alias("n")
        sizes = sizes.where("groups > 1").select("path", left, "before", main)  # a single group is connected already
        met = checkpointed(on.select("doc_id", "group", "path").join(sizes, "path"))
        done = (F.col("n") <= BUCKET) | F.coalesce(F.col("n") > F.col("before") / 2, F.lit(False))
        rest = met.where(F.col("main").isNull() | (F.col("group") != F.col("main")))
        placed = within_paths(rest.where(done).select("path", "doc_id", "group")).union(beside_groups(met.where("main is not null")))
        rows = placed.join(sketch, "doc_id").select("key", "doc_id", "group", "sketch").repartition("key").sortWithinPartitions("key")
        found = found.union(checkpointed(rows.mapInArrow(compare_buckets, "a bigint, b bigint").distinct()))
        large = rest.where(~done)
        if large.isEmpty():
            return found
        groups = components(found).select(F.col("id").alias("doc_id"), "root")  # what this round has connected isn't compared again
        large = large.join(groups, "doc_id", "left").withColumn("group", F.coalesce("root", "doc_id")).drop("root")
        on = checkpointed(large.join(sketch, "doc_id").mapInArrow(further_paths, "doc_id bigint, group bigint, path bigint, before bigint"))


def linked(members: list[np.ndarray]) -> np.ndarray:
    """Which pairs of sets have at least the similarity sought, as a square of booleans."""
    size = np.array([len(m) for m in members])
    values, column = np.unique(np.concatenate(members), return_inverse=True)
    row, shared = np.repeat(np.arange(len(size)), size), np.bincount(column, minlength=len(values)) > 1
    row, column = row[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(size), len(size)), np.float32)
    width = max(256, (1 << 23) // len(size))
    for a in range(0, int(shared.sum()), width):
        i, j = np.searchsorted(column, [a, a + width])
        has = np.zeros((len(size), min(width, int(shared.sum()) - a)), np.float32)
        has[row[i:j], column[i:j] - a] = 1
        common += has @ has.T
    alike = common >= SIMILARITY * (size[:, None] + size[None, :] - common) - 1e-3
    np.fill_diagonal(alike, False)
    return alike


def compare_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each member of each group and pair of blocks: the copies it is linked to, and the least id linked to it."""

    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns))

    for _, group in groupby(rows(), key=lambda r: r[:3]):
        _, one, two, ids, copies, blocks, sets = zip(*group)
        found = linked([np.frombuffer(s, np.uint64) for s in sets])
        if one[0] != two[0]:  # pairs within a block are compared where it stands alone
            found &= np.array(blocks)[:, None] != np.array(blocks)[None, :]
        own = np.array(ids)
        links = found @ np.array(copies, np.int64)
        least = np.where(found, own[None, :], own[:, None]).min(1)
        yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(links), pa.array(least)], ["id", "links", "least"])


def exact_links(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Compare whole sets within each group (``id``, ``root``, ``copies``): links of each member by pair of blocks."""
    sizes = groups.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("n"))
    placed = groups.join(sizes, "root").withColumn("block", F.pmod(F.xxhash64("id"), F.col("n")).cast("int"))
    texts = docs.where(may_be_in(groups.select("id"), "doc_id")).select(F.col("doc_id").alias("id"), "text").join(placed, "id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                members, first = sets_of(part.column("text"))
                sets = pa.array([members[a:b].tobytes() for a, b in zip(first, first[1:])], pa.binary())
                columns = [part.column(c) for c in ("root", "id", "copies", "block", "n")]
                yield pa.RecordBatch.from_arrays([*columns, sets], ["root", "id", "copies", "block", "n", "members"])

    sets = texts.mapInArrow(run, "root bigint, id bigint, copies bigint, block int, n int, members binary")
    other = F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("other")
    pairs = sets.select("root", other, "id", "copies", "block", "members").select(
        "root", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"), "id", "copies", "block", "members"
    )
    pairs = pairs.repartition("root", "one", "two").sortWithinPartitions("root", "one", "two")
    return pairs.mapInArrow(compare_groups, "id bigint, links bigint, least bigint")


def group_similar(docs: DataFrame) -> DataFrame:
    """The class of each document among those alike: ``doc_id``, ``class_id``, ``n_links``.

    Documents are linked if their sets of runs of five words, ignoring case,
    have a Jaccard similarity of at least 0.8; a shorter text is one run.
    Linked documents share a class, named by its least id. ``n_links`` counts
    all documents linked to this one, copies included. A text without words
    (null, empty) is linked to nothing. Ids are integers; rows without an id
    are left out, and rows with equal ids and texts count as copies.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").where("doc_id is not null")
    depth = max(2, round(log(max(2, docs.count())) / log(50)))
    sets = checkpointed(described(docs.where("length(text) > 0"), depth))
    copies = checkpointed(sets.groupBy("set").agg(F.min("doc_id").alias("id"), F.count("*").alias("copies")))
    firsts = sets.join(copies.select("set", F.col("id").alias("doc_id")), ["set", "doc_id"]).dropDuplicates(["doc_id"])
    groups = checkpointed(components(meetings(firsts)).join(copies.select("id", "copies"), "id"))
    found = checkpointed(exact_links(docs, groups))
    classes = components(found.select(F.col("id").alias("a"), F.col("least").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = copies.join(links, "id", "left").join(classes, "id", "left")
    of_set = known.select("set", F.coalesce("root", "id").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    of_doc = sets.select("doc_id", "set").join(of_set, "set").select("doc_id", "class_id", "n_links")
    alone = docs.where("text is null or not text rlike '[^ \\\\t-\\\\r]'")
    return of_doc.union(alone.select("doc_id", "doc_id", F.lit(0).cast("bigint")))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without those whose class has a smaller id; of rows with equal id and text, one stays."""
    classes = checkpointed(group_similar(docs))
    others = classes.where("doc_id <> class_id").select("doc_id")
    repeated = classes.groupBy("doc_id").count().where("count > 1").select("doc_id")
    named = checkpointed(others.withColumn("stays", F.lit(False)).union(repeated.withColumn("stays", F.lit(True))))
    named = checkpointed(named.groupBy("doc_id").agg(F.min("stays").alias("stays")))
    maybe = F.coalesce(may_be_in(named.select("doc_id"), "doc_id"), F.lit(False)) & F.col("doc_id").isNotNull()
    left = docs.where(maybe).join(named.select("doc_id"), "doc_id", "left_anti")
    once = docs.where(maybe).join(named.where("stays").select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.where(~maybe).unionByName(left).unionByName(once)


def similarity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, its class among documents alike, and how many are linked to it."""
    return group_similar(documents(spark, source_dir))

"""An n-gram language model of words: interpolated modified Kneser-Ney, counted, stored and applied in shards.

The model counts each word after the word before it. Pairs of words and single
words are sorted arrays of 64-bit hashes, cut into shards of equal ranges of
hashes, so that no word is too frequent for one shard. A block of texts asks
each shard once for the distinct words and pairs that it holds; the workers map
their shards into memory and send back counts, from which the block's texts get
their probabilities.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.texts import documents, fold, pair, slices, words
from farelens.session import new_run_dir

BEGIN, END = np.uint64(0x5BD1E995A3C59AC3), np.uint64(0xC2B2AE3D27D4EB4F)
#: The bits of a pair's hash that are kept; the others would only take room.
PAIR_BITS = ~np.uint64(0xFF)
#: Tokens sorted at once.
BATCH = 2_000_000
#: Characters of training text for which there is at least one shard.
SHARD_TEXT = 1 << 27
#: What is kept per word: its count, how many words it follows, its count as the word before, and how many words follow it once, twice, more often.
FACTS = 6
MODEL = "part int, shard int, keys binary, facts binary, tally array<bigint>"
MODEL_NAMES = ["part", "shard", "keys", "facts", "tally"]
WORD_PART, PAIR_PART = -2, -1


ZSTD = pa.Codec("zstd", 1)


def packed(values: np.ndarray) -> bytes:
    """Integers in little room: the first bytes of all before the second ones, compressed, after the size they had."""
    planes = values.view(np.uint8).reshape(len(values), -1).T.tobytes() if len(values) else b""
    return len(planes).to_bytes(8, "little") + ZSTD.compress(planes, asbytes=True)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    """The integers that were packed."""
    size = int.from_bytes(data[:8], "little")
    if not size:
        return np.zeros(0, kind)
    planes = np.frombuffer(ZSTD.decompress(data[8:], size), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def steps(values: np.ndarray) -> bytes:
    """Sorted numbers as packed differences."""
    return packed(np.diff(values, prepend=np.uint64(0)))


def from_steps(data: bytes) -> np.ndarray:
    """The sorted numbers that were packed as differences."""
    return np.cumsum(unpacked(data, np.uint64), dtype=np.uint64)


def cuts(values: np.ndarray, shards: int) -> np.ndarray:
    """Where each shard begins in sorted hashes, and where the last ends."""
    limits = np.array([(k << 64) // shards for k in range(shards)], np.uint64)
    return np.append(np.searchsorted(values, limits), len(values))


def starts(values: np.ndarray) -> np.ndarray:
    """Where each distinct value begins in sorted ones."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.zeros(0, int)


def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
    """The tokens of about ``BATCH`` at a time, an end after each text included, the length of each text, and the first column."""
    held: list[tuple] = []
    tokens = 0
    for batch in batches:
        for part in slices(batch):
            found = words(part.column("text"))
            held.append((np.insert(found.hash, found.first[1:], END), np.diff(found.first) + 1, part.column(0)))
            tokens += len(held[-1][0])
            if tokens >= BATCH:
                yield joined(held)
                held, tokens = [], 0
    if held:
        yield joined(held)


def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, tuple]]:
    """What ``gathered`` gives, with a number of its own in the whole table; ``source`` is the partition of the table."""
    full = (b for b in batches if b.num_rows)
    for first in full:
        yield from enumerate(gathered(chain([first], full)), first.column("source")[0].as_py() << 32)


def joined(held: list[tuple]) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The parts of each of three columns in one."""
    token, length, first = zip(*held)
    return np.concatenate(token), np.concatenate(length), pa.concat_arrays(first)


def words_before(token: np.ndarray, length: np.ndarray, begin: int | np.uint64 = BEGIN) -> np.ndarray:
    """The token before each one, ``begin`` for the first of a text."""
    before = np.roll(token, 1)
    before[np.cumsum(length) - length] = begin
    return before


def pairs_of(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The hash of each word after the word before it."""
    return pair(before, word) & PAIR_BITS


def tally(counts: np.ndarray) -> list[int]:
    """How many counts there are, their sum, and how many are 1, 2, 3 and 4."""
    return [int(x) for x in (np.count_nonzero(counts), counts.sum(), *((counts == k).sum() for k in range(1, 5)))]


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Rows as tuples, each made only when it is its turn."""
    for batch in batches:
        for k in range(batch.num_rows):
            yield tuple(c[k].as_py() for c in batch.columns)


def word_facts(before: np.ndarray, word: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of distinct pairs, sorted, and what the pairs say about each of them."""
    names, at = np.unique(np.concatenate([word, before]), return_inverse=True)
    second, first = at[: len(word)], at[len(word) :]
    facts = [(second, n), (second, None), (first, n), (first[n == 1], None), (first[n == 2], None), (first[n > 2], None)]
    return names, np.stack([np.bincount(a, w, len(names)).astype(np.int64) for a, w in facts])


def train(docs: DataFrame, path: str) -> None:
    """Count all words of ``text`` after the words before them and write the model's shards to ``path``.

    There are as many shards as ``spark.sql.shuffle.partitions``, or more for
    a long text. A null text counts as an empty one, which is an end only.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // SHARD_TEXT)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for token, length, _ in gathered(batches):
            before = words_before(token, length)
            both, at, n = np.unique(pairs_of(before, token), return_index=True, return_counts=True)
            cut = cuts(both, shards)
            for k in np.flatnonzero(np.diff(cut)).tolist():
                own, many = at[cut[k] : cut[k + 1]], n[cut[k] : cut[k + 1]]
                names, code = np.unique(np.concatenate([before[own], token[own]]), return_inverse=True)
                order = np.argsort(code[: len(own)])  # near numbers take less room
                numbers = np.diff(code[: len(own)][order], prepend=0), code[len(own) :][order], many[order]
                row = k, steps(names), *(packed(x.astype(np.uint32)) for x in numbers)
                yield pa.RecordBatch.from_arrays([pa.array([x]) for x in row], ["shard", "names", "before", "word", "n"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in groupby(rows_of(batches), key=lambda r: r[0]):
            parts = []
            for _, names, *numbers in rows:
                names, (step, second, n) = from_steps(names), (unpacked(x, np.uint32) for x in numbers)
                parts.append((names[np.cumsum(step)], names[second], n.astype(np.int64)))
            before, word, n = (np.concatenate(x) for x in zip(*parts))
            del parts
            both = pairs_of(before, word)
            order = np.argsort(both)
            first = starts(both[order])
            n, own = np.add.reduceat(n[order], first), order[first]
            yield model_row(PAIR_PART, shard, both[own], n, tally(n))
            names, facts = word_facts(before[own], word[own], n)
            cut = cuts(names, shards)
            for k in np.flatnonzero(np.diff(cut)).tolist():
                yield model_row(WORD_PART, k, names[cut[k] : cut[k + 1]], facts[:, cut[k] : cut[k + 1]], None)

    def merge_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in groupby(rows_of(batches), key=lambda r: r[1]):
            names, facts = zip(*((from_steps(r[2]), unpacked(r[3], np.int64).reshape(FACTS, -1)) for r in rows))
            names, facts = np.concatenate(names), np.concatenate(facts, 1)
            order = np.argsort(names)
            first = starts(names[order])
            facts = np.add.reduceat(facts[:, order], first, 1)
            yield model_row(WORD_PART, shard, names[order][first], facts, [*tally(facts[1]), int(facts[0].sum())])

    parts = docs.select("text").mapInArrow(count, "shard bigint, names binary, before binary, word binary, n binary")
    merged = parts.repartitionById(shards, F.col("shard").cast("int")).sortWithinPartitions("shard").mapInArrow(merge, MODEL)
    merged.withColumn("of", F.lit(shards)).write.partitionBy("part").parquet(f"{path}/counted")
    counted = spark.read.schema(f"{MODEL}, of int").parquet(f"{path}/counted")
    found = counted.where(F.col("part") == WORD_PART).select(MODEL_NAMES).repartitionById(shards, "shard").sortWithinPartitions("shard")
    found.mapInArrow(merge_words, MODEL).withColumn("of", F.lit(shards)).write.parquet(f"{path}/words")


def model_row(part: int, shard: int, keys: np.ndarray, facts: np.ndarray, sums: list[int] | None) -> pa.RecordBatch:
    """One row of the model: sorted hashes, what is known about each, and sums over all."""
    columns = [pa.array([part], pa.int32()), pa.array([shard], pa.int32()), pa.array([steps(keys)], pa.binary())]
    columns += [pa.array([packed(np.ascontiguousarray(facts).ravel())], pa.binary()), pa.array([sums], pa.list_(pa.int64()))]
    return pa.RecordBatch.from_arrays(columns, MODEL_NAMES)


def read_model(spark: SparkSession, path: str) -> DataFrame:
    """All shards of the model at ``path``."""
    pairs = spark.read.schema(f"{MODEL}, of int").parquet(f"{path}/counted").where(F.col("part") == PAIR_PART)
    return pairs.unionByName(spark.read.schema(f"{MODEL}, of int").parquet(f"{path}/words"))


def discounts(n: np.ndarray) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and 3 or more, from how many grams have counts 1, 2, 3 and 4."""
    if (n <= 0).any():  # too little text for estimates
        return np.array([0, 0.5, 0.75, 1.0])
    y = n[0] / (n[0] + 2 * n[1])
    return np.append(0, np.clip([k + 1 - (k + 2) * y * n[k + 1] / n[k] for k in range(3)], 0.05, [0.95, 1.95, 2.95]))


class Smoothing:
    """What all probabilities share: the size of the training text, and what is taken off counts."""

    def __init__(self, model: DataFrame):
        rows = model.select("part", F.posexplode("tally").alias("k", "n")).groupBy("part", "k").agg(F.sum("n").alias("n")).collect()
        sums = {(r.part, r.k): r.n for r in rows}
        self.n_pairs, _, *pairs = (sums.get((PAIR_PART, k), 0) for k in range(6))
        self.n_words, _, *spread, self.n_tokens = (sums.get((WORD_PART, k), 0) for k in range(7))
        self.off, self.word_off = discounts(np.array(pairs)), discounts(np.array(spread))
        self.words_taken = float(self.word_off[1:] @ [spread[0], spread[1], self.n_words - sum(spread[:2])])

    def logs(self, n: np.ndarray, word: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For tokens, from the counts of their pairs and the facts on both words: log10 of the probability, and of the word's smoothed share."""
        rest = self.words_taken / self.n_pairs if self.n_pairs else 1.0
        alone = (word[1] - self.word_off[np.minimum(word[1], 3)]) / max(self.n_pairs, 1) + rest / (self.n_words + 1)
        p = np.where(before[2] > 0, (n - self.off[np.minimum(n, 3)] + self.off[1:] @ before[3:] * alone) / np.maximum(before[2], 1), alone)
        return np.log10(p), np.log10((word[0] + 0.5) / (self.n_tokens + 0.5 * (self.n_words + 1)))


def mapped(values: np.ndarray) -> np.ndarray:
    """The values in a memory-mapped scratch file without a name."""
    if not len(values):
        return values
    with tempfile.TemporaryFile() as file:
        values.tofile(file)
        file.flush()
        return np.memmap(file, values.dtype, "r", shape=values.shape)


class Shard:
    """Sorted hashes and the facts on each, mapped into memory from scratch files that end with the task."""

    def __init__(self, keys: bytes = b"", facts: bytes = b"", rows: int = 1):
        self.keys, self.facts = mapped(from_steps(keys)), mapped(unpacked(facts, np.int64)).reshape(rows, -1)

    def look_up(self, wanted: np.ndarray) -> np.ndarray:
        """The facts on each wanted hash, 0 where it is missing."""
        if not len(self.keys):
            return np.zeros((len(self.facts), len(wanted)), np.int64)
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.facts[:, at], 0)


def score(docs: DataFrame, path: str) -> DataFrame:
    """The log10 probability of each whole text under the model at ``path``.

    One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``,
    ``n_tokens`` and ``n_known`` (words in the training text), ends included,
    ``train_tokens``, ``base_score`` (each word by its smoothed share of the
    training text) and ``score``. Null counts as an empty text. ``docs`` is
    read twice and must give the same rows in the same order, as tables do;
    otherwise the job fails.
    """
    spark, kind = docs.sparkSession, docs.schema["doc_id"].dataType.simpleString()
    model = read_model(spark, path)
    shards = (model.select("of").first() or (1,))[0]
    smoothing = Smoothing(model)
    names = ["block", "part", "shard", "words", "pairs", "lengths", "ids"]
    schema = f"block bigint, part int, shard int, words binary, pairs binary, lengths binary, ids array<{kind}>"

    def row(ids: pa.Array, *values) -> pa.RecordBatch:
        """A row for a shard, or of a block itself with its ``ids``."""
        types = pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()
        columns = [pa.array([v], t) for v, t in zip(values, types)]
        return pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)], names)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, (token, length, ids) in numbered(batches):
            known, code = np.unique(np.append(token, BEGIN), return_inverse=True)
            yield row(ids, block, -1, None, steps(known), packed(code.astype(np.uint32)), packed(length.astype(np.uint32)))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, (token, length, ids) in numbered(batches):
            both = np.unique(pairs_of(words_before(token, length), token))
            known = np.unique(np.append(token, BEGIN))
            a, b = cuts(known, shards), cuts(both, shards)
            for k in np.flatnonzero(np.diff(a) + np.diff(b)).tolist():
                yield row(ids[:0], block, k, k, steps(known[a[k] : a[k + 1]]), steps(both[b[k] : b[k + 1]]), None)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = {WORD_PART: Shard(rows=FACTS), PAIR_PART: Shard()}
        for batch in batches:
            for k in range(batch.num_rows):
                one = batch.slice(k, 1)
                block, part, shard, asked, pairs = (one.column(c)[0].as_py() for c in names[:5])
                if block is None:  # the shards of the model come first
                    own[part] = Shard(asked, pairs, FACTS if part == WORD_PART else 1)
                else:
                    facts, n = own[WORD_PART].look_up(from_steps(asked)), own[PAIR_PART].look_up(from_steps(pairs))
                    yield row(one.column("ids").flatten(), block, part, shard, packed(facts.ravel()), packed(n[0].astype(np.uint32)), None)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (b.slice(k, 1) for b in batches for k in range(b.num_rows))
        for _, parts in groupby(rows, key=lambda r: r.column("block")[0].as_py()):
            own = next(parts)  # the block itself comes first, then the answers in the order of hashes
            known, code, length = (own.column(c)[0].as_py() for c in ("words", "pairs", "lengths"))
            known, code, length = from_steps(known), unpacked(code, np.uint32), unpacked(length, np.uint32).astype(np.int64)
            answers = [(unpacked(r.column("words")[0].as_py(), np.int64).reshape(FACTS, -1), unpacked(r.column("pairs")[0].as_py(), np.uint32)) for r in parts]
            facts, n = np.concatenate([a for a, _ in answers], 1), np.concatenate([b for _, b in answers]).astype(np.int64)
            code, before = code[:-1], words_before(code[:-1], length, code[-1])
            both, first, at = np.unique(pairs_of(known[before], known[code]), return_index=True, return_inverse=True)
            if (len(n), facts.shape[1]) != (len(both), len(known)):
                raise ValueError("the documents changed between two readings")
            model_log, _ = smoothing.logs(n, facts[:, code[first]], facts[:, before[first]])
            _, base_log = smoothing.logs(np.zeros(len(known), int), facts, facts)
            begin = np.cumsum(length) - length
            sums = [np.add.reduceat(x, begin) for x in ((facts[0] > 0)[code].astype(np.int64), base_log[code], model_log[at])]
            yield pa.RecordBatch.from_arrays([own.column("ids").flatten(), *map(pa.array, (length, *sums))], ["doc_id", *SUMS])

    texts = docs.select("doc_id", "text", F.spark_partition_id().cast("bigint").alias("source"))
    asked = texts.mapInArrow(ask, schema)
    none = {"block": "bigint", "lengths": "binary", "ids": f"array<{kind}>"}
    stored = model.withColumnsRenamed({"keys": "words", "facts": "pairs"}).withColumns({c: F.lit(None).cast(t) for c, t in none.items()})
    together = stored.select(names).union(asked).repartitionById(shards, "shard").sortWithinPartitions(F.col("block").isNotNull())
    answers = together.mapInArrow(answer, schema)
    by_block = answers.union(texts.mapInArrow(blocks, schema)).repartition(shards, "block").sortWithinPartitions("block", "part")
    out = by_block.mapInArrow(add, f"doc_id {kind}, n_tokens bigint, n_known bigint, base_score double, score double")
    return out.withColumn("train_tokens", F.lit(smoothing.n_tokens).cast("bigint"))


SUMS = ["n_tokens", "n_known", "base_score", "score"]


def language_model_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, its probability under a model of the documents that aren't held out, a fifth being so."""
    docs, path = documents(spark, source_dir).select("doc_id", "text"), new_run_dir(spark, "language_model")
    train(docs.where(fold(5) != 1), path)
    return score(docs, path).withColumn("held_out", fold(5) == 1)

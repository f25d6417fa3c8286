"""Token ids of whole texts in Parquet files from which single documents, or only their places, can be read.

Documents lie in ascending id order, one list of token ids each. Ids are
dictionary-encoded; document ids and places, which only grow, as differences.
Small row groups and pages with indexes let a reader skip what it doesn't want.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farelens.llm.pieces import gather
from farelens.llm.texts import documents, slices, span_hashes, utf8
from farelens.session import new_run_dir

VOCABULARY = "byte_bpe_50k.json"
#: Id written after each document.
END = 2
#: Distinct pieces of text that a worker remembers; then it starts anew.
MOST_KNOWN = 2_000_000
FORMAT = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size": 128 << 10,
    "parquet.page.row.count.limit": 2000,
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#start": "false",
    "parquet.dictionary.page.size": 1 << 20,
    "compression": "zstd",
}
#: After a space, these bytes may begin another white space or control character.
UNSURE = np.zeros(256, bool)
UNSURE[[*range(33), 0x7F, 0xC2, 0xE1, 0xE2, 0xE3]] = True
LETTERS = np.zeros(256, bool)
LETTERS[[*range(65, 91), *range(97, 123)]] = True


class Encoder:
    """Encodes texts with a byte-level byte-pair tokenizer that adds no space before a text.

    No token reaches over the place before a space with text behind it, nor
    over that between a letter and a comma or the like. So texts are cut there,
    and the tokenizer encodes each distinct piece once.
    """

    def __init__(self, content: str):
        self.library = Tokenizer.from_str(content)
        self.library.no_truncation()
        self.library.no_padding()
        special = "".join(t.content for t in self.library.get_added_tokens_decoder().values())
        self.marks = np.zeros(256, bool)
        self.marks[[ord(c) for c in ",.;:!?" if c not in special]] = True
        self.forget()

    def forget(self) -> None:
        """Start with an empty memory: sorted hashes, and where the ids of each piece begin in the store and how many they are."""
        self.hashes, self.first, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids, self.used = np.zeros(1 << 20, np.uint32), 0

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of the texts in a row, and where each text's begin and the last end."""
        data, at = utf8(texts)
        begins = np.zeros(len(data), bool)
        begins[:-1] = (data[:-1] == 32) & ~UNSURE[data[1:]]
        begins[1:] |= self.marks[data[1:]] & LETTERS[data[:-1]]
        begins[at[:-1][at[:-1] < at[1:]]] = True
        start = np.flatnonzero(begins)
        end = np.append(start[1:], len(data))[: len(start)]
        pieces, one, where = np.unique(span_hashes(data, start, end), return_index=True, return_inverse=True)
        if len(self.hashes) > MOST_KNOWN:
            self.forget()
        new = ~np.isin(pieces, self.hashes, assume_unique=True)
        self.learn(pieces[new], data.tobytes(), start[one[new]], end[one[new]])
        which = np.searchsorted(self.hashes, pieces)[where]
        total = np.append(0, np.cumsum(self.size[which]))
        return gather(self.ids, self.first, self.size, which), total[np.searchsorted(start, at)]

    def learn(self, hashes: np.ndarray, raw: bytes, start: np.ndarray, end: np.ndarray) -> None:
        """Encode new pieces and remember them."""
        texts = [raw[a:b].decode() for a, b in zip(start.tolist(), end.tolist())]
        size, used = [], self.used
        for a in range(0, len(texts), 4096):
            found = [e.ids for e in self.library.encode_batch_fast(texts[a : a + 4096], add_special_tokens=False)]
            ids = np.fromiter(chain.from_iterable(found), np.uint32)
            size += map(len, found)
            if self.used + len(ids) > len(self.ids):
                self.ids = np.concatenate([self.ids[: self.used], np.zeros(self.used + len(ids), np.uint32)])
            self.ids[self.used : self.used + len(ids)] = ids
            self.used += len(ids)
        at, size = np.searchsorted(self.hashes, hashes), np.array(size, np.int64)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.first = np.insert(self.first, at, used + np.cumsum(size) - size)
        self.size = np.insert(self.size, at, size)


@lru_cache(maxsize=1)
def encoder(content: str) -> Encoder:
    """The encoder of a vocabulary, kept by each worker, which uses one core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(content)


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end: int = END) -> None:
    """Write the token ids of each whole text of ``docs`` (``doc_id``, ``text``) to Parquet files under ``path``.

    Files and rows are in ascending order of ``doc_id``. Each row has the
    number of its file (``part``), where its ids begin among those of the file
    (``start``), their number and the ids, ``end`` last. A null or empty text
    has ``end`` alone. Rows without an id come first; of rows with equal ids
    each is written, in the order of a hash of their texts.
    """
    with open(vocabulary, encoding="utf-8") as f:
        content = docs.sparkSession.sparkContext.broadcast(f.read())
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, written = TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in slices(batch):
                ids, at = encoder(content.value)(rows.column("text"))
                n = rows.num_rows
                ids, at = np.insert(ids, at[1:], end), at + np.arange(n + 1)
                columns = [
                    pa.array(np.full(n, part, np.int32)), rows.column("doc_id"), pa.array(written + at[:-1]), pa.array(np.diff(at)),
                    pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids, pa.int32())),
                ]
                written += int(at[-1])
                yield pa.RecordBatch.from_arrays(columns, ["part", "doc_id", "start", "n_tokens", "ids"])

    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("order"))
    texts = texts.repartitionByRange("doc_id", "order").sortWithinPartitions("doc_id", "order").select("doc_id", "text")
    rows = texts.mapInArrow(run, f"part int, doc_id {kind}, start bigint, n_tokens bigint, ids array<int>")
    rows.write.options(**FORMAT).parquet(path)


def read_token_files(spark: SparkSession, path: str, ids: bool = True) -> DataFrame:
    """Per document, ``start`` (the ids of all documents before it), ``n_tokens`` and ``ids``; the latter are read only if wanted."""
    rows = spark.read.parquet(path)
    sizes = rows.groupBy("part").agg(F.max(F.col("start") + F.col("n_tokens")).alias("size"))  # one row for each file
    before = F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rows = rows.join(F.broadcast(sizes.select("part", before.alias("before"))), "part")
    return rows.select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", *["ids"] * ids)


def read_token_ids(spark: SparkSession, path: str, first=None, last=None) -> DataFrame:
    """``doc_id`` and ``ids`` of the documents from ``first`` to ``last``; pages without them are skipped."""
    rows = spark.read.parquet(path).select("doc_id", "ids")
    if first is not None:
        rows = rows.where(F.col("doc_id") >= first)
    return rows if last is None else rows.where(F.col("doc_id") <= last)


def with_checksums(rows: DataFrame, name: str = "ids_crc32") -> DataFrame:
    """Replace ``ids`` by the CRC-32 of all of them as little-endian 32-bit integers."""
    kept = [c for c in rows.columns if c != "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            ids = lists.flatten().to_numpy().astype("<u4").tobytes()
            ends = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(lists), 0))) * 4
            sums = pa.array([zlib.crc32(ids[a:b]) for a, b in zip(ends, ends[1:])], pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), sums], [*kept, name])

    fields = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in kept)
    return rows.mapInArrow(run, f"{fields}, `{name}` bigint")


def token_file_report(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token files of all documents, and describe each document as the files give it back."""
    path = new_run_dir(spark, "token_files")
    write_token_files(documents(spark, source_dir), path, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY))
    return with_checksums(read_token_files(spark, path))

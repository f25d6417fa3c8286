"""SentencePiece encoding and decoding of whole texts.

The distinct words of many texts, marked by the space before them, are sorted
into a trie and encoded depth-first, so words that begin alike share the
forward pass over their common prefix. The models are byte-pair ones, whose
best path is the one in which no two neighbours would have merged.
"""

from __future__ import annotations

import os
from functools import lru_cache
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.llm.merges import Merges, path
from farelens.llm.texts import annotate, documents, span_hashes, utf8

MODEL = "piece_bpe_32k.model"
MARK = "▁"
#: Distinct words that a worker remembers; then it starts anew.
MOST_KNOWN = 400_000


class Pieces:
    """Encoder and decoder of a model file's content."""

    def __init__(self, content: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        names = [model.id_to_piece(i) for i in range(model.vocab_size())]
        self.bytes_at = {int(n[1:-1], 16): i for i, n in enumerate(names) if model.is_byte(i)}
        usual = [i for i in range(len(names)) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.ids = {names[i]: i for i in usual}
        if any(MARK in n.lstrip(MARK) for n in self.ids):
            raise ValueError("pieces of this model cross words")
        ranks = {names[i]: -model.get_score(i) for i in usual}
        self.merges = Merges(self.ids, lambda a, b: ranks.get(a + b, inf))
        written = [b"" if model.is_control(i) else n.replace(MARK, " ").encode() for i, n in enumerate(names)]
        for value, i in self.bytes_at.items():
            written[i] = bytes([value])
        self.size = np.array([len(w) for w in written])
        self.first = np.cumsum(self.size) - self.size
        self.written = np.frombuffer(b"".join(written), np.uint8)
        self.known: dict[int, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.Array:
        """The piece ids of each text; none for a null or empty one."""
        texts = pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), ""), MARK, " ")
        space, none = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
        texts = pc.if_else(pc.equal(texts, none), none, pc.binary_join_element_wise(space, texts, none))
        data, at = utf8(texts)
        space = data == 32
        begins = space.copy()
        begins[1:] &= ~space[:-1]
        begins[at[:-1][at[:-1] < len(data)]] = True
        start = np.flatnonzero(begins)
        end = np.append(start[1:], len(data)) if len(start) else start
        words, one, where = np.unique(span_hashes(data, start, end), return_index=True, return_inverse=True)
        each = self.words(words.tolist(), data, start[one], end[one])
        size = np.fromiter(map(len, each), np.int64, len(each)) // 2
        ids = gather(np.frombuffer(b"".join(each), np.uint16), np.cumsum(size) - size, size, where)
        total = np.append(0, np.cumsum(size[where]))
        return pa.ListArray.from_arrays(pa.array(total[np.searchsorted(start, at)], pa.int32()), pa.array(ids, pa.int32()))

    def words(self, hashes: list[int], data: np.ndarray, start: np.ndarray, end: np.ndarray) -> list[bytes]:
        """The ids of each distinct word, two bytes each."""
        if len(self.known) > MOST_KNOWN:
            self.known.clear()
            self.merges.apart.clear()
        known, ids, raw = self.known, self.ids, data.tobytes()
        new = [k for k, h in enumerate(hashes) if h not in known]
        words = sorted((raw[start[k] : end[k]].decode().replace(" ", MARK), hashes[k]) for k in new)
        for (_, h), (last, _) in zip(words, self.merges.forward(w for w, _ in words)):
            found: list[int] = []
            for piece in path(last):
                if (i := ids.get(piece)) is None:
                    found += [self.bytes_at[b] for b in piece.encode()]
                else:
                    found.append(i)
            known[h] = np.array(found, np.uint16).tobytes()
        return [known[h] for h in hashes]

    def decode(self, pieces: pa.Array) -> pa.Array:
        """The texts of lists of piece ids; bytes that are no valid text are replaced."""
        ids = pieces.flatten().to_numpy()
        data = gather(self.written, self.first, self.size, ids)
        ends = np.append(0, np.cumsum(self.size[ids]))[np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(pieces), 0)))]
        marked = ends[:-1] < ends[1:]  # a text begins with the space that marks its first word
        marked[marked] = data[ends[:-1][marked]] == 32
        data, ends = np.delete(data, ends[:-1][marked]), ends - np.append(0, np.cumsum(marked))
        raw = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(pieces), [None, pa.py_buffer(ends), pa.py_buffer(data)])
        try:
            return raw.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([b.decode(errors="replace") for b in raw.to_pylist()], pa.string())


def gather(values: np.ndarray, first: np.ndarray, size: np.ndarray, which: np.ndarray) -> np.ndarray:
    """The runs of values that begin at ``first`` and have ``size``, for each of ``which``, in a row."""
    size = size[which]
    ends = np.cumsum(size)
    return values[np.repeat(first[which] - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)]


@lru_cache(maxsize=1)
def pieces_of(content: bytes) -> Pieces:
    """The encoder of a model, kept by each worker."""
    return Pieces(content)


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """Add ``pieces``, the ids of each whole text under the model file, and ``restored``, whether decoding gives it back.

    Null and empty texts have no pieces and count as restored. The model
    can't tell the mark U+2581 from a space, so a text with that character
    comes back with spaces and isn't restored.
    """
    with open(model, "rb") as f:
        content = docs.sparkSession.sparkContext.broadcast(f.read())

    def compute(texts: pa.Array) -> list[pa.Array]:
        coder = pieces_of(content.value)
        pieces = coder.encode(texts)
        same = pc.equal(coder.decode(pieces), pc.fill_null(texts.cast(pa.string()), ""))
        return [pieces, same]

    fields = [T.StructField("pieces", T.ArrayType(T.IntegerType())), T.StructField("restored", T.BooleanType())]
    return annotate(docs, fields, compute)


def decode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """Add ``text`` from ``pieces``; a null list gives an empty text."""
    with open(model, "rb") as f:
        content = docs.sparkSession.sparkContext.broadcast(f.read())

    def compute(pieces: pa.Array) -> list[pa.Array]:
        return [pieces_of(content.value).decode(pieces)]

    return annotate(docs, [T.StructField("text", T.StringType())], compute, "pieces")


def piece_report(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document, its piece ids, their number, and whether decoding them gives back the text."""
    docs = documents(spark, source_dir).select("doc_id", "text")
    out = encode_pieces(docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL))
    return out.select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), "restored", "pieces")

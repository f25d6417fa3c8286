"""Token counts of whole texts under a byte-level byte-pair vocabulary, without encoding them.

Two transducers do the work. The first reads character classes and marks
where words begin; it runs over chunks whose state maps are composed. The
second reads the bytes of each distinct word along a trie whose transitions
carry how many tokens they add.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.llm.automata import states
from farelens.llm.merges import Merges
from farelens.llm.texts import annotate, documents, span_hashes, utf8

VOCABULARY = "byte_bpe_50k.json"
#: Longest input of the models that the counts are for.
TOKEN_LIMIT = 512
#: Distinct words that a worker remembers; then it starts anew.
MOST_KNOWN = 600_000

#: Character classes: letters (those of 's 't 'm 'd, 're 've, 'll apart), digits, space, other white space, rest, end of text.
LETTER, SHORT, R_OR_V, L, E, DIGIT, SPACE, WHITE, OTHER, QUOTE, END = range(11)
#: States: a word must begin; in letters, digits, others; after a space, other white space; after ', 'r or 'v, 'l.
FRESH, LETTERS, DIGITS, OTHERS, SPACED, WHITES, QUOTED, QUOTED_R, QUOTED_L = range(9)


def word_starts() -> tuple[np.ndarray, np.ndarray]:
    """Next state by state and class, and the output: 1 if a word begins at this character, 2 if at the one before."""
    run = {k: LETTERS for k in (LETTER, SHORT, R_OR_V, L, E)}
    run |= {DIGIT: DIGITS, SPACE: SPACED, WHITE: WHITES, OTHER: OTHERS, QUOTE: QUOTED, END: FRESH}
    to, out = np.zeros((9, 11), np.uint8), np.zeros((9, 11), np.uint8)
    for state in range(9):
        for kind, into in run.items():
            begins = into not in (state, FRESH)
            if state in (SPACED, WHITES):
                begins = 0 if into in (SPACED, WHITES, FRESH) else 2 if state == SPACED else 3
            if kind == QUOTE and state in (OTHERS, SPACED, QUOTED):
                into, begins = OTHERS, 2 * (state == SPACED)
            if state == QUOTED:
                if kind == SHORT:
                    into, begins = FRESH, 0
                elif kind in (R_OR_V, L):
                    into, begins = QUOTED_R if kind == R_OR_V else QUOTED_L, 0
                elif kind == OTHER:
                    begins = 0
            if state in (QUOTED_R, QUOTED_L):
                if kind == (E if state == QUOTED_R else L):
                    into, begins = FRESH, 0
                else:
                    begins = 2 + (into not in (LETTERS, FRESH))
            to[state, kind], out[state, kind] = into, begins
    return to, out


NEXT, BEGINS = word_starts()


@lru_cache(maxsize=1)
def classes() -> np.ndarray:
    """The class of every code point."""
    out = np.full(0x110000, OTHER, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", DIGIT), (r"\p{White_Space}+", WHITE)):
        for m in regex.finditer(pattern, every):
            out[[ord(c) for c in m[0]]] = kind
    for text, kind in (("stmd", SHORT), ("rv", R_OR_V), ("l", L), ("e", E), (" ", SPACE), ("'", QUOTE)):
        out[[ord(c) for c in text]] = kind
    return out


def printable_bytes() -> dict[str, str]:
    """The character that stands for each byte in the vocabulary file, back to that byte as a Latin-1 character.

    Printable bytes stand for themselves; the others follow from 256 on.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): chr(b) for b in shown} | {chr(256 + k): chr(b) for k, b in enumerate(hidden)}


class TokenCounter:
    """Counts tokens under the vocabulary in a file's text."""

    def __init__(self, content: str):
        spec, back = json.loads(content), str.maketrans(printable_bytes())
        self.specials = [t["content"] for t in spec["added_tokens"]]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        ranks = {(a.translate(back), b.translate(back)): k for k, (a, b) in enumerate(pairs)}
        self.merges = Merges((p.translate(back) for p in spec["model"]["vocab"]), lambda a, b: ranks.get((a, b), inf))
        self.known: dict[int, int] = {}

    def __call__(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text; a special string in a text is one token and parts the text around it."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        special = "|".join(map(regex.escape, self.specials))
        if not self.specials or not pc.any(pc.match_substring_regex(texts, special)).as_py():
            return self.count(texts)
        parts = [regex.split(special, t) for t in texts.to_pylist()]
        each = self.count(pa.array([p for ps in parts for p in ps], pa.large_string()))
        size = np.array([len(ps) for ps in parts])
        return np.add.reduceat(each, np.cumsum(size) - size) + size - 1

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text without special strings."""
        data, at = utf8(texts)
        if not len(data):
            return np.zeros(len(texts), np.int64)
        byte = np.flatnonzero((data & 0xC0) != 0x80)
        kinds = classes()[np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)]
        ends = np.searchsorted(byte, at[1:])  # an end symbol follows each text
        symbols = np.insert(kinds, ends, END)
        begins = BEGINS[states(NEXT, symbols), symbols]
        first = (begins & 1).astype(bool)
        first[:-1] |= (begins[1:] & 2).astype(bool)
        start = byte[np.delete(first, ends + np.arange(len(ends)))]
        end = np.append(start[1:], len(data))
        words, one, where = np.unique(span_hashes(data, start, end), return_index=True, return_inverse=True)
        each = np.append(0, np.cumsum(self.lengths(words.tolist(), data, start[one], end[one])[where]))
        return np.diff(each[np.searchsorted(start, at)])

    def lengths(self, hashes: list[int], data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Tokens of each distinct word."""
        if len(self.known) > MOST_KNOWN:
            self.known.clear()
            self.merges.apart.clear()
        known, raw = self.known, data.tobytes()
        new = [k for k, h in enumerate(hashes) if h not in known]
        words = sorted((raw[start[k] : end[k]].decode("latin-1"), hashes[k]) for k in new)
        for (_, h), (_, count) in zip(words, self.merges.forward(w for w, _ in words)):
            known[h] = count[-1]
        return np.fromiter(map(known.__getitem__, hashes), np.int64, len(hashes))


@lru_cache(maxsize=1)
def counter(content: str) -> TokenCounter:
    """The counter of a vocabulary, kept by each worker."""
    return TokenCounter(content)


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``n_tokens``, the tokens of each whole text under the vocabulary file; 0 for null and empty texts."""
    with open(vocabulary, encoding="utf-8") as f:
        content = docs.sparkSession.sparkContext.broadcast(f.read())

    def compute(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(counter(content.value)(texts), pa.int64())]

    return annotate(docs, [T.StructField("n_tokens", T.LongType())], compute)


def token_count_report(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document, its bytes, its tokens, and whether these exceed the input limit of the models."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    docs = count_tokens(documents(spark, source_dir).select("doc_id", "text"), file)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.select("doc_id", size.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))

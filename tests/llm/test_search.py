"""Ranked search, hard negatives and token files against plain Python and the tokenizer library."""

from __future__ import annotations

import glob
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from test_texts import ROWS, made_up
from tokenizers import Tokenizer

from farelens.llm import hard_negatives, ranked_search, token_files
from farelens.session import new_run_dir

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text: str | None) -> list[str]:
    return re.findall(TERM, (text or "").translate(UPPER))


def expected_ranks(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    found = [(i, Counter(terms(t)), len(terms(t))) for i, t in docs if i is not None and terms(t)]
    n, total = len(found), sum(size for _, _, size in found)
    spread = Counter(w for _, words, _ in found for w in words)
    out = []
    for item, text in items:
        scores = []
        for i, words, size in found:
            m = 25 + 75 * size * n // total
            parts = (math.floor(1000 * math.log((2 * n + 2) / (2 * spread[w] + 1))) * (10**9 * words[w] // (1000 * words[w] + 8 * m)) for w in terms(text) if w in words)
            scores.append((-sum(parts), i))
        out += [(item, k, i, -s) for k, (s, i) in enumerate(sorted(scores)[:10], 1) if s < 0]
    return sorted(out)


@pytest.mark.parametrize("shard", [ranked_search.SHARD, 7])
def test_search_equals_scoring_all_documents(spark, monkeypatch, shard):
    monkeypatch.setattr(ranked_search, "SHARD", shard)
    monkeypatch.setattr(ranked_search, "STEP", 2)
    rng = random.Random(5)
    docs = [*ROWS, *((100 + k, made_up(rng.randint(1, 60), k % 70)) for k in range(150)), (300, "Straße É é 12x_y Z\0z")]
    items = [(k, made_up(12, 500 + k)) for k in range(20)] + [(20, "É strasse STRAßE 12X z z Z"), (21, None), (22, ""), (23, "unheard"), (24, docs[3][1])]
    frames = [spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame([*items, items[0]], "item_id bigint, text string")]
    assert sorted(map(tuple, ranked_search.best_documents(*frames).collect())) == expected_ranks(docs, items)
    assert ranked_search.best_documents(frames[0].limit(0), frames[1]).count() == ranked_search.best_documents(frames[0], frames[1].limit(0)).count() == 0


def test_a_search_ends_before_the_lists_do():
    n = 20_000
    count = np.append(np.arange(1000, 0, -1), np.ones(n - 1000, np.int64))
    lists = ranked_search.Lists(np.arange(n), np.full(n, 100), np.arange(n), np.zeros(n, np.int64), count)
    read = []
    query = ranked_search.Query(np.array([0]), np.array([7]))
    query.add = lambda scores, ids, top: (read.append(len(ids)), ranked_search.Query.add(query, scores, ids, top))
    lists.search(query, 10)
    assert query.ids.tolist() == list(range(10)) and sum(read) < 100


def expected_negatives(rows: list[tuple]) -> list[tuple]:
    usable = {}
    for i, label, v in rows:
        if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            usable[i] = min(usable.get(i, (label, v)), (label, v))
    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, (label, v) in usable.items()}
    out = []
    for a in (i for i in whole if i % 50 == 0):
        ranked = sorted((-sum(map(int.__mul__, whole[a][1], v)), i, label == whole[a][0]) for i, (label, v) in whole.items() if i != a)
        for p, positive, _ in [r for r in ranked if r[2]][:5]:
            fits = [(-s, i) for s, i, same in ranked if not same and 50 * -p <= 100 * -s <= 95 * -p][:3]
            out += [(a, positive, k, i, -p, s) for k, (s, i) in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("width", [3, 8, 20])
def test_hard_negatives_equal_all_inner_products(spark, monkeypatch, width):
    monkeypatch.setattr(hard_negatives, "ANCHORS", 5)
    monkeypatch.setattr(hard_negatives, "ROWS", 90)
    rng = random.Random(width)
    rows = [(i, rng.randrange(4), [rng.choice((-1.5, 0.25, rng.gauss(0, 1))) for _ in range(width)]) for i in range(600)]
    rows += [(50, 0, rows[50][2]), rows[3], (700, None, rows[0][2]), (750, 1, None), (800, 1, [None] * width), (850, 1, [math.inf] * width), (None, 1, rows[1][2])]
    rows += [(900, 9, rows[100][2]), (950, 2, [0.0] * width)]  # a label of its own; scores of 0
    frame = spark.createDataFrame(rows, "vec_id bigint, label int, embedding array<double>")
    assert sorted(map(tuple, hard_negatives.mine_hard_negatives(frame).collect())) == expected_negatives(rows)
    assert hard_negatives.mine_hard_negatives(frame.limit(0)).count() == 0


def test_table_scores_are_inner_products():
    rng = np.random.default_rng(2)
    for most in (1, 200, 1 << 27):
        a, b = (rng.integers(-most, most + 1, (n, 24)) for n in (130, 700))
        assert (hard_negatives.scores(a, b) == a @ b.T).all()


def test_token_files_give_back_all_ids(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY)
    library = Tokenizer.from_file(file)
    docs = spark.createDataFrame(ROWS, "doc_id bigint, text string").repartition(3)
    token_files.write_token_files(docs, path := new_run_dir(spark, "test_ids"), file)
    expected = Counter((i, tuple([*library.encode(t or "", add_special_tokens=False).ids, token_files.END])) for i, t in ROWS)
    found = token_files.read_token_files(spark, path).orderBy("start").collect()
    assert Counter((r.doc_id, tuple(r.ids)) for r in found) == expected
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found)])[:-1].tolist()
    assert [r.doc_id or 0 for r in found] == sorted(i or 0 for i, _ in ROWS)
    some = token_files.read_token_ids(spark, path, 8, 9).collect()
    assert sorted(r.doc_id for r in some) == [8, 8, 9]
    sums = token_files.with_checksums(token_files.read_token_ids(spark, path, 9, 9)).first()
    assert sums.ids_crc32 == zlib.crc32(np.array([*library.encode("one").ids, token_files.END], "<u4").tobytes())
    token_files.write_token_files(docs.limit(0), none := new_run_dir(spark, "test_ids"), file)
    assert token_files.read_token_files(spark, none).count() == 0


def test_token_files_have_indexes_and_compact_encodings(spark):
    docs = spark.createDataFrame([(k, made_up(50, k)) for k in range(6000)], "doc_id bigint, text string").coalesce(1)
    file = os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY)
    token_files.write_token_files(docs, path := new_run_dir(spark, "test_ids"), file)
    columns = {}
    for name in glob.glob(f"{path}/*.parquet"):
        group = pq.ParquetFile(name).metadata.row_group(0)
        columns |= {group.column(k).path_in_schema: group.column(k) for k in range(group.num_columns)}
    assert all(c.has_column_index and c.has_offset_index for c in columns.values())
    assert "DELTA_BINARY_PACKED" in columns["doc_id"].encodings
    assert "RLE_DICTIONARY" in columns["ids.list.element"].encodings
    plan = token_files.read_token_files(spark, path, ids=False)._jdf.queryExecution().executedPlan().toString()
    assert "ids:array" not in plan


def test_pieces_of_text_are_cut_where_no_token_reaches():
    file = os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY)
    library, encoder = Tokenizer.from_file(file), token_files.Encoder(open(file, encoding="utf-8").read())
    letters = "  \n\t''sredvlmtab1!,.?é漢  　\x1c\x85"
    texts = ["".join(random.Random(k).choices(letters, k=k % 40)) for k in range(4000)] + ["a, <|endoftext|>. b<|endoftext|>  c"]
    ids, at = encoder(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]

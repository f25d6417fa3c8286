"""Operators over documents against plain Python, the tokenizer libraries, exact round trips and held-out labels."""

from __future__ import annotations

import glob
import hashlib
import itertools
import math
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from helpers import table_dir
from tokenizers import Tokenizer

from farelens.llm import contamination, fingerprints, language_model, languages, personal_data, pieces, quality
from farelens.llm import similar_texts, token_counts
from farelens.llm.components import components
from farelens.session import checkpointed, free_shuffle_files, new_run_dir

SCHEMA = "doc_id bigint, text string, lang string, score string, pieces string, n_chars bigint"
SPACE = r"[^\x20\x09-\x0D]+"
WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "ne", "su", "ta", "ri") for b in ("ba", "den", "fil", "gor", "hum", "jas")]


def made_up(n: int, seed: int) -> str:
    """Invented text of ``n`` words."""
    return " ".join(random.Random(seed).choices(WORDS, k=n))


BASE = made_up(300, 1)
#: Odd rows, made up for the tests: null and empty texts, white space only, copies, repeated rows, a null id, a long text.
ROWS = [
    (1, BASE), (2, BASE), (3, BASE.replace(" ", "  ", 5)), (4, BASE + " more"), (5, None), (6, ""), (7, " \n\t "),
    (8, made_up(300, 2)), (8, made_up(300, 2)), (9, "one"), (10, "one"), (11, made_up(60_000, 3)), (None, made_up(80, 4)),
    (12, made_up(90, 5) + "." + BASE[:600] + " " + made_up(90, 6)), (13, "漢字 ▁ \0 🙂 it's <|endoftext|> x"),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "own", "own", None if t is None else len(t)) for i, t in ROWS]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def test_token_counts_equal_the_library(docs, empty):
    file = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY)
    library = Tokenizer.from_file(file)
    found = token_counts.count_tokens(docs, file).collect()
    assert len(found) == len(ROWS)
    for row in found:
        assert row.n_tokens == len(library.encode(row.text or "", add_special_tokens=False).ids)
    counter = token_counts.counter(open(file, encoding="utf-8").read())
    letters = " \n\t''sredvlmtab1!é漢 "
    texts = ["".join(random.Random(k).choices(letters, k=k % 30)) for k in range(3000)]
    assert counter(pa.array(texts)).tolist() == [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    assert token_counts.count_tokens(empty, file).count() == 0


def test_pieces_equal_the_library_and_come_back(docs, empty):
    file = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL)
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    found = pieces.encode_pieces(docs, file)
    for row in found.collect():
        assert row.pieces == library.encode(row.text or "")
        assert row.restored == ("▁" not in (row.text or ""))
    for row in pieces.decode_pieces(found.drop("text"), file).collect():
        assert row.text == library.decode(row.pieces)
    assert pieces.encode_pieces(empty, file).count() == 0


def jaccard_sets(text: str | None) -> frozenset:
    words = re.findall(SPACE, (text or "").lower())
    return frozenset(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()


def test_similar_documents(docs, empty):
    found = similar_texts.group_similar(docs).collect()
    sets = [(i, jaccard_sets(t)) for i, t in ROWS if i is not None]
    links = {
        i: sum(len(s & t) >= 0.8 * len(s | t) for k, (_, t) in enumerate(sets) if k != n) if s else 0 for n, (i, s) in enumerate(sets)
    }
    assert Counter(r.doc_id for r in found) == Counter(i for i, _ in sets)
    assert {r.doc_id: r.n_links for r in found} == links
    assert {r.doc_id: r.class_id for r in found} == {i: 1 if i in (2, 3, 4) else 9 if i == 10 else i for i, _ in sets}
    kept = similar_texts.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 5, 6, 7, 8, 9, 11, 12, 13]
    assert similar_texts.group_similar(empty).count() == similar_texts.keep_one_of_each(empty).count() == 0


def test_a_large_group_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(similar_texts, "BLOCK", 4)
    near = [(k, f"{BASE} end{k}") for k in range(20)]
    found = similar_texts.group_similar(spark.createDataFrame(near, "doc_id bigint, text string")).collect()
    assert {(r.class_id, r.n_links) for r in found} == {(0, 19)}


def test_near_copies_made_of_frequent_passages(spark, monkeypatch):
    monkeypatch.setattr(similar_texts, "BUCKET", 64)
    rng = random.Random(4)
    common = [made_up(40, 1000 + k) for k in range(20)]
    texts = [" ".join(rng.sample(common, 4)) for _ in range(2000)]
    texts += [f"{texts[k]} end{k} of it" for k in range(100)]
    ids = rng.sample(range(10_000), len(texts))
    found = {r.doc_id: r.class_id for r in similar_texts.group_similar(spark.createDataFrame(zip(ids, texts), "doc_id bigint, text string")).collect()}
    assert sum(found[ids[k]] == found[ids[2000 + k]] for k in range(100)) >= 99


def test_texts_beside_a_large_group_are_compared_with_all_of_it(spark, monkeypatch):
    monkeypatch.setattr(similar_texts, "BUCKET", 16)
    monkeypatch.setattr(similar_texts, "BLOCK", 16)
    notice = made_up(60, 1)
    texts = [f"{notice} {made_up(40, 2)} end{k} of it" for k in range(150)]  # near copies
    texts += [f"{notice} {made_up(50, 10 + k)}" for k in range(60)]  # the same notice before other words
    texts += [f"{texts[150 + k]} end{k} of it" for k in range(60)]
    found = similar_texts.group_similar(spark.createDataFrame(enumerate(texts), "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == {k: 0 if k < 150 else k if k < 210 else k - 60 for k in range(270)}
    rows = [(1, k, 1) for k in range(100)] + [(1, k, k) for k in range(100, 150)]
    placed = similar_texts.beside_groups(spark.createDataFrame(rows, "main bigint, doc_id bigint, group bigint")).collect()
    keys = {}
    for r in placed:
        keys.setdefault(r.doc_id, set()).add(r.key)
    assert all(keys[a] & keys[b] for a in range(100) for b in range(100, 150))


@pytest.mark.parametrize("edges", [[(k, k + 1) for k in range(40)], [(5, 1), (5, 2)], [(9, 9), (None, 3)], [(k % 7, k) for k in range(60)]])
def test_components(spark, edges):
    group: dict[int, set] = {}
    for a, b in edges:
        if a is not None and b is not None and a != b:
            both = group.get(a, {a}) | group.get(b, {b})
            group.update(dict.fromkeys(both, both))
    found = components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    assert sorted((r.id, r.root) for r in found) == sorted((k, min(v)) for k, v in group.items())


def test_files_of_finished_steps_are_deleted(spark):
    folders = list(spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString())

    def files() -> set[str]:
        return {f for folder in folders for f in glob.glob(f"{folder}/*/shuffle_*.data")}

    before = files()
    checkpointed(spark.range(1000).repartition("id"))
    made = files() - before
    assert made
    until = time.monotonic() + 30
    while made & files() and time.monotonic() < until:
        free_shuffle_files(spark)
        time.sleep(0.5)
    assert not made & files()


def test_language_model(spark, docs, empty):
    path = new_run_dir(spark, "test_model")
    language_model.train(docs, path)
    found = language_model.score(docs, path).collect()
    tokens = [(i, [*re.findall(SPACE, (t or "").lower()), None]) for i, t in ROWS]
    count = Counter(w for _, ws in tokens for w in ws)
    n, v = sum(count.values()), len(count)
    expected = sorted((i or 0, len(ws), round(sum(math.log10((count[w] + 0.5) / (n + 0.5 * (v + 1))) for w in ws), 4)) for i, ws in tokens)
    assert sorted((r.doc_id or 0, r.n_tokens, round(r.base_score, 4)) for r in found) == expected
    assert all(r.n_known == r.n_tokens and r.train_tokens == n and r.score < 0 for r in found)
    assert language_model.score(empty, path).count() == 0
    language_model.train(empty, none := new_run_dir(spark, "test_model"))
    assert all(math.isfinite(r.score) for r in language_model.score(docs, none).collect())


def kneser_ney(texts: list[str]):
    """log10 of the probability of a text under interpolated modified Kneser-Ney, in plain Python, and of a word after another."""
    sentences = [["<s>", *t.split(), "</s>"] for t in texts]
    pairs = Counter(p for s in sentences for p in zip(s, s[1:]))
    spread, total = Counter(w for _, w in pairs), Counter()
    after: dict[str, Counter] = {}
    for (v, w), n in pairs.items():
        total[v] += n
        after.setdefault(v, Counter())[min(n, 3)] += 1

    def off(counts) -> list[float]:
        n = [sum(c == k for c in counts) for k in range(1, 5)]
        if 0 in n:
            return [0, 0.5, 0.75, 1.0]
        y = n[0] / (n[0] + 2 * n[1])
        return [0, *(min(max(k + 1 - (k + 2) * y * n[k + 1] / n[k], 0.05), k + 0.95) for k in range(3))]

    pair_off, word_off = off(pairs.values()), off(spread.values())

    def chance(v: str, w: str) -> float:
        taken = sum(word_off[min(c, 3)] for c in spread.values())
        alone = (spread[w] - word_off[min(spread[w], 3)] + taken / (len(spread) + 1)) / len(pairs)
        if v not in total:
            return alone
        n = pairs[v, w]
        return (n - pair_off[min(n, 3)] + sum(pair_off[k] * c for k, c in after[v].items()) * alone) / total[v]

    return (lambda t: sum(math.log10(chance(v, w)) for v, w in zip(["<s>", *t.split()], [*t.split(), "</s>"]))), chance, [*spread, "?"]


def test_scores_equal_a_plain_kneser_ney_model(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BATCH", 500)
    rng = random.Random(3)
    texts = [" ".join(f"w{int(rng.paretovariate(0.7)) % 400}" for _ in range(rng.randrange(60))) for _ in range(120)]
    log, chance, known = kneser_ney(texts[:90])
    assert all(sum(chance(v, w) for w in known) == pytest.approx(1) for v in ("<s>", "w1", "w7", "never seen"))
    rows = spark.createDataFrame(enumerate(texts), "doc_id bigint, text string").repartition(3)
    language_model.train(rows.where("doc_id < 90"), path := new_run_dir(spark, "test_model"))
    found = {r.doc_id: r.score for r in language_model.score(rows, path).collect()}
    assert found == pytest.approx({k: log(t) for k, t in enumerate(texts)})


def test_languages(spark, docs, empty):
    source = table_dir("sf0.01")
    rows = languages.language_report(spark, source).join(spark.read.parquet(f"{source}/documents.parquet"), "doc_id").collect()
    held = [r for r in rows if r.held_out]
    assert sum(r.lang == r.lang_pred for r in held) > 0.98 * len(held)
    model = languages.learn_languages(docs)
    found = {r.doc_id: r for r in languages.find_languages(docs, model).collect()}
    assert [found[k].lang_pred for k in (1, 5, 6, 7)] == ["en", "und", "und", "und"]
    assert {r.lang_pred for r in languages.find_languages(docs, languages.learn_languages(empty)).collect()} == {"und"}


def test_best_labels_equal_a_full_search():
    rng = np.random.default_rng(0)
    for n, k in ((1, 2), (5, 3), (7, 2)):
        scores, begins = rng.normal(size=(n, k)).astype(np.float32) * 3, rng.random(n) < 0.3
        begins[0] = True
        paths = itertools.product(range(k), repeat=n)
        value = {p: sum(scores[t, x] - 2 * (t > 0 and not begins[t] and p[t - 1] != x) for t, x in enumerate(p)) for p in paths}
        assert value[tuple(languages.viterbi(scores, begins, 2.0).tolist())] == pytest.approx(max(value.values()), abs=1e-4)


def test_quality(spark, docs, empty):
    source = table_dir("sf0.01")
    rows = quality.quality_report(spark, source).join(spark.read.parquet(f"{source}/labels.parquet"), "doc_id").collect()
    held = [r for r in rows if r.held_out]
    assert sum(r.quality == r.predicted for r in held) > 0.97 * len(held)
    labels = spark.createDataFrame([(1, 1), (8, 0), (9, None), (None, 1)], "doc_id bigint, quality int")
    model = quality.learn_quality(docs, labels)
    assert all(0 <= r.score <= 1 for r in quality.score_quality(docs, model).collect())
    assert quality.keep_good(docs, model).columns == docs.columns
    assert quality.learn_quality(empty, labels) is None
    assert quality.keep_good(docs, None).count() == len(ROWS)


def least_distance(item: str, text: str) -> int:
    column = list(range(len(item) + 1))
    best = len(item)
    for c in text:
        new = [0]
        for i, p in enumerate(item, 1):
            new.append(min(column[i] + 1, new[-1] + 1, column[i - 1] + (p != c)))
        column, best = new, min(best, new[-1])
    return best


def test_edited_benchmark_passages(spark, docs, empty):
    rng = random.Random(3)
    for _ in range(500):
        item, text = ("".join(rng.choices("abc", k=rng.randint(1, 12))) for _ in range(2))
        assert contamination.nearest(item, text)[0] == least_distance(item, text)
    edited = BASE[100:180] + "X" + BASE[181:250] + BASE[252:400]
    items = spark.createDataFrame([(1, edited), (1, edited), (2, made_up(40, 99)), (3, None), (4, "")], "item_id bigint, text string")
    found = contamination.find_items(docs, items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(k, "1") for k in (1, 2, 3, 4, 12)}
    assert all(0 < r.distance <= contamination.budget(edited) for r in found)
    left = contamination.drop_contaminated(docs, items)
    assert left.columns == docs.columns and left.count() == len(ROWS) - 5
    assert contamination.find_items(docs, items.limit(0)).count() == contamination.find_items(empty, items).count() == 0


def test_personal_data(spark, empty):
    # made-up personal data
    text = "Mail é a.b@c.example.org, call +44 20 7946 0958; card 4111 1111 1111 1111 1 or 4111-1111-1111-1111, ip 10.0.0.255 not 10.0.0.256. IBAN GB82 WEST 1234 5698 7654 32"
    docs = spark.createDataFrame([(1, text, 0), (2, None, None), (3, "", 0)], "doc_id bigint, text string, n_chars int")
    found = {r.doc_id: [(s.kind, text[s.start : s.end]) for s in r.pii] for r in personal_data.find_personal_data(docs).collect()}
    assert found[2] == found[3] == []
    assert {("email", "a.b@c.example.org"), ("phone", "+44 20 7946 0958"), ("card", "4111-1111-1111-1111"), ("ip", "10.0.0.255")} <= set(found[1])
    assert ("iban", "GB82 WEST 1234 5698 7654 32") in found[1] and ("ip", "10.0.0.256") not in found[1]
    masked = {r.doc_id: r for r in personal_data.mask_personal_data(docs).collect()}
    assert "a.b@" not in masked[1].text and "<email>" in masked[1].text and masked[1].n_chars == len(masked[1].text)
    assert masked[2].text is None and masked[2].n_chars is None
    assert personal_data.mask_personal_data(empty).count() == 0


def test_fingerprints(docs, empty):
    found = fingerprints.fingerprint_documents(docs).collect()
    own = sorted((i, t or "") for i, t in ROWS if i is not None)
    after = [t for _, t in own[1:]] + [own[0][1]]
    expected = [(i, hashlib.sha256((t[: len(t) - len(t) // 2] + f[: len(t) // 2]).encode()).hexdigest()) for (i, t), f in zip(own, after)]
    assert sorted((r.doc_id, r.edited_sha256) for r in found if r.doc_id is not None) == sorted(expected)
    assert len(found) == len(ROWS)
    prints = {r.doc_id: r for r in found}
    assert prints[1].fingerprint == prints[2].fingerprint != prints[8].fingerprint
    assert prints[1].near_next == 1 and prints[4].near_next == 0 and 0.2 < prints[11].near_edited < 0.8
    assert fingerprints.fingerprint_documents(empty).count() == 0


def test_longest_common_extension():
    a, b = b"the same start, then this", b"the same start, then that"
    hashes = fingerprints.PrefixHashes(np.frombuffer(a + b, np.uint8))
    assert hashes.common(np.array([0, 4]), np.array([len(a), len(a)]), np.array([len(a), 20])).tolist() == [23, 0]


def test_characters_that_are_no_letters_have_no_language(spark):
    model = languages.learn_languages(spark.createDataFrame([("the cat sat", "en"), ("le chat dort", "fr")], "text string, lang string"))
    others = [chr(c) for c in range(1, 0x110000) if not chr(c).isalpha() and not 0xD800 <= c < 0xE000]
    texts = [" ".join(others[k : k + 500]) for k in range(0, len(others), 500)] + ["× ÷", "٣٤٥", "१२३", None]
    rows = languages.find_languages(spark.createDataFrame([(t,) for t in texts], "text string"), model)
    assert {(r.lang_pred, r.score) for r in rows.collect()} == {("und", 0.0)}
    rows = languages.find_languages(spark.createDataFrame([("12 ꯀ",), ("the ÷ cat",)], "text string"), model)
    assert all(r.lang_pred != "und" for r in rows.collect())


#: The base patterns as they are stated, and the checks of what they match.
BASE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn_valid(digits: str) -> bool:
    each = [int(d) if k % 2 == 0 else (2 * int(d)) % 10 + (2 * int(d)) // 10 for k, d in enumerate(reversed(digits))]
    return sum(each) % 10 == 0


def base_spans(text: str) -> list[tuple]:
    found = []
    for order, (kind, pattern) in enumerate(BASE_PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (
                kind == "email"
                or (kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")))
                or (kind == "card" and 14 <= len(digits) <= 19 and luhn_valid(digits))
                or (kind == "phone" and 10 <= len(digits) <= 15)
            ):
                found.append((m.start(), order, f"{kind}:{m.start()}:{m.end()}"))
    return sorted(found)


def test_personal_data_report_equals_its_patterns(spark, scratch):
    # made-up personal data and random characters
    rng = random.Random(8)
    parts = ["a.b@c.de", "4111 1111 1111 1111", "10.0.0.7", "+44 20 7946 0958", "1.2.3.4.5.6.7.8", "@", "a@b@c.d%e@f.g", " ", "-", ".", "é", "0", "378282246310005"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(1500)]
    texts += ["".join(rng.choices("01.@a+- ", k=rng.randint(0, 60))) for _ in range(1500)] + [None, texts[0]]
    spark.createDataFrame(enumerate(texts), "doc_id bigint, text string").write.parquet(f"{scratch}/documents.parquet")
    for row in personal_data.personal_data_report(spark, scratch).collect():
        spans = base_spans(texts[row.doc_id] or "")
        assert row.base_sha256 == hashlib.sha256(",".join(s for _, _, s in spans).encode()).hexdigest()
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == tuple(sum(o == k for _, o, _ in spans) for k in range(4))
        assert {s for _, _, s in spans} <= set(row.spans.split(","))


@pytest.mark.parametrize("text", ["1" * 1_000_000, "1000." * 200_000, "1.1.1." + "0" * 1_000_000 + "1", "+" + "1 " * 500_000, "1-" * 500_000, "a" * 1_000_000 + "@"])
def test_long_numbers_take_little_time(text):
    begin = time.process_time()
    personal_data.masked(text)
    assert time.process_time() - begin < 2


def test_a_text_column_named_like_a_count_is_kept(spark):
    docs = spark.createDataFrame([(1, "write to a@b.cd", "many")], "doc_id bigint, text string, n_chars string")  # made-up address
    assert personal_data.mask_personal_data(docs).first() == (1, "write to <email>", "many")

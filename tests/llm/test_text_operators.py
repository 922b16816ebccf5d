"""Text operators against plain versions of themselves, on small invented texts with nulls, ties and repeated rows."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlake.llm import decontamination
from ledgerlake.llm.decontamination import contamination_digest, find_contamination
from ledgerlake.llm.language import predicted_languages
from ledgerlake.llm.line_dedup import LineIndex, dedup_lines, line_dedup_digest
from ledgerlake.llm.lm_scoring import VOCABULARY, cross_entropy_difference, language_model_scores
from ledgerlake.llm.packing import pack_documents
from ledgerlake.llm.quality import _compressors, _dictionary, _saved, quality_scores
from ledgerlake.llm.similar_sets import similar_documents
from ledgerlake.llm.token_counts import _edited, _trees, apply_edits, with_token_tree
from ledgerlake.llm.token_store import token_store_digest
from ledgerlake.llm.tokens import Encoder

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
DOCS = "doc_id long, text string, n_lines string"


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def library(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(vocabulary(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=lambda row: [(x is None, x) for x in row])


@pytest.fixture(scope="module")
def texts():
    """Invented word salad: shared lines and passages, near copies, repeated ids, nulls, empty and long texts."""
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdeéstru") for _ in range(rng.randint(1, 9))) for _ in range(300)]
    line = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared = [line(30), "  " + line(6) + "\t", line(14)]
    rows = [(k, "\n".join([line(rng.randint(1, 40)), rng.choice(shared), line(5), rng.choice(["", "ok", shared[0].upper()])])) for k in range(60)]
    for k in range(60, 90):
        copy = rows[k % 7][1].split(" ")
        copy[rng.randrange(len(copy))] = "changed"
        rows.append((k, " ".join(copy)))
    rows += [rows[3], (3, "another text under a known id"), (None, rows[5][1]), (90, None), (91, ""), (92, " \n\n "), (93, line(20_000)), (94, "one two")]
    return rows


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(*row, "kept apart") for row in texts], DOCS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_words_give_the_librarys_ids(name):
    rng, tokenizer, encoder = random.Random(9), library(name), Encoder(vocabulary(name), cached_words=50)
    letters = "aB é́'\n .,!12sS\t\x1cΣſ<|ªx_\x85"
    odd = ["", " ", "  a", "it's. ok?! (yes)", "<|endoftext|> x", "foo\n bar  \n"]
    for text in odd + ["".join(rng.choice(letters) for _ in range(rng.randint(0, 30))) for _ in range(3_000)]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_token_store_returns_every_documents_ids(spark, documents, texts, nothing):
    tokenizer = library("word_bpe_49k.json")
    want = []
    for doc_id, text in texts:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want.append((doc_id, len(ids), zlib.crc32(ids.tobytes())))
    got = token_store_digest(spark, documents, vocabulary("word_bpe_49k.json"))
    assert sorted_rows(got.drop("start")) == sorted(want, key=lambda row: [(x is None, x) for x in row])
    rows = got.orderBy("start").collect()
    assert [r.start for r in rows] == np.cumsum([0, *[r.n_tokens for r in rows]])[:-1].tolist()
    assert [r.doc_id for r in rows if r.doc_id is not None] == sorted(d for d, _ in texts if d is not None)
    assert token_store_digest(spark, nothing, vocabulary("word_bpe_49k.json")).collect() == []


def test_packing_places_every_token_once(documents, texts, nothing):
    rows = pack_documents(documents, vocabulary("byte_bpe_50k.json"), length=256).collect()
    tokenizer = library("byte_bpe_50k.json")
    pieces, want = collections.Counter(), collections.Counter()
    for doc_id, text in texts:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        for start in range(0, len(ids), 256):
            part = ids[start : start + 256]
            want[doc_id, start, len(part), zlib.crc32(part.tobytes()), len(ids)] += 1
    sequences = collections.defaultdict(list)
    for r in rows:
        pieces[r.doc_id, r.start, r.length, r.ids_crc32, r.doc_tokens] += 1
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces == want
    for parts in sequences.values():
        parts.sort()
        assert [a for a, _ in parts] == np.cumsum([0, *[n for _, n in parts]])[:-1].tolist() and sum(n for _, n in parts) <= 256
    assert sum(n for _, n, *_ in [(0, r.length) for r in rows]) > 0.9 * 256 * len(sequences)
    assert pack_documents(nothing, vocabulary("byte_bpe_50k.json")).collect() == []


@pytest.mark.parametrize(("tokens", "length"), [(1100, 2048), (420, 2048), (129, 2048), (17, 2048), (63, 100), (300, 256)])
def test_documents_of_one_size_leave_little_padding(spark, tokens, length):
    """Made-up documents of ``tokens`` ids each, the last of which is 1."""
    text = "the" + " the" * (tokens - 2)
    ids = np.array([*library("byte_bpe_50k.json").encode(text, add_special_tokens=False).ids, 1], "<u4")
    assert len(ids) == tokens
    rows = pack_documents(spark.range(500).selectExpr("id AS doc_id", f"'{text}' AS text"), vocabulary("byte_bpe_50k.json"), length=length).collect()
    documents, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes()) and r.doc_tokens == tokens
        documents[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert len(documents) == 500
    for parts, most in [*((d, tokens) for d in documents.values()), *((s, length) for s in sequences.values())]:
        ends = np.cumsum([0, *[n for _, n in sorted(parts)]]).tolist()
        assert [a for a, _ in sorted(parts)] == ends[:-1] and ends[-1] <= most
    assert sum(n for parts in documents.values() for _, n in parts) == 500 * tokens
    assert 500 * tokens >= 0.95 * length * (len(sequences) - 2)  # the last sequences may be less full


def test_repeated_lines_stay_in_the_first_document(documents, texts, nothing):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    owner = {}
    for doc_id, text in texts:
        for line in (text or "").split("\n") if doc_id is not None else ():
            owner[key(line)] = min(doc_id, owner.get(key(line), doc_id))
    want = []
    for doc_id, text in texts:
        lines = (text or "").split("\n")
        kept = [line for line in lines if doc_id is None or len(key(line)) < 10 or owner[key(line)] == doc_id]
        want.append((doc_id, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    assert sorted_rows(line_dedup_digest(documents)) == sorted(want, key=lambda row: [(x is None, x) for x in row])
    assert dedup_lines(documents).columns == ["doc_id", "text", "n_lines", "n_dropped"]
    assert line_dedup_digest(nothing).collect() == []


def test_line_runs_are_merged_level_by_level(spark):
    index = LineIndex(spark, buckets=2, fan_in=2)
    batch = lambda k: spark.createDataFrame([(k, f"a line of batch {k}\nseen by every batch")], "doc_id long, text string")
    dropped = [index.add(batch(k)).count() for k in range(5)]
    assert dropped == [0, 1, 1, 1, 1]
    assert [len(level) for level in index.levels] == [1, 0, 1]
    index.close()


def test_similar_documents_match_all_pairs(documents, texts, nothing):
    word = re.compile("[^\x20\x09-\x0d]+")
    sets = []
    for doc_id, text in texts:
        w = word.findall((text or "").translate(LOWER))
        sets.append((doc_id, {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()))
    root = {doc_id: doc_id for doc_id, _ in sets}

    def top(x):
        return x if root[x] == x else top(root[x])

    for k, (a, one) in enumerate(sets):
        for b, two in sets[:k]:
            if a is not None and b is not None and one and two and 100 * len(one & two) >= 80 * len(one | two):
                a_top, b_top = top(a), top(b)
                root[max(a_top, b_top)] = min(a_top, b_top)
    want = [(d, len(s), top(d) if s and d is not None else d) for d, s in sets]
    assert sorted_rows(similar_documents(documents)) == sorted(want, key=lambda row: [(x is None, x) for x in row])
    assert similar_documents(nothing).collect() == []


def test_benchmark_passages_are_found_word_by_word(spark, documents, texts, nothing, monkeypatch):
    items = [(1, " ".join(texts[2][1].split()[:20])), (1, None), (10, "One, TWO!"), (None, texts[4][1]), (5, "..."), (6, texts[2][1])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    find = lambda text: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(LOWER))
    windows = collections.defaultdict(set)
    for item, text in items:
        w = find(text)
        for k in range(max(1, len(w) - 12) if w else 0):
            windows[tuple(w[k : k + 13])].add(item)
    want = []
    for doc_id, text in texts:
        w, hit, found = find(text), set(), set()
        for size in {len(window) for window in windows}:
            for k in range(len(w) - size + 1):
                if held_by := windows.get(tuple(w[k : k + size])):
                    hit |= set(range(k, k + size))
                    found |= held_by
        ids = sorted(str(i) for i in found if i is not None)
        want.append((doc_id, len(w), len(hit), len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(), 0 < len(hit) and 20 * len(hit) >= len(w)))
    want.sort(key=lambda row: [(x is None, x) for x in row])
    assert sorted_rows(contamination_digest(documents, benchmark)) == want
    whole = sorted_rows(find_contamination(documents, benchmark))
    monkeypatch.setattr(decontamination, "SLICE_WINDOWS", 7)
    assert sorted_rows(find_contamination(documents, benchmark, part_bytes=1000)) == whole
    span = find_contamination(documents.where("doc_id = 94"), benchmark).first().contamination.spans
    assert [(s.start, s.end) for s in span] == [(0, 7)]
    assert contamination_digest(nothing, benchmark).collect() == contamination_digest(documents.limit(0), nothing.selectExpr("doc_id AS item_id", "text")).collect()


def test_edited_counts_equal_counts_of_the_edited_text(spark):
    rng, tokenizer, path = random.Random(2), library("byte_bpe_50k.json"), vocabulary("byte_bpe_50k.json")
    invent = lambda n: "".join(rng.choice("ab  é'\n s.1") for _ in range(n))
    rows = [
        (k, invent(rng.choice([0, 3, 40, 3_000])), [(rng.randint(-3, 3_000), rng.choice([0, 1, 5, 700]), invent(rng.choice([0, 1, 900]))) for _ in range(rng.randint(0, 6))])
        for k in range(120)
    ]
    df = spark.createDataFrame([*rows, (None, None, None)], "doc_id long, text string, edits array<struct<start: int, length: int, text: string>>")
    for (_, text, edits), row in zip(rows, apply_edits(with_token_tree(df, path), path).collect(), strict=False):
        for start, length, new in edits:
            start = min(max(0, start), len(text))
            text = text[:start] + new + text[start + length :]
        assert row.text == text and row.n_tokens == len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_workers_hold_few_words_and_rows_while_they_count_tokens():
    """Made-up words, all different: what a worker holds must not follow the size of its input."""
    path, encoders = vocabulary("byte_bpe_50k.json"), ({}, {})
    texts = pa.array([" ".join(f"w{k}x{n}" for n in range(100)) for k in range(3_000)])
    trees = list(_trees(iter([texts]), encoders[0], path))
    edits = pa.array([[{"start": 0, "length": 9_999, "text": text.as_py()[::-1]}] for text in texts])
    edited = list(_edited(iter([(texts, pa.concat_arrays(trees), edits)]), encoders[1], path))
    for found, kept in zip((trees, edited), encoders, strict=True):
        assert sum(map(len, found)) == len(texts) and max(map(len, found)) <= 500
        assert 0 < len(kept[path].led) <= 250_000


def test_learned_scores_hold_on_unseen_documents(spark, sf001, nothing):
    documents, labels = (spark.read.parquet(os.path.join(os.path.dirname(sf001), "sf0.1", f"{t}.parquet")) for t in ("documents", "labels"))
    found = predicted_languages(documents).where("held_out").join(documents.select("doc_id", "lang"), "doc_id")
    assert found.where("lang = lang_pred").count() >= 0.98 * found.count()
    scored = quality_scores(documents, labels).where("held_out").join(labels, "doc_id").where("quality IS NOT NULL")
    assert scored.where("predicted = quality").count() >= 0.93 * scored.count()
    assert quality_scores(nothing, labels).collect() == predicted_languages(nothing.selectExpr("*", "'en' AS lang")).collect() == []


@pytest.mark.parametrize("n", [10, 400, 4_000])
def test_dictionaries_learn_from_all_parts_of_texts(n):
    learned = _dictionary([b"%08d" % k + b"a" * 3_000 + b"b" * 3_000 + b"c" * 3_000 for k in range(n)])
    assert len(learned) > 0.95 * min(1 << 20, n * 9_000)
    assert all(0.25 < learned.count(part) / len(learned) < 0.42 for part in (b"a", b"b", b"c"))


def test_every_part_of_a_long_text_counts_for_its_quality():
    rng = random.Random(6)
    words = [[rng.randbytes(8).hex().encode() for _ in range(2_000)] for _ in range(3)]
    bad, good, neutral = (lambda n, w=w: b" ".join(rng.choices(w, k=n)) for w in words)
    compressors = _compressors((bad(20_000), good(20_000)))
    passage, rest = good(20_000), neutral(200_000)
    first, last = _saved(compressors, passage + rest), _saved(compressors, rest + passage)
    assert first > 10_000 and 0.9 * first < last < 1.1 * first


def test_likeness_follows_words_and_their_order(spark):
    """Made-up texts; both corpora have the same words, and the background has them in another order."""
    corpus = lambda *texts: spark.createDataFrame([(t,) for t in texts], "text string")
    target, background = ["north wind blows cold"] * 3, ["cold blows wind north"] * 30 + ["once seen"]
    documents = [" north wind\nblows cold ", "cold blows wind north", "once seen", "never met", " ", "", None]
    rows = {r.text: r for r in cross_entropy_difference(corpus(*documents), corpus(*target), corpus(*background)).collect()}

    def bits(text, mine, other):
        """The same model, counted in plain Python."""
        ends = lambda t: list(zip(["", *t.split()], [*t.split(), ""], strict=True))
        pairs = collections.Counter(p for t in mine for p in ends(t))
        size = lambda corpus: sum(len(t.encode()) for t in corpus)
        rate = min(size(mine), size(other)) / size(mine)
        total = 0
        for v, w in ends(text):
            after = sum(n for (a, _), n in pairs.items() if a == v)
            total -= np.log2((rate * pairs[v, w] + 1) / (rate * after + VOCABULARY))
        return total / len(ends(text))

    for text in documents[:5]:
        assert rows[text].n_tokens == len(text.split()) + 1
        assert rows[text].target_loss == pytest.approx(bits(text, target, background), rel=1e-5)
        assert rows[text].background_loss == pytest.approx(bits(text, background, target), rel=1e-5)
    assert rows[documents[0]].score < -0.5 and rows[documents[1]].score > 0.5 and rows["once seen"].score > 0
    assert rows[""].score is None and rows[None].score is None and len(rows) == len(documents)


def test_what_a_large_corpus_holds_once_still_counts_for_it(spark):
    """Made-up texts; the background is a hundred times the target."""
    corpus = lambda *texts: spark.createDataFrame([(t,) for t in texts], "text string")
    background = ["a plain line of common words"] * 200 + ["xqzj kvwp"]
    scored = cross_entropy_difference(corpus("xqzj kvwp", "jzqx pwvk"), corpus(*background[:2]), corpus(*background))
    once, never = (scored.where(F.col("text") == text).first() for text in ("xqzj kvwp", "jzqx pwvk"))
    assert once.background_loss < never.background_loss - 0.001 and once.score > never.score + 0.001


def test_documents_are_scored_by_the_counts_of_others(spark, texts, monkeypatch):
    """All documents as background and the good ones as target, with what they hold cut into many shares."""
    monkeypatch.setattr("ledgerlake.llm.lm_scoring.TEXT_PER_SHARE", 10_000)
    rows = [(k, text) for k, (_, text) in enumerate(texts)]
    documents = spark.createDataFrame([(*row, 1.0) for row in rows], "doc_id long, text string, target_bits double").repartition(5)
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(0, len(rows), 2)] * 2, "doc_id long, quality int")
    good = {k for k, _ in rows if k % 2 == 0 and k % 3}
    got = {r.doc_id: r for r in language_model_scores(documents, labels).collect()}
    assert sorted(got) == [k for k, _ in rows]
    ends = lambda t: list(zip(["", *t.split()], [*t.split(), ""], strict=True)) if t else []
    held = {k: collections.Counter(ends(t)) for k, t in rows}
    heads = {k: collections.Counter(v for v, _ in ends(t)) for k, t in rows}
    size = lambda ids: sum(len((rows[k][1] or "").encode()) for k in ids)
    for name, ids in (("target_loss", good), ("background_loss", set(held))):
        rate = size(good) / size(ids)
        pairs, firsts = (sum((c[k] for k in ids), collections.Counter()) for c in (held, heads))
        for k, text in rows:
            own = k in ids
            bits = [np.log2(rate * (firsts[v] - own * heads[k][v]) + VOCABULARY) - np.log2(rate * (pairs[v, w] - own * held[k][v, w]) + 1) for v, w in ends(text)]
            assert got[k].n_tokens == len(bits)
            assert got[k][name] == (pytest.approx(np.mean(bits), rel=1e-5) if bits else None)


def test_odd_texts_have_defined_scores(spark, documents, nothing):
    labelled = documents.selectExpr("*", "if(doc_id % 2 = 0, 'xx', null) AS lang")
    rows = {r.doc_id: r for r in predicted_languages(labelled).collect()}
    assert rows[90].lang_pred == rows[91].lang_pred == rows[92].lang_pred == "und" and rows[93].lang_pred == "xx"
    no_labels = nothing.selectExpr("doc_id", "1 AS quality")
    assert {r.score for r in quality_scores(documents, no_labels).collect()} == {0.5}
    scored = cross_entropy_difference(documents, documents.where("doc_id < 9"), documents)
    assert scored.where("score IS NULL").count() == 2 and scored.count() == documents.count()
    assert cross_entropy_difference(documents, nothing, documents).where("score IS NOT NULL").count() == 0

"""The stages in a row: clean documents stay, columns stay, every kept token is packed."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline


def test_pipeline_runs_stage_by_stage(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, sf001), name)
        assert docs.columns == columns
        assert 0.5 * before < docs.count() <= before
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert packed.where("start = 0").count() == docs.count()


def test_different_texts_under_one_id_all_stay(spark):
    text = lambda word: " ".join(f"{word}{k}" for k in range(40))
    rows = [(1, text("a")), (2, text("a")), (2, text("b")), (2, text("b")), (2, text("c")), (3, text("c") + " more"), (None, text("a")), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.distinct_documents(spark, docs, "")
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [rows[0], rows[2], rows[4], *rows[6:]]))


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stages_keep_the_columns_that_documents_bring(spark, sf001, name):
    """Columns named like those that the operators add, nulls, repeated rows and no rows at all."""
    rows = [(1, f"one line of plain words here\n{k}", 7, "mine", -1, k) for k in (1, 1, 2)] + [(None, None, 7, "mine", -1, 3), (4, "", 7, "mine", -1, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_lines int, contamination string, n_dropped int, score int")
    stage = dict(corpus_pipeline.STAGES)[name]
    for given in (docs, docs.limit(0)):
        kept = stage(spark, given, sf001)
        assert kept.columns == docs.columns
        assert {(r.n_lines, r.contamination, r.n_dropped) for r in kept.collect()} <= {(7, "mine", -1)}


def test_sequences_of_any_length_are_never_overfilled(spark):
    from ledgerlake.llm.packing import pack_documents

    docs = spark.createDataFrame([(k, "word " * (k % 60)) for k in range(300)], "doc_id long, text string")
    packed = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), length=100)
    assert packed.selectExpr("max(offset + length)").first()[0] <= 100


def test_a_bounded_word_cache_changes_no_piece(spark, monkeypatch):
    """The packing stage says how many words workers keep, and any number gives the same pieces."""
    docs = spark.createDataFrame([(k, " ".join(f"w{k * n}x, then" for n in range(k % 50))) for k in range(200)], "doc_id long, text string")
    asked = []
    pack = corpus_pipeline.pack_documents

    def few_words(*args, cached_words):
        asked.append(cached_words)
        return pack(*args, cached_words=20)

    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    want = sorted(map(tuple, corpus_pipeline.packed_documents(spark, docs, "").select(columns).collect()))
    monkeypatch.setattr(corpus_pipeline, "pack_documents", few_words)
    got = sorted(map(tuple, corpus_pipeline.packed_documents(spark, docs, "").select(columns).collect()))
    assert got == want and asked == [corpus_pipeline.PACKING_WORDS]

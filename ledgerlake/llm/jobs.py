"""Runnable corpus jobs: each takes a session and the folder that holds the corpus tables as Parquet."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.llm import (
    decontamination,
    language,
    license_notices,
    line_dedup,
    lm_scoring,
    neighbours,
    packing,
    quality,
    similar_sets,
    source_audit,
    token_store,
)


def vocabulary(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir.rstrip('/')}/{name}.parquet")


def nearest_vectors(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector among all of them."""
    return neighbours.every_twentieth_neighbours(_table(spark, corpus_dir, "embeddings"))


def packed_sequences(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """All documents as pieces of training sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, corpus_dir, "documents"), vocabulary("byte_bpe_50k.json"))


def repeated_lines(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """What stays of each document once lines of earlier documents are gone."""
    return line_dedup.line_dedup_digest(_table(spark, corpus_dir, "documents"))


def languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The language of every document."""
    return language.predicted_languages(_table(spark, corpus_dir, "documents"))


def corpus_likeness(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """How much nearer each document is to good text than to the corpus at large."""
    return lm_scoring.language_model_scores(_table(spark, corpus_dir, "documents"), _table(spark, corpus_dir, "labels"))


def benchmark_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark."""
    return decontamination.contamination_digest(_table(spark, corpus_dir, "documents"), _table(spark, corpus_dir, "benchmark"))


def stored_tokens(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write all documents' token ids to compact files and check-sum what comes back."""
    return token_store.token_store_digest(spark, _table(spark, corpus_dir, "documents"), vocabulary("word_bpe_49k.json"))


def document_quality(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """A quality score for every document."""
    return quality.quality_scores(_table(spark, corpus_dir, "documents"), _table(spark, corpus_dir, "labels"))


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return similar_sets.similar_documents(_table(spark, corpus_dir, "documents"))


def source_divergence(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """How far the sources of each language are from each other, and the terms that set each apart."""
    return source_audit.source_divergence(_table(spark, corpus_dir, "documents"))


def license_scan(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The licences that each document names."""
    return license_notices.license_digest(_table(spark, corpus_dir, "documents"))

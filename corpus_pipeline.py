"""From raw documents to packed training sequences, stage by stage.

Each stage takes the session, the documents that the one before kept, and the
folder of the corpus tables. Its result is written to shared storage and read
back, so a stage that fails can lose no earlier work.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.decontamination import find_contamination, is_contaminated
from ledgerlake.llm.jobs import vocabulary
from ledgerlake.llm.line_dedup import dedup_lines
from ledgerlake.llm.packing import pack_documents
from ledgerlake.llm.quality import ACCEPTED, QualityModel, labelled_sample
from ledgerlake.llm.shared import stored
from ledgerlake.llm.similar_sets import similar_documents

#: Words that a worker keeps while it packs. The stages before leave executors with full heaps, so these are few.
PACKING_WORDS = 100_000


def _with_own_columns(stage: Callable[[DataFrame], DataFrame], docs: DataFrame, *added: str) -> DataFrame:
    """The rows and columns of ``docs`` after a stage that adds columns, some of which ``docs`` may have as its own."""
    apart = {c: f"_own_{c}" for c in docs.columns if c.lower() in added}
    result = stage(docs.withColumnsRenamed(apart)).drop(*added)
    return result.withColumnsRenamed({v: k for k, v in apart.items()}).select(docs.columns)


def good_documents(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    model = QualityModel(labelled_sample(docs, spark.read.parquet(f"{corpus_dir}/labels.parquet")))
    return docs.where(model.score() >= ACCEPTED)


def unrepeated_lines(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Cut lines that a document of smaller id holds; n_chars follows the text, if there is such a column."""
    kept = _with_own_columns(dedup_lines, docs, "n_lines", "n_dropped")
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Keep the row of smallest id of each group of near-duplicate texts.

    Different texts under one id are told apart; rows without an id all stay.
    """
    named = docs.where("doc_id IS NOT NULL").withColumn("_text_id", F.xxhash64("doc_id", "text"))
    groups = similar_documents(named.select(F.col("_text_id").alias("doc_id"), "text")).select(F.col("doc_id").alias("_text_id"), "component_id")
    ids = named.select("_text_id", "doc_id").distinct()
    first = groups.distinct().join(ids, "_text_id").groupBy("component_id").agg(F.min(F.struct("doc_id", "_text_id")).alias("first"))
    kept = named.join(first.select("first._text_id"), "_text_id", "left_semi").dropDuplicates(["_text_id"])
    return kept.select(docs.columns).union(docs.where("doc_id IS NULL"))


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Drop documents with a twentieth or more of their words from the benchmark."""
    benchmark = spark.read.parquet(f"{corpus_dir}/benchmark.parquet")
    dirty = is_contaminated(F.col("contamination.n_words"), F.col("contamination.n_hit"))
    return _with_own_columns(lambda rows: find_contamination(rows, benchmark).where(~dirty), docs, "contamination")


def packed_documents(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Cut and pack what is left into sequences of 2048 tokens."""
    return pack_documents(docs, vocabulary("byte_bpe_50k.json"), cached_words=PACKING_WORDS)


STAGES = [
    ("quality", good_documents),
    ("line_dedup", unrepeated_lines),
    ("near_duplicates", distinct_documents),
    ("decontamination", uncontaminated_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """All stages over the documents table; returns the pieces of the packed sequences."""
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, corpus_dir), name)
    return docs

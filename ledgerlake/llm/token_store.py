"""Token ids of a corpus as compact files: canonical Huffman codes in independent blocks.

A store is a folder with two Parquet tables: ``codebook`` (id, bits), from
which the canonical code follows, and ``blocks``, one row per block of ids.
A block holds whole documents and is decoded by itself, so readers split the
store as they like and a lost task repeats only its own blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import huffman
from ledgerlake.llm.shared import scratch_path, stored, worker_cache
from ledgerlake.llm.tokens import encoder

BLOCK_IDS = 1 << 19
BLOCKS = (
    "part int, ids_before long, n_ids long, doc_ids array<bigint>, doc_ends array<bigint>, "
    "offsets binary, payload binary"
)


def encoded(documents: DataFrame, vocabulary: str, end_id: int = 1) -> DataFrame:
    """doc_id and the whole text's ids with the end id, as little-endian 32-bit integers. Null text: empty."""
    cache = worker_cache(documents.sparkSession)

    def encode(batches):
        encode_text = encoder(cache.value, vocabulary).encode
        end = np.uint32(end_id).astype("<u4").tobytes()
        for batch in batches:
            ids = [encode_text(text.as_py() or "") + end for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(encode, "doc_id long, ids binary")


def _id_counts(ids: DataFrame) -> np.ndarray:
    """How often each id occurs in the whole corpus; as long as the vocabulary."""

    def count(batches):
        total = np.zeros(0, np.int64)
        for batch in batches:
            for value in batch.column(0):
                seen = np.bincount(np.frombuffer(value.as_py(), "<u4"))
                if len(seen) > len(total):
                    total = np.pad(total, (0, len(seen) - len(total)))
                total[: len(seen)] += seen
        at = np.flatnonzero(total)
        yield pa.record_batch([pa.array(at, pa.int64()), pa.array(total[at])], ["id", "n"])

    rows = ids.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(max(rows["id"].to_pylist(), default=0) + 1, np.int64)
    counts[rows["id"].to_numpy()] = rows["n"].to_numpy()
    return counts


def write_store(documents: DataFrame, path: str, vocabulary: str, end_id: int = 1, block_ids: int = BLOCK_IDS) -> None:
    """Encode every document and write its ids to ``path`` in ascending doc_id order.

    Null text is an empty document of just the end id. Rows that share a
    doc_id stay separate documents, next to each other; a null doc_id sorts
    first. Other columns are ignored. A document longer than ``block_ids``
    gets a block of its own.
    """
    spark = documents.sparkSession
    ids = stored(encoded(documents, vocabulary, end_id), "ids")
    lengths = huffman.code_lengths(_id_counts(ids))
    codes = huffman.canonical_codes(lengths)
    code = spark.sparkContext.broadcast((lengths, codes))

    def write(batches):
        part, before = TaskContext.get().partitionId(), 0
        docs, texts, size = [], [], 0

        def block():
            all_ids = np.frombuffer(b"".join(texts), "<u4")
            payload, offsets = huffman.pack(all_ids, *code.value)
            ends = np.cumsum([len(text) // 4 for text in texts])
            values = ([part], [before], [len(all_ids)], [docs], [ends], [offsets], [payload])
            return pa.record_batch([pa.array(v, f.type) for v, f in zip(values, schema, strict=True)], schema)

        schema = pa.schema(
            [("part", pa.int32()), ("ids_before", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
             ("doc_ends", pa.list_(pa.int64())), ("offsets", pa.binary()), ("payload", pa.binary())]
        )
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                text = text.as_py()
                if size and size + len(text) // 4 > block_ids:
                    yield block()
                    before += size
                    docs, texts, size = [], [], 0
                docs.append(doc_id)
                texts.append(text)
                size += len(text) // 4
        if docs:
            yield block()

    ordered = ids.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks")
    used = np.flatnonzero(lengths)
    book = pa.table({"id": pa.array(used, pa.int64()), "bits": pa.array(lengths[used].astype(np.int32))})
    spark.createDataFrame(book).coalesce(1).write.parquet(f"{path}/codebook")


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it) and ids (little-endian 32-bit integers), from the files."""
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    book = spark.read.schema("id long, bits int").parquet(f"{path}/codebook").toArrow()
    lengths = np.zeros(max(book["id"].to_pylist(), default=0) + 1, np.uint8)
    lengths[book["id"].to_numpy()] = book["bits"].to_numpy()
    # One row per file that was written: few, whatever the corpus holds.
    parts = sorted(map(tuple, blocks.groupBy("part").agg(F.sum("n_ids")).collect()))
    starts = dict(zip([p for p, _ in parts], np.cumsum([0, *[n for _, n in parts]]).tolist(), strict=False))
    code = spark.sparkContext.broadcast((lengths, starts))

    def read(batches):
        lengths, starts = code.value
        table = huffman.decoding_table(lengths, huffman.canonical_codes(lengths))
        for batch in batches:
            for row in batch.to_pylist():
                ids = huffman.unpack(row["payload"], row["offsets"], row["n_ids"], table).astype("<u4")
                ends = np.array(row["doc_ends"], np.int64)
                first = np.concatenate([[0], ends[:-1]])
                start = first + row["ids_before"] + starts[row["part"]]
                docs = [ids[a:b].tobytes() for a, b in zip(first, ends, strict=True)]
                yield pa.record_batch(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(start), pa.array(docs, pa.binary())], ["doc_id", "start", "ids"]
                )

    return blocks.mapInArrow(read, "doc_id long, start long, ids binary")


def token_store_digest(spark: SparkSession, documents: DataFrame, vocabulary: str) -> DataFrame:
    """Write all documents to a token store, read it back, and check-sum each document's ids.

    Returns doc_id, start, n_tokens (with the end id) and ids_crc32, unsigned.
    """
    path = scratch_path(spark, "token-store")
    write_store(documents, path, vocabulary)
    return read_store(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )

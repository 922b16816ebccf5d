"""Pack tokenised documents into training sequences of fixed length with little padding."""

from __future__ import annotations

import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.cutting_stock import dear_widths, plan_sequences, step_of
from ledgerlake.llm.shared import stored, worker_cache
from ledgerlake.llm.tokens import CACHED_WORDS, encoder

#: Documents that fit a sequence are cut only if whole ones leave more than this share of padding.
PADDING = 0.03
#: Pieces ranked together in one task.
GROUP_PIECES = 200_000


def cut_documents(
    documents: DataFrame, vocabulary: str, length: int, end_id: int, cached_words: int = CACHED_WORDS
) -> DataFrame:
    """One row per piece: a document is cut only where it is longer than a whole sequence.

    ``parts`` says how a piece may be cut further: into a half, a quarter, an
    eighth and a sixteenth of a sequence, those that it has room for, and the rest.
    """
    cache = worker_cache(documents.sparkSession)
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "parts"]
    part = pa.struct([(name, pa.int64()) for name in names[1:4]])
    kinds = [pa.int64()] * 5 + [pa.list_(part)]

    def cut(batches):
        encode_text = encoder(cache.value, vocabulary, cached_words).encode
        end = np.uint32(end_id).astype("<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encode_text(text.as_py() or "") + end
                size = len(ids) // 4
                for start in range(0, size, length):
                    stop = min(start + length, size)
                    cuts = [start]
                    for fraction in (length // 2, length // 4, length // 8, length // 16):
                        if 0 < fraction < stop - cuts[-1] < length:
                            cuts.append(cuts[-1] + fraction)
                    parts = [(a, b - a, zlib.crc32(ids[4 * a : 4 * b])) for a, b in pairwise([*cuts, stop])]
                    rows.append((doc_id, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop]), size, parts))
            columns = zip(*rows, strict=True) if rows else [[]] * 6
            yield pa.record_batch([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], names)

    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = ", ".join(f"{n} long" for n in names[:5])
    return docs.mapInArrow(cut, f"{schema}, parts array<struct<start: long, length: long, ids_crc32: long>>")


def _width(length: int) -> Column:
    """The width that a piece counts as in the plan."""
    short, step = step_of(length)
    size = F.col("length")
    return F.when(size < short, size).otherwise(F.least(F.ceil(size / step) * step, F.lit(length))).cast("int")


def _planned(pieces: DataFrame, length: int):
    """The plan for the pieces, their number, and the widths that should be cut."""
    sizes = pieces.groupBy("width").agg(F.count("*").alias("n"), F.sum("length").alias("ids")).collect()
    plan = plan_sequences({row.width: row.n for row in sizes}, length)
    return plan, sum(row.n for row in sizes), dear_widths(plan, {row.width: row.ids for row in sizes}, length, PADDING)


def pack_documents(
    documents: DataFrame,
    vocabulary: str,
    length: int = 2048,
    end_id: int = 1,
    group_pieces: int = GROUP_PIECES,
    cached_words: int = CACHED_WORDS,
) -> DataFrame:
    """Place every token of every document into sequences of at most ``length`` ids.

    A document is its ids and ``end_id``. Null text is an empty document;
    rows that share a doc_id are separate documents; other columns are ignored.

    The histogram of piece widths goes through a linear program whose columns
    are ways to fill a sequence. Pieces are ranked within their width, and the
    rank says which sequence of which pattern takes the piece, so pieces of
    one common width spread over tasks like any others. Where whole documents
    would leave much padding, those of the widths to blame are cut into parts
    that fit together.

    ``cached_words`` bounds the words that each worker keeps with their ids:
    fewer take less memory and more time, and the result is the same.

    Returns doc_id, start (the document's ids before the piece), length,
    ids_crc32 (of the piece's little-endian 32-bit ids), doc_tokens,
    sequence_id and offset (in the sequence, without gaps).
    """
    pieces = stored(cut_documents(documents, vocabulary, length, end_id, cached_words), "pieces").withColumn("width", _width(length))
    plan, n_pieces, dear = _planned(pieces, length)
    if dear:
        whole = F.array(F.struct("start", "length", "ids_crc32"))
        parts = F.explode(F.when(F.col("width").isin(dear), F.col("parts")).otherwise(whole)).alias("part")
        pieces = pieces.select("doc_id", "doc_tokens", parts).select("doc_id", "part.*", "doc_tokens")
        pieces = pieces.withColumn("width", _width(length))
        plan, n_pieces, _ = _planned(pieces, length)
    pieces = pieces.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "width")
    groups = max(64, n_pieces // group_pieces)
    pieces = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)).cast("int"))
    earlier = Window.partitionBy("width").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    ranks = pieces.groupBy("group", "width").count()
    # Each group reads its first rank of every width from a row without length, next to its pieces.
    first = F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start")
    ranks = ranks.select("group", "width", first, F.lit(0).cast("long").alias("length"))

    first_sequence = np.cumsum([0, *plan.copies])
    places = {}
    for k, width in enumerate(plan.widths.tolist()):
        takes = np.flatnonzero(plan.patterns[:, k])
        each = plan.patterns[takes, k]
        places[width] = (np.cumsum([0, *each * plan.copies[takes]]), each, first_sequence[takes])
    shared_places = documents.sparkSession.sparkContext.broadcast(places)

    def place(rows: pa.Table) -> pa.Table:
        firsts, rows = rows.filter(pc.field("length") == 0), rows.filter(pc.field("length") > 0)
        order = [(name, "ascending") for name in ("width", "doc_id", "start", "ids_crc32")]
        rows = rows.sort_by(order)
        width = rows["width"].to_numpy()
        sequence = np.empty(len(width), np.int64)
        for w, first in zip(firsts["width"].to_pylist(), firsts["start"].to_pylist(), strict=True):
            a, b = np.searchsorted(width, [w, w + 1])
            starts, each, sequences = shared_places.value[w]
            rank = np.arange(first, first + b - a)
            pattern = np.searchsorted(starts, rank, side="right") - 1
            sequence[a:b] = sequences[pattern] + (rank - starts[pattern]) // each[pattern]
        return rows.drop_columns(["width", "group"]).append_column("sequence_id", pa.array(sequence))

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long"
    placed = pieces.unionByName(ranks, allowMissingColumns=True).groupBy("group").applyInArrow(place, schema)
    before = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start")
    before = before.rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))

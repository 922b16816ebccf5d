"""Language identification by prediction by partial matching on bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.byte_models import code_lengths, context_trees, gram_counts
from ledgerlake.llm.shared import id_hash, worker_cache

#: Documents of each language that are learned from, about, where there are more.
SAMPLE = 3_000
UNKNOWN = "und"


def language_sample(documents: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """lang and text of about ``sample`` documents of each language, drawn by a hash of the id; of a rarer language, all."""
    known = documents.where("lang IS NOT NULL AND text IS NOT NULL AND doc_id IS NOT NULL")
    share = F.lit(1.0)
    for lang, n in known.groupBy("lang").count().where(F.col("count") > sample).collect():
        share = F.when(F.col("lang") == lang, sample / n).otherwise(share)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / F.lit(1 << 40)
    return known.where(draw < share).select("lang", "text")


def language_model(sample: DataFrame):
    """A function from a text column to struct<lang_pred, score>, learned from lang and text.

    Each language has a tree of byte contexts of up to three bytes, frozen
    after learning; the language whose tree gives the shortest code wins
    (ties: alphabetical order) and ``score`` is its posterior probability.
    Null text and text without letters is ``und`` with score 0, as is all
    text if nothing was learned.
    """
    spark = sample.sparkSession
    learned = gram_counts(sample.select(F.col("lang").alias("kind"), F.col("text").cast("binary").alias("text")))
    counts, cache, languages = spark.sparkContext.broadcast(learned), worker_cache(spark), list(learned)

    def predict(text: pa.Array, readable: pa.Array) -> pa.Array:
        names, scores = np.full(len(text), UNKNOWN, object), np.zeros(len(text))
        rows = np.flatnonzero(readable.fill_null(False).to_numpy(zero_copy_only=False)) if languages else []
        if len(rows):
            bits = code_lengths(context_trees(cache.value, counts), [text[int(row)].as_py() for row in rows])
            best = bits.argmin(axis=1)
            names[rows] = np.array(languages, object)[best]
            scores[rows] = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    udf = F.arrow_udf(predict, "struct<lang_pred: string, score: double>")
    return lambda text: udf(text.cast("binary"), text.rlike(r"\p{L}"))


def _held_out() -> Column:
    return F.coalesce(F.pmod(id_hash(), F.lit(4)) == 2, F.lit(False))


def predicted_languages(documents: DataFrame) -> DataFrame:
    """doc_id, held_out, lang_pred and score for every document.

    Rows whose crc32 of the id leaves 2 when divided by 4 are held out: they
    are never learned from.
    """
    predict = language_model(language_sample(documents.where(~_held_out())))
    return documents.select("doc_id", _held_out().alias("held_out"), predict(F.col("text")).alias("p")).select(
        "doc_id", "held_out", "p.lang_pred", "p.score"
    )

"""Quality scores from how well good and bad text help to compress a document."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.shared import id_hash, worker_cache

#: Labelled documents of each kind that are learned from, at most: half for the dictionaries, half to calibrate.
SAMPLE = 8_000
DICTIONARY_BYTES = 1 << 20
#: Bytes of text that a dictionary takes from one place, at least, where a text's share allows.
STRETCH = 1024
LEVEL = 3
#: Bytes compressed at once: after more, a text's own words take the dictionary's place and at last push it out of reach.
SLICE = 1 << 14
#: Score from which a document counts as good.
ACCEPTED = 0.3


def labelled_sample(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """text, quality and part (0 or 1) of up to ``sample`` documents of each label, drawn by a hash of the id.

    ``labels`` has doc_id and quality (0 or 1). Ids labelled both ways are left out.
    """
    ids = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id")
    ids = ids.agg(F.min("quality").alias("quality"), F.max("quality").alias("other")).where("quality = other")
    drawn = ids.withColumn("draw", F.xxhash64("doc_id"))
    kinds = [drawn.where(F.col("quality") == kind).orderBy("draw").limit(sample) for kind in (0, 1)]
    # At most 2 * sample rows of a few bytes.
    chosen = F.broadcast(kinds[0].union(kinds[1]).select(F.col("doc_id").alias("_chosen"), "quality", F.pmod("draw", F.lit(2)).alias("part")))
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text")).where("text IS NOT NULL")
    return texts.join(chosen, F.col("doc_id") == F.col("_chosen")).select("doc_id", "text", "quality", "part")


def _share(texts: int, size: int = DICTIONARY_BYTES) -> int:
    """Bytes that each of so many texts may fill of a dictionary."""
    return max(64, size // max(1, texts))


def _excerpt(text: bytes, most: int) -> bytes:
    """Stretches at even distances over a text, as many as fit into ``most`` bytes.

    A hash of the text shifts them, so however few fit, all parts of texts are equally likely to be learned from.
    """
    if len(text) < most:
        return text
    pieces = max(1, most // STRETCH)
    width = most // pieces - 1
    shift = zlib.crc32(text) / (1 << 32)
    starts = ((np.arange(pieces) + shift) * ((len(text) - width + 1) / pieces)).astype(int)
    return b"\n".join(text[a : a + width] for a in starts)


def _dictionary(texts: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """An excerpt of each text."""
    return b"\n".join(_excerpt(text, _share(len(texts), size)) for text in texts)[:size]


def _compressors(dictionaries: tuple[bytes, bytes]) -> list:
    import zstandard

    made = []
    for content in dictionaries:
        content = zstandard.ZstdCompressionDict(content or b"\n" * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        content.precompute_compress(level=LEVEL)
        made.append(zstandard.ZstdCompressor(dict_data=content, level=LEVEL, write_content_size=False))
    return made


def _saved(compressors: list, text: bytes) -> int:
    """Bytes that the second compressor saves against the first over all slices of a text."""
    slices = [text[a : a + SLICE] for a in range(0, len(text), SLICE)]
    bad, good = (sum(len(c.compress(part)) for part in slices) for c in compressors)
    return bad - good


def _calibrated(gains: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through the labels (a few Newton steps, lightly shrunk)."""
    x, weights = np.stack([gains, np.ones(len(gains))], axis=1), np.zeros(2)
    shrink = np.diag([1e-3, 1e-3])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - good) + shrink @ weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + shrink, slope)
        weights -= step * min(1.0, 5 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-8:
            break
    return float(weights[0]), float(weights[1])


class QualityModel:
    """Two compression dictionaries and the curve that turns their difference into a probability."""

    def __init__(self, sample: DataFrame):
        """Learn from rows of ``labelled_sample``. Without any labels every score is 0.5."""
        self.spark = sample.sparkSession
        learned = sample.where("part = 0")
        texts = {row.quality: row["count"] for row in learned.groupBy("quality").count().collect()}
        self.dictionaries = self.spark.sparkContext.broadcast(tuple(self._learned(learned.where(F.col("quality") == kind), texts.get(kind, 0)) for kind in (0, 1)))
        self.cache = worker_cache(self.spark)
        held = sample.where("part = 1").select(self.gain("text").alias("gain"), "quality").toArrow()
        good = held["quality"].to_numpy().astype(float)
        share = (good.sum() + 1) / (len(good) + 2)
        both = 0 < good.sum() < len(good)
        self.slope, self.offset = _calibrated(held["gain"].to_numpy(), good) if both else (0.0, float(np.log(share / (1 - share))))

    @staticmethod
    def _learned(rows: DataFrame, texts: int) -> bytes:
        """The dictionary of one kind of text. Long texts are cut where they are read, so what is collected fits the dictionary."""
        most = _share(texts)

        def cut(text: pa.Array) -> pa.Array:
            return pa.array([_excerpt(value.as_py(), most) for value in text], pa.binary())

        excerpts = rows.select("doc_id", F.arrow_udf(cut, "binary")("text").alias("excerpt"), F.xxhash64("text").alias("tie"))
        return b"\n".join(bytes(row.excerpt) for row in excerpts.orderBy("doc_id", "tie").collect())[:DICTIONARY_BYTES]

    def gain(self, text):
        """Bytes that the good dictionary saves against the bad one, per byte of text."""
        cache, dictionaries = self.cache, self.dictionaries

        def measure(text: pa.Array) -> pa.Array:
            if "compressors" not in cache.value:
                cache.value["compressors"] = _compressors(dictionaries.value)
            values = (value.as_py() or b"" for value in text)
            return pa.array([_saved(cache.value["compressors"], v) / (len(v) + 64) for v in values], pa.float64())

        return F.arrow_udf(measure, "double")(F.col(text).cast("binary"))

    def score(self, text: str = "text"):
        """Probability that a text is good, from 0 to 1. Null is scored like empty text."""
        return 1 / (1 + F.exp(-(self.gain(text) * self.slope + self.offset)))


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted for every document.

    Rows whose crc32 of the id is divisible by 5 are held out: their labels
    are never learned from.
    """
    fold = F.pmod(id_hash(), F.lit(5))
    model = QualityModel(labelled_sample(documents, labels.where(fold != 0)))
    scored = documents.select("doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"), model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int"))

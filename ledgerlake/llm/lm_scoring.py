"""Score documents by cross-entropy difference between a target and a background model.

Both models predict each word from the one before. What a document costs under
a model is a sum over its word pairs and over their first words, and each term
needs one count only. So documents send what they hold to wherever it is counted,
and get back sums of bits: counting and scoring share one shuffle, and no table
of counts has to fit anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.shared import stored

#: Words that may follow a word; each counts as seen once more than it was.
VOCABULARY = 1 << 20
#: Text whose words are counted together in one task.
TEXT_PER_SHARE = 24 << 20
#: Bits of a held entry that name the document within its batch; the others name what it holds.
OWNER = 14
#: Stands before the first word of a text and after its last.
EDGE = np.uint64(0)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = values * np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(29)
    return values * np.uint64(0xBF58476D1CE4E5B9)


def _words(text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every word and end of text: its hash, that of the word before it, and the row it is in."""
    lists = pc.utf8_split_whitespace(pc.fill_null(text, "").cast(pa.large_string()))
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    found = lists.flatten().dictionary_encode()
    known = np.array([xxhash.xxh3_64_intdigest(w) or 1 if w else 0 for w in found.dictionary.to_pylist()], np.uint64)
    words, owner = known[found.indices.to_numpy()], np.repeat(np.arange(len(text)), sizes)
    # White space at either end of a text leaves an empty word there.
    words, owner = words[words != EDGE], owner[words != EDGE]
    filled = (pc.binary_length(pc.fill_null(text, "")).to_numpy(zero_copy_only=False) > 0).astype(np.int64)
    lengths = np.bincount(owner, minlength=len(text)) + filled
    word = np.full(lengths.sum(), EDGE, np.uint64)
    inner = np.ones(len(word), bool)
    inner[np.cumsum(lengths)[filled > 0] - 1] = False
    word[inner] = words
    return word, np.concatenate([[EDGE], word])[: len(word)], np.repeat(np.arange(len(text)), lengths)


def _packed(values: np.ndarray) -> bytes:
    """Compressed by the values' first bytes, then their second ones, and so on."""
    return zstandard.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T), 1)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


HELD = "share int, batch long, held binary, times binary, weights binary, ids array<long>, n_tokens array<long>"
SUMS = "batch long, owners binary, target binary, background binary, ids array<long>, n_tokens array<long>"


def _hold(shares: int):
    """What each batch of texts holds, once per text, cut into shares by hash."""
    edges = np.array([k * 2**64 // shares for k in range(1, shares)], np.uint64)
    schema = pa.schema([("share", pa.int32()), ("batch", pa.int64()), *((c, pa.binary()) for c in ("held", "times", "weights")), *((c, pa.list_(pa.int64())) for c in ("ids", "n_tokens"))])

    def hold(batches):
        place = TaskContext.get().partitionId() << 32
        for batch in (part for b in batches for part in pa.Table.from_batches([b]).to_batches(1 << OWNER)):
            word, before, owner = _words(batch.column("text"))
            pairs = _mixed(_mixed(before) ^ word) | np.uint64(1 << OWNER)
            heads = _mixed(before) & ~np.uint64(1 << OWNER)
            entries = np.concatenate([pairs, heads]) >> np.uint64(OWNER) << np.uint64(OWNER) | np.tile(owner, 2).astype(np.uint64)
            entries, times = np.unique(entries, return_counts=True)
            weights = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in ("target", "background")]).astype(np.uint8)
            counts = np.bincount(owner, minlength=batch.num_rows)
            cuts = [0, *np.searchsorted(entries, edges), len(entries)]
            rows = [
                {
                    "share": share,
                    "batch": place,
                    "held": _packed(np.diff(entries[low:high], prepend=np.uint64(0))),
                    "times": _packed(times[low:high].astype(np.uint32)),
                    "weights": _packed(weights.ravel()),
                }
                for share, (low, high) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))
                if low < high
            ] or [{"share": 0, "batch": place}]
            # The ids travel with one of the shares.
            rows[0] |= {"ids": batch.column("id").to_pylist(), "n_tokens": counts.tolist()}
            yield pa.RecordBatch.from_pylist(rows, schema)
            place += 1

    return hold


def _count_and_score(rates: tuple[float, float]):
    """Count a share of what all texts hold, then sum up for each text what that costs it."""

    def score(table: pa.Table) -> pa.Table:
        rows, parts = table.to_pylist(), []
        for k, row in enumerate(rows):
            if row["held"]:
                entries, times = np.cumsum(_unpacked(row["held"], np.uint64), dtype=np.uint64), _unpacked(row["times"], np.uint32)
                parts.append((k, entries, times, _unpacked(row["weights"], np.uint8).reshape(2, -1)))
        if parts:
            keys, key = np.unique(np.concatenate([entries for _, entries, _, _ in parts]) >> np.uint64(OWNER), return_inverse=True)
            owners = [(entries & np.uint64((1 << OWNER) - 1)).astype(np.int64) for _, entries, _, _ in parts]
            pair = (keys & np.uint64(1)).astype(bool)  # or the first word of one
            unseen, sign = np.where(pair, 1, VOCABULARY), np.where(pair, -1, 1)
            for name, model, rate in zip(("target", "background"), (0, 1), rates, strict=True):
                own = np.concatenate([times * weights[model][owner] for (_, _, times, weights), owner in zip(parts, owners, strict=True)])
                # A text doesn't vouch for itself: it is scored by the counts of the others.
                others = (np.bincount(key, own, len(keys))[key] - own) * rate
                bits, start = sign[key] * np.log2(others + unseen[key]), 0
                for (k, entries, times, _), owner in zip(parts, owners, strict=True):
                    total = np.bincount(owner, times * bits[start : start + len(entries)])
                    met = np.flatnonzero(np.bincount(owner))
                    rows[k] |= {"owners": _packed(met.astype(np.uint16)), name: _packed(total[met].astype(np.float32))}
                    start += len(entries)
        schema = pa.schema([("batch", pa.int64()), *((c, pa.binary()) for c in ("owners", "target", "background")), *((c, pa.list_(pa.int64())) for c in ("ids", "n_tokens"))])
        return pa.Table.from_pylist([{c: row.get(c) for c in schema.names} for row in rows], schema)

    return score


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The mean bits a token of each text of a batch, from its sums."""
    totals, ids, n_tokens = np.zeros((2, 1 << OWNER)), None, None
    for batch in batches:
        for row in batch.to_pylist():
            if row["ids"] is not None:
                ids, n_tokens = row["ids"], np.array(row["n_tokens"])
            if row["owners"]:
                met = _unpacked(row["owners"], np.uint16)
                totals[0, met] += _unpacked(row["target"], np.float32)
                totals[1, met] += _unpacked(row["background"], np.float32)
    means = (pa.array(total[: len(ids)] / np.maximum(n_tokens, 1), mask=n_tokens == 0) for total in totals)
    yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(n_tokens), *means], ["id", "n_tokens", "target_loss", "background_loss"])


def _losses(texts: DataFrame) -> DataFrame:
    """id, n_tokens and the losses of every row of ``texts``.

    ``texts`` has id, text, and target and background: how often (0 to 255) the text counts for either model.
    """
    size = F.octet_length("text")
    amounts = texts.agg(*(F.coalesce(F.sum(size * F.col(c)), F.lit(0)) for c in ("target", "background")), F.coalesce(F.sum(size), F.lit(0))).first()
    *corpora, total = map(int, amounts)
    rates = tuple(min(corpora) / max(amount, 1) for amount in corpora)
    held = texts.select("id", "text", "target", "background").mapInArrow(_hold(1 + total // TEXT_PER_SHARE), HELD)
    sums = held.groupBy("share").applyInArrow(_count_and_score(rates), SUMS)
    scored = sums.groupBy("batch").applyInArrow(_add_up, "id long, n_tokens long, target_loss double, background_loss double")
    return scored if all(corpora) else scored.withColumns({c: F.lit(None).cast("double") for c in ("target_loss", "background_loss")})


def cross_entropy_difference(documents: DataFrame, target: DataFrame, background: DataFrame) -> DataFrame:
    """How much better the target's model predicts each document than the background's.

    ``target`` and ``background`` have a text column; every whole text is
    counted, and so is every word pair. Both models predict words from the
    word before and choose from one ``VOCABULARY``, each word of which counts
    as seen once more than it was. The larger corpus's counts are scaled down
    to the smaller one's amount of text, as fractions, so that neither model
    wins by having seen more and no pair is lost.

    Returns the rows and columns of ``documents`` with n_tokens (words, and
    the end of the text), target_loss and background_loss (bits a token) and
    score (target less background: below 0 is nearer to the target); columns
    of those names are replaced. Null or empty text, or an empty corpus,
    gives null losses.
    """
    added = ("n_tokens", "target_loss", "background_loss", "score")
    kept = [c for c in documents.columns if c not in added]
    rows = stored(documents.select(*kept, F.monotonically_increasing_id().alias("_row")), "documents")
    weighted = lambda df, row, t, b: df.select(row.cast("long").alias("id"), F.col("text").cast("string").alias("text"), F.lit(t).alias("target"), F.lit(b).alias("background"))
    corpora = weighted(target, F.lit(None), 1, 0).union(weighted(background, F.lit(None), 0, 1))
    losses = _losses(weighted(rows, F.col("_row"), 0, 0).union(corpora)).where("id IS NOT NULL").withColumnRenamed("id", "_row")
    return rows.join(losses, "_row").select(*kept, *added[:3], (F.col("target_loss") - F.col("background_loss")).alias("score"))


def language_model_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score all documents for likeness to those labelled good, against the whole corpus.

    A document is scored by what the other documents hold, as in
    :func:`cross_entropy_difference`. Returns doc_id, n_tokens, target_loss,
    background_loss and score.
    """
    # Stored first: Spark then knows how large the ids are before it chooses to broadcast them or to shuffle the texts.
    good = stored(labels.where("quality = 1").select(F.col("doc_id").alias("_good")).distinct(), "good-ids")
    texts = documents.join(good, F.col("doc_id") == F.col("_good"), "left").select(
        F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"), F.col("_good").isNotNull().cast("int").alias("target"), F.lit(1).alias("background")
    )
    scored = _losses(texts).withColumnRenamed("id", "doc_id")
    return scored.withColumn("score", F.col("target_loss") - F.col("background_loss"))

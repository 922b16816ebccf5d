"""Prediction by partial matching on bytes: frozen trees of contexts and the code lengths they give whole texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Every text is read as if it began with these, so short texts have contexts too.
LEAD = b"   "
SLICE = 1 << 20
Counts = dict[str, tuple[np.ndarray, np.ndarray]]


def gram_counts(texts: DataFrame) -> Counts:
    """For each kind, its four-byte sequences (big-endian) and their counts over all its whole texts.

    ``texts`` has kind (string, not null) and text (binary). What comes back
    is bounded by the sequences that languages use, not by the corpus.
    """

    def count(batches):
        for batch in batches:
            kinds = batch.column(0).to_pylist()
            for kind in set(kinds):
                chosen = [LEAD + (t.as_py() or b"") for k, t in zip(kinds, batch.column(1), strict=True) if k == kind]
                codes = np.frombuffer(b"".join(chosen), np.uint8).astype(np.uint32)
                codes = codes[:-3] << 24 | codes[1:-2] << 16 | codes[2:-1] << 8 | codes[3:]
                ends = np.cumsum([len(t) for t in chosen])[:-1]
                codes = np.delete(codes, (ends[:, None] - [1, 2, 3]).ravel())  # sequences across two texts
                grams, n = np.unique(codes, return_counts=True)
                yield pa.record_batch([pa.array([kind] * len(grams)), pa.array(grams.astype(np.int64)), pa.array(n)], ["kind", "gram", "n"])

    rows = texts.select("kind", "text").mapInArrow(count, "kind string, gram long, n long")
    table = rows.groupBy("kind", "gram").agg(F.sum("n").alias("n")).toArrow().sort_by([("kind", "ascending"), ("gram", "ascending")])
    kinds = table["kind"].to_numpy()
    return {
        str(kind): (table["gram"].to_numpy()[kinds == kind], table["n"].to_numpy()[kinds == kind].astype(float))
        for kind in sorted(set(kinds))
    }


class ContextTree:
    """How many bits one kind of text needs for a byte after the longest context that it has met.

    Level ``d`` holds the sequences of ``d`` bytes met, with the bits of the
    last byte, and their contexts, with the bits of an escape to a context one
    byte shorter. A context escapes as often as it has met new bytes. Only what
    was met takes memory.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        self.levels = []
        for depth in range(1, 5):
            met, place = np.unique(grams & ((1 << 8 * depth) - 1), return_inverse=True)
            n = np.bincount(place, counts)
            contexts, first, kinds = np.unique(met >> 8, return_index=True, return_counts=True)
            total = np.log2(np.add.reduceat(n, first) + kinds)
            self.levels.append((met, np.repeat(total, kinds) - np.log2(n), contexts, total - np.log2(kinds)))

    def bits(self, codes: np.ndarray, depth: int = 4) -> np.ndarray:
        """Bits of the last byte of each four-byte sequence; a byte never met costs eight after the last escape."""
        if not depth:
            return np.full(len(codes), 8.0)
        met, bits, contexts, escapes = self.levels[depth - 1]
        codes = codes & ((1 << 8 * depth) - 1)
        result, known = _looked_up(met, bits, codes)
        new = np.flatnonzero(~known)
        if len(new):
            result[new] = _looked_up(contexts, escapes, codes[new] >> 8)[0] + self.bits(codes[new], depth - 1)
        return result


def _looked_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The value of each wanted key, 0 if there is none, and whether there is one."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    known = keys[at] == wanted
    return np.where(known, values[at], 0.0), known


def code_lengths(trees: list[ContextTree], texts: list[bytes]) -> np.ndarray:
    """Bits that each tree (column) needs for each whole text (row).

    Texts are worked through some SLICE bytes at a time, however long or short they are.
    """
    total = np.zeros((len(texts), len(trees)))
    rows, parts, size = [], [], 0

    def add_up():
        codes = np.frombuffer(b"".join(parts), np.uint8).astype(np.int64)
        codes = codes[:-3] << 24 | codes[1:-2] << 16 | codes[2:-1] << 8 | codes[3:]
        distinct, place = np.unique(codes, return_inverse=True)
        starts = np.cumsum([0, *map(len, parts)])
        # Sequences that run from one text into the next lie between an end and the next start.
        bounds = np.column_stack([starts[:-1], starts[1:] - 3]).ravel()
        for k, tree in enumerate(trees):
            bits = np.append(tree.bits(distinct)[place], 0.0)
            np.add.at(total[:, k], rows, np.add.reduceat(bits, bounds)[::2])

    for row, text in enumerate(texts):
        text = LEAD + text
        for start in range(0, len(text) - 3, SLICE):
            rows.append(row)
            parts.append(text[start : start + SLICE + 3])
            size += len(parts[-1])
            if size >= SLICE:
                add_up()
                rows, parts, size = [], [], 0
    if parts:
        add_up()
    return total


def context_trees(cache: dict, counts) -> list[ContextTree]:
    """The worker's trees, built once from broadcast counts."""
    if "trees" not in cache:
        cache["trees"] = [ContextTree(*met) for met in counts.value.values()]
    return cache["trees"]

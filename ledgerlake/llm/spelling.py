"""Spelling variants: words one edit apart, found through pivotal letter pairs.

One edit breaks at most one of two letter pairs that don't overlap. So of two words
one edit apart, the one whose rare pairs reach less far into the common ones still
shares one of its two pivots with the rarest pairs of the other. That edit also
leaves all quarters of the word but one as they are, at the same distance from the
start or from the end, so words meet only if they agree on a pivot and three quarters.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.shared import stored
from ledgerlake.llm.words import LETTERS, folded, word_lists

MIN_LENGTH = 7
MIN_COUNT = 2
#: A word's usual form is this many times as frequent.
MORE_FREQUENT = 10
#: Letter pairs are told apart by this many bits, which bounds the table of their counts.
PAIR_BITS = 16
#: Pairs of which one edit can break two, and one more.
PREFIX = 3
#: A word is cut into this many parts, of which one edit changes one.
PARTS = 4


def document_words(documents: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """doc_id, word and n: how often each document holds each word of at least ``min_length`` letters.

    Words are runs of A-Z, a-z and U+00C0 to U+00FF, with A-Z as a-z. Null text has none.
    Rows that share a doc_id are counted apart.
    """

    def count(batches):
        for batch in batches:
            known, place, owner = word_lists(folded(batch.column(1), LETTERS, latin=True))
            long = pc.greater_equal(pc.utf8_length(known), min_length).to_numpy(zero_copy_only=False)[place]
            pair, n = np.unique(owner[long] * max(len(known), 1) + place[long], return_counts=True)
            row, word = np.divmod(pair, max(len(known), 1))
            yield pa.record_batch([batch.column(0).take(pa.array(row)), known.take(pa.array(word)), pa.array(n, pa.int64())], ["doc_id", "word", "n"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(count, "doc_id long, word string, n long")


def letter_pairs(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The letter pairs of all words in a row, as slots of a bounded table, and where each word's begin."""
    letters = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le"), np.uint32).astype(np.int64)
    ends = np.flatnonzero(letters == 0)
    slots = (letters[:-1] * 0x9E37 + letters[1:] * 0x79B1) % (1 << PAIR_BITS)
    slots = np.delete(slots, np.concatenate([ends - 1, ends[:-1]]))
    return slots, np.concatenate([[0], ends + 1 - 2 * np.arange(1, len(ends) + 1)])


def _pair_counts(words: DataFrame) -> np.ndarray:
    """How many times the words hold the pairs of each slot."""

    def count(batches):
        counts = np.zeros(1 << PAIR_BITS, np.int64)
        for batch in batches:
            counts += np.bincount(letter_pairs(batch.column(0).to_pylist())[0], minlength=1 << PAIR_BITS)
        found = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(found), pa.array(counts[found])], ["pair", "n"])

    rows = words.select("word").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << PAIR_BITS, np.int64)
    counts[rows["pair"].to_numpy()] = rows["n"].to_numpy()
    return counts


def pivots(rarest: list[tuple[int, int]]) -> tuple[int, int]:
    """The two cheapest pairs that don't overlap, as their places; ``rarest`` has place and cost in order of place.

    Goes through them from left to right and keeps the cheapest one that has ended before.
    """
    best, before, ended = (math.inf, 0, 0), (math.inf, 0), 0
    for place, cost in rarest:
        while rarest[ended][0] <= place - 2:
            before = min(before, rarest[ended][::-1])
            ended += 1
        best = min(best, (before[0] + cost, before[1], place))
    return best[1:]


def _with_rare_pairs(words: DataFrame) -> DataFrame:
    """Words with their pivots and their rarest pairs."""
    counts = _pair_counts(words)

    def choose(batches):
        for batch in batches:
            slots, starts = letter_pairs(batch.column(0).to_pylist())
            costs, slots, chosen, rarest = counts[slots].tolist(), slots.tolist(), [], []
            for start, end in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
                order = sorted(zip(costs[start:end], slots[start:end], range(start, end), strict=True))
                chosen.append({slots[place] for place in pivots(sorted((place, cost) for cost, _, place in order[:PREFIX]))})
                # Pairs as rare as the last of the prefix belong to it, wherever they stand.
                last = order[PREFIX - 1][:2]
                rarest.append({pair for cost, pair, _ in order if (cost, pair) <= last})
            lists = (pa.array(map(list, x), pa.list_(pa.int32())) for x in (chosen, rarest))
            yield pa.record_batch([*batch.columns, *lists], ["word", "n", "pivots", "rarest"])

    return stored(words.select("word", "n").mapInArrow(choose, "word string, n long, pivots array<int>, rarest array<int>"), "rare-pairs")


def _places(pairs: str, lengths: Column) -> Column:
    """Where a word looks, or is found: one key for each of its pairs, lengths of a partner, and part that may differ.

    The parts before that one are read from the word's start and those after it from its end.
    """

    def keys(pair: Column, length: Column) -> Column:
        cuts = [F.floor(length * k / PARTS).cast("int") for k in range(PARTS + 1)]
        rest = [(F.left("word", low), F.right("word", length - high)) for low, high in zip(cuts[:-1], cuts[1:], strict=True)]
        return F.array(*(F.xxhash64(pair, length, F.lit(part), *same) for part, same in enumerate(rest)))

    return F.explode(F.flatten(F.transform(pairs, lambda pair: F.flatten(F.transform(lengths, lambda length: keys(pair, length))))))


def _roots(forms: DataFrame, steps: int) -> DataFrame:
    """word and root: forms followed to the last, twice as far each time. ``steps`` bounds the way."""
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(max(steps - 1, 0).bit_length()):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")
    return roots


def spelling_variants(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, more: int = MORE_FREQUENT) -> DataFrame:
    """Group words with the more frequent words that they are probably slips of.

    ``words`` has word and n, how often it was met; rows of one word add up. Words of
    fewer than ``min_length`` letters (5 at least) or ``min_count`` occurrences are left
    out, as are null words. Two words are near if one inserted, deleted or replaced
    letter makes one of the other.

    Returns word, form, root, n, n_near and form_n. A word's form is the most frequent
    near word (of several, the first in code-point order), if that is ``more`` times as
    frequent as the word; else null. Forms are followed to the last one, the root; a word
    without a form is its own. n_near counts the near words.
    """
    if min_length < 5:
        raise ValueError("shorter words may have no two letter pairs apart among their rarest")
    rows = words.where(F.char_length("word") >= min_length).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    kept = stored(rows, "words")
    pairs, length = _with_rare_pairs(kept), F.char_length("word")
    looking = pairs.select(_places("pivots", F.array(length - 1, length, length + 1)).alias("key"), F.col("word").alias("a"), F.col("n").alias("a_n"))
    found = pairs.select(_places("rarest", F.array(length)).alias("key"), F.col("word").alias("b"), F.col("n").alias("b_n"))
    # A word has many keys: their number, not that of the words, decides what can be broadcast.
    near = looking.hint("merge").join(found, "key").where((F.col("a") != F.col("b")) & (F.levenshtein("a", "b", 1) == 1))
    word_a, word_b = (F.struct(F.col(c).alias("word"), F.col(f"{c}_n").alias("n")) for c in "ab")
    near = near.select(F.least(word_a, word_b).alias("a"), F.greatest(word_a, word_b).alias("b")).distinct()
    both = near.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("x"))
    first = F.min(F.struct((-F.col("x.b.n")).alias("less"), F.col("x.b.word").alias("form")))
    about = both.groupBy("x.a.word").agg(F.count("*").alias("n_near"), first.alias("first"))
    usual = -F.col("first.less") >= more * F.col("n")
    about = kept.join(about, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("first.form")).alias("form"), F.when(usual, -F.col("first.less")).alias("form_n")
    )
    about = stored(about, "forms")
    most = kept.agg(F.max("n")).first()[0] or 1
    # Each form is so much more frequent that the way to the last is short.
    roots = _roots(about.where("form IS NOT NULL"), math.ceil(math.log(most, more)) + 1)
    return about.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

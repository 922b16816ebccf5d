"""Token counts that follow edits without encoding whole texts again."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.shared import worker_cache
from ledgerlake.llm.tokens import INK, encoder

#: Characters of a leaf, about.
LEAF = 256
#: No word of a byte-level vocabulary reaches over such a blank, whatever stands further off.
CUT = re.compile(rf"(?<={INK}) (?={INK})")
#: Words that a worker keeps. Trees are made and edited by two workers for each core, so these are few.
KEPT_WORDS = 250_000
#: Rows that a worker has as Python objects at a time.
LOT = 500
TREE = "struct<chars: array<int>, tokens: array<int>>"


class TokenTree:
    """A binary tree of sums over a text's leaves: characters and tokens of each."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.size = 1 << max(0, len(chars) - 1).bit_length()
        self.leaves = len(chars)
        self.sums = np.zeros((2 * self.size, 2), np.int64)
        self.sums[self.size : self.size + len(chars)] = np.stack([chars, tokens], axis=1) if chars else 0
        level = self.size
        while level > 1:
            self.sums[level // 2 : level] = self.sums[level : 2 * level].reshape(-1, 2, 2).sum(axis=1)
            level //= 2

    def at(self, offset: int) -> tuple[int, int]:
        """The leaf that holds a character, and where the leaf starts."""
        node, start = 1, 0
        while node < self.size:
            node *= 2
            if offset >= start + self.sums[node, 0]:
                start += int(self.sums[node, 0])
                node += 1
        return node - self.size, start

    def set(self, leaf: int, chars: int, tokens: int) -> None:
        node = leaf + self.size
        change = np.array([chars, tokens]) - self.sums[node]
        while node:
            self.sums[node] += change
            node //= 2

    def content(self) -> tuple[list[int], list[int]]:
        leaves = self.sums[self.size : self.size + self.leaves]
        leaves = leaves[leaves[:, 0] > 0]
        return leaves[:, 0].tolist(), leaves[:, 1].tolist()


def _leaves(text: str, encode) -> tuple[list[int], list[int]]:
    """Lengths and token counts of the text's leaves, cut where no word is."""
    chars, tokens, start = [], [], 0
    while start < len(text):
        cut = CUT.search(text, start + LEAF)
        end = cut.start() if cut else len(text)
        chars.append(end - start)
        tokens.append(len(encode(text[start:end])) // 4)
        start = end
    return chars, tokens


def _edit(text: str, tree: TokenTree, edit: dict, encode) -> tuple[str, TokenTree, int]:
    """The text and tree after one edit, and how many characters were encoded for it."""
    start = min(max(0, edit["start"] or 0), len(text))
    end = min(len(text), start + max(0, edit["length"] or 0))
    new = edit["text"] or ""
    moved = len(new) - (end - start)
    changed = text[:start] + new + text[end:]
    low = tree.at(max(0, start - 1))[1] if text else 0
    leaf, high = tree.at(min(end, len(text) - 1)) if text else (0, 0)
    high += int(tree.sums[tree.size + leaf, 0])
    # Boundaries next to the edit hold only if a word still ends there.
    while low > 0 and not CUT.match(changed, low):
        low = tree.at(low - 1)[1]
    while high < len(text) and not CUT.match(changed, high + moved):
        leaf, begin = tree.at(high)
        high = begin + int(tree.sums[tree.size + leaf, 0])
    chars, tokens = _leaves(changed[low : high + moved], encode)
    first, last = (tree.at(low)[0], tree.at(high - 1)[0]) if high > low else (0, -1)
    if len(chars) <= last - first + 1:
        for k in range(first, last + 1):
            inside = k - first < len(chars)
            tree.set(k, chars[k - first] if inside else 0, tokens[k - first] if inside else 0)
    else:
        old = tree.sums[tree.size : tree.size + tree.leaves]
        before, after = old[:first].T.tolist(), old[last + 1 :].T.tolist()
        tree = TokenTree(before[0] + chars + after[0], before[1] + tokens + after[1])
    return changed, tree, sum(chars)


def _lots(columns: tuple[pa.Array, ...]) -> Iterator[tuple[pa.Array, ...]]:
    """The same rows, a few at a time."""
    for start in range(0, len(columns[0]), LOT):
        yield tuple(column.slice(start, LOT) for column in columns)


def _trees(texts: Iterator[pa.Array], encoders: dict, vocabulary: str) -> Iterator[pa.Array]:
    encode = encoder(encoders, vocabulary, KEPT_WORDS).encode
    for batch in texts:
        for (lot,) in _lots((batch,)):
            leaves = [_leaves(value.as_py() or "", encode) for value in lot]
            yield pa.StructArray.from_arrays([pa.array([x[k] for x in leaves], pa.list_(pa.int32())) for k in (0, 1)], ["chars", "tokens"])


def _edited(rows: Iterator[tuple[pa.Array, ...]], encoders: dict, vocabulary: str) -> Iterator[pa.Array]:
    """Text, tree and counts after the edits of each row of texts, trees and edits."""
    encode = encoder(encoders, vocabulary, KEPT_WORDS).encode
    whole = pa.list_(pa.int32())
    kind = pa.struct([("text", pa.string()), ("token_tree", pa.struct([("chars", whole), ("tokens", whole)])), ("n_tokens", pa.int64()), ("n_encoded", pa.int64())])
    for batch in rows:
        for text, trees, edits in _lots(batch):
            out = []
            for value, leaves, changes in zip(text, trees.to_pylist(), edits.to_pylist(), strict=True):
                value, encoded = value.as_py() or "", 0
                tree = TokenTree(leaves["chars"], leaves["tokens"])
                for change in changes or ():
                    if change:
                        value, tree, n = _edit(value, tree, change, encode)
                        encoded += n
                chars, tokens = tree.content()
                out.append({"text": value, "token_tree": {"chars": chars, "tokens": tokens}, "n_tokens": int(tree.sums[1, 1]), "n_encoded": encoded})
            yield pa.array(out, kind)


def with_token_tree(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``token_tree`` (replaced if there): the leaves of each text and their token counts. Null text has none."""
    cache = worker_cache(documents.sparkSession)

    def build(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _trees(texts, cache.value, vocabulary)

    return documents.withColumn("token_tree", F.arrow_udf(build, TREE)(documents["text"].cast("string")))


def apply_edits(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Apply each document's edits in order and bring its token count up to date.

    Takes text, token_tree (of the same byte-level vocabulary) and edits, an
    array of struct<start, length, text>: at character ``start`` of the text
    so far, ``length`` characters give way to ``text``. Places outside the
    text are moved to its ends, nulls count as 0 and empty.

    Returns the rows and columns given without edits, with text and
    token_tree as they are afterwards, n_tokens, and n_encoded, the characters that
    were encoded for it; columns of those names are replaced.
    """
    cache = worker_cache(documents.sparkSession)

    def apply(rows: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        return _edited(rows, cache.value, vocabulary)

    udf = F.arrow_udf(apply, f"struct<text: string, token_tree: {TREE}, n_tokens: long, n_encoded: long>")
    edited = documents.withColumn("_edited", udf(documents["text"].cast("string"), documents["token_tree"], documents["edits"]))
    return edited.withColumns({n: F.col(f"_edited.{n}") for n in ("text", "token_tree", "n_tokens", "n_encoded")}).drop("_edited", "edits")


def edited_token_counts(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Token counts before and after the edits of every document.

    Takes doc_id, text and edits as ``apply_edits`` does. Returns doc_id,
    n_tokens_before, n_tokens, and n_encoded of n_chars characters that the
    edits made it encode.
    """
    trees = with_token_tree(documents.select("doc_id", "text", "edits"), vocabulary)
    before = F.aggregate("token_tree.tokens", F.lit(0).cast("long"), lambda total, n: total + n)
    edited = apply_edits(trees.withColumn("n_tokens_before", before), vocabulary)
    n_chars = F.aggregate("token_tree.chars", F.lit(0).cast("long"), lambda total, n: total + n)
    return edited.select("doc_id", "n_tokens_before", "n_tokens", "n_encoded", n_chars.alias("n_chars"))

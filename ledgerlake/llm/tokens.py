"""Whole texts to token ids, with words encoded once per worker.

``tokenizers`` spends most of its time on bookkeeping per text. Both kinds of
vocabulary used here cut a text into words before merging, so ids of a text
are the ids of its words in a row. Each worker keeps the ids of words it has
met and asks the library only for new ones.
"""

from __future__ import annotations

import json
import re
import struct

#: White space of the tokenizers' patterns; Python also counts \x1c to \x1f.
GAP, INK = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
#: A run of white space but for its last character, a word with the space before it, a lone white space.
CHUNKS = re.compile(rf"{GAP}+(?!{INK})| ?{INK}+|{GAP}")
#: Letters, then punctuation that no contraction rule looks at.
PLAIN = re.compile(r"([^\W\d_]+)([^\w\s'\x00-\x1f\x7f]*)")
SEPARATORS = re.compile(r"[\x1c-\x1f]")
#: Words whose ids a worker keeps: some 200 MB.
CACHED_WORDS = 1_000_000


class _Uncut(Exception):
    """The word touches more white space than one blank."""


class _Words(dict):
    """Ids of each word met so far, as little-endian 32-bit integers."""

    def __init__(self, make, limit: int):
        super().__init__()
        self.make, self.limit = make, limit

    def __missing__(self, word: str) -> bytes:
        ids = self.make(word)
        if len(self) >= self.limit:
            self.clear()
        if len(word) < 100:
            self[word] = ids
        return ids


class Encoder:
    """Encodes texts as ``Tokenizer.encode(text, add_special_tokens=False)`` does.

    Understands byte-level vocabularies whose words carry the blank before
    them, and vocabularies that drop white space and lower-case; any other
    file is encoded text by text. Strings of special tokens are ordinary text.
    ``cached_words`` bounds the memory, not the result.
    """

    def __init__(self, path: str, cached_words: int = CACHED_WORDS):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.merge = self.tokenizer.model.tokenize
        parts = json.loads(self.tokenizer.to_str())
        before, norm = parts["pre_tokenizer"] or {}, json.dumps(parts["normalizer"])
        if before.get("type") == "ByteLevel" and before["use_regex"] and not before["add_prefix_space"] and norm == "null":
            self.encode = self._with_blanks
        elif before.get("type") == "Sequence" and '"Removed"' in json.dumps(before) and "Lowercase" in norm:
            self.encode = self._without_blanks
        else:
            self.encode = self._library
        self.led = _Words(self._led, cached_words)
        self.bare = _Words(self._library, cached_words)
        self.lowered = _Words(self._lowered, cached_words)
        self.marks = _Words(self._merged, cached_words)
        # Byte-level vocabularies write bytes as printable characters: those that print stand for themselves.
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
        hidden = [b for b in range(256) if b not in set(shown)]
        self.letters = {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}

    def _library(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _merged(self, word: str, before: str = "") -> bytes:
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self.letters)
        ids = [token.id for token in self.merge(before + word)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _plain(self, word: str):
        """Letters and the punctuation behind them, if the word is just that and in Latin-1."""
        found = PLAIN.fullmatch(word) if word.isascii() or max(word) < "Ā" else None
        return found.groups() if found and found[1].isalpha() else (None, None)

    def _led(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise _Uncut
        letters, marks = self._plain(word)
        if letters is None:
            return self._library(" " + word)
        ids = self._merged(letters, "Ġ")
        return ids + self.marks[marks] if marks else ids

    def _lowered(self, word: str) -> bytes:
        low = word.lower()
        if low != word and word.isascii():
            return self.lowered[low]
        letters, marks = self._plain(word)
        if letters is None or "ª" in letters or "º" in letters:
            return self._library(word)
        if marks:
            return self.lowered[letters] + self.marks[marks]
        return self._merged(low)

    def _with_blanks(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        try:
            if first and first[-1].isspace():
                raise _Uncut
            return (self.bare[first] if first else b"") + b"".join(map(self.led.__getitem__, rest))
        except _Uncut:
            return b"".join(map(self.bare.__getitem__, CHUNKS.findall(text)))

    def _without_blanks(self, text: str) -> bytes:
        if SEPARATORS.search(text):
            return self._library(text)
        return b"".join(map(self.lowered.__getitem__, text.split()))


def encoder(cache: dict, path: str, cached_words: int = CACHED_WORDS) -> Encoder:
    """The worker's encoder for a vocabulary file, loaded once."""
    if path not in cache:
        cache[path] = Encoder(path, cached_words)
    return cache[path]

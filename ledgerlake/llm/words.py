"""Words of whole batches of texts at once: bytes that end words become spaces where they stand."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

DIGITS, LETTERS = b"0123456789", b"abcdefghijklmnopqrstuvwxyz"


def _table(kept: bytes) -> np.ndarray:
    """What becomes of each byte: A-Z lower-cased, ``kept`` and bytes beyond ASCII as they are, all else a space."""
    table = np.full(256, ord(" "), np.uint8)
    table[list(kept)] = list(kept)
    table[ord("A") : ord("Z") + 1] = list(LETTERS)
    table[128:] = np.arange(128, 256)
    return table


def folded(text: pa.Array, kept: bytes = DIGITS + LETTERS, latin: bool = False) -> pa.Array:
    """Texts with A-Z lower-cased and a space for every other ASCII character outside ``kept``.

    With ``latin``, characters beyond ASCII also become spaces unless they are
    U+00C0 to U+00FF. Null text is empty. Offsets in bytes stay what they were.
    """
    text = pc.fill_null(text, "").cast(pa.large_string())
    _, offsets, data = text.buffers()
    if data is None:
        return text
    table, data = _table(kept), np.frombuffer(data, np.uint8)
    clean = table[data]
    if latin:
        lead = data == 0xC3  # of U+00C0 to U+00FF; the byte after it completes the letter
        clean[(data > 127) & ~lead & ~np.concatenate([[False], lead[:-1]])] = ord(" ")
    return pa.LargeStringArray.from_buffers(len(text), offsets, pa.py_buffer(clean), offset=text.offset)


def word_lists(folded_text: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of folded texts, and for each word in a row: its place among these, and the text it is in."""
    lists = pc.ascii_split_whitespace(folded_text)
    owner = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64))
    words = lists.flatten().dictionary_encode()
    known, place = words.dictionary.cast(pa.string()), words.indices.to_numpy().astype(np.int64)
    # Spaces at either end of a text leave an empty word there.
    empty = pc.index(known, "").as_py()
    return (known, place, owner) if empty < 0 else (known, place[place != empty], owner[place != empty])

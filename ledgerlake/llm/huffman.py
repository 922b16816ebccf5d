"""Canonical length-limited Huffman codes over integer ids, encoded and decoded with numpy."""

from __future__ import annotations

import numpy as np

MAX_BITS = 18
#: A block can be entered at every so many ids; all stretches between are decoded in step.
STRETCH = 256


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Bits of each id's code, of least total length with none over ``max_bits`` (package-merge).

    Ids that never occur get 0. Raises ValueError if the ids don't fit into ``max_bits``.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} ids need codes of over {max_bits} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.int64)
    merged, packages = weights, []
    for _ in range(max_bits - 1):
        pairs = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([weights, pairs])
        at = np.argsort(both, kind="stable")
        packages.append(at >= len(weights))
        merged = both[at]
    take = 2 * len(order) - 2
    for is_pair in reversed(packages):
        pairs = int(is_pair[:take].sum())
        lengths[order[: take - pairs]] += 1
        take = 2 * pairs
    lengths[order[:take]] += 1
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Each id's code: shorter codes first, then smaller ids, counting up."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    top = int(lengths.max(initial=1))
    steps = np.left_shift(np.uint64(1), (top - lengths[order]).astype(np.uint64))
    starts = np.concatenate([[0], np.cumsum(steps)[:-1]]).astype(np.uint64)
    codes = np.zeros(len(lengths), np.uint64)
    codes[order] = starts[: len(order)] >> (top - lengths[order]).astype(np.uint64)
    return codes


def pack(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, bytes]:
    """The ids' codes in one row of bits, and the bit offset of every STRETCH-th id."""
    if not len(ids):
        return b"", b""
    bits = lengths[ids].astype(np.int64)
    ends = np.cumsum(bits)
    at = ends - bits
    words = np.zeros(int(ends[-1] + 31) // 32 + 2, np.uint64)
    placed = codes[ids] << (64 - bits - (at & 31)).astype(np.uint64)
    word = at >> 5
    first = np.flatnonzero(np.diff(word, prepend=-1))
    words[word[first]] += np.add.reduceat(placed >> np.uint64(32), first)
    words[word[first] + 1] += np.add.reduceat(placed & np.uint64(0xFFFFFFFF), first)
    return words.astype(">u4").tobytes(), at[::STRETCH].astype("<u8").tobytes()


def decoding_table(lengths: np.ndarray, codes: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """For each value of the next bits, the id that starts there and its number of bits."""
    top = int(lengths.max(initial=1))
    used = np.flatnonzero(lengths)
    order = used[np.lexsort((used, lengths[used]))]
    ids = np.repeat(order, 1 << (top - lengths[order].astype(np.int64)))
    ids = np.pad(ids, (0, (1 << top) - len(ids)), mode="edge") if len(ids) else np.zeros(1 << top, np.int64)
    return top, ids.astype(np.uint32), lengths[ids].astype(np.int64)


def unpack(payload: bytes, offsets: bytes, n: int, table: tuple[int, np.ndarray, np.ndarray]) -> np.ndarray:
    """The ``n`` ids of a block; every stretch is read from its own offset, all at once."""
    top, id_at, bits_at = table
    words = np.frombuffer(payload, ">u4").astype(np.uint64)
    at = np.frombuffer(offsets, "<u8").astype(np.int64)
    out = np.zeros((len(at), STRETCH), np.uint32)
    last = (len(words) - 2) * 32
    for k in range(min(STRETCH, n)):
        word = at >> 5
        window = (words[word] << np.uint64(32)) | words[word + 1]
        value = (window >> (64 - top - (at & 31)).astype(np.uint64)) & np.uint64((1 << top) - 1)
        out[:, k] = id_at[value]
        at = np.minimum(at + bits_at[value], last)
    return out.reshape(-1)[:n]

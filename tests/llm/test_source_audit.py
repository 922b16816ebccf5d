"""Term use of sources against a plain count, on invented texts with nulls, ties and repeated rows."""

from __future__ import annotations

import collections
import random
import re

import pytest

from ledgerlake.llm.source_audit import share, source_divergence


def plain(rows, least, top):
    """lang, source, part, item, value and rank in plain Python."""
    rows = [tuple(x or "" for x in r) for r in rows]
    find = lambda t: re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t))
    out = []
    for lang in {r[1] for r in rows}:
        docs = [(find(t), s) for t, l, s in rows if l == lang]
        held = collections.Counter(w for words, _ in docs for w in set(words))
        kept = [w for w, n in held.items() if n >= least]
        count = {s: collections.Counter(w for words, x in docs if x == s for w in words if held[w] >= least) for s in {s for _, s in docs}}
        every = sum(count.values(), collections.Counter())
        p = lambda c, w: 1 + 10**9 * (c[w] + 2) // (c.total() + 2 * len(kept))
        f = lambda a, b: (a - b) ** 2 // (a + b)
        for s, c in count.items():
            pairs = [(x, sum(f(p(c, w), p(d, w)) for w in kept)) for x, d in count.items() if x != s]
            terms = [(w, f(p(c, w), p(every, w))) for w in kept if c[w] and p(c, w) > p(every, w)]
            for part, items, most in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:most]
                out += [(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [1, 10_000])
def test_figures_equal_a_plain_count(spark, block):
    rng = random.Random(3)
    words = ["".join(rng.choice("abcDéß") for _ in range(rng.randint(1, 3))) for _ in range(60)]
    text = lambda: rng.choice([" ", "-", "1", "\n"]).join(rng.choice(words[: rng.choice([5, 60])]) for _ in range(rng.randint(1, 30)))
    rows = [(text(), rng.choice(["en", "fr", None]), rng.choice(["a", "b", "ß", "z", None])) for _ in range(200)]
    rows += [rows[0]] * 5 + [(None, "en", "silent"), ("", "xx", "p"), ("one", "xx", "q"), (text() * 300, "en", "a")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, term int").repartition(7)
    assert sorted(map(tuple, source_divergence(docs, 4, 3, block).collect())) == plain(rows, 4, 3)


def test_no_documents_give_no_rows(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).collect() == []


def test_shares_of_huge_counts_are_exact():
    for count, total in [(10**14, 10**14 + 7), (0, 3), (5, 9 * 10**15)]:
        assert share(count, total) == 1 + 10**9 * (count + 2) // total

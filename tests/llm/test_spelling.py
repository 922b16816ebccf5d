"""Near words against all pairs, on invented words."""

from __future__ import annotations

import random

import pytest

from ledgerlake.llm.spelling import document_words, pivots, spelling_variants


def near(a: str, b: str) -> bool:
    """One inserted, deleted or replaced letter apart."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    return any(a[:k] + b[k : k + 1] + a[k + len(a) - len(b) + 1 :] == b for k in range(len(b)))


def plain(counts: dict[str, int], least=2, more=10):
    words = {w: n for w, n in counts.items() if w and len(w) >= 7 and n >= least}
    about = {}
    for w, n in words.items():
        others = [x for x in words if near(w, x)]
        first = min(others, key=lambda x: (-words[x], x), default=None)
        about[w] = (first if first and words[first] >= more * n else None, len(others))
    rows = []
    for w, (form, n_near) in about.items():
        root = w
        while about[root][0]:
            root = about[root][0]
        rows.append((w, form, root, words[w], n_near, form and words[form]))
    return sorted(rows, key=str)


@pytest.mark.parametrize("letters", ["ab", "abcdé", "ßxyzñqrst"])
def test_all_near_words_are_found(spark, letters):
    rng = random.Random(letters)
    counts = {}
    for _ in range(120):
        word = "".join(rng.choice(letters) for _ in range(rng.randint(7, 12)))
        for n in (100_000, 3_000, 200, 10, 2):
            counts[word] = max(counts.get(word, 0), n + rng.randint(0, 1))
            k = rng.randrange(len(word))
            word = word[:k] + rng.choice(["", rng.choice(letters), word[k] + rng.choice(letters)]) + word[k + 1 :]
    rows = [(w, n - 1, "x") for w, n in counts.items()] + [(w, 1, None) for w in counts] + [(None, 5, None), ("", 5, None), ("short", 50, None)]
    got = spelling_variants(spark.createDataFrame(rows, "word string, n long, root string").repartition(5))
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, got.collect()), key=str) == plain(counts)


def test_no_words_give_no_rows(spark):
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).collect() == []


def test_words_are_runs_of_latin_letters(spark):
    rows = [(1, "Straßen-FÜSSEN strassen×ab: naïveté—cœurfort, 12abcdefg_hijklmno"), (1, None), (2, "abcdefg " * 3), (None, "abcdefg"), (3, "")]
    got = document_words(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = [(1, "straßen", 1), (1, "strassen×ab", 1), (1, "naïveté", 1), (1, "abcdefg", 1), (1, "hijklmno", 1), (2, "abcdefg", 3), (None, "abcdefg", 1)]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_pivots_are_the_cheapest_that_do_not_overlap():
    rng = random.Random(1)
    for _ in range(300):
        rarest = [(place, rng.randint(1, 9)) for place in sorted(rng.sample(range(12), 3))]
        cost, (a, b) = dict(rarest), pivots(rarest)
        assert b - a >= 2 and cost[a] + cost[b] == min(cost[x] + cost[y] for x in cost for y in cost if y - x >= 2)
